import random

import pytest
import xxhash

from alarmlake.llm import decontaminate, simhash
from alarmlake.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, odd_documents


def components_of(nodes, edges):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 460)]
    edges += [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    expected = components_of({n for e in edges[:-1] for n in e}, edges[:-1])
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len({r.node for r in found}) == len(found)
    linked = {n for a, b in edges[:-1] if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: expected[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in [*ODD_TEXTS[:7], "One two x three FOUR", "a b c a b c a b c d"]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_links_match_all_pairs_also_in_crowds(spark):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(80)}
    for b in list(bits)[:20]:
        bits.add(b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    middle = rng.getrandbits(64)  # a crowd: hundreds of copies that differ in a few bits
    bits |= {middle ^ 1 << rng.randrange(10) ^ 1 << rng.randrange(30) ^ 1 << rng.randrange(64) for _ in range(300)}
    bits = sorted(bits)
    expected = components_of(range(len(bits)), [(i, j) for i in range(len(bits)) for j in range(i)
                                                if (bits[i] ^ bits[j]).bit_count() <= 2])
    points = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)], "fingerprint bigint, node bigint")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(points)).collect()}
    assert {i: found.get(i, i) for i in range(len(bits))} == expected


def test_near_duplicates_of_odd_rows(spark):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_documents(spark), "doc_id", "text").collect()}
    assert found[1] == found[2] == found[None] == 1  # no words: all have fingerprint 0
    assert found[5] == found[6] == 5
    kept = simhash.keep_one(odd_documents(spark).union(odd_documents(spark)), "doc_id", "text")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 4, 5, 7, 8]
    assert kept.columns == odd_documents(spark).columns
    assert simhash.keep_one(odd_documents(spark).limit(0), "doc_id", "text").isEmpty()


def edit_distance_anywhere(pattern, words):
    row = [0] * (len(words) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, w in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != w)))
        row = new
    return min(row)


def test_fewest_edits_match_the_full_table():
    rng = random.Random(3)
    for _ in range(500):
        pattern = [rng.randrange(4) for _ in range(rng.randint(1, 9))]
        words = [rng.randrange(4) for _ in range(rng.randint(0, 12))]
        assert decontaminate.fewest_edits(pattern, words) == edit_distance_anywhere(pattern, words)


def prose(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.mark.parametrize("length", [5, 8, 14, 30, 60])
def test_exact_passages_are_always_found_and_edited_ones_nearly_always(length):
    rng = random.Random(length)
    items = [prose(rng, length) for _ in range(60)]
    index = decontaminate.BenchmarkIndex([" ".join(i) for i in items])
    exact = edited = 0
    for number, item in enumerate(items):
        before, after = prose(rng, rng.randint(0, 50)), prose(rng, rng.randint(0, 50))
        found = index.search([" ".join(before + item + after).upper() + "!"])[0]
        exact += {"item": number, "edits": 0, "first_word": len(before)} in found
        changed = list(item)
        for _ in range(length // 10):
            changed[rng.randrange(length)] = "other"
        edited += any(f["item"] == number for f in index.search([" ".join(before + changed + after)])[0])
    assert exact == 60
    assert edited >= 55
    assert index.search([" ".join(prose(rng, 3000)), None, ""]) == [[], [], []]


@pytest.mark.parametrize("max_edits", [0.2, 0.05, 0.5])
def test_passages_with_as_many_edits_as_allowed_are_all_found(max_edits):
    rng = random.Random(4)
    items = [prose(rng, length) for length in [*range(5, 61), 150] for _ in range(10)]
    index = decontaminate.BenchmarkIndex([" ".join(i) for i in items], max_edits)
    missed = []
    for number, item in enumerate(items):
        passage = list(item)
        places = sorted(rng.sample(range(len(item)), int(max_edits * len(item))), reverse=True)
        for place in places:
            passage[place : place + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        text = " ".join(prose(rng, rng.randint(0, 50)) + passage + prose(rng, rng.randint(0, 50)))
        found = {f["item"]: f["edits"] for f in index.search([text])[0]}
        if found.get(number, len(item)) > len(places):
            missed.append((len(item), len(places)))
    assert not missed


def test_short_items_and_scripts_without_spaces():
    # questions made up for this test
    items = ["Photosynthesis", "Who wrote Hamlet?", "水的沸点是多少？", "日本の首都は、どこですか？", "เมืองหลวง", "서울은 어디에 있나요", "🦁👑"]
    index = decontaminate.BenchmarkIndex(items)

    def found(text):
        return [(f["item"], f["edits"], f["first_word"]) for f in index.search([text])[0]]

    assert found("It is called photosynthesis.") == [(0, 0, 3)]
    assert found("who wrote, hamlet") == [(1, 0, 0)] and found("who wrote the hamlet") == []
    assert found("请问水的沸点是多少，谢谢") == [(2, 0, 2)]
    assert found("请问水的熔点是多少，谢谢") == [(2, 1, 2)]
    assert found("日本の首都はどこですか") == [(3, 0, 0)]
    assert found("ชื่อเมืองหลวงคือ") == [(4, 0, 4)]
    assert found("서울은 어디에 있나요?") == [(5, 0, 0)] and found("서울은 어디에") == []
    assert found("film: 🦁👑!") == [(6, 0, 1)]
    assert found("水") == found("？") == []


def test_leaks_in_tables(spark):
    said = "what is the name of the highest hill near the old town"
    documents = odd_documents(spark, [*ODD_TEXTS, f"He asked: {said}? Nobody knew.", said.replace("hill", "tower")])
    benchmark = spark.createDataFrame([(1, said), (2, said), (3, None), (4, ""), (5, "the name")], "id bigint, question string")
    found = decontaminate.find_leaks(documents, "text", benchmark, "id", "question")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(9, 1, 0), (9, 2, 0), (9, 5, 0), (10, 1, 1), (10, 2, 1), (10, 5, 0)]
    clean = decontaminate.drop_leaks(documents, "text", benchmark, "id", "question")
    assert sorted(r.doc_id or 0 for r in clean.collect()) == list(range(9)) and clean.columns == documents.columns
    assert decontaminate.find_leaks(documents, "text", benchmark.limit(0), "id", "question").isEmpty()
    assert decontaminate.find_leaks(documents.limit(0), "text", benchmark, "id", "question").isEmpty()


def test_different_texts_under_one_key_are_kept_apart(spark):
    one, two = ("the first text speaks of rivers and the towns beside them", "another text which is about mountains and snow only")
    rows = [(5, one), (5, two), (5, two), (7, one), (8, two), (3, "a third text that nobody else has written so far"), (None, one),
            (9, two), (9, "and a text of its own under a key that is repeated")]
    docs = spark.createDataFrame(rows, "id int, text string")
    kept = sorted(((r.id or 0), r.text) for r in simhash.keep_one(docs, "id", "text").collect())
    assert kept == sorted([(0, one), (5, one), (5, two), (3, rows[5][1]), (9, rows[8][1])])
    found = {(r.id, r.component_id) for r in simhash.near_duplicates(docs, "id", "text").collect()}
    assert found == {(5, 5), (7, 5), (8, 5), (3, 3), (None, 5), (9, 5), (9, 9)}
