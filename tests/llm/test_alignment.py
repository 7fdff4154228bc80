"""Aligned tokens against comparing all token pairs byte by byte."""

import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alarmlake.llm import alignment
from tests.llm.rows import ODD_TEXTS, odd_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = random.Random(3)
    words = ["the", "token", "Überfall", "naïve", "日本語", "don't", "1234", "<|endoftext|>", "</s>", "🙂", "x", "antidisestablishment"]
    made = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "", "\t"]) for _ in range(rng.randrange(1, 40))) for _ in range(40)]
    return [*ODD_TEXTS, *made, *made[:5], " leading", "trailing ", "a▁b", "<0x41>", "ﬁ", "\r\n"]


def plain(all_texts):
    """For each text the tokens of both sides, their overlapping pairs and the written groups."""
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    found = []
    for text in all_texts:
        a = [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in two.encode(text or ""):
            piece = two.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
            found.append(([], [], [], ""))
            continue
        spans = []
        for side in (a, b):
            end, placed = 0, []
            for i, part in side:
                placed.append((i, end, end + len(part)))
                end += len(part)
            spans.append(placed)
        left, right = spans
        links, near = [], 0
        for i, start, end in left:
            while right[near][2] <= start:
                near += 1
            j = near
            while j < len(right) and right[j][1] < end:
                links.append((i, right[j][0]))
                j += 1
        cuts = sorted({x[2] for x in left} & {x[2] for x in right})
        groups, p, q = [], 0, 0
        for cut in cuts:
            sides = ([], [])
            while p < len(left) and left[p][2] <= cut:
                sides[0].append(str(left[p][0]))
                p += 1
            while q < len(right) and right[q][2] <= cut:
                sides[1].append(str(right[q][0]))
                q += 1
            groups.append(",".join(sides[0]) + "|" + ",".join(sides[1]))
        found.append((a, b, links, ";".join(groups)))
    return found


def test_alignment_matches_plain_model(spark):
    rows = texts()
    expected = plain(rows)
    assert sum(not a for a, *_ in expected) >= 3 and sum(bool(a) for a, *_ in expected) > 40
    counts = Counter(link for _, _, links, _ in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    docs = odd_documents(spark, rows).repartition(3)
    found = alignment.written(alignment.align_texts(docs, "doc_id", "text", alignment.load_tokenizers(spark, *FILES)))
    links = alignment.count_links(found)
    assert {(r["a"], r["b"]): (r["count"], r["best"]) for r in links.collect()} == {
        k: (n, n == best[k[1]]) for k, n in counts.items()}
    scored = {r["key"] or 0: r for r in alignment.score_documents(found, links).collect()}
    assert len(scored) == len(rows)
    for i, (a, b, pairs, groups) in enumerate(expected):
        r = scored[i]
        assert (r["n_a"], r["n_b"], r["n_links"], r["groups"] or "") == (len(a), len(b), len(pairs), groups), rows[i][:80]
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert (r["n_best"], r["count_sum"]) == (sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def test_groups_can_be_read_back(spark):
    row = spark.createDataFrame([("1,2|7;3|8,9",), (None,)], "groups string").select(alignment.read_groups(F.col("groups")).alias("g"))
    assert [r["g"] and [(x["a"], x["b"]) for x in r["g"]] for r in row.collect()] == [[([1, 2], [7]), ([3], [8, 9])], None]


def test_empty_tables_align(spark):
    both = alignment.load_tokenizers(spark, *FILES)
    found = alignment.align_texts(odd_documents(spark, []), "doc_id", "text", both)
    assert alignment.score_documents(found, alignment.count_links(found)).count() == 0
