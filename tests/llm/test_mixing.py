"""Mixes against the targets and limits they must keep, and target shares against repeated sharing."""

import re

import pytest
from pyspark.sql import functions as F

from alarmlake.llm import mixing

# Made-up documents: sources of very different sizes, a null source, repeated rows, null and empty texts.
TEXTS = [(i, "word " * (i % 37 + 1), f"s{i % 3}", 1.5) for i in range(600)] + [
    (9000, "a\tb\n c d  ", None, None), (9001, None, "s1", 0.0), (9002, "", "s1", 0.0), (9003, "long " * 5000, "s4", 0.0),
    (9004, "one", "s5", 0.0), (9004, "one", "s5", 0.0), (None, "no id at all", "s0", 0.0)]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size double")


def mixed(spark, docs, share=1.5, most=2.0, seed=0):
    sized = mixing.sized_documents(docs, "doc_id", "text", "source")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).withColumn(
        "weight", F.when(F.col("source") == "s0", 3).otherwise(1))
    targets = mixing.share_targets(sources, share, most)
    spans = mixing.mix_sources(sized, targets, passes=2, block_words=8, shard_blocks=64, seed=seed)
    return targets.collect(), spans, mixing.taken_words(sized, spans)


def shared_by_rounds(sizes, weights, share, most):
    """Targets found by giving out the excess again and again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total, given = sum(weights[s] for s in open_), left
        left = 0.0
        for s in sorted(open_, key=str):
            target[s] += given * weights[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_targets_equal_repeated_sharing(spark):
    targets, _, _ = mixed(spark, documents(spark))
    sizes, weights = {t["source"]: t["size"] for t in targets}, {t["source"]: t["weight"] for t in targets}
    expected = shared_by_rounds(sizes, weights, 1.5, 2.0)
    assert {t["source"]: round(t["target"], 6) for t in targets} == {s: round(v, 6) for s, v in expected.items()}


def test_sources_meet_their_targets_and_no_text_is_taken_too_often(spark):
    targets, _, taken = mixed(spark, documents(spark))
    rows = taken.collect()
    assert sorted((r["key"] is None, r["key"], r["size"]) for r in rows) == sorted(
        (i is None, i, len(re.findall(mixing.WORD, t or ""))) for i, t, *_ in TEXTS)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for t in targets:
        got = sum(r["taken"] for r in rows if r["source"] == t["source"])
        assert abs(got - t["target"]) <= max(0.05 * t["target"], 2 * 8), t


def test_spans_tile_each_block_and_reruns_agree(spark):
    _, spans, _ = mixed(spark, documents(spark))
    rows = spans.collect()
    slots, uses = {}, {}
    for r in rows:
        slots.setdefault((r["source"], r["slot"]), []).append((r["start"] + r["first_word"], r["words"]))
        for word in range(r["start"] + r["first_word"], r["start"] + r["first_word"] + r["words"]):
            uses[r["source"], word] = uses.get((r["source"], word), 0) + 1
    for parts in slots.values():
        parts.sort()
        assert parts[0][0] % 8 == 0 and sum(n for _, n in parts) <= 8
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
    assert max(uses.values()) <= 2
    again = mixed(spark, documents(spark).repartition(5))[1].collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert sorted(map(str, mixed(spark, documents(spark), seed=1)[1].collect())) != sorted(map(str, rows))


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_holds_each_number_once(spark, size):
    rows = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit("a")).alias("at")).collect()
    places = [r["at"] for r in rows]
    assert sorted(places) == list(range(size))
    assert size < 64 or places != list(range(size))


def test_empty_tables_and_texts_without_words_give_no_spans(spark):
    for rows in ([], [(1, " ", "a", 0.0), (2, None, None, 0.0)]):
        _, spans, taken = mixed(spark, documents(spark, rows))
        assert spans.count() == 0 and [r["taken"] for r in taken.collect()] == [0] * len(rows)
