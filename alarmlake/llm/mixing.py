"""Mixing sources to target weights: which words of which document go into which output shard.

The documents of a source, laid end to end in a pseudorandom order, are cut into blocks of equally many
words. An output shard has a slot for each block it takes. How many of its slots a source gets is a
multinomial draw in its low-variance form: the whole part of the expected number is certain, and only
the rest is drawn. A source's slots, numbered through all shards, go through its blocks in the order of
a pseudorandom permutation, and through those of another permutation once all blocks are used.

Everything follows from hashes of the seed, so reruns agree, however the tables are partitioned. Words
are runs without white space. Null sources are one source; a document without words is never taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.llm.text import quoted
from alarmlake.operators import ordered
from alarmlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Short blocks bring small sources near their targets; a pass over terabytes can take thousands of words.
BLOCK_WORDS = 64
# Blocks of an output shard, on average.
SHARD_BLOCKS = 4096
# Documents ordered together when a source is laid out.
_ORDERED_ROWS = 5_000
_HASHES = 1 << 40
_ROUNDS = 16


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """(key, source, size, start): each document's words, and its place among all words of its source.

    ``start`` tells documents of a source apart, even repeated rows, unless they have no words.
    """
    rows = docs.select(quoted(key).alias("key"), quoted(source).alias("source"), count_words(quoted(text)).alias("size"),
                       F.pmod(F.xxhash64(quoted(key), quoted(text)), F.lit(_HASHES)).alias("place"))
    rows = materialize(rows)
    width = max(1, _HASHES * _ORDERED_ROWS // max(1, rows.count()))
    placed = ordered.with_key_and_bucket(rows, ["source"], "place", width)
    placed = ordered.running(placed, ["place", "key", "size"], {"end": (F.col("size"), "sum")}, cut=False)
    return materialize(placed.select("key", "source", "size", (F.col("end") - F.col("size")).alias("start")))


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target``: the words to take from each source (source, size, weight).

    All targets together are ``share`` times all words. They are in proportion to the weights, but none
    is above ``most`` times its source's size; what is over goes to the others by weight. The table
    holds a row for each source, not for each document, so one task can order it.
    """
    cap = F.col("size") * F.lit(float(most))
    by_room = Window.orderBy(F.col("size") / F.col("weight"), "source")
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # the level of the target per weight if this source and all with more room are not full
    level = (F.sum("size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    levels = sources.withColumn("_level", level).withColumn("_full", cap <= F.col("_level") * F.col("weight"))
    common = F.max(F.when(~F.col("_full"), F.col("_level"))).over(whole)
    return levels.withColumn("target", F.when(F.col("_full"), cap).otherwise(common * F.col("weight"))) \
                 .drop("_level", "_full")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``.

    In each round the numbers are paired by a random sum, and a coin for each pair decides whether its
    two numbers swap places.
    """
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        coin = F.xxhash64(F.greatest(at, other), turn, *key).bitwiseAND(F.lit(1))
        return F.when(coin == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def _drawn_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """(source, blocks, shard, count): slots of each source in each output shard."""
    # a source's last block may be shorter, so its target is counted in blocks of its mean length
    wanted = F.when(F.col("size") > 0, F.col("target") * F.col("blocks") / F.col("size")).otherwise(0.0)
    one = sources.agg(F.sort_array(F.collect_list(F.struct("source", "blocks", wanted.alias("wanted")))).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda a, x: a + x["wanted"])
    one = one.select("all", F.greatest(F.lit(1), F.ceil(total / shard_blocks)).cast("long").alias("shards"))
    one = one.select("shards", F.transform("all", lambda x: F.struct(
        x["source"].alias("source"), x["blocks"].alias("blocks"), F.floor(x["wanted"] / F.col("shards")).alias("whole"),
        (x["wanted"] / F.col("shards") - F.floor(x["wanted"] / F.col("shards"))).alias("part"))).alias("all"))
    parts = F.aggregate("all", F.array(F.lit(0.0)), lambda a, x: F.array_append(a, F.element_at(a, -1) + x["part"]))
    one = one.select("shards", "all", parts.alias("upto"))
    shards = one.select("all", "upto", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")) \
                .repartition("shard")
    unit = lambda turn: F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), turn), F.lit(1 << 52)) / F.lit(float(1 << 52))
    left = F.round(F.element_at("upto", -1)).cast("int")
    draws = F.when(left > 0, F.transform(F.sequence(F.lit(1), left), lambda t: unit(t) * F.element_at("upto", -1))) \
             .otherwise(F.array().cast("array<double>"))
    shards = shards.withColumn("draws", draws)
    counts = F.transform("all", lambda x, i: F.struct(
        x["source"].alias("source"), x["blocks"].alias("blocks"),
        (x["whole"] + F.size(F.filter("draws", lambda d: (d >= F.get("upto", i)) & (d < F.get("upto", i + 1)))))
        .alias("count")))
    return shards.select("shard", F.inline(counts)).where("count > 0")


def mix_sources(sized: DataFrame, targets: DataFrame, passes: int = 2, block_words: int = BLOCK_WORDS,
                shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The mix as spans of documents: (shard, slot, key, source, start, first_word, words).

    ``sized`` comes from :func:`sized_documents`; ``targets`` has a ``source``, its ``size`` and its
    ``target`` in words. No word is taken more than ``passes`` times: slots that a source has no blocks
    left for stay empty. A slot's spans lie in the order of ``start`` and ``first_word``.
    """
    sources = targets.withColumn("blocks", F.ceil(F.col("size") / block_words).cast("long"))
    counts = _drawn_counts(sources, shard_blocks, seed).withColumn("of", F.struct("source"))
    # a row for each source and shard
    before = Window.partitionBy("of").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("from", F.coalesce(F.sum("count").over(before), F.lit(0)))
    # few rows become many here, so neither their tasks may be merged nor the result be broadcast
    tasks = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = counts.repartition(tasks, "of", "shard").select(
        "shard", "of", "blocks", F.explode(F.sequence(F.col("from"), F.col("from") + F.col("count") - 1)).alias("slot"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    slots = slots.where(turn < passes).select(
        "shard", "slot", "of", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("of.source"),
                                        turn).alias("block"))

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    spans = sized.where("size > 0").select("*", F.struct("source").alias("of"), F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    spans = spans.select("key", "source", "start", "of", "block", (begin - F.col("start")).alias("first_word"),
                         (end - begin).alias("words"))
    return slots.hint("merge").join(spans, ["of", "block"]).select("shard", "slot", "key", "source", "start", "first_word", "words")


def taken_words(sized: DataFrame, mix: DataFrame) -> DataFrame:
    """``sized`` with ``taken``: the words that the mix takes from each document, repeats counted."""
    place = F.struct("source", "start")
    taken = mix.groupBy(place.alias("_at")).agg(F.sum("words").alias("taken"))
    at = F.when(F.col("size") > 0, place)
    return sized.withColumn("_at", at).join(taken, "_at", "left").drop("_at") \
                .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
