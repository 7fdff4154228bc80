"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and documents link when theirs differ in few of them. To find such pairs,
the fingerprint is cut into segments and each segment mapped to its number of set bits. Between two
fingerprints the sum of the differences of these numbers (the Manhattan distance) is never larger
than the number of differing bits, so only points close to each other in that space need an exact
look. They are found on a grid: with the segments in four blocks, two points at distance 2 or less
agree in two whole blocks at least, hence a range join becomes an equi-join on each pair of blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmlake.llm.components import connected_components
from alarmlake.llm.text import quoted, prepare_workers
from alarmlake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Grid cells with more fingerprints than this are not searched pair by pair.
CROWD = 64

_ODD_BITS = 0x5555555555555555
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to ASCII case. A bit is set
    if it is set in over half of the hashes of all runs of ``shingle`` words, repeated ones included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, 42) for r in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, text: str, shingle: int = SHINGLE_WORDS, out: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of its column ``text`` as a 64-bit number."""
    prepare_workers(df.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return df.withColumn(out, hashed(quoted(text)))


def bit_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, written in the segment as 00, 01 or 11.

    In this form the Manhattan distance of two points is the number of differing bits.
    """
    above = F.shiftrightunsigned(bits, 1)
    some, both = bits.bitwiseOR(above).bitwiseAND(F.lit(_ODD_BITS)), bits.bitwiseAND(above).bitwiseAND(F.lit(_ODD_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at ``max_distance`` bits or less, directly or in steps.

    ``points`` has one row for each ``fingerprint`` and a unique ``node``. ``max_distance`` must be
    even. A crowded cell can hold thousands of copies that differ in a few bits. There, instead of
    comparing pairs, each fingerprint is listed under all values within half the distance; two of
    them are within the distance exactly if they share such a value, so linking all that share a
    value to the smallest node is exact and grows with their number only.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    width = 64 // (max_distance + 2)
    blocks = [((1 << width) - 1) << (width * i) for i in range(max_distance + 1)]
    blocks.append((1 << 64) - 1 - sum(blocks))
    masks = [_signed(sum(pair)) for pair in combinations(blocks, 2)]
    counts = points.where("node is not null").withColumn("counts", bit_counts(F.col("fingerprint")))
    cells = counts.select("node", "fingerprint", "counts", F.posexplode(F.array(
        *[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "cell"))
    sizes = cells.groupBy("mask", "cell").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(cells.join(sizes, ["mask", "cell"]))

    few = shared.where(F.col("size") <= CROWD)
    one, two = few.alias("one"), few.alias("two")
    pairs = one.join(two, ["mask", "cell"]).where(
        (F.col("one.node") > F.col("two.node"))
        & (F.bit_count(F.col("one.counts").bitwiseXOR(F.col("two.counts"))) <= max_distance)
        & (F.bit_count(F.col("one.fingerprint").bitwiseXOR(F.col("two.fingerprint"))) <= max_distance))

    flips = [_signed(sum(1 << i for i in bits)) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    near = (shared.where(F.col("size") > CROWD).select("node", "fingerprint").distinct()
            .select("node", F.explode(F.transform(F.array(*map(F.lit, flips)),
                                                  lambda x: F.col("fingerprint").bitwiseXOR(x))).alias("value")))
    middle = near.groupBy("value").agg(F.min("node").alias("least"), F.count("*").alias("size")).where("size > 1")
    stars = near.join(middle, "value").where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).union(stars).distinct()


def _grouped(df: DataFrame, key: str, text: str, shingle: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """All rows as (key, fingerprint), and for each fingerprint its ``component``, named by a fingerprint,
    and ``component_id``, the smallest key in it. Only keys and fingerprints are shuffled, never texts."""
    rows = materialize(with_fingerprint(df.select(quoted(key).alias("key"), quoted(text).alias("text")), "text", shingle)
                       .select("key", "fingerprint"))
    points = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("least")))
    nodes = points.select("fingerprint", F.col("fingerprint").alias("node"))
    found = connected_components(fingerprint_links(nodes, max_distance)).withColumnRenamed("node", "fingerprint")
    classes = points.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows, materialize(classes.join(names, "component").select("fingerprint", "component", "component_id"))


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(``key``, fingerprint, component_id) for each row: the smallest key it is linked to, itself included.

    Links are followed in steps. Texts without words have fingerprint 0 and link like any other. Rows
    with a null key join the component of their fingerprint; it is null where no row has a key. Different
    texts under one key are not linked by it.
    """
    rows, classes = _grouped(df, key, text, shingle, max_distance)
    return rows.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one(df: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS,
             max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each component the row with the smallest key stays.

    Rows without a key cannot be ranked and stay. Of different texts under one key each counts for itself.
    """
    rows, classes = _grouped(df, key, text, shingle, max_distance)
    dropped = rows.join(classes, "fingerprint").where("key != component_id").select(F.col("key").alias("__key")).distinct()
    repeated = rows.where("key is not null").groupBy(F.col("key").alias("__key")).count().where("count > 1").select("__key")
    same = quoted(key) == F.col("__key")
    if repeated.isEmpty():
        return df.join(dropped, same, "left_anti")
    several = with_fingerprint(df.join(repeated, same, "left_semi"), text, shingle, "__fingerprint").join(
        classes.select(*[F.col(c).alias("__" + c) for c in classes.columns]), "__fingerprint")
    first = several.where(quoted(key) == F.col("__component_id")).dropDuplicates(["__component"])
    single = df.join(repeated, same, "left_anti").join(dropped, same, "left_anti")
    return single.unionByName(first.select(*[quoted(c) for c in df.columns]))
