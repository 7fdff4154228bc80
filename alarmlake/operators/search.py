"""Search over a document table: filters, text match, fuzzy match, highlighting, top terms.

Every search returns all matching documents, without a relevance score; only :func:`ranked` gives the best few.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from alarmlake.functions import text
from alarmlake.operators import ordered

# The edit-distance helper runs in Python workers; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_all(df: DataFrame, out: str = "total_hits") -> DataFrame:
    """Every document plus the total hit count (a one-row aggregate joined on a constant key)."""
    total = df.agg(F.count("*").alias(out)).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def get_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Documents whose id is in a table of ids; repeats in the list do not repeat documents."""
    return df.join(ids.select(id_col).distinct(), id_col, "left_semi")


def term(df: DataFrame, field: str, value) -> DataFrame:
    """Exact, case-sensitive match of a (possibly nested) field; null never matches."""
    return df.where(F.col(field) == value)


def terms(df: DataFrame, field: str, values: list) -> DataFrame:
    """Membership of a (possibly nested) field in a list; null never matches."""
    return df.where(F.col(field).isin(*values))


def in_range(df: DataFrame, field: str, gte=None, lt=None) -> DataFrame:
    """Half-open range ``gte <= field < lt``; null never matches."""
    cond = F.col(field).isNotNull()
    if gte is not None:
        cond = cond & (F.col(field) >= gte)
    if lt is not None:
        cond = cond & (F.col(field) < lt)
    return df.where(cond)


def bool_filter(df: DataFrame, must: list[Column] = (), must_not: list[Column] = (),
                should: list[Column] = (), min_should: int | None = None) -> DataFrame:
    """Boolean query: all ``must``, no ``must_not``, and ``should`` as a filter only when
    there is no ``must`` (then at least ``min_should``, default 1). A clause on a missing
    field does not match, so ``must_not`` keeps such rows. Adds ``should_hit``."""
    cond = F.lit(True)
    for c in must:
        cond = cond & F.coalesce(c, F.lit(False))
    for c in must_not:
        cond = cond & ~F.coalesce(c, F.lit(False))
    hits = [F.coalesce(c, F.lit(False)).cast("int") for c in should]
    n_should = sum(hits[1:], hits[0]) if hits else F.lit(0)
    if should and not must:
        cond = cond & (n_should >= (min_should or 1))
    return df.where(cond).withColumn("should_hit", n_should > 0)


def match(df: DataFrame, field: str, query: str) -> DataFrame:
    """Documents where any query token is a token of ``field``; adds ``matched``."""
    return df.where(text.has_any_token(F.col(field), query)) \
             .withColumn("matched", text.matched_tokens(F.col(field), query).cast("int"))


def highlight(df: DataFrame, field: str, query: str, pre: str = "<em>", post: str = "</em>",
              out: str = "highlighted") -> DataFrame:
    """Matching documents with matched tokens of ``field`` wrapped in tags."""
    return df.where(text.has_any_token(F.col(field), query)) \
             .withColumn(out, text.highlight(F.col(field), query, pre, post))


def osa_distance(a: str, b: str) -> int:
    """Edit distance with inserts, deletes, substitutions and adjacent swaps, no substring
    edited twice (optimal string alignment)."""
    la, lb = len(a), len(b)
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[lb]


@pandas_udf(IntegerType())
def _osa_to(tokens: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([osa_distance(t, g) for t, g in zip(tokens, targets)], dtype="int32")


def fuzzy(df: DataFrame, id_col: str, field: str, term_: str, edits: int = 2) -> DataFrame:
    """Documents with a token within ``edits`` of ``term_``, an adjacent swap counting one edit.

    Spark's Levenshtein distance (a swap costs two) bounds the answer: a token within
    ``edits`` swaps-aware edits is within ``2 * edits`` plain edits. Distinct tokens in
    that band are checked exactly in an Arrow-batched helper; ``best_distance`` is the
    least distance over the document's tokens.
    """
    target = term_.lower()
    toks = df.select(id_col, F.explode(F.array_distinct(text.tokens(F.col(field)))).alias("_tok"))
    lev = F.levenshtein(F.col("_tok"), F.lit(target), 2 * edits)
    cand = toks.where((F.abs(F.length("_tok") - len(target)) <= edits) & (lev >= 0))
    vocab = cand.select("_tok").distinct()
    scored = vocab.withColumn("_d", _osa_to(F.col("_tok"), F.lit(target))).where(F.col("_d") <= edits)
    best = cand.join(scored, "_tok").groupBy(id_col).agg(F.min("_d").alias("best_distance"))
    return df.join(best, id_col)


def top_terms(df: DataFrame, field: str, size: int = 10, count_col: str = "docs") -> DataFrame:
    """The ``size`` most common non-null values with counts, by count then value; ``rank`` from 1."""
    counts = df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(field).asc()).limit(size)
    from pyspark.sql import Window
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(field).asc()))
                          .cast("int")).select("rank", field, count_col)


def sort_by(df: DataFrame, field: str, id_col: str, descending: bool = True) -> DataFrame:
    """All documents ordered by ``field`` (missing last), ties by id, numbered by ``position``."""
    primary = F.col(field).desc_nulls_last() if descending else F.col(field).asc_nulls_last()
    return ordered.global_positions(df, [primary, F.col(id_col).asc()])


def page(df: DataFrame, order: list[Column], offset: int, size: int) -> DataFrame:
    """Rows ``offset`` to ``offset + size - 1`` of an ordering, with their zero-based ``position``.

    Only the first ``offset + size`` rows of each partition are kept before the merge.
    """
    top = df.orderBy(*order).limit(offset + size)
    from pyspark.sql import Window
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
    return numbered.where(F.col("position") >= offset)


def field_max(df: DataFrame, field: str) -> DataFrame:
    """Global maximum of a field and how many rows have a value."""
    return df.agg(F.max(field).alias(f"max_{field}"), F.count(field).alias("priced"))


def project(df: DataFrame, include: list[str] | None = None, exclude: list[str] = ()) -> DataFrame:
    """Keeps ``include`` fields (all when None) and drops ``exclude``; dotted names drop nested fields."""
    out = df.select(*include) if include else df
    for name in exclude:
        if "." in name:
            top, rest = name.split(".", 1)
            out = out.withColumn(top, F.col(top).dropFields(rest))
        else:
            out = out.drop(name)
    return out


def ranked(df: DataFrame, id_col: str, field: str, queries: Iterable[str], best: int = 10) -> DataFrame:
    """The ``best`` documents per query by BM25 relevance of ``field`` (k1 = 1.2, b = 0.75), ties by id.

    Only the query's own tokens leave the scan, so what is shuffled grows with the matches. The queries and what
    is known of their tokens are sent to the documents, never the other way round. Documents without any token
    count nowhere.
    """
    spark = df.sparkSession
    wanted = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(text.tokens(F.col("query")))).alias("token"))
    docs = df.select(id_col, field, text.tokens(F.col(field)).alias("_tokens")).withColumn("_size", F.size("_tokens")).where("_size > 0")
    totals = docs.agg(F.count("*").alias("_docs"), F.avg("_size").alias("_mean"))
    found = docs.select(id_col, field, "_size", F.explode("_tokens").alias("token")).join(F.broadcast(wanted.select("token").distinct()), "token") \
                .groupBy(id_col, field, "_size", "token").agg(F.count("*").alias("_f"))
    frequency = found.groupBy("token").agg(F.count("*").alias("_n"))
    rarity = F.log(1 + (F.col("_docs") - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    weight = rarity * 2.2 * F.col("_f") / (F.col("_f") + 1.2 * (0.25 + 0.75 * F.col("_size") / F.col("_mean")))
    # one row per token of the queries, and one row of totals
    scored = found.join(F.broadcast(frequency), "token").join(F.broadcast(totals)).join(F.broadcast(wanted), "token") \
                  .groupBy("query", id_col, field).agg(F.round(F.sum(weight), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), id_col))
    return scored.withColumn("rank", place).where(F.col("rank") <= best).select("query", "rank", id_col, field, "score")
