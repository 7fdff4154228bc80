"""Set-based changes to a document table: upsert, patch, delete, and a whole change log.

Each operator returns a new DataFrame; writing it to a new table version keeps the input
readable (Parquet has no in-place MERGE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.operators import ordered

FIELDS = ["title", "category", "price", "images"]
# Changes of one document are scanned in stretches of so many sequence numbers.
SCAN_CHANGES = 100_000


def distinct_changes(changes: DataFrame, seq: str = "change_seq") -> DataFrame:
    return changes.dropDuplicates([seq])


def upsert(base: DataFrame, changes: DataFrame, id_col: str = "product_id", seq: str = "change_seq",
           fields: list[str] = FIELDS) -> DataFrame:
    """Whole-document replace or insert; per id the change with the largest ``seq`` wins.

    Adds ``last_seq``, the applied change, null for untouched documents.
    """
    latest = changes.groupBy(id_col).agg(F.max_by(F.struct(*fields, F.col(seq).alias("last_seq")), seq).alias("_c"))
    joined = base.select(id_col, *fields).join(latest, id_col, "full_outer")
    has = F.col("_c").isNotNull()
    return joined.select(id_col, *[F.when(has, F.col("_c")[f]).otherwise(F.col(f)).alias(f) for f in fields],
                         F.col("_c.last_seq").alias("last_seq"))


def _field_updates(updates: DataFrame, id_col: str, seq: str, fields: list[str]) -> DataFrame:
    """Per id: for each field, the value of the last update that supplies it (as a struct,
    null when no update does), and the number of updates."""
    aggs = [F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains("supplied", f), F.col(seq))).alias(f"_u_{f}")
            for f in fields]
    return updates.groupBy(id_col).agg(*aggs, F.count("*").alias("updates"), F.max(seq).alias("_last_upd"))


def patch(base: DataFrame, updates: DataFrame, id_col: str = "product_id", seq: str = "change_seq",
          fields: list[str] = FIELDS) -> DataFrame:
    """Partial updates: fields named in ``supplied`` take the change's value, even null.

    Updates of ids absent from ``base`` change nothing (see :func:`unknown_ids`).
    """
    per_id = _field_updates(updates, id_col, seq, fields)
    joined = base.select(id_col, *fields).join(per_id, id_col, "left")
    cols = [F.when(F.col(f"_u_{f}").isNotNull(), F.col(f"_u_{f}.v")).otherwise(F.col(f)).alias(f) for f in fields]
    return joined.select(id_col, *cols, F.coalesce("updates", F.lit(0)).alias("updates"))


def unknown_ids(base: DataFrame, changes: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Distinct ids of changes that match no document."""
    return changes.select(id_col).distinct().join(base.select(id_col), id_col, "left_anti")


def delete_ids(base: DataFrame, ids: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Documents whose id is not listed; absent ids have no effect."""
    return base.join(ids.select(id_col).distinct(), id_col, "left_anti")


def delete_matching(base: DataFrame, field: str, values: list) -> DataFrame:
    """Documents whose field is not exactly one of ``values``; nulls are kept; no cap."""
    return base.where(~F.coalesce(F.col(field).isin(*values), F.lit(False)))


def apply_log(base: DataFrame, changes: DataFrame, id_col: str = "product_id", seq: str = "change_seq",
              fields: list[str] = FIELDS) -> DataFrame:
    """Applies a log of ``index``, ``update`` and ``delete`` changes in ``seq`` order.

    Per id, the last ``index`` or ``delete`` resets the document (to the change's fields,
    or to absent); updates after it patch it if it exists. Documents never reset start
    from ``base``. ``last_seq`` is the last change applied (updates to absent documents
    are not applied).
    """
    resets = changes.where(F.col("op").isin("index", "delete")).groupBy(id_col).agg(
        F.max_by(F.struct(F.col(seq).alias("seq"), F.col("op").alias("op"), *fields), seq).alias("_r"))
    ups = changes.where(F.col("op") == "update").join(resets, id_col, "left") \
                 .where(F.col("_r").isNull() | (F.col(seq) > F.col("_r.seq"))).drop("_r")
    per_id = _field_updates(ups, id_col, seq, fields)
    start = base.select(id_col, *fields, F.lit(True).alias("_in_base")).join(resets, id_col, "full_outer")
    start = start.join(per_id, id_col, "left")
    exists = F.when(F.col("_r").isNotNull(), F.col("_r.op") == "index").otherwise(F.coalesce("_in_base", F.lit(False)))
    start_val = {f: F.when(F.col("_r").isNotNull(), F.col("_r")[f]).otherwise(F.col(f)) for f in fields}
    cols = [F.when(F.col(f"_u_{f}").isNotNull(), F.col(f"_u_{f}.v")).otherwise(start_val[f]).alias(f) for f in fields]
    reset_seq = F.when(F.col("_r.op") == "index", F.col("_r.seq"))
    last = F.greatest(reset_seq, F.col("_last_upd"))
    return start.where(exists).select(id_col, *cols, last.alias("last_seq"))


def updates_to_absent(base: DataFrame, changes: DataFrame, id_col: str = "product_id",
                      seq: str = "change_seq") -> DataFrame:
    """Update changes that found no document when applied in ``seq`` order."""
    # a reset as one number, so that the largest so far is the last one: its place, and whether the document then exists
    reset = F.when(F.col("op").isin("index", "delete"), 2 * F.col(seq) + (F.col("op") == "index").cast("long"))
    keyed = ordered.with_key_and_bucket(changes.select(id_col, seq, "op"), [id_col], seq, SCAN_CHANGES)
    scanned = ordered.running(keyed, [seq], {"_reset": (reset, "max")}, inclusive=False, cut=False)
    updates = scanned.where(F.col("op") == "update").join(base.select(id_col, F.lit(True).alias("_in_base")), id_col, "left")
    exists = F.coalesce(F.col("_reset") % 2 == 1, F.col("_in_base"), F.lit(False))
    return updates.where(~exists).select(id_col, seq)


def document_states(base: DataFrame, changes: DataFrame, id_col: str = "product_id", seq: str = "change_seq",
                    fields: list[str] = FIELDS, at: str = "changed_at") -> DataFrame:
    """Every state that the documents went through while :func:`apply_log` applied the changes.

    ``from_seq`` is the change that made a state (null for ``base``), ``until_seq`` the one that ended it (null if
    it stands). Changes that alter no field make no new state. The log of a document is scanned in stretches, so
    one that changes all the time is spread over tasks.
    """
    columns = [id_col, seq, at, "op", "supplied", *fields]
    start = base.select(id_col, F.lit(-1).cast("long").alias(seq), F.lit(None).cast("timestamp").alias(at), F.lit("index").alias("op"),
                        F.array().cast("array<string>").alias("supplied"), *fields)
    log = start.unionByName(changes.select(*columns))
    reset = F.when(F.col("op").isin("index", "delete"), 2 * F.col(seq) + (F.col("op") == "index").cast("long"))
    # the last change that supplied a field has its value; an index supplies all
    given = {f"_{f}": (F.when((F.col("op") == "index") | ((F.col("op") == "update") & F.array_contains("supplied", f)),
                              F.struct(seq, F.col(f).alias("v"))), "max") for f in fields}
    keyed = ordered.with_key_and_bucket(log, [id_col], seq, SCAN_CHANGES)
    scanned = ordered.running(keyed, [seq], {"_reset": (reset, "max"), **given}, cut=False)
    exists = F.coalesce(F.pmod("_reset", F.lit(2)) == 1, F.lit(False))
    state = F.when(exists, F.struct(*[F.col(f"_{f}")["v"].alias(f) for f in fields]))
    states = scanned.select(id_col, seq, at, state.alias("state"), ordered.KEY, ordered.BUCKET)
    before = ordered.previous_rows(states, [seq], ["state"], 1)
    turns = before.where(~F.col("state").eqNullSafe(F.get("_prev", 0)["state"])).drop("_prev")
    # the next turn of a document is the one before it in descending order
    back = ordered.with_key_and_bucket(turns.withColumn("_back", -F.col(seq)), [id_col], "_back", SCAN_CHANGES)
    ended = ordered.previous_rows(back, ["_back"], [seq], 1).where(F.col("state").isNotNull())
    return ended.select(id_col, F.when(F.col(seq) >= 0, F.col(seq)).alias("from_seq"), F.get("_prev", 0)[seq].alias("until_seq"),
                        at, "state.*")


def as_of(states: DataFrame, seq: int) -> DataFrame:
    """The whole collection as it was after change ``seq``, from :func:`document_states`."""
    return states.where((F.col("from_seq").isNull() | (F.col("from_seq") <= seq))
                        & (F.col("until_seq").isNull() | (F.col("until_seq") > seq)))
