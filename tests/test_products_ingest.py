import json

from alarmlake.operators import documents
from alarmlake.plans import products
from alarmlake.sources.tables import read_table
from tests import models
from tests.conftest import assert_same, rows_of


def test_match_title_search(spark, root):
    assert_same(products.match_title_search(spark, root), models.match_title(rows_of(root, "product_docs"), "Max 耳机"))


def test_highlight_title_matches(spark, root):
    expected = models.highlight_titles(rows_of(root, "product_docs"), "pro max", "<em>", "</em>")
    assert_same(products.highlight_title_matches(spark, root), expected)


def test_fuzzy_title_search(spark, root):
    assert_same(products.fuzzy_title_search(spark, root), models.fuzzy(rows_of(root, "product_docs"), "phone", 2))


def test_ranked_search_sends_queries_to_the_documents(spark, root):
    """Never the documents to all tasks, however small their files look."""
    plan = products.ranked_title_search(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan


def test_bool_filter_products(spark, root):
    assert_same(products.bool_filter_products(spark, root), models.bool_filter(rows_of(root, "product_docs")))


def test_apply_product_changes(spark, root):
    expected = models.apply_log(rows_of(root, "product_docs"), rows_of(root, "doc_changes"))
    assert_same(products.apply_product_changes(spark, root), expected)


def test_change_reports(spark, root):
    docs, changes = rows_of(root, "product_docs"), models.distinct_by(rows_of(root, "doc_changes"), "change_seq")
    known = {d["product_id"] for d in docs}
    want = {c["product_id"] for c in changes if c["op"] == "update"} - known
    assert {r.product_id for r in products.unknown_update_ids(spark, root).collect()} == want
    present = set(known)
    absent = []
    for c in sorted(changes, key=lambda c: c["change_seq"]):
        if c["op"] == "index":
            present.add(c["product_id"])
        elif c["op"] == "delete":
            present.discard(c["product_id"])
        elif c["product_id"] not in present:
            absent.append((c["product_id"], c["change_seq"]))
    got = sorted((r.product_id, r.change_seq) for r in products.updates_to_absent_products(spark, root).collect())
    assert got == sorted(absent)


def test_collection_admin_round_trip(spark, root):
    docs = rows_of(root, "product_docs")
    got = products.collection_admin(spark, root).collect()
    assert [(r.col_name, r.data_type) for r in got] == [
        ("product_id", "bigint"), ("title", "string"), ("category", "string"), ("price", "double"),
        ("images", "string"), ("version", "bigint")]
    assert {r.docs for r in got} == {len(docs)}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("product_docs_admin_")]


def test_document_history(spark, root):
    """Any state of the collection can be read from the history, as applying the log up to there gives it."""
    docs, changes = rows_of(root, "product_docs"), rows_of(root, "doc_changes")
    docs = models.distinct_by(docs, "product_id")
    states = documents.document_states(spark.createDataFrame(docs, read_table(spark, root, "product_docs").schema),
                                       documents.distinct_changes(read_table(spark, root, "doc_changes"))).persist()
    seqs = sorted(c["change_seq"] for c in changes)
    for seq in (seqs[0] - 1, seqs[len(seqs) // 3], seqs[-1]):
        want = models.apply_log(docs, [c for c in changes if c["change_seq"] <= seq])
        assert_same(documents.as_of(states, seq).select("product_id", *models.FIELDS), [
            {k: r[k] for k in ("product_id", *models.FIELDS)} for r in want])
    # neighbouring states differ
    rows = {(r["product_id"], r["from_seq"]): r for r in states.collect()}
    assert len(rows) == states.count()
    for r in rows.values():
        after = rows.get((r["product_id"], r["until_seq"])) if r["until_seq"] is not None else None
        assert after is None or [r[f] for f in models.FIELDS] != [after[f] for f in models.FIELDS]
