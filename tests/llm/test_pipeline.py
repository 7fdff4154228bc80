import os

import corpus_pipeline
from alarmlake.llm import queries
from tests.llm.rows import odd_documents


def test_stages_keep_rows_and_columns_in_order(spark, root):
    before = {r.doc_id for r in spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id").collect()}
    coded = corpus_pipeline.run(spark, root)
    ids = [r.doc_id for r in coded.select("doc_id").collect()]
    assert len(set(ids)) == len(ids) and 0.4 * len(before) < len(ids) < len(before)
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, root).collect()}
    assert leaks and not leaks & set(ids)


def test_every_stage_takes_odd_and_empty_tables(spark, root):
    for documents in (odd_documents(spark), odd_documents(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, documents, root)
            assert found.count() <= documents.count()
            assert name == "token ids" or found.columns == documents.columns
