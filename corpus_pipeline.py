"""From raw documents to token ids: quality, toxicity, near duplicates, benchmark leaks, encoding.

Each stage is a function (spark, docs, root) and returns the documents it keeps, with the columns it
was given; the last one returns token ids. ``root`` is the folder of the label and benchmark tables.
Null and empty texts pass through any stage that has nothing against them; rows without a doc_id stay.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.llm import bpe, decontaminate, quality, queries, simhash, toxicity
from alarmlake.llm.text import quoted
from alarmlake.session import state_path
from alarmlake.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The documents as (text, whole row), so that no column clashes with a stage's results."""
    return docs.select("text", F.struct(*[quoted(c) for c in docs.columns]).alias("row"))


def keep_sound(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that probably miss the lowest sound quality grade."""
    model = queries.quality_model(docs, read_table(spark, root, "labels"))
    graded = quality.grade_texts(_packed(docs), "text", model)
    return graded.where(F.col("tail_probability") >= queries.LEAST_QUALITY).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are probably toxic."""
    model = queries.toxicity_model(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(_packed(docs), "text", model).where(F.col("score") < queries.TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps of each group of near duplicates the document with the smallest id."""
    return simhash.keep_one(docs, "doc_id", "text")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = bpe.encode_texts(docs, "text", vocabulary)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_sound),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage reads it."""
    folder = state_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
