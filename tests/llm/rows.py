"""Small tables with odd rows for the tests of the text operators."""

from pyspark.sql import types as T

ODD_TEXTS = [None, "", " \n\t ", "!?", "é", "same words in this text", "same words in this text", "long " * 30_000, "　日本語。 \x00 á"]

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("score", T.StringType()),
    T.StructField("token_ids", T.StringType()), T.StructField("kept", T.StringType()), T.StructField("Expected_Grade", T.StringType()),
    T.StructField("a.b", T.StringType())])


def odd_documents(spark, texts=ODD_TEXTS):
    """The texts under ids from 0 on, one row without an id, and columns named like results."""
    rows = [(i if i else None, t, "mine", "mine", "mine", "mine", "dot") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
