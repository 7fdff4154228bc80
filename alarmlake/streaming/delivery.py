"""Delivery of notices through an outbox: each is sent until its receiver accepts it or it is given up.

Two growing tables hold all there is to know: the notices, and the outcome of every sending. What is still
to be sent follows from them, so delivery goes on where it stopped after any failure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.sources.tables import path_exists

# Receivers are called in Python workers; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENDING = "notice_id string, attempt int, accepted boolean"


class Receiver(Protocol):
    """Where notices go. It is copied to the executors, so it opens its connections there."""

    def send(self, notice_id: str, body: str, attempt: int) -> bool:
        """Sends a notice for the ``attempt``-th time and tells whether it was accepted."""

    def accepted(self, notice_ids: list[str]) -> set[str]:
        """Those of the notices that were accepted before.

        A task can fail after a notice was accepted and before this was written down. Only the receiver knows
        of it then, so it is asked before each sending.
        """


def _send_all(receiver: Receiver):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before = receiver.accepted(batch["notice_id"].tolist())
            batch["accepted"] = [notice in before or bool(receiver.send(notice, body, attempt)) for notice, body, attempt
                                 in zip(batch["notice_id"], batch["body"], batch["attempt"].tolist())]
            yield batch[["notice_id", "attempt", "accepted"]]

    return send


def delivery_state(spark: SparkSession, folder: str, most: int = 4) -> DataFrame:
    """All notices of an outbox with ``attempts``, the number of sendings, and ``status``: ``accepted``,
    ``given_up`` after ``most`` refusals, else ``waiting``."""
    notices = spark.read.parquet(folder + "/notices").dropDuplicates(["notice_id"])
    if path_exists(spark, folder + "/sendings"):
        sendings = spark.read.schema(SENDING).parquet(folder + "/sendings")
    else:
        sendings = spark.createDataFrame([], SENDING)
    outcome = sendings.groupBy("notice_id").agg(F.max("attempt").alias("attempts"), F.max("accepted").alias("_accepted"))
    status = F.when(F.col("_accepted"), "accepted").when(F.col("attempts") >= most, "given_up").otherwise("waiting")
    return notices.join(outcome, "notice_id", "left").withColumns(
        {"attempts": F.coalesce("attempts", F.lit(0)), "status": status}).drop("_accepted")


def deliver(notices: DataFrame, receiver: Receiver, folder: str, retries: int = 3, senders: int = 8) -> DataFrame:
    """Puts ``notices`` (``notice_id``, ``body`` and any other columns) into the outbox ``folder`` and sends
    all that wait there, refused ones again up to ``retries`` times. Returns :func:`delivery_state`.

    A notice whose id is in the outbox already is not taken again. ``senders`` tasks send at a time. One run at
    a time may use a folder, with speculative execution off. A refusal that is lost with its task is not counted.
    """
    spark = notices.sparkSession
    new = notices.dropDuplicates(["notice_id"])
    if path_exists(spark, folder + "/notices"):
        new = new.join(spark.read.parquet(folder + "/notices").select("notice_id"), "notice_id", "left_anti")
    new.write.mode("append").parquet(folder + "/notices")
    while True:
        state = delivery_state(spark, folder, retries + 1)
        waiting = state.where("status = 'waiting'").select("notice_id", "body", (F.col("attempts") + 1).alias("attempt"))
        if waiting.isEmpty():
            return state
        waiting.repartition(senders, "notice_id").mapInPandas(_send_all(receiver), SENDING) \
               .write.mode("append").parquet(folder + "/sendings")
