"""Alerts are delivered through an outbox, also after failures, and no accepted one is sent again."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from alarmlake.streaming import delivery


class Mailbox:
    """Writes down each sending; refuses notices whose body says so and fails once after ``fail_after`` sendings."""

    def __init__(self, folder, fail_after=None):
        self.folder, self.fail_after = folder, fail_after

    def send(self, notice_id, body, attempt):
        refusals = int(body)
        path = os.path.join(self.folder, f"{notice_id}.{attempt}.{'yes' if attempt > refusals else 'no'}")
        with open(path, "x"):  # fails if the same sending comes again
            pass
        if self.fail_after and len(os.listdir(self.folder)) >= self.fail_after:
            raise ConnectionError("made up for the test")
        return attempt > refusals

    def accepted(self, notice_ids):
        return {i for i in notice_ids if any(n.startswith(i + ".") and n.endswith("yes") for n in os.listdir(self.folder))}


def test_accepted_notices_are_not_repeated_after_a_failure(spark):
    box, outbox = tempfile.mkdtemp(prefix="alarmlake-box-"), tempfile.mkdtemp(prefix="alarmlake-outbox-")
    notices = spark.range(40).select(F.concat(F.lit("n"), "id").alias("notice_id"), F.lit("0").alias("body"))
    with pytest.raises(Exception, match="made up for the test"):
        delivery.deliver(notices, Mailbox(box, fail_after=15), outbox, senders=2)
    sent = set(os.listdir(box))
    assert 15 <= len(sent) < 40
    state = delivery.deliver(notices, Mailbox(box), outbox, senders=2)  # a second sending of any notice would fail
    assert len(os.listdir(box)) == 40
    assert {(r["attempts"], r["status"]) for r in state.collect()} == {(1, "accepted")}


def test_refused_notices_are_sent_again_until_given_up(spark):
    box, outbox = tempfile.mkdtemp(prefix="alarmlake-box-"), tempfile.mkdtemp(prefix="alarmlake-outbox-")
    notices = spark.range(6).select(F.col("id").cast("string").alias("notice_id"), F.col("id").cast("string").alias("body"))
    delivery.deliver(notices.where("id < 3"), Mailbox(box), outbox)
    state = delivery.deliver(notices.union(notices), Mailbox(box), outbox)  # earlier ones are in the outbox already
    assert sorted((r["notice_id"], r["attempts"], r["status"]) for r in state.collect()) == [
        ("0", 1, "accepted"), ("1", 2, "accepted"), ("2", 3, "accepted"), ("3", 4, "accepted"), ("4", 4, "given_up"), ("5", 4, "given_up")]
