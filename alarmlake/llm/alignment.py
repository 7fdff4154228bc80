"""Which tokens of two tokenizers cover the same bytes of a text, and how often they do in a corpus.

Both sides encode the text behind one space: side A is byte-level BPE, side B a sentencepiece model that
adds the space itself. Within a batch of documents every token start finds the other side's token that
covers it by an as-of merge; both directions together give all overlapping pairs, and places where tokens
of both sides end cut a text into groups that stand for each other.

Special tokens are never used: their strings inside a text are plain text. A text has no tokens if it is
null or empty, or if the tokens of side B do not spell it, as where it normalizes characters.

A pair's count needs the whole corpus, and a document needs the counts of its pairs. Documents therefore
travel in blocks: a pair is joined with its count once for each block, with the documents that hold it.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alarmlake.llm.bpe import Codec
from alarmlake.llm.text import by_size, prepare_workers, quoted
from alarmlake.session import state_path

SEGMENT_CHARS = 100_000  # encoded in one call
_GAP = re.compile(r"(?<=\S) (?=\S)")
_NONE = np.zeros(0, np.int64)

LINKS = ("block long, doc int, n_a long, n_b long, n_groups long, n_links long, groups string, "
         "a int, b int, n long, docs array<int>, counts array<int>")


class Tokenizers:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = Codec(vocabulary).words
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = set(self.a._special_tokens.values())
        self.a_sizes = np.array([0 if i in special else len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # how a token is written, inside a group and at the end of its side
        ids = [range(len(self.a_sizes)), range(len(self.b_sizes))]
        self.written = np.array([b"%d" % i + sign for side, signs in zip(ids, (b",|", b",;"))
                                 for sign in (signs[:1], signs[1:]) for i in side], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of both sides; none if side B does not spell the text.

        A long text is encoded in parts that begin at a single space, where no token of either side spans.
        """
        a, b, start = [_NONE], [_NONE], 0
        while start < len(text):
            gap = _GAP.search(text, start + SEGMENT_CHARS)
            part = text[start:gap.start() if gap else len(text)]
            found = self.b.encode(part, num_threads=1)
            if b"".join(map(self.b_bytes.__getitem__, found)) != b" " + part.encode():
                return _NONE, _NONE
            a.append(self.a.encode_to_numpy(" " + part, disallowed_special=()).astype(np.int64))
            b.append(np.array(found, np.int64))
            start += len(part) + 1
        return np.concatenate(a), np.concatenate(b)


@cache
def _tokenizers(vocabulary: str, model: bytes) -> Tokenizers:
    return Tokenizers(vocabulary, model)


@dataclass
class Alignment:
    """The overlapping tokens of several texts. Links are pairs of places in the two token lists."""

    a: np.ndarray
    b: np.ndarray
    a_doc: np.ndarray
    b_doc: np.ndarray
    a_last: np.ndarray  # whether a group ends with the token
    b_last: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def align(texts: list[str | None], by: Tokenizers) -> Alignment:
    coded = [by.encode(t or "") for t in texts]
    a, b = (np.concatenate([_NONE, *[c[side] for c in coded]]) for side in (0, 1))
    a_doc, b_doc = (np.repeat(np.arange(len(texts)), [len(c[side]) for c in coded]) for side in (0, 1))
    # both sides spell the same bytes, so places may run on through all texts
    a_end, b_end = np.cumsum(by.a_sizes[a]), np.cumsum(by.b_sizes[b])
    a_start, b_start = a_end - by.a_sizes[a], b_end - by.b_sizes[b]
    left = pd.DataFrame({"doc": a_doc, "start": a_start, "a": np.arange(len(a))})
    right = pd.DataFrame({"doc": b_doc, "start": b_start, "b": np.arange(len(b))})
    over = pd.merge_asof(left, right, on="start", by="doc")["b"].to_numpy()
    inside = np.ones(len(b), bool)  # tokens of B that begin inside one of A; others are found already
    inside[over[b_start[over] == a_start]] = False
    under = pd.merge_asof(right[inside], left, on="start", by="doc")["a"].to_numpy()
    links = np.r_[np.arange(len(a)), under], np.r_[over, np.flatnonzero(inside)]
    return Alignment(a, b, a_doc, b_doc, _among(a_end, b_end), _among(b_end, a_end), links)


def _among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which values are among others; both ascend and end alike."""
    return others[np.searchsorted(others, values)] == values if len(others) else np.zeros(0, bool)


def write_groups(found: Alignment, by: Tokenizers, n: int) -> list[bytes]:
    """The groups of each of ``n`` texts, as ``a1,a2|b1;a3|b2,b3`` with the ids of both sides in order."""
    a_cuts, b_cuts = np.flatnonzero(found.a_last) + 1, np.flatnonzero(found.b_last) + 1
    a_group, b_group = np.cumsum(found.a_last) - found.a_last, np.cumsum(found.b_last) - found.b_last
    n_a, n_b = len(by.a_sizes), len(by.b_sizes)
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    codes[np.arange(len(found.a)) + np.r_[0, b_cuts][a_group]] = found.a + n_a * found.a_last
    codes[np.arange(len(found.b)) + a_cuts[b_group]] = 2 * n_a + found.b + n_b * found.b_last
    ends = np.cumsum(np.bincount(found.a_doc, minlength=n) + np.bincount(found.b_doc, minlength=n)).tolist()
    return [b"".join(by.written[codes[i:j]].tolist())[:-1] for i, j in zip([0, *ends], ends)]


def _link_rows(found: Alignment, by: Tokenizers, n: int) -> dict[str, pa.Array]:
    """A row for each linked pair of ids, with the documents that hold it and how often each does."""
    a, b = found.links
    keys = np.sort((found.a[a] * len(by.b_sizes) + found.b[b]) * n + found.a_doc[a])
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else _NONE
    counts, (pairs, docs) = np.diff(np.r_[first, len(keys)]), np.divmod(keys[first], n)
    start = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else _NONE
    edges = pa.array(np.r_[start, len(pairs)].astype(np.int32))
    a_ids, b_ids = np.divmod(pairs[start], len(by.b_sizes))
    return {"a": pa.array(a_ids.astype(np.int32)), "b": pa.array(b_ids.astype(np.int32)),
            "n": pa.array(np.diff(np.r_[first[start], len(keys)])),
            "docs": pa.ListArray.from_arrays(edges, pa.array(docs.astype(np.int32))),
            "counts": pa.ListArray.from_arrays(edges, pa.array(counts.astype(np.int32)))}


def load_tokenizers(spark: SparkSession, vocabulary: str, model: str) -> Broadcast:
    """A ``tokenizers`` JSON file (A) and a sentencepiece model (B), sent to all tasks (a few MB)."""
    with open(vocabulary, encoding="utf-8") as a, open(model, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_texts(docs: DataFrame, key: str, text: str, tokenizers: Broadcast) -> DataFrame:
    """Aligned documents and the links of their tokens, in blocks of documents.

    Rows of documents have ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` (see
    :func:`write_groups`, null without tokens), and a null ``a``. Rows of links have the ids ``a`` and
    ``b``, their number ``n`` in the block, and ``docs`` and ``counts``: how often each document has them.
    ``doc`` is a document's number in its ``block``; keys may be null or repeat.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(quoted(key).alias("key"), quoted(text).alias("text"))
    out = StructType([rows.schema["key"], *StructType.fromDDL(LINKS)])
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, block = _tokenizers(*tokenizers.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in by_size(batch["text"].to_pylist()):
                n, found = len(texts), align(texts, by)
                groups = pa.array([g or None for g in write_groups(found, by, n)], pa.binary()).cast(pa.string())
                numbers = {"n_a": found.a_doc, "n_b": found.b_doc, "n_groups": found.a_doc[found.a_last],
                           "n_links": found.a_doc[found.links[0]]}
                documents = {"key": batch["key"].slice(at, n), "doc": pa.array(np.arange(n, dtype=np.int32)), "groups": groups,
                             **{k: pa.array(np.bincount(v, minlength=n)) for k, v in numbers.items()}}
                for part in (documents, _link_rows(found, by, n)):
                    size = len(next(iter(part.values())))
                    part["block"] = pa.array(np.full(size, block))
                    yield pa.record_batch([part[f.name] if f.name in part else pa.nulls(size, f.type) for f in schema], schema=schema)
                at += n
                block += 1

    return rows.mapInArrow(run, out)


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often each pair of ids is linked in all documents, and whether no other
    id of side A is linked to this ``b`` more often."""
    counts = aligned.where(F.col("a").isNotNull()).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_documents(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of documents with ``n_best``, the number of their links that are the best of their ``b``,
    and ``count_sum``, the sum of the counts of their links."""
    links = aligned.where(F.col("a").isNotNull()).select("block", "a", "b", "docs", "counts").join(counts, ["a", "b"])
    each = links.select("block", "count", "best", F.arrays_zip("docs", "counts").alias("held")).repartition("block") \
                .select("block", "count", "best", F.inline("held"))
    sums = each.groupBy("block", F.col("docs").alias("doc")).agg(
        F.sum(F.when(F.col("best"), F.col("counts")).otherwise(0)).alias("n_best"),
        F.sum(F.col("counts") * F.col("count")).alias("count_sum"))
    documents = aligned.where(F.col("a").isNull()).drop("a", "b", "n", "docs", "counts")
    return documents.join(sums, ["block", "doc"], "left").drop("block", "doc").fillna(0, ["n_best", "count_sum"])


def written(aligned: DataFrame) -> DataFrame:
    """The same rows from a table in the shared checkpoint folder, for uses that read them more than once."""
    path = os.path.join(state_path(aligned.sparkSession, "alignments"), uuid.uuid4().hex)
    aligned.write.parquet(path)
    return aligned.sparkSession.read.parquet(path)


def read_groups(groups: Column) -> Column:
    """Written groups as an array of (a array<int>, b array<int>)."""
    side = lambda group, at: F.split(F.split(group, r"\|")[at], ",").cast("array<int>")
    return F.transform(F.split(groups, ";"), lambda g: F.struct(side(g, 0).alias("a"), side(g, 1).alias("b")))
