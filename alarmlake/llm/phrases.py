"""Phrases whose words stand together more often than apart, counted over a whole corpus.

Texts are cut into overlapping chunks where a word's content says so, whatever stands around it, so that
repeated passages give the same chunks. The distinct chunks with their frequencies replace the corpus:
phrases are counted inside each chunk once and weighted by its frequency, and a phrase in the overlap of
two chunks belongs to the first.

Few phrases are frequent, and a frequent phrase has only frequent words and pairs. So hashes of words and
pairs are counted first; each block of chunks gets back those of its own that are frequent enough, and
only phrases made of them are counted as texts. Equal hashes can only add phrases to that count, so
results are exact, and nothing has to fit into one machine.

A text is lower-cased (A to Z); punctuation and line ends cut it into pieces, blanks and tabs cut these
into words. Null and empty texts have no words. Languages are counted apart.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.llm.text import by_size, mix, prepare_workers, quoted
from alarmlake.session import materialize, state_path

LONGEST = 4  # words of a phrase
CHUNK_WORDS = 32  # on average
BLOCK_BYTES = 4_000_000
# Of the corpus' chunks for each range of hashes that one task counts.
RANGE_BYTES = 16_000_000

# What ends a word inside a chunk: the next word follows in the same piece, or in another one, or it
# follows and belongs to the next chunk too, or the chunk ends.
NEXT, BREAK, SHARED, END = b" \n\r\v"

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[9] = NEXT
_CLEAN[[*b".,;:!?\n\v\f\r"]] = BREAK
_BYTE_NUMBERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def chunks_of(texts: list[str | None]) -> list[bytes]:
    """The overlapping chunks of the texts. A chunk begins at the first word of a text and wherever the
    sum of a word's bytes, each replaced by a fixed random number, is divisible by CHUNK_WORDS."""
    raw = "\n".join(t or "" for t in texts).encode() + b"\n"
    chars = _CLEAN[np.frombuffer(raw, np.uint8)]
    inside = np.r_[False, (chars != NEXT) & (chars != BREAK)]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return []
    breaks = np.cumsum(chars == BREAK)
    piece = breaks[starts]
    letters = chars[inside[1:]]
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    first_of_text = np.zeros(len(starts) + 1, bool)
    sizes = np.fromiter((len((t or "").encode()) + 1 for t in texts), np.int64, len(texts))
    first_of_text[np.searchsorted(starts, np.cumsum(sizes) - sizes)] = True
    sums = mix(np.add.reduceat(_BYTE_NUMBERS[letters], firsts))
    begins = np.flatnonzero((sums % np.uint64(CHUNK_WORDS) == 0) | first_of_text[:-1])

    # the words with one sign between them; `at` is where each begins, with the end of all at last
    at = np.r_[firsts + np.arange(len(firsts)), len(letters) + len(firsts)]
    joined = np.r_[piece[1:] == piece[:-1], False]
    laid = np.empty(at[-1], np.uint8)
    signs = np.zeros(at[-1], bool)
    signs[at[1:] - 1] = True
    laid[signs], laid[~signs] = np.where(joined, NEXT, BREAK), letters
    # up to three more words of the same piece are shared with the next chunk
    reach = np.r_[begins[1:], len(starts)]
    stop = reach.copy()
    for _ in range(LONGEST - 1):
        stop += (joined[stop - 1]) & (stop < len(starts))
    text = laid.tobytes()
    return [text[a:b - 1] + (b"\r" + text[b:c - 1] if c > b else b"") + b"\v"
            for a, b, c in zip(at[begins].tolist(), at[reach].tolist(), at[stop].tolist())]


class Block:
    """The words of distinct chunks of one language, and how often each occurs in the corpus."""

    def __init__(self, lang: str, text: bytes, counts: np.ndarray):
        self.text = text
        chars = np.frombuffer(text, np.uint8)
        signs = (chars == NEXT) | (chars == BREAK) | (chars == SHARED) | (chars == END)
        self.ends = np.flatnonzero(signs)
        self.starts = np.r_[0, self.ends[:-1] + 1]
        after = chars[self.ends]
        self.joined = (after == NEXT) | (after == SHARED)
        chunk = np.cumsum(after == END) - (after == END)
        shares = np.cumsum(after == SHARED) - (after == SHARED)
        first = np.flatnonzero(np.r_[True, after[:-1] == END])
        self.weights = np.where(shares > shares[first][chunk], 0, counts[chunk])  # a shared word counts in its own chunk
        offsets = np.r_[0, np.cumsum(self.ends - self.starts)].astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(self.ends), [None, pa.py_buffer(offsets), pa.py_buffer(chars[~signs])])
        coded = words.dictionary_encode()
        self.codes = coded.indices.to_numpy().astype(np.int64)
        seed = xxhash.xxh32_intdigest(lang.encode())
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in coded.dictionary.to_pylist()), np.uint64)
        self.words = hashes[self.codes]
        self.pairs = mix(self.words[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[1:])

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of the words and pairs in ascending order, and how often each occurs.

        Pairs of shared words count in their own chunk, here 0 times. They are listed all the same, because
        the block needs to know whether they are frequent: its phrases may end in them.
        """
        pairs = self.joined[:-1]
        found = np.r_[self.words[self.weights > 0], self.pairs[pairs]]
        return summed(found, np.r_[self.weights[self.weights > 0], self.weights[:-1][pairs]])

    def phrases(self, frequent: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """For each length, the phrases whose words and pairs have frequent hashes, and their counts."""
        if not len(frequent):
            return
        frequent = np.sort(frequent)

        def known(hashes: np.ndarray) -> np.ndarray:
            return frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes

        linked = np.r_[known(self.pairs) & self.joined[:-1], False]
        at = np.flatnonzero(known(self.words))
        same = self.codes.copy()  # equal for equal phrases of the present length
        for n in range(1, LONGEST + 1):
            if n > 1:
                at = at[linked[at + n - 2]]
                _, same[at] = np.unique(same[at] << 32 | self.codes[at + n - 1], return_inverse=True)
            own = at[self.weights[at] > 0]
            if not len(own):
                continue
            _, first, place = np.unique(same[own], return_index=True, return_inverse=True)
            first = own[first]
            texts = [self.text[a:b].replace(b"\r", b" ") for a, b in zip(self.starts[first].tolist(), self.ends[first + n - 1].tolist())]
            counts = np.zeros(len(first), np.int64)
            np.add.at(counts, place, self.weights[own])
            yield texts, counts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = batch["lang"].to_pylist(), batch["text"]
        for lang in dict.fromkeys(langs):
            for some in by_size(texts.filter(pa.array([x == lang for x in langs])).to_pylist()):
                found = chunks_of(some)
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "chunk": pa.array(found, pa.binary())})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about BLOCK_BYTES, each with chunks of one language."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def blocks() -> Iterator[pa.RecordBatch]:
        nonlocal number
        table = pa.Table.from_batches(held)
        for lang in table["lang"].unique().to_pylist():
            own = table.filter(pa.compute.equal(table["lang"], lang))
            text, counts = b"".join(own["chunk"].to_pylist()), own["count"].to_numpy()
            words = int(Block(lang, text, counts).weights.sum())
            yield pa.record_batch({"block": pa.array([number], pa.int64()), "lang": pa.array([lang], pa.string()),
                                   "text": pa.array([zstandard.compress(text)], pa.binary()), "size": pa.array([len(text)], pa.int64()), "counts": pa.array([counts], pa.list_(pa.int64())),
                                   "words": pa.array([words], pa.int64())})
            number += 1

    for batch in batches:
        held.append(batch)
        size += batch["chunk"].nbytes
        if size >= BLOCK_BYTES:
            yield from blocks()
            held, size = [], 0
    if size:
        yield from blocks()


def _block(row: dict) -> Block:
    return Block(row["lang"], zstandard.decompress(row["text"]), np.array(row["counts"], np.int64))


def _spread_hashes(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                hashes, counts = _block(one).hashes()
                edges = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x.view(np.int64))) for x in (hashes, counts)]
                yield pa.record_batch({
                    "bucket": pa.array(np.arange(1 << bits)), "block": pa.array(np.full(1 << bits, one["block"])),
                    "hashes": lists[0], "counts": lists[1]}).filter(pa.array(np.diff(edges) > 0))
    return run


def _frequent_hashes(least: int):
    def run(table: pa.Table) -> pa.Table:
        """Of the hashes in one range, those that all blocks together hold often enough, by block."""
        table = table.combine_chunks()
        hashes = table["hashes"].combine_chunks()
        values = hashes.flatten().to_numpy().view(np.uint64)
        keys, counts = summed(values, table["counts"].combine_chunks().flatten().to_numpy())
        keys = keys[counts >= least]
        kept = np.zeros(len(values), bool)
        if len(keys):
            kept = keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values
        edges = np.r_[0, np.cumsum(kept)][np.r_[0, np.cumsum(hashes.value_lengths().to_numpy())]].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(values[kept].view(np.int64)))
        return pa.table({"block": table["block"], "hashes": lists}).filter(pa.array(np.diff(edges) > 0))
    return run


def _count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1).to_pylist()[0]
            frequent = np.concatenate([np.array(x, np.int64) for x in one["frequent"]]).view(np.uint64)
            for phrases, counts in _block(one).phrases(frequent):
                yield pa.record_batch({"lang": pa.array([one["lang"]] * len(phrases), pa.string()),
                                       "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "f": pa.array(counts)})


def parse_corpus(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The distinct chunks of all texts in blocks: (block, lang, text, size, counts, words), written to the
    shared checkpoint folder. ``text`` is compressed and has ``size`` bytes; ``words`` is the number of
    words of the corpus that the block stands for."""
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.coalesce(quoted(lang), F.lit("und")).alias("lang"), quoted(text).alias("text"))
    chunks = rows.mapInArrow(_cut, "lang string, chunk binary").groupBy("lang", "chunk").count()
    path = os.path.join(state_path(spark, "phrases"), uuid.uuid4().hex)
    chunks.mapInArrow(_pack, "block long, lang string, text binary, size long, counts array<long>, words long").write.parquet(path)
    return spark.read.parquet(path)


def count_phrases(blocks: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, f): phrases of one to LONGEST words that occur at least ``least`` times."""
    bits = max(1, ((blocks.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES).bit_length())
    hashes = blocks.select("block", "lang", "text", "counts").mapInArrow(
        _spread_hashes(bits), "bucket long, block long, hashes array<long>, counts array<long>")
    frequent = hashes.groupBy("bucket").applyInArrow(_frequent_hashes(least), "block long, hashes array<long>")
    wanted = frequent.groupBy("block").agg(F.collect_list("hashes").alias("frequent"))
    found = blocks.join(wanted, "block").select("lang", "text", "counts", "frequent").mapInArrow(
        _count_phrases, "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _part(words: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def score_phrases(counts: DataFrame, share: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases with two words or more.

    A phrase that occurs ``a`` times is cut where its two parts, occurring ``l`` and ``r`` times, hold
    together least; its score is 2,000,000 a / (l + r), rounded down. Phrases inside a longer one that has
    at least ``share`` percent of their occurrences are left out. ``counts`` must hold all their parts.
    """
    words = F.split("phrase", " ")
    rows = counts.select("lang", "phrase", "f", words.alias("words")).where(F.size("words") > 1)
    n = F.size("words")
    cuts = rows.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), n - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    scored = cuts.withColumn("score", F.expr("(cast(a as decimal(19,0)) * 2000000) div (cast(l as decimal(19,0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = rows.where(n > 2).select("lang", "f", "words", F.explode(F.sequence(F.lit(2), n - 1)).alias("n"))
    inner = inner.select("lang", "f", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("at"))
    around = inner.groupBy("lang", _part(F.col("words"), F.col("at"), F.col("n")).alias("phrase")).agg(F.max("f").alias("longer"))
    whole = best.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * share))
    return whole.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, text: str, lang: str, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score), n being its words."""
    blocks = parse_corpus(docs, text, lang)
    scored = score_phrases(materialize(count_phrases(blocks, least)))
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # the best of each part of a language first, so that no task orders all its phrases
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = few.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
