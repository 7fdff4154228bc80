"""Byte-level BPE: whole texts to token ids and back, long texts in parallel pieces.

The vocabulary is a ``tokenizers`` JSON file; results equal those of that library without added
special tokens, truncation or padding (a special token's own string in a text gives its id).

Most texts are encoded in one call. A longer text is cut into pieces that are encoded in parallel
tasks. Between two words a cut changes nothing. Text without such a place (one unbroken run of
letters, say) is cut into halves again and again; neighbouring halves are then joined by encoding a
window around the joint, grown until its first and last tokens are those the two sides have.
"""

from __future__ import annotations

import json
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from alarmlake.llm.text import attach, quoted, prepare_workers, text_udf

# The byte-level split rule: contractions, words, numbers, other signs, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
LEAF_CHARS = 65_536

# What a piece of a long text is: whole words, the start of one run, or more of that run.
WORDS, RUN, MORE = 0, 1, 2
_GAP = re.compile(r"(?<=\S) (?=\S)")
_SPLITTER = ByteLevel(add_prefix_space=False)

_IDS = pa.schema([("token_ids", pa.list_(pa.int32()))])
_TEXT = pa.schema([("text", pa.string())])


class Codec:
    """Encodes and decodes with the vocabulary in the text of a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_letters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.run = tiktoken.Encoding("run", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> list[int]:
        return self.words.encode(text, allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self.words.decode(ids)

    def pieces(self, text: str, leaf: int) -> list[tuple[int, str]]:
        """The text in pieces of about ``leaf`` characters, each marked WORDS, RUN or MORE."""
        found, start = [], 0
        while start < len(text):
            gap = _GAP.search(text, start + leaf)
            stop = gap.start() if gap else len(text)
            if stop - start <= 2 * leaf:
                found.append((WORDS, text[start:stop]))
            else:
                found += self._unspaced(text[start:stop], leaf)
            start = stop
        return found

    def _unspaced(self, text: str, leaf: int) -> list[tuple[int, str]]:
        """Pieces of a stretch with few spaces: whole words where they fit, halves of longer ones."""
        found, held = [], []
        size = 0
        for part in self.specials.split(text) if self.specials else [text]:
            special = part in self.special
            for a, b in [(0, len(part))] if special else [s for _, s in _SPLITTER.pre_tokenize_str(part)]:
                long = b - a > leaf and not special
                if long or size >= leaf:
                    # white space at the end of a piece would be split otherwise than inside a text
                    blanks = []
                    while held and held[-1].isspace():
                        blanks.append((RUN, held.pop()))
                    found += [(WORDS, "".join(held))] * bool(held) + blanks[::-1]
                    held, size = [], 0
                if long:
                    found += halves(part[a:b], leaf)
                else:
                    held.append(part[a:b])
                    size += b - a
        return found + [(WORDS, "".join(held))] * bool(held)

    def encode_piece(self, kind: int, text: str) -> list[int]:
        return self.encode(text) if kind == WORDS else self.run.encode_ordinary(text)

    def assemble(self, parts: list[tuple[int, list[int]]]) -> list[int]:
        """The encoding of a text from those of its pieces, in order."""
        ids, run = [], []
        for kind, found in parts:
            if kind != MORE and run:
                ids += self.join_all(run)
                run = []
            run.append(found)
        return ids + (self.join_all(run) if run else [])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring parts of one run, from those of the parts."""
        width = 4
        while True:
            tail, head = left[-width:], right[:width]
            whole = len(tail) == len(left) and len(head) == len(right)
            try:
                window = self.run.encode_ordinary(self.run.decode_bytes(tail + head).decode())
            except UnicodeDecodeError:  # the window begins or ends inside a character
                window = None
            if window is not None and (whole or (
                    (len(tail) == len(left) or window[:2] == tail[:2])
                    and (len(head) == len(right) or window[-2:] == head[-2:]))):
                return left[: len(left) - len(tail)] + window + right[len(head):]
            width *= 2

    def join_all(self, parts: list[list[int]]) -> list[int]:
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle]), self.join_all(parts[middle:]))


def halves(run: str, leaf: int) -> list[tuple[int, str]]:
    """A run cut into halves until each has at most ``leaf`` characters."""
    if len(run) <= leaf:
        return [(RUN, run)]
    middle = len(run) // 2
    return halves(run[:middle], leaf) + [(MORE, text) for _, text in halves(run[middle:], leaf)]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable bytes stand for themselves."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file of the machine that starts the job, sent to all tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, text: str, vocabulary: Broadcast, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``df`` with ``token_ids``, the token ids of its column ``text``.

    Null and empty texts have no ids. Longer texts than ``leaf_chars`` are encoded in pieces by many
    tasks, repeated ones once. Other columns stay; one named ``token_ids`` is replaced.
    """
    prepare_workers(df.sparkSession)
    encode = text_udf(lambda texts: {"token_ids": [_codec(vocabulary.value).encode(t or "") for t in texts]}, _IDS)
    long = F.length(quoted(text)) > leaf_chars
    short_rows = attach(df.where(~F.coalesce(long, F.lit(False))), encode(quoted(text)), ["token_ids"])

    key = F.sha2(quoted(text).cast("binary"), 256)
    texts = df.where(long).groupBy(key.alias("key")).agg(F.first(quoted(text)).alias("text"))

    piece_type = pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<kind int, text string>>")
    def cut(batch: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([[{"kind": k, "text": p} for k, p in codec.pieces(t.as_py(), leaf_chars)] for t in batch],
                        piece_type)

    @F.arrow_udf("array<int>")
    def encode_piece(kinds: pa.Array, parts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([codec.encode_piece(k, t) for k, t in zip(kinds.to_pylist(), parts.to_pylist())],
                        pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def assemble(rows: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([codec.assemble([(p["kind"], p["ids"]) for p in row.as_py()]) for row in rows],
                        pa.list_(pa.int32()))

    pieces = (texts.select("key", F.posexplode(cut("text")).alias("at", "piece"))
              .select("key", "at", "piece.kind", "piece.text").repartition("key", "at"))
    encoded = (pieces.select("key", "at", "kind", encode_piece("kind", "text").alias("ids"))
               .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "kind", "ids"))).alias("parts"))
               .select(F.col("key").alias("__key"), assemble("parts").alias("token_ids")))
    kept = [quoted(c) for c in df.columns if c.lower() != "token_ids"]
    long_rows = (df.where(long).select(*kept, key.alias("__key")).join(encoded, "__key")
                 .select(*kept, "token_ids"))
    return short_rows.unionByName(long_rows)


def decode_tokens(df: DataFrame, ids: str, vocabulary: Broadcast, out: str = "decoded") -> DataFrame:
    """``df`` with the text of the token ids in column ``ids``; null ids give an empty text."""
    decode = text_udf(lambda rows: {"text": [_codec(vocabulary.value).decode(r or []) for r in rows]}, _TEXT)
    prepare_workers(df.sparkSession)
    return df.withColumn(out, decode(quoted(ids))["text"])
