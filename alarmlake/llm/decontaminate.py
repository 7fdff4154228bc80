"""Finds benchmark items inside documents, exact or edited.

An item and a passage are compared by the number of changed, added and missing words. To find
passages without comparing everything, an item that may have k edits is cut into k + 1 pieces. Each
edit touches one piece at most, so every passage within the limit holds some piece unchanged, and
none is missed. Equal pieces give candidates. Those whose surroundings hold too few of the item's
words are dropped, since that many edits are over the limit, and the exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlake.llm.text import Words, attach, mix, quoted, split_words, text_udf

# A match may differ from the item in this share of its words.
MAX_EDITS = 0.2

# Words of a piece that are looked up; longer pieces are known by their first words.
PIECE_WORDS = 8
# Candidates, and words around them, that are looked at together.
PAIRS_AT_ONCE, WORDS_AT_ONCE = 1 << 16, 1 << 21

# The benchmark is searched in blocks of about this many characters, each sent to all tasks.
BLOCK_CHARS = 8_000_000

_LEAKS = "__leaks"
_FOUND_TYPE = pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32()), ("first_word", pa.int32())]))


def piece_keys(hashes: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """A key for each run of ``size`` words."""
    keys = np.uint64(size)
    for step in range(size):
        keys = mix(keys * np.uint64(31) + hashes[step:][starts])
    return keys


def known_bits(keys: np.ndarray) -> np.ndarray:
    """A table for a quick no: whether any key has these last bits."""
    table = np.zeros(1 << int(16 * len(keys)).bit_length(), bool)
    table[last_bits(keys, table)] = True
    return table


def last_bits(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(len(table) - 1)).astype(np.int64)


@dataclass
class Table:
    """Keys of all pieces of one size, sorted, with each key's item and word offset."""

    size: int
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(position in ``keys``, entry) of all equal keys, in parts of bounded size."""
        likely = np.flatnonzero(self.seen.take(last_bits(keys, self.seen)))
        first = np.searchsorted(self.keys, keys[likely])
        count = np.searchsorted(self.keys, keys[likely], "right") - first
        ends = np.cumsum(count)
        for at in range(0, int(count.sum()), PAIRS_AT_ONCE):
            pair = np.arange(at, min(at + PAIRS_AT_ONCE, ends[-1]))
            key = np.searchsorted(ends, pair, "right")
            yield likely[key], first[key] + pair - (ends[key] - count[key])


class BenchmarkIndex:
    """The searchable form of some benchmark texts."""

    def __init__(self, texts: list[str | None], max_edits: float = MAX_EDITS):
        if not 0 <= max_edits < 1:
            raise ValueError(f"max_edits must be at least 0 and under 1, not {max_edits}")
        words = split_words(texts, unspaced=True)
        self.items = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.lengths = np.diff(words.bounds)
        self.limits = (max_edits * self.lengths).astype(np.int64)
        self.members = known_bits(self._member_keys(np.repeat(np.arange(len(texts)), self.lengths), words.hashes))
        sizes = np.minimum(self.lengths // (self.limits + 1), PIECE_WORDS)
        self.tables = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            chosen = np.flatnonzero(sizes == size)
            pieces = self.limits[chosen] + 1
            items = np.repeat(chosen, pieces)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            offsets = number * self.lengths[items] // (self.limits[items] + 1)
            keys = piece_keys(words.hashes, words.bounds[items] + offsets, size)
            order = np.argsort(keys, kind="stable")
            self.tables.append(Table(size, keys[order], items[order], offsets[order], known_bits(keys)))

    @staticmethod
    def _member_keys(items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes + items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text its items, each with its fewest edits and where that passage begins."""
        words = split_words(texts, unspaced=True)
        best: list[dict] = [{} for _ in texts]
        candidates = self._candidates(words)
        for text, item, begin in candidates:
            if item in best[text]:
                continue
            low, high, pattern = words.bounds[text], words.bounds[text + 1], self.items[item]
            if low <= begin and np.array_equal(words.hashes[begin : min(high, begin + len(pattern))], pattern):
                best[text].setdefault(item, (0, begin))
        for text, item, begin in candidates:
            low, high, pattern = words.bounds[text], words.bounds[text + 1], self.items[item]
            limit = int(self.limits[item])
            known = best[text].get(item, (limit + 1, begin))
            if known[0] and limit:
                part = words.hashes[max(low, begin - limit) : min(high, begin + len(pattern) + limit)]
                edits = fewest_edits(pattern.tolist(), part.tolist())
                if edits < known[0]:
                    best[text][item] = (edits, max(low, begin))
        return [[{"item": i, "edits": e, "first_word": int(b - words.bounds[t])} for i, (e, b) in sorted(found.items())]
                for t, found in enumerate(best)]

    def _candidates(self, words: Words) -> list[tuple[int, int, int]]:
        """Distinct (text, item, word where the item would begin)."""
        found = []
        for table in self.tables:
            last = len(words.hashes) - table.size + 1
            for at in range(0, last, 1 << 15):
                keys = piece_keys(words.hashes, slice(at, min(last, at + (1 << 15))), table.size)
                for position, entry in table.find(keys):
                    text = np.searchsorted(words.bounds, at + position, "right") - 1
                    rows = np.column_stack([text, table.items[entry], at + position - table.offsets[entry]])
                    found.append(rows[self._near(words.hashes, rows[:, 1], rows[:, 2])])
        return np.unique(np.concatenate(found), axis=0).tolist() if found else []

    def _near(self, hashes: np.ndarray, items: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Whether the words around each place can hold the item: all but the limit must be words of it."""
        limits, near = self.limits[items], np.empty(len(items), bool)
        widths = self.lengths[items] + 2 * limits
        ends, at = np.cumsum(widths), 0
        while at < len(items):
            before = ends[at] - widths[at]
            to = max(at + 1, int(np.searchsorted(ends, before + WORDS_AT_ONCE, "right")))
            width, first = widths[at:to], ends[at:to] - widths[at:to] - before
            place = np.arange(width.sum()) + np.repeat(begins[at:to] - limits[at:to] - first, width)
            keys = self._member_keys(np.repeat(items[at:to], width), hashes.take(place, mode="clip"))
            member = self.members.take(last_bits(keys, self.members)) & (place >= 0) & (place < len(hashes))
            near[at:to] = np.add.reduceat(member, first, dtype=np.int64) >= (self.lengths - self.limits)[items[at:to]]
            at = to
        return near


def fewest_edits(pattern: list, words: list) -> int:
    """The edit distance of ``pattern`` to the part of ``words`` nearest to it.

    All rows of the distance table advance at once, as bits of whole numbers.
    """
    places: dict = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    n = len(pattern)
    full, top = (1 << n) - 1, 1 << (n - 1)
    more, less, distance = full, 0, n
    least = n
    for word in words:
        same = places.get(word, 0)
        across = same | less
        down = (((same & more) + more) ^ more) | same
        up, fall = less | (full & ~(down | more)), more & down
        distance += bool(up & top) - bool(fall & top)
        up, fall = up << 1, fall << 1
        more, less = (fall | (full & ~(across | up))) & full, up & across & full
        least = min(least, distance)
    return least


def find_leaks(df: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
               max_edits: float = MAX_EDITS) -> DataFrame:
    """The rows of ``df`` that hold a benchmark item, once per item, with item_id, edits and first_word.

    A passage matches if at most ``max_edits`` of the item's words are changed, added or missing;
    case, punctuation and white space do not count. ``edits`` is the fewest such words of any
    passage, ``first_word`` about where that passage begins. In scripts written without spaces each
    character counts as a word. Short items, by default those under five words, match only unchanged;
    an everyday phrase among them is found wherever it is used. Texts without words hold nothing.
    Equal items are all reported. Columns of ``df`` named like those of the result are replaced.
    Documents are read once per block of the benchmark.
    """
    kept = [quoted(c) for c in df.columns if c.lower() not in ("item_id", "edits", "first_word")]
    found = []
    for index, ids in _blocks(df, benchmark, item_id, item_text, max_edits):
        leaks = (_searched(df, text, index).where(F.size(_LEAKS) > 0).select(*kept, F.explode(_LEAKS).alias("__leak")))
        found.append(leaks.join(F.broadcast(ids), F.col("__leak.item") == F.col("__item"))  # no longer than its block
                     .select(*kept, F.col("__id").alias("item_id"), "__leak.edits", "__leak.first_word"))
    return reduce(DataFrame.unionByName, found)


def drop_leaks(df: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
               max_edits: float = MAX_EDITS) -> DataFrame:
    """The rows of ``df`` that hold no benchmark item, by the rules of ``find_leaks``."""
    for index, _ in _blocks(df, benchmark, item_id, item_text, max_edits):
        df = _searched(df, text, index).where(F.size(_LEAKS) == 0).drop(_LEAKS)
    return df


def _searched(df: DataFrame, text: str, index: Broadcast) -> DataFrame:
    search = text_udf(lambda part: {_LEAKS: index.value.search(part)}, pa.schema([(_LEAKS, _FOUND_TYPE)]))
    return attach(df, search(quoted(text)), [_LEAKS])


def _blocks(df: DataFrame, benchmark: DataFrame, item_id: str, item_text: str,
            max_edits: float) -> list[tuple[Broadcast, DataFrame]]:
    """The benchmark in blocks of bounded size: a searchable index, and the ids by item number."""
    spark = df.sparkSession
    items = benchmark.select(quoted(item_id).alias("id"), quoted(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    n, found = 1 + size // BLOCK_CHARS, []
    id_type = T.StructType([T.StructField("__item", T.IntegerType()), T.StructField("__id", items.schema["id"].dataType)])
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([r["text"] for r in rows], max_edits))
        found.append((index, spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], id_type)))
    return found
