"""Quality rules: word and line counts, and bands of compression ratios.

How well a text compresses tells repetition from prose from noise. Zstandard ratios are taken over
the whole text and over fixed chunks of it, so that one bad stretch in a long text also shows, and
must lie within limits for texts of that length: short texts compress less, whatever they say. The fixed
limits only catch plain noise and repetition; closer ones for whole texts come from texts known to be sound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmlake.llm.text import attach, quoted, text_udf

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5  # words
CHUNK_BYTES = 8192

# Up to so many bytes, prose has a ratio between these limits. Below the first, text is random or
# encoded data; above the second it repeats itself.
BANDS = ((64, 0.0, 3.0), (256, 0.75, 2.5), (1024, 1.15, 3.0), (4096, 1.45, 3.5), (16384, 1.6, 4.5), (float("inf"), 1.6, 6.0))

# Limits learned from sound texts: all but one in a thousand at each end, with this room beyond them, for
# lengths of which so many sound texts are known.
ROOM = 1.05
LEAST_SOUND = 30

_RESULT = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                     ("n_repeat_words", pa.int64()), ("ratio", pa.float64()), ("least_chunk_ratio", pa.float64()),
                     ("largest_chunk_ratio", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")
_SPACES = b" \t\n\v\f\r"


def repeated_words(words: list[bytes]) -> int:
    """The words that lie in a window of five found twice or more in the text, first ones included."""
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    number: dict = {}
    if len(set(windows)) == len(windows):
        return 0
    ids = np.fromiter((number.setdefault(w, len(number)) for w in windows), np.int64, len(windows))
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, again, 1)
    np.add.at(marks, again + REPEAT_WINDOW, -1)
    return int((np.cumsum(marks) > 0).sum())


def within_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= ratio <= high


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """All results for one text, in the order of the result's fields."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, seen, doubled = len(words), set(), 0
    for line in raw.split(b"\n"):
        if line in seen:
            doubled += 1
        elif line.strip(_SPACES):
            seen.add(line)
    repeated = repeated_words(words)
    chars = len(text or "") - (len(raw) - len(raw.translate(None, _SPACES)))
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    starts = range(0, max(len(raw) - CHUNK_BYTES, 0) + 1, CHUNK_BYTES)  # the last chunk takes the rest
    parts = [raw[i : i + CHUNK_BYTES] if i != starts[-1] else raw[i:] for i in starts]
    ratios = [len(p) / len(compressor.compress(p)) for p in parts]
    whole = ratios[0] if len(parts) == 1 else len(raw) / len(compressor.compress(raw))
    kept = not failed and within_band(len(raw), whole) and all(within_band(len(p), r) for p, r in zip(parts, ratios))
    return (n, chars, len(raw.translate(None, _NOT_SYMBOLS)), doubled, repeated, whole, min(ratios), max(ratios), failed, kept)


def apply_rules(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the counts, the compression ratios, ``base_failed`` and ``kept`` for its column ``text``.

    Words are runs without ASCII white space. Null texts have none and fail. Columns of the same
    names are replaced; all rows and other columns stay.
    """
    def judged(texts: list[str | None]) -> dict:
        compressor = zstandard.ZstdCompressor(level=1)
        return dict(zip(_RESULT.names, zip(*(judge(t, compressor) for t in texts))))

    return attach(df, text_udf(judged, _RESULT)(quoted(text)), _RESULT.names)


def _length_class(n_bytes: Column) -> Column:
    """Lengths in steps of a factor of about 1.4; null for empty texts."""
    return F.floor(2 * F.log2(F.when(n_bytes > 0, n_bytes)))


def usual_ratios(sound: DataFrame) -> DataFrame:
    """The limits between which the ratios of sound texts lie, one row for each class of lengths.

    ``sound`` has ``n_bytes`` and the results of :func:`apply_rules`. Outer percentiles bound the ratios, as
    they stay in place when one text has very many copies.
    """
    ends = F.percentile_approx("ratio", [0.001, 0.999], 10_000)
    found = sound.where("NOT base_failed").groupBy(_length_class(F.col("n_bytes")).alias("length_class")).agg(
        ends.alias("ends"), F.count("*").alias("texts"))
    return found.where(F.col("texts") >= LEAST_SOUND).select(
        "length_class", (F.get("ends", 0) / ROOM).alias("lowest"), (F.get("ends", 1) * ROOM).alias("highest"))


def keep_usual(judged: DataFrame, limits: DataFrame) -> DataFrame:
    """``judged`` with ``kept`` false also where the ratio of the whole text is outside ``limits``.

    Lengths without limits keep their verdict. ``judged`` has ``n_bytes`` and the results of :func:`apply_rules`.
    """
    # at most two rows for each doubling of the length
    placed = judged.withColumn("length_class", _length_class(F.col("n_bytes"))).join(F.broadcast(limits), "length_class", "left")
    usual = F.coalesce(F.col("ratio").between(F.col("lowest"), F.col("highest")), F.lit(True))
    return placed.withColumn("kept", F.col("kept") & usual).select(*judged.columns)
