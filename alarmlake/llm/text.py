"""Vectorized text helpers and DataFrame plumbing shared by the text operators."""

from __future__ import annotations

import tempfile
import unicodedata
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from alarmlake.session import materialize

# Rows of text sent to a Python worker at once. Texts can hold megabytes, so batches of the
# default 10,000 rows would not fit an executor.
ROWS_PER_BATCH = 1000

# Characters of text handled at once, whatever the number and length of the texts.
CHARS_AT_ONCE = 1_000_000

_BLOCK = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0..n and those of its inverse modulo 2^64, kept between calls."""
    if len(_POWERS.get("up", ())) <= n:
        size = max(_BLOCK + 1, 1 << (n + 1).bit_length())
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def _letters_table() -> np.ndarray:
    """True for code points below U+3100 that belong to words: letters, marks and digits."""
    table = np.zeros(0x3101, bool)
    for c in range(0x3100):
        table[c] = chr(c).isalnum() or 0x300 <= c < 0x370
    table[0x3100] = True  # stands for every later code point
    return table


# Scripts written without spaces, such as Thai, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = ((0xE00, 0xEFF), (0xF00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1980, 0x19DF), (0x1A20, 0x1AAF),
             (0x1B00, 0x1B7F), (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
             (0xA980, 0xA9DF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))


@cache
def _units_table() -> np.ndarray:
    """For each code point 1 if it belongs to words, 2 if it is a word of its own, else 0."""
    table = np.zeros(0x110000, np.uint8)
    table[:0x3100] = _letters_table()[:0x3100]
    for c in range(0x3100, 0x40000):  # later ones are no letters
        table[c] = 1 if chr(c).isalnum() else 2 * (unicodedata.category(chr(c)) == "So")  # pictures
    for first, last in _UNSPACED:
        for c in range(first, last + 1):
            table[c] = 2 * (unicodedata.category(chr(c))[0] in "LMN")
    return table


@dataclass
class Words:
    """The words of several texts: hashes, first and end character, and each text's word range."""

    chars: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


def split_words(texts: list[str | None], unspaced: bool = False) -> Words:
    """Lower-cased runs of letters and digits, hashed to 64 bits; null texts have no words.

    With ``unspaced``, each character of a script written without spaces is a word; else their runs are.
    """
    parts = [(t or "").lower() for t in texts]
    chars = code_points("\n".join(parts) + "\n")
    ends_of_text = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    if unspaced:
        units = np.r_[np.uint8(0), _units_table()[chars]]
        changes = (units[1:] != units[:-1]) | (units[1:] == 2)
        starts, ends = np.flatnonzero(changes & (units[1:] > 0)), np.flatnonzero(changes & (units[:-1] > 0))
    else:
        inside = _letters_table()[np.minimum(chars, 0x3100)]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.r_[0, edges]
        starts, ends = edges[::2], edges[1::2]
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):  # in blocks, so that tables and sums stay small for any text
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        part = chars[first : ends[to - 1]].astype(np.uint64) + np.uint64(1)
        up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        hashes[at:to] = mix((sums[ends[at:to] - first] - sums[starts[at:to] - first]) * down[starts[at:to] - first])
        at = to
    return Words(chars, hashes, starts, ends, np.r_[0, np.searchsorted(starts, ends_of_text)])


def by_size(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about CHARS_AT_ONCE characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def text_udf(score: Callable[[list], dict[str, list | np.ndarray]], schema: pa.Schema) -> Callable[[Column], Column]:
    """A column function from texts to a struct, computed on Arrow batches.

    ``score`` gets a list of texts (nulls included) and returns one sequence per field.
    """
    prepare_workers(SparkSession.active())  # a function only knows the packages sent before it is made

    @F.arrow_udf(from_arrow_schema(schema))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array([], pa.struct(list(schema)))]
            for texts in by_size(batch.to_pylist()):
                found = score(texts)
                parts.append(pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in schema], fields=list(schema)))
            yield pa.concat_arrays(parts)

    return run


def quoted(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


_SHIPPED: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers, and keeps their Arrow batches small.

    The package is sent once per application, so jobs need no ``--py-files`` for it.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))
    context, package = spark.sparkContext, Path(__file__).parents[1]
    if context.applicationId not in _SHIPPED and package.is_dir():
        _SHIPPED.add(context.applicationId)
        archive = Path(tempfile.mkdtemp()) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(package.rglob("*.py")):
                out.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))


def attach(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of the struct ``result`` as columns; columns of the same name give way."""
    prepare_workers(df.sparkSession)
    taken = {f.lower() for f in fields}
    kept = [quoted(c) for c in df.columns if c.lower() not in taken]
    whole = df.select(*kept, result.alias("__result"))
    return whole.select(*kept, *[F.col(f"__result.`{f}`").alias(f) for f in fields])


def labelled_sample(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the key.

    Labels are counted over all rows; the choice then is a filter, so nothing is sorted or
    moved. Rows without a label are left out. Meant for labels with few distinct values.
    """
    counts = df.where(quoted(label).isNotNull()).groupBy(quoted(label).alias("label")).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(quoted(label) == F.lit(row["label"]), F.lit(per_label / row["count"])).otherwise(share)
    unit = F.pmod(F.xxhash64(quoted(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return df.where(unit < share)


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list[tuple[str, int]]:
    """(text, label) of a bounded sample of labelled documents, in a fixed order.

    The sampled labels are few by construction, so they are what a join sends to the documents.
    """
    chosen = materialize(labelled_sample(labels.select("doc_id", label).distinct(), "doc_id", label, per_label))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r[label]))
    return [(r["text"], r[label]) for r in rows]
