"""Chat records of different layouts, brought to one form and written for training.

Records are JSON objects. Their layout is recognised by a fingerprint, a hash of all nested field
paths, which selects a declarative mapping to canonical turns (role, text). A template then writes
the turns as one text with a mask over what the model shall learn, and the text can be read back.
Everything here is an expression of built-in functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmlake.llm.text import quoted

TURNS = "array<struct<role: string, text: string>>"

# Strict JSON, with texts as long as a column can hold. The reader's own limit is 20 million characters.
JSON = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A text in JSON that is a field name (group 1), or a value between its quotes (groups 2 and 3).
_CHARS = r'(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+'
_NAME_OR_VALUE = rf'("{_CHARS}"\s*+:)|("){_CHARS}(")'
# A variant holds 128 MB; outlines of up to so many characters always fit.
SURELY_FITS = 1 << 24


@dataclass(frozen=True)
class Single:
    """A turn from single fields, joined by an empty line where they are not empty."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        return set(self.fields)

    def schema(self) -> str:
        return ", ".join(f"`{f}` string" for f in self.fields)

    def turns(self, values: Column) -> Column:
        parts = F.array(*[F.coalesce(values[f], F.lit("")) for f in self.fields])
        text = F.array_join(F.filter(parts, lambda p: p != ""), "\n\n")
        return F.array(F.struct(F.lit(self.role).alias("role"), text.alias("text")))


@dataclass(frozen=True)
class Several:
    """Turns from a list of objects; ``names`` translates its role names."""

    field: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        return {self.field, f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"}

    def schema(self) -> str:
        return f"`{self.field}` array<struct<`{self.role}`: string, `{self.text}`: string>>"

    def turns(self, values: Column) -> Column:
        def turn(row: Column) -> Column:
            role = F.coalesce(row[self.role], F.lit(""))
            named = role
            for theirs, ours in self.names:
                named = F.when(role == theirs, ours).otherwise(named)
            return F.struct(named.alias("role"), F.coalesce(row[self.text], F.lit("")).alias("text"))

        return F.coalesce(F.transform(values[self.field], turn), F.array().cast(TURNS))


# One mapping per layout: its parts in the order of the turns they give.
LAYOUTS: tuple[tuple[Single | Several, ...], ...] = (
    (Several("messages", "role", "content"),),
    (Several("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),),
    (Single("user", ("prompt",)), Single("assistant", ("completion",))),
    (Single("user", ("prompt",)), Single("assistant", ("response",))),
    (Single("system", ("system",)), Single("user", ("prompt",)), Single("assistant", ("response",))),
    (Single("user", ("instruction",)), Single("assistant", ("output",))),
    (Single("user", ("instruction", "input")), Single("assistant", ("output",))),
)

# Begins and ends a turn; the role stands on the first line.
BEGIN, END = "<|turn|>", "<|end|>\n"
# Strings that steer this template or other usual ones. In texts their first character is written as a
# numbered reference, so that no text can begin or end a turn.
CONTROL = ("<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")


def _field(record: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(record, path, kind)


def fingerprint(paths: set[str]) -> str:
    """The fingerprint of a layout with these field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def record_fingerprint(record: Column) -> Column:
    """The same for a parsed record: all paths of its fields, those in lists of objects included."""
    keys = F.coalesce(F.map_keys(_field(record, "$", "map<string, variant>")), F.array().cast("array<string>"))

    def below(key: Column) -> Column:
        rows = F.try_variant_get(F.element_at(_field(record, "$", "map<string, variant>"), key), "$", "array<map<string, variant>>")
        inner = F.flatten(F.transform(rows, F.map_keys))
        return F.coalesce(F.transform(F.array_distinct(inner), lambda k: F.concat(key, F.lit("[]."), k)), F.array().cast("array<string>"))

    paths = F.array_sort(F.concat(keys, F.flatten(F.transform(keys, below))))
    return F.sha2(F.array_join(paths, "\n"), 256)


def outline(record: Column) -> Column:
    """A JSON text as a variant with all its fields but empty texts, so that long texts fit; null if it is not JSON.

    Only well-formed texts are emptied, so others still show. An outline too large for a variant raises an error.
    """
    short = F.regexp_replace(record, F.lit(_NAME_OR_VALUE), F.lit("$1$2$3"))
    return F.when(F.length(short) > SURELY_FITS, F.parse_json(short)).otherwise(F.try_parse_json(short))


def canonical_turns(df: DataFrame, record: str) -> DataFrame:
    """``df`` with ``layout``, the fingerprint of its JSON column ``record``, and its canonical ``turns``.

    Null fields count as empty. ``turns`` is null where the record is null, not a JSON object, or of a
    layout without a mapping; its fingerprint then says which mapping is missing.
    """
    parsed = df.withColumn("__outline", outline(quoted(record)))
    known = parsed.withColumn("layout", record_fingerprint(F.col("__outline")))
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        values = F.from_json(quoted(record), ", ".join(part.schema() for part in layout), JSON)
        found = F.transform(F.array(values), lambda v: F.concat(*[part.turns(v) for part in layout]))[0]  # reads once
        turns = F.when(F.col("layout") == fingerprint(set().union(*[part.paths() for part in layout])), found).otherwise(turns)
    return known.withColumn("turns", turns).drop("__outline")


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back exactly."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    for first in sorted({control[0] for control in CONTROL} | {"\n"}):
        text = F.replace(text, F.lit(f"&#{ord(first)};"), F.lit(first))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_turns(df: DataFrame, turns: str = "turns") -> DataFrame:
    """``df`` with ``formatted``, the turns as one text, and ``loss_spans``, where assistant texts lie in it.

    Spans are (start, length) in characters, the first one at 0. Null turns give null.
    """
    def written(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("&#10;"))
        return F.struct(F.concat(F.lit(BEGIN), role, F.lit("\n")).alias("head"), escape(turn["text"]).alias("text"),
                        (turn["role"] == "assistant").alias("learned"))

    def advance(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        return F.struct((start + F.length(turn["text"]) + len(END)).alias("at"),
                        F.when(turn["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    parts = df.withColumn("__parts", F.transform(quoted(turns), written))
    return (parts.withColumn("formatted", F.array_join(F.transform("__parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("__parts", none, advance, lambda state: state["spans"])).drop("__parts"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.split(formatted, r"\Q" + END.strip() + r"\E\n")

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        return F.struct(unescape(F.substring(part, F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1)).alias("role"),
                        unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask of a formatted text, in order."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def formatted_chats(records: DataFrame, key: str = "conv_id", record: str = "record") -> DataFrame:
    """Formats chat records, reads the result back, and returns counts and digests of what it holds.

    A record that cannot be mapped has nulls, which shows it; none is left out.
    """
    done = format_turns(canonical_turns(records.select(quoted(key).alias("conv_id"), quoted(record).alias("record")), "record"))
    read = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
