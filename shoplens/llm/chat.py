"""Chat records of many layouts, turned into one training format."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
_SCALARS = r": (?:STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|VOID|DECIMAL\([0-9,]+\))"


@dataclass(frozen=True)
class Layout:
    """How records of one shape become turns.

    ``shape`` lists a record's nested fields as ``shape_of`` gives them.  ``turns`` names the
    role and the path of each turn, in order; a turn of several paths joins their texts by a blank line,
    without empty ones.  Or ``list_path`` is a list of turns and ``turns`` holds the fields of its role and
    its text; ``roles`` then gives other names of a role and the role.
    """

    shape: str
    turns: tuple[tuple[str, ...], ...]
    list_path: str | None = None
    roles: tuple[tuple[str, str], ...] = ()


# Layouts of public instruction and chat sets.
LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", (("role", "content"),), "$.messages"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", (("from", "value"),), "$.conversations",
           (("human", "user"), ("gpt", "assistant"))),
    Layout("OBJECT<completion, prompt>", (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("OBJECT<instruction, output>", (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("OBJECT<input, instruction, output>",
           (("user", "$.instruction", "$.input"), ("assistant", "$.output"))),
    Layout("OBJECT<instruction, output, system>",
           (("system", "$.system"), ("user", "$.instruction"), ("assistant", "$.output"))),
)

TURN_START, TURN_END = "### ", "</turn>\n"


def shape_of(record: Column, names: tuple[str, ...] = ()) -> Column:
    """Nested field paths of a variant, sorted by name, without the types of their values.

    Given ``names``, plain values under other names (ids, scores, licences) are left out.
    """
    shape = F.regexp_replace(F.schema_of_variant(record), _SCALARS, "")
    if not names:
        return shape
    known = "|".join(re.escape(name) for name in names)
    others = F.regexp_replace(shape, rf"(?<=OBJECT<|, )(?!(?:{known})[,>])(?:`[^`]*`|[^<>,:` ]+)(?=[,>])", "")
    return F.regexp_replace(F.regexp_replace(others, r"(?:, )+(?=[,>])", ""), r"<(?:, )+", "<")


def fingerprint(shape: Column) -> Column:
    return F.xxhash64(shape)


def _renamed(roles: Column):
    return lambda turn: F.struct(F.coalesce(roles[turn["role"]], turn["role"]).alias("role"), turn["text"].alias("text"))


def _text_at(record: Column, paths: list[str]) -> Column:
    texts = [F.variant_get(record, path, "string") for path in paths]
    return texts[0] if len(texts) == 1 else F.concat_ws("\n\n", *[F.nullif(text, F.lit("")) for text in texts])


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of a record by the mapping its fingerprint selects; null for an unknown layout.

    Plain values that no layout names do not count, so a record may have an id or a source beside its turns.
    """
    names = sorted({name for layout in layouts for name in re.findall(r"\w+(?=[,>:])", layout.shape)})
    found = fingerprint(shape_of(record, tuple(names)))
    chosen = F.lit(None).cast(TURNS)
    for layout in layouts:
        if layout.list_path:
            fields = ",".join(f"`{name}`:string" for name in layout.turns[0])
            turns = F.variant_get(record, layout.list_path, f"array<struct<{fields}>>").cast(TURNS)
            if layout.roles:
                roles = F.create_map(*[F.lit(name) for pair in layout.roles for name in pair])
                turns = F.transform(turns, _renamed(roles))
        else:
            turns = F.array(*[F.struct(F.lit(role).alias("role"), _text_at(record, paths).alias("text"))
                              for role, *paths in layout.turns])
        chosen = F.when(found == fingerprint(F.lit(layout.shape)), turns).otherwise(chosen)
    return chosen


def escape(text: Column) -> Column:
    """Write control strings so that they mark nothing: a backslash and a letter stand for each."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("###"), F.lit("\\h")),
                     F.lit("</turn>"), F.lit("\\t"))


def _swap(mark: str, string: str):
    return lambda part: F.replace(part, F.lit(mark), F.lit(string))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given: what lies between doubled backslashes holds only other marks."""
    plain = F.split(text, r"\\\\", -1)
    for mark, string in (("\\h", "###"), ("\\t", "</turn>"), ("\\l", "\n")):
        plain = F.transform(plain, _swap(mark, string))
    return F.array_join(plain, "\\")


def format_chats(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to records given as JSON text.

    ``formatted`` holds each turn as ``### role``, a line feed, the escaped text and
    ``</turn>``.  ``loss_spans`` are the character ranges (start, length) of the assistant's
    texts, the parts to learn from.  A null role or text counts as empty.  A null or broken record,
    or one of an unknown layout, has null in both columns, so it can be found and mapped.
    """
    turns = F.transform(canonical_turns(F.try_parse_json(record_col), layouts), lambda t: F.struct(
        F.replace(escape(F.coalesce(t["role"], F.lit(""))), F.lit("\n"), F.lit("\\l")).alias("role"),
        escape(F.coalesce(t["text"], F.lit(""))).alias("text")))
    rows = records.withColumn("_turns", turns)
    whole = F.array_join(F.transform("_turns", lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")
    spans = "array<struct<start:int,length:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(TURN_START) + 1
        span = F.array(F.struct(start.alias("start"), F.length(turn["text"]).alias("length")))
        return F.struct((start + F.length(turn["text"]) + len(TURN_END)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).cast(spans).alias("spans"))

    return (rows.withColumn("formatted", whole)
            .withColumn("loss_spans", F.aggregate("_turns", begin, step, lambda s: s["spans"])).drop("_turns"))


def read_turns(formatted: Column) -> Column:
    """Turns (role and text) of a formatted chat, as they were before."""
    marked = F.filter(F.split(formatted, TURN_END, -1), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN_START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
