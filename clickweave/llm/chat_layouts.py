"""Turning chat records of many layouts into canonical turns, with built-in functions only.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each distinct fingerprint is
matched once with a declared ``Layout``, and a join on the fingerprint then tells every record which mapping to apply.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.frames import quoted_col
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize


@dataclass(frozen=True)
class TurnSpec:
    """One turn of a record, or one for ``each`` entry of an array, to which the other paths are then relative.

    Its text is that of the non-empty fields at ``texts``, with a blank line between them. A field may also be a list of
    parts that each have a ``text``. Its role is read from ``role_field`` or else is ``role``. An ``optional`` turn
    is left out if it has no text.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_field: str | None = None
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """The ``turns`` of the records that have all these ``paths``."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[TurnSpec, ...]


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)


def question_answer_layout(asked: str, answered: str, *details: str) -> Layout:
    """The layout of one question, with optional fields of ``details``, and its answer."""
    turns = (
        _SYSTEM_TURN,
        TurnSpec((asked, *details), "user"),
        TurnSpec((answered,), "assistant"),
    )
    return Layout(f"{asked}/{answered}", (asked, answered), turns)


def message_list_layout(array: str, role: str, text: str) -> Layout:
    """The layout of an array of messages."""
    turns = (_SYSTEM_TURN, TurnSpec((text,), role_field=role, each=array))
    return Layout(
        f"{array}[{role}/{text}]", (f"{array}[].{role}", f"{array}[].{text}"), turns
    )


def single_message_layout(role: str, text: str) -> Layout:
    """The layout of one message for each record."""
    return Layout(f"{role}/{text}", (role, text), (TurnSpec((text,), role_field=role),))


# Common layouts of public chat and instruction data. A record takes the first that fits it.
LAYOUTS = (
    single_message_layout("role", "text"),
    single_message_layout("role", "content"),
    message_list_layout("messages", "role", "content"),
    message_list_layout("conversation", "role", "content"),
    message_list_layout("conversations", "from", "value"),
    question_answer_layout("instruction", "output", "input"),
    question_answer_layout("instruction", "response", "context"),
    question_answer_layout("prompt", "completion"),
    question_answer_layout("prompt", "response"),
    question_answer_layout("prompt", "chosen"),
    question_answer_layout("question", "response"),
    question_answer_layout("question", "answer", "context"),
)

# Names that such data use for the three usual roles, in lower case.
ROLE_ALIASES = {
    "system": "system",
    "user": "user",
    "human": "user",
    "prompter": "user",
    "assistant": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


def build_record(rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The columns of a table that the layouts can use, as a record. For JSON text, use ``try_parse_json`` instead."""
    turns = [turn for layout in layouts for turn in layout.turns]
    paths = [
        path
        for turn in turns
        for path in (
            (turn.each,) if turn.each else (*turn.texts, turn.role_field or "")
        )
    ]
    wanted = {
        _split_path(path)[0]
        for path in [*paths, *(path for layout in layouts for path in layout.paths)]
    }
    return F.to_variant_object(
        F.struct(*(quoted_col(name) for name in rows.columns if name in wanted))
    )


def layout_catalog(
    rows: DataFrame, record: Column, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Each ``fingerprint`` with its ``paths``, its number of ``records``, and its ``layout`` or null if none fits."""
    counted = rows.groupBy(_field_paths(record, layouts).alias("paths")).agg(
        F.count("*").alias("records")
    )
    fits = (
        F.when(F.size(F.array_except(F.lit(list(each.paths)), "paths")) == 0, each.name)
        for each in layouts
    )
    return counted.select(
        F.xxhash64("paths").alias("fingerprint"), "*", F.coalesce(*fits).alias("layout")
    )


def normalize_turns(
    rows: DataFrame,
    record: Column,
    *,
    id_column: str = "conv_id",
    position_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    role_names: Mapping[str, str] = ROLE_ALIASES,
) -> DataFrame:
    """The turns of each record: its id and ``position``, then the turn's ``step`` in it, ``role`` and ``text``.

    Records with one id form a conversation in the order of ``position_column``. Roles in ``role_names`` are renamed,
    whatever their case, and others stay. A null role or text is empty, and long texts stay whole. Null ids and
    positions are kept, as are repeated rows. A record that is null or fits no layout has no turns; ``layout_catalog``
    counts those. Other columns and fields are ignored, and an empty table has no turns.
    """
    position = F.col(position_column) if position_column else F.lit(0)
    records = rows.select(
        F.col(id_column).alias("id"), position.alias("position"), record.alias("record")
    )
    record = F.col("record")
    catalog = materialize(
        layout_catalog(records, record, layouts).select("fingerprint", "layout")
    )
    fingerprint = F.xxhash64(_field_paths(record, layouts))
    matched = join_lookup(
        records.withColumn("fingerprint", fingerprint), catalog, "fingerprint"
    )

    mapped = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(_extract_turns(record, turn) for turn in layout.turns)),
        )
        for layout in layouts
    )
    turns = matched.select(
        "id", "position", F.posexplode(F.coalesce(*mapped)).alias("step", "turn")
    )
    given = F.col("turn.role")
    role = F.coalesce(
        *(F.when(F.lower(given) == name, usual) for name, usual in role_names.items()),
        given,
    )
    return turns.select(
        F.col("id").alias(id_column),
        "position",
        "step",
        role.alias("role"),
        "turn.text",
    )


def _split_path(path: str) -> list[str]:
    return re.split(r"[.\[]", path)


def _field_paths(record: Column, layouts: Sequence[Layout]) -> Column:
    """The sorted paths of a record's fields, null ones included, down to the depth that any layout asks about."""

    def below(value: Column, prefix: Column, depth: int) -> Column:
        def of_field(field: Column) -> Column:
            path = F.concat(prefix, field.key)
            if depth == 1:
                return F.array(path)
            entries = F.try_variant_get(field.value, "$", "array<variant>")
            inner = F.concat(path, F.when(entries.isNull(), ".").otherwise("[]."))
            nested = F.transform(
                F.coalesce(entries, F.array(field.value)),
                lambda part: below(part, inner, depth - 1),
            )
            return F.array_prepend(F.array_distinct(F.flatten(nested)), path)

        fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        return F.coalesce(F.flatten(F.transform(fields, of_field)), F.array())

    deepest = max(path.count(".") + 1 for layout in layouts for path in layout.paths)
    return F.sort_array(below(record, F.lit(""), deepest))


def _extract_turns(record: Column, turn: TurnSpec) -> Column:
    """What one declared turn makes of a record, as an array of roles and texts."""

    def read(source: Column) -> Column:
        role = (
            F.try_variant_get(source, f"$.{turn.role_field}", "string")
            if turn.role_field
            else F.lit(None)
        )
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_extract_text(source, path), F.lit("")) for path in turn.texts),
        )
        return F.struct(
            F.coalesce(role, F.lit(turn.role)).alias("role"), text.alias("text")
        )

    sources = (
        F.try_variant_get(record, f"$.{turn.each}", "array<variant>")
        if turn.each
        else F.array(record)
    )
    turns = F.transform(F.coalesce(sources, F.array()), read)
    return F.filter(turns, lambda found: found.text != "") if turn.optional else turns


def _extract_text(source: Column, path: str) -> Column:
    parts = F.try_variant_get(source, f"$.{path}", "array<struct<text: string>>")
    return F.coalesce(
        F.array_join(parts.text, "\n"), F.try_variant_get(source, f"$.{path}", "string")
    )
