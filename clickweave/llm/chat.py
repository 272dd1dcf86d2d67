"""Formatting canonical turns as training text with a loss mask, and reading it back, with built-in functions only."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.sequences import slice_by_range


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``start``, its role, ``separator``, its text and ``end``.

    These markers and the ``reserved`` strings are control strings. Within a role or text, the first character of one
    becomes an entity such as ``&#60;``, and so does an ampersand that could be taken for the start of an entity.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        controls = self._controls()
        openers = {control[:1] for control in controls}
        overlapping = any(
            len(control) < 2 or openers & set(f"{control[1:]}#;0123456789")
            for control in controls
        )
        if overlapping or sum(
            one.startswith(other) for one in controls for other in controls
        ) > len(controls):
            raise ValueError(
                "control strings must open with a sign that none holds later, and none may begin another"
            )

    def escape(self, text: Column) -> Column:
        return reduce(
            lambda result, pair: F.replace(result, *pair), self._escapes(), text
        )

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda result, pair: F.replace(result, *pair[::-1]),
            self._escapes()[::-1],
            text,
        )

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation."""

        def read(turn: Column) -> Column:
            body = F.substring_index(
                F.substring_index(turn, self.separator, -1), self.end, 1
            )
            role = F.substring_index(turn, self.separator, 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.start)), ""), read
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """The texts under the loss mask, unescaped."""

        def masked(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: data.substr(span.start + 1, span.length).cast("string"),
            )

        # As a lambda's argument the text is copied once, rather than once for every span.
        return F.transform(
            F.transform(F.array(formatted.cast("binary")), masked)[0],
            lambda text: self.unescape(text),
        )

    def _controls(self) -> tuple[str, ...]:
        return "&#", self.start, self.separator, self.end, *self.reserved

    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}"))
            for control in self._controls()
        ]


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_role: str = "assistant",
    id_column: str = "conv_id",
) -> DataFrame:
    """Each of the ``canonical_turns`` as its id, its ``formatted`` text, its byte ``offset`` and its ``loss_span``.

    The span is the ``start`` and ``length`` in bytes of the turn's escaped text within its conversation, and null
    unless the turn has ``loss_role``. Turns go by position, null last, then by step, role and text. Turns without an id
    are one conversation, and a null role or text is empty. No row grows with its conversation, and a long
    conversation is spread over many tasks.
    """
    sliced = slice_by_range(
        _escape_turns(turns, template, loss_role, id_column), ["id"], *_turn_order()
    )
    return _format_with_offsets(
        sliced.running_total("stop", F.col("size")), template, id_column
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_role: str = "assistant",
    id_column: str = "conv_id",
) -> DataFrame:
    """Each conversation's id, whole ``formatted`` text and ``loss_spans``, as ``format_turns`` defines them.

    A conversation is one row, so it must fit in memory. For longer ones, write the rows of ``format_turns`` instead.
    """
    # The turns have to meet in one row anyway, so a plain window shares the aggregation's shuffle.
    so_far = (
        Window.partitionBy("id")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    escaped = _escape_turns(turns, template, loss_role, id_column)
    placed = _format_with_offsets(
        escaped.withColumn("stop", F.sum("size").over(so_far)), template, id_column
    )
    ordered = F.sort_array(F.collect_list(F.struct("offset", "formatted")))
    return placed.groupBy(id_column).agg(
        F.array_join(ordered.formatted, "").alias("formatted"),
        F.sort_array(F.collect_list("loss_span")).alias("loss_spans"),
    )


def summarize_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, to compare them with their source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line break. ``loss_chars`` and ``loss_sha256``
    cover the unescaped texts under the loss mask, with nothing between them.
    """
    text = F.col("formatted")
    read = formatted.select(
        id_column,
        template.read_turns(text).alias("turns"),
        F.array_join(template.read_masked(text, F.col("loss_spans")), "").alias(
            "masked"
        ),
        F.length(text).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return read.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("position"), "step", "head", "body"]


def _escape_turns(
    turns: DataFrame, template: ChatTemplate, loss_role: str, id_column: str
) -> DataFrame:
    """Each turn as its ``head`` of markers and role, its escaped ``body``, and its whole ``size`` in bytes."""
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    return turns.select(
        F.col(id_column).alias("id"),
        "position",
        "step",
        (F.col("role") == loss_role).alias("learned"),
        F.concat(F.lit(template.start), role, F.lit(template.separator)).alias("head"),
        text.alias("body"),
    ).withColumn(
        "size",
        F.octet_length("head") + F.octet_length("body") + len(template.end.encode()),
    )


def _format_with_offsets(
    escaped: DataFrame, template: ChatTemplate, id_column: str
) -> DataFrame:
    """The rows of ``format_turns``, from escaped turns that know the byte at which they ``stop``."""
    offset = F.col("stop") - F.col("size")
    span = F.struct(
        (offset + F.octet_length("head")).alias("start"),
        F.octet_length("body").alias("length"),
    )
    return escaped.select(
        F.col("id").alias(id_column),
        offset.alias("offset"),
        F.concat("head", "body", F.lit(template.end)).alias("formatted"),
        F.when(F.col("learned"), span).alias("loss_span"),
    )
