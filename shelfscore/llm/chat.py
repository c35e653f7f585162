"""Format conversations as training text with a loss mask, using only native Spark expressions.

Every special token starts with ``<|``. In roles and texts, a backslash is inserted after each ``<``
followed by ``|`` or a backslash. This escaping is lossless and prevents special token injection.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from shelfscore.functions.logic import column, let
from shelfscore.llm.rows import text_or_empty
from shelfscore.llm.spans import SPANS_SCHEMA

LINE_BREAK_IN_ROLE = "<|line_break|>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, ``after_role``, the texts joined by ``separator``, then ``end``."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>\n"

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if not all(
            marker.startswith("<|") for marker in markers
        ) or not self.after_role.startswith(("<|", "\n")):
            raise ValueError(
                "Markers must start with '<|'; after_role may also start with a line break."
            )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Render rows of ``turn``, ``role`` and ``text`` as training text using the chat template.

    Returns the id column, ``segment``, ``text``, ``loss_spans`` and ``n_messages``. Consecutive turns
    with the same role are merged into one message. ``loss_spans`` holds the code point range of the
    escaped text of each turn whose role is in ``train_on``.

    A conversation normally produces one row. To bound task memory, long conversations are split into
    segments of ``turns_per_segment`` turn numbers; concatenating them in order gives the full text.
    A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered by
    role and text. Rows with a null turn number form a final segment whose ``segment`` is null.
    """
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    turn = struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    segments = turns.groupBy(column(id_column).alias("id"), segment).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    chats = segments.withColumn("messages", _merge_consecutive_turns(col("turns")))
    messages = col("messages")
    return chats.select(
        col("id").alias(id_column),
        "segment",
        array_join(
            transform(messages, lambda message: _render_message(message, template)), ""
        ).alias("text"),
        _compute_loss_spans(messages, template, train_on).alias("loss_spans"),
        size(messages).alias("n_messages"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted chat text back into the ``role`` and ``text`` of each original turn."""

    def to_turns(parts: Column) -> Column:
        role = unescape(replace(parts[0], lit(LINE_BREAK_IN_ROLE), lit("\n")))
        body = left(parts[1], length(parts[1]) - len(template.end))
        texts = split(body, re.escape(template.separator))
        return transform(
            texts,
            lambda escaped: struct(role.alias("role"), unescape(escaped).alias("text")),
        )

    messages = F.filter(
        split(text, re.escape(template.start)), lambda _, index: index > 0
    )
    return flatten(
        transform(
            messages,
            lambda msg: let(split(msg, re.escape(template.after_role), 2), to_turns),
        )
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span.start + 1, span.end - span.start)),
    )


def escape(text: Column) -> Column:
    """Escape text so that it contains no special tokens."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into messages, each with a role, an escaped role header and escaped texts."""

    def merge(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        text = escape(turn.text)
        header = replace(escape(turn.role), lit("\n"), lit(LINE_BREAK_IN_ROLE))
        merged_message = last.withField("texts", concat(last.texts, array(text)))
        new_message = struct(
            turn.role.alias("role"), header.alias("header"), array(text).alias("texts")
        )
        return when(
            last.role == turn.role,
            concat(F.slice(messages, 1, size(messages) - 1), array(merged_message)),
        ).otherwise(concat(messages, array(new_message)))

    return aggregate(
        turns,
        array().cast(
            "array<struct<role: string, header: string, texts: array<string>>>"
        ),
        merge,
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    body = array_join(message.texts, template.separator)
    return concat(
        lit(template.start),
        message.header,
        lit(template.after_role),
        body,
        lit(template.end),
    )


def _compute_loss_spans(
    messages: Column, template: ChatTemplate, train_on: Sequence[str]
) -> Column:
    """Compute loss spans by tracking each text's offset in the output of ``_render_message``."""

    def state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def scan_message(message_acc: Column, message: Column) -> Column:
        def scan_text(text_acc: Column, text: Column) -> Column:
            end = text_acc.position + length(text)
            extended = concat(
                text_acc.spans,
                array(struct(text_acc.position.alias("start"), end.alias("end"))),
            )
            spans = when(message.role.isin(*train_on), extended).otherwise(
                text_acc.spans
            )
            return state(end + len(template.separator), spans)

        offset = (
            message_acc.position
            + len(template.start)
            + length(message.header)
            + len(template.after_role)
        )
        delta = len(template.end) - len(template.separator)
        return aggregate(
            message.texts,
            state(offset, message_acc.spans),
            scan_text,
            lambda acc: state(acc.position + delta, acc.spans),
        )

    return aggregate(
        messages,
        state(lit(0), array().cast(SPANS_SCHEMA)),
        scan_message,
        lambda acc: acc.spans,
    )
