"""Render conversations as training text that is guaranteed to parse back into the same turns.

Each turn is first rendered unescaped, then parsed and compared with its source. If the round trip
fails because the content contains a control token, stronger escaping is applied until it succeeds.
This leaves ordinary text unchanged and prevents content from injecting a turn.

    conversation = turn*
    turn         = label opener content closer

Roles defined in the template have no label. Any other role is written as the label.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    forall,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from rangefold.llm.columns import let, null_to_empty, positions
from rangefold.llm.corpus import with_computed_column

# Characters are escaped as HTML numeric references: "<" becomes "&#60;".
_ESCAPE_ALPHABET = "&#;0123456789"


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANS]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role and fallback (opener, closer) delimiters, plus reserved tokens to escape in content."""

    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    other: tuple[str, str] = ("[SAYS]", "[/SAYS]")
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self.controls
        if any(
            token != other and token in other
            for token in controls
            for other in controls
        ):
            raise ValueError("no control string may be empty or part of another")
        if set(self.leads) & set(_ESCAPE_ALPHABET):
            raise ValueError(
                f"no control string may start with one of {_ESCAPE_ALPHABET}"
            )
        if len({*self.marks.values(), self.other}) <= len(self.marks):
            raise ValueError("every role needs its own pair of marks")

    @property
    def controls(self) -> list[str]:
        pairs = [*self.marks.values(), self.other]
        return sorted(
            {*self.reserved, *(delimiter for pair in pairs for delimiter in pair)}
        )

    @property
    def leads(self) -> list[str]:
        return sorted({token[0] for token in self.controls})

    @property
    def control_pattern(self) -> str:
        return "|".join(map(re.escape, self.controls))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render `turns` (conv_id, turn, role, text) as rows of (conv_id, part, text, loss_mask).

    Each conversation produces one row per range of `turns_per_part` turn numbers, so very long
    conversations are still distributed across tasks. Concatenating the parts in order gives the
    full text. The loss mask lists the (start, length) of each message from the trained role, in
    UTF-8 bytes with zero-based offsets.

    A null role or text is treated as empty. Turns with a null turn number sort last, in a null
    part. Ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with
    a null conv_id form one conversation. Other columns are not read.
    """
    source = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        struct(col("turn").isNull().alias("last"), "turn").alias("place"),
        struct(
            null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
        ).alias("source"),
    )
    # Repartition before rendering so that only one copy of each text is shuffled.
    source = source.repartition("conv_id", "part")
    rendered = with_computed_column(
        source, "out", _render_reversibly(col("source"), template)
    )

    preceding_window = Window.partitionBy("conv_id", "part").orderBy("place", "source")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = zeroifnull(F.sum(octet_length("out.text")).over(preceding_window))
    span = struct((col("offset") + col("out.start")).alias("start"), "out.length")
    loss_span = when(col("source.role") == template.trained_role, span).alias("span")
    sorted_turns = sort_array(collect_list(struct("offset", "out.text", loss_span)))
    parts = rendered.withColumn("offset", offset).groupBy("conv_id", "part")
    return parts.agg(sorted_turns.alias("turns")).select(
        "conv_id",
        "part",
        array_join("turns.text", "").alias("text"),
        array_compact("turns.span").alias("loss_mask"),
    )


def parse_chat(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into (role, text) turns, or return null if it violates the grammar."""

    def parse_turns(delimiters: Column, segments: Column) -> Column:
        def parse_turn(index: Column) -> Column:
            def is_delimited_by(opener: str, closer: str) -> Column:
                return (delimiters[index] == opener) & (delimiters[index + 1] == closer)

            role = when(
                is_delimited_by(*template.other), unescape(segments[index], template)
            )
            for name, pair in template.marks.items():
                role = role.when(is_delimited_by(*pair) & (segments[index] == ""), name)
            return struct(
                role.alias("role"),
                unescape(segments[index + 1], template).alias("text"),
            )

        def null_unless_roles_valid(turns: Column) -> Column:
            return when(forall(turns, lambda turn: turn.role.isNotNull()), turns)

        is_closed = (size(delimiters) % 2 == 0) & (element_at(segments, -1) == "")
        turns = transform(positions(size(delimiters), 2), parse_turn)
        return when(is_closed, let(turns, null_unless_roles_valid))

    pattern = template.control_pattern
    tokens = array(regexp_extract_all(text, lit(pattern), 0), split(text, pattern))
    return let(tokens, lambda lexed: parse_turns(lexed[0], lexed[1]))


def extract_loss_text(
    text: Column, mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, unescape and concatenate the spans of formatted text selected by the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substring(text_bytes, span.start + 1, span.length).cast("string"),
                template,
            )

        return array_join(transform(mask, extract_span), "")

    return let(text.cast("binary"), extract_spans)


def summarise_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation audit counts and checksums using only the `format_chats` output.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (over the text selected by the mask) and formatted_chars. SHA-256
    hashes cannot be merged, so the final step collects each conversation's text into one row.
    """

    def summarise_part(turns: Column) -> Column:
        lines = transform(turns, lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
        return struct(
            col("part").isNull().alias("last"),
            "part",
            size(turns).alias("n_turns"),
            array_join(lines, "").alias("transcript"),
            extract_loss_text(col("text"), col("loss_mask"), template).alias("trained"),
        )

    parts = with_computed_column(
        formatted, "read", let(parse_chat(col("text"), template), summarise_part)
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum("read.n_turns").alias("n_turns"),
        sort_array(collect_list("read")).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    loss_text = array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def unescape(content: Column, template: ChatTemplate) -> Column:
    for character in [*template.leads, "&"]:
        content = replace(content, lit(_escape_char(character)), lit(character))
    return content


def _escape_char(character: str) -> str:
    return f"&#{ord(character)};"


def _get_escape_strategies(template: ChatTemplate) -> list[Callable[[Column], Column]]:
    """Return escape functions, from a no-op to escaping every possible start of a control token."""

    def escape_conflicts(content: Column) -> Column:
        escape_sequences = map(_escape_char, ["&", *template.leads])
        for token in [*escape_sequences, *template.controls]:
            content = replace(
                content, lit(token), lit(_escape_char(token[0]) + token[1:])
            )
        return content

    def escape_all_start_chars(content: Column) -> Column:
        for character in ["&", *template.leads]:
            content = replace(content, lit(character), lit(_escape_char(character)))
        return content

    return [lambda content: content, escape_conflicts, escape_all_start_chars]


def _render_reversibly(turn: Column, template: ChatTemplate) -> Column:
    """Return the least escaped rendering that round-trips: (text, content start, content length)."""

    def null_unless_round_trips(rendering: Column) -> Column:
        return when(parse_chat(rendering.text, template) == array(turn), rendering)

    attempts = [
        let(_render_turn(turn, escape, template), null_unless_round_trips)
        for escape in _get_escape_strategies(template)
    ]
    return coalesce(*attempts, raise_error("a rendered turn does not parse back"))


def _render_turn(
    turn: Column, escape: Callable[[Column], Column], template: ChatTemplate
) -> Column:
    delimiters = array(
        concat(escape(turn.role), lit(template.other[0])), lit(template.other[1])
    )
    for role, pair in template.marks.items():
        delimiters = when(turn.role == role, lit(list(pair))).otherwise(delimiters)
    return let(
        array_insert(delimiters, 2, escape(turn.text)),
        lambda segments: struct(
            array_join(segments, "").alias("text"),
            octet_length(segments[0]).alias("start"),
            octet_length(segments[1]).alias("length"),
        ),
    )
