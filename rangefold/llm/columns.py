"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Java regexes treat only the six characters above as whitespace.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In a lambda, Spark would recompute it per use."""
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words on ASCII whitespace, or extract all matches of a custom pattern."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern))


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return split(null_to_empty(text), "\n")


def positions(count: Column, step: int = 1) -> Column:
    """Return an array equivalent to `range(0, count, step)`."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        empty_array
    )


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each sliding window of `width` items. Fewer items yield an empty array."""
    return let(
        items,
        lambda bound: transform(
            positions(size(bound) - (width - 1)),
            lambda start: combine(
                bound[start], *(bound[start + k] for k in range(1, width))
            ),
        ),
    )


def phrase(*words: Column) -> Column:
    return concat_ws(" ", *words)


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
