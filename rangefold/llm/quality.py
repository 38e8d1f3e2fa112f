"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

Each document is assessed independently, in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    col,
    exists,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rangefold.llm.columns import (
    array_sum,
    count_matches,
    let,
    split_lines,
    phrase,
    positions,
    map_sliding_windows,
    split_words,
)
from rangefold.llm.corpus import (
    read_documents,
    unique_column_name,
    with_computed_column,
    update_text,
)

REPEAT_WINDOW = 5
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？؟।]"
_REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|»›•·]| > "
# Combines the symbol, repeated punctuation and menu separator characters, so one regex scan per line
# serves all three. Excludes › and •, as characters beyond Latin-1 make Java's regex much slower.
_PUNCTUATION_PATTERN = r"[#*$%&|<>!?~^»·]+"

# Common website navigation and boilerplate text. Navigation phrases must match the whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30

    max_mark_runs_percent: int = 25
    max_words_per_menu_item: int = 4
    max_boilerplate_words: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), output_col: str = "quality"
) -> DataFrame:
    """Add or replace the struct column `output_col` with each document's quality assessment.

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier one), `n_repeat_words` (words in repeated five-word windows)
    and `base_failed` (too few words, or too many repeated words).

    A line that fails a rule is removed and counted in `n_<rule>_lines` for the first rule it fails:

    - navigation: two or more separators with only a few words between them, or a menu phrase;
    - boilerplate: a short line with a boilerplate phrase;
    - punctuation: no sentence punctuation, or several runs like "!!" and "###" among few words.

    `text` is the cleaned text, and `lost_chars` the length of the removed lines. `kept` is true
    unless the document failed the base check, lost too much text, or has too few words left.

    Blank lines are preserved. Null text is treated as empty and rejected. No other column is read,
    so duplicate rows get the same result and empty input produces empty output.
    """

    def compute_metrics(lines: Column) -> Column:
        return struct(
            _compute_base_metrics(lines).alias("base"),
            _compute_cleaning_result(lines).alias("lines"),
        )

    metrics = let(
        transform(split_lines("text"), lambda line: _assess_line(line, rules)),
        compute_metrics,
    )
    return with_computed_column(
        docs,
        output_col,
        let(metrics, lambda m: _build_assessment(m.base, m.lines, rules)),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass `assess_quality`, with the input columns and failed lines removed."""
    quality_col = unique_column_name(docs, "quality")
    quality = col(quality_col)
    accepted = assess_quality(docs, rules, quality_col).filter(quality.kept)
    return update_text(accepted, quality.text, quality.lost_chars > 0).drop(quality_col)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed line counts and suitability for training."""
    assessed = assess_quality(read_documents(spark, data_dir))
    return assessed.select("doc_id", "quality.*").drop("text")


_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _build_assessment(base: Column, cleaning: Column, rules: QualityRules) -> Column:
    is_repetitive = 100 * base.n_repeat_words > rules.max_repeat_percent * base.n_words
    base_failed = (base.n_words < rules.min_words) | is_repetitive
    within_loss_limit = (
        100 * cleaning.lost_chars <= rules.max_lost_percent * cleaning.chars
    )
    has_enough_words = base.n_words - cleaning.lost_words >= rules.min_words
    cleaning_fields = [
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_chars",
        "text",
    ]
    return struct(
        *(base[name].alias(name) for name in _METRICS),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit & has_enough_words).alias("kept"),
        *(cleaning[name].alias(name) for name in cleaning_fields),
    )


def _assess_line(line: Column, rules: QualityRules) -> Column:
    """Compute the per-line fields used by both metrics and cleaning, so neither rescans the line."""

    def build_line_assessment(tokens: Column) -> Column:
        return struct(
            line.alias("text"),
            length(line).alias("chars"),
            tokens.words.alias("words"),
            size(tokens.words).alias("n_words"),
            count_matches(tokens.marks, _SYMBOL_PATTERN).alias("n_symbols"),
            _first_failed_rule(line, size(tokens.words), tokens.marks, rules).alias(
                "rule"
            ),
        )

    punctuation = phrase(split_words(line, _PUNCTUATION_PATTERN))
    return let(
        struct(split_words(line).alias("words"), punctuation.alias("marks")),
        build_line_assessment,
    )


def _compute_base_metrics(lines: Column) -> Column:
    def compute_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            array_sum(lines.n_symbols),
            let(F.filter(lines, lambda line: line.n_words > 0).text, _count_duplicates),
            _count_words_in_repeated_windows(words),
        )
        return struct(
            *(v.cast("long").alias(name) for name, v in zip(_METRICS, values))
        )

    return let(flatten(lines.words), compute_metrics)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once.

    Window text is built only for duplicate hashes, then compared to rule out hash collisions.
    """

    def get_window_text(start: Column) -> Column:
        return phrase(*(words[start + k] for k in range(REPEAT_WINDOW)))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return array_sum(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _find_duplicate_window_starts(hashes, positions(size(hashes)))
        repeated = let(
            candidates,
            lambda starts: _find_duplicate_window_starts(
                transform(starts, get_window_text), starts
            ),
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(sort_array(repeated), count_covered_words),
        ).otherwise(0)

    return let(map_sliding_windows(words, REPEAT_WINDOW, F.hash), count_repeated_words)


def _find_duplicate_window_starts(windows: Column, starts: Column) -> Column:
    """Return the start positions of duplicate windows by sorting and comparing adjacent entries."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return F.filter(sorted_windows, is_duplicate).start

    return let(
        sort_array(arrays_zip(windows.alias("window"), starts.alias("start"))),
        get_duplicate_starts,
    )


def _compute_cleaning_result(lines: Column) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line.rule == rule)).cast("long")

    failed = F.filter(lines, lambda line: line.rule.isNotNull())
    passed = F.filter(lines, lambda line: line.rule.isNull())
    return struct(
        *(count_failed_lines(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        array_sum(lines.chars).alias("chars"),
        array_sum(failed.chars).alias("lost_chars"),
        array_sum(failed.n_words).alias("lost_words"),
        array_join(passed.text, "\n").alias("text"),
    )


def _first_failed_rule(
    line: Column, n_words: Column, punctuation: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""
    n_words = n_words.cast("long")
    may_be_menu = punctuation.rlike("[|»·>]") | line.contains("›") | line.contains("•")
    is_menu = may_be_menu & let(
        count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= rules.max_words_per_menu_item * (n_seps + 1)),
    )
    is_menu_item = (n_words <= rules.max_words_per_menu_item) & phrase(
        split_words(lower(line), r"[\p{L}\p{N}]+")
    ).isin(*rules.navigation_phrases)
    phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
    is_boilerplate = (n_words <= rules.max_boilerplate_words) & let(
        lower(line),
        lambda lowered: exists(
            phrases, lambda boilerplate: lowered.contains(boilerplate)
        ),
    )
    is_noisy = let(
        count_matches(punctuation, _REPEATED_PUNCTUATION_PATTERN).cast("long"),
        lambda n_runs: (n_runs >= 2)
        & (100 * n_runs > rules.max_mark_runs_percent * n_words),
    )
    return (
        when(n_words == 0, None)
        .when(is_menu | is_menu_item, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_PUNCTUATION_PATTERN), "punctuation")
    )
