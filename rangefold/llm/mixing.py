"""Temperature sampling: resample sources towards uniform weights within a token budget.

A source's weight is proportional to its token share raised to an exponent between 0 (uniform) and 1
(original distribution). Its documents are hashed into blocks. Each epoch samples the blocks in a
new seeded order until the source's budget is exhausted. The sampling plan is computed from token
counts and then joined to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rangefold.llm.columns import WORD_PATTERN, count_matches
from rangefold.llm.corpus import join_annotations, read_documents, unique_column_name
from rangefold.operators.joins import broadcast_if_small
from rangefold.operators.ordered import with_running_aggregates, total
from rangefold.scratch import materialize, settled

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixtureSettings:
    """Target source distribution and sampling limits.

    `evenness` interpolates the target entropy between the original (0) and uniform (1)
    distributions. The target is relaxed if any source would exceed `max_epochs` epochs. `budget` is
    the number of tokens to sample and defaults to the corpus total.
    """

    evenness: float = 0.9
    max_epochs: float = 4.0
    budget: int | None = None
    blocks_per_source: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.evenness <= 1 or self.blocks_per_source < 1:
            raise ValueError(
                "evenness must be in [0, 1] and blocks_per_source at least 1"
            )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    tokens: Column | None = None,
    output: str = "draw",
) -> DataFrame:
    """Return a row each time a document is sampled, adding or replacing the column `output`.

    `output` is a struct of the source's `weight`, the zero-based `epoch` and a `position` in
    [0, 1). Ordering by position interleaves sources according to their weights. Within a source,
    per-document sample counts differ by at most one, and the budget is exceeded by less than one
    document.

    `tokens` is the token count per row and defaults to the word count. Rows with no tokens, such as
    null or empty text, are never sampled. A null source is treated as a separate source. Rows with
    the same doc_id and text are sampled together. The result is deterministic given rows and seed.
    """
    tokens = count_matches("text", WORD_PATTERN) if tokens is None else tokens
    # Wrap the source in a struct to make the join null-safe.
    source_key = struct(col("source").alias("name"))
    rank = xxhash64(lit(mixture.seed), "doc_id", "text")
    block = pmod(rank, lit(mixture.blocks_per_source))
    sizes = docs.select(
        source_key.alias("source"),
        block.alias("block"),
        rank.alias("rank"),
        tokens.alias("tokens"),
    )

    temp_col = unique_column_name(docs, "planned")
    plan = col(temp_col)
    sampled_df = join_annotations(
        docs,
        _build_sampling_plan(sizes, mixture),
        temp_col,
        {"source": source_key, "block": block},
        "inner",
    )
    sampled_df = sampled_df.filter(
        (plan.last_rank.isNull() | (rank <= plan.last_rank)) & (tokens > 0)
    )
    sample_metadata = struct(
        *(plan[field].alias(field) for field in ("weight", "epoch", "position"))
    )
    sampled_df = sampled_df.withColumn(output, sample_metadata)
    return sampled_df if temp_col == output else sampled_df.drop(temp_col)


def mixed_documents(
    docs: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return the `mix_sources` sample with only the input columns. Repeats keep their doc_id."""
    temp_col = unique_column_name(docs, "draw")
    return mix_sources(docs, mixture, output=temp_col).drop(temp_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to near-uniform weights, using the corpus word count as the budget."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id",
        "source",
        count_matches("text", WORD_PATTERN).cast("long").alias("n_tokens"),
        "draw.*",
    )


def choose_exponent(
    size_counts: Mapping[int, int], budget: int, mixture: MixtureSettings
) -> float:
    """Return the largest exponent meeting the target entropy, increased if `max_epochs` requires.

    `size_counts` maps each source size, in tokens, to the number of sources of that size.
    """

    def entropy(exponent: float) -> float:
        total_weight = _normaliser(size_counts, exponent)
        weights = (
            (size**exponent / total_weight, count)
            for size, count in size_counts.items()
        )
        return -sum(count * weight * math.log(weight) for weight, count in weights)

    def is_within_epoch_limit(exponent: float) -> bool:
        min_size = min(size_counts)
        unnormalised_tokens = budget * min_size**exponent
        return unnormalised_tokens <= mixture.max_epochs * min_size * _normaliser(
            size_counts, exponent
        )

    if not is_within_epoch_limit(1.0):
        raise ValueError(
            f"{budget} tokens are more than {mixture.max_epochs} epochs of the corpus"
        )
    target_entropy = entropy(1.0) + mixture.evenness * (entropy(0.0) - entropy(1.0))
    target_exponent = _bisect(
        lambda exponent: entropy(exponent) >= target_entropy, safe=0.0, wanted=1.0
    )
    return _bisect(is_within_epoch_limit, safe=1.0, wanted=target_exponent)


def _normaliser(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to `wanted` that satisfies a monotonic predicate true at `safe`."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


@settled
def _build_sampling_plan(sizes: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """Return a row per (source, epoch, block) to sample. Truncated blocks have `last_rank` set."""
    sizes = materialize(sizes).filter("tokens > 0")
    blocks_df = sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    blocks_df = materialize(
        blocks_df.withColumn("size", F.sum("tokens").over(Window.partitionBy("source")))
    )
    # Safe to collect: distinct sizes sum to at most the token total, so there are at most
    # sqrt(2 * tokens) of them.
    histogram_df = blocks_df.select("source", "size").distinct().groupBy("size").count()
    size_counts = dict(sorted(histogram_df.collect()))
    budget = mixture.budget
    if budget is None:
        budget = sum(size * count for size, count in size_counts.items())
    exponent = choose_exponent(size_counts, budget, mixture) if size_counts else 1.0

    weight = F.pow("size", lit(exponent)) / _normaliser(size_counts, exponent)
    source_budget = F.round(weight * budget).cast("long")
    budgeted_df = blocks_df.withColumns({"weight": weight, "budget": source_budget})
    epochs = sequence(lit(0), expr("int((budget - 1) div size)"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(mixture.seed), "source", "epoch", "block"), "block"
    )
    tokens_before = (
        col("epoch") * col("size") + F.sum("tokens").over(epoch_window) - col("tokens")
    )
    plan_df = budgeted_df.filter("budget > 0").withColumn("epoch", explode(epochs))
    plan_df = materialize(
        plan_df.withColumn("left", col("budget") - tokens_before).filter("left > 0")
    )
    return plan_df.join(
        _find_cutoff_ranks(plan_df, sizes), ["source", "block", "epoch"], "left"
    ).selectExpr(
        "source",
        "block",
        "weight",
        "epoch",
        "1 - left / budget AS position",
        "last_rank",
    )


def _find_cutoff_ranks(plan_df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the last rank to sample in each block that exceeds the remaining budget (`left`)."""
    truncated_blocks_df = plan_df.filter("left < tokens").select(
        "source", "block", "epoch", "left"
    )
    candidates_df = sizes.join(
        broadcast_if_small(truncated_blocks_df), ["source", "block"]
    )
    cumulative_df = with_running_aggregates(
        candidates_df, ["rank"], by=["source"], before=total("tokens", "before")
    )
    sampled_by_block = cumulative_df.filter("before < left").groupBy(
        "source", "block", "epoch"
    )
    return sampled_by_block.agg(F.max("rank").alias("last_rank"))
