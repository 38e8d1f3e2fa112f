import random
import statistics
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from rangefold.operators import asof, constraints, joins, merge, prefilter
from rangefold.operators.ancestry import find_roots
from rangefold.operators.joins import salted_join
from rangefold.operators.ordered import (
    highest,
    running_min,
    add_row_numbers,
    with_running_aggregates,
    total,
)
from rangefold.operators.ranking import exact_median, top, top_per_group
from tests.support import frame, get_physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_large_data")

NUM_ROWS = 20_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 50% of keys are 7, 10% are null, and some values are null."""
    return spark.range(NUM_ROWS).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 != 0 THEN id % 301 END AS key",
        "IF(id % 7 = 0, NULL, id % 13 - 6) AS value",
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_row_numbers_follow_mixed_sort_directions(skewed):
    order = [desc("key"), asc("id")]
    result_df, count = add_row_numbers(skewed, order, "number", start=-5)
    expected_df = skewed.withColumn(
        "number", row_number().over(Window.orderBy(*order)) - 6
    )
    assert count == NUM_ROWS
    assert collect_sorted(result_df) == collect_sorted(expected_df)


def test_unordered_row_numbers_skip_empty_partitions(spark):
    df = spark.range(0, 800, 1, 8).where("id BETWEEN 250 AND 349 OR id >= 790")
    result_df, count = add_row_numbers(df, [], "number")
    assert count == 110
    assert collect_sorted(result_df, "number") == [
        (number,) for number in range(1, 111)
    ]


@pytest.mark.parametrize("by", [[], ["key"], ["key", "value"]])
def test_running_aggregates_match_window_without_skew(skewed, by):
    result_df = with_running_aggregates(
        skewed,
        ["id"],
        by,
        sum=total("value"),
        previous=highest("id", frame="before"),
        next=running_min("id", frame="after"),
        least=running_min("value"),
    )
    window = Window.partitionBy(*by).orderBy("id")
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        lag("id").over(window),
        lead("id").over(window),
        F.min("value").over(window),
    )
    assert collect_sorted(result_df) == collect_sorted(expected_df)
    assert max_partition_share(result_df) < 0.25


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("max_bytes", [10_000, 100], ids=["broadcast", "shuffled"])
def test_forward_asof_join_matches_binary_search(
    spark, monkeypatch, max_bytes, inclusive
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    right_keys = [-4, 0, 9, 10, 2**62]
    left_keys = [*range(-6, 14), 9, 2**62 - 1, 2**62, 2**62 + 1]
    result_df = asof.asof_join_forward(
        frame(spark, "at bigint", [(key,) for key in [None, *left_keys]]),
        frame(
            spark, "label string, at bigint", [(str(key), key) for key in right_keys]
        ),
        on="at",
        inclusive=inclusive,
    )
    search = bisect_left if inclusive else bisect_right
    labels = [*map(str, right_keys), None]
    expected = [(key, labels[search(right_keys, key)]) for key in sorted(left_keys)]
    assert collect_sorted(result_df, "at", "mark.label") == [(None, None), *expected]
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == (max_bytes > 100)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("int(id) AS key", "id * 2 AS detail")
    result_df = salted_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_sorted(result_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(301).toDF("key")
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        max_partition_share(salted_join(skewed, lookup_df, ["key"], ["id"], "left"))
        < 0.25
    )


@pytest.mark.parametrize("keep", ["key IS NOT NULL", "key != 7"], ids=["hot", "even"])
def test_group_aggregates_match_window_without_skew(skewed, keep):
    df = skewed.where(keep)
    aggregates = {"least": F.min("id"), "size": F.count("*")}
    result_df = joins.with_group_aggregates(df, "key", "id", **aggregates)
    expected_df = df.select(
        "*", *(agg.over(Window.partitionBy("key")) for agg in aggregates.values())
    )
    assert collect_sorted(result_df) == collect_sorted(expected_df)
    assert max_partition_share(result_df) < 0.25


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    for value_expr, should_broadcast in {
        "'a'": True,
        "repeat('a', 2000)": False,
        "sequence(1, 200)": False,
    }.items():
        lookup_df = joins.broadcast_if_small(
            spark.range(10).selectExpr("id", f"{value_expr} AS wide")
        )
        assert (
            "Broadcast" in get_physical_plan(spark.range(10).join(lookup_df, "id"))
        ) == should_broadcast


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="copies"):
        salted_join(skewed, skewed, ["key"], ["id"], "full_outer")


@pytest.mark.parametrize(
    ("words", "max_filtered", "most_kept"),
    [(prefilter.FILTER_WORDS, 1000, 1000), (125, 1000, 2000), (125, 999, NUM_ROWS)],
    ids=["sparse filter", "full filter", "too many"],
)
def test_prefilter_has_no_false_negatives(
    spark, monkeypatch, words, max_filtered, most_kept
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    monkeypatch.setattr(prefilter, "MAX_FILTERED_KEYS", max_filtered)
    df = spark.range(NUM_ROWS).selectExpr("id", "string(id % 3) AS kind")
    keys_df = df.where("id % 20 = 0").selectExpr("int(id)", "kind")
    filtered_df = prefilter.prefilter(df, keys_df, key_count=1000)
    assert set(collect_sorted(keys_df)) <= set(collect_sorted(filtered_df))
    assert filtered_df.count() <= most_kept
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (most_kept < NUM_ROWS)


def test_exact_median_of_skewed_groups(skewed):
    values_by_key = {}
    for _, key, value in collect_sorted(skewed.dropna(subset="value")):
        values_by_key.setdefault(key, []).append(value)
    result_df = exact_median(skewed, "value", by=["key"], tie_break="id")
    expected = {key: statistics.median(values) for key, values in values_by_key.items()}
    assert dict(collect_sorted(result_df)) == expected


def test_top_n_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_physical_plan(top(skewed, 3, [desc("id")]))
    assert "3, Partial" in get_physical_plan(
        top_per_group(skewed, 3, ["key"], [desc("id")])
    )


def test_find_roots_handles_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    parents = {
        0: None,
        1000: 1000,
        1001: 1002,
        1002: 1001,
        1003: 1005,
        1004: 1003,
        1005: 1004,
    }
    parents |= {node: node - 1 for node in range(1, 130)}
    parents |= dict.fromkeys(range(2000, 7000), 64)
    for node in range(7000, 7300):
        parents[node] = rng.choice([None, node - 1, node - 1, 1000, 1002, 1004, 129])

    def walk_to_root(start):
        node, visited = start, set()
        while parents[node] is not None:
            if node in visited:
                return start, None, None
            visited.add(node)
            node = parents[node]
        return start, node, len(visited)

    result_df = find_roots(frame(spark, "id bigint, parent bigint", parents.items()))
    assert collect_sorted(result_df) == [walk_to_root(node) for node in sorted(parents)]


def test_additive_upsert_preserves_null_counters(spark):
    stored_df = frame(spark, "k int, n bigint", [(1, 5), (2, None), (3, 1), (5, None)])
    delta_df = frame(spark, "k int, n bigint", [(1, 0), (2, 4), (4, 2)])
    assert collect_sorted(merge.additive_upsert(stored_df, delta_df, ["k"])) == [
        (1, 5, "updated"),
        (2, None, "updated"),
        (3, 1, "untouched"),
        (4, 2, "inserted"),
        (5, None, "untouched"),
    ]


def test_repairs_reconcile_stored_table_with_expected(spark):
    stored_df = frame(spark, "k int, n bigint", [(1, 5), (2, None), (3, 1), (5, None)])
    expected_df = frame(
        spark, "k int, n bigint", [(1, 5), (2, 4), (4, None), (5, None)]
    )
    repairs_df = merge.diff_tables(stored_df, expected_df, ["k"])
    assert collect_sorted(repairs_df, "k", "repair_kind") == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    assert collect_sorted(
        merge.apply_repairs(stored_df, repairs_df, ["k"])
    ) == collect_sorted(expected_df)


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = frame(spark, "given int", [(None,)])
    assert collect_sorted(
        constraints.with_defaults(df, given=lit(1), omitted=lit(2))
    ) == [(None, 2)]


def test_unique_key_check_ignores_keys_containing_nulls(spark):
    schema = "row int, stream string, position int"
    incoming_df = frame(
        spark, schema, [(1, "a", None), (2, "a", None), (3, "a", 0), (4, "a", 0)]
    )
    stored_df = frame(spark, schema, [(0, "a", None), (0, "a", 0)])
    result_df = constraints.find_unique_key_collisions(
        incoming_df, stored_df, ["stream", "position"], ["row"]
    )
    assert collect_sorted(result_df) == [(3, 1, 1), (4, 1, 1)]
