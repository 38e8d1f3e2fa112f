"""Mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14


def distinct_sketch(column: str | Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Merge sketches with `hll_union_agg`."""
    return hll_sketch_agg(column, HLL_PRECISION)
