"""Per-key aggregations. With partial aggregation, a hot key shuffles only one row per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, struct, xxhash64

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.columns import column, without_nan
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.operators.skew import find_hot_keys, null_safe_isin

# Approximate number of distinct values that one task holds in memory.
VALUES_PER_TASK = 1_000_000


def sum_by(rows: DataFrame, key: str, value: str, output_col: str) -> DataFrame:
    """Sum `value` per non-null key, ignoring null and NaN. The sum is 0 if no values remain."""
    total = money_sum(column(value))
    return drop_null_keys(rows, [key]).groupBy(column(key)).agg(total.alias(output_col))


def count_by(rows: DataFrame, key: str, value: str, output_col: str) -> DataFrame:
    """Count rows per non-null key whose `value` is neither null nor NaN, including duplicates."""
    value_count = count(without_nan(rows, value))
    return (
        drop_null_keys(rows, [key])
        .groupBy(column(key))
        .agg(value_count.alias(output_col))
    )


def max_row_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the maximum row per key by the `order` columns, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on row order.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in [*keys, *order]),
    ]
    max_row = F.max(struct(*map(column, sort_cols))).alias("greatest")
    grouped = rows.groupBy(*map(column, keys)).agg(max_row)
    return grouped.select(*map(column, keys), "greatest.*").select(
        *map(column, rows.columns)
    )


def distinct_values(rows: DataFrame, value: Column, estimated_count: int) -> DataFrame:
    """Return each distinct non-null `value`. Their `estimated_count` only affects partitioning.

    A plain `distinct` sizes its partitions by compressed bytes, but needs many times that in
    memory. High-cardinality input is therefore first repartitioned according to the estimate. Hot
    values are few, and are deduplicated separately with map-side aggregation.
    """
    values = rows.select(value.alias("value")).filter(isnotnull("value"))
    if estimated_count <= VALUES_PER_TASK:
        return values.distinct()
    # Unlike a timestamp or a struct, a hash round-trips through the driver unchanged.
    hashed = values.withColumn("hash", xxhash64("value"))
    hot_keys = find_hot_keys(hashed, "hash")
    is_hot = null_safe_isin("hash", hot_keys)
    num_partitions = math.ceil(estimated_count / VALUES_PER_TASK)
    non_hot = (
        hashed.filter(~is_hot)
        .select("value")
        .repartition(num_partitions, "value")
        .distinct()
    )
    return (
        union_by_name(non_hot, hashed.filter(is_hot).select("value").distinct())
        if hot_keys
        else non_hot
    )
