"""Approximate metrics computed from sketches and samples, for low-latency dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tillhouse.functions.times import month_start
from tillhouse.operators.joins import attach_aggregate, key_join
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import gold
from tillhouse.reports.entities import filter_dated_orders

# A HyperLogLog sketch with 2**14 buckets has a standard error of about 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def active_customers(orders: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers per store over a trailing window by merging daily sketches."""
    daily_sketches = (
        drop_null_keys(filter_dated_orders(orders), ["store_id", "customer_id"])
        .groupBy("store_id", "order_day")
        .agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"))
    )
    store_window = Window.partitionBy("store_id").orderBy(unix_date("order_day"))
    merged_sketch = hll_union_agg("customers").over(
        store_window.rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "store_id",
        "order_day",
        hll_sketch_estimate(merged_sketch).alias("active_customers"),
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of `order_total` per month."""
    fractions = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "order_total", [*fractions.values()], _QUANTILE_ACCURACY
    )
    return (
        filter_dated_orders(orders)
        .groupBy(month_start(col("order_day")).alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(fractions)),
        )
    )


def hot_keys(columns: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Find values in at least `min_share` of the non-null rows of each single-column DataFrame.

    A fixed-size frequent-items sketch finds all such values, plus some false positives. A second
    scan counts only those candidates, which avoids shuffling every distinct value.
    """

    def count_candidates(name: str, df: DataFrame) -> DataFrame:
        keys = drop_null_keys(df.toDF("key_value"), ["key_value"])
        candidates = keys.freqItems(["key_value"], min_share / 2).scalar()
        candidate = when(array_contains(candidates, col("key_value")), col("key_value"))
        counts = keys.select(candidate.alias("key_value")).groupBy("key_value").count()
        return counts.select(
            lit(name).alias("key_column"),
            "key_value",
            col("count").alias("estimated_rows"),
        )

    counts = union_by_name(
        *(count_candidates(name, df) for name, df in columns.items())
    )
    return (
        counts.withColumn(
            "non_null_rows",
            F.sum("estimated_rows").over(Window.partitionBy("key_column")),
        )
        .filter(isnotnull("key_value"))
        .filter(col("estimated_rows") / col("non_null_rows") >= min_share)
    )


def sampled_aov(
    orders: DataFrame, lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate average order value and its standard error from a sample of order rows.

    An ID with n rows is sampled floor(n * fraction + u) times, where u is a uniform value derived
    from the ID's hash. Every row has the same inclusion probability, and the sample is
    independent of file layout.
    """
    uniform = pmod(xxhash64(lit(seed), "order_id"), lit(2**32)) / 2**32
    draws = floor(col("count") * fraction + uniform).alias("draws")
    sample = (
        orders.groupBy("order_id").count().select("order_id", draws).filter("draws > 0")
    )
    sampled_lines = key_join(
        lines, sample, "order_id", "left_semi", find_hot_keys(lines, "order_id")
    )
    sample_totals = attach_aggregate(
        sample, gold.order_totals(sampled_lines), "order_id", {"order_total": 0}
    )

    total = col("order_total")
    size = coalesce(F.sum("draws"), lit(0))
    mean = try_divide(F.sum(col("draws") * total), size)
    sum_sq_dev = greatest(
        F.sum(col("draws") * total * total) - size * mean * mean, lit(0.0)
    )
    return sample_totals.agg(
        size.alias("sample_size"),
        when(size > 1, mean).alias("estimated_aov"),
        when(size > 1, sqrt(sum_sq_dev / (size - 1) / size)).alias("standard_error"),
    )
