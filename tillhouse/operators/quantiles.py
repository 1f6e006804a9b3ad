"""Exact quantiles that, unlike Spark's `percentile` and `ntile`, never buffer a group in memory.

Rows are first counted per distinct value, then the counts are accumulated with a sliced window.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, floor, isnotnull, lit, when

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.storage.scratch import materialize


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count` and each named percentile per group, using linear interpolation."""

    def value_at(position: Column) -> Column:
        return F.min(when(col("at_most") > position, col("value")))

    def percentile(fraction: float) -> Column:
        position = (col("value_count") - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    values = df.select(group_col, col(value_col).alias("value"), lit(1).alias("weight"))
    cumulative_counts = _cumulative_counts(values, group_col)
    return cumulative_counts.groupBy(group_col, "value_count").agg(
        *(percentile(fraction).alias(name) for name, fraction in fractions.items())
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], bands: int, weight: str | None = None
) -> DataFrame:
    """Add a score from 1 to `bands` for each named numeric measure; ties get the same score.

    With n rows, k of them strictly smaller, the score is 1 + floor(bands * k / n). That equals 1
    plus the number of band boundaries below the value, so only `bands - 1` boundaries per measure
    are collected and no join back is needed. `df` is read twice. `weight` optionally names a
    column of row weights.
    """
    measure_exprs = {name: measure.cast("double") for name, measure in measures.items()}
    weighted_df = df.withColumns(
        {**measure_exprs, "weight": col(weight) if weight else lit(1)}
    )
    unpivoted_df = weighted_df.unpivot(
        "weight", list(measure_exprs), "measure", "value"
    )
    band_conditions = [
        col("at_most") * bands >= col("value_count") * band for band in range(1, bands)
    ]
    boundaries = dict(
        _cumulative_counts(unpivoted_df, "measure")
        .groupBy("measure")
        .agg(
            array(
                *(F.min(when(condition, col("value"))) for condition in band_conditions)
            )
        )
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                ((expr > bound).cast("int") for bound in boundaries.get(name, ())),
                lit(1),
            )
            for name, expr in measure_exprs.items()
        }
    )


def _cumulative_counts(values: DataFrame, group_col: str) -> DataFrame:
    """Compute each distinct value's running count (`at_most`) and group total (`value_count`)."""
    non_null = values.filter(isnotnull("value"))
    counts = materialize(
        non_null.groupBy(group_col, "value").agg(F.sum("weight").alias("count"))
    )
    window = SlicedWindow(counts, group_col, col("value"))
    totals = counts.groupBy(group_col).agg(F.sum("count").alias("value_count"))
    return null_safe_join(
        window.running_sum(counts, col("count"), "at_most"), totals, [group_col]
    )
