"""Window functions for groups that may be too large for one task.

A plain window processes each group in a single task. Here, hot groups are range-partitioned into
slices on the ordering column. The window runs within each slice, and values carried across slice
boundaries come from a second window over one summary row per slice.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    when,
)

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.session import shuffle_partitions
from tillhouse.storage.scratch import materialize

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_POSITION = "_position"
_SLICE = "_slice"
_EDGE = "_edge"


def index_distinct_values(
    df: DataFrame, key: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return the key's distinct non-null values, indexed from 0 in sort order, and their count.

    Each partition indexes a range of the values, and only the partition sizes are collected.
    """
    values = df.select(key).dropna().distinct().orderBy(key)
    with_ids = materialize(values.withColumn(output_col, monotonically_increasing_id()))
    # The upper bits hold the partition id, and the lower 33 bits the row index in that partition.
    partition_id = shiftright(output_col, 33).cast("int")
    row_index = col(output_col) % 2**33
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        *accumulate(
            (sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)), initial=0
        )
    ]
    return (
        with_ids.withColumn(
            output_col, (lit(offsets)[partition_id] + row_index).cast("int")
        ),
        offsets[-1],
    )


class SlicedWindow:
    """A window partitioned by `group_col` and ordered by the numeric `order`, unique per group.

    Hot groups and slice boundaries are estimated from `reference_df`, which can be any cheap
    DataFrame with similar groups and values. They affect only load balancing, never the result.
    """

    def __init__(self, reference_df: DataFrame, group_col: str, order: Column):
        hot_keys = find_hot_keys(reference_df, group_col)
        self._group = group_col
        self._order = order
        self._is_hot = null_safe_isin(group_col, hot_keys)
        self._slicer = self._fit_slicer(reference_df) if hot_keys else None

    def running_sum(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the cumulative sum of `value` within each group, including the current row."""

        def sum_within_slice(window: WindowSpec, offset: Column) -> Column:
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return coalesce(offset, lit(0)) + F.sum(value).over(running_window)

        def sum_preceding_slices(window: WindowSpec, slice_total: Column) -> Column:
            return F.sum(slice_total).over(window) - slice_total

        return self._apply(
            df, output_col, F.sum(value), sum_preceding_slices, sum_within_slice
        )

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self.running_sum(df, lit(1), output_col)

    def lag(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the previous row's `value`, which must not be null. A group's first row gets null."""
        return self._neighbour(df, value, output_col, F.lag, max_by(value, self._order))

    def lead(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the next row's `value`, which must not be null. A group's last row gets null."""
        return self._neighbour(
            df, value, output_col, F.lead, min_by(value, self._order)
        )

    def _neighbour(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        shift_fn: Callable[[Column], Column],
        boundary_value: Column,
    ) -> DataFrame:
        return self._apply(
            df,
            output_col,
            summary=boundary_value,
            across=lambda window, boundary: shift_fn(boundary).over(window),
            inside=lambda window, carry: coalesce(shift_fn(value).over(window), carry),
        )

    def _apply(
        self,
        df: DataFrame,
        output_col: str,
        summary: Column,
        across: Callable[[WindowSpec, Column], Column],
        inside: Callable[[WindowSpec, Column], Column],
    ) -> DataFrame:
        """Evaluate a window function over the slices of each group.

        `summary` aggregates each slice, `across` derives each slice's carry value from those
        aggregates, and `inside` combines the carry with a window within the slice.
        """
        if self._slicer is None:
            group_window = Window.partitionBy(self._group).orderBy(self._order)
            return df.withColumn(output_col, inside(group_window, lit(None)))

        keys = [self._group, _SLICE]
        summaries = (
            self._sliced(df.filter(self._is_hot))
            .groupBy(*keys)
            .agg(summary.alias(_EDGE))
        )
        carry = across(Window.partitionBy(self._group).orderBy(_SLICE), col(_EDGE))
        carry_by_slice = materialize(summaries.withColumn(_EDGE, carry))
        result = inside(Window.partitionBy(*keys).orderBy(self._order), col(_EDGE))
        with_carry = null_safe_join(self._sliced(df), carry_by_slice, keys)
        return with_carry.withColumn(output_col, result).drop(_SLICE, _EDGE)

    def _fit_slicer(self, reference_df: DataFrame) -> Bucketizer:
        num_slices = min(
            shuffle_partitions(reference_df.sparkSession) * _SLICES_PER_PARTITION,
            _MAX_SLICES,
        )
        positions = reference_df.filter(self._is_hot).select(
            self._order.cast("double").alias(_POSITION)
        )
        probabilities = [index / num_slices for index in range(1, num_slices)]
        quantiles = positions.approxQuantile(
            _POSITION, probabilities, relativeError=0.25 / num_slices
        )
        splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
        return Bucketizer(
            splits=splits, inputCol=_POSITION, outputCol=_SLICE, handleInvalid="keep"
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id. All rows of a non-hot group share one slice."""
        position = when(self._is_hot, self._order.cast("double")).otherwise(0.0)
        return self._slicer.transform(df.withColumn(_POSITION, position)).drop(
            _POSITION
        )
