"""Test that distinct counts are exact and per-task load stays bounded as the table grows."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import assert_rows_equal, physical_plan
from tillhouse.operators import aggregates, skew
from tillhouse.reports import quality


def test_column_profile_repartitions_each_high_cardinality_column(spark):
    size = 2_500_000
    df = spark.range(size).select(
        "id", (-col("id")).alias("twin"), lit("NA").alias("note")
    )
    profile = quality.column_profile({"large": df})
    assert_rows_equal(
        profile,
        [
            ("large", "id", size, 0, 0, size),
            ("large", "twin", size, 0, 0, size),
            ("large", "note", size, 0, size, 0),
        ],
    )
    final_plan = physical_plan(profile).split("Initial Plan")[0]
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", final_plan) == ["3", "3"]


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_distinct_values_per_partition_stay_bounded_as_table_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(aggregates, "VALUES_PER_TASK", 500)
    values = aggregates.distinct_values(spark.range(3 * size), col("id") % size, size)
    partition_sizes = [
        count for _, count in values.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 650


@pytest.mark.parametrize("hot_key_rows", [1, 2, 100])
def test_column_profile_is_exact_regardless_of_partitioning(
    frame, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(aggregates, "VALUES_PER_TASK", 1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    # The first timestamp falls in a DST gap, so it does not exist in the session time zone.
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    after_dst_gap = datetime(2024, 3, 10, 3, 30)
    df = frame(
        "value string, `unit.price` double, hash timestamp_ntz",
        [
            ("a", 0.0, in_dst_gap),
            ("a", -0.0, in_dst_gap),
            ("A", math.nan, after_dst_gap),
            ("a ", 1.5, None),
            ("NA", math.inf, None),
            (None, None, None),
        ],
    )
    assert_rows_equal(
        quality.column_profile({"odd": df}),
        [
            ("odd", "value", 6, 1, 1, 3),
            ("odd", "unit.price", 6, 1, 1, 3),
            ("odd", "hash", 6, 3, 0, 2),
        ],
    )
