import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from tests.helpers import assert_rows_equal, settings
from tillhouse.operators import skew
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.quantiles import exact_percentiles, with_quantile_scores


@pytest.mark.parametrize("hot_key_rows", [20, 1000])
def test_sliced_window_matches_native_window(frame, monkeypatch, hot_key_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    rng = random.Random(1)
    positions = {
        rng.choice([-(2**63), 0, 2**60]) + rng.randrange(500) for _ in range(400)
    }
    rows = [
        (rng.choice(["hot", "hot", None, str(pos)]), pos, rng.randint(-5, 5))
        for pos in positions
    ]
    df = frame("key string, at bigint, value int", rows)

    sliced_window = SlicedWindow(df, "key", col("at"))
    native_window = Window.partitionBy("key").orderBy("at")
    value = col("value")
    for actual, expected in [
        (sliced_window.row_number(df, "x"), row_number()),
        (sliced_window.running_sum(df, value, "x"), F.sum(value)),
        (sliced_window.lag(df, value, "x"), lag(value)),
        (sliced_window.lead(df, value, "x"), lead(value)),
    ]:
        assert_rows_equal(
            actual, df.withColumn("x", expected.over(native_window)).collect()
        )


def test_row_number_distributes_single_group_across_partitions(spark):
    df = spark.range(200_000).withColumn("key", col("id") * 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = SlicedWindow(df, "key", col("id")).row_number(df, "number")
        partition_sizes = (
            numbered.filter("number = id + 1")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_sizes) == 200_000
    assert max(row["count"] for row in partition_sizes) < 200_000 / 3


def test_exact_percentiles_match_numpy(frame):
    rng = random.Random(2)
    groups = {
        None: [rng.choice([0.0, 0.0, rng.uniform(-9, 99)]) for _ in range(500)],
        "sliced": [rng.expovariate(0.1) for _ in range(2 * skew.HOT_KEY_ROWS)],
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    fractions = {"least": 0.0, "p25": 0.25, "p99": 0.99, "greatest": 1.0}
    assert_rows_equal(
        exact_percentiles(
            frame("key string, amount double", rows), "key", "amount", fractions
        ),
        [
            (key, len(values), *np.quantile(values, [*fractions.values()]).tolist())
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("size", [0, 1, 3, 10, 97])
def test_quantile_scores_use_weighted_fraction_of_smaller_values(frame, size):
    rng = random.Random(size)
    rows = [
        (rng.choice([5, rng.randrange(50)]), rng.randint(1, 3)) for _ in range(size)
    ]
    total_weight = sum(weight for _, weight in rows)
    assert_rows_equal(
        with_quantile_scores(
            frame("n int, copies int", rows), {"score": col("n")}, 5, "copies"
        ),
        [
            (n, weight, 1 + 5 * sum(w for m, w in rows if m < n) // total_weight)
            for n, weight in rows
        ],
    )
