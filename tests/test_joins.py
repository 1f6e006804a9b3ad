import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.helpers import assert_rows_equal, physical_plan, settings
from tests.tangled import NAN
from tillhouse.operators import aggregates, joins, skew
from tillhouse.plans import gold

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_lookup_join_matches_null_keys_fans_out_and_suffixes_columns(frame):
    items = frame("name string, sku string", [("a", "A"), ("b", None), ("c", "Z")])
    products = frame(
        "sku string, name string, price int",
        [("A", "x", 1), ("A", "y", 2), (None, "z", 3)],
    )
    joined = joins.lookup_join(items, products, "sku")
    assert joined.columns == ["name_x", "sku", "name_y", "price"]
    assert_rows_equal(
        joined,
        [
            ("a", "A", "x", 1),
            ("a", "A", "y", 2),
            ("b", None, "z", 3),
            ("c", "Z", None, None),
        ],
    )


def test_lookup_join_rejects_string_and_numeric_key_mismatch(frame):
    with pytest.raises(ValueError, match="string on one side and bigint on the other"):
        joins.lookup_join(frame("sku string", ["007"]), frame("sku bigint", [7]), "sku")


def test_all_null_join_key_is_cast_to_type_of_other_side(frame):
    null_keys = frame("sku double", [None])
    products = frame("sku string, n int", [(None, 1), ("A", 2)])
    assert_rows_equal(joins.lookup_join(null_keys, products, "sku"), [(None, 1)])
    assert_rows_equal(
        joins.lookup_join(products, null_keys, "sku"), [(None, 1), ("A", 2)]
    )


def test_order_totals_are_shuffled_once_without_hot_keys(spark, frame):
    orders = frame("order_id int", [1, None])
    items = frame("order_id int, line_total double", [(1, 2.0), (None, 3.0)])
    with settings(spark, {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}):
        order_totals = gold.with_order_total(orders, items)
        assert physical_plan(order_totals).count("Exchange") == 2
        assert_rows_equal(order_totals, [(1, 2.0), (None, 0.0)])


def test_lookup_join_salts_hot_key_unless_lookup_is_broadcast(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    items = spark.range(600_000, numPartitions=32).select(key)
    products = spark.range(99).toDF("key")
    assert "salt" not in physical_plan(joins.lookup_join(items, products, "key"))
    with settings(spark, {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            joins.lookup_join(items, products, "key")
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(row_count for _, row_count in partition_sizes.collect()) < 50_000


def test_attach_aggregate_keeps_parents_and_drops_orphans(frame):
    parents = frame(
        "id int, total string", [(1, "own"), (1, "own"), (2, None), (None, None)]
    )
    children = frame(
        "id int, value double", [(1, 2.0), (1, NAN), (9, 5.0), (None, 7.0)]
    )
    totals = aggregates.sum_by(children, "id", "value", "total")
    joined = joins.attach_aggregate(parents, totals, "id", {"total": 0.0})
    assert joined.columns == ["id", "source_total", "total"]
    assert_rows_equal(
        joined, [(1, "own", 2.0), (1, "own", 2.0), (2, None, 0.0), (None, None, 0.0)]
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_attach_aggregate_uses_aqe_skew_join_for_hot_key(spark, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    parents = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        counts = aggregates.count_by(parents, "key", "payload", "copies")
        joined = joins.attach_aggregate(parents, counts, "key", {"copies": 0})
        assert len(joined.collect()) == 60_000
        assert "skew=true" in physical_plan(joined)


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_key_without_changing_results(spark, how, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    left = spark.range(600_000, numPartitions=32).select(key)
    right = left.filter("key IS NULL OR key < 1000").distinct().withColumn("n", lit(1))
    hot_keys = skew.find_hot_keys(left, "key")
    assert hot_keys == [hot_key]

    def collect_partition_stats(joined):
        by_partition = joined.groupBy(spark_partition_id())
        return by_partition.agg(count("*"), F.sum(F.hash("*"))).collect()

    with settings(spark, {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}):
        unsalted, salted = (
            collect_partition_stats(joins.null_safe_join(left, right, ["key"], how, h))
            for h in ([], hot_keys)
        )
    for metric in (1, 2):
        assert sum(stats[metric] for stats in salted) == sum(
            stats[metric] for stats in unsalted
        )
    assert max(row_count for _, row_count, _ in salted) < 50_000


def test_attach_scalar(frame):
    assert_rows_equal(
        joins.attach_scalar(frame("n int", [1, 3]), avg("n"), "mean"),
        [(1, 2.0), (3, 2.0)],
    )
    assert_rows_equal(joins.attach_scalar(frame("n int"), avg("n"), "mean"), [])


@pytest.mark.parametrize(
    ("other", "kept"), [([2, 4], [2, 3, 4]), ([5, None], [5, None]), ([], [])]
)
def test_in_range_of(frame, other, kept):
    df = frame("n int", [None, 1, 2, 3, 4, 5])
    assert_rows_equal(
        df.filter(joins.in_range_of(frame("n int", other), "n")), [(n,) for n in kept]
    )


def test_count_by_counts_duplicates_but_not_missing_values(frame):
    df = frame(
        "key int, value double", [(1, 5.0), (1, 5.0), (1, NAN), (2, None), (None, 1.0)]
    )
    assert_rows_equal(aggregates.count_by(df, "key", "value", "n"), [(1, 2), (2, 0)])


def test_max_row_by_returns_full_row_regardless_of_input_order(frame):
    rows = [("old", 1, 1), (None, 1, 2), ("b", 2, None), ("a", 2, None)]
    for input_rows in (rows, rows[::-1]):
        df = frame("note string, key int, at int", input_rows)
        assert_rows_equal(
            aggregates.max_row_by(df, ["key"], ["at"]), [(None, 1, 2), ("b", 2, None)]
        )
