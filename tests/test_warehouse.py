import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, raise_error, when

from tests.helpers import assert_rows_equal, assert_job_fails, settings
from tillhouse.errors import (
    ConcurrentWriteError,
    InvalidInputError,
    MissingTableError,
    TillhouseError,
)
from tillhouse.storage.scratch import materialize, shared_folder
from tillhouse.storage.warehouse import Table, Warehouse

COUNTS_TABLE = Table("silver", "counts")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_failing_df(spark):
    n = when(col("id") == 999, raise_error("disk full")).otherwise(col("id"))
    return spark.range(1000, numPartitions=4).select(
        col("id").alias("key"), n.alias("n")
    )


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(
    spark, warehouse, frame
):
    v1_df = warehouse.replace(COUNTS_TABLE, frame("a int", [1]))
    warehouse.replace(COUNTS_TABLE, frame("b string, c int", [("", None)]))
    assert_rows_equal(v1_df, [(1,)])
    for name in ("silver.counts", "silver_counts"):
        assert_rows_equal(spark.sql(f"SELECT b, c FROM {name}"), [("", None)])
    assert all(
        spark.catalog.databaseExists(layer) for layer in ("bronze", "silver", "gold")
    )


def test_new_session_discovers_table_from_warehouse_root(spark, warehouse, frame):
    warehouse.append(COUNTS_TABLE, frame("a int", [1]), batch=0)
    warehouse.append(COUNTS_TABLE, frame("a int", [2]), batch=1)
    spark.sql("DROP VIEW silver.counts")
    new_session = spark.newSession()
    Warehouse(new_session, warehouse.root).publish_all()
    for name in ("silver.counts", "silver_counts"):
        assert_rows_equal(new_session.table(name), [(1,), (2,)])


def test_failed_writes_leave_table_unchanged(spark, warehouse, frame):
    warehouse.replace(COUNTS_TABLE, frame("key bigint, n bigint", [(1, 1)]))
    for write in (
        lambda rows: warehouse.replace(COUNTS_TABLE, rows),
        lambda rows: warehouse.append(COUNTS_TABLE, rows, batch=1),
        lambda rows: warehouse.merge(COUNTS_TABLE, rows, ["key"], add_up, batch=1),
    ):
        with assert_job_fails("disk full"):
            write(make_failing_df(spark))
        assert_rows_equal(warehouse.read(COUNTS_TABLE), [(1, 1)])
        assert_rows_equal(spark.table("silver.counts"), [(1, 1)])
    assert warehouse.version(COUNTS_TABLE).batches == []


def test_inventory_lists_only_committed_tables(spark, warehouse, frame):
    assert_rows_equal(warehouse.inventory(), [])
    warehouse.replace(COUNTS_TABLE, frame("a int", [1]))
    warehouse.replace(COUNTS_TABLE, frame("b int, a int", [(1, 2), (3, 4)]))
    uncommitted_table = Table("gold", "unfinished")
    with assert_job_fails("disk full"):
        warehouse.replace(uncommitted_table, make_failing_df(spark))
    assert_rows_equal(
        warehouse.inventory(), [("silver", "counts", "silver_counts", 2, 2, ["b", "a"])]
    )
    with pytest.raises(MissingTableError, match="gold.unfinished has not been built"):
        warehouse.read(uncommitted_table)


def test_write_metrics_are_collected_and_logged(warehouse, frame, caplog):
    with caplog.at_level("INFO", "tillhouse"):
        warehouse.replace(
            COUNTS_TABLE, frame("n int", [1, 2]), measures={"mean": avg("n")}
        )
    assert warehouse.version(COUNTS_TABLE).figures == {"row_count": 2, "mean": 1.5}
    assert "silver.counts: {'row_count': 2, 'mean': 1.5}, columns ['n']" in caplog.text


def test_rejects_invalid_arguments(warehouse, frame):
    with pytest.raises(TypeError, match="takes a Spark DataFrame, not list"):
        warehouse.replace(COUNTS_TABLE, [1, 2])
    for layer, name in (
        ("platinum", "a"),
        ("gold", "../a"),
        ("gold", "a; DROP TABLE b"),
    ):
        with pytest.raises(InvalidInputError):
            Table(layer, name)
    warehouse.replace(COUNTS_TABLE, frame("a int", [1]))
    with pytest.raises(InvalidInputError, match="holds"):
        warehouse.append(COUNTS_TABLE, frame("a string", ["x"]), batch=1)


def test_append_is_idempotent_per_batch(warehouse, frame):
    for batch in (0, 0, 1, 0, 1):
        warehouse.append(COUNTS_TABLE, frame("a int", [batch]), batch=batch)
    warehouse.append(COUNTS_TABLE, frame("a int"), batch=2)
    assert_rows_equal(warehouse.read(COUNTS_TABLE), [(0,), (1,)])
    assert len(warehouse.version(COUNTS_TABLE).paths) == 2


def test_append_accepts_late_batches_and_logs_duplicates(warehouse, frame, caplog):
    for batch in (5, 2, 1, 1):
        warehouse.append(COUNTS_TABLE, frame("a int", [batch]), batch=batch)
    assert_rows_equal(warehouse.read(COUNTS_TABLE), [(1,), (2,), (5,)])
    assert warehouse.version(COUNTS_TABLE).batches == [[1, 2], [5, 5]]
    assert "Skipping batch 1, which silver.counts has already taken in" in caplog.text


def test_replace_resets_batch_ids(warehouse, frame):
    warehouse.append(COUNTS_TABLE, frame("a int", [1]), batch=1)
    warehouse.replace(COUNTS_TABLE, frame("a int", [2]))
    assert_rows_equal(
        warehouse.append(COUNTS_TABLE, frame("a int", [3]), batch=1), [(2,), (3,)]
    )


def test_retention_removes_only_expired_versions_and_failed_writes(
    spark, frame, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), keep_versions=2)
    other_run_dir = tmp_path / "silver" / "counts" / "data-of-another-run"
    other_run_dir.mkdir(parents=True)
    warehouse.replace(COUNTS_TABLE, frame("a int", [1]))
    v2_df = warehouse.replace(COUNTS_TABLE, frame("a int", [2]))
    with assert_job_fails("disk full"):
        warehouse.replace(COUNTS_TABLE, make_failing_df(spark).coalesce(1))
    assert warehouse.readable_versions(COUNTS_TABLE) == [2, 1]

    warehouse.replace(COUNTS_TABLE, frame("a int", [3]))
    assert warehouse.readable_versions(COUNTS_TABLE) == [3, 2]
    assert_rows_equal(v2_df, [(2,)])
    assert warehouse.unused_folders(COUNTS_TABLE) == [f"file:{other_run_dir}"]
    for batch in (4, 5):
        warehouse.append(COUNTS_TABLE, frame("a int", [batch]), batch=batch)
    assert_rows_equal(spark.table("silver.counts"), [(3,), (4,), (5,)])


def test_time_travel_and_incremental_reads(warehouse, frame):
    for batch in range(3):
        warehouse.append(COUNTS_TABLE, frame("a int", [batch]), batch=batch)
    warehouse.replace(COUNTS_TABLE, frame("a int", [9]))
    assert_rows_equal(warehouse.read(COUNTS_TABLE, 2), [(0,), (1,)])
    assert_rows_equal(warehouse.appended_between(COUNTS_TABLE, 1, 3), [(1,), (2,)])
    assert_rows_equal(warehouse.appended_between(COUNTS_TABLE, 3, 3), [])
    assert warehouse.appended_between(COUNTS_TABLE, 3, 4) is None


def test_merge_inserts_updates_and_matches_null_keys(warehouse, frame):
    batches = [[(1, 1), (None, 1)], [], [(None, 2), (2, 5), (2, 5)], [(7, 1)]]
    for batch in (0, 1, 2, 2, 3):
        warehouse.merge(
            COUNTS_TABLE,
            frame("key int, n int", batches[batch]),
            ["key"],
            add_up,
            batch=batch,
        )
    assert_rows_equal(
        warehouse.read(COUNTS_TABLE), [(1, 1), (None, 3), (2, 10), (7, 1)]
    )


def test_merge_rewrites_only_files_with_matching_keys(spark, warehouse, frame):
    history_df = spark.range(4000).select(col("id").alias("key"), lit(1).alias("n"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.merge(COUNTS_TABLE, history_df, ["key"], add_up)
    updates_df = frame("key bigint, n int", [(3999, 1), (4000, 1), (0, 1)])
    warehouse.merge(COUNTS_TABLE, updates_df, ["key"], add_up)
    assert warehouse.version(COUNTS_TABLE).figures["row_count"] < 1500
    expected = [(key, 2 if key in (0, 3999) else 1) for key in range(4001)]
    assert_rows_equal(spark.table("silver.counts"), expected)


def test_compaction_preserves_rows_and_batches_and_supersedes_old_folders(
    warehouse, frame
):
    for batch in range(3):
        warehouse.append(COUNTS_TABLE, frame("a int", [batch]), batch=batch)
    old_paths = sorted(
        f"{warehouse.folder(COUNTS_TABLE)}/{p}"
        for p in warehouse.version(COUNTS_TABLE).paths
    )
    assert_rows_equal(warehouse.compact(COUNTS_TABLE), [(0,), (1,), (2,)])
    assert warehouse.version(COUNTS_TABLE).batches == [[0, 2]]
    assert warehouse.unused_folders(COUNTS_TABLE, keep=2) == []
    assert warehouse.unused_folders(COUNTS_TABLE, keep=1) == old_paths


def test_temporary_warehouse_does_not_modify_catalog(spark, warehouse, frame):
    warehouse.replace(COUNTS_TABLE, frame("a int", [1]))
    Warehouse.temporary(spark).replace(COUNTS_TABLE, frame("a int", [2]))
    assert_rows_equal(spark.table("silver.counts"), [(1,)])


def test_detects_concurrent_write(warehouse, frame):
    def aggregate_with_concurrent_write(rows):
        warehouse.replace(COUNTS_TABLE, frame("key int, n bigint", [(5, 5)]))
        return add_up(rows)

    with pytest.raises(ConcurrentWriteError):
        rows = frame("key int, n bigint", [(1, 1)])
        warehouse.merge(COUNTS_TABLE, rows, ["key"], aggregate_with_concurrent_write)
    assert_rows_equal(warehouse.read(COUNTS_TABLE), [(5, 5)])


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(frame("a int", [1])).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_temp_dir():
    assert shared_folder("hdfs:///scratch", "yarn") == "hdfs:///scratch"
    assert shared_folder(None, "local[8]") == tempfile.gettempdir()
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        shared_folder(None, "yarn")
