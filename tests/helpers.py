"""Helpers for comparing results and reading the sample tables without Spark."""

import math
import re
import statistics
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return conn


def plain(value):
    """Convert rows, structs and lists to tuples so Spark and DuckDB values are comparable."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 5) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable) -> None:
    """Assert rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual_rows, expected_rows = (
        sorted(map(plain, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with open_duckdb(data_dir) as conn:
        result = conn.execute(sql)
        assert actual.columns == [name for name, *_ in result.description]
        assert_rows_equal(actual, result.fetchall())


def assert_job_fails(message: str):
    """Expect a task failure, which Spark may wrap in any of several exception types."""
    return pytest.raises(Exception, match=message)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After `collect`, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert there are no cross or nested loop joins, row-wise Python UDFs or global windows."""
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"Window .*\n(.*(Sort |QueryStage).*\n)*.*Exchange SinglePartition", plan
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def read_source_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_utc_timestamp(text: object) -> datetime | None:
    """Parse ISO 8601 text to a naive UTC datetime with Python's parser. Return None if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def assert_no_task_skew(spark: SparkSession, build_df: Callable[[], DataFrame]) -> None:
    """Assert each output partition is under 3x the median row count, with AQE and broadcast off."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, conf_overrides):
        sizes = [
            size
            for _, size in build_df().groupBy(spark_partition_id()).count().collect()
        ]
    assert len(sizes) >= 24 and max(sizes) < 3 * statistics.median(sizes)
