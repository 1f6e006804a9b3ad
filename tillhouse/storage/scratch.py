"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillhouse.errors import TillhouseError
from tillhouse.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each shared folder to this process's scratch subfolder.
_scratch_folders: dict[str, str] = {}


def shared_folder(checkpoint_dir: str | None, master: str) -> str:
    """Return a folder accessible to all executors. Only local mode has a default."""
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", master):
        return tempfile.gettempdir()
    raise TillhouseError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    root = shared_folder(checkpoint_dir, sc.master)
    if root not in _scratch_folders:
        _scratch_folders[root] = str(
            Location(spark, root).new_temporary_folder("tillhouse")
        )
    return f"{_scratch_folders[root]}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_with_metrics(
    rows: DataFrame, folder: str, **measures: Column
) -> dict[str, Any]:
    """Write Parquet and return `row_count` and the given aggregates, observed in the same pass."""
    observation = Observation()
    exprs = [measure.alias(name) for name, measure in measures.items()]
    rows.observe(observation, count("*").alias("row_count"), *exprs).write.parquet(
        folder
    )
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics from `write_with_metrics`."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    metrics = write_with_metrics(rows, folder, **measures)
    return spark.read.schema(rows.schema).parquet(folder), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage once and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so the result is broadcast only if it really is small.
    """
    return materialize_with_metrics(rows)[0]
