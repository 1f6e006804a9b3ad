"""Helpers for reading file streams and writing their micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.storage.files import Location
from tillhouse.storage.warehouse import Table, Warehouse

MAX_BYTES_PER_BATCH = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, or the rows of a single file.

    A backlog is processed oldest first, in micro-batches of bounded size.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # By default, Spark skips files modified more than a week before the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    source = Location(spark, path)
    if source.is_file():
        return reader.option("pathGlobFilter", source.name).parquet(str(source.parent))
    return reader.parquet(path)


def build_batch_writer(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build an unstarted writer that calls `write_batch` with each micro-batch and its ID.

    The checkpoint is stored in the table's directory because their batch IDs must stay in sync.
    """
    checkpoint_path = f"{warehouse.folder(table)}/checkpoint"
    return stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_path
    )


def build_upsert_writer(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    keys: list[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that upserts each batch, keeping one row per key; see `Warehouse.merge`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.merge(table, batch_df, keys, aggregate_fn, batch=batch_id)

    return build_batch_writer(warehouse, table, stream_df, upsert_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
