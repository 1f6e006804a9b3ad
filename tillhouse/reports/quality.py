"""Data quality reports for source issues that would otherwise go unnoticed in the marts."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.functions.csv_text import marker_to_null
from tillhouse.functions.numbers import money_sum
from tillhouse.functions.times import seconds_between
from tillhouse.operators.aggregates import distinct_values
from tillhouse.operators.columns import column, without_nan
from tillhouse.operators.rows import drop_null_keys, union_by_name

# Maps each foreign key column to the parent table whose `id` it references.
FOREIGN_KEYS = {
    "raw_orders.user_id": "raw_customers",
    "raw_orders.store_id": "raw_stores",
    "raw_items.order_id": "raw_orders",
    "raw_items.product_id": "raw_products",
    "raw_tickets.order_id": "raw_orders",
    "raw_supplies.product_id": "raw_products",
}

_HOUR, _DAY = 3600, 86400


def orphan_references(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Return foreign key values with no parent row, including null, and their row counts.

    Child and parent keys are unioned and aggregated once, so duplicates cannot cause join fan-out.
    """
    key_dfs = []
    for child_column, parent in foreign_keys.items():
        child, name = child_column.split(".")
        sides = (
            (tables[child], name, False),
            (drop_null_keys(tables[parent], ["id"]), "id", True),
        )
        key_dfs += [
            df.select(
                lit(child_column).alias("child_column"),
                col(key).alias("missing_id"),
                lit(is_parent).alias("is_parent"),
            )
            for df, key, is_parent in sides
        ]
    return (
        union_by_name(*key_dfs)
        .groupBy("child_column", "missing_id")
        .agg(count("*").alias("row_count"), bool_or("is_parent").alias("has_parent"))
        .filter("NOT has_parent")
        .drop("has_parent")
    )


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate `id` values with their total and distinct row counts."""

    def find_duplicates(name: str, df: DataFrame) -> DataFrame:
        grouped_rows = drop_null_keys(df, ["id"]).groupBy(*map(column, df.columns))
        return (
            grouped_rows.agg(count("*").alias("_copies"))
            .groupBy("id")
            .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
            .filter("row_count > 1")
            .select(
                lit(name).alias("table_name"),
                col("id").cast("string").alias("id_text"),
                "row_count",
                "distinct_rows",
            )
        )

    return union_by_name(*(find_duplicates(name, df) for name, df in tables.items()))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls, missing-value markers and distinct non-missing values in each column.

    One scan per table counts missing values and estimates cardinality. Exact distinct counts are
    then computed per column, using the estimate to choose the number of tasks.
    """

    def normalize_nulls(df: DataFrame, name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return marker_to_null(column(name)) if is_string else without_nan(df, name)

    def summarize_column(df: DataFrame, name: str) -> Column:
        value = column(name)
        normalized = normalize_nulls(df, name)
        return struct(
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            (count(value) - count(normalized)).alias("marker_count"),
            approx_count_distinct(normalized).alias("estimate"),
        )

    def profile_table(table: str, df: DataFrame) -> Iterator[DataFrame]:
        summaries = df.agg(*(summarize_column(df, name) for name in df.columns)).first()
        for name, summary in zip(df.columns, summaries):
            yield distinct_values(
                df, normalize_nulls(df, name), summary.estimate
            ).select(
                lit(table).alias("table_name"),
                lit(name).alias("column_name"),
                lit(summary.row_count).cast("bigint").alias("row_count"),
                lit(summary.null_count).cast("bigint").alias("null_count"),
                lit(summary.marker_count).cast("bigint").alias("marker_count"),
                count("*").alias("distinct_count"),
            )

    return union_by_name(
        *(stats for table, df in tables.items() for stats in profile_table(table, df))
    )


def revenue_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile revenue between the item fact table and the order mart.

    The mart drops lines with no matching order and overcounts lines of duplicate orders.
    """
    combined = union_by_name(
        lines.select("order_id", "line_total", lit(True).alias("is_line")),
        orders.select("order_id", lit(False).alias("is_line")),
    )
    per_order = combined.groupBy("order_id").agg(
        count_if("is_line").alias("lines"),
        count_if(~col("is_line")).alias("copies"),
        money_sum(col("line_total")).alias("value"),
    )
    bucket = (
        when(isnull("order_id"), "no_order_id")
        .when(col("copies") == 0, "unknown_order")
        .when(col("copies") == 1, "single_order")
        .otherwise("repeated_order")
    )
    mart_value = when(isnotnull("order_id"), col("value") * col("copies"))
    return (
        per_order.filter("lines > 0")
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("value").alias("fact_value"),
            money_sum(mart_value).alias("mart_value"),
        )
    )


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Count orders per load date that arrived over an hour late, over a day late or undated."""
    delay = seconds_between(col("order_date"), col("loaded_at"))
    delays = orders.select(
        col("loaded_at").cast("date").alias("load_day"), delay.alias("delay")
    )
    return delays.groupBy("load_day").agg(
        count("*").alias("row_count"),
        count_if(isnull("delay")).alias("undated_count"),
        count_if(col("delay") > _HOUR).alias("over_hour_count"),
        count_if(col("delay") > _DAY).alias("over_day_count"),
        floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"),
    )
