"""Load CSV exports from franchise tills, where each file has its own header.

The exports table holds one entire file per row: `file_id`, `source_name` and `csv_text`.
Small files are parsed and validated within their row, without a shuffle. Large files are split
into chunks for parallel parsing, and an error in any chunk rejects the entire file.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.functions.csv_text import (
    first_record,
    header_cells,
    marker_to_null,
    infer_column_type,
    split_cells,
    split_into_chunks,
    split_records,
)
from tillhouse.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    line_total,
    nan_to_null,
    try_to_long,
)
from tillhouse.functions.text import matching_condition_names
from tillhouse.operators.columns import (
    parse_time_if_present,
    with_column_evaluated_once,
)
from tillhouse.operators.joins import key_join, lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import silver
from tillhouse.plans.rejections import log_rejections
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

FILE_VALIDATION_RESULTS = Table("bronze", "till_file_verdicts")
ITEM_FILE_VALIDATION_RESULTS = Table("bronze", "till_item_file_verdicts")

LARGE_FILE_BYTES = 2**20
RECORDS_PER_PIECE = 2000


def parse_files(exports: DataFrame, checks: Sequence[Column] = ()) -> DataFrame:
    """Parse each file into one or more rows of `header`, `records` (cell arrays) and `rejection`.

    Missing-value markers become null. A file is rejected if a record is longer than its header or
    any of the `checks` fails. Each check maps `header` and `records` to a rejection reason or null.
    """
    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    small_files = _parse_chunks(
        exports.filter(~is_large).withColumn("piece", lit(0)), checks
    )
    chunks = _parse_chunks(_split_into_chunks(exports.filter(is_large)), checks)
    rejections, metrics = materialize_with_metrics(
        chunks.groupBy("file_id").agg(F.min("rejection").alias("rejection"))
    )
    if not metrics["row_count"]:
        return small_files
    return union_by_name(
        small_files, key_join(chunks.drop("rejection"), rejections, "file_id")
    )


def _split_into_chunks(exports: DataFrame) -> DataFrame:
    """Split files into chunks that each repeat the header, and repartition by file and chunk."""
    text = col("csv_text")
    with_header = with_column_evaluated_once(exports, "first", first_record(text))
    chunks = posexplode_outer(split_into_chunks(text, RECORDS_PER_PIECE)).alias(
        "piece", "csv_text"
    )
    text_with_header = when(col("piece") == 0, text).otherwise(concat("first", text))
    return (
        with_header.select("file_id", "first", chunks)
        .select("file_id", "piece", text_with_header.alias("csv_text"))
        .repartition("file_id", "piece")
    )


def _parse_chunks(chunks: DataFrame, checks: Sequence[Column]) -> DataFrame:
    raw_rows = transform(split_records(col("csv_text")), split_cells)
    header = coalesce(get("rows", 0), array())
    records = transform(
        F.slice("rows", 2, size("rows")), lambda cells: transform(cells, marker_to_null)
    )
    first_long_row = get(
        F.filter("rows", lambda cells: size(cells) > size("header")), 0
    )
    length_error = concat(
        lit("record longer than its header: "), to_json(first_long_row)
    )

    tokenized = with_column_evaluated_once(chunks, "rows", raw_rows)
    parsed = tokenized.withColumns({"header": header, "records": records})
    validated = with_column_evaluated_once(
        parsed, "rejection", coalesce(length_error, *checks)
    )
    return validated.select("file_id", "piece", "header", "records", "rejection")


def scan_files(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Report rejected files and return the accepted records as `cells` with their `header`."""
    files = parse_files(exports)
    _report_validation_results(warehouse, FILE_VALIDATION_RESULTS, files)
    padding = array_repeat(lit(None).cast("string"), size("header") - size("cells"))
    return _accepted_records(files).withColumn("cells", concat("cells", padding))


def column_types(exports: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the nulls for each column of each accepted file.

    Columns of a file with no records default to string.
    """
    records = _accepted_files(parse_files(exports)).select(
        "file_id", "header", explode_outer("records").alias("cells")
    )
    cells = records.select(
        "file_id", "cells", posexplode("header").alias("index", "column_name")
    )
    cell = get("cells", "index")
    has_records = F.count("cells") > 0
    return cells.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        when(has_records, infer_column_type(cell))
        .otherwise("string")
        .alias("inferred_type"),
        (F.count("cells") - F.count(cell)).alias("null_count"),
    )


def required_columns(exports: DataFrame) -> DataFrame:
    """Resolve the order and product key columns in each file's header and list any missing keys."""
    is_orders = col("source_name") == "orders"
    is_items = col("source_name") == "items"
    order_key = when(
        is_orders, _first_in_header(silver.ORDER_ALIASES["order_id"])
    ).when(is_items, _first_in_header(["order_id"]))
    product_key = when(is_items, _first_in_header(silver.ITEM_PRODUCT_KEYS))
    missing = matching_condition_names(
        {
            "order_id": (is_orders | is_items) & order_key.isNull(),
            "product_id": is_items & product_key.isNull(),
        }
    )
    return with_column_evaluated_once(
        exports, "header", header_cells(col("csv_text"))
    ).select(
        "file_id",
        "source_name",
        order_key.alias("order_key"),
        product_key.alias("product_key"),
        missing.alias("missing_columns"),
    )


def dim_orders(exports: DataFrame) -> DataFrame:
    """Return records from accepted order files with canonical column names and string keys.

    `id` and `user_id` are populated only for files that also have the canonical column.
    """
    records = _accepted_records(parse_files(exports.filter("source_name = 'orders'")))
    key_columns = [
        _get_cell(*aliases).alias(key) for key, aliases in silver.ORDER_ALIASES.items()
    ]
    alias_columns = [
        when(_in_header(key), _get_cell(alias)).alias(alias)
        for key, alias in silver.ORDER_ALIASES.values()
    ]
    other_columns = [_get_cell(name).alias(name) for name in ("order_date", "status")]
    orders = records.select("file_id", *key_columns, *alias_columns, *other_columns)
    return parse_time_if_present(orders, "order_date")


def cast_failures(exports: DataFrame) -> DataFrame:
    """Count, per item file, each amount and quantity value that `fact_order_items` would reject."""
    records = _accepted_records(parse_files(exports.filter("source_name = 'items'")))
    check_results = [
        struct(
            lit(name).alias("column_name"),
            _get_cell(name).alias("cell"),
            (_in_header(name) & is_invalid(_get_cell(name))).alias("fails"),
        )
        for name, is_invalid in (
            ("amount", _is_bad_amount),
            ("quantity", _is_bad_quantity),
        )
    ]
    return (
        records.select("file_id", inline(array(*check_results)))
        .filter("fails")
        .groupBy("file_id", "column_name", "cell")
        .agg(F.count("*").alias("record_count"))
    )


def fact_order_items(
    warehouse: Warehouse, exports: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Build priced line items by applying the `silver.fact_order_items` rules to each item file.

    A file that would fail that model is rejected in full and reported. A file's `price` column
    conflicts with the catalog's, so without `amount` its line totals are 0 and a warning is logged.
    """
    files = parse_files(exports.filter("source_name = 'items'"), _item_file_checks())
    price_conflict = _in_header("price") & ~_in_header("amount")
    conflict_count = count_if(isnull("rejection") & price_conflict)
    if count := _report_validation_results(
        warehouse, ITEM_FILE_VALIDATION_RESULTS, files, zeroed=conflict_count
    )["zeroed"]:
        log.warning(
            "%d item files have a clashing price column, so their totals are 0", count
        )

    quantity = when(
        _in_header("quantity"), try_to_long(_get_cell("quantity"))
    ).otherwise(1)
    items = _accepted_records(files).select(
        "file_id",
        _get_cell("order_id").alias("order_id"),
        _get_cell(*silver.ITEM_PRODUCT_KEYS).try_cast("bigint").alias("product_id"),
        when(price_conflict, 0.0)
        .otherwise(_get_cell("amount").try_cast("double"))
        .alias("amount"),
        (_in_header("amount") | price_conflict).alias("has_amount"),
        quantity.alias("quantity"),
    )
    prices = silver.product_catalog(raw_products).select("product_id", "price")
    unit_price = when(col("has_amount"), col("amount")).otherwise(
        nan_to_null(col("price"))
    )
    return lookup_join(items, prices, "product_id").select(
        "file_id",
        "order_id",
        "product_id",
        unit_price.alias("unit_price"),
        "quantity",
        line_total(unit_price, col("quantity")).alias("line_total"),
    )


def _item_file_checks() -> list[Column]:
    """Return the item file checks. Each evaluates to a rejection reason, or null if it passes."""

    def check_required_column(*names: str) -> Column:
        return when(_first_in_header(names).isNull(), f"no {' or '.join(names)} column")

    def check_values(is_invalid, *names: str) -> Column:
        cells = transform("records", lambda record: get(record, _header_index(names)))
        invalid = transform(
            F.filter(cells, is_invalid), lambda cell: coalesce(cell, lit("null"))
        )
        return concat(
            lit("unusable "), _first_in_header(names), lit(": "), get(invalid, 0)
        )

    return [
        check_required_column("order_id"),
        check_required_column(*silver.ITEM_PRODUCT_KEYS),
        check_values(
            lambda cell: ~is_integer_text(cell) & cell.isNotNull(),
            *silver.ITEM_PRODUCT_KEYS,
        ),
        check_values(_is_bad_amount, "amount"),
        check_values(_is_bad_quantity, "quantity"),
    ]


def _is_bad_amount(cell: Column) -> Column:
    return cell.isNotNull() & ~is_decimal_text(cell)


def _is_bad_quantity(cell: Column) -> Column:
    return when(is_decimal_text(cell), try_to_long(cell)).isNull()


def _report_validation_results(
    warehouse: Warehouse, table: Table, files: DataFrame, **measures: Column
) -> dict:
    """Write each file's validation result, log rejections and return the table's metrics."""
    results = warehouse.replace(
        table,
        files.filter("piece = 0").select("file_id", "header", "rejection"),
        measures={"rejected": F.count("rejection"), **measures},
    )
    metrics = warehouse.require_version(table).figures
    rejected = results.filter("rejection IS NOT NULL").drop("header")
    log_rejections(rejected, metrics["rejected"], table)
    return metrics


def _accepted_files(files: DataFrame) -> DataFrame:
    return files.filter("rejection IS NULL")


def _accepted_records(files: DataFrame) -> DataFrame:
    return _accepted_files(files).select(
        "file_id", "header", explode("records").alias("cells")
    )


def _in_header(name: str) -> Column:
    return array_contains("header", name)


def _first_in_header(names: Sequence[str]) -> Column:
    return coalesce(*(when(_in_header(name), name) for name in names))


def _header_index(names: Sequence[str]) -> Column:
    return (array_position("header", _first_in_header(names)) - 1).cast("int")


def _get_cell(*names: str) -> Column:
    """Return the cell for the first of `names` found in the file's header, or null if none is."""
    return get("cells", _header_index(names))
