"""Erase customers' personal data from the warehouse, leaving every total and count as it was."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnotnull, lit, when

from tillhouse.errors import MissingColumnError
from tillhouse.operators.columns import find_first_column, make_unique_name
from tillhouse.operators.joins import key_join
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import tables
from tillhouse.plans.incremental import CURRENT_ORDERS
from tillhouse.plans.silver import ORDER_ALIASES, TICKET_ALIASES
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_CUSTOMER_TABLES = (tables.RAW_CUSTOMERS, tables.DIM_CUSTOMERS)
_TICKET_TABLES = (tables.RAW_TICKETS, tables.TICKETS)
_ORDER_TABLES = (
    tables.RAW_ORDERS,
    tables.DIM_ORDERS,
    CURRENT_ORDERS,
    tables.AVG_ORDER_VALUE,
    tables.TICKETS_PER_ORDER,
)

# Takes a table and returns (the table after erasure, the rows deleted or redacted).
_Eraser = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Erasure:
    """Affected row counts per table, and the folders that may still contain the erased data."""

    rows: dict[Table, int]
    folders_to_remove: list[str]


def erase_customers(
    spark: SparkSession, root: str, customers: DataFrame, **options
) -> Erasure:
    """Erase the customers whose ids are in the single-column DataFrame `customers`.

    Deletes their customer rows, nulls the customer id and note on their orders, and nulls the
    message on those orders' tickets. An interrupted or completed erasure is safe to rerun.

    Older table versions written by this process are deleted. The library never deletes versions
    from earlier runs, so the erasure is complete only once `folders_to_remove` are deleted too.
    Source files are not modified, and refreshing from them restores the data.
    """
    warehouse = Warehouse(spark, root, **options)
    warehouse.require_version(tables.DIM_ORDERS)
    existing = warehouse.tables()
    ids = materialize(customers.distinct())

    def erase_tables(targets: Sequence[Table], eraser: _Eraser) -> dict[Table, int]:
        def erase_table(table: Table) -> tuple[Table, int]:
            if count := eraser(warehouse.read(table))[1].count():
                warehouse.rewrite(table, lambda df: eraser(df)[0])
            warehouse.free_unused(table, keep=1)
            log.info("Erasure removed or changed %d rows of %s", count, table)
            return table, count

        return dict(
            run_concurrently(
                spark, erase_table, [table for table in targets if table in existing]
            )
        )

    # Redact tickets first: anonymizing orders removes the only link from customers to tickets.
    order_id_dfs = (
        _find_customer_order_ids(warehouse.read(table), ids)
        for table in _ORDER_TABLES
        if table in existing
    )
    order_ids = materialize(union_by_name(*order_id_dfs).distinct())
    counts = erase_tables(
        _TICKET_TABLES, lambda df: _redact_ticket_messages(df, order_ids)
    )
    counts |= erase_tables(_CUSTOMER_TABLES, lambda df: _delete_customers(df, ids))
    counts |= erase_tables(_ORDER_TABLES, lambda df: _anonymize_orders(df, ids))

    stale_folders = [
        folder for table in counts for folder in warehouse.unused_folders(table, keep=1)
    ]
    if stale_folders:
        log.warning(
            "To complete the erasure, remove these older versions: %s",
            " ".join(stale_folders),
        )
    return Erasure(counts, stale_folders)


def _find_customer_order_ids(orders: DataFrame, ids: DataFrame) -> DataFrame:
    flagged_df, is_match = _flag_matching_rows(
        orders, [_resolve_key_column(orders, ORDER_ALIASES["customer_id"])], ids
    )
    return (
        flagged_df.filter(is_match)
        .select(_resolve_key_column(orders, ORDER_ALIASES["order_id"]))
        .toDF("order_id")
    )


def _delete_customers(
    customers: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged_df, is_match = _flag_matching_rows(
        customers, [_resolve_key_column(customers, ("customer_id", "id"))], ids
    )
    return flagged_df.filter(~is_match).to(customers.schema), flagged_df.filter(
        is_match
    )


def _anonymize_orders(orders: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    aliases = ORDER_ALIASES["customer_id"]
    return _redact_columns(
        orders, [_resolve_key_column(orders, aliases)], ids, [*aliases, "note"]
    )


def _redact_ticket_messages(
    tickets: DataFrame, order_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    # Records in the same feed may use either alias for the order id.
    keys = [name for name in TICKET_ALIASES["order_id"] if name in tickets.columns]
    return _redact_columns(tickets, keys, order_ids, ["message"])


def _redact_columns(
    df: DataFrame, keys: Sequence[str], ids: DataFrame, pii_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    flagged_df, is_match = _flag_matching_rows(df, keys, ids)
    cols = [name for name in pii_cols if name in df.columns]
    redacted_df = flagged_df.withColumns(
        {name: when(~is_match, col(name)) for name in cols}
    )
    has_pii = array_contains(array(lit(False), *map(isnotnull, cols)), True)
    return redacted_df.to(df.schema), flagged_df.filter(is_match & has_pii)


def _flag_matching_rows(
    df: DataFrame, keys: Sequence[str], ids: DataFrame
) -> tuple[DataFrame, Column]:
    """Return `df` with flag columns, and a predicate true if any key is in the distinct `ids`."""
    is_match = lit(False)
    for key, hot_keys in [(key, find_hot_keys(df, key)) for key in keys]:
        flag_col = make_unique_name("listed", df.columns)
        df = key_join(
            df, ids.toDF(key).withColumn(flag_col, lit(True)), key, hot=hot_keys
        )
        is_match |= isnotnull(flag_col)
    return df, is_match


def _resolve_key_column(df: DataFrame, aliases: Sequence[str]) -> str:
    if name := find_first_column(df, aliases):
        return name
    raise MissingColumnError(
        f"Cannot erase without {' or '.join(aliases)} among {df.columns}"
    )
