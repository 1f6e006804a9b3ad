"""Expose a directory of source tables as silver and gold models without materializing them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import gold, silver


class Dataset:
    """Reads `<folder>/<table>.parquet`, which may be a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._opened: dict[str, DataFrame] = {}

    def location(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._spark.read.parquet(self.location(table))
        return self._opened[table]

    def named(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self[table] for table in tables}

    @cached_property
    def orders(self) -> DataFrame:
        return silver.dim_orders(self["raw_orders"])

    @cached_property
    def items(self) -> DataFrame:
        return silver.order_items(self["raw_items"])

    @cached_property
    def lines(self) -> DataFrame:
        return silver.fact_order_items(self["raw_items"], self["raw_products"])

    @cached_property
    def tickets(self) -> DataFrame:
        return silver.tickets(self["raw_tickets"])

    @cached_property
    def customers(self) -> DataFrame:
        return silver.dim_customers(self["raw_customers"])

    @cached_property
    def valued_orders(self) -> DataFrame:
        """Orders enriched with `order_total`."""
        return gold.with_order_total(self.orders, self.lines)

    @cached_property
    def measured_orders(self) -> DataFrame:
        """Orders enriched with `order_total` and `ticket_count`."""
        return gold.with_total_and_tickets(self.orders, self.lines, self.tickets)
