"""The batch jobs that rebuild the warehouse, for any outside scheduler to submit.

Each layer is built from the stored layer below it, and each table is replaced in one step. A run
that stops leaves every table whole, at either its old or its new version.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidInputError
from tillhouse.operators.columns import find_first_column
from tillhouse.plans import gold, silver, tables
from tillhouse.session import run_concurrently
from tillhouse.sources import schemas
from tillhouse.sources.locations import Source
from tillhouse.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Spark datetime patterns (e.g. "MM/dd/yyyy") accepted in addition to ISO 8601, keyed by source.
DateFormats = Mapping[str, Sequence[str]]

# Candidate names, per table, of the date column that the source's model parses.
_DATE_COLUMNS = {
    tables.RAW_ORDERS: ("order_date",),
    tables.DIM_ORDERS: ("order_date",),
    tables.RAW_TICKETS: silver.TICKET_ALIASES["ticket_created_at"],
    tables.TICKETS: ("ticket_created_at",),
}


@dataclass(frozen=True)
class Model:
    """A target table with its build function, input tables and summary metrics."""

    table: Table
    build: Callable[..., DataFrame]
    inputs: tuple[Table, ...]
    headline: Callable[[], Mapping[str, Column]] = dict

    def input_versions(self, warehouse: Warehouse) -> dict[str, int]:
        """Return the latest version number of each input, keyed by table name."""
        return {
            str(table): warehouse.require_version(table).number for table in self.inputs
        }

    def store(
        self,
        warehouse: Warehouse,
        *inputs: DataFrame,
        built_from: dict | None = None,
        **options,
    ) -> DataFrame:
        """Build the model from `inputs` and `options`, overwrite its table and read it back."""
        df = self.build(*inputs, **options)
        metric_exprs = {**self.headline(), **_date_count(self.table, df)}
        return warehouse.replace(
            self.table, df, measures=metric_exprs, built_from=built_from
        )


CUSTOMERS = Model(tables.DIM_CUSTOMERS, silver.dim_customers, (tables.RAW_CUSTOMERS,))
ORDERS = Model(tables.DIM_ORDERS, silver.dim_orders, (tables.RAW_ORDERS,))
ORDER_ITEMS = Model(
    tables.FACT_ORDER_ITEMS,
    silver.fact_order_items,
    (tables.RAW_ITEMS, tables.RAW_PRODUCTS),
)
TICKETS = Model(tables.TICKETS, silver.tickets, (tables.RAW_TICKETS,))
ORDER_VALUE_MART = Model(
    tables.AVG_ORDER_VALUE,
    gold.avg_order_value,
    (tables.DIM_ORDERS, tables.FACT_ORDER_ITEMS),
    gold.order_value_headline,
)
SUPPORT_MART = Model(
    tables.TICKETS_PER_ORDER,
    gold.tickets_per_order,
    (tables.DIM_ORDERS, tables.TICKETS),
    gold.support_headline,
)

SILVER = (CUSTOMERS, ORDERS, ORDER_ITEMS, TICKETS)
GOLD = (ORDER_VALUE_MART, SUPPORT_MART)

DATED_SOURCES = {"raw_orders": ORDERS, "raw_tickets": TICKETS}


def full_refresh(
    spark: SparkSession,
    sources: Mapping[str, Source],
    root: str,
    *,
    resume: bool = False,
    date_formats: DateFormats | None = None,
    **storage_options,
) -> Warehouse:
    """Rebuild all 13 tables under `root` from the seven sources.

    With `resume`, tables already built from the same files or input versions are skipped, so an
    interrupted run continues where it left off. Dates that match neither ISO 8601 nor their
    source's `date_formats` become null, and their count is logged as a warning. All refresh jobs
    pass `storage_options`, such as `keep_versions`, to `Warehouse`.
    """
    warehouse = Warehouse(spark, root, **storage_options)
    return rebuild(warehouse, sources, resume=resume, date_formats=date_formats)


def mart_refresh(
    spark: SparkSession,
    mart: str,
    sources: Mapping[str, Source],
    root: str,
    *,
    resume: bool = False,
    date_formats: DateFormats | None = None,
    **storage_options,
) -> Warehouse:
    """Rebuild only one mart and its upstream tables. Options are the same as for `full_refresh`."""
    model = next((model for model in GOLD if model.table.name == mart), None)
    if model is None:
        raise InvalidInputError(
            f"{mart} is none of {', '.join(m.table.name for m in GOLD)}"
        )
    upstream = [dependency for dependency in SILVER if dependency.table in model.inputs]
    raw_tables = {table for dependency in upstream for table in dependency.inputs}
    names = [
        name
        for name in schemas.SCHEMAS_BY_SOURCE
        if tables.bronze_table(name) in raw_tables
    ]
    _require_sources(sources, names)
    mart_sources = {name: sources[name] for name in names}
    warehouse = Warehouse(spark, root, **storage_options)
    return _build_layers(
        warehouse, mart_sources, [upstream, [model]], resume, date_formats
    )


def gold_refresh(spark: SparkSession, root: str, **storage_options) -> Warehouse:
    """Rebuild only the two marts from the stored silver tables. Intended to run hourly."""
    warehouse = Warehouse(spark, root, **storage_options)
    build_models(warehouse, GOLD)
    return warehouse


def rebuild(
    warehouse: Warehouse,
    sources: Mapping[str, Source],
    *,
    resume: bool = False,
    date_formats: DateFormats | None = None,
) -> Warehouse:
    """Run a full refresh on an existing `Warehouse` instance. See `full_refresh`."""
    _require_sources(sources, schemas.SCHEMAS_BY_SOURCE)
    return _build_layers(warehouse, sources, [SILVER, GOLD], resume, date_formats)


def count_unparseable_dates(warehouse: Warehouse, source: str) -> int:
    """Count the source's dates that failed to parse in its last refresh, using write metrics."""
    model = DATED_SOURCES[source]
    raw, parsed = (
        warehouse.require_version(t).figures for t in (*model.inputs, model.table)
    )
    return (
        raw["dates"] - parsed["dates"] if "dates" in raw.keys() & parsed.keys() else 0
    )


def land_sources(
    warehouse: Warehouse, sources: Mapping[str, Source], *, resume: bool = False
) -> None:
    """Overwrite each source's bronze table with the unmodified source rows."""

    def land_source(name: str) -> None:
        table = tables.bronze_table(name)
        fingerprint = sources[name].fingerprint(warehouse.spark)
        if not (resume and _register_if_current(warehouse, table, fingerprint)):
            df = sources[name].read(warehouse.spark)
            metric_exprs = _date_count(table, df)
            warehouse.replace(table, df, measures=metric_exprs, built_from=fingerprint)

    run_concurrently(warehouse.spark, land_source, sources)


def build_models(
    warehouse: Warehouse,
    models: Iterable[Model],
    *,
    resume: bool = False,
    date_formats: DateFormats | None = None,
) -> None:
    """Rebuild models concurrently from their stored inputs. They must not depend on each other."""
    formats = {
        DATED_SOURCES[name]: [*patterns]
        for name, patterns in (date_formats or {}).items()
    }

    def build_model(model: Model) -> None:
        versions = model.input_versions(warehouse)
        options = {"date_formats": formats[model]} if model in formats else {}
        if not (
            resume and _register_if_current(warehouse, model.table, versions | options)
        ):
            inputs = (
                warehouse.read(table, versions[str(table)]) for table in model.inputs
            )
            model.store(warehouse, *inputs, built_from=versions | options, **options)

    run_concurrently(warehouse.spark, build_model, models)


def _require_sources(sources: Mapping[str, Source], names: Iterable[str]) -> None:
    if missing := [name for name in names if name not in sources]:
        raise InvalidInputError(f"No location is given for {', '.join(missing)}")


def _build_layers(
    warehouse: Warehouse,
    sources: Mapping[str, Source],
    layers: Iterable[Iterable[Model]],
    resume: bool,
    date_formats: DateFormats | None,
) -> Warehouse:
    if unknown := sorted({*(date_formats or ())} - {*DATED_SOURCES}):
        raise InvalidInputError(f"No dates are parsed from {', '.join(unknown)}")
    land_sources(warehouse, sources, resume=resume)
    for models in layers:
        build_models(warehouse, models, resume=resume, date_formats=date_formats)
    for name in sorted(DATED_SOURCES.keys() & sources.keys()):
        count = count_unparseable_dates(warehouse, name)
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d unreadable dates",
            name,
            count,
        )
    return warehouse


def _date_count(table: Table, df: DataFrame) -> dict[str, Column]:
    date_column = find_first_column(df, _DATE_COLUMNS.get(table, ()))
    return {"dates": F.count(date_column)} if date_column else {}


def _register_if_current(
    warehouse: Warehouse, table: Table, inputs: dict | None
) -> bool:
    """Register the table for SQL queries, as a write would, if it was built from `inputs`."""
    version = warehouse.version(table)
    if version is None or inputs is None or version.built_from != inputs:
        return False
    log.info(
        "Keeping version %d of %s, as its input has not changed", version.number, table
    )
    warehouse.publish(table)
    return True
