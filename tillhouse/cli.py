"""Command-line interface for interactive and scheduled runs: `python -m tillhouse <command>`."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.named_queries import QUERIES
from tillhouse.operators.rows import preview
from tillhouse.plans import erasure, incremental, refresh
from tillhouse.session import build_session
from tillhouse.sources import schemas
from tillhouse.sources.locations import export_sources, parquet_sources
from tillhouse.storage.warehouse import LAYERS, Table, Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `TillhouseError`."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        arguments.run(
            spark or build_session(f"tillhouse {arguments.command}"), arguments
        )
    except TillhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _full_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild all bronze, silver and gold tables from the sources, or only those of one mart."""
    if arguments.parquet:
        sources = parquet_sources(arguments.sources)
    else:
        declared_schemas = (
            schemas.SCHEMAS_BY_SOURCE if arguments.declared_types else None
        )
        sources = export_sources(arguments.sources, declared_schemas)
    location_overrides = dict(arguments.source)
    sources = {
        name: replace(
            source,
            location=location_overrides.get(name, source.location),
            multi_line=name not in arguments.single_line,
        )
        for name, source in sources.items()
    }
    date_formats: dict[str, list[str]] = {}
    for name, pattern in arguments.date_format:
        date_formats.setdefault(name, []).append(pattern)
    options = {"resume": arguments.resume, "date_formats": date_formats}
    if arguments.mart:
        refresh.mart_refresh(
            spark, arguments.mart, sources, arguments.warehouse, **options
        )
    else:
        refresh.full_refresh(spark, sources, arguments.warehouse, **options)


def _gold_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the two marts from the stored silver tables."""
    if arguments.incremental:
        incremental.update_marts(Warehouse(spark, arguments.warehouse))
    else:
        refresh.gold_refresh(spark, arguments.warehouse)


def _tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the stored tables."""
    for table in Warehouse(spark, arguments.warehouse).tables():
        print(table, table.flat_name, sep="\t")


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show a table's first rows, by its first column."""
    df = Warehouse(spark, arguments.warehouse).read(
        Table(arguments.layer, arguments.table)
    )
    _write_or_show(preview(df, df.columns[0], arguments.rows), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables."""
    Warehouse(spark, arguments.warehouse).publish_all()
    _write_or_show(spark.sql(arguments.statement), arguments)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a table that batches have left in many small files."""
    Warehouse(spark, arguments.warehouse).compact(
        Table(arguments.layer, arguments.table)
    )


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the folders that may be removed while no job is writing."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Erase customers' personal data, and list the older folders that must then be removed."""
    customers_df = spark.read.parquet(arguments.customers).select("customer_id")
    for folder in erasure.erase_customers(
        spark, arguments.warehouse, customers_df
    ).folders_to_remove:
        print(folder)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made model, report, stream or prediction on Parquet source tables."""
    _write_or_show(QUERIES[arguments.name](spark, arguments.data_dir), arguments)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=60)


def _parse_source_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in schemas.SCHEMAS_BY_SOURCE or not value:
        sources = ", ".join(schemas.SCHEMAS_BY_SOURCE)
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE for one of {sources}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="the warehouse's root folder")
    table_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    table_parser.add_argument("layer", choices=LAYERS)
    table_parser.add_argument("table")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *parents) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    _add_source_options(add_command("full-refresh", _full_refresh, warehouse_parser))
    add_command("gold-refresh", _gold_refresh, warehouse_parser).add_argument(
        "--incremental",
        action="store_true",
        help="merge in only what was appended to silver",
    )
    add_command("tables", _tables, warehouse_parser)
    add_command("preview", _preview, table_parser, output_parser)
    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("statement")
    add_command("compact", _compact, table_parser)
    add_command("unused", _unused, warehouse_parser)
    add_command("erase", _erase, warehouse_parser).add_argument(
        "customers", help="a Parquet table with the column customer_id"
    )
    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query_fn in QUERIES.items():
        query_parser = query_subparsers.add_parser(
            name, help=query_fn.__doc__, parents=[output_parser]
        )
        query_parser.add_argument("data_dir", help="the folder of <table>.parquet")
    return parser


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "sources", help="the folder of raw_<entity>.csv and raw_tickets.jsonl"
    )
    flags = {
        "--parquet": "read raw_<entity>.parquet instead",
        "--declared-types": "use the standard layouts instead of inferring types",
        "--resume": "keep the tables whose input is unchanged",
    }
    for flag, help_text in flags.items():
        command.add_argument(flag, action="store_true", help=help_text)
    command.add_argument(
        "--source",
        type=_parse_source_setting,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="read one source from another path or URL",
    )
    command.add_argument(
        "--single-line",
        choices=schemas.SCHEMAS_BY_SOURCE,
        action="append",
        default=[],
        metavar="NAME",
        help="this CSV source has no quoted line breaks, so none are looked for",
    )
    command.add_argument(
        "--date-format",
        type=_parse_source_setting,
        action="append",
        default=[],
        metavar="NAME=PATTERN",
        help="accept a pattern such as MM/dd/yyyy beside ISO 8601 in raw_orders or raw_tickets",
    )
    command.add_argument(
        "--mart",
        choices=[mart.table.name for mart in refresh.GOLD],
        help="build only this mart and the tables that it comes from",
    )
