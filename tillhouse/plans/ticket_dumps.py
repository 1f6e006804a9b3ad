"""Load JSON Lines dumps from an external help desk, accepting or rejecting each dump in full.

The feed has one row per line: `line_id` (sort key), `feed_id` (dump identifier) and `line_text`.
Dumps can be arbitrarily large, so they are validated with aggregations and never collected.
Very large dumps are salted by `line_id` to avoid skew in the join to their validation results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    regexp_extract,
    schema_of_variant,
    size,
    when,
)

from tillhouse.functions.json_text import json_fields, json_type, json_value
from tillhouse.functions.text import has_text, matching_condition_names
from tillhouse.operators.columns import (
    parse_time_if_present,
    make_unique_name,
    with_column_evaluated_once,
)
from tillhouse.operators.joins import key_join
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.rows import drop_blank_lines
from tillhouse.operators.skew import hot_keys_from_counts, materialize_key_counts
from tillhouse.plans import refresh, tables
from tillhouse.plans.rejections import log_rejections
from tillhouse.plans.silver import TICKET_ALIASES, TICKET_KEYS
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Table, Warehouse

DUMP_VALIDATION_RESULTS = Table("bronze", "ticket_dump_verdicts")

# Known help desk JSON keys and their types. Each becomes a column even if no line contains it.
KNOWN_KEYS = {
    "id": "string",
    "ticket_id": "string",
    "order_id": "bigint",
    "orderID": "bigint",
    "created_at": "string",
    "ticket_created_at": "string",
    "status": "string",
    "ticket_status": "string",
    "channel": "string",
    "ticket_channel": "string",
    "message": "string",
    "tags": "array<string>",
    "meta": "struct<priority: string, sla_hours: bigint>",
}

_ALIASES = [alias for aliases in TICKET_ALIASES.values() for alias in aliases]
_UNPARSEABLE = ("empty", "malformed")
_UNUSABLE = (*_UNPARSEABLE, "missing_columns")


def parse_json_lines(feed: DataFrame) -> DataFrame:
    """Add the parsed `fields` and an `is_malformed` flag. Blank lines parse to null, unflagged."""
    parsed = with_column_evaluated_once(feed, "fields", json_fields(col("line_text")))
    return parsed.withColumn(
        "is_malformed", isnull("fields") & has_text(col("line_text"))
    )


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Return lines that are not a single strict JSON object. Line numbers exclude blank lines."""
    lines = parse_json_lines(drop_blank_lines(feed, "line_text")).select(
        "line_id",
        "feed_id",
        when(col("is_malformed"), col("line_text")).alias("line_text"),
    )
    numbered = SlicedWindow(feed, "feed_id", col("line_id")).row_number(
        lines, "line_no"
    )
    return numbered.filter("line_text IS NOT NULL").select(
        "line_id", "feed_id", "line_no", "line_text"
    )


def key_drift(feed: DataFrame) -> DataFrame:
    """Return line and dump counts and first/last seen times per top-level key and JSON type."""
    entries = parse_json_lines(feed).select("feed_id", "fetched_at", explode("fields"))
    return entries.groupBy(
        col("key").alias("key_name"), json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("line_count"),
        count_distinct("feed_id").alias("dump_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def validate_dumps(feed: DataFrame) -> DataFrame:
    """Return one row per dump with its `verdict`, validation metrics and aliases (`dump_keys`).

    `verdict` is the first matching status: empty, malformed, missing_columns or accepted.
    """
    has_key = {key: count_if(map_contains_key("fields", key)) > 0 for key in _ALIASES}
    unknown_keys = array_except(map_keys("fields"), lit([*KNOWN_KEYS]))
    summaries = (
        parse_json_lines(feed)
        .groupBy("feed_id")
        .agg(
            (count("fields") + count_if("is_malformed")).alias("line_count"),
            count_if("is_malformed").alias("malformed_count"),
            F.min(when(col("is_malformed"), col("line_id"))).alias("first_bad_line_id"),
            matching_condition_names(has_key).alias("dump_keys"),
            bool_or(size(unknown_keys) > 0).alias("has_other_keys"),
        )
    )
    missing = matching_condition_names(
        {
            key: ~arrays_overlap("dump_keys", lit([*TICKET_ALIASES[key]]))
            for key in TICKET_KEYS
        }
    )
    status = (
        when(col("line_count") == 0, "empty")
        .when(col("malformed_count") > 0, "malformed")
        .when(size(missing) > 0, "missing_columns")
        .otherwise("accepted")
    )
    return summaries.withColumn("verdict", status).withColumn(
        "missing_columns", when(status == "missing_columns", missing).otherwise(array())
    )


def build_validation_report(feed: DataFrame) -> DataFrame:
    """Return each dump's validation result and `first_bad_line` number, excluding blank lines."""
    results, hot_keys = materialize_key_counts(
        validate_dumps(feed), "feed_id", "line_count"
    )
    malformed = results.filter("verdict = 'malformed'").select(
        "feed_id", "first_bad_line_id"
    )
    positions = (
        key_join(
            drop_blank_lines(feed, "line_text"),
            malformed,
            "feed_id",
            "inner",
            hot_keys,
            "line_id",
        )
        .filter("line_id <= first_bad_line_id")
        .groupBy("feed_id")
        .agg(count("*").alias("first_bad_line"))
    )
    return key_join(results, positions, "feed_id").select(
        "feed_id",
        "line_count",
        "malformed_count",
        "first_bad_line",
        "verdict",
        "missing_columns",
    )


def land_dumps(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite the bronze ticket table with the records of all dumps that parse without errors.

    Every key becomes a column. Unknown keys use a scalar type compatible with all their values,
    falling back to variant. `dump_keys` lists the aliases present in the line's dump, since a
    column cannot distinguish a missing key from a null value.
    """
    lines = _validate_and_filter_dumps(warehouse, feed, refused=_UNPARSEABLE)
    key_types = KNOWN_KEYS | _infer_unknown_key_types(lines.filter("has_other_keys"))
    return warehouse.replace(tables.RAW_TICKETS, _extract_columns(lines, key_types))


def load_tickets(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return conformed tickets directly from the feed, persisting only the validation results."""
    return conform_records(
        _extract_columns(
            _validate_and_filter_dumps(warehouse, feed, refused=_UNUSABLE), KNOWN_KEYS
        )
    )


def conform_records(records: DataFrame) -> DataFrame:
    """Conform bronze records, resolving column aliases per dump rather than per row.

    Dumps missing the ticket ID or order ID key are dropped. `ticket_id_1` preserves the original
    `ticket_id` for dumps where `id` takes precedence.
    """

    def resolve_alias(aliases: tuple[str, str]) -> Column:
        preferred, fallback = aliases
        has_preferred = array_contains("dump_keys", preferred)
        return when(has_preferred, col(preferred)).otherwise(col(fallback))

    for key in TICKET_KEYS:
        records = records.filter(
            arrays_overlap("dump_keys", lit([*TICKET_ALIASES[key]]))
        )
    ticket_id, *others = (
        resolve_alias(names).alias(key) for key, names in TICKET_ALIASES.items()
    )
    shadowed_id = when(array_contains("dump_keys", "id"), col("ticket_id"))
    df = records.select(
        "line_id", "feed_id", ticket_id, shadowed_id.alias("ticket_id_1"), *others
    )
    return parse_time_if_present(df, "ticket_created_at")


def refresh_support_mart(
    warehouse: Warehouse, feed: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Rebuild only the support mart and its four upstream tables."""
    ingest_tasks = (
        lambda: land_dumps(warehouse, feed),
        lambda: warehouse.replace(tables.RAW_ORDERS, raw_orders),
    )
    run_concurrently(warehouse.spark, lambda task: task(), ingest_tasks)
    tickets_model = refresh.Model(
        tables.TICKETS, conform_records, (tables.RAW_TICKETS,)
    )
    refresh.build_models(warehouse, [refresh.ORDERS, tickets_model])
    refresh.build_models(warehouse, [refresh.SUPPORT_MART])
    return warehouse.read(tables.TICKETS_PER_ORDER)


def _validate_and_filter_dumps(
    warehouse: Warehouse, feed: DataFrame, refused: tuple[str, ...]
) -> DataFrame:
    """Write validation results, log rejections and return the remaining dumps' parsed lines."""
    is_rejected = col("verdict").isin(*refused)
    metric_exprs = {
        "rejected": count_if(is_rejected),
        "most_lines": F.max("line_count"),
    }
    results = warehouse.replace(
        DUMP_VALIDATION_RESULTS, validate_dumps(feed), measures=metric_exprs
    )
    metrics = warehouse.require_version(DUMP_VALIDATION_RESULTS).figures
    log_columns = ("feed_id", "verdict", "first_bad_line_id", "missing_columns")
    log_rejections(
        results.filter(is_rejected).select(*log_columns),
        metrics["rejected"],
        DUMP_VALIDATION_RESULTS,
    )
    accepted = results.filter(~is_rejected).select(
        "feed_id", "dump_keys", "has_other_keys"
    )
    hot_keys = hot_keys_from_counts(
        results, "feed_id", "line_count", metrics["most_lines"]
    )
    lines = drop_blank_lines(feed, "line_text")
    return parse_json_lines(
        key_join(lines, accepted, "feed_id", "inner", hot_keys, "line_id")
    )


def _infer_unknown_key_types(lines: DataFrame) -> dict[str, str]:
    """Infer the column type of each key that is not in `KNOWN_KEYS`."""
    observed = (
        lines.select(explode("fields"))
        .filter(~col("key").isin(*KNOWN_KEYS))
        .groupBy("key")
        .agg(collect_set(regexp_extract(schema_of_variant("value"), r"\w+", 0)))
        .collect()
    )
    return {key: _common_type(set(types) - {"VOID"}) for key, types in sorted(observed)}


def _common_type(types: set[str]) -> str:
    candidates = {
        "string": {"STRING"},
        "boolean": {"BOOLEAN"},
        "bigint": {"BIGINT"},
        "double": {"BIGINT", "DECIMAL", "DOUBLE"},
    }
    return next(
        (dtype for dtype, allowed in candidates.items() if types <= allowed), "variant"
    )


def _extract_columns(lines: DataFrame, key_types: dict[str, str]) -> DataFrame:
    """Extract one column per key, adding a suffix to empty or conflicting names."""
    columns = {name: col(name) for name in ("line_id", "feed_id", "dump_keys")}
    for key, dtype in key_types.items():
        columns[make_unique_name(key, columns)] = json_value(col("fields")[key], dtype)
    return lines.select(*(value.alias(name) for name, value in columns.items()))
