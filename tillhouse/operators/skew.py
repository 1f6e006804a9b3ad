"""Finding the keys that have too many rows for one task."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.operators.columns import column
from tillhouse.storage.scratch import materialize_with_metrics

HOT_KEY_ROWS = 100_000

# A hot key has this many rows in the sample, which is enough to tell it from chance.
_SAMPLED_ROWS_PER_HOT_KEY = 50

# Any further key has under a ten-thousandth of the rows, and takes the ordinary path.
_MAX_HOT_KEYS = 10_000


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """The key's values, null included, that have about `HOT_KEY_ROWS` rows or more.

    This runs a job over a thin sample of the one column. The answer only decides how work is
    spread, never what it gives.
    """
    needed = min(_SAMPLED_ROWS_PER_HOT_KEY, HOT_KEY_ROWS)
    sample = rows.select(column(key).alias("value")).sample(
        needed / HOT_KEY_ROWS, seed=0
    )
    return _most_frequent_values(sample.groupBy("value").count(), needed)


def materialize_key_counts(
    counts: DataFrame, key: str, count: str
) -> tuple[DataFrame, list]:
    """Store a table whose `count` says how many rows each key has elsewhere, and list its hot keys.

    The counts are exact, so this needs no sample, and no job of its own unless a key is hot.
    """
    stored, figures = materialize_with_metrics(counts, most=F.max(count))
    return stored, hot_keys_from_counts(stored, key, count, figures["most"])


def hot_keys_from_counts(
    counts: DataFrame, key: str, count: str, most: int | None
) -> list:
    """The hot keys of a stored table of counts whose largest count is `most`."""
    if (most or 0) < HOT_KEY_ROWS:
        return []
    frequent = counts.filter(col(count) >= HOT_KEY_ROWS).groupBy(
        column(key).alias("value")
    )
    return _most_frequent_values(
        frequent.agg(F.max(count).alias("count")), HOT_KEY_ROWS
    )


def null_safe_isin(key: str, values: Collection) -> Column:
    """Whether the key is one of the values, which may include null."""
    listed = column(key).isin([value for value in values if value is not None])
    return listed | column(key).isNull() if None in values else listed


def _most_frequent_values(counts: DataFrame, needed: int) -> list:
    frequent = counts.filter(col("count") >= needed)
    return [row.value for row in frequent.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
