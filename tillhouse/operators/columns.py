"""Operators that handle schema drift in column names. They read only the schema and trigger no job.

Name matching is case-sensitive. Spark itself is case-insensitive, so names that differ only by case
are rejected to prevent one column from overwriting the other.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from tillhouse.errors import InvalidInputError, MissingColumnError
from tillhouse.functions.numbers import nan_to_null
from tillhouse.functions.times import coerce_timestamp, in_utc


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def find_first_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the first candidate column name present in `df`, or None."""
    return next((name for name in candidates if name in df.columns), None)


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first of `name`, `name_1`, `name_2`, ... that is not in use, ignoring case."""
    existing_lower = {existing.lower() for existing in existing_names}
    candidate, suffix = name, 0
    while not candidate or candidate.lower() in existing_lower:
        suffix += 1
        candidate = f"{name}_{suffix}"
    return candidate


def require_distinct_names(names: Sequence[str]) -> None:
    counts = Counter(name.lower() for name in names)
    if duplicates := [name for name in names if counts[name.lower()] > 1]:
        raise InvalidInputError(
            f"Column names must differ by more than case: {duplicates}"
        )


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Return `df` unchanged, or raise an error listing all missing columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise MissingColumnError(
            f"{table_name} lacks {', '.join(missing)}; it has {df.columns}"
        )
    return df


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously and case-sensitively; `withColumnsRenamed` does neither."""
    names = [new_names.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df if names == df.columns else df.toDF(*names)


def rename_if_absent(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename each column unless its target name already exists."""
    return rename(
        df, {old: new for old, new in new_names.items() if new not in df.columns}
    )


def normalize_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each canonical name, rename the first alias that is present, if any, to that name.

    An existing column displaced by a higher-priority alias is kept as `<name>_1`.
    """
    new_names = {}
    for canonical, candidates in aliases.items():
        matched_alias = find_first_column(df, candidates)
        if matched_alias not in (None, canonical):
            new_names[matched_alias] = canonical
            new_names[canonical] = make_unique_name(canonical, df.columns)
    return rename(df, new_names)


def resolve_key(
    df: DataFrame, key: str, candidates: Sequence[str], table_name: str
) -> DataFrame:
    """Rename the first candidate column that is present to `key`, or raise if there is none."""
    if find_first_column(df, candidates) is None:
        raise MissingColumnError(
            f"{table_name} lacks {key}: expected one of {', '.join(candidates)}"
        )
    return normalize_aliases(df, {key: candidates})


def with_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column, rejecting a name that differs from an existing one only by case."""
    if name not in df.columns:
        require_distinct_names([*df.columns, name])
    return df.withColumn(name, value)


def with_default(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column unless a column of that name already exists."""
    return df if name in df.columns else with_column(df, name, lit(value))


def pick_column(
    df: DataFrame, candidates: Sequence[str], default: object
) -> tuple[DataFrame, str]:
    """Return the DataFrame and the name of the first candidate column that is present.

    The choice applies to all rows. If none is present, the first is added with the `default` value.
    """
    name = find_first_column(df, candidates) or candidates[0]
    return with_default(df, name, default), name


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a projected expression into every downstream filter, but a generator acts
    as an optimization barrier.
    """
    return df.withColumn(name, explode(array(value)))


def without_nan(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return nan_to_null(column(name))
    return column(name)


def parse_time_if_present(
    df: DataFrame, name: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Convert the column, if present, to UTC timestamps. Unparseable values become null."""
    if name not in df.columns or isinstance(df.schema[name].dataType, TimestampNTZType):
        return df
    if isinstance(df.schema[name].dataType, TimestampType):
        return df.withColumn(name, in_utc(column(name)))
    return df.withColumn(name, coerce_timestamp(column(name).cast("string"), formats))
