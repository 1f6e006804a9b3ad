"""Operators that filter, fill and union rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillhouse.errors import InvalidInputError
from tillhouse.functions.text import has_text
from tillhouse.operators.columns import column, without_nan


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN key. Unlike `dropna`, this allows predicate pushdown."""
    for key in keys:
        df = df.filter(without_nan(df, key).isNotNull())
    return df


def drop_blank_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Drop lines that are empty or contain only Unicode whitespace."""
    return lines.filter(has_text(column(text_col)))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN in the given columns."""
    return df.withColumns(
        {
            name: coalesce(without_nan(df, name), lit(value))
            for name, value in defaults.items()
        }
    )


def require_non_empty(df: DataFrame, table: str) -> DataFrame:
    """Return `df`, or raise `InvalidInputError` if it is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise InvalidInputError(f"{table} is empty")
    return df


def preview(df: DataFrame, order_by: str, num_rows: int = 20) -> DataFrame:
    """Return the first rows in ascending order, nulls last. Each task keeps only its own top N."""
    return df.orderBy(column(order_by).asc_nulls_last()).limit(num_rows)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
