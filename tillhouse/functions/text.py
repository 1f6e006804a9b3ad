"""Column expressions for free-form text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def title_case(value: Column) -> Column:
    """Capitalise every run of cased letters: "o'neil-SMITH" becomes "O'Neil-Smith".

    `initcap` alone treats only spaces as word boundaries. Nulls are preserved.
    """
    tokens = regexp_extract_all(
        value.cast("string"), lit(f"[{_CASED}]+|[^{_CASED}]+"), 0
    )
    return array_join(transform(tokens, initcap), "")


def has_text(line: Column) -> Column:
    """Return whether the line contains any character other than Unicode whitespace."""
    return line.rlike(r"(?U)\S")


def words(text: Column) -> Column:
    """Tokenize text into lowercase letter sequences, in order. Return an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in the given order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
