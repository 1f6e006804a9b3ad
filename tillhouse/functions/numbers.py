"""Strict casts and money arithmetic. NaN is treated as null so it cannot propagate into sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, nanvl, raise_error, when

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Tolerance for floating-point error in sums that should be zero, such as a sale and its refund.
ZERO_TOLERANCE = 1e-9


def is_integer_text(text: Column) -> Column:
    """Return whether the text is an optionally signed integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column) -> Column:
    """Return whether the text is a number with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))


def raise_cast_error(value: Column, label: str, expected: str) -> Column:
    """Fail the job with an error that reports the column, expected type and invalid value."""
    value_str = coalesce(value.cast("string"), lit("null"))
    return raise_error(concat(lit(f"{label} must be {expected}, but is: "), value_str))


def to_double(value: Column, label: str = "value") -> Column:
    """Cast to double, returning null for null and NaN. Non-numeric text fails the job."""
    cast_error = when(value.isNotNull(), raise_cast_error(value, label, "a number"))
    return nan_to_null(coalesce(value.try_cast("double"), cast_error))


def try_to_long(value: Column) -> Column:
    """Cast to bigint, truncating toward zero. Return null on invalid input or overflow."""
    as_double = value.try_cast("double")
    # Doubles lose integer precision from 2**53 upward, so cast larger values via decimal.
    as_decimal = value.try_cast("decimal(38, 18)")
    return when(F.abs(as_double) < 2.0**53, as_double.try_cast("bigint")).when(
        F.abs(as_double) <= 2.0**63, as_decimal.try_cast("bigint")
    )


def to_long_strict(value: Column, label: str = "value") -> Column:
    """Truncate toward zero. Null, NaN, infinity, overflow and non-numeric text fail the job."""
    return coalesce(
        try_to_long(value), raise_cast_error(value, label, "a finite 64-bit number")
    )


def line_total(unit_price: Column, quantity: Column) -> Column:
    """Return the unrounded total of an order line, or null if its price is null."""
    return unit_price * quantity


def money_sum(value: Column) -> Column:
    """Sum a column, ignoring null and NaN. Return exactly 0 if it is empty or nets to zero."""
    return snap_to_zero(F.sum(nan_to_null(value)))


def snap_to_zero(total: Column) -> Column:
    """Replace a total with 0 if it is null or within `ZERO_TOLERANCE` of zero."""
    return when(F.abs(total) > ZERO_TOLERANCE, total).otherwise(0)


def round_to_cents(amount: Column) -> Column:
    """Round to cents so that totals compare equal regardless of summation order."""
    return F.round(amount, 2)
