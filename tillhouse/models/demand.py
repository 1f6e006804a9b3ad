"""Daily order volume forecasts per store."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    datediff,
    floor,
    inline,
    lit,
)

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.rows import drop_null_keys
from tillhouse.reports.entities import filter_dated_orders
from tillhouse.storage.scratch import materialize

# Weekly exponential decay factors for the store level, the trend and the weekday seasonality.
_WEEKLY_DECAY = 0.85
_TREND_DECAY = 0.9
_PATTERN_DECAY = 0.98

# Prior standard deviation of weekly growth; a trend with little evidence is shrunk towards 0.
_TYPICAL_GROWTH = 0.02


def forecast_demand(orders: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast each store's daily orders from `start` onwards, training only on earlier orders.

    The forecast is the store's recent level scaled by chain-wide weekday seasonality and trend,
    since a single store's counts are too noisy to estimate those. `actual_orders` is the count
    observed so far, for evaluation.
    """
    daily_counts = materialize(
        drop_null_keys(filter_dated_orders(orders), ["store_id"])
        .groupBy("store_id", col("order_day").alias("forecast_day"))
        .agg(count("*").alias("actual_orders"))
    )
    age = datediff(lit(start), "forecast_day") - 1
    history = daily_counts.withColumn("age", age).filter("age >= 0")
    factors = _forecast_chain_factors(
        dict(history.groupBy("age").sum("actual_orders").collect()), days
    )

    # The denominator sums the weights of all days since the week of the store's first order.
    weight = F.pow(lit(_WEEKLY_DECAY), floor(col("age") / 7))
    weighted_days = 7 * (1 - F.min(weight) * _WEEKLY_DECAY) / (1 - _WEEKLY_DECAY)
    level = F.sum(weight * col("actual_orders")) / weighted_days
    calendar = arrays_zip(
        lit([start + timedelta(day) for day in range(days)]).alias("forecast_day"),
        lit(factors).alias("factor"),
    )
    store_days = (
        history.groupBy("store_id")
        .agg(level.alias("level"))
        .select("*", inline(calendar))
    )
    return null_safe_join(
        store_days, daily_counts, ["store_id", "forecast_day"]
    ).select(
        "store_id",
        "forecast_day",
        coalesce("actual_orders", lit(0)).alias("actual_orders"),
        (col("level") * col("factor")).alias("forecast_orders"),
    )


def _forecast_chain_factors(orders_by_age: dict[int, int], days: int) -> list[float]:
    """Return each forecast day's multiplier on the level, estimated from chain-wide daily totals.

    Age 0 is the day before the forecast starts.
    """
    if not orders_by_age:
        return [1.0] * days
    ages = range((max(orders_by_age) // 7 + 1) * 7)
    weeks = np.array([orders_by_age.get(age, 0) for age in ages], dtype=float).reshape(
        -1, 7
    )
    weekly_totals = weeks.sum(axis=1)
    week_ages = np.arange(len(weeks))
    weekday_totals = _PATTERN_DECAY**week_ages @ weeks + 1

    days_ahead = np.arange(days)
    weeks_after_level = (
        np.average(week_ages, weights=_WEEKLY_DECAY**week_ages) + (days_ahead + 4) / 7
    )
    seasonality = weekday_totals[(-1 - days_ahead) % 7] / weekday_totals.mean()
    # Damp the trend with tanh so that its multiplier stays between 0 and 2.
    return (
        seasonality
        * (1 + np.tanh(_fit_weekly_growth(weekly_totals) * weeks_after_level))
    ).tolist()


def _fit_weekly_growth(weekly_totals: np.ndarray) -> float:
    """Return the slope of a ridge regression of log counts, weighted by volume and recency."""
    ages = np.flatnonzero(weekly_totals)
    weights = weekly_totals[ages] * _TREND_DECAY ** (ages - ages[0])
    times = np.average(ages, weights=weights) - ages
    return (
        (weights * times)
        @ np.log(weekly_totals[ages])
        / (weights @ times**2 + _TYPICAL_GROWTH**-2)
    )
