"""Backtests of the predictive models on a directory of Parquet source tables.

Each model trains on data before a cutoff, and most return the actual outcome with the prediction.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    churn,
    demand,
    recommendations,
    segments,
    ticket_risk,
    ticket_routing,
    topics,
)
from tillhouse.plans import silver
from tillhouse.plans.dataset import Dataset

TRAINING_CUTOFF = date(2025, 1, 1)
FORECAST_START = date(2025, 3, 1)


def ticket_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each order leads to a support ticket."""
    dataset = Dataset(spark, data_dir)
    return ticket_risk.predict_ticket_risk(
        dataset.orders, dataset.items, dataset.tickets, TRAINING_CUTOFF
    )


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer places no order in the next 90 days."""
    dataset = Dataset(spark, data_dir)
    return churn.churn_risk(dataset.orders, dataset.tickets, TRAINING_CUTOFF)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order frequency, spend and support load."""
    return segments.customer_segments(Dataset(spark, data_dir).measured_orders)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer has not yet ordered."""
    dataset = Dataset(spark, data_dir)
    catalog = silver.product_catalog(dataset["raw_products"])
    return recommendations.recommend(
        dataset.orders, dataset.items, catalog, TRAINING_CUTOFF
    )


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily orders for the next four weeks."""
    return demand.forecast_demand(Dataset(spark, data_dir).orders, FORECAST_START)


def ticket_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the routing category of each new ticket."""
    return ticket_routing.route_tickets(
        Dataset(spark, data_dir).tickets, TRAINING_CUTOFF
    )


def ticket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring complaint topics from ticket messages, with their monthly volume."""
    dataset = Dataset(spark, data_dir)
    return topics.monthly_topics(dataset.tickets, dataset["raw_products"])
