"""Top-k product recommendations per customer.

A single model learns latent factors for every customer and product from all purchases, using
alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008). The model stays on
the executors, and customers are scored against the catalog in tiles of bounded size.
"""

import math
from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.times import utc_literal
from tillhouse.models.tastes import NUM_FACTORS, fit_latent_factors
from tillhouse.operators.joins import key_join
from tillhouse.operators.ordering import index_distinct_values
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.operators.skew import find_hot_keys
from tillhouse.storage.scratch import materialize

# A tile has about this many customers and as many products, so its score matrix takes 32 MB.
TILE_SIZE = 2048


def recommend(
    orders: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    top: int = 5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the `top` unpurchased products per customer with a catalog purchase before `cutoff`.

    `tile_size` only bounds per-task memory and does not affect the result.
    """
    products, n_products = index_distinct_values(catalog, "product_id", "product")
    history = materialize(_distinct_purchases(orders, items, products, cutoff))
    customers, n_customers = index_distinct_values(history, "customer_id", "customer")
    hot_keys = find_hot_keys(history, "customer_id")
    purchases = key_join(history, customers, "customer_id", "inner", hot_keys).drop(
        "customer_id"
    )
    customer_factors, product_factors = fit_latent_factors(
        purchases, n_customers, n_products
    )

    def assign_blocks(index_col: str, count: int) -> Column:
        """Assign a row to its customer or product block, or to all blocks if its index is null."""
        n_blocks = max(1, math.ceil(count / tile_size))
        own_block = array(col(index_col) % n_blocks)
        all_blocks = sequence(lit(0), lit(n_blocks - 1))
        return explode(when(isnull(index_col), all_blocks).otherwise(own_block))

    # Products with no purchases get zero factors, so they score 0.
    catalog_factors = products.join(product_factors, "product", "left").select(
        "product",
        coalesce("tastes", array_repeat(lit(0.0), NUM_FACTORS)).alias("tastes"),
    )
    candidates = (
        union_by_name(customer_factors, catalog_factors, purchases)
        .withColumn("row", assign_blocks("customer", n_customers))
        .withColumn("column", assign_blocks("product", n_products))
        .groupBy("row", "column")
        .applyInPandas(
            _make_top_k_scorer(top), "customer int, product int, score double"
        )
    )
    rank_window = Window.partitionBy("customer").orderBy(desc("score"), "product")
    ranked = candidates.withColumn("position", row_number().over(rank_window))
    top_k = materialize(
        ranked.where(col("position") <= top).join(customers, "customer")
    )
    recommendations = key_join(
        top_k, products, "product", "inner", find_hot_keys(top_k, "product")
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _distinct_purchases(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct (`customer_id`, `product`) pairs from orders before `cutoff`."""
    past_orders = drop_null_keys(orders, ["customer_id"]).where(
        col("order_date") < utc_literal(cutoff)
    )
    lines = items.select("order_id", "product_id")
    catalog_lines = key_join(
        lines, products, "product_id", "inner", find_hot_keys(lines, "product_id")
    )
    buyers = past_orders.select("order_id", "customer_id").distinct()
    purchases = key_join(
        catalog_lines, buyers, "order_id", "inner", find_hot_keys(lines, "order_id")
    )
    return purchases.select("customer_id", "product").distinct()


def _make_top_k_scorer(top: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that returns each customer's `top` unpurchased products within a tile."""

    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        customers = tile[tile["product"].isna()].sort_values("customer")
        products = tile[tile["customer"].isna()].sort_values("product")
        purchases = tile[tile["tastes"].isna()]
        if customers.empty:
            return pd.DataFrame()
        scores = np.stack(customers["tastes"]) @ np.stack(products["tastes"]).T
        scores[
            customers["customer"].searchsorted(purchases["customer"]),
            products["product"].searchsorted(purchases["product"]),
        ] = -np.inf
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top]
        candidates = pd.DataFrame(
            {
                "customer": customers["customer"]
                .to_numpy(np.int32)
                .repeat(top_indices.shape[1]),
                "product": products["product"].to_numpy(np.int32)[top_indices.ravel()],
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )
        return candidates[np.isfinite(candidates["score"])]

    return score_tile
