"""Latent factors for customers and products, learned from purchase history.

Implements alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008), and
produces the same model as MLlib's `ALS`. MLlib shuffles a customer's factors once for nearly every
purchase, on every iteration. Here each customer block solves its factors locally and shuffles only
a summary of each product's buyers, whose size is bounded regardless of the number of buyers.

Factors are stored in the `tastes` column. The `moments` of a set of factor vectors are the sum of
their outer products after appending a 1 to each, so the last column holds their sum and count.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
)

from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Pickle this module's helpers by value, since the package may not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_FACTORS = 16

# Approximate number of factor vectors processed per customer block, which take 68 MB.
BLOCK_SIZE = 500_000

_REG_PARAM = 0.3
_ALS_ITERATIONS = 8
_AUGMENTED_DIM = NUM_FACTORS + 1

# Sentinel product bought by every customer, so the global moments come from the same aggregation.
_ALL_CUSTOMERS_KEY = -1


def fit_latent_factors(
    purchases: DataFrame, n_customers: int, n_products: int
) -> list[DataFrame]:
    """Fit the latent factors (`tastes`) of each `customer` and each purchased `product`.

    Both are zero-based indices, and the pairs in `purchases` must be distinct.
    """
    if not n_customers:
        empty_df = purchases.sparkSession.createDataFrame(
            [], "id int, tastes array<float>"
        )
        return [empty_df.toDF(name, "tastes") for name in ("customer", "product")]

    basket = sort_array(collect_list("product")).alias("products")
    baskets, metrics = materialize_with_metrics(
        purchases.groupBy("customer").agg(basket), purchases=F.sum(F.size("products"))
    )
    n_blocks = math.ceil(
        (metrics["purchases"] + _AUGMENTED_DIM * n_customers) / BLOCK_SIZE
    )
    block_id = col("customer") % n_blocks
    baskets = baskets.withColumn("block", block_id)
    block_products = materialize(
        baskets.select("block", explode("products").alias("product")).distinct()
    )

    def map_blocks(
        factors: DataFrame, factor_fn: Callable, output_fn: Callable, schema: str
    ) -> DataFrame:
        """Derive each block's customer factors with `factor_fn` and pass them to `output_fn`."""

        def process_block(block_baskets: pa.Table, block_factors: pa.Table) -> pa.Table:
            sorted_baskets = block_baskets.sort_by("customer")
            return output_fn(sorted_baskets, factor_fn(sorted_baskets, block_factors))

        return (
            baskets.groupBy("block")
            .cogroup(factors.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    factors = _init_customer_factors(baskets, n_customers + n_products).withColumn(
        "block", block_id
    )
    factor_fn = _lookup_customer_factors
    for _ in range(_ALS_ITERATIONS):
        summaries = map_blocks(
            factors,
            factor_fn,
            _summarise_buyer_factors,
            "product int, summary array<double>",
        )
        product_factors = _fit_product_factors(summaries, n_blocks)
        factors = block_products.join(product_factors, "product")
        factor_fn = partial(_fit_customer_factors, _gram_matrix(product_factors))
    output_fn = partial(_to_factor_table, "customer")
    return [
        map_blocks(factors, factor_fn, output_fn, "customer int, tastes array<float>"),
        product_factors,
    ]


def _init_customer_factors(customers: DataFrame, model_size: int) -> DataFrame:
    """Return initial factors for each `customer`, using the random initialisation of `ALS`."""
    n_blocks = math.isqrt(model_size) // 16 + 1
    user = col("customer")
    ratings = customers.select(user, user % n_blocks, lit(1)).toDF(
        "user", "item", "rating"
    )
    als = ALS(
        rank=NUM_FACTORS,
        maxIter=0,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=1,
    )
    return als.fit(ratings).userFactors.toDF("customer", "tastes")


def _fit_product_factors(summaries: DataFrame, n_blocks: int) -> DataFrame:
    """Solve for the factors of each `product` from the per-block summaries of its buyers."""
    is_sentinel = col("product") == _ALL_CUSTOMERS_KEY
    grouped = summaries.withColumn("block", pmod("product", lit(n_blocks))).groupBy(
        "block"
    )
    moments, metrics = materialize_with_metrics(
        grouped.applyInArrow(_merge_summaries, "product int, moments array<double>"),
        everyone=F.max(when(is_sentinel, col("moments"))),
    )
    gram = np.reshape(metrics["everyone"], (_AUGMENTED_DIM, _AUGMENTED_DIM))[:-1, :-1]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch)
            factors = _solve_factors(
                gram,
                _flatten_to_numpy(rows["moments"]).reshape(
                    -1, _AUGMENTED_DIM, _AUGMENTED_DIM
                ),
            )
            yield from _to_factor_table("product", rows, factors).to_batches()

    product_moments = moments.where(~is_sentinel)
    return materialize(
        product_moments.mapInArrow(solve_batches, "product int, tastes array<float>")
    )


def _gram_matrix(rows: DataFrame) -> np.ndarray:
    """Return the sum of the outer products of the factor vectors in `tastes`."""
    exploded = rows.select("tastes", posexplode(col("tastes").cast("array<double>")))
    sums = (F.sum(col("col") * col("tastes")[index]) for index in range(NUM_FACTORS))
    return np.array(sorted(exploded.groupBy("pos").agg(*sums).collect()))[:, 1:]


def _lookup_customer_factors(baskets: pa.Table, customers: pa.Table) -> np.ndarray:
    """Look up the factors of each basket's customer in `customers`."""
    return _lookup_factors(baskets["customer"].to_numpy(), customers, "customer")


def _fit_customer_factors(
    gram: np.ndarray, baskets: pa.Table, products: pa.Table
) -> np.ndarray:
    """Solve for the customer factors that best fit each basket, batching baskets of equal size."""
    item_vectors = _append_ones_column(
        _lookup_factors(_flatten_to_numpy(baskets["products"]), products, "product")
    )
    sizes = baskets["products"].combine_chunks().value_lengths().to_numpy()
    offsets = sizes.cumsum() - sizes
    factors = np.empty((len(sizes), NUM_FACTORS), np.float32)
    for size, rows in _group_indices(sizes).items():
        batch = item_vectors[offsets[rows, None] + np.arange(size)]
        factors[rows] = _solve_factors(gram, batch.swapaxes(1, 2) @ batch)
    return factors


def _summarise_buyer_factors(baskets: pa.Table, tastes: np.ndarray) -> pa.Table:
    """Compress each product's buyer factors to at most `_AUGMENTED_DIM` vectors with equal moments.

    The summary is the R factor of a QR decomposition, so it never has more rows than buyers.
    """
    basket_indices = (
        baskets["products"].combine_chunks().value_parent_indices().to_numpy()
    )
    rows_by_product = _group_indices(_flatten_to_numpy(baskets["products"]))
    buyers = {_ALL_CUSTOMERS_KEY: slice(None)} | {
        product: basket_indices[rows] for product, rows in rows_by_product.items()
    }
    vectors = _append_ones_column(tastes)
    summaries = [
        np.linalg.qr(vectors[rows], mode="r").ravel() for rows in buyers.values()
    ]
    return pa.table(
        {"product": pa.array(list(buyers), pa.int32()), "summary": summaries}
    )


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    """Combine the summaries from all blocks into each product's `moments`."""
    rows_by_product = _group_indices(summaries["product"].to_numpy())
    partials = summaries["summary"].to_numpy()
    stacked = (
        np.concatenate(partials[rows]).reshape(-1, _AUGMENTED_DIM)
        for rows in rows_by_product.values()
    )
    moments = [(vectors.T @ vectors).ravel() for vectors in stacked]
    return pa.table(
        {"product": pa.array(list(rows_by_product), pa.int32()), "moments": moments}
    )


def _solve_factors(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the ALS normal equations for one side, given the other side's `gram` and `moments`.

    `moments` covers purchased pairs, which have preference 1 and confidence 2. All other pairs have
    preference 0 and confidence 1.
    """
    outer_sum = moments[:, :-1, :-1]
    factor_sum = moments[:, :-1, -1:]
    count = moments[:, -1:, -1:]
    factors = np.linalg.solve(
        gram + outer_sum + _REG_PARAM * count * np.eye(NUM_FACTORS), 2 * factor_sum
    )
    return factors[:, :, 0].astype(np.float32)


def _to_factor_table(key: str, rows: pa.Table, tastes: np.ndarray) -> pa.Table:
    return pa.table(
        {key: rows[key], "tastes": pa.array(list(tastes), pa.list_(pa.float32()))}
    )


def _lookup_factors(ids: np.ndarray, factor_table: pa.Table, key: str) -> np.ndarray:
    indices = pd.Index(factor_table[key].to_numpy()).get_indexer(ids)
    return _flatten_to_numpy(factor_table["tastes"]).reshape(-1, NUM_FACTORS)[indices]


def _group_indices(values: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(values).groupby(values).indices


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _append_ones_column(tastes: np.ndarray) -> np.ndarray:
    return np.column_stack([tastes, np.ones(len(tastes))])
