"""Test that blockwise ALS fitting produces a single global model of all purchases."""

import random

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import lit

from tillhouse.models import tastes


@pytest.mark.parametrize("block_size", [300, 1_000_000])
def test_latent_factors_match_mllib_als_regardless_of_block_size(
    frame, monkeypatch, block_size
):
    monkeypatch.setattr(tastes, "BLOCK_SIZE", block_size)
    rng = random.Random(0)
    pairs = [
        (c, product)
        for c in range(100)
        for product in rng.sample(range(30), c % 30 + 1)
    ]
    purchases = frame("customer int, product int", [*pairs, (0, 31)])
    als = ALS(
        rank=16, regParam=0.3, maxIter=8, implicitPrefs=True, numUserBlocks=1, seed=1
    )
    model = als.fit(purchases.toDF("user", "item").withColumn("rating", lit(1)))

    factors = tastes.fit_latent_factors(purchases, n_customers=100, n_products=32)
    for actual_df, expected_df in zip(
        factors, (model.userFactors, model.itemFactors), strict=True
    ):
        actual, expected = (
            dict(sorted(df.collect())) for df in (actual_df, expected_df)
        )
        assert list(actual) == list(expected)
        np.testing.assert_allclose(
            list(actual.values()), list(expected.values()), atol=1e-6
        )
