import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.helpers import assert_rows_equal
from tillhouse.operators.baskets import find_frequent_itemsets, count_repeated_pairs


def make_baskets_df(frame, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(
        "id bigint, product bigint",
        [*rows, *rows[:9], (None, 1), (None, 2), (-1, None)],
    )


@pytest.mark.parametrize("tile_size", [1, 3, 128])
def test_pair_counts_match_brute_force(frame, tile_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 2, 3, 5, 25])))
        for _ in range(40)
    ]
    baskets += [
        [100, 101],
        [100, 101],
        [102, 103],
        [104, 105, 106],
        [104, 105],
        [105, 106],
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert_rows_equal(
        count_repeated_pairs(make_baskets_df(frame, baskets), tile_size),
        [
            (
                a,
                b,
                count,
                item_counts[a],
                item_counts[b],
                count * len(baskets) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_basket_with_all_products_avoids_pair_explosion(spark):
    products_df = spark.range(100_000)
    full_basket_df = products_df.select(lit(-1).cast("bigint"), "id")
    two_item_baskets_df = products_df.select(floor(col("id") / 2), "id")
    pairs_df = count_repeated_pairs(full_basket_df.union(two_item_baskets_df))
    assert_rows_equal(
        pairs_df.groupBy(col("item_b") - col("item_a"), "pair_count").count(),
        [(1, 2, 50_000)],
    )


@pytest.mark.parametrize(("min_baskets", "percent"), [(4, 1), (2, 7), (500, 0)])
def test_frequent_itemsets_match_brute_force(frame, min_baskets, percent):
    rng = random.Random(5)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(90)]
    baskets += [[rare_item] for rare_item in range(100, 110)]
    counts = Counter(
        s for basket in baskets for n in range(2, 7) for s in combinations(basket, n)
    )
    assert_rows_equal(
        find_frequent_itemsets(
            make_baskets_df(frame, baskets), min_baskets, percent / 100
        ),
        [
            (items, n, n / 100)
            for items, n in counts.items()
            if n >= max(min_baskets, percent)
        ],
    )


def test_frequent_itemsets_count_basket_with_all_frequent_products(spark):
    full_basket_df = spark.range(1500).selectExpr("-1L", "id")
    two_item_baskets_df = spark.range(15_000).selectExpr("id DIV 2", "id % 1500")
    itemsets_df = find_frequent_itemsets(
        full_basket_df.union(two_item_baskets_df), min_baskets=11, min_share=0.0
    )
    assert_rows_equal(
        itemsets_df.drop("support"), [((n, n + 1), 11) for n in range(0, 1500, 2)]
    )
