"""Market basket analysis on a two-column (basket, item) DataFrame. Duplicate rows count once."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.operators.joins import key_join, null_safe_join
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.storage.scratch import materialize, materialize_with_metrics


def count_repeated_pairs(df: DataFrame, tile_size: int = 64) -> DataFrame:
    """Compute exact counts for item pairs that co-occur in at least two baskets.

    Returns `item_a` < `item_b`, their `pair_count`, their basket counts `count_a` and `count_b`,
    and `lift`, the ratio of observed co-occurrences to those expected under independence.

    Baskets with more than `tile_size` rows are large, and are handled separately to avoid quadratic
    cost. Two items that share two baskets share one that is the largest basket of neither (prefix
    filtering, as in set-similarity joins). Each item is therefore excluded from its largest large
    basket, which empties the largest overall and prunes the others. The remaining pairs are counted
    in bounded tiles, and one lookup per candidate pair adds back the skipped basket.
    """
    basket_items = _to_basket_items(df)
    row_counts = basket_items.groupBy("basket").agg(count("*").alias("rows"))
    # Keep one row per large basket, and count all other baskets under a null key.
    large_basket_key = when(col("rows") > tile_size, col("basket")).alias("basket")
    large_baskets, metrics = materialize_with_metrics(
        row_counts.groupBy(large_basket_key).count(), all=F.sum("count")
    )

    large_basket_items = key_join(
        basket_items, large_baskets, "basket", "left_semi"
    ).distinct()
    sizes = large_basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_basket_items = materialize(key_join(large_basket_items, sizes, "basket"))
    skipped = large_basket_items.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("skipped")
    )
    pruned = (
        key_join(large_basket_items, skipped, "item")
        .filter("basket != skipped.basket")
        .drop("skipped")
    )
    small_basket_items = key_join(basket_items, large_baskets, "basket", "left_anti")
    counts = materialize(
        _count_pairs(
            union_by_name(
                _whole_basket_tiles(small_basket_items),
                _split_into_tiles(pruned, tile_size),
            )
        )
    )

    pairs = _add_skipped_baskets(counts, skipped, large_basket_items).filter(
        "pair_count >= 2"
    )
    expected_count = col("count_a") / lit(metrics["all"]) * col("count_b")
    return pairs.withColumn("lift", col("pair_count") / expected_count)


def _whole_basket_tiles(basket_items: DataFrame) -> DataFrame:
    """Return one tile per small basket, containing its distinct `items`."""
    return (
        basket_items.groupBy("basket")
        .agg(collect_set("item").alias("items"))
        .drop("basket")
    )


def _split_into_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket into chunks of about `tile_size` items.

    Each row holds one chunk's `items`, alone or paired with the `other_items` of a later chunk.
    """
    num_chunks = ceil(col("size") / tile_size)
    other_items = expr(
        "IF(low < high, collect_list(item) FILTER (WHERE chunk = high), NULL)"
    )
    return (
        basket_items.withColumn("chunk", pmod(xxhash64("item"), num_chunks))
        .withColumn("partner", explode(sequence(lit(0), num_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .groupBy("basket", "low", "high")
        .agg(
            expr("collect_list(item) FILTER (WHERE chunk = low)").alias("items"),
            other_items.alias("other_items"),
        )
        .select("items", "other_items")
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count the tiles per pair `item_a` <= `item_b`. A self-pair gives the item's basket count."""
    return (
        tiles.withColumn("x", explode("items"))
        .withColumn("y", explode(coalesce("other_items", "items")))
        .filter("other_items IS NOT NULL OR x <= y")
        .groupBy(least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"))
        .agg(count("*").alias("pair_count"))
    )


def _add_skipped_baskets(
    counts: DataFrame, skipped: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add the baskets skipped by prefix filtering back into the item and pair counts."""
    self_pairs = counts.filter("item_a = item_b").select(
        col("item_a").alias("item"), "pair_count"
    )
    item_counts = key_join(self_pairs, skipped, "item").select(
        "item", col("pair_count") + isnotnull("skipped").cast("int"), "skipped"
    )
    pairs = counts.filter("item_a < item_b")
    for side in "ab":
        side_counts = item_counts.toDF(
            f"item_{side}", f"count_{side}", f"skipped_{side}"
        )
        pairs = key_join(pairs, side_counts, f"item_{side}", "inner")

    # Only the smaller of the two skipped baskets can contain both items.
    a_is_smaller = col("skipped_a") < col("skipped_b")
    probes = pairs.withColumns(
        {
            "basket": least("skipped_a", "skipped_b")["basket"],
            "item": when(a_is_smaller, col("item_b")).when(
                ~a_is_smaller, col("item_a")
            ),
        }
    )
    pair_count = (col("pair_count") + isnotnull("size").cast("int")).alias("pair_count")
    joined = null_safe_join(probes, large_basket_items, ["basket", "item"])
    return joined.select("item_a", "item_b", pair_count, "count_a", "count_b")


def find_frequent_itemsets(
    df: DataFrame, min_baskets: int, min_share: float
) -> DataFrame:
    """Find itemsets of two or more items in at least `min_baskets` and `min_share` of all baskets.

    Returns the sorted `items`, their `basket_count` and `support`. Itemsets grow by one item per
    iteration. Each keeps the suffix (`rest`) of every basket containing it, with identical suffixes
    merged, and only items that are frequent in those suffixes are kept for the next iteration.
    MLlib's FP-growth is not used because its tree overflows the stack on one very long basket.

    Infrequent items are removed before baskets are aggregated into arrays, so no array is longer
    than the mean rows per basket divided by `min_share`.
    """
    basket_items = _to_basket_items(df)
    num_baskets = basket_items.select("basket").distinct().count()
    threshold = max(min_baskets, math.ceil(round(num_baskets * min_share, 6)))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= threshold)
    )
    suffixes = (
        key_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .filter(size("rest") >= 2)
        .select(
            F.slice("rest", 1, 0).alias("items"), "rest", lit(1).alias("basket_count")
        )
    )

    itemset_dfs = []
    while True:
        suffixes = materialize(_extend_itemsets(suffixes))
        extensions, metrics = materialize_with_metrics(
            suffixes.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(F.sum("basket_count").alias("basket_count"))
            .filter(col("basket_count") >= threshold)
        )
        itemset_dfs.append(extensions)
        if not metrics["row_count"]:
            break
        frequent_by_prefix = extensions.groupBy("items").agg(
            collect_list("item").alias("frequent")
        )
        suffixes = (
            key_join(
                suffixes.filter(size("rest") >= 2), frequent_by_prefix, "items", "inner"
            )
            .withColumn(
                "rest", F.filter("rest", lambda item: array_contains("frequent", item))
            )
            .drop("frequent")
        )
    return union_by_name(*itemset_dfs).select(
        array_append("items", col("item")).alias("items"),
        "basket_count",
        try_divide("basket_count", lit(num_baskets)).alias("support"),
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each item of its suffix, leaving the later items as the new suffix."""
    extended_items = array_append("items", col("item")).alias("items")
    next_suffix = F.slice("rest", col("index") + 2, size("rest")).alias("rest")
    return (
        suffixes.select("*", posexplode("rest").alias("index", "item"))
        .filter(col("index") + 1 < size("rest"))
        .groupBy(extended_items, next_suffix)
        .agg(F.sum("basket_count").alias("basket_count"))
    )


def _to_basket_items(df: DataFrame) -> DataFrame:
    return drop_null_keys(df.toDF("basket", "item"), ["basket", "item"])
