"""Pairwise comparison of a cell's rows in bounded-size tiles, and grouping of the matches.

A large cell is split into many tile pairs, each a small independent task. A task emits its matches
as a spanning forest, so the output grows with the number of rows compared rather than of pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.corpus import salted_join_counts
from tillhouse.operators.graphs import connected_components
from tillhouse.storage.scratch import materialize

TILE_PAIR_KEY = ("cell", "low_tile", "high_tile")

_ROWS_PER_BATCH = 64


def replicate_to_tile_pairs(df: DataFrame, tile_rows: int, reach: int = 0) -> DataFrame:
    """Assign each row a `tile` and replicate it to every `TILE_PAIR_KEY` containing that tile.

    `df` must have `node`, `cell` and a small integer `level`. Each (cell, level) group is split
    into tiles of about `tile_rows`. Tiles whose levels differ by more than `reach` are not paired.
    """
    group_key = xxhash64("cell", "level")
    group_sizes = df.groupBy("cell", "level").agg(count("*").alias("n_rows"))
    n_tiles = ceil(col("n_rows") / tile_rows).alias("n_tiles")
    level_window = (
        Window.partitionBy("cell").orderBy("level").rangeBetween(-reach, reach)
    )
    candidate_levels = (
        collect_list(struct("level", n_tiles)).over(level_window).alias("partners")
    )
    groups = group_sizes.select(
        group_key.alias("shelf"), "n_rows", n_tiles, candidate_levels
    )

    def tile_id(level_col: str, tile_index: Column) -> Column:
        return col(level_col).cast("long") * 2**32 + tile_index

    row_tile = tile_id("level", pmod(xxhash64("cell", "node"), "n_tiles"))
    paired_tile = tile_id("partner.level", col("number"))
    return (
        salted_join_counts(df.withColumn("shelf", group_key), groups, "shelf")
        .withColumn("partner", explode("partners"))
        .withColumn("number", explode(sequence(lit(0), col("partner.n_tiles") - 1)))
        .select(
            *df.columns,
            row_tile.alias("tile"),
            least(row_tile, paired_tile).alias("low_tile"),
            greatest(row_tile, paired_tile).alias("high_tile"),
        )
        .drop("level")
    )


def find_matching_pairs(
    tile_pair: pa.Table,
    values: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of row indices, one from each tile, whose `values` match."""
    tiles = tile_pair["tile"].to_numpy()
    low_tile = tile_pair["low_tile"][0].as_py()
    high_tile = tile_pair["high_tile"][0].as_py()
    low_rows = np.flatnonzero(tiles == low_tile)
    high_rows = np.flatnonzero(tiles == high_tile)
    high_values = values[high_rows]
    matches = [np.empty((2, 0), np.intp)]
    for start in range(0, len(low_rows), _ROWS_PER_BATCH):
        batch = low_rows[start : start + _ROWS_PER_BATCH]
        hits = np.flatnonzero(predicate(values[batch, None], high_values))
        matches.append(
            [batch[hits // len(high_rows)], high_rows[hits % len(high_rows)]]
        )
    left, right = np.hstack(matches)
    dedup_mask = (left < right) | (low_tile != high_tile)
    return left[dedup_mask], right[dedup_mask]


def label_local_components(
    left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Label each row with the lowest row index in its component, given edges (`left`, `right`)."""
    roots = np.arange(n_rows)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `leader` column with the minimum `first` in each `node`'s connected component."""
    labels = connected_components(edges)
    labelled_nodes = materialize(labels.join(nodes.select("node", "first"), "node"))
    leaders = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("n_rows")
    )
    node_leaders = salted_join_counts(labelled_nodes, leaders, "component").select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
