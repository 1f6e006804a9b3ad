"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

Fingerprints are deduplicated first, so any number of identical ones costs one row. The distinct
fingerprints are tiled by popcount and compared by Hamming distance. Two pruning rules reduce the
comparisons without losing a match. Tiles whose popcounts differ by more than the radius are not
paired. Matching fingerprints also agree under at least one of a few blocking masks, so each mask
partitions them into cells of roughly constant size and tiles are only compared within a cell.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    salted_join_counts,
    select_keyed_texts,
    text_key,
)
from tillhouse.llm.tiles import (
    TILE_PAIR_KEY,
    replicate_to_tile_pairs,
    label_local_components,
    find_matching_pairs,
    with_component_leaders,
)
from tillhouse.operators.columns import make_unique_name
from tillhouse.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
CELL_ROWS = 32_768
TILE_ROWS = 4_096

_SEED = 42
_MAX_BANDS_PER_MASK = 4
_SHINGLES_PER_BATCH = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the lowest id
    in the connected component. Null, empty and blank texts share fingerprint zero and so one group.
    Duplicate rows are preserved. `component_id` is null only if every id in the group is null.
    """
    fingerprints, groups = _grouped_fingerprints(docs, shingle_words, radius)
    return salted_join_counts(fingerprints, groups.drop("first"), "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per `group_near_duplicates` group: the one with the lowest id.

    Ties are broken by the hash of the text, then by the hash of the whole row.
    """
    _, groups = _grouped_fingerprints(docs, shingle_words, radius)
    key_col = make_unique_name("key", docs.columns)
    rank_col = make_unique_name("rank", docs.columns)
    leaders = materialize(
        groups.filter("first = leader").select(col("leader").alias(key_col))
    )
    # Spark keeps only the first row per key before the shuffle, and the join reuses that shuffle.
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    keyed = docs.withColumns(
        {key_col: _dedup_sort_key(text_key()), rank_col: xxhash64(to_json(struct("*")))}
    )
    deduped = keyed.withColumn(rank_col, row_number().over(dedup_window)).filter(
        col(rank_col) == 1
    )
    return deduped.join(leaders, key_col, "left_semi").drop(key_col, rank_col)


def build_blocking_masks(n_cells: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` agree under at least one.

    Of `radius` + k bit bands, at least k are identical, so each combination of k bands is a mask
    (Manku, Jain and Das Sarma, 2007). Wider masks can fill more of the `n_cells`, but more masks
    are needed. The k that minimises comparisons is chosen: at radius 3, four 16-bit masks for up to
    about five billion fingerprints, and ten masks of at least 25 bits beyond that.
    """
    if n_cells <= 1:
        return [0]

    def comparison_cost(k: int) -> float:
        return math.comb(radius + k, k) / min(n_cells, 2 ** (64 * k // (radius + k)))

    k = min(range(1, _MAX_BANDS_PER_MASK + 1), key=comparison_cost)
    bands = [
        sum(1 << bit for bit in range(band, 64, radius + k))
        for band in range(radius + k)
    ]
    return (
        np.array([*map(sum, combinations(bands, k))], np.uint64).view(np.int64).tolist()
    )


def build_fingerprint_edges(nodes: DataFrame, n_nodes: int, radius: int) -> DataFrame:
    """Return edges spanning each near-duplicate group of the distinct fingerprints in `node`."""
    n_cells = max(math.ceil(n_nodes / CELL_ROWS), 1)
    masks = build_blocking_masks(n_cells, radius)

    def cell_id(mask_index: int) -> Column:
        masked_bits = col("node").bitwiseAND(lit(masks[mask_index]))
        return pmod(xxhash64(masked_bits), n_cells) * len(masks) + mask_index

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        hashes = tile_pair["node"].to_numpy()
        matches = find_matching_pairs(
            tile_pair,
            hashes.view(np.uint64),
            lambda a, b: np.bitwise_count(a ^ b) <= radius,
        )
        roots = hashes[label_local_components(*matches, len(hashes))]
        return pa.table(
            {"node": hashes[hashes != roots], "root": roots[hashes != roots]}
        )

    bucketed = nodes.select(
        "node",
        explode(array(*map(cell_id, range(len(masks))))).alias("cell"),
        bit_count("node").alias("level"),
    )
    replicated = replicate_to_tile_pairs(bucketed, TILE_ROWS, reach=radius)
    return replicated.groupBy(*TILE_PAIR_KEY).applyInArrow(
        compare_tiles, "node long, root long"
    )


def _grouped_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints (`node`), and distinct fingerprints with their group `leader`."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        hashes = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(hashes, pa.int64())

    node = fingerprint_udf(col("text").cast("binary")).alias("node")
    fingerprints = materialize(select_keyed_texts(docs).select(*DOCUMENT_KEY, node))
    min_sort_key = F.min(_dedup_sort_key(col("text_key"))).alias("first")
    nodes, metrics = materialize_with_metrics(
        fingerprints.groupBy("node").agg(min_sort_key, count("*").alias("n_rows"))
    )
    return fingerprints, with_component_leaders(
        nodes, build_fingerprint_edges(nodes, metrics["row_count"], radius)
    )


def _dedup_sort_key(text_hash: Column) -> Column:
    return struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", text_hash.alias("text_key")
    )
