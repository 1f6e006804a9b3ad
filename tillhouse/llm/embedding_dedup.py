"""Cluster near-duplicate embeddings by cosine similarity, using an index of binary codes.

Identical vectors are deduplicated first. Each distinct vector is indexed in every hash table under
a substring of its code. Candidate pairs share a substring and are close in Hamming distance. Only
vectors with candidates are fetched and verified by exact cosine similarity.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tillhouse.llm.binary_codes import BinaryCoder, to_unit_vectors
from tillhouse.llm.corpus import salted_join_counts
from tillhouse.llm.tiles import (
    TILE_PAIR_KEY,
    replicate_to_tile_pairs,
    label_local_components,
    find_matching_pairs,
    with_component_leaders,
)
from tillhouse.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

COSINE_THRESHOLD = 0.93
TILE_ROWS = 512


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    code_bits: int | None = None,
    min_recall: float = 0.98,
    sample_rows: int = 8_000,
) -> DataFrame:
    """Cluster embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    Rows are linked if they have the same `label` and their `embedding`s have a cosine similarity of
    at least `threshold`. There are no false positives, and the index is tuned for `min_recall` at
    the threshold, with higher recall for closer pairs. It is fitted on at most `sample_rows`
    vectors but indexes all of them. By default `code_bits` starts at 256 and grows with the input,
    so that longer keys keep the buckets small at the same recall.

    `n_links` counts the other directly linked rows, `component_id` is the lowest id in the
    connected component, and `kept` marks the rows with that id. A row has no links if its label is
    null, or its vector is null, empty, zero or has a null or non-finite element. Vectors of
    different dimensions are never linked. Duplicate rows are linked to each other. `component_id`
    is null only if every id in the component is null.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_nonzero = exists(vector, lambda x: x != 0)
    is_valid = coalesce(isnotnull("label") & is_finite & is_nonzero, lit(False))
    hashes = (F.hex(xxhash64(lit(seed), "label", vector)) for seed in range(2))
    valid_rows = embeddings.filter(is_valid).select(
        "vec_id", "label", "embedding", concat_ws(":", *hashes).alias("digest")
    )

    deduplicated = valid_rows.groupBy("digest").agg(
        first(xxhash64("label", size(vector))).alias("scope"),
        first(vector).alias("embedding"),
        F.min("vec_id").alias("first"),
        count("*").alias("n_rows"),
    )
    with_node_ids = deduplicated.withColumn("node", monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(with_node_ids)
    n_nodes = metrics["row_count"]
    code_bits = code_bits or round(256 * max(n_nodes / 1e6, 1) ** 0.25)
    coder = BinaryCoder.fit(
        _sample_unit_vectors(nodes, n_nodes, sample_rows),
        threshold,
        code_bits,
        min_recall,
    )
    log.info(
        "%d tables of %d bits, recall %.3f",
        coder.n_tables,
        coder.key_bits,
        coder.recall,
    )
    codes = materialize(_encode(nodes, coder))
    candidates = (
        _retrieve_candidates(codes, n_nodes, coder)
        .join(codes.select("node", "keys"), "node")
        .join(nodes.select("node", "embedding", "n_rows"), "node")
    )
    links = materialize(_rerank(candidates, coder, threshold))

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_leaders(
        nodes.drop("embedding"), links.select("node", "root")
    )
    clustered = salted_join_counts(
        valid_rows, components.join(degrees, "node", "left"), "digest"
    ).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + col("n_rows") - 1).alias("n_links"),
        col("leader").alias("component_id"),
    )
    invalid_rows = embeddings.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    return clustered.union(invalid_rows).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _sample_unit_vectors(
    nodes: DataFrame, n_nodes: int, sample_rows: int
) -> np.ndarray:
    """Sample vectors by lowest hash and return unit vectors of their most common dimension."""
    sample_key = pmod(xxhash64("digest"), max(n_nodes, 1))
    sampled = (
        nodes.filter(sample_key < sample_rows).orderBy("digest").limit(sample_rows)
    )
    vectors = sampled.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(vectors):
        return np.ones((1, 1))
    return to_unit_vectors(
        vectors, np.bincount(vectors.value_lengths().to_numpy()).argmax()
    )


def _encode(nodes: DataFrame, coder: BinaryCoder) -> DataFrame:
    @arrow_udf("keys array<int>, signature array<long>")
    def encode_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(vectors, len(coder.centre))
        columns = [
            _to_list_array(coder.keys(unit_vectors)),
            _to_list_array(coder.signatures(unit_vectors)),
        ]
        return pa.StructArray.from_arrays(columns, ["keys", "signature"])

    return nodes.withColumn("code", encode_batch("embedding")).select(
        "node", "scope", "code.*"
    )


def _retrieve_candidates(
    codes: DataFrame, n_nodes: int, coder: BinaryCoder
) -> DataFrame:
    """Return the hash table entries that have a candidate match within their tile pair."""

    def filter_candidates(tile_pair: pa.Table) -> pa.Table:
        return tile_pair.take(
            np.flatnonzero(
                np.bincount(np.concatenate(_find_candidate_pairs(tile_pair, coder)))
            )
        )

    # Most buckets are tiny, so pack them into cells of about half a tile each.
    n_cells = 2 * n_nodes // TILE_ROWS + 1
    bucket = xxhash64("scope", "key")
    entries = codes.select("*", posexplode("keys").alias("table", "key")).select(
        "node",
        "signature",
        bucket.alias("bucket"),
        (pmod(bucket, n_cells) * coder.n_tables + col("table")).alias("cell"),
        lit(0).alias("level"),
    )
    replicated = replicate_to_tile_pairs(entries, TILE_ROWS)
    return replicated.groupBy(*TILE_PAIR_KEY).applyInArrow(
        filter_candidates, replicated.schema
    )


def _rerank(candidates: DataFrame, coder: BinaryCoder, threshold: float) -> DataFrame:
    """Verify candidates by cosine; return `root` and `n_links` per tile pair and linked `node`."""

    def verify_candidates(tile_pair: pa.Table) -> pa.Table:
        vectors = tile_pair["embedding"].combine_chunks()
        unit_vectors = to_unit_vectors(
            vectors, vectors.value_lengths().to_numpy().max()
        )
        left, right = _find_candidate_pairs(tile_pair, coder)
        # Count each pair only in the first hash table where its keys collide.
        for earlier_keys in _to_matrix(tile_pair["keys"]).T[
            : tile_pair["cell"][0].as_py() % coder.n_tables
        ]:
            is_new = earlier_keys[left] != earlier_keys[right]
            left, right = left[is_new], right[is_new]
        is_similar = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
        left, right = left[is_similar], right[is_similar]

        node_ids = tile_pair["node"].to_numpy()
        row_counts = tile_pair["n_rows"].to_numpy()
        n_links = np.zeros(len(node_ids), np.int64)
        np.add.at(n_links, np.append(left, right), row_counts[np.append(right, left)])
        roots = node_ids[label_local_components(left, right, len(node_ids))]
        return pa.table({"node": node_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    return candidates.groupBy(*TILE_PAIR_KEY).applyInArrow(
        verify_candidates, "node long, root long, n_links long"
    )


def _find_candidate_pairs(
    tile_pair: pa.Table, coder: BinaryCoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that share a bucket and have signatures within the Hamming radius."""
    signatures = _to_matrix(tile_pair["signature"]).view(np.uint64)
    left, right = find_matching_pairs(
        tile_pair, tile_pair["bucket"].to_numpy(), np.equal
    )
    within_radius = (
        np.bitwise_count(signatures[left] ^ signatures[right]).sum(axis=1)
        <= coder.radius
    )
    return left[within_radius], right[within_radius]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        range(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
