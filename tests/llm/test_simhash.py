import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal, assert_scalable_plan, read_source_rows
from tests.llm import plain
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS
from tillhouse.llm import queries, simhash, tiles
from tillhouse.operators import skew


@given(st.lists(st.text("aB É\t\n\x0b\x1c\xa0.", max_size=30), min_size=100))
def test_fingerprints_match_reference_implementation(texts):
    for text in texts:
        assert simhash.fingerprint(text.encode()) % 2**64 == plain.fingerprint(text)


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    docs = read_source_rows(corpus_dir, "documents")
    ids = [row["doc_id"] for row in docs]
    fingerprints = [plain.fingerprint(row["text"]) for row in docs]
    result_df = queries.simhash_groups(spark, corpus_dir)
    components = plain.min_component_ids(
        ids, plain.within_hamming_distance(fingerprints, 3)
    )
    assert_rows_equal(
        result_df, zip(ids, (f"{value:016x}" for value in fingerprints), components)
    )
    assert_scalable_plan(result_df)


@pytest.mark.parametrize(
    ("cell_rows", "tile_rows", "radius"),
    [(10_000, 1000, 3), (300, 16, 3), (300, 1000, 5), (0.001, 1000, 3)],
)
def test_blocking_and_tiling_preserve_connected_components(
    frame, monkeypatch, cell_rows, tile_rows, radius
):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(radius - 1, radius + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()

    nodes_df = frame("first int, node bigint", list(enumerate(fingerprints)))
    groups_df = tiles.with_component_leaders(
        nodes_df, simhash.build_fingerprint_edges(nodes_df, len(fingerprints), radius)
    )
    leaders = plain.min_component_ids(
        list(range(len(fingerprints))),
        plain.within_hamming_distance(fingerprints, radius),
    )
    assert_rows_equal(groups_df.select("first", "leader"), enumerate(leaders))


@pytest.mark.parametrize(
    ("n_cells", "n_masks"), [(1, 1), (2**16, 4), (2**20, 10), (2**30, 20)]
)
def test_blocking_masks_address_all_cells_and_tolerate_three_bit_flips(
    n_cells, n_masks
):
    masks = [mask % 2**64 for mask in simhash.build_blocking_masks(n_cells, radius=3)]
    assert len(masks) == n_masks
    assert all(2 ** mask.bit_count() >= n_cells for mask in masks)
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & flipped_bits for mask in masks)


def test_skewed_cell_is_tiled_and_distant_levels_are_not_paired(spark):
    nodes_df = spark.range(3000).select(
        col("id").alias("node"),
        lit(0).alias("cell"),
        (col("id") % 3 * 2).alias("level"),
    )
    pairs = (
        tiles.replicate_to_tile_pairs(nodes_df, 100, reach=3)
        .groupBy(*tiles.TILE_PAIR_KEY)
        .count()
        .collect()
    )
    assert len(pairs) == 3 * 55 + 2 * 100
    assert max(pair["count"] for pair in pairs) < 270


def test_handles_edge_cases_and_empty_input(odd_docs):
    components = [1, 1, 1, 1, None, None, 3, 3, 3, 6, 7, 8, 3]
    assert_rows_equal(
        simhash.group_near_duplicates(odd_docs).drop("fingerprint"),
        [
            (row[0], component)
            for row, component in zip(EDGE_CASE_DOCUMENTS, components, strict=True)
        ],
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(odd_docs),
        [
            (*EDGE_CASE_DOCUMENTS[index], *CONFLICTING_COLUMNS)
            for index in (0, 2, 4, 5, 6, 9, 10, 11)
        ],
    )
    assert_rows_equal(simhash.group_near_duplicates(odd_docs.limit(0)), [])
