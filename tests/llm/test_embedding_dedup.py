import math

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, assert_scalable_plan, read_source_rows
from tests.llm.plain import min_component_ids
from tillhouse.llm import embedding_dedup, queries
from tillhouse.llm.binary_codes import BinaryCoder, learn_rotation
from tillhouse.llm.embedding_dedup import group_similar_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    vectors = l2_normalize(np.array(vectors))
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    assignments = zip(
        ids, (adjacency.sum(axis=1) - 1).tolist(), min_component_ids(ids, adjacency)
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in assignments
    ]


def test_rotation_is_orthogonal_and_reduces_quantization_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    loss_before, loss_after = (
        ((np.sign(p) - p) ** 2).sum() for p in (points, points @ rotation)
    )
    assert loss_after < 0.7 * loss_before


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    vectors = l2_normalize(np.random.default_rng(0).normal(loc=1, size=(1000, 32)))
    bit_means = BinaryCoder.fit(vectors, 0.93, 128, 0.98).bits(vectors).mean(axis=0)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6


@pytest.mark.parametrize(("width", "lean"), [(64, 0), (200, 1)])
def test_recall_of_pairs_just_above_threshold(frame, width, lean):
    rng = np.random.default_rng(width)
    base = l2_normalize(rng.normal(loc=lean, size=(600, width)))
    directions = rng.normal(size=base.shape)
    orthogonal = l2_normalize(
        directions - base * (directions * base).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.9301, 0.9299], (600, 1))
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]

    result = group_similar_embeddings(frame(EMBEDDINGS_SCHEMA, rows), sample_rows=500)
    actual_links = np.array([row.n_links for row in sorted(result.collect())])
    expected_links = np.array([row[1] for row in brute_force_groups(rows)])
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.95 * expected_links.sum() > 0


def test_near_duplicate_cluster_is_counted_exactly_across_tiles(frame, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 64)
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=64) + rng.normal(scale=0.05, size=(150, 64))
    vectors = np.vstack([cluster, cluster[:20], rng.normal(size=(300, 64))]).tolist()
    rows = [(1000 - n, vector, int(n % 10 == 0)) for n, vector in enumerate(vectors)]
    assert_rows_equal(
        group_similar_embeddings(frame(EMBEDDINGS_SCHEMA, rows)),
        brute_force_groups(rows),
    )


def test_embedding_groups_match_brute_force(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_source_rows(corpus_dir, "embeddings")]
    result = queries.embedding_groups(spark, corpus_dir)
    assert_rows_equal(result, brute_force_groups(rows))
    assert_scalable_plan(result)


def test_handles_edge_case_rows(frame, cluttered):
    chain = [(n, [math.cos(0.2 * n), math.sin(0.2 * n), 0.0], 1) for n in (1, 2, 3)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (40, chain[0][1], None),
        (41, chain[0][1], None),
        (42, chain[0][1][:2], 1),
    ]
    duplicates = [
        (7, [1.0, 2.0, 3.0], 2),
        (7, [1.0, 2.0, 3.0], 2),
        (None, [1e300, 2e300, 3e300], 2),
    ]
    assert_rows_equal(
        group_similar_embeddings(
            cluttered(frame(EMBEDDINGS_SCHEMA, chain + singletons + duplicates))
        ),
        [
            *[(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)],
            *[(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False)],
            *[(n, 0, n, True) for n, *_ in singletons],
        ],
    )
    assert_rows_equal(group_similar_embeddings(frame(EMBEDDINGS_SCHEMA)), [])
