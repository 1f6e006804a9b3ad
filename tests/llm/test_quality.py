import zlib

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, read_source_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    TEXTS_SCHEMA,
    prose,
)
from tillhouse.llm import queries
from tillhouse.llm.byte_cnn import ByteConvNet
from tillhouse.llm.chunks import PAD, Chunks
from tillhouse.llm.quality import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality sample."""
    return prose(seed, n_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def labelled(frame):
    doc_rows = [(n, (prose if n % 2 else junk)(n, 60)) for n in range(40)]
    label_rows = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    return frame(TEXTS_SCHEMA, [*doc_rows, doc_rows[0]]), frame(
        LABELS_SCHEMA, label_rows
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, max_rows=30, steps=60)


def test_chunks_overlap_and_cover_every_byte():
    chunks = Chunks.cut([b"", b"abcd", b"abcdefgh"], size=4, overlap=1)
    rows = [row.tobytes().rstrip(bytes([PAD])) for row in chunks.rows]
    assert rows == [b"", b"abcd", b"abcd", b"defg", b"gh"]
    assert chunks.shares.tolist() == [1, 1, 0.4, 0.4, 0.2]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {
        name: array.shape for name, array in vars(ByteConvNet.untrained(rng)).items()
    }
    weights = {
        name: rng.normal(scale=0.2, size=shape) for name, shape in shapes.items()
    }
    chunks = Chunks.cut([rng.bytes(n) for n in (5, 70)], 32, 4)
    labels = np.array([0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        net = ByteConvNet(**weights | {name: weights[name] + delta})
        return -np.log(np.abs(1 - labels - net.probabilities(chunks))).mean()

    for name, gradient in ByteConvNet(**weights).gradients(chunks, labels).items():
        step = rng.normal(scale=1e-7, size=gradient.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_documents_are_classified_accurately(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_source_rows(corpus_dir, "labels")
    }
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_source_rows(corpus_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_training_is_independent_of_partitioning(labelled, model):
    docs_df, labels_df = (df.repartition(5) for df in labelled)
    retrained_model = fit_quality_model(docs_df, labels_df, max_rows=30, steps=60)
    assert np.array_equal(retrained_model.filters, model.filters)


def test_end_of_long_document_affects_score(frame, model):
    prefix = prose(100, 3000)
    docs_df = frame(TEXTS_SCHEMA, [(1, prefix), (2, prefix + junk(101, 20_000))])
    clean_score, corrupted_score = (
        row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_scoring_handles_edge_cases_and_empty_input(odd_docs, model):
    scored_df = score_quality(odd_docs, model)
    assert_rows_equal(
        scored_df.drop("score"),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCUMENTS],
    )
    scores = dict(scored_df.select("text", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert_rows_equal(score_quality(odd_docs.limit(0), model), [])


def test_training_handles_edge_cases_and_empty_labels(frame, odd_docs):
    trained_model = fit_quality_model(
        odd_docs, frame(LABELS_SCHEMA, [(n, n % 2) for n in range(9)]), steps=5
    )
    assert all(np.isfinite(weights).all() for weights in vars(trained_model).values())
    untrained_model = fit_quality_model(odd_docs, frame(LABELS_SCHEMA))
    assert_rows_equal(
        score_quality(odd_docs, untrained_model).select("score").distinct(), [(0.5,)]
    )
