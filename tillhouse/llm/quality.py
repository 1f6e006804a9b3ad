"""Document quality scoring with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillhouse.llm.byte_cnn import CHUNK_BYTES, OVERLAP_BYTES, ByteConvNet
from tillhouse.llm.chunks import Chunks, batch_by_bytes


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_chunks: int = 16,
    steps: int = 600,
) -> ByteConvNet:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The sample is limited to the `max_rows` labelled documents with the lowest id hashes, with up to
    `max_chunks` evenly spaced chunks from each (at most 33 MB by default). Training is
    deterministic and independent of partitioning.

    Other label values, null ids and unmatched labels are ignored. Rows are deduplicated, and a
    document labelled both 0 and 1 is used for both classes. With no training data, every score is 0.5.
    """

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        def sample_text(text: bytes) -> bytes:
            rows = _chunk_texts([text]).rows
            indices = np.linspace(0, len(rows) - 1, min(len(rows), max_chunks))
            return rows[indices.round().astype(int)].tobytes()

        return pa.array(
            [sample_text(text.as_py() or b"") for text in texts], pa.binary()
        )

    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sort_keys = [xxhash64("doc_id"), "quality"]
    sampled_labels = broadcast(valid_labels.orderBy(*sort_keys).limit(max_rows))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.withColumn(
        "text", sample_chunks(col("text").cast("binary"))
    ).distinct()
    sample = examples.orderBy(*sort_keys, "text").limit(max_rows).toArrow()

    texts = [np.frombuffer(text.as_py(), np.uint8) for text in sample["text"]]
    chunks = [text.reshape(-1, CHUNK_BYTES) for text in texts]
    return ByteConvNet.train(chunks, sample["quality"].to_numpy(), steps)


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality.

    Scores depend only on the text, so identical texts get the same score. Null is scored as an
    empty string. Long texts are processed a few chunks at a time.
    """

    @arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = batch_by_bytes(text.as_py() or b"" for text in texts)
        return pa.array(
            np.concatenate(
                [[], *(model.probabilities(_chunk_texts(batch)) for batch in batches)]
            )
        )

    return docs.withColumn("score", predict(col("text").cast("binary")))


def _chunk_texts(texts: list[bytes]) -> Chunks:
    return Chunks.cut(texts, CHUNK_BYTES, OVERLAP_BYTES)
