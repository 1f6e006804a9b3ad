"""Near-duplicate page detection using MinHash LSH over word shingles."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    size,
    struct,
)

from tillhouse.llm.corpus import salted_join_counts, text_key
from tillhouse.operators.graphs import connected_components
from tillhouse.storage.scratch import materialize

_SHINGLE_WORDS = 3
_SHINGLES_PER_BATCH = 2_048

# Two texts match with probability 99.8% at Jaccard similarity 0.7, 60% at 0.5 and 0.1% at 0.2.
_BANDS = 32
_HASHES_PER_BAND = 4
_MIN_SHARED_BANDS = 2

_MULTIPLIERS = np.array(
    [
        [xxhash.xxh32_intdigest(b"", seed) | 1]
        for seed in range(_BANDS * _HASHES_PER_BAND)
    ],
    np.uint32,
)
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def band_hashes(text: bytes) -> np.ndarray:
    """Return one hash per LSH band, or none for blank text. Very short texts form a single shingle."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if not len(word_hashes):
        return np.empty(0, np.int64)
    width = min(_SHINGLE_WORDS, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (shingles ^ word_hashes[offset : offset + len(shingles)]) * _MIXER
    shingles = (shingles >> 32).astype(np.uint32)

    starts = range(0, len(shingles), _SHINGLES_PER_BATCH)
    min_hashes = [
        (_MULTIPLIERS * shingles[i : i + _SHINGLES_PER_BATCH]).min(axis=1)
        for i in starts
    ]
    bands = np.arange(_BANDS, dtype=np.uint64) << 32
    for values in np.minimum.reduce(min_hashes).reshape(_HASHES_PER_BAND, _BANDS):
        bands = (bands ^ values) * _MIXER
    return bands.view(np.int64)


def group_page_versions(docs: DataFrame) -> DataFrame:
    """Return the `text_key` and cluster id (`page`) of each text that has near-duplicates.

    A text sharing enough bands with lower-keyed texts gets an edge to the lowest key in each such band.
    """

    @arrow_udf("array<bigint>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        return pa.array(
            [band_hashes(text.as_py() or b"") for text in texts], pa.list_(pa.int64())
        )

    signatures = docs.select(text_key(), hash_bands(col("text").cast("binary")))
    bands = materialize(signatures.toDF("text_key", "bands")).select(
        "text_key", explode("bands").alias("band")
    )
    band_stats = bands.groupBy("band").agg(
        F.min("text_key").alias("owner"), count("*").alias("n_rows")
    )
    collisions = salted_join_counts(
        bands, band_stats.filter("n_rows > 1"), "band"
    ).filter("owner != text_key")
    links = collisions.groupBy("text_key").agg(
        collect_set(struct("band", "owner")).alias("links")
    )
    edges = links.filter(size("links") >= _MIN_SHARED_BANDS).select(
        "text_key", explode("links.owner")
    )
    return connected_components(edges).toDF("text_key", "page")
