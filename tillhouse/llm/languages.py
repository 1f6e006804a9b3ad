"""Language identification for mixed-language documents using hashed byte n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.chunks import PAD, Chunks, batch_by_bytes
from tillhouse.llm.mixtures import expected_shares, select_mixture
from tillhouse.operators.columns import make_unique_name

UNDETERMINED = "und"

_NGRAM_BYTES = (2, 4)
_BUCKET_BITS = 16
_SEGMENT_BYTES = 80
_SEGMENTS_PER_BATCH = 512
# Cap the log-likelihood gap per segment so a single unusual name cannot add a language.
_MAX_EVIDENCE = 20.0

# Translation table that maps non-letter ASCII bytes to spaces.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model that uses 256 KB per language, regardless of corpus size."""

    languages: list[str]
    log_probabilities: (
        np.ndarray
    )  # indexed by (bucket, language); the last row is zeros for padding

    def likelihoods(self, segments: Chunks) -> np.ndarray:
        """Return (language, segment) likelihoods, relative to each segment's most likely language."""
        batches = segments.slabs(_SEGMENTS_PER_BATCH)
        sums = [
            self.log_probabilities.take(_hash_ngrams(batch), axis=0).sum(axis=0)
            for batch in batches
        ]
        # N-grams overlap, so divide by the number of times each byte was counted.
        log_probs = np.vstack(sums).T.astype(np.float64, order="C") / sum(_NGRAM_BYTES)
        return np.exp(np.maximum(log_probs - log_probs.max(axis=0), -_MAX_EVIDENCE))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the full `text` of each row with a `lang`, including duplicate rows."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**_BUCKET_BITS + 1, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                for segments in _segment_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    for segment_batch in segments.slabs(_SEGMENTS_PER_BATCH):
                        np.add.at(
                            totals[lang.as_py()], _hash_ngrams(segment_batch).ravel(), 1
                        )
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts[:-1])
            langs = pa.repeat(lang, len(buckets))
            yield pa.record_batch(
                {"lang": langs, "bucket": buckets, "n": counts[buckets]}
            )

    labelled = docs.select("lang", "text").dropna().where(col("lang") != UNDETERMINED)
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    table = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = table["lang"].unique().sort()
    counts = np.zeros((2**_BUCKET_BITS, len(languages)))
    lang_indices = pc.index_in(table["lang"], languages).to_numpy()
    counts[table["bucket"].to_numpy(), lang_indices] = table["n"].to_numpy()
    # Smooth so an unseen n-gram has the same probability in every language, whatever its data size.
    log_probs = np.log(0.99 * counts / counts.sum(axis=0) + 0.01 / len(counts))
    return LanguageModel(
        languages.to_pylist(), np.pad(log_probs, [(0, 1), (0, 0)]).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 20.0
) -> DataFrame:
    """Add the language `mixture`, primary language `lang_pred` and `score` for each `text`.

    The mixture lists any number of languages by descending share; each must improve the
    log-likelihood by more than `penalty`. The score (0 to 1) is the expected share of the text in
    the primary language, so it is low both for even mixtures and for texts too short to classify.

    Predictions depend only on the text, so duplicate rows get the same result. Ties are broken
    alphabetically. Null texts and texts without letters get "und", a score of 0 and an empty
    mixture, as do all texts if the model has no languages.
    """
    prediction_type = to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = pc.and_(has_letter, bool(model.languages))
        predictions = _predict_languages(texts.filter(is_scorable), model, penalty)
        results = [
            next(predictions) if flag else (UNDETERMINED, 0.0, [])
            for flag in is_scorable.to_pylist()
        ]
        return pa.array(results, prediction_type)

    temp_col = make_unique_name("verdict", docs.columns)
    fields = {field.name: col(temp_col)[field.name] for field in prediction_type}
    return docs.withColumn(temp_col, predict("text")).withColumns(fields).drop(temp_col)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose primary language scores at least `min_score`.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_identified).select("row.*")


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Iterator[tuple]:
    for segments in _segment_texts(texts):
        likelihoods = model.likelihoods(segments)
        proportions = select_mixture(likelihoods, segments, penalty)
        scores = expected_shares(likelihoods, segments, proportions).clip(0, 1)
        for shares, lang_scores in zip(
            proportions.clip(0, 1).T.tolist(), scores.T.tolist()
        ):
            lang_indices = sorted(np.flatnonzero(shares), key=lambda i: -shares[i])
            mixture = [(model.languages[i], shares[i]) for i in lang_indices]
            yield model.languages[lang_indices[0]], lang_scores[
                lang_indices[0]
            ], mixture


def _segment_texts(texts: pa.Array) -> Iterator[Chunks]:
    """Normalize texts to lowercase words surrounded by single spaces and split them into segments."""
    tokenized = (
        text.as_py().lower().encode().translate(_LETTERS_ONLY).split() for text in texts
    )
    for batch in batch_by_bytes(b" %b " % b" ".join(words) for words in tokenized):
        yield Chunks.cut(batch, _SEGMENT_BYTES, overlap=max(_NGRAM_BYTES) - 1)


def _hash_ngrams(segments: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each n-gram, with one column per segment."""
    codes = segments.T.astype(np.uint32, order="C")
    n_positions = len(codes) - max(_NGRAM_BYTES) + 1
    ngrams, buckets = 0, []
    for length in range(1, max(_NGRAM_BYTES) + 1):
        last_bytes = codes[length - 1 : length - 1 + n_positions]
        ngrams = ngrams << 8 | last_bytes
        if length in _NGRAM_BYTES:
            hashes = ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
            buckets.append(np.where(last_bytes == PAD, 2**_BUCKET_BITS, hashes))
    return np.vstack(buckets)
