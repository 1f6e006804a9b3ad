"""Byte-level BPE encoding of whole corpora, without shuffling texts or tokens.

Word frequencies are counted across the corpus. The most frequent repeated words are encoded once
with `merge_word` and broadcast as a size-bounded lookup table. All other words are encoded inline
with the same expression, so the table size affects performance but never the token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    log2,
    octet_length,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.expressions import bind
from tillhouse.llm.vocabulary import Vocabulary, merge_long_word, merge_word
from tillhouse.storage.scratch import materialize

TABLE_WORDS = 500_000

_MAX_TABLE_WORD_BYTES = 32
_MAX_FOLDED_WORD_BYTES = 256
_WORDS_PER_SLICE = 500_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_lookup_words: int = TABLE_WORDS
) -> DataFrame:
    """Add the `token_ids` of each text; `Vocabulary.decode` converts them back to bytes.

    Rows are encoded independently, regardless of ids or duplicates. A null or empty text has no
    tokens. Special token strings are encoded as ordinary text. Merges of equal rank apply left to
    right. Runtime is roughly linear in text length, even if the text is a single word. Empty input
    produces an empty DataFrame.
    """
    ranks = vocabulary.rank_map()
    lookup_table = _build_word_lookup(docs, vocabulary, ranks, max_lookup_words)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (lookup_table, vocabulary.ranks)
    )

    @arrow_udf("array<struct<word: string, ids: array<int>>>")
    def look_up(words: pa.Array) -> pa.Array:
        segments = pa.concat_arrays(
            [
                _split_on_lookup_misses(batch, *broadcast_lookup.value)
                for batch in _slice_batch(words)
            ]
        )
        # Python workers are reused across tasks, and Arrow's pool would retain the unused memory.
        pa.default_memory_pool().release_unused()
        return segments

    def encode_segments(segments: Column, rank_map: Column) -> Column:
        def encode_segment(segment: Column) -> Column:
            merged = when(segment.word.isNotNull(), merge_word(segment.word, rank_map))
            return array(coalesce(merged, array()), segment.ids)

        return transform(segments, encode_segment)

    text_segments = look_up(vocabulary.words(col("text")))
    nested_ids = zip_with(array(text_segments), array(ranks), encode_segments)[0]
    # Flatten outside the lambda to use codegen and avoid boxing the ids.
    return docs.withColumn("token_ids", flatten(flatten(nested_ids)))


def _build_word_lookup(
    docs: DataFrame, vocabulary: Vocabulary, ranks: Column, max_lookup_words: int
) -> pa.Table:
    """Build an `ids` lookup of single-token words, then up to `max_lookup_words` frequent ones."""
    words = docs.select(explode(vocabulary.words(col("text"))).alias("word"))
    counts = (
        words.filter(octet_length("word") <= _MAX_TABLE_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    # Log-scale frequency tiers, four per doubling, give a cutoff without sorting the words.
    tier = floor(log2("count") * 4).alias("tier")
    repeated_words = materialize(counts.filter("count > 1").select("word", tier))
    selected_tiers = []
    remaining_capacity = max_lookup_words
    for tier_id, n_words in sorted(
        repeated_words.groupBy("tier").count().collect(), reverse=True
    ):
        remaining_capacity -= n_words
        if remaining_capacity >= 0:
            selected_tiers.append(tier_id)

    ids = bind(ranks, lambda rank_map: merge_word(col("word"), rank_map))
    frequent_words = repeated_words.filter(col("tier").isin(selected_tiers))
    word_table = frequent_words.select("word", ids.alias("ids")).toArrow()
    utf8_tokens = [
        token
        for token in vocabulary.ranks
        if token.decode(errors="ignore").encode() == token
    ]
    token_table = pa.table(
        [utf8_tokens, [[vocabulary.ranks[token]] for token in utf8_tokens]],
        schema=word_table.schema,
    )
    return pa.concat_tables([token_table, word_table]).combine_chunks()


def _slice_batch(texts: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split a batch at text boundaries to keep intermediate arrays small."""
    boundaries = (
        np.flatnonzero(np.diff(texts.offsets.to_numpy()[:-1] // _WORDS_PER_SLICE)) + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def _split_on_lookup_misses(
    texts: pa.ListArray, table: pa.Table, ranks: dict[bytes, int]
) -> pa.ListArray:
    """Split each text into segments: a `word` missing from `table` and the `ids` that follow it.

    The first segment of each text has a null `word`.
    """
    words = texts.flatten()
    long_words = words.filter(
        pc.greater(pc.binary_length(words), _MAX_FOLDED_WORD_BYTES)
    ).unique()
    if len(long_words):
        long_ids = [
            merge_long_word(word.encode(), ranks) for word in long_words.to_pylist()
        ]
        table = pa.concat_tables(
            [table, pa.table([long_words, long_ids], schema=table.schema)]
        )
    token_ids = (
        table["ids"]
        .combine_chunks()
        .take(pc.index_in(words, table["word"].combine_chunks()))
    )
    token_offsets = np.append(
        0, np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
    )

    text_starts = texts.offsets.to_numpy()[:-1] - texts.offsets[0].as_py()
    miss_indices = np.flatnonzero(token_ids.is_null().to_numpy(zero_copy_only=False))
    starts = np.append(text_starts, miss_indices)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    is_text_start = order < len(texts)

    segment_words = words.take(pa.array(starts, mask=is_text_start))
    segment_tokens = _to_list_array(token_offsets[starts], token_ids.flatten())
    segments = pa.StructArray.from_arrays(
        [segment_words, segment_tokens], ["word", "ids"]
    )
    return _to_list_array(np.flatnonzero(is_text_start), segments)


def _to_list_array(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
