"""Corpus-wide passage deduplication using hashes of sliding sentence windows (spans)."""

import re
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, pandas_udf

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_result,
    salted_join_counts,
    select_keyed_texts,
)
from tillhouse.storage.scratch import materialize

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
# Closing quotes, closing brackets and trailing whitespace are part of the sentence.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*\s)\s*""")

# Longer sentences are split into parts. A duplicate passage then has at most this many words before
# its first complete part and after its last, so any 50-word passage contains a 20-word span.
_PART_WORDS = 15
_NEXT_WORDS_PATTERNS = [
    re.compile(rf"\s*(?:\S+\s+){{{n}}}") for n in range(_PART_WORDS + 1)
]

_RESULT_COLUMNS = ("text", "n_sentences", "n_removed_sentences", "n_removed_chars")


@dataclass(frozen=True)
class SpanRule:
    """Defines spans of `sentences` consecutive sentences, starting and ending at every sentence.

    A span is extended to reach `min_words`, since short sentences repeat by chance, and ends early
    once it has `enough_words`. With the defaults, every passage of 50 or more words contains a span.
    """

    sentences: int = 2
    min_words: int = 20
    enough_words: int = 50

    def spans(self, sentences: list[str]) -> list[tuple[int, int, int]]:
        """Return sorted (start, exclusive end, hash) tuples. Whitespace is normalized before hashing."""
        words = [sentence.split() for sentence in sentences]
        normalized = [" ".join(sentence) for sentence in words]
        word_counts = [len(sentence) for sentence in words]
        total = len(words)
        backward_spans = (
            (total - end, total - start) for start, end in self._runs(word_counts[::-1])
        )
        return [
            (
                start,
                end,
                xxhash.xxh3_64_intdigest(" ".join(normalized[start:end]).encode())
                - 2**63,
            )
            for start, end in sorted({*self._runs(word_counts), *backward_spans})
        ]

    def _runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        offsets = np.cumsum([0, *word_counts])
        min_ends = offsets.searchsorted(offsets[:-1] + self.min_words)
        max_ends = offsets.searchsorted(offsets[:-1] + self.enough_words)
        ends = np.minimum(
            np.maximum(np.arange(len(word_counts)) + self.sentences, min_ends), max_ends
        )
        return [
            (start, end)
            for start, end in enumerate(ends.tolist())
            if end <= len(word_counts)
        ]


def split_sentences(text: str) -> list[str]:
    """Split text losslessly into sentences, subdividing long ones. Blank text yields an empty list."""
    content_start = len(text) - len(text.lstrip())
    if content_start == len(text):
        return []
    ends = [match.end() for match in _SENTENCE_END.finditer(text, content_start)]
    sentences = (
        text[start:end]
        for start, end in zip([0, *ends], [*ends, len(text)])
        if start < end
    )
    return [part for sentence in sentences for part in _split_long_sentence(sentence)]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from `text`, keeping the first occurrence of each.

    Occurrences are ordered by document id, then position. All rows are returned, with `n_sentences`,
    `n_removed_sentences` and `n_removed_chars` added. Retained sentences are unchanged. Sentences
    over 15 words are split into parts, each of which is counted and removed as its own sentence.

    Null texts and texts too short for a span are unchanged. Null ids sort last. Rows with the same
    id, such as duplicate rows, tie and are not deduplicated against each other. Spans are compared
    by 64-bit hash, so finding duplicates shuffles hashes rather than text.
    """

    @pandas_udf("array<bigint>")
    def hash_spans(texts: pd.Series) -> pd.Series:
        spans = (rule.spans(split_sentences(text or "")) for text in texts)
        hashes = [
            np.fromiter({digest for *_, digest in doc_spans}, np.int64)
            for doc_spans in spans
        ]
        return pd.Series(hashes, dtype=object)

    @pandas_udf(
        "text string, n_sentences long, n_removed_sentences long, n_removed_chars long"
    )
    def deduplicate(texts: pd.Series, duplicate_hashes: pd.Series) -> pd.DataFrame:
        rows = [
            _deduplicate_text(text, hashes, rule)
            for text, hashes in zip(texts, duplicate_hashes)
        ]
        return pd.DataFrame(rows, columns=_RESULT_COLUMNS)

    hashed = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, hash_spans("text").alias("spans")
    )
    spans = materialize(hashed).select(*DOCUMENT_KEY, explode("spans").alias("span"))
    span_stats = spans.groupBy("span").agg(
        F.min("doc_id").alias("owner"), count("*").alias("n_rows")
    )
    shared_spans = salted_join_counts(spans, span_stats.where("n_rows > 1"), "span")
    duplicates = shared_spans.where("owner IS DISTINCT FROM doc_id")
    duplicates_by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set("span").alias("taken")
    )

    joined, result_col = join_document_result(docs, materialize(duplicates_by_doc))
    cleaned = joined.withColumn(result_col, deduplicate("text", result_col))
    return cleaned.withColumns(
        {name: col(result_col)[name] for name in _RESULT_COLUMNS}
    ).drop(result_col)


def _split_long_sentence(sentence: str) -> list[str]:
    """Split before the lowest-hash word in each window of `_PART_WORDS` words, skipping the first word.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003): identical word sequences are split at
    the same points regardless of their context.
    """
    words = sentence.split()
    if len(words) <= _PART_WORDS:
        return [sentence]
    hashes = list(map(zlib.crc32, map(str.encode, words)))
    boundaries = [0]
    for start in range(1, len(words) - _PART_WORDS + 1):
        end = start + _PART_WORDS
        if boundaries[-1] < start:
            boundaries.append(hashes.index(min(hashes[start:end]), start))
        elif hashes[end - 1] < hashes[boundaries[-1]]:
            boundaries.append(end - 1)

    parts, offset = [], 0
    for start, end in pairwise(boundaries):
        parts.append(_NEXT_WORDS_PATTERNS[end - start].match(sentence, offset)[0])
        offset += len(parts[-1])
    return [*parts, sentence[offset:]]


def _deduplicate_text(
    text: str | None, duplicate_hashes: np.ndarray | None, rule: SpanRule
) -> tuple:
    """Return a text's `_RESULT_COLUMNS` values, given the span hashes it shares with earlier documents."""
    sentences = split_sentences(text or "")
    seen = set() if duplicate_hashes is None else set(duplicate_hashes.tolist())
    removed_indices = set()
    for start, end, digest in rule.spans(sentences):
        if digest in seen:
            removed_indices.update(range(start, end))
        seen.add(digest)
    if not removed_indices:
        return text, len(sentences), 0, 0

    retained = []
    for i, sentence in enumerate(sentences):
        if i not in removed_indices:
            retained.append(sentence)
        elif retained and "\n" in sentence and "\n" not in retained[-1].lstrip():
            # Preserve the line break when the last sentence on a line is removed.
            retained[-1] = retained[-1].rstrip() + sentence[len(sentence.rstrip()) :]
    cleaned = "".join(retained)
    return cleaned, len(sentences), len(removed_indices), len(text) - len(cleaned)
