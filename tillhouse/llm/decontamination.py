"""Detect training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import DOCUMENT_KEY, join_document_result
from tillhouse.llm.postings import PositionalIndex, join_lookup_table, terms
from tillhouse.storage.scratch import materialize

WINDOW_WORDS = 13


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return every benchmark n-gram match as `item_id`, `doc_no`, `start`, `end` and `distance`.

    `benchmark` has `item_id` and `text`. An n-gram is `window_words` consecutive words of an item,
    or the whole item if it is shorter. Items without words produce no n-grams. A positive `slop`
    also allows matches with up to that many intervening words, reported with `distance` above 0.
    """
    items = benchmark.select("item_id", terms(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngram_array = transform(starts, lambda start: F.slice("words", start, window_words))
    ngrams = items.select("item_id", explode(ngram_array).alias("terms")).filter(
        "size(terms) > 0"
    )
    ngrams = materialize(ngrams.distinct().withColumn("phrase_id", xxhash64("terms")))
    phrase_matches = materialize(index.search(ngrams.drop("item_id").distinct(), slop))
    matches = join_lookup_table(phrase_matches, ngrams.drop("terms"), "phrase_id")
    return matches.select("item_id", "doc_no", "start", "end", "distance")


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Return benchmark overlap metrics for each indexed row.

    `n_hit` counts how many of the row's `n_words` are covered by exact n-gram matches, and
    `item_ids` lists the matching items. A row is `contaminated` if `n_hit` is positive and at least
    `min_percent` of `n_words`. `near_item_ids` lists items with only proximity matches; these are
    for review and do not affect the flag.

    A null or empty text has no words and is clean. Rows with duplicate or null ids are evaluated
    independently. Duplicate items are listed once, and items with a null id count towards `n_hit`
    but are not listed. An empty benchmark leaves every row clean.
    """
    matches = find_benchmark_matches(index, benchmark, window_words, slop)
    is_exact = col("distance") == 0
    position = explode(sequence("start", col("end") - 1)).alias("position")
    hit_positions = matches.filter(is_exact).select("doc_no", position).distinct()
    hit_counts = hit_positions.groupBy("doc_no").agg(count("*").alias("n_hit"))
    matched_items = matches.groupBy("doc_no").agg(
        collect_set(when(is_exact, col("item_id"))).alias("exact"),
        collect_set("item_id").alias("matched"),
    )

    n_hit = coalesce("n_hit", lit(0))
    return index.documents.join(
        matched_items.join(hit_counts, "doc_no", "left"), "doc_no", "left"
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce(sort_array("exact"), array()).alias("item_ids"),
        coalesce(sort_array(array_except("matched", "exact")), array()).alias(
            "near_item_ids"
        ),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows flagged by `measure_contamination`, preserving all others, including duplicates."""
    report = measure_contamination(PositionalIndex.build(docs), benchmark)
    contaminated = (
        report.filter("contaminated").select(*DOCUMENT_KEY, "contaminated").distinct()
    )
    annotated, flag_col = join_document_result(docs, materialize(contaminated))
    return annotated.filter(isnull(flag_col)).drop(flag_col)
