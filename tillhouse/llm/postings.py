"""A positional inverted index on shared storage, with phrase and proximity search in plain SQL.

The index is sharded by document: each task writes the posting lists for the documents it reads.
Building it therefore shuffles no postings, and frequent terms do not cause data skew.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from tillhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from tillhouse.operators.columns import with_column_evaluated_once
from tillhouse.operators.joins import key_join
from tillhouse.operators.skew import find_hot_keys
from tillhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

BROADCAST_BYTES = 16 * 2**20

# Words are delimited by non-alphanumeric ASCII characters.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_RAREST_TERMS = 2
_BLOCK_WORDS = 128
_MATCH_KEY = ("phrase_id", "doc_no", "start")


def terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing only ASCII letters. Null yields an empty array."""
    return transform(_tokenize(text), _fold_case)


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index that assigns each input row a unique `doc_no`, regardless of its `doc_id`."""

    postings: DataFrame  # term, doc_no, position
    documents: DataFrame  # doc_no, doc_id, text_key, n_words
    dictionary: DataFrame  # term, n_rows (posting list length)

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "PositionalIndex":
        """Index every word of every text into a new `folder`, which defaults to a scratch folder."""
        spark = docs.sparkSession
        folder = folder or scratch_folder(spark, "index")
        numbered = select_keyed_texts(
            docs, monotonically_increasing_id().alias("doc_no")
        )
        # Append a sentinel entry with a null term to hold the document key. It shares a file with the
        # postings, so `doc_no` stays consistent even if a retried task reads rows in a different order.
        tokens = array_append(_tokenize(col("text")), lit(None).cast("string"))
        entries = numbered.select(
            "*", posexplode(tokens).alias("position", "word")
        ).select(
            _fold_case(col("word")).alias("term"),
            "doc_no",
            "position",
            when(isnull("word"), struct(*DOCUMENT_KEY)).alias("document"),
        )
        # Sort by hash: any term order makes posting lists contiguous, and integers sort fastest.
        entries.sortWithinPartitions(F.hash("term")).write.parquet(f"{folder}/entries")
        postings = spark.read.parquet(f"{folder}/entries").filter("term IS NOT NULL")
        postings.groupBy("term").agg(count("*").alias("n_rows")).write.parquet(
            f"{folder}/terms"
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        entries = spark.read.parquet(f"{folder}/entries")
        sentinels = entries.filter("document.text_key IS NOT NULL")
        return cls(
            entries.filter("term IS NOT NULL").drop("document"),
            sentinels.select(
                "doc_no", "document.*", col("position").cast("long").alias("n_words")
            ),
            spark.read.parquet(f"{folder}/terms"),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, a DataFrame with a unique `phrase_id` and its `terms`.

        A phrase matches at a position if every term appears at its expected offset or up to `slop`
        words later, and at least one is exactly at its offset. Returns `phrase_id`, `doc_no`,
        `start`, `end` (exclusive) and `distance`, the largest displacement of any term: 0 for an
        exact match and positive for a proximity match.
        """
        phrases = phrases.select("phrase_id", "terms")
        candidates = materialize(self._intersect_rarest(phrases, slop))
        candidate_docs = candidates.select("doc_no").distinct()
        postings = join_lookup_table(
            self.postings, candidate_docs, "doc_no", "left_semi"
        )
        contexts = _with_context(
            join_lookup_table(candidates, phrases, "phrase_id"), postings, slop
        )

        def get_distance(term: Column, offset: Column) -> Column:
            """Return the term's distance from its expected offset, or -1 if it is missing."""
            return (
                array_position(F.slice("context", offset + 1, slop + 1), term).cast(
                    "int"
                )
                - 1
            )

        with_distances = with_column_evaluated_once(
            contexts, "delays", transform("terms", get_distance)
        )
        last_offset = array_max(
            transform("delays", lambda distance, offset: offset + distance)
        )
        return with_distances.filter(array_min("delays") == 0).select(
            *_MATCH_KEY,
            (col("start") + last_offset + 1).alias("end"),
            array_max("delays").alias("distance"),
        )

    def _intersect_rarest(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions by intersecting the postings of each phrase's rarest terms."""
        n_required = least(size("terms"), lit(_RAREST_TERMS)).alias("needed")
        query_terms = phrases.select(
            "phrase_id", n_required, posexplode("terms").alias("offset", "term")
        )
        counts = join_lookup_table(
            self.dictionary, query_terms.select("term").distinct(), "term", "left_semi"
        )
        by_rarity = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("n_rows"), "offset"
        )
        ranked = join_lookup_table(query_terms, counts, "term", "left").withColumns(
            {
                "rank": row_number().over(by_rarity),
                "shortest": F.first("n_rows").over(by_rarity),
            }
        )
        rarest = ranked.filter("rank <= needed AND shortest IS NOT NULL").drop(
            "shortest"
        )

        hits = join_lookup_table(self.postings, rarest, "term").withColumn(
            "delay", _explode_slop_offsets(slop)
        )
        candidates = hits.withColumn("start", expr("position - offset - delay"))
        match_counts = candidates.groupBy(*_MATCH_KEY, "needed").agg(
            expr("bit_count(bit_or(shiftleft(1, rank)))").alias("n_lists")
        )
        return match_counts.filter("n_lists = needed").select(*_MATCH_KEY)


def join_lookup_table(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a typically small lookup table, such as one derived from the phrases.

    The table is materialized and measured. Up to `BROADCAST_BYTES`, it is broadcast to avoid
    shuffling `rows`. Larger tables use a shuffle join with salted hot keys.
    """
    row_bytes = octet_length(to_json(struct(*table.columns)))
    materialized, metrics = materialize_with_metrics(table, n_bytes=F.sum(row_bytes))
    if (metrics["n_bytes"] or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(materialized), key, how)
    return key_join(rows, materialized, key, how, find_hot_keys(rows, key))


def _with_context(candidates: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Add `context`, the indexed terms from each candidate's start to its furthest possible end.

    Postings are grouped into small blocks, so a candidate joins to one or two rows, not one per term.
    """

    def get_block_id(position: Column) -> Column:
        return floor(position / _BLOCK_WORDS)

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    by_block = postings.groupBy("doc_no", get_block_id(col("position")).alias("block"))
    blocks = by_block.agg(collect_sorted("position", "term").alias("piece"))
    first = greatest("start", lit(0))
    last = col("start") + size("terms") + slop - 1
    exploded = candidates.withColumn(
        "block", explode(sequence(get_block_id(first), get_block_id(last)))
    )
    block_offset = greatest(first - col("block") * _BLOCK_WORDS, lit(0))
    block_slice = F.slice("piece", block_offset + 1, size("terms") + slop)
    slices = exploded.join(blocks, ["doc_no", "block"]).withColumn("piece", block_slice)
    left_padding = array_repeat(lit(""), -col("start"))
    context = concat(left_padding, flatten(collect_sorted("block", "piece")))
    return slices.groupBy(*_MATCH_KEY, "terms").agg(context.alias("context"))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _fold_case(word: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster but also folds non-ASCII, so use it only on ASCII words."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(translated)


def _explode_slop_offsets(slop: int) -> Column:
    return explode(sequence(lit(0), lit(slop)))
