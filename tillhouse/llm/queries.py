"""Predefined queries that run each operator on a full table from a directory of Parquet tables."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm import (
    boilerplate,
    bpe,
    chats,
    decontamination,
    embedding_dedup,
    languages,
    pseudonyms,
    quality,
    repeated_spans,
    simhash,
)
from tillhouse.llm.postings import PositionalIndex
from tillhouse.llm.vocabulary import Vocabulary, concat_pieces
from tillhouse.plans.dataset import Dataset

log = logging.getLogger(__name__)

NEAR_MATCH_SLOP = 2
MIN_QUALITY_SCORE = 0.3
SECRET_CONF_KEY = "spark.tillhouse.pseudonyms.secret"


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sentence spans that appear earlier in the corpus from each document."""
    docs = Dataset(spark, sf_dir)["documents"]
    return repeated_spans.remove_repeated_spans(docs.select("doc_id", "text"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear on distinct pages from ten or more sources."""
    docs = Dataset(spark, sf_dir)["documents"]
    return boilerplate.remove_boilerplate(docs).select(
        "doc_id", "text", "n_removed_lines"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, in words and items."""
    data = Dataset(spark, sf_dir)
    index = PositionalIndex.build(data["documents"])
    report = decontamination.measure_contamination(
        index, data["benchmark"], slop=NEAR_MATCH_SLOP
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    data = Dataset(spark, sf_dir)
    model = quality.fit_quality_model(
        data["documents"], data["labels"].filter(~_is_held_out())
    )
    return quality.score_quality(data["documents"], model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group among embeddings with the same label."""
    return embedding_dedup.group_similar_embeddings(
        Dataset(spark, sf_dir)["embeddings"]
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are snapshots of a longer one."""
    return chats.format_chats(Dataset(spark, sf_dir)["conversations"])


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the secret configured under `SECRET_CONF_KEY`."""
    secret = spark.conf.get(SECRET_CONF_KEY, "")
    if not secret:
        log.warning(
            "%s is not set, so anybody can undo these pseudonyms", SECRET_CONF_KEY
        )
    docs = Dataset(spark, sf_dir)["documents"]
    return pseudonyms.pseudonymize(docs.select("doc_id", "text"), secret)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of their decoded bytes."""
    vocabulary = default_vocabulary()
    ids = col("token_ids")
    as_uint32 = [
        rank.to_bytes(4, "little") for rank in range(max(vocabulary.ranks.values()) + 1)
    ]
    return bpe.encode(Dataset(spark, sf_dir)["documents"], vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(concat_pieces(ids, as_uint32), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the 20% holdout set."""
    docs = Dataset(spark, sf_dir)["documents"]
    model = languages.fit_language_model(docs.filter(~_is_held_out()))
    return languages.identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "mixture"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(Dataset(spark, sf_dir)["documents"])
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,256-token vocabulary from `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_rank_file(Path(folder, "byte_bpe_50k.tiktoken"))


def _is_held_out() -> Column:
    """Flag 20% of ids as the holdout set. Rows with a null id are neither held out nor trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
