"""From raw documents to token ids: language filter, line dedup, near dedup, decontamination, BPE.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other
tables. Every stage except the last preserves its input columns, regardless of their names, and
every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tillhouse.llm import boilerplate, bpe, decontamination, languages, simhash
from tillhouse.llm.queries import default_vocabulary
from tillhouse.plans.dataset import Dataset
from tillhouse.session import build_session
from tillhouse.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not at least 50% in one language.

    The model is trained on rows with a `lang` label and applied to all rows, labelled or not.
    Duplicate rows are either all kept or all dropped.
    """
    return languages.drop_unidentified(docs, languages.fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources and recompute `n_chars`.

    Duplicates of a page count as one source, so their body text is preserved for the next stage.
    No rows are dropped. Null sources are not counted, and null text stays null.
    """
    cleaned_df = boilerplate.remove_boilerplate(docs, count_as=None)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the lowest id in each group.

    Null ids sort last. Exact duplicates collapse to one row, as do all documents with no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Null and empty texts count as uncontaminated. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(docs, Dataset(spark, sf_dir)["benchmark"])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and flag whether it round-trips. Null text is treated as empty."""
    vocabulary = default_vocabulary()
    text_bytes = coalesce("text", lit("")).cast("binary")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (vocabulary.decode(col("token_ids")) == text_bytes).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = Dataset(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
