"""Shared helpers for keying documents and joining operator results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tillhouse.operators.columns import make_unique_name
from tillhouse.operators.joins import key_join, null_safe_join
from tillhouse.operators.skew import find_hot_keys, materialize_key_counts

# The text hash distinguishes documents with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "text_key")


def text_key() -> Column:
    return xxhash64("text")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `DOCUMENT_KEY`, `text` and `extra_cols` to avoid column name collisions."""
    return docs.select("doc_id", text_key().alias("text_key"), "text", *extra_cols)


def join_document_result(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Join `results`, a unique `DOCUMENT_KEY` followed by one result column, onto `docs`.

    Returns the joined DataFrame and the name of the result column, which is null for unmatched
    documents.
    """
    key_col = make_unique_name("text_key", docs.columns)
    result_col = make_unique_name("finding", docs.columns)
    joined = null_safe_join(
        docs.withColumn(key_col, text_key()),
        results.toDF("doc_id", key_col, result_col),
        ["doc_id", key_col],
        hot=find_hot_keys(docs, "doc_id"),
    )
    return joined.drop(key_col), result_col


def salted_join_counts(
    df: DataFrame, counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate holding its per-key row counts in `n_rows`, salting hot keys."""
    materialized_counts, hot_keys = materialize_key_counts(counts, key, "n_rows")
    return key_join(df, materialized_counts, key, how, hot_keys)
