"""Route new tickets to a team by classifying their messages.

The model is naive Bayes, stored as a DataFrame with one row per observed (word, category) pair. It
therefore scales to any number of words and categories, and is never collected to the driver.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    size,
    struct,
)

from tillhouse.functions.text import words
from tillhouse.functions.times import utc_literal
from tillhouse.operators.joins import key_join
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.skew import find_hot_keys, materialize_key_counts
from tillhouse.reports.entities import aggregate_by_ticket
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Smoothing: P(word | category) mixes the word's in-category and overall frequencies at this ratio.
_OWN_SHARE_ODDS = 9.0


def route_tickets(tickets: DataFrame, cutoff: date) -> DataFrame:
    """Train on agent-labelled tickets before `cutoff`, and predict the category of newer tickets.

    `category` is the agent's label, if any, kept for evaluation. The prediction is null if there
    are no labelled tickets to train on.
    """
    summaries = aggregate_by_ticket(
        tickets,
        array_distinct(words(F.min("message"))).alias("words"),
        F.min("category").alias("category"),
        (F.min("loaded_at") >= utc_literal(cutoff)).alias("is_new"),
    )
    dataset = materialize(summaries.filter("is_new OR category IS NOT NULL"))
    training = dataset.filter("NOT is_new")
    new_tickets = dataset.filter("is_new")
    categories = training.groupBy("category").agg(
        _fixed_point_log(count("*")).alias("prior"),
        F.sum(size("words")).alias("category_uses"),
    )
    categories, hot_categories = materialize_key_counts(
        categories, "category", "category_uses"
    )

    tokens = new_tickets.select("ticket_id", explode("words").alias("word"))
    weights = materialize(_word_weights(training, categories, hot_categories))
    token_weights = key_join(
        tokens, weights, "word", "inner", find_hot_keys(tokens, "word")
    )
    # Weights are never negative, so of the categories with no matching word only the top prior can win.
    majority_class = (
        categories.agg(F.max(struct("prior", "category"))).scalar().alias("commonest")
    )
    fallback = new_tickets.select("ticket_id", majority_class).select(
        "ticket_id", "commonest.*"
    )

    score = (col("prior") + coalesce(F.sum("weight"), lit(0))).alias("score")
    scores = (
        union_by_name(token_weights, fallback)
        .groupBy("ticket_id", "category", "prior")
        .agg(score)
    )
    top_category = F.max(struct("score", "category"))["category"].alias(
        "predicted_category"
    )
    predictions = scores.groupBy("ticket_id").agg(top_category)
    return new_tickets.select("ticket_id", "category").join(predictions, "ticket_id")


def _word_weights(
    training: DataFrame, categories: DataFrame, hot_categories: list
) -> DataFrame:
    """Compute how much each `word` adds to the log-likelihood of each `category` it occurs in."""
    counts = training.select("category", explode("words").alias("word")).groupBy(
        "category", "word"
    )
    counts, metrics = materialize_with_metrics(counts.count(), all_uses=F.sum("count"))
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("word_uses"))
    with_totals = key_join(
        counts, word_totals, "word", "inner", find_hot_keys(counts, "word")
    )
    category_freq = col("count") / col("category_uses")
    overall_freq = col("word_uses") / metrics["all_uses"]
    weight = _fixed_point_log(1 + _OWN_SHARE_ODDS * category_freq / overall_freq).alias(
        "weight"
    )
    with_priors = key_join(with_totals, categories, "category", "inner", hot_categories)
    return with_priors.select("word", "category", "prior", weight)


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm in integer millionths, so that sums do not depend on row order."""
    return (log(value) * 1e6).cast("long")
