"""Cluster customer complaints into topics that are finer-grained than the agents' categories.

A message often mixes several complaints with greetings, so sentences are clustered rather than
messages, and a ticket counts towards every topic assigned to one of its sentences. The same
complaint applies to many dishes, so menu terms are down-weighted.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    first,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import words
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import key_join
from tillhouse.operators.skew import find_hot_keys, materialize_key_counts
from tillhouse.storage.scratch import materialize, materialize_with_metrics

_NUM_FEATURES = 2**14
_TERMS_PER_TOPIC = 5
_MAX_ITERATIONS = 100

# Weight of a non-menu term, relative to a menu term's weight of 1.
_PLAIN_WORD_WEIGHT = 8

# A word is a stop word if it occurs in at least this share of labelled messages, and their category
# distribution overlaps the overall distribution by at least this much.
_STOP_WORD_MIN_SHARE = 0.02
_STOP_WORD_MIN_OVERLAP = 0.8


def monthly_topics(
    tickets: DataFrame, menu: DataFrame, topics: int = 24, seed: int = 1
) -> DataFrame:
    """Return the `top_terms`, ticket count and most frequent agent category per topic and month.

    `menu` has the `name` of each dish. Every distinct message of a ticket is included, and a record
    without a ticket id is treated as a separate ticket.
    """
    messages = materialize(_extract_messages(tickets))
    sentences = materialize(_extract_sentences(messages))
    counts = sentences.groupBy("sentence").agg(count("*").alias("uses"))
    counts, hot_keys = materialize_key_counts(counts, "sentence", "uses")
    clustered = materialize(
        _cluster_sentences(
            materialize(_with_weighted_terms(counts, menu)), topics, seed
        )
    )

    assigned = key_join(
        sentences, clustered.select("sentence", "topic"), "sentence", "inner", hot_keys
    )
    by_category = assigned.groupBy("topic", "ticket_month", "category").agg(
        count_distinct("ticket").alias("tickets")
    )
    top_category = F.max(when(isnotnull("category"), struct("tickets", "category")))[
        "category"
    ]
    volumes = by_category.groupBy("topic", "ticket_month").agg(
        F.sum("tickets").alias("ticket_count"), top_category.alias("leading_category")
    )
    return _names(clustered).join(volumes, "topic")


def _extract_messages(tickets: DataFrame) -> DataFrame:
    """Return the distinct messages of each `ticket`, with its minimum category and first month."""
    created_at = coalesce("ticket_created_at", "loaded_at")
    fallback_key = when(isnull("ticket_id"), struct("message", created_at))
    records = tickets.withColumn("ticket", xxhash64("ticket_id", fallback_key))
    first_created_at = coalesce(F.min("ticket_created_at"), F.min("loaded_at"))
    summaries = records.groupBy("ticket").agg(
        F.min("category").alias("category"),
        month_start(first_created_at).alias("ticket_month"),
    )
    messages = records.select("ticket", "message").distinct()
    return key_join(
        messages, summaries, "ticket", "inner", find_hot_keys(records, "ticket")
    )


def _extract_sentences(messages: DataFrame) -> DataFrame:
    """Return one row per `sentence`, normalized to its sorted, distinct terms.

    Stop words are removed, and sentences with no remaining terms are dropped.
    """
    stop_words = [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *_find_stop_words(messages),
    ]
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    sentences = messages.withColumn("sentence", explode(split("message", r"[.!?\n]+")))
    normalized = array_join(array_sort(array_distinct("terms")), " ").alias("sentence")
    return (
        remover.transform(sentences.withColumn("words", words(col("sentence"))))
        .filter(size("terms") > 0)
        .select("ticket", "category", "ticket_month", normalized)
    )


def _find_stop_words(messages: DataFrame) -> list[str]:
    """Find frequent words that do not predict the category, such as greetings in any language.

    The collected list is bounded by 50 times the average number of words per message.
    """
    labelled = messages.filter("category IS NOT NULL")
    category_sizes, metrics = materialize_with_metrics(
        labelled.groupBy("category").agg(count("*").alias("size")), total=F.sum("size")
    )
    if metrics["row_count"] < 2:
        return []
    word = explode(array_distinct(words(col("message")))).alias("word")
    word_counts = labelled.select("category", word).groupBy("word", "category").count()
    overlap = least(col("count") / col("all_uses"), col("size") / metrics["total"])
    stop_words = (
        key_join(word_counts, category_sizes, "category")
        .withColumn("all_uses", F.sum("count").over(Window.partitionBy("word")))
        .filter(col("all_uses") >= _STOP_WORD_MIN_SHARE * metrics["total"])
        .groupBy("word")
        .agg(F.sum(overlap).alias("overlap"))
        .filter(col("overlap") >= _STOP_WORD_MIN_OVERLAP)
    )
    return [row.word for row in stop_words.collect()]


def _with_weighted_terms(sentences: DataFrame, menu: DataFrame) -> DataFrame:
    """Add a `terms` array to each sentence, with every term repeated according to its weight."""
    menu_terms = menu.select(explode(words(col("name"))).alias("term")).distinct()
    keyed = sentences.withColumn("key", md5("sentence"))
    terms = keyed.select("key", explode(split("sentence", " ")).alias("term"))
    term_weights = key_join(
        terms,
        menu_terms.withColumn("weight", lit(1)),
        "term",
        hot=find_hot_keys(terms, "term"),
    )
    repeated = array_repeat("term", coalesce("weight", lit(_PLAIN_WORD_WEIGHT)))
    weighted = term_weights.groupBy("key").agg(
        flatten(collect_list(repeated)).alias("terms")
    )
    return keyed.join(weighted, "key").drop("key")


def _cluster_sentences(sentences: DataFrame, topics: int, seed: int) -> DataFrame:
    """Assign each distinct sentence a `topic` with k-means.

    Feature hashing fits all terms into a fixed-size vector, so the vocabulary is not truncated.
    """
    if sentences.isEmpty():
        return sentences.withColumn("topic", lit(0))
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=_NUM_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        KMeans(
            k=topics,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            weightCol="uses",
            predictionCol="topic",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(sentences)
        .transform(sentences)
        .drop("counts", "features")
    )


def _names(clustered: DataFrame) -> DataFrame:
    """Return each topic's `top_terms` by weight, dropping terms far below its highest weight."""
    terms = clustered.select("topic", "uses", explode("terms").alias("term"))
    weights = terms.groupBy("topic", "term").agg(F.sum("uses").alias("weight"))
    window = Window.partitionBy("topic").orderBy(desc("weight"), "term")
    ranked = weights.withColumn("rank", row_number().over(window))
    top_terms = ranked.filter(col("rank") <= _TERMS_PER_TOPIC).withColumn(
        "top_weight", first("weight").over(window)
    )
    significant_terms = top_terms.filter(
        col("weight") * _PLAIN_WORD_WEIGHT > col("top_weight")
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return significant_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )
