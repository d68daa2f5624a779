"""Classify topics into news categories by their text, and cluster them by hourly view profile."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions import text
from trendstream.operators.calendar import HOURS_PER_DAY
from trendstream.operators.clustering import with_clusters
from trendstream.operators.joins import lookup
from trendstream.operators.labels import latest_labels
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import materialize

# Additive smoothing applied to every word count and category count.
_SMOOTHING = 0.3


def classify_topics(views: DataFrame, labels: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for every viewed or labelled topic, using naive Bayes on its words.

    Topics last labelled on or after `cutoff` are `held_out` of training for evaluation.
    """
    viewed_topics = filter_not_null(views, "topic").select("topic").distinct()
    is_held_out = F.col("category").isNotNull() & (F.to_date("labelled_at") >= cutoff)
    current_labels = latest_labels(labels).select(
        "topic", "category", is_held_out.alias("held_out")
    )
    topics = materialize(
        viewed_topics.join(current_labels, "topic", "full")
        .fillna({"held_out": False})
        .withColumns(
            {"id": F.monotonically_increasing_id(), "words": _tokenize_topic()}
        ),
        "topics",
    )
    training = filter_not_null(topics, "category").filter(~F.col("held_out"))
    category_counts = training.groupBy("category").agg(
        F.count("*").alias("topics"), F.sum(F.size("words"))
    )
    categories = sorted(
        category_counts.collect(), key=lambda row: (-row.topics, row.category)
    )
    if categories:
        predictions = topics.join(
            _predict_categories(topics, training, categories), "id"
        )
    else:
        predictions = topics.withColumn("predicted", F.lit(None).cast("string"))
    return predictions.select(
        "topic", F.col("category").alias("label"), "held_out", "predicted"
    )


def _predict_categories(
    topics: DataFrame, training: DataFrame, categories: list[tuple[str, int, int]]
) -> DataFrame:
    """Predict one of `categories` (name, topic count, word count) per `id`; ties go to the first.

    The model is a lookup table with one row per word, so the vocabulary size is not capped.
    """
    word_counts = F.array(
        *(F.count_if(F.col("category") == name) for name, _, _ in categories)
    )
    training_words = training.select("category", F.explode("words").alias("word"))
    model = materialize(
        training_words.groupBy("word").agg(word_counts.alias("uses")), "word-uses"
    )
    total_smoothing = _SMOOTHING * model.count()
    scores = [
        math.log(num_topics + _SMOOTHING)
        + F.sum(F.log((F.col("uses")[i] + _SMOOTHING) / (num_words + total_smoothing)))
        for i, (_, num_topics, num_words) in enumerate(categories)
    ]
    best_index = F.array_position("scores", F.array_max("scores")).cast("int")
    topic_words = topics.select("id", F.explode("words").alias("word"))
    return (
        lookup(topic_words, model, ["word"], spread_by=["id"])
        .groupBy("id")
        # Round the sums so that ties do not depend on floating-point summation order.
        .agg(F.array(*(F.round(score, 9) for score in scores)).alias("scores"))
        .select(
            "id",
            F.element_at(F.lit([row[0] for row in categories]), best_index).alias(
                "predicted"
            ),
        )
    )


def _tokenize_topic() -> Column:
    """Return a topic's distinct tokens, using character bigrams for Han text.

    An empty token is appended so that every topic has at least one token in the vocabulary.
    """

    def tokenize_piece(piece: Column) -> Column:
        bigrams = F.regexp_extract_all(piece, F.lit(r"(?=(..|\A.\z))"), 1)
        return F.when(text.is_han(piece), bigrams).otherwise(F.array(piece))

    tokens = F.flatten(F.transform(text.pieces(F.col("topic")), tokenize_piece))
    return F.array_distinct(F.array_append(tokens, ""))


def cluster_topics_by_hour(
    views: DataFrame, num_clusters: int = 8, min_views: int = 30
) -> DataFrame:
    """Cluster topics with at least `min_views` views by their hour-of-day view distribution."""
    hour = F.hour("viewed_at")
    hourly_shares = F.array(
        *(F.count_if(hour == h) / F.count("*") for h in range(HOURS_PER_DAY))
    )
    profiles = materialize(
        filter_not_null(views, "viewed_at", "topic")
        .groupBy("topic")
        .agg(F.count("*").alias("views"), hourly_shares.alias("profile"))
        .filter(F.col("views") >= min_views),
        "hour-profiles",
    )
    return with_clusters(profiles, "topic", F.col("profile"), num_clusters).drop(
        "profile"
    )
