"""Topic normalization, search term counts and autocomplete suggestions.

Views are pre-aggregated by raw topic, so text is processed once per topic rather than per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import text
from trendstream.operators.counts import count_views_per_topic
from trendstream.operators.joins import lookup
from trendstream.operators.ranking import (
    most_frequent,
    with_global_row_number,
    top_per_group,
)
from trendstream.operators.reuse import materialize

# Maximum length of the topic prefix copied to each exploded term row.
_CARRIED_CHARACTERS = 64


def merge_topic_spellings(views: DataFrame) -> DataFrame:
    """Count views per topic after normalizing case, character width, brackets and whitespace."""
    # Drop empty results with `explode`; a filter would evaluate the normalization UDF twice.
    normalized_topic = F.explode(
        F.array_remove(F.array(text.clean_topic(F.col("topic"))), "")
    )
    return (
        count_views_per_topic(views)
        .withColumn("clean_topic", normalized_topic)
        .groupBy("clean_topic")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("spellings"),
            most_frequent("topic", "views").alias("usual_spelling"),
        )
    )


def search_term_counts(views: DataFrame) -> DataFrame:
    """Return the view count, topic count and most viewed topic for each search term.

    To avoid copying a long topic to every term row, it is represented by its prefix and its row
    number among the long topics. This pair sorts in the same order as the full text.
    """
    topics = materialize(count_views_per_topic(views), "topics")
    is_long = F.length("topic") > _CARRIED_CHARACTERS
    long_topics = with_global_row_number(topics.filter(is_long), ["topic"])
    prefix = F.left("topic", F.lit(_CARRIED_CHARACTERS)).alias("start")
    terms = materialize(
        topics.filter(~is_long)
        .withColumn("place", F.lit(0))
        .unionByName(long_topics)
        .select(
            "views",
            "place",
            prefix,
            text.extract_search_terms(F.col("topic")).alias("terms"),
        )
        .withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("topics"),
            F.min(F.struct(-F.col("views"), "start", "place")).alias("leader"),
        )
        .select("term", "views", "topics", "leader.start", "leader.place"),
        "terms",
    )
    topic_lookup = long_topics.select("place", "topic")
    resolved = lookup(
        terms.filter(F.col("place") > 0), topic_lookup, ["place"], spread_by=["term"]
    )
    return (
        terms.filter(F.col("place") == 0)
        .select("term", "views", "topics", F.col("start").alias("top_topic"))
        .union(resolved.select("term", "views", "topics", "topic"))
    )


def topic_completions(
    views: DataFrame, max_prefix_length: int = 6, top_n: int = 5
) -> DataFrame:
    """Return autocomplete suggestions: the `top_n` most viewed searches for each prefix."""
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("completion"), F.lit(max_prefix_length))
    )
    candidates = (
        count_views_per_topic(views)
        .groupBy(text.completion(F.col("topic")).alias("completion"))
        .agg(F.sum("views").alias("views"))
        .withColumn(
            "length", F.explode(F.when(F.col("completion") != "", prefix_lengths))
        )
        .withColumn("prefix", F.left("completion", "length"))
    )
    ranked = top_per_group(
        candidates, ["prefix"], [F.desc("views"), "completion"], top_n
    )
    return ranked.select("prefix", "place", "completion", "views")
