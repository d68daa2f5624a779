"""Typo correction for topics at edit distance 1 from a much more popular topic.

To avoid an all-pairs comparison, each topic is expanded into *gap patterns* that serve as join
keys: the topic with a wildcard either replacing one character or inserted. `cat` gives `_at`,
`c_t`, `ca_` and `_cat`, `c_at`, `ca_t`, `cat_`. Two topics are one edit apart if and only if they
share a pattern, and only the most viewed topic for each pattern is a candidate correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.counts import count_views_per_topic
from trendstream.operators.joins import lookup
from trendstream.operators.ranking import most_frequent
from trendstream.operators.reuse import materialize

_MIN_CHUNK = 32


def topic_typo_corrections(views: DataFrame, min_view_ratio: int = 10) -> DataFrame:
    """Map each topic to the most viewed topic at edit distance 1.

    A correction must have at least `min_view_ratio` times the views of the original topic.
    """
    if min_view_ratio < 2:
        raise ValueError(
            "a correction must have at least twice the views of the mistyped topic"
        )
    with_ids = count_views_per_topic(views).withColumn(
        "id", F.monotonically_increasing_id()
    )
    topics = materialize(with_ids, "topics")

    # Topics with the same pattern and gap width differ only in `filler`, so use it to break ties.
    top_topic_id = F.min(F.struct((-F.col("views")).alias("order"), "filler", "id"))[
        "id"
    ]
    top_per_pattern = (
        _gap_patterns(topics.filter(F.col("views") >= min_view_ratio))
        .groupBy("before", "after", "width")
        .agg(
            top_topic_id.alias("correction_id"),
            F.max("views").alias("correction_views"),
        )
    )
    # Force a sort-merge join: Spark underestimates the output size of `explode`, so neither side
    # is safe to broadcast.
    candidates = (
        _gap_patterns(topics)
        .join(top_per_pattern.hint("merge"), ["before", "after"])
        .filter(F.col("correction_views") >= min_view_ratio * F.col("views"))
        .groupBy("id", "correction_id", "correction_views")
        .agg(F.min("position").alias("position"))
    )
    corrections = topics.select("id", "topic").toDF("correction_id", "correction")
    return (
        lookup(candidates, corrections, ["correction_id"], spread_by=["id"])
        .join(topics, "id")
        .filter(
            _remove_edited_character("topic", "correction")
            == _remove_edited_character("correction", "topic")
        )
        .groupBy("topic", "views")
        .agg(
            most_frequent("correction", "correction_views").alias("correction"),
            F.max("correction_views").alias("correction_views"),
        )
    )


def _remove_edited_character(text_col: str, other_col: str) -> Column:
    """Remove the character at `position` from `text_col`, unless `other_col` is longer.

    Comparing the results for both strings rules out hash collisions in linear time, whereas
    `levenshtein` is quadratic.
    """
    skip = (F.length(text_col) >= F.length(other_col)).cast("int")
    return F.concat(
        F.left(text_col, "position"), F.substr(text_col, F.col("position") + skip + 1)
    )


def _gap_patterns(topics: DataFrame) -> DataFrame:
    """Return one row per pattern, hashing the text `before` and `after` a gap of `width` 0 or 1.

    Hashing the whole topic at every position would be quadratic in its length, so long topics are
    split into chunks and the prefix and suffix around each chunk are hashed once.
    """
    topic = F.col("topic")
    start = F.col("start")
    width = F.col("width")
    pattern_length = F.length(topic) + 1 - width
    stride = F.greatest(F.ceil(F.sqrt(pattern_length)).cast("int"), F.lit(_MIN_CHUNK))
    chunk_length = stride - 1 + width
    chunks = (
        topics.withColumn("width", F.explode(F.lit([0, 1])))
        .filter(pattern_length > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), pattern_length - 1, stride))
        )
        .select(
            "id",
            "views",
            "width",
            "start",
            F.xxhash64(pattern_length, F.left(topic, start)).alias("head"),
            F.substring(topic, start + 1, chunk_length).alias("body"),
            F.xxhash64(F.substr(topic, start + chunk_length + 1)).alias("tail"),
        )
    )
    body, offset = F.col("body"), F.col("at")
    return chunks.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(body) - width))
    ).select(
        "id",
        "views",
        "width",
        (start + offset).alias("position"),
        F.xxhash64("head", F.left(body, offset)).alias("before"),
        F.substring(body, offset + 1, width).alias("filler"),
        F.xxhash64("tail", F.substr(body, offset + width + 1)).alias("after"),
    )
