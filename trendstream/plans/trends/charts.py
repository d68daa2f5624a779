"""Hourly and daily topic rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock, log_lines
from trendstream.operators.calendar import HOURS_PER_DAY, view_date, view_hour
from trendstream.operators.counts import count_views
from trendstream.operators.joins import lookup
from trendstream.operators.parsing import checked_hour_views, filter_not_null
from trendstream.operators.ranking import top_per_group
from trendstream.operators.reuse import materialize


def top_topics_per_hour(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most viewed topics per normalized hour of day, using only complete log lines."""
    counts = (
        checked_hour_views(records)
        .filter(F.col("weight") > 0)
        .groupBy("hour", log_lines.field(F.col("fields"), "topic").alias("topic"))
        .agg(F.count("*").alias("times"))
    )
    ranked = top_per_group(counts, ["hour"], [F.desc("times"), "topic"], top_n)
    return ranked.select("hour", "place", "topic", "times")


def daily_topic_views(views: DataFrame) -> DataFrame:
    """Count `views` per `view_date` and `topic`."""
    return count_views(
        filter_not_null(views, "viewed_at", "topic"), view_date(), "topic"
    )


def daily_topic_chart(views: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` topics with their share of views and previous-day rank.

    The previous rank may be far outside the top N. It is computed by counting the topics ranked at
    or above the topic, which avoids sorting the whole day.
    """
    daily_counts = materialize(daily_topic_views(views), "daily-topics")
    top_topics = top_per_group(
        daily_counts, ["view_date"], [F.desc("views"), "topic"], top_n
    )
    top_topics = materialize(top_topics, "chart")
    prev_keys = top_topics.select(
        F.date_sub("view_date", 1).alias("view_date"), "topic"
    )
    prev_counts = daily_counts.join(prev_keys, ["view_date", "topic"]).select(
        "view_date",
        F.col("topic").alias("own_topic"),
        F.col("views").alias("own_views"),
    )
    tied_at_or_above = (F.col("views") == F.col("own_views")) & (
        F.col("topic") <= F.col("own_topic")
    )
    prev_ranks = (
        lookup(
            daily_counts,
            materialize(prev_counts, "earlier-views"),
            ["view_date"],
            spread_by=["topic"],
        )
        .filter((F.col("views") > F.col("own_views")) | tied_at_or_above)
        .groupBy(
            F.date_add("view_date", 1).alias("view_date"),
            F.col("own_topic").alias("topic"),
        )
        .agg(F.count("*").alias("previous_place"))
    )
    daily_totals = daily_counts.groupBy("view_date").agg(
        F.sum("views").alias("day_views")
    )
    return (
        top_topics.join(daily_totals, "view_date")
        .join(prev_ranks, ["view_date", "topic"], "left")
        .withColumn("share", F.col("views") / F.col("day_views"))
        .select("view_date", "place", "topic", "views", "share", "previous_place")
    )


def trending_topics(views: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` topics by `lift`: views relative to the preceding 24 hours."""
    baseline_window = (
        Window.partitionBy("topic").orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    )
    scored = (
        count_views(filter_not_null(views, "viewed_at", "topic"), view_hour(), "topic")
        .withColumn(
            "prior_views", F.coalesce(F.sum("views").over(baseline_window), F.lit(0))
        )
        .withColumn("lift", F.col("views") / (F.col("prior_views") + 1))
    )
    ranked = top_per_group(
        scored, ["hour"], [F.desc("lift"), F.desc("views"), "topic"], top_n
    )
    hour_start = clock.slot_start("hour", clock.HOUR).alias("hour_start")
    return ranked.select(hour_start, "place", "topic", "views", "prior_views", "lift")


def topic_long_tail(views: DataFrame) -> DataFrame:
    """Return each day's top-20 share and the number of topics covering 50% and 90% of views.

    Topics with equal view counts are interchangeable here, so cumulative sums are computed over a
    histogram of counts. A day with N views has at most sqrt(2N) distinct counts.
    """
    view_count = F.col("each")
    num_topics = F.col("tied")
    histogram = (
        daily_topic_views(views)
        .groupBy("view_date", F.col("views").alias("each"))
        .agg(F.count("*").alias("tied"))
    )
    day_window = Window.partitionBy("view_date")
    running_window = day_window.orderBy(F.desc("each"))
    cumulative = histogram.withColumns(
        {
            "day_views": F.sum(view_count * num_topics).over(day_window),
            "topics_above": F.sum(num_topics).over(running_window) - num_topics,
            "views_above": F.sum(view_count * num_topics).over(running_window)
            - view_count * num_topics,
        }
    )

    def clamp_to_bucket(count: Column) -> Column:
        return F.greatest(F.least(count, num_topics), F.lit(0))

    def count_topics_covering(percent: int) -> Column:
        remaining = F.col("day_views") * percent - F.col("views_above") * 100
        return F.sum(
            clamp_to_bucket(
                F.call_function(
                    "div", remaining + view_count * 100 - 1, view_count * 100
                )
            )
        )

    top_views = F.sum(clamp_to_bucket(20 - F.col("topics_above")) * view_count)
    return cumulative.groupBy("view_date").agg(
        F.sum(view_count * num_topics).alias("views"),
        F.sum(num_topics).alias("topics"),
        F.sum(F.when(view_count == 1, num_topics).otherwise(0)).alias(
            "single_view_topics"
        ),
        (top_views / F.sum(view_count * num_topics)).alias("top20_share"),
        count_topics_covering(50).alias("topics_for_half"),
        count_topics_covering(90).alias("topics_for_90"),
    )
