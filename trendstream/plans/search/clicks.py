"""Click metrics for search results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import text
from trendstream.operators.counts import count_views
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import top_per_group
from trendstream.operators.reuse import materialize


def valid_rank() -> Column:
    """Return `result_rank` if it is at least 1, otherwise null."""
    return F.when(F.col("result_rank") >= 1, F.col("result_rank"))


def host_traffic(views: DataFrame) -> DataFrame:
    """Return views, distinct users, distinct topics and mean result rank per clicked host."""
    # Drop empty hosts with explode, because a filter would parse every URL a second time.
    host = F.explode(F.array_remove(F.array(text.host(F.col("url"))), ""))
    return (
        filter_not_null(views, "url")
        .withColumn("host", host)
        .groupBy("host")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("topic").alias("topics"),
            F.avg(valid_rank()).alias("mean_rank"),
        )
    )


def top_urls_per_topic(views: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each topic's `top_n` most clicked pages, with their click share and best rank."""
    page_stats = materialize(
        filter_not_null(views, "topic", "url")
        .groupBy("topic", "url")
        .agg(F.count("*").alias("views"), F.min(valid_rank()).alias("best_rank")),
        "topic-pages",
    )
    topic_totals = page_stats.groupBy("topic").agg(F.sum("views").alias("topic_views"))
    return (
        top_per_group(page_stats, ["topic"], [F.desc("views"), "url"], top_n)
        .join(topic_totals, "topic")
        .withColumn("share", F.col("views") / F.col("topic_views"))
        .select("topic", "place", "url", "views", "share", "best_rank")
    )


def rank_click_matrix(views: DataFrame) -> DataFrame:
    """Return the distribution of clicks over result ranks for each `click_order`."""
    valid_clicks = views.filter(
        (F.col("result_rank") >= 1) & (F.col("click_order") >= 1)
    )
    click_order_window = Window.partitionBy("click_order")
    total = F.sum("views").over(click_order_window)
    return count_views(valid_clicks, "click_order", "result_rank").withColumns(
        {
            "share": F.col("views") / total,
            "running_share": F.sum("views").over(
                click_order_window.orderBy("result_rank")
            )
            / total,
        }
    )


def topic_click_quality(views: DataFrame) -> DataFrame:
    """Return per-topic search quality: first-click rank metrics and click entropy over URLs.

    Entropy is computed as log2(n) - sum(c * log2(c)) / n over the topic's per-page click counts c.
    This form is a plain aggregation, which avoids joining each count to its topic's total n.
    """
    first_click_rank = F.when(F.col("click_order") == 1, valid_rank())
    page_stats = (
        filter_not_null(views, "topic")
        .groupBy("topic", "url")
        .agg(
            F.count("*").alias("views"),
            F.count(first_click_rank).alias("first_clicks"),
            F.count_if(first_click_rank == 1).alias("top_results"),
            F.sum(1 / first_click_rank).alias("reciprocal_ranks"),
        )
    )
    clicks = F.when(F.col("url").isNotNull(), F.col("views"))
    entropy = F.log2(F.sum(clicks)) - F.sum(clicks * F.log2(clicks)) / F.sum(clicks)
    first_clicks = F.sum("first_clicks")
    return page_stats.groupBy("topic").agg(
        F.sum("views").alias("views"),
        first_clicks.alias("first_clicks"),
        F.try_divide(F.sum("top_results"), first_clicks).alias("top_result_share"),
        F.try_divide(F.sum("reciprocal_ranks"), first_clicks).alias(
            "mean_reciprocal_rank"
        ),
        F.when(F.count("url") == 1, 0.0).otherwise(entropy).alias("url_entropy"),
    )
