"""Label propagation of editor-assigned categories to unlabelled topics through shared pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.counts import count_views
from trendstream.operators.joins import SkewAwareFacts
from trendstream.operators.labels import latest_labels
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import most_frequent
from trendstream.operators.reuse import TempTables, materialize


def propagate_categories(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each topic's `category` and its distance from a labelled topic (`found_in_round`).

    Each round assigns the most-clicked category to pages, then to uncategorised topics. Pages of
    an uncategorised topic cannot have been categorised in an earlier round, so only the latest
    frontier of topics needs to vote. Clicks are not reshuffled between rounds, and each round
    writes only its own results.
    """
    clicks = materialize(
        count_views(filter_not_null(views, "topic", "url"), "topic", "url"),
        "topic-pages",
    )
    frontiers = [
        materialize(
            filter_not_null(latest_labels(labels), "category").drop("labelled_at"),
            "labels",
        )
    ]
    with (
        SkewAwareFacts(clicks, ["topic"], spread_by=["url"]) as by_topic,
        SkewAwareFacts(clicks, ["url"], spread_by=["topic"]) as by_page,
    ):
        while not frontiers[-1].isEmpty():
            pages = _majority_category(by_topic.lookup(frontiers[-1]), "url")
            with TempTables() as temp_tables:
                neighbours = _majority_category(
                    by_page.lookup(temp_tables.materialize(pages, "pages")), "topic"
                )
                # Any neighbour that was already visited must be in one of the last two frontiers.
                visited = reduce(DataFrame.union, frontiers[-2:])
                frontiers.append(
                    materialize(
                        neighbours.join(visited, "topic", "left_anti"), "categories"
                    )
                )

    numbered_frontiers = (
        df.withColumn("found_in_round", F.lit(depth))
        for depth, df in enumerate(frontiers)
    )
    topics = clicks.select("topic").distinct()
    return topics.join(reduce(DataFrame.union, numbered_frontiers), "topic", "left")


def _majority_category(clicks: DataFrame, key_column: str) -> DataFrame:
    """Return the category with the most clicks for each value of `key_column`."""
    category_counts = clicks.groupBy(key_column, "category").agg(
        F.sum("views").alias("views")
    )
    return category_counts.groupBy(key_column).agg(
        most_frequent("category", "views").alias("category")
    )
