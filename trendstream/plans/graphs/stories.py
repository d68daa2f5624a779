"""Clustering of topics into stories based on shared pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.graphs import connected_components
from trendstream.operators.joins import lookup
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import materialize


def story_clusters(views: DataFrame) -> DataFrame:
    """Assign each topic to a `story` and add the story's topic and view counts.

    A topic is linked to a page if at least two distinct users clicked the page for it. A story is
    a connected component of topics linked through shared pages, named after its lexicographically
    smallest topic.
    """
    clicks = materialize(
        filter_not_null(views, "topic")
        .groupBy("topic", "url")
        .agg(
            F.count("*").alias("views"),
            (F.min("user_id") < F.max("user_id")).alias("tied"),
        ),
        "topic-pages",
    )
    # Linking a page's topics to one representative gives the same components as linking all pairs.
    links = (
        filter_not_null(clicks, "url")
        .filter("tied")
        .select("url", F.col("topic").alias("a"))
    )
    representatives = links.groupBy("url").agg(F.min("a").alias("b"))
    components = connected_components(
        lookup(links, representatives, ["url"], spread_by=["a"])
    )

    topics = materialize(
        clicks.groupBy("topic")
        .agg(F.sum("views").alias("views"))
        .join(components.withColumnRenamed("node", "topic"), "topic", "left")
        .withColumn("component", F.coalesce("component", "topic")),
        "topic-components",
    )
    stories = topics.groupBy("component").agg(
        F.min("topic").alias("story"),
        F.count("*").alias("story_topics"),
        F.sum("views").alias("story_views"),
    )
    topic_stories = lookup(topics, stories, ["component"], spread_by=["topic"])
    return topic_stories.select("topic", "story", "story_topics", "story_views")
