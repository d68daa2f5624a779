"""Estimate each page's attractiveness for a topic, corrected for position bias.

This is a position-based click model (Richardson et al., 2007; Craswell et al., 2008):

    expected clicks = impressions at a rank x examination probability of the rank x attractiveness

The log has no impressions, so they are inferred: each search shows every rank once, and pages
that held the same rank for a topic split its impressions in proportion to their clicks there. The
two factors are then fitted alternately. Pages that appear at several ranks make them identifiable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.operators.joins import SkewAwareFacts, lookup
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import TempTables, materialize
from trendstream.operators.skew import Salting

# Pseudo-count that shrinks attractiveness toward the average, so a single click has little effect.
PRIOR_CLICKS = 2.0


def learn_result_relevance(views: DataFrame, iterations: int = 8) -> DataFrame:
    """Estimate `attractiveness` per topic and clicked page, where 1 is an average page.

    `expected_clicks` is the number of clicks an average page would get at the same ranks.
    """
    placements, num_searches = _placements(views)
    position_bias = _fit_position_bias(
        _group_placement_patterns(placements), num_searches, iterations
    )
    page_stats = (
        lookup(placements, position_bias, ["rank"], spread_by=["topic", "url"])
        .groupBy("topic", "url")
        .agg(
            F.sum("clicks").alias("clicks"),
            (F.sum(F.col("clicks") * F.col("rank")) / F.sum("clicks")).alias(
                "mean_rank"
            ),
            F.sum(F.col("shown") * F.col("look")).alias("expected_clicks"),
        )
    )
    attractiveness = _attractiveness(F.col("clicks"), F.col("expected_clicks"))
    return page_stats.withColumn("attractiveness", attractiveness)


def _placements(views: DataFrame) -> tuple[DataFrame, int]:
    """Return `clicks` and impressions (`shown`) per topic, page and rank, and the search count."""
    click_counts = materialize(
        filter_not_null(views, "topic", "url")
        .filter(F.col("result_rank") >= 1)
        .select("view_id", "topic", "url", "result_rank", "click_order")
        .distinct()
        .groupBy("topic", "url", F.col("result_rank").alias("rank"))
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.col("click_order") == 1).alias("firsts"),
        ),
        "page-ranks",
    )
    topic_totals = click_counts.groupBy("topic").agg(
        F.greatest(F.sum("firsts"), F.lit(1)).alias("searches")
    )
    rank_totals = click_counts.groupBy("topic", "rank").agg(
        F.sum("clicks").alias("rank_clicks")
    )
    joined = click_counts
    for totals, join_keys in (
        (topic_totals, ["topic"]),
        (rank_totals, ["topic", "rank"]),
    ):
        joined = lookup(
            joined,
            totals,
            join_keys,
            spread_by=["url"],
            salting=Salting(click_counts, join_keys),
        )
    impressions = (F.col("searches") * (F.col("clicks") / F.col("rank_clicks"))).alias(
        "shown"
    )
    placements = materialize(
        joined.select("topic", "url", "rank", "clicks", impressions), "placements"
    )
    return placements, topic_totals.agg(F.sum("searches")).first()[0] or 0


def _group_placement_patterns(placements: DataFrame) -> DataFrame:
    """Group pages with identical placements into one `pattern` representing `count` pages.

    Most pages have only one or two clicks, so many share a pattern and can be fitted together.
    """
    sorted_placements = F.sort_array(
        F.collect_list(F.struct("rank", "clicks", "shown"))
    ).alias("placements")
    return materialize(
        placements.groupBy("topic", "url")
        .agg(sorted_placements)
        .groupBy("placements")
        .count()
        .withColumn("pattern", F.monotonically_increasing_id())
        .select("pattern", "count", F.inline("placements")),
        "click-patterns",
    )


def _fit_position_bias(
    patterns: DataFrame, num_searches: int, iterations: int
) -> DataFrame:
    """Fit the position bias (`look`) per observed `rank`: an average page's click-through rate."""

    def estimate_bias(scored_patterns: DataFrame) -> DataFrame:
        # Unclicked pages are assumed to be average, so they contribute nothing to the adjustment.
        adjustment = F.sum(
            F.col("count") * F.col("shown") * (F.col("attractiveness") - 1)
        )
        bias = F.sum(F.col("count") * F.col("clicks")) / (num_searches + adjustment)
        return scored_patterns.groupBy("rank").agg(bias.alias("look"))

    pattern_window = Window.partitionBy("pattern")
    expected_clicks = F.sum(F.col("shown") * F.col("look")).over(pattern_window)
    attractiveness = _attractiveness(
        F.sum("clicks").over(pattern_window), expected_clicks
    )
    with TempTables() as temp_tables, SkewAwareFacts(
        patterns, ["rank"], spread_by=["pattern"]
    ) as by_rank:
        initial_patterns = patterns.withColumn("attractiveness", F.lit(1.0))
        position_bias = temp_tables.materialize(
            estimate_bias(initial_patterns), "looks"
        )
        for _ in range(iterations - 1):
            scored_patterns = by_rank.lookup(position_bias).withColumn(
                "attractiveness", attractiveness
            )
            position_bias = temp_tables.replace(
                position_bias, estimate_bias(scored_patterns), "looks"
            )
        return materialize(position_bias, "looks")


def _attractiveness(clicks: Column, expected_clicks: Column) -> Column:
    return (clicks + PRIOR_CLICKS) / (expected_clicks + PRIOR_CLICKS)
