"""Arrival delay metrics for view events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.calendar import view_date
from trendstream.operators.parsing import filter_not_null

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def arrival_delay(views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily delay quantiles in seconds, with relative rank error up to 1 / `accuracy`."""
    delay = clock.seconds_between("viewed_at", "arrived_at")
    daily_stats = (
        filter_not_null(views, "viewed_at")
        .select(view_date(), delay.alias("delay"))
        .groupBy("view_date")
        .agg(
            F.count("*").alias("views"),
            F.count_if(F.col("delay") > clock.HOUR).alias("over_an_hour"),
            F.percentile_approx("delay", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    return daily_stats.withColumns(quantile_cols).drop("quantiles")
