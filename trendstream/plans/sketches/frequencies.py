"""A Count-Min sketch of views per topic (Cormode and Muthukrishnan, 2005), stored as a table.

Each view increments one counter in each of `DEPTH` layers. A topic's estimate is the minimum of its
counters. It never undercounts, and overcounts by more than e / `WIDTH` of total views with
probability at most e^-`DEPTH`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.counts import count_views
from trendstream.operators.parsing import filter_not_null

DEPTH = 5
WIDTH = 2**15


def count_min_sketch(views: DataFrame) -> DataFrame:
    """Build the sketch as `views` per non-zero `counter`, in at most `DEPTH * WIDTH` rows."""
    counters = F.explode(F.array(*map(_counter_index, range(DEPTH)))).alias("counter")
    return count_views(filter_not_null(views, "topic").select(counters), "counter")


def estimate_views(sketch: DataFrame, topics: DataFrame) -> DataFrame:
    """Estimate each topic's view count as `times`.

    The fixed-size sketch is broadcast, so `topics` is not shuffled.
    """
    layer_cols = [f"layer_{layer}" for layer in range(DEPTH)]
    for layer, col_name in enumerate(layer_cols):
        counters = F.broadcast(sketch.withColumnRenamed("views", col_name))
        topics = topics.withColumn("counter", _counter_index(layer)).join(
            counters, "counter", "left"
        )
    return topics.fillna(0, layer_cols).select(
        "topic", F.least(*layer_cols).alias("times")
    )


def _counter_index(layer: int) -> Column:
    return layer * WIDTH + F.pmod(F.xxhash64(F.lit(layer), "topic"), F.lit(WIDTH))
