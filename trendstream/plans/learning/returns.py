"""Predict which recently active users will return."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import cached, materialize

HISTORY_DAYS = 14
OUTCOME_DAYS = 7


def predict_user_return(views: DataFrame, cutoff: date) -> DataFrame:
    """Predict the 7-day return probability of each user active in the 14 days before `cutoff`.

    A logistic regression is trained on the snapshot one week earlier, plus every older weekly
    snapshot with 14 full days of archived history. `returned` is the ground truth for evaluation.
    """
    age_days = F.datediff(F.lit(cutoff), F.to_date("viewed_at")).alias("age")
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("viewed_at"))
    daily_activity = materialize(
        filter_not_null(views, "user_id", "viewed_at")
        .filter(age_days > -OUTCOME_DAYS)
        .groupBy("user_id", age_days)
        .agg(
            F.count("*").alias("views"), F.bit_count(F.bit_or(hour_bit)).alias("hours")
        ),
        "user-days",
    )
    weeks_back = F.col("weeks_back")
    examples = _build_weekly_examples(daily_activity)
    has_full_history = (
        weeks_back * OUTCOME_DAYS + HISTORY_DAYS
        <= daily_activity.agg(F.max("age")).scalar()
    )
    users = examples.filter(weeks_back == 0)
    past_examples = examples.filter(
        (weeks_back == 1) | ((weeks_back > 1) & has_full_history)
    )
    past_examples = past_examples.withColumn("label", F.col("returned").cast("int"))
    with cached(past_examples.select("features", "label")) as (training, num_examples):
        if num_examples:
            model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
                training
            )
            users, probability = (
                model.transform(users),
                vector_to_array("probability")[1],
            )
        else:
            probability = F.lit(0.5)
    return users.select(
        "user_id",
        "recent_views",
        "returned",
        F.round(probability, 6).alias("probability"),
    )


def _build_weekly_examples(daily_activity: DataFrame) -> DataFrame:
    """Build `features` and the `returned` label per recently active user and weekly snapshot."""
    min_weeks_back = F.greatest(
        F.ceil((F.col("age") - HISTORY_DAYS) / OUTCOME_DAYS), F.lit(0)
    )
    weeks_back = F.explode(
        F.sequence(min_weeks_back, F.ceil(F.col("age") / OUTCOME_DAYS))
    )
    age_days = F.col("age") - F.col("weeks_back") * OUTCOME_DAYS
    is_recent = age_days.between(1, HISTORY_DAYS)
    snapshots = daily_activity.withColumn("weeks_back", weeks_back)
    user_stats = snapshots.groupBy("user_id", "weeks_back").agg(
        F.sum(F.when(is_recent, F.col("views"))).alias("recent_views"),
        F.sum(F.when(is_recent, F.col("hours"))).alias("active_hours"),
        F.count_if(is_recent).alias("active_days"),
        F.count_if(age_days.between(1, OUTCOME_DAYS)).alias("active_days_last_week"),
        F.min(F.when(is_recent, age_days)).alias("days_since_last"),
        F.max(F.when(is_recent, age_days)).alias("days_since_first"),
        F.bool_or(age_days.between(1 - OUTCOME_DAYS, 0)).alias("returned"),
    )
    features = [
        F.log1p(name)
        for name in user_stats.drop("user_id", "weeks_back", "returned").columns
    ]
    return filter_not_null(user_stats, "recent_views").withColumn(
        "features", array_to_vector(F.array(*features))
    )
