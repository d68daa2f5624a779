"""Tests for the ML jobs, evaluated on held-out data and synthetic data with known ground truth."""

import random
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import at, create_df, view
from trendstream.plans.learning import (
    forecasts,
    queries,
    recommendations,
    relevance,
    returns,
    topic_models,
    words,
)
from trendstream.sources.tables import read_views

EDGE_CASE_CUTOFF = date(2024, 3, 18)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_all_views(folder):
    return pd.read_parquet(f"{folder}/search_views.parquet")


def read_complete_views(folder):
    return read_all_views(folder).dropna(subset=["viewed_at", "topic"])


def test_hour_forecast_beats_previous_week_baseline(spark, folder):
    hours = (
        queries.forecast_hour_views(spark, folder).toPandas().set_index("hour_start")
    )
    actual = read_all_views(folder).viewed_at.dt.floor("h").value_counts()
    assert sorted(hours.index) == list(
        pd.date_range(queries.CUTOFF, periods=168, freq="h")
    )
    assert list(hours.views) == [actual.get(hour, 0) for hour in hours.index]
    week_ago = hours.index - pd.Timedelta(days=7)
    assert list(hours.week_ago_views) == [actual.get(hour, 0) for hour in week_ago]
    assert (hours.forecast >= 0).all()
    mae = hours.sub(hours.views, axis="index").abs().mean()
    assert mae.forecast < mae.week_ago_views


def test_hour_forecast_is_robust_to_old_timestamp_outlier(spark, data_root):
    outlier_df = create_df(spark, "search_views", [view(-1, 22 * 86400)])
    views = read_views(spark, str(data_root / "sf0.1")).union(outlier_df)
    hours = (
        forecasts.forecast_hour_views(views, queries.CUTOFF)
        .toPandas()
        .set_index("hour_start")
    )
    mae = hours.sub(hours.views, axis="index").abs().mean()
    assert mae.forecast < mae.week_ago_views


def test_topic_forecast_beats_previous_day_baseline(spark, folder):
    topics = queries.forecast_topic_views(spark, folder).toPandas().set_index("topic")
    views = read_complete_views(folder)
    daily = pd.crosstab(views.topic, views.viewed_at.dt.date)[
        [date(2024, 5, 26), queries.CUTOFF]
    ]
    expected = daily[daily.iloc[:, 0] > 0]
    assert (
        topics.sort_index()[["last_views", "views"]].values.tolist()
        == expected.values.tolist()
    )

    def mean_squared_log_error(prediction):
        return ((np.log1p(prediction) - np.log1p(topics.views)) ** 2).mean()

    assert (topics.forecast >= 0).all()
    assert mean_squared_log_error(topics.forecast) < 0.7 * mean_squared_log_error(
        topics.last_views
    )


def test_return_model_ranks_users_and_is_calibrated(spark, folder):
    users = queries.predict_user_return(spark, folder).toPandas().set_index("user_id")
    views = read_all_views(folder)
    day_offset = (views.viewed_at - pd.Timestamp(queries.CUTOFF)).dt.days
    recent = views[day_offset.between(-14, -1)]
    assert users.recent_views.to_dict() == recent.user_id.value_counts().to_dict()
    assert list(users.returned) == list(
        users.index.isin(views[day_offset.between(0, 6)].user_id)
    )

    retained, churned = (
        users.probability[mask].values for mask in (users.returned, ~users.returned)
    )
    assert (np.sign(retained[:, None] - churned).mean() + 1) / 2 > 0.75
    assert users.probability.mean() == pytest.approx(users.returned.mean(), abs=0.05)


def test_return_model_trains_on_all_prior_weeks(spark):
    """Users return every week but the last, so training on that week alone predicts no returns."""
    days = [-7 * week for week in range(12)]
    rows = [view(0, day * 86400, user) for user in "abc" for day in days]
    users = returns.predict_user_return(
        create_df(spark, "search_views", rows), EDGE_CASE_CUTOFF
    ).collect()
    assert len(users) == 3 and all(user.probability > 0.8 for user in users)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (forecasts.forecast_hour_views, ["hour_start", "forecast"]),
        (forecasts.forecast_topic_views, ["topic", "forecast"]),
        (returns.predict_user_return, ["user_id", "probability"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, odd_folder, job, columns
):
    views = read_views(spark, str(odd_folder))
    training_views = views.where(F.to_date("viewed_at") < EDGE_CASE_CUTOFF)
    expected = job(training_views, EDGE_CASE_CUTOFF).select(columns).collect()
    assert expected and all(row[1] >= 0 for row in expected)
    assert_rows_equal(job(views, EDGE_CASE_CUTOFF).select(columns), expected)


def test_classifier_accuracy_on_held_out_labels(spark, folder):
    topics = queries.classify_topics(spark, folder).toPandas()
    held_out = topics[topics.held_out]
    assert topics.topic.is_unique and topics.predicted.notna().all()
    assert len(held_out) >= 50
    assert (held_out.predicted == held_out.label).mean() > 0.65


def test_classifier_uses_latest_label_and_tokenizes_unspaced_text(spark):
    after_cutoff = at(30 * 86400)
    labels = [
        (1, "[足球比赛]", "sport", at(0)),
        (2, "[明天天气]", "sport", at(0)),
        (3, "[明天天气]", "weather", at(0)),
        (4, "[rain]", "weather", at(0)),
        (5, "[北京足球]", "finance", after_cutoff),
        (6, "[RAIN+today]", "sport", at(0)),
        (7, "[RAIN+today]", None, after_cutoff),
    ]
    views = create_df(spark, "search_views", [view(1, topic=""), view(2, topic=None)])
    assert_rows_equal(
        topic_models.classify_topics(
            views, create_df(spark, "topic_labels", labels), EDGE_CASE_CUTOFF
        ),
        [
            ("[足球比赛]", "sport", False, "sport"),
            ("[明天天气]", "weather", False, "weather"),
            ("[rain]", "weather", False, "weather"),
            ("[北京足球]", "finance", True, "sport"),
            ("[RAIN+today]", None, False, "weather"),
            ("", None, False, "weather"),
        ],
    )


def test_classifier_keeps_rare_words_in_large_vocabulary(spark):
    tokens = F.transform(
        F.sequence(F.lit(0), F.lit(999)), lambda n: F.col("id") % 300 * 1000 + n
    )
    base_labels = spark.range(600).select(
        F.col("id").alias("label_id"),
        F.concat_ws(
            " ", tokens.cast("array<string>"), F.concat(F.lit("v"), "id")
        ).alias("topic"),
        F.when(F.col("id") % 300 < 160, "sport").otherwise("weather").alias("category"),
        F.lit(at(0).isoformat()).cast("timestamp_ntz").alias("labelled_at"),
    )
    labels = base_labels.union(
        create_df(spark, "topic_labels", [(-1, "drizzle", "weather", at(0))])
    )
    views = create_df(
        spark, "search_views", [view(1, topic="[drizzle]"), view(2, topic="[unseen]")]
    )
    topics = topic_models.classify_topics(views, labels, EDGE_CASE_CUTOFF).where(
        "label IS NULL"
    )
    assert_rows_equal(
        topics[["topic", "predicted"]],
        [("[drizzle]", "weather"), ("[unseen]", "sport")],
    )


def test_hour_clusters_have_low_within_cluster_variance(spark, folder):
    topics = queries.cluster_topics_by_hour(spark, folder).toPandas().set_index("topic")
    views = read_complete_views(folder)
    counts = views.topic.value_counts()
    assert topics.views.to_dict() == counts[counts >= 30].to_dict()

    shares = pd.crosstab(views.topic, views.viewed_at.dt.hour, normalize="index")
    profiles = shares.loc[topics.index]
    centroids = profiles.groupby(topics.cluster).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == topics.cluster).mean() >= 0.95
    assigned_distances = distances[np.arange(len(topics)), topics.cluster]
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_fewer_topics_than_clusters(spark):
    rows = [
        view(1, topic=""),
        view(2),
        view(3, topic=None),
        view(4, None, topic="untimed"),
    ] * 30
    views = create_df(spark, "search_views", rows + [view(5, topic="rare")] * 29)
    assert_rows_equal(
        topic_models.cluster_topics_by_hour(views), [("", 30, 0), ("[a]", 30, 0)]
    )


def test_recommendations_beat_popularity_baseline(spark, folder):
    recommended = (
        queries.recommend_topics(spark, folder)
        .toPandas()
        .groupby("user_id")
        .topic.agg(set)
    )
    views = read_complete_views(folder).dropna(subset="user_id")
    is_training = views.viewed_at < pd.Timestamp(queries.CUTOFF)
    seen = views[is_training].groupby("user_id").topic.agg(set)
    held_out = views[~is_training].groupby("user_id").topic.agg(set)
    assert list(recommended.index) == list(seen.index)
    assert all(len(recommended[user] - seen[user]) == 10 for user in seen.index)

    user_counts = views[is_training].groupby("topic").user_id.nunique()
    popular = list(user_counts.sort_values(ascending=False, kind="stable").index)
    eval_users = seen.index.intersection(held_out.index)
    hits = sum(bool(recommended[user] & held_out[user]) for user in eval_users)
    baseline_hits = sum(
        not held_out[user].isdisjoint([t for t in popular if t not in seen[user]][:10])
        for user in eval_users
    )
    assert hits > 1.1 * baseline_hits


def test_recommendations_fall_back_to_lower_ranked_topics_until_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 8)
    seen = {"all": range(40), "most": range(37), "many": range(30), "": range(1)}
    clicks = [(user, f"t{topic}") for user, topics in seen.items() for topic in topics]
    rows = [view(n, 0, user, topic) for n, (user, topic) in enumerate(clicks)]
    rows += [
        rows[0],
        view(-1, None),
        view(-2, user=None),
        view(-3, 30 * 86400, "most", "future"),
    ]
    views = create_df(spark, "search_views", rows)
    actual = recommendations.recommend_topics(views, EDGE_CASE_CUTOFF).collect()

    def get_recommended_topics(user):
        ranked = sorted((row.place, row.topic) for row in actual if row.user_id == user)
        assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
        return {topic for _, topic in ranked}

    assert get_recommended_topics("all") == set()
    assert get_recommended_topics("most") == {"t37", "t38", "t39"}
    assert get_recommended_topics("many") == {f"t{topic}" for topic in range(30, 40)}
    assert len(get_recommended_topics("") - {"t0"}) == 10


def test_relevance_estimates_true_attractiveness_better_than_click_counts(spark):
    rng = random.Random(0)
    rows = [view(-1, rank=0), view(-2, url=None), view(-3, topic=None)]
    ground_truth = {}
    for topic in range(30):
        pages = {f"p{topic}-{n}": rng.uniform(0.3, 1) for n in range(6)}
        ground_truth |= pages
        for _ in range(200):
            impressions = enumerate(pages, start=1)
            clicked = [
                (rank, url)
                for rank, url in impressions
                if rng.random() < pages[url] / rank
            ]
            for order, (rank, url) in enumerate(clicked, start=1):
                rows.append(
                    view(len(rows), topic=f"t{topic}", url=url, rank=rank, order=order)
                )
    pages = relevance.learn_result_relevance(
        create_df(spark, "search_views", rows * 2)
    ).toPandas()
    true_scores = pages.url.map(ground_truth)
    assert len(pages) == len(ground_truth) and pages.clicks.sum() == len(rows) - 3
    assert (
        pages.attractiveness.corr(true_scores)
        > 0.8
        > 0.5
        > pages.clicks.corr(true_scores)
    )


def test_relevance_corrects_position_bias_at_deep_ranks(spark):
    baseline_clicks = {20: 100, 200: 10, 1000: 1}
    ranks = [rank for rank, count in baseline_clicks.items() for _ in range(count)]
    clicks = [(f"t{n}", rank) for n in range(10) for rank in ranks]
    clicks += [("asked", rank) for rank in baseline_clicks for _ in range(10)]
    rows = [
        view(n, 0, "u", topic, f"p{rank}", rank, 2)
        for n, (topic, rank) in enumerate(clicks)
    ]
    pages = relevance.learn_result_relevance(
        create_df(spark, "search_views", rows), iterations=3
    )
    scores = {
        row.url: row.attractiveness for row in pages.where("topic = 'asked'").collect()
    }
    assert 9 * scores["p20"] < 3 * scores["p200"] < scores["p1000"]


def test_long_names_are_segmented_and_ranked_by_day(spark):
    rng = random.Random(1)
    characters = iter(map(chr, rng.sample(range(0x4E00, 0x9FA5), 2000)))
    nouns = [next(characters) + next(characters) for _ in range(15)]
    names = ["".join(islice(characters, 5 + n % 4)) for n in range(60)]
    true_tokens = [
        rng.sample([*rng.sample(names, 2), *rng.sample(nouns, 2)], 4)
        for _ in range(300)
    ]
    true_tokens.append([nouns[0], "".join(islice(characters, 40)), nouns[1]])
    expected = {"".join(tokens): tokens for tokens in true_tokens}
    repetitive_topics = [nouns[0] * 1500, nouns[0] * 1400]
    clicks = [
        (topic, rng.randrange(3))
        for topic in [*expected, *repetitive_topics]
        for _ in range(3)
    ]
    rows = [view(n, day * 86400, topic=topic) for n, (topic, day) in enumerate(clicks)]
    views = create_df(spark, "search_views", rows)

    actual = {row.topic: row.words for row in words.segment_topics(views).collect()}
    assert (
        np.mean([actual[topic] == tokens for topic, tokens in expected.items()]) > 0.95
    )
    assert actual["".join(true_tokens[-1])] == true_tokens[-1]

    word_views = pd.DataFrame(
        [(at(d * 86400).date(), w, t) for t, d in clicks for w in set(actual[t])]
    )
    counts = word_views.groupby([0, 1])[2].agg(["size", "nunique"]).reset_index()
    top_words = (
        counts.sort_values(["size", 1], ascending=[False, True]).groupby(0).head(20)
    )
    top_words.insert(1, "place", top_words.groupby(0).cumcount() + 1)
    assert_rows_equal(words.daily_word_chart(views), top_words.values.tolist())


def test_segmentation_recovers_ground_truth_words(spark):
    rng = random.Random(0)
    characters = iter(map(chr, rng.sample(range(0x4E00, 0x9FA5), 2000)))
    nouns = [next(characters) + next(characters) for _ in range(25)]
    names = ["".join(next(characters) for _ in range(3)) for _ in range(150)]
    true_tokens = [
        rng.sample([rng.choice(names), *rng.sample(nouns, 2)], 3) for _ in range(400)
    ]
    expected = {f"[{''.join(tokens)}]": tokens for tokens in true_tokens}
    edge_cases = {
        "": [],
        "[+]": [],
        f"[Big News2{nouns[0]}{nouns[1]}]": ["big", "news2", *nouns[:2]],
    }
    rows = [
        view(n, topic=topic) for n, topic in enumerate([*expected, *edge_cases, None])
    ]
    views = create_df(spark, "search_views", rows)

    actual = {row.topic: row.words for row in words.segment_topics(views).collect()}
    assert actual.keys() == expected.keys() | edge_cases.keys()
    assert all(actual[topic] == tokens for topic, tokens in edge_cases.items())
    assert all(f"[{''.join(actual[topic])}]" == topic for topic in expected)
    assert (
        np.mean([actual[topic] == tokens for topic, tokens in expected.items()]) > 0.95
    )

    counts = pd.Series(
        [word for tokens in actual.values() for word in set(tokens)]
    ).value_counts()
    top_words = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:20]
    ranked_df = words.daily_word_chart(views).select("place", "word", "views")
    assert_rows_equal(
        ranked_df, [(rank, *item) for rank, item in enumerate(top_words, start=1)]
    )
