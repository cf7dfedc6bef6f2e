"""Tests that models outperform naive baselines on held-out weeks without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from eventlayers.models import anomalies, outlook, recommendations, segments
from eventlayers.queries import predictions
from eventlayers.queries.common_sql import (
    PATH,
    TIMESTAMPED_EVENTS,
    datediff_sql,
    instant,
    live_events_sql,
)
from eventlayers.run import utc
from eventlayers.sources.dataset import load
from tests.equivalence import assert_same_rows, run_sql
from tests.rows import change, collect_dicts, make_df, make_silver_df, values


def _query_user_features(data_dir, cutoff, columns, condition="true"):
    return run_sql(
        f"""SELECT {", ".join(columns)} FROM (
            SELECT user_id, count(*) FILTER (age > 0 AND clicked) AS click_count,
                count(*) FILTER (age > 0 AND bought) AS purchase_count,
                min(age) FILTER (age > 0) AS days_since_last_event,
                (count(DISTINCT age) FILTER (age BETWEEN 1 AND 28))::INT AS active_days,
                count(*) FILTER (age BETWEEN 1 AND 14 AND clicked) AS recent_clicks,
                count(*) FILTER (ahead AND clicked) AS actual_clicks,
                count(*) FILTER (ahead AND bought) > 0 AS purchased, NOT bool_or(ahead) AS churned
            FROM (SELECT user_id, event_type = 'click' AS clicked, event_type = 'purchase' AS bought,
                      {datediff_sql(f"DATE '{cutoff}'", "event_timestamp")} AS age, age BETWEEN -13 AND 0 AS ahead
                  FROM {TIMESTAMPED_EVENTS})
            GROUP BY user_id HAVING max(age) > 0) WHERE {condition}""",
        data_dir,
    )


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "learned", "highest", "cutoff", "condition"),
    [
        (predictions.purchase_propensity, "score", 1, "2025-06-16", "true"),
        (predictions.churn_risk, "risk", 1, "2025-06-16", "active_days > 0"),
        (
            predictions.user_activity_forecast,
            "predicted_clicks",
            1e6,
            "2025-06-16",
            "true",
        ),
        (predictions.user_segments, "segment", 4, "2025-06-30", "true"),
    ],
)
def test_features_and_labels_match_sql_and_predictions_are_in_range(
    spark, request, dataset, query, learned, highest, cutoff, condition
):
    data_dir = request.getfixturevalue(dataset)
    result = query(spark, data_dir).toArrow()
    observed = result.drop_columns(learned)
    assert_same_rows(
        observed,
        _query_user_features(data_dir, cutoff, observed.column_names, condition),
    )
    assert all(0 <= value <= highest for value in result[learned].to_pylist())


@pytest.mark.parametrize(
    ("query", "chance", "outcome"),
    [
        (predictions.purchase_propensity, "score", "purchased"),
        (predictions.churn_risk, "risk", "churned"),
    ],
)
def test_brier_score_beats_constant_baseline(spark, large_data, query, chance, outcome):
    users_pdf = query(spark, large_data).toPandas()
    labels = users_pdf[outcome].astype(float)
    assert ((users_pdf[chance] - labels) ** 2).mean() < 0.88 * labels.var(ddof=0)


def test_forecast_beats_previous_two_weeks_baseline(spark, large_data):
    log_counts = np.log1p(
        predictions.user_activity_forecast(spark, large_data).drop("user_id").toPandas()
    )
    rmsle = log_counts.sub(log_counts["actual_clicks"], axis=0).pow(2).mean().pow(0.5)
    assert rmsle["predicted_clicks"] < 0.88 * rmsle["recent_clicks"]


@pytest.mark.parametrize(
    ("model", "learned"),
    [
        (outlook.purchase_propensity, "score"),
        (outlook.churn_risk, "risk"),
        (outlook.click_forecast, "predicted_clicks"),
    ],
)
def test_events_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, medium_data, model, learned
):
    silver_df = load(spark, medium_data, "silver_events")
    pre_cutoff_df = silver_df.where(col("event_timestamp") < utc("2025-06-16"))

    def predict(events_df):
        return dict(
            model(events_df, predictions.FORECAST_CUTOFF)
            .select("user_id", learned)
            .collect()
        )

    assert predict(silver_df) == pytest.approx(predict(pre_cutoff_df), rel=1e-8)


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, large_data
):
    users_pdf = predictions.user_segments(spark, large_data).toPandas()
    points = np.log1p(users_pdf[list(segments.FEATURES)])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(users_pdf["segment"]).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(2)
    assert len(centroids) == 5
    assert (squared_distances.argmin(1) == users_pdf["segment"]).mean() > 0.99
    assert (
        squared_distances[range(len(users_pdf)), users_pdf["segment"]].sum()
        < 0.35 * points.size
    )


def test_segmentation_handles_fewer_points_than_segments(spark):
    silver_df = make_silver_df(
        spark,
        change("a"),
        change("b"),
        change("c", user_id="bo"),
        change("d", user_id="cy"),
    )
    segment_by_user = dict(
        segments.segment_users(silver_df, utc("2025-08-01").date())
        .select("user_id", "segment")
        .collect()
    )
    assert segment_by_user["bo"] == segment_by_user["cy"] != segment_by_user["ann"]


@pytest.mark.parametrize("dataset", ["large_data", "awkward_data", "empty_data"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    clicks_sql = f"""SELECT user_id, {PATH} AS path, event_timestamp < {instant("2025-07-21 00:00")} AS is_history
        FROM {live_events_sql()} WHERE event_type = 'click' AND page IS NOT NULL AND event_timestamp IS NOT NULL"""
    for click in run_sql(clicks_sql, data_dir).to_pylist():
        (seen if click["is_history"] else holdout)[click["user_id"]].add(click["path"])
    visitor_counts = Counter(path for paths in seen.values() for path in paths)
    popular_paths = sorted(
        visitor_counts, key=lambda path: (-visitor_counts[path], path)
    )

    for row in collect_dicts(
        predictions.page_recommendations(spark, data_dir).orderBy("pick_no")
    ):
        recommended[row["user_id"]].append(row["path"])
        assert row["pick_no"] == len(recommended[row["user_id"]])
        assert row["hit"] == (row["path"] in holdout[row["user_id"]])

    hits = baseline_hits = 0
    for user_id, seen_paths in seen.items():
        unseen_paths = [path for path in popular_paths if path not in seen_paths]
        assert (
            len(recommended[user_id])
            == len(set(recommended[user_id]) & set(unseen_paths))
            == min(10, len(unseen_paths))
        )
        hits += len(holdout[user_id] & set(recommended[user_id]))
        baseline_hits += len(holdout[user_id] & set(unseen_paths[:10]))
    assert recommended.keys() == seen.keys()
    assert len(seen) < 1000 or hits > 1.2 * baseline_hits


def test_recommendations_match_preferred_category(spark):
    clicks = [
        {"user_id": f"{category}{user}", "path": f"/{category}/{page}"}
        for category, num_users in (("garden", 60), ("audio", 30))
        for user in range(num_users)
        for page in range(5)
        if page != user % 5
    ]
    recommendations_df = recommendations.recommend(
        make_df(spark, clicks, "user_id string, path string"), picks=1, groups=2
    )
    assert all(
        user_id[:5] == path[1:6]
        for user_id, path in values(recommendations_df, "user_id", "path")
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.purchase_propensity,
        predictions.churn_risk,
        predictions.user_activity_forecast,
    ],
)
def test_model_is_fitted_on_small_dataset(spark, small_data, query):
    scored_df = query(spark, small_data)
    assert len(set(values(scored_df, scored_df.columns[-1]))) > 5


def test_user_with_rare_event_type_is_flagged_as_anomalous(spark):
    normal_events = [
        change("k", user_id=f"user {n}", happened=day * 1440)
        for n in range(500)
        for day in range(20)
    ]
    # Synthetic account that differs from the others only in its event type.
    outlier_events = [
        change("k", user_id="odd one", event_type="debug", happened=day * 1440)
        for day in range(20)
    ]
    flagged_df = anomalies.score_users(
        make_silver_df(spark, *normal_events, *outlier_events)
    ).where("unusual")
    assert values(flagged_df, "user_id", "main_signal", "rare_events") == [
        ("odd one", "rare_events", 20)
    ]


def test_injected_bots_are_flagged_with_few_false_positives(spark, large_data):
    def make_user_events(user_id, num_events, interval, event_type="click"):
        start = utc("2025-06-10")
        return [
            change(
                "k",
                user_id=user_id,
                event_type=event_type,
                event_timestamp=start + n * interval,
            )
            for n in range(num_events)
        ]

    # Three synthetic bot accounts.
    bot_events = [
        *make_user_events("scraper", 3000, timedelta(seconds=1)),
        *make_user_events("uptime probe", 200, timedelta(hours=1)),
        *make_user_events("checkout test", 400, timedelta(minutes=2), "purchase"),
    ]
    silver_df = load(spark, large_data, "silver_events")
    scored_df = anomalies.score_users(
        silver_df.union(make_silver_df(spark, *bot_events))
    )
    flagged_users = set(values(scored_df.where("unusual"), "user_id"))
    most_active_user = (
        silver_df.groupBy("user_id").count().orderBy(desc("count")).first().user_id
    )
    assert flagged_users >= {
        "scraper",
        "uptime probe",
        "checkout test",
        most_active_user,
    }
    assert len(flagged_users) < 0.005 * scored_df.count()


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
def test_every_user_gets_a_finite_anomaly_score(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    scored = predictions.unusual_user_detection(spark, data_dir).toArrow()
    expected = run_sql(
        f"SELECT user_id, count(*) AS events FROM {TIMESTAMPED_EVENTS} GROUP BY ALL",
        data_dir,
    )
    assert_same_rows(scored.select(["user_id", "events"]), expected)
    assert np.isfinite(scored["anomaly_score"]).all()
