"""Tests that sketch estimates match exact results within their stated error bounds."""

from collections import Counter

import pytest

from eventlayers.queries import monitoring
from eventlayers.queries.common_sql import TIMESTAMPED_EVENTS, date_sql
from tests.equivalence import run_sql
from tests.rows import collect_dicts


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_users_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""WITH dated AS (SELECT user_id, {date_sql("event_timestamp")} AS day FROM {TIMESTAMPED_EVENTS})
        SELECT grain, start, count(*) AS events, count(DISTINCT user_id) AS users
        FROM (SELECT 'day' AS grain, day AS start, user_id FROM dated
              UNION ALL SELECT 'week', date_trunc('week', day)::DATE, user_id FROM dated
              UNION ALL SELECT 'all', min(day) OVER (), user_id FROM dated)
        GROUP BY ALL ORDER BY grain, start""",
        data_dir,
    ).to_pylist()
    estimates = collect_dicts(
        monitoring.approx_distinct_users(spark, data_dir).orderBy(
            "grain", "period_start"
        )
    )
    for estimate, expected in zip(estimates, exact, strict=True):
        assert tuple(estimate.values())[:3] == tuple(expected.values())[:3]
        assert estimate["users_estimate"] == pytest.approx(expected["users"], rel=0.05)


def test_approx_lag_quantiles_are_within_half_a_percentage_point(spark, data_dir):
    exact = run_sql(
        """SELECT event_type, list(floor((epoch_us(ingestion_ts) - epoch_us(event_timestamp)) / 1e6)) AS lags
        FROM bronze_events WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    lags_by_type = dict(zip(*exact.to_pydict().values()))
    rows = collect_dicts(monitoring.approx_arrival_lag_quantiles(spark, data_dir))
    assert len(rows) == 4 * len(lags_by_type)
    for row in rows:
        lags, estimate = lags_by_type[row["event_type"]], row["lag_seconds"]
        assert row["changes"] == len(lags) and estimate in lags
        assert (
            sum(lag < estimate for lag in lags)
            <= len(lags) * (row["percent"] + 0.5) / 100 + 1
        )
        assert (
            sum(lag <= estimate for lag in lags)
            >= len(lags) * (row["percent"] - 0.5) / 100 - 1
        )


def test_approx_hot_keys_include_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    change_log = run_sql("SELECT user_id, pk, page FROM bronze_events", data_dir)
    rows = collect_dicts(monitoring.approx_hot_keys(spark, data_dir))
    for column in change_log.column_names:
        counts = Counter(change_log[column].drop_null().to_pylist())
        total = counts.total()
        reported = {
            row["hot_value"]: row for row in rows if row["column_name"] == column
        }
        assert set(reported) >= {
            value for value, count in counts.items() if count >= 0.003 * total
        }
        for value, row in reported.items():
            assert counts[value] >= 0.002 * total and row["total_values"] == total
            assert abs(row["count_estimate"] - counts[value]) <= 0.001 * total
