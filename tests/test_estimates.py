"""Validate sketches and models against exact values or held-out data."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from auditlake.analytics import active_users, anomalies, forecast
from auditlake.functions.times import HOUR, WEEK
from auditlake.plans import dashboards, detections, monitoring, sql
from auditlake.plans.inputs import AS_OF, HISTORY_START
from tests.building import NOON, at, make_df
from tests.comparing import assert_rows, rows, run_sql, values


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return rows(run_sql(data_dir, sql.expand_includes(query)))


def test_active_users_are_close_to_exact_counts(spark, data_dir):
    users = defaultdict(set)
    query = """SELECT vendor, event_time::DATE, user_id
        FROM {{message_copies}} WHERE user_id IS NOT NULL"""
    for vendor, day, user in run_exact_query(data_dir, query):
        users[vendor, day].add(user)
    estimates = rows(dashboards.approx_active_users(spark, data_dir))
    assert_rows([row[:2] for row in estimates], users)
    for vendor, day, daily, weekly in estimates:
        weekly_users = set().union(
            *(users.get((vendor, day - timedelta(lag)), ()) for lag in range(7))
        )
        assert daily == pytest.approx(len(users[vendor, day]), rel=0.05, abs=2)
        assert weekly == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(1_400_000).selectExpr(
        "'feed' AS vendor",
        "timestamp_seconds(id div 200000 * 86400) AS event_time",
        "string(id % 200000 + id div 200000 * 50000) AS user_id",
    )
    sketches = active_users.build_daily_sketches(events_df)
    assert max(map(len, values(sketches, "sketch"))) < 20_000
    *_, daily, weekly = rows(active_users.active_users(sketches).orderBy("day"))[-1]
    assert (daily, weekly) == pytest.approx((200_000, 500_000), rel=0.03)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """SELECT vendor, ingest_time::DATE,
        list_sort(list((epoch_us(ingest_time) - epoch_us(event_time)) / 1e6))
        FROM {{message_events}} GROUP BY ALL"""
    lags_by_group = {row[:2]: row[2] for row in run_exact_query(data_dir, query)}
    estimates = rows(monitoring.approx_delivery_lag(spark, data_dir))
    assert len(estimates) == len(lags_by_group)
    for vendor, day, count, *percentiles, max_lag in estimates:
        lags = lags_by_group[vendor, day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_mean_baselines_on_held_out_week(
    spark, data_root, out, scale
):
    data_dir = str(data_root / scale)
    cutoff = AS_OF - WEEK
    query = """SELECT vendor, date_trunc('hour', event_time), count(*)
        FROM {{message_events}} GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in run_exact_query(data_dir, query)}
    training_hours = [
        HISTORY_START + HOUR * n for n in range((cutoff - HISTORY_START) // HOUR)
    ]

    result = dashboards.volume_forecast(spark, data_dir, out=out)
    errors = []
    for vendor, hour, actual, predicted in rows(result):
        assert actual == counts.get((vendor, hour), 0) and 0 <= predicted < math.inf
        history = {ts: counts.get((vendor, ts), 0) for ts in training_hours}
        seasonal_counts = [
            count for ts, count in history.items() if not (hour - ts) % WEEK
        ]
        errors.append(
            np.array(
                [predicted, np.mean(list(history.values())), np.mean(seasonal_counts)]
            )
            - actual
        )
    model_mse, *baseline_mses = np.mean(np.square(errors), axis=0)
    assert len(errors) == 4 * 168 and model_mse <= 1.05 * min(baseline_mses)

    saved_models = spark.read.parquet(f"{out}/models/*")
    assert_rows(
        forecast.predict(saved_models, result.drop("expected_count")), rows(result)
    )


def test_forecast_fits_trend_and_seasonality_and_handles_edge_case_feeds(spark):
    patterns = {
        "growing": lambda n: (200 + n) * (3 if n % 24 < 8 else 1),
        "weekly": lambda n: 50 * (n % 168 == 7),
        "flat": lambda n: 7,
        "silent": lambda n: 0,
        "fading": lambda n: max(672 - n, 0),
    }

    def make_series(hours):
        data = [
            (name, at(hours=n), pattern(n))
            for name, pattern in patterns.items()
            for n in hours
        ]
        return make_df(
            spark, "vendor string, hour timestamp, actual_count bigint", data
        )

    predictions = forecast.predict(
        forecast.fit(make_series(range(672))), make_series(range(672, 840))
    )
    for vendor, _, actual, predicted in rows(predictions):
        assert predicted == pytest.approx(actual, rel=0.03, abs=1), vendor


def test_injected_account_takeovers_outrank_steady_high_volume_users(spark):
    rng = np.random.default_rng(0)
    baseline_rates = {f"user{n}": [2, 0.2, 1.2, 5, 0.5] for n in range(60)} | {
        "robot": [80, 20, 15, 300, 60]
    }
    takeovers = {
        ("user3", 20): [3, 14, 6, 4, 0],
        ("user7", 5): [2, 0, 4, 150, 40],
        ("robot", 9): [90, 900, 200, 300, 60],
    }
    user_days = [
        (user, (NOON + timedelta(day)).date(), *map(int, counts), float(cost))
        for user, rates in baseline_rates.items()
        for day in range(30)
        for *counts, cost in [takeovers.get((user, day)) or rng.poisson(rates)]
    ]
    signals_ddl = ", ".join(f"{name} bigint" for name in anomalies.SIGNALS[:-1])
    ranked = anomalies.rank_user_days(
        make_df(
            spark,
            f"user_email string, day date, {signals_ddl}, agent_cost_usd double",
            user_days,
        )
    )
    top_df = ranked.filter("rank <= 3").select("user_email", "day")
    assert_rows(
        top_df, [(user, (NOON + timedelta(day)).date()) for user, day in takeovers]
    )
    assert ranked.filter("suspicious AND rank > 3").isEmpty()


def test_every_user_day_is_ranked_once(spark, tiny_dir):
    ranked = rows(
        detections.unusual_user_days(spark, tiny_dir),
        "rank",
        "score",
        "user_email",
        "day",
    )
    assert [row[0] for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row[1] for row in ranked] == sorted(
        (row[1] for row in ranked), reverse=True
    )
    expected = run_exact_query(
        tiny_dir, "SELECT DISTINCT user_email, event_time::DATE FROM {{user_timeline}}"
    )
    assert_rows([row[2:] for row in ranked], expected)
