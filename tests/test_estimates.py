"""Tests that estimates, samples and forecasts stay within their error bounds."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tarnflow.audits import traffic
from tarnflow.functions.clock import utc
from tarnflow.operators.statistics import frequent_values, sample_by_key
from tarnflow.queries import audits, shared_sql
from tarnflow.queries.inputs import load_posts
from tests.support import connect_duckdb, data_dir, sort_rows, collect_sorted_rows


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def folder(request):
    name = request.param
    return (
        data_dir(name)
        if name.startswith("sf")
        else request.getfixturevalue(f"{name}_dir")
    )


def group_by_day(input_dir: str, value_expr: str) -> dict:
    values_by_day = defaultdict(list)
    for day, value in (
        connect_duckdb(input_dir)
        .sql(f"SELECT landed_at::DATE, {value_expr} FROM bronze_posts")
        .fetchall()
    ):
        values_by_day[day].append(value)
    return values_by_day


def test_distinct_counts_are_within_five_percent(spark, folder):
    posts = group_by_day(folder, "id")
    authors = group_by_day(folder, "userid")
    estimates = collect_sorted_rows(audits.approx_distinct_activity(spark, folder))
    assert [row[:2] for row in estimates] == sort_rows(
        (day, len(ids)) for day, ids in posts.items()
    )
    for day, _, *counts in estimates:
        for estimate, (window_days, values) in zip(
            counts, [(1, posts), (1, authors), (7, posts), (7, authors)], strict=True
        ):
            exact_count = len(
                {
                    value
                    for lag in range(window_days)
                    for value in values.get(day - timedelta(lag), ())
                }
                - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_within_rank_error_bound(spark, folder):
    sizes = {
        day: sorted(n for n in lengths if n is not None)
        for day, lengths in group_by_day(folder, "strlen(body)").items()
    }
    estimates = collect_sorted_rows(audits.approx_size_quantiles(spark, folder))
    assert [
        (day, count, max_size) for day, count, *_, max_size in estimates
    ] == sort_rows(
        (day, len(day_sizes), day_sizes[-1])
        for day, day_sizes in sizes.items()
        if day_sizes
    )
    for day, count, *quantiles, _ in estimates:
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(sizes[day], size) + 1, bisect_right(sizes[day], size) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_finds_all_hot_keys_with_counts_within_error_bound(spark, folder):
    rows = connect_duckdb(folder).sql("SELECT id, userid FROM bronze_posts").fetchall()
    exact_counts = Counter(
        pair
        for row in rows
        for pair in zip(("id", "user_id"), row)
        if pair[1] is not None
    )
    reported = {
        (name, value): rest
        for name, value, *rest in collect_sorted_rows(
            audits.approx_hot_keys(spark, folder)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == len(rows)
        assert exact_counts[key] >= 0.0025 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_finds_hot_keys_when_sketches_overflow(spark):
    total, id_col = 1_000_000, F.col("id")
    # 150 values account for exactly 0.5% of the rows each and come first; all later values are unique.
    df = spark.range(total, numPartitions=5).select(
        F.when(id_col < 750_000, -(id_col % 150) - 1).otherwise(id_col)
    )
    hot_keys = collect_sorted_rows(
        frequent_values(df.toDF("value"), ["value"], min_share=0.005, error=0.0005)
    )
    assert {value for _, value, _, _ in hot_keys} == set(range(-150, 0))
    assert all(
        abs(estimate - 5_000) <= 0.0005 * total for _, _, estimate, _ in hot_keys
    )


def test_sampling_is_deterministic_per_key_and_seed(spark):
    def sample_keys(count: int, fraction: float, seed: int) -> set[int]:
        return {
            key
            for (key,) in collect_sorted_rows(
                sample_by_key(spark.range(count), ["id"], fraction, seed)
            )
        }

    assert sample_keys(1000, 0.1, 42) == {
        key for key in sample_keys(5000, 0.1, 42) if key < 1000
    }
    assert (
        sample_keys(1000, 0.1, 42)
        < sample_keys(1000, 0.2, 42)
        < sample_keys(1000, 1, 42)
        == set(range(1000))
    )
    assert len(sample_keys(5000, 0.1, 42) & sample_keys(5000, 0.1, 43)) < 100


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_comparable_to_hourly_median_baseline_on_holdout_week(
    spark, scale
):
    hourly_counts_sql = f"SELECT date_trunc('hour', seen_at), count(*) FROM {shared_sql.POSTS} GROUP BY 1"
    volume = Counter(
        dict(connect_duckdb(data_dir(scale)).sql(hourly_counts_sql).fetchall())
    )
    alerts = collect_sorted_rows(audits.learned_volume_alerts(spark, data_dir(scale)))
    holdout_hours = [utc(2024, 2, 8) + timedelta(hours=hour) for hour in range(168)]
    assert [row[:2] for row in alerts] == sort_rows(
        (hour, volume[hour]) for hour in holdout_hours
    )

    def baseline(hour) -> float:
        return statistics.median(
            volume[utc(2024, 1, 18, hour.hour) + timedelta(days=day)]
            for day in range(21)
        )

    mae = statistics.mean(abs(expected - actual) for _, actual, expected, _ in alerts)
    assert (
        mae
        <= 1.05
        * statistics.mean(abs(baseline(hour) - volume[hour]) for hour in holdout_hours)
        + 0.5
    )
    for _, actual, expected, alert in alerts:
        rules = {
            "empty": actual == 0,
            "low": actual < expected / 2,
            "high": actual > 2 * expected,
            "none": True,
        }
        assert alert == next(name for name, applies in rules.items() if applies)


def test_holdout_week_does_not_leak_into_forecast(spark):
    posts_df = load_posts(spark, data_dir("sf0.01"))
    period_bounds = utc(2024, 1, 18), utc(2024, 2, 8), utc(2024, 2, 15)
    forecasts = [
        collect_sorted_rows(
            traffic.detect_volume_anomalies(df, *period_bounds).select(
                "hour_start", "expected"
            )
        )
        for df in (posts_df, posts_df.where(F.col("_ingestion_time") < "2024-02-08"))
    ]
    assert forecasts[0] == forecasts[1]
