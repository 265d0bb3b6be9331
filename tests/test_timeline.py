from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tarnflow.functions.clock import utc
from tarnflow.operators import timeline as scans
from tarnflow.operators.as_of import with_next_event_time
from tarnflow.operators.statistics import weighted_median
from tarnflow.operators.timeline import Timeline
from tarnflow.settings import MIN_SLICE_ROWS
from tests.support import create_df, sort_rows, collect_sorted_rows

SCANS = [
    "previous",
    "following",
    "running_sum",
    "running_min",
    "earliest",
    "latest",
    "max_before",
]


def reference_scan(values: list, index: int) -> tuple:
    non_null = [value for value in values[: index + 1] if value is not None]
    padded = [None, *values, None]
    running_aggs = (
        (sum(non_null), min(non_null), non_null[0], non_null[-1])
        if non_null
        else (None,) * 4
    )
    max_before = max(
        (value for value in values[:index] if value is not None), default=None
    )
    return padded[index], padded[index + 2], *running_aggs, max_before


@pytest.mark.parametrize("min_slice_rows", [5, 10_000])
@pytest.mark.parametrize("keyed", [True, False])
def test_scans_match_reference_window_functions(
    spark, configure, min_slice_rows, keyed
):
    configure({MIN_SLICE_ROWS.name: min_slice_rows})
    rng = random.Random(1)
    positions = [None, *rng.sample(range(-2000, 2000), 599)]
    keys = ["hot", "hot", "hot", None, None, *"abcdefghijklmnopqrstuvwxyz"]
    # Include long runs of nulls so that some slices have no value to carry forward.
    rows = [
        (
            rng.choice(keys[: rng.choice([5, 99])]),
            position,
            rng.choice([None, rng.randint(-9, 9)]) if outside_null_run else None,
        )
        for position in positions
        for outside_null_run in [
            position is not None and abs(position) > 700 and position > -1500
        ]
    ]
    timeline = Timeline.of(
        create_df(spark, "key string, place int, value int", rows),
        ["key"] if keyed else [],
        ["place"],
    )
    assert (timeline.hot is not None) == (min_slice_rows == 5)

    groups = {}
    for row in sorted(rows, key=lambda row: -9999 if row[1] is None else row[1]):
        groups.setdefault(row[0] if keyed else None, []).append(row)
    expected = [
        (*row, *reference_scan([value for _, _, value in group], index))
        for group in groups.values()
        for index, row in enumerate(group)
    ]
    scanned = timeline.scan(
        **{name: getattr(scans, name)(F.col("value")) for name in SCANS}
    )
    assert collect_sorted_rows(
        scanned.rows.select("key", "place", "value", *SCANS)
    ) == sort_rows(expected)


def test_hot_key_is_split_into_balanced_slices(spark):
    total_rows = 600_000
    skewed_df = spark.range(total_rows).select(
        F.when(F.col("id") < total_rows / 3, -1).otherwise(F.col("id")).alias("key"),
        "id",
    )
    timeline = Timeline.of(skewed_df, ["key"], ["id"])
    slice_sizes = [
        row["count"]
        for row in timeline.hot.groupBy("_timeline_slice").count().collect()
    ]
    assert sum(slice_sizes) == total_rows / 3
    assert max(slice_sizes) < total_rows / 16


def test_duplicate_hot_key_rows_are_pre_aggregated(spark):
    df = spark.range(90_000).select(
        F.least("id", F.lit(60_000)).alias("key"), F.lit(0).alias("place")
    )
    timeline = Timeline.of(df, ["key"], ["place"], [F.count("*").alias("copies")])
    assert collect_sorted_rows(timeline.hot.select("key", "copies")) == [
        (60_000, 30_000)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("slice_rows", [5, 100])
def test_next_event_time_is_independent_of_slice_size(
    spark, configure, slice_rows, how
):
    configure({MIN_SLICE_ROWS.name: slice_rows})
    times = [utc(2024, 1, 1) + timedelta(microseconds=step) for step in range(40)]
    event_times = times[3:30:4] * 2
    lookup_times = [None, *times, *times[:5]]
    matched_df = with_next_event_time(
        create_df(spark, "asked timestamp", [(time,) for time in lookup_times]),
        "asked",
        create_df(spark, "event timestamp", [(time,) for time in [None, *event_times]]),
        "event",
        how,
    )
    expected_pairs = [
        (
            time,
            min(
                (event for event in event_times if time and event >= time), default=None
            ),
        )
        for time in lookup_times
    ]
    assert collect_sorted_rows(matched_df) == sort_rows(
        pair for pair in expected_pairs if pair[1] or how == "left"
    )


def test_weighted_median_is_exact(spark, configure):
    configure({MIN_SLICE_ROWS.name: 5})
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 9)]),
            rng.randint(-50, 50),
            rng.randint(1, 3),
        )
        for _ in range(200)
    ]
    weighted_df = create_df(
        spark, "key int, value int, n bigint", [*rows, (1, None, 9)]
    )
    medians_df = weighted_median(weighted_df, ["key"], "value", "n")
    assert collect_sorted_rows(medians_df) == sort_rows(
        (
            key,
            float(
                statistics.median(
                    value for k, value, n in rows if k == key for _ in range(n)
                )
            ),
        )
        for key in {row[0] for row in rows}
    )
