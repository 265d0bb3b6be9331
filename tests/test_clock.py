from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tarnflow.functions.clock import (
    format_timestamp,
    parse_timestamp,
    is_at_or_before,
    utc,
    utc_date,
    utc_hour,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

ZONES = ["UTC", "America/Los_Angeles", "Asia/Kathmandu"]

# The last three cover the DST gap and overlap in Los Angeles.
TIMESTAMPS = [
    utc(2024, 2, 1),
    utc(2024, 2, 1) - timedelta(microseconds=1),
    utc(2024, 2, 29, 12) + timedelta(milliseconds=500),
    utc(1970, 1, 1) - timedelta(microseconds=10),
    utc(2024, 3, 10, 2) + timedelta(minutes=30),
    utc(2024, 11, 3, 8) + timedelta(minutes=30),
    utc(2024, 11, 3, 9) + timedelta(minutes=30),
]


@pytest.mark.parametrize("zone", ZONES)
def test_timestamps_dates_and_hours_are_utc_in_any_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    df = create_df(spark, "time timestamp", [(ts,) for ts in TIMESTAMPS])
    result_df = df.select(
        format_timestamp("time"),
        parse_timestamp(format_timestamp("time")),
        utc_date("time"),
        utc_hour("time"),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            ts.replace(tzinfo=None).isoformat(),
            ts,
            date(ts.year, ts.month, ts.day),
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in TIMESTAMPS
    )


def test_string_comparison_matches_timestamp_comparison(spark):
    rows = [
        (ts, ts.replace(tzinfo=None).isoformat(timespec=spec))
        for ts in TIMESTAMPS
        for spec in ("auto", "microseconds")
    ]
    df = create_df(spark, "time timestamp, stamp string", rows)
    result_df = df.select(
        "time", *[is_at_or_before("stamp", cutoff) for cutoff in TIMESTAMPS]
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (ts, *[ts <= cutoff for cutoff in TIMESTAMPS]) for ts, _ in rows
    )


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2024-01-01T00:00:00.000000",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59.999999",
    ]
    invalid = [
        None,
        "",
        "2023-02-29T00:00:00",
        "0000-01-01T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.123",
        "2024-01-01T00:00:00\n",
        " 2024-01-01T00:00:00",
        "2024-1-1T00:00:00",
        "٢٠٢٤-01-01T00:00:00",
    ]
    df = create_df(spark, "stamp string", [(text,) for text in valid + invalid])
    assert collect_sorted_rows(
        df.where(F.isnotnull(parse_timestamp("stamp")))
    ) == sort_rows((text,) for text in valid)
