"""Lightweight traffic statistics and volume anomaly detection for the raw log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.clock import HOUR, epoch_micros, periods_since_epoch, utc_date
from tarnflow.operators.columns import with_parsed_ingestion_time
from tarnflow.sources.captures import LANDED_AT

LANDING_DAY = "landing_day"

# HyperLogLog (HLL) sketches with 2 ** 15 buckets: 16 KiB each, with a standard error of about 0.6%.
_SKETCH_BITS = 15

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_daily_sketches(
    records_df: DataFrame, sketch_names: Mapping[str, str]
) -> DataFrame:
    """Return the record count and mergeable HLL distinct-count sketches for each landing day.

    Args:
        sketch_names: Maps each input column to the name of its output sketch column.
    """
    sketches = [
        F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for column, name in sketch_names.items()
    ]
    return records_df.groupBy(utc_date(LANDED_AT).alias(LANDING_DAY)).agg(
        F.count("*").alias("records"), *sketches
    )


def estimate_distinct_counts(
    sketches_df: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct counts per day and over trailing calendar days, using only `build_daily_sketches` output."""
    sketch_cols = [
        name for name in sketches_df.columns if name not in (LANDING_DAY, "records")
    ]
    exploded_df = sketches_df.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
    )

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("_age") == 0, value))

    rolling_df = exploded_df.groupBy(
        F.date_add(LANDING_DAY, "_age").alias(LANDING_DAY)
    ).agg(
        current_day_value(F.col("records")).alias("records"),
        *[
            current_day_value(F.hll_sketch_estimate(name)).alias(name)
            for name in sketch_cols
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(
                f"{name}_{trailing_days}d"
            )
            for name in sketch_cols
        ],
    )
    return rolling_df.where(F.col("records").isNotNull())


def size_quantiles(records_df: DataFrame, text_col: str, count_name: str) -> DataFrame:
    """Return the count of non-null texts and their p50, p90, p99 and maximum byte size per landing day."""
    sizes_df = records_df.where(F.col(text_col).isNotNull()).select(
        utc_date(LANDED_AT).alias(LANDING_DAY),
        F.octet_length(text_col).cast("bigint").alias("bytes"),
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return sizes_df.groupBy(LANDING_DAY).agg(
        F.count("*").alias(count_name),
        *[
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ],
        F.max("bytes").alias("max_bytes"),
    )


def hourly_volume(records_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count records by ingestion `hour` (hours since the epoch) in [start, end), filling empty hours with 0."""
    start_hour = epoch_micros(start) // HOUR
    end_hour = epoch_micros(end) // HOUR
    record_hours_df = with_parsed_ingestion_time(records_df, "time").select(
        periods_since_epoch("time", HOUR).alias("hour")
    )
    calendar_df = records_df.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).toDF("hour")
    return calendar_df.join(
        record_hours_df.groupBy("hour").agg(F.count("*").alias("records")),
        "hour",
        "left",
    ).fillna(0)


def detect_volume_anomalies(
    records_df: DataFrame,
    train_start: datetime,
    monitor_start: datetime,
    monitor_end: datetime,
) -> DataFrame:
    """Forecast each monitored hour's volume from the training period and flag large deviations.

    The model multiplies an hour-of-day level by a day-of-week factor. The two are fitted alternately
    using medians, which makes the fit robust to outages and spikes in the training period.
    """
    hourly_df = hourly_volume(records_df, train_start, monitor_end).withColumns(
        {
            "hour_of_day": F.pmod("hour", F.lit(24)),
            "weekday": F.pmod(F.floor(F.col("hour") / 24), F.lit(7)),
        }
    )
    is_training = F.col("hour") < epoch_micros(monitor_start) // HOUR

    def training_median(value: Column, partition_col: str) -> Column:
        # There is one row per hour, so the time range bounds the size of each window partition.
        return F.median(F.when(is_training, value)).over(
            Window.partitionBy(partition_col)
        )

    volume = F.col("records")
    initial_levels_df = hourly_df.withColumn(
        "level", training_median(volume, "hour_of_day")
    )
    factors_df = initial_levels_df.withColumn(
        "factor",
        F.coalesce(
            training_median(F.try_divide(volume, "level"), "weekday"), F.lit(1.0)
        ),
    )
    fitted_df = factors_df.withColumn(
        "level",
        F.coalesce(
            training_median(F.try_divide(volume, "factor"), "hour_of_day"), F.lit(0.0)
        ),
    )
    forecasts_df = fitted_df.where(~is_training).withColumn(
        "expected", F.col("level") * F.col("factor")
    )
    alert = (
        F.when(volume == 0, "empty")
        .when(volume < F.col("expected") / 2, "low")
        .when(volume > F.col("expected") * 2, "high")
        .otherwise("none")
    )
    hour_start = F.timestamp_micros(F.col("hour") * HOUR)
    return forecasts_df.select(
        hour_start.alias("hour_start"), "records", "expected", alert.alias("alert")
    )
