"""Performance settings read from the Spark session config. They affect query plans but never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum number of rows a key must have before it can be split across tasks.
MIN_SLICE_ROWS = Setting("spark.tarnflow.minSliceRows", 10_000)

# Minimum number of tasks each output directory's rows are distributed across. AQE may then coalesce or split them.
WRITERS_PER_FOLDER = Setting("spark.tarnflow.writersPerFolder", 4)

# A co-located merge joins runs of consecutive key ranges. This caps a run's stored bytes per bucket task.
BUCKET_TASK_BYTES = Setting("spark.tarnflow.bucketTaskBytes", 512 * 1024 * 1024)

# Maximum number of co-located runs, since each adds a branch to the merge plan. Remaining ranges are shuffled.
CO_LOCATED_RUNS = Setting("spark.tarnflow.coLocatedRuns", 64)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
