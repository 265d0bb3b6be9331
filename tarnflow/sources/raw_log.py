"""Bronze layer: JSON lines under raw/<feed>/year=YYYY/month=MM/day=DD, with one subfolder per load."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.datasets import Dataset
from tarnflow.functions.json_text import to_json_line
from tarnflow.functions.text import is_blank
from tarnflow.operators.columns import (
    DATE_PARTS,
    repartition_by_folder,
    empty_dataframe,
    in_list_sql,
    quoted,
    rename_columns,
)
from tarnflow.operators.json_records import parse_records
from tarnflow.storage.files import FileStore, is_own, verbatim
from tarnflow.storage.loads import (
    LOAD,
    NULL_PARTITION,
    LoadCommitLog,
    PublishedLoads,
    LoadReport,
    LoadResult,
)

LINE = "line"

# Column holding each line's folder, relative to the bronze location.
FOLDER = "folder"

# Batch size for jobs that rewrite the log. Bounds the size of their query plans and commit markers.
FOLDERS_PER_BATCH = 32

# Maximum number of loads per micro-batch. The same limit applies separately to files from external writers.
ARRIVALS_PER_BATCH = 10_000

_PART_WIDTHS = {"year": 4, "month": 2, "day": 2}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Each task commits its own files. Loads share the log's `_temporary` folder, so job cleanup must be skipped.
_DIRECT_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": "true",
}


class IncompleteLoadError(RuntimeError):
    """A load's size on storage does not match the lines written. It was not published and can be retried."""


class DayRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]


class RawLog:
    """Append-only log for one feed in the bronze `location`.

    The log contains the published loads under `root`, plus any files that external writers have
    placed there outside a load, at any depth. Paths of both loads and external files are relative
    to the root and URI-encoded.
    """

    def __init__(self, spark: SparkSession, location: str, dataset: Dataset):
        self.spark = spark
        self.dataset = dataset
        self.files = FileStore(spark, location)
        self.location = self.files.qualified(location).rstrip("/")
        self.folder = f"raw/{dataset.name}"
        self.root = f"{self.location}/{self.folder}"
        self.failures_root = f"{self.location}/failed/{dataset.name}"
        self.loads = LoadCommitLog(
            spark, f"{self.location}/_loads/{dataset.name}", self._discard
        )
        self._prefix = self.files.uri_path(self.root) + "/"

    def day_folder(self) -> Column:
        """Build the `folder` path from a row's year, month and day columns."""
        year, month, day = [
            F.lpad(F.col(part).cast("string"), width, "0")
            for part, width in _PART_WIDTHS.items()
        ]
        return F.concat(
            F.lit(f"{self.folder}/year="),
            year,
            F.lit("/month="),
            month,
            F.lit("/day="),
            day,
        )

    def write(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append rows as JSON lines, partitioned by their year, month and day columns.

        All other columns become JSON fields, including nulls. Returns the number of lines written.
        """
        fields = [quoted(name) for name in df.columns if name not in DATE_PARTS]
        return self.land(
            df.select(
                self.day_folder().alias(FOLDER), to_json_line(*fields).alias(LINE)
            ),
            load_id,
        )["lines"]

    def land(
        self,
        lines: DataFrame,
        load_id: str | None = None,
        record_failures: Callable[[str], LoadReport] | None = None,
        arranged: bool = False,
    ) -> LoadReport:
        """Atomically append each `line` to its `folder` and return a report with the `lines` count.

        Args:
            load_id: Idempotency key. If omitted, every call creates a new load.
            record_failures: Called before writing, with the load's folder under `failures_root`. Its
                result is merged into the report. It can raise to abort the load.
            arranged: Whether the input is already repartitioned. If so, extra columns become partition subfolders.
        """

        def write_load(load_name: str) -> LoadResult:
            report = (
                record_failures(f"{self.failures_root}/{LOAD}={load_name}")
                if record_failures
                else {}
            )
            result = self._store(
                (
                    lines
                    if arranged
                    else repartition_by_folder(lines.select(FOLDER, LINE), FOLDER, LINE)
                ),
                load_name,
            )
            return result._replace(report=report | result.report)

        report = self.loads.append_once(load_id or uuid4().hex, write_load)
        self.create()
        return report

    def replace(
        self,
        old: Sequence[str],
        lines: DataFrame,
        after: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the `old` paths with `lines`, without repartitioning. See `LoadCommitLog.replace`.

        Old paths written by this process are deleted. The rest are only hidden from readers.

        Args:
            validate: Called with the new files as read by `lines_of`. It can raise to abort the replacement.
        """

        def write_load(load_name: str) -> LoadResult:
            result = self._store(lines.select(FOLDER, LINE), load_name)
            if validate:
                validate(self.lines_of(result.folders))
            return result

        self.loads.replace(old, write_load, after)
        for path in self._absolute(filter(is_own, old)):
            self.files.discard(path)

    def superseded(self) -> list[str]:
        """List replaced loads and files still on storage. They are no longer read, so their owner can delete them."""
        return list(
            filter(
                self.files.exists,
                self._absolute(sorted(self.loads.published().replaced)),
            )
        )

    def unpublished(self) -> list[str]:
        """List the folders of loads with no commit marker, which are either abandoned or in progress."""
        folders = self.files.glob(f"{self.root}/*/*/*/{LOAD}=*")
        published_names = self.loads.published().names
        return [
            folder
            for folder in folders
            if folder.rpartition(f"/{LOAD}=")[2].partition(",")[0]
            not in published_names
        ]

    def create(self) -> None:
        """Create the root folder if it is missing, so that a new log reads as empty."""
        self.files.make_folder(self.root)

    def lines(self, date_range: DayRange | None = None) -> DataFrame:
        """Read each `line` with the year, month and day parsed from its folder path, or null where absent.

        Args:
            date_range: Read only these daily partitions. Other partitions are not listed.

        Raises:
            FileNotFoundError: If the root folder is missing. A missing log is not treated as empty.
        """
        folder = F.col(FOLDER)
        date_cols = [
            F.regexp_extract(folder, rf"(?:^|/){part}=([0-9]+)(?:/|$)", 1).try_cast(
                "int"
            )
            for part in DATE_PARTS
        ]
        return self.located_lines(date_range).select(
            LINE, *(value.alias(name) for value, name in zip(date_cols, DATE_PARTS))
        )

    def located_lines(
        self,
        date_range: DayRange | None = None,
        published: PublishedLoads | None = None,
    ) -> DataFrame:
        """Like `lines`, but with the columns of `lines_of`. Files of unpublished or replaced loads are not opened."""
        if not self.files.exists(self.root):
            raise FileNotFoundError(f"there is no raw log at {self.root}")
        published = published or self.loads.published()
        paths = (
            [""]
            if date_range is None
            else self._existing(
                f"{day:year=%Y/month=%m/day=%d}" for day in date_range.days()
            )
        )
        load_name_sql = (
            f"substring_index(substring_index(source, '/{LOAD}=', -1), ',', 1)"
        )
        is_committed_sql = f"NOT contains(file, '/{LOAD}=') OR {in_list_sql(load_name_sql, published.names)}"
        return self.lines_of(paths).where(
            f"({is_committed_sql}) AND NOT {in_list_sql('source', published.replaced)}"
        )

    def lines_of(self, paths: Sequence[str]) -> DataFrame:
        """Read each `line` under the given paths, published or not, with its location metadata.

        The metadata columns are `file`, `file_block_start` (the offset of the input split), `folder`
        and `source`. The source is the path of the load within that folder, or the file itself if it
        is not part of a load.
        """
        df = self.spark.read.option("recursiveFileLookup", True).text(
            list(map(verbatim, self._absolute(paths)))
        )
        df = df.select(
            F.col("value").alias(LINE),
            self._file().alias("file"),
            "_metadata.file_block_start",
        )
        file, source = F.col("file"), F.col("source")
        in_load = file.contains(f"/{LOAD}=")
        embedded_folder = _decode_uri_path(
            _decode_uri_path(F.substr(source, F.instr(source, ",") + 1))
        )
        source_parent = parent_folder(
            F.concat(F.lit(f"{self.folder}/"), _decode_uri_path(source))
        )
        df = df.withColumn(
            "source", F.when(in_load, F.substring_index(file, "/", 4)).otherwise(file)
        )
        return df.withColumn(
            FOLDER,
            F.when(in_load & source.contains(","), embedded_folder).otherwise(
                source_parent
            ),
        )

    def read(
        self, date_range: DayRange | None = None, extra_fields: StructType | None = None
    ) -> DataFrame:
        """Read records using the feed's schema plus any `extra_fields`, with their partition date."""
        return parse_lines(self.lines(date_range), self.dataset, extra_fields)

    def failures(self) -> DataFrame:
        """Read the failed responses of published loads, one JSON `line` each, with the `load` name."""
        published_names = self.loads.published().names
        schema = f"{LINE} string, {LOAD} string"
        if not self.files.glob(f"{self.failures_root}/{LOAD}=*"):
            return empty_dataframe(self.spark, StructType.fromDDL(schema))
        return (
            self.spark.read.schema(schema)
            .text(self.failures_root)
            .where(in_list_sql(LOAD, published_names))
        )

    def arrivals(self, external_file_glob: str | None = "*.json*") -> DataFrame:
        """Stream each `path` added to the log, with a `replacement` flag if it replaces other paths.

        Loads are discovered through their commit markers, so none is skipped or seen partially written.

        Args:
            external_file_glob: File name pattern for files added by external writers. Discovering them
                lists the entire log on every micro-batch. Pass None to skip this.
        """
        markers = self.loads.stream(ARRIVALS_PER_BATCH)
        loads_df = markers.select(
            F.explode("folders").alias("path"),
            F.col("replaces").isNotNull().alias("replacement"),
        )
        if external_file_glob is None:
            return loads_df
        limits = {"maxFileAge": "36500d", "maxFilesPerTrigger": ARRIVALS_PER_BATCH}
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, pathGlobFilter=external_file_glob, **limits
        )
        files_df = reader.load(self.root, "binaryFile", _BINARY_FILE_SCHEMA).select(
            self._file().alias("path"), F.lit(False)
        )
        return loads_df.union(files_df.where(~F.col("path").contains(f"/{LOAD}=")))

    def read_arrived(self, paths: Sequence[str]) -> DataFrame:
        """Read the records at paths from `arrivals`. Replaced paths are skipped, as their records will be redelivered."""
        replaced = self.loads.published().replaced
        return parse_lines(
            self.lines_of([path for path in paths if path not in replaced]).select(
                LINE
            ),
            self.dataset,
        )

    def _store(self, lines: DataFrame, load_name: str) -> LoadResult:
        """Write lines to their daily partitions.

        Lines for any other folder go to the null date partition, with that folder appended to the load name.
        """
        folder = F.col(FOLDER)
        offset = len(self.folder) + 1
        date_cols = []
        is_day = folder.rlike(
            rf"\A{re.escape(self.folder)}/year=[0-9]{{4}}/month=[0-9]{{2}}/day=[0-9]{{2}}\z"
        )
        for part, width in _PART_WIDTHS.items():
            date_cols.append(
                F.when(
                    F.col("_is_day"),
                    F.substring(folder, offset + len(f"/{part}="), width),
                ).alias(part)
            )
            offset += len(f"/{part}=") + width
        load_col = F.when(F.col("_is_day"), load_name).otherwise(
            F.concat(F.lit(f"{load_name},"), F.coalesce(folder, F.lit("")))
        )
        subfolder_cols = [
            column for column in lines.columns if column not in (FOLDER, LINE)
        ]
        observation = Observation()
        observed_df = lines.withColumn("_is_day", is_day).observe(
            observation,
            F.count("*").alias("lines"),
            F.count(folder).alias("placed"),
            F.sum(F.coalesce(F.octet_length(LINE), F.lit(0)) + 1).alias("bytes"),
            F.collect_set(F.when(F.col("_is_day"), folder)).alias("days"),
        )
        output_df = observed_df.select(
            LINE, *date_cols, load_col.alias(LOAD), *subfolder_cols
        )
        writer = output_df.write.mode("append").options(
            compression="none", **_DIRECT_WRITE_OPTIONS
        )
        writer.partitionBy(*DATE_PARTS, LOAD, *subfolder_cols).text(self.root)

        metrics = observation.get
        if metrics["placed"] < metrics["lines"]:
            raise ValueError(
                f"some lines for {self.root} have no folder, such as for want of a date"
            )
        null_date_partition = "/".join(
            f"{part}={NULL_PARTITION}" for part in DATE_PARTS
        )
        partitions = ",".join(
            [
                null_date_partition,
                *(day.removeprefix(f"{self.folder}/") for day in metrics["days"]),
            ]
        )
        written_folders = self.files.glob(
            f"{self.root}/{{{partitions}}}/{LOAD}={load_name}*"
        )
        if sum(map(self.files.size, written_folders)) != (metrics["bytes"] or 0):
            raise IncompleteLoadError(
                f"files of a load for {self.root} were lost while it was written"
            )
        paths = [
            self.files.uri_path(path).removeprefix(self._prefix)
            for path in written_folders
        ]
        return LoadResult(paths, {"lines": metrics["lines"]})

    def _discard(self, load_name: str) -> None:
        for folder in [
            f"{self.failures_root}/{LOAD}={load_name}",
            *self.files.glob(f"{self.root}/*/*/*/{LOAD}={load_name}*"),
        ]:
            self.files.discard(folder)

    def _file(self) -> Column:
        path = F.col("_metadata.file_path")
        return F.substr(path, F.instr(path, self._prefix) + len(self._prefix))

    def _absolute(self, paths: Iterable[str]) -> list[str]:
        return [posixpath.join(self.root, unquote(path)) for path in paths]

    def _existing(self, paths: Iterable[str]) -> list[str]:
        return [path for path in paths if self.files.exists(f"{self.root}/{path}")]


def parent_folder(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def parse_lines(
    lines: DataFrame, dataset: Dataset, extra_fields: StructType | None = None
) -> DataFrame:
    """Parse each non-blank line into a record with silver column names. Malformed lines yield all-null records."""
    return parse_fields(lines.where(~is_blank(LINE)), dataset, extra_fields)


def parse_fields(
    lines: DataFrame, dataset: Dataset, extra_fields: StructType | None = None
) -> DataFrame:
    """Like `parse_lines`, but treat blank lines as malformed instead of dropping them."""
    schema = StructType([*dataset.bronze_schema, *(extra_fields or [])])
    return rename_columns(parse_records(lines, LINE, schema), dataset.renames)


def _decode_uri_path(path: Column) -> Column:
    """Percent-decode a URI path, preserving plus signs, which are literal in paths."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
