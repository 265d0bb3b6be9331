"""Dataset configuration for the bronze, silver and gold jobs, including the built-in posts dataset."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Metadata columns that the pipeline adds to the source fields.
INGESTION_TIME = "_ingestion_time"
UPDATED_AT = "updated_at"
CALCULATED_AT = "calculated_at"

# Default bucketing and partitioning for keyed tables. Yields files of about 100 MB with 200-byte rows.
BUCKETS, RANGE_KEYS = 8, 4_000_000


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """Configuration for reading, merging and aggregating one feed.

    `fields` uses the source field names; column settings use the names after `renames` is applied.

    Attributes:
        name: The feed's directory in the raw log.
        fields: The JSON fields loaded into silver. Other fields are landed but not read.
        keys: The primary key columns of the silver table.
        content: The columns updated when a merge matches. The rest keep their inserted values.
        recency: The columns that order records within a key; the greatest is the latest, nulls sort lowest.
        group_by: The grouping keys of the feed's gold table.
        counted: The column whose non-null values are counted in gold. Defaults to the first key.
        count_name: The name of the count column.
        silver_table: The name of the current-state table. Defaults to `<name>_silver`.
        gold_table: The name of the reporting table. Defaults to `<name>_analytics`.
        renames: A mapping from source field names to silver column names, where they differ.
        range_keys: The average number of keys per silver partition. A merge rewrites every affected partition.
        buckets: The number of files per partition in a new silver table, and of tasks in a co-located merge.
    """

    name: str
    fields: StructType
    keys: tuple[str, ...]
    content: tuple[str, ...]
    recency: tuple[str, ...] = (INGESTION_TIME,)
    group_by: tuple[str, ...] = ()
    counted: str = ""
    count_name: str = "row_count"
    silver_table: str = ""
    gold_table: str = ""
    renames: Mapping[str, str] = field(default_factory=dict)
    range_keys: int = RANGE_KEYS
    buckets: int = BUCKETS

    def __post_init__(self) -> None:
        if not self.keys or set(self.keys) & set(self.content):
            raise ValueError(
                f"dataset {self.name} needs keys, and they cannot be content"
            )
        default_tables = {
            "silver_table": f"{self.name}_silver",
            "gold_table": f"{self.name}_analytics",
        }
        for setting, default in {"counted": self.keys[0], **default_tables}.items():
            object.__setattr__(self, setting, getattr(self, setting) or default)
        referenced_columns = {
            *self.keys,
            *self.content,
            *self.recency,
            *self.group_by,
            self.counted,
        }
        if unknown := referenced_columns - set(self.record_schema.names):
            raise ValueError(f"dataset {self.name} has no columns {sorted(unknown)}")

    @classmethod
    def from_json(cls, config_json: str) -> Dataset:
        """Parse a JSON configuration whose `fields` is a DDL string. Requires an active Spark session."""
        settings = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in json.loads(config_json).items()
        }
        return cls(**{**settings, "fields": StructType.fromDDL(settings["fields"])})

    @property
    def bronze_schema(self) -> StructType:
        """The schema used to read raw lines."""
        return StructType([*self.fields, StructField(INGESTION_TIME, StringType())])

    @property
    def record_schema(self) -> StructType:
        """The bronze schema with `renames` applied."""
        return build_schema(
            **{self.renames.get(f.name, f.name): f.dataType for f in self.bronze_schema}
        )

    @property
    def silver_schema(self) -> StructType:
        return StructType(
            [*self.record_schema, StructField(UPDATED_AT, TimestampType())]
        )

    @property
    def gold_schema(self) -> StructType:
        group_types = {
            name: self.record_schema[name].dataType for name in self.group_by
        }
        return build_schema(
            **group_types,
            **{self.count_name: LongType(), CALCULATED_AT: TimestampType()},
        )

    @property
    def ranking(self) -> tuple[str, ...]:
        """All non-key record columns, with the `recency` columns first."""
        names = dict.fromkeys([*self.recency, *self.record_schema.names])
        return tuple(name for name in names if name not in self.keys)

    @property
    def fixed(self) -> tuple[str, ...]:
        """The insert-only source columns, such as a post's author."""
        excluded = {*self.keys, *self.content, INGESTION_TIME}
        return tuple(name for name in self.record_schema.names if name not in excluded)


POSTS = Dataset(
    name="posts",
    fields=build_schema(
        userId=LongType(), id=LongType(), title=StringType(), body=StringType()
    ),
    renames={"userId": "user_id"},
    keys=("id",),
    content=("title", "body"),
    recency=(INGESTION_TIME, "title", "body", "user_id"),
    group_by=("user_id",),
    counted="id",
    count_name="post_count",
    silver_table="posts_silver",
    gold_table="posts_analytics",
)
