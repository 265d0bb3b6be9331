"""Partition evolution: one table stored under several partition schemes, such as month, then day, then type.

Readers filter on data columns, never on partition directory names. Each scheme translates those
filters into its own partition predicates, so partition pruning works in every layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tarnflow.functions.clock import DAY, epoch_micros
from tarnflow.operators.columns import (
    repartition_by_folder,
    quoted,
    sql_text,
    type_to_sql,
)
from tarnflow.storage.loads import NULL_PARTITION

PARTITION_COLUMN = "partition_value"

# Length of the UTC date prefix (yyyy-MM-dd) used as the partition value for each grain.
_PARTITION_VALUE_LENGTH = {"year": 4, "month": 7, "day": 10}

# Fallback partition for values that are not valid directory names, and the maximum length of an encoded value.
_OTHER, _LONGEST_NAME = "~other", 120
_PARTITIONABLE_TYPES = (StringType, IntegralType, BooleanType, DateType)


class Between(NamedTuple):
    """A range filter from `start` (inclusive) to `end` (exclusive). None leaves that side unbounded."""

    column: str
    start: Any = None
    end: Any = None

    def sql(self, data_type: DataType) -> str:
        bounds = [
            (op, bound)
            for op, bound in ((">=", self.start), ("<", self.end))
            if bound is not None
        ]
        return _and_sql(
            f"{quoted(self.column)} {op} {_literal_sql(bound, data_type)}"
            for op, bound in bounds
        )


class OneOf(NamedTuple):
    """An IN filter that matches any of `values`. A None value matches null."""

    column: str
    values: Sequence[Any]

    def sql(self, data_type: DataType) -> str:
        return _equals_any_sql(
            quoted(self.column),
            self.values,
            lambda value: _literal_sql(value, data_type),
        )


Filter = Between | OneOf


class Branch(NamedTuple):
    """One branch of a layout scan: a SQL predicate and the column expressions to select."""

    where: str
    columns: list[str]


@dataclass(frozen=True)
class Scheme:
    """Derives a row's partition value from a source `column`, which is also stored in the data files."""

    column: str

    @property
    def label(self) -> str:
        return type(self).__name__.removeprefix("By").lower()

    def partition_sql(self, value_sql: str, data_type: DataType) -> str:
        raise NotImplementedError

    def branches(
        self, schema: StructType, filters: Sequence[Filter] = ()
    ) -> list[Branch]:
        """Return the branches that read the stored columns, pruning partitions that cannot match the filters.

        The predicate also equates the partition value with its source expression. This holds for every
        row, and lets the optimizer prune on equality filters applied to the column later.
        """
        data_type = schema[self.column].dataType
        partition_invariant = f"{PARTITION_COLUMN} <=> {self.partition_sql(quoted(self.column), data_type)}"
        partition_filters = [
            self._may_match(predicate, data_type)
            for predicate in filters
            if predicate.column == self.column
        ]
        return [
            Branch(
                _and_sql([partition_invariant, *partition_filters]),
                list(map(quoted, schema.names)),
            )
        ]

    def to_record(self) -> dict[str, Any]:
        return {"scheme": type(self).__name__, **asdict(self)}

    @staticmethod
    def from_record(record: Mapping[str, Any]) -> Scheme:
        kwargs = dict(record)
        return {scheme.__name__: scheme for scheme in Scheme.__subclasses__()}[
            kwargs.pop("scheme")
        ](**kwargs)

    def _may_match(self, predicate: Filter, data_type: DataType) -> str:
        if isinstance(predicate, Between):
            return "true"
        return _equals_any_sql(
            PARTITION_COLUMN,
            predicate.values,
            lambda value: self._partition_of(value, data_type),
        )

    def _partition_of(self, value: Any, data_type: DataType) -> str:
        return self.partition_sql(_literal_sql(value, data_type, "TRY_CAST"), data_type)


@dataclass(frozen=True)
class TimePartitioning(Scheme):
    """Partitions a timestamp or date by UTC year, month or day. Order is preserved, so range filters also prune."""

    grain: Literal["year", "month", "day"]

    @property
    def label(self) -> str:
        return self.grain

    def partition_sql(self, value_sql: str, data_type: DataType) -> str:
        if isinstance(data_type, TimestampType):
            value_sql = f"date_from_unix_date(int((unix_micros({value_sql}) - pmod(unix_micros({value_sql}), {DAY})) div {DAY}))"
        return f"substring(string(date({value_sql})), 1, {_PARTITION_VALUE_LENGTH[self.grain]})"

    def _may_match(self, predicate: Filter, data_type: DataType) -> str:
        if isinstance(predicate, OneOf):
            return super()._may_match(predicate, data_type)
        bounds = {
            ">=": predicate.start,
            "<=": predicate.end and predicate.end - predicate.end.resolution,
        }
        return _and_sql(
            f"{PARTITION_COLUMN} {op} {self._partition_of(bound, data_type)}"
            for op, bound in bounds.items()
            if bound
        )


@dataclass(frozen=True)
class HashPartitioning(Scheme):
    """Hashes a column into `buckets` partitions. Equality and IN filters can prune; range filters cannot."""

    buckets: int

    def partition_sql(self, value_sql: str, data_type: DataType) -> str:
        return f"string(pmod(xxhash64({value_sql}), {self.buckets}))"


@dataclass(frozen=True)
class ValuePartitioning(Scheme):
    """Partitions by string, integer, boolean or date value. Empty and very long strings share a fallback partition."""

    def partition_sql(self, value_sql: str, data_type: DataType) -> str:
        if not isinstance(data_type, _PARTITIONABLE_TYPES):
            raise ValueError(
                f"values of type {data_type.simpleString()} cannot name partitions"
            )
        encoded = f"url_encode(string({value_sql}))"
        is_invalid = f"length({encoded}) NOT BETWEEN 1 AND {_LONGEST_NAME} OR {encoded} = '{NULL_PARTITION}'"
        return f"if({is_invalid}, '{_OTHER}', {encoded})"

    def branches(
        self, schema: StructType, filters: Sequence[Filter] = ()
    ) -> list[Branch]:
        """Decode the column from the partition value so the optimizer can prune on any predicate over it."""
        stored_columns = list(map(quoted, schema.names))
        column = quoted(self.column)
        decoded = f"TRY_CAST(url_decode({PARTITION_COLUMN}) AS {type_to_sql(schema[self.column].dataType)}) AS {column}"
        decoded_columns = [
            decoded if name == column else name for name in stored_columns
        ]
        return [
            Branch(f"NOT {PARTITION_COLUMN} <=> '{_OTHER}'", decoded_columns),
            Branch(f"{PARTITION_COLUMN} = '{_OTHER}'", stored_columns),
        ]


@dataclass(frozen=True)
class Layout:
    """Parquet files under `root`, with one directory per partition of `scheme`."""

    root: str
    scheme: Scheme

    def append(self, df: DataFrame) -> None:
        column = self.scheme.column
        partition_expr = self.scheme.partition_sql(
            quoted(column), df.schema[column].dataType
        )
        atomic_columns = [
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        repartitioned_df = repartition_by_folder(
            df.selectExpr("*", f"{partition_expr} AS {PARTITION_COLUMN}"),
            PARTITION_COLUMN,
            *atomic_columns,
        )
        repartitioned_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(
            self.root
        )

    def read(
        self, spark: SparkSession, schema: StructType, *filters: Filter
    ) -> DataFrame:
        """Read the rows that match all filters, adding `layout` and `partition_value` columns."""
        df = spark.read.schema(
            StructType([*schema, StructField(PARTITION_COLUMN, StringType())])
        ).parquet(self.root)
        branch_dfs = [
            df.where(branch.where).selectExpr(
                *branch.columns, f"'{self.scheme.label}' AS layout", PARTITION_COLUMN
            )
            for branch in self.scheme.branches(schema, filters)
        ]
        return reduce(DataFrame.union, branch_dfs).where(
            filters_to_sql(filters, schema)
        )


def filters_to_sql(filters: Sequence[Filter], schema: StructType) -> str:
    """Combine the filters into a single SQL predicate with AND."""
    return _and_sql(
        predicate.sql(schema[predicate.column].dataType) for predicate in filters
    )


def evolve_partitions(
    spark: SparkSession, layouts: Sequence[Layout], schema: StructType, *filters: Filter
) -> DataFrame:
    """Union the rows that match the filters across all layouts, without rewriting any data."""
    return reduce(
        DataFrame.union, [layout.read(spark, schema, *filters) for layout in layouts]
    )


def _literal_sql(value: Any, data_type: DataType, cast: str = "CAST") -> str:
    if isinstance(value, datetime) and isinstance(data_type, TimestampType):
        return f"timestamp_micros({epoch_micros(value)}L)"
    return f"{cast}({'NULL' if value is None else sql_text(str(value))} AS {type_to_sql(data_type)})"


def _equals_any_sql(
    column: str, values: Sequence[Any], to_literal: Callable[[Any], str]
) -> str:
    literals = ", ".join(to_literal(value) for value in values if value is not None)
    in_clause = f"{column} IN ({literals})" if literals else "false"
    return (
        f"{in_clause} OR {column} <=> {to_literal(None)}"
        if None in values
        else in_clause
    )


def _and_sql(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"
