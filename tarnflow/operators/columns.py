"""Row-level transformations that add, rename and reorder columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

from tarnflow.datasets import INGESTION_TIME
from tarnflow.functions.clock import (
    format_timestamp,
    to_timestamp_column,
    parse_timestamp,
    utc_date,
)
from tarnflow.settings import WRITERS_PER_FOLDER

DATE_PARTS = ("year", "month", "day")


def add_ingestion_timestamp(df: DataFrame, timestamp: datetime | Column) -> DataFrame:
    """Set the ingestion timestamp column to `timestamp`, overwriting any existing value."""
    return df.withColumn(
        INGESTION_TIME, format_timestamp(to_timestamp_column(timestamp))
    )


def with_parsed_ingestion_time(df: DataFrame, name: str) -> DataFrame:
    """Add the parsed ingestion timestamp as column `name`. Invalid values become null."""
    return evaluate_once(df, name, parse_timestamp(INGESTION_TIME))


def add_date_partitions(df: DataFrame, timestamp: datetime | Column) -> DataFrame:
    """Add UTC year, month and day partition columns as zero-padded strings, matching the directory names."""
    parts = F.split(utc_date(to_timestamp_column(timestamp)).cast("string"), "-")
    return df.withColumns({name: parts[index] for index, name in enumerate(DATE_PARTS)})


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two can swap names. Missing columns are ignored."""
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def add_audit_timestamp(
    df: DataFrame, name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a constant timestamp column, defaulting to the query start time."""
    return df.withColumn(
        name,
        F.current_timestamp() if timestamp is None else to_timestamp_column(timestamp),
    )


def align_to_target(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match the target schema.

    A missing column or a failed cast raises an error instead of silently producing null.
    """
    source_cols = {name.lower() for name in df.columns}
    if missing := [name for name in schema.names if name.lower() not in source_cols]:
        raise ValueError(f"the rows lack the target's columns {missing}")
    return df.to(schema.toNullable())


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression.

    Transformations used by every job are written as SQL strings, which reach the JVM in one call,
    whereas the equivalent tree of Column objects would take dozens.
    """
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    # Escape `$` because Spark applies variable substitution even inside string literals.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def type_to_sql(data_type: DataType) -> str:
    """Return the SQL DDL string for a data type."""
    if isinstance(data_type, AtomicType):
        return data_type.simpleString()
    return StructType([StructField("x", data_type)]).toDDL().removeprefix("x ")


def in_list_sql(value: str, literals: Collection[str]) -> str:
    """Build a SQL `IN` predicate over string literals, or `false` if there are none."""
    return (
        f"({value} IN ({', '.join(map(sql_text, sorted(literals)))}))"
        if literals
        else "false"
    )


def repartition_by_folder(
    df: DataFrame, partition_col: str, *salt_cols: Column | str
) -> DataFrame:
    """Rebalance so that each output partition gets a few well-sized files, salting to split large ones across tasks."""
    salt = F.pmod(F.hash(*salt_cols), F.lit(WRITERS_PER_FOLDER.of(df.sparkSession)))
    return (
        df.withColumn("_salt", salt)
        .hint("rebalance", partition_col, "_salt")
        .drop("_salt")
    )


def all_not_null(column_names: Sequence[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names) or "true"
    )


def extract_struct_fields(
    struct_col: str, field_names: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Return the given struct fields as top-level columns."""
    return [
        F.expr(f"{quoted(struct_col)}.{quoted(name)} AS {quoted(prefix + name)}")
        for name in field_names
    ]


def fields_differ(left_col: str, right_col: str, field_names: Sequence[str]) -> Column:
    """Return a condition that is true when two struct columns differ in any given field, using null-safe equality."""
    all_equal_sql = " AND ".join(
        f"{quoted(left_col)}.{quoted(name)} <=> {quoted(right_col)}.{quoted(name)}"
        for name in field_names
    )
    return F.expr(f"NOT ({all_equal_sql or 'true'})")


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into every filter on it, but does not
    inline the output of a generator.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from a list, never starts a Python worker."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
