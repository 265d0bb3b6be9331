"""Schema drift detection and schema inference for raw JSON feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from tarnflow.datasets import Dataset
from tarnflow.functions import json_text
from tarnflow.functions.clock import utc_date
from tarnflow.operators.json_records import RECORD, explode_json_fields, explode_payload
from tarnflow.sources.captures import LANDED_AT
from tarnflow.sources.responses import filter_valid_responses
from tarnflow.storage.scratch import materialize


def detect_schema_drift(
    lines_df: DataFrame, line_col: str, dataset: Dataset
) -> DataFrame:
    """Return the line count, first and last landing day, and `status` per top-level field and JSON type.

    `status` is 'unknown_field' or 'wrong_type' for values that never reach silver, and 'ok' otherwise.
    """
    fields_df = explode_json_fields(
        lines_df.select(line_col, utc_date(LANDED_AT).alias("day")), line_col
    )
    typed_df = fields_df.withColumns(
        {"field_name": F.col("name"), "json_type": json_text.json_type(F.col("value"))}
    )
    field_stats_df = typed_df.groupBy("field_name", "json_type").agg(
        F.count("*").alias("line_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    status = F.when(
        ~F.col("field_name").isin(dataset.bronze_schema.names), "unknown_field"
    )
    for field in dataset.bronze_schema:
        is_compatible = F.col("json_type").isin("null", *_json_types(field.dataType))
        status = status.when((F.col("field_name") == field.name) & is_compatible, "ok")
    return field_stats_df.withColumn("status", status.otherwise("wrong_type"))


def infer_schema(responses_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for every JSON `path` in the records of valid responses.

    Paths look like `reactions.likes` and `tags[]`. Records are exploded one nesting level at a time.
    Identical objects and arrays are counted first and exploded once, which keeps deeper levels small.
    """
    payloads_df = filter_valid_responses(responses_df).select(
        json_text.prefix_strings(F.col("payload")).alias("payload")
    )
    containers_df = explode_payload(payloads_df, "payload").select(
        F.lit(None).cast("string").alias("path"),
        F.col(RECORD).alias("container"),
        F.lit(1).alias("count"),
    )
    level_dfs = []
    while not level_dfs or not containers_df.isEmpty():
        level_dfs.append(materialize(_explode_containers(containers_df), "json-level"))
        containers_df = level_dfs[-1].where(F.col("container").isNotNull())

    def count_values(*json_types: str) -> Column:
        return F.sum(
            F.when(F.col("json_type").isin(*json_types), F.col("count")).otherwise(0)
        )

    non_null_count = F.sum("count") - count_values("null")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(count_values("integer") == non_null_count, "bigint")
        .when(count_values("integer", "number") == non_null_count, "double")
        .when(count_values("boolean") == non_null_count, "boolean")
        .when(count_values("array") == non_null_count, "array")
        .when(count_values("object") == non_null_count, "struct")
        .otherwise("string")
    )
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .groupBy("path")
        .agg(
            inferred_type.alias("inferred_type"),
            non_null_count.alias("value_count"),
            count_values("null").alias("null_count"),
        )
    )


def _explode_containers(containers_df: DataFrame) -> DataFrame:
    """Explode JSON objects and arrays (with prefixed strings) by one level and count values by path and type."""
    container = F.col("container")
    path = F.col("path")

    def build_child(child_path: Column, value: Column) -> Column:
        return F.struct(child_path.alias("child"), value.alias("value"))

    object_fields = F.transform(
        json_text.deduplicate_entries(json_text.parse_json_map(container)),
        lambda entry: build_child(
            F.concat_ws(".", path, entry["name"]), entry["value"]
        ),
    )
    array_items = F.transform(
        json_text.parse_json_array(container),
        lambda item: build_child(F.concat(path, F.lit("[]")), item),
    )
    children_df = containers_df.select(
        "count",
        F.inline(
            F.when(container.startswith("{"), object_fields).otherwise(array_items)
        ),
    )
    typed_df = children_df.withColumn("json_type", json_text.json_type(F.col("value")))
    nested_value = F.when(F.col("json_type").isin("object", "array"), F.col("value"))
    grouped = typed_df.groupBy(
        F.col("child").alias("path"), "json_type", nested_value.alias("container")
    )
    return grouped.agg(F.sum("count").alias("count"))


def _json_types(data_type: DataType) -> tuple[str, ...]:
    for spark_type, json_types in (
        (IntegralType, ("integer",)),
        (NumericType, ("integer", "number")),
        (BooleanType, ("boolean",)),
        (ArrayType, ("array",)),
        ((StructType, MapType), ("object",)),
    ):
        if isinstance(data_type, spark_type):
            return json_types
    return ("string",)
