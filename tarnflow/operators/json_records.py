"""Parse JSON text into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tarnflow.functions import json_text
from tarnflow.operators.columns import evaluate_once

RECORD = "record"


def explode_payload(
    df: DataFrame, payload_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode a column of JSON arrays into one row per element, as compact JSON text in `record`.

    No schema is applied: unknown, nested and null fields are preserved, and 5.0 stays distinct
    from 5. With `keep_empty`, a row with no elements is kept with a null record. A malformed
    payload fails the query, so pass responses through `filter_valid_responses` first.
    """
    explode = F.explode_outer if keep_empty else F.explode
    return df.select(
        "*", explode(json_text.parse_json_array(F.col(payload_col))).alias(RECORD)
    ).drop(payload_col)


def with_permissive_record(
    df: DataFrame, json_col: str, permissive_schema: StructType
) -> DataFrame:
    """Parse `json_col` into `record` with a permissive schema; null unless it is exactly one JSON object."""
    schema_with_sentinel = StructType([*permissive_schema, json_text.SENTINEL_FIELD])
    parsed_df = evaluate_once(
        df, RECORD, json_text.parse_with_sentinel(F.col(json_col), schema_with_sentinel)
    )
    return parsed_df.withColumn(RECORD, _extract_single_object(F.col(RECORD)))


def parse_records(
    df: DataFrame, json_col: str, schema: StructType, strict_text: bool = False
) -> DataFrame:
    """Replace a column of JSON lines with the schema's columns. Malformed input never fails the query.

    A line that is not exactly one object yields null for every field. A type mismatch nulls only
    the affected field, except that string columns accept the JSON text of any value unless
    `strict_text` is set. Field names are case-sensitive, the last occurrence of a duplicate name
    wins, and unknown fields are ignored.
    """
    permissive_schema = StructType()
    parsed_cols = []
    for field in schema:
        value = F.col(RECORD)[field.name]
        if isinstance(field.dataType, StringType) and not strict_text:
            permissive_schema.add(field.name, field.dataType)
        else:
            permissive_schema.add(
                field.name, json_text.to_variant_schema(field.dataType)
            )
            value = json_text.strict_cast(value, field.dataType)
        parsed_cols.append(value.alias(field.name))
    passthrough_cols = [name for name in df.columns if name != json_col]
    return with_permissive_record(df, json_col, permissive_schema).select(
        *parsed_cols, *passthrough_cols
    )


def explode_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Explode a column of JSON lines into one `name` and `value` row per top-level field.

    String values carry the marker added by `json_text.prefix_strings`. Lines that are not exactly
    one object produce no rows.
    """
    parsed_df = evaluate_once(
        df,
        RECORD,
        json_text.try_parse_json_map(json_text.prefix_strings(F.col(json_col))),
    )
    entries = json_text.deduplicate_entries(_extract_single_object(F.col(RECORD)))
    return parsed_df.select("*", F.inline(entries)).drop(json_col, RECORD)


def _extract_single_object(objects: Column) -> Column:
    return F.when(
        (F.size(objects) == 2) & F.get(objects, 1)[json_text.SENTINEL_KEY].isNotNull(),
        F.get(objects, 0),
    )
