"""Strict JSON handling on top of Spark's parser.

By default, the parser stops after the first value and ignores the rest, so a line with trailing
garbage would be accepted as a record. To detect this, the input is parsed as the first element of
an array whose second element is a *sentinel*. The sentinel is parsed as the second element only if
the input was exactly one value. It is generated randomly for each run, so source data cannot forge it.

Without a schema, the string "2" and the number 2 both parse to the same text. Where the
difference matters, strings are *prefixed* with an apostrophe before parsing.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
SENTINEL_FIELD = StructField(SENTINEL_KEY, BooleanType())
SENTINEL_OBJECT = f'{{"{SENTINEL_KEY}":true}}'

_STRING_MAP_TYPE = MapType(StringType(), StringType())
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def parse_with_sentinel(
    text: Column, value_type: DataType, sentinel: str = SENTINEL_OBJECT
) -> Column:
    """Parse `[text, sentinel]` as an array of `value_type`, returning null on a syntax error."""
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))
    return F.from_json(wrapped, ArrayType(value_type), STRICT_JSON_OPTIONS)


def is_single_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON value of any type."""
    trailing_elements = F.slice(parse_with_sentinel(text, StringType()), 2, 2)
    return trailing_elements.eqNullSafe(F.array(F.lit(SENTINEL_OBJECT)))


def parse_json_array(array_text: Column) -> Column:
    """Parse a JSON array, decoding string elements and returning other elements as compact JSON.

    Fails if the input does not start with a complete array.
    """
    return F.from_json(
        array_text, ArrayType(StringType()), {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"}
    )


def field_names(object_text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, sorted by code point."""
    return F.sort_array(F.array_distinct(F.json_object_keys(object_text)))


def to_json_line(*columns: Column | str) -> Column:
    """Serialize columns as a single-line JSON object, preserving null fields and microsecond precision."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)


def to_variant_schema(data_type: DataType) -> DataType:
    """Replace each leaf type with a variant, which accepts any JSON type, preserving the nesting."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_variant_schema(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), to_variant_schema(data_type.valueType))
    return VariantType()


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a value parsed with a variant schema to `data_type`, returning null on a JSON type mismatch.

    Types are never coerced: neither "2" nor 2.0 is an integer. A mismatched array element makes
    the whole array null, whereas a mismatched object field makes only that field null.
    """
    if isinstance(data_type, StructType):
        fields = [
            strict_cast(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: strict_cast(item, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        typed_items = F.transform(value, lambda item: strict_cast(item, item_type))
        return F.when(
            ~F.exists(value, lambda item: has_type_mismatch(item, item_type)),
            typed_items,
        )
    return F.when(
        _matches_type(F.schema_of_variant(value), data_type), value.try_cast(data_type)
    )


def has_type_mismatch(value: Column, data_type: DataType) -> Column:
    """Check whether a value parsed with a variant schema is present, non-null and not of `data_type`."""
    is_present = value.isNotNull()
    if isinstance(to_variant_schema(data_type), VariantType):
        is_present &= ~F.is_variant_null(value)
    return is_present & strict_cast(value, data_type).isNull()


def _matches_type(variant_type: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return variant_type == "BIGINT"
    if isinstance(data_type, NumericType):
        return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
            "DECIMAL"
        )
    return variant_type == (
        "BOOLEAN" if isinstance(data_type, BooleanType) else "STRING"
    )


def prefix_strings(text: Column) -> Column:
    """Prefix every string in a JSON document, including keys, with an apostrophe."""
    return F.regexp_replace(text, '"' + _STRING_TAIL_PATTERN, "\"'$1")


def _unprefix_strings(prefixed_text: Column) -> Column:
    return F.regexp_replace(prefixed_text, "\"'" + _STRING_TAIL_PATTERN, '"$1')


def parse_json_map(object_text: Column) -> Column:
    """Parse a JSON object into a string map, with values as in `parse_json_array`. Duplicate keys are kept."""
    return F.from_json(object_text, _STRING_MAP_TYPE, STRICT_JSON_OPTIONS)


def try_parse_json_map(object_text: Column) -> Column:
    """Like `parse_json_map`, but for unvalidated input. Returns an array; see `parse_with_sentinel`."""
    return parse_with_sentinel(object_text, _STRING_MAP_TYPE)


def deduplicate_entries(prefixed_map: Column) -> Column:
    """Return the `(name, value)` pairs of a prefixed string map, keeping the last entry for each key."""
    entries = F.map_entries(prefixed_map)
    keys = F.map_keys(prefixed_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    def to_field(entry: Column) -> Column:
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("name"), entry["value"].alias("value"))

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.transform(
        F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        ),
        to_field,
    )


def json_type(prefixed_value: Column) -> Column:
    """Return the JSON type of a prefixed value. 'integer' means a plain integer literal that fits in 64 bits."""
    return (
        F.when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith("'"), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .when(prefixed_value.contains("."), "number")
        .when(prefixed_value.try_cast("bigint").isNotNull(), "integer")
        .otherwise("number")
    )


def set_json_field(object_text: Column, name: str, value: Column) -> Column:
    """Set a top-level string field in a compact JSON object, replacing any existing field of that name.

    `name` and `value` must not require escaping. The object is parsed only if it already
    contains the key, so the common case is a string concatenation.
    """
    key_prefix = f'"{name}":'
    base_object = F.when(
        object_text.contains(key_prefix), _drop_json_field(object_text, name)
    )
    base_object = base_object.otherwise(object_text)

    def append_field(text: Column) -> Column:
        unclosed = F.substr(text, F.lit(1), F.length(text) - 1)
        head = F.when(text == "{}", "{").otherwise(F.concat(unclosed, F.lit(",")))
        return F.concat(head, F.lit(key_prefix + '"'), value, F.lit('"}'))

    return F.transform(F.array(base_object), append_field)[0]


def _drop_json_field(object_text: Column, name: str) -> Column:
    def quote(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        value_json = F.when(value.startswith("'"), quote(value)).otherwise(value)
        return F.concat(
            quote(entry["key"]), F.lit(":"), F.coalesce(value_json, F.lit("null"))
        )

    entries = F.map_entries(parse_json_map(prefix_strings(object_text)))
    remaining_fields = F.transform(
        F.filter(entries, lambda entry: entry["key"] != f"'{name}"), serialize_entry
    )
    return _unprefix_strings(
        F.concat(F.lit("{"), F.array_join(remaining_fields, ","), F.lit("}"))
    )
