"""Schema evolution: read data written under older schemas without rewriting it.

Every field, at any nesting depth, has a field ID in its metadata. A renamed field keeps its ID and an
added field gets a new one. Stored data is resolved against the current schema by ID, never by name, so
a renamed field keeps its values and a dropped field's values do not reappear if its name is reused.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from tarnflow.datasets import Dataset
from tarnflow.operators.columns import all_not_null, quoted, sql_text, type_to_sql
from tarnflow.operators.history import first_and_last, state_columns

SCHEMA_VERSION = "schema_version"

_FIELD_ID_KEY = "tarnflow.field"

# Maps each type to the types it can be widened to losslessly.
_TYPE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}

Fields = list[StructField]


@dataclass(frozen=True)
class SchemaChange:
    """A change to the field at a dotted `path`, which can traverse structs, array elements and map values."""

    path: str

    def apply(self, schema: StructType) -> StructType:
        return self._inside(schema, self.path.split("."))

    def _inside(self, struct: StructType, path_parts: Sequence[str]) -> StructType:
        if len(path_parts) == 1:
            fields = self._among(list(struct), path_parts[0])
        else:
            parent = self._find(list(struct), path_parts[0])
            updated_type = _transform_nested_struct(
                parent.dataType, lambda inner: self._inside(inner, path_parts[1:])
            )
            if _find_nested_struct(updated_type) is None:
                raise ValueError(f"{self}: {parent.name} has no fields")
            fields = [
                _copy_field(field, data_type=updated_type) if field is parent else field
                for field in struct
            ]
        if not fields or len({field.name.lower() for field in fields}) < len(fields):
            raise ValueError(f"{self} would leave no field, or two of one name")
        return StructType(fields)

    def _find(self, fields: Fields, name: str) -> StructField:
        if matches := [field for field in fields if field.name.lower() == name.lower()]:
            return matches[0]
        raise ValueError(f"{self}: there is no field {name}")

    def _among(self, fields: Fields, name: str) -> Fields:
        raise NotImplementedError


@dataclass(frozen=True)
class AddField(SchemaChange):
    """Append a field of the given DDL type to its parent struct. It is null in all existing rows."""

    data_type: str

    def _among(self, fields: Fields, name: str) -> Fields:
        return [
            *fields,
            *assign_field_ids(StructType.fromDDL(f"{quoted(name)} {self.data_type}")),
        ]


@dataclass(frozen=True)
class DropField(SchemaChange):
    """Drop a field. Its stored values are never read again."""

    def _among(self, fields: Fields, name: str) -> Fields:
        target_field = self._find(fields, name)
        return [field for field in fields if field is not target_field]


@dataclass(frozen=True)
class RenameField(SchemaChange):
    """Rename a field to `name`, preserving its values and position."""

    name: str

    def _among(self, fields: Fields, name: str) -> Fields:
        if "." in self.name:
            raise ValueError(
                f"{self}: give the new name alone, since a field cannot move to another parent"
            )
        target_field = self._find(fields, name)
        return [
            _copy_field(field, name=self.name) if field is target_field else field
            for field in fields
        ]


@dataclass(frozen=True)
class WidenField(SchemaChange):
    """Widen a field to the given DDL type. Only lossless type promotions are allowed."""

    data_type: str

    def _among(self, fields: Fields, name: str) -> Fields:
        target_field = self._find(fields, name)
        old_type = target_field.dataType
        new_type = DataType.fromDDL(self.data_type)
        if isinstance(old_type, DecimalType) and isinstance(new_type, DecimalType):
            is_lossless = (
                new_type.scale >= old_type.scale
                and new_type.precision - new_type.scale
                >= old_type.precision - old_type.scale
            )
        else:
            is_lossless = new_type.simpleString() in _TYPE_PROMOTIONS.get(
                old_type.simpleString(), ()
            )
        if not is_lossless:
            raise ValueError(
                f"{self} could change values of type {old_type.simpleString()}"
            )
        return [
            _copy_field(field, data_type=new_type) if field is target_field else field
            for field in fields
        ]


def assign_field_ids(
    schema: StructType,
    previous_schema: StructType | None = None,
    renames: Mapping[str, str] | None = None,
) -> StructType:
    """Return the schema with field IDs, inherited by name from `previous_schema` or newly generated.

    Args:
        renames: Maps the old dotted path of each renamed field to its new name or path. Renames
            are applied simultaneously, so two fields can swap names.

    Raises:
        ValueError: If a rename does not map an old field to a new field under the same parent.
    """
    pending_renames = {old.lower(): new.lower() for old, new in (renames or {}).items()}

    def assign_ids(
        new_struct: StructType,
        old_struct: StructType | None,
        new_prefix: str,
        old_prefix: str,
    ) -> StructType:
        old_by_name = {
            field.name.lower(): field
            for field in old_struct or []
            if old_prefix + field.name.lower() not in pending_renames
        }
        for field in old_struct or []:
            name = pending_renames.get(
                path := old_prefix + field.name.lower(), ""
            ).removeprefix(new_prefix)
            if name in map(str.lower, new_struct.names):
                old_by_name[name] = field
                del pending_renames[path]
        fields = []
        for field in new_struct:
            old_field = old_by_name.get(
                field.name.lower(),
                StructField("", NullType(), metadata={_FIELD_ID_KEY: uuid4().hex}),
            )
            prefixes = (
                f"{new_prefix}{field.name}.".lower(),
                f"{old_prefix}{old_field.name}.".lower(),
            )
            field_type = _transform_nested_struct(
                field.dataType,
                lambda inner: assign_ids(
                    inner, _find_nested_struct(old_field.dataType), *prefixes
                ),
            )
            fields.append(_copy_field(old_field, field.name, field_type))
        return StructType(fields)

    result = assign_ids(schema.toNullable(), previous_schema, "", "")
    if pending_renames:
        raise ValueError(f"the renames {pending_renames} do not fit the two shapes")
    return result


def find_field_by_id(field: StructField, schema: StructType) -> StructField | None:
    """Return the field in `schema` with the same field ID as `field`, or None."""
    return next(
        (
            other
            for other in schema
            if other.metadata[_FIELD_ID_KEY] == field.metadata[_FIELD_ID_KEY]
        ),
        None,
    )


def build_projection(
    stored_schema: StructType, current_schema: StructType
) -> list[str]:
    """Build SQL expressions that project stored rows onto the current schema. Both schemas must have field IDs."""
    return [
        f"{expr} AS {quoted(name)}"
        for name, expr in _field_expressions(
            "", stored_schema, current_schema, 0
        ).items()
    ]


def evolve_schema(
    dfs: Sequence[DataFrame], schema: StructType, renames: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Union successive schema versions of a table, given oldest first, under the current `schema`.

    A field is preserved as long as every later version has it, under the same name or through a
    rename. Dropped fields are not read, and added fields are null in older rows, even if they reuse
    an earlier name. `schema_version` numbers the versions from 1.

    Args:
        renames: One rename mapping per pair of consecutive versions; see `assign_field_ids`.
    """
    if len(renames) != len(dfs) - 1:
        raise ValueError("give one mapping of renames for each change of shape")
    stored_schemas = [assign_field_ids(dfs[0].schema)]
    for df, version_renames in zip(dfs[1:], renames):
        stored_schemas.append(
            assign_field_ids(df.schema, stored_schemas[-1], version_renames)
        )
    current_schema = assign_field_ids(schema, stored_schemas[-1])
    projected_dfs = [
        df.selectExpr(
            *build_projection(stored_schema, current_schema),
            f"{version} AS {SCHEMA_VERSION}",
        )
        for version, (df, stored_schema) in enumerate(zip(dfs, stored_schemas), 1)
    ]
    return reduce(DataFrame.union, projected_dfs)


def current_state(evolved_df: DataFrame, dataset: Dataset, time_col: str) -> DataFrame:
    """Reduce the output of `evolve_schema` to one row per key. The newer schema version wins timestamp ties."""
    valid_df = evolved_df.where(all_not_null([*dataset.keys, time_col]))
    first_last_df = first_and_last(
        valid_df,
        dataset.keys,
        time_col,
        [SCHEMA_VERSION, *dataset.content, *dataset.fixed],
    )
    return first_last_df.select(
        *state_columns(dataset, time_col),
        F.col("last")[SCHEMA_VERSION].alias(SCHEMA_VERSION),
    )


def _field_expressions(
    prefix: str, stored_schema: StructType, current_schema: StructType, depth: int
) -> dict[str, str]:
    def build_field_expr(field: StructField) -> str:
        if (stored_field := find_field_by_id(field, stored_schema)) is None:
            return f"CAST(NULL AS {type_to_sql(field.dataType)})"
        return _convert_value_sql(
            prefix + quoted(stored_field.name),
            stored_field.dataType,
            field.dataType,
            depth,
        )

    return {field.name: build_field_expr(field) for field in current_schema}


def _convert_value_sql(
    expr: str, stored_type: DataType, current_type: DataType, depth: int
) -> str:
    """Build SQL that converts `expr` from its stored type to the current type.

    Unchanged types pass through as is, so nested column pruning and predicate pushdown still apply.
    """
    item_var = f"_item{depth}"
    match stored_type, current_type:
        case _ if stored_type == current_type:
            return expr
        case StructType(), StructType():
            field_exprs = _field_expressions(
                f"{expr}.", stored_type, current_type, depth
            )
            struct_args = ", ".join(
                f"{sql_text(name)}, {field_expr}"
                for name, field_expr in field_exprs.items()
            )
            return f"if({expr} IS NULL, NULL, named_struct({struct_args}))"
        case ArrayType(), ArrayType():
            item_expr = _convert_value_sql(
                item_var, stored_type.elementType, current_type.elementType, depth + 1
            )
            return f"transform({expr}, {item_var} -> {item_expr})"
        case MapType(), MapType():
            item_expr = _convert_value_sql(
                item_var, stored_type.valueType, current_type.valueType, depth + 1
            )
            expr = f"transform_values({expr}, (_key{depth}, {item_var}) -> {item_expr})"
    return f"CAST({expr} AS {type_to_sql(current_type)})"


def _find_nested_struct(data_type: DataType) -> StructType | None:
    if isinstance(data_type, (ArrayType, MapType)):
        return _find_nested_struct(
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )
    return data_type if isinstance(data_type, StructType) else None


def _transform_nested_struct(
    data_type: DataType, transform: Callable[[StructType], StructType]
) -> DataType:
    """Apply `transform` to a struct type, recursing through any enclosing arrays and map values."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_transform_nested_struct(data_type.elementType, transform))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, _transform_nested_struct(data_type.valueType, transform)
        )
    return transform(data_type) if isinstance(data_type, StructType) else data_type


def _copy_field(
    field: StructField, name: str | None = None, data_type: DataType | None = None
) -> StructField:
    return StructField(
        name or field.name,
        field.dataType if data_type is None else data_type,
        True,
        field.metadata,
    )
