"""Helpers for comparing Spark results with independent reference results."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tarnflow.queries.inputs import SCHEMAS


def data_dir(scale: str) -> str:
    """Return the directory of the captured tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to keep Python workers out of the plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def stamp(moment: datetime) -> str:
    return moment.replace(tzinfo=None).isoformat()


def responses(
    spark: SparkSession, fetched_at: datetime | None, *payloads: list | str | None
) -> DataFrame:
    """Create a DataFrame of HTTP 200 responses. List payloads are serialized to JSON."""
    bodies = [
        json.dumps(payload) if isinstance(payload, list) else payload
        for payload in payloads
    ]
    rows = [
        (response_id, fetched_at, 200, body) for response_id, body in enumerate(bodies)
    ]
    return create_df(
        spark,
        "response_id bigint, fetched_at timestamp, http_status int, payload string",
        rows,
    )


def make_post(
    user_id: int | None,
    post_id: int | None,
    title: str | None = "t",
    body: str | None = "b",
) -> dict:
    return {"userId": user_id, "id": post_id, "title": title, "body": body}


def corrupt_parquet_files(root: Path, unless: str) -> dict[Path, bytes]:
    """Zero out the Parquet files whose paths do not match the `unless` regex and return their original contents."""
    originals = {
        path: path.read_bytes()
        for path in root.rglob("*.parquet")
        if not re.search(unless, str(path))
    }
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    return originals


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("\n+- == Initial Plan ==")[0]


def assert_no_shuffle_of_stored_rows(df: DataFrame) -> int:
    """Assert that every file scan is bucketed and has no Exchange above it, and return the number of scans."""
    lines = get_final_plan(df).splitlines()
    depths = [re.search(r"[A-Za-z*]", line).start() if line else 0 for line in lines]
    scan_indices = [i for i, line in enumerate(lines) if "FileScan" in line]
    assert any("Exchange" in line for line in lines)
    for scan_index in scan_indices:
        ancestors = [
            lines[i]
            for i in range(scan_index)
            if depths[i] < min(depths[i + 1 : scan_index + 1])
        ]
        assert "Bucketed: true" in lines[scan_index]
        assert not any("Exchange" in line for line in ancestors)
    return len(scan_indices)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return sort_rows(zip(*[column.to_pylist() for column in _as_arrow(result).columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(map(_to_utc, row)) for row in rows), key=_sort_key)


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the columns, types and rows match the DuckDB query, allowing for floating-point rounding."""
    actual = _as_arrow(result)
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_utc(value):
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz else "timestamp_ntz"
    if pa.types.is_list(arrow_type):
        return f"array<{_normalize_type(arrow_type.value_type)}>"
    return str(arrow_type)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted
