"""Generate a data dictionary for the tables in a database."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tarnflow.operators.columns import empty_dataframe, quoted
from tarnflow.storage import catalog


def data_dictionary(
    spark: SparkSession, database: str, property_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per column of each table listed in the catalog, with exact statistics.

    Args:
        property_columns: Maps each additional output column to the table property it reports.
    """
    table_names = catalog.list_public_tables(spark, database)
    if not table_names:
        property_ddl = "".join(
            f"{quoted(column)} string, " for column in property_columns
        )
        metadata_ddl = f"table_name string, column_name string, position int, data_type string, {property_ddl}"
        return empty_dataframe(
            spark,
            StructType.fromDDL(
                f"{metadata_ddl}row_count long, null_count long, distinct_count long"
            ),
        )
    return reduce(
        DataFrame.unionByName,
        [
            _profile_table(spark, database, name, property_columns)
            for name in table_names
        ],
    )


def _profile_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    property_columns: Mapping[str, str],
) -> DataFrame:
    df = catalog.read_table(spark, f"{database}.{table_name}")
    table_properties = catalog.get_table_properties(spark, f"{database}.{table_name}")

    def profile_column(position: int, field: StructField) -> Column:
        column = F.col(quoted(field.name))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            *(
                F.lit(table_properties.get(key)).cast("string").alias(output_col)
                for output_col, key in property_columns.items()
            ),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )

    column_profiles = [
        profile_column(position, field) for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )
