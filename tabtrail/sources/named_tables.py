"""Write to catalog tables by name, regardless of their format, location or column order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def insert(
    df: DataFrame,
    table: str,
    overwrite: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append to or overwrite a catalog table. Views over the table remain valid.

    A missing table is created as Parquet. New columns are added to the table schema, and columns
    missing from ``df`` are filled with null. A failed append leaves the table's rows unchanged.
    """
    spark = df.sparkSession
    source_schema = df.schema.toNullable()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({source_schema.toDDL()}) USING parquet"
    )
    spark.catalog.refreshTable(table)
    existing_cols = {name.lower() for name in spark.table(table).columns}
    if new_fields := StructType(
        [field for field in source_schema if field.name.lower() not in existing_cols]
    ):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_fields.toDDL()})")
    aligned_df = df.to(spark.table(table).schema.toNullable())
    aligned_df.write.options(**(options or {})).insertInto(table, overwrite)
