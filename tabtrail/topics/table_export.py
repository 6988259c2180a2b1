"""Export the topic tables as one table per site, for tools that expect that layout."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import get_shuffle_partitions
from tabtrail.sources.paths import require_only_output
from tabtrail.sources.scratch import new_scratch_path
from tabtrail.sources.warehouse import Warehouse

# Maps each source table to the suffix of its per-site table names.
TABLE_SUFFIXES = {
    "discovered_topics": "DISCOVERED_TOPICS_IN_HISTORY",
    "refined_topics": "REFINED_TOPICS",
    "url_topics": "CLASSIFICATION_HISTORY_TABLE",
}

_EXPORT_FIELDS = ("subject", "detail", "first_list", "second_list")
_TOPIC_FIELDS = ("topic_name", "description", "example_domains", "example_titles")
_LABEL_FIELDS = ("url", "title", "topics", "CAST(NULL AS array<string>)")
_STORED_SCHEMA = (
    "table_name string, domain string, name_shared boolean, "
    "subject string, detail string, first_list string, second_list string"
)


def site_table_name(domain: Column, suffix: str) -> Column:
    """``m.social.example`` gives ``M_SOCIAL_<suffix>``, and so does ``m.social.test``."""
    stem = F.translate(F.regexp_replace(domain, r"\.[^.]*\z", ""), ".", "_")
    return F.concat(
        F.upper(F.when(stem != "", stem).otherwise(domain)), F.lit(f"_{suffix}")
    )


def export_site_tables(
    warehouse: Warehouse, export_dir: str, suffixes: Mapping[str, str] = TABLE_SUFFIXES
) -> None:
    """Overwrite the export with one partition per site and table, serializing arrays as JSON."""
    require_only_output(warehouse.spark, export_dir, "site_table=")
    tables = [
        _build_export_rows(warehouse, table, suffix)
        for table, suffix in suffixes.items()
    ]
    df = reduce(DataFrame.unionByName, tables)
    collision_flags = df.groupBy("table_name").agg(
        (F.count_distinct("domain") > 1).alias("name_shared")
    )
    (
        lookup_join(df, collision_flags, ["table_name"], "inner")
        .withColumn("site_table", _subfolder_name(F.col("table_name"), F.col("domain")))
        # Range partitioning keeps a small table in one file and spreads a large one across tasks.
        .repartitionByRange(get_shuffle_partitions(df), "site_table", "row_hash")
        .drop("row_hash")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("site_table")
        .parquet(export_dir)
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported rows under ``export_dir``, parsing the JSON columns back into arrays."""
    df = spark.read.schema(_STORED_SCHEMA).parquet(export_dir).drop("site_table")
    return df.withColumns(
        {name: F.from_json(name, "array<string>") for name in _EXPORT_FIELDS[2:]}
    )


def read_site_table(
    spark: SparkSession, export_dir: str, domain: str, suffix: str
) -> DataFrame:
    """Read one exported table for a site without scanning any other site's files."""
    domain_col = F.lit(domain)
    partition_value = _subfolder_name(site_table_name(domain_col, suffix), domain_col)
    return read_export(
        spark,
        f"{export_dir}/site_table={spark.range(1).select(partition_value).first()[0]}",
    )


def topic_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each site's topics and labels under per-site table names, and read them back."""
    export_dir = new_scratch_path(spark, "site-tables")
    export_site_tables(Warehouse(spark, data_dir), export_dir)
    return read_export(spark, export_dir)


def _build_export_rows(warehouse: Warehouse, table: str, suffix: str) -> DataFrame:
    source_fields = _LABEL_FIELDS if table == "url_topics" else _TOPIC_FIELDS
    df = (
        warehouse.read_or_empty(table)
        .selectExpr("domain", *source_fields)
        .toDF("domain", *_EXPORT_FIELDS)
    )
    return df.withColumns(
        {
            **{
                name: F.to_json(F.coalesce(name, F.array()))
                for name in _EXPORT_FIELDS[2:]
            },
            "table_name": site_table_name(F.col("domain"), suffix),
            "row_hash": F.xxhash64("subject", "detail", F.spark_partition_id()),
        }
    )


def _subfolder_name(table_name: Column, domain: Column) -> Column:
    """Build a filesystem-safe name, with a domain hash to resolve table name collisions."""
    sanitized_name = F.right(F.regexp_replace(table_name, r"\W", "_"), F.lit(160))
    return F.concat(sanitized_name, F.lit("-"), F.md5(domain))
