"""Helpers for reading corpus tables, deriving row keys and adding result columns."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join, unique_column_name

ROW_KEY = ("row_id", "row_digest")

_SMALL_TABLE_BYTES_PER_CORE = 32 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use all cores.

    Other tables are returned unchanged, since shuffling their text would cost more than it saves.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        and len(rows.inputFiles()) < num_cores
    ):
        return rows.repartition(num_cores)
    return rows


def prepare_for_python_udf(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 2 MB if unset, then apply :func:`repartition_if_small`.

    The default limit is 64 MB. The JVM and the Python worker each hold several copies of a batch
    and retain that memory for the executor's lifetime, which adds up in jobs with many stages.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    return repartition_if_small(docs)


def to_valid_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the column's UTF-8 bytes exactly as stored, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> list[Column]:
    """Return the two non-null ``ROW_KEY`` columns that identify a row by its id and text.

    Unlike generated row numbers, the key is deterministic across scans.
    """
    doc_id = F.col("doc_id").cast("long")
    key_cols = F.coalesce(doc_id, F.lit(0)), F.xxhash64(
        doc_id.isNull(), F.col("text").cast("string")
    )
    return [col.alias(name) for col, name in zip(key_cols, ROW_KEY)]


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add :func:`row_key` columns under unique names, and return the DataFrame and those names."""
    key_names = [unique_column_name(docs, name) for name in ROW_KEY]
    return docs.withColumns(dict(zip(key_names, row_key()))), key_names


def join_on_row_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per ``ROW_KEY``, onto ``docs``."""
    value_cols = [name for name in results_df.columns if name not in ROW_KEY]
    keyed_df, join_keys = with_row_key(docs.drop(*value_cols))
    results_df = results_df.withColumnsRenamed(dict(zip(ROW_KEY, join_keys)))
    return lookup_join(keyed_df, results_df, join_keys, "left").drop(*join_keys)


def with_fields(
    rows: DataFrame, result: Column, fields: Sequence[str] | None = None
) -> DataFrame:
    """Expand a struct's fields into top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(rows, "result")
    rows = rows.withColumn(temp_col, result)
    fields = fields or rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
