"""Read and write standard CSV: UTF-8, a header row, doubled quotes and no whitespace trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabtrail.sources.paths import require_only_output

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`overwrite_csv`. Empty strings and nulls are both read as null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, charToEscapeQuoteEscaping='"')


def overwrite_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite any previous output with one CSV file per task, and return the rows read back."""
    require_only_output(df.sparkSession, folder, "part-")
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)
    return read_csv(df.sparkSession, folder, df.schema)
