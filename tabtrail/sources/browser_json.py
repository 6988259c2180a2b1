"""Parse visits from browser JSON exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.functions.times import from_epoch_micros
from tabtrail.schemas import VISIT_TEXT_SCHEMA, VISIT_TEXT_FIELDS

HISTORY_KEY = "Browser History"

# Visits are read as strings and parsed individually, so a malformed one can't invalidate its file.
_FILE_SCHEMA = f"array<struct<`{HISTORY_KEY}`: array<string>, end_of_export: string>>"
_JSON_VISIT_SCHEMA = f"time_usec bigint, {VISIT_TEXT_SCHEMA}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_exports(files: DataFrame) -> DataFrame:
    """Add ``readable`` (true if the file is exactly one JSON object) and the ``history`` array."""
    # Spark ignores content after the first JSON value, so wrap the file in an array and check that
    # parsing reaches a final sentinel. The sentinel is the file's hash, which the file can't contain.
    digest = F.md5("content")
    wrapped_json = F.concat(
        F.lit("["), "content", F.lit(',{"end_of_export":"'), digest, F.lit('"}]')
    )
    is_single_object = F.expr("size(parsed) = 2 AND get(parsed, 0) IS NOT NULL")
    is_readable = (
        is_single_object & (F.get("parsed", 1)["end_of_export"] == digest)
    ).eqNullSafe(True)
    return (
        files.withColumn(
            "parsed",
            F.explode(
                F.array(F.from_json(wrapped_json, _FILE_SCHEMA, _STRICT_JSON_OPTIONS))
            ),
        )
        .withColumn("readable", is_readable)
        .withColumn("history", F.when(is_readable, F.get("parsed", 0)[HISTORY_KEY]))
        .drop("parsed")
    )


def typed_visit(element: Column) -> Column:
    """Parse a history array element into a struct; missing and mistyped fields are null."""
    return F.from_json(element, _JSON_VISIT_SCHEMA)


def extract_visits(files: DataFrame) -> DataFrame:
    """Return one row per visit in each readable file, with the file's IDs. Duplicates are kept."""
    return explode_history(parse_exports(files))


def explode_history(parsed_files: DataFrame) -> DataFrame:
    """Explode each ``history`` array into one row per visit, with the file's IDs."""
    visits = parsed_files.select(
        "file_id", "account_id", F.inline(F.transform("history", typed_visit))
    )
    visit_time = from_epoch_micros(F.col("time_usec")).alias("datetime")
    return visits.select("file_id", "account_id", visit_time, *VISIT_TEXT_FIELDS)
