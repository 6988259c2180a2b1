"""Full and incremental loads of parsed visits into the history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.text import empty_to_null
from tabtrail.functions.urls import site_domain
from tabtrail.operators.checks import ColumnChecks, enforce_checks
from tabtrail.operators.joins import lookup_join, prefilter_by_keys, null_safe_anti_join
from tabtrail.operators.ordering import with_global_row_number
from tabtrail.plans.fact import FACT_TABLE, fact_model
from tabtrail.schemas import VISIT_FIELDS, VISIT_IDENTITY, VISIT_TEXT_FIELDS
from tabtrail.sources.browser_json import extract_visits
from tabtrail.sources.history_csv import (
    get_bad_records,
    parse_csv_visits,
    read_csv_visits,
)
from tabtrail.sources.json_ranges import read_exported_visits
from tabtrail.sources.scratch import stage, temporary_stages
from tabtrail.sources.warehouse import Sandbox, Warehouse, read_table

REJECTED_TABLE = "history_csv_rejected"


def to_history_rows(
    visits: DataFrame, last_id: int = 0, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add a domain and consecutive IDs starting at ``last_id + 1`` to staged visits.

    IDs are assigned in order of the visit fields, time first, so they don't depend on how visits
    were split across files. If duplicates are possible, ``tie_breakers`` must distinguish them.
    """
    numbered = with_global_row_number(
        visits, [*VISIT_FIELDS, "account_id", *tie_breakers], "number"
    )
    return numbered.select(
        (F.col("number") + last_id).alias("id"),
        *VISIT_IDENTITY,
        site_domain(F.col("url")).alias("domain"),
    )


@temporary_stages()
def load_csv_folder(warehouse: Warehouse, csv_folder: str) -> DataFrame:
    """Overwrite the history table with valid CSV records and quarantine the invalid ones."""
    records = stage(read_csv_visits(warehouse.spark, csv_folder))
    warehouse.replace(REJECTED_TABLE, get_bad_records(records))
    valid_records = records.filter(F.isnull("problem"))
    return warehouse.replace(
        "raw_history",
        to_history_rows(valid_records, tie_breakers=["file_id", "record_no"]),
    )


@temporary_stages()
def load_export_folder(warehouse: Warehouse, export_folder: str) -> DataFrame:
    """Rebuild and validate the history and fact tables from JSON exports; return the fact table.

    Visits are deduplicated across files and sessionized per account.
    """
    visits = read_exported_visits(warehouse.spark, export_folder)
    visits = visits.withColumns(
        {name: empty_to_null(F.col(name)) for name in VISIT_TEXT_FIELDS}
    )
    distinct_visits = stage(visits.select(*VISIT_IDENTITY).distinct())
    history = warehouse.replace("raw_history", to_history_rows(distinct_visits))
    fact = warehouse.replace(FACT_TABLE, fact_model(history, ["account_id"]))
    enforce_checks(
        [
            ColumnChecks("raw_history", "id"),
            ColumnChecks(FACT_TABLE, "id", parent=("raw_history", "id")),
        ],
        {"raw_history": history, FACT_TABLE: fact},
    )
    return fact


@temporary_stages()
def append_new_visits(warehouse: Warehouse, files: DataFrame | str) -> int:
    """Append visits from JSON exports that are not yet in the history; return the previous max ID.

    ``files`` is a DataFrame of uploads or a folder path. New visits are identified by comparing
    against the history table itself, so the job is idempotent and safe to rerun at any point.
    """
    history = warehouse.read_or_empty("raw_history")
    is_folder = isinstance(files, str)
    visits = (
        read_exported_visits(warehouse.spark, files)
        if is_folder
        else extract_visits(files)
    )
    incoming = stage(visits.select(*VISIT_IDENTITY).distinct())
    account_history = prefilter_by_keys(
        history, incoming, ["account_id"], incoming.count()
    )
    # Prefilter the history on a 64-bit hash before comparing all identity columns.
    fingerprint = F.xxhash64(*VISIT_IDENTITY).alias("fingerprint")
    candidate_matches = lookup_join(
        account_history.select(*VISIT_IDENTITY, fingerprint),
        incoming.select(fingerprint),
        ["fingerprint"],
        "left_semi",
    )
    new_visits = stage(
        null_safe_anti_join(incoming, candidate_matches.distinct(), VISIT_IDENTITY)
    )
    last_id = history.agg(F.zeroifnull(F.max("id"))).first()[0]
    warehouse.append("raw_history", to_history_rows(new_visits, last_id))
    _validate_ids(warehouse.read("raw_history"))
    return last_id


def history_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping browser exports into the history and return the appended visits."""
    warehouse = Sandbox(spark, data_dir)
    append_new_visits(warehouse, warehouse.read("browser_exports"))
    return warehouse.written("raw_history")


def history_csv_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded CSV records that a load would reject, with the rejection reason."""
    return get_bad_records(
        parse_csv_visits(read_table(spark, data_dir, "history_csv_files"))
    )


def _validate_ids(history: DataFrame) -> None:
    """Check that IDs are unique and non-null using bitmap aggregation.

    The IDs themselves are shuffled only when needed to report a failure.
    """
    id_bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("id"))
    buckets = history.groupBy(F.bitmap_bucket_number("id")).agg(
        (F.count("*") - F.bitmap_count(id_bitmap)).alias("surplus")
    )
    if not buckets.filter("surplus != 0").isEmpty():
        enforce_checks([ColumnChecks("raw_history", "id")], {"raw_history": history})
