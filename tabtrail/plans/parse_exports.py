"""Parsing of export files into flat CSV files and DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.text import null_to_empty
from tabtrail.operators.layout import filter_without_pushdown
from tabtrail.sources import activity_html
from tabtrail.sources.activity_html import VideoMarkup
from tabtrail.sources.browser_json import extract_visits
from tabtrail.sources.csv_files import overwrite_csv
from tabtrail.sources.export_folder import read_activity_pages
from tabtrail.sources.json_ranges import read_exported_visits
from tabtrail.sources.scratch import temporary_stages
from tabtrail.sources.warehouse import read_table

# Column name -> CSV header, for the two activity CSV formats.
VIDEO_HEADERS = {
    "date_text": "Date",
    "time_text": "Time",
    "action": "Action",
    "title": "Title",
    "channel": "Channel",
    "url": "URL",
}
ANALYTICS_HEADERS = {
    "header": "Header",
    "url": "URL",
    "datetime_text": "Datetime",
    "product": "Product",
}

_FILE_ID_COLUMNS = ("file_id", "account_id")
_RECORD_ID_COLUMNS = ("source", "file_id", "record_no", "account_id")


def parse_video_rows(
    files: DataFrame, markup: VideoMarkup = VideoMarkup()
) -> DataFrame:
    """Parse watch history into one row per record that links to a video."""
    records = activity_html.with_video_fields(
        activity_html.split_records(files), markup
    )
    return filter_without_pushdown(
        records.select(*_FILE_ID_COLUMNS, *VIDEO_HEADERS), F.isnotnull("url")
    )


def parse_analytics_rows(files: DataFrame) -> DataFrame:
    """Parse site and phone activity into one row per record, including incomplete records."""
    records = activity_html.with_analytics_fields(activity_html.split_records(files))
    return records.select(*_FILE_ID_COLUMNS, *ANALYTICS_HEADERS)


@temporary_stages()
def browser_folder_to_csv(
    spark: SparkSession, export_folder: str, csv_folder: str
) -> DataFrame:
    """Write the visits in JSON exports as CSV, skipping unreadable files."""
    return overwrite_csv(read_exported_visits(spark, export_folder), csv_folder)


def video_folder_to_csv(
    spark: SparkSession,
    export_folder: str,
    csv_folder: str,
    markup: VideoMarkup = VideoMarkup(),
) -> DataFrame:
    """Write the watch history in HTML exports as CSV."""
    df = parse_video_rows(read_activity_pages(spark, export_folder), markup)
    return _replace_activity_csv(df, VIDEO_HEADERS, csv_folder)


def analytics_folder_to_csv(
    spark: SparkSession, export_folder: str, csv_folder: str
) -> DataFrame:
    """Write the site and phone activity in HTML exports as CSV."""
    df = parse_analytics_rows(read_activity_pages(spark, export_folder))
    return _replace_activity_csv(df, ANALYTICS_HEADERS, csv_folder)


def browser_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded browser exports into typed visits, with no intermediate CSV."""
    return extract_visits(read_table(spark, data_dir, "browser_exports"))


def video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse watch history from uploaded video exports, with no intermediate CSV."""
    return parse_video_rows(read_table(spark, data_dir, "video_exports"))


def analytics_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse activity from uploaded analytics exports, with no intermediate CSV."""
    return parse_analytics_rows(read_table(spark, data_dir, "analytics_exports"))


def activity_html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text and links from every video and analytics HTML record."""
    records = activity_html.with_text_and_links(_load_all_records(spark, data_dir))
    return records.select(*_RECORD_ID_COLUMNS, "text", "hrefs")


def activity_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the French-locale date of every video and analytics record into a UTC timestamp."""
    records = activity_html.with_record_time(_load_all_records(spark, data_dir))
    return records.select(*_RECORD_ID_COLUMNS, "zone", "activity_at")


def _load_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    video, analytics = (
        read_table(spark, data_dir, f"{source}_exports").withColumn(
            "source", F.lit(source)
        )
        for source in ("video", "analytics")
    )
    return activity_html.split_records(video.unionByName(analytics))


def _replace_activity_csv(
    df: DataFrame, headers: Mapping[str, str], csv_folder: str
) -> DataFrame:
    csv_df = overwrite_csv(df.withColumnsRenamed(dict(headers)), csv_folder)
    columns = [
        null_to_empty(F.col(header)).alias(name) for name, header in headers.items()
    ]
    return csv_df.select(*_FILE_ID_COLUMNS, *columns)
