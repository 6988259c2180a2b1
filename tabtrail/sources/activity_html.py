"""Parse HTML activity exports: video watches, and site and phone analytics.

The ``with_`` functions add every supported field. Select only the columns you need, and Spark's
column pruning skips the regexes for the rest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.functions import french_dates, html
from tabtrail.functions.text import first_match, null_to_empty, words
from tabtrail.operators.layout import filter_without_pushdown, repartition_by_hash

WATCHED = "Watched"
SEARCHED = "Searched"
UNKNOWN = "Unknown"

# The target URL of a redirect link, and the heading of a record's product cell.
_REDIRECT_TARGET_PATTERN = r"(?d)q=(http.*?)&"
_PRODUCT_LABEL = "Produits"


@dataclass(frozen=True)
class VideoMarkup:
    """URL prefixes, phrases and date format used in a video site's export.

    The default ``date_time_pattern`` matches only summer 2025 and unabbreviated months, consistent
    with the existing CSV format. :func:`with_record_time` parses all dates.
    """

    watch_prefix: str = "https://www.tube.example/watch?v="
    channel_prefix: str = "https://www.tube.example/channel/"
    watched_phrase: str = "Vous avez regardé"
    searched_phrase: str = "Vous avez recherché"
    date_time_pattern: str = r"(\d{1,2} \w+ 2025), (\d{2}:\d{2}:\d{2}) CEST"

    @classmethod
    def of_site(cls, site_url: str) -> "VideoMarkup":
        """Return the default markup with URL prefixes based on ``site_url``."""
        base_url = site_url.rstrip("/")
        return cls(
            watch_prefix=f"{base_url}/watch?v=", channel_prefix=f"{base_url}/channel/"
        )


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per record with the file's IDs, a 1-based ``record_no`` and inner ``html``.

    Parsing a record costs far more than shuffling it, so records are repartitioned across all
    tasks to keep one large export from causing a straggler.
    """
    fragment = F.posexplode(html.split_at_divs(F.col("content"), "outer-cell")).alias(
        "index", "piece"
    )
    id_cols = files.drop("content").columns
    return repartition_by_hash(
        files.select(*id_cols, fragment), "file_id", "index", "piece"
    ).select(
        *id_cols,
        (F.col("index") + 1).cast("bigint").alias("record_no"),
        html.truncate_at_div_end(F.col("piece")).alias("html"),
    )


def with_text_and_links(records: DataFrame) -> DataFrame:
    """Add ``text``, one line per text node, and ``hrefs``, the targets of the record's links."""
    record_html = F.col("html")
    return records.withColumns(
        {
            "text": html.join_text_nodes(record_html, "\n"),
            "hrefs": F.array_compact(html.extract_anchors(record_html)["href"]),
        }
    )


def with_record_time(records: DataFrame) -> DataFrame:
    """Add ``zone``, the record's time zone, and ``activity_at``, its timestamp in UTC."""
    body_text = html.join_text_nodes(F.get(_content_cells(), 0), " ")
    time_fields = F.col("time_fields")
    return (
        records.withColumn(
            "time_fields", french_dates.extract_last_timestamp_fields(body_text)
        )
        .withColumns(
            {
                "zone": french_dates.get_timezone(time_fields),
                "activity_at": french_dates.to_utc_time(time_fields),
            }
        )
        .drop("time_fields")
    )


def with_video_fields(
    records: DataFrame, markup: VideoMarkup = VideoMarkup()
) -> DataFrame:
    """Add ``date_text``, ``time_text``, ``action``, ``title``, ``channel`` and ``url``.

    ``url`` is the watch link, or null if there is none. The channel comes from the next link.
    """
    is_watch = F.transform(
        "links", lambda link: link["href"].startswith(markup.watch_prefix)
    )
    parsed_records = records.withColumns(
        {
            "links": html.extract_anchors(F.col("html")),
            "lines": html.join_text_nodes(F.col("html"), "\n"),
        }
    ).withColumn("watch_no", F.array_position(is_watch, True).cast("int"))

    watch_link = F.get("links", F.col("watch_no") - 1)
    next_link = F.get("links", "watch_no")
    is_channel = next_link["href"].startswith(markup.channel_prefix)
    lines = F.col("lines")
    date_time_pattern = f"(?U){markup.date_time_pattern}"
    return parsed_records.withColumns(
        {
            "date_text": F.regexp_extract(lines, date_time_pattern, 1),
            "time_text": F.regexp_extract(lines, date_time_pattern, 2),
            "action": F.when(lines.contains(markup.watched_phrase), WATCHED)
            .when(lines.contains(markup.searched_phrase), SEARCHED)
            .otherwise(UNKNOWN),
            "title": html.extract_text(watch_link["html"]),
            "channel": F.when(
                is_channel, html.extract_text(next_link["html"])
            ).otherwise(UNKNOWN),
            "url": watch_link["href"],
        }
    ).drop("links", "lines", "watch_no")


def with_analytics_fields(records: DataFrame) -> DataFrame:
    """Add ``header``, ``url``, ``datetime_text`` and ``product``, each empty when missing.

    ``url`` is the first link in the first cell, or its target if the link is a redirect, and
    ``datetime_text`` is that cell's last four words.
    """
    body = F.get("cells", 0)
    parsed_records = records.withColumn("cells", _content_cells()).withColumns(
        {
            "href": F.get(F.array_compact(html.extract_anchors(body)["href"]), 0),
            "words": words(html.join_text_nodes(body, " ")),
        }
    )
    headers = F.transform(
        html.extract_divs(F.col("html"), "header-cell"), html.first_paragraph
    )
    product_cells = F.filter(
        "cells", lambda cell: html.extract_text(cell).contains(_PRODUCT_LABEL)
    )
    fields = {
        "header": html.join_text_nodes(F.get(F.array_compact(headers), 0), ""),
        "url": F.coalesce(first_match(F.col("href"), _REDIRECT_TARGET_PATTERN), "href"),
        "datetime_text": F.when(
            F.size("words") >= 4, F.array_join(F.slice("words", -4, 4), " ")
        ),
        "product": html.join_text_nodes(F.get(product_cells, 0), " "),
    }
    non_null_fields = {name: null_to_empty(value) for name, value in fields.items()}
    return parsed_records.withColumns(non_null_fields).drop("cells", "href", "words")


def extract_video_watches(
    files: DataFrame, markup: VideoMarkup = VideoMarkup()
) -> DataFrame:
    """Return the account, time, URL and channel of each timestamped watch, keeping duplicates."""
    records = with_record_time(with_video_fields(split_records(files), markup)).select(
        "account_id",
        F.col("activity_at").alias("watched_at"),
        "url",
        "channel",
        "action",
    )
    is_watch = (
        (F.col("action") == WATCHED) & F.isnotnull("url") & F.isnotnull("watched_at")
    )
    return filter_without_pushdown(records, is_watch).drop("action")


def extract_dated_links(records: DataFrame) -> DataFrame:
    """Return ``account_id``, ``activity_at`` and ``url`` for records with a timestamp and a link."""
    links = with_record_time(records).select("account_id", "activity_at", "url")
    return filter_without_pushdown(
        links, F.isnotnull("activity_at") & (F.col("url") != "")
    )


def _content_cells() -> Column:
    return html.extract_divs(F.col("html"), "content-cell")
