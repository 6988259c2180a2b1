"""Test phone usage from two overlapping synthetic exports against hand-computed results."""

from datetime import datetime

from tabtrail.reports.phone import extract_phone_usage, summarize_phone_usage
from tests.support.compare import assert_same_rows


def make_record_html(
    header: str, local_time: str, url: str = "", product: str = "Téléphone"
) -> str:
    return (
        f'<div class="outer-cell"><div class="header-cell"><p>{header}</p></div>'
        f'<div class="content-cell"><a href="{url}">Lien</a>31 janv. 2025, {local_time} CET</div>'
        f'<div class="content-cell">Produits : {product}</div></div>'
    )


def test_usage_is_deduplicated_and_other_apps_extend_sessions(spark):
    earlier_records = [
        make_record_html("Chat", "07:59:59"),
        make_record_html("Chat", "07:59:59", "https://chat.test/"),
        make_record_html("", "08:18:00", product="T&eacute;l&eacute;phone"),
        make_record_html("Chat", "08:37:59"),
    ]
    later_records = [
        make_record_html("Chat", "08:45:00", product="téléphone"),
        make_record_html("Chat", "08:57:00"),
        make_record_html("Chat", "undated"),
    ]
    exports_df = spark.createDataFrame(
        [
            (1, 7, "".join(earlier_records)),
            (2, 7, "".join(earlier_records + later_records)),
        ],
        "file_id long, account_id long, content string",
    )
    assert_same_rows(
        summarize_phone_usage(extract_phone_usage(exports_df)),
        [
            (7, "Chat", 4, 1, 2, 2, datetime(2025, 1, 31, 7, 57)),
            (7, "", 1, 1, 1, 0, datetime(2025, 1, 31, 7, 18)),
        ],
    )
