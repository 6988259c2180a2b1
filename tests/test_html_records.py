"""Test regex-based HTML record extraction against a reference HTML parser."""

import re

from tabtrail.plans import parse_exports
from tabtrail.sources.activity_html import VideoMarkup
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.plain_html import parse_records


def test_extracts_text_and_links(spark, data_dir):
    files = read_table_rows(data_dir, "video_exports") + read_table_rows(
        data_dir, "analytics_exports"
    )
    expected = []
    for file_id, _, record in parse_records(files):
        hrefs = [
            link.attributes["href"]
            for link in record.find("a")
            if "href" in link.attributes
        ]
        expected.append((file_id, record.joined("\n"), hrefs))
    actual_df = parse_exports.activity_html_records(spark, data_dir)
    assert_same_rows(actual_df.select("file_id", "text", "hrefs"), expected)


def test_extracts_video_links(spark, data_dir):
    markup, expected = VideoMarkup(), []
    for file_id, _, record in parse_records(read_table_rows(data_dir, "video_exports")):
        links = [
            (a.attributes.get("href", ""), "".join(a.texts()).strip())
            for a in record.find("a")
        ]
        for (url, title), (next_url, next_text) in zip(links, [*links[1:], ("", "")]):
            if url.startswith(markup.watch_prefix):
                channel = (
                    next_text
                    if next_url.startswith(markup.channel_prefix)
                    else "Unknown"
                )
                expected.append((file_id, title, channel, url))
                break
    actual_df = parse_exports.video_history(spark, data_dir)
    assert_same_rows(actual_df.select("file_id", "title", "channel", "url"), expected)


def test_extracts_analytics_cells(spark, data_dir):
    expected = []
    for *ids, record in parse_records(read_table_rows(data_dir, "analytics_exports")):
        headers, cells = (
            record.find("div", f"{kind}-cell") for kind in ("header", "content")
        )
        texts = [cell.joined(" ") for cell in cells]
        hrefs = [a.attributes.get("href") for body in cells[:1] for a in body.find("a")]
        candidates = (
            [
                paragraph.joined("")
                for header in headers
                for paragraph in header.find("p")
            ],
            [
                [*re.findall("q=(http.*?)&", href), href][0]
                for href in hrefs
                if href is not None
            ],
            [
                " ".join(words[-4:])
                for words in map(str.split, texts[:1])
                if len(words) > 3
            ],
            [text for text in texts if "Produits" in text],
        )
        expected.append((*ids, *[next(iter(values), "") for values in candidates]))
    assert_same_rows(parse_exports.analytics_activity(spark, data_dir), expected)
