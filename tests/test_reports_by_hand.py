"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from tabtrail.plans import staging, unified_timeline
from tabtrail.reports import coverage, habits, navigation, sessions, time_spent, videos
from tabtrail.topics import taxonomy
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows

FIRST_VIDEO, SECOND_VIDEO = (f"https://www.tube.example/watch?v={n}" for n in (1, 2))


def make_timestamp(time: str, day: str = "01-31") -> datetime:
    """Return a timestamp on the given day (MM-DD) of 2025, defaulting to Friday, 31 January."""
    return datetime.fromisoformat(f"2025-{day} {time}")


def make_watch_html(
    url: str, channel: str, local_time: str, action: str = "Vous avez regardé"
) -> str:
    return (
        f'<div class="outer-cell"><div class="content-cell">{action} <a href="{url}">Video</a>'
        f'<a href="https://www.tube.example/channel/c">{channel}</a>'
        f"31 janv. 2025, {local_time} CET</div></div>"
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write test tables for one account with three sessions and return their directory.

    Visits in the first session have dwell times of 30, 60, 1,109 and 0 seconds.
    """
    path = tmp_path_factory.mktemp("by-hand")
    visits = [
        (1, make_timestamp("11:59:00.9"), "a", "a/feed/1", "phone"),
        (2, make_timestamp("11:59:30.1"), "a", "a/feed/2", "laptop"),
        (3, make_timestamp("12:00:30"), "b", FIRST_VIDEO, ""),
        (4, make_timestamp("12:18:59"), None, None, "phone"),
        (5, make_timestamp("12:38:00"), "a", "a/feed/1", "laptop"),
        (6, make_timestamp("06:00:00", "02-02"), "a", "a/page", "phone"),
        (7, None, "a", "a/feed/1", "phone"),
    ]
    labels = [
        ("a/feed/1", ["Chess", "Scrolling"]),
        ("a/feed/1", ["Chess", None]),
        ("a/feed/2", [" chess", "Other", "Made Up", "Chess"]),
    ]
    watches = [
        make_watch_html(FIRST_VIDEO, "Kitchen", "13:00:30"),
        make_watch_html(FIRST_VIDEO, "Kitchen", "13:00:30"),
        make_watch_html(SECOND_VIDEO, "Kitchen", "13:19:59"),
        make_watch_html(FIRST_VIDEO, "Garage", "14:00:00"),
        make_watch_html(SECOND_VIDEO, "Garage", "14:01:00", action="Vous avez aimé"),
    ]
    columns = ("id", "datetime", "domain", "url", "client_id")
    tables = {
        "raw_history": [
            {"account_id": 1, **dict(zip(columns, visit))} for visit in visits
        ],
        "site_settings": [{"domain": "a", "scrolling_urls": " /feed/ ,"}],
        "url_topics": [
            {"domain": "a", "url": url, "topics": topics} for url, topics in labels
        ],
        "refined_topics": [
            {"domain": "a", "topic_name": name} for name in ("Chess", "Garden")
        ],
        "video_exports": [{"file_id": 1, "account_id": 1, "content": "".join(watches)}],
        "analytics_exports": [{"file_id": 1, "account_id": 1, "content": ""}],
    }
    for name, rows in tables.items():
        write_table(path, name, rows)
    return str(path)


BUSY_HOURS = {(5, 11): (2, 1, 0.4), (5, 12): (2, 1, 0.4), (0, 6): (1, 1, 0.2)}

EXPECTED = {
    time_spent.activity_rollups: [
        (3, "a", 5, "Morning", 2, 1, 90),
        (3, "a", 5, "Lunch", 1, 1, 0),
        (3, "a", 0, "Night", 1, 1, 0),
        (3, "b", 5, "Lunch", 1, 1, 1109),
        (2, "a", 5, None, 3, 2, 90),
        (2, "a", 0, None, 1, 1, 0),
        (2, "b", 5, None, 1, 1, 1109),
        (1, "a", None, None, 4, 3, 90),
        (1, "b", None, None, 1, 1, 1109),
        (0, None, None, None, 5, 3, 1199),
    ],
    time_spent.daily_browsing_trend: [
        (1, date(2025, 1, 31), 5, 2, 1199, 1199.0),
        (1, date(2025, 2, 1), 0, 0, 0, 1199 / 2),
        (1, date(2025, 2, 2), 1, 1, 0, 1199 / 3),
    ],
    time_spent.top_domains_by_dwell: [
        (1, date(2025, 1, 1), 1, "b", 1, 1109, 0),
        (1, date(2025, 1, 1), 2, "a", 3, 90, 0),
        (1, date(2025, 2, 1), 1, "a", 1, 0, 90),
    ],
    time_spent.topic_time_by_week: [
        (1, date(2025, 1, 27), "Chess", 3, 30.0),
        (1, date(2025, 1, 27), "Scrolling", 2, 15.0),
        (1, date(2025, 1, 27), " chess", 1, 15.0),
        (1, date(2025, 1, 27), "Other", 1, 15.0),
        (1, date(2025, 1, 27), "Made Up", 1, 15.0),
        (1, date(2025, 1, 27), None, 2, 1109.0),
    ],
    sessions.scrolling_runs: [
        (1, 1, make_timestamp("11:59:00.9"), 2, 1, 90),
        (5, 1, make_timestamp("12:38:00"), 1, 1, 0),
    ],
    sessions.device_usage: [
        (1, "phone", 3, 2, 30, make_timestamp("06:00:00", "02-02"), 0),
        (1, "laptop", 2, 2, 60, make_timestamp("12:38:00"), 1),
        (1, None, 1, 1, 1109, make_timestamp("12:00:30"), 0),
    ],
    taxonomy.taxonomy_conformance: [
        ("a", "Chess", "topic", "Chess", 2, 1),
        ("a", "Garden", "topic", "Garden", 0, 0),
        ("a", " chess", "variant", "Chess", 1, 1),
        ("a", "Scrolling", "reserved", None, 1, 0),
        ("a", "Other", "reserved", None, 1, 1),
        ("a", "Made Up", "unknown", None, 1, 1),
    ],
    unified_timeline.unified_activity_timeline: [
        (1, make_timestamp("11:59:00"), "a/feed/1", ["browser"], 1, 1),
        (1, make_timestamp("11:59:30"), "a/feed/2", ["browser"], 1, 1),
        (1, make_timestamp("12:00:30"), FIRST_VIDEO, ["browser", "video"], 3, 1),
        (1, make_timestamp("12:19:59"), SECOND_VIDEO, ["video"], 1, 1),
        (1, make_timestamp("12:38:00"), "a/feed/1", ["browser"], 1, 1),
        (1, make_timestamp("13:00:00"), FIRST_VIDEO, ["video"], 1, 2),
        (1, make_timestamp("13:01:00"), SECOND_VIDEO, ["video"], 1, 2),
        (1, make_timestamp("06:00:00", "02-02"), "a/page", ["browser"], 1, 3),
    ],
    videos.top_channels: [
        (1, 1, "Kitchen", 2, 2, make_timestamp("12:19:59")),
        (1, 2, "Garage", 1, 1, make_timestamp("13:00:00")),
    ],
    videos.video_viewing_sessions: [
        (1, 1, make_timestamp("12:00:30"), make_timestamp("12:19:59"), 2, 2),
        (1, 2, make_timestamp("13:00:00"), make_timestamp("13:00:00"), 1, 1),
    ],
    videos.video_watches_in_sessions: [
        (1, make_timestamp("12:00:30"), FIRST_VIDEO, 1, 90, True),
        (1, make_timestamp("12:19:59"), SECOND_VIDEO, None, None, False),
        (1, make_timestamp("13:00:00"), FIRST_VIDEO, None, None, False),
    ],
    sessions.session_threshold_sweep: [
        (1, 5, 4, 2, 30 / 5),
        *((minutes, 4, 3, 3, 90 / 4) for minutes in (5, 10)),
        (20, 3, 2, 4, 1199 / 3),
        *((minutes, 2, 1, 5, 2340 / 2) for minutes in (30, 60)),
    ],
    habits.weekday_hour_heatmap: [
        (1, day, hour, *BUSY_HOURS.get((day, hour), (0, 0, 0.0)))
        for day in range(7)
        for hour in range(24)
    ],
    habits.attention_profile: [
        (1, "Morning", "Session Break", 1, 0.5, None),
        (1, "Morning", "Quick Switching", 1, 0.5, 30.0),
        (1, "Lunch", "Quick Switching", 1, 0.5, 60.0),
        (1, "Lunch", "Sustained Engagement", 1, 0.5, 1141.0),
        (1, "Night", "Session Break", 1, 1.0, 148_920.0),
    ],
    habits.url_revisits: [("a", 3, 0, 1, 2340.0), ("b", 1, 0, 0, None)],
    coverage.label_coverage: [
        ("a", True, 5, 3, 2, 2, 0.8),
        ("b", False, 1, 1, 0, 0, 0.0),
    ],
    taxonomy.topic_cooccurrence: [
        ("a", " chess", "Chess", 1, 1, 2, 1.0),
        ("a", " chess", "Made Up", 1, 1, 1, 2.0),
        ("a", "Chess", "Made Up", 1, 2, 1, 1.0),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, folder, report):
    assert_same_rows(report(spark, folder), EXPECTED[report])


def test_streaks_url_hierarchy_and_site_overlap_for_two_accounts(spark, tmp_path):
    visits = [
        (1, "01-30", "a.test", "/x/1"),
        (1, "01-31", "a.test", "/x/2"),
        (1, "02-01", "a.test", "/"),
        (1, "02-03", "a.test", "/x/1"),
        (2, "01-31", "a.test", "/x/1"),
        (1, "01-31", "b.test", ""),
    ]
    history = [
        dict(
            id=n,
            account_id=account_id,
            datetime=make_timestamp("12:00", day),
            domain=site,
            url=f"x://{site}{path}",
        )
        for n, (account_id, day, site, path) in enumerate(visits)
    ]
    # 00:30 CET falls on the previous day in UTC.
    records = [("WWW.a.test", 2), ("a.test", 3), ("c.test", 3)]
    content = "".join(
        f'<div class="outer-cell"><div class="content-cell"><a href="https://{host}/">Page</a> '
        f"{day} févr. 2025, 00:30:00 CET</div></div>"
        for host, day in records
    )
    write_table(tmp_path, "raw_history", history)
    write_table(
        tmp_path, "analytics_exports", [dict(file_id=1, account_id=1, content=content)]
    )

    thursday = date(2025, 1, 30)
    friday = date(2025, 1, 31)
    assert_same_rows(
        habits.domain_habit_streaks(spark, str(tmp_path)),
        [
            (1, "a.test", 4, thursday, date(2025, 2, 3), 3, thursday),
            (2, "a.test", 1, friday, friday, 1, friday),
            (1, "b.test", 1, friday, friday, 1, friday),
        ],
    )
    assert_same_rows(
        navigation.url_hierarchy_drilldown(spark, str(tmp_path)),
        [
            (1, "a.test", None, 5, 3, 2, 5 / 6),
            (2, "a.test/x", "a.test", 4, 2, 2, 0.8),
            (3, "a.test/x/1", "a.test/x", 3, 1, 2, 0.75),
            (3, "a.test/x/2", "a.test/x", 1, 1, 1, 0.25),
            (2, "a.test/", "a.test", 1, 1, 1, 0.2),
            (3, "a.test//", "a.test/", 1, 1, 1, 1.0),
            (1, "b.test", None, 1, 1, 1, 1 / 6),
            (2, "b.test/", "b.test", 1, 1, 1, 1.0),
            (3, "b.test//", "b.test/", 1, 1, 1, 1.0),
        ],
    )
    assert_same_rows(
        coverage.analytics_site_overlap(spark, str(tmp_path)),
        [
            (1, "a.test", 4, 2, 1, "both"),
            (2, "a.test", 1, 0, 0, "browser_only"),
            (1, "b.test", 1, 0, 0, "browser_only"),
            (1, "c.test", 0, 1, 0, "analytics_only"),
        ],
    )


def test_time_of_day_buckets_start_on_the_hour(spark, tmp_path):
    boundary_cases = {
        "00:00:00": "Night",
        "06:59:59.999999": "Night",
        "07:00:00": "Morning",
        "11:59:59": "Morning",
        "12:00:00": "Lunch",
        "14:59:59": "Lunch",
        "15:00:00": "Afternoon",
        "18:59:59": "Afternoon",
        "19:00:00": "Evening",
        "23:59:59": "Evening",
    }
    sunday_visits = [
        {"id": n, "datetime": make_timestamp(time, "02-02")}
        for n, time in enumerate(boundary_cases)
    ]
    saturday_visit = {"id": -1, "datetime": make_timestamp("08:00:00", "02-01")}
    write_table(tmp_path, "raw_history", [*sunday_visits, saturday_visit, {"id": -2}])
    expected = [
        (n, 0, int(time[:2]), bucket)
        for n, (time, bucket) in enumerate(boundary_cases.items())
    ]
    assert_same_rows(
        staging.time_enrichment(spark, str(tmp_path)),
        [*expected, (-1, 6, 8, "Morning"), (-2, None, None, "Night")],
    )
