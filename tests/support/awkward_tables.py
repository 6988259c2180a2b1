"""Seeded generator for warehouse tables with a high proportion of edge cases.

All data is synthetic, including the model replies and the malformed files.
"""

import csv
import html
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabtrail.functions.french_dates import MONTHS
from tabtrail.schemas import VISIT_FIELDS, VISIT_TEXT_FIELDS

SITES = [
    "forum.example",
    "games.example",
    "m.social.example",
    "news.example",
    "news.test",
    "intranet",
]
TOPICS = [
    "Chess Study",
    "Garden Projects",
    "Café Culture",
    "Travel Ideas",
    "Guitar Practice",
]
WORDS = "chess rook garden soil café thé travel 旅行 guitar riff l'été a 10 größe e\u0301cole".split()

EDGE_CASE_TITLES = [
    None,
    "",
    "  padded ",
    'a "b", c\nd\r\ne',
    "back\\slash\\",
    "<b>&amp;</b> 🌱",
    "{a: 1} //",
]
EDGE_CASE_URLS = [
    None,
    "",
    "not a url",
    "about:blank",
    "file:///tmp/a.pdf",
    "https://u:p@x@WWW.Example.com:8080/a//b/",
    "http://[::1]:80/x",
    "http://[broken/x]",
    "https://a_b.example/a b?q=x|y",
    "https://forum.example?next=/a/b#c/d",
    "https://s.example/?aq=1&q=Caf%C3%A9+%20au%2Blait%&q=2",
    "https://s.example/?q=%ff",
    "https://s.example/?q=%EF%BF%BD",
    "https://s.example/?q=+%C2%A0",
    "https://s.example/#?q=hidden",
]
EDGE_CASE_LABELS = [None, "None", "Other", "Scrolling", " chess study", "Invented"]

# Gaps between visits, in seconds, covering both sides of every threshold.
VISIT_GAPS = [
    0,
    0,
    0.4,
    1,
    15,
    16,
    59,
    60,
    61,
    180,
    181,
    241,
    299,
    1141,
    1199,
    1200,
    11999,
    12000,
    12001,
]

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
_COLUMN_TYPES = {
    **dict.fromkeys(["id", "account_id", "file_id", "call_id", "batch_no"], _NUMBER),
    **dict.fromkeys(["llm_limit", "sample_limit", "first_id"], _NUMBER),
    **dict.fromkeys(["datetime", "uploaded_at", "called_at"], _TIME),
    **dict.fromkeys(["topics", "example_domains", "example_titles"], pa.list_(_TEXT)),
    "entries": pa.list_(pa.struct({"title": _TEXT, "url": _TEXT})),
}

# Half an hour before daylight saving time starts in the test session's time zone.
_START_TIME = datetime(2025, 3, 30, 1, 30, 59, 900_000)


def write_table(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet table in ``data_dir``."""
    schema = pa.schema({column: _COLUMN_TYPES.get(column, _TEXT) for column in rows[0]})
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all input tables and write them to ``data_dir`` in random row order."""
    rng = random.Random(seed)
    visits = _make_visits(rng)
    tables = {
        "raw_history": visits,
        "browser_exports": _make_files(rng, visits, _render_browser_file),
        "history_csv_files": _make_files(rng, visits, _render_csv_file),
        "video_exports": _make_files(rng, visits, _render_video_file),
        "analytics_exports": _make_files(rng, visits, _render_analytics_file),
        "site_settings": _make_settings(),
        "discovered_topics": _topics(
            rng, {"games.example": 25, "news.test": 4, "gone.test": 3}
        ),
        "refined_topics": _topics(
            rng, {"forum.example": 7, "games.example": 2, "intranet": 3}
        ),
        "url_topics": _make_labels(rng, visits),
        "llm_calls": _make_calls(rng, visits),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))


def _make_title(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TITLES)
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 5))).capitalize()


def _make_visits(rng: random.Random) -> list[dict]:
    time_by_account, visits = {}, []
    for visit_id in sorted(rng.sample(range(1, 9_000), 3_000)):
        account_id = rng.choice([1, 1, 1, 1, 1, 2, 3, 4, 5, 6])
        gap = timedelta(
            seconds=rng.choice(VISIT_GAPS) if rng.random() < 0.98 else 400_000
        )
        time_by_account[account_id] = time_by_account.get(account_id, _START_TIME) + gap
        late_event_time = time_by_account[account_id] - timedelta(days=2)
        site = rng.choice([SITES[0]] * 4 + SITES)
        section = rng.choice(["feed", "a", "a/b/c/d/e/f"])
        page_url = f"https://www.{site}/{section}/{rng.randrange(40)}"
        video_url = f"https://www.tube.example/watch?v={rng.randrange(6)}"
        visits.append(
            {
                "id": visit_id,
                "account_id": account_id,
                "datetime": rng.choices(
                    [time_by_account[account_id], late_event_time, _START_TIME, None],
                    [12, 1, 4, 3],
                )[0],
                "title": _make_title(rng),
                "url": rng.choices(
                    [
                        page_url,
                        "https://hot.example/",
                        video_url,
                        rng.choice(EDGE_CASE_URLS),
                    ],
                    [6, 3, 1, 1],
                )[0],
                "page_transition_qualifier": rng.choice(["CHAIN_END", "", None]),
                "favicon_url": rng.choice([f"https://{site}/favicon.ico", None]),
                "client_id": rng.choice(["phone", "laptop", "", None]),
                "domain": site if rng.random() < 0.95 else None,
            }
        )
    return visits


def _make_files(rng: random.Random, visits: list[dict], render) -> list[dict]:
    files = []
    for visit_count in [200, 0, *rng.choices(range(1, 25), k=14)]:
        account_id = rng.randint(1, 3)
        account_visits = [
            visit for visit in visits if visit["account_id"] == account_id
        ][:150]
        files.append(
            (account_id, render(rng, rng.choices(account_visits, k=visit_count)))
        )
    files += [files[2], (6, files[2][1]), (2, ""), (2, "")]
    return [
        {
            "file_id": file_id,
            "account_id": account_id,
            "uploaded_at": _START_TIME,
            "content": content,
        }
        for file_id, (account_id, content) in enumerate(files, 1)
    ]


def _render_browser_file(rng: random.Random, visits: list[dict]) -> str:
    records = []
    for visit in visits:
        timestamp = visit["datetime"]
        epoch_micros = timestamp and (timestamp - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )
        fields = {
            "time_usec": epoch_micros,
            "extra": {},
            **{name: visit[name] for name in VISIT_TEXT_FIELDS},
        }
        records.append(
            {name: value for name, value in fields.items() if rng.random() < 0.9}
        )
    text = json.dumps({"Browser History": records}, indent=rng.choice([None, 2]))
    malformed_variants = [
        text[:-2],
        f"{text} x",
        f"[{text}]",
        text.replace("Browser", "No"),
        '{"Browser History": 1}',
    ]
    return rng.choice(malformed_variants) if 0 < len(visits) < 12 else text


def _render_csv_file(rng: random.Random, visits: list[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(VISIT_FIELDS)
    edge_case_timestamps = [
        "2025-02-30 10:00:00",
        "03/08/2025 10:00",
        "2025-08-03 23:59:60",
        "2025-08-03 10:00:00.5",
    ]
    for visit in visits:
        fields = [visit[name] for name in VISIT_FIELDS]
        edge_case_rows = [
            fields[:4],
            [*fields, ""],
            [rng.choice(edge_case_timestamps), *fields[1:]],
        ]
        writer.writerow(rng.choice(edge_case_rows) if rng.random() < 0.2 else fields)
    return buffer.getvalue()


def _link(href: str | None, text: str | None) -> str:
    attributes = 'name="top"' if href is None else f'rel="x" href="{html.escape(href)}"'
    label = html.escape(text or "").replace("é", "&eacute;").replace("旅", "&#26053;")
    return f"<a {attributes}>{label.replace('rook', '<b> rook </b>')}</a>"


def _render_html_page(
    rng: random.Random, entries: list[tuple[str, datetime | None]]
) -> str:
    records = []
    for body, timestamp in entries:
        date_text = "31 févr. 2025, 10:00:00 CET"
        if timestamp:
            local_time = timestamp + timedelta(hours=2)
            date_text = f"{local_time.day} {MONTHS[local_time.month - 1]} {local_time:%Y, %H:%M:%S} CEST"
        date_text = rng.choice(
            [date_text, date_text, date_text, date_text.replace(" ", "&nbsp;"), ""]
        )
        cells = [
            '<div class="header-cell wide"><p class="heading"> Vidéos <br> &amp; co</p></div>',
            f'<div class="content-cell half">{body}<br>{date_text}<br></div>',
            '<div class="content-cell note"><b>Produits&nbsp;:</b><br>&emsp;Audience</div>',
        ]
        cells_html = "".join(cell for cell in cells if rng.random() < 0.93)
        records.append(
            f'<div class="outer-cell card"><div class="row">{cells_html}</div></div> between'
        )
    head = "<html><style>.outer-cell{}</style><body>"
    page = f"{head}<div>{''.join(records)}</div>end</body></html>"
    return (
        page[: page.rindex("<br>")] if "<br>" in page and rng.random() < 0.3 else page
    )


def _render_video_file(rng: random.Random, visits: list[dict]) -> str:
    def render_body(visit: dict) -> str:
        action = rng.choice(
            ["Vous avez regardé"] * 5 + ["Vous avez recherché", "Vous aimez"]
        )
        video_url = rng.choice(
            [visit["url"], *[f"https://www.tube.example/watch?v={n}" for n in range(6)]]
        )
        channel_url = rng.choice(
            [None, "https://ads.example/", *["https://www.tube.example/channel/c"] * 6]
        )
        title = rng.choice(
            [visit["title"], visit["title"], "Live 1 mai 2025, 20:00:00 CEST"]
        )
        return f"{action}&nbsp;{_link(video_url, title)}<br>{_link(channel_url, rng.choice(WORDS))}"

    return _render_html_page(
        rng, [(render_body(visit), visit["datetime"]) for visit in visits]
    )


def _render_analytics_file(rng: random.Random, visits: list[dict]) -> str:
    def render_body(visit: dict) -> str:
        redirect_url = f"https://go.example/url?q={visit['url']}"
        return _link(
            rng.choice(
                [
                    f"{redirect_url}&s=1",
                    f"{redirect_url}&s=2",
                    redirect_url,
                    visit["url"],
                ]
            ),
            visit["title"],
        )

    return _render_html_page(
        rng, [(render_body(visit), visit["datetime"]) for visit in visits]
    )


def _make_settings() -> list[dict]:
    rows = [
        ("forum.example", 110, None, "/feed/, ,\u00a0/a/b ,"),
        ("games.example", 0, 0, ""),
        ("m.social.example", None, 40, None),
        ("news.example", 30, 5_000, "FEED"),
        ("intranet", 0, None, "hot"),
        ("unvisited.example", 10, None, "/feed/"),
    ]
    return [
        dict(zip(("domain", "llm_limit", "sample_limit", "scrolling_urls"), row))
        for row in rows
    ]


def _topics(rng: random.Random, counts_by_site: dict[str, int]) -> list[dict]:
    examples = [None, "", " ", *WORDS]
    name_formatters = [str, str, str.upper, "{} ".format, "{} 2".format]
    rows = [
        {
            "domain": site,
            "topic_name": rng.choice(name_formatters)(rng.choice(TOPICS)),
            "description": rng.choice([None, "100% %s", _make_title(rng)]),
            "example_domains": rng.choice([None, [], [site, None]]),
            "example_titles": rng.choice(
                [None, rng.sample(examples, 1), rng.sample(examples, 2)]
            ),
        }
        for site, count in counts_by_site.items()
        for _ in range(count)
    ]
    return [*rows, rows[0]]


def _make_labels(rng: random.Random, visits: list[dict]) -> list[dict]:
    rows = []
    for visit in rng.choices(visits, k=260):
        matching_topics = [
            name
            for name in TOPICS
            if name.split()[0].lower() in (visit["title"] or "").lower()
        ]
        rows.append(
            {
                "domain": (
                    visit["domain"] if visit["domain"] in SITES[:5] else "games.example"
                ),
                "title": visit["title"],
                "url": visit["url"] if rng.random() < 0.9 else f"{visit['url']}/",
                "topics": matching_topics
                + rng.choices(EDGE_CASE_LABELS + TOPICS, k=rng.choice([0, 0, 1, 4])),
            }
        )
    constant_label_row = {
        "domain": "solo.example",
        "title": "?",
        "url": None,
        "topics": ["Other", "Other"],
    }
    return [
        *rows,
        *rows[:20],
        constant_label_row,
        {**constant_label_row, "topics": ["Other", "None"]},
    ]


def _make_reply(rng: random.Random, members: list[tuple[str, object]]) -> str | None:
    body = ", ".join(
        f"{json.dumps(key)}: {json.dumps(value)}" for key, value in members
    )
    lenient_body = body.replace('"classes"', "classes").replace(
        '"description"', "'description'"
    )
    valid_replies = [
        f"{{{body}}}",
        f"Sure, it's:\n```json\n{{{lenient_body}{',' if members else ''}\n}}\n```",
        f"{{ // it's {{\n /* a \" */ {body} }}",
    ]
    invalid_replies = [None, "I can't.", f"{{{body}}} or {{}}", f"{{{body}"]
    return rng.choice(valid_replies * 4 + invalid_replies)


def _make_calls(rng: random.Random, visits: list[dict]) -> list[dict]:
    def make_topic_details() -> object:
        details = {
            "description": rng.choice([_make_title(rng), 5, {"a": "b"}]),
            "example_domains": rng.choice([["a", "a", 1, None, ["b"]], '["a"]', None]),
            "example_titles": [_make_title(rng)],
            "reasoning": rng.choice([_make_title(rng), True]),
        }
        return rng.choice([details, details, details, {}, '{"description": "x"}', None])

    def make_assignment() -> object:
        labels = rng.choices(TOPICS + EDGE_CASE_LABELS, k=rng.randrange(4))
        return rng.choice(
            [
                *[{"classes": labels}] * 4,
                {"classes": None},
                {"classes": "a"},
                {},
                labels,
            ]
        )

    calls = []
    for call_id in range(160):
        stage = rng.choice(["discover", "refine", "assign", "explain"])
        pages = [
            {"title": v["title"], "url": v["url"]}
            for v in rng.choices(visits, k=rng.randrange(9))
        ]
        members = [
            (name, make_topic_details())
            for name in rng.choices([*TOPICS, "~", ""], k=rng.randrange(6))
        ]
        if stage == "assign":
            members = [
                (page["url"] or "", make_assignment())
                for page in rng.choices(pages, k=2 * len(pages))
            ]
        calls.append(
            {
                "call_id": call_id,
                "domain": rng.choice([*SITES, "unvisited.example"]),
                "stage": stage,
                "batch_no": (
                    rng.randrange(3) if stage in ("discover", "assign") else call_id % 2
                ),
                "called_at": _START_TIME,
                "entries": pages if stage in ("assign", "explain") else None,
                "reply": _make_reply(rng, members),
            }
        )
    return [*calls, *calls[:15]]
