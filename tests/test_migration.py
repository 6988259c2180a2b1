"""Test taxonomy migration against a pure Python reference and on synthetic labels."""

from collections import defaultdict

from tabtrail.plain_sql import render_sql
from tabtrail.sources.warehouse import Warehouse
from tabtrail.topics.migration import migrate_taxonomies, taxonomy_migration
from tests.support import plain_replies
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows, run_sql, read_table_rows


def test_migration_relabels_outdated_urls(spark, sample_dir, tmp_path):
    old_topics = defaultdict(set)
    label_rows = defaultdict(list)
    for row in read_table_rows(sample_dir, "refined_topics"):
        old_topics[row["domain"]].add(row["topic_name"])
    for row in read_table_rows(sample_dir, "url_topics"):
        label_rows[row["domain"], row["url"]].append(row)
    calls = plain_replies.distinct_calls(
        read_table_rows(sample_dir, "llm_calls"), "refine"
    )
    proposed = {
        call["domain"]: set(plain_replies.extract_topics(call["reply"]))
        for call in calls[::-1]
    }
    sites = {site["domain"] for site in read_table_rows(sample_dir, "site_settings")}
    new_topics = {
        site: proposed[site]
        for site in sites & set(old_topics)
        if len(proposed.get(site, ())) >= 3
    }

    outdated = {}
    for (site, url), rows in label_rows.items():
        if site in new_topics and url is not None:
            labels = {label for row in rows for label in row["topics"]} - {None}
            title = min({row["title"] for row in rows} - {None}, default=None)
            if labels - new_topics[site] - {"None", "Other", "Scrolling"}:
                outdated[site, url] = title, "unknown_label", sorted(labels)
            elif "Other" in labels and new_topics[site] - old_topics[site]:
                outdated[site, url] = title, "new_topics", sorted(labels)

    for name in ("site_settings", "discovered_topics"):
        write_table(tmp_path, name, read_table_rows(sample_dir, name))
    topics = [
        {"domain": site, "topic_name": name}
        for site in new_topics
        for name in new_topics[site]
    ]
    pages = [
        {"id": visit_id, "domain": site, "url": url, "title": outdated[site, url][0]}
        for visit_id, (site, url) in enumerate(outdated)
    ]
    write_table(tmp_path, "refined_topics", topics)
    write_table(tmp_path, "raw_history", pages)
    write_table(tmp_path, "url_topics", [{"domain": "none", "url": None}])
    assignments = run_sql(tmp_path, render_sql("assign_topics_batch")).fetchall()
    expected = [
        (*record[:2], *outdated[record[:2]], record[4]) for record in assignments
    ]
    assert_same_rows(taxonomy_migration(spark, sample_dir), expected)


def test_rerun_fully_migrates_site_after_model_outage(spark, tmp_path, requests):
    def make_label(site, url, title, *topics):
        return {"domain": site, "url": url, "title": title, "topics": list(topics)}

    unchanged = [
        make_label("a", "fits", "Chess", "Chess"),
        make_label("a", None, "Chess", "Board"),
    ]
    outdated = [
        make_label("a", "twice", "Garden", "Other"),
        make_label("a", "twice", "Travel", "Chess"),
    ]
    label_b = make_label("b", "late", "Travel", "Board")
    label_c = make_label("c", "blocked", "Chess", "Board")
    old_topics = [
        {"domain": site, "topic_name": name}
        for site in "abc"
        for name in ("Board", "Chess")
    ]
    write_table(tmp_path, "url_topics", [*unchanged, *outdated, label_b, label_c])
    write_table(tmp_path, "refined_topics", old_topics)
    for name in ("site_settings", "classifiers"):
        write_table(tmp_path, name, [{"domain": site} for site in "abc"])
    warehouse = Warehouse(spark, tmp_path)

    def migrate_and_verify(
        model, expected_labels, old_taxonomy_sites, classifier_sites
    ):
        changes_df = migrate_taxonomies(
            warehouse, "autumn", warehouse.read("site_settings"), model
        )
        stored_df = warehouse.read("url_topics").select(*unchanged[0])
        assert_same_rows(
            stored_df, [row.values() for row in [*unchanged, label_c, *expected_labels]]
        )
        old_topics_df = warehouse.read("refined_topics").filter("topic_name = 'Board'")
        assert_same_rows(old_topics_df.select("domain"), zip(old_taxonomy_sites))
        assert_same_rows(
            warehouse.read("classifiers").select("domain"), zip(classifier_sites)
        )
        return changes_df.select("url", "reason", "topics", "error")

    merged = make_label("a", "twice", "Garden", "Garden")
    migrate_and_verify(
        requests.model(down_for='"late"', refuses='"blocked"'),
        [merged, label_b],
        "b",
        "bc",
    )
    assert requests.since_last_look() == [[], [], [], ["blocked"], ["late"], ["twice"]]
    assert_same_rows(
        migrate_and_verify(
            requests.model(),
            [merged, make_label("b", "late", "Travel", "Travel")],
            "",
            "c",
        ),
        [
            ("twice", "new_topics", ["Garden"], None),
            ("late", "unknown_label", ["Travel"], None),
            ("blocked", "unknown_label", None, "ValueError: blocked"),
        ],
    )
    assert requests.since_last_look() == [["late"]]
