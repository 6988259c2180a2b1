"""Warehouse table schemas. Timestamps are UTC wall-clock values without a time zone."""

VISIT_TEXT_FIELDS = (
    "title",
    "url",
    "page_transition_qualifier",
    "favicon_url",
    "client_id",
)
VISIT_FIELDS = ("datetime", *VISIT_TEXT_FIELDS)

# Deduplication key: exported visits that match on all of these columns are duplicates.
VISIT_IDENTITY = ("account_id", *VISIT_FIELDS)

VISIT_TEXT_SCHEMA = ", ".join(f"{name} string" for name in VISIT_TEXT_FIELDS)
VISIT_SCHEMA = f"account_id bigint, datetime timestamp_ntz, {VISIT_TEXT_SCHEMA}"

_EXPORT_FILES_SCHEMA = (
    "file_id bigint, account_id bigint, uploaded_at timestamp_ntz, content string"
)
_TOPICS_SCHEMA = (
    "domain string, topic_name string, description string, "
    "example_domains array<string>, example_titles array<string>"
)
# label_source is null in files written without the column; those labels came from the LLM.
_LABELS_SCHEMA = (
    "domain string, title string, url string, topics array<string>, label_source string"
)
_PAGE_SCHEMA = "domain string, url string, title string"

TABLE_SCHEMAS = {
    "raw_history": f"id bigint, {VISIT_SCHEMA}, domain string",
    "browser_exports": _EXPORT_FILES_SCHEMA,
    "history_csv_files": _EXPORT_FILES_SCHEMA,
    "video_exports": _EXPORT_FILES_SCHEMA,
    "analytics_exports": _EXPORT_FILES_SCHEMA,
    "site_settings": "domain string, llm_limit bigint, sample_limit bigint, scrolling_urls string",
    "discovered_topics": _TOPICS_SCHEMA,
    "refined_topics": _TOPICS_SCHEMA,
    "url_topics": _LABELS_SCHEMA,
    "url_topics_rejected": _LABELS_SCHEMA,
    "llm_calls": (
        "call_id bigint, domain string, stage string, batch_no bigint, called_at timestamp_ntz, "
        "entries array<struct<title: string, url: string>>, reply string"
    ),
    "model_replies": (
        "prompt_id string, stage string, domain string, batch_no bigint, reply string, "
        "error string, refused boolean, asked_at timestamp"
    ),
    "label_queue": (
        f"{_PAGE_SCHEMA}, first_id bigint, position bigint, batch_no bigint, route string, "
        "granted_limit bigint, error string"
    ),
    "refused_pages": f"{_PAGE_SCHEMA}, first_id bigint, granted_limit bigint, error string",
    "site_spend": "domain string, classified_urls bigint",
    "migrated_sites": "migration string, domain string",
    "relabelled_urls": (
        f"migration string, {_PAGE_SCHEMA}, reason string, old_topics array<string>, "
        "topics array<string>, error string"
    ),
    "classifiers": (
        "domain string, label string, training_rows bigint, positive_rows bigint, terms bigint, "
        "objective double, intercept double, weights array<double>, "
        "vocabulary array<string>, idf array<double>"
    ),
}
