"""Prompt templates for the language model, and helpers that build their payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In a prompt, each heading is followed by a single line of JSON.
TAXONOMY_HEADING = "TAXONOMY"
PAGES_HEADING = "PAGES"

_TOPIC_RESPONSE_FORMAT = """\
Answer with one JSON object and nothing else, shaped like this:
{"<name>": {"description": "<text>", "example_domains": ["<address>"], \
"example_titles": ["<title>"]}}"""

_DISCOVERY_TEMPLATE = f"""\
Below is random sample number %2$d of the pages that people opened on %1$s.
Name the themes that keep coming back in it, ten at the most. A good theme covers several pages,
would fit pages that aren't in the sample, and tells people something about how their time is spent.
{_TOPIC_RESPONSE_FORMAT}
{PAGES_HEADING}
%3$s"""

_REFINEMENT_TEMPLATE = f"""\
The themes below were found in separate samples of browsing on %1$s, so many of them overlap.
Merge them into one taxonomy of five to fifteen topics. Give each a plain name, and a description
from which someone could tell whether a new page belongs to it.
{_TOPIC_RESPONSE_FORMAT}
%2$s"""

_LABELLING_TEMPLATE = f"""\
Label each of these pages from %1$s with the topics of the taxonomy that fit it, three at the most.
Use "Other" where none fits, and an empty list where title and address say nothing about the page.
Answer with one JSON object and nothing else, with a member for every address exactly as given:
{{"<url>": {{"classes": ["<topic name>"]}}}}
{TAXONOMY_HEADING}
%2$s
{PAGES_HEADING}
%3$s"""

_EXPLANATION_TEMPLATE = f"""\
Say which topics of the taxonomy fit this page from %1$s, three at the most, and why.
Use "Other" if none fits, and an empty object if title and address say nothing about the page.
Answer with one JSON object and nothing else, shaped like this:
{{"<topic name>": {{"reasoning": "<one sentence>"}}}}
{TAXONOMY_HEADING}
%2$s
{PAGES_HEADING}
%3$s"""


def discovery_prompt() -> Column:
    """Build a batch's topic discovery prompt from ``domain``, ``batch_no`` and ``payload``."""
    return F.format_string(_DISCOVERY_TEMPLATE, "domain", "batch_no", "payload")


def refinement_prompt() -> Column:
    """Build a site's taxonomy refinement prompt from ``domain`` and ``topic_text``."""
    return F.format_string(_REFINEMENT_TEMPLATE, "domain", "topic_text")


def labelling_prompt() -> Column:
    """Build a batch's labelling prompt from ``domain``, ``topics_json`` and ``entries``."""
    return F.format_string(
        _LABELLING_TEMPLATE, "domain", "topics_json", as_json(F.col("entries"))
    )


def explanation_prompt() -> Column:
    """Build the prompt for one page's labels and reasoning, from the same columns as labelling."""
    return F.format_string(
        _EXPLANATION_TEMPLATE, "domain", "topics_json", as_json(F.col("entries"))
    )


def as_json(value: Column) -> Column:
    """Serialize a column to single-line JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def pack_batches(pages: DataFrame) -> DataFrame:
    """Collect pages into an ``entries`` array per site and ``batch_no``, sorted by ``position``."""
    sorted_pages = F.sort_array(F.collect_list(F.struct("position", "title", "url")))
    entries = F.transform(sorted_pages, lambda page: page.dropFields("position"))
    return pages.groupBy("domain", "batch_no").agg(entries.alias("entries"))


def collect_site_topics(topics: DataFrame) -> DataFrame:
    """Collect a ``topics`` array per site, sorted by ``name``, then ``description`` (nulls last).

    A site's array must fit in one request. Duplicate rows are aggregated to a count and expanded
    afterwards to avoid shuffling every copy.
    """
    topic_counts = topics.groupBy(
        "domain", F.col("topic_name").alias("name"), "description"
    ).count()
    sort_struct = F.struct(
        "name", F.isnull("description").alias("bare"), "description", "count"
    )
    expanded = F.transform(
        F.sort_array(F.collect_list(sort_struct)),
        lambda topic: F.array_repeat(
            topic.dropFields("bare", "count"), topic["count"].cast("int")
        ),
    )
    return topic_counts.groupBy("domain").agg(F.flatten(expanded).alias("topics"))
