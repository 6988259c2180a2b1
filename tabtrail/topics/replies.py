"""Parse topics, labels and reasoning from the language model's replies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions import lenient_json as lj
from tabtrail.functions.labels import NONE, append_scrolling_label
from tabtrail.operators.joins import lookup_join
from tabtrail.sources.warehouse import read_table
from tabtrail.topics.sites import with_feed_patterns

TOPIC_DETAIL_FIELDS = ("description", "example_domains", "example_titles")


def get_distinct_calls(calls: DataFrame, *stages: str) -> DataFrame:
    """Deduplicate the calls for the given stages (default: all), as the log can repeat rows."""
    filtered = calls.filter(F.col("stage").isin(*stages)) if stages else calls
    return filtered.dropDuplicates(["call_id"])


def with_reply_status(calls: DataFrame) -> DataFrame:
    """Add the parse ``status`` of each ``reply`` and, if it is usable, its ``member_names``."""
    reply = F.col("reply")
    status = (
        F.when(F.isnotnull("member_names"), "ok")
        .when(reply.isNull(), "no_reply")
        .when(lj.extract_json_candidate(reply).isNull(), "no_object")
        .otherwise("invalid")
    )
    parsed = calls.withColumn("member_names", lj.parse_reply_members(reply)["key"])
    return parsed.withColumn("status", status)


def count_reply_topics(reply: Column) -> Column:
    """Count the topics in a discovery or refinement reply, or return null if it is unusable."""
    return F.array_size(F.filter(lj.parse_reply_members(reply)["value"], lj.is_object))


def extract_reply_topics(calls: DataFrame) -> DataFrame:
    """Parse each discovery or refinement ``reply`` into one row per call and topic."""
    details = F.col("details")

    def parse_examples(field: str) -> Column:
        return lj.filter_string_elements(
            lj.parse_array_elements(lj.get_member(details, field))
        )

    return (
        _explode_reply_members(calls)
        .filter(lj.is_object(F.col("value")))
        .withColumn("details", lj.parse_object_members(F.col("value")))
        .select(
            *calls.drop("reply").columns,
            F.col("key").alias("topic_name"),
            lj.as_string(lj.get_member(details, "description")).alias("description"),
            parse_examples("example_domains").alias("example_domains"),
            parse_examples("example_titles").alias("example_titles"),
        )
    )


def extract_reply_labels(calls: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per call and page in ``entries``, with ``topics`` parsed from the ``reply``.

    A page that the model found uninformative is labelled ``None``, and a page missing from the
    reply gets no label. Feed pages also get ``Scrolling``. ``label_source`` is ``llm_failed`` when
    the whole reply was unusable, so those pages can be found and repaired.
    """
    call_columns = calls.drop("reply", "entries").columns
    answers = F.transform(
        "entries",
        lambda page: page.withField(
            "answer", lj.get_member(F.col("members"), page["url"])
        ),
    )
    pages = (
        calls.withColumn("members", lj.parse_reply_members(F.col("reply")))
        .withColumn(
            "label_source", F.when(F.isnull("members"), "llm_failed").otherwise("llm")
        )
        .select(
            *call_columns, "label_source", F.posexplode(answers).alias("index", "page")
        )
        .filter(F.isnotnull("page.url"))
        .withColumn(
            "classes",
            lj.get_member(lj.parse_object_members(F.col("page.answer")), "classes"),
        )
        .withColumn("elements", lj.parse_array_elements(F.col("classes")))
    )
    no_classes = F.isnull("classes") | (F.array_size("elements") == 0)
    topics = F.when(
        lj.is_object(F.col("page.answer")) & no_classes, F.lit([NONE])
    ).otherwise(lj.filter_string_elements(F.col("elements")))
    return with_feed_patterns(pages.withColumn("topics", topics), settings).select(
        *call_columns,
        (F.col("index") + 1).cast("bigint").alias("entry_no"),
        "page.title",
        "page.url",
        "label_source",
        append_scrolling_label(
            F.col("topics"), F.col("page.url"), F.col("patterns")
        ).alias("topics"),
    )


def extract_reply_reasons(
    calls: DataFrame, taxonomy: DataFrame, every_call: bool = False
) -> DataFrame:
    """Return one row per single-page call and ``topic``, with ``reasoning`` and ``in_taxonomy``.

    If ``every_call`` is set, a call with no topics yields one row with a null ``topic``.
    """
    page = F.get("entries", 0)
    reasons = _explode_reply_members(calls, every_call).select(
        *calls.drop("reply", "entries").columns,
        F.col("key").alias("topic"),
        page["url"].alias("url"),
        page["title"].alias("title"),
        lj.as_string(
            lj.get_member(lj.parse_object_members(F.col("value")), "reasoning")
        ).alias("reasoning"),
    )
    known_topics = taxonomy.selectExpr(
        "domain", "topic_name AS topic", "true AS in_taxonomy"
    ).distinct()
    return lookup_join(reasons, known_topics, ["domain", "topic"], "left").fillna(
        {"in_taxonomy": False}
    )


def reply_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON parse status and top-level keys of each logged reply."""
    calls = get_distinct_calls(read_table(spark, data_dir, "llm_calls"))
    return with_reply_status(calls).select("call_id", "stage", "status", "member_names")


def topics_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics, descriptions and examples from logged discovery and refinement replies."""
    calls = get_distinct_calls(
        read_table(spark, data_dir, "llm_calls"), "discover", "refine"
    )
    return extract_reply_topics(calls).select(
        "call_id", "topic_name", "domain", "stage", "batch_no", *TOPIC_DETAIL_FIELDS
    )


def labels_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged batch-labelling replies to the pages in each request."""
    calls = get_distinct_calls(read_table(spark, data_dir, "llm_calls"), "assign")
    return extract_reply_labels(
        calls, read_table(spark, data_dir, "site_settings")
    ).select("call_id", "entry_no", "domain", "title", "url", "label_source", "topics")


def assign_topics_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged single-page replies into one row per topic, with the model's reasoning."""
    calls = get_distinct_calls(read_table(spark, data_dir, "llm_calls"), "explain")
    return extract_reply_reasons(
        calls, read_table(spark, data_dir, "refined_topics")
    ).select("call_id", "topic", "domain", "url", "title", "reasoning", "in_taxonomy")


def _explode_reply_members(calls: DataFrame, every_call: bool = False) -> DataFrame:
    inline = F.inline_outer if every_call else F.inline
    return calls.select("*", inline(lj.parse_reply_members(F.col("reply"))))
