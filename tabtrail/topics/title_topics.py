"""Discover candidate topics from page titles alone, for sites that have no LLM budget.

Each title is initially assigned to the topic of its most salient word. On each pass, every word
votes for the topic that uses it most, and every title is reassigned to the topic with the highest
chance-adjusted vote total. This merges topics that differ only in wording. A title is scored only
against the topics of its own words, so the cost is linear regardless of a site's topic count.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.classifier.features import TITLE_KEY_COLUMNS, get_distinct_titles
from tabtrail.functions.text import tokenize
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.ordering import numbered
from tabtrail.operators.top_rows import top_n_per_key
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table
from tabtrail.topics.sites import TopicOptions

_STOP_WORD_LANGUAGES = ("english", "french")
_NUM_TOP_WORDS = 8
_NUM_NAME_WORDS = 3
_NUM_EXAMPLES = 3
_NUM_PASSES = 3

_WORD_KEYS = ["domain", "word"]
_TOPIC_KEYS = ["domain", "topic"]


def filter_visits_without_budget(
    history_df: DataFrame, settings_df: DataFrame
) -> DataFrame:
    """Return visits to sites that are missing from the settings or have no labelling budget."""
    llm_limit = F.coalesce("llm_limit", F.lit(TopicOptions().default_llm_limit))
    budgeted_sites_df = settings_df.filter(llm_limit > 0).select("domain")
    return lookup_join(
        history_df.filter(F.isnotnull("domain")),
        budgeted_sites_df,
        ["domain"],
        "left_anti",
    )


def find_title_topics(visits_df: DataFrame) -> DataFrame:
    """Cluster each site's titles into topics, with top words and example titles for each.

    ``topic_no`` ranks a site's topics by size, starting at 1. A topic requires two distinct titles
    that share a word, so sites without such a pair produce no rows.
    """
    titles_df = get_distinct_titles(visits_df.filter(F.col("title") != ""))
    titles_df = stage(titles_df.withColumn("words", _tokenize_title()))
    words_df = stage(_get_shared_words(titles_df))
    assignments_df = words_df.groupBy(TITLE_KEY_COLUMNS).agg(
        F.max(F.struct("salience", "word"))["word"].alias("topic")
    )
    for pass_index in range(_NUM_PASSES):
        assignments_df = stage(
            _reassign_topics(words_df, assignments_df, first_pass=not pass_index)
        )

    assignments_df = assignments_df.join(titles_df, TITLE_KEY_COLUMNS)
    sizes_df = assignments_df.groupBy(_TOPIC_KEYS).agg(
        F.count("*").alias("titles"), F.sum("rows").alias("visits")
    )
    word_counts_df = _count_topic_words(words_df, assignments_df).filter("uses > 1")
    top_words_df = _collect_top_values(
        word_counts_df, F.expr("uses / word_titles * uses"), "word", _NUM_TOP_WORDS
    )
    examples_df = _collect_top_values(
        assignments_df, F.col("fit"), "title", _NUM_EXAMPLES
    )
    summary_df = stage(
        sizes_df.join(top_words_df, _TOPIC_KEYS).join(examples_df, _TOPIC_KEYS)
    ).withColumns({"fewer_titles": -F.col("titles"), "fewer_visits": -F.col("visits")})
    ranked_df = numbered(
        summary_df, ["domain"], ["fewer_titles", "fewer_visits", "topic"], "topic_no"
    )
    return ranked_df.select(
        "domain",
        "topic_no",
        F.array_join(F.slice("word", 1, _NUM_NAME_WORDS), ", ").alias("topic_name"),
        F.col("word").alias("typical_words"),
        F.col("title").alias("example_titles"),
        "titles",
        "visits",
    )


def title_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover candidate topics from page titles for the sites that have no LLM budget."""
    history_df = read_table(spark, data_dir, "raw_history")
    settings_df = read_table(spark, data_dir, "site_settings")
    return find_title_topics(filter_visits_without_budget(history_df, settings_df))


def _tokenize_title() -> Column:
    """Return distinct title words in hash order, excluding stop words, numbers and the site name."""
    stop_word_lists = map(StopWordsRemover.loadDefaultStopWords, _STOP_WORD_LANGUAGES)
    stop_words = F.split(
        F.lit(" ".join(word for words in stop_word_lists for word in words)), " "
    )
    filtered_words = F.filter(
        F.array_except(tokenize(F.col("title")), tokenize(F.col("domain"))),
        lambda word: word.rlike(r"\p{L}") & ~F.array_contains(stop_words, word),
    )
    hashed_words = F.transform(
        filtered_words,
        lambda word: F.struct(F.hash("title_key", word), word.alias("word")),
    )
    return F.sort_array(hashed_words)["word"]


def _get_shared_words(titles_df: DataFrame) -> DataFrame:
    """Return one row per title and word, for words that occur in multiple titles of a site.

    A word's ``salience`` increases with its frequency on the site and its co-occurrence lift. The
    square root dampens frequency, or filler words would outweigh the words of every small topic.
    """
    words_df = titles_df.select(*TITLE_KEY_COLUMNS, F.explode("words").alias("word"))
    word_counts_df = (
        words_df.groupBy(_WORD_KEYS)
        .agg(F.count("*").alias("word_titles"))
        .filter("word_titles > 1")
    )
    salience_df = lookup_join(
        word_counts_df, _compute_word_lift(titles_df), ["word"], "left"
    ).selectExpr(
        *_WORD_KEYS,
        "word_titles",
        "round(sqrt(word_titles) * ln(greatest(lift, 1.05)), 6) AS salience"
    )
    return lookup_join(words_df, salience_df, _WORD_KEYS, "inner")


def _compute_word_lift(titles_df: DataFrame) -> DataFrame:
    """Compute each word's lift: how often it pairs with the same word twice, relative to chance.

    Lift is about 1 for filler words such as "best" or "guide". Each occurrence of a word is paired
    only with the next word in hash order, so the cost stays linear in title length.
    """
    rotated_words = F.expr("slice(words, 2, size(words)) || array(words[0])")
    pair_counts_df = (
        titles_df.filter("size(words) > 1")
        .select(
            F.inline(F.arrays_zip("words", rotated_words)).alias("word", "companion")
        )
        .groupBy("word", "companion")
        .count()
    )
    marginal_counts_df = pair_counts_df.groupBy("companion").agg(
        F.sum("count").alias("occurrences")
    )
    return (
        lookup_join(pair_counts_df, marginal_counts_df, ["companion"], "inner")
        .withColumn(
            "chance", F.col("occurrences") / pair_counts_df.agg(F.sum("count")).scalar()
        )
        .groupBy("word")
        .agg(
            F.expr("sum(count / chance * (count - 1)) AS repeats"),
            F.sum("count").alias("n"),
        )
        .selectExpr("word", "try_divide(repeats / n, n - 1) AS lift")
    )


def _count_topic_words(words_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Count the titles that contain each word, per topic."""
    topic_words_df = words_df.join(
        assignments_df.select(*TITLE_KEY_COLUMNS, "topic"), TITLE_KEY_COLUMNS
    )
    return topic_words_df.groupBy(*_TOPIC_KEYS, "word", "word_titles").agg(
        F.count("*").alias("uses")
    )


def _reassign_topics(
    words_df: DataFrame, assignments_df: DataFrame, first_pass: bool
) -> DataFrame:
    """Reassign each title to the topic with the highest ``fit`` among those its words vote for."""
    sizes_df = assignments_df.groupBy(_TOPIC_KEYS).count()
    site_totals_df = sizes_df.groupBy("domain").agg(F.sum("count").alias("total"))
    shares_df = lookup_join(sizes_df, site_totals_df, ["domain"], "inner")
    # On the first pass a topic's seed word is trivially in all its titles, so prefer another topic.
    is_informative = (F.col("word") != F.col("topic")) | F.lit(not first_pass)
    vote = F.expr("cast(uses / word_titles - count / total AS decimal(7, 6)) AS vote")
    votes_df = (
        lookup_join(
            _count_topic_words(words_df, assignments_df),
            shares_df,
            _TOPIC_KEYS,
            "inner",
        )
        .groupBy(_WORD_KEYS)
        .agg(
            F.max(F.struct(is_informative, "uses", "count", "topic", vote)).alias(
                "backed"
            )
        )
        .select(*_WORD_KEYS, "backed.topic", "backed.vote")
    )
    return (
        lookup_join(words_df, votes_df, _WORD_KEYS, "inner")
        .groupBy(*TITLE_KEY_COLUMNS, "topic")
        .agg(F.sum("vote").alias("fit"))
        .groupBy(TITLE_KEY_COLUMNS)
        .agg(F.max(F.struct("fit", "topic")).alias("best"))
        .select(*TITLE_KEY_COLUMNS, "best.*")
    )


def _collect_top_values(df: DataFrame, score: Column, column: str, n: int) -> DataFrame:
    """Collect the top ``n`` values of ``column`` per topic, ordered by descending ``score``."""
    sorted_values = F.sort_array(F.collect_list(F.struct("place", column)))[
        column
    ].alias(column)
    return (
        top_n_per_key(df, _TOPIC_KEYS, [score.desc(), column], n)
        .groupBy(_TOPIC_KEYS)
        .agg(sorted_values)
    )
