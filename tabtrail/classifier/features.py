"""Feature engineering for the per-site classifiers: TF-IDF title vectors and binary targets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tabtrail.functions.labels import sorted_distinct_labels
from tabtrail.functions.text import null_to_empty, title_terms
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import replicate_per_share, repartition_by_hash
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

MAX_TERMS = 20_000
VOCABULARY_SALT_BUCKETS = 512

TITLE_KEY_COLUMNS = ["domain", "title_key"]


def training_rows(labels: DataFrame) -> DataFrame:
    """Keep rows with a title and a label, excluding the classifier's own predictions."""
    return labels.where(
        F.isnotnull("title")
        & F.exists("topics", F.isnotnull)
        & ~F.col("label_source").eqNullSafe("model")
    ).withColumn("topics", sorted_distinct_labels(F.col("topics")))


def title_key() -> Column:
    """Hash the title into a surrogate key, so long titles aren't copied for every term."""
    return F.unhex(F.sha2("title", 256)).alias("title_key")


def get_distinct_titles(df: DataFrame) -> DataFrame:
    """Return each site's distinct titles with their ``title_key`` and row count (``rows``)."""
    title_counts = df.groupBy("domain", "title").agg(F.count("*").alias("rows"))
    return title_counts.select("*", title_key())


def get_distinct_examples(training_df: DataFrame) -> DataFrame:
    """Like :func:`get_distinct_titles`, but deduplicate on both title and ``topics``."""
    example_counts = training_df.groupBy("domain", "title", "topics").agg(
        F.count("*").alias("rows")
    )
    example_json = F.to_json(F.struct("title", "topics"))
    return example_counts.withColumn("title_key", F.unhex(F.sha2(example_json, 256)))


def with_terms(titles: DataFrame) -> DataFrame:
    """Add a sorted ``terms`` array, including duplicates, unless the column already exists."""
    if "terms" in titles.columns:
        return titles
    return titles.withColumn("terms", F.sort_array(title_terms(F.col("title"))))


def build_vocabulary(
    titles: DataFrame, max_terms: int = MAX_TERMS, heats: int = VOCABULARY_SALT_BUCKETS
) -> DataFrame:
    """Return each site's most frequent terms with their ``term_count`` and ``doc_count``.

    Ties are broken by term in ascending order. Terms are first ranked within ``heats`` salt
    buckets, so no single task ranks all terms of a huge site. The bucket count doesn't affect the
    result.
    """
    is_first_occurrence = ~F.col("term").eqNullSafe(F.get("terms", F.col("place") - 1))
    counts = (
        with_terms(titles)
        .select(
            "domain",
            "rows",
            "terms",
            F.posexplode_outer("terms").alias("place", "term"),
        )
        .where(F.isnotnull("term"))
        .groupBy("domain", "term")
        .agg(
            F.sum("rows").alias("term_count"),
            F.sum(F.when(is_first_occurrence, F.col("rows"))).alias("doc_count"),
        )
    )

    def select_top_terms(terms: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy("domain", *group_cols).orderBy(
            F.desc("term_count"), "term"
        )
        ranked = repartition_by_hash(terms, "domain", *group_cols).withColumn(
            "rank", F.row_number().over(window)
        )
        return ranked.where(F.col("rank") <= max_terms).drop("rank")

    if heats > 1:
        counts = select_top_terms(
            counts.withColumn("heat", F.pmod(F.hash("term"), F.lit(heats))), "heat"
        )
    return select_top_terms(counts.drop("heat"))


def idf(site_rows: Column, doc_count: Column) -> Column:
    """Compute the smoothed inverse document frequency of a term."""
    return F.ln((1 + site_rows) / (1 + doc_count)) + 1


def build_idf_vocabulary(titles: DataFrame) -> DataFrame:
    """Return the output of :func:`build_vocabulary` with each term's ``idf`` added."""
    site_sizes = titles.groupBy("domain").agg(F.sum("rows").alias("site_rows"))
    vocabulary = lookup_join(build_vocabulary(titles), site_sizes, ["domain"], "inner")
    return vocabulary.withColumn(
        "idf", idf(F.col("site_rows"), F.col("doc_count"))
    ).drop("site_rows")


def compute_tfidf_weights(titles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the L2-normalized TF-IDF ``weight`` of each vocabulary term in each distinct title."""
    frequencies = (
        repartition_by_hash(with_terms(titles), *TITLE_KEY_COLUMNS)
        .select(*TITLE_KEY_COLUMNS, F.explode("terms").alias("term"))
        .groupBy(*TITLE_KEY_COLUMNS, "term")
        .agg(F.count("*").alias("frequency"))
    )
    matched_terms = lookup_join(frequencies, vocabulary, ["domain", "term"], "inner")
    tfidf = F.col("frequency") * F.col("idf")
    l2_norm = F.sqrt(
        F.sum(tfidf * tfidf).over(Window.partitionBy("title_key", "domain"))
    )
    return matched_terms.select(
        *TITLE_KEY_COLUMNS, "term", (tfidf / l2_norm).alias("weight")
    )


def cogroup_title_shards(
    titles: DataFrame, sites: DataFrame, titles_per_shard: int
) -> PandasCogroupedOps:
    """Cogroup bounded shards of each site's distinct titles with a copy of that site's rows.

    Adds the shard id (``share``) and ``terms`` to the titles. Titles are shuffled once and tokenized
    afterwards, so terms are never shuffled. Both inputs are read twice, so stage any that are
    expensive to compute.
    """
    titles = titles.where(F.isnotnull("domain"))
    num_shards = F.ceil(F.count("*") / titles_per_shard).alias("shares")
    # Stage these so Spark knows they are small; otherwise it shuffles titles and sites to join them.
    shard_counts = stage(titles.groupBy("domain").agg(num_shards))
    multi_shard_counts = stage(shard_counts.where("shares > 1"))
    sharded_titles = lookup_join(
        titles, multi_shard_counts, ["domain"], "left"
    ).withColumn(
        "share", F.pmod(F.xxhash64(*titles.columns), F.coalesce("shares", F.lit(1)))
    )
    single_shard_sites = sites.join(
        shard_counts.where("shares = 1"), "domain"
    ).withColumn("share", F.lit(0))
    replicated_sites = replicate_per_share(
        sites.join(multi_shard_counts, "domain"), ["domain", "label"]
    ).unionByName(single_shard_sites)
    shard_key = ["domain", "share"]
    terms = title_terms(null_to_empty(F.col("title"))).alias("terms")
    tokenized_titles = repartition_by_hash(sharded_titles, *shard_key).select(
        *titles.columns, "share", terms
    )
    return tokenized_titles.groupBy(shard_key).cogroup(
        repartition_by_hash(replicated_sites, *shard_key).groupBy(shard_key)
    )


def index_site_labels(training_df: DataFrame) -> DataFrame:
    """Return each site's labels with their ``label_index`` in sorted order and ``positive_rows``."""
    label_index = F.row_number().over(Window.partitionBy("domain").orderBy("label")) - 1
    return (
        training_df.select("domain", F.explode("topics").alias("label"))
        .groupBy("domain", "label")
        .agg(F.count("*").alias("positive_rows"))
        .withColumn("label_index", label_index.cast("bigint"))
    )


def label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary target matrix, with one row per training row and label of its site."""
    training_df = training_rows(read_table(spark, data_dir, "url_topics"))
    indicator = F.array_contains("topics", F.col("label")).cast("bigint")
    return lookup_join(
        training_df, index_site_labels(training_df), ["domain"], "inner"
    ).select(
        "domain", "url", "title", "label", "label_index", indicator.alias("indicator")
    )


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's most frequent title unigrams and bigrams with their IDF values."""
    titles = get_distinct_titles(
        training_rows(read_table(spark, data_dir, "url_topics"))
    )
    return build_idf_vocabulary(titles)


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's training titles as sparse unit vectors, one row per title and term."""
    titles = get_distinct_titles(
        training_rows(read_table(spark, data_dir, "url_topics"))
    )
    titles = stage(with_terms(repartition_by_hash(titles, *TITLE_KEY_COLUMNS)))
    weights = compute_tfidf_weights(titles, build_idf_vocabulary(titles))
    return weights.join(titles, ["title_key", "domain"]).select(
        "domain", "title", "term", "weight"
    )
