"""Navigation reports: site transitions, URL hierarchies and search terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions import urls
from tabtrail.functions.times import QUICK_SWITCH_SECONDS
from tabtrail.operators import sessions
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import filter_without_pushdown
from tabtrail.operators.pagerank import pagerank
from tabtrail.plans.staging import with_url_parts
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

_DEPTH_COLUMNS = ["domain_depth_1", "domain_depth_2", "domain_depth_3"]


def extract_site_transitions(history: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive visits in a session on different non-null domains."""
    return (
        sessions.account_timeline(history, carry=["domain"])
        .filter(
            ~sessions.is_session_start() & (F.col("previous.domain") != F.col("domain"))
        )
        .select(
            "account_id",
            F.col("previous.domain").alias("from_domain"),
            F.col("domain").alias("to_domain"),
            sessions.seconds_since_previous().alias("seconds"),
        )
    )


def count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions per site pair, with their share of the source site's outbound total."""
    pair_counts = stage(
        extract_site_transitions(history)
        .groupBy("from_domain", "to_domain")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_if(F.col("seconds") <= QUICK_SWITCH_SECONDS).alias("quick_moves"),
        )
    )
    outbound_totals = pair_counts.groupBy("from_domain").agg(
        F.sum("moves").alias("leaving")
    )
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return lookup_join(pair_counts, outbound_totals, ["from_domain"], "inner").select(
        *pair_counts.columns, share
    )


def rank_sites(history: DataFrame) -> DataFrame:
    """Compute each visited site's PageRank and its inbound and outbound transition counts."""
    transition_counts = (
        extract_site_transitions(history).groupBy("from_domain", "to_domain").count()
    )
    edges = stage(transition_counts.toDF("source", "target", "weight"))
    nodes = (
        history.dropna(subset=["datetime", "domain"])
        .selectExpr("domain AS node")
        .distinct()
    )
    ranked = pagerank(nodes, edges)
    for endpoint_col, output_col in (("target", "moves_in"), ("source", "moves_out")):
        totals = edges.groupBy(F.col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )
        ranked = ranked.join(totals, "node", "left")
    return ranked.fillna(0).selectExpr(
        "node AS domain", "moves_in", "moves_out", "score"
    )


def build_url_hierarchy(history: DataFrame) -> DataFrame:
    """Build a tree of hosts and two path levels, with visits, URLs, accounts and parent shares."""
    pages = _explode_hierarchy_nodes(_with_url_prefixes(history.groupBy("url").count()))
    visitors = _explode_hierarchy_nodes(
        _with_url_prefixes(history.select("account_id", "url")).distinct()
    )
    node_key = ["depth", "node"]
    measures = [F.sum("count").alias("visits"), F.count("*").alias("urls")]
    traffic = stage(pages.groupBy(*node_key, "parent").agg(*measures))
    account_counts = visitors.groupBy(node_key).agg(
        F.count_distinct("account_id").alias("accounts")
    )

    parents = traffic.selectExpr(
        "depth + 1 AS depth", "node AS parent", "visits AS parent_visits"
    )
    total_visits = traffic.filter("depth = 1").agg(F.sum("visits")).scalar()
    share = F.col("visits") / F.coalesce("parent_visits", total_visits)
    return lookup_join(
        traffic.join(account_counts, node_key), parents, ["depth", "parent"], "left"
    ).select(
        *node_key,
        "parent",
        "visits",
        "urls",
        "accounts",
        share.alias("share_of_parent")
    )


def count_searches(history: DataFrame) -> DataFrame:
    """Count searches per term, parsed from the ``q`` query parameter of any site's URLs."""
    term = urls.normalize_search_term(F.col("text")).alias("term")
    searches = (
        history.filter(F.col("url").contains("q="))
        .withColumn("text", urls.extract_search_query(F.col("url")))
        .select(term, "account_id", "datetime")
    )
    return (
        filter_without_pushdown(searches, F.isnotnull("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
        )
    )


def domain_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site-to-site transitions within sessions, and how many are quick switches."""
    return count_transitions(read_table(spark, data_dir, "raw_history"))


def domain_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by PageRank over the graph of within-session transitions."""
    return rank_sites(read_table(spark, data_dir, "raw_history"))


def url_hierarchy_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down report from hosts into their first two path levels."""
    return build_url_hierarchy(read_table(spark, data_dir, "raw_history"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search terms with their search and account counts and first and last timestamps."""
    return count_searches(read_table(spark, data_dir, "raw_history"))


def _with_url_prefixes(df: DataFrame) -> DataFrame:
    """Replace ``url`` with its three prefixes, dropping rows whose URL has no host."""
    prefixes = with_url_parts(df).select(*df.drop("url").columns, *_DEPTH_COLUMNS)
    return filter_without_pushdown(prefixes, F.isnotnull(_DEPTH_COLUMNS[0]))


def _explode_hierarchy_nodes(df: DataFrame) -> DataFrame:
    """Explode each row into its three hierarchy nodes, adding ``depth`` and ``parent``."""
    return df.select(
        "*", F.posexplode(F.array(_DEPTH_COLUMNS)).alias("index", "node")
    ).withColumns(
        {
            "depth": (F.col("index") + 1).cast("bigint"),
            "parent": F.get(F.array(_DEPTH_COLUMNS), F.col("index") - 1),
        }
    )
