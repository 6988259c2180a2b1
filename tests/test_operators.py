"""Test joins, medians, connected components, PageRank and k-means against brute-force results."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabtrail.operators.components import connected_components
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.kmeans import kmeans
from tabtrail.operators.medians import exact_medians
from tabtrail.operators.pagerank import pagerank
from tabtrail.plain_sql import render_sql
from tabtrail.reports import habits, navigation
from tests.support.compare import assert_same_rows, run_sql, read_table_rows


def test_skew_join_optimization_applies_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "hash(id) AS page"
    )
    lookup_df = (
        spark.range(2_000)
        .groupBy((F.col("id") % 999).alias("key"))
        .agg(F.max("id").alias("top"))
    )
    result_df = (
        lookup_join(skewed_df, lookup_df, ["key"], "left")
        .groupBy("key")
        .agg(F.max("page"), F.max("top"))
    )
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_keys_df = spark.range(3).selectExpr("int(id) AS id")
    assert lookup_join(int_keys_df, spark.range(2), ["id"], "left_semi").count() == 2


def test_exact_medians(spark):
    rng = random.Random(4)
    groups = {
        "single": [5],
        "two bands": [4_095, 4_096],
        "far apart": [-9_000, 3, 70_000, 10**9],
    }
    for size in range(1, 40):
        groups[str(size)] = rng.choices(
            [0, 1, 4_095, 4_096, 8_192, rng.randrange(10**6)], k=size
        )
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values],
        "key string, value bigint",
    )
    medians_df = exact_medians(
        df.groupBy("key", "value").count(), ["key"], "value", "median"
    )
    assert_same_rows(
        medians_df,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(599, n) for n in range(400, 599)],
        (700, 701),
        (701, 702),
        (702, 700),
        (800, 800),
    ]
    components = {0: range(1, 300), 400: range(401, 600), 700: (701, 702)}
    actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        actual_df,
        [(node, root) for root, nodes in components.items() for node in nodes],
    )


def reference_pagerank(nodes, edges, damping=0.85):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T, teleport
            ).tolist(),
        )
    )


@pytest.mark.parametrize(
    "edges", [[], [(0, 1, 2), (1, 2, 1)], [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1)]]
)
def test_pagerank_with_dangling_nodes_and_rank_sinks(spark, edges):
    ranks_df = pagerank(
        spark.range(5).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
        damping=0.5,
    )
    assert_same_rows(
        ranks_df, reference_pagerank(list(range(5)), edges, 0.5).items(), 1e-8
    )


def test_domain_navigation_rank(spark, data_dir):
    edges = [
        row[:3]
        for row in run_sql(data_dir, render_sql("domain_transitions")).fetchall()
    ]
    sites = sorted(
        {v["domain"] for v in read_table_rows(data_dir, "raw_history") if v["datetime"]}
        - {None}
    )
    expected = [
        (
            site,
            *[sum(edge[2] for edge in edges if edge[end] == site) for end in (1, 0)],
            score,
        )
        for site, score in reference_pagerank(sites, edges).items()
    ]
    assert_same_rows(navigation.domain_navigation_rank(spark, data_dir), expected, 1e-8)


def assert_converged(vectors, clusters, distances, k):
    """Assert cluster IDs follow first appearance and at least 99% of points use the nearest centroid."""
    assert list(dict.fromkeys(clusters)) == list(range(k))
    vectors, clusters = np.array(vectors), np.array(clusters)
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(k)]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        sq_distances[np.arange(len(vectors)), clusters], abs=1e-12
    )
    assert np.mean(np.array(distances) <= sq_distances.min(axis=1) + 1e-12) >= 0.99


@pytest.mark.parametrize(
    ("size", "vector", "clusters"),
    [
        (30_000, "array(sin(id), cos(id * id))", 4),
        (90_000, "array(if(id < 3, id / 3, 1d))", 4),
        (50, "array(id % 2 / 3)", 2),
        (1, "array(0.5d)", 1),
    ],
)
def test_kmeans_with_input_larger_than_init_sample_or_few_distinct_points(
    spark, size, vector, clusters
):
    points_df = spark.range(size).selectExpr("id", f"{vector} AS vector")
    rows = sorted(kmeans(points_df, "id", "vector", 4).collect())
    assert_converged(*list(zip(*rows))[1:], clusters)
    assert sorted(kmeans(points_df.repartition(3), "id", "vector", 4).collect()) == rows


def test_account_habit_clusters(spark, data_dir):
    hourly_visits = Counter(
        (v["account_id"], v["datetime"].hour)
        for v in read_table_rows(data_dir, "raw_history")
        if v["datetime"]
    )
    accounts = sorted({account for account, _ in hourly_visits})
    counts = np.array(
        [[hourly_visits[account, hour] for hour in range(24)] for account in accounts]
    )
    rows = sorted(habits.account_habit_clusters(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(accounts, counts.sum(axis=1), counts.argmax(axis=1))
    )
    assert_converged(
        counts / counts.sum(axis=1, keepdims=True), *list(zip(*rows))[3:], 4
    )
