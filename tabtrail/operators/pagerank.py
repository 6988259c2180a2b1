"""PageRank on a weighted graph, iterated until every score converges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.sources.scratch import truncate_lineage, stage

_ITERATIONS_PER_CHECK = 6


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute each ``node``'s ``score`` from edges with a ``source``, ``target`` and ``weight``.

    Scores are proportional to a random walk's expected visits between teleports, so each node
    starts with unit mass, which is propagated along the edges. This needs no global sum, so several
    iterations run as one job. Once the remaining (``walking``) mass decays by the same factor at
    every node, the future visits form a geometric series and are added in closed form.
    ``tolerance`` bounds each score's relative error.
    """
    transitions_df = stage(_links(nodes_df, edges_df, damping))
    state_df = transitions_df.filter("is_memory").selectExpr(
        "node", "1d AS walking", "0d AS visits"
    )
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            state_df = _step(state_df, transitions_df)
        state_df = truncate_lineage(state_df)
        mass, prev_mass, visits = state_df.agg(
            *map(_sum_or_zero, ("walking", "walked", "visits"))
        ).first()
        decay = mass / prev_mass if prev_mass else 0.0
        max_residual = F.max(F.abs(F.col("walking") - decay * F.col("walked")))
        if not mass or state_df.agg(max_residual).first()[0] <= tolerance * (1 - decay):
            expected_visits = F.col("visits") + F.col("walking") / (1 - decay)
            total_expected_visits = visits + mass / (1 - decay)
            return state_df.select(
                "node", (expected_visits / total_expected_visits).alias("score")
            )


def _links(nodes_df: DataFrame, edges_df: DataFrame, damping: float) -> DataFrame:
    """Return transition probabilities (``chance``), plus self-loops that carry each node's totals."""
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions_df = lookup_join(edges_df, out_weights_df, ["source"], "inner").select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("chance"),
        F.lit(False).alias("is_memory"),
    )
    return transitions_df.unionByName(
        nodes_df.selectExpr(
            "node", "node AS target", "0d AS chance", "true AS is_memory"
        )
    )


def _step(state_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    return (
        lookup_join(transitions_df, state_df, ["node"], "inner")
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("sum(walking * chance) AS walking"),
            F.expr("sum(if(is_memory, walking, 0)) AS walked"),
            F.expr("sum(if(is_memory, visits + walking, 0)) AS visits"),
        )
    )


def _sum_or_zero(name: str) -> Column:
    return F.zeroifnull(F.sum(name))
