"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.sources.scratch import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of the same orderable type. The algorithm alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The number of iterations is polylogarithmic in the component size, the edge count never grows,
    and a node's neighbours are never collected into a list.
    """
    endpoint_cols = edges_df.columns
    links_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links_df = stage(links_df.filter("node != root").distinct())
    while not _is_star_forest(links_df):
        links_df = stage(_small_star(_large_star(links_df)))
    return links_df


def _min_neighbors(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the minimum neighbour of its smaller endpoint."""
    min_neighbors_df = _min_neighbors(links_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(links_df, min_neighbors_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(links_df, _min_neighbors(links_df), ["node"], "inner")
    relinked_df = joined_df.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
    )
    return relinked_df.filter("node != root").distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees_df.filter("side = 0 AND links > 1").isEmpty()
