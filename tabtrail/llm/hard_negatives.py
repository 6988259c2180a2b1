"""Hard negative mining for contrastive training: other-label rows that score near a positive."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabtrail.llm.score_tiles import MATCH_COLUMNS, NO_SCORE, find_top_k_in_tile
from tabtrail.operators.layout import (
    repartition_round_robin,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from tabtrail.operators.top_rows import top_n_per_key
from tabtrail.sources.scratch import stage

_MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_COLUMNS)

# Minimum block size when splitting rows only to increase parallelism.
_MIN_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class MiningRule:
    """Parameters for selecting an anchor's positives and negatives.

    Each component ``x`` is quantized to ``floor(scale * x)``. A negative must score between
    ``low_percent`` and ``high_percent`` of its positive's score: lower scores give little training
    signal, and higher ones are likely mislabelled. ``block_components`` approximately limits the
    components in each task's anchor block and row block, and doesn't affect results.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: float = 256
    block_components: int = 1 << 22

    def __post_init__(self):
        if min(self.positives, self.negatives, self.block_components) < 1:
            raise ValueError(
                "positives, negatives and block_components must be positive"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must be in order, and from 0 to 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule = MiningRule()
) -> DataFrame:
    """Mine training triplets from ``vec_id``, ``label`` and ``embedding`` using exact search.

    Rows are ranked by their integer inner product with the anchor, descending, with ties broken by
    ascending id. Positives are the top rows with the anchor's label, excluding the anchor itself.
    Each positive's negatives are the top rows with other labels in its score window. The output has
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives without negatives are omitted, including any scoring below zero.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Rows
    are deduplicated by id, keeping the smallest label and then vector. Short or empty vectors are
    zero-padded. Other columns are ignored, and empty input gives empty output. Vectors large enough
    that a score could overflow a long raise an error.

    Each pair of anchor block and row block is scored in one task, which returns only its top rows.
    Blocks are hashed by id, so frequent labels or vectors cause no skew, and nothing is broadcast.
    """
    register_pickle_by_value()
    vectors = stage(_filter_valid_embeddings(embeddings, is_anchor))
    tiles = _Tiles.of(vectors, rule)
    anchors = vectors.filter("is_anchor")

    unbounded_window = F.struct(
        F.lit(NO_SCORE + 1).alias("low"), F.lit(-NO_SCORE - 1).alias("high")
    )
    positive_matches = tiles.best(
        anchors.withColumn("windows", F.array(unbounded_window)), same_label=True
    )
    score = F.col("score")
    low = -_percent_of(-score, rule.low_percent)
    high = _percent_of(score, rule.high_percent)
    window = F.struct("place", "vec_id", "score", low.alias("low"), high.alias("high"))
    windows = F.sort_array(F.collect_list(window)).alias("windows")
    positives = stage(positive_matches.groupBy("anchor_id").agg(windows))

    anchors_with_windows = anchors.join(
        positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    positive = F.get("windows", F.col("window").cast("int"))
    return (
        tiles.best(anchors_with_windows, same_label=False)
        .join(positives, "anchor_id")
        .select(
            "anchor_id",
            positive["vec_id"].alias("positive_id"),
            F.col("place").cast("int").alias("rank"),
            F.col("vec_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )


@dataclass(frozen=True)
class _Tiles:
    """A partitioning of the score matrix into tiles, one per anchor block and row block."""

    rows: DataFrame
    anchor_blocks: int
    row_blocks: int
    rule: MiningRule

    @classmethod
    def of(cls, vectors: DataFrame, rule: MiningRule) -> "_Tiles":
        aggregates = F.count("*"), F.count_if("is_anchor"), F.max("width")
        num_rows, num_anchors, max_dim = vectors.agg(*aggregates).first()
        block_size = max(1, rule.block_components // (max_dim or 1))
        anchor_blocks = max(1, math.ceil(num_anchors / block_size))
        min_row_blocks = min(
            get_shuffle_partitions(vectors) // anchor_blocks,
            num_rows // _MIN_BLOCK_ROWS,
        )
        return cls(
            vectors,
            anchor_blocks,
            max(1, math.ceil(num_rows / block_size), min_row_blocks),
            rule,
        )

    def best(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Return the top-k rows in each of the anchors' score ``windows``, ranked by ``place``."""
        scale = self.rule.scale
        k = self.rule.positives if same_label else self.rule.negatives
        grid_rows = self.anchor_blocks
        grid_cols = self.row_blocks
        anchor_block, row_block = (
            F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (grid_rows, grid_cols)
        )
        anchor_tile_ids = F.sequence(
            anchor_block * grid_cols, (anchor_block + 1) * grid_cols - 1
        )
        row_tile_ids = F.sequence(
            row_block, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols)
        )
        matches = (
            _group_by_tile(anchors, anchor_tile_ids, "windows")
            .cogroup(_group_by_tile(self.rows, row_tile_ids))
            .applyInArrow(
                lambda left, right: find_top_k_in_tile(
                    left, right, scale, k, same_label
                ),
                _MATCH_SCHEMA,
            )
        )
        return top_n_per_key(
            matches, ["anchor_id", "window"], [F.desc("score"), "vec_id"], k
        )


def _group_by_tile(
    vectors: DataFrame, tile_ids: Column, *extra_cols: str
) -> GroupedData:
    # Alias the columns to give them new attribute ids, since the sides of a cogroup can't share any.
    aliased_cols = [
        F.col(name).alias(name)
        for name in ("vec_id", "label", "embedding", *extra_cols)
    ]
    replicated_df = vectors.select(F.explode(tile_ids).alias("tile"), *aliased_cols)
    partition_id = (F.col("tile") % get_shuffle_partitions(vectors)).cast("int")
    return repartition_round_robin(
        replicated_df.withColumn("turn", partition_id), "turn"
    ).groupBy("turn", "tile")


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Keep rows with an id, a label and a finite vector, and deduplicate them by id."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    df = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    return (
        df.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
        .groupBy("vec_id")
        .agg(
            F.min(F.struct("label", "embedding")).alias("row"),
            F.max("is_anchor").alias("anchor"),
        )
        .selectExpr(
            "vec_id", "row.*", "anchor AS is_anchor", "size(row.embedding) AS width"
        )
    )


def _percent_of(score: Column, percent: int) -> Column:
    """Return ``floor(score * percent / 100)``, using decimal arithmetic to avoid overflow."""
    return F.floor(score.cast("decimal(19, 0)") * percent / 100).cast("long")
