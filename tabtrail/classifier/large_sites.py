"""Distributed training for sites whose feature vectors don't fit in a single task.

The vectors stay cached in shards of bounded size, and the optimizer state is a table with one row
per site and label. Each iteration sends every label's trial point to its site's shards, sums their
losses and gradients, and writes the next state table. All labels of all sites iterate together, so
the number of jobs doesn't depend on how many there are, and no weights pass through the driver.
Losing an executor only costs its part of one iteration. The task count is derived from the number
of vectors and labels, regardless of how many partitions the session uses for larger tables.

Spark ML would run one job per label and iteration, and the way it rescales sparse features takes
ten times as many iterations on this objective.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabtrail.classifier import features, tasks
from tabtrail.classifier.scaling import link_bigram_terms
from tabtrail.classifier.solver import LbfgsOptimizer, LabelProblem
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import (
    replicate_per_share,
    repartition_round_robin,
    get_task_slots,
    round_robin_index,
)
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.scratch import stage, iterate_until

ROWS_PER_SHARE = 20_000

# A task processes about this many of a site's labels: 20 MB of trial points at 20,000 terms. Sites
# with more labels have their vectors replicated once per label block.
LABELS_PER_BLOCK = 128

# A trial point and its gradient are shuffled once per tile, which is a group of this many shards.
_SHARDS_PER_TILE = 3
_TILES_PER_TASK = 8

# Each iteration is a Spark job. A longer history than in single-task training saves about a fifth
# of them.
_LBFGS_HISTORY_SIZE = 20

# A label's state takes up to 2.5 MB, and Parquet buffers everything a task writes.
_LABELS_PER_FILE = 8

# Up to this many tasks, the state files give enough parallelism for replicating trial points.
_SMALL_TASK_COUNT = 16

_LABEL_KEY = ["domain", "label"]
_TILE_KEY = ["turn", "domain", "block"]
_VECTORS_SCHEMA = "domain string, share bigint, pack binary"
_LOG_LOSS_SCHEMA = "domain string, label string, log_loss binary"
_PROGRESS_SCHEMA = (
    "block bigint, shares bigint, trial binary, curvature boolean, descent binary"
)


def fit_large_sites(examples: DataFrame, sites: DataFrame) -> DataFrame:
    """Fit a model for each label of ``sites``, which holds each site's size and vocabulary."""
    site_examples = lookup_join(
        examples.drop("terms"), sites.select("domain"), ["domain"], "left_semi"
    )
    shards = features.cogroup_title_shards(
        site_examples, sites.withColumn("label", F.lit("")), ROWS_PER_SHARE
    )
    vectors = shards.applyInArrow(tasks.vectorize_share, _VECTORS_SCHEMA)
    vectors = stage(
        vectors.withColumn("share", F.expr(f"share div {_SHARDS_PER_TILE}"))
    )
    problems = stage(_build_label_problems(site_examples, vectors, sites))
    blocks = problems.groupBy("domain", "block", "shares").count()
    num_tasks = _choose_task_count(blocks)

    replicated_vectors = lookup_join(
        vectors, blocks.select("domain", "block"), ["domain"], "inner"
    )
    tiles = (
        _repartition_by_tile(replicated_vectors, num_tasks)
        .sortWithinPartitions(_TILE_KEY)
        .persist()
    )
    try:
        # Materialize the cache so Spark knows the tiles' partitioning and never reshuffles them.
        tiles.count()
        step = partial(_step, tiles, files=num_tasks)
        states = iterate_until(
            _advance_states(problems, num_tasks), step, _all_labels_finished
        )
    finally:
        tiles.unpersist()
    return states.drop(*StructType.fromDDL(_PROGRESS_SCHEMA).names)


def _build_label_problems(
    examples: DataFrame, vectors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Build one :class:`LabelProblem` row per label.

    Each row also has the label's ``block`` and its site's vocabulary and tile count (``shares``).
    """
    labels = (
        examples.select("domain", "rows", F.explode("topics").alias("label"))
        .groupBy(_LABEL_KEY)
        .agg(F.sum("rows").alias("positive_rows"))
    )
    block_counts = labels.groupBy("domain").agg(
        F.ceil(F.count("*") / LABELS_PER_BLOCK).alias("blocks")
    )
    tile_counts = vectors.groupBy("domain").agg((F.max("share") + 1).alias("shares"))
    site_layouts = sites.join(block_counts, "domain").join(tile_counts, "domain")
    block = F.pmod(F.xxhash64("label"), "blocks").alias("block")
    return lookup_join(labels, site_layouts, ["domain"], "inner").select(
        *LabelProblem._fields, "vocabulary", "idf", block, "shares"
    )


def _choose_task_count(blocks: DataFrame) -> int:
    """Return the smallest task count that utilizes the cluster and bounds the data per task."""
    num_tiles, num_labels = blocks.agg(F.sum("shares"), F.sum("count")).first()
    min_tasks = math.ceil(
        max(num_tiles / _TILES_PER_TASK, num_labels / _LABELS_PER_FILE)
    )
    return max(min_tasks, min(num_tiles, get_task_slots(blocks)))


def _repartition_by_tile(rows: DataFrame, files: int) -> DataFrame:
    partition_index = round_robin_index(["domain", "block"], F.col("share"))
    return repartition_round_robin(
        rows.withColumn("turn", partition_index), "turn", files
    )


def _step(tiles: DataFrame, states: DataFrame, files: int) -> DataFrame:
    """Update the states with one pass over the vectors. Finished labels have a null ``trial``."""
    active_states = states.where("trial IS NOT NULL")
    trial_cols = [*_LABEL_KEY, "block", "trial", "curvature"]
    if files <= _SMALL_TASK_COUNT:
        trials = active_states.selectExpr(
            *trial_cols, "explode(sequence(0, shares - 1)) AS share"
        )
    else:
        trials = replicate_per_share(
            active_states.select(*trial_cols, "shares"), _LABEL_KEY, files
        )
    log_losses = (
        tiles.groupBy(_TILE_KEY)
        .cogroup(_repartition_by_tile(trials, files).groupBy(_TILE_KEY))
        .applyInArrow(tasks.share_log_losses, _LOG_LOSS_SCHEMA)
    )
    return _advance_states(
        states.unionByName(log_losses, allowMissingColumns=True), files
    )


def _all_labels_finished(states: DataFrame) -> bool:
    """Return whether every label has finished.

    ``isEmpty`` would launch a task per file, whereas this stops at the first match.
    """
    return not states.where("shares IS NOT NULL").selectExpr("shares").take(1)


def _advance_states(rows: DataFrame, files: int) -> DataFrame:
    """Update each label's state from its log losses, or initialize it from its problem row."""
    state_schema = StructType.fromDDL(
        f"{TABLE_SCHEMAS['classifiers']}, {_PROGRESS_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(state_schema)

    def advance_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_rows = (row for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_pylist(
            [_compute_next_state(label_rows)], arrow_schema
        )

    return (
        rows.repartition(files, *_LABEL_KEY)
        .groupBy(_LABEL_KEY)
        .applyInArrow(advance_label, state_schema)
    )


def _compute_next_state(rows: Iterator[dict]) -> dict:
    state, total_log_loss = {}, 0
    for row in rows:
        if row.get("log_loss"):
            total_log_loss = total_log_loss + np.frombuffer(row["log_loss"])
        else:
            state = row
    if "descent" not in state:
        links = link_bigram_terms(state.pop("vocabulary"), state.pop("idf"))
        optimizer = LbfgsOptimizer(
            [LabelProblem(*map(state.get, LabelProblem._fields))],
            _LBFGS_HISTORY_SIZE,
            links,
        )
    elif state["descent"] is None:
        return state
    else:
        optimizer = cloudpickle.loads(state["descent"])
        optimizer.advance(total_log_loss[None])
    if not len(optimizer.waiting):
        return optimizer.fits[0]
    return state | {
        "trial": optimizer.trials.tobytes(),
        "curvature": optimizer.wants_curvature,
        "descent": cloudpickle.dumps(optimizer),
    }
