"""Executor-side Arrow functions that each process one bounded shard of a site's titles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabtrail.classifier.scaling import link_bigram_terms
from tabtrail.classifier.solver import LbfgsOptimizer, LabelProblem, SparseDesignMatrix

_CLASSIFIER_SCHEMA = pa.schema(
    {
        "domain": pa.string(),
        "label": pa.string(),
        "training_rows": pa.int64(),
        "positive_rows": pa.int64(),
        "terms": pa.int64(),
        "objective": pa.float64(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "vocabulary": pa.list_(pa.string()),
        "idf": pa.list_(pa.float64()),
    }
)

# Label blocks are sized so that their product with the design matrix fits in the CPU cache.
_MAX_CELLS_PER_BLOCK = 1 << 17

# Vectors are serialized in batches of about 500 KB, which Spark passes to Python as raw bytes
# rather than element by element.
_ROWS_PER_PACK = 2_000


def fit_share(examples: pa.Table, site: pa.Table) -> pa.Table:
    """Fit one shard of a small site's labels. The first shard also returns the vocabulary."""
    examples = examples.sort_by("title_key")
    site_info = site.select(
        ["domain", "training_rows", "terms", "share", "shares"]
    ).to_pylist()[0]
    shard_id = site_info.pop("share")
    num_shards = site_info.pop("shares")
    sample_weights = examples["rows"].to_numpy()
    matrix = SparseDesignMatrix(
        *_compute_tfidf_entries(examples, site), examples.num_rows
    )
    topics = examples["topics"].combine_chunks()
    links = link_bigram_terms(
        site["vocabulary"][0].as_py(), site["idf"][0].values.to_numpy()
    )

    def fit_block(labels: list[str]) -> list[dict]:
        targets = _build_indicator_matrix(topics, labels)
        positive_counts = (targets * sample_weights).sum(axis=1)
        problems = [
            LabelProblem(label=label, positive_rows=n, **site_info)
            for label, n in zip(labels, positive_counts)
        ]
        optimizer = LbfgsOptimizer(problems, links=links)
        while len(optimizer.waiting):
            loss_args = (
                targets[optimizer.waiting],
                optimizer.trials,
                optimizer.wants_curvature,
            )
            optimizer.advance(matrix.log_loss(sample_weights, *loss_args))
        return optimizer.fits

    labels = sorted(topics.flatten().unique().to_pylist())[shard_id::num_shards]
    fits = [
        fit
        for block in _iter_label_blocks(len(labels), matrix)
        for fit in fit_block(labels[block])
    ]
    if shard_id == 0:
        fits += site.select([*site_info, "vocabulary", "idf"]).to_pylist()
    return pa.Table.from_pylist(fits, _CLASSIFIER_SCHEMA)


def vectorize_share(examples: pa.Table, site: pa.Table) -> pa.Table:
    """Convert a shard of a large site's examples to labelled vectors, one batch per ``pack``."""
    row_indices, col_indices, values = _compute_tfidf_entries(examples, site)
    offsets = np.searchsorted(row_indices, np.arange(examples.num_rows + 1))
    vectors = (
        examples.select(["topics", "rows"])
        .append_column(
            "columns", pa.ListArray.from_arrays(offsets, col_indices.astype(np.int32))
        )
        .append_column("values", pa.ListArray.from_arrays(offsets, values))
    )
    batch_starts = range(0, vectors.num_rows, _ROWS_PER_PACK)
    batches = pa.array(
        [
            _serialize_vectors(vectors.slice(start, _ROWS_PER_PACK))
            for start in batch_starts
        ],
        pa.binary(),
    )
    return examples.select(["domain", "share"])[: len(batches)].append_column(
        "pack", batches
    )


def share_log_losses(batches: pa.Table, trials: pa.Table) -> pa.Table:
    """Compute the ``log_loss`` of serialized vector batches at each label's ``trial`` point."""
    losses = []
    if batches.num_rows and trials.num_rows:
        examples = pa.concat_tables(
            pa.ipc.open_stream(batch.as_py()).read_all() for batch in batches["pack"]
        )
        col_indices, values, topics = (
            examples[name].combine_chunks() for name in ("columns", "values", "topics")
        )
        coo_arrays = (
            pc.list_parent_indices(col_indices),
            col_indices.flatten(),
            values.flatten(),
        )
        matrix = SparseDesignMatrix(
            *(array.to_numpy() for array in coo_arrays), examples.num_rows
        )
        targets = _build_indicator_matrix(topics, trials["label"].to_pylist())
        points = np.stack(
            [np.frombuffer(trial) for trial in trials["trial"].to_pylist()]
        )
        sample_weights = examples["rows"].to_numpy()
        include_curvature = pc.any(trials["curvature"]).as_py()
        for block in _iter_label_blocks(len(points), matrix):
            losses.extend(
                matrix.log_loss(
                    sample_weights, targets[block], points[block], include_curvature
                )
            )
    serialized_losses = pa.array([loss.tobytes() for loss in losses], pa.binary())
    return trials.select(["domain", "label"])[: len(losses)].append_column(
        "log_loss", serialized_losses
    )


def predict_share(pages: pa.Table, classifier: pa.Table) -> pa.Table:
    """Replace the pages' ``terms`` with the ``topics`` predicted by their site's classifier."""
    if not classifier.num_rows:
        pages = pages.slice(0, 0)
    topics = _predict(pages, classifier.sort_by("label")) if pages.num_rows else []
    output = pages.drop_columns(["share", "terms"])
    return output.append_column("topics", pa.array(topics, pa.list_(pa.string())))


def _predict(pages: pa.Table, classifier: pa.Table) -> list[list[str]]:
    matrix = SparseDesignMatrix(
        *_compute_tfidf_entries(pages, classifier[-1:]), pages.num_rows
    )
    topics = [[] for _ in range(pages.num_rows)]
    for fit in classifier[:-1].to_struct_array():
        label = fit["label"].as_py()
        positive_indices = range(pages.num_rows)
        if fit["weights"].is_valid:
            point = np.append(fit["intercept"].as_py(), fit["weights"].values)
            positive_indices = np.flatnonzero(matrix.scores(point[None]) > 0)
        for page_index in positive_indices:
            topics[page_index].append(label)
    return topics


def _serialize_vectors(vectors: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, vectors.schema) as writer:
        writer.write_table(vectors)
    return sink.getvalue().to_pybytes()


def _iter_label_blocks(num_labels: int, matrix: SparseDesignMatrix) -> Iterator[slice]:
    block_size = max(1, _MAX_CELLS_PER_BLOCK // matrix.cells)
    return (
        slice(start, start + block_size) for start in range(0, num_labels, block_size)
    )


def _count_known_values(
    lists: pa.ListArray, known_values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count ``known_values`` in each list, returning list indices, value indices and counts."""
    value_indices = pc.index_in(lists.flatten(), known_values)
    list_indices = (
        pc.list_parent_indices(lists).filter(value_indices.is_valid()).to_numpy()
    )
    flat_indices, counts = np.unique(
        list_indices * len(known_values) + value_indices.drop_null().to_numpy(),
        return_counts=True,
    )
    return *np.divmod(flat_indices, max(len(known_values), 1)), counts


def _build_indicator_matrix(topics: pa.ListArray, labels: list[str]) -> np.ndarray:
    """Build a boolean target matrix with one row per label and one column per example."""
    example_indices, label_indices, _ = _count_known_values(
        topics, pa.array(labels, pa.string())
    )
    targets = np.zeros((len(labels), len(topics)), bool)
    targets[label_indices, example_indices] = True
    return targets


def _compute_tfidf_entries(
    titles: pa.Table, site: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the COO entries of the titles' L2-normalized TF-IDF vectors.

    Shared by single-task training, distributed training and prediction.
    """
    terms = titles["terms"].combine_chunks()
    vocabulary = site["vocabulary"][0].values
    row_indices, col_indices, counts = _count_known_values(terms, vocabulary)
    tfidf = counts * site["idf"][0].values.to_numpy()[col_indices]
    return (
        row_indices,
        col_indices,
        tfidf / np.sqrt(np.bincount(row_indices, tfidf**2))[row_indices],
    )
