"""Top-k search per score window within a tile: one block of anchors against one block of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabtrail.llm.residues import compute_exact_scores, select_primes, compute_residues

MATCH_COLUMNS = ("anchor_id", "window", "vec_id", "score")

# Sentinel for excluded rows; lower than any valid score.
NO_SCORE = -(2**63)

# Scores are computed in batches small enough to fit in the CPU cache.
_ANCHORS_PER_BATCH = 64
_ROWS_PER_BATCH = 1024


def find_top_k_in_tile(
    anchors: pa.Table, rows: pa.Table, scale: float, k: int, same_label: bool
) -> pa.Table:
    """Return the top ``k`` rows in each of an anchor's score ``windows``, excluding the anchor.

    Candidates must have the anchor's label if ``same_label`` is true, and a different label
    otherwise. They are ranked by descending score, with ties broken by ascending id.
    """
    matches = [np.empty((len(MATCH_COLUMNS), 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        matches += _iter_matches(anchors, rows, scale, k, same_label)
    return pa.table(list(np.hstack(matches)), MATCH_COLUMNS)


def _iter_matches(
    anchors: pa.Table, rows: pa.Table, scale: float, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    sort_keys = [
        (name, "ascending")
        for name in (["label", "vec_id"] if same_label else ["vec_id"])
    ]
    tables = anchors, rows = anchors.sort_by(sort_keys), rows.sort_by(sort_keys)
    labels = (
        pa.chunked_array(anchors["label"].chunks + rows["label"].chunks).unique().sort()
    )
    anchor_labels, row_labels = (
        pc.index_in(table["label"], labels).to_numpy() for table in tables
    )
    anchor_ids, row_ids = (table["vec_id"].to_numpy() for table in tables)
    lower_bounds, upper_bounds = _window_bounds(anchors["windows"].combine_chunks())

    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables
    )
    vectors = [
        _quantize(table["embedding"].combine_chunks(), scale, width) for table in tables
    ]
    primes = select_primes(*vectors)
    row_residues = compute_residues(vectors.pop(), primes)
    anchor_residues = compute_residues(vectors.pop(), primes)

    def find_batch_top_k(
        anchor_slice: slice, row_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = compute_exact_scores(
            anchor_residues[:, anchor_slice], row_residues[:, row_slice], primes
        )
        if same_label:
            excluded = anchor_labels[anchor_slice, None] != row_labels[row_slice]
            excluded |= anchor_ids[anchor_slice, None] == row_ids[row_slice]
        else:
            excluded = anchor_labels[anchor_slice, None] == row_labels[row_slice]
        np.putmask(scores, excluded, NO_SCORE)
        window_scores = np.where(
            scores[:, None] <= upper_bounds[anchor_slice, :, None],
            scores[:, None],
            NO_SCORE,
        )
        top_scores, top_indices = _pop_top_k(window_scores, k)
        return top_scores, row_ids[row_slice][top_indices]

    for anchor_slice in _iter_slices(0, len(anchor_ids), _ANCHORS_PER_BATCH):
        start, end = 0, len(row_ids)
        if same_label:
            start, end = np.searchsorted(
                row_labels, anchor_labels[anchor_slice][[0, -1]] + [0, 1]
            )
        if batch_results := [
            find_batch_top_k(anchor_slice, row_slice)
            for row_slice in _iter_slices(start, end, _ROWS_PER_BATCH)
        ]:
            scores, ids = (
                np.concatenate(parts, axis=-1) for parts in zip(*batch_results)
            )
            top_scores, top_indices = _pop_top_k(scores, k)
            anchor_idx, window_idx, _ = in_window = np.nonzero(
                top_scores >= lower_bounds[anchor_slice, :, None]
            )
            matched_ids = ids[anchor_idx, window_idx, top_indices[in_window]]
            yield np.stack(
                [
                    anchor_ids[anchor_slice][anchor_idx],
                    window_idx,
                    matched_ids,
                    top_scores[in_window],
                ]
            )


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pop the top ``k`` scores on the last axis, with their indices; ties go to the lower index."""
    top_scores, top_indices = [], []
    for _ in range(min(k, scores.shape[-1])):
        top_indices.append(scores.argmax(axis=-1, keepdims=True))
        top_scores.append(np.take_along_axis(scores, top_indices[-1], axis=-1))
        np.put_along_axis(scores, top_indices[-1], NO_SCORE, axis=-1)
    return np.concatenate(top_scores, axis=-1), np.concatenate(top_indices, axis=-1)


def _quantize(embeddings: pa.ListArray, scale: float, width: int) -> np.ndarray:
    components = np.floor(embeddings.flatten().to_numpy().astype(np.float64) * scale)
    return _pad_to_matrix(embeddings, components, width, 0)


def _window_bounds(windows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bound matrices, padding shorter lists with empty windows."""
    width = pc.max(pc.list_value_length(windows)).as_py()
    low, high = (windows.flatten().field(name).to_numpy() for name in ("low", "high"))
    return _pad_to_matrix(windows, low, width, 1), _pad_to_matrix(
        windows, high, width, 0
    )


def _pad_to_matrix(
    lists: pa.ListArray, values: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def _iter_slices(start: int, end: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    )
