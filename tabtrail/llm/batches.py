"""Utilities for processing text columns in Python in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabtrail.operators.layout import register_pickle_by_value

_SLICE_BYTES = 1 << 20

SliceFunction = Callable[[pa.Array], Iterable]


def apply_to_texts(
    texts: Column, schema: str, fn_factory: Callable[[], SliceFunction]
) -> Column:
    """Apply an Arrow UDF to non-null ``texts``, returning a struct column with the given schema.

    ``fn_factory`` is called once per task. The function it returns receives about 1 MB of whole
    texts per call and must return one sequence of values per field.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = None
        for chunk in (chunk for batch in batches for chunk in _iter_text_slices(batch)):
            slice_fn = slice_fn or fn_factory()
            columns = [
                pa.array(values, field.type)
                for values, field in zip(slice_fn(chunk), fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    register_pickle_by_value()
    # Mark the UDF as nondeterministic so that a filter on its result doesn't evaluate it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(texts)


def make_slice_function(row_fn: Callable) -> SliceFunction:
    """Wrap a function that maps one text to a tuple of fields for use in :func:`apply_to_texts`."""
    return lambda texts: zip(*map(row_fn, texts.to_pylist()))


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about 1 MB of data in the given column."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in _iter_slice_bounds(batch[column])
    )


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[start:end] for start, end in _iter_slice_bounds(texts))


def _iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` bounds of slices that hold at most 1 MB plus their first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    starts = np.unique(slice_ids, return_index=True)[1].tolist()
    return zip(starts, [*starts[1:], len(texts)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: ``vocabulary[ids[i]]`` belongs to text ``text[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens)
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], text_indices[is_word]
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | None, num_groups: int
) -> np.ndarray:
    """Sum integer ``values`` per group, or count each group's members if ``values`` is None."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)
