"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers. This
matches the training shard format, and ``numpy.frombuffer(ids, ID_TYPE)`` reads it without copying.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.batches import SliceFunction, apply_to_texts, make_slice_function
from tabtrail.llm.corpus import to_valid_text, with_fields
from tabtrail.llm.vocabularies import read_ranks

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace, matching \s in the pattern above. Python's \s adds four control characters.
_SPACE = r"[^\S\x1c-\x1f]"

# Safe chunk boundaries: no pre-token spans or looks ahead across a transition from non-whitespace
# to whitespace, or from a letter or digit to punctuation.
_SAFE_SPLIT_PATTERN = re.compile(rf"\S(?={_SPACE})|[^\W_](?=[!-/:-@\[-`{{-~、。，])")

_CHUNK_CHARS = 1 << 16


def with_token_ids(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """Tokenize each text and add ``token_ids`` and ``n_tokens`` columns.

    If ``decode`` is set, also decode the ids in the same pass and add the bytes as ``decoded``.
    Strings that look like special tokens are encoded as ordinary text, and null text yields no
    tokens. ``rank_file`` only needs to be accessible to the submitting process.
    """

    def encode(codec: ByteCodec, text: str) -> tuple:
        ids = codec.encode(text)
        return (
            ids,
            len(ids) // ID_TYPE.itemsize,
            *([codec.decode(ids)] if decode else []),
        )

    schema = "token_ids binary, n_tokens long" + (", decoded binary" if decode else "")
    return _apply_codec(docs, to_valid_text(), schema, rank_file, encode)


def with_decoded_bytes(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null ids decode to empty bytes.

    The bytes aren't interpreted as UTF-8, since a slice of tokens may end mid-character. The result
    is null if the value contains a truncated or unknown id.
    """
    ids = F.coalesce(F.col("token_ids"), F.lit(b""))
    return _apply_codec(
        df, ids, "decoded binary", rank_file, lambda codec, ids: (codec.decode(ids),)
    )


def _apply_codec(
    df: DataFrame, input_col: Column, schema: str, rank_file: str, codec_fn: Callable
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def build_slice_fn() -> SliceFunction:
        return make_slice_function(partial(codec_fn, ByteCodec(broadcast_ranks.value)))

    return with_fields(df, apply_to_texts(input_col, schema, build_slice_fn))


class ByteCodec:
    """A tiktoken wrapper that handles arbitrarily long texts by processing them in chunks."""

    def __init__(self, ranks: Mapping[bytes, int], chunk_chars: int = _CHUNK_CHARS):
        self._new_encoding = partial(
            tiktoken.Encoding, mergeable_ranks=ranks, special_tokens={}
        )
        self._splitting = self._new_encoding("pieces", pat_str=SPLIT_PATTERN)
        self._unsplit = None
        self._chunk_chars = chunk_chars
        self._long_blank = re.compile(
            rf"(?<!{_SPACE})({_SPACE}{{{chunk_chars},}})(?={_SPACE}|\Z)"
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. The result is identical to unchunked encoding."""
        # tiktoken's regex engine overflows its stack on very long whitespace runs, so split out
        # those pre-tokens here and encode them without pre-tokenization.
        segments = (
            self._long_blank.split(text) if len(text) > self._chunk_chars else [text]
        )
        ids = []
        for index, segment in enumerate(segments):
            if index % 2:
                self._unsplit = self._unsplit or self._new_encoding(
                    "whole", pat_str="(?s).+"
                )
                ids.append(self._unsplit.encode_to_numpy(segment))
            else:
                ids.extend(map(self._splitting.encode_to_numpy, self._chunks(segment)))
        return b"".join(chunk.astype(ID_TYPE, copy=False).tobytes() for chunk in ids)

    def decode(self, packed_ids: bytes) -> bytes | None:
        """Decode packed token ids to bytes, or return None if any id is truncated or unknown."""
        if len(packed_ids) % ID_TYPE.itemsize:
            return None
        ids = np.frombuffer(packed_ids, ID_TYPE)
        chunks = (
            ids[i : i + _CHUNK_CHARS].tolist() for i in range(0, len(ids), _CHUNK_CHARS)
        )
        try:
            return b"".join(map(self._splitting.decode_bytes, chunks))
        except KeyError:
            return None

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            boundary = _SAFE_SPLIT_PATTERN.search(text, start + self._chunk_chars)
            end = boundary.end() if boundary else len(text)
            yield text[start:end]
            start = end
