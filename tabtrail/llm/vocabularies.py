"""Read the vocabulary files of published tokenizers."""

import base64
import os
from pathlib import Path

import sentencepiece

CONTINUATION_PREFIX = "##"

# Vocabularies are sent to every executor, so their file size is capped.
MAX_FILE_BYTES = 32 << 20

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file into a mapping from token to ID."""
    entries = map(bytes.split, filter(None, _read(path).splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it can't encode every text"
        )
    return ranks


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary, in which continuation pieces are prefixed with ``##``.

    The file either lists one piece per line or is a SentencePiece ``.model``. For SentencePiece,
    pieces with the word-start marker become word-initial pieces, the rest become continuation
    pieces, and single characters are added in both forms.
    """
    content = _read(path)
    if not path.endswith(".model"):
        return content.decode().split()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        subword = piece.removeprefix(_WORD_START_MARKER)
        if not subword or _WORD_START_MARKER in subword:
            continue
        if subword != piece or len(subword) == 1:
            pieces.add(subword)
        if subword == piece or len(subword) == 1:
            pieces.add(CONTINUATION_PREFIX + subword)
    return sorted(pieces)


def _read(path: str) -> bytes:
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()
