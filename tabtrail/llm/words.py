"""Word tokenization for the operators that ignore case and punctuation."""

import re

# One or more ASCII letters, ASCII digits or non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A bytes.translate table that lowercases A-Z and replaces word separators with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()


def folded_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing A-Z."""
    return text.translate(WORD_NORMALIZATION_TABLE).split()
