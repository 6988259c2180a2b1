"""Test vectorized word hashing and hash tables against a pure Python reference."""

import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tabtrail.llm.hashing import HASH_MULTIPLIER, find, build_hash_table
from tabtrail.llm.kneser_ney import STEM_LENGTH, extract_bigrams
from tests.llm.corpora import edge_case_rows, random_text


def reference_tokens(text):
    for is_word, chars in groupby(
        text, lambda char: unicodedata.category(char)[0] in "LMN"
    ):
        word = "".join(char.lower()[0] for char in chars)
        if is_word and len(word) > STEM_LENGTH:
            yield f"{word[:STEM_LENGTH]}-"
        if is_word:
            yield word


def test_hashes_map_one_to_one_to_words_and_stems():
    texts = [text or "" for _, text in edge_case_rows()[:-1]]
    texts += [
        random_text(1, 3000),
        "“Stone” STONES stone—notes tones Größe GRÖßER",
        "a" * 999,
    ]
    tokens = [
        (text_index, token)
        for text_index, text in enumerate(texts)
        for token in reference_tokens(text)
    ]
    bigrams = extract_bigrams(pa.array(texts))
    assert bigrams.text.tolist() == [text_index for text_index, _ in tokens]
    token_strings = [token for _, token in tokens]
    assert (
        len(set(zip(token_strings, bigrams.word)))
        == len(set(token_strings))
        == len(set(bigrams.word))
    )


def test_bigrams_are_independent_of_batching():
    texts = [text or "" for _, text in edge_case_rows()]
    batched = extract_bigrams(pa.array(texts))
    per_text = [extract_bigrams(pa.array([text])) for text in texts]
    assert np.array_equal(
        batched.word, np.concatenate([bigrams.word for bigrams in per_text])
    )
    assert np.array_equal(
        batched.before, np.concatenate([bigrams.before for bigrams in per_text])
    )


@pytest.mark.parametrize("kind", [np.int32, np.int64])
@pytest.mark.parametrize("count", [0, 1, 2, 255, 256, 5000])
def test_lookup_finds_only_inserted_keys(kind, count):
    keys = (
        np.random.default_rng(count)
        .permutation(np.arange(-6000, 6000) * 104_729)
        .astype(kind)
    )
    inserted_keys = keys[:count]
    indices = find(inserted_keys, build_hash_table(inserted_keys), keys)
    assert np.array_equal(indices, np.minimum(np.arange(len(keys)), count))


def test_lookup_handles_collisions_in_last_slot():
    inverse = pow(int(HASH_MULTIPLIER), -1, 2**64)
    keys = np.array([-n * inverse % 2**64 for n in range(1, 42)], np.uint64).view(
        np.int64
    )
    assert find(keys[:40], build_hash_table(keys[:40]), keys).tolist() == list(
        range(41)
    )
