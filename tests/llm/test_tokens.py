"""Test BPE token IDs and WordPiece counts against tiktoken and tokenizers run on unchunked texts."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from tabtrail.llm.byte_bpe import (
    ID_TYPE,
    SPLIT_PATTERN,
    ByteCodec,
    with_decoded_bytes,
    with_token_ids,
)
from tabtrail.llm.queries import (
    PIECE_FILE,
    RANK_FILE,
    document_token_counts,
    document_token_digests,
)
from tabtrail.llm.vocabularies import (
    read_ranks,
    read_word_pieces,
    resolve_tokenizer_path,
)
from tabtrail.llm.word_pieces import LongestMatchAutomaton, with_token_counts
from tests.llm.corpora import (
    make_corpus,
    needs_vocabularies,
    edge_case_rows,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, read_table_rows

pytestmark = needs_vocabularies


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def plain_ids(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@pytest.fixture(scope="module")
def plain_counts():
    pieces = ["[UNK]", *read_word_pieces(resolve_tokenizer_path(PIECE_FILE))]
    vocab = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocab, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def count_tokens(text):
        encoded = tokenizer.encode(text or "")
        return len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)

    return count_tokens


@pytest.mark.parametrize("chunk_chars", [1, 2, 5])
def test_chunking_at_safe_boundaries_preserves_token_ids(ranks, plain_ids, chunk_chars):
    codec = ByteCodec(ranks, chunk_chars)
    rng = random.Random(chunk_chars)
    pieces = [
        *"   \n\n\t\x1c\x85\xa0'.,_。é日1²🙂",
        "the",
        "'s",
        "'ll",
        "re",
        "\r\n",
        "  ",
    ]
    for _ in range(2000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert codec.encode(text) == plain_ids(text), repr(text)


def test_long_whitespace_run_round_trips(ranks):
    codec = ByteCodec(ranks)
    text = "a" + " " * 1_500_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_edge_case_rows_round_trip(spark, plain_ids):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    encoded = with_token_ids(docs, resolve_tokenizer_path(RANK_FILE))
    result = with_decoded_bytes(encoded, resolve_tokenizer_path(RANK_FILE)).collect()
    assert len(result) == len(edge_case_rows()) and all(map(untouched, result))
    for row in result:
        assert row.token_ids == plain_ids(row.text) and 4 * row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode()


def test_decoding_returns_raw_bytes_or_null(spark, ranks):
    partial_char_token = ranks[b"\xc3"].to_bytes(4, "little")
    values = [partial_char_token, None, b"\x01", b"\xff\xff\xff\x0f"]
    token_ids_df = spark.createDataFrame(
        [(value,) for value in values], "token_ids binary"
    )
    decoded = with_decoded_bytes(
        token_ids_df, resolve_tokenizer_path(RANK_FILE)
    ).collect()
    assert [row.decoded for row in decoded] == [b"\xc3", b"", None, None]


def test_rank_file_must_cover_every_byte(tmp_path):
    (tmp_path / "partial.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(str(tmp_path / "partial.tiktoken"))


def test_automaton_counts_equal_greedy_longest_match():
    def count_greedy(word, pieces, prefix=""):
        for end in range(len(word), 0, -1):
            if prefix + word[:end] in pieces:
                remaining_count = count_greedy(word[end:], pieces, "##")
                return remaining_count + 1 if remaining_count or end == len(word) else 0
        return 0

    rng = random.Random(0)
    for _ in range(300):
        subwords = ["".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(40)]
        pieces = {rng.choice(["", "##"]) + subword for subword in subwords}
        automaton = LongestMatchAutomaton(pieces)
        for length in range(14):
            word = "".join(rng.choices("abc", k=length))
            assert automaton.count(word) == count_greedy(word, pieces)


def test_token_counts_match_reference_for_edge_cases(spark, plain_counts):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    result = with_token_counts(docs, resolve_tokenizer_path(PIECE_FILE)).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        assert (row.n_words, row.n_tokens, row.n_unknown) == plain_counts(row.text)
        assert untouched(row, ["n_words"])


def test_token_counts_with_text_vocabulary_and_very_long_word(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##aff\n##able\na\n##a\n!\n")
    docs = make_corpus(spark, [(1, "unaffable! unknown " + "a" * 300_000)])
    counts_df = with_token_counts(docs, str(tmp_path / "vocab.txt"))
    assert counts_df.first()[2:] == (4, 3 + 1 + 1 + 300_000, 1)


def test_handles_empty_corpus(spark):
    assert (
        with_token_ids(
            make_corpus(spark, []), resolve_tokenizer_path(RANK_FILE)
        ).collect()
        == []
    )
    assert (
        with_token_counts(
            make_corpus(spark, []), resolve_tokenizer_path(PIECE_FILE)
        ).collect()
        == []
    )


def test_reports_match_reference_on_sample_data(
    spark, sample_dir, plain_ids, plain_counts
):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    digests = [
        (
            doc_id,
            len(ids) // 4,
            *(sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in docs
        for ids in [plain_ids(text)]
    ]
    assert_same_rows(document_token_digests(spark, sample_dir), digests)
    counts = [(doc_id, *plain_counts(text)) for doc_id, text in docs]
    assert_same_rows(document_token_counts(spark, sample_dir), counts)
