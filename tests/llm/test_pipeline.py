"""Test the pipeline end to end on a synthetic corpus with one case per stage, and check query plans."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabtrail.llm import queries
from tabtrail.llm.byte_bpe import with_decoded_bytes
from tabtrail.llm.vocabularies import resolve_tokenizer_path
from tabtrail.sources import paths
from tabtrail.sources.scratch import get_scratch_dir, stage
from tabtrail.sources.warehouse import read_table
from tests.llm.corpora import (
    make_corpus,
    needs_vocabularies,
    edge_case_rows,
    random_text,
    untouched,
    with_clashing_columns,
)

pytestmark = needs_vocabularies

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(data_dir, **tables):
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    benchmark_item = random_text(900, 20)
    passage = random_text(901, 60)
    texts = {n: random_text(n, 60) + " snarfle" * 6 * (n % 2) for n in range(80)}
    texts |= {
        100: random_text(100, 5000),
        101: random_text(100, 5000) + " end",
        102: None,
    }
    texts |= {
        103: f"one<{passage}>two",
        104: f"three[{passage}]four",
        105: f"Quiz: {benchmark_item}",
    }
    data_dir = write_tables(
        tmp_path,
        documents=[(n, text, None, len(text or "")) for n, text in texts.items()],
        labels=[(n, n % 2) for n in range(70)],
        benchmark=[(1, benchmark_item)],
    )

    docs = read_table(spark, data_dir, "documents")
    dropped_ids = []
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, clean in cleaning_stages:
        docs = stage(clean(spark, docs, data_dir))
        assert docs.columns == list(_SCHEMAS["documents"])
        rows = docs.collect()
        assert all(row.n_chars == len(row.text or "") for row in rows)
        dropped_ids.append(
            set(texts).difference([row.doc_id for row in rows], *dropped_ids)
        )
    assert dropped_ids == [set(range(1, 80, 2)), {101}, set(), {105}]

    tokens = with_decoded_bytes(
        tokenize(spark, docs, data_dir), resolve_tokenizer_path(queries.RANK_FILE)
    )
    expected = {n: texts[n] for n in set(texts).difference(*dropped_ids)}
    expected |= {102: "", 103: "one<>two", 104: "three[]four"}
    assert {row.doc_id: row.decoded.decode() for row in tokens.collect()} == expected


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("toxicity", 13),
        ("simhash_near_dedup", 9),
        ("suffix_array_dedup", 13),
        ("benchmark_decontamination", 11),
        ("byte_bpe", 13),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, rows_left
):
    data_dir = write_tables(
        tmp_path,
        documents=edge_case_rows(),
        labels=[(None, None), (1, 1), (5, 0), (5, 0), (6, None)],
        benchmark=[
            (None, None),
            (1, ""),
            (2, random_text(5, 20)),
            (2, random_text(5, 20)),
        ],
    )
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect()
    assert len(result) == rows_left
    assert name == "byte_bpe" or all(map(untouched, result))


def test_drops_both_documents_sharing_a_benchmark_item_and_keeps_one_staged_copy(
    spark, tmp_path
):
    item = random_text(900, 60)
    texts = {
        1: f"{random_text(1, 90)} {item}",
        2: f"{item} {random_text(2, 90)}",
        3: random_text(3, 90),
    }
    data_dir = write_tables(tmp_path, documents=texts.items(), benchmark=[(1, item)])
    initial_staged_count = len(paths.children(spark, get_scratch_dir(spark)))
    assert [row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()] == [3]
    assert (
        len(paths.children(spark, get_scratch_dir(spark))) == initial_staged_count + 1
    )


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, python_passes",
    [
        (queries.document_licenses, 0),
        (queries.page_url_verdicts, 0),
        (queries.page_main_texts, 1),
        (queries.document_repetition, 1),
        (queries.document_token_digests, 1),
        (queries.document_token_counts, 1),
        (queries.document_contamination, 1),
    ],
)
def test_query_plan_has_at_most_one_python_pass(
    spark, sample_dir, capsys, query, python_passes
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("EvalPython|InPandas|InArrow|ExistingRDD", plan))
        == python_passes
    )
    assert not re.search("Cartesian|NestedLoop|lang#", plan)
