"""Test that byte-range reads of large files match whole-file reads. All files are synthetic."""

import gzip
import json
import random
import re

from pyspark.sql import functions as F

from tabtrail.sources import byte_ranges
from tabtrail.sources.browser_json import extract_visits
from tabtrail.sources.export_folder import read_whole_files
from tabtrail.sources.history_csv import parse_csv_visits, read_csv_visits
from tabtrail.sources.json_ranges import read_exported_visits
from tests.support.compare import assert_same_rows


def write_files(export_dir, texts):
    for index, text in enumerate(texts):
        (export_dir / f"7_{index}.txt").write_bytes(text.encode())
    return str(export_dir)


def make_visits_json(rng, count):
    def make_text():
        return "".join(
            rng.choices(['"', "\\", "}", "{", "],[", '},{"', ",", "é🌱", "\n"], k=4)
        )

    def make_element(index):
        edge_cases = [None, 3, "text", [{}, {}, {}], {"title": {"a": [{}, {}, {}]}}]
        visit = {"time_usec": index, "title": make_text(), "url": make_text()}
        return rng.choice(edge_cases) if rng.random() < 0.1 else visit

    options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    return json.dumps([make_element(index) for index in range(count)], **options)


def test_json_range_read_preserves_visits_and_file_validation(
    spark, configure, tmp_path
):
    rng = random.Random(1)
    templates = [
        '{"Browser History": %s}',
        '{"Other": %s, "Browser History": %s, "More": {"a": %s, "b": {}, "c": {}}}\n',
        '{"Browser History": %s, "Browser\\u0020History": %s}',
        '{"Browser History": {"nested": %s}}',
        '{"Browser History": %s',
        '{"Browser History": %s}}',
        '{"Browser History": %s} {"Browser History": %s}',
        '[%s, {"Browser History": %s}]',
        '\N{BYTE ORDER MARK}{"Browser History": %s}',
    ]
    texts = [
        re.sub("%s", lambda _: make_visits_json(rng, 70), template)
        for template in templates
    ]
    for _ in range(60):
        text = rng.choice(texts[:2])
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset] + rng.choice(['"', "\\", "", *",[]{}x"]) + text[offset + 1 :]
        )
    export_dir = write_files(
        tmp_path, [*texts, '{"Browser History": [{"title": "small"}]}', ""]
    )
    (tmp_path / "zipped.json.gz").write_bytes(gzip.compress(texts[1].encode(), 0))

    expected = extract_visits(read_whole_files(spark, export_dir)).collect()
    assert 10 < len({row.file_id for row in expected}) < 50
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "7001",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert_same_rows(read_exported_visits(spark, export_dir, chunk_bytes=400), expected)


def test_csv_range_read_preserves_records_and_record_numbers(
    spark, configure, tmp_path
):
    rng = random.Random(2)
    fields = 9 * ["", "a", 'say "hi', '"x\ny"', '"""\n,\r\n"""', '"a"b"', "é\r"]
    fields.append('"' + "long\n" * 40 + '"')

    def make_records(prefix):
        def make_record():
            return prefix + "," + ",".join(rng.choices(fields, k=rng.choice([5, 5, 2])))

        return "".join(
            make_record() + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(40)
        )

    texts = [
        bom + header + make_records(prefix) + suffix
        for bom in ("", "\N{BYTE ORDER MARK}")
        for header, prefix in (("header\n", ""), ("file_id,account_id,rest\n", "1,42,"))
        for suffix in ("", ",a,b,c,d,e", ',"cut\noff\n', ',"cut off', "\r")
    ]
    export_dir = write_files(tmp_path, [*texts, "header\n,small,,,,", "\n" * 900, ""])
    expected = parse_csv_visits(read_whole_files(spark, export_dir)).collect()
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1501",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert_same_rows(read_csv_visits(spark, export_dir, chunk_bytes=90), expected)


def test_single_export_is_read_and_parsed_in_parallel(
    spark, configure, tmp_path, monkeypatch
):
    def stage_and_count_tasks(df):
        staged_df = original_stage(df.withColumn("task", F.spark_partition_id()))
        task_counts.append(staged_df.select("task").distinct().count())
        return staged_df.drop("task")

    task_counts = []
    original_stage = byte_ranges.stage
    for module in ("byte_ranges", "json_ranges"):
        monkeypatch.setattr(f"tabtrail.sources.{module}.stage", stage_and_count_tasks)
    visits = [{"title": str(index)} for index in range(20_000)]
    export_dir = write_files(tmp_path, [json.dumps({"Browser History": visits})])
    configure({"spark.sql.files.maxPartitionBytes": "30001"})
    titles_df = read_exported_visits(spark, export_dir, chunk_bytes=5_000).select(
        "title"
    )
    assert_same_rows(titles_df, [visit.values() for visit in visits])
    assert task_counts[0] > 10 and task_counts[1] == 8
