"""Tests for CSV reading and export. All edge-case strings and malformed files are synthetic."""

import csv
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_export, settings
from tillwright.sources.csv_files import (
    NULL_MARKERS,
    REPLACED_EXPORTS_FOLDER,
    export_csv,
    read_csv_table,
)

EDGE_CASE_TEXTS = [
    "a, b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\",
    'back\\"slash',
    "\\\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    " padded\t",
    " ",
    "# no comment",
    "Null",
    " NA ",
    "👍 é",
    "long " * 20_000,
]
EDGE_CASE_ROWS = [(text, number, text) for number, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_SCHEMA = "first string, number int, last string"


def write_file(path, rows, line_ending="\n", encoding="utf-8") -> str:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_ending).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_python_csv_writer_output_unchanged(
    spark, tmp_path, line_ending, encoding
):
    rows = [("first", "number", "last"), *EDGE_CASE_ROWS]
    path = write_file(tmp_path / "texts.csv", rows, line_ending, encoding)
    assert_same_rows(read_csv_table(spark, path, EDGE_CASE_SCHEMA), EDGE_CASE_ROWS)


def test_exported_strings_round_trip_in_spark_and_python(spark, tmp_path):
    path = export_csv(
        spark.createDataFrame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA), tmp_path, "texts"
    )
    assert_same_rows(read_csv_table(spark, path, EDGE_CASE_SCHEMA), EDGE_CASE_ROWS)
    assert [record["last"] for record in read_export(path)] == EDGE_CASE_TEXTS


def test_reads_fully_quoted_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "quoted.csv").write_bytes(b'"zip","count"\r\n"01037","2"\r\n')
    df = read_csv_table(spark, tmp_path / "quoted.csv", "zip string, count int")
    assert_same_rows(df, [("01037", 2)])


def test_null_markers_are_read_as_null(spark, tmp_path):
    rows = [("id", "text"), *enumerate(NULL_MARKERS)]
    df = read_csv_table(spark, write_file(tmp_path / "gaps.csv", rows), "text string")
    assert_same_rows(df, [(None,)] * len(NULL_MARKERS))


def test_columns_resolve_by_name_and_invalid_values_become_null(spark, tmp_path):
    rows = [
        ("price", "extra", "score", "zip"),
        ("19.9", "x", "5.0", "01037"),
        ("free", "", "4.5", ""),
    ]
    path = write_file(tmp_path / "typed.csv", rows)
    df = read_csv_table(spark, path, "zip string, score int, price decimal(18,2)")
    assert_same_rows(df, [("01037", 5, Decimal("19.90")), (None, None, None)])


def test_rejects_header_missing_schema_columns(spark, tmp_path):
    path = write_file(tmp_path / "short.csv", [("a",), (1,)])
    with pytest.raises(ValueError, match="lacks the columns b, c"):
        read_csv_table(spark, path, "a int, b int, c int")


@pytest.mark.parametrize(
    "texts", [["plain"], [*EDGE_CASE_TEXTS[:-1], "many\n\n" * 3000]]
)
def test_partitioned_read_with_mixed_line_endings_matches_python(
    spark, tmp_path, texts
):
    rng = random.Random(1)
    path = tmp_path / "large.csv"
    rows = [(rng.choice(texts), number, rng.choice(texts)) for number in range(300)]
    with open(path, "w", newline="", encoding="utf-8") as file:
        for row in [("first", "number", "last"), *rows]:
            csv.writer(file, lineterminator=rng.choice(["\n", "\r\n"])).writerow(row)
    with open(path, newline="", encoding="utf-8") as file:
        _, *expected = csv.reader(file)
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": path.stat().st_size // 40}
    ):
        df = read_csv_table(spark, path)
        assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(df, expected)
    assert_same_rows(read_csv_table(spark, path), expected)


def test_headers_and_line_endings_are_handled_per_file(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'a,b\r\n1,5" disk\r\n\r\na,b\n')
    (tmp_path / "two of 2.csv").write_bytes(b'\nb,b,a\n"x\r\ny",,2')
    df = read_csv_table(spark, tmp_path, "a string, b string")
    assert_same_rows(df, [("1", '5" disk'), ("a", "b"), ("2", "x\r\ny")])
    assert read_csv_table(spark, tmp_path / "two of 2.csv").columns == ["b", "b_1", "a"]


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ('2,"never closed', "open_quote"),
        ("2,x,y", "surplus_field"),
        ("2", "missing_field"),
        ('2,"closed" early', "bad_quoting"),
        ("2,lone\rreturn", "bad_quoting"),
    ],
)
def test_malformed_record_raises_even_on_count(spark, tmp_path, record, fault):
    (tmp_path / "broken.csv").write_bytes(f"a,b\n1,x\n{record}\n3,z\n".encode())
    with pytest.raises(SparkRuntimeException, match=f"{fault} in .*broken.csv:3"):
        read_csv_table(spark, tmp_path).count()


def test_export_formats_dates_timestamps_and_decimals(spark, tmp_path):
    rows = [
        (date(2024, 2, 9), datetime(2023, 3, 12, 2, 30), Decimal("43210987.10"), None)
    ]
    df = spark.createDataFrame(
        rows, "day date, at timestamp_ntz, sum decimal(28,2), gap string"
    )
    assert read_export(export_csv(df, tmp_path, "plain")) == [
        {
            "day": "2024-02-09",
            "at": "2023-03-12 02:30:00",
            "sum": "43210987.10",
            "gap": "",
        }
    ]


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    rows = [("a",), (None,), (" ",)]
    path = export_csv(spark.createDataFrame(rows, "text string"), tmp_path, "narrow")
    assert_same_rows(read_csv_table(spark, path), rows)


def test_empty_export_includes_header(spark, tmp_path):
    df = read_csv_table(spark, export_csv(spark.range(0), tmp_path, "nothing"))
    assert (df.columns, df.count()) == (["id"], 0)


def test_single_file_export_preserves_sort_order(spark, tmp_path):
    path = export_csv(
        spark.range(50).orderBy(F.desc("id")), tmp_path, "one", single_file=True
    )
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    assert [int(record["id"]) for record in read_export(path)] == list(
        range(49, -1, -1)
    )


def test_export_replaces_and_archives_previous_export(spark, tmp_path):
    export_csv(spark.range(3), tmp_path, "report")
    assert len(read_export(export_csv(spark.range(5), tmp_path, "report"))) == 5
    (archived_path,) = (tmp_path / REPLACED_EXPORTS_FOLDER).glob("*/report")
    assert len(read_export(archived_path)) == 3


def test_failed_export_preserves_previous_export_and_cleans_up(spark, tmp_path):
    path = export_csv(spark.range(3), tmp_path, "report")
    with pytest.raises(SparkRuntimeException, match="broken"):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('broken'))"),
            tmp_path,
            "report",
        )
    assert len(read_export(path)) == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["report"]


def test_export_does_not_overwrite_unrelated_directories(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "plan.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), tmp_path, "notes")
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="plain name"):
            export_csv(spark.range(1), tmp_path / "notes", name)
    assert (tmp_path / "notes" / "plan.txt").read_text() == "keep me"


def test_scratch_copy_of_hex_ids_is_smaller_than_source_csv(spark, tmp_path):
    path, rng = tmp_path / "ids.csv", random.Random(1)
    ids = ([rng.randbytes(16).hex() for _ in range(3)] for _ in range(10_000))
    path.write_text("\n".join(map(",".join, [["order", "product", "seller"], *ids])))
    df = read_csv_table(spark, str(path))
    scratch_bytes = sum(
        Path(urlparse(part).path).stat().st_size for part in df.inputFiles()
    )
    assert df.count() == 10_000
    assert 0 < scratch_bytes < 0.7 * path.stat().st_size
