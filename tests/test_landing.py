from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from basketline.functions.delimited import split_csv_record, unquote
from basketline.operators import scans
from basketline.session import create_small_df
from basketline.sources.landing import LandingFolder, source_of_name
from tests.support import LONG_HEADER, write_landing_file, collect_sorted_rows, settings

SMALL_PARTITION_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_classifies_files_by_name_only(spark, tmp_path):
    expected = {
        "cu.data.0.Current": "bls",
        "cu.data.IMF.csv": "bls",
        "sample_IMF.csv": "imf",
        "imf.csv": None,
        "IMF.CSV": None,
        "old_cu.data": None,
        "cuXdata": None,
    }
    for name in expected:
        write_landing_file(tmp_path, name)
    (tmp_path / "cu.data.folder").mkdir()
    files = LandingFolder(spark, str(tmp_path)).classify().collect()
    assert {file.file_name: file.source for file in files} == expected
    assert all(file.supported == (file.source is not None) for file in files)
    assert {name: source_of_name(name) for name in expected} == expected


def test_file_registry_overrides_defaults(spark, tmp_path):
    write_landing_file(tmp_path, "cu.data.1")
    write_landing_file(tmp_path, "cu.data.2")
    schema = "file_name string, file_id bigint, category string"
    registry_df = create_small_df(
        spark, [("cu.data.1", 7, "food"), ("never landed", 8, None)], schema
    )
    files_df = LandingFolder(spark, str(tmp_path), registry_df).classify()
    assert collect_sorted_rows(files_df.selectExpr("file_id = 7", "category")) == [
        (False, None),
        (True, "food"),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parses_each_file_with_its_own_header(spark, tmp_path, end):
    write_landing_file(
        tmp_path, "cu.data.1", LONG_HEADER, "A  \t2024\tM01\t 1.5\t", "", '"B', end=end
    )
    write_landing_file(
        tmp_path, "cu.data.2", "value\tseries_id\tperiod", "2.5\tC\tM02\t2024", end=end
    )
    write_landing_file(
        tmp_path,
        "1 IMF+[%].csv",
        "\N{BOM}SERIES_CODE,2024,2024-M01",
        "D,9,3.5",
        end=end,
    )
    write_landing_file(
        tmp_path,
        "2_IMF.csv",
        'SERIES_CODE,"a\nb",2025-M01',
        'E,"x,\n""y""",4.5',
        end=end,
    )
    write_landing_file(
        tmp_path, "old_cu.data", LONG_HEADER, "F\t2024\tM01\t5.5", end=end
    )
    landing = LandingFolder(spark, str(tmp_path)).read()
    parsed_df = scans.parse_long_rows(landing).unionByName(
        scans.monthly_cells(scans.parse_wide_records(landing))
    )
    assert collect_sorted_rows(
        parsed_df, "source_series_id", "year", "period", "raw_value", "line_no"
    ) == [
        ('"B', "", "", "", 4),
        ("A", "2024", "M01", "1.5", 2),
        ("C", "", "M02", "2.5", 2),
        ("D", "2024", "2024-M01", "3.5", 2),
        ("E", "2025", "2025-M01", "4.5", 3),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 901)]
    for name in ("cu.data.1", "cu.data.2"):
        write_landing_file(tmp_path, name, *lines)
    with settings(spark, SMALL_PARTITION_CONFIG):
        landing = LandingFolder(spark, str(tmp_path)).read()
    assert collect_sorted_rows(landing.files, "header") == [("line 1",)] * 2
    assert collect_sorted_rows(landing.long_lines, "line_no", "line") == sorted(
        [*enumerate(lines, 1)][1:] * 2
    )


def test_reassembles_multiline_records_across_file_splits(spark, tmp_path):
    rng = random.Random(5)
    notes = [
        "",
        "plain",
        'a "quote",\nand a line',
        "\n",
        '""\n' * 3,
        "many lines\n" * 200,
    ]
    records = [
        [rng.choice(notes), f"C{i}", rng.choice(notes), str(i)] for i in range(40)
    ]
    with open(tmp_path / "big_IMF.csv", "w", newline="") as file:
        csv.writer(file).writerows([["A", "SERIES_CODE", "B", "2024-M01"], *records])
    with settings(spark, SMALL_PARTITION_CONFIG):
        landing = LandingFolder(spark, str(tmp_path)).read()
    cells = (
        scans.monthly_cells(scans.parse_wide_records(landing))
        .orderBy("line_no")
        .collect()
    )
    assert [[cell.source_series_id, cell.raw_value] for cell in cells] == [
        record[1::2] for record in records
    ]


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    write_landing_file(
        tmp_path, "IMF.csv", "SERIES_CODE,NOTE,2024-M01", 'A,5" pipe,1', "B,,2"
    )
    cells_df = scans.monthly_cells(
        scans.parse_wide_records(LandingFolder(spark, str(tmp_path)).read())
    )
    assert collect_sorted_rows(cells_df, "source_series_id", "raw_value") == [
        ("A", "1"),
        ("B", "2"),
    ]


def test_random_quoting_across_small_splits_matches_python_csv_reader(spark, tmp_path):
    rng = random.Random(3)
    expected = []
    expected_unclosed = []
    for i in range(30):
        # Synthetic fuzz input with deliberately irregular quoting.
        text = (
            "header\n" + "".join(rng.choices('",\nab', [2, 3, 2, 3, 3], k=900)) + "\n"
        )
        (tmp_path / f"{i}_IMF.csv").write_text(text)
        *records, last_record = csv.reader(io.StringIO(f"{text}end"))
        if last_record == ["end"]:
            expected += [(f"{i}_IMF.csv", record or [""]) for record in records[1:]]
        else:
            expected_unclosed.append((f"{i}_IMF.csv",))
    with settings(
        spark, {**SMALL_PARTITION_CONFIG, "spark.sql.files.maxPartitionBytes": "200"}
    ):
        landing = LandingFolder(spark, str(tmp_path)).read()
    records = landing.wide_lines.join(landing.files, "file_id").orderBy(
        "file_name", "line_no"
    )
    actual_df = records.select(
        "file_name", F.transform(split_csv_record(F.col("line")), unquote)
    )
    assert expected and expected_unclosed
    assert [tuple(row) for row in actual_df.collect()] == sorted(
        expected, key=lambda row: row[0]
    )
    assert collect_sorted_rows(
        landing.unclosed.join(landing.files, "file_id"), "file_name"
    ) == sorted(expected_unclosed)


def test_reads_hidden_files_and_names_with_special_characters(spark, tmp_path):
    names = [
        "_IMF.csv",
        ".IMF.csv",
        "é 😀 IMF.csv",
        "a=b#{c,d}*?%41 IMF.csv",
        "back\\slash IMF.csv",
    ]
    for name in names:
        write_landing_file(tmp_path, name, "SERIES_CODE,2024-M01", "A,1")
    records_df = scans.parse_wide_records(LandingFolder(spark, str(tmp_path)).read())
    assert collect_sorted_rows(records_df, "file_name") == [
        (name,) for name in sorted(names)
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(names)


def test_reads_compressed_files(spark, tmp_path):
    content = f"{LONG_HEADER}\nA\t2024\tM01\t1\n"
    (tmp_path / "cu.data.1.gz").write_bytes(gzip.compress(content.encode()))
    landing = LandingFolder(spark, str(tmp_path)).read()
    assert collect_sorted_rows(scans.parse_long_rows(landing), "source_series_id") == [
        ("A",)
    ]


def test_missing_folder_is_logged_and_reads_as_empty(spark, tmp_path, caplog):
    landing = LandingFolder(spark, str(tmp_path / "nowhere")).read()
    assert landing.files.isEmpty() and scans.parse_long_rows(landing).isEmpty()
    assert "Nothing to read" in caplog.text
