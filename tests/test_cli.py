"""End-to-end CLI tests, from landing directory to query. All index values are synthetic."""

from __future__ import annotations

import pytest

from basketline.cli import main
from tests.support import LONG_HEADER, write_landing_file, collect_sorted_rows

CATALOG_HEADER = "source,source_series_id,category,label,normalized_series"


def test_end_to_end_workflow(spark, tmp_path, capsys):
    def run(*args, root="site", status=0):
        assert main([*map(str, args), "--root", str(tmp_path / root)]) == status
        return capsys.readouterr().out

    landing_dir = tmp_path / "in"
    snapshot_dir = tmp_path / "tables"
    write_landing_file(
        landing_dir, "cu.data.1", LONG_HEADER, "CUSR0000SA0\t2024\tM01\t100"
    )
    wide_file = write_landing_file(
        landing_dir, "IMF.csv", "SERIES_CODE,2024-M01", "USA.CPI.CP10.IX.M,130"
    )

    assert "published=1" in run("publish", landing_dir, "--source", "bls")
    assert "cu.data.2" in run("publish", landing_dir, "--file", "cu.data.2", status=1)
    assert "nothing_sent" in run("upload", wide_file, status=1)
    assert "success=True" in run("upload", wide_file, "--category", "education")
    assert "2 events processed" in run("consume", "--once", "--refresh", "metrics")
    run("follow", "revisions", "--once", "--batch-size", 1)
    for table in ("revisions", "raw_archive", "inflation_metrics"):
        assert "130.0000" in run("show", table)
    assert "130.0000" in run("status", "--category", "education")
    history_output = run("query", "index_history", "--series", "us_all_items_cpi")
    assert "100.0000" in history_output and "130.0000" not in history_output
    run("query", "latest_revision", "--top", 3, status=1)
    assert "refreshed" in run("submit", wide_file, "--category", "education")
    compact_output = run("compact")
    assert "cpi_ledger" in compact_output and "new_revisions" in compact_output
    assert "'source_summary': 2" in run("refresh")
    run("snapshot", snapshot_dir)
    run("import", snapshot_dir, root="copy")
    assert "processed=2, rejected=0, archived=0, inserted=0" in run(
        "load", landing_dir, root="copy"
    )

    assert (
        main(
            [
                "query",
                "latest_revision",
                str(snapshot_dir),
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "normalized_series", "value"
    ) == [
        ("us_all_items_cpi", 100),
        ("us_education_cpi", 130),
    ]


def test_uses_custom_catalog(spark, tmp_path):
    catalog = write_landing_file(
        tmp_path, "catalog.csv", CATALOG_HEADER, 'bls,X1,fuel,"Fuel, all",fuel_cpi'
    )
    write_landing_file(
        tmp_path / "in",
        "cu.data.1",
        LONG_HEADER,
        "X1\t2024\tM01\t1",
        "CUSR0000SA0\t2024\tM01\t2",
    )
    main(
        [
            "watch",
            f"{tmp_path}/in",
            "--once",
            f"--root={tmp_path}",
            f"--catalog={catalog}",
        ]
    )
    ledger_df = spark.read.parquet(f"{tmp_path}/warehouse/cpi_ledger")
    assert collect_sorted_rows(ledger_df, "normalized_series") == [("fuel_cpi",)]


@pytest.mark.parametrize("entry", ["bls,X1,rent,Rent,rent_cpi", "bls,X2,rent,Rent,"])
def test_rejects_invalid_catalog(spark, tmp_path, capsys, entry):
    catalog = write_landing_file(
        tmp_path, "catalog.csv", CATALOG_HEADER, "bls,X1,fuel,Fuel,fuel_cpi", entry
    )
    assert main(["refresh", f"--root={tmp_path}", f"--catalog={catalog}"]) == 1
    assert "repeated or incomplete entry for bls X" in capsys.readouterr().err


def test_reports_user_errors_without_traceback(spark, tmp_path, capsys):
    assert main(["upload", f"{tmp_path}/gone_IMF.csv", f"--root={tmp_path}"]) == 1
    assert "There is no file" in capsys.readouterr().err
    assert main(["query", "top_periods", str(tmp_path)]) == 1
    assert "cpi_ledger.parquet" in capsys.readouterr().err


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "top_periods: The ten periods" in capsys.readouterr().out
