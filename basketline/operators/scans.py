"""Parse the lines of landed files into string fields, using each file's own header.

Headers are resolved to column positions once per file, and only those are joined to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.delimited import last_index, split_csv_record, unquote
from basketline.functions.evaluation import evaluate_once
from basketline.functions.text import strip
from basketline.operators.skew import skew_aware_join
from basketline.schemas import DEFAULT_CATEGORY, LONG_SOURCE, WIDE_SOURCE
from basketline.sources.landing import LandedTables, classify_files

# Maps long-format header names to output column names.
LONG_FIELDS = {
    "series_id": "source_series_id",
    "year": "year",
    "period": "period",
    "value": "raw_value",
}
WIDE_CODE_FIELD = "SERIES_CODE"
FILE_COLUMNS = ["file_id", "file_name", "landed_at", "source", "upload_category"]


def get_file_metadata(landing: LandedTables) -> DataFrame:
    """Return all landed files with their ``source`` and requested ``upload_category``."""
    return classify_files(landing.files).withColumn(
        "upload_category", F.coalesce("category", F.lit(DEFAULT_CATEGORY))
    )


def _get_readable_files(landing: LandedTables, source: str) -> DataFrame:
    return get_file_metadata(landing).filter(
        (F.col("source") == source) & F.isnotnull("header")
    )


def _stripped_or_empty(field: Column) -> Column:
    return F.coalesce(strip(field), F.lit(""))


def parse_long_rows(landing: LandedTables) -> DataFrame:
    """Parse each non-empty line of the long-format files into four stripped string fields.

    A field missing from the header or the line becomes an empty string.
    """
    positions = F.struct(
        *(last_index(F.col("names"), name).alias(name) for name in LONG_FIELDS)
    )
    layouts = (
        _get_readable_files(landing, LONG_SOURCE)
        .withColumn("names", F.transform(F.split("header", "\t"), strip))
        .select(*FILE_COLUMNS, positions.alias("at"))
    )
    lines = landing.long_lines.filter(F.col("line") != "")
    fields = {
        column: _stripped_or_empty(F.get("fields", f"at.{name}"))
        for name, column in LONG_FIELDS.items()
    }
    return (
        skew_aware_join(lines, layouts, ["file_id"], spread_by=["line_no"])
        .withColumn("fields", F.split("line", "\t"))
        .select(
            *FILE_COLUMNS,
            "line_no",
            F.lit(0).alias("column_no"),
            evaluate_once(**fields),
        )
    )


def parse_wide_headers(landing: LandedTables) -> DataFrame:
    """Return each wide-format file's series code position and monthly column names (``periods``).

    A column is monthly if its name has ``-M`` after the year. Entries are null for other columns
    and for all but the last occurrence of a duplicate name.
    """
    header = F.regexp_replace("header", r"\A\x{FEFF}", "")
    names = F.col("names")

    def monthly_name_or_null(name: Column, index: Column) -> Column:
        return F.when(
            (F.substring(name, 5, 2) == "-M") & (last_index(names, name) == index), name
        )

    return (
        _get_readable_files(landing, WIDE_SOURCE)
        .withColumn("names", F.transform(split_csv_record(header), unquote))
        .select(
            *FILE_COLUMNS,
            last_index(names, WIDE_CODE_FIELD).alias("code_at"),
            F.transform(names, monthly_name_or_null).alias("periods"),
        )
    )


def parse_wide_records(landing: LandedTables) -> DataFrame:
    """Parse each wide-format record into a stripped code and cells for ``unpivot_months``."""
    series_code = _stripped_or_empty(unquote(F.get("cells", "code_at")))
    return (
        skew_aware_join(
            landing.wide_lines,
            parse_wide_headers(landing),
            ["file_id"],
            spread_by=["line_no"],
        )
        .select("*", evaluate_once(cells=split_csv_record(F.col("line"))))
        .select(
            *FILE_COLUMNS,
            "line_no",
            series_code.alias("source_series_id"),
            "periods",
            "cells",
        )
    )


def unpivot_months(records: DataFrame) -> DataFrame:
    """Unpivot records to one row per monthly cell, passing other columns through."""
    period = F.get("periods", "column_no")
    return (
        records.select("*", F.posexplode("cells").alias("column_no", "cell"))
        .filter(period.isNotNull())
        .withColumns(
            {
                "year": F.substring(period, 1, 4),
                "period": period,
                "raw_value": unquote(F.col("cell")),
            }
        )
        .drop("periods", "cells", "cell")
    )


def drop_empty_cells(cells: DataFrame) -> DataFrame:
    """Drop missing months. Whitespace-only cells count as invalid numbers, so they are kept."""
    return cells.filter(F.col("raw_value") != "")


def monthly_cells(records: DataFrame) -> DataFrame:
    """Return non-empty monthly cells of wide records, with the columns of ``parse_long_rows``."""
    return drop_empty_cells(unpivot_months(records))
