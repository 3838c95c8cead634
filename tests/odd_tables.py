"""Small synthetic versions of all eight tables, covering edge cases that the schemas allow."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketline import schemas
from tests.support import LONG_HEADER, START, month, payload, revision

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.LEVEL_TYPE: pa.decimal128(12, 4),
}
SCHEMAS = {
    "series_catalog": schemas.CATALOG_SCHEMA,
    "cpi_ledger": schemas.LEDGER_SCHEMA,
    "raw_archive": schemas.ARCHIVE_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "long_file_lines": schemas.FILE_LINES_SCHEMA,
    "wide_file_lines": schemas.FILE_LINES_SCHEMA,
    "expenditure_weights": schemas.WEIGHTS_SCHEMA,
}
EDGE_CASE_NAMES = (
    "",
    " padded ",
    'a,"b"\nc',
    "back\\slash",
    "null",
    "#hash",
    "é😀",
    "ｚ",
)

CATALOG = [
    ("bls", "B1", "all_items", "All", "one"),
    ("imf", "I1", "all_items", "All", "one"),
    ("bls", "B2", "food", "Food", "two"),
    ("bls", "B2OLD", "all_items", "Food, old code", "two"),
    ("imf", "I2", "food", "Food", "two"),
    ("imf", "I3", "all_items", "Only one source", "three"),
    ("bls", "B4", " Mixed Case ", "Renamed", " FOUR\xa0"),
    ("bls", "B5", "x" * 101, "Category too long", "five"),
    ("bls", "b1", "all_items", "Never loaded", "six"),
    ("oecd", "O1", "all_items", "Third source", "one"),
    *(
        ("bls", f"N{i}", "food", "Awkward", name)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ),
]


def _generate_ledger_rows(rng: random.Random) -> list[tuple]:
    months_by_series = {
        ("bls", "B1", "one"): range(60),
        ("imf", "I1", "one"): [i for i in range(3, 64) if i % 17],
        ("oecd", "O1", "one"): range(10, 30),
        ("bls", "B2OLD", "two"): range(20),
        ("bls", "B2", "two"): [*range(15, 30), *range(34, 50)],
        ("imf", "I2", "two"): range(50, 70),
        ("imf", "I3", "three"): range(0, 90, 2),
        ("bls", "B4", "old four"): range(5),
        ("bls", "B4", "four"): range(3, 9),
        ("imf", "I4", "old four"): [0],
        ("imf", "I4", "older four"): [-1200, 1],
        **{("bls", f"N{i}", name): range(14) for i, name in enumerate(EDGE_CASE_NAMES)},
        **{
            (source, "US", "us_nationwide_all_items_cpi"): range(19)
            for source in schemas.SOURCES
        },
    }
    points = []
    for (source, code, series), months in months_by_series.items():
        for i in months:
            level = 100 if "four" in series else 100 + i * 0.45 + rng.randrange(3) / 4
            released_at = datetime.combine(
                month(i + 1), datetime.min.time(), timezone.utc
            )
            for version in range(
                1 if "four" in series else rng.choice([1, 1, 1, 2, 3])
            ):
                # Cover tied timestamps, out-of-order revisions and year-end boundaries.
                loaded_at = released_at + timedelta(
                    rng.choice([0, 0, 30, 500]), microseconds=-1
                )
                points.append(
                    (month(i), level + version / 8, series, source, code, loaded_at)
                )
    late_ts = START + timedelta(days=900)
    edge_cases = [
        (month(20), 0),
        (month(25), -1),
        (month(40), 1180),
        (date(2021, 3, 15), 105),
    ]
    edge_cases += [
        (date(2020, 2, 29), 101),
        (date(2021, 2, 28), 107),
        (date(2024, 2, 29), 122),
    ]
    points += [(day, value, "one", "imf", "I1", late_ts) for day, value in edge_cases]
    points += [
        (month(30), 110 + i / 100, "one", "bls", "B1", late_ts) for i in range(300)
    ]
    rng.shuffle(points)
    rows = [revision(7 * i - 100, *point) for i, point in enumerate(points)]
    rows[0] = (*rows[0][:5], "ca", rows[0][6], 1999, *rows[0][8:])
    return list({row[12]: row for row in rows}.values())


def _generate_payloads(rng: random.Random) -> list[str | None]:
    values = [100, 100.25, 101, "101.00001", " 1.01e2 ", 100.2500001, 0, -1, 150, 127.5]
    series_keys = [("bls", "B1", "one"), ("bls", "\tB1", " ONE"), ("imf", "I1", "one")]
    series_keys += [
        ("bls", "B2OLD", "two"),
        ("bls", "B2", "two"),
        ("imf", "I9", "CAFÉ\N{EM SPACE}"),
    ]
    valid = []
    for _ in range(400):
        source, code, series = rng.choice(series_keys)
        day = rng.choice(
            ["2020-01-01", "2020-1-1", "2022-08-01", "2025-06-01", "2021-03-15"]
        )
        fields = {
            "source": source,
            "source_series_id": code,
            "normalized_series": series,
        }
        labels = {"units": rng.choice(["index", "POINTS"]), "region": rng.choice("ab")}
        valid.append(payload(**fields, **labels, date=day, value=rng.choice(values)))
    # Deliberately invalid payloads that cover each validation rule.
    invalid = [
        None,
        "",
        "[]",
        "17",
        payload()[:-9],
        payload() + " x",
        payload(units=None),
    ]
    invalid += [payload(region=True), payload(source="BLS"), payload(date="2023-02-29")]
    invalid += [
        payload(year=2024.5),
        payload(value="NaN"),
        payload(value=99999999.99995),
    ]
    invalid += [payload(category="é" * 101)]
    payloads = (
        valid + invalid + [payload(extra={"value": [1]}, flags=[], checked=False)]
    )
    rng.shuffle(payloads)
    return payloads


def _generate_message_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            3 * (i // 2),
            ("cpi.raw.bls", "cpi.raw.imf")[i % 2],
            rng.choice([None, "", "plain", "bls:B1:2020-01-01", f"imf:I{i % 7}:x"]),
            text,
            START + timedelta(minutes=30 * rng.randrange(150), microseconds=i % 3 // 2),
        )
        for i, text in enumerate(_generate_payloads(rng))
    ]
    return rows + rng.sample(rows, 40)


def _generate_archive_rows(ledger: list[tuple]) -> list[tuple]:
    rows = {}
    for i, row in enumerate(ledger[5:]):
        row_id, source, code, series, category, _, day, _, _, value, *_, created_at = (
            row
        )
        raw_value = str(value + Decimal("0.00001") if i % 50 == 0 else value)
        fields = {
            "source": source,
            "source_series_id": code,
            "normalized_series": series,
        }
        text = payload(
            **fields,
            date=str(day),
            value=raw_value,
            note=[None, 1, [], {}, True][i % 5],
        )
        text = "not JSON" if i == 7 else text
        rows[source, code, day, value] = (
            row_id,
            source,
            code,
            category,
            text,
            day,
            value,
        )
        rows[source, code, day, value] += (created_at,)
    return list(rows.values())


def _generate_landed_files() -> list[tuple[str, str | None, str | None, list[str]]]:
    """Return (name, header, category, lines) in arrival order, including malformed lines."""
    history = [
        f"{code}  \t{month(i).year}\tM{month(i).month:02d}\t  {100 + i * 0.45:.3f}\t"
        for code in ("B1", "B2", "B4", "B5", "UNKNOWN")
        for i in range(30)
    ]
    averages = [
        "B1\t2020\tM13\t102.476",
        "B1\t2021\tM13\t1",
        "B1\t2022\tM13\t1",
        "X\t2020\tM13\t-",
    ]
    malformed = [
        "",
        " ",
        "\t\t",
        "B1",
        "B2old\t2020\tM01\t1",
        "B1\t2020\tS02\t7\tx\ty",
        LONG_HEADER,
    ]
    malformed += [
        f"B1\t2020\t{period}\t1" for period in ("M14", "m13", "Jan", "M", "M001")
    ]
    malformed += [
        f"B1\t{year}\tM01\t1" for year in ("0000", "20", "2020.0", "２０２０")
    ]
    bad_values = (
        "",
        "-",
        "n/a",
        "NaN",
        "1,2",
        "1d",
        "1e8",
        "\xa0+1e2\xa0",
        "100.",
        ".5e3",
    )
    malformed += [f"B1\t2020\tM01\t{value}" for value in bad_values]
    months = [f"{month(i).year}-M{month(i).month:02d}" for i in range(26)]
    levels = ",".join(f"{100 + i * 0.45:.7f}" for i in range(26))
    wide = [
        f'"a, ""b""\nc\n\nd",{code},1,{levels}' for code in ("I1", " I2 ", "i1", "")
    ]
    wide += ["x,I1,,5,, ,-,1e9", "x,I3", f"x,I3,1,{levels},surplus", ""]
    return [
        ("cu.data.b", LONG_HEADER, None, history + averages),
        (
            "b IMF (1)+%20[x].csv",
            f"\N{BOM}NOTE,SERIES_CODE,2020,{','.join(months)}",
            None,
            wide,
        ),
        (
            "cu.data.a",
            "value\tperiod\tvalue\tyear\tseries_id",
            "food",
            ["1\tM01\t99\t2021\tB2"],
        ),
        ("cu.data.c", LONG_HEADER, "all_items", malformed),
        (
            "a_IMF.csv",
            '"2020-M13","2020-M02",2020-M02,"SERIES_CODE"',
            "food",
            ['1,2,"3",I2'],
        ),
        ("cu.data.IMF.csv", "series_id\tperiod", None, ["B1\tM01\tsurplus"]),
        ("no_code_IMF.csv", "2020-M01, 2020-M02", None, ["1,2"]),
        ("cu.data.unknown_category", LONG_HEADER, "nothing", history[:3]),
        ("cu.data.empty", None, None, []),
        ("cu.data.header", LONG_HEADER, "food", []),
        ("old_cu.data", LONG_HEADER, None, history[:3]),
        ("imf.csv", "SERIES_CODE,2020-M01", None, ["I1,1"]),
    ]


def _generate_weight_rows(rng: random.Random) -> list[tuple]:
    """Generate baskets with corrections, invalid weights, category changes and unknown members."""
    members = [
        (basket, member, rng.choice(["food", "food", "groceries"]), year)
        for basket in ("one", "two", "no index")
        for member in ("one", "two", "three", "ONE", "")
        for year in (2020, 2021, 2021, 2022, 2023, 2025)
    ]
    amounts = [None, *map(Decimal, ("0", "-1", "0.0001", *["12.5", "700"] * 6))]
    return [(3 * i, *member, rng.choice(amounts)) for i, member in enumerate(members)]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every table as Parquet, using an empty table for any missing from ``tables``."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in fields}
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def write_edge_case_tables(
    output_dir: Path, empty: bool = False, seed: int = 1
) -> None:
    rng = random.Random(seed)
    ledger = _generate_ledger_rows(rng)
    landed_files, long_lines, wide_lines = [], [], []
    for file_id, (name, header, category, lines) in enumerate(_generate_landed_files()):
        landed_files.append(
            (file_id, name, header, category, START + timedelta(hours=file_id // 2))
        )
        target = long_lines if "cu.data" in name else wide_lines
        target += [(file_id, 3 * i, line) for i, line in enumerate(lines)]
    tables = {
        "series_catalog": CATALOG,
        "cpi_ledger": ledger,
        "raw_archive": _generate_archive_rows(ledger),
        "topic_messages": _generate_message_rows(rng),
        "landed_files": landed_files,
        "long_file_lines": long_lines,
        "wide_file_lines": wide_lines,
        "expenditure_weights": _generate_weight_rows(rng),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    write_tables(output_dir, {} if empty else shuffled)
