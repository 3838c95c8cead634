"""Test column functions against Python's standard library parsers and exact arithmetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketline.functions import dates, delimited, numbers, payloads, text
from basketline.session import create_small_df

PLACE = Decimal("0.0001")
few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_strip_removes_unicode_whitespace_only(spark):
    padded = [
        "\t\n a b\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}a",
        " ",
        None,
    ]
    assert evaluate_expression(spark, text.strip, padded) == [
        "a b",
        "\N{ZERO WIDTH SPACE}a",
        "",
        None,
    ]
    assert evaluate_expression(spark, text.clean_label, [" CAFÉS\n"]) == ["cafés"]


def test_is_decimal(spark):
    valid = ["1", "-1.5", "+.5", "5.", "1e3", "1.5E-2"]
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1,204.5",
        "104.2d",
        "0x10",
        "1_0",
        "1e",
        "1\n",
        "１",
    ]
    assert (
        evaluate_expression(spark, numbers.is_decimal, valid + invalid)
        == [True] * 6 + [False] * 11
    )


def test_round_text_is_exact_and_handles_extreme_exponents(spark):
    expected = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.00004999999999999999999": Decimal("1.0000"),
        "99999999.99994": Decimal("99999999.9999"),
        "99999999.99995": None,
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
        "1e999999999": None,
    }
    assert evaluate_expression(spark, numbers.round_text, expected) == list(
        expected.values()
    )


def test_parse_int(spark):
    texts = ["07", "-3", "2147483647", "2147483648", "2024.0", "M07", ""]
    assert (
        evaluate_expression(spark, numbers.parse_int, texts)
        == [7, -3, 2147483647] + [None] * 4
    )


levels = st.decimals("-99999999.9999", "99999999.9999", places=4)


@few_large_examples
@given(pairs=st.lists(st.tuples(levels, levels), min_size=30, max_size=60))
def test_percent_change_rounds_once_half_away_from_zero(spark, pairs):
    edge_cases = [
        ("128.04", "128"),
        ("200.0001", "200"),
        ("199.9999", "200"),
        ("1", "0"),
    ]
    pairs = pairs + [(Decimal(value), Decimal(base)) for value, base in edge_cases]
    df = create_small_df(spark, pairs, "value decimal(12,4), base decimal(12,4)")
    changes = df.select(numbers.percent_change(df.value, df.base)).collect()
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            ((a / b - 1) * 100).quantize(PLACE) if b else None for a, b in pairs
        ]
    assert [row[0] for row in changes] == expected


def test_exact_mean_avoids_double_rounding(spark):
    df = spark.range(20_001).selectExpr("CAST(int(id = 0) AS DECIMAL(12, 4)) AS value")
    assert df.agg(numbers.exact_mean("value")).first()[0] == 0


def test_parse_date(spark):
    valid = {"2024-1-5": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29)}
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-01",
        "2024/01/01",
        "2024-01-01T00",
        " 2024-01-01",
    ]
    assert evaluate_expression(spark, dates.parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 6,
    ]


def test_month_number_round_trip(spark):
    days = [date(1, 1, 1), date(1913, 12, 31), date(2024, 1, 15), date(9999, 12, 1)]
    month_starts = evaluate_expression(
        spark, lambda day: dates.month_start(dates.month_number(day)), days, "date"
    )
    assert month_starts == [day.replace(day=1) for day in days]


@pytest.mark.usefixtures("foreign_session")
def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, tzinfo=timezone.utc) for year in (1969, 2023)
    ]
    assert evaluate_expression(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


class JsonNumber(str):
    """A JSON number stored as its original text."""


def parse_json_object_reference(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


# Synthetic JSON edge cases, including deliberately malformed input.
EDGE_CASE_JSON = [
    *(
        '{"a":1.50}',
        '{"a":1e999}',
        '{"a":-0.0}',
        '{"a":1,"a":null}',
        '{"a":[],"a":"x"}',
    ),
    *(
        '{"a":1.5}',
        '{"a":1.0}',
        '{"a":1.00}',
        '{"a":1 "b":2}',
        '{"a":1,"a":"x"}',
        '{"a":-0}',
    ),
    *(
        '{"a":true}',
        '{"a":"true"}',
        '{"a":{"a":1}}',
        '{"a":"{}"}',
        '{"a":"="}',
        '{"end":""}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"end":""}]',
        '{"a":1}]',
        '{"a":1},',
        "{1:2}",
    ),
    *(
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ),
    *(
        '[{"a":1}]',
        "null",
        '"a"',
        "17",
        "",
        " ",
        "{}",
        ' {"a":1}\n',
        '{"a":"\\"1"}',
        '{"a":1,}',
    ),
    *('{"a":[ull]}', '{"b":{"c":tru},"a":1}', '{"a":1}],"items":[{}', '""', "true"),
    *('{"' + "\\" + 'u0061":5}', '{"a":"q\\"e\\1}'),
    json.dumps({"a": '\\"' * 20_000}),
]
json_texts = st.text('ab"\\:,{}1é\n', max_size=4)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | json_texts,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(json_texts, inner, max_size=2),
    max_leaves=3,
)
json_objects = st.dictionaries(st.sampled_from("abc"), json_values).map(json.dumps)
corrupted_json_objects = st.builds(
    lambda payload, i, replacement: payload[:i] + replacement + payload[i + 1 :],
    json_objects,
    st.integers(0, 12),
    st.sampled_from(["", '"', ",", "}", "1"]),
)


@few_large_examples
@given(texts=st.lists(json_objects | corrupted_json_objects, min_size=20, max_size=40))
def test_payload_parsing_matches_python_json(spark, texts):
    texts = texts + EDGE_CASE_JSON
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }

    def parse_payload(payload):
        scalars = payloads.extract_scalar_values(
            payloads.parse_scalars(payload, ["a"]), ["a"]
        )
        types = F.transform(
            payloads.extract_field_entries(payloads.parse_fields(payload)),
            lambda entry: F.array(
                payloads.field_name(entry), payloads.json_type(entry)
            ),
        )
        plain = payloads.extract_plain_values(payloads.parse_plain(payload, ["a"]))
        return F.struct(scalars.isNotNull(), scalars["a"], types, plain)

    for payload, (is_object, field, types, plain) in zip(
        texts, evaluate_expression(spark, parse_payload, texts)
    ):
        assert plain is None or (is_object and plain.a == field), payload
        expected = parse_json_object_reference(payload)
        if expected is None:
            assert (is_object, field, types) == (False, None, None), payload
        else:
            assert is_object, payload
            assert field == (
                expected["a"] if isinstance(expected.get("a"), str) else None
            ), payload
            expected_types = [
                (name, type_names.get(type(value), "null"))
                for name, value in expected.items()
            ]
            assert sorted(map(tuple, types)) == sorted(expected_types), payload


csv_records = st.lists(st.text('a," \n\\', max_size=5), min_size=2, max_size=5)


@few_large_examples
@given(records=st.lists(csv_records, min_size=20, max_size=40), quote_all=st.booleans())
def test_csv_round_trip_with_python_writer(spark, records, quote_all):
    records = records + [['long, "note"\n' * 5_000, ""]]

    def serialize_record(record):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
        return buffer.getvalue()[:-1]

    def parse_record(line):
        return F.transform(delimited.split_csv_record(line), delimited.unquote)

    assert (
        evaluate_expression(spark, parse_record, map(serialize_record, records))
        == records
    )
