"""Strict parsing of JSON objects with ``from_json``.

On its own, ``from_json`` ignores trailing content, does not distinguish ``true`` from ``"true"``,
and converts numbers through a double. Two preprocessing steps work around these limitations:

* Strings, including keys, get a prefix that identifies them as strings after parsing. Numbers are
  also converted to prefixed strings where their exact digits matter.
* The payload is parsed as the first element of an array that ends with a sentinel. The sentinel's
  key has no prefix, so it is the second element only if the payload was exactly one value.

Most payloads are simple enough to be unaffected, and ``parse_plain`` skips preprocessing for them.
Parsing and extraction are separate functions so that callers can evaluate the parse only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALAR_PREFIX = "="
# Also match unterminated strings, so a quote inside one is not treated as an opening quote.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"?'
_NUMBER = r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
# A plain payload is a flat object of escape-free strings and numbers that round-trip as doubles.
_PLAIN_STRING = r'"[^"\\]*+"'
_PLAIN_NUMBER = r"[1-9][0-9]{0,5}+(?:\.(?:[0-9]{1,9}+(?<!0)|0))?+"
_PLAIN_OBJECT = (
    rf"\A\{{(?:{_PLAIN_STRING}: ?+(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}),?+ ?+)*+\}}\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _parse_wrapped_json(prefixed: Column, object_type: str) -> Column:
    wrapped = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"end":""}]}'))
    return F.from_json(
        wrapped, f"items array<{object_type}>, damaged string", _STRICT_JSON_OPTIONS
    )


def _is_single_object(parsed: Column) -> Column:
    items = parsed["items"]
    is_well_formed = parsed["damaged"].isNull() & (F.size(items) == 2)
    return (
        is_well_formed
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)["end"].isNotNull()
    )


def _strip_scalar_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(len(_SCALAR_PREFIX) + 1))


def parse_plain(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of a plain payload for ``extract_plain_values``."""
    fields_ddl = ", ".join(f"`{name}` string" for name in field_names)
    plain_payload = F.when(payload.rlike(_PLAIN_OBJECT), payload)
    return F.from_json(
        plain_payload, f"{fields_ddl}, damaged string", _STRICT_JSON_OPTIONS
    )


def extract_plain_values(parsed: Column) -> Column:
    """Return the same struct as ``extract_scalar_values``, or null if a full parse is needed."""
    return F.when(parsed["damaged"].isNull(), parsed.dropFields("damaged"))


def parse_scalars(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the named top-level fields for ``extract_scalar_values``."""
    prefixed = F.regexp_replace(
        payload, f"{_STRING}|{_NUMBER}", f'"{_SCALAR_PREFIX}$1$2"'
    )
    fields_ddl = ", ".join(f"`{_SCALAR_PREFIX}{name}`: string" for name in field_names)
    return _parse_wrapped_json(prefixed, f"struct<{fields_ddl}, end: string>")


def extract_scalar_values(parsed: Column, field_names: Sequence[str]) -> Column:
    """Return the fields as a struct of strings, or null if the payload is not a single object.

    A field is null unless it is a string or a number.
    """
    body = F.get(parsed["items"], 0)

    def extract_value(name: str) -> Column:
        field = body[_SCALAR_PREFIX + name]
        return F.when(
            field.startswith(_SCALAR_PREFIX), _strip_scalar_prefix(field)
        ).alias(name)

    return F.when(_is_single_object(parsed), F.struct(*map(extract_value, field_names)))


def parse_fields(payload: Column) -> Column:
    """Parse all top-level fields for ``extract_field_entries``."""
    return _parse_wrapped_json(
        F.regexp_replace(payload, _STRING, f'"{_SCALAR_PREFIX}$1"'),
        "map<string, string>",
    )


def extract_field_entries(parsed: Column) -> Column:
    """Return an array of key-value entries for ``field_name`` and ``json_type``.

    The result is null if the payload is not a single object. Duplicate keys keep their last entry.
    """
    body = F.get(parsed["items"], 0)
    keys = F.map_keys(body)
    entries = F.map_entries(body)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    unique_entries = F.when(has_duplicates, F.filter(entries, is_last)).otherwise(
        entries
    )
    return F.when(_is_single_object(parsed), unique_entries)


def field_name(entry: Column) -> Column:
    """Return the unescaped key of an entry from ``extract_field_entries``."""
    return _strip_scalar_prefix(entry["key"])


def json_type(entry: Column) -> Column:
    """Return the JSON type of an ``extract_field_entries`` entry. A quoted number is a string."""
    value = entry["value"]
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_SCALAR_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
