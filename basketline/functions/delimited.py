"""Parse CSV records whose column count is only known at runtime."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# A field is quoted only if it starts with a quote. Text after the closing quote is literal.
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into cells, preserving quotes. ``from_csv`` would need a fixed schema."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD}|[^,]*+)"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes from a ``split_csv_record`` cell and unescape doubled quotes."""
    quoted, suffix = (
        F.regexp_extract(cell, f'(?s)"({_QUOTED_TEXT})"?(.*)', i) for i in (1, 2)
    )
    content = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), content).otherwise(cell)


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a quoted field is still open at the end of a CSV line."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    has_open_quote = text.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')
    return F.when(line.contains('"'), has_open_quote).otherwise(starts_in_quotes)


def last_index(headers: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last ``name`` in ``headers``, or null if absent."""
    reverse_position = F.nullif(F.array_position(F.reverse(headers), name), F.lit(0))
    return (F.size(headers) - reverse_position).cast("int")
