"""String normalization for codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)
_DIGEST_BYTES = 32
_DIGEST_TEXT = r"\A[0-9a-f]{64}\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_label(text: Column | str) -> Column:
    """Trim and lowercase ``text`` to match the ledger's label format."""
    return F.lower(strip(text))


def pack_digest(name: str) -> Column:
    """Encode a column of SHA-256 hex digests as binary to halve incompressible shuffle data.

    Other strings get a prefix longer than a digest, so encoded values never collide.
    """
    fallback = F.concat(F.lit(bytes(_DIGEST_BYTES + 1)), F.col(name).cast("binary"))
    return F.when(F.col(name).rlike(_DIGEST_TEXT), F.unhex(name)).otherwise(fallback)


def unpack_digest(name: str) -> Column:
    """Decode a column encoded by ``pack_digest`` back to the original strings."""
    fallback = F.substr(name, F.lit(_DIGEST_BYTES + 2)).cast("string")
    return F.when(F.length(name) == _DIGEST_BYTES, F.lower(F.hex(name))).otherwise(
        fallback
    )
