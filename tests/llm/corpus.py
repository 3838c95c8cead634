"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "It's 12,5 °C  in Köln…\n\nWe'll see \u00a0 «naïve» 日本語のテキスト 🙂🙂 \x00\x1c\x85 end ",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
    "é \u2003 x\u3000 y\u0558a \ua7ce1 \n z",
    "a" * 3000,
]
_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u3000\x85aé1'.,",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_LISTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join), max_size=4
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row salt digest size draw lot gap copies host wrapper verdict severity kept spans start"
    " order fingerprint leader N_TOKENS _salt _place"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMN_NAMES, "odd name"]}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
