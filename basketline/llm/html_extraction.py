"""Main-text extraction using a wrapper (page template) inferred from all pages of each host."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.frames import materialize, pack_columns, unpack_columns
from basketline.llm.main_text import extract_article_text
from basketline.llm.wrappers import Node, page_expression
from basketline.operators.skew import skew_aware_join

BUCKETS_PER_HOST = 64
MAX_LAYOUTS_IN_MEMORY = 500
_WRAPPER_SCHEMA = "host string, lot int, shape string, wrapper string"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)
    return F.nullif(F.lower(F.make_valid_utf8(host)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with its ``wrapper``, serialised for ``wrappers.Node.from_json``.

    All pages are used without shuffling the HTML: each task pre-aggregates them by host and layout.
    Layouts are then merged in two stages, per bucket and per host, which spreads a large host
    across many tasks. The merge order depends only on the layouts.
    """
    layouts = pages.select(
        extract_host(F.col("url")).alias("host"), F.make_valid_utf8("html")
    )
    layouts = layouts.filter(F.col("host").isNotNull()).mapInArrow(
        _merge_pages_by_layout, _WRAPPER_SCHEMA
    )
    buckets = _merge_wrappers(layouts)
    hosts = _merge_wrappers(
        buckets.withColumns({"shape": F.col("lot").cast("string"), "lot": F.lit(0)})
    )
    return hosts.select("host", "wrapper")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add an article ``text`` column to ``pages``, which must have ``url`` and ``html`` columns.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Text blocks are whitespace-normalised and joined with newlines. The text is empty if
    ``html`` is null or has no article. Malformed markup is repaired, and pages are never truncated.

    ``wrappers`` are inferred from ``pages`` unless supplied from an earlier crawl. A page without a
    host or wrapper falls back to single-page heuristics. Duplicates of a page never cause its text
    to be classified as template text.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages), "wrappers")

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(MAX_LAYOUTS_IN_MEMORY)(
            lambda text: text and Node.from_json(text)
        )
        rows = (
            (html.as_py(), load_wrapper(wrapper.as_py()))
            for html, wrapper in zip(htmls, wrapper_jsons)
        )
        texts = [
            extract_article_text(page_expression(html), wrapper)
            for html, wrapper in rows
        ]
        return pa.array(texts, pa.string())

    packed_df = pack_columns(pages, host=extract_host(F.col("url")))
    lookup_df = wrappers.select("host", "wrapper")
    joined_df = skew_aware_join(
        packed_df, lookup_df, ["host"], spread_by=["row.url", "row.html"], how="left"
    )
    text = extract(F.make_valid_utf8("row.html"), "wrapper")
    return unpack_columns(joined_df.withColumn("text", text), "text")


def _to_record_batches(
    rows: Iterable[tuple[str, int, str, Node]],
) -> Iterator[pa.RecordBatch]:
    serialised = (
        (host, bucket, layout, wrapper.to_json())
        for host, bucket, layout, wrapper in rows
    )
    while batch_rows := list(islice(serialised, MAX_LAYOUTS_IN_MEMORY)):
        hosts, buckets, layouts, wrappers = map(list, zip(*batch_rows))
        buckets = pa.array(buckets, pa.int32())
        yield pa.record_batch(
            {"host": hosts, "lot": buckets, "shape": layouts, "wrapper": wrappers}
        )


def _merge_pages_by_layout(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers: dict[tuple[str, int, str], Node] = {}
    for batch in batches:
        for host, html in zip(*batch.columns):
            page = page_expression(html.as_py())
            page.trim()
            for node in page.walk():
                node.blocks = []
            layout_hash = xxhash.xxh64(str(page).encode())
            key = (
                host.as_py(),
                layout_hash.intdigest() % BUCKETS_PER_HOST,
                layout_hash.hexdigest(),
            )
            if wrappers.setdefault(key, page) is not page:
                wrappers[key].absorb(page)
            if len(wrappers) >= MAX_LAYOUTS_IN_MEMORY:
                yield from _to_record_batches(
                    (*key, wrapper) for key, wrapper in wrappers.items()
                )
                wrappers = {}
    yield from _to_record_batches((*key, wrapper) for key, wrapper in wrappers.items())


def _merge_wrappers(layouts: DataFrame) -> DataFrame:
    """Merge wrappers into one per host and bucket, streaming the rows in ``shape`` order."""

    def merge_trees(trees: Iterator[Node]) -> Node:
        wrapper = next(trees)
        for tree in trees:
            wrapper.absorb(tree)
            wrapper.trim()
        return wrapper

    def merge_bucket(rows: Iterator[dict]) -> Node:
        by_layout = groupby(rows, itemgetter("shape"))
        tree_groups = (
            (Node.from_json(row["wrapper"]) for row in group) for _, group in by_layout
        )
        return merge_trees(map(merge_trees, tree_groups))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buckets = groupby(rows, itemgetter("host", "lot"))
        return _to_record_batches(
            (host, bucket, "", merge_bucket(group)) for (host, bucket), group in buckets
        )

    sorted_df = layouts.repartition("host", "lot").sortWithinPartitions(
        "host", "lot", "shape"
    )
    return sorted_df.mapInArrow(merge_partition, _WRAPPER_SCHEMA)
