"""Detect and remove benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. The corpus is not shuffled. The
benchmark is broadcast in blocks of bounded size, and each block requires one pass over the corpus.

Text is tokenized with ``columnar.split_words``, so matching ignores ASCII case, whitespace and
punctuation. A benchmark has the columns ``item_id`` and ``text``; an item without words matches
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm import columnar
from basketline.llm.frames import (
    content_key,
    materialize,
    pack_columns,
    cache_per_worker,
    unpack_columns,
)
from basketline.llm.suffix_array import Matches, WordSuffixArray

SHARD_BYTES = 2**22
BLOCK_BYTES = 2**23
_JOIN_KEYS = ["salt", "digest"]
_HITS_SCHEMA = (
    "doc_id long, salt long, digest long, n_words long, hit_words array<long>,"
    " item_ids array<{item_type}>, longest_match long, match_start long"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id {item_type}, item_start long, n_words long, doc_id long, doc_start long"
)


class BenchmarkBlock:
    """A block of benchmark items stored as a flat array of words, with a null after each item."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].combine_chunks()
        words, offsets = columnar.split_words(items["text"].combine_chunks())
        word_indices = np.insert(np.arange(len(words)), offsets[1:], -1)
        self.words = words.take(pa.array(word_indices, mask=word_indices < 0))
        item_offsets = offsets + np.arange(len(offsets))
        self.item = columnar.offsets_to_segment_ids(item_offsets)
        self.place = np.arange(len(word_indices)) - item_offsets[self.item]
        self.item_words = np.diff(offsets)[self.item]

    def window_lengths(self, window: int) -> np.ndarray:
        """Return the minimum match length at each word. Short items must match in full."""
        return np.where(self.place == 0, np.minimum(self.item_words, window), window)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the benchmark overlap for every row of ``docs``.

    A match must span at least ``window`` words or an entire shorter item. Returns ``doc_id``,
    ``n_words``, ``hit_words`` (sorted zero-based positions of matched words), ``item_ids`` (sorted
    distinct ids of matching items), ``longest_match`` (length in words) and ``match_start`` (word
    position of the first match of that length). Without a match, the last two are 0 and null.
    """
    _validate_window(window)
    block_results = _search_blocks(
        docs,
        benchmark,
        _make_hit_finder(window),
        _HITS_SCHEMA,
        shard_bytes,
        block_bytes,
    )
    hits = (
        block_results[0]
        if len(block_results) == 1
        else _merge_block_results(block_results)
    )
    return hits.drop(*_JOIN_KEYS).withColumn(
        "item_ids", F.sort_array(F.array_distinct("item_ids"))
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match.

    If the benchmark fits in one block, rows are filtered without a shuffle, however many match.
    Otherwise, matches from all blocks are removed with an anti join, which may shuffle ``docs`` once.
    """
    _validate_window(window)
    if _count_blocks(benchmark, block_bytes) == 1:
        return docs.filter(
            _is_clean(_broadcast_block(benchmark, 0, 1), window, shard_bytes)
        )
    block_results = _search_blocks(
        docs,
        benchmark,
        _make_hit_finder(window),
        _HITS_SCHEMA,
        shard_bytes,
        block_bytes,
    )
    contaminated_keys = (
        reduce(DataFrame.unionByName, block_results)
        .filter("longest_match > 0")
        .select(*_JOIN_KEYS)
    )
    packed_docs = pack_columns(docs, **content_key(F.col("doc_id"), F.col("text")))
    return unpack_columns(
        packed_docs.join(
            materialize(contaminated_keys, "contaminated"), _JOIN_KEYS, "left_anti"
        )
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item.

    Returns ``item_id``, the word position ``item_start``, the match length ``n_words``, and one
    occurrence as ``doc_id`` and word position ``doc_start``. Words in no document are omitted.
    """
    block_results = _search_blocks(
        docs,
        benchmark,
        _find_longest_in_shard,
        _LONGEST_MATCH_SCHEMA,
        shard_bytes,
        block_bytes,
    )
    longest_match = F.max(F.struct("n_words", "doc_id", "doc_start")).alias("best")
    merged = (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("item_id", "item_start")
        .agg(longest_match)
    )
    return merged.select("item_id", "item_start", "best.*")


Searcher = Callable[[pa.RecordBatch, WordSuffixArray, BenchmarkBlock], pa.RecordBatch]


def _validate_window(window: int) -> None:
    if window < 1:
        raise ValueError("A window needs at least one word.")


def _count_blocks(benchmark: DataFrame, block_bytes: int) -> int:
    total_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return -(-total_bytes // block_bytes)


def _broadcast_block(
    benchmark: DataFrame, block_id: int, n_blocks: int
) -> Callable[[], BenchmarkBlock]:
    items = benchmark.select("item_id", "text")
    block_items = items.filter(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
    )
    return cache_per_worker(
        benchmark.sparkSession, BenchmarkBlock, block_items.distinct().toArrow()
    )


def _search_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Searcher,
    schema: str,
    shard_bytes: int,
    block_bytes: int,
) -> list[DataFrame]:
    """Apply ``search_fn`` to every shard of ``docs``; return one DataFrame per benchmark block."""
    schema = schema.format(item_type=benchmark.select("item_id").dtypes[0][1])
    n_blocks = _count_blocks(benchmark, block_bytes)
    keyed_docs = docs.select("doc_id", "text").withColumns(
        content_key(F.col("doc_id"), F.col("text"))
    )
    keyed_docs = keyed_docs.withColumn("doc_id", F.col("doc_id").cast("long"))

    def search_block(block_id: int) -> DataFrame:
        block = _broadcast_block(benchmark, block_id, n_blocks)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in columnar.slice_by_bytes(batch["text"], shard_bytes):
                    shard = batch[row_slice]
                    yield search_fn(shard, WordSuffixArray(shard["text"]), block())

        return keyed_docs.mapInArrow(search_partition, schema)

    return [search_block(block_id) for block_id in range(n_blocks)]


def _is_clean(
    block: Callable[[], BenchmarkBlock], window: int, shard_bytes: int
) -> Column:
    """Return a predicate for rows whose ``text`` contains none of the block's n-grams."""

    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        min_lengths = block().window_lengths(window)
        clean_mask = np.ones(len(texts), bool)
        for row_slice in columnar.slice_by_bytes(texts, shard_bytes):
            index = WordSuffixArray(texts[row_slice])
            for matches in index.search(index.tokens_of(block().words)):
                ngram_matches = matches.only(
                    min_lengths[matches.suffixes] == matches.length
                )
                clean_mask[
                    row_slice.start + index.text_at(index.occurrences(ngram_matches)[0])
                ] = False
                if matches.length == window:
                    break
        return pa.array(clean_mask)

    return is_clean("text")


def _make_hit_finder(window: int) -> Searcher:
    def find_hits(
        shard: pa.RecordBatch, index: WordSuffixArray, block: BenchmarkBlock
    ) -> pa.RecordBatch:
        min_lengths = block.window_lengths(window)
        match_lengths = np.zeros(len(index.tokens), np.int64)
        pairs = [np.empty((2, 0), np.int64)]
        for matches in index.search(index.tokens_of(block.words)):
            words_needed = min_lengths[matches.suffixes] - matches.length
            match_lengths[index.occurrences(matches.only(words_needed <= 0))[0]] = (
                matches.length
            )
            if (words_needed == 0).any():
                pairs.append(
                    _find_text_item_pairs(index, block, matches.only(words_needed == 0))
                )
        text_indices, item_indices = np.unique(np.hstack(pairs), axis=1)
        list_offsets = np.searchsorted(text_indices, np.arange(shard.num_rows + 1))
        columns = {name: shard[name] for name in ("doc_id", *_JOIN_KEYS)}
        columns["n_words"] = index.n_words
        columns["hit_words"] = _get_hit_words(index, match_lengths)
        columns["item_ids"] = pa.ListArray.from_arrays(
            list_offsets, block.ids.take(item_indices)
        )
        columns["longest_match"], columns["match_start"] = _find_longest_per_text(
            index, match_lengths
        )
        return pa.record_batch(columns)

    return find_hits


def _find_text_item_pairs(
    index: WordSuffixArray, block: BenchmarkBlock, matches: Matches
) -> np.ndarray:
    """Return the (text, item) index pairs that share an n-gram in ``matches``.

    Both sides are deduplicated first, so repeats within a text or item do not fan out the join.
    """
    positions, text_ngrams = index.occurrences(matches)
    text_ngrams, text_indices = np.unique(
        [text_ngrams, index.text_at(positions)], axis=1
    )
    item_ngrams, item_indices = np.unique(
        [matches.low, block.item[matches.suffixes]], axis=1
    )
    starts = np.searchsorted(text_ngrams, item_ngrams)
    counts = np.searchsorted(text_ngrams, item_ngrams, "right") - starts
    return np.array(
        [
            text_indices[columnar.concat_ranges(starts, counts)],
            np.repeat(item_indices, counts),
        ]
    )


def _get_hit_words(index: WordSuffixArray, match_lengths: np.ndarray) -> pa.Array:
    """Return each text's matched word positions, given the match length at each start position."""
    positions = np.arange(len(match_lengths))
    hit_positions = np.flatnonzero(
        np.maximum.accumulate(positions + match_lengths) > positions
    )
    positions_in_text = hit_positions - index.starts[index.text_at(hit_positions)]
    return pa.ListArray.from_arrays(
        np.searchsorted(hit_positions, index.starts), positions_in_text
    )


def _find_longest_per_text(
    index: WordSuffixArray, match_lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    text_starts = index.starts[:-1]
    max_lengths = np.maximum.reduceat(match_lengths, text_starts)
    starts = np.flatnonzero(match_lengths)
    longest_starts = np.append(
        starts[match_lengths[starts] == max_lengths[index.text_at(starts)]],
        len(match_lengths),
    )
    return max_lengths, pa.array(
        longest_starts[np.searchsorted(longest_starts, text_starts)] - text_starts,
        mask=max_lengths == 0,
    )


def _find_longest_in_shard(
    shard: pa.RecordBatch, index: WordSuffixArray, block: BenchmarkBlock
) -> pa.RecordBatch:
    match_lengths, positions = np.zeros((2, len(block.item)), np.int64)
    for matches in index.search(index.tokens_of(block.words)):
        match_lengths[matches.suffixes] = matches.length
        positions[matches.suffixes] = index.order[matches.low]
    matched_suffixes = np.flatnonzero(match_lengths)
    text_indices = index.text_at(positions[matched_suffixes])
    columns = {
        "item_id": block.ids.take(block.item[matched_suffixes]),
        "item_start": block.place[matched_suffixes],
        "n_words": match_lengths[matched_suffixes],
        "doc_id": shard["doc_id"].take(text_indices),
        "doc_start": positions[matched_suffixes] - index.starts[text_indices],
    }
    return pa.record_batch(columns)


def _merge_block_results(block_results: list[DataFrame]) -> DataFrame:
    """Merge the per-block results for each document, preserving duplicate input rows."""
    match_order = F.struct("longest_match", -F.col("match_start"))
    merged = (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("doc_id", *_JOIN_KEYS, "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("hit_words")))).alias(
                "hit_words"
            ),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
            F.max("longest_match").alias("longest_match"),
            F.max_by("match_start", match_order).alias("match_start"),
            (F.count("*") / len(block_results)).cast("int").alias("copies"),
        )
    )
    with_duplicates = merged.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return with_duplicates.drop("copies", "copy")
