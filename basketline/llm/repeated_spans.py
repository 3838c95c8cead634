"""Exact byte-level deduplication of long substrings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm import columnar, minimizers
from basketline.llm.frames import content_key, materialize, pack_columns, unpack_columns
from basketline.llm.prefix_doubling import find_repeated_suffixes
from basketline.session import temporary_folder

MAX_SCREEN_CHOICES = 4096
_JOIN_KEYS = ["salt", "digest"]
_TASK_ADDRESS_BITS = 37


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, seed_bytes: int = 50
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. A substring never crosses document boundaries, but it may
    repeat within a document and overlap itself. All occurrences are removed, including the first,
    and duplicate rows count as repeats. Null, empty and shorter texts have nothing removed.

    A prefilter excludes text that cannot be part of a repeated substring. The remaining suffixes
    are ranked by their first ``seed_bytes`` and then by prefix doubling up to ``min_bytes``. The
    prefilter has no false negatives and the ranking compares actual bytes, so the result is exact.

    Returns ``docs`` with two added columns: ``removed``, the maximal removed spans as byte ranges
    [``start``, ``end``), and ``kept``, the remaining bytes concatenated. A span boundary may split
    a multi-byte character.
    """
    if min_bytes < 1 or seed_bytes < 1:
        raise ValueError("Strings need at least one byte.")
    text = F.col("text")
    packed = pack_columns(
        docs, **content_key(F.col("doc_id"), text), content=text.cast("binary")
    )
    with temporary_folder(docs.sparkSession, "suffixes") as work_dir:
        regions = materialize(
            _find_candidate_regions(packed.drop("row"), min_bytes, work_dir),
            "regions",
            work_dir,
        )
        repeated_suffixes = find_repeated_suffixes(
            regions, min_bytes, seed_bytes, work_dir
        )
        span = F.struct(
            (F.col("offset") + F.col("start")).alias("start"),
            (F.col("offset") + F.col("end") + (min_bytes - 1)).alias("end"),
        )
        joined = repeated_suffixes.join(regions.drop("content"), "region")
        doc_spans = joined.groupBy(*_JOIN_KEYS).agg(F.collect_set(span).alias("spans"))
        doc_spans = materialize(doc_spans, "repeated-spans")

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(
        contents: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        slices = columnar.slice_by_bytes(contents)
        return pa.concat_arrays(
            [_remove_spans(contents[rows], starts[rows], ends[rows]) for rows in slices]
        )

    result = remove_spans_udf(
        F.col("row.text").cast("binary"), "spans.start", "spans.end"
    ).alias("result")
    deduplicated = (
        packed.drop("content").join(doc_spans, _JOIN_KEYS, "left").select("row", result)
    )
    return unpack_columns(deduplicated.select("row", "result.*"), "removed", "kept")


def _find_candidate_regions(
    texts: DataFrame, min_bytes: int, work_dir: str
) -> DataFrame:
    """Find the text regions that cover each potentially repeated substring exactly once.

    Each region has an ``offset`` within its text and a unique base address, ``region``. Longer
    regions get lower addresses, so near-duplicate texts all take their seed ranks from the same
    region, which produces a small number of long runs.
    """

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_address = TaskContext.get().partitionId() << _TASK_ADDRESS_BITS
        for batch in batches:
            for rows in columnar.slice_by_bytes(batch["content"]):
                regions = _extract_candidate_regions(batch[rows], min_bytes)
                lengths = np.diff(columnar.as_bytes(regions["content"])[1])
                bounds = next_address + columnar.lengths_to_offsets(lengths + 1)
                length_bucket = 30 - np.log2(lengths).astype(np.int64)
                yield regions.append_column(
                    "region", pa.array(length_bucket << 58 | bounds[:-1])
                )
                next_address = bounds[-1]

    eligible_texts = texts.filter(F.length("content") >= min_bytes)
    unique_spans = materialize(
        _find_unique_spans(eligible_texts, min_bytes), "unique", work_dir
    )
    return eligible_texts.join(unique_spans, _JOIN_KEYS, "left").mapInArrow(
        extract_regions,
        "salt long, digest long, offset long, content binary, region long",
    )


def _find_unique_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each text's ``starts`` and ``ends`` of the spans whose minimizer occurs only once."""
    n_candidates = min(-(-min_bytes // 2), MAX_SCREEN_CHOICES)

    def compute_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = columnar.as_bytes(batch["content"])
            for spans in minimizers.find_minimizer_spans(
                data, offsets, min_bytes, n_candidates
            ):
                columns = {name: batch[name].take(spans.text) for name in _JOIN_KEYS}
                columns.update(
                    start=spans.start, end=spans.end, minimizer=spans.minimizer
                )
                yield pa.record_batch(columns)

    all_spans = texts.mapInArrow(
        compute_minimizers,
        "salt long, digest long, start long, end long, minimizer long",
    )
    agg_exprs = (F.min(name).alias(name) for name in (*_JOIN_KEYS, "start", "end"))
    unique_spans = (
        all_spans.groupBy("minimizer")
        .agg(F.count("*").alias("uses"), *agg_exprs)
        .filter("uses = 1")
    )

    def group_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_group_spans_by_text, columnar.rebatch_by_key(batches, "text"))

    partitioned = unique_spans.select(*_JOIN_KEYS, "start", "end").repartition(
        *_JOIN_KEYS
    )
    partitioned = partitioned.withColumn(
        "text", F.xxhash64(*_JOIN_KEYS)
    ).sortWithinPartitions("text")
    return partitioned.mapInArrow(
        group_spans, "salt long, digest long, starts array<long>, ends array<long>"
    )


def _group_spans_by_text(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Group spans into one row per text, merging adjacent spans."""
    salts, digests, starts, ends = (
        stretches[name].to_numpy() for name in (*_JOIN_KEYS, "start", "end")
    )
    order = np.lexsort((starts, digests, salts))
    salts = salts[order]
    digests = digests[order]
    starts = starts[order]
    ends = ends[order]
    is_new_text = np.append(
        True, (salts[1:] != salts[:-1]) | (digests[1:] != digests[:-1])
    )
    is_span_start = is_new_text | (starts != np.roll(ends, 1))
    list_offsets = np.flatnonzero(np.append(is_new_text[is_span_start], True))
    columns = {
        "salt": salts[is_new_text],
        "digest": digests[is_new_text],
        "starts": pa.ListArray.from_arrays(list_offsets, starts[is_span_start]),
        "ends": pa.ListArray.from_arrays(
            list_offsets, ends[np.roll(is_span_start, -1)]
        ),
    }
    return pa.record_batch(columns)


def _flatten_positions(position_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text position lists to sorted positions in the concatenated texts."""
    counts = position_lists.value_lengths().fill_null(0).to_numpy()
    return np.sort(
        position_lists.flatten().to_numpy() + np.repeat(offsets[:-1], counts)
    )


def _extract_candidate_regions(texts: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    data, offsets = columnar.as_bytes(texts["content"])
    starts = np.sort(
        np.append(offsets[:-1], _flatten_positions(texts["ends"], offsets))
    )
    ends = np.sort(
        np.append(
            offsets[1:] - min_bytes + 1, _flatten_positions(texts["starts"], offsets)
        )
    )
    starts, lengths = (
        starts[starts < ends],
        (ends - starts)[starts < ends] + min_bytes - 1,
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    content = data[columnar.concat_ranges(starts, lengths)]
    columns = {name: texts[name].take(text_indices) for name in _JOIN_KEYS}
    columns["offset"] = starts - offsets[text_indices]
    columns["content"] = columnar.from_bytes(
        content, columnar.lengths_to_offsets(lengths)
    )
    return pa.record_batch(columns)


def _remove_spans(
    contents: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.StructArray:
    """Remove the given spans from each text, first merging any that overlap or are adjacent."""
    data, offsets = columnar.as_bytes(contents)
    # Pad by one position between texts so that spans from different texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = _flatten_positions(starts, padded_offsets)
    ends = _flatten_positions(ends, padded_offsets)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    list_offsets = np.searchsorted(starts, padded_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_indices], ends - padded_offsets[text_indices]],
        ["start", "end"],
    )

    kept_bytes = np.delete(
        data, columnar.concat_ranges(starts - text_indices, ends - starts)
    )
    kept_offsets = offsets - columnar.lengths_to_offsets(ends - starts)[list_offsets]
    columns = [
        pa.ListArray.from_arrays(list_offsets, spans),
        columnar.from_bytes(kept_bytes, kept_offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
