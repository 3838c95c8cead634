"""Read and write a corpus as a single Huffman-coded stream of token ids ordered by ``doc_id``.

A token folder contains three Parquet tables:

``code``
    ``token_id`` and ``bits``, the length of its canonical Huffman code.
``blocks``
    Partitioned by ``shard``. Each row is an independently decodable block of whole documents:
    its ``offset`` in the shard, its ``doc_ids`` and their ``lengths`` in tokens, the encoded
    ``bits``, and the ``checkpoints`` described in ``huffman``.
``shards``
    The ``start`` of each ``shard`` in the stream, and its ``n_tokens``. This table is written
    last, so a folder without it is incomplete.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketline.llm import columnar, vocabulary
from basketline.llm.frames import PARQUET_OPTIONS, materialize, cache_per_worker
from basketline.llm.huffman import (
    CHECKPOINT_INTERVAL,
    HuffmanCode,
    compute_code_lengths,
)
from basketline.operators.skew import task_count
from basketline.session import create_small_df, temporary_folder

CODE_SCHEMA = "token_id int, bits int"
BLOCKS_SCHEMA = (
    "shard int, offset long, doc_ids array<long>, lengths array<long>,"
    " checkpoints array<long>, bits binary"
)
SHARDS_SCHEMA = "shard int, start long, n_tokens long"
_UNCOMPRESSED_BLOCKS_SCHEMA = (
    "shard int, offset long, doc_ids array<long>, lengths array<long>, ids binary"
)
BLOCK_BYTES = 2**21
WORDS_PER_CALL = 64


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, caching the token ids of repeated words."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = vocabulary.splits_into_words(json.loads(tokenizer_json))
        # Each character of a byte-level token represents one byte of text.
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self.token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self.cache = vocabulary.WordCache(
            self._word_ids if self.by_words else self._text_ids
        )

    def _each(self, texts: list[str]) -> Iterator[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _text_ids(self, texts: list[str]) -> pa.Array:
        """Return each text's token ids as packed uint32 bytes."""
        return pa.array(
            [np.uint32(ids).tobytes() for ids in self._each(texts)], pa.binary()
        )

    def _word_ids(self, words: list[str]) -> pa.Array:
        """Encode like ``_text_ids`` at half the cost by concatenating words at safe boundaries."""
        chunks, follows_word = [], False
        for word in words:
            if not (
                follows_word and word[0] in " \n" and len(chunks[-1]) < WORDS_PER_CALL
            ):
                chunks.append([])
            chunks[-1].append(word)
            follows_word = not word[-1].isspace()
        ids = np.fromiter(
            chain.from_iterable(self._each(list(map("".join, chunks)))), np.uint32
        )
        word_offsets = columnar.as_bytes(pa.array(words, pa.string()))[1]
        offsets = np.searchsorted(
            columnar.lengths_to_offsets(self.token_bytes[ids]), word_offsets
        )
        return columnar.from_bytes(ids, 4 * offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if self.by_words:
            words = vocabulary.pretokenize(texts)
        else:
            encoded = texts.cast(pa.binary()).fill_null(b"").dictionary_encode()
            text_offsets = np.arange(len(texts) + 1)
            words = vocabulary.EncodedWords(
                encoded.dictionary, encoded.indices.to_numpy(), text_offsets
            )
        id_bytes, offsets = columnar.as_bytes(self.cache(words.distinct))
        starts = (offsets // 4)[words.sequence]
        lengths = (np.diff(offsets) // 4)[words.sequence]
        ids = id_bytes.view(np.uint32)[columnar.concat_ranges(starts, lengths)]
        return ids, columnar.lengths_to_offsets(lengths)[words.offsets]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    max_bits: int = 18,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a new token folder.

    A null or empty text produces only ``end_id``. Rows are sorted by ``doc_id`` with nulls first,
    and ties are broken by text hash. The Huffman code is optimal for corpus-wide token frequencies
    with code lengths limited to ``max_bits``. Each block holds about ``block_bytes`` of text, or
    a single larger document. The text is shuffled once and tokenized once.
    """
    spark = docs.sparkSession
    tokenizer_json = vocabulary.read_tokenizer(tokenizer_path)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row_slice in columnar.slice_by_bytes(batch["text"], block_bytes):
                ids, doc_offsets = get_encoder().encode(batch["text"][row_slice])
                ids = np.insert(ids.astype(id_type), doc_offsets[1:], end_id)
                block = {
                    "shard": pa.array([shard], pa.int32()),
                    "offset": [offset],
                    "doc_ids": _as_list(batch["doc_id"][row_slice]),
                    "lengths": _as_list(np.diff(doc_offsets) + 1),
                    "ids": [ids.tobytes()],
                }
                yield pa.record_batch(block)
                offset += len(ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(task_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with temporary_folder(spark, "token-ids") as temp_dir:
        raw_blocks = materialize(
            sorted_docs.mapInArrow(tokenize, _UNCOMPRESSED_BLOCKS_SCHEMA),
            "plain",
            temp_dir,
        )
        code_lengths = compute_code_lengths(
            _count_token_ids(raw_blocks, id_type, vocab_size), max_bits
        )
        code_rows = [
            (int(token), int(code_lengths[token]))
            for token in np.flatnonzero(code_lengths)
        ]
        create_small_df(spark, code_rows, CODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/code"
        )
        compressed = _compress_blocks(
            raw_blocks, id_type, cache_per_worker(spark, HuffmanCode, code_lengths)
        )
        writer = compressed.sortWithinPartitions("shard", "offset").write.options(
            **PARQUET_OPTIONS
        )
        writer.parquet(f"{path}/blocks", partitionBy="shard", compression="none")
        create_small_df(
            spark, _compute_shard_offsets(raw_blocks), SHARDS_SCHEMA
        ).coalesce(1).write.parquet(f"{path}/shards")


def _as_list(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _block_token_count() -> Column:
    return F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )


def _count_token_ids(
    raw_blocks: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Each task emits at most one row per vocabulary entry."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts += np.bincount(
                    np.frombuffer(ids.as_buffer(), id_type), minlength=vocab_size
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = raw_blocks.select("ids").mapInArrow(
        count_partition, "token_id long, uses long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _compress_blocks(
    raw_blocks: DataFrame, id_type: np.dtype, get_codec: Callable[[], HuffmanCode]
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in enumerate(batch["ids"]):
                bits, checkpoints = get_codec().encode(
                    np.frombuffer(ids.as_buffer(), id_type)
                )
                block = batch.drop_columns("ids").take([row])
                block = block.append_column("checkpoints", _as_list(checkpoints))
                yield block.append_column("bits", pa.array([bits]))

    return raw_blocks.mapInArrow(compress, BLOCKS_SCHEMA)


def _compute_shard_offsets(raw_blocks: DataFrame) -> Iterator[tuple[int, int, int]]:
    """Yield the rows of the ``shards`` table, one per non-empty tokenized partition."""
    start = 0
    for shard, n_tokens in sorted(
        raw_blocks.groupBy("shard").agg(F.sum(_block_token_count())).collect()
    ):
        yield shard, start, n_tokens
        start += n_tokens


class TokenFolderReader:
    """Reads the output of ``write_tokens``. Each block is decoded by the task that reads it."""

    def __init__(self, spark: SparkSession, path: str):
        self.shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")
        self.blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
        code_table = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/code").toArrow()
        token_ids = code_table["token_id"].to_numpy()
        code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
        code_lengths[token_ids] = code_table["bits"].to_numpy()
        self.code = cache_per_worker(spark, HuffmanCode, code_lengths)

    def _placed(self, shards: DataFrame) -> DataFrame:
        """Return the blocks of ``shards`` with their absolute ``start`` offsets in the stream.

        ``shards`` has one row per writer task, so it is small enough to broadcast.
        """
        blocks = self.blocks.join(F.broadcast(shards), "shard")
        return blocks.withColumn("start", F.col("start") + F.col("offset"))

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's offset in the stream. ``ids`` holds little-endian unsigned
        32-bit integers, including the end-of-document token.
        """
        get_codec = self.code

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, checkpoints, bits in zip(*batch.columns):
                    offsets = columnar.lengths_to_offsets(lengths.values.to_numpy())
                    ids = get_codec().decode(
                        bits.as_py(), checkpoints.values, int(offsets[-1])
                    )
                    documents = {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": columnar.from_bytes(
                            ids.astype("<u4", copy=False), 4 * offsets
                        ),
                    }
                    yield pa.record_batch(documents)

        blocks = self._placed(self.shards)
        return blocks.select(
            "start", "doc_ids", "lengths", "checkpoints", "bits"
        ).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")

    def between(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for each token in the range ``[start, stop)``.

        Only overlapping shards are read, and decoding starts at the nearest preceding checkpoint.
        """
        get_codec = self.code

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_start, n_tokens, checkpoints, bits in zip(
                    *batch.to_pydict().values()
                ):
                    low = max(start - block_start, 0)
                    high = min(stop - block_start, n_tokens)
                    checkpoint_index, n_skipped = divmod(low, CHECKPOINT_INTERVAL)
                    ids = get_codec().decode(
                        bits, checkpoints[checkpoint_index:], n_skipped + high - low
                    )
                    token_ids = ids[n_skipped:].astype(np.int64)
                    positions = block_start + np.arange(low, high)
                    yield pa.record_batch(
                        {"position": positions, "token_id": token_ids}
                    )

        end = F.col("start") + F.col("n_tokens")
        overlaps = F.greatest("start", F.lit(start)) < F.least(end, F.lit(stop))
        blocks = self._placed(self.shards.filter(overlaps)).withColumn(
            "n_tokens", _block_token_count()
        )
        matching_blocks = blocks.filter(overlaps).select(
            "start", "n_tokens", "checkpoints", "bits"
        )
        return matching_blocks.mapInArrow(decode, "position long, token_id long")
