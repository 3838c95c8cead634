"""Predefined reports that run the corpus operators on a directory of named Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Large
operator outputs are summarized as sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm import chat
from basketline.llm.decontamination import find_contamination
from basketline.llm.html_extraction import extract_main_text
from basketline.llm.mixing import plan_mix
from basketline.llm.repeated_spans import remove_repeated_spans
from basketline.llm.simhash import find_near_duplicates
from basketline.llm.token_counts import count_tokens
from basketline.llm.token_files import TokenFolderReader, write_tokens
from basketline.llm.top_k import top_k_search
from basketline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from basketline.session import new_scratch_path

SEVERITY_LEVELS = 3
SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 512
QUERY_ID_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeated substrings of at least 200 bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_spans(docs, min_bytes=200)
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a model with grades clean, mild, strong and severe from the flags in ``labels``."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_toxicity(docs, labels, flag_levels=SEVERITY_LEVELS)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def stored_token_checksums(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    ``path`` defaults to a new location in the shared scratch directory.
    """
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, end_id=0)
    stored = TokenFolderReader(docs.sparkSession, path).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's offset, length and checksum in the stored token id stream."""
    return stored_token_checksums(read_table(spark, data_dir, "documents"))


def stored_chat_checksums(turns: DataFrame) -> DataFrame:
    """Round-trip chat examples through shared scratch storage and summarize each conversation."""
    template = chat.ChatTemplate()
    path = new_scratch_path(turns.sparkSession, "chat-examples")
    chat.write_examples(chat.expand_conversations(turns, template), path)
    parsed = chat.read_examples(turns.sparkSession, path).select(
        "conv_id",
        "trainable",
        F.length("text").alias("chars"),
        F.struct("n_turns", template.trained_text().alias("text")).alias("reply"),
        F.when(F.col("is_complete"), template.parse(F.col("text"))).alias("turns"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, in words and matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "longest_match",
        "match_start",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 5 matches of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_k_search(vectors, queries, k=5, scale=256)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")
