"""From raw documents to a stored stream of token ids: filter, deduplicate, decontaminate, mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the document schema.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TOKEN_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketline.llm import queries
from basketline.llm.decontamination import remove_contaminated
from basketline.llm.frames import materialize
from basketline.llm.mixing import mix_sources
from basketline.llm.simhash import drop_near_duplicates
from basketline.llm.toxicity import remove_toxic
from basketline.session import build_session

# Config key for the token ID output folder, which must be new. Defaults to the shared folder.
TOKEN_FOLDER_SETTING = "spark.basketline.tokenFolder"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return remove_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return remove_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), window=10
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, share=1.0, max_epochs=3)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs and return a manifest locating each document copy in the token folder."""
    return queries.stored_token_checksums(
        docs, spark.conf.get(TOKEN_FOLDER_SETTING, None)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("token_folder", help="a new folder for the token ids")
    args = parser.parse_args()
    manifest = run(
        build_session({TOKEN_FOLDER_SETTING: args.token_folder}), args.tables
    )
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
