"""End-to-end tests for the corpus pipeline. All texts and insults are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketline.llm.token_files import TokenFolderReader
from basketline.llm.vocabulary import read_tokenizer
from basketline.session import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, settings

TOXIC = set(range(60, 80))
COPIES = {80, 81, 84}
LEAKED = {82}


def write_tables(
    spark, data_dir, texts: list, labels: list, benchmark_items: list
) -> None:
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    docs = create_small_df(
        spark, rows + rows[:1], "doc_id long, text string, source string"
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    benchmark_text = generate_text(999, 25)
    texts = [
        generate_text(0, 20_000),
        *(generate_text(seed, 600) for seed in range(1, 60)),
    ]
    texts += [f"vexlout {generate_text(seed, 60)} vexlout" for seed in TOXIC]
    texts += [
        texts[1],
        f"{texts[0]} edited",
        f"{generate_text(82, 50)} {benchmark_text}",
        None,
        "",
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(10, 75)]
    write_tables(spark, tmp_path, texts, labels, [(1, benchmark_text)])

    stage_inputs = []

    def spy_on(stage):
        def run(session, docs, data_dir):
            stage_inputs.append(docs)
            return stage(session, docs, data_dir)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with settings(spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: f"{tmp_path}/tokens"}):
        result = corpus_pipeline.run(spark, str(tmp_path))

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    _, non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row[0] for row in collect_sorted_rows(docs, "doc_id")] for docs in stage_inputs
    )
    assert set(non_toxic_ids) == set(range(len(texts))) - TOXIC
    assert deduplicated_ids == sorted(set(non_toxic_ids) - COPIES)
    assert decontaminated_ids == sorted(set(deduplicated_ids) - LEAKED)
    assert set(mixed_ids) < set(decontaminated_ids) and len(mixed_ids) > len(
        set(mixed_ids)
    )

    assert [row[0] for row in collect_sorted_rows(result, "doc_id")] == mixed_ids
    tokenizer = Tokenizer.from_str(read_tokenizer())
    token_rows = (
        TokenFolderReader(spark, f"{tmp_path}/tokens")
        .documents()
        .orderBy("start")
        .collect()
    )
    decoded = [
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in token_rows
    ]
    assert decoded == [texts[doc_id] or "" for doc_id in mixed_ids]


def test_empty_input_warns_and_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    with pytest.warns(UserWarning, match="no two grades"):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
