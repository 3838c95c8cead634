"""Tests for ordinal regression against known parameters and toxicity scoring on held-out documents.

The insults in these tests are made up.
"""

from __future__ import annotations

import json
import random
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketline.llm import queries
from basketline.llm.ordinal import SparseMatrix, fit_ordinal
from basketline.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    remove_toxic,
    score_toxicity,
    build_term_matrix,
)
from basketline.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, grade int"
INSULTS = {
    0: [],
    1: ["snorkwit"],
    2: ["grimbozo", "snorkwit"],
    5: ["vexlout", "grimbozo"],
}


def generate_toxic_text(seed: int, grade: int) -> str:
    words = generate_text(seed, 40).split() + INSULTS[grade] * 2
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, 0.0, 0.7, 4.0]
    thresholds = [0.5, 1.5, 3.5]
    dense = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.4)
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(dense.shape, *np.nonzero(dense), dense[dense > 0])
    fitted_params = fit_ordinal(features, grades, lasso=0.01, ridge=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.15
    )


def test_term_matrix_weights_words_and_prefixes_by_relative_frequency():
    matrix, terms = build_term_matrix(
        pa.array(["«ÜBERALL» überaus, überall… so", None])
    )
    assert set(matrix.rows) == {0}
    term_frequencies = dict(
        zip(terms.take(matrix.columns).to_pylist(), matrix.values**2)
    )
    expected = {"überall": 0.5, "überaus": 0.25, "so": 0.25}
    expected |= {"übe*": 0.75, "über*": 0.75, "übera*": 0.75}
    expected |= {"überal*": 0.5, "überall*": 0.5, "überau*": 0.25, "überaus*": 0.25}
    assert term_frequencies == pytest.approx(expected)


def test_short_prefix_generalizes_to_unseen_word_forms(spark):
    suffixes = ["ard", "ish", "oid", "ling", "ette", "um", "ful", "ster"]
    toxic_texts = [
        f"{generate_text(seed, 30)} zukk{suffix} zukk{suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    clean_texts = [generate_text(seed, 30) for seed in range(10, 210)]
    docs = documents(spark, list(enumerate(toxic_texts + clean_texts)))
    labels = [(doc_id, int(doc_id < 8)) for doc_id in range(2, 180)]
    model = fit_toxicity(docs, create_small_df(spark, labels, LABELS_SCHEMA))
    assert not any(f"zukk{suffix}" in model.weights for suffix in suffixes)
    toxic_df = score_toxicity(docs, model).filter("toxic")
    assert collect_sorted_rows(toxic_df, "doc_id") == [(doc_id,) for doc_id in range(8)]


def test_predicts_grades_from_ordinal_labels(spark):
    grades = [0, 0, 0, 1, 2, 5] * 40
    docs = documents(
        spark,
        [(seed, generate_toxic_text(seed, grade)) for seed, grade in enumerate(grades)],
    )
    labels = [*enumerate(grades[:180]), (None, 5), (0, None), (5, 0), (9999, 2)]
    model = fit_toxicity(
        with_conflicting_columns(docs.union(docs)),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    assert ToxicityModel(**json.loads(json.dumps(asdict(model)))) == model

    held_out = score_toxicity(docs.filter("doc_id >= 180"), model).collect()
    assert [row.grade for row in held_out] == grades[180:]
    assert [row.severity for row in held_out] == pytest.approx(grades[180:], abs=0.3)
    assert [row.toxic for row in held_out] == [grade > 0 for grade in grades[180:]]


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(spark):
    model = ToxicityModel({"vexlo*": 30.0}, [3.0], [0, 1])
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]),
        (None, "x"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (50, "You VEXLOUTS!")])
    )
    non_toxic_df = remove_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert [row[:2] for row in non_toxic_df.collect()] == clean_rows
    scored_df = score_toxicity(docs, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    min_severity = pytest.approx(1 / (1 + np.exp(3)))
    assert collect_sorted_rows(
        scored_df.filter("doc_id = 0"), "severity", "verdict"
    ) == [(min_severity, "own")]


@pytest.mark.parametrize("place", [0, 175, 9_999, 20_003])
def test_detects_toxic_passage_at_any_position_in_long_text(place):
    model = ToxicityModel({"vexlo*": 30.0}, [3.0], [0, 1])
    clean_words = ["fine"] * 20_003
    toxic_passage = ["vexlout", *["fine"] * 97, "vexlout", "vexlout"]
    scattered_insults = (["vexlout"] + clean_words[:999]) * 20
    texts = [
        scattered_insults,
        clean_words[:place] + toxic_passage + clean_words[place:],
        [],
        clean_words,
        toxic_passage,
    ]
    predictions = model.judge(pa.array([" ".join(words) for words in texts]), 0.5)
    assert predictions.field("toxic").to_pylist() == [False, True, False, False, True]


def test_fit_warns_with_fewer_than_two_grades(spark):
    with pytest.warns(UserWarning, match="no two grades"):
        model = fit_toxicity(
            documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
        )
    assert score_toxicity(documents(spark, []), model).collect() == []
    scored_df = score_toxicity(documents(spark, [(1, "vexlout")]), model)
    assert collect_sorted_rows(scored_df, "severity", "toxic") == [(0.0, False)]


def test_recall_and_false_positive_rate_on_held_out_sample_data(
    spark, large_sample_dir
):
    docs = queries.read_table(spark, large_sample_dir, "documents")
    labels = queries.read_table(spark, large_sample_dir, "labels")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = queries.toxicity_model(spark, docs.filter(~is_held_out), large_sample_dir)
    assert model.grades == [0, 1, 2, 3]
    ground_truth = labels.select("doc_id", F.col("toxic").alias("flag"))
    scored_df = score_toxicity(
        docs.filter(is_held_out).join(ground_truth, "doc_id"), model
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        scored_df.groupBy("flag").agg(F.expr("avg(int(toxic))"))
    )
    assert recall >= 0.93 and false_positive_rate <= 0.005
