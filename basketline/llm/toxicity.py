"""Toxicity scoring with ordinal regression on bag-of-words features.

The terms of a text are its lowercased words and their stems (prefixes of three to seven
characters). Training selects the predictive ones. A term that occurs c times among n words has
the value sqrt(c / n), so that neither a long text nor a repeated line inflates a score.

A long text is also scored in overlapping windows that cover all of it, and the maximum is used.
Clean text around a toxic passage therefore cannot dilute it beyond the length of a window.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm import columnar
from basketline.llm.frames import materialize, pack_columns, unpack_columns
from basketline.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from basketline.llm.simhash import hash_shingles
from basketline.operators.skew import first_per_group

STEM_LENGTHS = range(3, 8)
# In much shorter windows, one benign word that shares a stem with an insult causes a false positive.
WINDOW_WORDS = 200
WINDOW_STEP = 50
MIN_TERM_DOCUMENTS = 2
MIN_TERM_SIGNIFICANCE = 3.0
L1_PENALTY = 0.01
L2_PENALTY = 0.001
_OTHER_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_PREDICTION_SCHEMA = (
    "severity double, toxic_probability double, grade int, toxic boolean"
)


class _TermOccurrences(NamedTuple):
    """Term occurrences in the concatenated words of a batch of texts.

    ``places`` holds their word positions in ascending order, and ``offsets`` the text boundaries.
    """

    terms: pa.Array
    columns: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    def in_spans(self, starts: np.ndarray, lengths: np.ndarray) -> SparseMatrix:
        """Build a term matrix with one row per span of words."""
        first, last = np.searchsorted(self.places, [starts, starts + lengths])
        span_indices = np.repeat(np.arange(len(starts)), last - first)
        cells = (
            span_indices * len(self.terms)
            + self.columns[columnar.concat_ranges(first, last - first)]
        )
        cells, counts = np.unique(cells, return_counts=True)
        rows, columns = np.divmod(cells, max(len(self.terms), 1))
        values = np.sqrt(counts / lengths[rows])
        return SparseMatrix((len(starts), len(self.terms)), rows, columns, values)

    def in_texts(self) -> SparseMatrix:
        return self.in_spans(self.offsets[:-1], np.diff(self.offsets))

    def worst_scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's maximum score over the full text and its sliding windows.

        The last window is aligned with the end of the text.
        """
        scores = self.in_texts().times(weights)
        excess_words = np.diff(self.offsets) - WINDOW_WORDS
        n_windows = np.where(excess_words > 0, -(-excess_words // WINDOW_STEP) + 1, 0)
        text_indices = np.repeat(np.arange(len(excess_words)), n_windows)
        starts = np.minimum(
            columnar.concat_ranges(0, n_windows) * WINDOW_STEP,
            excess_words[text_indices],
        )
        windows = self.in_spans(
            self.offsets[text_indices] + starts,
            np.full(len(text_indices), WINDOW_WORDS),
        )
        np.maximum.at(scores, text_indices, windows.times(weights))
        return scores


def _find_term_occurrences(texts: pa.Array, terms: pa.Array | None) -> _TermOccurrences:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words, offsets = columnar.split_words(normalized)
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.view(pa.string())
    stems = (
        pc.utf8_slice_codeunits(distinct_words, 0, length) for length in STEM_LENGTHS
    )
    stem_terms = (pc.binary_join_element_wise(stem, "*", "") for stem in stems)
    candidate_terms = pa.concat_arrays([distinct_words, *stem_terms])
    terms = pc.unique(candidate_terms) if terms is None else terms
    term_ids = pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()
    is_long_enough = (
        pc.utf8_length(distinct_words).to_numpy()
        >= np.array([0, *STEM_LENGTHS])[:, None]
    )
    term_ids = np.where(is_long_enough, term_ids.reshape(is_long_enough.shape), -1)
    word_ids = encoded.indices.to_numpy()
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[word_ids])
    columns = term_ids.T[word_ids[positions]]
    is_term = columns >= 0
    return _TermOccurrences(
        terms, columns[is_term], positions.repeat(is_term.sum(axis=1)), offsets
    )


def build_term_matrix(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return the document-term matrix and its ``terms``, which default to all terms in ``texts``."""
    occurrences = _find_term_occurrences(texts, terms)
    return occurrences.in_texts(), occurrences.terms


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model: term ``weights`` shared by all ``grades``, and ascending grade ``thresholds``.

    Stems end in an asterisk. The fields are plain data, so a model can be serialized to JSON.
    """

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]

    def judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Compute the prediction columns of ``score_toxicity`` for a batch of texts."""
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        grades = np.array(self.grades, np.int32)
        scores = np.zeros(len(texts))
        for rows in columnar.slice_by_bytes(texts):
            scores[rows] = _find_term_occurrences(texts[rows], terms).worst_scores(
                weights
            )
        exceedance_probs = exceedance_probabilities(scores, np.array(self.thresholds))
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
        toxic_probability = grade_probs[:, grades > 0].sum(axis=1)
        predictions = {
            "severity": grade_probs @ grades,
            "toxic_probability": toxic_probability,
            "grade": grades[(exceedance_probs > 0.5).sum(axis=1)],
            "toxic": toxic_probability > threshold,
        }
        return pa.record_batch(predictions).to_struct_array()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add toxicity predictions based on the maximum score of each ``text``, without a shuffle.

    ``severity`` is the expected grade and ``grade`` the median. ``toxic_probability`` is the
    probability of a grade above 0, and ``toxic`` is true if it exceeds ``threshold``. A text with
    no weighted term, such as a null or empty one, gets the model's lowest possible values.
    """
    scored = pack_columns(docs, verdict=_predict_toxicity(model, threshold)).select(
        "row", "verdict.*"
    )
    return unpack_columns(scored, "severity", "toxic_probability", "grade", "toxic")


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(~_predict_toxicity(model, threshold)["toxic"])


def _predict_toxicity(model: ToxicityModel, threshold: float) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return model.judge(texts, threshold)

    return predict(F.make_valid_utf8("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    flag_levels: int = 1,
    max_labelled: int = 20_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Fit a model to ``labels`` with columns ``doc_id`` and ``grade`` (0 is clean, higher is worse).

    If the labels are binary flags, ``flag_levels`` above 1 splits the flagged documents into that
    many quantile bins by their density of the terms that predict the flag.

    Training uses at most ``max_labelled`` documents, sampled by a hash of the id, and the
    ``max_terms`` terms most significantly associated with higher grades. Near-duplicates count once
    so that their incidental words do not look predictive. Labels with a null are ignored, and a
    document with several labels gets the highest. With fewer than two distinct grades, this warns
    and returns a model that always predicts the only grade seen, or 0 if there is none.
    """
    sample = _sample_training_docs(docs, labels, max_labelled)
    terms = _select_significant_terms(sample, max_terms)
    features, grades = _build_training_data(sample, terms)
    if flag_levels > 1 and set(grades) == {0, 1}:
        grades = _flags_to_grades(features, grades, flag_levels)
    levels, grades = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        warnings.warn(
            "The labels have no two grades, so all texts are graded alike.",
            stacklevel=2,
        )
    weights, thresholds = fit_ordinal(features, grades, L1_PENALTY, L2_PENALTY)
    term_weights = zip(terms.to_pylist(), weights.tolist())
    return ToxicityModel(
        {term: weight for term, weight in term_weights if weight > 0},
        thresholds.tolist(),
        levels.tolist() or [0],
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    doc_grades = labels.select("doc_id", "grade").dropna().groupBy("doc_id")
    doc_grades = doc_grades.agg(F.max("grade").cast("int").alias("grade"))
    sampled_labels = doc_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    @F.arrow_udf("long")
    def min_hash(contents: pa.Array) -> pa.Array:
        shingle_hashes = (
            hash_shingles(content.as_py(), 3).view(np.int64) for content in contents
        )
        return pa.array(
            [hashes.min(initial=2**63 - 1) for hashes in shingle_hashes], pa.int64()
        )

    hashed_docs = labelled_docs.withColumn(
        "min_hash", min_hash(F.col("text").cast("binary"))
    )
    deduped_by_hash = first_per_group(
        hashed_docs, ["min_hash", "grade"], ["doc_id", "text"]
    )
    deduped_by_id = first_per_group(deduped_by_hash, ["doc_id"], ["text"])
    doc_id = F.col("doc_id").cast("long")
    text = F.make_valid_utf8("text")
    sample = deduped_by_id.select(doc_id.alias("doc_id"), "grade", text.alias("text"))
    return materialize(sample, "toxicity-sample")


def _select_significant_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most significantly overrepresented in documents above the lowest grade.

    When such documents are rare, every word of a single one would look significant, so a term
    must occur in at least ``MIN_TERM_DOCUMENTS`` of them.
    """

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in columnar.slice_by_bytes(batch["text"]):
                matrix, terms = build_term_matrix(batch["text"][rows])
                is_positive = batch["grade"][rows].to_numpy()[matrix.rows] > min_grade
                n_docs = np.bincount(matrix.columns, minlength=len(terms))
                n_positive = np.bincount(
                    matrix.columns[is_positive], minlength=len(terms)
                )
                counts = pa.record_batch(
                    {"term": terms, "n_docs": n_docs, "n_raised": n_positive}
                )
                yield counts.filter(n_docs > 0)

    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return pa.array([], pa.string())
    min_grade = min(grade_counts)
    positive_rate = 1 - grade_counts[min_grade] / sum(grade_counts.values())
    term_counts = sample.mapInArrow(
        count_docs_per_term, "term string, n_docs long, n_raised long"
    )
    expected = F.sum("n_docs") * positive_rate
    z_score = (F.sum("n_raised") - expected) / F.sqrt(expected * (1 - positive_rate))
    has_min_support = F.sum("n_raised") >= MIN_TERM_DOCUMENTS
    scored = term_counts.groupBy("term").agg(
        F.when(has_min_support, z_score).alias("significance")
    )
    significant = scored.filter(F.col("significance") >= MIN_TERM_SIGNIFICANCE)
    top_terms = significant.orderBy(F.desc("significance"), "term").take(max_terms)
    return pa.array([row.term for row in top_terms], pa.string())


def _build_training_data(
    sample: DataFrame, terms: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the sample's feature matrix for ``terms`` and its grades, ordered by ``doc_id``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in columnar.slice_by_bytes(batch["text"]):
                matrix = build_term_matrix(batch["text"][rows], terms)[0]
                offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
                output = {name: batch[name][rows] for name in ("doc_id", "grade")}
                output["columns"] = pa.ListArray.from_arrays(offsets, matrix.columns)
                output["values"] = pa.ListArray.from_arrays(offsets, matrix.values)
                yield pa.record_batch(output)

    schema = "doc_id long, grade int, columns array<long>, values array<double>"
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    rows = pc.list_parent_indices(table["columns"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseMatrix((len(table), len(terms)), rows, columns, values),
        table["grade"].to_numpy(),
    )


def _flags_to_grades(
    features: SparseMatrix, flags: np.ndarray, n_levels: int
) -> np.ndarray:
    density = features.times(fit_ordinal(features, flags, L1_PENALTY, L2_PENALTY)[0])
    bin_edges = np.quantile(density[flags == 1], np.arange(1, n_levels) / n_levels)
    return flags * (1 + np.searchsorted(bin_edges, density))
