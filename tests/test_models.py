"""Test the models against brute-force references, known structure and held-out data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketline import schemas
from basketline.models import (
    clusters,
    code_pairs,
    forecast,
    linear,
    neighbours,
    nowcast,
    panel,
    provisional,
    regimes,
    structural,
    trend,
)
from basketline.operators.calendar import current_levels
from basketline.plans import analysis, common_sql, messages, modelling
from basketline.schemas import SERIES_KEY
from basketline.session import checkpoint, create_small_df
from basketline.sources.tables import TableFolder
from tests.support import make_ledger_df, month, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


VECTOR_SCHEMA = (
    "space string, item string, kind string, axes array<int>, weights array<double>"
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_levels(data_dir):
    levels = run_sql(f"FROM ({common_sql.LEVELS}) ORDER BY ALL", data_dir).to_pandas()
    month_no = [day.year * 12 + day.month - 1 for day in levels.date]
    return levels.assign(level=levels.value.astype(float), month_no=month_no)


def compute_monthly_changes(data_dir):
    levels = read_levels(data_dir)
    lagged = levels.groupby(SERIES_KEY)[["level", "month_no"]].shift()
    changes = levels.assign(
        change=((levels.level / lagged.level - 1) * 100).clip(-5, 5)
    )
    return changes[lagged.month_no == levels.month_no - 1]


def compute_change_profiles(data_dir):
    """Yield each source with its series-by-date matrix of mean-centred monthly changes."""
    for source, changes in compute_monthly_changes(data_dir).groupby("source"):
        profiles = changes.pivot(
            index="normalized_series", columns="date", values="change"
        )
        profiles = profiles[profiles.count(axis=1) >= 24].dropna(axis=1, how="all")
        if len(profiles):
            yield source, profiles.sub(profiles.mean(axis=1), axis=0)


def test_composite_index_matches_least_squares_fit(spark, data_dir):
    result = to_pandas(modelling.composite_index(spark, data_dir)).sort_values("date")
    catalog = run_sql("FROM series_catalog", data_dir).to_pandas()[
        [*SERIES_KEY, "category"]
    ]
    groups = (
        read_levels(data_dir)
        .merge(catalog.drop_duplicates())
        .groupby(["source", "category"])
    )
    assert len(result) == groups.date.nunique().sum()
    for (source, category), group in groups:
        date_dummies = pd.get_dummies(group.date)
        series_dummies = pd.get_dummies(group.normalized_series)
        design = np.hstack([date_dummies, series_dummies]).astype(float)
        pseudoinverse = np.linalg.pinv(design, 1e-10)
        effects = pseudoinverse @ np.log(group.level)
        actual = result[(result.source == source) & (result.category == category)]
        assert list(actual.series_count) == list(date_dummies.sum())
        # A contrast with the first date is estimable only if it lies in the design's row space.
        contrasts = np.eye(len(actual), len(effects)) - np.eye(1, len(effects))
        is_estimable = np.isclose(contrasts @ pseudoinverse @ design, contrasts).all(
            axis=1
        )
        expected = np.where(is_estimable, 100 * np.exp(contrasts @ effects), np.nan)
        np.testing.assert_allclose(actual.composite, expected, rtol=1e-9)


def test_composite_index_chains_series_and_leaves_unconnected_dates_null(spark):
    ledger = make_ledger_df(spark, a=[1, 2], b=[None, 50, 75], c=[None] * 3 + [7, 8])
    catalog_rows = [("bls", name, "food", "", name) for name in "abc"]
    catalog = create_small_df(spark, catalog_rows, schemas.CATALOG_SCHEMA)
    result = collect_sorted_rows(
        panel.composite_index(current_levels(ledger), catalog), "date", "composite"
    )
    assert [row[1] for row in result] == pytest.approx([100, 200, 300, None, None])


def test_common_factor_matches_first_singular_vector(spark, data_dir):
    result = to_pandas(modelling.common_factor(spark, data_dir)).sort_values("date")
    for source, profiles in compute_change_profiles(data_dir):
        _, singular_values, right_vectors = np.linalg.svd(profiles.fillna(0))
        actual = result[result.source == source]
        assert list(actual.series_count) == list(profiles.count())
        assert abs(actual.factor @ right_vectors[0]) == pytest.approx(1)
        assert actual.factor.max() == pytest.approx(actual.factor.abs().max())
        np.testing.assert_allclose(
            actual.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
        )


def test_constant_growth_series_have_no_factor_or_neighbours(spark):
    levels = current_levels(
        make_ledger_df(spark, flat=[7] * 25, doubling=[2**i for i in range(25)])
    )
    factors = collect_sorted_rows(
        panel.common_factor(levels), "series_count", "factor", "explained_share"
    )
    assert factors == [(2, None, None)] * 24
    assert neighbours.similar_series(levels).isEmpty()


def test_trend_matches_penalised_fit_over_all_calendar_months(spark, data_dir):
    result = to_pandas(modelling.trend_cycle(spark, data_dir))
    levels = read_levels(data_dir).merge(result, how="left")
    assert len(levels) == len(result)
    for _, group in levels.groupby(SERIES_KEY):
        identity = np.eye(group.month_no.max() - group.month_no.min() + 1)
        design = identity[group.month_no - group.month_no.min()]
        penalty = 360 * np.diff(identity, 2, axis=0)
        target = np.concatenate([np.log(group.level), np.zeros(len(penalty))])
        expected = np.exp(
            design @ np.linalg.lstsq(np.vstack([design, penalty]), target)[0]
        )
        np.testing.assert_allclose(group.trend, expected, rtol=1e-8)
        np.testing.assert_allclose(group.trend * group.cycle_ratio, group.level)


def test_constant_growth_has_no_cycle_component(spark):
    doubling = [None if 4 < i < 15 else 2**i for i in range(20)]
    result = trend.trend_cycle(
        current_levels(make_ledger_df(spark, a=doubling, b=[3, 9, 27]))
    )
    np.testing.assert_allclose(to_pandas(result).cycle_ratio, 1)


def find_segments_brute_force(values):
    def cost(segment):
        return sum(value**2 for value in segment) - sum(segment) ** 2 / len(segment)

    exact = [Fraction(value) for value in values]
    splits = [
        (cost(exact[:split]) + cost(exact[split:]), split)
        for split in range(12, len(values) - 11)
    ]
    if not splits or not cost(exact) or min(splits)[0] > cost(exact) * 3 / 4:
        return [values]
    split = min(splits)[1]
    return find_segments_brute_force(values[:split]) + find_segments_brute_force(
        values[split:]
    )


def test_regimes_match_exact_binary_segmentation(spark, data_dir):
    yoy_metrics = run_sql(
        f"FROM ({common_sql.YOY_METRICS}) ORDER BY date", data_dir
    ).to_pandas()
    expected = []
    for key, group in yoy_metrics.groupby(SERIES_KEY):
        dates = list(group.date)
        for segment in find_segments_brute_force(list(group.pct_change_12m)):
            mean = (sum(segment) / len(segment)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
            expected.append(
                (*key, dates[0], dates[len(segment) - 1], len(segment), mean)
            )
            dates = dates[len(segment) :]
    assert collect_sorted_rows(modelling.regime_breaks(spark, data_dir)) == sorted(
        expected
    )


def test_regime_tie_breaking_and_threshold_are_exact(spark):
    cases = {
        "tie": [0] * 12 + [1] + [2] * 12,
        "quarter": [0] * 12 + [1] * 12 + [0] * 12,
    }
    rows = [
        ("bls", name, month(i), Decimal(value) / 10)
        for name, values in cases.items()
        for i, value in enumerate(values)
    ]
    schema = "source string, normalized_series string, date date, pct_change_12m decimal(12,4)"
    result = collect_sorted_rows(
        regimes.regime_breaks(create_small_df(spark, rows, schema))
    )
    assert [row[4] for row in result] == [12, 12, 12, 12, 13]


@pytest.mark.parametrize(
    ("block_size", "slack", "share"), [(2048, 1e-9, 1), (64, 0.05, 0.9)]
)
def test_neighbours_match_brute_force_within_tolerance(
    spark, large_sample_dir, block_size, slack, share
):
    levels = current_levels(TableFolder(spark, large_sample_dir).ledger())
    result = to_pandas(neighbours.similar_series(levels, block_size=block_size))
    for source, profiles in compute_change_profiles(large_sample_dir):
        profiles = profiles[profiles.nunique(axis=1) > 1].fillna(0)
        unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0).to_numpy()
        similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
        actual = result[result.source == source]
        series_idx = profiles.index.get_indexer(actual.normalized_series)
        neighbour_idx = profiles.index.get_indexer(actual.neighbour_series)
        assert (
            len(set(zip(series_idx, neighbour_idx))) == len(actual) == 5 * len(profiles)
        )
        np.testing.assert_allclose(
            actual.similarity, similarities[series_idx, neighbour_idx], atol=1e-9
        )
        expected = np.sort(similarities)[series_idx, -actual.position]
        assert (actual.similarity >= expected - slack).mean() >= share


def test_neighbour_search_is_accurate_for_random_vectors_in_many_blocks(spark):
    weights = np.random.default_rng(2).normal(size=(3000, 100))
    rows = [
        ("s", str(i), str(i), list(range(100)), row) for i, row in enumerate(weights)
    ]
    schema = (
        "space string, item string, kind string, axes array<int>, weights array<double>"
    )
    result = to_pandas(
        neighbours.nearest_neighbours(
            create_small_df(spark, rows, schema), block_size=50
        )
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    expected = np.sort(unit_vectors @ unit_vectors.T)[
        result.item.astype(int), -result.position - 1
    ]
    assert (
        len(result) == 15_000 and (result.similarity >= expected - 0.05).mean() >= 0.9
    )


@pytest.fixture
def orderings(monkeypatch):
    """Record the orderings that the neighbour search passes to ``_search_blocks``."""
    captured, original = [], neighbours._search_blocks
    monkeypatch.setattr(
        neighbours,
        "_search_blocks",
        lambda *args: captured.extend(args[-1]) or original(*args),
    )
    return captured


def test_falls_back_to_exact_search_when_cheaper_than_more_orderings(spark, orderings):
    weights = np.random.default_rng(4).normal(size=(600, 60))
    rows = [
        ("s", str(i), str(i % 2), list(range(60)), row) for i, row in enumerate(weights)
    ]
    vectors = create_small_df(spark, rows, VECTOR_SCHEMA)
    result = to_pandas(neighbours.nearest_neighbours(vectors, block_size=20))
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    kinds = np.arange(600) % 2
    similarities = np.where(kinds[:, None] == kinds, -2, unit_vectors @ unit_vectors.T)
    expected_idx = np.argsort(similarities)[result.item.astype(int), -result.position]
    assert orderings == [0] and len(result) == 3000
    assert result.partner.astype(int).tolist() == expected_idx.tolist()
    np.testing.assert_allclose(
        result.similarity,
        similarities[result.item.astype(int), expected_idx],
        atol=1e-12,
    )


def test_sparse_vectors_are_matched_on_rare_dimensions(spark, orderings, monkeypatch):
    rows = [
        ("s", str(i), str(i % 2), [i // 2, 1000 + i, 2000 + i % 2], [1.0, 2.0, 2.0])
        for i in range(600)
    ]
    monkeypatch.setattr(
        neighbours, "_search_tiles", lambda *_: pytest.fail("all pairs"), False
    )
    result = neighbours.nearest_neighbours(
        create_small_df(spark, rows, VECTOR_SCHEMA), 1, block_size=20
    )
    assert collect_sorted_rows(result, "item", "partner") == sorted(
        (str(i), str(i ^ 1)) for i in range(600)
    )
    assert orderings == [0]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_identical_series_are_neighbours_with_small_blocks(spark):
    periodic_values = [100 + i % 3 for i in range(25)]
    ledger = make_ledger_df(spark, **{f"copy {i}": periodic_values for i in range(100)})
    result = to_pandas(neighbours.similar_series(current_levels(ledger), block_size=16))
    assert len(result) == 500
    np.testing.assert_allclose(result.similarity, 1)


def test_clustering_cost_is_close_to_reference_k_means(spark, large_sample_dir):
    changes = compute_monthly_changes(large_sample_dir)
    profiles = (
        changes.groupby([*SERIES_KEY, changes.month_no % 12])
        .change.mean()
        .unstack()
        .dropna()
    )
    result = to_pandas(modelling.cluster_series(spark, large_sample_dir)).set_index(
        SERIES_KEY
    )
    assert len(result) == len(profiles)
    points = profiles.to_numpy()
    labels = result.cluster[profiles.index].to_numpy()

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_k_means_cost(seed):
        labels = np.random.default_rng(seed).integers(8, size=len(points))
        for _ in range(100):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    assigned_distances = compute_distances(labels)[np.arange(len(points)), labels]
    np.testing.assert_allclose(
        result.distance[profiles.index], assigned_distances, atol=1e-9
    )
    assert (compute_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 1.2 * min(
        map(compute_k_means_cost, range(10))
    )


def test_fewer_profiles_than_clusters(spark):
    ledger = make_ledger_df(
        spark, a=[5] * 13, b=[9] * 13, c=range(100, 113), short=[1, 2]
    )
    result = collect_sorted_rows(clusters.cluster_series(current_levels(ledger)))
    assert [row[3] for row in result] == [0, 0, 0]
    assert result[0][2] == result[1][2] != result[2][2]


def test_forecasts_cover_every_origin(spark, data_dir):
    result = to_pandas(modelling.forecast_index(spark, data_dir))
    origins = {
        (*key, origin)
        for key, group in read_levels(data_dir).groupby(SERIES_KEY)
        for origin in list(group.date)[35:][::-12]
    }
    assert result.groupby([*SERIES_KEY, "origin"]).size().to_dict() == dict.fromkeys(
        origins, 12
    )
    joined = result.merge(read_levels(data_dir), how="left").fillna(
        {"actual": 0, "value": 0}
    )
    assert list(joined.actual) == list(joined.value)
    assert result.eval("0 < lower_bound < forecast < upper_bound").all()


def test_forecasts_beat_naive_baseline_with_calibrated_intervals(spark, sample_dir):
    origin_levels = read_levels(sample_dir).rename(columns={"date": "origin"})
    result = (
        to_pandas(modelling.forecast_index(spark, sample_dir))
        .dropna()
        .merge(origin_levels)
    )
    actual = result.actual.astype(float)
    error, naive_error = (
        (result[name] / actual - 1).abs().median() for name in ("forecast", "level")
    )
    assert error < 0.6 * naive_error
    assert 0.7 < actual.between(result.lower_bound, result.upper_bound).mean() < 0.9


def test_forecast_has_no_lookahead_bias(spark):
    history = [100 + i + i % 12 / 3 for i in range(48)]

    def forecast_at_cutoff(future_values):
        result = forecast.forecast_index(
            current_levels(make_ledger_df(spark, a=history + future_values))
        )
        return collect_sorted_rows(
            result.where(F.col("origin") == month(47)).drop("actual")
        )

    assert (
        forecast_at_cutoff([]) == forecast_at_cutoff([150 - i for i in range(12)]) != []
    )


def test_forecast_ignores_decimal_point_error_at_origin(spark):
    result = forecast.forecast_index(
        current_levels(make_ledger_df(spark, a=[100] * 35 + [1000]))
    )
    np.testing.assert_allclose(to_pandas(result).forecast, 100)


def test_nowcast_beats_bls_baseline_without_lookahead_bias(spark, sample_dir):
    levels = current_levels(TableFolder(spark, sample_dir).ledger())
    result = to_pandas(nowcast.nowcast_second_source(levels))
    error = (result.predicted_change - result.imf_change).abs().median()
    assert np.isfinite(result.predicted_change).all()
    assert error < (result.bls_change - result.imf_change).abs().median()
    assert error < 0.2 * result.imf_change.abs().median()

    as_of_levels = levels.where(
        "date < '2023-06-01' OR (date = '2023-06-01' AND source = 'bls')"
    )
    as_of_result = to_pandas(nowcast.nowcast_second_source(as_of_levels))
    joined = as_of_result.merge(result, on=["normalized_series", "date"])
    assert joined.date.max() == date(2023, 6, 1)
    np.testing.assert_allclose(
        joined.predicted_change_x, joined.predicted_change_y, atol=1e-9
    )


def test_revision_probabilities_meet_auc_threshold_without_lookahead_bias(
    spark, large_sample_dir
):
    ledger = TableFolder(spark, large_sample_dir).ledger()
    result = to_pandas(provisional.predict_revisions(ledger))
    labelled = result.dropna()
    is_revised = labelled.revised.astype(bool)
    mean_negatives_outranked = (
        labelled.probability.rank()[is_revised].mean() - (is_revised.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~is_revised).sum() > 0.75
    assert labelled.probability.mean() == pytest.approx(is_revised.mean(), abs=0.02)

    as_of_ledger = ledger.where(
        F.col("created_at") < datetime(2023, 4, 1, tzinfo=timezone.utc)
    )
    joined = to_pandas(provisional.predict_revisions(as_of_ledger)).merge(
        result, on=schemas.OBSERVATION_KEY
    )
    assert len(joined) > 1_000
    np.testing.assert_allclose(joined.probability_x, joined.probability_y, atol=1e-9)


def test_revised_label_requires_second_row_within_sixty_days(spark, data_dir):
    expected = run_sql(
        """SELECT source, normalized_series, date,
                  CASE WHEN times[1] + 5184e9 <= (SELECT epoch_us(max(created_at)) FROM cpi_ledger)
                       THEN coalesce(times[2] - times[1] <= 5184e9, false) END
           FROM (SELECT source, normalized_series, date,
                        list_sort(list(epoch_us(created_at))) AS times FROM cpi_ledger GROUP BY ALL)
           WHERE times[1] >= epoch_us(TIMESTAMP '2023-01-01') ORDER BY ALL""",
        data_dir,
    )
    result = modelling.predict_revisions(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    labels = collect_sorted_rows(result, *schemas.OBSERVATION_KEY, "revised")
    assert labels == [tuple(row.values()) for row in expected.to_pylist()]


def test_structural_model_recovers_moving_seasonality_additive_outlier_and_level_shift(
    spark,
):
    rng = np.random.default_rng(7)
    time = np.arange(120)
    seasonal = (0.01 + 0.02 * time / 120) * np.sin(2 * np.pi * time / 12)
    log_levels = (
        np.cumsum(rng.normal(0.002, 0.001, 120)) + seasonal + rng.normal(0, 0.0005, 120)
    )
    values = (
        100
        * np.exp(log_levels)
        * np.where(time == 30, 10, 1)
        * np.where(time >= 70, 0.9, 1)
    )
    is_observed = ~np.isin(time, [5, 50, 51, 52])
    ledger = make_ledger_df(spark, a=np.where(is_observed, values, None))
    result = to_pandas(structural.model_based_seasonal_adjust(current_levels(ledger)))
    result = result.sort_values("date")
    assert np.abs(np.log(result.seasonal_factor) - seasonal[is_observed]).mean() < 0.001
    outliers = result.dropna()
    assert dict(zip(outliers.date, outliers.outlier)) == {
        month(30): "additive",
        month(70): "level_shift",
    }
    np.testing.assert_allclose(outliers.outlier_factor, [10, 0.9], rtol=0.01)
    np.testing.assert_allclose(result.trend * result.irregular, result.adjusted)


def test_structural_model_handles_flat_stepped_sparse_and_short_series(spark):
    series = {
        "flat": [50] * 40,
        "stepped": [50] * 20 + [60] * 20,
        "sparse": [50, None] * 40,
    }
    ledger = make_ledger_df(
        spark, **series, short=[1] * 35, single=[3], young=[4, 9, 5]
    )
    result = to_pandas(structural.model_based_seasonal_adjust(current_levels(ledger)))
    assert result.adjusted.notna().all() and result.converged.all()
    expected_counts = {"moving_season": 120, "shrunken_season": 35, "trend_only": 4}
    assert result.method.value_counts().to_dict() == expected_counts
    np.testing.assert_allclose(result.seasonal_factor, 1, atol=1e-6)
    assert list(result.outlier.dropna()) == ["level_shift"]


@pytest.mark.parametrize("length", [26, 940])
def test_structural_model_recovers_seasonality_of_short_and_long_series(spark, length):
    rng = np.random.default_rng(length)
    time = np.arange(length)
    seasonal = (0.02 + 0.01 * np.cos(time / 200)) * np.sin(2 * np.pi * time / 12)
    ledger = make_ledger_df(
        spark, a=100 * np.exp(np.cumsum(rng.normal(0.002, 0.001, length)) + seasonal)
    )
    result = to_pandas(structural.model_based_seasonal_adjust(current_levels(ledger)))
    assert result.converged.all()
    assert (
        np.abs(np.log(result.sort_values("date").seasonal_factor) - seasonal).mean()
        < 0.001
    )


def test_long_series_trend_is_weighted_average_of_overlapping_span_fits(spark):
    log_levels = np.cumsum(np.random.default_rng(3).normal(0.002, 0.003, 245))
    levels = current_levels(make_ledger_df(spark, a=100 * np.exp(log_levels)))
    spans = structural._split_into_spans(levels).orderBy("before").collect()
    assert [(span.before, len(span.value)) for span in spans] == [
        (0, 144),
        (50, 144),
        (101, 144),
    ]
    trends, weights = np.zeros((2, 3, 245))
    for i, span in enumerate(spans):
        observations = np.array(span.month_no), np.array(span.value, float)
        span_slice = slice(span.before, span.before + 144)
        trends[i, span_slice] = structural._decompose_span(*observations, span.method)[
            0
        ]
        weights[i, span_slice] = [*range(1, 73), *range(72, 0, -1)]
    result = to_pandas(structural.model_based_seasonal_adjust(levels)).sort_values(
        "date"
    )
    assert np.log(result.trend).tolist() == pytest.approx(
        np.average(trends, 0, weights)
    )


def test_linear_models_fit_small_samples_and_log_when_labels_are_constant(
    spark, caplog
):
    df = create_small_df(spark, [(0.0,), (1.0,), (2.0,), (3.5,)], "x double")
    x = F.col("x")
    for fit, label in ((linear.fit_probability, x > 1), (linear.fit_robustly, x * x)):
        predictions = [
            row[1] for row in collect_sorted_rows(df.select(x, fit(df, label, [x])))
        ]
        assert predictions == sorted(set(predictions))
    assert "No model" not in caplog.text
    assert df.select(linear.fit_probability(df, x > 9, [x])).first()[0] == 1 / 6
    assert "No model can be fitted to 4 equal labels" in caplog.text


def test_seasonal_range_reflects_mean_january_fee_increase(spark):
    log_increases = np.array([0.01, 0.03, 0.02, 0.09, 0.015, 0.025, 0.035])
    fees = np.repeat(100 * np.exp(np.cumsum([0, *log_increases])), 12)
    result = structural.model_based_seasonal_adjust(
        current_levels(make_ledger_df(spark, fee=fees))
    )
    seasonal = np.log(to_pandas(result).seasonal_factor)
    assert seasonal.max() - seasonal.min() == pytest.approx(
        log_increases.mean() * 11 / 12, rel=0.05
    )


def test_structural_model_leaves_no_residual_seasonality(spark, sample_dir):
    result = to_pandas(
        modelling.model_based_seasonal_adjust(spark, sample_dir)
    ).sort_values("date")
    assert result.adjusted.notna().all() and result.converged.all()

    def compute_seasonal_autocorr(values):
        group_keys = [result[name] for name in SERIES_KEY]
        first_diffs = (
            np.log(values.astype(float)).groupby(group_keys).diff().clip(-0.02, 0.02)
        )
        second_diffs = first_diffs.groupby(group_keys).diff()
        return second_diffs.corr(second_diffs.groupby(group_keys).shift(12))

    assert (
        compute_seasonal_autocorr(result.value) > 0.3
        and abs(compute_seasonal_autocorr(result.adjusted)) < 0.2
    )


def test_suggests_code_pairs_held_out_from_catalog(spark, large_sample_dir):
    tables = TableFolder(spark, large_sample_dir)
    is_held_out = F.pmod(F.hash("normalized_series"), F.lit(4)) == 0
    suggestions = to_pandas(
        code_pairs.suggest_code_pairs(
            tables.landing(), tables.catalog().where(~is_held_out)
        )
    )
    code_features = code_pairs.build_code_features(tables.landing(), tables.catalog())
    held_out = to_pandas(
        tables.catalog()
        .where(is_held_out)
        .join(code_features, schemas.SOURCE_SERIES_KEY, "semi")
    )
    ground_truth = held_out.set_index("source_series_id")
    bls_series = suggestions.bls_series_id.map(ground_truth.normalized_series)
    imf_series = suggestions.imf_series_id.map(ground_truth.normalized_series)
    true_positives = suggestions[bls_series == imf_series]
    assert suggestions.imf_series_id.str.upper().is_unique
    assert len(true_positives) >= 0.95 * (bls_series.notna() | imf_series.notna()).sum()
    assert (
        len(true_positives)
        >= 0.9 * (held_out.groupby("normalized_series").source.nunique() == 2).sum()
    )
    assert (
        true_positives.category
        == true_positives.bls_series_id.map(ground_truth.category)
    ).mean() >= 0.9


def test_candidate_pairs_have_high_recall_with_small_blocks(spark, large_sample_dir):
    tables = TableFolder(spark, large_sample_dir)
    codes = checkpoint(
        code_pairs.build_code_features(tables.landing(), tables.catalog())
    )
    true_pairs = codes.where("source = 'bls'").join(
        codes.where("source = 'imf'"), "known_as"
    )
    true_positives = code_pairs.generate_candidate_pairs(codes, block_size=20).where(
        "bls.known_as = imf.known_as"
    )
    assert true_positives.count() >= 0.99 * true_pairs.count()


def test_candidates_include_all_codes_with_rarest_shared_ngram_even_if_frequent(
    spark, as_on_a_cluster
):
    # Each code has three n-grams: one shared by all, one per group (12 codes per source), one unique.
    rows = [
        (
            source,
            f"{source}:{code}",
            [],
            [],
            [0, 1 + code % 2, 100 * source_no + code],
            [0.1, 0.2, 0.0],
        )
        for source_no, source in enumerate(schemas.SOURCES, 1)
        for code in range(24)
    ]
    array_fields = "months array<int>, changes array<double>, grams array<int>, rarity array<double>"
    codes = create_small_df(spark, rows, f"source string, item string, {array_fields}")
    candidates = code_pairs.generate_candidate_pairs(codes, block_size=10)
    expected_pairs = {
        (f"bls:{i}", f"imf:{j}") for i in range(24) for j in range(i % 2, 24, 2)
    }
    assert expected_pairs <= set(
        collect_sorted_rows(candidates, "bls_item", "imf_item")
    )


def test_computes_pair_features_without_copying_changes_per_pair(
    spark, as_on_a_cluster
):
    changes_by_item = {
        "bls:a": ([1, 2, 3, 5], [0.0, 1.0, 2.0, 4.0]),
        "imf:x": ([1, 2, 3, 5], [0.5, 0.0, 4.0, 4.0]),
        "imf:y": ([3, 4], [0.0, 1.0]),
        "imf:z": ([], []),
    }
    rows = [
        (*item.split(":"), item, None, *history, [7], [0.5])
        for item, history in changes_by_item.items()
    ]
    id_fields = "source string, source_series_id string, item string, known_as string"
    array_fields = "months array<int>, changes array<double>, grams array<int>, rarity array<double>"
    codes = create_small_df(spark, rows, f"{id_fields}, {array_fields}")
    pairs = code_pairs.generate_candidate_pairs(codes)
    assert "changes" not in pairs.schema.simpleString()
    columns = ["imf_series_id", "shared_months", "median_distance", "shared_rarity"]
    assert collect_sorted_rows(
        code_pairs._compute_pair_features(pairs, codes), *columns
    ) == [
        ("x", 4, 1.0, 0.5),
        ("y", 1, 2.0, 0.5),
        ("z", 0, None, 0.5),
    ]


def test_builds_features_for_code_with_single_month(spark, odd_dir):
    tables = TableFolder(spark, odd_dir)
    lines_df = create_small_df(
        spark, [(0, 1, "LONELY\t2020\tM01\t1")], schemas.FILE_LINES_SCHEMA
    )
    codes = code_pairs.build_code_features(
        replace(tables.landing(), long_lines=lines_df), tables.catalog()
    )
    assert collect_sorted_rows(
        codes.where("source = 'bls'"), "source_series_id", "changes"
    ) == [("LONELY", [])]


def test_stable_matching_falls_back_to_next_best_candidate(spark):
    scored_rows = [
        ("a", "x", 0.9),
        ("b", "x", 0.8),
        ("b", "y", 0.7),
        ("c", "y", 0.6),
        ("c", "z", 0.55),
    ]
    pairs = create_small_df(
        spark, scored_rows, "one string, other string, probability double"
    )
    assert (
        collect_sorted_rows(code_pairs.find_stable_matches(pairs, ["one", "other"]))
        == scored_rows[::2]
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = (
        run_sql(common_sql.YOY_METRICS, data_dir)
        .to_pandas()
        .groupby(["source", "date"])
    )
    result = analysis.approx_yoy_quantiles(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = sorted(groups.get_group((row.source, row.date)).pct_change_12m)
        assert row.series_count == len(values)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = (quantile - 0.01) * len(values)
            max_rank = (quantile + 0.01) * len(values)
            assert (
                estimate in values[max(int(min_rank), 1) - 1 : int(np.ceil(max_rank))]
            )


def test_approx_distinct_key_counts_are_within_three_percent(spark, data_dir):
    exact_counts = run_sql(
        """SELECT topic, period, count(*) AS rows, count(DISTINCT msg_key) AS keys
           FROM (SELECT *, make_timestamp(epoch_us(sent_at))::VARCHAR AS moment,
                        unnest([moment[:10], moment[:7], 'all']) AS period FROM topic_messages)
           GROUP BY ALL""",
        data_dir,
    ).to_pandas()
    joined = to_pandas(messages.approx_distinct_keys(spark, data_dir)).merge(
        exact_counts, how="outer"
    )
    assert (joined.deliveries == joined.rows).all()
    np.testing.assert_allclose(joined.distinct_keys, joined["keys"], rtol=0.03)
