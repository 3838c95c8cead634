"""Seasonal adjustment with a fitted structural model.

Each log level is the sum of a local linear trend, a time-varying seasonal component, noise, and
any additive outliers and level shifts. This is the basic structural model of Harvey (1989), with a
separate variance for the annual seasonal harmonic. The variances are estimated per series by
restricted maximum likelihood (REML), and outliers are added one at a time as in Chen and Liu
(1993). The model is expressed as covariances between observed months, so gaps need no imputation.

Long series are fitted in overlapping spans whose results are blended. This lets the variances
change over time and keeps the cost linear in the series length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.dates import month_start
from basketline.models.vectors import collect_sorted_arrays, make_series_udf
from basketline.operators.skew import repartition_by_keys
from basketline.schemas import SERIES_KEY

SPAN_LENGTH = 144
SPAN_OVERLAP = 48
# Shorter series use shrinkage, because twelve unconstrained seasonal effects would overfit.
FREE_SEASONALITY_MIN_OBSERVATIONS = 36
OUTLIER_T_VALUE = 4.0
# Safety limit: a fit that reaches this many iterations is reported as not converged.
MAX_FIT_STEPS = 500
# The fit has converged when scaling a variance would change the deviance by less than this.
FIT_TOLERANCE = 0.05
# Initial relative variances of the level, slope, seasonal, annual harmonic and noise components.
START_VARIANCES = (1.0, 0.01, 0.02, 0.02, 0.3)
# Log-scale deviations below this are treated as rounding error.
MIN_SCALE = 1e-6
_SMOOTH = ("trend", "season")
_SUDDEN = ("spike", "shift")


def _component_covariances(
    time: np.ndarray, seasons: np.ndarray, method: str
) -> np.ndarray:
    """Return each component's covariance matrix over the observations, at unit variance."""
    t_min = np.minimum.outer(time, time)
    t_max = np.maximum.outer(time, time)
    slope = t_min**2 * (3 * t_max - t_min) / 6
    scale = {"moving_season": t_min, "shrunken_season": 12, "trend_only": 0}[method]
    harmonic = scale * np.cos(2 * np.pi * (t_max - t_min) / 12)
    return np.stack(
        [t_min, slope, scale * (seasons @ seasons.T), harmonic, np.eye(len(time))]
    )


def _contrasts(design: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the orthogonal complement of the columns of ``design``."""
    basis, singular_values, _ = np.linalg.svd(design)
    return basis[:, (singular_values > 1e-9 * singular_values[0]).sum() :]


def _projected_precision(covariance: np.ndarray, contrasts: np.ndarray) -> np.ndarray:
    """Invert ``covariance`` in the subspace of ``contrasts``, projecting out the fixed effects."""
    return contrasts @ np.linalg.solve(
        contrasts.T @ covariance @ contrasts, contrasts.T
    )


def _fit_variances(
    log_levels: np.ndarray, kernels: np.ndarray, contrasts: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run average-information REML (Gilmour, 1995) and return ``(variances, converged)``.

    If a step does not reduce the deviance, fall back to an update that cannot increase it: scale
    each variance by the square root of its component's ratio of explained to expected variation.
    """
    observed, kernels = contrasts.T @ log_levels, contrasts.T @ kernels @ contrasts
    variances = np.array(START_VARIANCES)
    if np.abs(observed).max(initial=0) < MIN_SCALE:
        return variances * MIN_SCALE**2, True

    def fit_scale(ratios: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the deviance, variances and precision at the optimal scale for ``ratios``."""
        ratios = np.maximum(ratios / ratios.max(), 1e-8)
        covariance = np.tensordot(ratios, kernels, 1)
        precision = np.linalg.inv(covariance)
        scale = observed @ precision @ observed / len(observed)
        deviance = np.linalg.slogdet(covariance)[1] + len(observed) * np.log(scale)
        return deviance, ratios * scale, precision / scale

    deviance, variances, precision = fit_scale(variances)
    for _ in range(MAX_FIT_STEPS):
        weighted = precision @ observed
        components = variances[:, None] * (kernels @ weighted)
        expected = variances * (kernels.reshape(len(kernels), -1) @ precision.ravel())
        explained = np.maximum(components @ weighted, 0)
        is_free = (explained > expected) | (variances > 2e-8 * variances.max())
        if np.abs(explained - expected)[is_free].max() < FIT_TOLERANCE:
            return variances, True
        step = _bounded_newton_step(
            components @ precision @ components.T, explained - expected
        )
        trial = fit_scale(variances * (1 + step))
        if not trial[0] < deviance:
            trial = fit_scale(
                variances * np.sqrt(explained / np.maximum(expected, 1e-300))
            )
        if deviance - trial[0] < 1e-7:
            return variances, True
        deviance, variances, precision = trial
    return variances, False


def _bounded_newton_step(information: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Compute the relative Newton step, bounded so that no variance drops by more than 90%."""
    information = information + 1e-6 * np.diag(information.diagonal() + 1e-12)
    step = np.zeros(len(gradient))
    is_clamped = np.zeros(len(gradient), bool)
    while True:
        is_free = ~is_clamped
        rhs = (
            gradient[is_free]
            - information[np.ix_(is_free, is_clamped)] @ step[is_clamped]
        )
        step[is_free] = np.linalg.solve(information[np.ix_(is_free, is_free)], rhs)
        if step.min() >= -0.9:
            return step
        min_idx = np.argmin(step)
        step[min_idx], is_clamped[min_idx] = -0.9, True


def _find_outliers(
    log_levels: np.ndarray, precision: np.ndarray, candidates: np.ndarray, dof: int
) -> list[int]:
    """Return the column indices of significant outlier ``candidates``, by forward selection.

    Each outlier consumes one of the ``dof`` degrees of freedom, which raises the critical value as
    in Student's t-test.
    """
    outliers: list[int] = []
    projections = candidates.T @ precision @ log_levels
    gram = candidates.T @ precision @ candidates
    min_information = 1e-8 * gram.diagonal().max()
    while (residual_dof := dof - len(outliers) - 1) > 0:
        is_estimable = gram.diagonal() > min_information
        if not is_estimable.any():
            break
        critical_value = np.sqrt(
            residual_dof * np.expm1(OUTLIER_T_VALUE**2 / residual_dof)
        )
        information = np.where(is_estimable, gram.diagonal(), np.inf)
        score = np.abs(projections) / np.sqrt(information)
        # Outlier-robust scale estimate: 80% of standard normal scores lie within 1.2816 of zero.
        scale = np.quantile(score[is_estimable], 0.8) / 1.2816
        # A spike and a shift are identical on the last date; taking the first tie picks the spike.
        best = int(np.argmax(score >= score.max() * (1 - 1e-6)))
        effect = projections[best] / information[best]
        if score[best] < critical_value * scale or abs(effect) < MIN_SCALE:
            break
        outliers.append(best)
        multipliers = gram[:, best] / gram[best, best]
        projections = projections - multipliers * projections[best]
        gram = gram - np.outer(multipliers, gram[best])
    return outliers


def _add_recurring_shifts(outliers: list[int], months: np.ndarray) -> list[int]:
    """Add a level shift in every year for calendar months that shift in most years (e.g. fees).

    The seasonal component then absorbs the mean shift. Otherwise it would be estimated from the
    unflagged years alone.
    """
    shifts = np.arange(len(months) + 1, 2 * len(months))
    by_season = (shifts[months[1:] % 12 == season] for season in range(12))
    recurring = (
        cols
        for cols in by_season
        if 2 * np.isin(cols, outliers).sum() > max(len(cols), 4)
    )
    return sorted(
        {*outliers, *(shift for cols in recurring for shift in cols.tolist())}
    )


def _decompose_span(months: np.ndarray, levels: np.ndarray, method: str) -> tuple:
    """Return a span's log-scale trend, season, spike and shift arrays, and a convergence flag."""
    n_obs = len(months)
    log_levels = np.log(levels)
    time = (months - months[0] + 1).astype(float)
    seasons = (months[:, None] % 12 == np.unique(months % 12)).astype(float)
    seasons -= 1 / seasons.shape[1]
    trend_design = np.column_stack([np.ones(n_obs), time / time[-1]])
    design = np.hstack([trend_design, seasons * (method == "moving_season")])
    # Candidate outlier regressors: a spike at each date, then a level shift starting at each date.
    candidates = np.hstack([np.eye(n_obs), np.tri(n_obs)])
    kernels = _component_covariances(time, seasons, method)
    null_basis = _contrasts(design)

    # Large outliers would inflate the variances, so detect them before fitting and again after.
    variances = np.array(START_VARIANCES)
    outliers = None
    for _ in range(2):
        precision = _projected_precision(
            np.tensordot(variances, kernels, 1), null_basis
        )
        significant = _find_outliers(
            log_levels, precision, candidates, null_basis.shape[1]
        )
        detected = _add_recurring_shifts(significant, months)
        if detected == outliers:
            break
        outliers = detected
        dummies = candidates[:, outliers]
        contrasts = _contrasts(np.hstack([design, dummies])) if outliers else null_basis
        variances, converged = _fit_variances(log_levels, kernels, contrasts)

    weighted = (
        _projected_precision(np.tensordot(variances, kernels, 1), contrasts)
        @ log_levels
    )
    level, slope, drift, harmonic, _ = random = variances[:, None] * (
        kernels @ weighted
    )
    fixed = log_levels - random.sum(axis=0)
    outlier_coefs = np.zeros(2 * n_obs)
    outlier_coefs[outliers] = np.linalg.lstsq(
        null_basis.T @ dummies, null_basis.T @ fixed, rcond=1e-9
    )[0]
    coefs = np.linalg.lstsq(design, fixed - candidates @ outlier_coefs, rcond=1e-9)[0]
    trend_coefs, seasonal_coefs = np.split(coefs, [trend_design.shape[1]])
    spikes, shifts = np.split(outlier_coefs, 2)
    trend = trend_design @ trend_coefs + level + slope + np.cumsum(shifts)
    return trend, seasons @ seasonal_coefs + drift + harmonic, spikes, shifts, converged


def _split_into_spans(levels: DataFrame) -> DataFrame:
    """Split each series into evenly spaced spans, with each span's start offset in ``before``.

    ``method`` is the seasonal model the series has enough data for. Estimating seasonality
    requires at least one calendar month to be observed twice.
    """
    n_obs = F.size("month_no")
    calendar_months = F.array_distinct(
        F.transform("month_no", lambda month: month % 12)
    )
    method = (
        F.when(n_obs >= FREE_SEASONALITY_MIN_OBSERVATIONS, "moving_season")
        .when(F.size(calendar_months) < n_obs, "shrunken_season")
        .otherwise("trend_only")
    )
    max_offset = F.greatest(n_obs - SPAN_LENGTH, F.lit(0))
    steps = F.ceil(max_offset / (SPAN_LENGTH - SPAN_OVERLAP))
    stride = max_offset / F.greatest(steps, F.lit(1))
    offsets = F.transform(
        F.sequence(F.lit(0), steps), lambda i: F.rint(i * stride).cast("int")
    )
    slices = {
        name: F.slice(name, F.col("before") + 1, SPAN_LENGTH)
        for name in ("month_no", "value")
    }
    return (
        collect_sorted_arrays(levels, SERIES_KEY, *slices)
        .select("*", method.alias("method"), F.explode(offsets).alias("before"))
        .withColumns(slices)
    )


def _blend_overlapping_spans(points: DataFrame) -> DataFrame:
    """Merge the components of overlapping spans into one row per observation.

    Trend and season are averaged, weighted by the distance from the observation's position
    (``place``) to the nearest span boundary. Outliers come from the span with the highest weight.
    """
    weight = F.least(F.col("place") + 1, F.col("span_size") - F.col("place"))
    precedence = F.struct(weight, -F.col("before"))
    level_no = (F.col("before") + F.col("place")).alias("level_no")
    blended = points.groupBy(*SERIES_KEY, "method", level_no, "month_no", "value").agg(
        *(
            (F.sum(weight * points[name]) / F.sum(weight)).alias(name)
            for name in _SMOOTH
        ),
        *(F.max_by(name, precedence).alias(name) for name in _SUDDEN),
        F.bool_and("converged").alias("converged"),
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    return blended.withColumn("converged", F.bool_and("converged").over(series_window))


def model_based_seasonal_adjust(levels: DataFrame) -> DataFrame:
    """Decompose each level into ``trend * seasonal_factor * irregular`` and seasonally adjust it.

    As in official statistics, the ``adjusted`` series retains its outliers: level shifts belong to
    the trend and additive outliers to the irregular. ``outlier`` marks where one starts and
    ``outlier_factor`` is its size. Every series is adjusted, and ``method`` records the model:
    ``moving_season`` by default, ``shrunken_season`` for short series, or ``trend_only`` if no
    calendar month is observed twice. ``converged`` is true if all spans of the series converged.
    """
    components = _SMOOTH + _SUDDEN
    array_fields = ", ".join(f"{name} array<double>" for name in components)
    decompose = make_series_udf(_decompose_span, f"{array_fields}, converged boolean")
    point = F.posexplode(F.arrays_zip("month_no", "value", *components)).alias(
        "place", "point"
    )
    span_key = [*SERIES_KEY, "method", "before"]
    points = (
        repartition_by_keys(_split_into_spans(levels), *SERIES_KEY, "before")
        .withColumn(
            "fitted",
            decompose("month_no", F.col("value").cast("array<double>"), "method"),
        )
        .select(*span_key, "month_no", "value", "fitted.*")
        .select(*span_key, "converged", F.size("month_no").alias("span_size"), point)
        .select(*span_key, "converged", "span_size", "place", "point.*")
    )
    return (
        _blend_overlapping_spans(points)
        .withColumn("date", month_start(F.col("month_no")))
        .selectExpr(
            *SERIES_KEY,
            "date",
            "value",
            "exp(trend) AS trend",
            "exp(season) AS seasonal_factor",
            "value / exp(trend + season) AS irregular",
            "value / exp(season) AS adjusted",
            "if(shift != 0, 'level_shift', if(spike != 0, 'additive', NULL)) AS outlier",
            "exp(nullif(spike + shift, 0)) AS outlier_factor",
            "method",
            "converged",
        )
    )
