"""Record linkage for the catalog: match unmapped codes of the two sources that measure the same series.

A code's candidates are its nearest neighbours in the other source, by monthly changes or spelling,
plus the codes that share its rarest blocking keys (character n-grams or runs of monthly changes).
Candidate pairs with both codes in the catalog provide the labels for training a classifier.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.models.linear import fit_probability
from basketline.models.neighbours import (
    BLOCK_SIZE,
    nearest_neighbours,
    required_partition_count,
)
from basketline.models.vectors import (
    CHANGE_CLIP,
    centred,
    to_dense_matrix,
    collect_sorted_arrays,
)
from basketline.operators import cells
from basketline.operators.calendar import monthly_changes, filter_valid_levels
from basketline.operators.skew import (
    repartition_by_keys,
    first_per_group,
    skew_aware_join,
    near_batch,
)
from basketline.schemas import SOURCE_SERIES_KEY, LONG_SOURCE, SERIES_KEY, SOURCES
from basketline.session import checkpoint, checkpoint_with_metrics
from basketline.sources.landing import LandedTables

NGRAM_LENGTH = 4
MIN_PROBABILITY = 0.5
# A blocking key with at most this many codes per source is used even if a code has a rarer key.
RARE_KEY_MAX_CODES = 3
# Monthly changes closer than this many percentage points differ only by rounding.
ROUNDING_NOISE = 0.02
PAIRS_PER_TILE = 250_000
_PAIR_BATCH_SIZE = 1024
_ITEM_COLUMNS = [f"{source}_item" for source in SOURCES]


def _extract_ngrams(codes: DataFrame) -> DataFrame:
    """Return one row per code and distinct character n-gram, including start and end markers."""
    padded = "concat('^', upper(source_series_id), '$')"
    starts = f"sequence(1, greatest(length({padded}) - {NGRAM_LENGTH - 1}, 1))"
    ngrams = f"array_distinct(transform({starts}, at -> substr({padded}, at, {NGRAM_LENGTH})))"
    return codes.withColumn("gram", F.explode(F.expr(ngrams)))


def build_code_features(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Return each landed code with its ``known_as`` series, if any, monthly changes and n-grams.

    Codes are deduplicated case-insensitively, keeping the one with the most data. Rarer n-grams
    get higher weights, except that an n-gram unique to one code gets zero.
    """
    valid_cells = cells.classify_all_cells(landing, catalog).where(
        "reject_reason IS NULL AND contains(period, 'M') AND source_series_id != ''"
    )
    # Treat each code as its own series until it is mapped.
    series_name = F.col("source_series_id").alias("normalized_series")
    latest_value = F.max_by(
        "value", F.struct(*cells.LANDING_TIME_ORDER, "line_no")
    ).alias("value")
    values = checkpoint(
        valid_cells.groupBy("date", series_name, "source").agg(latest_value)
    )
    changes = monthly_changes(filter_valid_levels(values), CHANGE_CLIP)
    upper_code = F.upper("source_series_id").alias("folded")
    case_insensitive_key = ["source", "folded"]
    mapped_codes = catalog.groupBy("source", upper_code).agg(
        F.min("normalized_series").alias("known_as")
    )
    array_types = {"month_no": "array<int>", "change": "array<double>"}
    code_variants = (
        values.select(*SERIES_KEY)
        .distinct()
        .join(
            collect_sorted_arrays(changes, SERIES_KEY, *array_types), SERIES_KEY, "left"
        )
        .withColumns(
            {
                name: F.coalesce(name, F.array().cast(dtype))
                for name, dtype in array_types.items()
            }
        )
        .toDF(*SOURCE_SERIES_KEY, "months", "changes")
    )
    most_data_first = [F.size("months").desc(), "source_series_id"]
    code_changes = checkpoint(
        first_per_group(
            code_variants.select("*", upper_code), case_insensitive_key, most_data_first
        )
        .join(mapped_codes, case_insensitive_key, "left")
        .select(
            *SOURCE_SERIES_KEY,
            "months",
            "changes",
            "known_as",
            F.concat_ws(":", *SOURCE_SERIES_KEY).alias("item"),
        )
    )

    ngrams = _extract_ngrams(code_changes.select(*SOURCE_SERIES_KEY))
    rarity = ngrams.groupBy("gram").agg(
        F.expr("if(count(*) > 1, 1 / sqrt(count(*)), 0) AS rarity")
    )
    weighted = skew_aware_join(ngrams, rarity, ["gram"], SOURCE_SERIES_KEY).withColumn(
        "grams", F.hash("gram")
    )
    return code_changes.join(
        collect_sorted_arrays(weighted, SOURCE_SERIES_KEY, "grams", "rarity"),
        SOURCE_SERIES_KEY,
    )


def _find_shared_blocking_keys(codes: DataFrame) -> DataFrame:
    """Find each item's n-grams and runs of one to three rounded changes that occur in both sources.

    The more codes there are, the longer a run must be to be rare, so all lengths are tried. Keys
    of one ``kind`` with exactly the same items form a group, identified by ``circle``. Each source's
    column holds the group's item count in that source, and ``size`` holds the larger of the two.
    """
    rounded = f"transform(changes, change -> int(round(change / {2 * ROUNDING_NOISE})))"
    run_hashes = ", ".join(
        f"transform(months, (month, at) -> xxhash64(month, slice(rounded, at + 1, {length})))"
        for length in (1, 2, 3)
    )
    keys_by_kind = F.expr(
        f"map('spelling', CAST(grams AS array<bigint>), 'moves', concat({run_hashes}))"
    )
    item_keys = checkpoint(
        codes.withColumn("rounded", F.expr(rounded))
        .select("source", "item", F.explode(keys_by_kind).alias("kind", "marks"))
        .select(
            "source", "item", "kind", F.explode(F.array_distinct("marks")).alias("mark")
        )
    )
    source_counts = (
        F.count_if(F.col("source") == source).alias(source) for source in SOURCES
    )
    key_groups = item_keys.groupBy("kind", "mark").agg(
        F.expr("bit_xor(xxhash64(item)) circle"), *source_counts
    )
    shared_keys = checkpoint(key_groups.where(F.least(*SOURCES) > 0))
    members = skew_aware_join(
        item_keys, shared_keys, ["kind", "mark"], spread_by=["item"]
    )
    return members.drop("mark").withColumn("size", F.greatest(*SOURCES))


def _pair_by_rare_keys(codes: DataFrame, block_size: int) -> DataFrame:
    """Pair each item with every item of the other source that has its rarest shared blocking key.

    The rarest key is used however common it is, and ties are included. Large groups are salted
    into blocks of about ``block_size`` to spread pair generation across tasks.
    """
    blocking_keys = checkpoint(_find_shared_blocking_keys(codes))
    is_rare = F.col("size") <= RARE_KEY_MAX_CODES
    rare_keys = checkpoint(blocking_keys.where(is_rare).distinct())
    common_keys = blocking_keys.where(~is_rare)
    # Most keys are common and not the rarest of any item, so drop them before the next shuffle.
    min_sizes, metrics = checkpoint_with_metrics(
        blocking_keys.groupBy("item", "kind")
        .agg(F.min("size").alias("size"))
        .where(~is_rare)
    )
    prefiltered = near_batch(common_keys, min_sizes, min_sizes.columns, metrics["rows"])
    rarest_keys, metrics = checkpoint_with_metrics(
        prefiltered.join(min_sizes, min_sizes.columns).distinct()
    )
    group_members = near_batch(
        common_keys, rarest_keys, ["kind", "circle"], metrics["rows"]
    )
    queries = rare_keys.unionByName(rarest_keys)
    candidates = rare_keys.unionByName(checkpoint(group_members.distinct()))

    def join_candidates(query_source: str, candidate_source: str) -> DataFrame:
        n_blocks = F.ceil(F.col(candidate_source) / block_size)
        join_keys = ["kind", "circle", "block"]
        replicated = queries.where(F.col("source") == query_source).withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        salted = candidates.where(F.col("source") == candidate_source).withColumn(
            "block", F.pmod(F.xxhash64("item"), n_blocks)
        )
        left, right = (
            repartition_by_keys(
                df.select(*join_keys, F.col("item").alias(f"{source}_item")), *join_keys
            )
            for df, source in ((replicated, query_source), (salted, candidate_source))
        )
        return left.join(right, join_keys).select(*_ITEM_COLUMNS)

    return join_candidates(*SOURCES).union(join_candidates(*reversed(SOURCES)))


def generate_candidate_pairs(
    codes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Generate candidate pairs with their ``build_code_features`` rows as ``bls`` and ``imf`` structs.

    The structs omit the monthly changes, which are too large to copy for every pair.
    """
    change_vectors = codes.select(
        F.lit("moves"), "item", "source", "months", centred("changes")
    )
    ngram_vectors = codes.select(F.lit("spelling"), "item", "source", "grams", "rarity")
    vectors = change_vectors.union(ngram_vectors).toDF(
        "space", "item", "kind", "axes", "weights"
    )
    nonzero_vectors = vectors.where("exists(weights, weight -> abs(weight) > 1e-9)")
    neighbours = nearest_neighbours(nonzero_vectors, block_size=block_size)
    is_long_source = F.col("item").startswith(f"{LONG_SOURCE}:")
    ordered_items = F.when(is_long_source, F.array("item", "partner")).otherwise(
        F.array("partner", "item")
    )
    pairs = neighbours.select(
        *(ordered_items[i].alias(f"{name}_item") for i, name in enumerate(SOURCES))
    )
    pairs = checkpoint(pairs.union(_pair_by_rare_keys(codes, block_size)).distinct())
    code_features = codes.drop("months", "changes")
    for source, item_col in zip(SOURCES, _ITEM_COLUMNS):
        source_features = code_features.select(
            F.col("item").alias(item_col), F.struct("*").alias(source)
        )
        pairs = skew_aware_join(
            pairs, source_features, [item_col], spread_by=_ITEM_COLUMNS
        )
    return pairs


def _compute_distances(pairs: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
    """Add each pair's ``shared_months`` and the upper median distance of its changes in those months."""
    _, changes = to_dense_matrix(codes["months"], codes["changes"], missing=np.nan)
    changes = changes if changes.size else np.full((len(codes), 1), np.nan)
    left_rows, right_rows = (
        pd.Index(codes["item"]).get_indexer(pairs[item_col])
        for item_col in _ITEM_COLUMNS
    )
    shared_months = np.empty(len(pairs), np.int32)
    medians = np.empty(len(pairs))
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        distances = np.sort(
            np.abs(changes[left_rows[batch]] - changes[right_rows[batch]])
        )
        shared_months[batch] = np.isfinite(distances).sum(axis=1)
        medians[batch] = distances[np.arange(len(distances)), shared_months[batch] // 2]
    passthrough = pairs.drop(columns=["tile", *_ITEM_COLUMNS])
    return passthrough.assign(shared_months=shared_months, median_distance=medians)


def _with_distances(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace each pair's item columns with the results of ``_compute_distances``.

    Pairs are hash-partitioned into a grid of tiles by both codes. A code's monthly changes are
    shuffled once to each tile that needs them, regardless of how many of its pairs are there.
    """
    pairs, metrics = checkpoint_with_metrics(pairs)
    target_tiles = max(
        metrics["rows"] / PAIRS_PER_TILE,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    grid_size = math.ceil(
        max(math.sqrt(target_tiles), required_partition_count(codes, "months") / 2)
    )
    grid_row, grid_col = (
        F.pmod(F.xxhash64(item_col), F.lit(grid_size)) for item_col in _ITEM_COLUMNS
    )
    tile = (grid_row * grid_size + grid_col).alias("tile")
    tile_items = pairs.select(
        tile, F.explode(F.array(*_ITEM_COLUMNS)).alias("item")
    ).distinct()
    tile_changes = tile_items.join(codes.select("item", "months", "changes"), "item")
    grouped_pairs, grouped_changes = (
        df.repartition(2 * grid_size**2, "tile").groupBy("tile")
        for df in (pairs.select("*", tile), tile_changes)
    )
    passthrough_schema = pairs.drop(*_ITEM_COLUMNS).schema.toDDL()
    return grouped_pairs.cogroup(grouped_changes).applyInPandas(
        _compute_distances,
        f"{passthrough_schema}, shared_months int, median_distance double",
    )


def _compute_pair_features(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute each pair's shared month count, median change distance and shared n-gram weight."""
    shared_rarity = (
        "aggregate(zip_with(bls.grams, bls.rarity,"
        " (gram, rarity) -> if(array_contains(imf.grams, gram), rarity, 0D)),"
        " 0D, (total, rarity) -> total + rarity)"
    )
    pair_features = pairs.selectExpr(
        *_ITEM_COLUMNS,
        "bls.source_series_id AS bls_series_id",
        "imf.source_series_id AS imf_series_id",
        "bls.known_as = imf.known_as AS is_pair",
        "bls.known_as IS NULL AND imf.known_as IS NULL AS unmapped",
        f"if(arrays_overlap(bls.grams, imf.grams), {shared_rarity}, 0D) AS shared_rarity",
    )
    return _with_distances(pair_features, codes)


def _infer_category(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Infer each pair's category and label from the most predictive catalog n-gram of either code."""
    join_keys = ["source", "gram"]
    ngram_counts = (
        _extract_ngrams(catalog).groupBy(*join_keys, "category", "label").count()
    )
    top_categories = ngram_counts.groupBy(*join_keys).agg(
        F.max(F.struct("count", "category", "label")).alias("usual"),
        (F.max("count") / (F.sum("count") + 2)).alias("trust"),
    )
    codes_by_source = F.expr("map('bls', bls_series_id, 'imf', imf_series_id)")
    ngrams = _extract_ngrams(
        pairs.select(
            "bls_series_id", F.explode(codes_by_source).alias(*SOURCE_SERIES_KEY)
        )
    )
    return (
        skew_aware_join(ngrams, top_categories, join_keys, spread_by=["bls_series_id"])
        .groupBy("bls_series_id")
        .agg(F.max(F.struct("trust", "usual.category", "usual.label")).alias("best"))
        .select("bls_series_id", "best.category", "best.label")
    )


def find_stable_matches(pairs: DataFrame, id_cols: list[str]) -> DataFrame:
    """Match the two ``id_cols`` one-to-one, as if greedily by descending ``probability``.

    Each round accepts all mutual best matches and removes their codes from the candidates. Rounds
    repeat until no pairs remain.
    """
    order = [F.desc("probability"), *id_cols]
    remaining, metrics = checkpoint_with_metrics(pairs)
    matches = remaining.limit(0)
    while metrics["rows"]:
        left_best, right_best = (
            first_per_group(remaining, [id_col], order) for id_col in id_cols
        )
        mutual_best = checkpoint(left_best.join(right_best, id_cols, "left_semi"))
        matches = matches.unionByName(mutual_best)
        for id_col in id_cols:
            remaining = remaining.join(mutual_best.select(id_col), id_col, "left_anti")
        remaining, metrics = checkpoint_with_metrics(remaining)
    return matches


def suggest_code_pairs(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Suggest likely one-to-one pairs of unmapped codes as catalog entries for manual review.

    ``normalized_series`` is a placeholder derived from the BLS code. A code without two consecutive
    months of data is scored on its spelling alone. Codes that differ from a catalog code only in
    case are not suggested.
    """
    codes = checkpoint(build_code_features(landing, catalog))
    pair_features = checkpoint(
        _compute_pair_features(generate_candidate_pairs(codes), codes)
    )
    log_distance = F.log(
        F.coalesce("median_distance", F.lit(CHANGE_CLIP)) + ROUNDING_NOISE
    )
    features = [log_distance, F.log1p("shared_months"), F.sqrt("shared_rarity")]
    probability = fit_probability(
        pair_features.where("shared_months > 0"), F.col("is_pair"), features
    )
    spelling_probability = fit_probability(
        pair_features, F.col("is_pair"), features[-1:]
    )
    scored = pair_features.where("unmapped").withColumn(
        "probability",
        F.when(F.col("shared_months") > 0, probability).otherwise(spelling_probability),
    )
    id_cols = [f"{source}_series_id" for source in SOURCES]
    matches = find_stable_matches(
        scored.where(F.col("probability") > MIN_PROBABILITY), id_cols
    )
    placeholder_name = F.concat_ws(
        "_", F.lower("bls_series_id"), "category", F.lit("cpi")
    )
    return matches.join(
        _infer_category(matches, catalog), "bls_series_id", "left"
    ).select(
        *id_cols,
        placeholder_name.alias("normalized_series"),
        "category",
        "label",
        "probability",
        "shared_months",
        "median_distance",
    )
