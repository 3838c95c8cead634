"""Mix sources to target weights with capped water-filling, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm.frames import materialize, pack_columns, unpack_columns
from basketline.operators.skew import with_sequence_columns, skew_aware_join

MIN_LOT_DOCUMENTS = 1000
FITTING_PASSES = 3

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The total target is ``share`` times the corpus word count. ``weights`` is either a mapping from
    ``source`` to weight (0 if missing) or a sequence assigned cyclically to the sources in code
    point order. Null is treated as a separate source and sorts last. Each source's target is capped
    at ``max_epochs`` times its size. The excess is redistributed to the other sources by weight,
    and is dropped only if all of them are capped.

    Each document is included once per full epoch of its source. A seeded sample of documents gets
    one extra copy, bringing the source to within half a document of its target. The result is
    independent of row order and partitioning, and rows with the same id and text are adjacent in
    the sampling order. A source with no words gets no copies.

    Returns ``doc_id``, ``source``, the document's ``size`` in words, the ``source_size`` and
    ``target`` of its source, the number of words ``taken`` from the document, and ``copies``.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    source_plan = _plan_sources(doc_sizes, weights, share, max_epochs)
    doc_plan = _with_copies(_assign_buckets(doc_sizes, source_plan), max_epochs)
    result = doc_plan.withColumn("taken", F.col("copies") * F.col("size"))
    return unpack_columns(result, "size", "source_size", "target", "taken", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan_mix`` specifies.

    Only sizes are materialized, never the text, so ``docs`` is scanned more than once.
    """
    source_plan = _plan_sources(
        _compute_doc_sizes(docs, seed), weights, share, max_epochs
    )
    # Compute sizes after the join so that words are recounted only in the cutoff buckets.
    doc_plan = _with_copies(
        _with_size(_assign_buckets(_add_sampling_keys(docs, seed), source_plan)),
        max_epochs,
    )
    return unpack_columns(
        doc_plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _add_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return pack_columns(docs, source=_source_key(F.col("source")), draw=sampling_hash)


def _with_size(df: DataFrame) -> DataFrame:
    return df.withColumn("size", word_count(F.col("row.text")))


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    doc_sizes = _with_size(_add_sampling_keys(docs, seed))
    return materialize(
        doc_sizes.withColumn("row", F.struct("row.doc_id", "row.source")), "mix-sizes"
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs weights and a share of 0 or more, and at least one epoch."
        )
    sources = _with_targets(
        _compute_source_stats(doc_sizes, weights), share, max_epochs
    )
    return materialize(_with_cutoff_bucket(sources, doc_sizes), "mix-targets")


def _with_copies(df: DataFrame, max_epochs: int) -> DataFrame:
    is_cutoff = F.col("lot") == F.col("last_lot")
    non_cutoff_docs = df.filter(~is_cutoff).withColumn(
        "drawn", F.col("lot") < F.col("last_lot")
    )
    copies = F.least(F.col("epochs") + F.col("drawn").cast("int"), F.lit(max_epochs))
    return non_cutoff_docs.unionByName(
        _sample_remainder(df.filter(is_cutoff))
    ).withColumn("copies", copies)


def _source_key(source: Column) -> Column:
    """Build a join key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _compute_source_stats(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Compute the ``source_size``, ``weight`` and bucket count (``lots``) of each source.

    A source with n documents is split into about sqrt(n) buckets of sqrt(n) documents, so that a
    single task can handle all the buckets of a source or all the documents of a bucket.
    """
    doc_count = F.count("*")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(
            doc_count / F.greatest(F.sqrt(doc_count), F.lit(MIN_LOT_DOCUMENTS))
        ).alias("lots"),
    )
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_source_key(F.lit(name)) for name in weights))
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(w) for w in weights.values()])
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    else:
        source_stats = materialize(
            sources.withColumn("corpus", F.lit(0)), "mix-sources"
        )
        sources = with_sequence_columns(source_stats, ["corpus"], ["source"])
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        weight = F.lit([float(w) for w in weights])[weight_index]
    weighted = sources.select("source", "source_size", "lots", weight.alias("weight"))
    return materialize(weighted, "mix-weights")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add the ``target`` word count, split into full ``epochs`` and a remainder (``left``).

    Iteratively increases the words per unit of weight until no additional source reaches its cap.
    Each iteration collects a single row to the driver, regardless of the number of sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size.cast("double") * max_epochs
    uncapped_target, n_capped = F.lit(0.0), -1
    while True:
        is_capped = uncapped_target > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum(size) * float(share) - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight:
            break
        uncapped_target = weight * totals.words / totals.weight
        n_capped = totals.n_full
    target = F.least(uncapped_target, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "left": target - epochs * size}
    )


def _assign_buckets(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, sources, ["source"], spread_by=["draw"])
    return joined.withColumn("lot", F.pmod("draw", "lots"))


def _with_cutoff_bucket(sources: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the cutoff bucket (``last_lot``) and the number of words needed from it (``gap``).

    The cutoff is the bucket in which the cumulative word count reaches the remainder, ``left``.
    """
    bucketed = _assign_buckets(doc_sizes.select("source", "size", "draw"), sources)
    bucket_sizes = bucketed.groupBy(*sources.columns, "lot").agg(
        F.sum("size").alias("words")
    )
    words_before = F.sum("words").over(
        Window.partitionBy("source").orderBy("lot")
    ) - F.col("words")
    has_gap = F.col("gap") > 0
    return (
        bucket_sizes.withColumn("gap", F.col("left") - words_before)
        .groupBy(*sources.columns)
        .agg(
            F.max(F.when(has_gap, F.col("lot")).otherwise(-1)).alias("last_lot"),
            F.min(F.when(has_gap, F.col("gap"))).alias("gap"),
        )
    )


def _sample_remainder(df: DataFrame) -> DataFrame:
    """Flag documents in each source's cutoff bucket as ``drawn`` until they fill the ``gap``.

    Each pass greedily selects documents in sampling order until one exceeds the remaining word
    budget, and the next pass continues with those that still fit. The final pass may overshoot if
    that gets closer to the target.
    """
    window = Window.partitionBy("source").orderBy("draw", "size")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("size")
    is_sampled = F.col("drawn")
    budget = F.col("room")
    df = df.withColumn("drawn", F.lit(False))
    for overshoot in [0.0] * FITTING_PASSES + [0.5]:
        sampled_words = F.sum(F.when(is_sampled, size).otherwise(0)).over(full_window)
        fits = ~is_sampled & (size * (1 - overshoot) <= budget)
        running_total = F.sum(F.when(fits, size).otherwise(0)).over(running_window)
        df = df.withColumn("room", F.col("gap") - sampled_words)
        df = df.withColumn(
            "drawn", is_sampled | (fits & (running_total - size * overshoot <= budget))
        )
    return df.drop("room")
