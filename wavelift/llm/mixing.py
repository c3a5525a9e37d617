"""Mixes sources to target weights by Pareto order sampling.

Each source's target is first filled with full copies of all its documents. The remainder is sampled
without replacement and with unequal probabilities, as in Rosén, "On sampling with probability
proportional to size" (1997): documents are ranked by the odds of a uniform draw divided by their
inclusion odds, and the lowest ranks are selected. A document with probability 1 is always included.

The sample size is fixed in words, not documents, so a source misses its target by at most half a
document. To avoid sorting a whole source, word counts are aggregated into rank buckets, the bucket
containing the cutoff is repeatedly subdivided, and only the last bucket's ranks are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wavelift.functions.logic import is_true
from wavelift.llm.arrays import WordSequence, iter_text_chunks
from wavelift.llm.frames import (
    to_internal_columns,
    number_duplicates,
    ship_library,
    materialise,
    restore_columns,
)
from wavelift.operators.joins import skew_join
from wavelift.operators.ordering import add_running_total
from wavelift.session import delete_materialized

_RANK_BUCKETS = (1 << 8, 1 << 16, 1 << 24)
_BINS_PER_DOUBLING = 16
_IMPORTANCE_RANGE = (1e-12, 1e12)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    numbered, _ = add_running_total(
        sources, [col("source").asc_nulls_last()], "one", "place"
    )
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """Add ``size`` (words), the source's ``source_size`` and ``target``, and ``copies`` to emit.

    Returns one row per input row, so empty input gives empty output. Texts are never truncated, and
    a null text has size 0. A null source is treated as its own source. The random draw depends only
    on the seed, id and text, so results are deterministic. Duplicate rows tie; if the cutoff falls
    among them, the number selected is the one that comes closest to the target. Rows with a null id
    are sampled like any other.

    Args:
        docs: Documents with a ``source`` column.
        weights: ``source`` and ``weight`` columns. Weights of duplicate sources are summed, and
            sources without a positive weight are excluded from the mix.
        budget: The size of the mix, as a multiple of the total input word count.
        max_copies: Caps each target at this multiple of its source's size. The excess is
            redistributed by weight.
        importance: A document's probability of an extra copy is proportional to this value, to
            within 2%. Defaults to the logarithm of its size. Nulls and values below 1e-12 are
            treated as 1e-12.
        seed: Random seed for sampling.
    """
    planned = _compute_copy_counts(docs, weights, budget, max_copies, importance, seed)
    return restore_columns(planned, docs, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by :func:`plan_mix`."""
    planned = _compute_copy_counts(docs, weights, budget, max_copies, importance, seed)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return restore_columns(planned.select("*", exploded_copies), docs)


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    importance: Column | None,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget can't be negative, and at least one copy must be allowed"
        )
    rows = _with_sampling_columns(docs, importance, seed)
    doc_stats = materialise(rows.select("origin", "size", "importance", "draw"))
    sources = materialise(
        _with_probability_scale(
            doc_stats, _targets(doc_stats, weights, budget, max_copies)
        )
    )
    sources = materialise(
        sources.join(_compute_rank_cutoffs(doc_stats, sources), "origin", "left")
    )
    delete_materialized(doc_stats)
    rows = skew_join(rows, sources, "origin").withColumn("rank", _pareto_rank())
    needs_tiebreak = expr("quota > 0 AND quota < tied")
    if sources.filter(needs_tiebreak).isEmpty():
        rows = rows.withColumn("turn", lit(0))
    else:
        rows = number_duplicates(rows, needs_tiebreak & expr("rank = cutoff"), "origin")
    is_sampled = is_true(expr("rank < cutoff OR rank = cutoff AND turn < quota"))
    return rows.withColumn("copies", col("whole") + is_sampled.cast("long"))


def _source_join_key() -> Column:
    """Return the source as a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _with_sampling_columns(
    docs: DataFrame, importance: Column | None, seed: int
) -> DataFrame:
    """Project to internal columns and add size, a uniform draw in (0, 1) and binned importance."""

    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(np.diff(WordSequence(t).bounds)) for t in iter_text_chunks(texts)]
        )

    ship_library(docs.sparkSession)
    extra_cols = {} if importance is None else {"given": importance.cast("double")}
    rows = to_internal_columns(
        docs, origin=_source_join_key(), **extra_cols
    ).withColumn("size", word_count("text"))
    lower, upper = map(lit, _IMPORTANCE_RANGE)
    value = nanvl("given", lower) if extra_cols else log2(col("size") + 2)
    # Binning bounds the number of distinct values in each source's window partition.
    bin_id = F.round(log2(least(greatest(value, lower), upper)) * _BINS_PER_DOUBLING)
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return rows.withColumns(
        {"importance": F.pow(2.0, bin_id / _BINS_PER_DOUBLING), "draw": draw}
    )


def _targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, split into ``whole`` copies and a ``remainder``."""
    sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialise(sizes.join(weights, "origin", "left"))
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))

    # Water-filling: the level is words per unit of weight. Each iteration redistributes the excess
    # from sources that have reached their cap.
    level = 0.0
    while math.isfinite(level):
        is_capped = size * max_copies <= weight * level
        remaining = F.sum(size) * budget - F.sum(
            when(is_capped, size * max_copies).otherwise(0)
        )
        (new_level,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_level is not None and new_level <= level * (1 + 1e-13):
            break
        level = math.inf if new_level is None else new_level

    target = when(
        weight > 0, least(size * float(max_copies), weight * level)
    ).otherwise(0.0)
    full_copies = floor(target / greatest(size, lit(1)))
    remainder = greatest(target - full_copies * size, lit(0.0))
    return sources.withColumns(
        {"target": target, "whole": full_copies, "remainder": remainder}
    )


def _with_probability_scale(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ``scale`` at which probabilities min(1, scale * importance) yield the remainder.

    Each bin gives a candidate scale by assuming that documents in higher bins have probability 1.
    No candidate overestimates the scale and one is exact, so the maximum is used.
    """
    bins = (
        doc_stats.filter("size > 0")
        .groupBy("origin", "importance")
        .agg(F.sum("size").alias("n"))
    )
    window = Window.partitionBy("origin").orderBy("importance")
    size_above = col("source_size") - F.sum("n").over(window)
    scale = (col("remainder") - size_above) / F.sum(col("n") * col("importance")).over(
        window
    )
    scales = bins.join(sources, "origin").select("origin", scale.alias("scale"))
    scales = scales.groupBy("origin").agg(F.max("scale").alias("scale"))
    return sources.join(scales, "origin", "left")


def _pareto_rank() -> Column:
    """Return the Pareto rank q = odds(draw) / odds(probability), as q / (1 + q) in [0, 1]."""
    prob = least(col("scale") * col("importance"), lit(1.0))
    draw = col("draw")
    return draw * (1 - prob) / (draw * (1 - prob) + (1 - draw) * prob)


def _compute_rank_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's ``cutoff`` rank, the count of rows ``tied`` at it, and their ``quota``.

    Selecting all rows below the cutoff plus ``quota`` tied rows comes closest to the remainder.
    """
    ranked = skew_join(doc_stats.filter("size > 0"), sources, "origin")
    ranked = ranked.select("origin", "size", "remainder", _pareto_rank().alias("rank"))

    def find_cutoff(key: str) -> DataFrame:
        """Return each source's cutoff ``key`` with its word count, row count and remainder."""
        aggs = F.sum("size").alias("size"), count("*").alias("tied")
        totals = ranked.groupBy("origin", "remainder", key).agg(*aggs)
        size_before = F.sum("size").over(
            Window.partitionBy("origin").orderBy(key)
        ) - col("size")
        totals = totals.withColumn("remainder", col("remainder") - size_before)
        return totals.filter("remainder >= 0 AND remainder < size")

    for n_buckets in _RANK_BUCKETS:
        ranked = ranked.withColumn("bucket", floor(col("rank") * n_buckets))
        cutoffs = find_cutoff("bucket").drop("size", "tied")
        ranked = materialise(
            skew_join(ranked.drop("remainder"), cutoffs, ["origin", "bucket"])
        )
    quota = expr("floor(tied * remainder / size + 0.5)").alias("quota")
    return find_cutoff("rank").select(
        "origin", col("rank").alias("cutoff"), "tied", quota
    )
