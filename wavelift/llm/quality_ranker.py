"""Scores document quality with a Bradley-Terry model and filters the corpus at a quantile cutoff.

The model is trained on pairwise preferences, either supplied directly or sampled from labels. It
assigns each text a strength, and models the probability of a preference as the logistic function of
the difference in strength. Strength is a sum of piecewise linear functions of document-level
features, so both high and low values of a feature can be penalised. The text is the only input.

Pairwise differences determine strength only up to a constant, so the cutoff is derived from the
corpus: it is the quantile of all strengths that matches the fraction of low-quality documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    explode,
    floor,
    lit,
    xxhash64,
)

from wavelift.llm.arrays import (
    WordSequence,
    odd_factors,
    matrix_to_list_array,
    run_starts,
    iter_text_chunks,
)
from wavelift.llm.frames import (
    to_internal_columns,
    ship_library,
    materialise,
    restore_columns,
)

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!?",
    b"#*$%&@^~+=_",
    b"|<>{}[]\\/",
    b"\n",
)
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(chars)) for chars in _BYTE_CLASSES], float
)
_NUM_WORD_FEATURES = 6
_NUM_FEATURES = _NUM_WORD_FEATURES + len(_BYTE_CLASSES)
_PHRASE_WORDS = 3
_SHORT_WORD_BYTES = 3
_KNOT_QUANTILES = (0, 0.02, 0.5, 0.98, 1)
_BINS_PER_UNIT = 64
_STANDARD_ERRORS = 3
_TOLERANCE = 1e-9


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word count, word length, repetition and byte class ratios.

    All features are 0 for a text with no words.
    """
    features = np.zeros((len(texts), _NUM_FEATURES))
    row_iter = iter(features)
    for chunk in iter_text_chunks(texts):
        words = WordSequence(chunk)
        lengths = words.ends - words.starts
        byte_ranges = pairwise(words.offsets)
        for (lo, hi), (begin, end) in zip(
            pairwise(words.bounds), byte_ranges, strict=True
        ):
            row = next(row_iter)
            if lo < hi:
                row[:_NUM_WORD_FEATURES] = _extract_word_features(
                    words.symbols[lo:hi], lengths[lo:hi]
                )
                byte_counts = np.bincount(words.data[begin:end], minlength=256)
                row[_NUM_WORD_FEATURES:] = (
                    _BYTE_CLASS_MASKS @ byte_counts / (end - begin)
                )
    return features


def _extract_word_features(
    word_ids: np.ndarray, lengths: np.ndarray
) -> tuple[float, ...]:
    num_words = len(word_ids)
    term_counts = np.diff(run_starts(np.sort(word_ids)), append=num_words)
    ngram_hashes = np.sort(
        np.correlate(word_ids, odd_factors(_PHRASE_WORDS)[:num_words])
    )
    return (
        math.log1p(num_words),
        lengths.sum() / num_words,
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / num_words,
        math.log1p(len(term_counts)) / math.log1p(num_words),
        term_counts.max() / num_words,
        np.count_nonzero(ngram_hashes[1:] == ngram_hashes[:-1]) / len(ngram_hashes),
    )


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry quality model.

    Attributes:
        knots: Breakpoints of each feature's piecewise linear effect, which is flat outside them.
        weights: Change in strength from each knot to the next.
        good: Sorted strengths of the high-quality documents in the training sample.
        poor: Sorted strengths of the low-quality documents in the training sample.
    """

    knots: np.ndarray
    weights: np.ndarray
    good: np.ndarray
    poor: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength of each text; higher is better."""
        knots, weights = self.knots, self.weights

        @arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _piecewise_linear_basis(extract_text_features(texts), knots)
                    * weights
                ).sum(1)
            )

        return strength(text)


_NEUTRAL_RANKER = Ranker(
    np.zeros((_NUM_FEATURES, 1)), np.zeros(0), np.zeros(0), np.zeros(0)
)


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    widths = np.diff(knots)
    basis = (features[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return basis.clip(0, 1).reshape(len(features), widths.size)


def fit_preferences(differences: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss on winner-minus-loser feature differences.

    Each weight has its own ridge penalty. Runs Newton's method with backtracking line search until
    convergence.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean() + penalties @ weights**2 / 2
        )

    weights = np.zeros(differences.shape[1])
    while len(differences):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalties * weights - error_prob @ differences / len(error_prob)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        if gradient @ step < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def train_ranker(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    num_pairs: int = 50_000,
    smoothing: float = 0.01,
    seed: int = 1,
) -> Ranker:
    """Fit a ranker to labelled documents.

    Labels with a null id or quality, or with no matching document, are ignored. Multiple labels for
    an id are resolved by majority vote and dropped if tied. Duplicate documents count once. Unless
    both classes are present, returns a neutral ranker that gives all texts the same strength.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``quality``, which is 1 for high quality and 0 for low quality.
        max_labelled: Maximum number of documents, sampled by hash, used for the in-memory fit.
        num_pairs: Number of preference pairs to sample from those documents.
        smoothing: Regularisation strength on slopes, as a multiple of one document's loss.
        seed: Random seed for sampling documents and pairs.
    """
    features, is_good = _collect_labelled_sample(docs, labels, max_labelled, seed)
    if is_good.all() or not is_good.any():
        return _NEUTRAL_RANKER
    knots = _compute_knots(features[is_good], features[~is_good])
    basis = _piecewise_linear_basis(features, knots)
    rng = np.random.default_rng(seed)
    differences = rng.choice(basis[is_good], num_pairs) - rng.choice(
        basis[~is_good], num_pairs
    )
    weights = fit_preferences(
        differences, _compute_ridge_penalties(knots, smoothing / len(is_good))
    )
    return Ranker(
        knots,
        weights,
        np.sort(basis[is_good] @ weights),
        np.sort(basis[~is_good] @ weights),
    )


def train_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    smoothing: float = 0.01,
    seed: int = 1,
) -> Ranker:
    """Fit a ranker to pairwise preferences, e.g. from humans. Scoring then needs ``reject_share``.

    A pair is ignored if either id is null or has no matching document, or if the ids are equal.
    Duplicate pairs each count, and conflicting pairs offset each other. If several texts share an
    id, the one with the lexicographically smallest feature vector is used. With no valid pairs,
    returns a neutral ranker that gives all texts the same strength.

    Args:
        docs: Input documents.
        preferences: Document ids of the ``winner`` and ``loser`` of each comparison.
        max_pairs: Maximum number of pairs, sampled by hash, used for the in-memory fit.
        smoothing: Regularisation strength on slopes, as a multiple of one pair's loss.
        seed: Hash seed for sampling pairs.
    """
    sides = ("winner", "loser")
    pairs = preferences.select(*(col(side).cast("long") for side in sides))
    pairs = pairs.filter("winner <> loser").orderBy(xxhash64(lit(seed), *sides), *sides)
    pairs = materialise(pairs.limit(max_pairs))
    features = _with_features(
        docs, pairs.select(explode(array(*sides)).alias("doc_id")).distinct()
    )
    features = materialise(features.groupBy("doc_id").agg(F.min("x").alias("x")))
    for side in sides:
        pairs = pairs.join(features.toDF(side, f"{side}_x"), side)
    sample = pairs.toArrow().sort_by([(side, "ascending") for side in sides])
    if not len(sample):
        return _NEUTRAL_RANKER
    winner_x, loser_x = (_to_matrix(sample[f"{side}_x"]) for side in sides)
    knots = _compute_knots(winner_x, loser_x)
    differences = _piecewise_linear_basis(winner_x, knots) - _piecewise_linear_basis(
        loser_x, knots
    )
    weights = fit_preferences(
        differences, _compute_ridge_penalties(knots, smoothing / len(sample))
    )
    return replace(_NEUTRAL_RANKER, knots=knots, weights=weights)


def _compute_knots(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    quantiles = [
        np.quantile(x, _KNOT_QUANTILES, axis=0) for x in (positives, negatives)
    ]
    return np.sort(np.concatenate(quantiles).T)


def _compute_ridge_penalties(knots: np.ndarray, smoothing: float) -> np.ndarray:
    """Return ridge penalties inversely proportional to each knot interval's relative width.

    This penalises the squared slope, so narrow intervals can't overfit to noise.
    """
    widths = np.diff(knots) / np.maximum(
        np.ptp(knots, axis=1, keepdims=True), _TOLERANCE
    )
    return smoothing / np.maximum(widths.ravel(), _TOLERANCE)


def _with_features(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add text features ``x`` to a bounded ``sample`` of ids, broadcast to avoid shuffling text."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(extract_text_features(texts))

    ship_library(docs.sparkSession)
    sampled_docs = to_internal_columns(docs).join(
        broadcast(materialise(sample)), "doc_id"
    )
    return sampled_docs.select(*sample.columns, extract_features("text").alias("x"))


def _to_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and a high-quality mask for up to ``max_samples`` labelled documents."""
    sample_key = xxhash64(lit(seed), "doc_id")
    votes = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).dropna()
    votes = (
        votes.groupBy("doc_id").agg(avg("quality").alias("vote")).filter("vote <> 0.5")
    )
    labelled = _with_features(
        docs, votes.orderBy(sample_key, "doc_id").limit(max_samples)
    )
    sample = (
        labelled.distinct()
        .orderBy(sample_key, "doc_id", "x")
        .limit(max_samples)
        .toArrow()
    )
    return _to_matrix(sample["x"]), sample["vote"].to_numpy() > 0.5


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Add a quality ``score`` and a ``kept`` flag, which is true when the score is at least 0.5.

    The score is the probability of being preferred over a document at the cutoff. The cutoff is the
    ``reject_share`` quantile of all strengths, from a histogram with bin width 1/64. Documents tied
    at the cutoff are kept. The share defaults to the fraction of low-quality training documents.
    Since that is an estimate, the cutoff is then tuned to minimise misclassified labels within
    three standard errors of it.

    Returns one row per input row, so empty input gives an empty result. Texts are never truncated.
    Null and empty texts are scored as having no words. Ids are ignored, and duplicate rows each
    count towards the quantile and get the same score. A neutral ranker keeps every row.
    """
    return restore_columns(
        _score_documents(docs, ranker, reject_share), docs, "score", "kept"
    )


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, unchanged."""
    return restore_columns(
        _score_documents(docs, ranker, reject_share).filter("kept"), docs
    )


def _score_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None
) -> DataFrame:
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must lie in [0, 1], not {reject_share}")
    ship_library(docs.sparkSession)
    scored = to_internal_columns(docs).withColumn("strength", ranker.strength("text"))
    # Safe to collect: the weights bound the strengths, and therefore the number of bins.
    bin_counts = (
        scored.groupBy(floor(col("strength") * _BINS_PER_UNIT)).count().collect()
    )
    cutoff = (
        _compute_cutoff(dict(bin_counts), ranker, reject_share) if bin_counts else 0.0
    )
    scored = scored.withColumn("score", 1 / (1 + exp(cutoff - col("strength"))))
    return scored.withColumn("kept", col("score") >= 0.5)


def _compute_cutoff(
    histogram: dict[int, int], ranker: Ranker, reject_share: float | None
) -> float:
    bins = np.arange(min(histogram), max(histogram) + 2)
    edges = bins / _BINS_PER_UNIT
    cdf = np.cumsum([histogram.get(bin_id - 1, 0) for bin_id in bins]) / sum(
        histogram.values()
    )

    def find_quantile_index(share: float) -> int:
        return int(np.searchsorted(cdf, max(share, 0), "right")) - 1

    num_labelled = len(ranker.good) + len(ranker.poor)
    if reject_share is not None or not num_labelled:
        return float(edges[find_quantile_index(reject_share or 0)])
    poor_share = len(ranker.poor) / num_labelled
    error_margin = _STANDARD_ERRORS * math.sqrt(
        poor_share * (1 - poor_share) / num_labelled
    )
    upper_idx = find_quantile_index(poor_share + error_margin)
    edges = edges[
        min(np.searchsorted(cdf, poor_share - error_margin), upper_idx) : upper_idx + 1
    ]
    net_errors = np.searchsorted(ranker.good, edges) - np.searchsorted(
        ranker.poor, edges
    )
    best_edges = edges[net_errors == net_errors.min()]
    return float(best_edges[len(best_edges) // 2])
