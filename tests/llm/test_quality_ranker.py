from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from wavelift.llm.quality_ranker import (
    drop_low_quality,
    fit_preferences,
    score_quality,
    train_on_preferences,
    train_ranker,
)

LABEL_SCHEMA = "doc_id long, quality int"


def synthetic_text(rng: Random, doc_id: int) -> str:
    """Generate random text, corrupting every fifth document in one of four ways."""
    text = random_text(rng, rng.randint(30, 300))
    if doc_id % 5:
        return text
    return rng.choice(
        [text.upper(), text.replace(" ", "## "), text[:15], text[:40] * 20]
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(7)
    return create_documents_df(
        spark, [(doc_id, synthetic_text(rng, doc_id)) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    return create_df(
        spark, LABEL_SCHEMA, *rows, (1, 1), (2, 0), (None, 1), (3, None), (77_777, 0)
    )


@pytest.fixture(scope="module")
def ranker(docs, labels):
    return train_ranker(docs, labels)


def test_classifies_held_out_documents(docs, ranker):
    held_out = score_quality(docs, ranker).filter("doc_id >= 300").collect()
    assert np.mean([row.kept == (row.doc_id % 5 > 0) for row in held_out]) > 0.98
    assert all(row.kept == (row.score >= 0.5) for row in held_out)


@pytest.mark.parametrize("share", [0, 0.1, 0.5, 1])
def test_threshold_is_corpus_wide_quantile(docs, ranker, share):
    assert 0 <= drop_low_quality(docs, ranker, share).count() / 600 - (1 - share) < 0.05


def test_training_sample_is_bounded_and_independent_of_row_order(docs, labels):
    baseline = train_ranker(docs, labels, max_labelled=100)
    retrained = train_ranker(
        docs.union(docs).repartition(5), labels.repartition(4), max_labelled=100
    )
    assert len(baseline.good) + len(baseline.poor) <= 100
    assert np.array_equal(baseline.weights, retrained.weights)


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    flip_mask = rng.random(len(differences)) > 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    differences[flip_mask] *= -1
    assert fit_preferences(differences, np.full(3, 1e-6)) == pytest.approx(
        true_weights, abs=0.06
    )


def test_edge_case_rows_are_scored_by_text_only(spark, ranker):
    rows = edge_case_rows(Random(1))
    scored = score_quality(create_documents_df(spark, rows), ranker).collect()
    assert row_multiset(row[:2] for row in scored) == row_multiset(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("given", [[], [(1, 1), (2, 1)], [(5, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, docs, given):
    scored_df = score_quality(
        docs, train_ranker(docs, create_df(spark, LABEL_SCHEMA, *given))
    )
    assert row_multiset(scored_df.select("score", "kept")) == {(0.5, True): 600}


def test_handles_empty_input_and_conflicting_columns(spark, docs, labels):
    empty_df = create_documents_df(spark, [])
    assert score_quality(empty_df, train_ranker(empty_df, labels)).count() == 0
    docs = with_conflicting_columns(docs, "strength", "quality", "vote", "score")
    assert_columns_preserved(
        score_quality(docs, train_ranker(docs, labels)), "strength", "quality", "vote"
    )


def test_pairwise_ranker_ranks_unseen_documents_and_rejects_by_quantile(spark):
    rng = Random(4)
    # Synthetic noise: texts with more symbols are ranked lower.
    noise = [rng.randrange(40) for _ in range(400)]
    docs = create_documents_df(
        spark, [(n, random_text(rng, 50) + " $#" * k) for n, k in enumerate(noise)]
    )
    pairs = [rng.sample(range(200), 2) for _ in range(1500)]
    pairs = [(a, b) for a, b in pairs if noise[a] < noise[b]]
    ranker = train_on_preferences(
        docs, create_df(spark, "winner int, loser int", *pairs), 500
    )
    scored = score_quality(docs, ranker, reject_share=0.25).collect()
    scores = {row.doc_id: row.score for row in scored}
    held_out_pairs = [
        (a, b) for a in range(200, 400) for b in range(200, 400) if noise[a] < noise[b]
    ]
    assert sum(scores[a] > scores[b] for a, b in held_out_pairs) > 0.95 * len(
        held_out_pairs
    )
    assert 95 <= sum(not row.kept for row in scored) <= 100


@pytest.mark.parametrize(
    "pairs", [[], [(None, 9003), (9003, 9003), (9003, 1)], [(9005, 9000), (9000, 9005)]]
)
def test_missing_invalid_or_contradictory_pairs_give_neutral_scores(spark, pairs):
    docs = create_documents_df(spark, edge_case_rows(Random(1)))
    ranker = train_on_preferences(
        docs, create_df(spark, "winner long, loser long", *pairs)
    )
    assert {row[-2:] for row in score_quality(docs, ranker, 0.5).collect()} == {
        (0.5, True)
    }
