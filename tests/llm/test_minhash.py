from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset
from wavelift.llm import minhash
from wavelift.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    mark_near_duplicates,
)


def near_duplicate_rows() -> list[tuple]:
    rng = Random(11)
    base_text = random_text(rng, 200)
    passage = random_text(rng, 80)
    edit_chain = [random_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(60)]
    texts += [f"{passage} {random_text(rng, rng.randint(4, 30))}" for _ in range(40)]
    texts += [
        *edit_chain,
        "A b",
        "a\nB",
        "a b c",
        "É b",
        "é b",
        *[random_text(rng, 30)] * 25,
    ]
    # With 4-word shingles, the first two texts have a Jaccard similarity of exactly 0.8.
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6"]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(rng)]


def brute_force_clusters(
    rows: list[tuple], shingle_words: int
) -> tuple[list[set], list[int]]:
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    cluster_labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            cluster_labels = [
                cluster_labels[a] if label == cluster_labels[b] else label
                for label in cluster_labels
            ]
    return shingle_sets, cluster_labels


@pytest.mark.parametrize(
    "method",
    [
        CirculantMinHash(shingle_words=4),
        CirculantMinHash(shingle_words=5, band_rows=1, tile_texts=7),
    ],
)
def test_connected_components_match_brute_force(spark, monkeypatch, method):
    # Lower the edge limit so that finding the components takes many contraction rounds.
    monkeypatch.setattr(minhash, "_LINKS_AT_ONCE", method.tile_texts)
    rows = near_duplicate_rows()
    shingle_sets, cluster_labels = brute_force_clusters(rows, method.shingle_words)
    expected = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, cluster_labels):
        member_ids = [
            i
            for (i, _), label in zip(rows, cluster_labels)
            if label == doc_label and i is not None
        ]
        min_id = min(member_ids, default=None)
        expected[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    assert (
        row_multiset(
            mark_near_duplicates(create_documents_df(spark, rows), method).drop("text")
        )
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = near_duplicate_rows()
    _, cluster_labels = brute_force_clusters(rows, 5)
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "digest", "key", "group"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual_labels = [
        cluster_labels[rows.index(tuple(row))]
        for row in deduped_df.select("doc_id", "text").collect()
    ]
    assert sorted(actual_labels) == sorted(set(cluster_labels))


def test_signature_agreement_approximates_jaccard_similarity():
    rng, method = Random(2), CirculantMinHash()
    errors = []
    for num_edits in range(1, 40):
        text = random_text(rng, 300)
        a, b = method.shingle_sets(
            pa.array([text, apply_random_edits(rng, text, num_edits)])
        )
        jaccard = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append((method.signature(a) == method.signature(b)).mean() - jaccard)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05


def test_handles_empty_input_and_conflicting_columns(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).count() == 0
    column_names = ("digest", "group", "least", "node")
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, None), (2, "a")]), *column_names, "kept"
    )
    assert_columns_preserved(mark_near_duplicates(docs), *column_names)
