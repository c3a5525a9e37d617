from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df
from wavelift.llm.frames import materialise

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
SPOILT = range(200, 240)
NEAR_COPY = 300
QUOTING = (301, 302)


@pytest.fixture(scope="module")
def passage() -> str:
    return random_text(Random(1), 55)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, passage) -> str:
    rng = Random(12)
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(n, random_text(rng, rng.randint(40, 400))) for n in range(200)]
    # Deliberately corrupted, low-quality documents.
    rows += [(n, random_text(rng, 90).replace(" ", "$$$ ")) for n in SPOILT]
    rows += [
        (
            NEAR_COPY,
            apply_random_edits(rng, max((text for _, text in rows[:200]), key=len), 1),
        )
    ]
    rows += [(n, f"{random_text(rng, 70)}\n{passage}") for n in QUOTING]
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or None)
        for doc_id, text in rows + edge_case_rows(rng)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows, EXTRA_COLUMNS_DDL),
        "kept",
        "score",
        "size",
        "n_words",
        "copies",
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = [(n, int(n not in SPOILT)) for n in range(0, 240, 2)]
    create_df(spark, "doc_id long, quality int", *labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder) -> list[list]:
    """Return the collected input documents, followed by the collected output of each stage."""
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], folder)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_quality_filter_drops_low_quality_and_preserves_clean_documents(results):
    retained_ids = {row.doc_id for row in results[1]}
    assert retained_ids >= set(range(200)) and not retained_ids & set(SPOILT)
    assert set(results[1]) <= set(results[0])


def test_near_dedup_keeps_one_document_per_cluster(results):
    dropped_counts = Counter(row.doc_id for row in results[1]) - Counter(
        row.doc_id for row in results[2]
    )
    assert dropped_counts == {NEAR_COPY: 1, 9004: 1, None: 1}


def test_substring_dedup_removes_only_the_repeated_passage(results, passage):
    changed_rows = set(results[3]) - set(results[2])
    assert {row.doc_id for row in changed_rows if row.text} == set(QUOTING)
    assert all(
        passage not in row.text and row.n_chars == len(row.text) for row in changed_rows
    )


def test_mixing_upsamples_rows_and_every_copy_is_packed(results):
    assert set(results[4]) <= set(results[3]) and max(Counter(results[4]).values()) == 2
    token_ids = reference_token_ids(
        "byte_bpe_50k.json", [row.text for row in results[4]], 0
    )
    assert sum(chunk.length for chunk in results[5]) == sum(map(len, token_ids))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
