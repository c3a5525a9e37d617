"""Tests for the corpus jobs, run on generated tables."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import reference_token_ids
from tests.support import assert_same_table, row_multiset
from wavelift.llm import queries, statements


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    docs = pq.read_table(folder / "documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_bytes, statements.REPEATED_BYTES_SQL),
        (queries.repeated_words, statements.REPEATED_WORDS_SQL),
        (queries.line_quality, statements.LINE_QUALITY_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_bytes", "repeated_words", "line_quality"],
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(job(spark, str(folder)).toArrow(), expected)


def test_job_and_reference_sql_remove_rare_footer_from_large_source(spark, tmp_path):
    pages = ["x" * (n + 1) + "\nall rights reserved" * (n < 6) for n in range(700)]
    docs = pa.table({"doc_id": range(700), "text": pages, "source": ["large"] * 700})
    pq.write_table(docs, tmp_path / "documents.parquet")
    actual = queries.line_quality(spark, str(tmp_path)).toArrow()
    assert (
        actual.sort_by("doc_id")["n_removed_words"].to_pylist() == [3] * 6 + [0] * 694
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        assert_same_table(
            actual, connection.sql(statements.LINE_QUALITY_SQL).to_arrow_table()
        )


def test_source_mix_is_150_percent_of_corpus_size(spark, folder):
    plan = queries.source_mix(spark, str(folder)).collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    corpus_size = sum(row.size for row in plan)
    assert sum(row.taken for row in plan) == pytest.approx(1.5 * corpus_size, rel=0.05)


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scores_df = queries.quality_scores(spark, folder)
    rows = scores_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.93
    )


def test_packed_piece_checksums_match_token_ids(spark, folder, texts):
    ids = dict(
        zip(texts, reference_token_ids("byte_bpe_50k.json", list(texts.values()), 0))
    )
    token_counts = Counter()
    for piece in queries.packed_pieces(spark, str(folder)).collect():
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_token_files_round_trip_every_document(spark, folder, texts):
    ids = reference_token_ids("word_bpe_49k.json", list(texts.values()), 2)
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert row_multiset(queries.token_file_digests(spark, str(folder))) == row_multiset(
        expected
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 100 == 0
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual_df = queries.nearest_vectors(spark, str(data_dir / "sf0.1")).select(
        "query_id", "vec_id"
    )
    assert len(expected & set(row_multiset(actual_df))) >= 0.9 * len(expected)


def test_all_forty_shards_are_used(spark, folder, texts):
    layout = queries.shard_layout(spark, str(folder)).collect()
    assert {row.shard for row in layout} == set(range(40))
    expected = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in layout} == expected
