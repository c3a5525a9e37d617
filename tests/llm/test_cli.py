from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import create_documents_df, reference_token_ids, random_text
from tests.support import row_multiset, create_df
from wavelift.llm.cli import main
from wavelift.llm.sharding import load_map
from wavelift.llm.token_files import read_token_index
from wavelift.llm.tokens import get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on subdirectories of ``tmp_path``.

    ``docs`` is seeded with 20 synthetic documents, one duplicate and one low-quality document.
    """
    texts = [random_text(Random(seed), 60) for seed in range(20)]
    rows = [(n, text, "web") for n, text in enumerate([*texts, texts[0], "$$ ##"])]
    create_documents_df(spark, rows, ", source string").write.parquet(
        str(tmp_path / "docs")
    )

    def run_command(
        command: str, input_dir: str, output_dir: str, *options: object
    ) -> str:
        args = (
            command,
            "--input",
            tmp_path / input_dir,
            "--output",
            tmp_path / output_dir,
            *options,
        )
        main([str(arg) for arg in args])
        return str(tmp_path / output_dir)

    return run_command


def test_commands_chain_from_documents_to_sequences(spark, run, tmp_path):
    labels_path = str(tmp_path / "labels")
    weights_path = str(tmp_path / "weights")
    spark.range(22).selectExpr("id AS doc_id", "int(id < 21) AS quality").write.parquet(
        labels_path
    )
    create_df(spark, "source string, weight int", ("web", 1)).write.parquet(
        weights_path
    )
    run("keep_good", "docs", "good", "--labels", labels_path)
    run("strip_lines", "good", "stripped")
    run("drop_copies", "stripped", "distinct", "--threshold", 0.9)
    deduped_rows = spark.read.parquet(run("cut_passages", "distinct", "cut")).collect()
    assert sorted(row.doc_id for row in deduped_rows) == list(range(20))

    run("mix", "cut", "mixed", "--weights", weights_path, "--budget", 2)
    tokenizer_args = ("--tokenizer", get_tokenizer_path(TOKENIZER), "--end-id", 0)
    sequences = spark.read.parquet(
        run("pack", "mixed", "packed", *tokenizer_args, "--length", 256)
    )
    token_index = read_token_index(
        spark, run("write_tokens", "mixed", "tokens", *tokenizer_args)
    )
    expected_tokens = 2 * sum(
        map(len, reference_token_ids(TOKENIZER, [row.text for row in deduped_rows], 0))
    )
    assert sum(sum(row.lengths) for row in sequences.collect()) == expected_tokens
    assert sum(row.n_tokens for row in token_index.collect()) == expected_tokens


def test_cut_bytes_removes_all_bytes_of_duplicate_document(spark, run):
    result = spark.read.parquet(run("cut_bytes", "docs", "cut"))
    assert row_multiset(
        result.filter("n_removed = n_bytes").select("doc_id")
    ) == row_multiset([(20,)])


def test_resharding_updates_shard_map_and_does_not_overwrite_output(
    spark, run, tmp_path
):
    maps_path = str(tmp_path / "maps")
    run("shard", "docs", "two", "--maps", maps_path, "--shards", 2)
    resharded_df = spark.read.parquet(
        run("shard", "docs", "three", "--maps", maps_path, "--shards", 3)
    )
    with pytest.raises(AnalysisException):
        run("shard", "docs", "three", "--maps", maps_path, "--shards", 4)
    assert load_map(spark, maps_path).version == 2
    assert {row.shard for row in resharded_df.collect()} == {0, 1, 2}


def test_search_writes_nearest_neighbours(spark, run, tmp_path):
    vectors_path = str(tmp_path / "vectors")
    rows = [(1, [1.0]), (2, [2.0]), (3, [9.0])]
    create_df(spark, "vec_id long, embedding array<float>", *rows).write.parquet(
        vectors_path
    )
    output_path = run(
        "search", "vectors", "found", "--queries", vectors_path, "--count", 1
    )
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 2, 7.0)]
    )
