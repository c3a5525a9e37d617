from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from tests.support import row_multiset, get_final_plan, create_df
from wavelift.operators import ordering
from wavelift.operators.ordering import (
    add_running_total,
    stratified_sample,
    top_n_per_group,
    write_numbered_lines,
)


@pytest.fixture
def many_ranges(spark):
    """Return a session with partition coalescing disabled to simulate a large dataset."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_running_total_spans_range_partitions(many_ranges):
    df = many_ranges.range(200).selectExpr("id", "id % 7 AS weight")
    result, grand_total = add_running_total(df, [desc("id")], "weight", "before")
    assert grand_total == sum(n % 7 for n in range(200))
    assert row_multiset(result) == row_multiset(
        (n, n % 7, sum(m % 7 for m in range(n + 1, 200))) for n in range(200)
    )
    assert "SinglePartition" not in get_final_plan(result)


@pytest.mark.parametrize("files_per_folder, folders", [(100_000, 1), (4, 3)])
def test_lines_are_numbered_in_order_and_duplicates_span_files(
    many_ranges, tmp_path, monkeypatch, files_per_folder, folders
):
    monkeypatch.setattr(ordering, "_FILES_PER_FOLDER", files_per_folder)
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "B", "é", "😀", None]), rng.choice([1, 2, None]))
        for _ in range(60)
    ]
    rows += [("b", 1)] * 35
    write_numbered_lines(
        create_df(many_ranges, "text string, n long", *rows),
        str(tmp_path / "lines"),
        10,
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    written_rows = [
        (*line.values(), index)
        for index, file in enumerate(files)
        for line in pq.ParquetFile(file).read().to_pylist()
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    assert written_rows == [
        (index + 1, *row, index // 10) for index, row in enumerate(sorted_rows)
    ]
    assert len({file.parent for file in files}) == folders


def test_write_numbered_lines_handles_empty_input(spark, tmp_path):
    write_numbered_lines(
        create_df(spark, "text string"), str(tmp_path / "lines"), lines_per_file=10
    )
    assert spark.read.parquet(str(tmp_path / "lines")).count() == 0


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    result = top_n_per_group(df, "parity", [desc("id")], 2)
    assert row_multiset(result) == row_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "Partial" in get_final_plan(result)


@pytest.fixture
def population(spark):
    stratum_expr = (
        "CASE WHEN id < 1 THEN 'one' WHEN id < 351 THEN 'exact' ELSE 'large' END"
    )
    return spark.range(60_000).selectExpr("id", f"{stratum_expr} AS stratum")


def test_sample_takes_fraction_of_each_stratum_rounded_up(population):
    sample = row_multiset(stratified_sample(population, "id", "stratum", 0.02, seed=1))
    assert set(sample.values()) == {1}
    assert Counter((stratum, size) for _, stratum, size in sample) == {
        ("one", 1): 1,
        ("exact", 350): 7,
        ("large", 59_649): math.ceil(59_649 / 50),
    }
    assert sum(row_id for row_id, *_ in sample) / len(sample) == pytest.approx(
        30_000, rel=0.06
    )


@pytest.mark.parametrize("share", [1e-7, 1e-300, 1 / 3e6])
def test_sample_with_tiny_fraction_returns_one_row_per_stratum(population, share):
    sample = stratified_sample(population, "id", "stratum", share, seed=1)
    assert row_multiset(sample.select("stratum")) == row_multiset(
        zip(["one", "exact", "large"])
    )


def test_sample_depends_on_seed_but_not_row_order(population):
    def collect_sample(df, seed):
        return row_multiset(stratified_sample(df, "id", "stratum", 0.01, seed))

    baseline = collect_sample(population, 1)
    assert baseline == collect_sample(population.orderBy(desc("id")).repartition(5), 1)
    assert baseline != collect_sample(population, 2)


def test_sample_rejects_out_of_range_fraction(population):
    with pytest.raises(ValueError, match="share"):
        stratified_sample(population, "id", "stratum", 2, seed=1)
