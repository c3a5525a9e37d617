from __future__ import annotations

import pytest

from tests.estate import Estate
from tests.support import row_multiset, measure_shuffle
from wavelift import Migration, Settings, jobs
from wavelift.jobs.source_repair import REPAIRED_TABLES, read_original_table
from wavelift.operators import sieve
from wavelift.sources.inputs import Sources


def test_repair_reports_changes_commits_nothing_and_is_reversible(spark, tmp_path):
    # The codes are intentionally misspelt. Tabs are not trimmed, so the last one is unchanged.
    builder = Estate().subscriber("clean").subscriber("dead", status="Inactive")
    builder.subscriber("blocked", open_item="Completed ").subscriber(
        "roleless", role=" CUSTOMER"
    )
    builder.subscriber("doubled").product("Pdoubled", None, "SUBI000")
    builder.product("Pdoubled", None, "subi000").subscriber("tab", status="active\t")
    sources = builder.write(tmp_path / "sources")
    store_dir = tmp_path / "store"
    assert row_multiset(
        jobs.repair_sources(spark, sources, Settings(store_dir=str(store_dir)))
    ) == row_multiset(
        [
            ("dead", "defective", "excluded"),
            ("blocked", "excluded", "ready"),
            ("roleless", "defective", "ready"),
            ("doubled", "defective", "ready"),
        ]
    )
    assert [entry.name for entry in store_dir.iterdir()] == ["repaired"]
    for table in REPAIRED_TABLES:
        restored_df = read_original_table(spark, str(store_dir / "repaired"), table)
        assert row_multiset(restored_df) == row_multiset(
            Sources(spark, sources).table(table)
        )


@pytest.mark.parametrize("overfull", [False, True])
def test_valid_rows_are_copied_regardless_of_prefilter_saturation(
    spark, tmp_path, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(sieve, "WORDS", 1)
    num_products = 20_000
    builder = Estate().subscriber("a")
    for i in [*range(num_products), *range(30)]:
        builder.attribute(f"P{i}", "serial_number", str(i))
    sources = builder.write(tmp_path / "sources")
    repaired_dir = str(tmp_path / "repaired")
    shuffle_metrics = measure_shuffle(
        lambda: jobs.repair_sources(spark, sources, Settings(), repaired_dir)
    )
    assert overfull or num_products < shuffle_metrics.rows < 1.1 * num_products
    original_rows = row_multiset(Sources(spark, sources).table("product_attrs"))
    assert row_multiset(
        Sources(spark, repaired_dir).table("product_attrs")
    ) == row_multiset(original_rows.keys())
    assert (
        row_multiset(read_original_table(spark, repaired_dir, "product_attrs"))
        == original_rows
    )


def test_dry_runs_execute_sequentially(spark, tmp_path, monkeypatch):
    started_runs = []

    def record_and_interrupt(migration):
        started_runs.append(migration)
        raise InterruptedError

    monkeypatch.setattr(Migration, "select", record_and_interrupt)
    with pytest.raises(InterruptedError):
        jobs.repair_sources(spark, Estate().write(tmp_path))
    assert len(started_runs) == 1
