"""Tests for the number of times jobs scan their input tables."""

from __future__ import annotations

import pytest

from tests.estate import ABSENT, Estate
from tests.support import row_multiset, create_df, count_table_scans
from wavelift import Migration, Options, Settings, jobs
from wavelift.plans import validation
from wavelift.plans.orders import open_order_links
from wavelift.schemas import TARGETS, WAVE_TABLE_SCHEMAS
from wavelift.sources.inputs import Sources


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats all tables as too large to broadcast and shows full paths in plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def odd_sources(tmp_path):
    """Write a valid subscriber plus duplicate rows, null keys, empty strings and a missing address."""
    builder = Estate().subscriber("a").subscriber("twice").subscriber("twice")
    builder.subscriber("homeless", address=ABSENT).subscriber("unowned", customer=None)
    builder.subscriber("").attribute(None, "subscriber_id", "a")
    for subscriber in ("a", "twice", "twice", "homeless", "unowned", None):
        builder.listed(subscriber)
    return builder.write(tmp_path / "sources")


def test_blocked_product_prefilter_adds_no_extra_scan(large, tmp_path):
    builder = Estate().subscriber("a", open_item="open").subscriber("closed")
    builder.subscriber("b", open_item=None, open_header="open")
    # A duplicate item, items without a product, and items without an order ID or order header.
    for order, product in [
        ("Ha", "RHa"),
        ("Ha", None),
        ("Hb", ""),
        (None, "RHb"),
        ("H", "RHb"),
    ]:
        builder.add("order_items", "IHa", order, product, "modify", "open", "capture")
    builder.add("products", "", None, "SUBI000", "pending", "capture")
    builder.add("product_attrs", None, "subscriber_id", "closed", "capture")
    sources = builder.write(tmp_path)
    links_df = open_order_links(Sources(large, sources))
    assert row_multiset(links_df) == row_multiset(
        [("a", True, False), ("b", False, True)]
    )
    assert count_table_scans(lambda: links_df, sources)["order_items"] == 2


def test_snapshot_ambiguity_check_scans_crosswalk_once(large, tmp_path):
    pairs = [
        (subscriber, customer)
        for subscriber in ("a", "unlisted", None)
        for customer in "xy"
    ]
    path = str(tmp_path / "crosswalk")
    create_df(
        large, "subscriber string, customer string", *pairs, ("a", None)
    ).write.parquet(path)
    whitelist_df = create_df(
        large, "subscriber_id string", ("a",), ("a",), ("b",), (None,)
    )
    ambiguities_df = validation.find_snapshot_ambiguities(
        whitelist_df, large.read.parquet(path)
    )
    assert row_multiset(ambiguities_df) == row_multiset([("snapshot", "a", 3)])
    assert count_table_scans(lambda: ambiguities_df, str(tmp_path))["crosswalk"] == 1


def test_repair_compares_states_without_reading_progress_tables(large, tmp_path):
    # The roles are intentionally misspelt.
    builder = (
        Estate().subscriber("a", role="Customer").subscriber("moved", role="Customer")
    )
    builder.listed("a").listed("a", "N").listed(None).listed("gone")
    builder.progress("a").progress("a").progress(None, "YYYY").progress("moved", "YNNN")
    changes_df = jobs.repair_sources(large, builder.write(tmp_path))
    assert row_multiset(changes_df) == row_multiset([("a", "defective", "ready")])
    input_files = " ".join(changes_df.inputFiles())
    assert "/services/" in input_files and "/progress/" not in input_files


def test_rerun_joins_sources_once_and_matches_two_separate_runs(
    large, odd_sources, tmp_path
):
    # With quarantine, the first validation changes the whitelist that the second one reads.
    options = Options(quarantine=True)
    baseline = Migration(large, odd_sources, Settings(options=options))
    for stage in (Migration.select, Migration.stage, Migration.validate):
        stage(baseline)
        stage(baseline.renamed("rerun"))
    settings = Settings(store_dir=str(tmp_path / "store"), options=options)
    scan_counts = count_table_scans(
        lambda: jobs.rerun_wave(large, odd_sources, settings), odd_sources
    )
    store = Migration(large, odd_sources, settings).store
    for table in (*WAVE_TABLE_SCHEMAS, "ambiguous_matches"):
        assert row_multiset(store.read(table)) == row_multiset(
            baseline.store.read(table)
        )
    assert len(store.files.names("crosswalk")) == 2
    # One scan for the products, one for the crosswalk, and one per run for the customers.
    assert scan_counts["product_roles"] == 4


def test_rerun_resumes_after_first_staging(spark, tmp_path):
    sources = Estate().subscriber("a").write(tmp_path / "sources")
    settings = Settings(store_dir=str(tmp_path / "store"))
    interrupted = Migration(spark, sources, settings)
    interrupted.select()
    interrupted.stage()
    row_counts = row_multiset(jobs.rerun_wave(spark, sources, settings))
    assert ("services", 2, None) in row_counts and ("crosswalk", 1, None) in row_counts


def test_validate_reset_and_rerun_scan_attributes_once(large, odd_sources, tmp_path):
    settings = Settings(store_dir=str(tmp_path / "store"))
    sources = Sources(large, odd_sources, settings)
    check_dfs = []

    def validate_reset_and_rerun():
        check_dfs.append(jobs.validate_wave(large, sources, settings))
        jobs.reset_tables(
            large, odd_sources, settings, [*TARGETS, "whitelist", "crosswalk"]
        )
        rerun = Migration(large, sources, settings)
        rerun.select()
        rerun.stage()
        rerun.validate()
        check_dfs.append(rerun.store.read("whitelist_check"))
        return check_dfs[-1]

    scan_counts = count_table_scans(validate_reset_and_rerun, odd_sources)
    # The new selection excludes the subscriber with a duplicate DSL line.
    for check_df, duplicate_status in zip(check_dfs, "XN", strict=True):
        actual_df = check_df.select(
            "subscriber_id_check", "mig_status_flg_check", "customer_id_check"
        )
        assert row_multiset(actual_df).keys() == {
            ("a", "Y", "Ca"),
            ("twice", duplicate_status, "Ctwice"),
            ("homeless", "Y", "Chomeless"),
            ("unowned", "Y", None),
            (None, "Y", None),
        }
    # Each staging run scans the roles twice, and the two crosswalks share one scan.
    assert (scan_counts["product_attrs"], scan_counts["product_roles"]) == (1, 5)
