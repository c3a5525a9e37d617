"""Shuffle volume tests for the stages of a wave."""

from __future__ import annotations

import pytest

from tests.estate import WAVE, Estate
from tests.support import row_multiset, create_df, measure_shuffle
from wavelift import Migration, Options, Settings, jobs
from wavelift.operators.joins import skew_join
from wavelift.plans import selection, validation
from wavelift.plans.orders import open_order_links
from wavelift.plans.products import dsl_chain_counts
from wavelift.sources.inputs import Sources

LARGE_COUNT = 5000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with broadcast joins enabled but a threshold too low for any table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


def test_staging_does_not_shuffle_products_outside_the_wave(large, tmp_path):
    source_data = Estate().subscriber("a").listed("a")
    for n in range(LARGE_COUNT):
        source_data.product(f"X{n}", None, "CPE000").attribute(
            f"X{n}", "installation_address", "x"
        )
        source_data.add("product_roles", f"X{n}", "customer", "c", "N")
        source_data.add(
            "order_items", f"I{n}", f"O{n}", f"X{n}", "add", "completed", "fulfilment"
        )
    migration = Migration(large, source_data.write(tmp_path))
    assert 0 < measure_shuffle(lambda: migration.stage(["service_points"])).rows < 100
    assert row_multiset(
        migration.store.read("service_points").select("service_instance_id")
    ) == row_multiset("a")


def test_runs_sharing_sources_reuse_cached_product_tree_traversal(large, tmp_path):
    sources = Sources(large, Estate().subscriber("a").listed("a").write(tmp_path))
    Migration(large, sources).stage(["service_attrs"])
    chain_counts_df = sources.derived(dsl_chain_counts)
    second_run = Migration(large, sources)
    second_run.stage(["service_attrs"])
    assert second_run.sources.derived(dsl_chain_counts) is chain_counts_df
    assert second_run.store.read("service_attrs").count() == 6


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_skew_join_matches_plain_join_with_minimal_shuffle_overhead(large, how):
    left_df = large.range(LARGE_COUNT).selectExpr(
        "id % 2 AS l", "string(id * 7919) AS key"
    )
    right_df = large.range(100, LARGE_COUNT + 100).selectExpr(
        "string(id * 7919) AS key", "id % 3 AS r"
    )
    plain_df = left_df.join(right_df, "key", how)
    skew_df = skew_join(left_df, right_df, "key", how)
    assert (
        measure_shuffle(lambda: skew_df).size
        < 1.05 * measure_shuffle(lambda: plain_df).size
    )
    assert skew_df.columns == plain_df.columns and row_multiset(
        skew_df
    ) == row_multiset(plain_df)


def test_exclusions_do_not_shuffle_already_excluded_rows(large, tmp_path):
    source_data = Estate().listed("moved").listed("moved", None).listed("free")
    for n in range(LARGE_COUNT):
        source_data.listed(f"old{n}", "N", 1)
    whitelist_df = Sources(large, source_data.write(tmp_path)).table("whitelist")
    schema = (
        "subscriber_id string, open_header boolean, moved boolean, multi_dsl boolean"
    )
    reasons_df = create_df(large, schema, ("moved", False, True, False))
    flags_df = selection.apply_exclusions(whitelist_df, reasons_df, WAVE).select(
        "mig_status_flg"
    )
    assert 0 < measure_shuffle(lambda: flags_df).rows < 100
    assert row_multiset(flags_df) == row_multiset("Y" + "N" * (LARGE_COUNT + 2))


@pytest.mark.parametrize(
    "derivation, row",
    [(dsl_chain_counts, ("a", "DSLV50", 1)), (open_order_links, ("a", True, False))],
    ids=["chains", "orders"],
)
def test_screening_does_not_shuffle_accessories_or_closed_orders(
    large, tmp_path, derivation, row
):
    source_data = Estate().subscriber("a", open_item="open")
    for n in range(LARGE_COUNT):
        source_data.product(f"X{n}", "Pa", "CPE000").captured_order(
            "a", f"H{n}", *["completed"] * 2
        )
    result_df = derivation(Sources(large, source_data.write(tmp_path)))
    assert 0 < measure_shuffle(lambda: result_df).rows < 100
    assert row_multiset(result_df) == row_multiset([row])


def test_second_follow_up_processes_new_records_without_shuffling_installed_base(
    large, tmp_path
):
    source_data = Estate().subscriber("a", customer="c").listed("a").progress("a")
    for n in range(LARGE_COUNT):
        source_data.product(f"X{n}", None, "SUBV000")
    settings = Settings(store_dir=str(tmp_path / "store"))
    sources = Sources(large, source_data.write(tmp_path / "sources"), settings)
    counts = []

    def run_follow_up() -> None:
        counts.extend(jobs.follow_up_wave(large, sources, settings).collect())

    run_follow_up()
    source_data.ack("a").names("c", first=None).write(tmp_path / "sources")
    assert 0 < measure_shuffle(run_follow_up).rows < 200
    assert counts == [(0,) * 7, (1, 1, 0, 1, 0, 0, 0)]


def test_services_of_customers_with_valid_names_are_not_shuffled(large, tmp_path):
    names_df = Sources(
        large, Estate().names("7", first=None).write(tmp_path)
    ).remote_names()
    id_exprs = ["string(id) AS service_instance_id", "string(id) AS customer_id"]
    findings_df = validation.name_findings(
        names_df, large.range(LARGE_COUNT).selectExpr(*id_exprs), Options()
    )
    assert 0 < measure_shuffle(lambda: findings_df).rows < 100
    assert row_multiset(findings_df.select("subscriber_id")) == row_multiset("7")


def test_staging_customers_does_not_shuffle_product_roles_outside_the_wave(
    large, tmp_path
):
    source_data = Estate().subscriber("a").listed("a")
    for n in range(LARGE_COUNT):
        source_data.add("product_roles", f"X{n}", "payer", f"C{n}", "N")
    migration = Migration(large, source_data.write(tmp_path))
    assert 0 < measure_shuffle(lambda: migration.stage(["customers"])).rows < 100
    assert row_multiset(
        migration.store.read("customers").select("customer_id")
    ) == row_multiset([("Ca",)])
