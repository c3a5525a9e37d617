"""What the plans must look like to hold up on large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.estate import Estate
from tests.support import row_multiset, get_final_plan, create_df
from wavelift import Options, jobs, reports
from wavelift.operators.reshape import repeat
from wavelift.plans import confirmation, products, staging
from wavelift.sources.inputs import Sources

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython|collect_"
)


@pytest.fixture(scope="module")
def large(spark):
    """A session that takes every table to be too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.migrate_wave,
        reports.ack_reconciliation,
        reports.ambiguous_matches,
        reports.customer_flag_lockouts,
        reports.eligibility_reasons,
        reports.selection_drift,
        reports.top_error_customers,
        reports.reconcile_detail,
    ],
    ids=lambda job: job.__name__,
)
def test_the_stages_need_no_broadcast_and_no_cross_join(
    large, data_dir, monkeypatch, job
):
    plans, write = [], DataFrameWriter.parquet

    def recording(writer, *arguments, **options):
        plans.append(get_physical_plan(writer._df))
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    plans.append(get_physical_plan(job(large, str(data_dir / "sf0.001"))))
    assert not UNSCALABLE_OPERATORS.findall("".join(plans))


def test_the_facts_about_a_product_meet_in_few_shuffles(large, data_dir):
    sources = Sources(large, str(data_dir / "sf0.001"))
    plan = get_physical_plan(
        staging.get_wave_products(sources, sources.table("whitelist"), Options())
    )
    assert plan.count("Exchange") <= 14 and plan.count("Join") <= 4


def test_confirmation_joins_the_ledger_once_by_subscriber_and_once_by_customer(
    large, data_dir
):
    sources = Sources(large, str(data_dir / "sf0.001"))
    crosswalk = create_df(large, "subscriber string, customer string", ("a", "Ca"))
    accepted = confirmation.get_accepted_acks(sources, 5)
    plan = get_physical_plan(
        confirmation.confirmed_progress(sources.table("progress"), crosswalk, accepted)
    )
    assert plan.count("Exchange") <= 6 and plan.count("Join") == 2


@pytest.mark.parametrize(
    "report", [reports.whitelist_candidates, reports.subscriber_products]
)
def test_copies_times_copies_are_made_by_several_tasks(spark, tmp_path, report):
    estate = Estate().subscriber("a")
    for _ in range(1999):
        estate.product("Pa", None, "SUBI000").attribute("Pa", "subscriber_id", "a")
    tasks = report(spark, estate.write(tmp_path)).groupBy(spark_partition_id()).count()
    made = [row["count"] for row in tasks.collect()]
    assert sum(made) == 2000**2 and len(made) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_filters_and_columns_reach_the_scans(large, data_dir):
    sources = Sources(large, str(data_dir / "sf0.001"))
    plan = get_final_plan(products.dsl_profiles(sources))
    for pushed in (
        "repo,installed",
        "prod_spec_char_ident,mmo_profile",
        "status,active",
    ):
        assert f"EqualTo({pushed})" in plan
    assert "prod_num" not in plan

    plan = get_final_plan(
        confirmation.get_accepted_acks(sources, 5).select("record_id")
    )
    assert "EqualTo(mig_load_num,5), EqualTo(mig_status_flg,S)" in plan
    assert "created" not in plan


def test_repeated_rows_are_counted_without_being_multiplied(spark, tmp_path):
    estate = Estate().subscriber("a")
    for table in ("products", "product_attrs"):
        estate.rows[table] *= 5000
    counted = reports.multi_dsl_subscribers(spark, estate.write(tmp_path))
    assert row_multiset(counted) == row_multiset([("a", 5000**4, 1)])


def test_reports_on_a_wave_never_spell_out_its_repeated_rows(spark, tmp_path):
    n = 2000
    estate = Estate().subscriber("a").listed("a")
    for _ in range(n - 1):
        estate.product("Pa", None, "SUBI000").attribute("Pa", "subscriber_id", "a")
        estate.add("product_roles", "Pa", "customer", "Ca", "NCa")
    sources = estate.write(tmp_path)
    assert row_multiset(reports.reconcile_detail(spark, sources)) == row_multiset(
        [("a", n**3, 6 * n**4, n**3, 1)]
    )
    assert row_multiset(reports.staging_surplus(spark, sources)) == row_multiset(
        ("a", cause, n)
        for cause in (
            "product_rows",
            "subscriber_attrs",
            "customer_roles",
            "dsl_chains",
        )
    )
    assert reports.selection_drift(spark, sources).first().fresh_state == "excluded"
    assert jobs.error_report(spark, sources).isEmpty()
    assert jobs.stage_customers(spark, sources).count() == 1


def test_many_copies_of_one_row_are_made_by_several_tasks(spark):
    counts = {
        "none": 0,
        "one": 1,
        "at the limit": 1000,
        "beyond it": 1001,
        "many": 64_500,
    }
    copies = repeat(create_df(spark, "key string, copies long", *counts.items()))
    tasks = count_distinct("task").alias("tasks")
    per_key = copies.withColumn("task", spark_partition_id()).groupBy("key")
    found = {
        row.key: row for row in per_key.agg(count("*").alias("rows"), tasks).collect()
    }
    assert {key: row.rows for key, row in found.items()} == {
        k: n for k, n in counts.items() if n
    }
    assert found["many"].tasks >= min(2, spark.sparkContext.defaultParallelism)
