from __future__ import annotations

from dataclasses import replace

import pytest

from tests.estate import WAVE, Estate
from tests.support import row_multiset
from wavelift import ExternalTable, SchemaError, Settings, jobs
from wavelift.schemas import WAVE_TABLE_SCHEMAS


@pytest.fixture
def sources(tmp_path):
    return Estate().subscriber("a").ack("a").write(tmp_path / "sources")


def test_uses_catalog_tables_and_next_wave_replaces_results(spark, sources, tmp_path):
    products_df = spark.read.parquet(f"{sources}/products.parquet")
    input_tables = []
    for repo in ("installed", "capture"):
        spark.sql(f"CREATE SCHEMA {repo}")
        repo_df = products_df.filter(products_df.repo == repo).drop("repo")
        repo_df.select(repo_df.columns[::-1]).write.saveAsTable(
            f"{repo}.products", format="orc"
        )
        input_tables.append(
            ExternalTable("table", f"{repo}.products", constants={"repo": repo})
        )
    settings = Settings(
        WAVE,
        store_dir=str(tmp_path / "it's a store"),
        inputs={"products": input_tables},
    )

    result_df = jobs.migrate_in_catalog(spark, sources, settings, "results")
    assert row_multiset(result_df) == row_multiset([("a", True, 1, 6, 1, 0, False, 1)])
    assert all(
        spark.catalog.tableExists(f"results.{table}") for table in WAVE_TABLE_SCHEMAS
    )

    jobs.migrate_in_catalog(spark, sources, replace(settings, wave=WAVE + 1), "results")
    whitelist_df = spark.newSession().sql(
        "SELECT mig_load_num, mig_status_flg FROM results.whitelist"
    )
    assert row_multiset(whitelist_df) == row_multiset([(WAVE, "N"), (WAVE + 1, "N")])


@pytest.mark.parametrize(
    "view, complaint", [("absent", "can't read"), ("retyped", "is int")]
)
def test_invalid_final_stage_input_fails_before_any_stage_runs(
    spark, sources, tmp_path, view, complaint
):
    acks_df = spark.read.parquet(f"{sources}/load_acks.parquet")
    acks_df = acks_df.withColumn("mig_load_num", acks_df.mig_load_num.cast("int"))
    acks_df.createOrReplaceTempView("retyped")
    inputs = {"load_acks": [ExternalTable("table", view)]}
    settings = Settings(WAVE, store_dir=str(tmp_path / "store"), inputs=inputs)
    with pytest.raises(SchemaError, match=complaint):
        jobs.migrate_in_catalog(spark, sources, settings, "refused")
    assert not (tmp_path / "store").exists() and not spark.catalog.databaseExists(
        "refused"
    )


def test_does_not_overwrite_unrelated_table(spark, sources):
    spark.sql("CREATE SCHEMA shared")
    spark.range(3).write.saveAsTable("shared.customers")
    with pytest.raises(SchemaError, match="shared.customers"):
        jobs.migrate_in_catalog(spark, sources, output_schema="shared")
    assert spark.table("shared.customers").count() == 3
