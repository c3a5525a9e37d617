"""Tests for the stored state after failures, aborts, restarts, reruns and data fixes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests.estate import ABSENT, DAY, WAVE, Estate
from tests.support import row_multiset
from wavelift import AmbiguousMatchError, Migration, Options, Settings, jobs, reports
from wavelift.schemas import TARGETS, WAVE_TABLE_SCHEMAS
from wavelift.sources.store import TableStore


@pytest.fixture
def settings(tmp_path):
    return Settings(WAVE, store_dir=str(tmp_path / "store"))


@pytest.fixture
def sources(tmp_path):
    builder = (
        Estate()
        .subscriber("a")
        .subscriber("b", address=ABSENT)
        .listed("a")
        .progress("a")
    )
    return builder.ack("a").ack("b", flag="E").write(tmp_path / "sources")


def count_commits(settings) -> int:
    return len(list(Path(settings.store_dir).glob("commits/*.json")))


def read_wave_tables(migration):
    return {
        name: row_multiset(migration.store.read(name)) for name in WAVE_TABLE_SCHEMAS
    }


def fail_writes_to(monkeypatch, failing_table: str, wave: int | None = None):
    write_files = TableStore.write_files

    def write_or_fail(store, table, df, written_wave):
        if table == failing_table and wave in (None, written_wave):
            raise OSError("made-up outage")
        return write_files(store, table, df, written_wave)

    monkeypatch.setattr(TableStore, "write_files", write_or_fail)


def test_wave_resumed_after_each_stage_failure_matches_uninterrupted_run(
    spark, sources, settings
):
    input_bytes = {file: file.read_bytes() for file in Path(sources).iterdir()}
    for completed_stages, table in enumerate(["progress", "service_points", "errors"]):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="outage"
        ):
            fail_writes_to(patch, table)
            Migration(spark, sources, settings).run()
        assert count_commits(settings) == completed_stages
        if table == "service_points":
            assert list(Path(settings.store_dir).glob("services/*/*/*.parquet"))
            assert (
                Migration(spark, sources, settings).store.read("services").count() == 0
            )

    resumed = Migration(spark, sources, settings)
    uninterrupted = Migration(spark, sources)
    resumed.run()
    uninterrupted.run()
    assert read_wave_tables(resumed) == read_wave_tables(uninterrupted)

    Migration(spark, sources, settings).run()
    assert count_commits(settings) == 4
    assert input_bytes == {file: file.read_bytes() for file in Path(sources).iterdir()}


def test_rerun_duplicates_staged_rows_and_validation_flags_them(
    spark, sources, settings
):
    jobs.stage_wave(spark, sources, settings)
    rerun_settings = replace(settings, run_id="second")
    assert ("service_attrs", "a", 12) in row_multiset(
        jobs.stage_wave(spark, sources, rerun_settings)
    )
    check_df = jobs.validate_wave(spark, sources, replace(settings, run_id="third"))
    assert row_multiset(
        check_df.select("subscriber_id_check", "mig_status_flg_check")
    ) == row_multiset([("a", "X")])
    assert row_multiset(
        reports.reconcile_detail(spark, sources, settings)
    ) == row_multiset([("a", 2, 12, 2, 1)])


AMBIGUITIES = {
    "catalogue": ("stage", ("product_specs", "SUBI000", "Internet")),
    "address": (
        "stage",
        ("product_attrs", "Pa", "installation_address", "at-a", "installed"),
    ),
    "snapshot": ("validate", ("product_roles", "Pa", "customer", "other", "N")),
    "progress": ("confirm", ("product_roles", "Pa", "customer", "other", "N")),
}


@pytest.mark.parametrize("kind", AMBIGUITIES)
def test_aborted_stage_commits_nothing(spark, settings, tmp_path, kind):
    stage, row = AMBIGUITIES[kind]
    sources = (
        Estate().subscriber("a").listed("a").progress("a").add(*row).write(tmp_path)
    )
    migration = Migration(
        spark, sources, replace(settings, options=Options(abort_on_ambiguity=True))
    )
    with pytest.raises(AmbiguousMatchError, match=kind):
        getattr(migration, stage)()
    assert count_commits(settings) == 0


@pytest.mark.parametrize("kind", AMBIGUITIES)
def test_aborted_wave_commits_no_stages(spark, settings, tmp_path, kind):
    row = (
        ("progress", "a", *"NNNN", None) if kind == "progress" else AMBIGUITIES[kind][1]
    )
    sources = Estate().subscriber("a").progress("a").add(*row).write(tmp_path)
    strict_settings = replace(settings, options=Options(abort_on_ambiguity=True))
    migration = Migration(spark, sources, strict_settings)
    with pytest.raises(AmbiguousMatchError, match=kind):
        migration.run()
    assert count_commits(settings) == 0
    assert (
        not migration.finished("select") and migration.store.read("whitelist").isEmpty()
    )


def test_wave_with_abort_on_ambiguity_uses_single_commit(spark, sources, settings):
    strict_settings = replace(settings, options=Options(abort_on_ambiguity=True))
    for _ in range(2):
        assert row_multiset(
            jobs.migrate_wave(spark, sources, strict_settings)
        ) == row_multiset(
            [("a", True, 1, 6, 1, 0, False, 1), ("b", True, 1, 6, 1, 1, False, 0)]
        )
    assert count_commits(settings) == 1


def test_abort_error_reports_ambiguous_match_count(spark, tmp_path):
    builder = Estate()
    for name in "abcdefg":
        builder.subscriber(name).listed(name).attribute(
            f"P{name}", "installation_address", "x"
        )
    strict_settings = Settings(options=Options(abort_on_ambiguity=True))
    with pytest.raises(
        AmbiguousMatchError, match="^7 ambiguous .* ambiguous_matches lists"
    ):
        jobs.stage_service_points(spark, builder.write(tmp_path), strict_settings)


def test_picks_up_names_and_acks_that_arrive_between_calls(spark, settings, tmp_path):
    builder = Estate().subscriber("a", customer="c").listed("a").progress("a")
    migration = Migration(spark, builder.write(tmp_path), settings)
    migration.confirm()
    assert row_multiset(
        jobs.follow_up_wave(spark, str(tmp_path), settings)
    ) == row_multiset([(0,) * 7])

    builder.ack("a").write(tmp_path)
    migration.confirm()
    assert row_multiset(migration.store.read("progress")) == row_multiset(
        [("a", *"YNNN", "c")]
    )
    builder.names("c", first=None).ack("c", "customers").write(tmp_path)
    assert row_multiset(
        jobs.follow_up_wave(spark, str(tmp_path), settings)
    ) == row_multiset([(1, 1, 0, 1, 0, 0, 1)])


def test_each_reset_truncates_tables_and_marks_their_stages_unfinished(
    spark, sources, settings
):
    migration = Migration(spark, sources, settings)
    migration.select()
    migration.stage()
    jobs.reset_tables(spark, sources, settings, ["services"])
    row_counts = row_multiset(
        jobs.reset_tables(spark, sources, settings, ["whitelist", "errors"])
    )
    assert row_counts.keys() >= {
        ("services", 0, 0),
        ("whitelist", 3, 0),
        ("service_attrs", 12, 12),
    }
    finished = [
        migration.finished(step)
        for step in ("select", "stage services", "stage customers")
    ]
    assert finished == [False, False, True]


def test_restage_creates_no_earlier_wave_and_duplicates_only_retained_rows(
    spark, sources, settings
):
    jobs.stage_wave(spark, sources, settings)
    row_counts = {
        "services": 1,
        "service_attrs": 6,
        "service_points": 1,
        "customers": 2,
    }
    expected = [(table, WAVE, count) for table, count in row_counts.items()]
    assert row_multiset(
        jobs.reset_and_restage(spark, sources, settings)
    ) == row_multiset(expected)


def test_selection_rewrites_only_changed_wave_partitions(spark, settings, tmp_path):
    builder = (
        Estate().subscriber("a").listed("old", wave=1).listed("a", wave=2).ack("a")
    )
    migration = Migration(spark, builder.write(tmp_path), settings)
    migration.select()
    migration.confirm()
    original_dirs = migration.store.folders("whitelist", 1)
    migration.for_wave(WAVE + 1).select()
    assert migration.store.folders("whitelist", 1) == original_dirs
    assert row_multiset(
        migration.store.read("whitelist").select("mig_load_num", "mig_status_flg")
    ) == row_multiset([(1, "Y"), (2, "N"), (WAVE, "N"), (WAVE + 1, "N")])


def test_unreferenced_duplicates_do_not_abort(spark, settings, tmp_path):
    builder = Estate().subscriber("a").listed("a").subscriber("unlisted")
    sources = builder.attribute("Punlisted", "installation_address", "x").write(
        tmp_path
    )
    strict_settings = replace(settings, options=Options(abort_on_ambiguity=True))
    assert jobs.stage_wave(spark, sources, strict_settings).count() == len(TARGETS)


def test_empty_input_produces_empty_tables(spark, settings, tmp_path):
    sources = Estate().write(tmp_path)
    assert jobs.migrate_wave(spark, sources, settings).count() == 0
    assert not any(read_wave_tables(Migration(spark, sources, settings)).values())


def test_replay_resumes_after_last_completed_wave(spark, sources, settings):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="outage"):
        fail_writes_to(patch, "replay_summary", wave=WAVE)
        jobs.replay_waves(spark, sources, settings, first_wave=WAVE - 1)
    commits_before = count_commits(settings)
    summary_df = jobs.replay_waves(spark, sources, settings, first_wave=WAVE - 1)
    assert count_commits(settings) == commits_before + 1
    assert row_multiset(summary_df) == row_multiset(
        [(WAVE - 1, 2, 2, 2, 0, 0), (WAVE, 2, 2, 2, 1, 0)]
    )


def test_withdraw_wave_updates_both_tables_atomically(spark, settings, tmp_path):
    builder = Estate().listed("a").listed("a", wave=WAVE - 1).progress("a", "YYNN")
    builder.ack("a").ack("a", "service_attrs").ack("a", "service_attrs", wave=WAVE - 1)
    sources = builder.write(tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="outage"):
        fail_writes_to(patch, "whitelist")
        jobs.withdraw_wave(spark, sources, settings)
    assert count_commits(settings) == 0

    for _ in range(2):
        assert row_multiset(
            jobs.withdraw_wave(spark, sources, settings)
        ) == row_multiset([("a", *"NYNN", None)])
    whitelist_df = Migration(spark, sources, settings).store.read("whitelist")
    assert row_multiset(
        whitelist_df.select("mig_load_num", "mig_status_flg")
    ) == row_multiset([(WAVE, "N"), (WAVE - 1, "Y")])


def test_catch_up_acks_is_idempotent(spark, settings, tmp_path):
    sources = Estate().progress("a").ack("a", wave=2).ack("a", wave=3).write(tmp_path)
    assert row_multiset(jobs.catch_up_acks(spark, sources, settings)) == row_multiset(
        [("a", "service_flg", 2)]
    )
    assert row_multiset(jobs.catch_up_acks(spark, sources, settings)) == row_multiset(
        []
    )
    assert row_multiset(
        Migration(spark, sources, settings).store.read("progress")
    ) == row_multiset([("a", *"YNNN", None)])


def test_upsert_customer_names_is_idempotent(spark, settings, tmp_path):
    builder = (
        Estate()
        .names("c", "Old", repo="local")
        .names("c", "Older", wave=1, repo="local")
    )
    sources = builder.names("c", "New").names("d").write(tmp_path)
    for action in ("inserted", "updated"):
        result_df = jobs.upsert_customer_names(spark, sources, settings)
        assert row_multiset(
            result_df.select("customer_id", "first_name", "action")
        ) == row_multiset(
            [("c", "Older", "kept"), ("c", "New", "updated"), ("d", "Ada", action)]
        )
    assert Migration(spark, sources, settings).store.read("customer_names").count() == 3


def test_rejected_records_are_restaged_once_and_original_rows_are_retained(
    spark, settings, tmp_path
):
    builder = (
        Estate()
        .subscriber("a")
        .listed("a")
        .ack("a", flag="E")
        .ack("a", "service_attrs", "E")
    )
    sources = builder.ack("a", "service_attrs").write(tmp_path)
    for _ in range(2):
        restaged_df = jobs.restage_rejected(spark, sources, settings)
        assert row_multiset(restaged_df) == row_multiset(
            [("services", "a", 1, 1, WAVE + 1)]
        )
    store = Migration(spark, sources, settings).store
    assert row_multiset(store.read("services").select("mig_load_num")) == row_multiset(
        [(WAVE,), (WAVE + 1,)]
    )
    assert store.read("service_attrs", WAVE + 1).count() == 0


def run_job_and_read_table(job, spark, builder, settings, table):
    """Run a job, then read the table through a new Migration, as another process would."""
    sources = builder.write(Path(settings.store_dir).with_name("sources"))
    job(spark, sources, settings)
    return Migration(spark, sources, settings).store.read(table)


def test_dedupe_progress_preserves_all_confirmations(spark, settings):
    builder = (
        Estate().progress("a", "YNNN", "c").progress("a", "NNYN").progress(None, "YYYY")
    )
    builder.progress("b", customer="c").progress("b", customer="d")
    progress_df = run_job_and_read_table(
        jobs.dedupe_progress, spark, builder, settings, "progress"
    )
    assert row_multiset(progress_df) == row_multiset(
        [("a", *"YNYN", "c"), ("b", *"NNNN", None)]
    )


def test_compact_whitelist_prefers_selected_row_then_latest(spark, settings):
    later = DAY.replace(hour=1)
    builder = Estate().listed("a").listed("a", "N", created=later).listed(None)
    builder.listed("a", "N", 1).listed("a", "N", 1, later).listed("a", "N", 1, None)
    whitelist_df = run_job_and_read_table(
        jobs.compact_whitelist, spark, builder, settings, "whitelist"
    )
    assert row_multiset(whitelist_df.drop("order_id", "sub_type")) == row_multiset(
        [("a", "Y", WAVE, DAY), ("a", "N", 1, later)]
    )


def test_refresh_persists_customers_and_preserves_progress_flags(spark, settings):
    builder = Estate().subscriber("a").subscriber("two").listed("a").listed("two")
    builder.add("product_roles", "Ptwo", "customer", "second", "N")
    for name in ("a", "two", "gone"):
        builder.progress(name, "YNNY", "old")
    progress_df = run_job_and_read_table(
        jobs.refresh_progress_customers, spark, builder, settings, "progress"
    )
    customers = {"a": "Ca", "two": "old", "gone": None}
    assert row_multiset(progress_df) == row_multiset(
        (name, *"YNNY", customer) for name, customer in customers.items()
    )


def test_quarantine_persists_flags_and_errors_for_current_wave_only(spark, settings):
    builder = Estate().subscriber("good").subscriber("bad", address="")
    builder.listed("good").listed("bad").listed("bad", wave=1)
    whitelist_df = run_job_and_read_table(
        jobs.quarantine_errors, spark, builder, settings, "whitelist"
    )
    assert row_multiset(
        whitelist_df.select("subscriber_id", "mig_load_num", "mig_status_flg")
    ) == row_multiset([("good", WAVE, "Y"), ("bad", WAVE, "N"), ("bad", 1, "Y")])
    errors_df = TableStore(spark, settings.store_dir).read("errors")
    assert row_multiset(
        errors_df.select("subscriber_id", "table_name")
    ) == row_multiset([("bad", "service_points")])
