"""Verify that each job with reference SQL returns exactly the same result as that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.estate import Estate, build_dirty_source_data
from tests.support import assert_same_table, run_sql
from wavelift.cli import BATCH_JOBS
from wavelift.sqltext import render_statement, find_statement_files

JOBS_WITH_SQL = sorted(BATCH_JOBS.keys() & find_statement_files().keys())
# Checked in test_estimates.py, test_ingest.py and test_recovery.py instead.
JOBS_WITHOUT_SQL = {
    "approx_ack_latency",
    "approx_attribute_cardinality",
    "approx_heavy_keys",
    "audit_sample",
    "infer_account_type",
    "load_names_extract",
    "match_duplicate_customers",
    "predict_load_rejection",
    "reset_and_restage",
    "reset_tables",
}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    dirty_data_dir = tmp_path_factory.mktemp("messy")
    build_dirty_source_data(seed=1).write(dirty_data_dir)
    return {"generated": data_dir / "sf0.001", "messy": dirty_data_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently as small inputs leave most cores idle."""
    cases = [
        (item.callspec.params["job"], item.callspec.params["inputs"])
        for item in request.session.items
        if getattr(item, "function", None) is test_job_matches_its_statement
    ]

    def run_job(job, inputs):
        job_kwargs = {"output_schema": inputs} if job == "migrate_in_catalog" else {}
        return BATCH_JOBS[job](spark, str(folders[inputs]), **job_kwargs).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["generated", "messy"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_its_statement(results, folders, job, inputs):
    expected = run_sql(folders[inputs], render_statement(job))
    assert_same_table(results[job, inputs].result(), expected)
    assert inputs != "messy" or expected.num_rows > 0


@pytest.mark.parametrize(
    "job, lines", [("ingest_sources", 60), ("orphan_references", 8)]
)
def test_reports_include_rows_for_empty_tables(spark, tmp_path, job, lines):
    actual = BATCH_JOBS[job](spark, Estate().write(tmp_path)).toArrow()
    assert actual.num_rows == lines
    assert_same_table(actual, run_sql(tmp_path, render_statement(job)))


def test_all_batch_jobs_are_covered():
    assert BATCH_JOBS.keys() - set(JOBS_WITH_SQL) == JOBS_WITHOUT_SQL
