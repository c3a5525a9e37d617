from __future__ import annotations

import dataclasses
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.estate import Estate
from tests.support import row_multiset
from wavelift import Options, cli
from wavelift.sources.store import TableStore


@pytest.fixture
def sources(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    builder = (
        Estate()
        .subscriber("a")
        .listed("a", wave=2)
        .listed("a", wave=7)
        .ack("a", wave=7)
    )
    return builder.attribute("Pa", "installation_address", "second").write(
        tmp_path / "sources"
    )


def test_report_accepts_job_specific_arguments(sources, tmp_path):
    output_dir = str(tmp_path / "result")
    argv = ["stuck_subscribers", "--sources", sources, "--output", output_dir]
    assert cli.main([*argv, "--min-waves", "2"]) == 0
    assert row_multiset(pq.read_table(output_dir)) == row_multiset([("a", 2, 2, 7, 0)])


def test_mutating_job_requires_store_and_wave(sources, capsys):
    with pytest.raises(SystemExit):
        cli.main(["withdraw_wave", "--sources", sources])
    assert "--store, --wave" in capsys.readouterr().err


def test_aborted_job_returns_nonzero_exit_code(sources, tmp_path, capsys):
    argv = [
        "stage_service_points",
        "--sources",
        sources,
        "--store",
        str(tmp_path),
        "--wave",
        "7",
    ]
    assert cli.main([*argv, "--option", "abort_on_ambiguity"]) == 1
    assert "address 'Pa' (2)" in capsys.readouterr().err


def test_validates_input_schemas_before_running(sources, capsys):
    pq.write_table(pa.table({"ident": ["Pa"]}), Path(sources) / "products.parquet")
    assert cli.main(["dsl_profiles", "--sources", sources]) == 1
    assert "status is missing" in capsys.readouterr().err


def test_loads_external_tables_from_config_file(spark, sources, tmp_path):
    external_dir = Estate().ack("remote", wave=7).write(tmp_path / "target")
    config_path = tmp_path / "external.json"
    table_config = {
        "format": "parquet",
        "location": f"{external_dir}/load_acks.parquet",
    }
    config_path.write_text(json.dumps({"ack_tables": [table_config]}))
    argv = [
        "read_target_acks",
        "--sources",
        sources,
        "--store",
        str(tmp_path),
        "--wave",
        "7",
    ]
    assert cli.main([*argv, "--external", str(config_path)]) == 0
    accepted_df = TableStore(spark, str(tmp_path)).read("accepted_records", 7)
    assert accepted_df.first().record_id == "remote"


def test_streaming_job_processes_available_data_and_stops(spark, sources, tmp_path):
    feed_glob = f"{sources}/load_acks.parque[t]"
    store_dir = str(tmp_path / "store")
    argv = ["count_acks", "--sources", sources, "--store", store_dir, "--wave", "7"]
    assert (
        cli.main([*argv, "--load-acks-feed", feed_glob, "--state-partitions", "1"]) == 0
    )
    assert TableStore(spark, store_dir).read("ack_counts").first().accepted == 1


def test_readme_lists_every_job_and_option():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    options = [field.name for field in dataclasses.fields(Options)]
    names = [*cli.BATCH_JOBS, *[job.__name__ for job in cli.STREAMING_JOBS], *options]
    assert [name for name in names if f"`{name}`" not in readme] == []
