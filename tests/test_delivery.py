"""Test published outbox files by reading them without wavelift, as a downstream system would."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.estate import ABSENT, WAVE, Estate
from tests.support import row_multiset
from wavelift import Migration, Settings, jobs
from wavelift.sources.files import Folder
from wavelift.sources.handover import FolderPublisher

MANIFEST = [
    ("services", 1, 2, 1),
    ("service_attrs", 6, 12, 1),
    ("service_points", 1, 2, 1),
    ("customers", 1, 1, 1),
]


@pytest.fixture
def sources(tmp_path):
    builder = Estate().subscriber("good").subscriber("faulty", address=ABSENT)
    builder.subscriber("sibling", customer="Cgood", address=ABSENT)
    return (
        builder.listed("good")
        .listed("faulty")
        .listed("sibling")
        .write(tmp_path / "sources")
    )


@pytest.fixture
def settings(tmp_path):
    return Settings(WAVE, store_dir=str(tmp_path / "store"))


def read_parquet_rows(path: Path, *columns: str):
    return row_multiset(pq.read_table(path, columns=list(columns) or None))


def test_delivery_quarantines_failed_subscribers_and_overwrites_only_its_wave(
    spark, sources, settings, tmp_path
):
    outbox = tmp_path / "outbox"
    for run_settings in (Settings(WAVE - 1), settings, settings):
        manifest_df = jobs.deliver_wave(
            spark, sources, run_settings, outbox_dir=str(outbox)
        )
    assert (
        row_multiset(manifest_df)
        == read_parquet_rows(outbox / f"manifest/wave={WAVE}")
        == row_multiset(MANIFEST)
    )
    assert read_parquet_rows(
        outbox / "services", "service_instance_id", "mig_load_num"
    ) == row_multiset([("good", WAVE - 1), ("good", WAVE)])
    assert read_parquet_rows(
        outbox / f"held_customers/wave={WAVE}", "customer_id"
    ) == row_multiset([("Cfaulty",)])
    for table, delivered_count, held_count, _ in MANIFEST:
        assert (
            read_parquet_rows(outbox / f"{table}/wave={WAVE}").total()
            == delivered_count
        )
        assert (
            read_parquet_rows(outbox / f"held_{table}/wave={WAVE}").total()
            == held_count
        )


def test_reset_table_is_fully_restaged(spark, settings, tmp_path):
    builder = Estate().subscriber("a", status="suspended").listed("a")
    sources = builder.add("product_roles", "Pa", "customer", "Ca", "NCa").write(
        tmp_path
    )
    jobs.stage_wave(spark, sources, settings)
    jobs.reset_tables(spark, sources, settings, ["services"])
    row_counts = {
        "services": 2,
        "service_attrs": 12,
        "service_points": 2,
        "customers": 1,
    }
    expected = [(table, count, 0, 1) for table, count in row_counts.items()]
    assert row_multiset(jobs.deliver_wave(spark, sources, settings)) == row_multiset(
        expected
    )


def test_restaged_records_do_not_mark_next_wave_as_staged(spark, settings, tmp_path):
    builder = Estate().subscriber("again").listed("again").ack("again", flag="E")
    sources = (
        builder.subscriber("b")
        .subscriber("c")
        .progress("again", "NNNY")
        .write(tmp_path)
    )
    jobs.restage_rejected(spark, sources, settings)
    next_settings = replace(settings, wave=WAVE + 1)
    jobs.select_wave(spark, sources, next_settings)
    jobs.validate_wave(spark, sources, next_settings)
    assert row_multiset(
        jobs.deliver_wave(spark, sources, next_settings)
    ) == row_multiset(
        [
            ("services", 3, 0, 3),
            ("service_attrs", 12, 0, 2),
            ("service_points", 2, 0, 2),
            ("customers", 2, 0, 2),
        ]
    )


def test_releasing_corrected_records_is_idempotent_and_preserves_delivery(
    spark, settings, tmp_path
):
    builder = (
        Estate()
        .subscriber("good")
        .subscriber("fixed")
        .subscriber("faulty", address=ABSENT)
    )
    builder.names("Cfixed", first=None, repo="local")
    sources = builder.listed("good").listed("fixed").listed("faulty").write(tmp_path)
    outbox = Path(settings.store_dir) / "outbox"
    jobs.deliver_wave(spark, sources, settings)
    delivered_paths = sorted((outbox / "services").rglob("*"))
    for _ in range(2):
        result_df = jobs.release_held_records(spark, sources, settings)
        assert row_multiset(
            result_df.filter("table_name IN ('service_attrs', 'customers')")
        ) == row_multiset(
            [
                ("service_attrs", "fixed", 6, True),
                ("service_attrs", "faulty", 6, False),
                ("customers", "Cfixed", 1, True),
                ("customers", "Cfaulty", 1, False),
            ]
        )
    assert sorted((outbox / "services").rglob("*")) == delivered_paths
    assert read_parquet_rows(
        outbox / "supplement_services", "service_instance_id"
    ) == row_multiset([("fixed",)])
    assert read_parquet_rows(
        outbox / "held_services", "service_instance_id"
    ) == row_multiset([("faulty",)])
    assert ("services", 1, 1, 1) in read_parquet_rows(
        outbox / f"supplement_manifest/wave={WAVE}/number=1"
    )
    errors_df = Migration(spark, sources, settings).store.read("errors")
    assert row_multiset(errors_df.select("subscriber_id")) == row_multiset(
        [("faulty",)]
    )

    jobs.deliver_wave(spark, sources, settings)
    assert read_parquet_rows(
        outbox / "services", "service_instance_id"
    ) == row_multiset(zip(["good", "fixed"]))
    assert not list((outbox / "supplement_services").iterdir())


def test_export_is_globally_sorted_in_filename_order(spark, sources, tmp_path):
    outbox = tmp_path / "outbox"
    for lines_per_file in (100, 4):
        jobs.export_service_attrs(
            spark, sources, Settings(WAVE), str(outbox), lines_per_file
        )
    paths = sorted((outbox / "service_attr_lines").rglob("*.parquet"))
    tables = [pq.ParquetFile(path).read() for path in paths]
    assert [table.num_rows for table in tables] == [4, 4, 4, 4, 2]
    lines = [tuple(line.values()) for table in tables for line in table.to_pylist()]
    assert [line[0] for line in lines] == list(range(1, 19))
    assert [line[1:] for line in lines] == sorted(line[1:] for line in lines)


@pytest.mark.parametrize("renames", range(4))
def test_publisher_recovers_from_failure_between_renames(spark, tmp_path, renames):
    names = ["data", "manifest"]
    original_move = Folder.move
    allowed_moves = iter(range(renames))

    def publish(version: str) -> None:
        with FolderPublisher(spark, str(tmp_path)).replacing(names) as staging_dir:
            for name in names:
                staging_dir.create_text(f"{name}/version", version)

    def read_versions() -> list[str | None]:
        paths = [tmp_path / name / "version" for name in names]
        return [path.read_text() if path.exists() else None for path in paths]

    def move_or_fail(*args) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("made-up outage")
        original_move(*args)

    publish("old")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Folder, "move", move_or_fail)
        publish("new")
    data_version, manifest_version = read_versions()
    assert manifest_version in (None, data_version)
    FolderPublisher(spark, str(tmp_path))
    assert read_versions() == ["new", "new"]
    publish("newer")
    FolderPublisher(spark, str(tmp_path))
    assert read_versions() == ["newer", "newer"]
