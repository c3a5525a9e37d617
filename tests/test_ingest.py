from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.estate import DAY, WAVE, Estate
from tests.support import arrow_table, row_multiset, get_final_plan, create_df
from wavelift import ExternalTable, SchemaError, Settings, jobs, reports
from wavelift.schemas import ACKS_SCHEMA, INPUT_SCHEMAS, NAMES_SCHEMA
from wavelift.sources.extract import write_extract
from wavelift.sources.inputs import Sources
from wavelift.sources.store import TableStore


def test_cleaned_output_is_a_valid_input_directory(spark, tmp_path):
    builder = (
        Estate()
        .subscriber("a", address="", status=" ")
        .listed("a")
        .names("", repo="local")
    )
    raw_dir = builder.write(tmp_path / "raw")
    cleaned_dir = str(tmp_path / "cleaned")
    counts = row_multiset(jobs.ingest_sources(spark, raw_dir, cleaned_dir=cleaned_dir))
    assert ("product_attrs", "val", 4, 1, 1) in counts
    assert ("progress", "customer_id", 0, 0, 0) in counts
    assert len(counts) == sum(map(len, INPUT_SCHEMAS.values()))

    cleaned_sources = Sources(spark, cleaned_dir)
    for table in INPUT_SCHEMAS:
        cleaned_sources.verify(table)
        assert row_multiset(cleaned_sources.raw(table)) == row_multiset(
            Sources(spark, raw_dir).table(table)
        )
    assert "PartitionFilters: [isnotnull(repo" in get_final_plan(
        cleaned_sources.products()
    )


def test_ingest_writes_to_store_and_overwrites_on_rerun(spark, tmp_path):
    settings = Settings(store_dir=str(tmp_path / "store"))
    for name in ("first", "second"):
        jobs.ingest_sources(
            spark, Estate().listed(name).write(tmp_path / name), settings
        )
    cleaned_dir = tmp_path / "store" / "sources"
    assert pq.read_table(cleaned_dir / "whitelist.parquet")[
        "subscriber_id"
    ].to_pylist() == ["second"]
    with pytest.raises(ValueError, match="never replaced"):
        jobs.ingest_sources(spark, str(cleaned_dir), settings)


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"integration_id": ["c"]}, "accounts: accnt_type_cd is missing"),
        (
            {"integration_id": [1], "accnt_type_cd": ["B2B"]},
            "integration_id is bigint, not string",
        ),
    ],
)
def test_ingest_rejects_invalid_schema_before_writing(
    spark, tmp_path, columns, complaint
):
    source_dir = Estate().write(tmp_path / "raw")
    pq.write_table(pa.table(columns), Path(source_dir) / "accounts.parquet")
    with pytest.raises(SchemaError, match=complaint):
        jobs.ingest_sources(spark, source_dir, cleaned_dir=str(tmp_path / "cleaned"))
    assert not (tmp_path / "cleaned").exists()


def name_row(customer_id, name, wave=WAVE, created=DAY):
    return (customer_id, "Ada", None, "Business", "007", "Y", wave, created, name)


def test_extract_round_trips_arbitrary_strings(spark, tmp_path):
    # Synthetic names covering edge cases that a naive CSV reader or writer would corrupt.
    names = [
        "a,b",
        '"q"',
        'say "x", ok',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "\n",
    ]
    names += [
        " pad ",
        " ",
        "\t",
        "é",
        "🛠",
        "#c",
        "null",
        '""',
        '"',
        "﻿mark",
        "x" * 50_000,
    ]
    rows = [name_row(name, name) for name in names]
    rows += [
        name_row("exact", "n", created=datetime(2024, 3, 10, 2, 30, 0, 123_456))
    ] * 2
    rows += [name_row("undated", None, created=None)]
    invalid_rows = {
        name_row(None, "n"): "no_customer",
        name_row("c", "n", None): "no_wave",
    }
    invalid_rows[(None,) * len(NAMES_SCHEMA)] = "no_customer"
    extract_dir = str(tmp_path / "extract")
    write_extract(
        create_df(spark, NAMES_SCHEMA, *rows, *invalid_rows, name_row("emptied", "")),
        extract_dir,
    )

    loaded = [(*row, "loaded") for row in [*rows, name_row("emptied", None)]]
    rejected = [(*row, verdict) for row, verdict in invalid_rows.items()]
    assert row_multiset(jobs.load_names_extract(spark, extract_dir)) == row_multiset(
        loaded + rejected
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path, ending):
    # Deliberately malformed lines: one has a non-numeric wave, the other too few fields.
    malformed_lines = ["d,A,B,Business,1,Y,five,2024-03-04T00:00:00,N", "e,A"]
    lines = [
        ",".join(NAMES_SCHEMA.names),
        "c,A,B,Business,1,Y,5,2024-03-04T00:00:00,N",
        *malformed_lines,
    ]
    (tmp_path / "names.csv").write_bytes((ending.join(lines) + ending).encode())
    settings = Settings(store_dir=str(tmp_path / "store"))
    jobs.load_names_extract(spark, str(tmp_path / "names.csv"), settings)
    store = TableStore(spark, settings.store_dir)
    assert row_multiset(store.read("extracted_names")) == row_multiset(
        [("c", "A", "B", "Business", "1", "Y", 5, DAY, "N")]
    )
    quarantined = row_multiset(
        store.read("quarantined_names").select("verdict", "raw_line")
    )
    assert {(verdict, line.strip()) for verdict, line in quarantined} == {
        ("unreadable", line) for line in malformed_lines
    }


ACK_ROWS = [
    ("a", "services", None, WAVE, "S", DAY),
    ("a", "services", None, WAVE, "S", None),
    ("b", "services", None, WAVE, "E", DAY),
    ("c", "services", None, WAVE - 1, "S", DAY),
    ("", "services", None, WAVE, "S", DAY),
]


def test_reads_acks_from_multiple_tables_and_formats(spark, tmp_path):
    pq.write_table(arrow_table(ACKS_SCHEMA, ACK_ROWS), tmp_path / "services.parquet")
    customer_ack = {"cust": "k", "mig_load_num": WAVE, "mig_status_flg": "S"}
    (tmp_path / "customers.json").write_text(json.dumps(customer_ack))
    tables = (
        ExternalTable("parquet", str(tmp_path / "services.parquet")),
        ExternalTable(
            "json",
            str(tmp_path / "customers.json"),
            columns={"record_id": "cust"},
            constants={"target_table": "customers", "attr_name": None},
        ),
    )
    store_dir = str(tmp_path / "store")
    for wave in (WAVE - 1, WAVE, WAVE):
        records = jobs.read_target_acks(
            spark, "unused", Settings(wave, store_dir=store_dir, ack_tables=tables)
        )
    assert row_multiset(records) == row_multiset(
        [("services", "a", 2, DAY, DAY), ("customers", "k", 1, None, None)]
    )
    assert TableStore(spark, store_dir).read("accepted_records").count() == 3


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, tmp_path):
    # Use Spark's bundled Derby as an embedded in-memory database, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:target;create=true"
    column_types = ", ".join(
        f"{name} VARCHAR(20)"
        for name in ("record_id", "target_table", "mig_status_flg")
    )
    df = create_df(spark, ACKS_SCHEMA, *ACK_ROWS).drop("attr_name").coalesce(1)
    df.write.option("createTableColumnTypes", column_types).jdbc(url, "answers")
    partition_options = dict(
        partitionColumn="mig_load_num",
        lowerBound="1",
        upperBound="7",
        numPartitions="3",
    )
    table = ExternalTable(
        "jdbc",
        "answers",
        {"url": url, **partition_options},
        constants={"attr_name": None},
    )

    accepted = Sources(spark, "unused", Settings(ack_tables=(table,))).acks(
        mig_load_num=WAVE, mig_status_flg="S"
    )
    assert row_multiset(accepted.select("record_id", "created")) == row_multiset(
        [("a", DAY), ("a", None), (None, DAY)]
    )
    plan = get_final_plan(accepted)
    assert "numPartitions=3" in plan
    assert "*EqualTo(mig_load_num,5)" in plan


def test_reads_remote_names_from_external_table(spark, tmp_path):
    source_dir = Estate().names("ignored").write(tmp_path)
    pq.write_table(
        arrow_table(NAMES_SCHEMA, [name_row("c", "")]), tmp_path / "remote.parquet"
    )
    settings = Settings(
        WAVE, remote_names=ExternalTable("parquet", str(tmp_path / "remote.parquet"))
    )
    assert row_multiset(
        jobs.sync_customer_names(spark, source_dir, settings)
    ) == row_multiset([name_row("c", None)])


def test_select_wave_reads_from_temp_views(spark):
    builder = Estate().subscriber("a").subscriber("b", open_item="open")
    inputs = {}
    for table, rows in builder.rows.items():
        reordered = create_df(spark, INPUT_SCHEMAS[table], *rows).select(
            INPUT_SCHEMAS[table].names[::-1]
        )
        reordered.createOrReplaceTempView(f"source_{table}")
        inputs[table] = [ExternalTable("table", f"source_{table}")]
    whitelist = jobs.select_wave(spark, "unused", Settings(inputs=inputs))
    assert row_multiset(
        whitelist.select("subscriber_id", "mig_status_flg")
    ) == row_multiset([("a", "Y")])


def test_jobs_raise_on_missing_column_or_table(spark, tmp_path):
    source_dir = Estate().progress("a").ack("a").write(tmp_path)
    misconfigured_table = ExternalTable(
        "parquet", f"{source_dir}/load_acks.parquet", columns={"record_id": "id"}
    )
    with pytest.raises(SchemaError, match="load_acks: id is missing"):
        jobs.confirm_wave(
            spark, source_dir, Settings(ack_tables=(misconfigured_table,))
        )

    assert reports.open_order_subscribers(spark, source_dir).isEmpty()
    pq.write_table(pa.table({"ident": ["H"]}), tmp_path / "order_headers.parquet")
    with pytest.raises(SchemaError, match="inter_status is missing"):
        reports.open_order_subscribers(spark, source_dir)
    with pytest.raises(SchemaError, match="can't read"):
        reports.dsl_profiles(spark, str(tmp_path / "nowhere"))
