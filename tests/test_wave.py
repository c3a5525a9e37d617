"""End-to-end wave tests with one edge case per subscriber and manually derived expected results."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.estate import ABSENT, WAVE, Estate
from tests.support import row_multiset
from wavelift import Migration, Settings
from wavelift.schemas import SUBSCRIBER_TARGETS, WAVE_TABLE_SCHEMAS

CLEAN_COUNTS = (1, 6, 1)
ZERO_COUNTS = (0, 0, 0)

# Subscriber ID -> (builder overrides, whitelist flag, staged row counts, whitelist_check flag).
CASES = {
    "clean": ({}, "Y", CLEAN_COUNTS, "Y"),
    "suspended": ({"status": "suspended"}, "Y", CLEAN_COUNTS, "Y"),
    "inactive": ({"status": "inactive"}, None, ZERO_COUNTS, None),
    "no_status": ({"status": ""}, None, ZERO_COUNTS, None),
    "pending": ({"status": "pending"}, "Y", (1, 0, 1), "Y"),
    "miscased": ({"status": "Inactive"}, "Y", (1, 0, 1), "Y"),
    "voice": ({"code": "SUBV000"}, None, ZERO_COUNTS, None),
    "provisioned": ({}, None, ZERO_COUNTS, None),
    "open_item": ({"open_item": "open"}, None, ZERO_COUNTS, None),
    "open_header": ({"open_header": "open"}, "N", ZERO_COUNTS, "N"),
    "unknown_order_status": (
        {"open_item": None, "open_header": None},
        "Y",
        CLEAN_COUNTS,
        "Y",
    ),
    "cancelled_order": (
        {"open_item": "cancelled", "open_header": "cancelled"},
        "Y",
        CLEAN_COUNTS,
        "Y",
    ),
    "item_without_header": (
        {"open_item": "open", "open_header": ABSENT},
        "Y",
        CLEAN_COUNTS,
        "Y",
    ),
    "two_lines": ({}, "N", ZERO_COUNTS, "N"),
    "fibre": ({"tariff": "FTTH100"}, "Y", (1, 0, 1), "Y"),
    "suspended_access": ({"access_status": "suspended"}, "Y", (1, 0, 1), "Y"),
    "empty_address": ({"address": ""}, "Y", CLEAN_COUNTS, "Y"),
    "no_address": ({"address": ABSENT}, "Y", CLEAN_COUNTS, "Y"),
    "two_addresses": ({}, "Y", CLEAN_COUNTS, "Y"),
    "added_twice": ({}, "Y", (1, 6, 2), "X"),
    "never_added": ({"action": "modify"}, "Y", (1, 6, 0), "Y"),
    "doubled_role": ({}, "Y", (2, 12, 2), "X"),
    "payer_only": ({"role": "payer"}, "Y", ZERO_COUNTS, "Y"),
    "no_party": ({"customer": None}, "Y", CLEAN_COUNTS, "Y"),
    "second_product": ({}, "Y", (2, 6, 1), "X"),
    "doubled_name": ({}, "Y", CLEAN_COUNTS, "X"),
    "firm_without_name": ({"customer": "nameless"}, "Y", CLEAN_COUNTS, "Y"),
    "firm_without_contact": ({"customer": "faceless"}, "Y", CLEAN_COUNTS, "Y"),
    "person_without_names": ({"customer": "anonymous"}, "Y", CLEAN_COUNTS, "Y"),
    "already_moved": ({}, "N", ZERO_COUNTS, "N"),
    "leftover": ({"open_header": "open"}, "N", CLEAN_COUNTS, "N"),
    "rejected": ({}, "Y", CLEAN_COUNTS, "Y"),
    "sibling": ({"customer": "Cclean", "open_header": "open"}, "N", ZERO_COUNTS, "N"),
}


def build_source_data() -> Estate:
    builder = Estate()
    for name, (overrides, *_) in CASES.items():
        builder.subscriber(name, **overrides)
    builder.attribute("Pprovisioned", "oss_provisioning", None)
    builder.product("second", "Atwo_lines", status="inactive")
    builder.attribute("second", "mmo_profile", "DSLV50")
    builder.attribute("Ptwo_addresses", "installation_address", "elsewhere")
    builder.add(
        "order_items",
        "again",
        "Oadded_twice",
        "Padded_twice",
        "add",
        None,
        "fulfilment",
    )
    builder.add(
        "product_roles", "Pdoubled_role", "customer", "Cdoubled_role", "NCdoubled_role"
    )
    builder.product("voice", None, "SUBV000").attribute(
        "voice", "subscriber_id", "second_product"
    )
    builder.add(
        "product_roles", "voice", "customer", "Csecond_product", "NCsecond_product"
    )
    builder.names("Cdoubled_name")
    builder.customer("nameless", "B2B_SME", kind="Business", full=None)
    builder.customer("faceless", "B2B_SME", kind="Business", first=None)
    builder.customer("anonymous", first="", family=None)
    builder.progress("already_moved", "NNYN").listed("already_moved", wave=WAVE - 1)
    builder.listed("leftover", wave=WAVE - 1).listed("clean")
    builder.captured_order(None, "nobody's", "open", "open")
    builder.ack("clean").ack("clean", "service_points").ack("Cclean", "customers")
    builder.ack("clean", "service_attrs", attr="Medium").ack(
        "clean", "service_attrs", "E"
    )
    builder.ack("rejected", flag="E").ack("rejected", wave=WAVE - 1).ack(
        "rejected", flag="s"
    )
    return builder.ack("suspended").ack("Csuspended", "customers")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Run the wave and return each output table as a list of rows."""
    base_dir = tmp_path_factory.mktemp("wave")
    sources = build_source_data().write(base_dir / "sources")
    migration = Migration(
        spark, sources, Settings(wave=WAVE, store_dir=str(base_dir / "store"))
    )
    migration.run()
    return {
        name: migration.store.read(name).collect()
        for name in [*WAVE_TABLE_SCHEMAS, "ambiguous_matches"]
    }


@pytest.mark.parametrize("subscriber", CASES)
def test_subscriber_has_expected_flags_and_staged_counts(tables, subscriber):
    _, expected_flag, expected_counts, expected_check_flag = CASES[subscriber]
    run_time = Settings().run_time
    flags = [
        r.mig_status_flg
        for r in tables["whitelist"]
        if (r[0], r.created) == (subscriber, run_time)
    ]
    check_flags = [
        r[3]
        for r in tables["whitelist_check"]
        if (r[0], r[5]) == (subscriber, run_time)
    ]
    counts = [
        Counter(row.service_instance_id for row in tables[name])
        for name in SUBSCRIBER_TARGETS
    ]
    assert flags == ([expected_flag] if expected_flag else [])
    assert tuple(count[subscriber] for count in counts) == expected_counts
    assert check_flags == ([expected_check_flag] if expected_check_flag else [])


def test_existing_whitelist_rows_are_deactivated_only_if_same_wave_or_already_migrated(
    tables,
):
    existing_rows = [
        (r[0], r.mig_status_flg)
        for r in tables["whitelist"]
        if r.created != Settings().run_time
    ]
    assert row_multiset(existing_rows) == row_multiset(
        [("clean", "N"), ("already_moved", "N"), ("leftover", "Y")]
    )


def test_suspended_subscriber_has_expected_target_records(tables):
    def get_subscriber_rows(table):
        return row_multiset(
            row for row in tables[table] if {"suspended", "Csuspended"} & set(row)
        )

    assert get_subscriber_rows("services") == row_multiset(
        [
            (
                "INTERNET_CHANNEL",
                "suspended",
                "active",
                "Csuspended",
                "SUBI000",
                "Internet",
                WAVE,
            )
        ]
    )
    assert get_subscriber_rows("service_attrs") == row_multiset(
        ("suspended", name, value, WAVE)
        for name, value in [
            ("Medium", "Metallic"),
            ("Service Provider", "TMCZ"),
            ("Channel Owner", "CETIN"),
            ("Technology Type", "VDSL"),
            ("Service Model", "WS - MMO"),
            ("Class of Service", "DSLV50"),
        ]
    )
    point_id = "CZ-at-suspended"
    assert get_subscriber_rows("service_points") == row_multiset(
        [("suspended", point_id, "Rented Metallic", point_id, WAVE)]
    )
    assert get_subscriber_rows("customers") == row_multiset(
        [("Csuspended", "NCsuspended", "Residential", WAVE)]
    )


def test_empty_address_yields_prefix_and_missing_or_ambiguous_address_yields_null(
    tables,
):
    point_ids = {
        row.service_instance_id: row.service_point_id
        for row in tables["service_points"]
    }
    subscribers = ("empty_address", "no_address", "two_addresses")
    assert [point_ids[name] for name in subscribers] == ["CZ-", None, None]


def test_customers_are_staged_in_any_role_but_only_for_added_products(tables):
    staged_ids = {row.customer_id for row in tables["customers"]}
    assert "Cpayer_only" in staged_ids
    assert "Cnever_added" not in staged_ids


def test_validation_errors_are_logged(tables):
    assert row_multiset(row[:3] for row in tables["errors"]) == row_multiset(
        [
            ("no_party", "services", "customer_id, "),
            ("empty_address", "service_points", "service_point_id, access_number, "),
            ("no_address", "service_points", "service_point_id, access_number, "),
            ("two_addresses", "service_points", "service_point_id, access_number, "),
            ("firm_without_name", "customer_names", "NAME, "),
            ("firm_without_contact", "customer_names", None),
            ("person_without_names", "customer_names", "FIRST_NAME, FAMILY_NAME, "),
        ]
    )


def test_ambiguous_matches_are_logged(tables):
    assert row_multiset(row[:3] for row in tables["ambiguous_matches"]) == row_multiset(
        [
            ("address", "Ptwo_addresses", 2),
            ("progress", "clean", 2),
            ("progress", "leftover", 2),
        ]
    )


def test_progress_has_expected_flags_and_customer_ids(tables):
    def get_progress(subscriber):
        return [
            ("".join(r[1:5]), r.customer_id)
            for r in tables["progress"]
            if r[0] == subscriber
        ]

    assert get_progress("clean") == [("YYYY", "Cclean")] * 2
    assert get_progress("sibling") == [("NNNY", "Cclean")]
    assert get_progress("suspended") == [("YNNN", None)]
    assert get_progress("rejected") == [("NNNN", "Crejected")]
    assert get_progress("already_moved") == [("NNYN", "Calready_moved")]
    assert get_progress("inactive") == []
