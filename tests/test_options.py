"""Test each option against the default behaviour it overrides."""

from __future__ import annotations

import pytest

from tests.estate import ABSENT, WAVE, Estate
from tests.support import row_multiset, create_df
from wavelift import Migration, Options, Settings
from wavelift.jobs.preview import WavePreview
from wavelift.operators.quality import find_rule_violations
from wavelift.plans import validation


@pytest.fixture
def runs(spark, tmp_path):
    """Return a factory for a default and a custom migration with shared inputs and separate stores."""

    def create_migrations(builder: Estate, **overrides: bool) -> list[Migration]:
        source_dir = builder.write(tmp_path)
        option_sets = (Options(), Options(**overrides))
        return [
            Migration(spark, source_dir, Settings(WAVE, options=options))
            for options in option_sets
        ]

    return create_migrations


def column(df, name):
    return sorted(
        (value for (value,) in row_multiset(df.select(name)).elements()), key=str
    )


def test_register_once_and_ignore_customer_flag(runs):
    builder = Estate().subscriber("new").listed("new", "N", WAVE - 1).listed(None)
    builder.subscriber("locked").progress("locked", "NNNY")
    default, custom = runs(builder, register_once=True, ignore_customer_flag=True)
    for migration, expected_registered, expected_selected in [
        (default, [None, "locked", "new", "new"], ["new"]),
        (custom, ["locked", "new"], ["locked", "new"]),
    ]:
        migration.select()
        assert (
            column(migration.store.read("progress"), "subscriber_id")
            == expected_registered
        )
        selected = migration.store.read("whitelist").filter("mig_status_flg = 'Y'")
        assert column(selected, "subscriber_id") == expected_selected


def test_own_wave_only_and_strict_filters(runs):
    builder = Estate().subscriber("clean").subscriber("leftover")
    builder.subscriber("pending", status="pending")
    builder.subscriber("unfinished", order_status="in_progress")
    builder.listed("clean").listed("leftover", wave=WAVE - 1).listed("pending").listed(
        "unfinished"
    )
    default, custom = map(
        WavePreview, runs(builder, own_wave_only=True, strict_filters=True)
    )
    assert len(column(default.staged("service_points"), "service_instance_id")) == 4
    assert column(custom.staged("services"), "service_instance_id") == [
        "clean",
        "unfinished",
    ]
    assert column(custom.staged("service_points"), "service_instance_id") == ["clean"]


def test_sync_own_wave_names_prevents_duplicates_on_rerun(runs):
    builder = Estate().names("now").names("later", wave=WAVE + 1)
    default, custom = runs(builder, sync_own_wave_names=True)
    for migration, expected in [
        (default, ["later", "later", "now"]),
        (custom, ["now"]),
    ]:
        migration.validate()
        migration.renamed("again").validate()
        assert column(migration.store.read("customer_names"), "customer_id") == expected


@pytest.mark.parametrize(
    "options, labels",
    [
        (Options(), ["Technology Type, "]),
        (Options(check_tariff=True), ["Class of Service, ", "Technology Type, "]),
    ],
)
def test_check_tariff(spark, options, labels):
    names = ("Technology Type", "Class of Service", "Medium")
    df = create_df(
        spark, "name string, value string", *[(name, None) for name in names]
    )
    violations = find_rule_violations(
        df, validation.build_staging_rules(options)["service_attrs"], []
    )
    assert column(violations, "failed_columns") == labels


def test_service_rules_report_both_missing_status_and_customer(spark):
    df = create_df(spark, "status string, customer_id string", (None, None))
    violations = find_rule_violations(
        df, validation.build_staging_rules(Options())["services"], []
    )
    assert column(violations, "failed_columns") == ["status, customer_id, "]


def test_business_name_only(runs):
    builder = Estate().subscriber("firm", customer="C").listed("firm")
    builder.customer("C", "B2B", kind="Business", first=None)
    default, custom = map(WavePreview, runs(builder, business_name_only=True))
    assert column(default.errors(), "failed_columns") == [None]
    assert column(custom.errors(), "failed_columns") == []


def test_check_names_of_all_waves(runs):
    builder = Estate().subscriber("old", customer="C").listed("old", wave=WAVE - 1)
    default, custom = runs(
        builder.customer("C", first=None), check_names_of_all_waves=True
    )
    for migration, expected in [(default, []), (custom, ["old"])]:
        migration.for_wave(WAVE - 1).stage(["services"])
        migration.validate()
        assert column(migration.store.read("errors"), "subscriber_id") == expected


def test_crosswalk_live_products_and_reconcile_missing(runs):
    builder = (
        Estate()
        .subscriber("suspended", status="suspended")
        .subscriber("fibre", tariff="FTTH")
    )
    builder.listed("suspended").listed("fibre").listed("ghost").listed("excluded", "N")
    default, custom = map(
        WavePreview, runs(builder, crosswalk_live_products=True, reconcile_missing=True)
    )
    assert column(default.crosswalk(), "subscriber_id_surrogate") == ["fibre"]
    assert column(custom.crosswalk(), "subscriber_id_surrogate") == [
        "fibre",
        "suspended",
    ]
    assert row_multiset(default.miscounted()) == row_multiset([])
    assert row_multiset(custom.miscounted()) == row_multiset(
        [("fibre", 1, 0, 1, 1), ("ghost", 0, 0, 0, 0)]
    )


def test_quarantine_excludes_invalid_subscribers_from_current_wave_only(runs):
    builder = Estate().subscriber("fine").subscriber("faulty", address=ABSENT)
    builder.listed("fine").listed("faulty").listed("faulty", wave=WAVE - 1)
    _, migration = runs(builder, quarantine=True)
    migration.stage(["service_points"])
    migration.validate()
    store = migration.store
    whitelist = store.read("whitelist")
    assert row_multiset(
        whitelist.select("subscriber_id", "mig_status_flg", "mig_load_num")
    ) == row_multiset(
        [("fine", "Y", WAVE), ("faulty", "N", WAVE), ("faulty", "Y", WAVE - 1)]
    )
    whitelist_check = store.read("whitelist_check").select(
        "subscriber_id_check", "mig_status_flg_check"
    )
    assert row_multiset(whitelist_check) == row_multiset(
        [("fine", "Y"), ("faulty", "N")]
    )
