"""Test each report on a small dataset against expected rows derived by hand from its purpose."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests.estate import ABSENT, DAY, WAVE, Estate
from tests.support import row_multiset
from wavelift import codes, reports

# Maps each report name to a function that builds the source data and returns the expected rows.
CASES: dict[str, Callable[[Estate], list[tuple]]] = {}
# Checked in test_estimates.py and test_plans.py instead.
TESTED_ELSEWHERE = {
    "approx_ack_latency",
    "approx_attribute_cardinality",
    "approx_heavy_keys",
    "audit_sample",
    "reconcile_detail",
    "staging_surplus",
}


def case(build: Callable[[Estate], list[tuple]]) -> None:
    CASES[build.__name__] = build


def add_whitelisted_subscriber(
    estate: Estate, name: str, **overrides: object
) -> Estate:
    return estate.subscriber(name, **overrides).listed(name)


@case
def account_type_conflicts(estate):
    estate.subscriber("agrees").subscriber("firm", customer="F").customer(
        "F", "B2B_SME"
    )
    estate.subscriber("untyped", customer="U").customer("U", "b2c").subscriber("silent")
    estate.rows["order_attrs"].pop()
    return [
        ("F", "Business", "Residential", 1),
        ("U", "unknown", "Residential", 1),
        ("Csilent", "Residential", "absent", 1),
    ]


@case
def ack_reconciliation(estate):
    add_whitelisted_subscriber(estate, "a").ack("a").ack("a", "service_attrs").ack(
        "a", "service_attrs", "E"
    )
    estate.ack("a", "service_points", "N").ack("stranger", flag="E").ack(
        "Ca", "customers", wave=1
    )
    return [
        ("services", "a", 1, 1, 0, "accepted"),
        ("service_attrs", "a", 6, 1, 1, "mixed"),
        ("service_points", "a", 1, 0, 0, "pending"),
        ("customers", "Ca", 1, 0, 0, "unanswered"),
        ("services", "stranger", 0, 0, 1, "unexpected"),
    ]


@case
def ambiguous_matches(estate):
    add_whitelisted_subscriber(estate, "a").attribute(
        "Pa", "installation_address", "x"
    ).progress("a").progress("a")
    add_whitelisted_subscriber(estate, "never added", action="modify").add(
        "product_specs", "SUBI000", "Again"
    )
    estate.attribute("Pnever added", "installation_address", "x")
    estate.add("product_roles", "Pa", "customer", "second", "N")
    staging_ambiguities = [("catalogue", "SUBI000", 2), ("address", "Pa", 2)]
    return [*staging_ambiguities, ("snapshot", "a", 2), ("progress", "a", 4)]


@case
def check_customer_names(estate):
    add_whitelisted_subscriber(estate, "fine").names("p", family=None).names(
        "f", kind="Business", full=""
    )
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "a", customer="p"), "b", customer="f"
    )
    return [
        ("a", "p", "Residential", "FAMILY_NAME, "),
        ("b", "f", "Business", "NAME, "),
    ]


@case
def crosswalk_gaps(estate):
    add_whitelisted_subscriber(estate, "fine").listed("ghost", "N", 2).listed(
        "ghost", wave=3
    ).listed(None)
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "addon", code="ADD000"),
        "paused",
        status="suspended",
    )
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "payer", role="payer"),
        "nobody",
        customer=None,
    )
    return [
        ("ghost", "no_product", 3),
        ("addon", "other_code", WAVE),
        ("paused", "not_active", WAVE),
        ("payer", "no_customer_role", WAVE),
        ("nobody", "null_party", WAVE),
    ]


@case
def customer_flag_lockouts(estate):
    for name in ("moved", "refused", "unsent"):
        estate.progress(name, customer="c")
    estate.ack("c", "customers").ack("moved").ack("refused", flag="E", wave=2).progress(
        "other"
    )
    return [("refused", "c", True), ("unsent", "c", False)]


@case
def customer_migration_status(estate):
    estate.progress("a", "NYYY", "done").ack("a").progress(
        "b", "NNNN", "waiting"
    ).progress("x")
    estate.progress("c", "YYYY", "split").progress("d", "NYNN", "split")
    return [
        ("done", 1, 1, 0, 0, "done"),
        ("waiting", 1, 0, 0, 1, "waiting"),
        ("split", 2, 1, 1, 0, "split"),
    ]


@case
def dsl_profiles(estate):
    estate.subscriber("a", tariff="DSLA08").attribute("La", "mmo_profile", "DSLA08")
    estate.subscriber("fibre", tariff="FTTH100").subscriber(
        "cut", access_status="suspended"
    )
    return [("a", "DSLA08", "ADSL")] * 2


@case
def dsl_profiles_any_depth(estate):
    estate.subscriber("a").product("Pa", "bundle").product("bundle", "top").product(
        "top", "Pa"
    )
    estate.attribute("top", "subscriber_id", "above").subscriber(
        "cut", access_status="pending"
    )
    return [("a", "La", "DSLV50", "VDSL", 2), ("above", "La", "DSLV50", "VDSL", 4)]


@case
def duplicate_keys(estate):
    estate.product("copy", None).product("copy", "").product("single", None)
    estate.add("products", "single", None, "ACC000", "active", "capture")
    estate.add("accounts", "c", "B2B").add("accounts", "c", "B2C").add(
        "accounts", "c", "B2C"
    )
    estate.add("accounts", None, "B2B").add("accounts", None, "B2B")
    return [("products", "installed", "copy", 2, 1), ("accounts", None, "c", 3, 2)]


@case
def eligibility_reasons(estate):
    estate.subscriber("eligible").subscriber("no_internet_product", code="SUBV000")
    estate.subscriber("inactive", status="inactive", open_item="open")
    estate.subscriber("provisioned").attribute("Pprovisioned", "oss_provisioning", None)
    estate.subscriber("open_item", open_item="open").subscriber(
        "open_header", open_header="open"
    )
    estate.subscriber("multi_dsl").attribute("Lmulti_dsl", "mmo_profile", "DSLA08")
    estate.subscriber("migrated").progress("migrated", "NNNY")
    names = ["eligible", "no_internet_product", "inactive", "provisioned", "open_item"]
    return [(name, name) for name in (*names, "open_header", "multi_dsl", "migrated")]


@case
def migration_groups(estate):
    estate.subscriber("a").subscriber("b").subscriber("c", customer="Cb").subscriber(
        "d"
    )
    estate.add("product_roles", "Pb", "payer", "Ca", "N")
    estate.add("product_roles", "Pd", "user", "Ca", "N")
    return [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


@case
def misspelt_codes(estate):
    # Intentionally misspelt. Notes are not tariff codes, and a trailing space does not affect a prefix match.
    estate.subscriber("a", status="Inactive", tariff="dslv50").subscriber(
        "b", tariff="DSLA08 "
    )
    estate.attribute("Pa", "note", "dsla is slow").customer(
        "c", " B2B_SME", kind="business"
    )
    estate.ack("a", flag="s").ack("b", flag="s").listed("a", "y ")
    return [
        ("products", "status", "Inactive", 1, "inactive"),
        ("product_attrs", "val", "dslv50", 1, "DSLV50"),
        ("accounts", "accnt_type_cd", " B2B_SME", 1, "B2B_SME"),
        ("customer_names", "account_type", "business", 1, "Business"),
        ("load_acks", "mig_status_flg", "s", 2, "S"),
        ("whitelist", "mig_status_flg", "y ", 1, "Y"),
    ]


@case
def multi_dsl_subscribers(estate):
    estate.subscriber("single").subscriber("copied").attribute(
        "Lcopied", "mmo_profile", "DSLV50"
    )
    estate.subscriber("two").product("L2", "Atwo").attribute(
        "L2", "mmo_profile", "DSLA08"
    )
    return [("copied", 2, 1), ("two", 2, 2)]


@case
def open_order_ageing(estate):
    estate.captured_order("a", "H1", None, "open").captured_order(
        "a", "H2", None, "open"
    )
    estate.captured_order("b", "H3", "open", "completed")
    for order, placed_at in (
        ("H4", DAY + timedelta(7)),
        ("H5", DAY - timedelta(77)),
        ("H6", None),
    ):
        estate.add("order_headers", order, None, None, "open", placed_at, "capture")
    return [
        ("open", "month", 2, 1),
        *[("open", age_bucket, 1, 0) for age_bucket in ("week", "older", "unknown")],
    ]


@case
def open_order_subscribers(estate):
    estate.captured_order("a", "H1", "open", "completed").captured_order(
        "b", "H2", None, "open"
    )
    estate.captured_order("c", "H3", "cancelled", None).captured_order(
        "d", "H4", "open", ABSENT
    )
    return [("a", True, False), ("b", False, True)]


@case
def orphan_references(estate):
    estate.product("p", None, "SUBI000").product("q", "gone").product("r", "gone", None)
    estate.attribute("p", "note", "x").add("product_attrs", "p", "note", "x", "capture")
    unused_foreign_keys = [
        "product_roles.prod_ident",
        "product_roles.ref_party_ident",
        "order_items.prod_ident",
    ]
    unused_foreign_keys += ["order_items.busn_inter_ident", "order_attrs.order_ident"]
    return [
        ("products.parent_ident", 3, 1, 2, 1),
        ("products.prod_num", 3, 1, 1, 1),
        ("product_attrs.prod_ident", 2, 0, 1, 1),
        *[(name, 0, 0, 0, 0) for name in unused_foreign_keys],
    ]


@case
def partial_attr_loads(estate):
    for name in codes.CHARACTERISTICS:
        estate.ack("whole", "service_attrs", attr=name).ack(
            "none", "service_attrs", "E", attr=name
        )
        estate.ack(
            "part", "service_attrs", "E" if name.startswith("C") else "S", attr=name
        )
    return [("part", WAVE, 4, "Channel Owner, Class of Service")]


@case
def plan_waves(estate):
    for name, customer in (
        ("a", "big"),
        ("b", "big"),
        ("c", "y"),
        ("d", "x"),
        ("moved", "x"),
    ):
        estate.subscriber(name, customer=customer)
    estate.progress("moved", "YNNN").subscriber("dead", status="inactive")
    return [("x", 1, 0, WAVE + 1), ("y", 1, 1, WAVE + 2), ("big", 2, 2, WAVE + 3)]


@case
def precheck_installed_base(estate):
    estate.subscriber("fine").subscriber("a", status=None, address="", tariff="FTTH100")
    estate.subscriber("b", address=ABSENT, customer=None)
    defects_by_subscriber = {"a": ["status", "address_placeholder", "Technology Type"]}
    defects_by_subscriber["b"] = ["address_missing", "customer_id"]
    return [
        (f"P{name}", name, defect)
        for name, defects in defects_by_subscriber.items()
        for defect in defects
    ]


@case
def product_attribute_record(estate):
    estate.product("p", None).product("bare", None).attribute(
        "ghost", "subscriber_id", "g"
    )
    for name, values in (
        ("subscriber_id", "aa"),
        ("installation_address", "xy"),
        ("note", "n"),
    ):
        for value in values:
            estate.attribute("p", name, value)
    estate.attribute("p", "oss_provisioning", None)
    return [("p", "a", None, None, True, 6, 2), ("bare", None, None, None, False, 0, 0)]


@case
def product_tree_roots(estate):
    estate.product("top", None).product("child", "top").product("lost", "gone").product(
        "o", "o"
    )
    return [
        ("top", "rooted", "top", 0),
        ("child", "rooted", "top", 1),
        ("lost", "orphaned", "lost", 0),
        ("o", "cyclic", None, None),
    ]


@case
def provisioning_gaps(estate):
    for name in ("both", "neither", "ledger", "tree"):
        estate.subscriber(name).progress(
            name, "YNNN" if name in ("both", "ledger") else "NYYY"
        )
    estate.attribute("Pboth", "oss_provisioning", "1").attribute(
        "Ptree", "oss_provisioning", "1"
    )
    return [("ledger", "not_provisioned"), ("tree", "not_recorded")]


@case
def reconcile_with_zeros(estate):
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "fine", status="suspended"),
        "fibre",
        tariff="FTTH100",
    )
    estate.listed("ghost").listed("excluded", "N")
    return [("fibre", 1, 0, 1, 1), ("ghost", 0, 0, 0, 0)]


@case
def repeated_loads(estate):
    estate.ack("a", wave=1).ack("a", wave=3).ack("a", wave=3).ack("a", flag="E", wave=4)
    estate.ack("b").ack("b").ack("b", "service_points", wave=1)
    return [("services", "a", 2, 1, 3)]


@case
def selection_drift(estate):
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "same"), "held", open_header="open"
    ).subscriber("new").listed("gone", "N")
    return [
        ("held", "selected", "excluded"),
        ("new", "absent", "selected"),
        ("gone", "excluded", "absent"),
    ]


@case
def shared_service_points(estate):
    for name, address in (
        ("a", "1"),
        ("b", "1"),
        ("own", "2"),
        ("blank", ""),
        ("void", ""),
    ):
        add_whitelisted_subscriber(estate, name, address=address)
    estate.product("Pa", None, "SUBI000").product("Pown", None, "SUBI000")
    return [("CZ-1", 2, 3, "a", "b")]


@case
def staged_integrity(estate):
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "fine"), "orphan", customer="unknown"
    )
    add_whitelisted_subscriber(estate, "twice").add("accounts", "Ctwice", "B2B_SME")
    estate.add("product_roles", "Pfine", "payer", "payer", "N").add(
        "accounts", "payer", "B2C"
    )
    return [
        ("service_without_customer", "unknown", "orphan"),
        ("customer_repeated", "Ctwice", None),
        ("customer_without_service", "payer", None),
        ("customer_without_name", "payer", None),
    ]


@case
def staging_gaps(estate):
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "fine"), "fibre", tariff="FTTH100"
    ).listed("ghost")
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "payer", role="payer"),
        "pending",
        status="pending",
        action="modify",
    )
    tables = ("services", "service_attrs", "service_points")
    return [
        ("fibre", "service_attrs", "no_dsl_line"),
        ("pending", "service_attrs", "no_internet_service"),
        ("pending", "service_points", "no_adding_order"),
        *[("ghost", table, "no_product_to_move") for table in tables],
        *[("payer", table, "no_customer_role") for table in tables],
    ]


@case
def stale_customer_names(estate):
    day = timedelta(1)
    remote_timestamps = {
        "newer": DAY + day,
        "as old": DAY,
        "older": DAY - day,
        "undated": None,
    }
    for customer, created_at in remote_timestamps.items():
        estate.names(customer, repo="local").names(customer, "Eva", created=created_at)
    estate.names("same", repo="local").names("same", created=DAY + day)
    return [(customer, "first_name", "Ada", "Eva") for customer in ("newer", "as old")]


@case
def status_order_mismatches(estate):
    later = DAY + timedelta(1)
    estate.subscriber("fine").subscriber("left", status="inactive").subscriber("dead")
    for order, product, status in (
        ("end", "Pdead", "completed"),
        ("wish", "Pfine", "open"),
    ):
        estate.add("order_headers", order, later, None, status, DAY, "fulfilment")
        estate.add("order_items", order, order, product, "delete", None, "fulfilment")
    return [
        ("Pleft", "inactive", "add", "Oleft", DAY),
        ("Pdead", "active", "delete", "end", later),
    ]


@case
def stuck_subscribers(estate):
    for wave in (1, 2, 4):
        estate.listed("stuck", "N", wave).listed("moved", wave=wave).listed("rerun")
    estate.progress("moved", "NYNN").ack("stuck", flag="E", wave=2).ack(
        "stuck", flag="E", wave=2
    )
    return [("stuck", 3, 1, 4, 1)]


@case
def subscriber_products(estate):
    estate.subscriber("a").listed("a", wave=1).subscriber(
        "b", code="SUBV000", status="pending"
    )
    estate.subscriber("dead", status="inactive").subscriber("done").listed("b", "N")
    estate.attribute("Pdone", "oss_provisioning", None)
    return [
        ("Pa", "a", "SUBI000", "active", True),
        ("Pb", "b", "SUBV000", "pending", False),
    ]


@case
def tariff_mix(estate):
    add_whitelisted_subscriber(estate, "a").attribute(
        "La", "mmo_profile", "DSLV100"
    ).subscriber("f", tariff="FTTH100")
    estate.subscriber("b").progress("b", "YNNN").subscriber("c", tariff="DSLA08")
    return [
        ("VDSL", "DSLV50", 2, 1, 1),
        ("VDSL", "DSLV100", 1, 1, 0),
        ("VDSL", None, 2, 1, 1),
        ("ADSL", "DSLA08", 1, 0, 0),
        ("ADSL", None, 1, 0, 0),
        (None, None, 3, 1, 1),
    ]


@case
def top_error_customers(estate):
    for name, customer in (("a", "z"), ("b", "z"), ("c", "y"), ("d", "x")):
        add_whitelisted_subscriber(estate, name, customer=customer, address=ABSENT)
    add_whitelisted_subscriber(estate, "e", customer="y").names("y", first=None)
    ranking = [(1, "z", 2), (2, "x", 1), (3, "y", 1)]
    return [
        *[("service_points", *row) for row in ranking],
        ("customer_names", 1, "y", 2),
    ]


@case
def unsupported_flags(estate):
    estate.progress("a", "YYNY", "c").ack("a", wave=1).ack("a", "service_attrs", "E")
    estate.ack("c", "customers").progress("b", "NNNY")
    return [("a", "service_attr_flg", "a"), ("b", "customer_flg", None)]


@case
def wave_funnel(estate):
    estate.listed("excluded", "N").listed("ghost").ack("ghost").ack("accepted").listed(
        None
    )
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "fibre", tariff="FTTH100"),
        "faulty",
        address="",
    )
    add_whitelisted_subscriber(
        add_whitelisted_subscriber(estate, "unanswered"), "accepted"
    )
    steps = ["selected", "staged", "complete", "valid", "accepted"]
    return [
        (1, "listed", 6, 0),
        *[(n, step, 7 - n, 1) for n, step in enumerate(steps, 2)],
    ]


@case
def wave_scorecard(estate):
    for name, wave, flag in (
        ("a", 1, "S"),
        ("b", 1, "E"),
        ("a", 2, "S"),
        ("b", 2, "S"),
    ):
        estate.listed(name, wave=wave).ack(name, flag=flag, wave=wave)
    estate.listed("c", "N", 1).listed("c", wave=3).ack("unlisted", wave=3)
    return [(1, 3, 2, 1, 0.5, 1), (2, 2, 2, 2, 1.0, 2), (3, 1, 0, 0, None, 2)]


@case
def whitelist_candidates(estate):
    estate.subscriber("a").attribute("Pa", "subscriber_id", "a").subscriber(
        "h", open_header="open"
    )
    estate.subscriber("blocked", open_item="open").subscriber("voice", code="SUBV000")
    return [(name, "SUBI000", "Y", WAVE) for name in "aah"]


@case
def whitelist_exclusions(estate):
    add_whitelisted_subscriber(estate, "held", open_header="open").listed(
        "held", wave=1
    )
    estate.listed("moved", wave=2).listed("moved", "N", 3).progress("moved", "YNNN")
    return [
        ("held", WAVE, "retired"),
        ("held", WAVE, "open_header"),
        ("moved", 2, "migrated"),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected report. Reports run concurrently, as small inputs leave most cores idle."""

    def run_report(report, source_dir):
        estate = Estate()
        expected = CASES[report](estate)
        return row_multiset(
            getattr(reports, report)(spark, estate.write(source_dir))
        ), row_multiset(expected)

    selected_reports = [
        item.callspec.params["report"]
        for item in request.session.items
        if getattr(item, "function", None) is test_report
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        report: pool.submit(run_report, report, tmp_path_factory.mktemp(report))
        for report in selected_reports
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", CASES)
def test_report(results, report):
    actual, expected = results[report].result()
    assert actual == expected


def test_all_reports_are_covered():
    assert set(reports.__all__) - CASES.keys() == TESTED_ELSEWHERE
