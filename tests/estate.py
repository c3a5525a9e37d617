"""Build source tables for tests, one subscriber at a time. All ids and names are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from wavelift import codes
from wavelift.schemas import INPUT_SCHEMAS, TARGETS

WAVE = 5
DAY = datetime(2024, 3, 4)
ABSENT = object()

# Columns that are always populated in the source systems.
_REQUIRED = {
    "products": ("ident", "repo"),
    "product_attrs": ("repo",),
    "product_specs": ("prod_num",),
    "order_headers": ("ident", "repo"),
    "order_items": ("ident", "repo"),
    "customer_names": ("repo",),
    "load_acks": ("target_table",),
    "whitelist": ("mig_load_num", "mig_status_flg", "sub_type"),
    "progress": (
        "service_flg",
        "service_attr_flg",
        "service_point_flg",
        "customer_flg",
    ),
}


class Estate:
    """Builds rows for all input tables. Default arguments produce valid subscribers."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {table: [] for table in INPUT_SCHEMAS}
        self.add("product_specs", "SUBI000", "Internet")

    def add(self, table: str, *values: object) -> Estate:
        if ABSENT not in values:
            self.rows[table].append(values)
        return self

    def subscriber(
        self,
        name: str,
        *,
        status="active",
        code="SUBI000",
        access_status="active",
        tariff="DSLV50",
        address="own",
        role="customer",
        customer="own",
        action="add",
        order_status="completed",
        open_item="completed",
        open_header="completed",
    ) -> Estate:
        """Add subscription ``P<name>`` with its access, line, orders and, by default, a new customer."""
        subscription_id = f"P{name}"
        access_id = f"A{name}"
        line_id = f"L{name}"
        if customer == "own":
            customer = f"C{name}"
            self.customer(customer)
        self.product(subscription_id, None, code, status)
        self.product(access_id, subscription_id, "ACC000", access_status)
        self.product(line_id, access_id, "DSL000", "active")
        self.attribute(subscription_id, "subscriber_id", name)
        self.attribute(
            subscription_id,
            "installation_address",
            f"at-{name}" if address == "own" else address,
        )
        self.attribute(line_id, "mmo_profile", tariff)
        self.add("product_roles", subscription_id, role, customer, f"N{customer}")
        order_id = f"O{name}"
        self.add(
            "order_headers",
            order_id,
            DAY,
            "CustomerProductOrder",
            order_status,
            DAY,
            "fulfilment",
        )
        self.add(
            "order_items",
            f"I{name}",
            order_id,
            subscription_id,
            action,
            "completed",
            "fulfilment",
        )
        self.add("order_attrs", order_id, "customerType", "B2C")
        return self.captured_order(name, f"H{name}", open_item, open_header)

    def captured_order(
        self, subscriber_id: str, order_id: str, item_status, header_status
    ) -> Estate:
        product_id = f"R{order_id}"
        self.add(
            "order_headers",
            order_id,
            None,
            "CustomerProductOrder",
            header_status,
            DAY,
            "capture",
        )
        self.add(
            "order_items",
            f"I{order_id}",
            order_id,
            product_id,
            "modify",
            item_status,
            "capture",
        )
        self.add("products", product_id, None, "SUBI000", "pending", "capture")
        return self.add(
            "product_attrs", product_id, "subscriber_id", subscriber_id, "capture"
        )

    def product(
        self, product_id: str, parent_id, code="ACC000", status="active"
    ) -> Estate:
        return self.add("products", product_id, parent_id, code, status, "installed")

    def attribute(self, product_id: str, name: str, value) -> Estate:
        return self.add("product_attrs", product_id, name, value, "installed")

    def customer(
        self, name: str, type_code="B2C_HOME", **name_fields: object
    ) -> Estate:
        self.add("accounts", name, type_code)
        return self.names(name, **name_fields)

    def names(
        self,
        customer,
        first="Ada",
        family="Novak",
        full="Novak Ada",
        kind="Residential",
        wave=WAVE,
        created=DAY,
        repo="remote",
    ) -> Estate:
        row = (
            customer,
            first,
            family,
            kind,
            f"N{customer}",
            "Y",
            wave,
            created,
            full,
            repo,
        )
        return self.add("customer_names", *row)

    def listed(self, subscriber_id, flag="Y", wave=WAVE, created=DAY) -> Estate:
        return self.add(
            "whitelist", subscriber_id, None, "SUBI000", flag, wave, created
        )

    def progress(self, subscriber_id, flags="NNNN", customer=None) -> Estate:
        return self.add("progress", subscriber_id, *flags, customer)

    def ack(
        self, record_id, table="services", flag="S", wave=WAVE, created=DAY, attr=None
    ) -> Estate:
        return self.add("load_acks", record_id, table, attr, wave, flag, created)

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for table, rows in self.rows.items():
            pq.write_table(
                arrow_table(INPUT_SCHEMAS[table], rows), output_dir / f"{table}.parquet"
            )
        return str(output_dir)


def build_dirty_source_data(seed: int, num_subscribers: int = 150) -> Estate:
    """Build a small source dataset with about 5% of its values deliberately corrupted.

    Values are nulled, emptied, padded or replaced with another row's value, and rows are dropped or
    duplicated. This produces many null keys, conflicting versions, multiple parents and cycles.
    """
    rng = random.Random(seed)
    builder = Estate()

    def random_timestamp() -> datetime:
        # Sample from the days around a DST transition.
        return datetime(2024, 3, 8) + timedelta(
            hours=rng.randrange(96), microseconds=250_000
        )

    customer_ids = [f"C{i}" for i in range(num_subscribers // 2)]
    for customer_id in customer_ids:
        customer_type, type_code = rng.choice(
            [("Business", "B2B_SME"), ("Residential", "B2C_HOME")]
        )
        builder.customer(
            customer_id, type_code, kind=customer_type, created=random_timestamp()
        )
        builder.names(
            customer_id,
            "Eva",
            kind=customer_type,
            wave=rng.choice([3, 4, 4, 5]),
            repo="local",
        )
        builder.ack(
            customer_id,
            "customers",
            rng.choice("SEEEN"),
            rng.randint(1, 5),
            random_timestamp(),
        )
    for i in range(num_subscribers):
        subscriber_id = f"S{i}"
        customer_id = rng.choice(customer_ids)
        builder.subscriber(
            subscriber_id,
            status=rng.choice(["active"] * 6 + ["suspended", "inactive", "pending"]),
            tariff=rng.choice(["DSLA08", "DSLV50", "DSLV100", "DSLV50", "FTTH100"]),
            address=f"street {rng.randrange(num_subscribers)}",
            customer=customer_id,
            action=rng.choice(["add"] * 8 + ["modify", "delete"]),
            open_item=rng.choice(["completed"] * 12 + ["open"]),
            open_header=rng.choice(["completed"] * 8 + ["open", "cancelled"]),
        )
        if rng.random() < 0.1:
            builder.attribute(f"P{subscriber_id}", "oss_provisioning", "done")
        if rng.random() < 0.2:
            builder.add(
                "product_roles",
                f"P{subscriber_id}",
                "payer",
                rng.choice(customer_ids),
                "N0",
            )
        if rng.random() < 0.8:
            flags = [rng.choice("NNNNNNNNY") for _ in TARGETS]
            builder.progress(subscriber_id, flags, rng.choice([None, customer_id]))
        for wave in {
            *rng.sample(range(1, 6), rng.randint(0, 3)),
            rng.choice([4, 5, 5]),
        }:
            builder.listed(subscriber_id, rng.choice("YYN"), wave, random_timestamp())
            if rng.random() < 0.4:
                ack_targets = [("services", None), ("service_points", None)]
                for table, attr in ack_targets + [
                    ("service_attrs", c) for c in codes.CHARACTERISTICS
                ]:
                    builder.ack(
                        subscriber_id,
                        table,
                        rng.choice("SSSSSSEN"),
                        wave,
                        random_timestamp(),
                        attr,
                    )
    for table, rows in builder.rows.items():
        builder.rows[table] = _corrupt_rows(table, rows, rng)
    return builder


def _corrupt_rows(table: str, rows: list[tuple], rng: random.Random) -> list[tuple]:
    column_names = INPUT_SCHEMAS[table].names

    def maybe_corrupt(col_idx: int, value: object) -> object:
        if rng.random() > 0.05:
            return value
        replacements = [rng.choice(rows)[col_idx]] * 3
        if column_names[col_idx] not in _REQUIRED.get(table, ()):
            replacements += (
                [None, "", f"{value} "] if isinstance(value, str) else [None]
            )
        return rng.choice(replacements)

    resampled_rows = (
        row for row in rows for _ in range(rng.choices([0, 1, 2], [1, 45, 3])[0])
    )
    return [
        tuple(maybe_corrupt(col_idx, value) for col_idx, value in enumerate(row))
        for row in resampled_rows
    ]
