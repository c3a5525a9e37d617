"""Transform the selected subscribers' data into the four target tables.

Each table applies different filters, so a subscriber may appear in only some of them, and duplicate
source rows fan out. Both behaviours are intentional: validation reports them.

Duplicates are tracked in the ``copies`` count and expanded into rows only when a table is written.
This avoids row explosion in joins and lets reports simply sum the counts.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wavelift import codes
from wavelift.functions.text import concat_non_null, decode_prefix
from wavelift.operators.joins import (
    lookup_unique,
    find_duplicate_keys,
    semi_join,
    skew_join,
)
from wavelift.operators.reshape import (
    COPIES_COL,
    get_row_weight,
    multiply_copies,
    repeat,
    union_by_name,
    sum_by_key,
    unpivot_attributes,
)
from wavelift.operators.sieve import (
    RowFilter,
    build_key_prefilter,
    is_broadcast_enabled,
    unsifted,
)
from wavelift.plans import orders, selection
from wavelift.plans.products import (
    count_subscriber_products,
    dsl_chain_counts,
    get_due_products,
    is_internet_in_service,
    subscriber_products,
    get_subscriber_tariffs,
    dsl_technology,
)
from wavelift.schemas import SUBSCRIBER_TARGETS, TARGETS, WAVE_COL
from wavelift.session import COMPRESSION, run_in_parallel, materialize
from wavelift.settings import Options
from wavelift.sources.inputs import Sources

# Composite key that identifies a record (a subscriber or a customer) across all four tables.
RECORD_KEY = ["table_name", "record_id"]


def get_subscribers_to_stage(
    whitelist: DataFrame, wave: int, options: Options
) -> DataFrame:
    """Return selected ``subscriber_id`` values from all waves, or ``wave`` if ``own_wave_only``."""
    if options.own_wave_only:
        whitelist = whitelist.filter(col(WAVE_COL) == wave)
    return selection.get_selected_subscribers(whitelist)


def get_wave_products(
    sources: Sources,
    subscribers: DataFrame | None,
    options: Options,
    tables: Collection[str] = TARGETS,
) -> DataFrame:
    """Return the base product rows for ``tables``, optionally filtered to ``subscribers``.

    Duplicates are counted in ``copies``. Subscriber-level tables also need ``roles``, the number of
    customer roles per product (null if none), and services need that count per customer. Service
    points and customers need the installation details. Only the required sources are read.

    The given subscribers account for a small fraction of all products, so their product links are
    materialized first and used to prefilter the other sources at scan time.
    """
    product_links = count_subscriber_products(sources, subscribers)
    prefilter = unsifted
    if subscribers is not None and is_broadcast_enabled(sources.spark):
        product_links = materialize(product_links, compression=COMPRESSION)
        prefilter = build_key_prefilter(product_links, "prod_ident")
    needs_installations = "service_points" in tables or "customers" in tables
    due = (
        _get_installations(sources, options, prefilter)
        if needs_installations
        else get_due_products(sources, sift=prefilter)
    )
    if options.strict_filters:
        due = due.filter(is_internet_in_service())
    products = subscriber_products(sources, due=due, carriers=product_links).drop(
        "product_rows"
    )
    if any(table in tables for table in SUBSCRIBER_TARGETS):
        group_keys = (
            ["prod_ident", "customer_id"] if "services" in tables else ["prod_ident"]
        )
        role_counts = (
            prefilter(sources.owners())
            .groupBy(*group_keys)
            .agg(count("*").alias("roles"))
        )
        products = skew_join(products, role_counts, "prod_ident", "left")
    return products


def _get_installations(
    sources: Sources, options: Options, prefilter: RowFilter
) -> DataFrame:
    """Return due products with ``point_id`` and counts of order ``additions`` and ``addresses``.

    ``point_id`` is null unless there is exactly one address row, and contains only the prefix if
    that address is empty. This lets validation distinguish an empty address from a missing one.
    """
    addresses = sources.attribute(codes.ADDRESS_ATTR, "address").withColumn(
        "addresses", lit(1)
    )
    additions = orders.count_product_additions(
        sources, completed_only=options.strict_filters, sift=prefilter
    )
    due = get_due_products(
        sources,
        facts=[addresses, additions.withColumnRenamed(COPIES_COL, "additions")],
        merges={"additions": F.sum, "addresses": F.sum, "address": F.max},
        sift=prefilter,
    )
    point_id = concat_non_null(lit(codes.ADDRESS_PREFIX), "address")
    return due.withColumn("point_id", when(col("addresses") == 1, point_id)).drop(
        "address"
    )


def to_ambiguity_rows(duplicate_keys: DataFrame, kind: str) -> DataFrame:
    """Format keys and their match counts as rows of the ``ambiguous_matches`` report."""
    return duplicate_keys.toDF("match_key", "match_count").select(
        lit(kind).alias("kind"), "*"
    )


@dataclass(frozen=True)
class Staging:
    """Builds target table rows from :func:`get_wave_products`, tagged with the wave number."""

    sources: Sources
    products: DataFrame
    wave: int
    options: Options

    @classmethod
    def prepare(
        cls,
        sources: Sources,
        subscribers: DataFrame | None,
        wave: int,
        options: Options,
        tables: Collection[str] = TARGETS,
    ) -> Staging:
        """Materialize the inputs shared by ``tables``, optionally filtered to ``subscribers``."""

        def materialize_products() -> DataFrame:
            wave_products = get_wave_products(sources, subscribers, options, tables)
            return materialize(wave_products, compression=COMPRESSION)

        steps = [materialize_products]
        if "service_attrs" in tables:
            steps.append(lambda: sources.keep(dsl_chain_counts))
        products, *_ = run_in_parallel(sources.spark, lambda step: step(), steps)
        return cls(sources, products, wave, options)

    def limited_to(self, subscribers: DataFrame) -> Staging:
        """Return a copy filtered to the given subscribers."""
        products = semi_join(self.products, subscribers, "subscriber_id")
        return replace(self, products=materialize(products))

    def table(self, name: str) -> DataFrame:
        """Build a target table with duplicates expanded into individual rows."""
        return repeat(self.counted(name))

    def counted(self, name: str) -> DataFrame:
        """Build a target table with any duplicates counted in ``copies``."""
        builders = {
            "services": self._services,
            "service_attrs": self._service_attrs,
            "service_points": self._service_points,
            "customers": self._customers,
        }
        return builders[name]().withColumn(WAVE_COL, lit(self.wave).cast("long"))

    def ambiguities(self, tables: Collection[str] = TARGETS) -> list[DataFrame]:
        """Return the lookup keys that match multiple rows when building ``tables``."""
        results = []
        if "services" in tables:
            duplicate_keys = find_duplicate_keys(self._catalogue(), "prod_num")
            referenced_keys = semi_join(duplicate_keys, self._owned(), "prod_num")
            results.append(to_ambiguity_rows(referenced_keys, "catalogue"))
        if "service_points" in tables:
            duplicate_keys = self._owned().filter("additions > 0 AND addresses > 1")
            duplicate_keys = duplicate_keys.select("prod_ident", "addresses").distinct()
            results.append(to_ambiguity_rows(duplicate_keys, "address"))
        return results

    def _services(self) -> DataFrame:
        """Build one service per product and customer.

        Suspended products are mapped to active because the target has no suspended status.
        """
        status = col("status")
        return lookup_unique(self._owned(), self._catalogue(), "prod_num").select(
            lit(codes.SERVICE_NAME).alias("name"),
            col("subscriber_id").alias("service_instance_id"),
            when(status == codes.SUSPENDED, codes.ACTIVE)
            .otherwise(status)
            .alias("status"),
            "customer_id",
            col("prod_num").alias("product_code"),
            col("name").alias("service_description"),
            COPIES_COL,
        )

    def _service_attrs(self) -> DataFrame:
        """Build six characteristic rows per internet service and subscriber DSL profile."""
        internet_products = self._owned().filter(is_internet_in_service())
        service_counts = internet_products.groupBy("subscriber_id").agg(
            F.sum(COPIES_COL).alias("services")
        )
        profiles = skew_join(
            service_counts, get_subscriber_tariffs(self.sources), "subscriber_id"
        )
        values = {
            name: lit(value) for name, value in codes.FIXED_CHARACTERISTICS.items()
        }
        values[codes.TECHNOLOGY_CHARACTERISTIC] = dsl_technology()
        values[codes.TARIFF_CHARACTERISTIC] = col("tariff")
        attributes = unpivot_attributes(
            multiply_copies(profiles, "services"),
            ["subscriber_id", COPIES_COL],
            {name: values[name] for name in codes.CHARACTERISTICS},
        )
        return attributes.withColumnRenamed("subscriber_id", "service_instance_id")

    def _service_points(self) -> DataFrame:
        """Build one service point per service and order that added its product."""
        return multiply_copies(
            self._owned().filter("additions > 0"), "additions"
        ).select(
            col("subscriber_id").alias("service_instance_id"),
            col("point_id").alias("service_point_id"),
            lit(codes.SERVICE_POINT_TYPE).alias("service_type"),
            col("point_id").alias("access_number"),
            COPIES_COL,
        )

    def _customers(self) -> DataFrame:
        """Build customer rows for parties with an account and a product added by an order.

        Any role qualifies, unless ``strict_filters`` limits this to the customer role.
        """
        roles = self.sources.roles(
            *[codes.CUSTOMER_ROLE] if self.options.strict_filters else []
        )
        added_products = self.products.filter("additions > 0")
        parties = semi_join(
            build_key_prefilter(added_products, "prod_ident")(roles),
            added_products,
            "prod_ident",
        )
        account_type = decode_prefix("type_code", codes.ACCOUNT_TYPE_BY_PREFIX)
        account_types = self.sources.accounts().select(
            "customer_id", account_type.alias("account_type")
        )
        customer_codes = parties.select("customer_id", "customer_code")
        return skew_join(
            customer_codes.distinct(), account_types.distinct(), "customer_id"
        )

    def _owned(self) -> DataFrame:
        return multiply_copies(self.products.filter("roles > 0"), "roles")

    def _catalogue(self) -> DataFrame:
        return self.sources.table("product_specs")


def get_record_keys(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return each staged row's ``RECORD_KEY``, with the row count it represents as ``name``."""
    key_dfs = [
        df.select(lit(table), TARGETS[table].record_column, get_row_weight(df))
        for table, df in tables.items()
    ]
    return union_by_name(*[df.toDF(*RECORD_KEY, name) for df in key_dfs])


def count_rows_per_record(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``record_id`` and ``row_count`` for each staged record."""
    return sum_by_key(RECORD_KEY, get_record_keys(tables, "row_count"))
