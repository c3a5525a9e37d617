"""Detailed validation reports and additional data quality checks for a staged wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, struct

from wavelift import codes
from wavelift.functions.logic import case_when, in_any_row
from wavelift.jobs.migration import Migration
from wavelift.jobs.preview import WavePreview
from wavelift.operators.joins import anti_join, skew_join
from wavelift.operators.ordering import top_n_per_group
from wavelift.operators.reshape import (
    COPIES_COL,
    explode_matching_labels,
    merge_flags,
    union_by_name,
    sum_by_key,
    collapse_duplicates,
    unpivot_attributes,
)
from wavelift.plans import confirmation, names, orders, products, selection, validation
from wavelift.schemas import SUBSCRIBER_TARGETS, WAVE_COL
from wavelift.session import materialize
from wavelift.settings import DEFAULTS, Settings


def check_customer_names(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return staged services whose business or residential customer lacks a required name."""
    return WavePreview.open(spark, source_dir, settings, ["services"]).name_findings()


def reconcile_detail(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the four row counts for each subscriber that validation flags with 'X'."""
    return WavePreview.open(spark, source_dir, settings).miscounted()


def reconcile_with_zeros(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row count mismatches for all selected subscribers, including zero counts.

    The standard check skips suspended subscribers and those missing from a table.
    """
    migration = Migration(spark, source_dir, settings)
    strict_migration = migration.with_options(
        reconcile_missing=True, crosswalk_live_products=True
    )
    preview = WavePreview(strict_migration)
    crosswalk_df = validation.crosswalk(
        preview.sources, preview.listed(), preview.options
    )
    return preview.miscounted(crosswalk_df)


def ambiguous_matches(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the wave's lookups that expect a single match but find several.

    These would fail a run with ``abort_on_ambiguity``: a ``catalogue`` code or ``address`` lookup
    in staging, or a customer lookup for the validation ``snapshot`` or for ``progress``.
    """
    preview = WavePreview.open(
        spark, source_dir, settings, ["services", "service_points"]
    )
    crosswalk_df = preview.migration.crosswalk()
    return union_by_name(
        *preview.staging_plan.ambiguities(),
        validation.find_snapshot_ambiguities(preview.listed(), crosswalk_df),
        confirmation.find_backfill_ambiguities(
            preview.store.read("progress"), crosswalk_df
        ),
    )


def crosswalk_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return whitelisted subscribers with no customer in the crosswalk, and why the lookup fails.

    Their counts are never reconciled, and their progress rows never get a customer flag.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    is_active = col("status") == codes.ACTIVE
    product_flags_df = (
        union_by_name(
            sources.products().withColumn("installed", lit(True)),
            sources.owners().withColumn("owned", lit(True)),
        )
        .groupBy("prod_ident")
        .agg(
            in_any_row("installed").alias("installed"),
            in_any_row(products.is_subscription()).alias("subscription"),
            in_any_row(products.is_subscription() & is_active).alias("active"),
            in_any_row("owned").alias("owned"),
            in_any_row(col("customer_id").isNotNull()).alias("known"),
        )
    )
    subscriber_products_df = skew_join(
        products.get_known_subscribers(sources), product_flags_df, "prod_ident"
    )
    whitelist_df = migration.store.read("whitelist").selectExpr(
        "subscriber_id", WAVE_COL, "true AS listed"
    )
    gap_conditions = {
        "no_product": ~in_any_row("installed"),
        "other_code": ~in_any_row("subscription"),
        "not_active": ~in_any_row("active"),
        "no_customer_role": ~in_any_row(col("active") & col("owned")),
        "null_party": ~in_any_row(col("active") & col("known")),
    }
    return (
        union_by_name(
            subscriber_products_df, whitelist_df.dropna(subset="subscriber_id")
        )
        .groupBy("subscriber_id")
        .agg(
            case_when(gap_conditions).alias("reason"),
            F.max(WAVE_COL).alias("last_wave"),
            in_any_row("listed").alias("is_listed"),
        )
        .filter("is_listed AND reason IS NOT NULL")
        .drop("is_listed")
    )


def staging_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first unmet condition that excludes a selected subscriber from each staging table.

    Staging silently drops these subscribers, and the standard row count check skips them.
    """
    preview = WavePreview.open(spark, source_dir, settings, SUBSCRIBER_TARGETS)
    has_customer_role = col("roles") > 0
    product_flags_df = preview.staging_plan.products.select(
        "subscriber_id",
        lit(True).alias("due"),
        has_customer_role.alias("owned"),
        (has_customer_role & products.is_internet_in_service()).alias("internet"),
        (has_customer_role & (col("additions") > 0)).alias("added"),
    )
    subscriber_flags_df = merge_flags(
        "subscriber_id",
        product_flags_df,
        selection.get_selected_subscribers(preview.listed()).selectExpr(
            "subscriber_id", "true AS chosen"
        ),
        products.get_subscriber_tariffs(preview.sources).selectExpr(
            "subscriber_id", "true AS dsl"
        ),
    )
    common_conditions = {
        "no_product_to_move": ~col("due"),
        "no_customer_role": ~col("owned"),
    }
    table_conditions = {
        "services": {},
        "service_attrs": {
            "no_internet_service": ~col("internet"),
            "no_dsl_line": ~col("dsl"),
        },
        "service_points": {"no_adding_order": ~col("added")},
    }
    reasons = {
        table: case_when(common_conditions | conditions)
        for table, conditions in table_conditions.items()
    }
    reasons_df = unpivot_attributes(
        subscriber_flags_df.filter("chosen"), ["subscriber_id"], reasons
    )
    return reasons_df.toDF("subscriber_id", "table_name", "reason").dropna(
        subset="reason"
    )


def staging_surplus(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the causes of join fan-out that would give a selected subscriber extra staged rows.

    An 'X' only flags a count mismatch; this identifies the source rows to merge. The ``cause`` is
    the subscriber's ``products`` or ``dsl_chains``, or one product's ``product_rows``,
    ``subscriber_attrs``, ``customer_roles`` or ``adding_orders``. ``factor`` is their count.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    selected_df = selection.get_selected_subscribers(
        migration.store.read("whitelist", settings.wave)
    )
    product_counts_df = (
        products.subscriber_products(sources, selected_df)
        .groupBy("subscriber_id", "prod_ident")
        .agg(
            F.sum("product_rows").alias("product_rows"),
            F.max(expr(f"{COPIES_COL} div product_rows")).alias("subscriber_attrs"),
        )
    )
    related_counts_df = sum_by_key(
        "prod_ident",
        sources.owners().selectExpr("prod_ident", "1 AS customer_roles"),
        orders.count_product_additions(sources).withColumnRenamed(
            COPIES_COL, "adding_orders"
        ),
    )
    product_causes = (
        "product_rows",
        "subscriber_attrs",
        "customer_roles",
        "adding_orders",
    )
    factors_df = (
        union_by_name(
            skew_join(product_counts_df, related_counts_df, "prod_ident", "left"),
            products.get_subscriber_tariffs(sources),
        )
        .groupBy("subscriber_id")
        .agg(
            F.count("prod_ident").alias("products"),
            F.sum(COPIES_COL).alias("dsl_chains"),
            *[F.max(cause).alias(cause) for cause in product_causes],
        )
        .filter("products > 0")
    )
    return factors_df.unpivot("subscriber_id", None, "cause", "factor").filter(
        "factor > 1"
    )


def top_error_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, count: int = 20
) -> DataFrame:
    """Return the top customers by number of affected subscribers for each table with errors."""
    preview = WavePreview.open(spark, source_dir, settings)
    errors_df = preview.errors().select("subscriber_id", "table_name").distinct()
    affected_counts_df = (
        skew_join(
            validation.get_service_customers(preview.staged("services")),
            errors_df,
            "subscriber_id",
        )
        .groupBy("table_name", "customer_id")
        .agg(F.count("*").alias("affected_subscribers"))
    )
    order_by = [desc("affected_subscribers"), asc("customer_id")]
    ranked_df = top_n_per_group(affected_counts_df, "table_name", order_by, count)
    return ranked_df.select(
        "table_name", "place", "customer_id", "affected_subscribers"
    )


def staged_integrity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return staged records that would fail the target's referential or uniqueness checks."""
    preview = WavePreview.open(spark, source_dir, settings, ["services", "customers"])
    service_customers_df = validation.get_service_customers(preview.staged("services"))
    customers_df = materialize(preview.staged("customers").select("customer_id"))
    counts_df = sum_by_key(
        "customer_id",
        customers_df.withColumn("records", lit(1)),
        service_customers_df.selectExpr("customer_id", "1 AS services"),
        preview.names().selectExpr("customer_id", "1 AS names"),
    )
    violation_conditions = {
        "customer_without_service": col("services") == 0,
        "customer_without_name": col("names") == 0,
        "customer_repeated": col("records") > 1,
    }
    orphaned_services_df = anti_join(service_customers_df, customers_df, "customer_id")
    return union_by_name(
        explode_matching_labels(
            counts_df.filter("records > 0"),
            ["customer_id"],
            "problem",
            violation_conditions,
        ),
        orphaned_services_df.withColumn("problem", lit("service_without_customer")),
    ).select("problem", "customer_id", "subscriber_id")


def shared_service_points(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return service point IDs that multiple staged subscribers would share in the target."""
    preview = WavePreview.open(spark, source_dir, settings, ["service_points"])
    return (
        collapse_duplicates(
            preview.staged("service_points").drop(
                "service_type", "access_number", WAVE_COL
            )
        )
        .filter(col("service_point_id") != codes.ADDRESS_PREFIX)
        .groupBy("service_point_id")
        .agg(
            F.count("*").alias("subscribers"),
            F.sum(COPIES_COL).alias("staged_rows"),
            F.min("service_instance_id").alias("first_subscriber"),
            F.max("service_instance_id").alias("last_subscriber"),
        )
        .filter("subscribers > 1")
    )


def stale_customer_names(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the wave's local names that were updated in the remote system after being copied.

    Validation never refreshes a copied name, so it keeps checking the stale values.
    Returns each differing ``column_name`` with its latest local and remote values. A remote row
    older than the local one is ignored, with null timestamps treated as the oldest.
    """
    migration = Migration(spark, source_dir, settings)
    compare_cols = (
        "first_name",
        "family_name",
        "name",
        "account_type",
        "customer_code",
    )

    def get_latest_names(df: DataFrame, alias: str) -> DataFrame:
        version_struct = struct("created", *compare_cols).alias(alias)
        return names.get_latest_versions(df).select("customer_id", version_struct)

    local_df = get_latest_names(
        migration.store.read("customer_names", settings.wave), "here"
    )
    remote_df = get_latest_names(migration.sources.remote_names(settings.wave), "there")
    stack_args = ", ".join(
        f"'{name}', here.{name}, there.{name}" for name in compare_cols
    )
    return (
        local_df.join(remote_df, "customer_id")
        .filter("here.created IS NULL OR there.created >= here.created")
        .selectExpr("customer_id", f"stack({len(compare_cols)}, {stack_args})")
        .toDF("customer_id", "column_name", "local_value", "remote_value")
        .filter("local_value IS DISTINCT FROM remote_value")
    )
