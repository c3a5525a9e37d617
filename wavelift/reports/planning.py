"""Sizing, grouping and sampling reports for upcoming migration waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from wavelift import codes
from wavelift.functions.logic import in_any_row
from wavelift.jobs.migration import Migration
from wavelift.operators.components import connected_components, build_star_edges
from wavelift.operators.joins import anti_join, semi_join, skew_join
from wavelift.operators.ordering import add_running_total, stratified_sample
from wavelift.operators.reshape import merge_flags, union_by_name
from wavelift.plans import products, selection
from wavelift.session import materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources


def plan_waves(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, waves: int = 4
) -> DataFrame:
    """Distribute unmigrated subscribers roughly evenly across the next ``waves`` waves.

    Customers with the fewest subscribers go first, and no customer is split across waves.
    Subscribers with multiple customers use the minimum customer ID; those with none are excluded.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    live = sources.products(prod_num=codes.INTERNET_CODE).filter(products.is_live())
    owners = sources.owners().dropna()
    owners = owners.groupBy("prod_ident").agg(F.min("customer_id").alias("owner"))
    due = anti_join(
        semi_join(owners, live, "prod_ident"),
        products.get_provisioned_products(sources),
        "prod_ident",
    )
    subscribers = (
        skew_join(products.get_known_subscribers(sources), due, "prod_ident")
        .groupBy("subscriber_id")
        .agg(F.min("owner").alias("customer_id"))
    )
    migrated = selection.get_migrated_subscribers(
        migration.store.read("progress"), settings.options
    )
    customers = (
        subscribers.join(migrated.distinct(), "subscriber_id", "left_anti")
        .groupBy("customer_id")
        .agg(count("*").alias("subscribers"))
    )
    sort_cols = [col("subscribers"), col("customer_id")]
    running_totals, total_subscribers = add_running_total(
        customers, sort_cols, "subscribers", "subscribers_before"
    )
    wave_expr = f"{settings.wave + 1} + ({waves} * subscribers_before) div {max(total_subscribers, 1)}"
    return running_totals.withColumn("planned_wave", expr(wave_expr))


def migration_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group subscribers that must migrate together, linked transitively by customers or payers.

    The group ID is its minimum subscriber ID. Each product and subscriber is represented by its
    minimum party ID, so connected components runs on the small party graph instead of all roles.
    """
    sources = Sources(spark, source_dir, settings)
    product_links = products.get_known_subscribers(sources)
    roles = sources.roles(codes.CUSTOMER_ROLE, codes.PAYER_ROLE).select(
        "prod_ident", "customer_id"
    )
    parties = materialize(semi_join(roles.dropna(), product_links, "prod_ident"))
    min_parties = parties.groupBy("prod_ident").agg(F.min("customer_id").alias("party"))
    subscriber_parties = materialize(
        skew_join(product_links, min_parties, "prod_ident", "left").drop("prod_ident")
    )
    components = connected_components(
        build_star_edges(parties, "prod_ident", "customer_id").union(
            build_star_edges(subscriber_parties, "subscriber_id", "party")
        )
    )

    subscriber_nodes = subscriber_parties.groupBy("subscriber_id").agg(
        F.min("party").alias("node")
    )
    # A subscriber with no party forms a singleton group.
    assignments = skew_join(subscriber_nodes, components, "node", "left").selectExpr(
        "subscriber_id",
        "node IS NULL AS alone",
        "coalesce(component, node, subscriber_id) AS component",
    )
    group_keys = ["alone", "component"]
    groups = assignments.groupBy(*group_keys).agg(
        F.min("subscriber_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(assignments, groups, group_keys).drop(*group_keys)


def tariff_mix(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count installed, selected and migrated subscribers by DSL technology and tariff.

    Used for capacity planning in the target system. A null tariff or technology marks a subtotal
    row, in which each subscriber is counted once.
    """
    migration = Migration(spark, source_dir, settings)
    store = migration.store
    migrated = store.read("progress").filter(col("service_flg") == codes.YES)
    selected = selection.get_selected_subscribers(
        store.read("whitelist", settings.wave)
    )
    status_flags = merge_flags(
        "subscriber_id",
        selected.selectExpr("subscriber_id", "true AS selected"),
        migrated.selectExpr("subscriber_id", "true AS moved"),
    )
    tariffs = products.count_dsl_profiles(migration.sources)
    tariffs = tariffs.withColumn("technology", products.dsl_technology())
    base_cols = ["subscriber_id", "selected", "moved"]
    grouping_sets = [
        [*base_cols, "technology", "tariff"],
        [*base_cols, "technology"],
        base_cols,
    ]
    return (
        skew_join(tariffs, status_flags, "subscriber_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .count()
        .groupBy("technology", "tariff")
        .agg(
            count("*").alias("subscribers"),
            count_if("selected").alias("selected"),
            count_if("moved").alias("moved"),
        )
    )


def audit_sample(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    share: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction (``share``) of the wave's selected subscribers for manual review.

    The sample is deterministic and stratified by tariff, with at least one subscriber per tariff.
    A subscriber with multiple tariffs is assigned to the one that sorts first.
    """
    migration = Migration(spark, source_dir, settings)
    selected = selection.get_selected_subscribers(
        migration.store.read("whitelist", settings.wave)
    )
    tariffs = products.get_subscriber_tariffs(migration.sources)
    population = (
        union_by_name(tariffs, selected.withColumn("chosen", lit(True)))
        .groupBy("subscriber_id")
        .agg(when(in_any_row("chosen"), F.min("tariff")).alias("tariff"))
    )
    return stratified_sample(
        population.dropna(), "subscriber_id", "tariff", share, seed
    )
