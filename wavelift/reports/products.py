"""Reports on the installed product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from wavelift import codes
from wavelift.functions.logic import in_any_row, single_distinct_value, total
from wavelift.jobs.migration import Migration
from wavelift.operators.hierarchy import compute_distances, find_roots
from wavelift.operators.joins import add_match_flag, semi_join, skew_join
from wavelift.operators.reshape import (
    COPIES_COL,
    explode_matching_labels,
    merge_flags,
    repeat,
    union_by_name,
)
from wavelift.plans import products, selection
from wavelift.session import materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources


def subscriber_products(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return live subscriber products not yet provisioned in the target system.

    These are the input to both selection and staging. ``whitelisted`` is true if the subscriber
    has a 'Y' whitelist row in any wave.
    """
    migration = Migration(spark, source_dir, settings)
    products_df = products.subscriber_products(migration.sources)
    selected_df = selection.get_selected_subscribers(migration.store.read("whitelist"))
    products_df = materialize(
        add_match_flag(products_df, selected_df, "subscriber_id", "whitelisted")
    )
    return repeat(products_df).select(
        "prod_ident", "subscriber_id", "prod_num", "status", "whitelisted"
    )


def dsl_profiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each subscriber's DSL tariff and technology from depth 2, under an active access."""
    return products.dsl_profiles(Sources(spark, source_dir, settings))


def multi_dsl_subscribers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return subscribers excluded from migration for having multiple DSL profiles.

    A single distinct tariff indicates a duplicate row rather than a second line.
    """
    return products.multi_dsl_subscribers(Sources(spark, source_dir, settings))


def dsl_profiles_any_depth(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return DSL lines at any depth under a subscriber, traversing only active products.

    Staging reads only lines at ``depth`` 2, so all others would lose their characteristics.
    """
    sources = Sources(spark, source_dir, settings)
    subscribers_df = materialize(products.get_known_subscribers(sources).distinct())
    active_edges_df = sources.products(status=codes.ACTIVE).selectExpr(
        "prod_ident AS node", "parent_ident AS parent"
    )
    target_nodes_df = subscribers_df.selectExpr("prod_ident AS node")
    # Prune leaf nodes: most products have no children, so no path passes through them.
    parent_edges_df = semi_join(
        active_edges_df, sources.products().selectExpr("parent_ident AS node"), "node"
    )
    # The line itself may have any status, so look up its edge separately from the active edges.
    lines_df = skew_join(
        products.get_dsl_lines(sources).distinct(), sources.products(), "prod_ident"
    )
    lines_df = lines_df.selectExpr(
        "prod_ident AS line_ident", "tariff", "parent_ident AS node"
    )
    lines_df = materialize(lines_df.distinct())
    distances_df = compute_distances(
        parent_edges_df, lines_df.select("node"), target_nodes_df
    )
    line_ancestors_df = skew_join(lines_df, distances_df, "node").withColumnRenamed(
        "target", "prod_ident"
    )
    return (
        skew_join(line_ancestors_df, subscribers_df, "prod_ident")
        .groupBy(
            "subscriber_id",
            "line_ident",
            "tariff",
            products.dsl_technology().alias("technology"),
        )
        .agg((F.min("distance") + 1).alias("depth"))
    )


def product_tree_roots(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the root of each installed product's tree and detect orphans and cycles.

    A product with multiple parents uses the minimum parent ID. ``outcome`` is ``rooted``,
    ``orphaned`` if the topmost node references a missing parent, or ``cyclic`` if there is no root.
    """
    installed_df = (
        Sources(spark, source_dir, settings).products().dropna(subset="prod_ident")
    )
    edges_df = materialize(
        installed_df.groupBy(col("prod_ident").alias("node")).agg(
            F.min("parent_ident").alias("parent")
        )
    )
    return find_roots(edges_df).selectExpr(
        "node AS prod_ident", "outcome", "top AS top_ident", "depth"
    )


def product_attribute_record(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot attributes to one row per installed product and report duplicates lost in the pivot.

    An attribute with conflicting values is set to null. ``repeated_names`` counts the
    attributes that have more than one row.
    """
    sources = Sources(spark, source_dir, settings)
    pivot_attrs = (codes.SUBSCRIBER_ATTR, codes.ADDRESS_ATTR, codes.PROFILE_ATTR)
    attr_name = col("attr_name")
    attr_summary_df = (
        sources.attributes()
        .groupBy("prod_ident", "attr_name")
        .agg(
            count("*").alias("rows"),
            single_distinct_value(when(attr_name.isin(*pivot_attrs), col("val"))).alias(
                "val"
            ),
        )
    )
    installed_df = (
        sources.products().selectExpr("prod_ident", "true AS installed").dropna()
    )
    pivoted_df = (
        union_by_name(attr_summary_df, installed_df)
        .groupBy("prod_ident")
        .agg(
            in_any_row("installed").alias("installed"),
            *[
                F.max(when(attr_name == attr, col("val"))).alias(attr)
                for attr in pivot_attrs
            ],
            in_any_row(attr_name == codes.PROVISIONED_ATTR).alias("provisioned"),
            total("rows").alias("attr_rows"),
            count_if(attr_name.isNotNull() & (col("rows") > 1)).alias("repeated_names"),
        )
    )
    return pivoted_df.filter("installed").drop("installed")


def precheck_installed_base(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check all internet subscriptions for data quality defects ahead of wave selection.

    The validation rules run directly on the sources, so this also catches defects that staging
    filters out before validation: a null status, and a line without a usable tariff.
    """
    sources = Sources(spark, source_dir, settings)
    line_flags_df = products.get_line_tariffs(sources).select(
        "prod_ident",
        products.dsl_technology().isNull().alias("no_technology"),
        col("tariff").isNull().alias("no_tariff"),
    )
    flags_df = merge_flags(
        "prod_ident",
        sources.products(prod_num=codes.INTERNET_CODE).selectExpr(
            "prod_ident", "true AS internet", "status IS NULL AS no_status"
        ),
        sources.owners()
        .filter("customer_id IS NULL")
        .selectExpr("prod_ident", "true AS no_party"),
        sources.attribute(codes.ADDRESS_ATTR, "address").selectExpr(
            "prod_ident", "true AS addressed", "address IS NULL AS blank_address"
        ),
        products.roll_up_to_subscriptions(
            sources, line_flags_df.filter("no_technology")
        ).drop(COPIES_COL),
    )
    defect_conditions = {
        "status": col("no_status"),
        "customer_id": col("no_party"),
        "address_missing": ~col("addressed"),
        "address_placeholder": col("blank_address"),
        codes.TECHNOLOGY_CHARACTERISTIC: col("no_technology"),
        codes.TARIFF_CHARACTERISTIC: col("no_tariff"),
    }
    defects_df = explode_matching_labels(
        flags_df.filter("internet"), ["prod_ident"], "defect", defect_conditions
    )
    return skew_join(
        products.get_known_subscribers(sources).distinct(), defects_df, "prod_ident"
    )
