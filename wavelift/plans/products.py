"""Subscriber product and DSL profile queries over the installed product hierarchy."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wavelift import codes
from wavelift.functions.logic import in_any_row
from wavelift.functions.text import decode_prefix
from wavelift.operators.hierarchy import map_to_parent
from wavelift.operators.joins import semi_join, skew_join
from wavelift.operators.reshape import (
    COPIES_COL,
    repeat,
    union_by_name,
    collapse_duplicates,
)
from wavelift.operators.sieve import RowFilter, build_key_prefilter, unsifted
from wavelift.sources.inputs import Sources


def is_live() -> Column:
    """Match any non-null status except inactive, including pending and misspelt statuses."""
    return col("status") != codes.INACTIVE


def is_internet() -> Column:
    """Match internet subscriptions."""
    return col("prod_num") == codes.INTERNET_CODE


def is_subscription() -> Column:
    """Match subscriptions of any type."""
    return col("prod_num").startswith(codes.SUBSCRIPTION_PREFIX)


def is_internet_in_service() -> Column:
    """Match active or suspended internet subscriptions."""
    return is_internet() & col("status").isin(codes.ACTIVE, codes.SUSPENDED)


def dsl_technology() -> Column:
    """Derive the DSL technology from the ``tariff`` prefix, or null for non-DSL tariffs."""
    return decode_prefix("tariff", codes.TECHNOLOGY_BY_PREFIX)


def get_known_subscribers(sources: Sources, repo: str = codes.INSTALLED) -> DataFrame:
    """Return ``prod_ident``, ``subscriber_id`` for non-null subscribers, keeping duplicates."""
    return sources.subscribers(repo).dropna(subset="subscriber_id")


def get_provisioned_products(sources: Sources) -> DataFrame:
    """Return the ``prod_ident`` of products already provisioned in the target system.

    Only the presence of the provisioned attribute is checked, not its value.
    """
    return sources.attributes(codes.PROVISIONED_ATTR).select("prod_ident")


def count_subscriber_products(
    sources: Sources, subscribers: DataFrame | None = None
) -> DataFrame:
    """Return ``prod_ident``, ``subscriber_id``, ``copies``, optionally filtered by subscriber."""
    product_links = sources.subscribers()
    if subscribers is not None:
        product_links = semi_join(product_links, subscribers, "subscriber_id")
    return collapse_duplicates(product_links)


def subscriber_products(
    sources: Sources,
    subscribers: DataFrame | None = None,
    due: DataFrame | None = None,
    carriers: DataFrame | None = None,
) -> DataFrame:
    """Join the products due for migration to each of their ``subscriber_id`` values.

    ``due`` defaults to :func:`get_due_products`. Pass ``carriers`` instead of ``subscribers`` to
    reuse an existing :func:`count_subscriber_products` result.

    Duplicate product and attribute rows fan out intentionally, since validation detects them from
    row counts. Both sides are pre-aggregated, so the join multiplies ``copies`` instead of rows.
    """
    carriers = (
        count_subscriber_products(sources, subscribers)
        if carriers is None
        else carriers
    )
    due = get_due_products(sources) if due is None else due
    joined = skew_join(carriers, due, "prod_ident")
    return joined.withColumn(COPIES_COL, expr(f"{COPIES_COL} * product_rows"))


def get_due_products(
    sources: Sources,
    facts: Sequence[DataFrame] = (),
    merges: Mapping[str, Callable[[str], Column]] | None = None,
    sift: RowFilter = unsifted,
    **filters: object,
) -> DataFrame:
    """Return live products that are not yet provisioned in the target system.

    The result has one row per ``prod_ident``, ``prod_num``, ``status``, with its row count in
    ``product_rows``. Extra product columns from ``facts`` are added by union to avoid a join;
    ``merges`` maps each one to its per-product aggregate function, such as sum or max. ``sift`` is
    a prefilter that drops unneeded products before the shuffle.
    """
    live = (
        sources.products(**filters).filter(is_live()).withColumn("product_rows", lit(1))
    )
    provisioned = get_provisioned_products(sources).withColumn("provisioned", lit(True))
    merges = {"provisioned": F.max, **(merges or {})}
    grouped = sift(union_by_name(live, provisioned, *facts)).groupBy(
        "prod_ident", "prod_num", "status"
    )
    grouped = grouped.agg(
        F.sum("product_rows").alias("product_rows"),
        *[agg_fn(name).alias(name) for name, agg_fn in merges.items()],
    )
    # Each product now has one row of facts, plus one row per distinct product code and status.
    product_window = Window.partitionBy("prod_ident")
    window_aggs = {
        name: agg_fn(name).over(product_window) for name, agg_fn in merges.items()
    }
    due = grouped.withColumns(window_aggs).filter(
        "product_rows > 0 AND provisioned IS NULL"
    )
    return due.drop("provisioned")


def get_product_eligibility(sources: Sources) -> DataFrame:
    """Return eligibility flags for each product with a non-null ``subscriber_id``.

    Each flag implies the previous one: ``installed``, ``internet``, ``live`` and ``due``.
    """
    product_flags = (
        union_by_name(
            sources.products().withColumn("installed", lit(True)),
            get_provisioned_products(sources).withColumn("provisioned", lit(True)),
        )
        .groupBy("prod_ident")
        .agg(
            in_any_row("installed").alias("installed"),
            in_any_row(is_internet()).alias("internet"),
            in_any_row(is_internet() & is_live()).alias("live"),
            in_any_row("provisioned").alias("provisioned"),
        )
        .withColumn("due", expr("live AND NOT provisioned"))
        .drop("provisioned")
    )
    return skew_join(get_known_subscribers(sources), product_flags, "prod_ident").drop(
        "prod_ident"
    )


def get_line_tariffs(sources: Sources) -> DataFrame:
    """Return ``prod_ident``, ``tariff`` for all lines, regardless of technology."""
    return sources.attribute(codes.PROFILE_ATTR, "tariff")


def get_dsl_lines(sources: Sources) -> DataFrame:
    """Return ``prod_ident``, ``tariff`` for lines with a DSL tariff."""
    return get_line_tariffs(sources).filter(dsl_technology().isNotNull())


def roll_up_to_subscriptions(sources: Sources, lines: DataFrame) -> DataFrame:
    """Roll line attributes up two levels to subscriptions, counting the chains in ``copies``.

    A chain is a hierarchy path from a line of any status through an active access product.
    Duplicates are collapsed at each level, so duplicate rows and parents with many children
    increase a count instead of fanning out. A prefilter drops most unrelated products before each
    level's join.
    """
    rolled_up = collapse_duplicates(lines)
    level_keys = lines
    for level in (sources.products(), sources.products(status=codes.ACTIVE)):
        nodes = build_key_prefilter(level_keys, "prod_ident")(level)
        rolled_up = collapse_duplicates(
            map_to_parent(rolled_up, nodes, "prod_ident", "parent_ident")
        )
        level_keys = nodes.selectExpr("parent_ident AS prod_ident")
    return rolled_up


def dsl_profiles(sources: Sources) -> DataFrame:
    """Return ``subscriber_id``, ``tariff``, ``technology`` per subscriber-to-DSL-line chain."""
    chains = repeat(sources.derived(dsl_chain_counts))
    return chains.select(
        "subscriber_id", "tariff", dsl_technology().alias("technology")
    )


def dsl_chain_counts(sources: Sources) -> DataFrame:
    """Return ``subscriber_id``, ``tariff`` pairs with their chain count in ``copies``.

    A pair appears once per subscriber attribute row, and ``subscriber_id`` may be null.
    """
    subscription_tariffs = roll_up_to_subscriptions(sources, get_dsl_lines(sources))
    return skew_join(sources.subscribers(), subscription_tariffs, "prod_ident").drop(
        "prod_ident"
    )


def get_subscriber_tariffs(sources: Sources) -> DataFrame:
    """Return the :func:`dsl_chain_counts` rows with a non-null ``subscriber_id``."""
    return sources.derived(dsl_chain_counts).filter("subscriber_id IS NOT NULL")


def count_dsl_profiles(sources: Sources) -> DataFrame:
    """Aggregate :func:`get_subscriber_tariffs` to one row per subscriber and tariff."""
    return collapse_duplicates(get_subscriber_tariffs(sources))


def multi_dsl_subscribers(sources: Sources) -> DataFrame:
    """Return subscribers with more than one chain to a DSL line, counting duplicate chains."""
    return (
        count_dsl_profiles(sources)
        .groupBy("subscriber_id")
        .agg(
            F.sum(COPIES_COL).alias("profile_rows"),
            count("*").alias("distinct_tariffs"),
        )
        .filter("profile_rows > 1")
    )
