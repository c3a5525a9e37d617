"""Reports on subscriber selection and exclusion reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, lit

from wavelift import codes
from wavelift.functions.logic import any_of, case_when, in_any_row
from wavelift.jobs.migration import Migration
from wavelift.operators.joins import skew_join
from wavelift.operators.reshape import (
    explode_matching_labels,
    merge_flags,
    union_by_name,
)
from wavelift.plans import orders, products, selection
from wavelift.schemas import WAVE_COL
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources

# Inclusive upper bound of each age band, in days.
_AGE_BANDS = {"week": 7, "month": 30, "quarter": 90}


def whitelist_candidates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the internet subscriptions that enter the wave's whitelist, before exclusions."""
    return selection.get_candidates(Sources(spark, source_dir, settings), settings.wave)


def open_order_subscribers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return subscribers blocked by an open order.

    An open item keeps a subscriber off the whitelist; an open header lists it with 'N'.
    """
    return orders.open_order_subscribers(Sources(spark, source_dir, settings))


def open_order_ageing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open orders and the subscribers they block, by status and age band."""
    sources = Sources(spark, source_dir, settings)
    age_days = datediff(lit(settings.run_time.date()), col("created").cast("date"))
    bands = {
        "unknown": age_days.isNull(),
        **{band: age_days <= max_days for band, max_days in _AGE_BANDS.items()},
    }
    group_cols = ["inter_status", "age_band"]
    open_orders_df = (
        sources.headers(codes.CAPTURE)
        .filter(orders.is_open("order_status"))
        .select(
            col("order_status").alias("inter_status"),
            case_when(bands, otherwise="older").alias("age_band"),
            "order_id",
        )
        .distinct()
    )
    items_df = skew_join(sources.items(codes.CAPTURE), open_orders_df, "order_id")
    order_products_df = items_df.select(*group_cols, "prod_ident").distinct()
    blocked_df = skew_join(
        order_products_df, orders.get_order_subscribers(sources), "prod_ident"
    )
    return (
        union_by_name(open_orders_df, blocked_df.select(*group_cols, "subscriber_id"))
        .groupBy(*group_cols)
        .agg(
            count("order_id").alias("order_count"),
            count_distinct("subscriber_id").alias("blocked_subscribers"),
        )
    )


def eligibility_reasons(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first selection rule each installed subscriber currently fails, or ``eligible``."""
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    exclusions_df = selection.find_exclusions(
        sources, migration.store.read("progress"), settings.options
    )
    flags_df = merge_flags(
        "subscriber_id", products.get_product_eligibility(sources), exclusions_df
    )
    reason_conditions = {
        "no_internet_product": ~col("internet"),
        "inactive": ~col("live"),
        "provisioned": ~col("due"),
        "open_item": col("open_item"),
        "multi_dsl": col("multi_dsl"),
        "open_header": col("open_header"),
        "migrated": col("moved"),
    }
    reason = case_when(reason_conditions, otherwise="eligible")
    return flags_df.filter("installed").select("subscriber_id", reason.alias("reason"))


def selection_drift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return subscribers whose state in the wave would change if selection were rerun now.

    The stored and recomputed states are ``selected``, ``excluded`` or ``absent``. No table is
    modified.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    store = migration.store
    wave = settings.wave
    flags_df = merge_flags(
        "subscriber_id",
        products.get_product_eligibility(sources)
        .filter("due")
        .select("subscriber_id", "due"),
        selection.find_exclusions(sources, store.read("progress"), settings.options),
        store.read("whitelist", wave).select(
            "subscriber_id",
            lit(True).alias("listed"),
            selection.is_eligible().alias("chosen"),
        ),
    )

    def get_selection_state(is_listed: Column, is_selected: Column) -> Column:
        return case_when(
            {"absent": ~is_listed, "selected": is_selected}, otherwise="excluded"
        )

    is_excluded = any_of(selection.build_exclusion_rules(lit(True)).values())
    comparison_df = flags_df.select(
        "subscriber_id",
        get_selection_state(col("listed"), col("chosen")).alias("stored_state"),
        get_selection_state(expr("due AND NOT open_item"), ~is_excluded).alias(
            "fresh_state"
        ),
    )
    return comparison_df.filter(
        "subscriber_id IS NOT NULL AND stored_state <> fresh_state"
    )


def stuck_subscribers(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    min_waves: int = 3,
) -> DataFrame:
    """Return subscribers listed in at least ``min_waves`` waves with no accepted records.

    ``waves_rejected`` distinguishes subscribers rejected by the target from those never sent.
    """
    migration = Migration(spark, source_dir, settings)
    rejections_df = migration.sources.acks(
        target_table="services", mig_status_flg=codes.REJECTED
    )
    migrated_df = selection.get_migrated_subscribers(
        migration.store.read("progress"), settings.options
    )
    history_df = union_by_name(
        migration.store.read("whitelist").selectExpr(
            "subscriber_id", f"{WAVE_COL} AS listed_in"
        ),
        rejections_df.selectExpr(
            "record_id AS subscriber_id", f"{WAVE_COL} AS rejected_in"
        ),
        migrated_df.withColumn("moved", lit(True)),
    )
    return (
        history_df.dropna(subset="subscriber_id")
        .distinct()
        .groupBy("subscriber_id")
        .agg(
            count("listed_in").alias("waves_listed"),
            F.min("listed_in").alias("first_wave"),
            F.max("listed_in").alias("last_wave"),
            count("rejected_in").alias("waves_rejected"),
            in_any_row("moved").alias("moved"),
        )
        .filter((col("waves_listed") >= min_waves) & ~col("moved"))
        .drop("moved")
    )


def whitelist_exclusions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every rule that would clear a stored whitelist row's 'Y' flag if selection ran now.

    The current wave's rows are ``retired`` and then listed again. ``multi_dsl`` and ``migrated``
    also apply to earlier waves; ``open_header`` does not, so stale rows can still be staged.
    """
    migration = Migration(spark, source_dir, settings)
    store = migration.store
    exclusions_df = selection.find_exclusions(
        migration.sources, store.read("progress"), settings.options
    )
    selected_df = (
        store.read("whitelist")
        .filter(selection.is_eligible())
        .dropna(subset="subscriber_id")
    )
    selected_df = selected_df.select("subscriber_id", WAVE_COL).distinct()
    joined_df = skew_join(selected_df, exclusions_df, "subscriber_id", "left")
    is_current_wave = col(WAVE_COL) == settings.wave
    rules = {
        "retired": is_current_wave,
        **selection.build_exclusion_rules(is_current_wave),
    }
    return explode_matching_labels(
        joined_df, ["subscriber_id", WAVE_COL], "rule", rules
    )
