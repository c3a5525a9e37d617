"""Reports on the target system's load acknowledgements (acks) and accepted records."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
)

from wavelift import codes
from wavelift.functions.logic import all_of, any_of, case_when, in_any_row
from wavelift.functions.times import seconds_between
from wavelift.jobs.migration import Migration
from wavelift.jobs.preview import WavePreview
from wavelift.operators.joins import anti_join, add_match_flag, semi_join, skew_join
from wavelift.operators.reshape import merge_flags, union_by_name, sum_by_key
from wavelift.plans import confirmation, products, selection, staging
from wavelift.schemas import PROGRESS_FLAGS, SUBSCRIBER_TARGETS, TARGETS, WAVE_COL
from wavelift.settings import DEFAULTS, Settings

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def ack_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the wave's staged records with target acks, including records on only one side."""
    preview = WavePreview.open(spark, source_dir, settings)
    counts_df = sum_by_key(
        staging.RECORD_KEY,
        staging.get_record_keys(preview.staged_tables(), "staged_rows"),
        confirmation.count_acks(preview.sources, preview.wave),
    )
    is_accepted = col("accepted_rows") > 0
    is_rejected = col("rejected_rows") > 0
    outcome_conditions = {
        "unexpected": col("staged_rows") == 0,
        "unanswered": col("answer_rows") == 0,
        "mixed": is_accepted & is_rejected,
        "accepted": is_accepted,
        "rejected": is_rejected,
    }
    return counts_df.withColumn(
        "outcome", case_when(outcome_conditions, "pending")
    ).drop("answer_rows")


def partial_attr_loads(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find services treated as confirmed although only some characteristics were accepted.

    Confirmation requires only one of the six to be accepted; this report lists the missing ones.
    """
    accepted_df = Migration(spark, source_dir, settings).sources.acks(
        target_table="service_attrs", mig_status_flg=codes.ACCEPTED
    )
    missing_attr_exprs = [
        when(~in_any_row(col("attr_name") == name), name)
        for name in codes.CHARACTERISTICS
    ]
    return (
        accepted_df.dropna(subset=["record_id", WAVE_COL])
        .groupBy(col("record_id").alias("subscriber_id"), WAVE_COL)
        .agg(array_compact(array(*missing_attr_exprs)).alias("missing"))
        .filter(size("missing") > 0)
        .select(
            "subscriber_id",
            WAVE_COL,
            (len(codes.CHARACTERISTICS) - size("missing"))
            .cast("long")
            .alias("accepted_names"),
            array_join("missing", ", ").alias("missing_names"),
        )
    )


def _aggregate_flags(progress_df: DataFrame, *keys: str, extra=()) -> DataFrame:
    """Compute whether each progress flag is 'Y' in any row, per non-null key."""
    flag_aggs = [
        in_any_row(col(flag) == codes.YES).alias(flag) for flag in PROGRESS_FLAGS
    ]
    return progress_df.dropna(subset=list(keys)).groupBy(*keys).agg(*flag_aggs, *extra)


def customer_flag_lockouts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find subscribers excluded from all later waves only because their customer was accepted.

    Their services have not been migrated. ``ever_sent`` is true if the target has any ack for them.
    """
    preview = WavePreview.open(spark, source_dir, settings)
    min_customer_id = F.min("customer_id").alias("customer_id")
    flags_df = _aggregate_flags(
        preview.confirmed_progress(), "subscriber_id", extra=[min_customer_id]
    )
    has_subscriber_flag = any_of(
        col(TARGETS[table].progress_flag) for table in SUBSCRIBER_TARGETS
    )
    locked_out_df = flags_df.filter(
        col(TARGETS["customers"].progress_flag) & ~has_subscriber_flag
    )
    acks_df = preview.sources.acks(target_table=SUBSCRIBER_TARGETS)
    acks_df = acks_df.selectExpr("record_id AS subscriber_id")
    return add_match_flag(
        locked_out_df.select("subscriber_id", "customer_id"),
        acks_df,
        "subscriber_id",
        "ever_sent",
    )


def customer_migration_status(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count fully migrated, partially migrated and unmigrated subscribers per customer.

    A customer in the ``split`` state has to be served from both systems.
    """
    progress_df = WavePreview.open(spark, source_dir, settings).confirmed_progress()
    flag_cols = [col(flag) for flag in PROGRESS_FLAGS]
    counts_df = (
        _aggregate_flags(progress_df, "customer_id", "subscriber_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("subscribers"),
            count_if(all_of(flag_cols)).alias("fully_moved"),
            count_if(any_of(flag_cols) & ~all_of(flag_cols)).alias("partly_moved"),
            count_if(~any_of(flag_cols)).alias("not_moved"),
        )
    )
    state_conditions = {
        "done": col("fully_moved") == col("subscribers"),
        "waiting": col("not_moved") == col("subscribers"),
    }
    return counts_df.withColumn("state", case_when(state_conditions, otherwise="split"))


def wave_scorecard(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count listed, acknowledged, accepted and cumulative accepted subscribers per wave."""
    migration = Migration(spark, source_dir, settings)
    acks_df = migration.sources.acks(target_table="services").selectExpr(
        "record_id AS subscriber_id",
        WAVE_COL,
        "true AS answered",
        f"mig_status_flg = '{codes.ACCEPTED}' AS accepted",
    )
    whitelist_df = migration.store.read("whitelist").selectExpr(
        "subscriber_id", WAVE_COL, "true AS listed"
    )
    flags_df = merge_flags(["subscriber_id", WAVE_COL], whitelist_df, acks_df).filter(
        "listed"
    )
    # In both windows, each partition holds at most one row per wave.
    subscriber_window = Window.partitionBy("subscriber_id")
    first_accepted_wave = F.min(when(col("accepted"), col(WAVE_COL))).over(
        subscriber_window
    )
    has_subscriber_id = col("subscriber_id").isNotNull()
    wave_counts_df = (
        flags_df.withColumn("newly_accepted", first_accepted_wave == col(WAVE_COL))
        .groupBy(WAVE_COL)
        .agg(
            *[
                count_if(has_subscriber_id & col(flag)).alias(flag)
                for flag in ("listed", "answered", "accepted", "newly_accepted")
            ]
        )
    )
    return wave_counts_df.select(
        WAVE_COL,
        "listed",
        "answered",
        "accepted",
        try_divide("accepted", "answered").alias("acceptance_rate"),
        F.sum("newly_accepted").over(Window.orderBy(WAVE_COL)).alias("accepted_so_far"),
    )


def wave_funnel(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the wave's subscriber drop-off at each step from whitelist to target acceptance.

    Each ``step`` counts the subscribers that pass it and all earlier steps; ``lost`` is its drop-off.
    ``complete`` means rows exist in all three service tables; ``valid`` means no validation failures.
    """
    preview = WavePreview.open(spark, source_dir, settings, SUBSCRIBER_TARGETS)
    staged_dfs = [
        df.selectExpr("service_instance_id AS subscriber_id", f"true AS {table}")
        for table, df in preview.staged_tables(SUBSCRIBER_TARGETS).items()
    ]
    accepted_df = confirmation.get_accepted_acks(preview.sources, preview.wave).filter(
        "target_table = 'services'"
    )
    flags_df = merge_flags(
        "subscriber_id",
        preview.listed().select(
            "subscriber_id",
            col("subscriber_id").isNotNull().alias("listed"),
            selection.is_eligible().alias("selected"),
        ),
        *staged_dfs,
        preview.failed().selectExpr("subscriber_id", "true AS failed"),
        accepted_df.selectExpr("record_id AS subscriber_id", "true AS accepted"),
    )
    step_conditions = {
        "listed": col("listed"),
        "selected": col("selected"),
        "staged": col("services"),
        "complete": col("service_attrs") & col("service_points"),
        "valid": ~col("failed"),
        "accepted": col("accepted"),
    }
    step_counts = [
        count_if(condition)
        for condition in accumulate(step_conditions.values(), operator.and_)
    ]
    step_structs = [
        struct(
            lit(i + 1).cast("long").alias("place"),
            lit(step).alias("step"),
            step_counts[i].alias("subscribers"),
            (step_counts[max(i - 1, 0)] - step_counts[i]).alias("lost"),
        )
        for i, step in enumerate(step_conditions)
    ]
    return flags_df.agg(array(*step_structs).alias("lines")).select(inline("lines"))


def approx_ack_latency(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate latency percentiles from first listing to first acceptance, per wave and table.

    Latency is in seconds. A mergeable sketch avoids sorting a wave's latencies in one partition.
    """
    migration = Migration(spark, source_dir, settings)
    first_listed_df = (
        migration.store.read("whitelist")
        .dropna(subset="created")
        .groupBy("subscriber_id", WAVE_COL)
        .agg(F.min("created").alias("listed_at"))
    )
    first_accepted_df = (
        confirmation.get_accepted_acks(migration.sources)
        .filter((col("target_table") != "customers") & col("created").isNotNull())
        .groupBy(col("record_id").alias("subscriber_id"), WAVE_COL, "target_table")
        .agg(F.min("created").alias("accepted_at"))
    )
    latency = seconds_between(col("listed_at"), col("accepted_at")).cast("double")
    percentiles = percentile_approx(
        latency, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        skew_join(first_accepted_df, first_listed_df, ["subscriber_id", WAVE_COL])
        .groupBy(WAVE_COL, "target_table")
        .agg(
            count("*").alias("records"),
            *[percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)],
        )
    )


def unsupported_flags(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find 'Y' flags in the progress table with no matching accepted ack in any wave.

    Each excludes a subscriber from all waves without evidence of migration. ``record_id`` is the
    ID the target should have accepted: the subscriber's, or the row's customer ID, which may be
    null or stale.
    """
    migration = Migration(spark, source_dir, settings)
    set_flags_df = confirmation.unpivot_flags(migration.store.read("progress")).filter(
        "is_set"
    )
    accepted_df = confirmation.get_accepted_acks(migration.sources)
    unmatched_df = anti_join(set_flags_df, accepted_df, ["target_table", "record_id"])
    return unmatched_df.select("subscriber_id", "flag_name", "record_id").distinct()


def repeated_loads(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find records accepted in multiple waves, which may be duplicated in the target."""
    accepted_df = confirmation.get_accepted_acks(
        Migration(spark, source_dir, settings).sources
    )
    return (
        accepted_df.groupBy("target_table", "record_id")
        .agg(
            count_distinct(WAVE_COL).alias("waves_accepted"),
            F.min(WAVE_COL).alias("first_wave"),
            F.max(WAVE_COL).alias("last_wave"),
        )
        .filter("waves_accepted > 1")
    )


def provisioning_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find live internet subscribers whose migration progress and provisioning status disagree.

    ``not_provisioned``: the target accepted the service, but no product is marked as provisioned.
    ``not_recorded``: all products are provisioned, but the progress table has no accepted service.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    live_products_df = sources.products(prod_num=codes.INTERNET_CODE).filter(
        products.is_live()
    )
    subscribers_df = semi_join(
        products.get_known_subscribers(sources), live_products_df, "prod_ident"
    )
    flags_df = union_by_name(
        add_match_flag(
            subscribers_df,
            products.get_provisioned_products(sources),
            "prod_ident",
            "provisioned",
        ),
        migration.store.read("progress").select("subscriber_id", "service_flg"),
    )
    is_recorded = in_any_row(col("service_flg") == codes.YES)
    gap_conditions = {
        "not_provisioned": is_recorded & ~bool_or("provisioned"),
        "not_recorded": ~is_recorded & bool_and("provisioned"),
    }
    return (
        flags_df.groupBy("subscriber_id")
        .agg(case_when(gap_conditions).alias("gap"))
        .dropna()
    )
