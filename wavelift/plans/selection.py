"""Subscriber selection and exclusion rules for a migration wave."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wavelift import codes
from wavelift.functions.logic import any_of, in_any_row, total
from wavelift.functions.times import timestamp_ntz_literal
from wavelift.operators.changes import get_merge_inserts, update, update_in
from wavelift.operators.joins import null_aware_anti_join, skew_join
from wavelift.operators.reshape import COPIES_COL, repeat, union_by_name
from wavelift.plans.orders import OPEN_REASONS, open_order_links
from wavelift.plans.products import (
    dsl_chain_counts,
    get_due_products,
    subscriber_products,
    get_subscriber_tariffs,
)
from wavelift.schemas import PROGRESS_FLAGS, TARGETS, WAVE_COL
from wavelift.settings import Options
from wavelift.sources.inputs import Sources

_EXCLUDED = {"mig_status_flg": codes.NO}


def is_eligible() -> Column:
    """Match whitelist rows flagged as eligible for migration."""
    return col("mig_status_flg") == codes.YES


def _is_excluded() -> Column:
    return col("mig_status_flg").eqNullSafe(codes.NO)


def get_selected_subscribers(whitelist: DataFrame) -> DataFrame:
    """Return the non-null ``subscriber_id`` of eligible whitelist rows, keeping duplicates."""
    return whitelist.filter(is_eligible()).select("subscriber_id").dropna()


def get_migrated_subscribers(progress: DataFrame, options: Options) -> DataFrame:
    """Return the ``subscriber_id`` of progress rows with any load accepted by the target."""
    ignored_flag = (
        TARGETS["customers"].progress_flag if options.ignore_customer_flag else None
    )
    has_started = any_of(
        col(flag) == codes.YES for flag in PROGRESS_FLAGS if flag != ignored_flag
    )
    return progress.filter(has_started).select("subscriber_id").dropna()


def unblocked_subscriptions(sources: Sources) -> DataFrame:
    """Return ``subscriber_id``, ``sub_type``, ``copies`` of unmigrated live internet subscriptions.

    Subscribers with an open order item are excluded. Open orders are materialized first because
    they are read twice here and once more by :func:`find_exclusions`.
    """
    sources.keep(open_order_links)
    blocked = sources.derived(open_order_links).filter("open_item")
    subscriptions = subscriber_products(
        sources, due=get_due_products(sources, prod_num=codes.INTERNET_CODE)
    )
    subscriptions = subscriptions.selectExpr(
        "subscriber_id", "prod_num AS sub_type", COPIES_COL
    )
    return null_aware_anti_join(subscriptions, blocked, "subscriber_id")


def precompute_selection(sources: Sources) -> None:
    """Materialize the expensive, source-only selection steps once for reuse across waves."""
    sources.split_attributes()
    sources.keep(dsl_chain_counts, unblocked_subscriptions)


def get_candidates(sources: Sources, wave: int) -> DataFrame:
    """Return the wave's new whitelist rows before exclusions are applied."""
    sources.keep(unblocked_subscriptions)
    return repeat(sources.derived(unblocked_subscriptions)).withColumns(
        {"mig_status_flg": lit(codes.YES), WAVE_COL: lit(wave).cast("long")}
    )


def build_whitelist_entries(
    sources: Sources, wave: int, run_time: datetime
) -> DataFrame:
    """Return the :func:`get_candidates` rows with ``created`` set to the run timestamp."""
    return get_candidates(sources, wave).withColumn(
        "created", timestamp_ntz_literal(run_time)
    )


def deactivate_wave(whitelist: DataFrame, wave: int) -> DataFrame:
    """Set a wave's rows to 'N'. Whitelist rows are never deleted."""
    return update(whitelist, col(WAVE_COL) == wave, _EXCLUDED)


def exclude_subscribers(
    whitelist: DataFrame, subscribers: DataFrame, wave: int
) -> DataFrame:
    """Set the given subscribers' rows in the wave to 'N'."""
    return update_in(
        whitelist, subscribers, "subscriber_id", _EXCLUDED, col(WAVE_COL) == wave
    )


def apply_holds(whitelist: DataFrame, holds: DataFrame) -> DataFrame:
    """Set rows that match ``holds`` on subscriber and wave to 'N'."""
    return update_in(whitelist, holds, ["subscriber_id", WAVE_COL], _EXCLUDED)


def find_exclusions(
    sources: Sources, progress: DataFrame, options: Options
) -> DataFrame:
    """Return one row per subscriber with any exclusion reason, with a flag for each reason.

    The reasons are ``open_item``, ``open_header``, ``moved`` and ``multi_dsl``.
    """
    migrated = get_migrated_subscribers(progress, options).withColumn(
        "moved", lit(True)
    )
    return (
        union_by_name(
            sources.derived(open_order_links), get_subscriber_tariffs(sources), migrated
        )
        .groupBy("subscriber_id")
        .agg(
            *[in_any_row(reason).alias(reason) for reason in (*OPEN_REASONS, "moved")],
            (total(COPIES_COL) > 1).alias("multi_dsl"),
        )
        .filter("open_item OR open_header OR moved OR multi_dsl")
    )


def build_exclusion_rules(is_current_wave: Column) -> dict[str, Column]:
    """Build the exclusion predicates for whitelist rows joined to :func:`find_exclusions`.

    Multiple DSL lines or a previous migration exclude a subscriber from every wave. An open order
    header only excludes rows in the wave being selected, identified by ``is_current_wave``.
    """
    return {
        "multi_dsl": col("multi_dsl"),
        "open_header": col("open_header") & is_current_wave,
        "migrated": col("moved"),
    }


def apply_exclusions(
    whitelist: DataFrame, exclusions: DataFrame, wave: int
) -> DataFrame:
    """Set rows matching :func:`build_exclusion_rules` to 'N' with one join of non-excluded rows."""
    evaluated = skew_join(
        whitelist.filter(~_is_excluded()), exclusions, "subscriber_id", "left"
    )
    should_exclude = any_of(build_exclusion_rules(col(WAVE_COL) == wave).values())
    evaluated = update(evaluated, should_exclude, _EXCLUDED).select(whitelist.columns)
    return union_by_name(evaluated, whitelist.filter(_is_excluded()))


def get_affected_waves(
    whitelist: DataFrame, exclusions: DataFrame, wave: int
) -> set[int | None]:
    """Return the waves in which :func:`apply_exclusions` would update a row."""
    not_excluded = whitelist.filter(~_is_excluded())
    should_exclude = any_of(build_exclusion_rules(col(WAVE_COL) == wave).values())
    waves = (
        skew_join(not_excluded, exclusions, "subscriber_id")
        .filter(should_exclude)
        .select(WAVE_COL)
        .distinct()
    )
    return {row[WAVE_COL] for row in waves.collect()}


def build_new_progress_rows(
    progress: DataFrame, whitelist: DataFrame, options: Options
) -> DataFrame:
    """Build initial progress rows for whitelisted subscribers missing from ``progress``.

    Each of their whitelist rows produces one, regardless of wave or flag, unless ``register_once``
    is set to deduplicate them and drop null IDs.
    """
    subscribers = whitelist.select("subscriber_id")
    if options.register_once:
        subscribers = subscribers.dropna().distinct()
    initial_rows = subscribers.withColumns(
        {flag: lit(codes.NO) for flag in PROGRESS_FLAGS}
    )
    return get_merge_inserts(progress, initial_rows, "subscriber_id")
