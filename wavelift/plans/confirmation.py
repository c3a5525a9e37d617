"""Progress ledger updates based on acknowledgements from the target system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from wavelift import codes
from wavelift.functions.logic import in_any_row
from wavelift.operators.changes import merge_update, update
from wavelift.operators.joins import semi_join, skew_join
from wavelift.operators.reshape import union_by_name, sum_by_key
from wavelift.plans.staging import to_ambiguity_rows
from wavelift.plans.validation import select_crosswalk_customers
from wavelift.schemas import TARGETS
from wavelift.sources.inputs import Sources


def get_accepted_acks(sources: Sources, wave: int | None = None) -> DataFrame:
    """Return the accepted acks with a non-null ``record_id``, for one wave or all waves."""
    return sources.acks(mig_load_num=wave, mig_status_flg=codes.ACCEPTED).dropna(
        subset="record_id"
    )


def _filter_missing_customer(progress: DataFrame) -> DataFrame:
    return progress.filter("customer_id IS NULL AND subscriber_id IS NOT NULL")


def _get_backfill_counts(
    progress: DataFrame, crosswalk: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return rows to sum per subscriber: ``customers``, and ``blanks`` for rows missing a customer."""
    missing = _filter_missing_customer(progress).selectExpr(
        "subscriber_id", "1 AS blanks"
    )
    return (
        select_crosswalk_customers(crosswalk).withColumn("customers", lit(1)),
        missing,
    )


def fill_customers(progress: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Set the unique crosswalk customer on all of a subscriber's rows if any row is missing one."""
    updates = semi_join(
        select_crosswalk_customers(crosswalk),
        _filter_missing_customer(progress),
        "subscriber_id",
    )
    return merge_update(progress, updates, "subscriber_id")


def find_backfill_ambiguities(progress: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find subscribers for which :func:`fill_customers` matches multiple customers or blank rows."""
    customers, missing = _get_backfill_counts(progress, crosswalk)
    counts = sum_by_key("subscriber_id", customers.drop("customer_id"), missing)
    matches = counts.selectExpr("subscriber_id", "customers * blanks AS matches")
    return to_ambiguity_rows(matches.filter("matches > 1"), "progress")


def _build_match_aggregates(
    key: str, records: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return the records that join to the ledger on ``key``, and an existence aggregate per table."""
    tables = [name for name, target in TARGETS.items() if target.progress_key == key]
    keyed_records = records.filter(col("target_table").isin(tables))
    match_aggs = [
        in_any_row(col("target_table") == name).alias(name) for name in tables
    ]
    return keyed_records.select(col("record_id").alias(key), "target_table"), match_aggs


def _match_by_key(key: str, progress: DataFrame, records: DataFrame) -> DataFrame:
    keyed_records, match_aggs = _build_match_aggregates(key, records)
    return skew_join(progress, keyed_records.groupBy(key).agg(*match_aggs), key, "left")


def _match_records(progress: DataFrame, records: DataFrame) -> DataFrame:
    """Add a column per target table that is true if the row has a matching record for that table.

    The three tables keyed by subscriber share one join, and customers need a second.
    """
    return _match_by_key(
        "customer_id", _match_by_key("subscriber_id", progress, records), records
    )


def _set_progress_flags(matched: DataFrame) -> DataFrame:
    for name, target in TARGETS.items():
        matched = update(matched, col(name), {target.progress_flag: codes.YES})
    return matched


def set_flags(progress: DataFrame, accepted: DataFrame) -> DataFrame:
    """Set the flags of accepted records (``target_table``, ``record_id``) to 'Y'.

    One accepted ack is enough, even for a service's six characteristics, and an accepted customer
    flags all its subscribers. The operation is idempotent.
    """
    return _set_progress_flags(_match_records(progress, accepted)).select(
        progress.columns
    )


def clear_flags(progress: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Reset the 'Y' flags of withdrawn records (``target_table``, ``record_id``) to 'N'."""
    matched = _match_records(progress, withdrawn)
    for name, target in TARGETS.items():
        was_set = col(target.progress_flag) == codes.YES
        matched = update(matched, col(name) & was_set, {target.progress_flag: codes.NO})
    return matched.select(progress.columns)


def confirmed_progress(
    progress: DataFrame, crosswalk: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return the ledger after :func:`fill_customers` and then :func:`set_flags`, using two joins.

    All subscriber-level inputs are aggregated at once. The customer flag is set last because it
    depends on the backfilled customer.
    """
    acks, match_aggs = _build_match_aggregates("subscriber_id", accepted)
    grouped = union_by_name(acks, *_get_backfill_counts(progress, crosswalk)).groupBy(
        "subscriber_id"
    )
    should_backfill = expr("sum(customers) = 1 AND sum(blanks) > 0").alias("fills")
    updates = grouped.agg(
        *match_aggs, should_backfill, F.max("customer_id").alias("filled")
    )
    joined = skew_join(progress, updates, "subscriber_id", "left")
    joined = update(joined, col("fills"), {"customer_id": col("filled")})
    return _set_progress_flags(_match_by_key("customer_id", joined, accepted)).select(
        progress.columns
    )


def unpivot_flags(progress: DataFrame) -> DataFrame:
    """Unpivot progress rows with a non-null subscriber into one row per flag, with its record id.

    Returns ``subscriber_id``, ``flag_name``, ``target_table``, ``record_id``, ``is_set``.
    """
    flags = [
        struct(
            lit(target.progress_flag).alias("flag_name"),
            lit(name).alias("target_table"),
            col(target.progress_key).alias("record_id"),
            col(target.progress_flag).eqNullSafe(codes.YES).alias("is_set"),
        )
        for name, target in TARGETS.items()
    ]
    with_subscriber = progress.dropna(subset="subscriber_id")
    return with_subscriber.select("subscriber_id", inline(array(*flags)))


def count_acks(sources: Sources, wave: int) -> DataFrame:
    """Count the wave's total, accepted and rejected acks per ``table_name`` and ``record_id``."""
    status = col("mig_status_flg")
    return (
        sources.acks(mig_load_num=wave)
        .dropna(subset="record_id")
        .groupBy(col("target_table").alias("table_name"), "record_id")
        .agg(
            count("*").alias("answer_rows"),
            count_if(status == codes.ACCEPTED).alias("accepted_rows"),
            count_if(status == codes.REJECTED).alias("rejected_rows"),
        )
    )
