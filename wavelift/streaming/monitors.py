"""Streaming jobs that maintain monitoring tables without modifying the migration tables.

Acks can arrive weeks late and must still be counted, so none of these streams use a watermark.
Results are independent of batch boundaries and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from wavelift import codes
from wavelift.functions.logic import all_of
from wavelift.functions.times import start_of_hour
from wavelift.jobs.migration import Migration
from wavelift.operators.reshape import sum_by_key
from wavelift.plans.names import get_latest_versions
from wavelift.schemas import NAMES_SCHEMA, SUBSCRIBER_TARGETS, WAVE_COL
from wavelift.sources.inputs import filter_and_clean
from wavelift.sources.store import Transaction
from wavelift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    UpsertedTable,
    deduplicate_stream,
    start_stream,
)

ACK_COUNTS = UpsertedTable("ack_counts", ["target_table", "hour_start"])
COMPLETED_SERVICES = UpsertedTable("completed_services", ["subscriber_id", WAVE_COL])
LATEST_NAMES = UpsertedTable("latest_names", ["customer_id"])


def count_acks(
    acks: DataFrame,
    migration: Migration,
    pace: Pace = AVAILABLE_NOW,
    alert_one_in: int = 5,
) -> StreamingQuery:
    """Maintain ``ack_counts`` with deduplicated ack counts per target table and hour.

    Late acks update the count for their event-time hour. ``alert`` is set when the rejection rate
    exceeds ``1 / alert_one_in``.
    """
    status = col("mig_status_flg")
    is_accepted = status.eqNullSafe(codes.ACCEPTED)
    is_rejected = status.eqNullSafe(codes.REJECTED)
    status_conditions = {
        "accepted": is_accepted,
        "rejected": is_rejected,
        "undecided": ~is_accepted & ~is_rejected,
    }
    alert = col("rejected") * alert_one_in > expr(" + ".join(status_conditions))

    def apply_batch(batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        increments = batch_df.select(
            "target_table",
            start_of_hour("created").alias("hour_start"),
            *[
                condition.cast("long").alias(name)
                for name, condition in status_conditions.items()
            ],
            lit(1).alias("new_rows"),
        )
        counts = sum_by_key(
            ACK_COUNTS.keys, ACK_COUNTS.read(txn).drop("alert"), increments
        )
        ACK_COUNTS.upsert(
            counts.filter("new_rows > 0").withColumn("alert", alert), batch_id, txn
        )

    unique_acks = deduplicate_stream(filter_and_clean(acks).dropna(subset="created"))
    return start_stream(
        unique_acks, migration.store, ACK_COUNTS.name, apply_batch, pace
    )


def announce_completions(
    acks: DataFrame, migration: Migration, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``completed_services``: subscribers with all components accepted in the same wave.

    The components are the service, its service point and its six characteristics. State holds the
    earliest acceptance of each: eight timestamps per subscriber and wave, regardless of duplicates.
    """
    target_table = col("target_table")
    component_filters = [
        target_table == "services",
        target_table == "service_points",
    ] + [
        (target_table == "service_attrs") & (col("attr_name") == name)
        for name in codes.CHARACTERISTICS
    ]
    accepted_times = {
        f"piece_{i}": F.min(when(cond, col("created")))
        for i, cond in enumerate(component_filters)
    }
    completed = (
        filter_and_clean(
            acks, mig_status_flg=codes.ACCEPTED, target_table=SUBSCRIBER_TARGETS
        )
        .dropna(subset=["record_id", WAVE_COL, "created"])
        .groupBy(col("record_id").alias("subscriber_id"), WAVE_COL)
        .agg(*[agg_expr.alias(name) for name, agg_expr in accepted_times.items()])
        .filter(all_of(col(name).isNotNull() for name in accepted_times))
        .withColumns(
            {
                "started_at": least(*accepted_times),
                "completed_at": greatest(*accepted_times),
            }
        )
    )
    return COMPLETED_SERVICES.follow(completed, migration.store, pace)


def follow_names(
    names: DataFrame, migration: Migration, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``latest_names``: each customer's latest remote record, regardless of arrival order."""
    remote_names = filter_and_clean(names, repo=codes.REMOTE).select(NAMES_SCHEMA.names)
    return LATEST_NAMES.follow(get_latest_versions(remote_names), migration.store, pace)
