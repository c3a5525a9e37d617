"""Track selections that the target system hasn't acknowledged by their deadline.

A stream-stream outer join would require watermarks, which drop late rows and delay the latest
selections, and it would match each of a subscriber's selections with every ack. Instead, state
holds the earliest and latest ack per period, as in :mod:`wavelift.plans.deadlines`. Each batch
reads only the affected periods, and appends only those periods and its selections to a change log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wavelift import codes
from wavelift.jobs.migration import Migration
from wavelift.operators.reshape import union_by_name
from wavelift.plans.deadlines import PERIOD_KEY, period_index, explode_periods
from wavelift.schemas import WAVE_COL
from wavelift.sources.inputs import filter_and_clean
from wavelift.sources.store import Transaction
from wavelift.streaming.runner import AVAILABLE_NOW, Pace, append_changes, start_stream

_TABLE = "overdue_selections"


def watch_overdue(
    whitelist: DataFrame,
    acks: DataFrame,
    migration: Migration,
    pace: Pace = AVAILABLE_NOW,
    deadline: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Maintain ``overdue_selections``: whitelist 'Y' rows with no service ack by ``due_at``.

    Either stream may lag the other. A selection is listed from its arrival until an on-time ack is
    seen, so while the streams run, readers must compare ``due_at`` with the current time.
    """
    selections = filter_and_clean(whitelist, mig_status_flg=codes.YES).select(
        "subscriber_id",
        WAVE_COL,
        col("created").alias("selected_at"),
        (col("created") + lit(deadline)).alias("due_at"),
    )
    service_acks = filter_and_clean(acks, target_table="services").select(
        col("record_id").alias("subscriber_id"),
        WAVE_COL,
        col("created").alias("answered_at"),
        period_index("created", lit(int(deadline.total_seconds()))).alias("period"),
    )

    def apply_batch(batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        append_changes(txn, _TABLE, batch_df)

    changes = _build_period_changes(selections.dropna(), service_acks.dropna())
    return start_stream(
        changes, migration.store, _TABLE, apply_batch, pace, output_mode="update"
    )


def _build_period_changes(selections: DataFrame, acks: DataFrame) -> DataFrame:
    """Emit each batch's selections and the ``earliest`` and ``latest`` ack per affected period.

    Each selection also adds a placeholder row to its two periods, so that they emit their state.
    """
    events = union_by_name(
        selections, explode_periods(selections).select(PERIOD_KEY), acks
    )
    return events.groupBy(*PERIOD_KEY, "selected_at", "due_at").agg(
        F.min("answered_at").alias("earliest"), F.max("answered_at").alias("latest")
    )
