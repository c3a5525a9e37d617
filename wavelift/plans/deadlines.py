"""Detection of selections that the target hasn't acknowledged by their deadline.

Time is bucketed into periods as long as the timeout. A selection's window then overlaps two periods,
and it is acknowledged if and only if the first period's latest ack or the second's earliest falls
within it. Two timestamps per subscriber, wave and period therefore summarize any number of acks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor

from wavelift.functions.logic import in_any_row
from wavelift.functions.times import seconds_between, timestamp_ntz_literal
from wavelift.operators.joins import skew_join
from wavelift.operators.reshape import union_by_name
from wavelift.schemas import WAVE_COL

PERIOD_KEY = ["subscriber_id", WAVE_COL, "period"]

_EPOCH = datetime(1970, 1, 1)


def period_index(time_col: str, period_seconds: Column) -> Column:
    """Return the index of the period containing a timestamp, counted from the epoch."""
    return floor(
        floor(seconds_between(timestamp_ntz_literal(_EPOCH), col(time_col))).cast(
            "long"
        )
        / period_seconds
    )


def explode_periods(selections: DataFrame) -> DataFrame:
    """Explode each selection into two rows, one per ``period`` from ``selected_at`` to ``due_at``."""
    timeout_seconds = seconds_between(col("selected_at"), col("due_at")).cast("long")
    first_period = period_index("selected_at", timeout_seconds)
    return selections.withColumn(
        "period", explode(array(first_period, first_period + 1))
    )


def still_unanswered(waiting: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the selections in ``waiting`` or ``changes`` that have no on-time ack in ``changes``.

    Each change is either a selection or the ``earliest`` and ``latest`` ack times of a period.
    """
    selections = union_by_name(
        waiting, changes.filter("selected_at IS NOT NULL").select(waiting.columns)
    )
    ack_bounds = (
        changes.filter("earliest IS NOT NULL")
        .groupBy(*PERIOD_KEY)
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
    )
    is_on_time = expr(
        "earliest BETWEEN selected_at AND due_at OR latest BETWEEN selected_at AND due_at"
    )
    return (
        skew_join(explode_periods(selections), ack_bounds, PERIOD_KEY, "left")
        .groupBy(*waiting.columns)
        .agg(in_any_row(is_on_time).alias("answered"))
        .filter("NOT answered")
    )
