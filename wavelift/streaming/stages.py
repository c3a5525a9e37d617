"""Streaming versions of the wave stages: staging, open-order holds and confirmation.

Each applies the batch job's logic to micro-batches and produces the same tables as that job,
regardless of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from wavelift import codes
from wavelift.jobs.migration import Migration
from wavelift.operators.buckets import BucketedTable
from wavelift.operators.joins import semi_join, skew_join
from wavelift.operators.reshape import union_by_name
from wavelift.plans import orders, selection, staging
from wavelift.schemas import WAVE_COL
from wavelift.session import delete_materialized, run_in_parallel, materialize
from wavelift.sources.inputs import filter_and_clean, select_item_columns
from wavelift.sources.store import Transaction, append, replace
from wavelift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_changes,
    compact,
    deduplicate_stream,
    start_stream,
)


def stage_services_continuously(
    whitelist: DataFrame, migration: Migration, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each subscriber's services exactly once, when its first 'Y' row arrives.

    The product tables are static, so they are joined once at startup and the result is bucketed.
    Each batch reads only the buckets that contain its subscribers.
    """
    sources = migration.sources
    wave = migration.wave
    options = migration.settings.options
    all_products = staging.get_wave_products(sources, None, options, ["services"])
    all_products = BucketedTable(all_products, "subscriber_id")

    def apply_batch(batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        # Write first, so the stateful batch is fully consumed exactly once, regardless of the joins.
        (subscribers,) = txn.write(replace("admitted_subscribers", batch_df))
        products = semi_join(
            all_products.near(subscribers), subscribers, "subscriber_id"
        )
        plan = staging.Staging(sources, materialize(products), wave, options)
        report_writes = migration.ambiguity_report(plan.ambiguities(["services"]))
        txn.write(append("services", plan.table("services"), wave), *report_writes)
        delete_materialized(plan.products)
        compact(txn, "services")
        compact(txn, "ambiguous_matches")

    new_subscribers = deduplicate_stream(
        staging.get_subscribers_to_stage(filter_and_clean(whitelist), wave, options)
    )
    name = f"services_of_wave_{wave}"
    steps = [migration.step("stage services")]
    return start_stream(
        new_subscribers, migration.store, name, apply_batch, pace, steps=steps
    )


def hold_open_orders(
    items: DataFrame, migration: Migration, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Set selected subscribers to 'N' as soon as an open order arrives for them.

    ``items`` is the stream of order items; the selection is a snapshot taken at startup. Blocking
    orders are logged in ``order_holds``, even for subscribers already on hold, and holds are never
    released. Each batch reads only the buckets that contain its orders and products, and writes
    only its own holds.
    """
    sources = migration.sources
    store = migration.store
    wave = migration.wave
    selected_subscribers = selection.get_selected_subscribers(
        store.read("whitelist", wave)
    )
    monitored_subscribers = union_by_name(
        selected_subscribers, store.read("order_holds", wave)
    )
    product_subscribers = semi_join(
        orders.get_order_subscribers(sources), monitored_subscribers, "subscriber_id"
    ).distinct()
    headers, product_subscribers = run_in_parallel(
        migration.spark,
        lambda bucket_args: BucketedTable(*bucket_args),
        [
            (orders.get_captured_orders(sources), "order_id"),
            (product_subscribers, "prod_ident"),
        ],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        blocking_items = orders.get_blocking_items(batch_df, headers.near(batch_df))
        blocking_items = blocking_items.select("order_id", "prod_ident").distinct()
        holds = skew_join(
            product_subscribers.near(batch_df), blocking_items, "prod_ident"
        )
        holds = holds.select(
            "subscriber_id", "order_id", lit(wave).alias(WAVE_COL)
        ).distinct()
        (holds,) = txn.write(append("order_holds", holds, wave))
        if not holds.isEmpty():
            append_changes(txn, "whitelist", holds, wave)
        compact(txn, "order_holds", lambda df: df.distinct())

    captured_items = select_item_columns(filter_and_clean(items, repo=codes.CAPTURE))
    return start_stream(
        captured_items, store, f"holds_of_wave_{wave}", apply_batch, pace
    )


def get_held_subscribers(migration: Migration) -> DataFrame:
    """Summarize the blocking orders for each subscriber put on hold by :func:`hold_open_orders`."""
    holds = migration.store.read("order_holds", migration.wave)
    return holds.groupBy("subscriber_id").agg(
        count_distinct("order_id").alias("blocking_orders"),
        F.min("order_id").alias("first_order"),
    )


def confirm_continuously(
    acks: DataFrame, migration: Migration, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Update the ``progress`` table as acks arrive from the target system.

    Customers are populated before the first batch. Each batch appends only its accepted records to
    the table's change log, which the store merges on read.
    """
    wave = migration.wave
    if not migration.finished("fill customers"):
        migration.fill_customers()

    def apply_batch(batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        if not batch_df.isEmpty():
            append_changes(
                txn, "progress", batch_df.select("target_table", "record_id").distinct()
            )

    accepted_acks = filter_and_clean(
        acks, mig_load_num=wave, mig_status_flg=codes.ACCEPTED
    )
    return start_stream(
        accepted_acks, migration.store, f"confirm_wave_{wave}", apply_batch, pace
    )
