"""Subscriber and product information derived from captured and fulfilled orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wavelift import codes
from wavelift.functions.logic import in_any_row
from wavelift.operators.joins import semi_join, skew_join
from wavelift.operators.reshape import merge_flags, union_by_name, collapse_duplicates
from wavelift.operators.sieve import RowFilter, build_key_prefilter, unsifted
from wavelift.plans.products import get_known_subscribers
from wavelift.sources.inputs import Sources

OPEN_REASONS = ("open_item", "open_header")


def is_open(status_col: str) -> Column:
    """Return whether the status is neither completed nor cancelled. A null status isn't open."""
    return ~col(status_col).isin(*codes.CLOSED_STATUSES)


def get_order_subscribers(sources: Sources) -> DataFrame:
    """Return ``prod_ident``, ``subscriber_id`` for existing captured products, keeping duplicates."""
    product_subscribers = get_known_subscribers(sources, codes.CAPTURE)
    return semi_join(product_subscribers, sources.products(codes.CAPTURE), "prod_ident")


def get_captured_orders(sources: Sources, sift: RowFilter = unsifted) -> DataFrame:
    """Return one row per captured ``order_id``, with ``open_header`` true if any header is open."""
    headers = sift(sources.headers(codes.CAPTURE))
    return headers.groupBy("order_id").agg(
        in_any_row(is_open("order_status")).alias("open_header")
    )


def get_blocking_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join items to :func:`get_captured_orders`, keeping those that are open or have an open header."""
    joined = skew_join(
        items.withColumn("open_item", is_open("item_status")), orders, "order_id"
    )
    return joined.filter("open_item OR open_header")


def open_order_links(sources: Sources) -> DataFrame:
    """Return ``subscriber_id``, ``open_item``, ``open_header`` per product on an open order.

    Closed orders and their products, which are the majority, are prefiltered before any shuffle.
    The product Bloom filter is built from the same items that are joined, all with a non-null
    product, so it reuses their shuffles and needs no separate scan.
    """
    items = sources.items(codes.CAPTURE)
    headers = sources.headers(codes.CAPTURE)
    open_orders = union_by_name(
        items.filter(is_open("item_status")), headers.filter(is_open("order_status"))
    )
    order_filter = build_key_prefilter(open_orders, "order_id")
    items = order_filter(items.filter("prod_ident IS NOT NULL"))
    items = get_blocking_items(items, get_captured_orders(sources, order_filter))
    product_filter = build_key_prefilter(items, "prod_ident")
    existing = product_filter(sources.products(codes.CAPTURE)).selectExpr(
        "prod_ident", "true AS captured"
    )
    products = merge_flags(
        "prod_ident", items.select("prod_ident", *OPEN_REASONS), existing
    )
    blocked = products.filter("captured AND (open_item OR open_header)")
    product_subscribers = product_filter(get_known_subscribers(sources, codes.CAPTURE))
    return skew_join(product_subscribers, blocked, "prod_ident").select(
        "subscriber_id", *OPEN_REASONS
    )


def open_order_subscribers(sources: Sources) -> DataFrame:
    """Return one row of ``subscriber_id``, ``open_item``, ``open_header`` per blocked subscriber."""
    return merge_flags("subscriber_id", open_order_links(sources))


def get_product_add_items(sources: Sources) -> DataFrame:
    """Return ``order_id``, ``prod_ident`` for the fulfilment items that added a product."""
    return sources.items(codes.FULFILMENT, codes.ADD).select("order_id", "prod_ident")


def get_fulfilment_orders(sources: Sources, completed_only: bool = False) -> DataFrame:
    """Return ``order_id`` per fulfilment header row, optionally only for completed customer orders."""
    completed_filters = {
        "obj_id": codes.CUSTOMER_ORDER_KIND,
        "inter_status": codes.COMPLETED,
    }
    headers = sources.headers(
        codes.FULFILMENT, **(completed_filters if completed_only else {})
    )
    return headers.select("order_id")


def count_product_additions(
    sources: Sources, completed_only: bool = False, sift: RowFilter = unsifted
) -> DataFrame:
    """Return ``prod_ident`` per :func:`get_product_add_items` row, with its header count in ``copies``."""
    headers = collapse_duplicates(get_fulfilment_orders(sources, completed_only))
    return skew_join(sift(get_product_add_items(sources)), headers, "order_id").drop(
        "order_id"
    )
