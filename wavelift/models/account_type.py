"""Predict whether an account without a usable type code is a business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, signum, trim, xxhash64

from wavelift import codes
from wavelift.functions.logic import in_any_row, single_distinct_value, total
from wavelift.functions.text import decode_prefix
from wavelift.models.classifier import (
    LABEL_COL,
    bucketize_count,
    score,
    train,
    build_raw_features,
)
from wavelift.operators.joins import skew_join
from wavelift.operators.reshape import union_by_name
from wavelift.session import run_in_parallel, materialize, new_scratch_path
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources

_ORDER_COUNTS = ("business_orders", "residential_orders", "managed_orders")
_COUNTS = ("owned", "paid", "other_roles", *_ORDER_COUNTS)
_MANAGED_CHANNEL = "account_manager"


def infer_account_type(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, folds: int = 3
) -> DataFrame:
    """Estimate the probability that each account is a business from its roles and orders only.

    Staging leaves an account untyped if its code is neither business nor residential; this suggests
    a type for it. Accounts are split into ``folds`` folds and scored out of fold, so the scores of
    typed accounts are free of label leakage and can reveal incorrect type codes.
    """
    sources = Sources(spark, source_dir, settings)
    account_types = sources.accounts().select(
        "customer_id",
        decode_prefix("type_code", codes.ACCOUNT_TYPE_BY_PREFIX).alias("coded_type"),
    )
    accounts = materialize(
        union_by_name(
            account_types.withColumn("has_account", lit(True)),
            _get_role_counts(sources),
        )
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            in_any_row("has_account").alias("has_account"),
            single_distinct_value("coded_type").alias("known_type"),
            *[total(name).alias(name) for name in _COUNTS],
        )
        .filter("has_account")
        .select(
            "customer_id",
            "known_type",
            (col("known_type") == codes.BUSINESS).alias(LABEL_COL),
            pmod(xxhash64("customer_id"), folds).alias("fold"),
            build_raw_features(
                {
                    **{name: bucketize_count(name) for name in _COUNTS},
                    "most_orders": signum(
                        col("business_orders") - col("residential_orders")
                    ),
                }
            ),
        )
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model_path = new_scratch_path(spark, "model")
        train(accounts.filter(~is_held_out).dropna(subset=LABEL_COL), model_path)
        return score(accounts.filter(is_held_out), model_path, "p_business")

    predictions = union_by_name(*run_in_parallel(spark, score_fold, range(folds)))
    return predictions.select("customer_id", "known_type", "p_business")


def _get_role_counts(sources: Sources) -> DataFrame:
    """Return role type indicators per role row, plus the product's order counts for customer roles."""
    order_type = decode_prefix("att_val", codes.ACCOUNT_TYPE_BY_PREFIX)
    is_customer_type_attr = col("att_name") == codes.CUSTOMER_TYPE_ATTR
    order_flags = {
        "business_orders": is_customer_type_attr & (order_type == codes.BUSINESS),
        "residential_orders": is_customer_type_attr & (order_type == codes.RESIDENTIAL),
        "managed_orders": ~is_customer_type_attr
        & (trim("att_val") == _MANAGED_CHANNEL),
    }
    per_order = (
        sources.order_attributes(codes.CUSTOMER_TYPE_ATTR, codes.SALES_CHANNEL_ATTR)
        .groupBy("order_id")
        .agg(
            *[
                in_any_row(flag).cast("int").alias(name)
                for name, flag in order_flags.items()
            ]
        )
    )
    per_product = (
        skew_join(sources.items(codes.FULFILMENT), per_order, "order_id")
        .groupBy("prod_ident")
        .agg(*[F.sum(name).alias(name) for name in _ORDER_COUNTS])
    )
    is_owner = f"role <=> '{codes.CUSTOMER_ROLE}'"
    is_payer = f"role <=> '{codes.PAYER_ROLE}'"
    return skew_join(sources.roles(), per_product, "prod_ident", "left").selectExpr(
        "customer_id",
        f"int({is_owner}) AS owned",
        f"int({is_payer}) AS paid",
        f"int(NOT ({is_owner} OR {is_payer})) AS other_roles",
        *[f"if({is_owner}, {name}, 0) AS {name}" for name in _ORDER_COUNTS],
    )
