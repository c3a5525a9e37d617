"""Predict which subscribers the target system is likely to reject."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wavelift import codes
from wavelift.functions.logic import in_any_row, total
from wavelift.functions.text import decode_prefix
from wavelift.jobs.migration import Migration
from wavelift.models.classifier import (
    LABEL_COL,
    bucketize_count,
    score,
    train,
    build_raw_features,
)
from wavelift.operators.joins import skew_join
from wavelift.operators.reshape import COPIES_COL, union_by_name
from wavelift.plans import products, selection
from wavelift.schemas import WAVE_COL
from wavelift.session import materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources

# Subscriber features: categorical columns are aggregated with min, and counts are summed.
_CATEGORICAL_COLUMNS = ("prod_num", "technology")
_COUNTS = (
    "active",
    "suspended",
    "inactive",
    "other_status",
    "addresses",
    "blank_addresses",
    "dsl_lines",
    "other_lines",
    "typed_customers",
    "untyped_customers",
    "unknown_customers",
)


def predict_load_rejection(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each selected subscriber's probability of rejection, to help prioritize repairs.

    The model is trained only on the target's acknowledgements from earlier waves. It is saved under
    ``models`` in the store, and the saved model is used for scoring.
    """
    migration = Migration(spark, source_dir, settings)
    acks = migration.sources.acks(
        target_table="services", mig_status_flg=(codes.ACCEPTED, codes.REJECTED)
    )
    labels = acks.filter(col(WAVE_COL) < settings.wave).select(
        col("record_id").alias("subscriber_id"),
        (col("mig_status_flg") == codes.REJECTED).alias(LABEL_COL),
    )
    selected_df = selection.get_selected_subscribers(
        migration.store.read("whitelist", settings.wave)
    )
    subscribers = materialize(
        union_by_name(
            _extract_source_features(migration.sources),
            labels,
            selected_df.withColumn("chosen", lit(True)),
        )
        .dropna(subset="subscriber_id")
        .groupBy("subscriber_id")
        .agg(
            *_build_feature_aggregates(),
            F.max(LABEL_COL).alias(LABEL_COL),
            in_any_row("chosen").alias("chosen"),
        )
        .filter(f"chosen OR {LABEL_COL} IS NOT NULL")
        .select(
            "subscriber_id",
            "chosen",
            LABEL_COL,
            build_raw_features(
                {c: col(c) for c in _CATEGORICAL_COLUMNS}
                | {c: bucketize_count(c) for c in _COUNTS}
            ),
        )
    )
    model_path = migration.store.files.path(f"models/load_rejection/{uuid.uuid4().hex}")
    train(subscribers.dropna(subset=LABEL_COL), model_path)
    return score(subscribers.filter("chosen"), model_path, "risk").select(
        "subscriber_id", "risk"
    )


def _build_feature_aggregates() -> list[Column]:
    return [F.min(c).alias(c) for c in _CATEGORICAL_COLUMNS] + [
        total(c).alias(c) for c in _COUNTS
    ]


def _extract_source_features(sources: Sources) -> DataFrame:
    """Extract the categorical and count features of each product linked to a subscriber.

    Provisioning data is excluded: it results from an earlier acceptance and would leak the label.
    """
    known_statuses = ", ".join(
        f"'{status}'" for status in (codes.ACTIVE, codes.SUSPENDED, codes.INACTIVE)
    )
    statuses = sources.products().selectExpr(
        "prod_ident",
        "prod_num",
        f"int(status <=> '{codes.ACTIVE}') AS active",
        f"int(status <=> '{codes.SUSPENDED}') AS suspended",
        f"int(status <=> '{codes.INACTIVE}') AS inactive",
        f"int(status IS NULL OR status NOT IN ({known_statuses})) AS other_status",
    )
    addresses = sources.attribute(codes.ADDRESS_ATTR, "address").selectExpr(
        "prod_ident",
        "1 AS addresses",
        "int(coalesce(trim(address), '') = '') AS blank_addresses",
    )
    lines = products.get_line_tariffs(sources).select(
        "prod_ident", products.dsl_technology().alias("technology")
    )
    lines = products.roll_up_to_subscriptions(sources, lines).selectExpr(
        "prod_ident",
        "technology",
        f"if(technology IS NULL, 0, {COPIES_COL}) AS dsl_lines",
        f"if(technology IS NULL, {COPIES_COL}, 0) AS other_lines",
    )
    has_account_type = decode_prefix(
        "type_code", codes.ACCOUNT_TYPE_BY_PREFIX
    ).isNotNull()
    accounts = (
        sources.accounts()
        .groupBy("customer_id")
        .agg(F.min(has_account_type).alias("typed"))
    )
    customers = skew_join(sources.owners(), accounts, "customer_id", "left").selectExpr(
        "prod_ident",
        "int(typed <=> true) AS typed_customers",
        "int(typed <=> false) AS untyped_customers",
        "int(typed IS NULL) AS unknown_customers",
    )
    features = (
        union_by_name(statuses, addresses, lines, customers)
        .groupBy("prod_ident")
        .agg(*_build_feature_aggregates())
    )
    return skew_join(
        products.get_known_subscribers(sources), features, "prod_ident"
    ).drop("prod_ident")
