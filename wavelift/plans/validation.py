"""Required-field validation and per-subscriber row count reconciliation for a staged wave."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from wavelift import codes, schemas
from wavelift.operators.changes import conform_to_schema, update_from, update_in
from wavelift.operators.joins import find_duplicate_keys, semi_join, skew_join
from wavelift.operators.quality import (
    FieldRule,
    find_count_mismatches,
    find_rule_violations,
)
from wavelift.operators.reshape import get_row_weight, union_by_name, sum_by_key
from wavelift.operators.sieve import build_key_prefilter
from wavelift.plans import selection
from wavelift.plans.products import is_live, is_subscription
from wavelift.plans.staging import to_ambiguity_rows
from wavelift.settings import Options
from wavelift.sources.inputs import Derivation, Sources

# Expected number of rows per subscriber in each table.
EXPECTED_COUNTS = {
    "service_rows": 1,
    "attr_rows": len(codes.CHARACTERISTICS),
    "point_rows": 1,
    "name_rows": 1,
}
COUNT_COLUMNS = {
    "services": "service_rows",
    "service_attrs": "attr_rows",
    "service_points": "point_rows",
}


def build_staging_rules(options: Options) -> dict[str, list[FieldRule]]:
    """Build the field validation rules for each staged table."""
    characteristics = [codes.TECHNOLOGY_CHARACTERISTIC]
    if options.check_tariff:
        characteristics.append(codes.TARIFF_CHARACTERISTIC)
    point_id_cols = ("service_point_id", "access_number")
    return {
        "services": [
            FieldRule({name: f"{name} IS NULL" for name in ("status", "customer_id")})
        ],
        "service_attrs": [
            FieldRule(
                {name: f"name = '{name}' AND value IS NULL" for name in characteristics}
            )
        ],
        "service_points": [
            FieldRule(
                {name: f"{name} = '{codes.ADDRESS_PREFIX}'" for name in point_id_cols}
            ),
            FieldRule({name: f"{name} IS NULL" for name in point_id_cols}),
        ],
    }


def build_name_rules(options: Options) -> list[FieldRule]:
    """Build the required-name rules for each customer type.

    A business missing only a first or family name fails validation without a column label.
    """
    person_checks = {
        "FIRST_NAME": "first_name IS NULL",
        "FAMILY_NAME": "family_name IS NULL",
    }
    return [
        FieldRule(
            {"NAME": "name IS NULL"},
            unlabelled=(
                () if options.business_name_only else tuple(person_checks.values())
            ),
            scope=f"account_type = '{codes.BUSINESS}'",
        ),
        FieldRule(person_checks, scope=f"account_type = '{codes.RESIDENTIAL}'"),
    ]


def get_service_customers(services: DataFrame) -> DataFrame:
    """Return distinct ``subscriber_id``, ``customer_id`` for staged services with a customer."""
    pairs = services.selectExpr("service_instance_id AS subscriber_id", "customer_id")
    return pairs.dropna(subset="customer_id").distinct()


def name_findings(names: DataFrame, services: DataFrame, options: Options) -> DataFrame:
    """Return each distinct customer name violation once per subscriber of that customer."""
    violations = find_rule_violations(
        names, build_name_rules(options), ["customer_id", "account_type"]
    )
    prefiltered = build_key_prefilter(violations, "customer_id")(services)
    joined = skew_join(
        get_service_customers(prefiltered), violations.distinct(), "customer_id"
    )
    return joined.select(
        "subscriber_id", "customer_id", "account_type", "failed_columns"
    )


def error_report(
    staged: Mapping[str, DataFrame],
    name_violations: DataFrame,
    wave: int,
    options: Options,
) -> DataFrame:
    """Build a deduplicated report of a wave's staging rule violations and :func:`name_findings`."""
    violations = {
        table: find_rule_violations(staged[table], rules, ["service_instance_id"])
        for table, rules in build_staging_rules(options).items()
    }
    violations["customer_names"] = name_violations.select(
        "subscriber_id", "failed_columns"
    )
    labelled_dfs = [
        df.toDF("subscriber_id", "failed_columns").withColumn("table_name", lit(table))
        for table, df in violations.items()
    ]
    report = union_by_name(*labelled_dfs).distinct().withColumn("mig_wave", lit(wave))
    return conform_to_schema(report, schemas.STORED_SCHEMAS["errors"])


def _get_subscriptions(sources: Sources, products: DataFrame) -> DataFrame:
    return semi_join(
        sources.subscribers(), products.filter(is_subscription()), "prod_ident"
    )


def _get_active_subscriptions(sources: Sources) -> DataFrame:
    return _get_subscriptions(sources, sources.products(status=codes.ACTIVE))


def _get_live_subscriptions(sources: Sources) -> DataFrame:
    return _get_subscriptions(sources, sources.products().filter(is_live()))


def _get_distinct_owners(sources: Sources) -> DataFrame:
    return sources.owners().distinct()


def get_crosswalk_inputs(options: Options) -> tuple[Derivation, Derivation]:
    """Return the whitelist-independent derivations of product subscribers and customers."""
    use_live = options.crosswalk_live_products
    return (
        _get_live_subscriptions if use_live else _get_active_subscriptions
    ), _get_distinct_owners


def crosswalk(sources: Sources, whitelist: DataFrame, options: Options) -> DataFrame:
    """Return distinct pairs of whitelisted subscriber and customer for active subscriptions.

    All whitelist rows are considered, regardless of wave or flag, as are provisioned products.
    """
    subscriptions, owners = map(sources.derived, get_crosswalk_inputs(options))
    whitelisted = semi_join(subscriptions, whitelist, "subscriber_id").distinct()
    pairs = skew_join(whitelisted, owners, "prod_ident")
    pairs = pairs.select("subscriber_id", "customer_id").distinct()
    return conform_to_schema(
        pairs, schemas.STORED_SCHEMAS["crosswalk"], by_position=True
    )


def select_crosswalk_customers(crosswalk_table: DataFrame) -> DataFrame:
    """Rename the crosswalk columns to ``subscriber_id``, ``customer_id``."""
    return crosswalk_table.toDF("subscriber_id", "customer_id")


def get_staged_row_counts(staged: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return, per staged table, each row's ``subscriber_id`` and the row count it represents."""
    subscriber_id = col("service_instance_id").alias("subscriber_id")
    return [
        staged[table].select(
            subscriber_id, get_row_weight(staged[table]).alias(count_col)
        )
        for table, count_col in COUNT_COLUMNS.items()
    ]


def miscounted(
    staged: Mapping[str, DataFrame],
    names: DataFrame,
    crosswalk_table: DataFrame,
    wave_whitelist: DataFrame,
    options: Options,
) -> DataFrame:
    """Return subscribers with row count mismatches, along with their four counts.

    ``staged``, ``names`` and ``wave_whitelist`` cover a single wave. Subscribers missing from any
    table are skipped, unless ``reconcile_missing`` is set to check every selected subscriber.
    """
    names_per_customer = names.groupBy("customer_id").agg(count("*").alias("name_rows"))
    name_counts = skew_join(
        select_crosswalk_customers(crosswalk_table), names_per_customer, "customer_id"
    )
    count_dfs = [
        *get_staged_row_counts(staged),
        name_counts.select("subscriber_id", "name_rows"),
    ]
    if not options.reconcile_missing:
        counts = sum_by_key("subscriber_id", *count_dfs).dropna()
        return find_count_mismatches(counts, EXPECTED_COUNTS, skip_incomplete=True)
    selected = selection.get_selected_subscribers(wave_whitelist).withColumn(
        "chosen", lit(1)
    )
    counts = (
        sum_by_key("subscriber_id", *count_dfs, selected)
        .filter("chosen > 0")
        .drop("chosen")
    )
    return find_count_mismatches(counts, EXPECTED_COUNTS)


def whitelist_check(
    wave_whitelist: DataFrame, crosswalk_table: DataFrame, mismatches: DataFrame
) -> DataFrame:
    """Snapshot the wave's whitelist with customer IDs, flagging :func:`miscounted` rows as 'X'."""
    snapshot = wave_whitelist.withColumn("customer_id", lit(None).cast("string"))
    snapshot = update_from(
        snapshot, select_crosswalk_customers(crosswalk_table), "subscriber_id"
    )
    snapshot = update_in(
        snapshot, mismatches, "subscriber_id", {"mig_status_flg": codes.COUNT_MISMATCH}
    )
    return conform_to_schema(
        snapshot, schemas.STORED_SCHEMAS["whitelist_check"], by_position=True
    )


def find_snapshot_ambiguities(
    wave_whitelist: DataFrame, crosswalk_table: DataFrame
) -> DataFrame:
    """Find the wave's subscribers matching multiple customers in :func:`whitelist_check`."""
    # The join drops null keys anyway. Dropping them here lets the prefilter reuse the same input.
    non_null_pairs = select_crosswalk_customers(crosswalk_table).filter(
        "subscriber_id IS NOT NULL"
    )
    duplicate_keys = find_duplicate_keys(non_null_pairs, "subscriber_id")
    prefiltered = build_key_prefilter(duplicate_keys, "subscriber_id")(wave_whitelist)
    return to_ambiguity_rows(
        semi_join(duplicate_keys, prefiltered, "subscriber_id"), "snapshot"
    )
