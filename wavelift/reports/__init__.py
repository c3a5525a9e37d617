"""Reports, which change no table. Each takes a session, an input folder and :class:`Settings`."""

from wavelift.reports.planning import (
    audit_sample,
    migration_groups,
    plan_waves,
    tariff_mix,
)
from wavelift.reports.products import (
    dsl_profiles,
    dsl_profiles_any_depth,
    multi_dsl_subscribers,
    precheck_installed_base,
    product_attribute_record,
    product_tree_roots,
    subscriber_products,
)
from wavelift.reports.selection import (
    eligibility_reasons,
    open_order_ageing,
    open_order_subscribers,
    selection_drift,
    stuck_subscribers,
    whitelist_candidates,
    whitelist_exclusions,
)
from wavelift.reports.source_quality import (
    account_type_conflicts,
    approx_attribute_cardinality,
    approx_heavy_keys,
    duplicate_keys,
    misspelt_codes,
    orphan_references,
    status_order_mismatches,
)
from wavelift.reports.target import (
    ack_reconciliation,
    approx_ack_latency,
    customer_flag_lockouts,
    customer_migration_status,
    partial_attr_loads,
    provisioning_gaps,
    repeated_loads,
    unsupported_flags,
    wave_funnel,
    wave_scorecard,
)
from wavelift.reports.validation import (
    ambiguous_matches,
    check_customer_names,
    crosswalk_gaps,
    reconcile_detail,
    reconcile_with_zeros,
    shared_service_points,
    staged_integrity,
    staging_gaps,
    staging_surplus,
    stale_customer_names,
    top_error_customers,
)

__all__ = [
    "account_type_conflicts",
    "ack_reconciliation",
    "ambiguous_matches",
    "approx_ack_latency",
    "approx_attribute_cardinality",
    "approx_heavy_keys",
    "audit_sample",
    "check_customer_names",
    "crosswalk_gaps",
    "customer_flag_lockouts",
    "customer_migration_status",
    "dsl_profiles",
    "dsl_profiles_any_depth",
    "duplicate_keys",
    "eligibility_reasons",
    "migration_groups",
    "misspelt_codes",
    "multi_dsl_subscribers",
    "open_order_ageing",
    "open_order_subscribers",
    "orphan_references",
    "partial_attr_loads",
    "plan_waves",
    "precheck_installed_base",
    "product_attribute_record",
    "product_tree_roots",
    "provisioning_gaps",
    "reconcile_detail",
    "reconcile_with_zeros",
    "repeated_loads",
    "selection_drift",
    "shared_service_points",
    "staged_integrity",
    "staging_gaps",
    "staging_surplus",
    "stale_customer_names",
    "status_order_mismatches",
    "stuck_subscribers",
    "subscriber_products",
    "tariff_mix",
    "top_error_customers",
    "unsupported_flags",
    "wave_funnel",
    "wave_scorecard",
    "whitelist_candidates",
    "whitelist_exclusions",
]
