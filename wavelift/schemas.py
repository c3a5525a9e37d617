"""Explicit schemas for all input and output tables. Schemas are never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WAVE_COL = "mig_load_num"
BATCH_ID_COL = "batch_id"

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampNTZType()
_BOOL = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + _build_schema(**columns).fields)


NAMES_SCHEMA = _build_schema(
    customer_id=_TEXT,
    first_name=_TEXT,
    family_name=_TEXT,
    account_type=_TEXT,
    customer_code=_TEXT,
    mig_status_flg=_TEXT,
    mig_load_num=_LONG,
    created=_TIME,
    name=_TEXT,
)
ACKS_SCHEMA = _build_schema(
    record_id=_TEXT,
    target_table=_TEXT,
    attr_name=_TEXT,
    mig_load_num=_LONG,
    mig_status_flg=_TEXT,
    created=_TIME,
)
WHITELIST_SCHEMA = _build_schema(
    subscriber_id=_TEXT,
    order_id=_TEXT,
    sub_type=_TEXT,
    mig_status_flg=_TEXT,
    mig_load_num=_LONG,
    created=_TIME,
)
PROGRESS_SCHEMA = _build_schema(
    subscriber_id=_TEXT,
    service_flg=_TEXT,
    service_attr_flg=_TEXT,
    service_point_flg=_TEXT,
    customer_flg=_TEXT,
    customer_id=_TEXT,
)

# Schemas of the tables in an input directory.
INPUT_SCHEMAS = {
    "products": _build_schema(
        ident=_TEXT, parent_ident=_TEXT, prod_num=_TEXT, status=_TEXT, repo=_TEXT
    ),
    "product_attrs": _build_schema(
        prod_ident=_TEXT, prod_spec_char_ident=_TEXT, val=_TEXT, repo=_TEXT
    ),
    "product_roles": _build_schema(
        prod_ident=_TEXT,
        involve_role=_TEXT,
        ref_party_ident=_TEXT,
        ref_busn_ident=_TEXT,
    ),
    "product_specs": _build_schema(prod_num=_TEXT, name=_TEXT),
    "order_headers": _build_schema(
        ident=_TEXT,
        inter_date_compl=_TIME,
        obj_id=_TEXT,
        inter_status=_TEXT,
        created=_TIME,
        repo=_TEXT,
    ),
    "order_items": _build_schema(
        ident=_TEXT,
        busn_inter_ident=_TEXT,
        prod_ident=_TEXT,
        actn=_TEXT,
        inter_status=_TEXT,
        repo=_TEXT,
    ),
    "order_attrs": _build_schema(order_ident=_TEXT, att_name=_TEXT, att_val=_TEXT),
    "accounts": _build_schema(integration_id=_TEXT, accnt_type_cd=_TEXT),
    "customer_names": extend_schema(NAMES_SCHEMA, repo=_TEXT),
    "load_acks": ACKS_SCHEMA,
    "whitelist": WHITELIST_SCHEMA,
    "progress": PROGRESS_SCHEMA,
}


@dataclass(frozen=True)
class TargetTable:
    """One of the four tables that the target system loads."""

    schema: StructType
    record_column: str
    progress_flag: str
    progress_key: str


TARGETS = {
    "services": TargetTable(
        _build_schema(
            name=_TEXT,
            service_instance_id=_TEXT,
            status=_TEXT,
            customer_id=_TEXT,
            product_code=_TEXT,
            service_description=_TEXT,
            mig_load_num=_LONG,
        ),
        record_column="service_instance_id",
        progress_flag="service_flg",
        progress_key="subscriber_id",
    ),
    "service_attrs": TargetTable(
        _build_schema(
            service_instance_id=_TEXT, name=_TEXT, value=_TEXT, mig_load_num=_LONG
        ),
        record_column="service_instance_id",
        progress_flag="service_attr_flg",
        progress_key="subscriber_id",
    ),
    "service_points": TargetTable(
        _build_schema(
            service_instance_id=_TEXT,
            service_point_id=_TEXT,
            service_type=_TEXT,
            access_number=_TEXT,
            mig_load_num=_LONG,
        ),
        record_column="service_instance_id",
        progress_flag="service_point_flg",
        progress_key="subscriber_id",
    ),
    "customers": TargetTable(
        _build_schema(
            customer_id=_TEXT,
            customer_code=_TEXT,
            account_type=_TEXT,
            mig_load_num=_LONG,
        ),
        record_column="customer_id",
        progress_flag="customer_flg",
        progress_key="customer_id",
    ),
}
SUBSCRIBER_TARGETS = ("services", "service_attrs", "service_points")
PROGRESS_FLAGS = tuple(target.progress_flag for target in TARGETS.values())

# Outputs delivered to the target system in addition to its four tables.
MANIFEST_SCHEMA = _build_schema(
    table_name=_TEXT, delivered_rows=_LONG, held_rows=_LONG, delivered_records=_LONG
)
ATTRIBUTE_LINES_SCHEMA = StructType(
    [StructField("line_number", _LONG), *TARGETS["service_attrs"].schema]
)

# Tables that a wave modifies, from selection through confirmation.
WAVE_TABLE_SCHEMAS = {
    "whitelist": WHITELIST_SCHEMA,
    "progress": PROGRESS_SCHEMA,
    **{name: target.schema for name, target in TARGETS.items()},
    "customer_names": NAMES_SCHEMA,
    "errors": _build_schema(
        subscriber_id=_TEXT, table_name=_TEXT, failed_columns=_TEXT, mig_wave=_LONG
    ),
    "crosswalk": _build_schema(
        subscriber_id_surrogate=_TEXT, customer_id_surrogate=_TEXT
    ),
    "whitelist_check": _build_schema(
        **{f"{field.name}_check": field.dataType for field in WHITELIST_SCHEMA},
        customer_id_check=_TEXT,
    ),
}

_OVERDUE_SCHEMA = _build_schema(
    subscriber_id=_TEXT, mig_load_num=_LONG, selected_at=_TIME, due_at=_TIME
)

# Schemas of all tables that a store can contain.
STORED_SCHEMAS = {
    **WAVE_TABLE_SCHEMAS,
    "ambiguous_matches": _build_schema(
        kind=_TEXT, match_key=_TEXT, match_count=_LONG, run_id=_TEXT, mig_load_num=_LONG
    ),
    "accepted_records": _build_schema(
        target_table=_TEXT,
        record_id=_TEXT,
        accepted_rows=_LONG,
        first_accepted=_TIME,
        last_accepted=_TIME,
        mig_load_num=_LONG,
    ),
    "extracted_names": NAMES_SCHEMA,
    "quarantined_names": extend_schema(NAMES_SCHEMA, verdict=_TEXT, raw_line=_TEXT),
    "replay_summary": _build_schema(
        mig_load_num=_LONG,
        listed_rows=_LONG,
        selected_rows=_LONG,
        progress_rows=_LONG,
        started_rows=_LONG,
        finished_rows=_LONG,
    ),
    # Maintained by streaming queries.
    "ack_counts": _build_schema(
        target_table=_TEXT,
        hour_start=_TIME,
        accepted=_LONG,
        rejected=_LONG,
        undecided=_LONG,
        alert=_BOOL,
        batch_id=_LONG,
    ),
    "completed_services": _build_schema(
        subscriber_id=_TEXT,
        mig_load_num=_LONG,
        started_at=_TIME,
        completed_at=_TIME,
        batch_id=_LONG,
    ),
    "latest_names": extend_schema(NAMES_SCHEMA, batch_id=_LONG),
    "admitted_subscribers": _build_schema(subscriber_id=_TEXT),
    "order_holds": _build_schema(
        subscriber_id=_TEXT, order_id=_TEXT, mig_load_num=_LONG
    ),
    "overdue_selections": _OVERDUE_SCHEMA,
    # Change logs that streaming queries append to instead of rewriting the base table.
    "progress_changes": _build_schema(target_table=_TEXT, record_id=_TEXT),
    "whitelist_changes": _build_schema(subscriber_id=_TEXT, mig_load_num=_LONG),
    "overdue_selections_changes": extend_schema(
        _OVERDUE_SCHEMA, period=_LONG, earliest=_TIME, latest=_TIME
    ),
}
