"""Synchronization of the local copy of customer names maintained by another system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wavelift.operators.changes import get_merge_inserts
from wavelift.operators.joins import anti_join, add_match_flag
from wavelift.operators.reshape import max_row_per_key, union_by_name
from wavelift.schemas import NAMES_SCHEMA, WAVE_COL
from wavelift.session import materialize
from wavelift.settings import Options
from wavelift.sources.inputs import Sources

# Versions are ordered by creation time; the other columns are tie-breakers for determinism.
_VERSION_ORDER = (
    "created",
    WAVE_COL,
    "first_name",
    "family_name",
    "account_type",
    "customer_code",
    "mig_status_flg",
    "name",
)


def find_missing_names(
    sources: Sources, local: DataFrame, wave: int, options: Options
) -> DataFrame:
    """Return the remote rows to copy: all rows of customers with no local row in this wave.

    Rows from other waves also qualify and keep their own wave, so a later run copies them again.
    """
    remote = sources.remote_names(wave if options.sync_own_wave_names else None)
    return get_merge_inserts(local, remote, "customer_id", scope=col(WAVE_COL) == wave)


def get_latest_versions(names: DataFrame) -> DataFrame:
    """Return the latest full row for each non-null ``customer_id``. ``names`` may be a stream."""
    with_customer = names.filter(col("customer_id").isNotNull())
    return max_row_per_key(with_customer, "customer_id", _VERSION_ORDER).select(
        NAMES_SCHEMA.names
    )


def upsert_names(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Upsert each remote customer's latest row into ``local``, and add an ``action`` column.

    ``remote`` is read once and materialized because it may change between reads.
    """
    latest = materialize(get_latest_versions(remote))
    incoming = add_match_flag(latest, local, "customer_id", "known")
    incoming = incoming.selectExpr(
        *NAMES_SCHEMA.names, "if(known, 'updated', 'inserted') AS action"
    )
    unchanged = anti_join(local, latest, "customer_id").withColumn(
        "action", lit("kept")
    )
    return union_by_name(incoming, unchanged)
