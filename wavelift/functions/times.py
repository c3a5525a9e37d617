"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session time
zone, which shifts timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, hour, lit, make_timestamp_ntz, month, year


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, dropping any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def start_of_hour(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return make_timestamp_ntz(
        year(column), month(column), dayofmonth(column), hour(column), lit(0), lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")
