"""Boolean expressions and aggregates with consistent null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def is_true(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def case_when(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    branches = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*branches, lit(otherwise))


def in_any_row(condition: Column | str) -> Column:
    """Return whether the condition is true for any row in the group. Never returns null."""
    return is_true(bool_or(condition))


def total(column: Column | str) -> Column:
    """Return the group's sum as a long, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0)).cast("long")


def single_distinct_value(column: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return when(F.min(column) == F.max(column), F.min(column))
