"""Field validation rules and row count checks that can be applied to any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct, when

from wavelift.functions.logic import all_of, any_of
from wavelift.functions.text import concat_non_null

LABEL_SEPARATOR = ", "


@dataclass(frozen=True)
class FieldRule:
    """A row-level validation rule defined by SQL conditions.

    Attributes:
        labelled: Failure conditions keyed by the label to report, in report order.
        unlabelled: Additional conditions that fail the row without adding a label.
        scope: The condition selecting the rows that the rule applies to.
    """

    labelled: Mapping[str, str]
    unlabelled: Sequence[str] = ()
    scope: str = "true"

    def fails(self) -> Column:
        """Return whether a row violates the rule."""
        conditions = [*self.labelled.values(), *self.unlabelled]
        return expr(self.scope) & any_of(expr(condition) for condition in conditions)

    def labels(self) -> Column:
        """Concatenate a row's failure labels, each followed by a comma and a space; null if none."""
        return concat_non_null(
            *[
                when(expr(condition), label + LABEL_SEPARATOR)
                for label, condition in self.labelled.items()
            ]
        )


def find_rule_violations(
    df: DataFrame, rules: Sequence[FieldRule], id_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_cols`` and ``failed_columns`` per row and violated rule, in a single scan."""
    rule_results = [
        struct(rule.fails().alias("fails"), rule.labels().alias("failed_columns"))
        for rule in rules
    ]
    invalid_rows = df.filter(any_of(rule.fails() for rule in rules))
    return (
        invalid_rows.select(*id_cols, inline(array(*rule_results)))
        .filter("fails")
        .drop("fails")
    )


def find_count_mismatches(
    counts: DataFrame, expected: Mapping[str, int], skip_incomplete: bool = False
) -> DataFrame:
    """Return the rows with an unexpected count, optionally skipping rows where any count is zero."""
    if skip_incomplete:
        counts = counts.filter(all_of(col(name) > 0 for name in expected))
    return counts.filter(
        any_of(col(name) != expected_count for name, expected_count in expected.items())
    )
