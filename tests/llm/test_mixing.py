from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, create_df
from wavelift.llm.mixing import cyclic_weights, mix_sources, plan_mix

SOURCE_COLUMN_DDL = ", source string"


def rows_with_sources() -> list[tuple]:
    rng = Random(3)
    sources = rng.choices(
        ["B", "a", "b", "é", "￿", "🙂", None], [9, 1, 3, 1, 4, 2, 5], k=900
    )
    rows = [
        (n, random_text(rng, rng.randint(1, 90)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        *((*row, "odd") for row in edge_case_rows(rng)),
        (9900, "", "wordless"),
    ]


def expected_source_targets(
    sizes: dict, weights: dict, total_budget: float, max_copies: int
) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        scale = (total_budget - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            s: max_copies * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize("budget", [0.3, 1.5, 3])
def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, budget):
    rows = rows_with_sources()
    docs = create_documents_df(spark, rows, SOURCE_COLUMN_DDL)
    plan = plan_mix(
        docs, cyclic_weights(docs, (5, 2, 1)), budget, max_copies=2
    ).collect()
    assert Counter(row[:3] for row in plan) == Counter(rows)

    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row in plan:
        assert row.size == len(split_words(row.text))
        rows_by_source[row.source].append(row)
        sizes[row.source] += row.size
    sorted_sources = [*sorted(filter(None, sizes)), None]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    for source, target in expected_source_targets(
        sizes, weights, budget * sizes.total(), 2
    ).items():
        source_rows = rows_by_source[source]
        assert all(r.target == pytest.approx(target) for r in source_rows)
        assert {r.source_size for r in source_rows} == {sizes[source]}
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        copy_counts = {r.copies for r in source_rows}
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)


def test_mix_matches_plan_regardless_of_row_order(spark):
    rows = rows_with_sources()
    docs = create_documents_df(spark, rows, SOURCE_COLUMN_DDL)
    weights = create_df(
        spark, "source string, weight int", ("B", 1), ("B", 2), (None, 1), ("a", None)
    )
    plan = plan_mix(docs, weights, budget=0.4).collect()
    mixed_df = mix_sources(
        create_documents_df(spark, rows[::-1], SOURCE_COLUMN_DDL).repartition(5),
        weights,
        budget=0.4,
    )
    assert row_multiset(mixed_df) == Counter(
        row[:3] for row in plan for _ in range(row.copies)
    )
    assert {row.source for row in plan if row.copies} == {"B", None}


def test_sampling_probability_is_proportional_to_importance_and_capped_at_one(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source"
    )
    importance = lit([1, 3, 1000])[(col("doc_id") % 3).cast("int")]
    plan = plan_mix(docs, cyclic_weights(docs, [1]), budget=0.6, importance=importance)
    sampling_rates = dict(plan.groupBy(col("doc_id") % 3).agg(avg("copies")).collect())
    assert sampling_rates == {
        0: pytest.approx(0.2, abs=0.03),
        1: pytest.approx(0.6, abs=0.03),
        2: 1,
    }


@pytest.mark.parametrize("budget", [0.5, 1.4])
def test_large_group_of_duplicate_rows_can_be_partially_sampled(spark, budget):
    rows = [(7, "a b c", "s")] * 600 + [(None, "d e", None)] * 301
    rows += [(n, f"w{n}", "s") for n in range(10, 40)]
    docs = create_documents_df(spark, rows, SOURCE_COLUMN_DDL).repartition(5)
    weights = create_df(spark, "source string, weight int", ("s", 3), (None, 1))
    plan = plan_mix(docs, weights, budget).collect()
    assert Counter(row[:3] for row in plan) == Counter(rows)
    for source, max_doc_size in (("s", 3), (None, 2)):
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= max_doc_size / 2
        )
    mixed_df = mix_sources(
        create_documents_df(spark, rows[::-1], SOURCE_COLUMN_DDL), weights, budget
    )
    assert row_multiset(mixed_df) == Counter(
        row[:3] for row in plan for _ in range(row.copies)
    )


def test_handles_empty_input_null_importance_and_conflicting_columns(spark):
    empty_df = create_documents_df(spark, [], SOURCE_COLUMN_DDL)
    assert plan_mix(empty_df, cyclic_weights(empty_df, [1])).count() == 0
    column_names = ("origin", "draw", "weight", "importance", "whole", "col")
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "a", None), (2, "b", None)], SOURCE_COLUMN_DDL),
        *column_names,
        "size",
    )
    plan = plan_mix(docs, cyclic_weights(docs, [1]), 0.5, importance=lit(None))
    assert_columns_preserved(plan, *column_names)
    assert sorted(row.copies for row in plan.collect()) == [0, 1]
