"""Property-based tests of table operation invariants, run on small generated tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import row_multiset, create_df
from wavelift.operators.changes import get_merge_inserts, merge_update, update_from
from wavelift.operators.joins import null_aware_anti_join
from wavelift.operators.reshape import repeat, collapse_duplicates
from wavelift.plans.confirmation import confirmed_progress, fill_customers, set_flags
from wavelift.schemas import PROGRESS_SCHEMA, TARGETS

SCHEMA = "key string, value long"
KEYS = st.sampled_from(["a", "b", "c", None])
TABLES = st.lists(st.tuples(KEYS, st.sampled_from([1, 2, None])), max_size=6)
LEDGERS = st.lists(
    st.tuples(KEYS, *[st.sampled_from("YN")] * len(TARGETS), KEYS), max_size=6
)
ACCEPTANCES = st.lists(st.tuples(st.sampled_from(list(TARGETS)), KEYS), max_size=8)

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


@few_examples
@given(rows=TABLES, others=TABLES)
def test_null_aware_anti_join_matches_sql_not_in(spark, rows, others):
    rows = create_df(spark, SCHEMA, *rows)
    others = create_df(spark, SCHEMA, *others)
    query = "SELECT * FROM {rows} WHERE key NOT IN (SELECT key FROM {others})"
    assert row_multiset(null_aware_anti_join(rows, others, "key")) == row_multiset(
        spark.sql(query, rows=rows, others=others)
    )


@few_examples
@given(target=TABLES, source=TABLES)
def test_updates_keep_all_rows_and_apply_only_unique_matches(spark, target, source):
    key_counts = Counter(key for key, _ in source)
    unique_matches = {
        key: value for key, value in source if key is not None and key_counts[key] == 1
    }
    tables = create_df(spark, SCHEMA, *target), create_df(spark, SCHEMA, *source)
    assert row_multiset(merge_update(*tables, "key")) == row_multiset(
        (k, unique_matches.get(k, v)) for k, v in target
    )
    assert row_multiset(update_from(*tables, "key")) == row_multiset(
        (k, unique_matches.get(k)) for k, _ in target
    )


@few_examples
@given(target=TABLES, source=TABLES)
def test_second_merge_inserts_only_null_keys(spark, target, source):
    target_df = create_df(spark, SCHEMA, *target)
    source_df = create_df(spark, SCHEMA, *source)
    merged_df = target_df.union(get_merge_inserts(target_df, source_df, "key"))
    assert row_multiset(get_merge_inserts(merged_df, source_df, "key")) == row_multiset(
        r for r in source if r[0] is None
    )


@few_examples
@given(rows=TABLES)
def test_repeat_inverts_collapse_duplicates(spark, rows):
    assert row_multiset(
        repeat(collapse_duplicates(create_df(spark, SCHEMA, *rows)))
    ) == row_multiset(rows)


@few_examples
@given(ledger=LEDGERS, accepted=ACCEPTANCES)
def test_flags_are_set_for_accepted_records_and_never_cleared(spark, ledger, accepted):
    def build_expected_row(subscriber_id, *rest):
        *flags, customer_id = rest
        ack_keys = zip(
            TARGETS, [subscriber_id, subscriber_id, subscriber_id, customer_id]
        )
        matches = [
            key is not None and (table, key) in accepted for table, key in ack_keys
        ]
        return (
            subscriber_id,
            *["Y" if matched else flag for matched, flag in zip(matches, flags)],
            customer_id,
        )

    acks = create_df(spark, "target_table string, record_id string", *accepted)
    result = set_flags(create_df(spark, PROGRESS_SCHEMA, *ledger), acks)
    assert row_multiset(result) == row_multiset(
        build_expected_row(*row) for row in ledger
    )


@few_examples
@given(
    ledger=LEDGERS,
    pairs=st.lists(st.tuples(KEYS, KEYS), max_size=4),
    accepted=ACCEPTANCES,
)
@example(
    ledger=[
        (key, *"NNNN", customer_id)
        for key in ("a", "b", "c", None)
        for customer_id in ("c", None)
    ],
    pairs=[("a", "b"), ("b", None), ("c", "a"), ("c", "b"), (None, "b")],
    accepted=[("customers", "b"), ("services", "c"), ("services", None)],
)
def test_confirmed_progress_matches_fill_customers_then_set_flags(
    spark, ledger, pairs, accepted
):
    progress = create_df(spark, PROGRESS_SCHEMA, *ledger)
    crosswalk = create_df(spark, "subscriber string, customer string", *pairs)
    acks = create_df(spark, "target_table string, record_id string", *accepted)
    expected = set_flags(fill_customers(progress, crosswalk), acks)
    assert row_multiset(confirmed_progress(progress, crosswalk, acks)) == row_multiset(
        expected
    )
