from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.estate import Estate
from tests.support import row_multiset, get_final_plan, create_df
from wavelift import ExternalTable, Options, Settings
from wavelift.operators.joins import (
    anti_join,
    lookup_unique,
    add_match_flag,
    null_aware_anti_join,
    find_duplicate_keys,
    semi_join,
    skew_join,
)
from wavelift.plans.staging import get_wave_products
from wavelift.schemas import INPUT_SCHEMAS
from wavelift.sources.inputs import Sources


@pytest.fixture
def left(spark):
    return create_df(
        spark, "key string, l long", ("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)
    )


@pytest.fixture
def right(spark):
    return create_df(
        spark, "key string, r long", ("a", 5), ("a", 5), ("b", 6), ("d", 7), (None, 8)
    )


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_skew_join_matches_regular_join(left, right, how):
    result = skew_join(left, right, "key", how)
    expected = left.join(right, "key", how)
    assert result.columns == expected.columns
    assert row_multiset(result) == row_multiset(expected)


def test_existence_joins_do_not_fan_out_or_match_null_keys(left, right):
    assert row_multiset(semi_join(left, right, "key")) == row_multiset(
        [("a", 1), ("a", 1), ("b", 2)]
    )
    assert row_multiset(anti_join(left, right, "key")) == row_multiset(
        [("c", 3), (None, 4)]
    )
    assert row_multiset(
        add_match_flag(left, right, "key", "found").select("l", "found")
    ) == row_multiset([(1, True), (1, True), (2, True), (3, False), (4, False)])


@pytest.mark.parametrize(
    "others, kept",
    [(["a"], [2, 3]), (["a", None], []), ([None], []), ([], [1, 1, 2, 3, 4])],
)
def test_null_aware_anti_join_follows_not_in_semantics(spark, left, others, kept):
    result = null_aware_anti_join(
        left, create_df(spark, "key string", *zip(others)), "key"
    )
    assert row_multiset(result.select("l")) == row_multiset(zip(kept))


def test_lookup_returns_value_only_for_unique_match(left, right):
    assert row_multiset(lookup_unique(left, right, "key")) == row_multiset(
        [("a", 1, None, 2)] * 2
        + [("b", 2, 6, 1), ("c", 3, None, 0), (None, 4, None, 0)]
    )
    assert row_multiset(find_duplicate_keys(right, "key")) == row_multiset([("a", 2)])


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast disabled and a 16 KB skew threshold."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    return session


def create_skewed_tables(session, hot_key="'0'"):
    """Return a DataFrame with a third of its rows on one key, and a lookup table of all keys."""
    skewed_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS key", "md5(string(id)) AS payload"
    )
    return skewed_df, session.range(30_000).selectExpr(
        "string(id) AS key", "id AS value"
    )


def test_regular_join_to_aggregate_does_not_split_skewed_partition(cluster):
    skewed_df, lookup_df = create_skewed_tables(cluster)
    assert "skew=true" not in get_final_plan(
        skewed_df.join(lookup_df.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("hot", ["'0'", "NULL"])
def test_lookup_uses_skew_join_for_hot_or_null_key(cluster, hot):
    assert "skew=true" in get_final_plan(
        lookup_unique(*create_skewed_tables(cluster, hot), "key")
    )


@pytest.mark.parametrize(
    "join, hash_limit", [("SortMergeJoin", "0"), ("ShuffledHashJoin", "64m")]
)
def test_chained_joins_on_same_key_all_handle_skew(cluster, join, hash_limit):
    cluster.conf.set(
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", hash_limit
    )
    skewed_df, lookup_df = create_skewed_tables(cluster)
    filtered_df = anti_join(
        semi_join(skewed_df, lookup_df, "key"), lookup_df.filter("value = 1"), "key"
    )
    result = (
        lookup_unique(filtered_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("value"))
    )
    plan = get_final_plan(result)
    assert plan.count(f"{join}(skew=true)") == plan.count(join) == 3


def test_staging_uses_skew_joins_for_hot_product_key(cluster, tmp_path):
    # AQE splits skewed partitions by map task, and coalescing so few rows would leave only one.
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df, lookup_df = create_skewed_tables(cluster)
    views = {
        "product_attrs": skewed_df.selectExpr(
            "key", "'subscriber_id'", "payload", "'installed'"
        ),
        "products": lookup_df.selectExpr(
            "key", "string(NULL)", "'SUBI000'", "'active'", "'installed'"
        ),
        "product_roles": lookup_df.selectExpr(
            "key", "'customer'", "string(value)", "string(NULL)"
        ),
    }
    for table, df in views.items():
        df.toDF(*INPUT_SCHEMAS[table].names).createTempView(table)
    settings = Settings(
        inputs={table: [ExternalTable("table", table)] for table in views}
    )
    sources = Sources(cluster, Estate().write(tmp_path), settings)
    assert (
        get_final_plan(get_wave_products(sources, None, Options())).count(
            "Join(skew=true)"
        )
        == 2
    )


def test_null_aware_anti_join_does_not_broadcast(cluster):
    assert "Broadcast" not in get_final_plan(
        null_aware_anti_join(*create_skewed_tables(cluster), "key")
    )
