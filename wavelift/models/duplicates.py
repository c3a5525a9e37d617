"""Detect duplicate customer records using fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    md5,
    product,
    split,
    struct,
    to_json,
    trim,
)

from wavelift import codes
from wavelift.functions.logic import single_distinct_value
from wavelift.functions.text import normalise_name
from wavelift.jobs.migration import Migration
from wavelift.operators.components import connected_components, build_star_edges
from wavelift.operators.joins import add_match_flag, semi_join, skew_join
from wavelift.operators.reshape import max_row_per_key, union_by_name
from wavelift.operators.spelling import build_fuzzy_match_edges, within_one_edit
from wavelift.session import materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources

_NAME_ONLY_BLOCKING_KEY = "name alone"


def match_duplicate_customers(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    max_namesakes: float = 0.1,
    distinctive_length: int = 8,
) -> DataFrame:
    """Group customer ids that are likely duplicates so they can be merged before staging.

    Companies are compared by company name and individuals by personal name, across all name
    versions and regardless of length. Names match if they are equal ignoring case, accents and
    punctuation, or are one edit apart. Every name is checked against its cluster's most central
    name to prevent transitive merges of similar names.

    A match requires a shared installation address or customer number, except for individuals with
    a distinctive name. A name is distinctive if it has at least ``distinctive_length`` characters,
    is not part of a transitive chain, and is expected to be shared by at most ``max_namesakes``
    unrelated customers, based on the frequency of its words among other customers.

    Returns one row per grouped customer with ``group_id`` (the group's minimum customer id),
    ``group_size``, ``matched_name`` (the customer's latest name), and ``corroborated`` (whether a
    shared address or customer number supports the match).
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    name_versions = union_by_name(
        migration.store.read("customer_names"), sources.remote_names()
    )
    names = materialize(_normalize_names(name_versions))
    spellings = names.drop("created").distinct()
    person_names = spellings.filter("kind = 'person'").withColumn(
        "clue", lit(_NAME_ONLY_BLOCKING_KEY)
    )
    with_blocking_keys = skew_join(
        spellings, _get_shared_blocking_keys(sources), "customer_id"
    )
    clustered = materialize(
        _cluster_spellings(union_by_name(person_names, with_blocking_keys))
    )

    is_name_only = col("clue") == _NAME_ONLY_BLOCKING_KEY
    distinctive = _filter_distinctive_clusters(
        clustered.filter(is_name_only), person_names, max_namesakes, distinctive_length
    )
    corroborated = clustered.filter(~is_name_only & col("close"))
    corroborated = _get_cluster_members(
        build_star_edges(corroborated, "cluster", "customer_id")
    )
    matches = union_by_name(corroborated, semi_join(clustered, distinctive, "cluster"))
    members = _get_cluster_members(
        connected_components(build_star_edges(matches, "cluster", "customer_id"))
    )
    members = materialize(members.toDF("customer_id", "group_id"))

    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    member_names = skew_join(
        names.withColumnRenamed("text", "matched_name"), members, "customer_id"
    )
    latest_names = max_row_per_key(
        member_names, ["customer_id", "group_id"], ["created", "matched_name"]
    )
    flagged_df = add_match_flag(
        latest_names, corroborated, "customer_id", "corroborated"
    )
    return skew_join(flagged_df, group_sizes, "group_id").select(
        "customer_id", "group_id", "group_size", "matched_name", "corroborated"
    )


def _get_cluster_members(
    star_edges: DataFrame, output_col: str = "customer_id"
) -> DataFrame:
    """Return the distinct endpoints of the star edges, each with its star's centre as ``cluster``."""
    member_col, centre_col = star_edges.columns
    return (
        star_edges.select(explode(array(member_col, centre_col)), centre_col)
        .toDF(output_col, "cluster")
        .distinct()
    )


def _normalize_names(name_versions: DataFrame) -> DataFrame:
    """Normalize each version to ``customer_id``, ``created``, ``kind``, ``text`` (family name first)."""
    normalized_df = name_versions.select(
        "customer_id",
        "created",
        col("account_type").eqNullSafe(codes.BUSINESS).alias("business"),
        *[
            normalise_name(col(name)).alias(name)
            for name in ("first_name", "family_name", "name")
        ],
    )
    return normalized_df.selectExpr(
        "customer_id",
        "created",
        "if(business, 'firm', 'person') AS kind",
        "if(business, name, coalesce(concat(family_name, ' ', first_name), name)) AS text",
    ).dropna(subset=["customer_id", "text"])


def _get_shared_blocking_keys(sources: Sources) -> DataFrame:
    """Return ``customer_id`` and blocking key (``clue``) for shared addresses and customer numbers.

    If a product has multiple distinct addresses, they are ignored as ambiguous.
    """
    addresses = sources.attribute(codes.ADDRESS_ATTR, "address").filter(
        "trim(address) <> ''"
    )
    per_product = addresses.groupBy("prod_ident").agg(
        single_distinct_value(trim("address")).alias("address")
    )
    owner_addresses = skew_join(sources.owners(), per_product, "prod_ident")
    blocking_keys = union_by_name(
        owner_addresses.selectExpr("customer_id", "concat('at ', address) AS clue"),
        sources.roles().selectExpr(
            "customer_id", "concat('number ', customer_code) AS clue"
        ),
    )
    blocking_keys = materialize(blocking_keys.dropna().distinct())
    return semi_join(
        blocking_keys, blocking_keys.groupBy("clue").count().filter("count > 1"), "clue"
    )


def _cluster_spellings(spellings: DataFrame) -> DataFrame:
    """Return the spellings that have a fuzzy match within their blocking key, with their ``cluster``.

    ``central`` is the cluster's highest-degree spelling, and ``close`` indicates whether a
    spelling is within one edit of it.
    """
    node_id = md5(to_json(struct("customer_id", "kind", "clue", "text")))
    nodes = materialize(spellings.withColumn("id", node_id))
    edges = build_fuzzy_match_edges(
        nodes.withColumn("scope", concat("kind", "clue"))
    ).toDF("a", "b")
    edges = materialize(edges.filter("a <> b").distinct())
    degrees = edges.select(explode(array("a", "b")).alias("id")).groupBy("id").count()
    members = nodes.join(
        _get_cluster_members(connected_components(edges), "id"), "id"
    ).join(degrees, "id")
    spelling_degrees = members.groupBy("cluster", "text").agg(
        F.sum("count").alias("links")
    )
    centres = max_row_per_key(spelling_degrees, "cluster", ["links", "text"])
    with_centres = skew_join(
        members, centres.selectExpr("cluster", "text AS central"), "cluster"
    )
    is_close = within_one_edit("text", "central").alias("close")
    return with_centres.select(
        "customer_id", "clue", "text", "cluster", "central", is_close
    )


def _filter_distinctive_clusters(
    clustered: DataFrame, person_names: DataFrame, max_namesakes: float, min_length: int
) -> DataFrame:
    """Return the clusters whose name is distinctive enough to match without corroboration."""

    def explode_words(text_col: str):
        return explode(array_distinct(split(text_col, " "))).alias("word")

    def count_customers_per_word(
        df: DataFrame, output_col: str, *keys: str
    ) -> DataFrame:
        customer_words = df.select(*keys, "customer_id", explode_words("text"))
        return customer_words.groupBy(*keys, "word").agg(
            count_distinct("customer_id").alias(output_col)
        )

    num_persons = max(1, person_names.select("customer_id").distinct().count())
    clusters = clustered.groupBy("cluster", "central").agg(
        bool_and("close").alias("tight")
    )
    candidates = clusters.filter(col("tight") & (length("central") >= min_length))
    candidates = candidates.select("cluster", explode_words("central"))
    candidates = candidates.join(
        count_customers_per_word(clustered, "inside", "cluster"), ["cluster", "word"]
    )
    background_frequency = (col("everywhere") - col("inside")) / num_persons
    return (
        skew_join(
            candidates, count_customers_per_word(person_names, "everywhere"), "word"
        )
        .groupBy("cluster")
        .agg((product(background_frequency) * num_persons).alias("namesakes"))
        .filter(col("namesakes") <= max_namesakes)
    )
