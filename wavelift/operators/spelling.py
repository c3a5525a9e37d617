"""Fuzzy matching of strings within one edit of each other, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    expr,
    inline,
    levenshtein,
    lit,
    md5,
    overlay,
    reverse,
    split,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from wavelift.operators.components import build_star_edges
from wavelift.operators.joins import skew_join
from wavelift.session import materialize, get_parallelism

# Strings are split into windows of the first size, and those into windows of the second.
_WINDOW_SIZES = (1024, 32)


def build_fuzzy_match_edges(df: DataFrame) -> DataFrame:
    """Build edges connecting all ids whose strings are equal or one edit apart within a scope.

    Args:
        df: ``id``, ``scope``, ``text``, all non-null.

    An edit is a deletion, substitution or adjacent transposition. Each string is expanded into its
    single-edit variants, and a shared variant proves a match, so no verification is needed. All ids
    sharing a variant link to one hub, so a common name costs one edge per id rather than per pair.
    """
    df = df.select("id", md5("scope").alias("scope"), "text")
    df = materialize(df.withColumn("variant", _digest("text")))
    spellings = df.groupBy("scope", "text").agg(F.min("id").alias("id"))
    for size in _WINDOW_SIZES:
        spellings = _split_into_windows(spellings, size)
    # This step is CPU-heavy for its input size, so partition by core count rather than data size.
    spellings = spellings.repartition(get_parallelism(df.sparkSession), "scope", "text")
    variants = materialize(_generate_edit_variants(spellings))
    hubs = (
        variants.groupBy("variant")
        .agg(
            F.min(when(col("attracts"), col("id"))).alias("hub"), count("*").alias("n")
        )
        .filter("n > 1 AND hub IS NOT NULL")
    )
    fuzzy_edges = skew_join(variants, hubs, "variant").select("id", "hub")
    return build_star_edges(df, "variant", "id").union(fuzzy_edges)


def within_one_edit(left_col: str, right_col: str) -> Column:
    """Return whether two columns are at most one edit apart, as in :func:`build_fuzzy_match_edges`."""
    char_matches = zip_with(
        split(left_col, ""), split(right_col, ""), lambda a, b: a.eqNullSafe(b)
    )
    mismatch_pos = array_position(char_matches, False).cast("int")
    transposed = overlay(
        left_col, reverse(substring(left_col, mismatch_pos, 2)), mismatch_pos, 2
    )
    return (levenshtein(left_col, right_col, 1) >= 0) | (transposed == col(right_col))


def _digest(*parts: Column | str) -> Column:
    """Return a 16-byte hash identifying a string within its ``scope``."""
    return unhex(md5(concat("scope", *parts)))


def _split_into_windows(df: DataFrame, size: int) -> DataFrame:
    """Split each string into short windows, hashing the surrounding text into their ``scope``.

    Two strings are one edit apart if and only if two of their windows with the same scope are. The
    cost of a variant therefore depends on the window length, while the whole string is still
    compared. Each window is emitted in two lengths so it can match one with a deleted character.
    """
    widths_sql = (
        f"if(length(text) - start > {size}, array({size}, {size + 1}), array({size}))"
    )
    context_sql = "concat(scope, start, ':', left(text, start), substring(text, start + width + 1))"
    return (
        df.selectExpr("*", f"explode(sequence(0, length(text), {size})) AS start")
        .selectExpr("*", f"explode({widths_sql}) AS width")
        .selectExpr(
            "id",
            f"md5({context_sql}) AS scope",
            "substring(text, start + 1, width) AS text",
        )
    )


def _generate_edit_variants(df: DataFrame) -> DataFrame:
    """Return ``id``, ``variant``, ``attracts`` for each string and its three edits per position.

    A shared variant is a match if ``attracts`` is true for at least one of its rows. It is false
    for deletions and transpositions, as two strings sharing only those may be two edits apart.
    """
    positions = df.selectExpr(
        "*", "explode(sequence(1, greatest(length(text), 1))) AS place"
    )
    positions = positions.selectExpr(
        "*",
        "left(text, place - 1) AS head",
        "substring(text, place, 1) AS this",
        "substring(text, place + 1, 1) AS next",
        "substring(text, place + 2) AS tail",
    )

    def build_variant(condition: str, can_be_hub: bool, *parts: Column | str) -> Column:
        fields = (_digest(*parts).alias("variant"), lit(can_be_hub).alias("attracts"))
        return when(expr(condition), struct(*fields))

    literal_prefix = lit("0:")
    wildcard_prefix = expr("concat(place, ':')")
    variants = array(
        build_variant("place = 1", True, literal_prefix, "text"),
        build_variant("this <> ''", True, wildcard_prefix, "head", "next", "tail"),
        build_variant("this <> next", False, literal_prefix, "head", "next", "tail"),
        build_variant(
            "next NOT IN ('', this)",
            False,
            literal_prefix,
            "head",
            "next",
            "this",
            "tail",
        ),
    )
    return positions.select("id", inline(variants)).dropna(subset="variant")
