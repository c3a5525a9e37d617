"""A Bloom filter stored as a small DataFrame, used to drop non-matching rows before a shuffle.

The filter has no false negatives but some false positives, so an exact check must follow. It is
broadcast, since it has at most ``WORDS`` rows of two numbers regardless of input size. The false
positive rate is about 5% with ten million fingerprints, and rises as more are added.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from wavelift.functions.logic import is_true

WORDS = 2**20
_BITS_PER_KEY = 3
_FINGERPRINT_BITS = 40

# A prefilter that drops rows a later join would drop anyway.
RowFilter = Callable[[DataFrame], DataFrame]


def fingerprint(*columns: Column | str) -> Column:
    """Return a short, deterministic hash of the columns."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _FINGERPRINT_BITS)


def _word(key_hash: Column) -> Column:
    return shiftright(key_hash, 6 * _BITS_PER_KEY).bitwiseAND(WORDS - 1)


def _build_bit_mask(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_bloom_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from ``key_hash``, the :func:`fingerprint` of each row."""
    return rows.groupBy(_word(key_hash).alias("_word")).agg(
        bit_or(_build_bit_mask(key_hash)).alias("_bits")
    )


def apply_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key_hash: Column, passing: bool = True
) -> DataFrame:
    """Return rows whose :func:`fingerprint` passes the filter, or the rest if ``passing`` is false."""
    mask = _build_bit_mask(key_hash)
    might_contain = (_word(key_hash) == col("_word")) & is_true(
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(bloom_filter), might_contain, "left_semi" if passing else "left_anti"
    )


def unsifted(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, as a no-op ``RowFilter``."""
    return rows


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def build_key_prefilter(others: DataFrame, key: str) -> RowFilter:
    """Build a filter that drops most rows whose key isn't in ``others``; a no-op if broadcasts are off."""
    if not is_broadcast_enabled(others.sparkSession):
        return unsifted
    bloom_filter = build_bloom_filter(others, fingerprint(key))
    return lambda rows: apply_bloom_filter(rows, bloom_filter, fingerprint(key))
