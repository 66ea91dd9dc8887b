"""Semi and anti joins that use a Bloom filter to avoid shuffling most rows of a wide table.

A regular join shuffles the entire wide table unless the keys can be broadcast, and the key set grows with the data.
Here the keys are aggregated into a Bloom filter of bounded size, and only rows that pass it go through an exact
join. As the filter saturates, more false positives reach the join, but the result is unchanged.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in a filter, which also caps the number of broadcast rows.
FILTER_WORDS = 1 << 21


def with_bloom_match(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging rows whose ``on`` columns are in ``keys``. False positives are possible.

    The ``on`` columns must have the same data types on both sides.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (shiftrightunsigned(key_hash, shift) % 64 for shift in (40, 46, 52))
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return probed.withColumn(name, col("_bits").bitwiseAND(mask).eqNullSafe(mask)).drop(
        "_word", "_bits"
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is in ``keys``, plus any false positives, without shuffling ``rows``."""
    return (
        with_bloom_match(rows, keys, on, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an exact left semi join with a Bloom prefilter. ``keys`` is read twice."""
    return apply_bloom_filter(rows, keys, on).join(keys, list(on), "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an exact left anti join with a Bloom prefilter. Both sides are read twice."""
    definite_misses = (
        with_bloom_match(rows, keys, on, "_possible")
        .filter("NOT _possible")
        .drop("_possible")
    )
    return definite_misses.unionByName(
        apply_bloom_filter(rows, keys, on).join(keys, list(on), "left_anti")
    )
