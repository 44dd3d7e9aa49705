"""Bloom filtering to drop unmatched rows before a shuffle, regardless of the other side's size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast Bloom filter, in 64-bit words. At CAPACITY keys, the false positive
# rate is about 10%.
MAX_WORDS = 2**20
CAPACITY = 12 * MAX_WORDS


def apply_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key_hash: Column, key_count: int
) -> DataFrame:
    """Return the ``rows`` whose 64-bit ``key_hash`` is in ``build_df``, plus some false positives.

    The Bloom filter is sized for about ``key_count`` distinct keys, each of which sets three bits
    in one word. ``rows`` is not shuffled. Follow with an exact join to remove false positives.
    """
    word_index = F.pmod(
        F.shiftright(key_hash, 18), F.lit(min(key_count + 1, MAX_WORDS))
    )
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
