"""Bloom filter pruning that keeps non-matching documents out of a join with a small table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter table, which bounds its broadcast size.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in the materialized table `keys`, and the rest.

    The Bloom filter is applied map-side, so only the first part needs a shuffle. The false positive
    rate is about 2%. It rises beyond 25 million keys, until at a few hundred million all rows are
    shuffled. There are no false negatives.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = F.xxhash64("key")
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.pmod(F.shiftright(key_hash, 6 * n), F.lit(64)) for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = F.broadcast(
        keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (word_index == bloom["word"]) & (
        bloom["bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )
