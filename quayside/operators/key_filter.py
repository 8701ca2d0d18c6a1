"""A distributed Bloom filter, stored as a table so it can be built and probed without collecting it on one node.

The filter is split into blocks of 256 bits, one per row. A key hashes to one block and sets two bits in
each of its four words (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters").
At 16 keys per block, it uses about 2.5 bytes per key and has a false positive rate of about 0.2%.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join

KEYS_PER_BLOCK = 16
_WORDS = ["word_0", "word_1", "word_2", "word_3"]
_BIT_INDEX_WIDTH = 6


def build_bloom_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter of the non-null keys, as rows of ``block_count``, ``block`` and the block's words."""
    keyed_df = df.filter(key.isNotNull())
    key_count = keyed_df.agg(F.approx_count_distinct(key)).first()[0]
    block_count = max(1, math.ceil(key_count / KEYS_PER_BLOCK))
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    blocks_df = keyed_df.groupBy(_block_index(key, block_count).alias("block")).agg(
        *word_aggs
    )
    return blocks_df.select(F.lit(block_count).cast("bigint").alias("block_count"), "*")


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_known``, which is false only if the key is definitely not in the filter."""
    first_block = bloom_filter.select("block_count").first()
    indexed_df = df.withColumn(
        "block", _block_index(key, first_block.block_count if first_block else 1)
    )
    joined_df = lookup_join(indexed_df, bloom_filter.drop("block_count"), ["block"])
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        ),
    )
    return joined_df.select(
        *df.columns,
        (key.isNotNull() & all_bits_set.eqNullSafe(True)).alias("maybe_known")
    )


def _block_index(key: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(block_count))


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's bit mask for each word, derived from a hash that is independent of the block hash."""
    key_hash = F.xxhash64(F.lit("bits"), key.cast("string"))

    def bit_mask(slice_index: int) -> Column:
        bit_index = (
            F.shiftrightunsigned(key_hash, slice_index * _BIT_INDEX_WIDTH)
            .bitwiseAND(63)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
