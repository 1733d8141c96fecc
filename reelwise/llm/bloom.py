"""A blocked Bloom filter (Putze et al., 2007) as a bitmap table, using only built-in functions.

A 64-bit hash selects one block and a few bits to set or test within it. The number of blocks is
fixed, so the table never exceeds 32 MB and can be broadcast regardless of the number of keys.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
)

BLOCKS = 8192
# The false positive rate is about 30% at this many keys, and 1 in 800 at a tenth as many.
CAPACITY = 100_000_000

_NUM_HASHES = 3
# Spark's bitmaps have 2^15 bits.
_POSITION_BITS = 15


def build_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter with ``block`` and ``bitmap`` columns. Empty blocks are omitted."""
    # Repartition the hashes first so that each task does not shuffle its own copy of every bitmap.
    hashes = df.select(
        _block_index(key_hash).alias("block"), key_hash.alias("hashed")
    ).repartition("block")
    probes = hashes.select(
        "block", explode(array(*_bit_positions(hashes.hashed))).alias("position")
    )
    return probes.groupBy("block").agg(bitmap_construct_agg("position").alias("bitmap"))


def split_by_filter(
    df: DataFrame, key_hash: Column, bitmaps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them."""

    def is_bit_set(position: Column) -> Column:
        byte = substring(
            bitmaps.bitmap, shiftright(position, 3).cast("int") + 1, lit(1)
        )
        return (
            getbit(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
            == 1
        )

    joined = df.join(
        broadcast(bitmaps), _block_index(key_hash) == bitmaps.block, "left"
    )
    might_contain = reduce(and_, map(is_bit_set, _bit_positions(key_hash))).eqNullSafe(
        True
    )
    return joined.filter(might_contain).select(df["*"]), joined.filter(
        ~might_contain
    ).select(df["*"])


def _block_index(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, _NUM_HASHES * _POSITION_BITS) % BLOCKS


def _bit_positions(key_hash: Column) -> list[Column]:
    shifted = (
        shiftrightunsigned(key_hash, i * _POSITION_BITS) for i in range(_NUM_HASHES)
    )
    return [bits.bitwiseAND((1 << _POSITION_BITS) - 1) for bits in shifted]
