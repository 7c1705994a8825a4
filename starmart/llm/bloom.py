"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) in built-in functions.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe is one lookup. The blocks are rows
of a small table: tasks build it by merging their bits, and probe it through a broadcast join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starmart.operators.frames import unique_column_name
from starmart.sources.scratch import materialize

BITS_PER_KEY = 16
MAX_BYTES = 32 << 20

_BLOCK_WORDS = 8


def _block(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    bits = xxhash64(key, lit(1))
    positions = (
        shiftright(bits, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """The `block` number and `words` of each block that has a bit set, out of `n_blocks`."""

    blocks: DataFrame
    n_blocks: int

    @staticmethod
    def of(
        keys: DataFrame, bits_per_key: int = BITS_PER_KEY, max_bytes: int = MAX_BYTES
    ) -> "BlockedBloomFilter":
        """The filter of a column of keys. It never exceeds `max_bytes`; beyond that it only passes more strangers."""
        key = keys[0]
        n_blocks = max(
            1, min(keys.count() * bits_per_key // 8, max_bytes) // (8 * _BLOCK_WORDS)
        )
        words = array(*map(bit_or, _bit_masks(key))).alias("words")
        blocks = (
            keys.filter(key.isNotNull())
            .groupBy(_block(key, n_blocks).alias("block"))
            .agg(words)
        )
        return BlockedBloomFilter(materialize(blocks, "bloom"), n_blocks)

    def probe(self, rows: DataFrame, key: str, result: str) -> DataFrame:
        """Add `result`: true for every key in the filter and for a few others, false for the rest and for null."""
        block = unique_column_name("block", rows)
        words = unique_column_name("words", rows)
        blocks = broadcast(self.blocks.toDF(block, words))
        found = rows.join(blocks, _block(col(key), self.n_blocks) == col(block), "left")
        bits = (
            col(words)[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bit_masks(col(key)))
        )
        hit = reduce(
            lambda so_far, bit: so_far & bit,
            bits,
            col(key).isNotNull() & col(words).isNotNull(),
        )
        return found.withColumn(result, hit).drop(block, words)
