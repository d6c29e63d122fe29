"""Bloom-filtered joins for lookup tables that match only a small fraction of the input rows.

When a table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
rows that pass the filter are shuffled. The join resolves false positives, so results are exact at
any size. Uses only built-in Spark SQL functions.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from herdflow.llm.frames import look_up, unused_column_name
from herdflow.operators import layout

# At most 16 MB. The false positive rate is about 1% at 13 million keys and 50% at 40 million.
BLOCKS, WORDS_PER_BLOCK = 2**18, 8


def _bloom_address(key_hash: Column) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit position in each of the block's 64-bit words."""
    hashes = (
        shiftright(xxhash64(key_hash), 6 * word) for word in range(WORDS_PER_BLOCK)
    )
    return pmod(key_hash, lit(BLOCKS)), [h.bitwiseAND(63).cast("int") for h in hashes]


class BlockedBloomFilter:
    """A blocked Bloom filter over the rows of ``keys``. Nulls are treated as regular values."""

    def __init__(self, keys: DataFrame):
        self._types = [field.dataType for field in keys.schema]
        block, bits = _bloom_address(xxhash64(*keys.columns))
        words = (
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit)) for bit in bits
        )
        self._blocks = keys.groupBy(block).agg(array(*words))

    def split(self, rows: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into possible matches and definite non-matches."""
        temp_cols = [
            unused_column_name(rows) + suffix for suffix in ("hash", "block", "words")
        ]
        key_hash, filter_block, words = map(F.col, temp_cols)
        key_cols = (F.col(col) if isinstance(col, str) else col for col in key)
        cast_keys = (
            col.try_cast(dtype)
            for col, dtype in zip(key_cols, self._types, strict=True)
        )
        block, bits = _bloom_address(key_hash)
        probed = rows.withColumn(temp_cols[0], xxhash64(*cast_keys)).join(
            broadcast(self._blocks.toDF(*temp_cols[1:])), block == filter_block, "left"
        )
        is_hit = reduce(
            and_, (getbit(words[i], bit).eqNullSafe(1) for i, bit in enumerate(bits))
        )
        return probed.filter(is_hit).drop(*temp_cols), probed.filter(~is_hit).drop(
            *temp_cols
        )


def look_up_sparse(
    rows: DataFrame,
    table: DataFrame,
    how: str,
    weight: int | None = None,
    **keys: Column | str
) -> DataFrame:
    """Run ``look_up`` as a broadcast join, or with a Bloom prefilter if ``table`` is too large.

    Supports ``inner``, ``semi``, ``left`` and ``anti`` joins. Both sides may be scanned twice, so
    they should be materialized. ``weight`` is the table's size in equivalent narrow rows and
    defaults to its row count.
    """
    if (table.count() if weight is None else weight) <= layout.MAX_BROADCAST_ROWS:
        return look_up(rows, broadcast(table), how, **keys)
    candidates, unmatched = BlockedBloomFilter(table.select(*keys)).split(
        rows, *keys.values()
    )
    joined = look_up(candidates, table, how, **keys)
    if how in ("inner", "semi"):
        return joined
    return joined.union(look_up(unmatched, table.limit(0), how, **keys))
