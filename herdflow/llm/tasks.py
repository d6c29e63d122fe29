"""Helpers for running Arrow UDFs over text columns in size-bounded blocks of rows."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, where Spark cannot spill them.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def valid_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_bytes(name: str) -> Column:
    """Return the result of ``valid_text`` as UTF-8 bytes."""
    return valid_text(name).cast("binary")


def _blocks(columns: Sequence[pa.Array], block_bytes: int) -> Iterator[list[list]]:
    sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
    block_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    for start, stop in pairwise([*block_starts, len(sizes)]):
        yield [column[start:stop].to_pylist() for column in columns]


def _release_free_memory() -> None:
    """Release unused pool memory so that reused workers don't retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_blocks(
    kernel: Callable[..., Sequence],
    fields: str,
    *inputs: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of rows and return a struct column with DDL schema ``fields``.

    The kernel receives one list per input column, totalling at most ``block_bytes`` plus one row,
    and returns one list or array per output field.
    """
    result_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(result_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _blocks(batch.flatten(), block_bytes):
                yield pa.record_batch(
                    list(kernel(*block)), schema=schema
                ).to_struct_array()
            del batch
            _release_free_memory()

    # Mark as nondeterministic so the optimiser doesn't inline it into a filter and run it twice.
    block_udf = arrow_udf(apply_kernel, result_type).asNondeterministic()
    return block_udf(
        struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )


class _PickleByValue:
    """Wrapper that serializes its content with cloudpickle to include its class definitions."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._content),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model. It is deserialized once per Python worker, not per task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
