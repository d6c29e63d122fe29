"""Serialize points into blocks for iterative algorithms.

Sending rows to Python converts them one by one, which costs far more than the computation itself.
A block is one Arrow batch stored as a single binary value, so only the first pass converts rows
and later passes just copy bytes.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand
from pyspark.sql.types import StructType

from herdflow.ml import kernels
from herdflow.operators.layout import spread

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def pack_points(points: DataFrame, seed: int) -> DataFrame:
    """Pack points into blocks, adding a uniform random ``draw`` in [0, 1) for later sampling."""
    blocks = points.withColumn("draw", rand(seed)).mapInArrow(
        kernels.pack, "block binary"
    )
    return spread(blocks)


def scan(blocks: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
    """Deserialize each partition's blocks and apply ``kernel`` to the resulting batches."""
    return blocks.mapInArrow(
        lambda packed: kernel(kernels.unpack_batches(packed)), schema
    )
