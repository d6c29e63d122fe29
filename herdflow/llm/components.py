"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from herdflow.llm.frames import look_up
from herdflow.operators.layout import broadcast_if_small
from herdflow.sources.tables import materialize

EDGES_PER_TASK = 500_000


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one edge from each non-root node to the smallest in its partition-local component."""
    edge_arrays = [
        np.array([batch["node"], batch["root"]], np.int64) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )


def _contract(edges: DataFrame, max_edges: int, edges_per_task: int) -> DataFrame:
    repartitioned = edges.repartition(max_edges // edges_per_task + 1)
    return materialize(
        repartitioned.mapInArrow(_find_local_components, "node long, root long"),
        "components",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return not degrees.filter("points = 1 AND edges > 1").count()


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent, and relink its other neighbours to its parent."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    grandparents = parents.toDF("node", "grandparent")
    ancestors = look_up(parents, grandparents, "left", node="parent")
    other_edges = look_up(edges, parents, "inner", node="node").filter("root != parent")
    return ancestors.select(
        "node", coalesce("grandparent", "parent").alias("root")
    ).union(
        other_edges.select(
            greatest("root", "parent"), least("root", "parent")
        ).distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of 64-bit node ids; it is read twice, so it should be materialized.
    Each task contracts its own partition, and pointer jumping merges components across partitions.
    Edges are repartitioned evenly regardless of node id, and their count never grows between
    iterations. Each iteration is materialized in the shared work directory.
    """
    endpoints = [edges[name] for name in edges.columns]
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = _contract(edges, edges.count(), edges_per_task)
    while not _is_star_forest(edges):
        edges = _contract(_hook_and_jump(edges), edges.count(), edges_per_task)
    return edges


def with_root(
    df: DataFrame, components: DataFrame, root_col: str, of: str = "node"
) -> DataFrame:
    """Add ``root_col`` with the root of the node in column ``of``, defaulting to that node."""
    joined = look_up(
        df, broadcast_if_small(components.toDF("node", root_col)), "left", node=of
    )
    return joined.withColumn(root_col, coalesce(root_col, of))
