"""Prune a fitted random forest to a smaller depth without retraining.

Trees are built level by level, and no split depends on deeper levels. Pruning therefore gives the
same forest as training on the same examples and seed with a smaller maximum depth.
"""

from collections import defaultdict

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from herdflow.sources.storage import new_work_folder
from herdflow.sources.tables import create_local_df

FORESTS = (RandomForestClassificationModel, RandomForestRegressionModel)

_NO_CHILD = -1


def _prune_tree(
    tree: dict[int, dict], root_id: int, depth: int, next_id: int = 0
) -> list[dict]:
    """Return a subtree's nodes down to ``depth``, in pre-order and renumbered from ``next_id``.

    Sibling leaves with the same prediction are merged, as Spark does at the end of training.
    """
    node = {**tree[root_id], "id": next_id}
    leaf = {**node, "leftChild": _NO_CHILD, "rightChild": _NO_CHILD}
    if not depth or node["leftChild"] == _NO_CHILD:
        return [leaf]
    left = _prune_tree(tree, node["leftChild"], depth - 1, next_id + 1)
    right = _prune_tree(tree, node["rightChild"], depth - 1, next_id + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [{**leaf, "prediction": left[0]["prediction"]}]
    return [
        {**node, "leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]


def prune_to_depth(spark: SparkSession, forest: Model, depth: int) -> Model:
    """Return the forest with every tree pruned to at most ``depth``.

    Spark exposes tree nodes only in a saved model, so a copy is saved, rewritten and reloaded.
    """
    if depth >= forest.getMaxDepth():
        return forest
    path = new_work_folder(spark, "forest")
    forest.copy({forest.maxDepth: depth}).write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    trees = defaultdict(dict)
    for tree_id, node in nodes.collect():
        trees[tree_id][node.id] = node.asDict(recursive=True)
    pruned_nodes = [
        (key, node)
        for key, tree in trees.items()
        for node in _prune_tree(tree, 0, depth)
    ]
    create_local_df(spark, pruned_nodes, nodes.schema).coalesce(1).write.parquet(
        f"{path}/data", "overwrite"
    )
    return type(forest).load(path)
