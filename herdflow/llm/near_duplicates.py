"""Near-duplicate document detection using MinHash LSH with tensored banding.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Each pair of a node's half keys assigns it to one bucket (see ``SimilarityConfig``).
3. Bucket members are compared on their full sets with the bucket's *pivot* (lowest node id) only,
   skipping those already connected. A near-duplicate group costs a few comparisons per member.
4. A bucket is resolved if all its non-pivot members are now in one component. Members of unresolved
   buckets go through an exact prefix-filter join, which finds every remaining edge among them
   without enumerating all pairs. No bucket is capped or skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from herdflow.llm import prefix_filter
from herdflow.llm.components import connected_components, with_root
from herdflow.llm.frames import look_up
from herdflow.llm.shingles import SimilarityConfig
from herdflow.llm.sparse_joins import look_up_sparse
from herdflow.llm.tasks import map_blocks, text_bytes
from herdflow.sources.tables import materialize


def _row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return a join key that identifies a document even if its id is null or duplicated."""
    return {"id": col(id_col), "text_hash": xxhash64(text_col)}


def _find_pivots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that is a non-pivot member of any bucket, with those buckets' ``pivots``."""
    half_keys = nodes.select("node", explode("half_keys").alias("half"))
    # A bucket holds the nodes that have both its half keys, so keys unique to one node can be
    # dropped. Half keys shared by the same nodes produce the same buckets, so they get a single id.
    shared_keys = (
        half_keys.groupBy("half")
        .agg(count("*").alias("count"), bit_xor(xxhash64("node")).alias("holders"))
        .filter("count > 1")
    )
    keys_by_node = (
        look_up(half_keys, shared_keys.drop("count"), "inner", half="half")
        .groupBy("node")
        .agg(sort_array(collect_list("holders")).alias("halves"))
    )

    def hash_with_preceding_keys(half_key: Column, index: Column) -> Column:
        return transform(
            F.slice("halves", 1, index), lambda other: xxhash64(other, half_key)
        )

    buckets = array_distinct(flatten(transform("halves", hash_with_preceding_keys)))
    entries = materialize(keys_by_node, "half-keys").select(
        "node", explode(buckets).alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    members = look_up(entries, pivots.filter("size > 1"), "inner", bucket="bucket")
    non_pivots = members.filter("node != pivot").groupBy("node")
    return materialize(non_pivots.agg(collect_set("pivot").alias("pivots")), "pivots")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the candidate pairs whose full shingle sets meet the similarity threshold."""
    pairs = pairs.toDF("one", "other")
    for side in ("one", "other"):
        pairs = look_up(pairs, texts.toDF("node", f"{side}_text"), "inner", node=side)
    comparison = map_blocks(
        similarity.linked, "linked boolean", col("one_text"), col("other_text")
    )
    edges = pairs.withColumn("verdict", comparison).filter("verdict.linked")
    return materialize(edges.select("one", "other"), "links")


def _build_components(
    pivots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build connected components from the similar pairs within each bucket."""
    # A near duplicate has hundreds of buckets and dozens of pivots. Two are usually enough to find
    # its component: the pivot of its largest buckets and the pivot of its most selective one.
    likely_pivots = array_distinct(array(array_min("pivots"), array_max("pivots")))
    initial_pairs = pivots.select("node", explode(likely_pivots))
    components = connected_components(_confirmed(initial_pairs, texts, similarity))

    other_pivots = with_root(pivots, components, "own").withColumn(
        "pivot", explode(array_except("pivots", likely_pivots))
    )
    remaining_pairs = (
        with_root(other_pivots, components, "its", of="pivot")
        .filter("own != its")
        .select("node", "pivot")
    )
    components = connected_components(
        components.union(_confirmed(remaining_pairs, texts, similarity))
    )

    members = with_root(pivots, components, "component").withColumn(
        "pivot", explode("pivots")
    )
    pivot_status = members.groupBy("pivot").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = look_up(members, pivot_status.filter("mixed"), "semi", pivot="pivot")
    unresolved = materialize(unresolved.select("node", "pivot"), "unsettled")
    if unresolved.isEmpty():
        return components
    # Only nodes connected through unresolved buckets (a "family") need to be searched together.
    families = connected_components(unresolved)
    unresolved_texts = look_up_sparse(
        texts, unresolved.select("node"), "semi", node="node"
    )
    unresolved_texts = with_root(
        with_root(unresolved_texts, components, "component"), families, "family"
    )
    prefix_pairs = prefix_filter.candidate_pairs(unresolved_texts, similarity)
    return connected_components(
        components.union(_confirmed(prefix_pairs, texts, similarity))
    )


def _group_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return the row key, ``n_shingles``, ``component_id`` and ``kept`` for each input row."""
    row_key = _row_key(id_col, text_col)
    sketch_schema = "n_shingles long, fingerprint binary, half_keys array<long>"
    sketch = map_blocks(similarity.sketches, sketch_schema, text_bytes(text_col)).alias(
        "sketch"
    )
    sketched_docs = docs.select(
        *(column.alias(name) for name, column in row_key.items()), sketch
    )
    sketches = materialize(sketched_docs.select(*row_key, "sketch.*"), "sketches")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("first_id"),
            F.min(struct(*row_key, "half_keys")).alias("example"),
        )
        .select("fingerprint", "first_id", "example.*")
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )

    pivots = _find_pivots(nodes)
    candidate_nodes = pivots.select(
        explode(array_append("pivots", col("node"))).alias("node")
    )
    candidate_keys = materialize(
        nodes.join(candidate_nodes.distinct(), "node").select("node", *row_key),
        "candidates",
    )
    texts = docs.select(id_col, text_col).toDF("id", "text")
    texts = look_up_sparse(texts, candidate_keys, "inner", **_row_key("id", "text"))
    texts = texts.select("node", text_bytes("text").alias("text")).dropDuplicates(
        ["node"]
    )
    components = _build_components(
        pivots, materialize(texts, "candidate-texts"), similarity
    )

    node_components = with_root(
        nodes.select("node", "fingerprint", "first_id"), components, "component"
    )
    component_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = look_up(
        node_components, component_ids, "inner", component="component"
    )
    assignments = assignments.select("fingerprint", "component_id")
    return (
        look_up(sketches, assignments, "left", fingerprint="fingerprint")
        .select(
            *row_key, "n_shingles", coalesce("component_id", "id").alias("component_id")
        )
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )


def find_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (its group's lowest id) and ``kept``.

    The similarity threshold is inclusive. Text that is null or has no words matches nothing.
    Duplicate rows get identical results. A null id never represents a group that has a non-null id,
    and rows that share an id are each evaluated on their own text. Empty input returns no rows, and
    other columns are ignored.
    """
    groups = _group_duplicates(docs, similarity, id_col, text_col)
    return groups.select(col("id").alias(id_col), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows that ``find_groups`` marks as kept, deduplicated by id and text."""
    row_key = _row_key(id_col, text_col)
    key_counts = (
        _group_duplicates(docs, similarity, id_col, text_col)
        .groupBy(*row_key, "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1"), "duplicates"
    )
    exact_duplicates = look_up_sparse(
        docs, duplicate_keys.filter("kept"), "semi", **row_key
    )
    unique_docs = look_up_sparse(docs, duplicate_keys, "anti", **row_key)
    return unique_docs.union(exact_duplicates.dropDuplicates([id_col, text_col]))
