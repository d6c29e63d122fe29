"""Prefix filtering for exact set-similarity joins, without enumerating all pairs.

With shingles sorted rarest first, similar sets must have overlapping prefixes (Xiao et al., 2008).
Texts that only share a long passage are never paired, because their rarest shingles differ.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from herdflow.llm.frames import look_up
from herdflow.llm.shingles import PARITY_WORDS, SimilarityConfig
from herdflow.llm.tasks import map_blocks
from herdflow.sources.tables import materialize


def _prefixes(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each node's prefix shingles that also occur in another component of its family.

    ``room`` is the maximum size of a matching set, if this is the rarest shingle the two share.
    """
    entries = shingle_sets.withColumn("shingle", explode("shingles")).select(
        "node", "component", "size", xxhash64("family", "shingle").alias("shingle")
    )
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    # A shingle's rank by descending frequency is an upper bound on the remaining overlap.
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    size = col("size")
    return (
        look_up(entries, shared_shingles.drop("mixed"), "inner", shingle="shingle")
        .withColumn("shareable", max_overlap.cast("long"))
        .filter(100 * col("shareable") >= min_percent * size)
        .withColumn(
            "room", floor(col("shareable") * (100 + min_percent) / min_percent) - size
        )
        .join(shingle_sets.select("node", "parity"), "node")
        .select("shingle", "component", "node", "size", "room", "parity")
    )


def _with_majority_flag(prefixes: DataFrame) -> DataFrame:
    """Flag rows in each shingle's largest component, dropping single-component shingles."""
    largest_components = (
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("rivals"),
        )
        .filter("rivals > 1")
    )
    joined = look_up(prefixes, largest_components, "inner", shingle="shingle")
    return joined.select(
        *prefixes.columns, expr("component = largest.component AS in_majority")
    )


def candidate_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return distinct candidate node pairs, including every cross-component match within a family.

    ``texts`` must have the columns ``node``, ``text``, ``component`` and ``family``.
    """
    set_schema = "size long, shingles array<long>, parity array<long>"
    hashed = texts.withColumn(
        "set", map_blocks(similarity.hashes, set_schema, col("text"))
    )
    shingle_sets = materialize(
        hashed.select("node", "component", "family", "set.*"), "shingle-sets"
    )
    min_percent = similarity.min_percent
    entries = _with_majority_flag(
        materialize(_prefixes(shingle_sets, min_percent), "prefixes")
    )

    # The smaller set of each pair is the probe side. Rows in the largest component only join rows
    # outside it, which avoids a self-join of a large group that is already connected.
    probe_entries = entries.filter("size <= room")
    index_entries = entries.select(
        "shingle",
        explode(array_distinct(array(lit(False), ~col("in_majority")))).alias(
            "asked_by"
        ),
        struct("component", "node", "size", "room", "parity").alias("other"),
    )
    # Each differing parity bit implies at least one shingle in the sets' symmetric difference.
    parities = ((col("parity")[i], col("other.parity")[i]) for i in range(PARITY_WORDS))
    hamming_distance = sum(
        bit_count(left.bitwiseXOR(right)) for left, right in parities
    )
    return (
        look_up(
            probe_entries,
            index_entries,
            "inner",
            shingle="shingle",
            asked_by="in_majority",
        )
        .filter("component != other.component")
        .filter("size <= other.size AND other.size <= room AND size <= other.room")
        .filter(
            (100 + min_percent) * hamming_distance
            <= (100 - min_percent) * expr("size + other.size")
        )
        .select(least("node", "other.node"), greatest("node", "other.node"))
        .distinct()
    )
