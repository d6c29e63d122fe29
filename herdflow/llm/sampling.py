"""Deterministic, size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    try_element_at,
    xxhash64,
)

MAX_LABELS = 256
_HASH_RANGE = 2**52


def count_labels(df: DataFrame) -> dict:
    """Count rows per non-null ``label``. Raise if there are more than ``MAX_LABELS`` labels."""
    label_counts = df.groupBy("label").count().dropna().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    return dict(sorted(label_counts))


def downsample_by_label(
    df: DataFrame, label_counts: dict, rows_per_label: int
) -> DataFrame:
    """Hash-sample about ``rows_per_label`` distinct rows per counted label, before any shuffle."""
    fraction = lit(0.0)
    if label_counts:
        entries = (lit(value) for entry in label_counts.items() for value in entry)
        fraction = rows_per_label / try_element_at(create_map(*entries), col("label"))
    normalized_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    return df.filter(normalized_hash < fraction).distinct()


def limit_bytes_per_label(examples: DataFrame, bytes_per_label: int) -> DataFrame:
    """Select distinct ``label`` and ``text`` pairs until each label reaches ``bytes_per_label``.

    Texts are never truncated: the one that crosses the limit is the last one included.
    """
    n_bytes = octet_length("text")
    window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    preceding_bytes = (
        F.sum(n_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0)) - n_bytes
    )
    ranked = (
        examples.select("label", "text").distinct().withColumn("taken", preceding_bytes)
    )
    return ranked.filter(col("taken") < bytes_per_label).drop("taken")
