"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
binary-searches it for every suffix of the benchmark. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    get,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
)

from herdflow.llm.frames import unused_column_name
from herdflow.llm.suffix_array import SuffixArray
from herdflow.llm.tasks import map_blocks, share, text_bytes
from herdflow.llm.words import NON_ALPHANUMERIC, Words, expand_ranges, sizes_to_offsets
from herdflow.sources.tables import materialize

_MATCH_FIELDS = {
    "start": "long",
    "length": "long",
    "item_id": "string",
    "item_start": "long",
}
_MATCHES_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _MATCH_FIELDS.items())}>>"


@dataclass(frozen=True)
class SearchConfig:
    """Match threshold and memory limits for the benchmark search.

    ``window`` is the minimum match length in words; shorter items must match in full.

    A task indexes ``shard_bytes`` of documents at a time and holds ``benchmark_bytes`` of items.
    Each limit can be exceeded by one text. A larger benchmark is searched in multiple passes,
    with the same result.
    """

    window: int = 10
    shard_bytes: int = 4 * 2**20
    benchmark_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class _BenchmarkBlock:
    ids: pa.Array
    words: Words

    def search(self, texts: Sequence[bytes], window: int) -> tuple:
        """Return the word count and benchmark matches for each document in a shard."""
        docs = Words.split(texts, NON_ALPHANUMERIC)
        sentinels = len(docs.vocabulary) + np.arange(len(texts))
        index = SuffixArray(np.insert(docs.ids, docs.offsets[1:], sentinels))
        query = np.insert(
            self.words.ids_in(docs.vocabulary), self.words.offsets[1:], -1
        )
        doc_starts = sizes_to_offsets(docs.counts + 1)
        item_starts = sizes_to_offsets(self.words.counts + 1)

        min_lengths = np.clip(self.words.counts, 1, window)
        item_idx, suffixes = expand_ranges(
            item_starts[:-1], item_starts[1:] - min_lengths
        )
        matches = index.longest_matches(query, suffixes, min_lengths[item_idx])
        sort_order = np.argsort(matches[0])
        shard_pos, query_pos, lengths = (column[sort_order] for column in matches)

        doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
        item_idx = np.searchsorted(item_starts, query_pos, "right") - 1
        columns = [
            shard_pos - doc_starts[doc_idx],
            lengths,
            self.ids.take(item_idx),
            query_pos - item_starts[item_idx],
        ]
        rows = pa.StructArray.from_arrays(columns, list(_MATCH_FIELDS))
        return docs.counts, pa.ListArray.from_arrays(
            np.searchsorted(shard_pos, doc_starts), rows
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Stream the benchmark to the driver one block at a time, yielding at least one block."""
    ids, texts, size = [], [], 0
    items = benchmark.select(col("item_id").cast("string"), text_bytes("text"))
    for item_id, text in items.toLocalIterator():
        if size >= block_bytes:
            yield _BenchmarkBlock(
                pa.array(ids, pa.string()), Words.split(texts, NON_ALPHANUMERIC)
            )
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text) + len(item_id or "") + 1
    yield _BenchmarkBlock(
        pa.array(ids, pa.string()), Words.split(texts, NON_ALPHANUMERIC)
    )


def _search_shards(
    broadcast_block: Broadcast, config: SearchConfig, text_col: str
) -> Column:
    return map_blocks(
        lambda texts: broadcast_block.value.search(texts, config.window),
        f"n_words long, matches {_MATCHES_SCHEMA}",
        text_bytes(text_col),
        block_bytes=config.shard_bytes,
    )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the longest exact matches against benchmark items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains its ``start`` and
    ``length`` in the document (in words), the ``item_id`` as a string, and its ``item_start``.
    Matches are sorted by these fields, and all matches tied for longest are included.

    Null texts and texts with no words never match, on either side. Items with a null ID match
    normally, and duplicate items count once. Duplicate documents get identical results, an empty
    benchmark produces no matches, and existing columns with the output names are overwritten.
    """
    acc_col = unused_column_name(docs)
    result_col = f"{acc_col}found"
    docs = docs.withColumn(acc_col, array().cast(_MATCHES_SCHEMA))
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, config.benchmark_bytes)
    ):
        if block_idx:
            docs = materialize(docs.drop(result_col), "benchmark-pass")
        broadcast_block = share(docs.sparkSession, block)
        docs = docs.withColumn(
            result_col, _search_shards(broadcast_block, config, text_col)
        )
        docs = docs.withColumn(acc_col, concat(acc_col, col(result_col)["matches"]))
    docs = docs.withColumn(acc_col, sort_array(acc_col))
    distinct_matches = F.filter(
        acc_col, lambda match, i: ~match.eqNullSafe(get(acc_col, i - 1))
    )
    output_cols = {"n_words": col(result_col)["n_words"], "matches": distinct_matches}
    return docs.withColumns(output_cols).drop(acc_col, result_col)


def count_covered_words(matches: Column) -> Column:
    """Count the words in a document that are covered by at least one match."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        new_words = max_end - greatest(acc["reach"], match["start"])
        return struct(max_end.alias("reach"), (acc["words"] + new_words).alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("reach"), zero.alias("words")), merge_match
    )["words"]


def find_leaked_items(matched_df: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Return each item's match count and its longest match, with location, across all shards.

    Expects the output of ``find_matches``. Ties are broken by smallest document ID, then by
    earliest position.
    """
    matches = matched_df.select(col(id_col).alias("doc_id"), inline("matches"))
    location_cols = ("doc_id", "start", "item_start")
    longest = min_by(
        struct("length", *location_cols), struct(-col("length"), *location_cols)
    )
    return (
        matches.groupBy("item_id")
        .agg(count("*").alias("n_matches"), longest.alias("longest"))
        .select("item_id", "n_matches", "longest.*")
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop documents for which ``find_matches`` finds a match and return the rest unchanged."""
    nested_df = docs.select(struct("*").alias("row"))
    matched_df = find_matches(nested_df, benchmark, config, text_col=f"row.{text_col}")
    return matched_df.filter(F.size("matches") == 0).select("row.*")
