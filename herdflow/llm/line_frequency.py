"""Remove boilerplate lines repeated across a host's documents and flag mostly emptied documents.

Lines are normalised before comparison: lowercased, with digits mapped to zero and ASCII punctuation
and whitespace stripped. They are counted by 64-bit hash, so the aggregation never shuffles text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from herdflow.llm.frames import let, look_up
from herdflow.llm.tasks import map_blocks, text_bytes, valid_text
from herdflow.llm.words import NON_ALPHANUMERIC
from herdflow.operators.layout import broadcast_if_small
from herdflow.sources.tables import materialize

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_PROFILE_SCHEMA = (
    "n_words long, lines array<struct<line: long, number: int, words: int>>"
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for flagging lines as boilerplate and documents as depleted.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in
    more than ``max_share`` of them and at least ``min_documents``. A document with removed lines is
    depleted if fewer than ``min_words_left`` words, or under ``min_share_left`` of its words, remain.
    """

    max_documents: int = 50
    max_share: float = 0.05
    min_documents: int = 5
    min_words_left: int = 20
    min_share_left: float = 0.25


def _hash_lines(texts: Sequence[bytes]) -> tuple:
    word_totals, hashed_lines = [], []
    for text in texts:
        lines = text.decode().lower().encode().split(b"\n")
        word_counts = [len(line.split()) for line in lines]
        word_totals.append(sum(word_counts))
        hashed_lines.append(
            [
                (
                    xxh3_64_intdigest(normalized) - 2**63,
                    line_number,
                    word_counts[line_number],
                )
                for line_number, line in enumerate(lines)
                if (normalized := line.translate(_DIGITS_TO_ZERO, NON_ALPHANUMERIC))
            ]
        )
    return word_totals, hashed_lines


def _document_key(host_col: str, text_col: str) -> dict[str, Column]:
    """Return the document deduplication key: the host and a hash of the text."""
    host = col(host_col).cast("string")
    return {"host": host, "content": unhex(md5(text_bytes(text_col)))}


def _build_line_profiles(docs: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """Return the line hashes and word counts of each distinct document."""
    keys = (
        column.alias(name) for name, column in _document_key(host_col, text_col).items()
    )
    profile = map_blocks(_hash_lines, _PROFILE_SCHEMA, text_bytes(text_col))
    profiles = docs.select(*keys, profile.alias("profile")).dropDuplicates(
        ["host", "content"]
    )
    return materialize(profiles.select("host", "content", "profile.*"), "line-hashes")


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Return the line hashes that exceed a frequency threshold for each host."""
    count = col("count")
    frequent_lines = (
        profiles.select("host", explode(array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .count()
        .filter(
            (count >= thresholds.min_documents) | (count > thresholds.max_documents)
        )
    )
    host_counts = profiles.groupBy("host").agg(F.count("*").alias("documents"))
    is_boilerplate = (count > thresholds.max_documents) | (
        count > thresholds.max_share * col("documents")
    )
    lines = (
        look_up(frequent_lines, host_counts, "inner", host="host")
        .filter(is_boilerplate)
        .select("host", "line")
    )
    return materialize(lines, "boilerplate")


def remove_frequent_lines(
    docs: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    *,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed_lines`` (zero-based), ``removed_words``, ``depleted`` and ``clean_text``.

    Identical texts from one host count as a single document, so duplicate rows and exact copies
    never inflate line frequencies and get identical results. A count equal to a maximum does not
    exceed it. Rows with a null host are grouped as one host. Lines without a letter or digit are
    kept. Null or empty text is unchanged and not flagged as depleted. Empty input returns no rows,
    and the new columns overwrite existing columns of the same name.
    """
    profiles = _build_line_profiles(docs, host_col, text_col)
    boilerplate = broadcast_if_small(_find_boilerplate_lines(profiles, thresholds))
    lines = profiles.select("host", "content", "n_words", inline("lines"))
    words_left = col("n_words") - col("removed_words")
    is_depleted = (words_left < thresholds.min_words_left) | (
        words_left < thresholds.min_share_left * col("n_words")
    )
    removal_stats = (
        look_up(lines, boilerplate, "semi", host="host", line="line")
        .groupBy("host", "content", "n_words")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
        .withColumn("depleted", is_depleted)
        .drop("n_words")
    )
    removed_lines = col("removed_lines")
    return look_up(
        docs, removal_stats, "left", **_document_key(host_col, text_col)
    ).withColumns(
        {
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
            "removed_words": coalesce("removed_words", lit(0)),
            "depleted": coalesce("depleted", lit(False)),
            "clean_text": when(removed_lines.isNull(), col(text_col)).otherwise(
                _remove_lines(valid_text(text_col), removed_lines)
            ),
        }
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
