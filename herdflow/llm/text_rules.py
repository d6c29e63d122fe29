"""Heuristic quality signals computed from the text alone: length, symbols and repetition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from herdflow.llm.frames import with_struct_fields
from herdflow.llm.tasks import map_blocks, text_bytes
from herdflow.llm.words import WHITE_SPACE, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids, starts = words.windows(REPEAT_WIDTH)
    ngram_ids = words.number_windows(text_ids, starts, REPEAT_WIDTH)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WIDTH):
        is_repeated[repeat_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.offsets))


def _compute_signals(texts: Sequence[bytes]) -> tuple:
    words = Words.split(texts, WHITE_SPACE, fold_case=False)
    return (
        words.counts,
        [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    )


def with_signals(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add five quality signal columns. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points;
    - ``n_symbols``: number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a repeated word trigram.

    All are 0 for null or empty text. Duplicate rows get identical results, empty input gives empty
    output, and existing columns with the same names are overwritten.
    """
    fields = ", ".join(f"{name} long" for name in SIGNALS)
    return with_struct_fields(
        docs, map_blocks(_compute_signals, fields, text_bytes(text_col))
    )


def is_short_or_repetitive(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Return a predicate matching ``with_signals`` rows that are too short or too repetitive."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
