"""Tokenize batches of UTF-8 texts into arrays of token IDs. Runs on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits. Non-ASCII characters count as word characters.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(sizes))
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at 64-bit offsets into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Text ``i`` has the tokens ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], separators: bytes, fold_case: bool = True
    ) -> "Words":
        """Tokenize on ASCII ``separators`` (must include a space), optionally lowercasing A-Z."""
        joined = b" ".join([b"", *texts, b""])
        if fold_case:
            joined = joined.lower()
        token_mask = joined.translate(
            bytes(code not in separators for code in range(256))
        )
        boundaries = np.flatnonzero(np.diff(np.frombuffer(token_mask, bool)))
        starts, stops = boundaries[::2], boundaries[1::2]
        tokens = split_at_offsets(
            joined.translate(None, separators), sizes_to_offsets(stops - starts)
        )
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(*factorize(tokens), np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each token to its ID in another vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each ``width``-token n-gram within a text."""
        starts = self.offsets[:-1]
        return expand_ranges(starts, np.maximum(starts, self.offsets[1:] - width + 1))

    def number_windows(
        self, groups: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Encode n-grams as dense IDs, with one ID per distinct (group, n-gram) pair."""
        codes = groups
        for offset in range(width):
            codes, _ = factorize(
                codes * len(self.vocabulary) + self.ids[starts + offset]
            )
        return codes
