"""Byte-level prediction by partial matching (PPM) with static counts.

An *n-gram* is a byte and its preceding context, packed into one integer with the last byte least
significant. Escapes follow method C (Moffat, 1990), with full exclusion.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6
_CONTEXT_PADDING = b" " * 7


def _last_n_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return one n-gram per byte of each text, padding the initial context with spaces."""
    joined = _CONTEXT_PADDING.join([b"", *texts, b""])
    windows = np.ndarray(
        len(joined) - len(_CONTEXT_PADDING), ">i8", joined, strides=(1,)
    )
    run_lengths = np.array(
        [(len(text), len(_CONTEXT_PADDING)) for text in texts], np.int64
    ).ravel()
    in_text = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    return _last_n_bytes(windows, order + 1)[in_text]


@dataclass(frozen=True)
class _CostTable:
    """Lookup table of coding costs in bits, sorted by key."""

    keys: np.ndarray
    bits: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key is present, and its cost in bits (0 if missing)."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, self.bits[indices] * found


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, with symbol and escape costs at each context depth."""

    symbols: tuple[_CostTable, ...]
    escapes: tuple[_CostTable, ...]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from the highest-order n-gram counts, deriving the lower-order counts."""
        symbols, escapes = [], []
        for depth in range(order + 1):
            keys, key_idx = np.unique(
                _last_n_bytes(ngrams, depth + 1), return_inverse=True
            )
            key_counts = np.bincount(key_idx, counts)
            contexts, context_idx, n_distinct = np.unique(
                keys >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, key_counts) + n_distinct
            # An escape excludes this context's bytes from the next shorter context. With static
            # counts the excluded probability mass is constant, so it is built into the escape cost.
            backoff_bits = (
                symbols[-1].find(_last_n_bytes(keys, depth))[1]
                if depth
                else np.full(len(keys), 8)
            )
            excluded_mass = np.bincount(context_idx, 0.5**backoff_bits)
            symbols.append(_CostTable(keys, np.log2(totals[context_idx] / key_counts)))
            escapes.append(
                _CostTable(contexts, np.log2(totals / n_distinct * (1 - excluded_mass)))
            )
        return cls(tuple(symbols), tuple(escapes))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits an ideal arithmetic coder needs for the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        uncoded = np.arange(len(ngrams))
        for depth in reversed(range(len(self.symbols))):
            keys = _last_n_bytes(ngrams[uncoded], depth + 1)
            found, cost = self.symbols[depth].find(keys)
            bits[uncoded] += cost
            uncoded = uncoded[~found]
            bits[uncoded] += self.escapes[depth].find(keys[~found] >> 8)[1]
        bits[uncoded] += 8
        return bits
