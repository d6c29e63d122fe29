"""Word shingle hashing, MinHash sketching and Jaccard comparison. Runs on executors."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from herdflow.llm.words import WHITE_SPACE, Words, sizes_to_offsets

PARITY_WORDS = 16


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and MinHash LSH settings for near-duplicate detection.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace, with A-Z
    lowercased. A shorter text is a single shingle; a text without words has none.

    Each text gets ``half_keys`` hashes, each combining ``hashes_per_half`` MinHash values. Every
    pair of half keys forms one LSH band key, so the defaults give 496 bands of 8 rows from 128
    MinHash values instead of 3,968.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 32
    hashes_per_half: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.half_keys - 1, self.hashes_per_half) < 1:
            raise ValueError(
                "a shingle needs a word, a half key a hash, and a table two half keys"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be between 1 and 100")

    def miss_chance(self, jaccard: float) -> float:
        """Return the LSH false negative rate at this similarity (by default about 1e-6 at 0.8)."""
        p_match = jaccard**self.hashes_per_half
        n_keys = self.half_keys
        return (1 - p_match) ** n_keys + n_keys * p_match * (1 - p_match) ** (
            n_keys - 1
        )

    def _hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        words = Words.split(texts, WHITE_SPACE)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.ids]
        # ngram_hashes[n - 1][i] is the hash of the n-gram starting at word i.
        ngram_hashes = [hashes]
        for step in range(1, self.shingle_words):
            ngram_hashes.append(_splitmix64(ngram_hashes[-1][:-1]) + hashes[step:])
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            width = max(1, min(self.shingle_words, stop - start))
            shingles = np.sort(ngram_hashes[width - 1][start : stop - width + 1])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def hashes(self, texts: Sequence[bytes]) -> tuple:
        """Return each shingle set's size, 64-bit hashes and parity bitmap of hash bucket counts."""
        sets = [hashes.view(np.int64) for hashes in self._hashed_sets(texts)]
        n_bits = 64 * PARITY_WORDS
        parities = (
            np.bincount(hashes % n_bits, minlength=n_bits) % 2 for hashes in sets
        )
        return (
            [len(s) for s in sets],
            sets,
            [np.packbits(p).view(np.int64) for p in parities],
        )

    def sketches(self, texts: Sequence[bytes]) -> tuple:
        """Return each shingle set's size, 128-bit fingerprint and half keys (none if empty)."""
        sets = self._hashed_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        values = (_splitmix64(np.concatenate(sets)) >> 32).astype(np.uint32) | 1
        seeds = np.arange(1, self.half_keys * self.hashes_per_half + 1, dtype=np.uint64)
        multipliers = (_splitmix64(seeds) | 1).astype(np.uint32)
        minhashes = np.array(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        keys = seeds[: self.half_keys, None]
        for row in minhashes.reshape(self.hashes_per_half, self.half_keys, len(starts)):
            keys = _splitmix64(keys) + row
        key_offsets = sizes_to_offsets(self.half_keys * (sizes > 0))
        return (
            sizes,
            [xxh3_128_digest(shingles) for shingles in sets],
            pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view(np.int64)),
        )

    def linked(
        self, left_texts: Sequence[bytes], right_texts: Sequence[bytes]
    ) -> tuple:
        """Return whether each pair meets the Jaccard threshold, comparing words instead of hashes.

        Only applies to texts with at least ``shingle_words`` words.
        """
        words = Words.split(
            list(chain(*zip(left_texts, right_texts, strict=True))), WHITE_SPACE
        )
        text_ids, starts = words.windows(self.shingle_words)
        shingle_ids = words.number_windows(text_ids // 2, starts, self.shingle_words)
        pair_ids = np.zeros(shingle_ids.max(initial=-1) + 1, np.int64)
        on_side = np.zeros((2, len(pair_ids)), bool)
        pair_ids[shingle_ids], on_side[text_ids % 2, shingle_ids] = text_ids // 2, True
        union = np.bincount(pair_ids, minlength=len(left_texts))
        intersection = np.bincount(
            pair_ids[on_side.all(axis=0)], minlength=len(left_texts)
        )
        return ((intersection > 0) & (100 * intersection >= self.min_percent * union),)
