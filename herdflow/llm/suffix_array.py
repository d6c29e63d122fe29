"""A suffix array over one shard of tokens, with vectorised search for many query suffixes."""

import numpy as np

from herdflow.llm.words import expand_ranges, sizes_to_offsets


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of the lexicographically sorted suffixes.

    The last token must be unique. Uses prefix doubling (Larsson and Sadakane), where each pass
    sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    order = np.arange(size)
    rank = tokens.astype(np.int64)
    base = max(size, int(rank.max()) + 1)
    tied, depth = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + depth, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        depth = 2 * depth
    return order


class SuffixArray:
    """A suffix array over non-negative tokens, where each document ends with a unique sentinel.

    Queries use the same token ids, with -1 for unknown words and as the terminator of each query
    item. The -1 token never matches.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = sort_suffixes(tokens)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ):
        """Find the first suffix in each range whose token at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low

    def search(self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray):
        """Return the suffix array range matching each window ``query[start:start + width]``."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        active = np.arange(len(starts))
        for depth in range(widths.max(initial=0)):
            active = active[(widths[active] > depth) & (low[active] < high[active])]
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ):
        """Find all maximal exact matches, using ``widths`` as each query suffix's minimum length.

        Returns their shard offsets, query offsets and lengths. Only match endpoints are
        enumerated, which avoids quadratic cost on repetitive text.
        """
        low, high = self.search(query, starts, widths)
        found = low < high
        starts, widths, low, high = (
            starts[found],
            widths[found],
            low[found],
            high[found],
        )
        _, first, window_ids = np.unique(
            widths * len(self.order) + low, return_index=True, return_inverse=True
        )
        hit_windows, ranks = expand_ranges(low[first], high[first])
        positions = self.order[ranks]
        bounds = sizes_to_offsets((high - low)[first])
        base = int(self.tokens.max()) + 2

        def find_endpoints(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return (suffix, shard position) pairs differing at ``offsets``, in diagonal order."""
            keys = (
                hit_windows * base
                + self.tokens[positions + offsets[first][hit_windows]]
            )
            key_order = np.argsort(keys)
            targets = window_ids * base + query[starts + offsets]
            equal_start, equal_stop = np.searchsorted(
                keys[key_order], [targets, targets + 1]
            )
            range_ids, rows = expand_ranges(
                np.concatenate([bounds[window_ids], equal_stop]),
                np.concatenate([equal_start, bounds[window_ids + 1]]),
            )
            suffixes = range_ids % max(len(starts), 1)
            shard_positions = positions[key_order[rows]]
            diagonal_order = np.lexsort(
                (shard_positions, shard_positions - starts[suffixes])
            )
            return suffixes[diagonal_order], shard_positions[diagonal_order]

        left_suffixes, left_pos = find_endpoints(np.full_like(widths, -1))
        right_suffixes, right_pos = find_endpoints(widths)
        return (
            left_pos,
            starts[left_suffixes],
            right_pos + widths[right_suffixes] - left_pos,
        )
