"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick

from herdflow.llm.piece_model import PieceModel

_PAIR_CACHE_SIZE = 2**17


class StreamingViterbi:
    """Finds the best path through the piece lattice, buffering only the uncommitted tail.

    For a unigram model, the best path has the highest total score. BPE scores are merge ranks and
    can't be meaningfully summed, so BPE edges have zero weight and transitions are only allowed
    between pieces that remain intact after merging. The only remaining path is the BPE encoding.

    Paths normally converge within a few multiples of the maximum piece length. The exception is
    periodic text under a unigram model, where the first piece can depend on where the repetition
    ends. In that case the window grows until the paths converge, so the result stays exact.
    """

    def __init__(self, model: PieceModel):
        self.longest = max(map(len, model.scores))
        self._arcs = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._arcs.add_word(
                piece, (piece, len(piece), 0.0 if model.is_byte_pair else score)
            )
        self._arcs.make_automaton()
        self._any_order = not model.is_byte_pair
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(model.survives_merging)

    def _meeting_point(self, backpointers: list[str]) -> int:
        """Return the latest boundary shared by all survivor paths that can still be extended."""
        survivors = set(range(len(backpointers) - self.longest, len(backpointers)))
        for boundary in reversed(range(len(backpointers))):
            if len(survivors) == 1:
                break
            if boundary in survivors:
                survivors.remove(boundary)
                survivors.add(boundary - len(backpointers[boundary]))
        return survivors.pop()

    @staticmethod
    def _path(backpointers: list[str], boundary: int) -> list[str]:
        pieces = []
        while boundary:
            pieces.append(backpointers[boundary])
            boundary -= len(backpointers[boundary])
        return pieces[::-1]

    def commits(self, text: str) -> Iterator[list[str]]:
        """Yield the best segmentation as runs of pieces, each as soon as it is final.

        Every character in ``text`` must be in the vocabulary.
        """
        # For each boundary since the last commit: the best path's score and its last piece.
        best_scores, backpointers = [0.0], [""]
        any_order = self._any_order
        may_follow = self._may_follow
        prev_end, next_check = -1, 2 * self.longest
        for end, (piece, length, weight) in self._arcs.iter(text):
            if end != prev_end:
                if end == next_check:
                    if commit_point := self._meeting_point(backpointers):
                        yield self._path(backpointers, commit_point)
                        del best_scores[:commit_point], backpointers[:commit_point]
                    next_check += len(backpointers)
                prev_end = end
                best_scores.append(-inf)
                backpointers.append("")
            score = best_scores[~length] + weight
            if score > best_scores[-1] and (
                any_order or may_follow(backpointers[~length], piece)
            ):
                best_scores[-1], backpointers[-1] = score, piece
        yield self._path(backpointers, len(backpointers) - 1)
