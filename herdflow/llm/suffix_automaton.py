"""A suffix automaton for substring matching against a small set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A generalised suffix automaton (Blumer et al., 1985), with fewer than two states per token.

    Each state represents substrings with the same end positions. ``longest`` holds their maximum
    length, ``link`` holds the suffix link, and ``ends`` lists the end positions as (sequence index,
    exclusive end) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for position, state, _ in self.matching_statistics(enumerate(sequence)):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((sequence_index, position + 1))

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the transition target, cloning it unless its length is ``longest[state] + 1``."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and its suffix link ancestors, longest first, excluding the root."""
        while state != ROOT:
            yield state
            state = self.link[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) of the longest match ending at each (position, token).
        A gap in the positions is treated as an unknown token and resets the match."""
        transitions = self.moves
        link = self.link
        max_lengths = self.longest
        state, length, next_position = ROOT, 0, 0
        for position, token in tokens:
            if position != next_position:
                state, length = ROOT, 0
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            next_position = position + 1
            yield position, state, length
