"""Detect licence notices, even when they are reflowed, commented out or filled in with names.

All licence templates and phrases are indexed in one suffix automaton. A single pass over a file's
words gives the longest match ending at each word. Long matches that appear in template order are
chained, and chains that meet the template coverage threshold are reported.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, greatest, size, when

from herdflow.llm.frames import with_struct_fields
from herdflow.llm.license_texts import PHRASES, TEMPLATES
from herdflow.llm.suffix_automaton import SuffixAutomaton
from herdflow.llm.tasks import map_blocks, share, text_bytes
from herdflow.llm.words import NON_ALPHANUMERIC, Words

# Limits the automaton held by each task to about 100 MB.
MAX_CATALOGUE_WORDS = 200_000
PHRASE_SCORE = 0.5
_RESULT_SCHEMA = """n_words long, phrases array<struct<label: string, start: long>>,
    spans array<struct<label: string, start: long, end: long, coverage: double>>"""


class _MatchSpan(NamedTuple):
    """Aligned word ranges in a file and a template. ``covered`` is the number of matched words."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining template matches.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words.
    A chain is reported if it covers at least ``min_coverage`` of its template.
    """

    min_match: int = 4
    max_gap: int = 24
    min_coverage: float = 0.6

    def chains(self, matches: Iterable[_MatchSpan]) -> Iterator[_MatchSpan]:
        """Yield the highest-coverage chain ending at each match against a single template."""
        active_chains: list[_MatchSpan] = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self.max_gap
            ]
            best = match
            for chain in active_chains:
                overlap = max(
                    0,
                    chain.end - match.start,
                    chain.template_end - match.template_start,
                )
                covered = chain.covered + match.covered - overlap
                if overlap < match.covered and covered > best.covered:
                    ends = {"end": match.end, "template_end": match.template_end}
                    best = chain._replace(covered=covered, **ends)
            active_chains.append(best)
            yield best


class LicenseCatalogue:
    """An index of (label, text) pairs. ``templates`` can match partially, ``phrases`` only in full."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        chaining: ChainingConfig = ChainingConfig(),
    ):
        entries = [*templates, *phrases]
        words = Words.split([text.encode() for _, text in entries], NON_ALPHANUMERIC)
        if len(words.ids) > MAX_CATALOGUE_WORDS:
            raise ValueError(
                f"a catalogue can hold at most {MAX_CATALOGUE_WORDS} words"
            )
        self._labels = [label for label, _ in entries]
        self._lengths = words.counts.tolist()
        self._vocabulary = words.vocabulary
        self._chaining = chaining
        self._automaton = automaton = SuffixAutomaton(
            [words.ids[start:stop].tolist() for start, stop in pairwise(words.offsets)]
        )
        # For each state, precompute the phrases among its suffixes and the template positions
        # where its last ``min_match`` words occur.
        self._phrases, self._anchors = [], []
        for state in range(len(automaton.moves)):
            state_phrases, anchors = [], []
            for suffix in automaton.suffixes(state):
                ends, max_length = automaton.ends[suffix], automaton.longest[suffix]
                full_matches = (
                    entry
                    for entry, end in ends
                    if end == self._lengths[entry] == max_length
                )
                state_phrases += [
                    entry for entry in full_matches if entry >= len(templates)
                ]
                if max_length >= chaining.min_match:
                    anchors = [
                        (entry, end) for entry, end in ends if entry < len(templates)
                    ]
            self._phrases.append(state_phrases)
            self._anchors.append(anchors)

    def _stream(
        self, tokens: Iterable[tuple[int, int]]
    ) -> tuple[list, dict[int, list[_MatchSpan]]]:
        """Return a file's phrases and, per template, maximal matches of at least ``min_match`` words."""
        min_match = self._chaining.min_match
        phrases, runs = [], defaultdict(list)
        for pos, state, length in self._automaton.matching_statistics(tokens):
            for entry in self._phrases[state]:
                if self._lengths[entry] <= length:
                    phrases.append(
                        (self._labels[entry], pos + 1 - self._lengths[entry])
                    )
            if length >= min_match:
                for entry, template_end in self._anchors[state]:
                    diagonal = runs[entry, pos + 1 - template_end]
                    if diagonal and diagonal[-1][1] == pos:
                        diagonal[-1][1] = pos + 1
                    else:
                        diagonal.append([pos + 1 - min_match, pos + 1])
        matches = defaultdict(list)
        for (entry, offset), diagonal in runs.items():
            matches[entry] += (
                _MatchSpan(a, b, a - offset, b - offset, b - a) for a, b in diagonal
            )
        return sorted(phrases, key=lambda phrase: phrase[::-1]), matches

    def _spans(self, matches: dict[int, list[_MatchSpan]], n_words: int) -> list[tuple]:
        """Return spans that meet ``min_coverage``, resolving overlaps by most matched words."""
        candidates = sorted(
            (-chain.covered, self._lengths[entry], self._labels[entry], chain)
            for entry, template_matches in matches.items()
            for chain in self._chaining.chains(template_matches)
            if chain.covered >= self._chaining.min_coverage * self._lengths[entry]
        )
        covered_mask, spans = np.zeros(n_words, bool), []
        for _, length, label, chain in candidates:
            if covered_mask[chain.start : chain.end].mean() < 0.5:
                covered_mask[chain.start : chain.end] = True
                spans.append((label, chain.start, chain.end, chain.covered / length))
        return sorted(spans, key=lambda span: span[1:])

    def scan(self, texts: Sequence[bytes]) -> tuple:
        """Return the word count, matched phrases and matched template spans for each text."""
        words = Words.split(texts, NON_ALPHANUMERIC)
        tokens = words.ids_in(self._vocabulary)
        all_phrases, all_spans = [], []
        for start, stop in pairwise(words.offsets):
            in_vocab_pos = np.flatnonzero(tokens[start:stop] >= 0)
            stream = zip(
                in_vocab_pos.tolist(),
                tokens[start + in_vocab_pos].tolist(),
                strict=True,
            )
            phrases, matches = self._stream(stream)
            all_phrases.append(phrases)
            all_spans.append(self._spans(matches, stop - start))
        return words.counts, all_phrases, all_spans


def scan(
    docs: DataFrame,
    catalogue: LicenseCatalogue | None = None,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and the matched ``phrases`` and template ``spans``, both sorted by start.

    Positions are zero-based word offsets with exclusive ends. If templates match the same number
    of words in a passage, ties are broken by shortest template, then by label. Null or empty texts
    have no words and no matches. Duplicate rows get identical results, empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    broadcast_catalogue = share(docs.sparkSession, catalogue or LicenseCatalogue())
    result = map_blocks(
        lambda texts: broadcast_catalogue.value.scan(texts),
        _RESULT_SCHEMA,
        text_bytes(text_col),
    )
    return with_struct_fields(docs, result)


def confidence() -> Column:
    """Return the licence detection confidence for a row of ``scan`` output.

    This is the highest span coverage, at least ``PHRASE_SCORE`` if a phrase matched, or 0 if
    nothing matched.
    """
    phrase_score = when(size("phrases") > 0, PHRASE_SCORE).otherwise(0.0)
    return greatest(array_max("spans.coverage"), phrase_score)
