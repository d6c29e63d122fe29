import random
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdflow.llm import queries
from herdflow.llm.license_texts import CORE_PHRASES, TEMPLATES
from herdflow.llm.licenses import LicenseCatalogue
from herdflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    plain_words,
    generate_text,
    write_tables,
)

CATALOGUE = LicenseCatalogue()
MIT = plain_words(dict(TEMPLATES)["mit"])


def find_license_spans(text):
    return CATALOGUE.scan([text.encode()])[2][0]


@settings(database=None, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for pos, state, length in automaton.matching_statistics(enumerate(text.encode())):
        suffixes = [text[start : pos + 1] for start in range(pos + 1)]
        match = next(
            (suffix for suffix in suffixes if any(suffix in seq for seq in sequences)),
            "",
        )
        assert length == len(match)
        assert sorted(automaton.ends[state]) == [
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(sequence) + 1)
            if match and sequence[:end].endswith(match)
        ]


@pytest.mark.parametrize(
    ("label", "wording"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_identifies_each_license_inside_block_comment(label, wording):
    comment = textwrap.indent(
        textwrap.fill(wording.upper(), 50, break_long_words=False), " * "
    )
    end = 7 + len(plain_words(wording))
    assert find_license_spans(
        f"{generate_text(1, 7)}\n/*\n{comment}\n*/ {generate_text(2, 9)}"
    ) == [(label, 7, end, 1.0)]


def test_matches_are_chained_across_edits():
    edited = MIT[:20] + ["acme", "herd", "tools"] + MIT[22:50] + MIT[55:]
    ((label, start, end, coverage),) = find_license_spans(" ".join(edited))
    assert (label, start, end) == ("mit", 0, len(edited))
    assert coverage == (len(MIT) - 7) / len(MIT)


def test_ignores_out_of_order_or_distant_fragments():
    half = len(MIT) // 2
    assert not find_license_spans(" ".join(MIT[half:] + MIT[:half]))
    assert not find_license_spans(
        " ".join([*MIT[:half], generate_text(1, 25), *MIT[half:]])
    )


def test_returns_one_span_per_license_occurrence():
    assert [span[1] for span in find_license_spans(" ".join(MIT * 3))] == [
        0,
        len(MIT),
        2 * len(MIT),
    ]


def test_license_report_finds_every_core_phrase(spark, tmp_path):
    rng = random.Random(6)
    parts = [
        "CC",
        "by",
        "general public",
        "License.",
        "all",
        "rights-reserved",
        "é",
        "nc",
    ]
    texts = [" ".join(rng.choices(parts, k=25)) for _ in range(100)] + EDGE_CASE_TEXTS
    texts += [
        f"{generate_text(1, 200_000)} CC BY-NC 4.0",
        "Released under the MIT License.",
    ]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    actual = collect_by_id(queries.document_licenses(spark, data_dir))
    for doc_id, words in enumerate(map(plain_words, texts)):
        matches = [
            (pos, label)
            for label, phrase in (
                (label, phrase.split()) for label, phrase in CORE_PHRASES
            )
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        row = actual[doc_id]
        starts = [pos for pos, _ in matches]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in matches}))
    last_results = [
        (actual[i]["labels"], actual[i]["score"])
        for i in range(len(texts) - 3, len(texts))
    ]
    assert last_results == [("", 0.0), ("cc-by,cc-by-nc", 0.5), ("mit", 1.0)]
