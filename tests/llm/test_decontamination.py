import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdflow.llm import decontamination, queries
from herdflow.llm.decontamination import SearchConfig
from herdflow.llm.suffix_array import sort_suffixes
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    plain_words,
    generate_text,
    make_texts_df,
    words,
    write_tables,
)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


def find_maximal_matches(text, items, window_size):
    doc_words, matches = plain_words(text), set()
    for item_id, item_words in (
        (str(item_id), plain_words(item_text)) for item_id, item_text in items
    ):
        for doc_start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                if (
                    doc_start
                    and item_start
                    and doc_words[doc_start - 1] == item_words[item_start - 1]
                ):
                    continue
                match_mask = [
                    a == b
                    for a, b in zip(
                        doc_words[doc_start:], item_words[item_start:], strict=False
                    )
                ]
                if (length := [*match_mask, False].index(False)) >= min(
                    window_size, len(item_words)
                ):
                    matches.add((doc_start, length, item_id, item_start))
    return sorted(matches)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize(
    "search", [SearchConfig(4), SearchConfig(4, shard_bytes=200, benchmark_bytes=100)]
)
def test_matches_equal_brute_force_regardless_of_sharding(spark, search):
    rng = random.Random(5)

    def generate_random_text(max_words):
        return " ".join(rng.choices(["a", "B,", "é"], k=rng.randint(0, max_words)))

    texts = (
        [generate_random_text(40) for _ in range(30)] + ["a " * 50] + EDGE_CASE_TEXTS
    )
    items = [(i, generate_random_text(12)) for i in range(10)] + [
        (20, "a " * 9),
        (21, None),
        (22, "?!"),
    ]
    items += items[:2]
    matches_df = decontamination.find_matches(
        make_texts_df(spark, texts), make_benchmark_df(spark, items), search
    )
    for row in collect_by_id(matches_df).values():
        assert row["n_words"] == len(plain_words(row["text"]))
        actual_matches = [tuple(match.values()) for match in row["matches"]]
        assert actual_matches == find_maximal_matches(row["text"], items, search.window)


def test_contamination_report_counts_matched_words_and_items(spark, tmp_path):
    item_words = words("item", 30)
    documents = [
        (0, " ".join(item_words[:9])),
        (1, " ".join(item_words[9:18])),
        (2, "; ".join(item_words[5:15]).upper()),
        (3, f"{generate_text(1, 300_000, 'bb')} {' '.join(item_words)} short item"),
        (4, None),
        (5, "no id"),
    ]
    benchmark = [
        (10, " ".join(item_words)),
        (9, "Short item."),
        (2, " ".join(item_words[20:])),
    ]
    benchmark += [(None, "no id")]
    data_dir = write_tables(tmp_path, documents=documents, benchmark=benchmark)
    report = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    columns = ("n_words", "n_hit", "n_items", "contaminated", "longest_match")
    assert [tuple(report[i][name] for name in columns) for i in range(6)] == [
        (9, 0, 0, False, 0),
        (9, 0, 0, False, 0),
        (10, 10, 1, True, 10),
        (300_032, 32, 3, True, 30),
        (0, 0, 0, False, 0),
        (2, 2, 0, True, 2),
    ]
    assert report[3]["items_sha256"] == hashlib.sha256(b"10,2,9").hexdigest()
    assert report[4]["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_finds_leaked_items_and_removes_contaminated_documents(spark):
    item_words = words("item", 30)
    texts = [
        " ".join(item_words[:12]),
        "x " + " ".join(item_words[3:25]),
        " ".join(item_words[3:25]),
        "clean",
        None,
    ]
    docs = make_texts_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item_words))])
    (leaked_item,) = decontamination.find_leaked_items(
        decontamination.find_matches(docs, benchmark_df)
    ).collect()
    assert tuple(leaked_item) == ("7", 3, 22, 1, 1, 3)
    assert set(
        collect_by_id(decontamination.remove_contaminated(docs, benchmark_df))
    ) == {3, 4}
