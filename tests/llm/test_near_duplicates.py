import random
from itertools import combinations

import numpy as np
import pytest

from herdflow.llm import near_duplicates
from herdflow.llm.components import connected_components
from herdflow.llm.shingles import SimilarityConfig
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    generate_text,
    split_on_whitespace,
    make_texts_df,
    words,
)


def shingle_set(text, width):
    tokens = split_on_whitespace(ascii_lower(text))
    return {
        tuple(tokens[pos : pos + width])
        for pos in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"edit{rng.randrange(3)}"
    return edited


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs_jaccard_reference(spark, width):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, None, "X", "x y", "x  Y\n", "x y z"]
    for seed in range(6):
        variants = [words(seed, 20 * width)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)[
                    rng.randint(0, 2) :
                ]
            )
        texts += map(" ".join, variants)
    boundary_tokens = [f"w{i}" for i in range(width + 9)]
    texts += [
        " ".join(boundary_tokens),
        " ".join(boundary_tokens[:-2]),
        " ".join(boundary_tokens[3:]),
    ]
    texts += [
        generate_text("long", 120_000),
        generate_text("long", 110_000),
        generate_text("long", 60_000),
    ]
    rng.shuffle(texts)

    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    actual = collect_by_id(
        near_duplicates.find_groups(
            make_texts_df(spark, texts), SimilarityConfig(width)
        )
    )
    for doc_id, component_id in reference_connected_components(
        range(len(texts)), edges
    ).items():
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(shingle_sets[doc_id]),
            component_id,
            doc_id == component_id,
        )


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    passage = generate_text("passage", 150)
    size = 1_500
    near_duplicate_texts = [
        " ".join(apply_random_edits(words("base", 200), 2, rng)) + f" n{i}"
        for i in range(size)
    ]
    shared_passage_texts = [f"{passage} {generate_text(i, 30)}" for i in range(size)]
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    texts = (
        near_duplicate_texts + [generate_text("copy", 50)] * size + shared_passage_texts
    )
    actual = collect_by_id(near_duplicates.find_groups(make_texts_df(spark, texts)))
    expected = [0] * size + [size] * size + list(range(2 * size, 3 * size))
    assert [actual[i]["component_id"] for i in range(3 * size)] == expected
    assert sum(pair_counts) < 30 * len(texts)


def test_half_key_collision_rate_matches_false_negative_model():
    config = SimilarityConfig(shingle_words=1)
    pairs = [[f"w{pair}-{i}" for i in range(100)] for pair in range(1_000)]
    texts = [
        " ".join(part).encode() for pair in pairs for part in (pair[:90], pair[10:])
    ]
    keys = config.sketches(texts)[2].values.to_numpy().reshape(len(pairs), 2, -1)
    collisions = np.sum(keys[:, 0] == keys[:, 1], axis=1)
    collision_prob = 0.8**config.hashes_per_half
    assert collisions.mean() == pytest.approx(
        config.half_keys * collision_prob, rel=0.03
    )
    assert collisions.var() == pytest.approx(
        config.half_keys * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert collisions.min() >= 2 and config.miss_chance(0.8) < 2e-6


@pytest.mark.usefixtures("either_size")
def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [(7, text), (3, f"{text} more"), (3, f"{text} more"), (None, text)]
    rows += [(7, "other"), (9, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    deduplicated = sorted(
        map(tuple, near_duplicates.drop_near_duplicates(docs_df).collect())
    )
    assert deduplicated == [(3, f"{text} more"), (7, "other"), (9, None)]


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(400, 600)),
    ]
    edges += [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)
    ] + [(5, 5)]
    edges_df = spark.createDataFrame(edges, "one long, other long")
    expected = reference_connected_components(range(1_000), edges)
    actual = connected_components(edges_df, edges_per_task=200).collect()
    assert sorted(map(tuple, actual)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
