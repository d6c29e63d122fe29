import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from herdflow.llm import language, queries
from herdflow.llm.context_tree import ContextTree, extract_ngrams
from tests.llm.helpers import (
    SYLLABLES,
    collect_by_id,
    generate_text,
    read_rows,
    make_texts_df,
    write_tables,
)


def build_context_tree(texts, order):
    return ContextTree.from_counts(
        *np.unique(extract_ngrams(texts, order), return_counts=True), order
    )


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (b" " * order + example for example in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b" " * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            if not (counts := context_counts[padded[pos - depth : pos]]):
                continue
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            if padded[pos] in counts:
                bits += log2(total / counts[padded[pos]])
                break
            bits += log2(total / len(counts))
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_reference_ppm(order):
    training_texts = [generate_text(seed, 40, "bb").encode() for seed in range(5)]
    texts = [
        b"",
        generate_text(9, 30, "bb").encode(),
        generate_text(9, 30, "cc").encode(),
        b"q",
        "日本".encode(),
    ]
    model = language.LanguageModel(
        {"bb": build_context_tree(training_texts, order)}, order
    )
    expected = [reference_ppm_bits(training_texts, text, order) for text in texts]
    lengths = np.array([len(text) for text in texts])
    assert model.code_lengths(texts, lengths)[0] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"keit", b" sch", b"qqqq", b"qqge"])
def test_next_byte_probabilities_sum_to_one(context):
    tree = build_context_tree([generate_text(1, 300, "bb").encode()], 4)
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.sum(0.5 ** tree.code_lengths(ngrams)) == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, None, "dd"), (1, "123", "ee"), (2, generate_text(0, 9), None)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
        .coalesce(1)
        .cache()
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, labelled):
    lang_by_text = {
        generate_text(99, 8, "aa").upper(): "aa",
        "$$ ".join(generate_text(99, 8, "bb").split()): "bb",
        generate_text(98, 3_000, "aa") + " " + generate_text(98, 200_000, "cc"): "cc",
        None: "und",
        "": "und",
        "12 + 34 = 46 😀": "und",
        "これは知らない文字です": "aa",
    }
    model = language.fit(labelled)
    predictions = collect_by_id(
        language.identify(make_texts_df(spark, list(lang_by_text)), model)
    )
    assert list(model.trees) == list(SYLLABLES)
    assert [predictions[i]["lang_pred"] for i in range(6)] == list(
        lang_by_text.values()
    )[:6]
    dominant_lang_fraction = len(generate_text(98, 200_000, "cc").encode()) / len(
        list(lang_by_text)[2].encode()
    )
    scores = [predictions[i]["score"] for i in range(7)]
    assert scores == pytest.approx(
        [1, 1, dominant_lang_fraction, 0, 0, 0, 0], abs=0.0005
    )


def test_predicts_dominant_language_for_mixed_text(labelled):
    text = f"{generate_text(7, 60, 'aa')} {generate_text(7, 35, 'cc')}"
    predicted_langs, scores, _ = language.fit(labelled).predict([text.encode()])
    assert predicted_langs[0] == "aa" and 0.5 < scores[0] < 0.7


def test_ties_resolve_to_first_language():
    tree = build_context_tree([generate_text(1, 200).encode()], 2)
    predicted_langs, scores, _ = language.LanguageModel(
        {"x": tree, "y": tree}, 2
    ).predict([b"thing " * 9])
    assert (predicted_langs[0], scores[0]) == ("x", pytest.approx(0.5))


def test_bytes_per_language_limits_model_size(labelled):
    model = language.fit(labelled, bytes_per_language=1)
    assert all(len(tree.symbols[-1].keys) < 800 for tree in model.trees.values())


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = {i for i in range(24) if zlib.crc32(str(i).encode()) % 4 == 2}
    rows = [
        (i, generate_text(i, 30), "secret" if i in held_out_ids else "aa")
        for i in range(24)
    ]
    predictions = collect_by_id(
        queries.document_languages(spark, write_tables(tmp_path, documents=rows))
    )
    assert {i for i, row in predictions.items() if row["held_out"]} == held_out_ids
    assert {row["lang_pred"] for row in predictions.values()} == {"aa"}


def test_held_out_sample_predictions_are_accurate(spark, sample_dir):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    rows = [
        doc | predictions[doc["doc_id"]] for doc in read_rows(sample_dir, "documents")
    ]
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
