import zlib

import numpy as np
import pytest

from herdflow.llm import compression_classifier, queries
from tests.llm.helpers import (
    collect_by_id,
    generate_text,
    read_rows,
    make_texts_df,
    words,
    write_tables,
)


def generate_uppercase_text(seed, word_count):
    return "!! ".join(words(seed, word_count)).upper()


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_learns_from_training_labels_and_ignores_held_out_labels(spark, tmp_path):
    held_out_ids = {i for i in range(90) if zlib.crc32(str(i).encode()) % 3 == 1}
    documents = [
        (i, generate_uppercase_text(i, 80) if i % 2 else generate_text(i, 80))
        for i in range(90)
    ]
    documents += [
        (100, generate_text(0, 500) + generate_uppercase_text(0, 200_000)),
        (101, None),
        (102, ""),
    ]
    labels = [(i, (i + (i in held_out_ids)) % 2) for i in range(90)] + [
        (500, 1),
        (None, 0),
        (2, None),
    ]
    data_dir = write_tables(tmp_path, documents=documents, labels=labels)
    predictions = collect_by_id(queries.document_quality_scores(spark, data_dir))
    assert {i for i in range(90) if predictions[i]["held_out"]} == held_out_ids
    assert [predictions[i]["predicted"] for i in (*range(90), 100)] == [0, 1] * 45 + [1]
    assert 0 < predictions[101]["score"] == predictions[102]["score"] < 1


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = make_texts_df(spark, [generate_text(0, 50), "x", None])
    model = compression_classifier.fit(docs, make_labels_df(spark, labels))
    scores = [row.score for row in compression_classifier.score(docs, model).collect()]
    assert scores == pytest.approx([share] * 3)


def test_held_out_sample_scores_are_accurate_and_calibrated(spark, sample_dir):
    predictions = collect_by_id(queries.document_quality_scores(spark, sample_dir))
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    is_positive = np.array([row["quality"] == 1 for row in labels])
    scores = np.array([predictions[row["doc_id"]]["score"] for row in labels])
    assert (
        np.mean(scores[is_positive] >= 0.5) > 0.95
        and np.mean(scores[~is_positive] < 0.5) > 0.8
    )
    assert scores.mean() == pytest.approx(is_positive.mean(), abs=0.05)
