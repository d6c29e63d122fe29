"""Test operators and pipeline stages on nulls, duplicates, column name conflicts and empty input."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from herdflow.llm import (
    compression_classifier,
    decontamination,
    language,
    licenses,
    line_frequency,
    near_duplicates,
    site_templates,
    text_rules,
    tokenizer,
    url_filter,
)
from herdflow.llm.host_reputation import Reputation
from herdflow.llm.queries import URL_RULES
from herdflow.llm.secret_ledger import SecretLedger
from herdflow.sources import storage
from tests.llm.helpers import SCHEMAS, generate_text, write_tables

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """SCORE n_words matches findings host path rule verdict ids label id node count row blob
    content line lines depleted kept component_id name bad_share _work_ __work_found""".split()


def scan_secrets(docs):
    ledger = SecretLedger(
        docs.sparkSession, storage.new_work_folder(docs.sparkSession, "ledger")
    )
    ledger.scan(docs)
    return ledger.with_findings(docs)


def find_matches(docs):
    return decontamination.find_matches(docs, docs.withColumn("item_id", col("doc_id")))


def score_quality(docs):
    labels_df = docs.withColumn("quality", col("doc_id") % 2)
    return compression_classifier.score(
        docs, compression_classifier.fit(docs, labels_df)
    )


def judge_urls(docs):
    reputation = Reputation.fit(docs.withColumn("bad", col("doc_id") > 1))
    return url_filter.classify_urls(docs, URL_RULES, reputation)


OPERATORS = {
    "language": lambda docs: language.identify(docs, language.fit(docs)),
    "matches": find_matches,
    "secrets": scan_secrets,
    "rules": lambda docs: line_frequency.remove_frequent_lines(
        text_rules.with_signals(docs)
    ),
    "html": site_templates.extract_text,
    "licences": licenses.scan,
    "quality": score_quality,
    "duplicates": near_duplicates.find_groups,
    "tokens": lambda docs: tokenizer.encode(docs, tokenizer.load(docs.sparkSession)),
    "urls": judge_urls,
}


@pytest.fixture(scope="module")
def docs(spark):
    duplicate_row = (1, generate_text(1, 60), "aa", "site", 5)
    rows = [
        duplicate_row,
        duplicate_row,
        (None,) * 5,
        (2, "", "aa", "site", 0),
        (None, generate_text(2, 60), None),
    ]
    records = [dict(zip(SCHEMAS["documents"].names, row, strict=False)) for row in rows]
    base_df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS["documents"]))
    # Synthetic test row with deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 3L, CAST(X'7468FF696E67' AS STRING), 'aa', 'site', 6L"
    )
    page_columns = {
        "url": concat(lit("http://"), "source", lit(".org/")),
        "html": col("text"),
    }
    return base_df.union(invalid_utf8_df).coalesce(1).withColumns(page_columns)


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_regardless_of_extra_columns(docs, name):
    baseline_df = OPERATORS[name](docs)
    conflicting_df = OPERATORS[name](with_conflicting_columns(docs))
    baseline_counts = Counter(str(tuple(row)) for row in baseline_df.collect())
    assert sorted(baseline_counts.values()) == [1, 1, 1, 1, 2]
    rows = [row.asDict() for row in conflicting_df.collect()]
    assert (
        Counter(str(tuple(map(row.pop, baseline_df.columns))) for row in rows)
        == baseline_counts
    )
    assert {value for row in rows for value in row.values()} <= {"mine"}
    if "text" in baseline_df.columns:
        assert {*map(str.lower, conflicting_df.columns)} >= {
            *map(str.lower, CONFLICTING_COLUMNS),
            "a.b",
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, None]),
        ("near_dedup", [1, 2, None, None]),
        ("decontamination", [2, None, None]),
        ("secret_scan", [1, 1, 2, None, None]),
        ("tokenization", [1, 1, 2, None, None]),
    ],
)
def test_pipeline_stage_handles_edge_case_rows(spark, docs, tmp_path, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_tables(
        tmp_path, benchmark=[(1, generate_text(1, 12)), (None, None)]
    )
    result_df = stage(
        spark, with_conflicting_columns(docs.filter("NOT doc_id <=> 3")), data_dir
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)
    assert name == "tokenization" or result_df.columns == SCHEMAS["documents"].names
    assert stage(spark, docs.limit(0), data_dir).collect() == []
