"""All keys, tokens and passwords in this file are dummy test values."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import explode

import corpus_pipeline
from herdflow.llm import queries, sparse_joins
from herdflow.llm.secret_ledger import SecretLedger
from herdflow.llm.secret_rules import FORMAT_RULES, GENERIC_RULES, Rule
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_texts_df,
    write_tables,
)

HEX = "0123456789abcdef" * 2
AWS_ACCESS_KEY_ID = "AKIA" + "X7" * 8
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_generic_secret_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_secrets_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    parts = ["Token", "API_key", "paſſword", ": ", "=", '"', " ", "😀é", "abc", "\n"]
    parts += [HEX[:12], AWS_ACCESS_KEY_ID]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(200)] + EDGE_CASE_TEXTS
    texts += [
        "token: token: abcdefgh",
        HEX[:23],
        HEX[:24],
        AWS_ACCESS_KEY_ID[:19],
        f"é {HEX}" * 30_000,
    ]
    texts += texts[:5]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    actual = collect_by_id(queries.document_secrets(spark, data_dir))
    for doc_id, text in enumerate(texts):
        spans, row = find_generic_secret_spans(text), actual[doc_id]
        assert row["spans"] == ",".join(spans)
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


@pytest.mark.usefixtures("either_size")
def test_detects_and_redacts_every_secret_format(spark, tmp_path):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    secrets = {
        "private_key": f"{pem_boundary.format('BEGIN')}\nbWFkZSB1cA==\n{pem_boundary.format('END')}",
        "web_token": ".".join(["eyJ" + "x" * 12, "eyJ" + "y" * 12, "z" * 20]),
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "Y" * 24,
        "google_key": "AIza" + "Z" * 35,
    }
    expected = {f"see {secret} now": "see # now" for secret in secrets.values()} | {
        "ftp://user:madeup@example.com/": "ftp://user:#@example.com/",
        f'\ufeff😀 token = "{HEX}" {AWS_ACCESS_KEY_ID}\ufeff é{HEX}': '\ufeff😀 token = "#" #\ufeff é#',
        "http://example.com:80/a@b": "http://example.com:80/a@b",
        None: None,
    }
    docs_df = make_texts_df(spark, list(expected))
    ledger = SecretLedger(spark, str(tmp_path))
    ledger.scan(docs_df)
    kinds = ledger.with_findings(docs_df).select(explode("findings.kind")).collect()
    assert {kind for (kind,) in kinds} == {
        rule.kind for rule in GENERIC_RULES + FORMAT_RULES
    }
    redacted = collect_by_id(ledger.redact(docs_df, mask="#"))
    assert [redacted[i]["text"] for i in range(len(expected))] == list(
        expected.values()
    )


def test_detects_and_redacts_url_credentials_of_any_length(spark, tmp_path):
    # Usernames and tokens are dummy test values.
    lengths = [(64, 128), (4, 1_000), (65, 8), (4, 129), (100_000, 100_000)]
    urls = [
        f"https://{'u' * user_len}:{'Z' * token_len}@example.com/"
        for user_len, token_len in lengths
    ]
    non_secrets = [f"https://user:{'Z' * 1_000_000}", "://a:b" * 200_000 + "/@"]
    data_dir = write_tables(tmp_path, documents=enumerate(urls + non_secrets))
    actual = collect_by_id(queries.document_secrets(spark, data_dir))
    docs_df = queries.read_table(spark, data_dir, "documents")
    redacted = collect_by_id(corpus_pipeline.redact_secrets(spark, docs_df, data_dir))
    for i, (user_len, _) in enumerate(lengths):
        assert actual[i]["spans"] == f"url_password:5:{urls[i].index('@')}"
        assert (
            redacted[i]["text"] == f"https://{'u' * user_len}:[REDACTED]@example.com/"
        )
    for i, text in enumerate(non_secrets, len(urls)):
        assert (actual[i]["spans"], redacted[i]["text"]) == ("", text)


@pytest.mark.usefixtures("either_size")
def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    history = [("a", 1, HEX), ("a", 2, "fixed"), ("a", 3, HEX), ("copy", 1, HEX)]
    hex_rule = GENERIC_RULES[2]
    strict_hex_rule = Rule("hex", "[0-9a-f]{40,}")

    def scan(versions, *rules):
        """Run a scan and return the cumulative (blob, rule) count and the versions with findings."""
        versions_df = spark.createDataFrame(
            versions, "path string, revision int, text string"
        )
        ledger = SecretLedger(spark, str(tmp_path), rules)
        ledger.scan(versions_df.coalesce(1), path_cols=("path", "revision"))
        flagged = (
            ledger.with_findings(versions_df).filter("size(findings) > 0").collect()
        )
        return ledger.entries().select(explode("rules")).count(), {
            row[:2] for row in flagged
        }

    leaks = {("a", 1), ("a", 3), ("copy", 1)}
    assert scan(history, hex_rule) == (2, leaks)
    history += [("moved", 1, HEX), ("new", 1, AWS_ACCESS_KEY_ID)]
    assert scan(history, hex_rule) == (3, leaks | {("moved", 1)})
    assert scan(history, strict_hex_rule, GENERIC_RULES[1]) == (9, {("new", 1)})
    assert scan(history, hex_rule, GENERIC_RULES[1]) == (
        9,
        leaks | {("moved", 1), ("new", 1)},
    )


@pytest.mark.usefixtures("as_if_large")
def test_scans_each_blob_once_with_saturated_bloom_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sparse_joins, "BLOCKS", 1)
    texts = [f"{i} {HEX}" for i in range(400)]
    ledger = SecretLedger(spark, str(tmp_path), GENERIC_RULES[2:])
    ledger.scan(make_texts_df(spark, texts + texts[:150]))
    entries = ledger.entries().collect()
    assert len(entries) == len({entry.blob for entry in entries}) == len(texts)
    assert all(len(entry.findings) == 1 for entry in entries)
