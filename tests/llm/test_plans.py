"""Scalability tests for the operators: no text shuffles, bounded blocks, and portable task code."""

import re
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from herdflow.llm import queries, tasks, tokenizer
from herdflow.llm.compression_classifier import CompressionModel
from herdflow.llm.language import LanguageModel
from herdflow.llm.licenses import LicenseCatalogue
from herdflow.llm.shingles import SimilarityConfig
from herdflow.sources.tables import AppendTable
from tests.llm.helpers import generate_text, write_tables


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Write small tables and skip the initial repartition, as happens for large tables."""
    monkeypatch.setattr(queries, "spread", lambda df, *keys: df)
    return write_tables(
        tmp_path, documents=[(1, generate_text(1, 60), "aa")], benchmark=[], labels=[]
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.benchmark_contamination,
        queries.document_licenses,
        queries.document_quality_scores,
        queries.document_tokens,
    ],
)
def test_plan_has_no_shuffle_and_one_arrow_udf_evaluation(
    spark, folder, plan_of, query
):
    report_df = query(spark, folder)
    plan = plan_of(report_df.where(report_df[-1].isNotNull()))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_secret_scan_plans_have_no_python_operators(
    spark, folder, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        AppendTable, "write_load", lambda *args: plans.append(plan_of(args[-1]))
    )
    plans.append(plan_of(queries.document_secrets(spark, folder)))
    assert len(plans) == 2 and not re.search("Python|Pandas|Arrow|RDD", "".join(plans))


def test_block_exceeds_size_limit_by_at_most_one_text():
    texts = [b"x" * size for size in (40, 40, 40, 500, 0, 0, 40)]
    blocks = [block for (block,) in tasks._blocks([pa.array(texts)], 100)]
    assert [text for block in blocks for text in block] == texts
    assert all(len(b"".join(block[:-1])) < 100 for block in blocks)


@pytest.mark.parametrize(("own_limit", "most_texts"), [(None, 4), ("2m", 2)])
def test_default_arrow_batch_limit_applies_unless_session_overrides_it(
    spark, own_limit, most_texts
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(tasks.BATCH_BYTES_CONF, own_limit)
    tasks.limit_arrow_batch_size(session)
    texts_df = session.range(12, numPartitions=1).selectExpr(
        f"lpad(id, {2**20}, 'x') AS text"
    )

    def get_batch_sizes(block):
        return ([len(block)] * len(block),)

    batch_col = tasks.map_blocks(
        get_batch_sizes, "size int", tasks.text_bytes("text"), block_bytes=2**30
    )
    assert (
        max(size for (size,) in texts_df.select(batch_col["size"]).collect())
        == most_texts
    )


def test_task_code_runs_without_package_installed(spark):
    kernels = [
        tokenizer.load(spark).encode,
        LicenseCatalogue().scan,
        SimilarityConfig().sketches,
        CompressionModel(b"", b"").predict,
        LanguageModel({}, 4).predict,
    ]
    script = (
        "import pickle, sys; sys.modules['herdflow'] = None;"
        "[kernel([b'some text']) for kernel in pickle.load(sys.stdin.buffer)]"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(kernels), check=True
    )
