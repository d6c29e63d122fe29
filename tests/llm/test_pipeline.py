import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from herdflow.llm import queries, queries_sql, tokenizer
from tests.llm.helpers import collect_by_id, generate_text, write_tables


def test_pipeline_applies_every_stage(spark, tmp_path):
    expected = {
        i: generate_text(i, 120, lang) for i, lang in enumerate(["aa", "bb"] * 4)
    }
    expected[8] = generate_text("very long", 150_000)
    documents = [(i, text, ["aa", "bb"][i % 2]) for i, text in expected.items()]
    documents += [
        (10, "1234 5678"),
        (11, f"{expected[0]} thing"),
        (12, expected[1]),
        (13, f"{generate_text(13, 100)} {generate_text('item', 15)}"),
        # The password is a dummy test value.
        (14, f"{generate_text(14, 100)} password: madeup123 thing"),
    ]
    expected[14] = f"{generate_text(14, 100)} password: [REDACTED] thing"
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[(1, generate_text("item", 40))]
    )
    actual = collect_by_id(corpus_pipeline.run(spark, data_dir))
    ids = pa.array([row["ids"] for row in actual.values()], pa.list_(pa.int32()))
    assert dict(zip(actual, tokenizer.load(spark).decode(ids), strict=True)) == expected


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_groups]
)
def test_reports_match_reference_sql_on_sample_data(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, query.__name__.upper()))
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
