from collections import Counter

import pytest

from herdflow.llm import sparse_joins
from herdflow.llm.frames import look_up
from herdflow.llm.sparse_joins import BlockedBloomFilter, look_up_sparse


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_saturated_bloom_filter_preserves_join_results(spark, monkeypatch, how):
    monkeypatch.setattr(sparse_joins, "BLOCKS", 1)
    left_exprs = (
        "int(nullif(id % 500, 6)) AS key",
        "'own' AS note",
        "id AS _work_hash",
    )
    left_df = spark.range(0, 600, numPartitions=2).selectExpr(*left_exprs)
    lookup_df = spark.range(0, 450, 3, 2).selectExpr(
        "nullif(id, 3) AS key", "string(id) AS note"
    )
    actual_df, expected_df = (
        join(left_df, lookup_df, how, key="key") for join in (look_up_sparse, look_up)
    )
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "BLOCKS", 200)
    candidates_df, rejected_df = BlockedBloomFilter(spark.range(10_000)).split(
        spark.range(110_000), "id"
    )
    assert rejected_df.filter("id < 10000").isEmpty()
    assert candidates_df.count() == 110_000 - rejected_df.count() < 10_000 + 1_500


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates_df, rejected_df = BlockedBloomFilter(spark.range(0)).split(
        spark.range(10), "id"
    )
    assert (candidates_df.count(), rejected_df.count()) == (0, 10)


@pytest.mark.usefixtures("as_if_large")
def test_rows_rejected_by_bloom_filter_are_not_shuffled(spark, capsys):
    look_up_sparse(spark.range(1_000), spark.range(10), "anti", id="id").explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1
