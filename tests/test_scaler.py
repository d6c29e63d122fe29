"""Check exact order statistics and the scaler against NumPy."""

import math

import numpy as np
import pytest

from herdflow.errors import NotEnoughDataError
from herdflow.ml.scaler import Scaler
from herdflow.operators.order_statistics import summarize, find_values_at_ranks
from herdflow.queries.clustering import scaler_parameters_approx
from herdflow.schemas import DOUBLE, MEASURES, build_schema
from herdflow.sources.tables import create_local_df
from tests.helpers import assert_near_quantile, matrix, read_input_rows


def columns(spark, **values):
    return create_local_df(
        spark, zip(*values.values()), build_schema(**dict.fromkeys(values, DOUBLE))
    )


def test_values_at_ranks_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(3)
    values = {
        "smooth": rng.normal(size=3000),
        "tied": rng.choice([1.0, 1.0, 1.0, 2.0], 3000),
        "extreme": np.r_[rng.normal(size=2998), -1.7e308, 1.7e308],
        "adjacent": 1 + rng.integers(50, size=3000) * np.finfo(float).eps,
    }
    df = columns(spark, **values)
    ranks = [1, 2, 1500, 1501, 2999, 3000]
    actual = find_values_at_ranks(
        df, summarize(df, list(values)), dict.fromkeys(values, ranks)
    )
    assert actual == {
        name: [np.sort(arr)[r - 1] for r in ranks] for name, arr in values.items()
    }


def test_scaler_imputes_median_and_uses_population_std(spark):
    (scale,) = Scaler.fit(
        columns(spark, x=[1.0, 2.0, 4.0, 9.0, math.inf]), ["x"]
    ).scales
    assert scale[1:] == pytest.approx((5, 1, 3.0, 3.8, np.std([1, 2, 4, 9, 3])))


def test_loaded_scaler_centres_constant_feature_without_scaling(spark, tmp_path):
    Scaler.fit(columns(spark, x=[0.1, 0.1, 0.1, None]), ["x"]).save(
        spark, str(tmp_path)
    )
    scaled_df = Scaler.load(spark, str(tmp_path)).transform(
        columns(spark, x=[0.1, 2.1, math.nan])
    )
    assert [row.x for row in scaled_df.collect()] == [0.0, 2.0, 0.0]


def test_transform_raises_for_feature_with_all_values_missing(spark):
    df = columns(spark, x=[1.0, 2.0], silent=[None, math.nan])
    scaler = Scaler.fit(df, df.columns)
    assert scaler.scales[1] == ("silent", 2, 2, None, None, None)
    assert Scaler.fit_approximately(df, df.columns).scales[1] == scaler.scales[1]
    with pytest.raises(NotEnoughDataError, match="silent"):
        scaler.transform(df)


def test_approximate_scaler_is_within_rank_error_bound(spark, sample_dir):
    values = dict(zip(MEASURES, matrix(read_input_rows(sample_dir, "readings")).T))
    scales = scaler_parameters_approx(spark, sample_dir).collect()
    assert [scale.feature for scale in scales] == list(MEASURES)
    for scale in scales:
        column = values[scale.feature]
        imputed = np.nan_to_num(column, nan=scale.median)
        assert_near_quantile(scale.median, column[~np.isnan(column)], 0.5, error=0.001)
        assert (scale.row_count, scale.missing_count) == (
            len(column),
            np.isnan(column).sum(),
        )
        assert (scale.mean, scale.std) == pytest.approx((imputed.mean(), imputed.std()))
