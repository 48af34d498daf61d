"""Tests for chained imputation against a sequential reference implementation and held-out values."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from wardstat.operators.imputation import fit_imputer


def make_correlated_labs(
    num_rows: int, noise: float, missing_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return complete and NaN-masked synthetic lab values on very different scales, many of them near 0."""
    rng = np.random.default_rng(num_rows)
    severity = rng.normal(1, 1, (num_rows, 1))
    complete = (
        (severity + rng.normal(0, noise, (num_rows, 5))) * [1, 30, 0.1, 900, 5]
    ).clip(0)
    return complete, np.where(
        rng.random(complete.shape) < missing_rate, np.nan, complete
    )


def impute(spark, values):
    columns = [f"lab_{i}" for i in range(values.shape[1])]
    labs_pdf = pd.DataFrame(values, columns=columns).assign(id=range(len(values)))
    df = spark.createDataFrame(labs_pdf).replace(math.nan, None)
    imputer = fit_imputer(df, columns)
    imputed_pdf = imputer.transform(df).orderBy("id").toPandas()
    return imputed_pdf[columns].to_numpy(float), imputed_pdf["cells_imputed"], imputer


@pytest.mark.parametrize(
    ("noise", "missing", "stops_early", "floored"),
    [(0.1, 0.45, False, True), (1, 0.1, True, False)],
)
def test_imputation_matches_sequential_reference(
    spark, noise, missing, stops_early, floored
):
    _, values = make_correlated_labs(400, noise, missing)
    expected, expected_sweeps = brute_force.impute(values)
    imputed, imputed_counts, imputer = impute(spark, values)
    observed = ~np.isnan(values)
    assert imputer.sweeps == expected_sweeps
    assert (expected_sweeps < 10) == stops_early
    assert (expected[~observed] == 0).any() == floored
    assert np.array_equal(imputed == 0, expected == 0)
    assert np.abs((imputed - expected) / np.nanstd(values, axis=0)).max() < 1e-4
    assert np.array_equal(imputed[observed], values[observed])
    assert np.array_equal(imputed_counts, (~observed).sum(axis=1))


def test_outperforms_mean_imputation_on_held_out_values(spark):
    complete, values = make_correlated_labs(2000, 0.3, 0.2)
    imputed, _, _ = impute(spark, values)
    held_out = np.isnan(values)
    errors = ((imputed - complete) / complete.std(axis=0))[held_out]
    assert np.sqrt((errors**2).mean()) < 0.45


def test_skips_fully_observed_and_all_null_columns(spark):
    values = np.array([[1, np.nan, 2], [2, np.nan, np.nan], [3, np.nan, 7]])
    imputed, imputed_counts, imputer = impute(spark, values)
    assert imputer.columns == ("lab_2",)
    np.testing.assert_allclose(
        imputed, [[1, np.nan, 2], [2, np.nan, 4.5], [3, np.nan, 7]]
    )
    assert list(imputed_counts) == [0, 1, 0]
    assert list(impute(spark, values[:, :2])[1]) == [0, 0, 0]


def test_handles_constant_and_mostly_null_columns(spark):
    _, values = make_correlated_labs(30, 0.5, 0.2)
    values[1:, 0], values[0, 0] = np.nan, 3.3
    values[:, 1] = np.where(np.isnan(values[:, 1]), np.nan, 0.7)
    imputed, _, _ = impute(spark, values)
    np.testing.assert_allclose(
        imputed, brute_force.impute(values)[0], rtol=1e-4, atol=1e-6
    )


def test_rows_with_one_observed_value_match_sequential_reference(spark):
    complete, values = make_correlated_labs(400, 0.3, 0.1)
    values[:120] = np.where(
        np.arange(120)[:, None] % 7 == np.arange(5), complete[:120], np.nan
    )
    expected, expected_sweeps = brute_force.impute(values)
    imputed, _, imputer = impute(spark, values)
    assert imputer.sweeps == expected_sweeps
    assert np.abs((imputed - expected) / np.nanstd(values, axis=0)).max() < 1e-4
