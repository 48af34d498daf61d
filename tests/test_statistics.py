"""Check summary statistics and hypothesis tests against published values, NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import rows_of
from wardstat.operators import correlation, durations, outliers
from wardstat.operators.profile import profile
from wardstat.operators.ranks import Tally, compute_quantiles
from wardstat.operators.shaping import melt

MEASURES = ["constant", "empty", "normal", "skewed", "tied"]


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    normal = rng.normal(size=150)
    pdf = pd.DataFrame(
        {
            "constant": 0.1,
            "empty": np.nan,
            "normal": normal,
            "skewed": np.exp(normal + rng.normal(size=150)),
            "tied": rng.choice([0.0, 0.0, 1.0, 5.0], 150),
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    return pdf.assign(id=range(150), group=rng.choice(["x", "y", "z"], 150))


@pytest.fixture
def measures(spark, sample):
    return spark.createDataFrame(sample).replace(math.nan, None)


def make_2x2_observations(table, cell_counts):
    counts_df = table(
        [(i // 2, i % 2, n) for i, n in enumerate(cell_counts) if n],
        "a int, b int, n int",
    )
    return counts_df.selectExpr("a", "b", "explode(sequence(1, n))")


@pytest.mark.usefixtures("any_size")
def test_quantiles_are_exact(measures, sample):
    probabilities = {"least": 0, "low": 0.025, "middle": 0.5, "high": 0.995, "most": 1}
    value_counts = Tally.of(melt(measures, MEASURES, "double"), ["variable"])
    actual = {
        name: values
        for name, *values in compute_quantiles(
            value_counts, ["variable"], probabilities
        ).collect()
    }
    assert actual == {
        name: pytest.approx(list(sample[name].quantile(list(probabilities.values()))))
        for name in MEASURES
        if name != "empty"
    }


def test_trimming_drops_values_at_or_above_limit(table):
    days_df = table([(1,), (2,), (3,), (10,)], "days int")
    limit = outliers.compute_trimming_limit(days_df, "days")
    assert limit == pytest.approx(9.895)
    assert days_df.where(outliers.below_limit_condition("days", limit)).count() == 3
    constant_df = days_df.selectExpr("4 AS days")
    assert constant_df.where(
        outliers.below_limit_condition(
            "days", outliers.compute_trimming_limit(constant_df, "days")
        )
    ).isEmpty()


def test_winsorising_preserves_nulls(measures, sample):
    clipped_df = measures.withColumns(outliers.winsorise_columns(measures, MEASURES))
    values = sample[MEASURES]
    expected = values.clip(values.quantile(0.025), values.quantile(0.975), axis=1)
    np.testing.assert_allclose(clipped_df.orderBy("id").toPandas()[MEASURES], expected)


@pytest.mark.usefixtures("any_size")
def test_profile_matches_pandas(measures, sample):
    actual = profile(measures).toPandas().set_index("column_name")
    for name in ("normal", "skewed", "tied"):
        values = sample[name]
        expected = {
            "n": values.count(),
            "missing": values.isna().sum(),
            "n_distinct": values.nunique(),
            "zeros": (values == 0).sum(),
            "mean": values.mean(),
            "sd": values.std(),
            "skewness": values.skew(),
            "kurtosis": values.kurt(),
            "p95": values.quantile(0.95),
        }
        assert actual.loc[name, list(expected)].to_dict() == pytest.approx(expected)
    assert actual.loc["constant", "sd"] == 0
    assert actual.loc[["constant", "empty", "group"], "skewness"].isna().all()
    assert actual.loc["group", "zeros":].isna().all()


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("broadcast_ranks", [10**6, 0])
def test_spearman_ranks_pairwise_complete_observations(
    measures, sample, monkeypatch, broadcast_ranks
):
    monkeypatch.setattr(correlation, "MAX_BROADCAST_RANKS", broadcast_ranks)
    expected = sample[MEASURES].corr("spearman")
    pairs = correlation.spearman(measures, MEASURES).collect()
    assert len(pairs) == 10
    for a, b, n, rho in pairs:
        assert n == len(sample[[a, b]].dropna())
        assert rho == (
            None if np.isnan(expected.loc[a, b]) else pytest.approx(expected.loc[a, b])
        )


def test_histogram_and_kernel_density_match_numpy(table):
    groups = {"spread": [0, 1, 1, 2, 4, 7, 30, 59, 60], "constant": [5, 5]}
    days_df = table(
        [(name, v) for name, values in groups.items() for v in values],
        "g string, days int",
    )
    bins = durations.histogram(days_df, "days", ["g"]).orderBy("bin_no").toPandas()
    for name, values in groups.items():
        counts, edges = np.histogram(values, 30)
        np.testing.assert_allclose(
            bins[bins["g"] == name][["n", "bin_low"]].T, [counts, edges[:-1]]
        )

    curve = (
        durations.kernel_density(days_df, "days", ["g"]).orderBy("point_no").toPandas()
    )
    values = np.array(groups["spread"])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(-2 * bandwidth, 60 + 2 * bandwidth, 100)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * (2 * np.pi) ** 0.5
    )
    np.testing.assert_allclose(
        curve[["position", "density"]].T, [grid, kernels.mean(axis=1)]
    )
