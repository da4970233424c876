"""Chain diagnostics, densities and accuracy metrics against known values and plain NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelspark.operators import draws as d

N = 1000


@pytest.fixture(scope="module")
def chains():
    """Four chains per variable: independent, autocorrelated, one chain shifted, constant."""
    draw = np.random.default_rng(6)
    noise = draw.normal(size=(4, N))
    slow = np.empty((4, N))
    slow[:, 0] = noise[:, 0]
    for t in range(1, N):
        slow[:, t] = 0.8 * slow[:, t - 1] + 0.6 * noise[:, t]
    shifted = draw.normal(size=(4, N)) + np.array([0, 0, 0, 3.0])[:, None]
    return {"b[1,1]": noise, "b[1,2]": slow, "mu": shifted, "one": np.ones((4, N))}


@pytest.fixture(scope="module")
def table(spark, chains):
    rows = [(c + 1, t + 1, name, float(values[c, t])) for name, values in chains.items() for c in range(4) for t in range(N)]
    return spark.createDataFrame(rows, "chain int, iteration int, variable string, value double").cache()


def _plain_rhat(x):
    halves = np.vstack([x[:, : N // 2], x[:, N // 2 :]])
    ranks = halves.ravel().argsort().argsort().reshape(halves.shape) + 1
    z = d._rank_normal(ranks.astype(float))
    within, between = z.var(axis=1, ddof=1).mean(), z.mean(axis=1).var(ddof=1)
    return math.sqrt(((N / 2 - 1) / (N / 2) * within + between) / within)


def test_rhat_finds_the_shifted_chain(table, chains):
    got = {r["variable"]: r for r in d.rhat(table).collect()}
    for name in ("b[1,1]", "b[1,2]", "mu"):
        assert got[name]["rhat_bulk"] == pytest.approx(_plain_rhat(chains[name]), abs=1e-3)
    assert got["b[1,1]"]["rhat"] < 1.01 and got["mu"]["rhat"] > 1.3 and got["one"]["rhat"] is None


def test_effective_sizes_follow_the_autocorrelation(table):
    got = {r["variable"]: r for r in d.ess(table).collect()}
    assert got["b[1,1]"]["ess_bulk"] == pytest.approx(4 * N, rel=0.15)
    assert got["b[1,2]"]["ess_bulk"] == pytest.approx(4 * N * 0.2 / 1.8, rel=0.25)
    assert got["mu"]["ess_bulk"] < 30 and got["one"]["ess_bulk"] is None and got["one"]["n_draws"] == 4 * N


def test_densities_integrate_to_one_and_match_the_normal_curve(table):
    density = d.kernel_density(table).toPandas()
    assert set(density["variable"]) == {"b[1,1]", "b[1,2]", "mu"}
    curve = density[density.variable == "b[1,1]"].sort_values("i")
    assert np.trapezoid(curve["density"], curve["x"]) == pytest.approx(1, abs=0.01)
    assert np.abs(curve["density"] - np.exp(-curve["x"] ** 2 / 2) / math.sqrt(2 * math.pi)).max() < 0.03
    assert curve["is_mode"].sum() == 1 and abs(curve.loc[curve["is_mode"], "x"].iat[0]) < 0.4
    grid = d.density_on_grid(d.kernel_density(table)).where("variable = 'b[1,1]'").toPandas().sort_values("i")
    assert len(grid) == 1000 and np.allclose(grid["density"], np.interp(grid["a"], curve["x"], curve["density"], 0, 0))


def test_joint_density_is_the_product_for_independent_draws(table):
    joint = d.joint_density(table).toPandas()
    assert len(joint) == 100 * 100 and set(joint["j"]) == {1}
    step = [np.diff(np.sort(joint[c].unique())).mean() for c in "uv"]
    assert joint["density"].sum() * step[0] * step[1] == pytest.approx(1, abs=0.03)


def test_bands_and_shares(table, chains):
    bands = d.density_bands(d.kernel_density(table), table).where("variable = 'mu'").toPandas().sort_values("i")
    low, high = np.quantile(chains["mu"], [0.05, 0.95])
    assert np.allclose(bands[["q5", "q95"]], [low, high]) and bands["band"].is_monotonic_increasing
    assert (bands["band"] == (bands["x"] >= low).astype(int) + (bands["x"] >= high)).all()
    shares = {(r["variable"], r["point"]): r["share"] for r in d.share_at_or_below(table, [1.0, 0.0, 1.0]).collect()}
    assert len(shares) == 8 and shares["one", 0.0] == 0 and shares["one", 1.0] == 1
    assert shares["mu", 0.0] == np.mean(chains["mu"] <= 0)
