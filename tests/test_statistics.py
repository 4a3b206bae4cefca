"""Class summary, outlier flags and quantiles on small hand-built and random inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from eventlens.errors import DataQualityError
from eventlens.operators.quantiles import exact_quantiles
from eventlens.operators.stats import class_summary, flag_outliers, return_distribution

SCHEMA = "classification string, excess_return double, holding_period_trading_days bigint, first_day_return double"

# A class whose mean, median and win rate all differ, with a gap in the first-day returns, and a single leg.
LEGS = [("merger_del", x, days, first) for x, days, first in (
    (0.30, 6, 0.04), (0.0, 1, None), (-0.12, 11, 0.0), (0.02, 2, -0.01))] + [("ipo_add", 0.08, 3, 0.5)]


def test_summary_of_an_uneven_class_and_a_single_leg(spark):
    single, uneven = (tuple(r) for r in class_summary(spark.createDataFrame(LEGS, SCHEMA)).collect())
    assert single == ("ipo_add", 1, 0.08, 0.08, 1.0, 3.0, 0.5)
    assert uneven[:2] == ("merger_del", 4) and uneven[2:] == pytest.approx((0.05, 0.01, 0.5, 5.0, 0.01))


def test_only_measurable_legs_count_and_zero_is_not_a_win(spark):
    rows = [("c", 0.0, 1, None), ("c", 0.01, 1, None), ("c", None, 1, 0.5), ("c", math.nan, 1, 0.5)]
    (r,) = class_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert r.event_count == 2 and r.win_rate == 0.5 and r.avg_first_day_return is None


def test_null_class_forms_its_own_summary_row_but_is_never_flagged(spark):
    rows = [(None, x, 1, None) for x in (0.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    (r,) = class_summary(df).collect()
    assert r.classification is None and r.event_count == 6
    assert not any(x.is_outlier for x in flag_outliers(df).collect())


def test_summary_requires_its_columns(spark):
    with pytest.raises(DataQualityError):
        class_summary(spark.createDataFrame(LEGS, SCHEMA).drop("excess_return"))


def test_six_legs_can_hold_an_outlier(spark):
    rows = [("c", x, 1, None) for x in (0.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    flags = [r.is_outlier for r in flag_outliers(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(flags) == [False] * 5 + [True]


def test_five_legs_cannot(spark):
    rows = [("c", x, 1, None) for x in (0.0, 0.0, 0.0, 0.0, 1.0)]
    assert not any(r.is_outlier for r in flag_outliers(spark.createDataFrame(rows, SCHEMA)).collect())


def test_threshold_counts_deviations_and_may_be_zero(spark):
    df = spark.createDataFrame(LEGS, SCHEMA)
    flagged = lambda threshold: sorted(r.excess_return for r in flag_outliers(df, threshold).collect() if r.is_outlier)
    assert flagged(1.0) == [0.30] and flagged(0.2) == [-0.12, 0.0, 0.30]
    assert flagged(0.0) == [-0.12, 0.0, 0.02, 0.30]  # a single leg has no deviation
    with pytest.raises(ValueError):
        flag_outliers(df, -1.0)


def test_constant_class_has_zero_z(spark):
    rows = [("c", 0.1, 1, None)] * 7 + [("d", 0.5, 1, None)]
    assert not any(r.is_outlier for r in flag_outliers(spark.createDataFrame(rows, SCHEMA)).collect())


def _numpy_quantile(values, p):
    return float(np.quantile(np.array(values), p, method="linear"))


@pytest.mark.parametrize("accuracy, most", [(10_000, 100_000), (2, 100_000), (10_000, 3), (20, 3)])
def test_exact_quantiles_do_not_depend_on_the_sketch(spark, monkeypatch, accuracy, most):
    monkeypatch.setattr("eventlens.operators.quantiles.RANKED_VALUES", most)
    rnd = random.Random(7)
    rows = []
    for g, n in (("big", 3001), ("mid", 40), ("one", 1), ("two", 2)):
        for _ in range(n):
            rows.append((g, rnd.choice([0.0, 0.0, rnd.gauss(0, 0.05), round(rnd.uniform(-1, 1), 2)])))
    rows += [("big", None), (None, 0.3), (None, -0.1)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["q0", "q25", "q50", "q75", "q100"]
    got = {r.g: r for r in exact_quantiles(df, "x", probs, names, ["g"], accuracy=accuracy).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        for p, name in zip(probs, names):
            assert got[g][name] == pytest.approx(_numpy_quantile(xs, p), rel=1e-12, abs=1e-15), (g, p)


def test_return_distribution_on_no_values(spark):
    (r,) = return_distribution(spark.createDataFrame([("c", None, 1, None)], SCHEMA)).collect()
    assert r.n == 0 and r.mean is None and r.median is None and r.std is None


def test_return_distribution_single_value(spark):
    (r,) = return_distribution(spark.createDataFrame([("c", 0.5, 1, None)], SCHEMA)).collect()
    assert r.n == 1 and r.std is None and r.q25 == r.median == r.q75 == 0.5
