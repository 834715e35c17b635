"""New weights add up to the whole population in every margin, or a wave is reported as unsolvable."""

import math
import os
import random

import numpy as np
import pytest
from oleaje.plans import calibration

SCHEMA = "wave int, folio long, person_no int, weight int, income double, region int, sex int, age int"
GROUP = lambda age: None if age is None else sum(age >= limit for limit in calibration.AGE_LIMITS)


def margins_of(rows, weight) -> dict:
    sums = {}
    for r in rows:
        for category in (("region", r[5]), ("sex", r[6]), ("age", GROUP(r[7]))):
            sums[r[0], *category] = sums.get((r[0], *category), 0) + weight(r)
    return sums


def test_weights_fit_every_margin_and_factors_are_products(spark):
    draw = random.Random(5)
    rows = [(wave, k, 1, draw.randint(0, 90), None if draw.random() < 0.1 + 0.1 * (k % 4) and wave != 2020 else 0.0 if k % 9 == 0 else float(k),
             draw.randint(1, 5), draw.randint(1, 2), None if k % 31 == 0 else draw.randint(0, 95)) for wave in (2017, 2020, 2022) for k in range(900)]
    found = calibration.calibrate_weights(spark.createDataFrame(rows, SCHEMA).repartition(5))
    new = {(r.wave, r.folio): r.new_weight for r in found.persons.collect()}
    counted = [r for r in rows if r[3] > 0]
    answered = [r for r in counted if r[4] is not None]
    assert len(new) == len(answered)
    want, got = margins_of(counted, lambda r: r[3]), margins_of(answered, lambda r: new[r[0], r[1]])
    assert want.keys() == got.keys() and all(math.isclose(want[k], got[k], rel_tol=1e-8) for k in want)
    assert all(math.isclose(new[r[0], r[1]], r[3], rel_tol=1e-8) for r in answered if r[0] == 2020)  # everybody answered
    factor = {(r[0], r[5], r[6], GROUP(r[7])): new[r[0], r[1]] / r[3] for r in answered}
    ratios = [factor[w, g, 1, a] / factor[w, g, 2, a] for w, g, s, a in factor if w == 2017 and s == 1 and (w, g, 2, a) in factor]
    assert len(ratios) > 10 and max(ratios) - min(ratios) < 1e-7
    assert {r.wave: (r.persons, r.solved) for r in found.report.collect()} == {w: (sum(r[0] == w for r in counted), True) for w in (2017, 2020, 2022)}


def test_waves_without_a_solution_are_named_and_stop_no_other(spark):
    # 1: nobody of region 2 answered. 2: region 1's women and region 2's men must stand for more persons than there are.
    # 3: the margins fit only if a cell with respondents had no weight at all.
    rows = [(1, 1, 1, 5, 1.0, 1, 1, 20), (1, 2, 1, 5, None, 2, 1, 20),
            (2, 1, 1, 5, 1.0, 1, 1, 20), (2, 2, 1, 5, 1.0, 2, 2, 20), (2, 3, 1, 5, None, 1, 2, 20),
            (3, 1, 1, 5, 1.0, 1, 1, 20), (3, 2, 1, 5, 1.0, 2, 2, 20), (3, 3, 1, 5, 1.0, 2, 1, 20), (3, 4, 1, 5, None, 1, 2, 20), (3, 5, 1, 5, None, 1, 2, 20),
            (3, 6, 1, 5, None, 1, 1, 20), (4, 1, 1, 5, 1.0, None, None, None), (4, 2, 1, 5, None, None, None, None), (5, 1, 1, 0, 1.0, 1, 1, 1)]
    found = calibration.calibrate_weights(spark.createDataFrame(rows, SCHEMA))
    assert {r.wave: r.solved for r in found.report.collect()} == {1: False, 2: False, 3: False, 4: True}
    assert [(r.wave, r.folio, round(r.new_weight, 9)) for r in found.persons.collect()] == [(4, 1, 10.0)]


def test_a_cell_forced_to_zero_is_no_solution():
    # Rows want 1 and 1, columns 1 and 1, and one corner has no respondents: the opposite one would have to vanish.
    rows, columns = np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    factors, error = calibration.raking_factors(np.array([1.0, 1.0, 0.0, 1.0]), np.ones(4), [rows, columns])
    assert factors is None and error < 1e-8
    factors, _ = calibration.raking_factors(np.array([1.0, 2.0, 1.0, 4.0]), np.array([3.0, 1.0, 2.0, 5.0]), [rows, columns])
    fitted = factors * [1, 2, 1, 4]
    assert np.allclose([fitted[0] + fitted[1], fitted[2] + fitted[3], fitted[0] + fitted[2]], [4, 7, 5])
