"""Request validation, plan feasibility and exact slot assignment."""

from __future__ import annotations

import itertools
import os
import tempfile

import numpy as np
import pytest

from dockflow.operators import assignment as A
from dockflow.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same


def brute_force(scores: np.ndarray, demand: list[int]) -> float:
    """Best total by enumerating every way to give each truck its cells."""
    cells = range(scores.shape[1])
    best = -np.inf

    def go(t: int, free: frozenset, total: float):
        nonlocal best
        if t == len(demand):
            best = max(best, total)
            return
        for pick in itertools.combinations(sorted(free), demand[t]):
            go(t + 1, free - set(pick), total + scores[t, list(pick)].sum())

    go(0, frozenset(cells), 0.0)
    return best


def _matrix(v: float = 0.5):
    return [[v, v, v] for _ in range(24)]


def _requests(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["truck_request"])


def test_feasibility_and_shortfall(spark):
    # made-up requests: three plans with fixed capacities
    rows = ([("ok", f"t{i}", 60, c, 8, _matrix()) for i, c in enumerate([29, 29, 14])]
            + [("over", f"t{i}", 60, 29, 8, _matrix()) for i in range(3)]
            + [("bad", "t0", 60, 1, 8, _matrix()), ("bad", "t1", 60, -1, 8, _matrix())])
    status = {r["plan_id"]: r for r in A.plan_status(A.validate_requests(_requests(spark, rows))).collect()}
    assert status["ok"]["status"] == "feasible" and status["ok"]["shortfall"] == 0
    assert status["over"]["status"] == "infeasible" and status["over"]["shortfall"] == 15
    assert status["bad"]["status"] == "invalid" and status["bad"]["demand"] is None
    assert all(r["cells"] == 72 for r in status.values())


def test_rejection_reasons(spark):
    short = _matrix()[:23]
    narrow = _matrix()[:23] + [[0.5, 0.5]]
    nan = _matrix()[:23] + [[float("nan"), 0.1, 0.1]]
    rows = [("p", None, 1, 1, 1, _matrix()), ("p", "a", 1, 1, 1, short), ("p", "b", 1, 1, 1, narrow),
            ("p", "c", 1, 1, 1, nan), ("p", "d", 1, 1, 1, _matrix(1.5)), ("p", "e", 1, -2, 1, _matrix()),
            ("p", "f", None, 1, None, _matrix()), ("p", "g", 1, 1, 1, _matrix()), ("p", "g", 1, 1, 1, _matrix()),
            ("p", "h", 1, None, 1, _matrix())]
    got = [(r["truck_id"], r["reason"]) for r in A.validate_requests(_requests(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([
        (None, "missing_field"), ("a", "bad_shape"), ("b", "bad_shape"), ("c", "bad_value"),
        ("d", "bad_value"), ("e", "bad_capacity"), ("f", None), ("g", "duplicate_truck"),
        ("g", "duplicate_truck"), ("h", "missing_field")], key=str)
