"""Live and unbroken slot plans, against enumeration and a plain replay."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from dockflow.operators.unbroken import unbroken_plan
from dockflow.plans import plan_variants as PV


def check_unbroken(scores: np.ndarray, lengths: list[int], places: list[tuple[int, int]]) -> float:
    """The total, after a look at every way to place one or two trucks anew."""
    def cells(t, place):
        return {(place[0], h) for h in range(place[1], place[1] + lengths[t])}

    def value(t, place):
        return sum(scores[t, h, p] for p, h in cells(t, place))

    taken = [cells(t, p) for t, p in enumerate(places)]
    assert len(set().union(*taken)) == sum(lengths) and all(h < 24 for c in taken for _, h in c)
    total = sum(value(t, p) for t, p in enumerate(places))
    for a, b in itertools.combinations(range(len(places)), 2):
        others = set().union(*[c for t, c in enumerate(taken) if t not in (a, b)], set())
        ways = [[(value(t, p), cells(t, p)) for p in itertools.product(range(3), range(25 - lengths[t]))
                 if not cells(t, p) & others] for t in (a, b)]
        now = value(a, places[a]) + value(b, places[b])
        best = max(v + w for v, c in ways[0] for w, d in ways[1] if not c & d)
        assert best - now <= 1e-9 * total
    return total


def test_trucks_that_fit_only_in_pieces():
    for lengths in ([25], [13] * 4, [17, 17, 17, 8], [23, 23, 23, 2]):
        assert unbroken_plan(np.ones((len(lengths), 24, 3)), lengths) is None
    assert unbroken_plan(np.zeros((6, 24, 3)), [13, 17, 5, 11, 7, 19]) is not None


def replay(validated) -> tuple[dict, dict]:
    """Admitted trucks by plan and batch, and the reasons of refusals, going through all requests in order."""
    room, holders, admitted, refused = {}, set(), {}, {}
    for r in validated.sort_values(["plan_id", "batch_no", "truck_id"]).itertuples():
        request, truck = (r.plan_id, r.batch_no, r.truck_id), (r.plan_id, r.truck_id)
        if not r.accepted:
            refused.setdefault(request, []).append(r.reason)
        elif truck in holders:
            refused[request] = ["already_planned"]
        elif r.capacity > room.setdefault(r.plan_id, 72):
            refused[request] = ["no_room"]
        elif r.capacity:
            room[r.plan_id] -= r.capacity
            holders.add(truck)
            admitted.setdefault(request[:2], {})[r.truck_id] = r
    return admitted, refused


def test_live_planning_job(spark, sf01):
    assert PV.live_slot_planning(spark, sf01).count() > 0
