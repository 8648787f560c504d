"""Slot plans in which each truck loads without a break, in consecutive hours of one period.

Whether the trucks fit is a matter of how they are split over the periods, as those
of one period can always stand one after the other. The split is found exactly, by
going through the trucks and keeping, for every pair of loads of the first two
periods, the best way to reach it. Each period then gets its trucks in the order of
their favourite hours, at the best places in that order. At last trucks move for as
long as that helps, alone or onto the place of another one that moves too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dockflow.operators.assignment import ASSIGNMENT_SCHEMA, HOURS, PERIODS
from dockflow.operators.workers import ship_package

FREE = -1


def place_values(scores: np.ndarray, length: int) -> np.ndarray:
    """[period, first hour]: the total over ``length`` consecutive hours, from scores by hour and period."""
    sums = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores, axis=0)])
    return (sums[length:] - sums[:-length]).T


def split_over_periods(values: list[np.ndarray], lengths: list[int]) -> list[int] | None:
    """A period for each truck, so that all fit and their best places total the most; None if they don't fit."""
    best = np.full((HOURS + 1, HOURS + 1), -np.inf)
    best[0, 0] = 0.0
    first, second = np.indices(best.shape)
    chosen, load = [], 0
    for value, n in zip(values, lengths):
        load += n
        ways = np.full((3, *best.shape), -np.inf)
        ways[0, n:] = best[:-n] + value[0].max()
        ways[1, :, n:] = best[:, :-n] + value[1].max()
        ways[2] = best + value[2].max()
        ways[:, load - first - second > HOURS] = -np.inf
        chosen.append(ways.argmax(axis=0))
        best = ways.max(axis=0)
    if best.max() == -np.inf:
        return None
    at = list(np.unravel_index(best.argmax(), best.shape))
    periods = []
    for period_of, n in zip(reversed(chosen), reversed(lengths)):
        period = int(period_of[tuple(at)])
        periods.append(period)
        if period < 2:
            at[period] -= n
    return periods[::-1]


def places_in_order(values: list[np.ndarray], lengths: list[int]) -> list[int]:
    """The best first hours of trucks that follow each other in this order; they must fit."""
    best, starts = np.zeros(HOURS + 1), []  # the best total of the trucks so far if they end by an hour
    for value, n in zip(values, lengths):
        ending = np.full(HOURS + 1, -np.inf)
        ending[n:] = best[:-n] + value
        best = np.maximum.accumulate(ending)
        latest = np.where(ending == best, np.arange(HOURS + 1), 0)
        starts.append(np.maximum.accumulate(latest) - n)
    end, found = HOURS, []
    for start in reversed(starts):
        end = int(start[end])
        found.append(end)
    return found[::-1]


class UnbrokenPlan:
    """``places[t]`` is truck t's period and first hour; ``owner`` says who has each cell."""

    def __init__(self, values: list[np.ndarray], lengths: list[int], places: list[tuple[int, int]]):
        self.values, self.lengths, self.places = values, lengths, places
        self.owner = np.full((len(PERIODS), HOURS), FREE)
        for t in range(len(places)):
            self._mark(t, t)

    def _mark(self, truck: int, owner: int) -> None:
        period, start = self.places[truck]
        self.owner[period, start:start + self.lengths[truck]] = owner

    def value(self, truck: int) -> float:
        return float(self.values[truck][self.places[truck]])

    def total(self) -> float:
        return sum(map(self.value, range(len(self.places))))

    def _best_place(self, truck: int, free: np.ndarray) -> tuple[float, tuple[int, int]]:
        open_places = np.lib.stride_tricks.sliding_window_view(free, self.lengths[truck], axis=1).all(axis=2)
        values = np.where(open_places, self.values[truck], -np.inf)
        place = np.unravel_index(values.argmax(), values.shape)
        return float(values[place]), (int(place[0]), int(place[1]))

    def _move(self, moves: dict[int, tuple[int, int]]) -> None:
        for t in moves:
            self._mark(t, FREE)
        for t, place in moves.items():
            self.places[t] = place
            self._mark(t, t)

    def _better(self, truck: int, least: float) -> dict[int, tuple[int, int]] | None:
        """Moves of this truck, and of one other at most, that gain more than ``least``."""
        own = self.value(truck)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.where(self.owner == truck, FREE, self.owner), self.lengths[truck], axis=1)
        most = windows.max(axis=2)
        # Two trucks that both go to free cells gain only if one of them does so alone.
        one_other = ((windows == FREE) | (windows == most[..., None])).all(axis=2)
        gains = np.where(one_other, self.values[truck] - own, -np.inf)
        for flat in np.argsort(-gains, axis=None, kind="stable"):
            place = tuple(int(i) for i in np.unravel_index(flat, gains.shape))
            gain, other = gains[place], int(most[place])
            if gain == -np.inf:
                break
            if other == FREE:
                if gain > least:
                    return {truck: place}
                continue
            if gain + self.values[other].max() - self.value(other) <= least:
                continue
            free = (self.owner == FREE) | (self.owner == truck) | (self.owner == other)
            free[place[0], place[1]:place[1] + self.lengths[truck]] = False
            value, other_place = self._best_place(other, free)
            if gain + value - self.value(other) > least:
                return {truck: place, other: other_place}
        return None

    def improve(self) -> None:
        """Move trucks until no one or two of them can gain more than rounding errors."""
        idle, truck = 0, 0
        while idle < len(self.places):
            moves = self._better(truck, 1e-10 * max(self.total(), 1e-300))
            if moves:
                self._move(moves)
                idle = 0
            else:
                idle, truck = idle + 1, (truck + 1) % len(self.places)


def unbroken_plan(scores: np.ndarray, lengths: list[int]) -> UnbrokenPlan | None:
    """A plan that can't be bettered by moving one or two trucks; None if the trucks don't fit.

    ``scores`` are by truck, hour and period; every truck needs at least one hour.
    """
    if max(lengths) > HOURS:
        return None
    values = [place_values(s, n) for s, n in zip(scores, lengths)]
    periods = split_over_periods(values, lengths)
    if periods is None:
        return None
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for period in range(len(PERIODS)):
        own = [t for t, p in enumerate(periods) if p == period]
        own.sort(key=lambda t: values[t][period].argmax() + lengths[t] / 2)
        for t, start in zip(own, places_in_order([values[t][period] for t in own], [lengths[t] for t in own])):
            places[t] = (period, start)
    plan = UnbrokenPlan(values, lengths, places)
    plan.improve()
    return plan


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("truck_id", kind="stable")
    scores = np.array([[x for row in m for x in row] for m in pdf["probabilities"]], dtype=float)
    scores = scores.reshape(-1, HOURS, len(PERIODS))
    plan = unbroken_plan(scores, pdf["capacity"].tolist())
    rows = [] if plan is None else [
        (pdf["plan_id"].iloc[t], pdf["truck_id"].iloc[t], hour, PERIODS[period], scores[t, hour, period])
        for t, (period, start) in enumerate(plan.places) for hour in range(start, start + plan.lengths[t])]
    return pd.DataFrame(rows, columns=ASSIGNMENT_SCHEMA.names)


def assign_unbroken(trucks: DataFrame) -> DataFrame:
    """Unbroken cells of every truck of the plans in which all trucks fit so; no rows for others.

    ``trucks`` need at least one cell each and together no more than the grid has, so
    a plan has at most 72 of them.
    """
    ship_package()
    return trucks.groupBy("plan_id").applyInPandas(_solve, schema=ASSIGNMENT_SCHEMA)
