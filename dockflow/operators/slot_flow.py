"""Trucks in slot cells that hold several trucks: a minimum-cost flow, kept ready for changes.

Each truck takes distinct cells and each cell holds as many trucks as it has room
for. Cells are given out one at a time. If the cell a truck wants is full, another
truck may move on to its next best cell, which may push out a third one, and so on;
the cheapest such chain is a shortest path between cells. After every step the plan
is the best one for what was given out so far, so a changed plan, for example with
a closed cell, needs new chains only for the trucks that lost a cell.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SlotFlow:
    """``held[t, c]`` says whether truck t has cell c; ``scores`` and ``room`` are the task."""

    def __init__(self, scores: np.ndarray, room: np.ndarray):
        self.scores, self.room = np.asarray(scores, dtype=float), np.array(room, dtype=int)
        cells = len(self.room)
        self.held = np.zeros((len(self.scores), cells), dtype=bool)
        self.loss = np.full((cells, cells), np.inf)  # least loss if a truck moves from one cell to another
        self.mover = np.zeros((cells, cells), dtype=int)  # the truck that does

    def _renew(self, cells: Iterable[int]) -> None:
        for c in cells:
            own = np.flatnonzero(self.held[:, c])
            if len(own):
                loss = np.where(self.held[own], np.inf, self.scores[own, c][:, None] - self.scores[own])
                best = loss.argmin(axis=0)
                self.loss[c], self.mover[c] = loss[best, np.arange(len(best))], own[best]
            else:
                self.loss[c] = np.inf

    def add(self, truck: int) -> bool:
        """Give the truck one more cell; False if no chain of moves makes room for it."""
        cost = np.where(self.held[truck], np.inf, -self.scores[truck])
        before = np.full(len(cost), -1)
        every = np.arange(len(cost))
        while True:
            ways = cost[:, None] + self.loss
            best = ways.argmin(axis=0)
            better = ways[best, every] < cost - 1e-12
            if not better.any():
                break
            cost, before = np.where(better, ways[best, every], cost), np.where(better, best, before)
        cost = np.where(self.held.sum(axis=0) < self.room, cost, np.inf)
        cell = int(cost.argmin())
        if cost[cell] == np.inf:
            return False
        moved, passed = {truck}, {cell}
        while before[cell] >= 0:
            earlier = int(before[cell])
            other = int(self.mover[earlier, cell])
            self.held[other, earlier], self.held[other, cell] = False, True
            moved.add(other)
            passed.add(earlier)
            cell = earlier
        self.held[truck, cell] = True
        self._renew(passed | set(np.flatnonzero(self.held[list(moved)].any(axis=0)).tolist()))
        return True

    def fill(self, demand: Iterable[int]) -> bool:
        """Give each truck as many cells as it demands; False if that can't be done."""
        return all(self.add(t) for t, need in enumerate(demand) for _ in range(int(need)))

    def total(self) -> float:
        return float(self.scores[self.held].sum())

    def total_without(self, cells: list[int]) -> float | None:
        """The best total if ``cells`` are closed; None if the trucks don't fit then.

        What is left of a best plan is the best plan for the trucks and cells left,
        so only the trucks that lose a cell need a new one.
        """
        rest = SlotFlow(self.scores, self.room)
        rest.held, rest.loss, rest.mover = self.held.copy(), self.loss.copy(), self.mover.copy()
        lost = [t for c in cells for t in np.flatnonzero(self.held[:, c])]
        rest.held[:, cells] = False
        rest.room[cells] = 0
        rest._renew({*cells, *np.flatnonzero(self.held[lost].any(axis=0)).tolist()})
        return rest.total() if all(rest.add(t) for t in lost) else None
