"""Slot plans beyond one truck per cell: several docks, closed hours, first come first served.

All start from accepted trucks of feasible plans, as in :mod:`dockflow.operators.assignment`,
and solve each plan in a grouped function. A group is bounded by the room of its
plan: a truck needs at least one cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.assignment import ASSIGNMENT_SCHEMA, CELLS, HOURS, PERIODS
from dockflow.operators.slot_flow import SlotFlow
from dockflow.operators.workers import ship_package


def _scores(pdf: pd.DataFrame) -> np.ndarray:
    return np.array([[x for row in m for x in row] for m in pdf["probabilities"]], dtype=float).reshape(-1, CELLS)


# --- several docks ---------------------------------------------------------------------------

def site_room(site_dock: DataFrame) -> DataFrame:
    """site and room, an array with the trucks that each cell can hold, hour by hour and period by period.

    A cell without a row or a number has one dock, one with a negative number none.
    """
    cell = (F.col("hour") * len(PERIODS) + F.col("period") + 1).cast("int")
    known = (site_dock.where(F.col("hour").between(0, HOURS - 1) & F.col("period").isin(*PERIODS))
             .groupBy("site", cell.alias("cell"))
             .agg(F.greatest(F.coalesce(F.max("docks"), F.lit(1)), F.lit(0)).alias("docks"))
             .groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("cell", "docks"))).alias("docks")))
    return known.select("site", F.transform(
        F.sequence(F.lit(0), F.lit(CELLS - 1)),
        lambda c: F.coalesce(F.try_element_at("docks", c), F.lit(1))).alias("room"))


def _fits(wanted: Column, room: Column) -> Column:
    """Whether trucks that want so many distinct cells each fit: (cells, trucks) structs against room.

    They do exactly if, for every number of cells n, what trucks want beyond n cells
    fits the other cells, even if those are the ones with the least room.
    """
    least_first = F.array_sort(room)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    return F.forall(F.sequence(F.lit(0), F.lit(CELLS)), lambda n: total(F.transform(
        wanted, lambda w: F.greatest(w["cells"] - n, F.lit(0)) * w["trucks"])) <= total(
        F.slice(least_first, F.lit(1), F.lit(CELLS) - n)))


def dock_plan_status(validated: DataFrame, site_dock: DataFrame) -> DataFrame:
    """plan_id, status (invalid, infeasible or feasible), demand and room of every plan.

    A plan's site is its id up to the first slash. Trucks are counted by the cells
    they want, so a plan with very many trucks is never gathered in one task.
    """
    # Whoever wants more cells than there are can't be placed, however many more.
    per_size = validated.groupBy("plan_id", F.least("capacity", F.lit(CELLS + 1)).alias("cells")).agg(
        F.count("*").alias("trucks"), F.sum("capacity").alias("demand"),
        F.max((~F.col("accepted")).cast("int")).alias("rejected"))
    plans = per_size.groupBy("plan_id").agg(
        F.max("rejected").alias("rejected"), F.sum("demand").cast("long").alias("demand"),
        F.collect_list(F.when(F.col("cells") > 0, F.struct("cells", "trucks"))).alias("wanted"))
    plans = plans.join(site_room(site_dock), F.substring_index("plan_id", "/", 1) == F.col("site"), "left")
    room = F.coalesce("room", F.array_repeat(F.lit(1), CELLS))
    invalid = F.col("rejected") > 0
    return plans.select(
        "plan_id", F.when(invalid, "invalid").when(_fits(F.col("wanted"), room), "feasible")
        .otherwise("infeasible").alias("status"), F.when(~invalid, F.col("demand")).alias("demand"), room.alias("room"))


def _solve_docks(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("truck_id", kind="stable")
    flow = SlotFlow(_scores(pdf), pdf["room"].iloc[0])
    if not flow.fill(pdf["capacity"]):
        raise ValueError(f"plan {pdf['plan_id'].iloc[0]!r} has more demand than room")
    truck, cell = np.nonzero(flow.held)
    return pd.DataFrame({
        "plan_id": pdf["plan_id"].to_numpy()[truck], "truck_id": pdf["truck_id"].to_numpy()[truck],
        "hour": (cell // len(PERIODS)).astype("int32"), "period": (cell % len(PERIODS) - 1).astype("int32"),
        "probability": flow.scores[truck, cell]})


def assign_docks(trucks: DataFrame, status: DataFrame) -> DataFrame:
    """The best cells of every truck of feasible plans, with as many trucks in a cell as it has room for."""
    ship_package()
    return trucks.join(status.select("plan_id", "room"), "plan_id").groupBy("plan_id").applyInPandas(
        _solve_docks, schema=ASSIGNMENT_SCHEMA)


# --- closed hours ----------------------------------------------------------------------------

def _close_hours(pdf: pd.DataFrame) -> pd.DataFrame:
    flow = SlotFlow(_scores(pdf), np.ones(CELLS))
    flow.fill(pdf["capacity"])
    periods = len(PERIODS)
    left = [flow.total_without(list(range(h * periods, h * periods + periods))) for h in range(HOURS)]
    return pd.DataFrame({"plan_id": pdf["plan_id"].iloc[0], "hour": np.arange(HOURS, dtype="int32"),
                         "best_total": flow.total(), "total_without_hour": pd.Series(left, dtype="object")})


def closed_hour_totals(trucks: DataFrame, plans: DataFrame) -> DataFrame:
    """For each plan_id of ``plans`` and each hour: the best total, and the best one if the hour is closed."""
    ship_package()
    solved = trucks.groupBy("plan_id").applyInPandas(
        _close_hours, "plan_id string, hour int, best_total double, total_without_hour double")
    idle = plans.select("plan_id").join(trucks, "plan_id", "left_anti").select(
        "plan_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"),
        F.lit(0.0).alias("best_total"), F.lit(0.0).alias("total_without_hour"))
    return solved.unionByName(idle)


# --- first come, first served ----------------------------------------------------------------

def first_come_total(scores: np.ndarray, demand: np.ndarray, preferred: list[int | None]) -> float:
    """The total if the trucks choose in this order, each the free cells nearest to its preferred hour."""
    free = np.ones(CELLS, dtype=bool)
    hours = np.arange(CELLS) // len(PERIODS)
    total = 0.0
    for own, need, at in zip(scores, demand, preferred):
        near = np.argsort(np.abs(hours - (0 if at is None else at)), kind="stable")
        taken = near[free[near]][:need]
        free[taken] = False
        total += own[taken].sum()
    return float(total)


def _compare(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["batch_no", "truck_id"], kind="stable")
    scores, demand = _scores(pdf), pdf["capacity"].to_numpy()
    preferred = [None if pd.isna(x) else int(x) for x in pdf["preferred_time"]]
    flow = SlotFlow(scores, np.ones(CELLS))
    flow.fill(demand)
    return pd.DataFrame({"plan_id": [pdf["plan_id"].iloc[0]],
                         "first_come_total": [first_come_total(scores, demand, preferred)],
                         "best_total": [flow.total()]})


def first_come_comparison(trucks: DataFrame, plans: DataFrame) -> DataFrame:
    """For each plan_id of ``plans``: the total of first-come planning and the best total.

    ``trucks`` also have ``batch_no``, the order in which they came, and ``preferred_time``.
    """
    ship_package()
    totals = trucks.groupBy("plan_id").applyInPandas(
        _compare, "plan_id string, first_come_total double, best_total double")
    return plans.select("plan_id").join(totals, "plan_id", "left").na.fill(0.0)
