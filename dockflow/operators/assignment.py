"""Truck-to-slot assignment for many plans at once.

A plan (for example one site on one day) has trucks, each asking for
``capacity`` cells of a 24 hour x 3 period grid, and a probability for every
(truck, hour, period). The plan's optimum gives every truck exactly its
capacity in cells, at most one truck per cell, with the largest total
probability. Durations and preferred times play no part, and a truck's cells
need not be adjacent.

Steps, all on Spark:

* :func:`validate_requests` accepts or rejects each request with a reason;
  a plan with any rejected request is invalid.
* :func:`plan_status` sums demand per plan: a valid plan is feasible exactly
  when its demand fits the 72 cells.
* :func:`assign` gathers the accepted trucks of each feasible plan in one row and
  solves the plans exactly, many side by side (:mod:`dockflow.operators.hungarian`).
  A feasible plan has at most 72 trucks with positive capacity, so each row is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.hungarian import max_weight_plans
from dockflow.operators.workers import ship_package

HOURS = 24
PERIODS = (-1, 0, 1)
CELLS = HOURS * len(PERIODS)

ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("plan_id", T.StringType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])


def _bad_shape(m: Column) -> Column:
    row_bad = F.exists(m, lambda r: r.isNull() | (F.size(r) != len(PERIODS)))
    return (F.size(m) != HOURS) | row_bad


def _bad_value(m: Column) -> Column:
    return F.exists(m, lambda r: F.exists(
        r, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1)))


def row_rejection() -> Column:
    """The first failing per-row check, or NULL: missing_field (truck_id,
    capacity or probabilities NULL), bad_shape (not 24 rows of 3), bad_value
    (NULL, NaN, below 0 or above 1), bad_capacity (negative)."""
    m = F.col("probabilities")
    return (F.when(F.col("truck_id").isNull() | F.col("capacity").isNull() | m.isNull(),
                   F.lit("missing_field"))
             .when(_bad_shape(m), F.lit("bad_shape"))
             .when(_bad_value(m), F.lit("bad_value"))
             .when(F.col("capacity") < 0, F.lit("bad_capacity")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` (the first failing check, else NULL).

    The per-row checks of :func:`row_rejection` come first; then
    duplicate_truck when (plan_id, truck_id) is on more than one row. Every
    input row gives one output row.
    """
    # Repeats are counted with a partial aggregate and joined back (NULL-safe on
    # the truck id), so a truck id repeated on a huge share of rows is counted
    # map-side instead of sorted in one window task.
    repeats = (requests.groupBy("plan_id", "truck_id").agg(F.count("*").alias("__repeats"))
               .withColumnsRenamed({"plan_id": "__p", "truck_id": "__t"}))
    keyed = requests.join(repeats, F.col("plan_id").eqNullSafe(F.col("__p"))
                          & F.col("truck_id").eqNullSafe(F.col("__t")), "left").drop("__p", "__t")
    reason = F.coalesce(row_rejection(),
                        F.when(F.col("__repeats") > 1, F.lit("duplicate_truck")))
    return (keyed
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("__repeats"))


def plan_status(validated: DataFrame, cells: int = CELLS) -> DataFrame:
    """Per plan: status (invalid / infeasible / feasible), trucks, demand, cells, shortfall."""
    per_plan = validated.groupBy("plan_id").agg(
        F.count("*").alias("trucks"),
        F.max((~F.col("accepted")).cast("int")).alias("__rejected"),
        F.sum("capacity").cast("bigint").alias("__demand"))
    return status_from_totals(per_plan, cells)


def status_from_totals(per_plan: DataFrame, cells: int = CELLS) -> DataFrame:
    """Turn (plan_id, trucks, __rejected, __demand) into the status row."""
    invalid = F.col("__rejected") > 0
    demand = F.when(invalid, F.lit(None).cast("bigint")).otherwise(F.col("__demand"))
    return per_plan.select(
        "plan_id",
        F.when(invalid, F.lit("invalid"))
         .when(F.col("__demand") > cells, F.lit("infeasible"))
         .otherwise(F.lit("feasible")).alias("status"),
        F.col("trucks").cast("bigint"),
        demand.alias("demand"),
        F.lit(cells).cast("int").alias("cells"),
        F.when(invalid, F.lit(None).cast("bigint"))
         .otherwise(F.greatest(F.col("__demand") - F.lit(cells), F.lit(0))).cast("bigint")
         .alias("shortfall"))


def request_cells(requests: DataFrame) -> DataFrame:
    """One row per matrix element of every request with a matrix, any shape."""
    rows = requests.select("plan_id", "truck_id",
                           F.posexplode("probabilities").alias("hour", "__row"))
    return rows.select("plan_id", "truck_id", F.col("hour").cast("int"),
                       F.posexplode("__row").alias("__col", "probability")).select(
        "plan_id", "truck_id", "hour", (F.col("__col") - 1).cast("int").alias("period"),
        "probability")


def plan_trucks(validated: DataFrame, status: DataFrame, statuses=("feasible",)) -> DataFrame:
    """Accepted trucks with positive capacity in plans of the given statuses."""
    plans = status.where(F.col("status").isin(*statuses)).select("plan_id")
    return (validated.where(F.col("accepted") & (F.col("capacity") > 0))
            .join(plans, "plan_id", "left_semi")
            .select("plan_id", "truck_id", "capacity", "probabilities"))


def slot_candidates(trucks: DataFrame) -> DataFrame:
    """Every (truck, hour, period) cell with its probability."""
    return request_cells(trucks)


PLANS_AT_ONCE = 128


def _solve_plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), PLANS_AT_ONCE):
            plans = batch.iloc[start:start + PLANS_AT_ONCE]
            scores = [np.asarray(s, dtype=float).reshape(-1, CELLS) for s in plans["scores"]]
            parts = []
            for plan_id, trucks, score, pairs in zip(plans["plan_id"], plans["truck_ids"], scores,
                                                     max_weight_plans(scores, plans["capacities"])):
                t, c = np.array(pairs).T
                parts.append(pd.DataFrame({"plan_id": plan_id, "truck_id": np.asarray(trucks, dtype=object)[t],
                                           "hour": (c // len(PERIODS)).astype("int32"),
                                           "period": (c % len(PERIODS) - 1).astype("int32"),
                                           "probability": score[t, c]}))
            yield pd.concat(parts)


def assign(trucks: DataFrame) -> DataFrame:
    """Optimal cells of every truck, plan by plan.

    ``trucks`` must hold only plans whose demand fits the grid and trucks that need
    cells (see :func:`plan_trucks` with the feasible status), so a plan has at most
    72 of them. The number of partitions is given, as the work lies in solving the
    plans and not in their bytes.
    """
    ship_package()
    parts = int(trucks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    truck = F.struct("truck_id", "capacity", F.flatten("probabilities").alias("scores"))
    plans = (trucks.repartition(parts, "plan_id").groupBy("plan_id")
             .agg(F.sort_array(F.collect_list(truck)).alias("trucks"))
             .select("plan_id", F.col("trucks.truck_id").alias("truck_ids"), F.col("trucks.capacity").alias("capacities"),
                     F.flatten("trucks.scores").alias("scores")))
    return plans.mapInPandas(_solve_plans, schema=ASSIGNMENT_SCHEMA)


def split_over_docks(requests: DataFrame, cells: int = CELLS, chunks: int = 64) -> DataFrame:
    """Give each plan as many docks as its demand needs; plan_id becomes ``<plan>/<dock>``.

    With S the cells that earlier trucks of the plan need and m the most that one
    needs, truck after truck goes to dock floor(S / (cells + 1 - m)), which never
    holds more than ``cells``. S comes from the sums of hashed chunks, so no task
    sorts a whole plan. Every request must need between 0 and ``cells`` cells.
    """
    chunked = requests.withColumn("__chunk", F.pmod(F.xxhash64("truck_id"), F.lit(chunks)))
    sums = chunked.groupBy("plan_id", "__chunk").agg(F.sum("capacity").alias("__sum"),
                                                     F.max("capacity").alias("__max"))
    plan = Window.partitionBy("plan_id")
    before = plan.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("plan_id", "__chunk", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"),
                       F.max("__max").over(plan).alias("__most"))
    inside = (Window.partitionBy("plan_id", "__chunk").orderBy("truck_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.col("__before") + F.coalesce(F.sum("capacity").over(inside), F.lit(0))
    dock = F.floor(ahead / (F.lit(cells + 1) - F.col("__most"))).cast("string")
    return (chunked.join(sums, ["plan_id", "__chunk"])
            .withColumn("__dock", dock)
            .withColumn("plan_id", F.concat_ws("/", "plan_id", "__dock")).select(requests.columns))


def audit(assignments: DataFrame, trucks: DataFrame, plans: DataFrame) -> DataFrame:
    """For each plan_id of ``plans``: total probability, trucks, cells used, and constraint checks."""
    per_truck = (trucks.select("plan_id", "truck_id", "capacity")
                 .join(assignments.groupBy("plan_id", "truck_id").agg(F.count("*").alias("got")),
                       ["plan_id", "truck_id"], "left")
                 .groupBy("plan_id")
                 .agg(F.count("*").alias("trucks"),
                      F.count(F.when(F.coalesce("got", F.lit(0)) != F.col("capacity"), 1))
                       .alias("trucks_off_demand")))
    per_cell = (assignments.groupBy("plan_id", "hour", "period").agg(F.count("*").alias("n"))
                .groupBy("plan_id").agg(F.count(F.when(F.col("n") > 1, 1)).alias("cells_shared")))
    totals = assignments.groupBy("plan_id").agg(F.sum("probability").alias("total_probability"),
                                                F.count("*").alias("cells_used"))
    return (plans.select("plan_id").join(per_truck, "plan_id", "left")
            .join(totals, "plan_id", "left").join(per_cell, "plan_id", "left")
            .select("plan_id",
                    F.coalesce("total_probability", F.lit(0.0)).alias("total_probability"),
                    F.coalesce("trucks", F.lit(0)).cast("bigint").alias("trucks"),
                    F.coalesce("cells_used", F.lit(0)).cast("bigint").alias("cells_used"),
                    F.coalesce("trucks_off_demand", F.lit(0)).cast("bigint").alias("trucks_off_demand"),
                    F.coalesce("cells_shared", F.lit(0)).cast("bigint").alias("cells_shared")))
