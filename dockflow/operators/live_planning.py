"""Planning trucks batch by batch, as their requests arrive.

Cells once given stay given, so the room of a plan only shrinks. A truck that was
refused for lack of room is therefore refused again if it asks for as many cells
later, and among trucks that ask for the same number of cells only the first ones can
be admitted. This bounds what a plan's task has to see, however many requests there
are: per number of cells, as many trucks as can hold cells, and as many again that
might hold some already.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.assignment import CELLS, PERIODS, validate_requests
from dockflow.operators.hungarian import max_weight_slots
from dockflow.operators.workers import ship_package

LIVE_SCHEMA = "plan_id string, batch_no long, truck_id string, hour int, period int, probability double"


def validate_batches(log: DataFrame) -> DataFrame:
    """Accept or reject each request as in :func:`validate_requests`, within its plan and batch alone."""
    batches = log.withColumn("plan_id", F.struct("plan_id", "batch_no")).drop("batch_no")
    return validate_requests(batches).select("plan_id.*", *[c for c in log.columns if c not in ("plan_id", "batch_no")],
                                             "accepted", "reason")


def candidates(validated: DataFrame) -> DataFrame:
    """The accepted requests that might get cells: 144 per plan and number of cells at most."""
    wanted = validated.where(F.col("accepted") & F.col("capacity").between(1, CELLS))
    order = Window.partitionBy("plan_id", "capacity").orderBy("batch_no", "truck_id")
    first = (wanted.groupBy("plan_id", "capacity", "truck_id").agg(F.min("batch_no").alias("batch_no"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2 * CELLS).drop("place"))
    return wanted.join(first, ["plan_id", "capacity", "truck_id", "batch_no"], "left_semi").select(
        "plan_id", "batch_no", "truck_id", "capacity", "probabilities")


def _plan_batches(pdf: pd.DataFrame) -> pd.DataFrame:
    free, holders, rows = np.ones(CELLS, dtype=bool), set(), []
    for one in pdf["given"].iloc[0] if pdf["given"].iloc[0] is not None else []:
        free[one["cell"]] = False
        holders.add(one["truck_id"])
    # Strings in Python compare by code points.
    for batch_no, batch in pdf.sort_values(["batch_no", "truck_id"], kind="stable").groupby("batch_no"):
        room, admitted = int(free.sum()), []
        for request in batch.itertuples():
            if request.truck_id not in holders and request.capacity <= room:
                room -= request.capacity
                admitted.append(request)
        if not admitted:
            continue
        cells = np.flatnonzero(free)
        scores = np.array([[x for hour in r.probabilities for x in hour] for r in admitted], dtype=float)[:, cells]
        for t, c in max_weight_slots(scores, np.array([r.capacity for r in admitted])):
            cell = int(cells[c])
            rows.append((admitted[t].plan_id, batch_no, admitted[t].truck_id, cell // len(PERIODS),
                         cell % len(PERIODS) - 1, scores[t, c]))
            free[cell] = False
        holders.update(r.truck_id for r in admitted)
    return pd.DataFrame(rows, columns=["plan_id", "batch_no", "truck_id", "hour", "period", "probability"])


def plan_batches(validated: DataFrame, given: DataFrame | None = None) -> DataFrame:
    """The cells of all trucks admitted, batch after batch, each batch with the best cells still free.

    Within a batch trucks are admitted by truck_id while their cells fit. ``given``
    holds the cells of earlier runs; they stay, and aren't returned again.
    """
    ship_package()
    wanted = candidates(validated)
    if given is None:
        wanted = wanted.withColumn("given", F.lit(None).cast("array<struct<truck_id:string,cell:int>>"))
    else:
        cell = (F.col("hour") * len(PERIODS) + F.col("period") + 1).cast("int").alias("cell")
        wanted = wanted.join(given.groupBy("plan_id").agg(F.collect_list(F.struct("truck_id", cell)).alias("given")),
                             "plan_id", "left")
    return wanted.groupBy("plan_id").applyInPandas(_plan_batches, schema=LIVE_SCHEMA)


def refusals(validated: DataFrame, assignments: DataFrame) -> DataFrame:
    """plan_id, batch_no, truck_id and reason of each refused request.

    The reason is that of the validation, ``already_planned`` for a truck that holds
    cells of an earlier batch, or ``no_room``. ``assignments`` are those of all batches so far.
    """
    holders = assignments.groupBy("plan_id", "truck_id").agg(F.min("batch_no").alias("since"))
    later = F.col("since") < F.col("batch_no")
    reason = (F.when(~F.col("accepted"), F.col("reason")).when(later, "already_planned")
              .when((F.col("capacity") > 0) & ~F.coalesce(F.col("since") == F.col("batch_no"), F.lit(False)), "no_room"))
    return validated.join(holders, ["plan_id", "truck_id"], "left").select(
        "plan_id", "batch_no", "truck_id", reason.alias("reason")).where("reason IS NOT NULL")
