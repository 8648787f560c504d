"""Jobs that vary the slot plans: several docks, closed hours, first-come, live and unbroken planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import assignment as A
from dockflow.operators import live_planning as L
from dockflow.operators import plan_variants as V
from dockflow.operators.materialize import materialize
from dockflow.operators.unbroken import assign_unbroken
from dockflow.session import new_run_dir
from dockflow.sources.tables import read_table


def _feasible(requests: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """Accepted trucks with demand, and all plans, of plans that fit one dock; ``more`` columns stay."""
    validated = materialize(A.validate_requests(requests), "validated_requests")
    plans = materialize(A.plan_status(validated).where("status = 'feasible'").select("plan_id"), "feasible_plans")
    trucks = validated.where("accepted AND capacity > 0").join(plans, "plan_id", "left_semi")
    return trucks.select("plan_id", "truck_id", "capacity", "probabilities", *more), plans


def multi_dock_slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan sites with several docks: the best cells of every truck, as many trucks to a cell as docks are open.

    The status of each plan is written to ``plan_status``, the cells to ``assignments``.
    """
    out_dir = new_run_dir(spark, "multi_dock_slot_assignment")
    validated = materialize(A.validate_requests(read_table(spark, data_dir, "truck_request")), "validated_requests")
    V.dock_plan_status(validated, read_table(spark, data_dir, "site_dock")).write.parquet(f"{out_dir}/plan_status")
    status = spark.read.parquet(f"{out_dir}/plan_status")
    V.assign_docks(A.plan_trucks(validated, status), status).write.parquet(f"{out_dir}/assignments")
    return spark.read.parquet(f"{out_dir}/assignments")


def closed_hour_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each plan's best total is left if one hour of the day is closed."""
    return V.closed_hour_totals(*_feasible(read_table(spark, data_dir, "truck_request")))


def first_come_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each optimised plan's total beside that of planning truck by truck around preferred times."""
    requests = read_table(spark, data_dir, "truck_request_log")
    return V.first_come_comparison(*_feasible(requests, "batch_no", "preferred_time"))


def unbroken_slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans a dock can work to: each truck loads in consecutive hours of one period.

    The status of each plan is written to ``plan_status``, the cells to ``assignments``.
    """
    out_dir = new_run_dir(spark, "unbroken_slot_assignment")
    validated = materialize(A.validate_requests(read_table(spark, data_dir, "truck_request")), "validated_requests")
    status = materialize(A.plan_status(validated), "plan_status")
    trucks = A.plan_trucks(validated, status)
    assign_unbroken(trucks).write.parquet(f"{out_dir}/assignments")
    assignments = spark.read.parquet(f"{out_dir}/assignments")
    # Their cells would do, but not in one piece each.
    broken = trucks.select("plan_id").distinct().join(assignments, "plan_id", "left_anti").withColumn("broken", F.lit(True))
    status.join(broken, "plan_id", "left").select(
        "plan_id", F.when(F.col("broken"), "infeasible").otherwise(F.col("status")).alias("status"),
        "trucks", "demand").write.parquet(f"{out_dir}/plan_status")
    return assignments


def live_slot_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan trucks as their requests arrive: each batch gets the best cells still free, given cells stay.

    The cells are written to ``assignments``, refused requests with their reason to ``refused_requests``.
    """
    out_dir = new_run_dir(spark, "live_slot_planning")
    validated = materialize(L.validate_batches(read_table(spark, data_dir, "truck_request_log")), "validated_batches")
    L.plan_batches(validated).write.parquet(f"{out_dir}/assignments")
    assignments = spark.read.parquet(f"{out_dir}/assignments")
    L.refusals(validated, assignments).write.parquet(f"{out_dir}/refused_requests")
    return assignments
