"""Plan validity, demand and feasibility, maintained as truck requests arrive.

Two streaming queries share the input:

* per plan: row count, demand, whether any row failed a per-row check, and
  the number of rows with a truck id;
* de-duplicated (plan, truck id) pairs, counted per plan. The seen pairs live
  in the checkpointed state store, spread over its partitions, so even a plan
  with a huge number of trucks is never gathered in one task.

A plan repeats a truck exactly when it has more rows with a truck id than
distinct truck ids. Each micro-batch appends the plans it changed, with its
batch id; a plan's current figures are its rows from the latest batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators.assignment import row_rejection, status_from_totals
from dockflow.session import new_run_dir
from dockflow.sources.tables import read_stream
from dockflow.streaming.common import run_available


def plan_totals(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("__bad", row_rejection().isNotNull().cast("int"))
            .groupBy("plan_id").agg(
                F.count("*").alias("trucks"),
                F.max("__bad").alias("bad_rows"),
                F.sum("capacity").alias("demand_sum"),
                F.count("truck_id").alias("n_ids")))


def distinct_trucks(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("truck_id").isNotNull())
            .select("plan_id", "truck_id").dropDuplicates(["plan_id", "truck_id"])
            .groupBy("plan_id").agg(F.count("*").alias("n_distinct_ids")))


def _append_to(sink: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)
    return append


def update(stream: DataFrame, job_dir: str, every: str | None = None):
    """Catch up (or, with ``every``, keep both queries running) into ``job_dir``."""
    return [run_available(plan_totals(stream).writeStream.outputMode("update")
                          .foreachBatch(_append_to(f"{job_dir}/plan_totals")),
                          f"{job_dir}/checkpoint_totals", every=every),
            run_available(distinct_trucks(stream).writeStream.outputMode("update")
                          .foreachBatch(_append_to(f"{job_dir}/plan_trucks")),
                          f"{job_dir}/checkpoint_trucks", every=every)]


def _latest(df: DataFrame) -> DataFrame:
    newest = Window.partitionBy("plan_id").orderBy(F.col("batch_id").desc())
    return df.withColumn("__r", F.row_number().over(newest)).where("__r = 1").drop("__r", "batch_id")


def current(spark: SparkSession, job_dir: str) -> DataFrame:
    totals = _latest(spark.read.parquet(f"{job_dir}/plan_totals"))
    trucks = _latest(spark.read.parquet(f"{job_dir}/plan_trucks"))
    per_plan = totals.join(trucks, "plan_id", "left").select(
        "plan_id", "trucks",
        ((F.col("bad_rows") > 0) | (F.col("n_ids") > F.coalesce("n_distinct_ids", F.lit(0))))
        .cast("int").alias("__rejected"),
        F.col("demand_sum").cast("bigint").alias("__demand"))
    return status_from_totals(per_plan)


def request_stream_plan_status(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Plan status from the truck request table read as a stream.

    With the ``job_dir`` of an earlier run, only files that came since are read.
    """
    job_dir = job_dir or new_run_dir(spark, "request_stream_plan_status")
    update(read_stream(spark, data_dir, "truck_request"), job_dir)
    return current(spark, job_dir)
