"""How each plan's status moved from batch to batch, maintained as truck requests arrive.

Rows may be read in any order: the stream keeps figures per plan and batch number,
not running ones. As in :mod:`dockflow.streaming.plan_status`, two queries share the
input, one with totals per plan and batch, one with the number of rows per truck and
batch, from which follows since when a plan has had a truck twice. Their state is
checkpointed. Each micro-batch appends the figures it changed under its own number,
so one that is run again after a stop writes the same figures and adds nothing.

The running figures are made on reading, from one row per plan and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators.assignment import row_rejection, status_from_totals
from dockflow.session import new_run_dir
from dockflow.sources.tables import read_stream
from dockflow.streaming.common import run_available


def batch_totals(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("bad", row_rejection().isNotNull().cast("int"))
            .groupBy("plan_id", "batch_no").agg(F.count("*").alias("rows"), F.max("bad").alias("bad"),
                                                F.coalesce(F.sum("capacity"), F.lit(0)).alias("capacity")))


def truck_rows(stream: DataFrame) -> DataFrame:
    return stream.where("truck_id IS NOT NULL").groupBy("plan_id", "truck_id", "batch_no").agg(
        F.count("*").alias("rows"))


def update(stream: DataFrame, job_dir: str, every: str | None = None):
    """Catch up (or, with ``every``, keep both queries running) into ``job_dir``."""
    def append_to(sink: str):
        def append(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("written", F.lit(batch_id)).write.mode("append").parquet(f"{job_dir}/{sink}")
        return append

    return [run_available(figures.writeStream.outputMode("update").foreachBatch(append_to(sink)),
                          f"{job_dir}/checkpoint_{sink}", every=every)
            for sink, figures in (("totals", batch_totals(stream)), ("trucks", truck_rows(stream)))]


def current(spark: SparkSession, job_dir: str) -> DataFrame:
    """plan_id, batch_no, trucks, demand, status and previous_status after each batch of a plan."""
    def newest(sink: str, keys: list[str], figures: list[str]) -> DataFrame:
        return spark.read.parquet(f"{job_dir}/{sink}").groupBy(*keys).agg(
            F.max(F.struct("written", *figures)).alias("last")).select(*keys, *[f"last.{c}" for c in figures])

    # A truck repeats from the first batch that brings it twice, or its second batch on.
    place = F.row_number().over(Window.partitionBy("plan_id", "truck_id").orderBy("batch_no"))
    repeats = (newest("trucks", ["plan_id", "truck_id", "batch_no"], ["rows"]).withColumn("place", place)
               .where("rows > 1 OR place = 2").groupBy("plan_id").agg(F.min("batch_no").alias("repeats_from")))
    plan = Window.partitionBy("plan_id").orderBy("batch_no")
    so_far = plan.rowsBetween(Window.unboundedPreceding, 0)
    totals = newest("totals", ["plan_id", "batch_no"], ["rows", "bad", "capacity"]).join(repeats, "plan_id", "left")
    running = totals.select(
        "plan_id", "batch_no", F.sum("rows").over(so_far).alias("trucks"), F.sum("capacity").over(so_far).alias("__demand"),
        F.greatest(F.max("bad").over(so_far), F.coalesce(F.col("batch_no") >= F.col("repeats_from"), F.lit(False))
                   .cast("int")).alias("__rejected"))
    status = status_from_totals(running.withColumn("plan_id", F.struct("plan_id", "batch_no")))
    return status.select("plan_id.plan_id", "plan_id.batch_no", "trucks", "demand", "status").withColumn(
        "previous_status", F.lag("status").over(plan))


def plan_status_history(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Each plan's status after every batch of requests, from the request log read as a stream.

    With the ``job_dir`` of an earlier run, only files that came since are read.
    """
    job_dir = job_dir or new_run_dir(spark, "plan_status_history")
    update(read_stream(spark, data_dir, "truck_request_log"), job_dir)
    return current(spark, job_dir)


# --- DuckDB statement of the same result ----------------------------------------------------

# Judges all rows up to each batch anew.
PLAN_STATUS_HISTORY_SQL = """
WITH r AS (SELECT *, CASE
    WHEN truck_id IS NULL OR capacity IS NULL OR probabilities IS NULL THEN true
    WHEN len(probabilities) <> 24 OR list_bool_or(list_transform(probabilities, lambda r: r IS NULL OR len(r) <> 3)) THEN true
    WHEN list_bool_or(list_transform(flatten(probabilities), lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) THEN true
    ELSE capacity < 0 END AS bad FROM truck_request_log),
b AS (SELECT DISTINCT plan_id, batch_no FROM r),
s AS (SELECT b.plan_id, b.batch_no, count(*) AS trucks, sum(r.capacity) AS total,
             bool_or(bad) OR count(truck_id) > count(DISTINCT truck_id) AS invalid
      FROM b JOIN r ON r.plan_id = b.plan_id AND r.batch_no <= b.batch_no GROUP BY ALL),
t AS (SELECT plan_id, batch_no, trucks, CASE WHEN NOT invalid THEN CAST(total AS BIGINT) END AS demand,
             CASE WHEN invalid THEN 'invalid' WHEN total > 72 THEN 'infeasible' ELSE 'feasible' END AS status FROM s)
SELECT *, lag(status) OVER (PARTITION BY plan_id ORDER BY batch_no) AS previous_status FROM t
"""
