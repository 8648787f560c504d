"""Keep the unencoded booking feature table current by merging export batches.

Layout under the table's folder (all appends, nothing is ever rewritten):

* ``inputs/<table>/batch=<n>/attempt=<a>`` -- the rows each batch brought;
* ``changes/batch=<n>/attempt=<a>`` -- per affected booking, its new row or a
  deletion marker;
* ``commits/batch=<n>/attempt=<a>`` -- written last; only committed attempts
  are ever read, so a batch that stopped half way is simply done again, and a
  batch that is already committed is skipped (replaying it changes nothing).

A batch touches a booking when it brings the booking's row, one of its links,
or a carrier or order that one of its links (old or new) points to. Only those
bookings are recomputed, over everything read so far, with the same joins,
winner rule, filters and label as the full build. Where a row came again, the one
from the later batch counts; of an order, first the one with the latest change. The current table is, per
booking, the change from the latest committed batch, unless that is a
deletion.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators import bookings as B
from dockflow.operators.top1 import top1_per_key
from dockflow.plans.booking_joins import LABELLED_BOOKINGS_SQL
from dockflow.plans.common import BOOKING_TABLES
from dockflow.session import new_run_dir
from dockflow.sources.tables import TABLE_SCHEMAS, read_tables

TABLE_SCHEMA = ("id_1 bigint, palletamount bigint, duration bigint, code string, name string, "
                "productcategory string, startdate timestamp_ntz, loadingpta timestamp_ntz, "
                "punctuality_class int")
TABLE_COLUMNS = ["id_1", "palletamount", "duration", "code", "name", "productcategory",
                 "startdate", "loadingpta", "punctuality_class"]


class FeatureRefresh:
    """An incrementally maintained labelled-booking table in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commit log ---------------------------------------------------------------------

    def _commits(self) -> list[tuple[int, str]]:
        try:
            rows = (self.spark.read.schema("batch int, attempt string")
                    .parquet(f"{self.root}/commits").collect())
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # no batch committed yet
                return []
            raise
        return sorted((r["batch"], r["attempt"]) for r in rows)

    def committed_batches(self) -> set[int]:
        return {b for b, _ in self._commits()}

    def _read(self, kind: str, table: str | None, extra: list[tuple[int, str]] = ()) -> DataFrame | None:
        parts = self._commits() + list(extra)
        base = f"{self.root}/{kind}" + (f"/{table}" if table else "")
        paths = [f"{base}/batch={b}/attempt={a}" for b, a in parts]
        if not paths:
            return None
        schema = TABLE_SCHEMAS[table] if table else None
        frames = []
        for (b, _), p in zip(parts, paths):
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            frames.append(reader.parquet(p).withColumn("batch", F.lit(b)))
        return reduce(DataFrame.unionByName, frames)

    # -- merge ----------------------------------------------------------------------------

    def merge(self, batch: int, tables: dict[str, DataFrame]) -> bool:
        """Merge one batch of the five booking tables; False if it was already merged."""
        if batch in self.committed_batches():
            return False
        attempt = uuid.uuid4().hex
        for name in BOOKING_TABLES:
            df = tables.get(name)
            if df is None:
                df = self.spark.createDataFrame([], TABLE_SCHEMAS[name])
            df.select(*TABLE_SCHEMAS[name].fieldNames()).write.parquet(
                f"{self.root}/inputs/{name}/batch={batch}/attempt={attempt}")
        mine = [(batch, attempt)]
        acc = {n: self._read("inputs", n, mine) for n in BOOKING_TABLES}
        new = {n: self.spark.read.schema(TABLE_SCHEMAS[n]).parquet(
            f"{self.root}/inputs/{n}/batch={batch}/attempt={attempt}") for n in BOOKING_TABLES}

        sc, so = acc["slotbooking_carrier"].drop("batch"), acc["slotbooking_order"].drop("batch")
        touched = reduce(DataFrame.unionByName, [
            new["slotbooking"].select(F.col("id").alias("id_1")),
            new["slotbooking_carrier"].select(F.col("slotbooking_id").alias("id_1")),
            new["slotbooking_order"].select(F.col("slotbooking_id").alias("id_1")),
            sc.join(new["carrier"].select(F.col("id").alias("carrier_id")), "carrier_id", "left_semi")
              .select(F.col("slotbooking_id").alias("id_1")),
            so.join(new["transport_order"].select(F.col("id").alias("order_id")), "order_id", "left_semi")
              .select(F.col("slotbooking_id").alias("id_1")),
        ]).where(F.col("id_1").isNotNull()).distinct()

        def only(df: DataFrame, key: str) -> DataFrame:
            return df.join(touched.withColumnRenamed("id_1", key), key, "left_semi")

        links = only(so, "slotbooking_id")
        orders = acc["transport_order"].join(links.select(F.col("order_id").alias("id")), "id", "left_semi")
        rows = B.labelled_bookings(
            top1_per_key(only(acc["slotbooking"], "id"), ["id"], [("batch", "desc")], B.BOOKING_COLS),
            top1_per_key(acc["carrier"], ["id"], [("batch", "desc")], B.CARRIER_COLS),
            top1_per_key(orders, ["id"], [("changeddate", "desc"), ("batch", "desc")], B.ORDER_COLS),
            only(sc, "slotbooking_id"), links)
        rows = rows.select(*[F.col("duration_rounded").alias("duration") if c == "duration" else F.col(c)
                             for c in TABLE_COLUMNS])
        changes = (touched.join(rows, "id_1", "left")
                   .withColumn("deleted", F.col("punctuality_class").isNull()))
        changes.write.parquet(f"{self.root}/changes/batch={batch}/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], "batch int, attempt string").write.parquet(
            f"{self.root}/commits/batch={batch}/attempt={attempt}")
        return True

    def current(self) -> DataFrame:
        changes = self._read("changes", None)
        if changes is None:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        newest = Window.partitionBy("id_1").orderBy(F.col("batch").desc())
        latest = changes.withColumn("__r", F.row_number().over(newest)).where("__r = 1")
        return latest.where(~F.col("deleted")).select(*TABLE_COLUMNS)


def booking_feature_refresh(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                            batch: int = 1) -> DataFrame:
    """Merge the export tables into the feature table in ``job_dir`` (a new one by
    default) as one batch, and return the current table. A batch that was merged
    before is skipped, so the job can simply be run again after a stop."""
    refresh = FeatureRefresh(spark, job_dir or new_run_dir(spark, "booking_feature_refresh"))
    refresh.merge(batch, read_tables(spark, data_dir, *BOOKING_TABLES))
    return refresh.current()


# --- DuckDB statement of the same result ----------------------------------------------------

BOOKING_FEATURE_REFRESH_SQL = f"""
SELECT id_1, palletamount, duration_rounded AS duration, code, name, productcategory,
       startdate, loadingpta, punctuality_class
FROM ({LABELLED_BOOKINGS_SQL})
"""
