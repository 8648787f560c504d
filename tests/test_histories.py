"""Histories, peaks and recurring windows against plain statements and small cases by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from dockflow.operators.occupancy import daily_peaks
from dockflow.plans import booking_joins as BJ
from dockflow.plans import dock_use as DU
from dockflow.sources.tables import TABLE_SCHEMAS, read_table
from dockflow.streaming import plan_history as PH
from tests.conftest import assert_same

JOBS = [(DU.dock_peak_occupancy, DU.DOCK_PEAK_OCCUPANCY_SQL),
        (DU.carrier_window_utilisation, DU.CARRIER_WINDOW_UTILISATION_SQL),
        (BJ.booking_label_history, BJ.BOOKING_LABEL_HISTORY_SQL),
        (PH.plan_status_history, PH.PLAN_STATUS_HISTORY_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", [JOBS[0], JOBS[1], JOBS[3]], ids=[JOBS[i][0].__name__ for i in (0, 1, 3)])
def test_matches_sql_on_repeated_keys_and_nulls(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_peaks_across_midnight_and_long_stays(spark):
    at = dt.datetime
    # Made-up stays: one of 60 days, one over midnight, one that ends as another starts, one before 1970.
    stays = [(at(2025, 1, 1, 12), 86400.0), (at(2025, 1, 2, 23, 30), 60.0), (at(2025, 1, 3, 0, 30), 30.0),
             (at(2025, 1, 3, 9), 1e300), (at(2025, 3, 10, 8), 0.5), (at(1969, 12, 31, 23, 59, 59, 999999), 1e-9)]
    got = {r["day"]: (r["peak"], r["peak_at"]) for r in daily_peaks(
        spark.createDataFrame(stays, "start timestamp_ntz, minutes double")).collect()}
    assert got == {dt.date(2025, 1, 1): (1, at(2025, 1, 1, 12)), dt.date(2025, 1, 2): (2, at(2025, 1, 2, 23, 30)),
                   dt.date(2025, 1, 3): (2, at(2025, 1, 3)), dt.date(2025, 3, 10): (2, at(2025, 3, 10, 8)),
                   dt.date(1969, 12, 31): (1, at(1969, 12, 31, 23, 59, 59, 999999))}


def test_plan_history_is_independent_of_reading_order(spark, odd):
    log = read_table(spark, odd, "truck_request_log")
    source, job = tempfile.mkdtemp(), tempfile.mkdtemp()
    stream = (spark.readStream.schema(TABLE_SCHEMAS["truck_request_log"])
              .option("recursiveFileLookup", "true").parquet(source))
    middle = log.agg({"batch_no": "median"}).first()[0]
    for name, part in (("late", log.where(f"batch_no > {middle}")), ("early", log.where(f"batch_no <= {middle}"))):
        part.write.parquet(f"{source}/{name}")
        PH.update(stream, job)
    PH.update(stream, job)
    assert_same(PH.current(spark, job), PH.PLAN_STATUS_HISTORY_SQL, odd)
