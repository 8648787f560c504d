"""Physical plan checks: the work stays in the JVM, scans are pruned, no cross joins."""

from __future__ import annotations

import contextlib
import io

from dockflow.plans import csv_exports as CX
from dockflow.plans import punctuality_reports as PR
from dockflow.plans.common import labelled


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_label_pipeline_stays_in_the_jvm_without_cross_joins(spark, sf001):
    df = PR.carrier_punctuality_counts(spark, sf001)
    df.collect()  # the adaptive plan shows its final, code-generated stages once run
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    assert "codegen id" in text


def test_booking_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(labelled(spark, sf001))
    booking_scans = [line for line in text.splitlines()
                     if line.startswith("ReadSchema: struct<id:bigint,startdate")]
    assert booking_scans, text
    assert all("remark" not in s and "status" not in s for s in booking_scans)
    assert "PushedFilters: [IsNotNull(slotbooking_id), IsNotNull(order_id)]" in text


def test_file_preview_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(CX.file_preview(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
