"""Table checks and classifier reports against rows worked out by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from dockflow.operators import models as M
from dockflow.plans import table_checks as TC
from dockflow.session import NARROW_ROWS_PER_TASK, narrow_row_tasks
from dockflow.sources.tables import TABLE_NAMES, TABLE_SCHEMAS

ROWS = {
    "slotbooking": [(1,) + (None,) * 6, (2,) + (None,) * 6, (2,) + (None,) * 6],
    "carrier": [(7, "C7", None), (7, "C8", None)],
    "transport_order": [(5,) + (None,) * 4],
    "slotbooking_carrier": [(1, 7), (1, 7), (1, 7), (3, 7), (None, 8)],
    "slotbooking_order": [(2, 5), (2, None), (2, None)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(ROWS.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_row_counts(spark, tables):
    counts = {r["table_name"]: r["row_count"] for r in TC.table_row_counts(spark, tables).collect()}
    assert counts == {name: len(ROWS.get(name, [])) for name in TABLE_NAMES}


def test_repeated_rows(spark, tables):
    found = {r[0]: tuple(r)[1:] for r in TC.repeated_row_report(spark, tables).collect()}
    assert found["slotbooking"] == (3, 2, 1, 2)
    assert found["carrier"] == (2, 2, 0, 2)
    assert found["slotbooking_carrier"] == (5, 3, 2, 3)
    assert found["bookingwindow"] == (0, 0, 0, 0)


def test_link_integrity(spark, tables):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in TC.link_integrity_report(spark, tables).collect()}
    assert found == {
        ("slotbooking_carrier", "slotbooking_id"): (5, 1, 1, 2),
        ("slotbooking_carrier", "carrier_id"): (5, 0, 1, 2),
        ("slotbooking_order", "slotbooking_id"): (3, 0, 0, 1),
        ("slotbooking_order", "order_id"): (3, 2, 0, 1),
        ("bookingwindow_carrier", "carrier_id"): (0, 0, 0, 0),
    }


def test_narrow_rows_are_spread_over_more_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with narrow_row_tasks(spark, 20 * NARROW_ROWS_PER_TASK):
        links = spark.range(4_000_000).selectExpr("id % 3999999 AS a", "id AS b").groupBy("a", "b").count()
        largest = max(r["n"] for r in links.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect())
    assert largest <= NARROW_ROWS_PER_TASK
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_repeated_links_are_quarantined(spark, tables):
    rows = TC.link_checks(spark, tables)[1].where("problem = 'repeated_row'").collect()
    assert {(r["link_table"], r["n_rows"]): json.loads(r["link_row"]) for r in rows} == {
        ("slotbooking_carrier", 2): {"slotbooking_id": 1, "carrier_id": 7},
        ("slotbooking_order", 1): {"slotbooking_id": 2},
    }


def test_confusion_matrix_and_report(spark):
    pred = spark.createDataFrame([(-1, -1), (-1, 0), (0, 0), (0, 0), (1, 0)], "actual int, predicted int")
    matrix = M.confusion_matrix(pred)
    assert {tuple(r) for r in matrix.collect()} == {
        (-1, -1, 1), (-1, 0, 1), (-1, 1, 0), (0, -1, 0), (0, 0, 2), (0, 1, 0), (1, -1, 0), (1, 0, 1), (1, 1, 0)}
    report = {r["label"]: tuple(r)[1:] for r in M.classification_report(matrix).collect()}
    assert report["-1"] == pytest.approx((1.0, 0.5, 2 / 3, 2))
    assert report["0"] == pytest.approx((0.5, 1.0, 2 / 3, 2))
    assert report["1"] == pytest.approx((0.0, 0.0, 0.0, 1))
    assert report["accuracy"][2:] == pytest.approx((0.6, 5))
    assert report["macro avg"] == pytest.approx((0.5, 0.5, 4 / 9, 5))
    assert report["weighted avg"] == pytest.approx((0.6, 0.6, 8 / 15, 5))
