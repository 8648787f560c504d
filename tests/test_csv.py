"""CSV export parsing, evidence, inference, profiles and the typed booking ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockflow.operators import csv_lines as CL
from dockflow.operators import profiling as PF
from dockflow.plans import csv_exports as CX
from dockflow.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same

SQL_CHECKED = [
    (CX.csv_cells, CX.CSV_CELLS_SQL),
    (CX.file_preview, CX.FILE_PREVIEW_SQL),
    (CX.column_distinct_values, CX.COLUMN_DISTINCT_VALUES_SQL),
    (CX.column_type_evidence, CX.COLUMN_TYPE_EVIDENCE_SQL),
    (CX.cell_parse_values, CX.CELL_PARSE_VALUES_SQL),
    (CX.csv_type_inference, CX.CSV_TYPE_INFERENCE_SQL),
    (CX.export_directory_profile, CX.EXPORT_DIRECTORY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def _export(spark, files: dict[str, list[str]]):
    rows = [("d", name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["csv_export"])


def _types(spark, files):
    lines = CL.csv_lines(_export(spark, files))
    files_df = CL.csv_files(lines)
    types = PF.infer_types(PF.column_evidence(files_df, CL.csv_cells(lines, files_df)))
    return {(r["file_name"], r["position"]): r["inferred_type"] for r in types.collect()}


def test_inference_rules(spark):
    t = _types(spark, {
        "num.csv": ["v", "0", "1"],
        "bool.csv": ["v,w", "0,a", "1,b", ",c"],
        "half.csv": ["v", "2.5", "3.5", "NA"],
        "cat40.csv": ["v"] + ["alpha", "beta"] * 20,
        "cat41.csv": ["v"] + ["alpha", "beta"] * 20 + ["alpha"],
        "ts.csv": ["v", "2025-3-7 8:00:00", "2025-03-08 10:15:00", "N/A"],
        "badts.csv": ["v", "2025-02-30 08:00:00", "2025-02-01 08:00:00"],
        "empty.csv": ["a,b"],
    })
    assert t[("num.csv", 1)] == "numeric"
    assert t[("bool.csv", 1)] == "boolean"
    assert t[("half.csv", 1)] == "string"
    assert t[("cat40.csv", 1)] == "string"
    assert t[("cat41.csv", 1)] == "category"
    assert t[("ts.csv", 1)] == "timestamp"
    assert t[("badts.csv", 1)] == "string"
    assert t[("empty.csv", 1)] == "timestamp" and t[("empty.csv", 2)] == "timestamp"


def test_quotes_padding_and_malformed_files(spark):
    export = _export(spark, {
        "q.csv": ['id,name,flag', '1,"Acme, ""Ltd""",True\r', '2,Beta', ''],
        "open.csv": ['id,when', '1,"2025-01-01 08:00:00'],
        "wide.csv": ['id', '1,2'],
        "Skip.CSV": ['x', '1'],
    })
    lines = CL.csv_lines(export)
    files = {r["file_name"]: r for r in CL.csv_files(lines).collect()}
    assert set(files) == {"q.csv", "open.csv", "wide.csv"}
    assert files["open.csv"]["error"] == "malformed" and files["wide.csv"]["error"] == "malformed"
    assert files["q.csv"]["n_rows"] == 2 and files["q.csv"]["columns"] == ["id", "name", "flag"]
    cells = {(r["line_no"], r["position"]): r["value"]
             for r in CL.csv_cells(lines, CL.csv_files(lines)).collect()}
    assert cells[(2, 2)] == 'Acme, "Ltd"' and cells[(2, 3)] == "True"
    assert cells[(3, 3)] is None


def test_booking_ingest_quarantines_misfits(spark):
    from dockflow.session import new_run_dir
    export = _export(spark, {"slotbooking.csv": [
        "id,startdate,palletamount,handling,duration",
        "41700000000000001,2025-3-7 8:00:00,12,E02_OUTBOUND,45.0",
        "41700000000000002,07/03/2025 08:00,12,E02_OUTBOUND,45.0",
        "99999999999999999999,2025-03-07 08:00:00,1,E01_INBOUND,30",
        "41700000000000003,,NA,e02_outbound,",
        "41700000000000004,2025-03-07 08:00:00,1,E01_INBOUND",
        "",
    ]})
    paths = CX.run_booking_ingest(export, new_run_dir(spark, "test_ingest"))
    ok = {r["id"]: r for r in spark.read.parquet(paths["bookings"]).collect()}
    bad = {r["line_no"]: r["reason"] for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert set(ok) == {41700000000000001, 41700000000000003}
    assert ok[41700000000000003]["handling"] == "e02_outbound" and ok[41700000000000003]["palletamount"] is None
    assert bad == {3: "bad_startdate", 4: "bad_id", 6: "field_count"}


def test_profile_reports_keep_latest_run(spark):
    from dockflow.session import new_run_dir
    root = new_run_dir(spark, "test_reports")
    first = CX.profile_exports(_export(spark, {"a.csv": ["x", "1"]}))
    second = CX.profile_exports(_export(spark, {"a.csv": ["x", "1", "2"]}))
    CX.write_profile_reports(first, root)
    CX.write_profile_reports(second, root)
    latest = CX.latest_profile_reports(spark, root).collect()
    assert len(latest) == 1 and latest[0]["n_rows"] == 2


def test_approx_cardinality_close_to_exact(spark, sf01):
    approx = {(r["file_name"], r["position"]): r for r in CX.approx_column_cardinality(spark, sf01).collect()}
    exact = {(r["file_name"], r["position"]): r for r in CX.column_type_evidence(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert a["n_rows"] == e["n_rows"]
        assert abs(a["approx_distinct"] - e["n_distinct"]) <= (1 if e["n_distinct"] < 20 else 0.05 * e["n_distinct"])
