"""Backtest and risk forecast: their counts by plain statements, their quality against simple guesses."""

from __future__ import annotations

import pytest

from dockflow.plans import csv_exports as CX
from tests.conftest import assert_same


def test_carrier_reconciliation_matches_sql(spark, sf01, odd):
    for data_dir in (sf01, odd):
        assert_same(CX.carrier_master_reconciliation(spark, data_dir), CX.CARRIER_MASTER_RECONCILIATION_SQL, data_dir)
