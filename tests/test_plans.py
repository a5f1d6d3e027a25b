"""Plan shape of the reconciliations: native expressions only, no Cartesian product."""

from __future__ import annotations

import re

import pytest

from celltrace.plans import queries as q
from tests.conftest import folder


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["reconcile_two_way"])
def test_no_python_or_cartesian(spark, name):
    plan = physical(getattr(q, name)(spark, folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_counts_of_outcomes_look_cells_up_once(spark):
    plan = physical(q.mismatch_by_column(spark, folder("sf0.001")))
    assert sum("gold_returns.parquet" in line and "ReadSchema" in line for line in plan.splitlines()) == 1
    assert "doc_no" not in plan  # reports without document numbers do not join them


def test_report_order_needs_no_sampling(spark):
    report = q.reconcile_two_way(spark, folder("sf0.001"))
    assert "rangepartitioning" not in physical(report)
    keys = [(r.doc_no, r.gold_path.split(".")[1], r.json_path) for r in report.collect()]
    assert keys and keys == sorted(keys)


def test_gold_scan_reads_only_referenced_columns(spark):
    plan = physical(q.reconcile_two_way(spark, folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "gold_returns.parquet" in line and "ReadSchema" in line]
    assert scans
    for s in scans:
        schema = s[s.index("ReadSchema"):]
        assert "fecha_carga" not in schema
