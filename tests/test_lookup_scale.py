"""Lookups when one declaration holds most fields, and when a run has few files."""

from __future__ import annotations

import re

import pytest

from celltrace.operators.lookup import lookup_gold
from celltrace.plans.pipeline import Reconciliation
from celltrace.sources.tables import Tables
from tests.conftest import folder
from tests.fixtures import write_tables


@pytest.fixture
def small_partitions(spark):
    """Thresholds at which adaptive execution takes the partitions of small tests for skewed ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_frequent_declaration_is_split(spark, tmp_path, small_partitions):
    rec = Reconciliation(Tables(spark, write_tables(str(tmp_path))))
    fields = rec.addresses.where("error_status is null")
    # The field rows of one declaration again and again, in many map tasks.
    many = fields.crossJoin(spark.range(0, 20_000, 1, 8).select("id")).drop("id")
    found = lookup_gold(many, rec.gold, rec.cell_plan, rec.spec)
    rows = found.groupBy("key", "pivot_value", "gold_value", "match_count").count()
    got = {(r.key, r.pivot_value, r.gold_value, r.match_count): r["count"] for r in rows.collect()}
    once = lookup_gold(fields, rec.gold, rec.cell_plan, rec.spec).collect()
    assert got == {(r.key, r.pivot_value, r.gold_value, r.match_count): 20_000 for r in once}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin\(skew=true\)", plan)
