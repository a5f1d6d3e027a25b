"""Two-way and three-way reconciliation on small hand-built tables with known outcomes."""

from __future__ import annotations

import pytest

from celltrace.plans import queries as q
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("tables")))


def by_key(rows, *cols):
    return {tuple(getattr(r, c) for c in cols): r for r in rows}


def test_two_way_verdicts(spark, tables_dir):
    rows = q.reconcile_two_way(spark, tables_dir).collect()
    got = {(r.key, r.pivot_value): (r.lookup_state, r.state, r.match_count) for r in rows}
    assert got == {
        ("24006", None): ("IGUAL", "IGUAL", 1),
        ("100", None): ("DIFERENTE_FORMATO", "DIFERENTE_FORMATO", 1),
        ("101", None): ("DIFERENTE_FORMATO", "DIFERENTE", 1),
        ("102", None): ("IGUAL", "IGUAL", 1),
        ("104", None): ("DIFERENTE_FORMATO", "DIFERENTE_FORMATO", 1),
        ("IdEstatusPago", None): ("IGUAL", "IGUAL", 1),
        ("200", "1"): ("IGUAL", "IGUAL", 2),
        ("201", "1"): ("IGUAL", "IGUAL", 2),
        ("200", "2"): ("IGUAL", "IGUAL", 1),
        ("201", "2"): ("DIFERENTE", "DIFERENTE", 1),
    }
    adj = [r for r in rows if r.key == "104"][0]
    assert (adj.mapping_kind, adj.gold_run_id, adj.gold_path) == ("ADICIONAL", "", "anual_oro.gold_adjustments.cve_104")
    assert [r for r in rows if r.key == "100"][0].gold_value == "1000.00"
    assert all(r.doc_no == 1 for r in rows)


def test_missing_errors_and_unmapped(spark, tables_dir):
    missing = q.missing_in_gold(spark, tables_dir).collect()
    assert [(r.file_name, r.key, r.state, r.gold_run_id) for r in missing] == [
        ("BBB-2020.json", "100", "NO_ENCONTRADO", "NO_DISPONIBLE")]
    errors = q.lookup_errors(spark, tables_dir).collect()
    assert [(r.key, r.status) for r in errors] == [("103", "COLUMNA_NO_EXISTE")]
    unmapped = q.unmapped_fields(spark, tables_dir).collect()
    assert sorted(r.key for r in unmapped) == ["202", "999", "Folio"]


def test_conservation(spark, tables_dir):
    mapped = q.map_fields(spark, tables_dir).count()
    two_way = q.reconcile_two_way(spark, tables_dir).count()
    assert mapped == two_way + q.missing_in_gold(spark, tables_dir).count() + q.lookup_errors(spark, tables_dir).count()


def test_unprocessed_documents(spark, tables_dir):
    rows = q.unprocessed_documents(spark, tables_dir).collect()
    assert sorted((r.file_name, r.doc_no) for r in rows) == [
        ("CCC-2020.json", None), ("DDD-2020.json", None), ("EEE-2020.json", 3)]
