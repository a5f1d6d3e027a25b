"""Items of nested groups, worked out by hand on a document made up for the test, and against plain groups of the samples."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from celltrace.operators import shred
from celltrace.operators.group_items import nested_group_items
from celltrace.plans import queries as q
from celltrace.plans.pipeline import Reconciliation
from celltrace.sources.documents import parsed_documents
from celltrace.sources.tables import Tables
from tests.conftest import folder, multiset


def entry(key, value):
    return {"Clave": key, "Valor": value}


def test_items_at_any_depth(spark):
    period = {
        "IdDeclaracion": "D1", "Campos": [entry("1", "direct")],
        "G": [{"Campos": [entry("a", 7.50), entry(" k ", "K0"), entry(None, "dropped")],
               "Detalle": [{"Campos": [entry("b", None)], "Mas": [entry("c", True)]}]},
              "no item", {"Campos": []}],
        "Complemento": {"Perdidas": [entry("d", "x")], "Vacio": []},
        "Secciones": [{"Nombre": "s", "G": [{"Campos": [entry("k", "K1"), entry("k", "K2")]}]}],
    }
    text = json.dumps({"RFC": "AAA", "Ejercicio": "2020", "Conceptos": [{"Id": "0210", "Periodos": [{}, period]}]})
    files = spark.createDataFrame([("/x/a.json", dt.datetime(2021, 1, 1), len(text), text), ("/x/b.json", dt.datetime(2021, 1, 1), 1, "{")],
                                  "path string, modified timestamp, length long, content string")
    rules = spark.createDataFrame([(210, "G", "k")], "id_concepto int, grupo string, clave_pivote string")
    rows = nested_group_items(shred.explode_periods(parsed_documents(files)), rules).collect()
    assert {r[:6] for r in map(tuple, rows)} == {("/x/a.json", 0, 1, "AAA", "2020", "D1")}
    assert {tuple(r)[6:] for r in rows} == {
        ("G", "G[0]", None, 0, "a", "7.5", "K0"), ("G", "G[0]", None, 1, " k ", "K0", "K0"),
        ("G.Detalle", "G[0].Detalle[0]", "G[0]", 0, "b", None, None),
        ("G.Detalle.Mas", "G[0].Detalle[0].Mas[0]", "G[0].Detalle[0]", 0, "c", "true", None),
        ("Complemento.Perdidas", "Complemento.Perdidas[0]", None, 0, "d", "x", None),
        ("Secciones.G", "Secciones[0].G[0]", None, 0, "k", "K1", "K1"), ("Secciones.G", "Secciones[0].G[0]", None, 1, "k", "K2", "K1")}
    assert len(rows) == 7


def test_groups_agree_with_shredding(spark):
    """Filings without nested groups: the walk finds the entries that shredding finds."""
    t = Tables(spark, folder("odd"))
    found = nested_group_items(shred.explode_periods(parsed_documents(t.filing_files)), t.pivot_rules)
    columns = ["path", "concept_pos", "period_pos", "declaration_id", "key", "value", "pivot_value"]
    shredded = Reconciliation(t).occurrences.where(F.col("kind").isin(shred.ITEM, shred.PAIR))
    rows = multiset(found.select(*columns).collect())
    assert rows == multiset(shredded.select(*columns).collect()) and rows
    assert q.nested_group_items(spark, folder("odd")).where("parent_path is not null").count() > 0
