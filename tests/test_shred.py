"""Field occurrences checked against a plain-Python shredder over the same files."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest

from celltrace.plans.pipeline import Reconciliation
from celltrace.sources.tables import Tables
from tests.conftest import folder

RULES_TABLE = "pivot_rules"


class Num(str):
    """A JSON number kept as its text."""


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse(content):
    if content is None:
        return None
    t = content[1:] if content.startswith("﻿") else content
    try:
        doc = json.loads(t, parse_float=Num, parse_int=Num)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_int(s):
    try:
        return int(s.strip()) if s is not None and s.strip().lstrip("+-").isdigit() else None
    except ValueError:
        return None


def brute_force(path_dir):
    con = duckdb.connect()
    files = con.execute(f"select path, content from read_parquet('{path_dir}/filing_files.parquet')").fetchall()
    rules = {(c, g): k for c, g, k in con.execute(
        f"select id_concepto, grupo, clave_pivote from read_parquet('{path_dir}/{RULES_TABLE}.parquet')").fetchall()}
    rows = Counter()
    for path, content in files:
        doc = parse(content)
        if doc is None or not isinstance(doc.get("Conceptos"), list):
            continue
        for ci, c in enumerate(doc["Conceptos"]):
            if not isinstance(c, dict) or not isinstance(c.get("Periodos"), list):
                continue
            cid = text(c.get("Id"))
            for pi, p in enumerate(c["Periodos"]):
                if not isinstance(p, dict):
                    continue
                base = (path, ci, pi)
                campos = p.get("Campos")
                if isinstance(campos, list):
                    for j, e in enumerate(campos):
                        if isinstance(e, dict) and e.get("Clave") is not None:
                            rows[base + ("direct", None, None, j, text(e["Clave"]), text(e.get("Valor")),
                                         "Campos_Directos", None, None)] += 1
                if p.get("IdEstatusPago") is not None:
                    rows[base + ("status", None, None, None, "IdEstatusPago", text(p["IdEstatusPago"]),
                                 "Metadato_SAT", None, None)] += 1
                for k, v in p.items():
                    if isinstance(v, (list, dict)) or v is None:
                        continue
                    if "pago" in k.lower() or "declaracion" in k.lower():
                        continue
                    rows[base + ("scalar", None, None, None, k, text(v), "CampoDirecto", None, None)] += 1
                for g, v in p.items():
                    if g == "Campos" or not isinstance(v, list) or not any(isinstance(x, dict) for x in v):
                        continue
                    pk = rules.get((as_int(cid), g))
                    for i, el in enumerate(v):
                        if not isinstance(el, dict):
                            continue
                        if isinstance(el.get("Campos"), list):
                            entries = el["Campos"]
                            pv = None
                            if pk is not None:
                                for e in entries:
                                    if isinstance(e, dict) and isinstance(e.get("Clave"), str) and \
                                            e["Clave"].strip() == pk.strip():
                                        pv = text(e.get("Valor"))
                                        break
                            for j, e in enumerate(entries):
                                if isinstance(e, dict) and e.get("Clave") is not None:
                                    rows[base + ("item", g, i, j, text(e["Clave"]), text(e.get("Valor")), g, pk,
                                                 pv)] += 1
                        elif "Clave" in el and el["Clave"] is not None:
                            rows[base + ("pair", g, i, None, text(el["Clave"]), text(el.get("Valor")), g, pk,
                                         None)] += 1
    return rows


COLUMNS = ["path", "concept_pos", "period_pos", "kind", "group_name", "item_pos", "entry_pos", "key", "value",
           "origin", "pivot_key", "pivot_value"]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_occurrences_match_brute_force(spark, sample):
    path = folder(sample)
    rec = Reconciliation(Tables(spark, path))
    got = Counter(tuple(r) for r in rec.occurrences.select(*COLUMNS).collect())
    want = brute_force(path)
    assert got == want


@pytest.mark.parametrize("sample", ["odd"])
def test_field_table_repeats_rows_per_operation_number(spark, sample):
    rec = Reconciliation(Tables(spark, folder(sample)))
    occ = rec.occurrences.count()
    ft = rec.field_table.count()
    ops = rec.occurrences.where("kind = 'direct' and key = '24006'").select(
        "entity_id", "year", "declaration_id", "value").distinct()
    per_decl = ops.groupBy("entity_id", "year", "declaration_id").count()
    joined = rec.occurrences.join(per_decl, [rec.occurrences[k].eqNullSafe(per_decl[k])
                                             for k in ("entity_id", "year", "declaration_id")][0]
                                  & rec.occurrences["year"].eqNullSafe(per_decl["year"])
                                  & rec.occurrences["declaration_id"].eqNullSafe(per_decl["declaration_id"]), "left")
    expected = joined.selectExpr("sum(greatest(1, coalesce(count, 1)))").collect()[0][0]
    assert ft == expected and ft >= occ


def test_doc_numbers_are_dense_and_ordered(spark):
    rec = Reconciliation(Tables(spark, folder("odd")))
    rows = rec.numbering.orderBy("doc_no").collect()
    assert [r.doc_no for r in rows] == list(range(1, len(rows) + 1))
    paths = [r.path for r in rows]
    assert paths == sorted(paths, key=lambda s: s.encode("utf-8"))
