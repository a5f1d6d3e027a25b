"""Nested payload cases: flattening, numbered items, renaming, member paths, nested groups."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from celltrace.operators.nested import (
    as_variant,
    flatten_nested,
    leaves,
    numbered_rows,
    parse_json_column,
    schema_paths,
    unique_columns,
)
from celltrace.plans.pipeline import Reconciliation
from celltrace.sources.tables import Tables


def test_sibling_arrays_multiply(spark):
    df = spark.createDataFrame([('{"a":[1,2],"b":[3,4,5]}',)], "p string")
    assert flatten_nested(parse_json_column(df, "p")).count() == 6


def test_empty_array_keeps_row_and_struct_lifts(spark):
    df = spark.createDataFrame([('{"a":[],"s":{"x":1}}',)], "p string")
    rows = flatten_nested(parse_json_column(df, "p")).collect()
    assert len(rows) == 1 and rows[0]["a"] is None and rows[0]["x"] == 1


def test_clash_gets_pass_suffix(spark):
    df = spark.createDataFrame([(5, '{"x": 1}')], "x int, s string")
    out = flatten_nested(parse_json_column(df, "s"))
    assert out.columns == ["x", "x_1"]


def test_numbered_rows(spark):
    # Made-up payloads; the last two are unusable on purpose.
    df = spark.createDataFrame(
        [('{"fila1":{"v":1},"FILA10":{"v":2},"note":"z","other":[1]}',), (None,), ("{broken",)],
        "detalle_json string",
    ).withColumns({"rfcDeclarante": F.lit("A"), "numeroOperacion": F.lit(1).cast("bigint"),
                   "id_ejecucion": F.lit("r"), "grupo": F.lit("G")})
    got = sorted(((r.fila if r.fila is not None else -1), r.field, r.value)
                 for r in numbered_rows(df).collect() if r.field is not None)
    assert got == [(-1, "note", "z"), (1, "v", "1"), (10, "v", "2")]
    assert sum(1 for r in numbered_rows(df).collect() if r.field is None) == 2


def test_unique_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "total int, fila int, rfcDeclarante int, y int")
    out = unique_columns(df, {"Total", "rfcDeclarante"}, 2, {"rfcDeclarante"})
    assert out.columns == ["total_2_1", "Fila", "rfcDeclarante", "y"]


def test_schema_paths():
    s = "OBJECT<Total: STRING, `a b`: BIGINT, anexos: ARRAY<OBJECT<folio: STRING>>, t: DECIMAL(4,2)>"
    assert schema_paths(s) == ["Total", "a b", "anexos", "anexos[].folio", "t"]


def test_nested_group_is_named_by_path(spark, tmp_path):
    # A made-up document whose group item holds another group.
    doc = {"RFC": "N1", "Ejercicio": "2021", "Conceptos": [{"Id": "210", "Periodos": [{
        "IdDeclaracion": "D9", "Campos": [],
        "G": [{"Campos": [{"Clave": "1", "Valor": "a"}], "H": [{"Campos": [{"Clave": "2", "Valor": "b"}]}]}],
    }]}]}
    root = tmp_path / "t"
    root.mkdir()
    pq.write_table(pa.table({"path": ["/landing/declaraciones/R/N1-2021.json"],
                             "modified": pa.array([0], pa.timestamp("us", tz="UTC")),
                             "length": pa.array([1], pa.int64()), "content": [json.dumps(doc)]}),
                   str(root / "filing_files.parquet"))
    pq.write_table(pa.table({"id_concepto": pa.array([210], pa.int32()), "grupo": ["G"], "clave_pivote": ["1"]}),
                   str(root / "pivot_rules.parquet"))
    rec = Reconciliation(Tables(spark, str(root)))
    got = sorted((r.group_name, r.key, r.value, r.pivot_key, r.pivot_value)
                 for r in rec.occurrences.where("kind = 'item'").collect())
    assert got == [("G", "1", "a", "1", "a"), ("G.H", "2", "b", None, None)]


def test_groups_and_leaves_of_any_depth(spark, tmp_path):
    # Made-up nesting: ten groups inside each other, and an amount under twelve objects.
    group = {"Campos": [{"Clave": "0", "Valor": 1.50}]}
    for level in range(1, 10):
        group = {"Campos": [{"Clave": str(level), "Valor": level}], "H": [group, {"Clave": "p", "Valor": level}]}
    root = tmp_path / "t"
    root.mkdir()
    doc = {"RFC": "N1", "Ejercicio": "2021", "Conceptos": [{"Id": "210", "Periodos": [{"IdDeclaracion": "D9", "G": [group]}]}]}
    pq.write_table(pa.table({"path": ["/landing/declaraciones/R/N1-2021.json"],
                             "modified": pa.array([0], pa.timestamp("us", tz="UTC")),
                             "length": pa.array([1], pa.int64()), "content": [json.dumps(doc)]}),
                   str(root / "filing_files.parquet"))
    pq.write_table(pa.table({"id_concepto": pa.array([210], pa.int32()), "grupo": ["G.H.H"], "clave_pivote": ["7"]}),
                   str(root / "pivot_rules.parquet"))
    rows = Reconciliation(Tables(spark, str(root))).occurrences.where("kind in ('item', 'pair')").collect()
    names = ["G" + ".H" * i for i in range(10)]
    assert {(r.group_name, r.key, r.value) for r in rows if r.kind == "item"} == {
        (name, str(9 - i), str(9 - i) if i < 9 else "1.5") for i, name in enumerate(names)}
    assert sorted(r.group_name for r in rows if r.kind == "pair") == names[1:]
    assert {r.pivot_value for r in rows if r.group_name == "G.H.H" and r.kind == "item"} == {"7"}

    payload = '{"amount": 7000.0, "list": [{"x": 1}], "none": {}}'
    for level in range(12):
        payload = f'{{"before{level}": null, "in": {payload}}}'
    df = spark.createDataFrame([(payload,), ("[1]",), (None,)], "p string")
    found = [r[0] for r in df.select(leaves(as_variant(df, "p"))).collect()]
    assert [tuple(x) for x in found[0]] == [(f"before{i}", None) for i in reversed(range(12))] + [
        ("amount", "7000.0"), ("list", '[{"x":"1"}]')]
    assert found[1:] == [None, None]


def test_resubmission_changes(spark, tmp_path):
    from celltrace.plans.reports import resubmission_changes

    # Two made-up versions of one taxpayer-year: one field changes, one is added, one removed.
    def doc(updated, fields):
        return json.dumps({"RFC": "R9", "Ejercicio": "2022", "FechaActualizacion": updated, "Conceptos": [
            {"Id": "210", "Periodos": [{"IdDeclaracion": "D", "Campos": [{"Clave": k, "Valor": v} for k, v in fields]}]}]})

    root = tmp_path / "v"
    root.mkdir()
    contents = [doc("2022-01-01 00:00:00.000", [("1", "a"), ("2", "b")]),
                doc("2022-06-01 00:00:00.000", [("1", "a2"), ("3", "c")])]
    pq.write_table(pa.table({"path": ["/landing/declaraciones/R1/R9-2022.json", "/landing/declaraciones/R2/R9-2022.json"],
                             "modified": pa.array([0, 1], pa.timestamp("us", tz="UTC")),
                             "length": pa.array([1, 1], pa.int64()), "content": contents}),
                   str(root / "filing_files.parquet"))
    pq.write_table(pa.table({"id_concepto": pa.array([210], pa.int32()), "grupo": ["G"], "clave_pivote": ["1"]}),
                   str(root / "pivot_rules.parquet"))
    rows = resubmission_changes(Reconciliation(Tables(spark, str(root)))).collect()
    got = sorted((r.key, tuple(r.previous_values), tuple(r.latest_values), r.change) for r in rows)
    assert got == [("1", ("a",), ("a2",), "changed"), ("2", ("b",), (), "removed"), ("3", (), ("c",), "added")]
