"""Reports that start from the gold rows, field tables per run, and expanded silver payloads."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from celltrace.operators.nested import expand_payloads, flatten_nested, parse_numbered_column, stack_tables
from celltrace.plans import queries as q
from celltrace.sources.tables import Tables
from tests.conftest import folder, multiset
from tests.fixtures import write_tables


@pytest.fixture
def tables(tmp_path):
    return write_tables(str(tmp_path))


def _add_lines(root: str, rows: list[dict]) -> None:
    path = f"{root}/gold_return_lines.parquet"
    old = pq.read_table(path)
    pq.write_table(pa.concat_tables([old, pa.Table.from_pylist(rows, old.schema)]), path)


def test_control_totals(spark, tables):
    got = {r.gold_path.split(".", 1)[1]: tuple(r)[1:] for r in q.control_totals(spark, tables).collect()}
    assert got == {
        "gold_returns.SAT_100": (2020, 2, 1005.0, 1, 1000.0),
        "gold_returns.SAT_101": (2020, 1, 0.0, 0, 0.0),
        "gold_return_lines.SAT_200": (2020, 2, 3.0, 3, 4.0),
        "gold_return_lines.SAT_201": (2020, 2, 12.0, 3, 18.0),
        "gold_adjustments.cve_104": (2020, 1, 1.0, 1, 1.0),
    }


def test_gold_cells_without_field(spark, tables):
    assert q.gold_cells_without_field(spark, tables).isEmpty()
    line = {"RFC": "AAA", "Ejercicio": 2020, "IdentificadorDeclaracion": "D1", "grupo": "G", "SAT_200": 3, "SAT_201": None}
    _add_lines(tables, [line, line, line | {"RFC": "QQQ", "SAT_200": 1, "SAT_201": 9}])
    got = Counter((r.gold_path.split(".")[2], r.entity_id, r.year, r.grupo, r.gold_value, r.submitted)
                  for r in q.gold_cells_without_field(spark, tables).collect())
    assert got == {("SAT_200", "AAA", "2020", "G", "3", True): 2, ("SAT_200", "QQQ", "2020", "G", "1", False): 1,
                   ("SAT_201", "QQQ", "2020", "G", "9", False): 1}


def test_numbered_items_become_rows(spark):
    # Made-up payloads; the last two hold nothing to expand.
    df = spark.createDataFrame([(1, '{"fila1": {"v": 1}, "FILA12": {"v": 2, "w": "x"}, "nota": "n"}'), (2, "{broken"), (3, None)],
                               "id int, p string")
    rows = flatten_nested(parse_numbered_column(df, "p"), ["p"]).select("id", "Fila", "v", "w", "nota").collect()
    assert multiset(rows) == multiset([(1, 1, 1, None, "n"), (1, 12, 2, "x", "n"), (2, None, None, None, None), (3, None, None, None, None)])
    plain = spark.createDataFrame([('{"a": 1}',)], "p string")
    assert expand_payloads(plain, ["p"], [], parse=parse_numbered_column).collect() == [(1,)]


def test_stacked_tables_keep_every_column(spark):
    a, b = spark.createDataFrame([(1, 2)], "k int, X int"), spark.createDataFrame([("t", 3.5)], "x string, y double")
    assert multiset(stack_tables({"a": a, "b": b}).select("silver_table", "k", "x", "y").collect()) == multiset(
        [("a", 1, "2", None), ("b", None, "t", 3.5)])


@pytest.mark.parametrize("name", ["parse_json_column", "flatten_nested", "expand_silver_table"])
def test_every_silver_row_is_expanded(spark, name):
    t = Tables(spark, folder("sf0.001"))
    keys = ["rfcDeclarante", "numeroOperacion", "id_ejecucion"]
    got = getattr(q, name)(spark, t.folder).select("silver_table", *keys).distinct()
    for table, df in t.silver.items():
        assert multiset(got.where(got.silver_table == table).drop("silver_table").collect()) == multiset(
            df.select(*keys).distinct().collect())


def test_unique_columns_expands_each_payload(spark, tables):
    rows = {r.payload: r for r in q.unique_columns(spark, tables).collect()}
    assert set(rows) == {"silver_returns.montos_json", "silver_return_rows.detalle_json"}
    assert rows["silver_returns.montos_json"].total == "1000"
