"""Mapping suggestions against brute force, and repaired gold tables: what changed, and that nothing else did."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.values import NUMBER_PATTERN, UNICODE_SPACE, number_key, parse_value, render
from celltrace.plans import queries as q
from celltrace.spec import DEFAULT_SPEC
from tests.conftest import folder
from tests.fixtures import write_tables

NOT_VALUES = {"rfc", "ejercicio", "identificadordeclaracion", "idejecucionprecarga", "idejecucionnpsi", "grupo", "fecha_carga"}


def value_of(v):
    """A cell or submitted text as a value that can be compared, None if it is empty."""
    if isinstance(v, dt.datetime):
        v = v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06}" if v.microsecond else "")
    text = "" if v is None else str(v).strip(UNICODE_SPACE)
    if text == "" or text.lower() in ("none", "nan", "null"):
        return None
    return Decimal(text) if re.match(NUMBER_PATTERN, text) else text


def concept(c):
    return int(c) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", c or "") else None


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_suggestions_equal_brute_force(spark, sample):
    path = folder(sample)
    mapped = {(concept(r.concept_id), r.target_column) for r in q.map_fields(spark, path).select("concept_id", "target_column").distinct().collect()}
    submitted = defaultdict(lambda: defaultdict(set))
    for r in q.unmapped_fields(spark, path).collect():
        key = concept(r.concept_id), r.target_column
        if key not in mapped and value_of(r.value) is not None:
            submitted[r.entity_id, r.year, r.declaration_id][key].add(value_of(r.value))
    cells = defaultdict(lambda: defaultdict(set))
    for table in DEFAULT_SPEC.gold_tables:
        for row in pq.read_table(f"{path}/{table}.parquet").to_pylist():
            for column, v in row.items():
                if column.lower() not in NOT_VALUES and value_of(v) is not None:
                    cells[row["RFC"], str(row["Ejercicio"]), row["IdentificadorDeclaracion"]][f"anual_oro.{table}.{column}"].add(value_of(v))
    counts = defaultdict(lambda: [0, 0])
    for declaration, keys in submitted.items():
        for key, values in keys.items():
            for column, held in cells[declaration].items():
                counts[key, column][0] += 1
                counts[key, column][1] += bool(values & held)
    expected = defaultdict(list)
    for (key, column), (compared, agreeing) in counts.items():
        if agreeing:
            expected[key].append((-agreeing, compared, column))
    rows = {(*key, column, compared, -agreeing, rank) for key, found in expected.items()
            for rank, (agreeing, compared, column) in enumerate(sorted(found), 1)}
    got = q.suggest_mappings(spark, path)
    assert got.columns == ["concept_id", "target_column", "gold_path", "compared", "agreeing", "rank"]
    assert {tuple(r) for r in got.collect()} == rows
    assert rows


def _set_cells(path: str, **cells) -> None:
    """Overwrite columns of a one-row table."""
    table = pq.read_table(path)
    for name, v in cells.items():
        table = table.set_column(table.schema.get_field_index(name), name, pa.array([v], table.schema.field(name).type))
    pq.write_table(table, path)


def test_number_keys_and_parsing(spark):
    equal = [["1", "001", "1.0", "1e0", " 1 ", "10e-1"], [".5", "0.50", "5e-1"], ["-0", "0.00", "0e9"], ["1e400", "10e399"], ["-3.10", "-31E-1"],
             ["9007199254740993"], ["9007199254740992"]]
    rows = [(i, t) for i, texts in enumerate(equal) for t in texts]
    keys = spark.createDataFrame(rows, "i int, t string").select("i", number_key("t").alias("k")).distinct().collect()
    assert len(keys) == len({r.k for r in keys}) == len(equal)
    cases = [("1e2", T.LongType(), 100), ("1.5", T.LongType(), None), ("99999999999999999999", T.LongType(), None),
             ("1.005", T.DecimalType(18, 2), None), (" 7 ", T.DecimalType(18, 2), Decimal("7.00")), ("TRUE", T.BooleanType(), True),
             ("1", T.BooleanType(), None), ("2020-02-30", T.DateType(), None), ("2020-02-29", T.DateType(), dt.date(2020, 2, 29)),
             ("2020-01-02T03:04:05", T.TimestampNTZType(), dt.datetime(2020, 1, 2, 3, 4, 5)), ("2020-01-02", T.TimestampNTZType(), None)]
    for text, dtype, expected in cases:
        assert spark.range(1).select(parse_value(F.lit(text), dtype)).first()[0] == expected, (text, dtype)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_decimals_have_no_exponent(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(Decimal("0"),), (Decimal("-1234.5"),), (None,)], "d decimal(20,8)")
        assert [r[0] for r in df.select(render("d", T.DecimalType(20, 8))).collect()] == ["0.00000000", "-1234.50000000", None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_suggestions_merge_tables_that_grow(spark, tmp_path):
    plan = q.suggest_mappings(spark, write_tables(str(tmp_path)))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [kind" in plan
