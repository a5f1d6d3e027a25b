"""Truth tables of the verdict rules, cleaning and rendering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.values import (
    add_verdict,
    clean_value,
    compare_exact_decimal,
    compare_null_aware,
    compare_strict,
    is_number,
    render,
)

# gold text, JSON text, null-aware verdict, strict verdict, final two-way state
CASES = [
    (None, None, "IGUAL", "IGUAL", "IGUAL"),
    (None, "0", "DIFERENTE_FORMATO", "DIFERENTE", "DIFERENTE"),
    (None, "", "DIFERENTE", "DIFERENTE", "IGUAL"),
    (None, "5", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("\ta", "a", "IGUAL", "IGUAL", "IGUAL"),
    ("1", "001", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO"),
    ("1000.00", "1e3", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO"),
    ("1", "1.00000000001", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO"),
    ("1", "1.000000001", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("1", "1d", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("True", "True", "IGUAL", "IGUAL", "IGUAL"),
    ("True", "true", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("2020-01-02 03:04:05", "2020-01-02T03:04:05", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("9007199254740992", "9007199254740993", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO", "DIFERENTE_FORMATO"),
    ("NaN", "1", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("1_000", "1000", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("1e400", "1e400", "IGUAL", "IGUAL", "IGUAL"),
    ("1e400", "2e400", "DIFERENTE", "DIFERENTE", "DIFERENTE"),
    ("0.0", None, "DIFERENTE_FORMATO", "DIFERENTE", "DIFERENTE"),
    (" 12 ", "12", "IGUAL", "IGUAL", "IGUAL"),
]


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([(a, b) for a, b, *_ in CASES], "a string, b string")


def test_null_aware_and_strict(pairs):
    got = pairs.select("a", "b", compare_null_aware("a", "b").alias("x"), compare_strict("a", "b").alias("y")).collect()
    expected = {(a, b): (x, y) for a, b, x, y, _ in CASES}
    for r in got:
        assert (r.x, r.y) == expected[(r.a, r.b)], (r.a, r.b)


def test_symmetric(pairs):
    got = pairs.select(compare_null_aware("a", "b").alias("x"), compare_null_aware("b", "a").alias("y")).collect()
    assert all(r.x == r.y for r in got)


def test_final_state_compares_again_on_text(pairs):
    df = add_verdict(pairs, "a", "b", "first")
    df = df.withColumn("again", compare_null_aware(F.coalesce("a", F.lit("")), F.coalesce("b", F.lit(""))))
    got = df.select("a", "b", F.when(F.col("first") == "IGUAL", F.col("first")).otherwise(F.col("again")).alias("s"))
    expected = {(a, b): s for a, b, _, _, s in CASES}
    for r in got.collect():
        assert r.s == expected[(r.a, r.b)], (r.a, r.b)


def test_exact_decimal(spark):
    df = spark.createDataFrame(
        [("9007199254740992", "9007199254740993"), ("1000.00", "1e3"), ("1", "1.00000000001"),
         ("123456789012345678901234567890", "123456789012345678901234567890")], "a string, b string")
    got = {(r.a, r.b): r.v for r in df.select("a", "b", compare_exact_decimal("a", "b").alias("v")).collect()}
    assert got[("9007199254740992", "9007199254740993")] == "DIFERENTE"
    assert got[("1000.00", "1e3")] == "DIFERENTE_FORMATO"
    assert got[("1", "1.00000000001")] == "DIFERENTE_FORMATO"
    assert got[("123456789012345678901234567890", "123456789012345678901234567890")] == "IGUAL"


def test_clean_values_and_idempotence(spark):
    vals = [None, "", "  ", "None", "NaN", " null ", "N/A", "\t a b  ", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select("v", clean_value("v").alias("c"), clean_value(clean_value("v")).alias("cc")).collect()
    m = {r.v: r.c for r in got}
    assert m[None] == m[""] == m["  "] == m["None"] == m["NaN"] == m[" null "] == "NULL"
    assert m["N/A"] == "N/A" and m["\t a b  "] == "a b" and m["x"] == "x"
    assert all(r.c == r.cc for r in got)


def test_number_pattern(spark):
    vals = ["1", "-1.5", ".5", "1.", "1e3", "+2E-4", "NaN", "inf", "1_000", "1d", "0x1p3", " 7 ", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r.n for r in df.select("v", is_number("v").alias("n")).collect()}
    assert [v for v in vals if got[v]] == ["1", "-1.5", ".5", "1.", "1e3", "+2E-4", " 7 "]


def test_render(spark):
    schema = T.StructType([
        T.StructField("d", T.DecimalType(18, 2)), T.StructField("b", T.BooleanType()),
        T.StructField("day", T.DateType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("i", T.LongType()),
    ])
    rows = [
        (Decimal("1000.00"), True, dt.date(2020, 1, 2), dt.datetime(2020, 1, 2, 3, 4, 5), 7),
        (Decimal("-3.50"), False, dt.date(1999, 12, 31), dt.datetime(2020, 1, 2, 3, 4, 5, 900000), -1),
        (Decimal("0.00"), None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = df.select(*[render(f.name, f.dataType).alias(f.name) for f in schema.fields]).collect()
    assert [tuple(r) for r in got] == [
        ("1000.00", "True", "2020-01-02", "2020-01-02 03:04:05", "7"),
        ("-3.50", "False", "1999-12-31", "2020-01-02 03:04:05.900000", "-1"),
        ("0.00", None, None, None, None),
    ]
