"""Whole jobs: what they leave in their folder, and what a later run changes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from celltrace.functions.json_text import numbers_as_written, standard_json
from celltrace.operators.nested import numbered_rows, parse_json_column
from celltrace.operators.numbering import number_by
from celltrace.session import SavedTables
from tests.conftest import folder


def test_numbering_is_dense_with_other_columns(spark):
    df = spark.range(50_000).select(F.format_string("%08d", F.col("id") * 7 % 50_000).alias("k"), F.rand(1).alias("x"))
    row = number_by(df, "k", "n", 16).agg(F.min("n"), F.max("n"), F.countDistinct("n"), F.sum((F.col("n") - 1 != F.col("k").cast("int")).cast("int"))).first()
    assert tuple(row) == (1, 50_000, 50_000, 0)


def test_json_numbers_keep_their_spelling(spark):
    text = r'{"fila1": {"a": 7000.0, "b": [1.50, -2], "c": "x 1.0, \"2\"", "d": 1e3, "e": NaN, "f": {"g": {"h": {"i": {"j": {"k": {"l": 0.10}}}}}}}}'
    df = spark.createDataFrame([(text,), ('{"a": 01}',), (None,)], "p string")
    values = {r.field: r.value for r in numbered_rows(df, "p", keys=()).collect()}
    assert {k: values[k] for k in "acdel"} == {"a": "7000.0", "c": 'x 1.0, "2"', "d": "1e3", "e": "NaN", "l": "0.10"}
    assert df.select(F.try_parse_json(numbers_as_written("p")).isNull()).collect()[1][0]
    # Broken text, made up for this test: a string without end must not turn into a whole one.
    broken = spark.createDataFrame([('"5NaN,',), ('"-1.50, a',)], "p string")
    assert [r[0] for r in broken.select(F.try_parse_json(numbers_as_written("p")).isNull()).collect()] == [True, True]
    assert df.select(standard_json(F.lit('{"a": NaN, "b": "NaN"}'))).first()[0] == '{"a": null, "b": "NaN"}'


def test_one_array_payload_changes_no_other_row(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("[1]",), ('{"a": NaN, "b": 2}',)], "p string")
    assert [r.p and r.p.asDict() for r in parse_json_column(df, "p").collect()] == [{"a": 1, "b": None}, None, {"a": None, "b": 2}]


def test_saved_tables_leave_nothing_behind(spark):
    tables = SavedTables(spark)
    assert tables.save(spark.range(3), "one").count() == 3
    path = tables.folder.removeprefix("file:")
    assert os.path.isdir(f"{path}/one")
    tables.drop_all()
    assert not os.path.exists(path)
