"""The data dictionary: where each document field lives in gold and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions.csv_text import read_csv
from celltrace.spec import DEFAULT_SPEC, Spec


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed dictionary CSV with every column as text, null, empty text and the word NULL kept apart."""
    return read_csv(spark, path)


def scan_dictionary(dictionary: DataFrame, database: str | None = None, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Dictionary rows of one database, renamed; values kept as text exactly."""
    database = database or spec.database
    names = spec.dictionary_columns
    out = [
        "concept_id",
        "table_name",
        "column_name",
        "source_table",
        "source_field",
        "database_name",
        "mapping_kind",
        "nested_column",
    ]
    renamed = dictionary.select([F.col(src).cast("string").alias(dst) for src, dst in names.items()])
    return renamed.where(F.col("database_name") == F.lit(database)).select(*out)


# Reference SQL (DuckDB, tables as views).
SCAN_DICTIONARY_SQL = """
SELECT id AS concept_id, nombre_tabla AS table_name, nombre_campo AS column_name,
       tabla_origen AS source_table, campo_origen AS source_field, nombre_base_datos AS database_name,
       estado AS mapping_kind, campo_anidado AS nested_column
FROM field_dictionary WHERE nombre_base_datos = 'anual_oro'
"""
