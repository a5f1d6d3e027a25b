"""Dictionary mapping: which gold (and silver) cell each field is checked against.

The dictionary is metadata: its size does not grow with the documents, so it
is broadcast after a row-count check and the field table is never shuffled
for the mapping. One left join yields both the mapped rows and the unmapped
report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.operators.shred import concept_as_int
from celltrace.operators.small import broadcast_small
from celltrace.spec import COLUMNA_NO_EXISTE, DEFAULT_SPEC, TABLA_NO_EXISTE, Spec

MAP_FIELDS_COLUMNS = (
    "doc_no", "file_name", "entity_id", "year", "declaration_id", "concept_id", "key", "target_column",
    "value", "operation_no", "origin", "pivot_key", "pivot_value", "table_name", "column_name",
    "mapping_kind", "source_table", "source_field", "nested_column",
)
UNMAPPED_COLUMNS = (
    "doc_no", "file_name", "entity_id", "year", "updated_at", "concept_id", "description",
    "declaration_id", "operation_no", "key", "target_column", "value",
)
_DICT_COLS = ("table_name", "column_name", "mapping_kind", "source_table", "source_field", "nested_column")
_ADDRESS_COLS = ("gold_table", "gold_column", "gold_path")


def _dictionary_side(dictionary: DataFrame, spec: Spec) -> DataFrame:
    d = with_gold_address(dictionary, spec).select(
        concept_as_int("concept_id").alias("_d_concept"),
        *[F.col(c).alias(f"_d_{c}") for c in (*_DICT_COLS, *_ADDRESS_COLS)],
    )
    return broadcast_small(d, spec.broadcast_rows)


def join_dictionary(fields: DataFrame, dictionary: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Every field with each dictionary row that matches it (or none)."""
    d = _dictionary_side(dictionary, spec)
    cond = (concept_as_int(F.col("concept_id")) == F.col("_d_concept")) & (
        F.col("target_column") == F.col("_d_column_name")
    )
    return fields.join(d, cond, "left")


def map_fields(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Field-dictionary pairs whose dictionary row names a gold table, with the gold address of that row."""
    return joined.where(F.col("_d_table_name").isNotNull()).select(
        *[F.col(c) for c in MAP_FIELDS_COLUMNS[:13]],
        *[F.col(f"_d_{c}").alias(c) for c in (*_DICT_COLS, *_ADDRESS_COLS)],
        *[F.col(c) for c in keep],
    )


def unmapped_fields(joined: DataFrame) -> DataFrame:
    """Fields with no dictionary row, plus one row per matching row with a null table."""
    return joined.where(
        F.col("_d_column_name").isNull() | F.col("_d_table_name").isNull()
    ).select(*UNMAPPED_COLUMNS)


def mapping_kind_label(c, spec: Spec = DEFAULT_SPEC) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == spec.kind_additional, F.lit(spec.kind_additional)).otherwise(F.lit(spec.kind_original))


def with_gold_address(dictionary: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Add gold_table, gold_column and gold_path to dictionary rows, which are far fewer than the fields they map."""
    additional = F.col("mapping_kind") == spec.kind_additional
    parts = F.split(F.col("table_name"), r"\.")
    gold_table = F.when(additional, F.get(parts, 0)).otherwise(F.col("table_name"))
    gold_column = F.when(additional, F.get(parts, 1)).otherwise(F.col("column_name"))
    return dictionary.withColumns({"gold_table": gold_table, "gold_column": gold_column}).withColumn(
        "gold_path", F.concat(F.lit(spec.database + "."), F.col("gold_table"), F.lit("."), F.col("gold_column")))



@dataclass(frozen=True)
class GoldCatalog:
    """Column names and types of the gold tables, keyed by lower-case name."""

    columns: dict  # table -> {lower column: (column, DataType)}

    @classmethod
    def of(cls, gold: dict[str, DataFrame]) -> "GoldCatalog":
        return cls({t: {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields} for t, df in gold.items()})

    def has(self, table: str, column: str) -> bool:
        return column.lower() in self.columns.get(table, {})

    def dtype(self, table: str, column: str) -> T.DataType:
        return self.columns[table][column.lower()][1]

    def name(self, table: str, column: str) -> str:
        return self.columns[table][column.lower()][0]

    def table_in(self, c: Column) -> Column:
        return c.isin(*self.columns.keys())

    def column_in(self, table: Column, column: Column) -> Column:
        """True when `column` (any case) is a column of `table`."""
        known = [f"{t}.{c}" for t, cols in self.columns.items() for c in cols]
        return F.coalesce(F.concat(table, F.lit("."), F.lower(column)).isin(*known), F.lit(False))


def address_status(addresses: DataFrame, catalog: GoldCatalog) -> DataFrame:
    """Add `error_status`: null for a valid address, else why it fails."""
    table_ok = F.coalesce(catalog.table_in(F.col("gold_table")), F.lit(False))
    column_ok = catalog.column_in(F.col("gold_table"), F.col("gold_column"))
    pivot_ok = F.col("pivot_column").isNull() | catalog.column_in(F.col("gold_table"), F.col("pivot_column"))
    return addresses.withColumn(
        "error_status",
        F.when(~table_ok, F.lit(TABLA_NO_EXISTE)).when(~(column_ok & pivot_ok), F.lit(COLUMNA_NO_EXISTE)),
    )


LOOKUP_ERROR_COLUMNS = ("file_name", "declaration_id", "key", "origin", "gold_path", "status")


def lookup_errors(addresses_with_status: DataFrame) -> DataFrame:
    """Mapped fields whose gold address names a missing table or column."""
    return addresses_with_status.where(F.col("error_status").isNotNull()).select(
        "file_name", "declaration_id", "key", "origin", "gold_path", F.col("error_status").alias("status")
    )
