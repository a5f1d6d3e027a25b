"""Every report as a function of (spark, folder): the folder holds the input tables.

These are the entry points a scheduler calls; each builds its plan over the
whole tables in `folder` and returns a DataFrame without running it, except
where a report needs a short probe (a blank run id, an empty input).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.operators import group_items as _items
from celltrace.operators import nested as _nested
from celltrace.operators import shred as _shred
from celltrace.plans import gold_audit, mapping_suggestions, reports, shredding, two_way, values
from celltrace.plans.pipeline import Reconciliation
from celltrace.sources import documents
from celltrace.sources.tables import Tables
from celltrace.spec import DEFAULT_SPEC


def _rec(spark: SparkSession, folder: str, files: DataFrame | None = None) -> Reconciliation:
    return Reconciliation(Tables(spark, folder), files)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.scan_documents(documents.spread(Tables(spark, folder).filing_files))


def undersized_files(spark: SparkSession, folder: str) -> DataFrame:
    return documents.undersized_files(Tables(spark, folder).filing_files)


def scan_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return _rec(spark, folder).dictionary


def number_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _rec(spark, folder).numbering.select("path", "doc_no")


def unprocessed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.unprocessed_documents(_rec(spark, folder))


# shredding -------------------------------------------------------------------
def explode_periods(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.explode_periods(_rec(spark, folder))


def direct_fields(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.direct_fields(_rec(spark, folder))


def status_field(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.status_field(_rec(spark, folder))


def scalar_fields(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.scalar_fields(_rec(spark, folder))


def assign_pivot_keys(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.assign_pivot_keys(_rec(spark, folder))


def pivot_values(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.pivot_values(_rec(spark, folder))


def group_fields(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.group_fields(_rec(spark, folder))


def flat_group_fields(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.flat_group_fields(_rec(spark, folder))


def field_table(spark: SparkSession, folder: str) -> DataFrame:
    return _rec(spark, folder).field_table


def field_table_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.field_table_by_run(_rec(spark, folder))


def nested_group_items(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of repeating groups at any depth, in all drafts and corrections."""
    t = Tables(spark, folder)
    docs = documents.parsed_documents(documents.spread(t.filing_versions))
    return _items.nested_group_items(_shred.explode_periods(docs), t.pivot_rules)


def propagate_operation_no(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.propagate_operation_no(_rec(spark, folder))


def repeated_periods(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.repeated_periods(_rec(spark, folder))


def operation_no_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.operation_no_conflicts(_rec(spark, folder))


def latest_document_version(spark: SparkSession, folder: str) -> DataFrame:
    return shredding.latest_document_version(_rec(spark, folder))


# mapping and gold ------------------------------------------------------------
def map_fields(spark: SparkSession, folder: str) -> DataFrame:
    from celltrace.operators.mapping import MAP_FIELDS_COLUMNS
    return _rec(spark, folder).mapped.select(*MAP_FIELDS_COLUMNS)


def unmapped_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _rec(spark, folder).unmapped


def resolve_gold_address(spark: SparkSession, folder: str) -> DataFrame:
    return _rec(spark, folder).addresses.select(
        "file_name", "declaration_id", "key", "origin", "pivot_value", "mapping_kind", "gold_table",
        "gold_column", "gold_path", "pivot_column",
    )


def lookup_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _rec(spark, folder).errors


def gold_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return two_way.gold_lookup(_rec(spark, folder), pivot=False)


def gold_pivot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return two_way.gold_lookup(_rec(spark, folder), pivot=True)


# values ----------------------------------------------------------------------
def render_values(spark: SparkSession, folder: str) -> DataFrame:
    return values.render_values(_rec(spark, folder))


def clean_values(spark: SparkSession, folder: str) -> DataFrame:
    return values.clean_values(_rec(spark, folder))


def compare_null_aware(spark: SparkSession, folder: str) -> DataFrame:
    return values.compare_pairs(_rec(spark, folder))


def compare_exact_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return values.compare_pairs(_rec(spark, folder), exact=True)


# two-way ---------------------------------------------------------------------
def reconcile_two_way(spark: SparkSession, folder: str) -> DataFrame:
    return two_way.reconcile_two_way(_rec(spark, folder))


def missing_in_gold(spark: SparkSession, folder: str) -> DataFrame:
    return two_way.missing_in_gold(_rec(spark, folder))


def reconcile_two_way_deduped(spark: SparkSession, folder: str) -> DataFrame:
    rec = _rec(spark, folder)
    rows = two_way.verdicts(rec.lookups, rec.spec).drop("path").distinct()
    return two_way.ordered(rows)


def reconcile_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    return two_way.reconcile_two_way(shredding.latest_versions(_rec(spark, folder)))


def document_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.document_scorecard(_rec(spark, folder))


def mismatch_by_column(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mismatch_by_column(_rec(spark, folder))


def top_entities_by_mismatch(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.top_entities_by_mismatch(_rec(spark, folder), k)


def approx_difference_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_difference_quantiles(_rec(spark, folder))


# profiles --------------------------------------------------------------------
def field_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.field_value_profile(_rec(spark, folder))


def approx_field_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_field_cardinality(_rec(spark, folder))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dictionary_coverage(_rec(spark, folder))


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dictionary_conflicts(_rec(spark, folder))


def gold_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gold_duplicate_keys(_rec(spark, folder))


def gold_without_document(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gold_without_document(_rec(spark, folder))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return gold_audit.control_totals(_rec(spark, folder))


def gold_cells_without_field(spark: SparkSession, folder: str) -> DataFrame:
    return gold_audit.gold_cells_without_field(_rec(spark, folder))


def suggest_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return mapping_suggestions.suggest_mappings(_rec(spark, folder))


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resubmission_changes(_rec(spark, folder))


def silver_gold_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.silver_gold_load_gaps(_rec(spark, folder))


# silver and three-way --------------------------------------------------------


def numbered_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _nested.numbered_rows(Tables(spark, folder).silver_return_rows)


SILVER_KEYS = ["rfcDeclarante", "numeroOperacion", "id_ejecucion"]


def _silver_payloads(t: Tables) -> dict[str, list[str]]:
    """The payload columns that the dictionary names, per silver table."""
    named = t.field_dictionary.select("tabla_origen", "campo_anidado").distinct().collect()
    return {table: sorted({c for origin, c in named if origin == table and c in df.columns}) for table, df in t.silver.items()}


def _payload_parser(table: str):
    return _nested.parse_numbered_column if table in DEFAULT_SPEC.numbered_tables else _nested.parse_json_column


def _parsed_silver(t: Tables) -> dict[str, DataFrame]:
    return {table: reduce(_payload_parser(table), columns, t[table]) for table, columns in _silver_payloads(t).items()}


def parse_json_column(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all silver tables with their payloads as typed nested values."""
    return _nested.stack_tables(_parsed_silver(Tables(spark, folder)))


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all silver tables with their payloads flattened into plain columns."""
    t = Tables(spark, folder)
    payloads = _silver_payloads(t)
    return _nested.stack_tables({table: _nested.flatten_nested(df, payloads[table]) for table, df in _parsed_silver(t).items()})


def unique_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver payload expanded by itself, with column names that stay unique next to its table's own."""
    t = Tables(spark, folder)
    return _nested.stack_tables({
        f"{table}.{c}": _nested.expand_payloads(t[table].drop(*(x for x in columns if x != c)), [c], SILVER_KEYS,
                                               parse=_payload_parser(table))
        for table, columns in _silver_payloads(t).items() for c in columns}, "payload")


def expand_silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all silver tables with every payload expanded next to the key columns."""
    t = Tables(spark, folder)
    return _nested.stack_tables({
        table: _nested.expand_payloads(t[table], columns, SILVER_KEYS, parse=_payload_parser(table))
        for table, columns in _silver_payloads(t).items()})


def payload_member_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    parts = [
        _nested.member_inventory(t.silver_returns, "silver_returns", "datos_json"),
        _nested.member_inventory(t.silver_returns, "silver_returns", "montos_json"),
        _nested.member_inventory(t.silver_return_rows, "silver_return_rows", "detalle_json"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# whole jobs ------------------------------------------------------------------
