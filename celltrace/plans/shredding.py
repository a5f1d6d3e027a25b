"""Reports over the shredded documents: periods, field kinds, pivots, numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.operators import shred
from celltrace.operators.numbering import number_by
from celltrace.plans.pipeline import Reconciliation
from celltrace.sources.manifest import expected_files


def with_doc_no(rec: Reconciliation, df: DataFrame) -> DataFrame:
    return df.join(rec.numbering, "path", "left")


def explode_periods(rec: Reconciliation) -> DataFrame:
    return with_doc_no(rec, rec.periods.drop("period")).select(
        "doc_no", "file_name", "entity_id", "year", "updated_at", "concept_pos", "concept_id",
        "description", "period_pos", "declaration_id", "payment_status",
    )


def _occ(rec: Reconciliation, kind) -> DataFrame:
    kinds = kind if isinstance(kind, tuple) else (kind,)
    return with_doc_no(rec, rec.occurrences.where(F.col("kind").isin(*kinds)))


def direct_fields(rec: Reconciliation) -> DataFrame:
    return _occ(rec, shred.DIRECT).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "entry_pos", "concept_id", "declaration_id",
        "key", "value", "origin", "pivot_key", "pivot_value",
    )


def status_field(rec: Reconciliation) -> DataFrame:
    return _occ(rec, shred.STATUS).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "declaration_id", "key", "value", "origin",
        F.col("key").alias("target_column"),
    )


def scalar_fields(rec: Reconciliation) -> DataFrame:
    return _occ(rec, shred.SCALAR).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "declaration_id", "key", "value", "origin",
    )


def group_fields(rec: Reconciliation) -> DataFrame:
    return _occ(rec, shred.ITEM).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "group_name", "item_pos", "entry_pos",
        "key", "value", "origin", "pivot_key", "pivot_value",
    )


def flat_group_fields(rec: Reconciliation) -> DataFrame:
    return _occ(rec, shred.PAIR).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "group_name", "item_pos", "key", "value",
        "origin", "pivot_key", "pivot_value",
    )


def _units(rec: Reconciliation, kind: str) -> DataFrame:
    return with_doc_no(rec, rec.units.where(F.col("kind") == kind).drop("entries"))


def assign_pivot_keys(rec: Reconciliation) -> DataFrame:
    return _units(rec, shred.GROUP).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "concept_id", "group_name", "pivot_key",
    )


def pivot_values(rec: Reconciliation) -> DataFrame:
    return _units(rec, shred.ITEM).select(
        "doc_no", "file_name", "concept_pos", "period_pos", "group_name", "item_pos", "pivot_key", "pivot_value",
    )


def propagate_operation_no(rec: Reconciliation) -> DataFrame:
    return shred.propagate_operation_no(rec.periods, rec.units, rec.spec)


def unprocessed_documents(rec: Reconciliation) -> DataFrame:
    heads = rec.units.select("path", "entity_id").distinct()
    return shred.unprocessed_documents(rec.files, rec.occurrences, rec.numbering, heads)


def field_table_by_run(rec: Reconciliation) -> DataFrame:
    """The field table of every validation run, as if its documents were the only ones.

    A run's documents are the landed files its manifest rows name; they are numbered
    from 1 within the run, and operation numbers come from the same run.
    """
    files = expected_files(rec.tables.manifest, rec.spec)
    units = rec.units.join(files, "path")
    ranked = number_by(units.select("run_id", "path").distinct().withColumn("_order", F.struct("run_id", "path")), "_order", "_rank")
    first = ranked.groupBy("run_id").agg(F.min("_rank").alias("_first"))
    numbering = ranked.join(first, "run_id").select("run_id", "path", (F.col("_rank") - F.col("_first") + 1).alias("doc_no"))
    return shred.field_table(units, numbering, rec.spec, within=("run_id",))


def repeated_periods(rec: Reconciliation) -> DataFrame:
    """Declarations listed in two or more periods of one concept of one document."""
    canonical = F.to_json(F.array_sort(F.transform(
        F.map_entries("period"),
        lambda m: F.struct(m["key"].alias("k"), F.to_json(F.struct(m["value"].alias("v"))).alias("v")),
    )))
    periods = with_doc_no(rec, shred.explode_periods(rec.parsed).withColumn("_canon", canonical))
    return (
        periods.groupBy("doc_no", "file_name", "concept_pos", "declaration_id")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.count_distinct("_canon").alias("_forms"))
        .where(F.col("copies") >= 2)
        .select("doc_no", "file_name", "concept_pos", "declaration_id", "copies",
                (F.col("_forms") == 1).alias("identical"))
    )


def operation_no_conflicts(rec: Reconciliation) -> DataFrame:
    """Declarations with no operation number or with several different ones."""
    ops = propagate_operation_no(rec)
    return (
        ops.groupBy("entity_id", "year", "declaration_id")
        .agg(F.array_sort(F.collect_set("operation_no")).alias("values"))
        .withColumn("numbers", F.size("values").cast("int"))
        .where(F.col("numbers") != 1)
        .select("entity_id", "year", "declaration_id", "numbers", "values")
    )


def latest_document_version(rec: Reconciliation) -> DataFrame:
    """The latest parseable version of each taxpayer-year document."""
    oldest = F.lit("0001-01-01 00:00:00").cast("timestamp")
    ts = F.coalesce(F.col("updated_at").try_cast("timestamp"), oldest)
    return (
        rec.parsed.select("entity_id", "year", "path", "updated_at", ts.alias("_ts"))
        .groupBy("entity_id", "year")
        .agg(F.max(F.struct("_ts", "path", "updated_at")).alias("_best"), F.count(F.lit(1)).cast("int").alias("versions"))
        .select("entity_id", "year", F.col("_best.path").alias("path"), F.col("_best.updated_at").alias("updated_at"),
                "versions")
    )


def latest_versions(rec: Reconciliation) -> Reconciliation:
    """The same reconciliation over only the latest version of each taxpayer-year document."""
    files = rec.tables.filing_files.join(latest_document_version(rec).select("path"), "path", "left_semi")
    return Reconciliation(rec.tables, files, rec.spec, rec.database)


# Reference SQL (DuckDB, tables as views). Documents are parsed with DuckDB's own
# JSON functions, so these check the shredding independently.
_DOCS_SQL = """
WITH f AS (
  SELECT path, CASE WHEN left(content, 1) = chr(65279) THEN substr(content, 2) ELSE content END AS t
  FROM filing_files
),
d AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name, t::JSON AS j,
         (row_number() OVER (ORDER BY path))::INTEGER AS doc_no
  FROM f WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'
),
c AS (
  SELECT d.*, json_extract_string(j, '$.RFC') AS entity_id, json_extract_string(j, '$.Ejercicio') AS year,
         json_extract_string(j, '$.FechaActualizacion') AS updated_at,
         ci, json_extract(j, '$.Conceptos[' || ci || ']') AS c
  FROM d, range((CASE WHEN json_type(j, '$.Conceptos') = 'ARRAY' THEN json_array_length(j, '$.Conceptos') ELSE 0 END)::BIGINT) r(ci)
),
p AS (
  SELECT c.*, json_extract_string(c, '$.Id') AS concept_id, json_extract_string(c, '$.Descripcion') AS description,
         pi, json_extract(c, '$.Periodos[' || pi || ']') AS p
  FROM c, range((CASE WHEN json_type(c, '$.Periodos') = 'ARRAY' THEN json_array_length(c, '$.Periodos') ELSE 0 END)::BIGINT) r(pi)
),
periods AS (
  SELECT doc_no, file_name, entity_id, year, updated_at, ci::INTEGER AS concept_pos, concept_id, description,
         pi::INTEGER AS period_pos, json_extract_string(p, '$.IdDeclaracion') AS declaration_id,
         json_extract_string(p, '$.IdEstatusPago') AS payment_status, p
  FROM p
)
"""

EXPLODE_PERIODS_SQL = _DOCS_SQL + """
SELECT doc_no, file_name, entity_id, year, updated_at, concept_pos, concept_id, description, period_pos,
       declaration_id, payment_status
FROM periods
"""

DIRECT_FIELDS_SQL = _DOCS_SQL + """
, e AS (
  SELECT periods.*, ei, json_extract(p, '$.Campos[' || ei || ']') AS e
  FROM periods, range((CASE WHEN json_type(p, '$.Campos') = 'ARRAY' THEN json_array_length(p, '$.Campos') ELSE 0 END)::BIGINT) r(ei)
)
SELECT doc_no, file_name, concept_pos, period_pos, ei::INTEGER AS entry_pos, concept_id, declaration_id,
       json_extract_string(e, '$.Clave') AS key, json_extract_string(e, '$.Valor') AS value,
       'Campos_Directos' AS origin, NULL::VARCHAR AS pivot_key, NULL::VARCHAR AS pivot_value
FROM e WHERE json_extract_string(e, '$.Clave') IS NOT NULL
"""

STATUS_FIELD_SQL = _DOCS_SQL + """
SELECT doc_no, file_name, concept_pos, period_pos, declaration_id, 'IdEstatusPago' AS key, payment_status AS value,
       'Metadato_SAT' AS origin, 'IdEstatusPago' AS target_column
FROM periods WHERE payment_status IS NOT NULL
"""

LATEST_DOCUMENT_VERSION_SQL = _DOCS_SQL + """
, v AS (
  SELECT json_extract_string(j, '$.RFC') AS entity_id, json_extract_string(j, '$.Ejercicio') AS year, path,
         json_extract_string(j, '$.FechaActualizacion') AS updated_at FROM d
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, year ORDER BY
              COALESCE(TRY_CAST(updated_at AS TIMESTAMP), TIMESTAMP '0001-01-01') DESC, path DESC) AS rn,
            (count(*) OVER (PARTITION BY entity_id, year))::INTEGER AS versions
  FROM v
)
SELECT entity_id, year, path, updated_at, versions FROM r WHERE rn = 1
"""
