"""Summaries over the reconciliation: scorecards, mismatch rankings, profiles.

Every report is a grouped aggregation over the detail rows with map-side
partial aggregation; none collects a group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions.values import as_double, clean_value, is_number, render, utrim
from celltrace.operators.shred import concept_as_int
from celltrace.operators.small import broadcast_small
from celltrace.plans import two_way as TW
from celltrace.plans.pipeline import Reconciliation
from celltrace.spec import DIFERENTE, DIFERENTE_FORMATO, ERROR, IGUAL, NO_ENCONTRADO


def document_scorecard(rec: Reconciliation) -> DataFrame:
    """Per document: fields, mapped, verdict counts, missing gold rows and bad addresses.

    The mapped-field counts come from one aggregation over the lookups.
    """
    fields = rec.field_table.groupBy("doc_no", "file_name").agg(F.count(F.lit(1)).alias("fields"))
    per_doc = TW.outcomes(rec).groupBy("doc_no").agg(
        F.count(F.lit(1)).alias("mapped"),
        F.count_if(F.col("state") == IGUAL).alias("equal"),
        F.count_if(F.col("state") == DIFERENTE).alias("different"),
        F.count_if(F.col("state") == DIFERENTE_FORMATO).alias("format_only"),
        F.count_if(F.col("state") == NO_ENCONTRADO).alias("not_found"),
        F.count_if(F.col("state") == ERROR).alias("errors"),
    )
    zero = F.lit(0).cast("bigint")
    return fields.join(per_doc, "doc_no", "left").select(
        "doc_no", "file_name", "fields",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("mapped", "equal", "different", "format_only", "not_found", "errors")],
    )


def mismatch_by_column(rec: Reconciliation) -> DataFrame:
    """Verdict counts per concept and gold column, NO_ENCONTRADO included."""
    return (
        TW.outcomes(rec).where(F.col("state") != ERROR)
        .groupBy("concept_id", "gold_path", "state")
        .agg(F.count(F.lit(1)).alias("fields"))
    )


def top_entities_by_mismatch(rec: Reconciliation, k: int = 20) -> DataFrame:
    """The k taxpayers with the most DIFERENTE fields (a top-k report)."""
    per_entity = (
        TW.outcomes(rec).where(~F.col("state").isin(ERROR, NO_ENCONTRADO))
        .groupBy("entity_id")
        .agg(F.count_if(F.col("state") == DIFERENTE).alias("differences"), F.count(F.lit(1)).alias("compared"))
        .where(F.col("differences") > 0)
    )
    top = per_entity.orderBy(F.col("differences").desc(), F.col("entity_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("differences").desc(), F.col("entity_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "entity_id", "differences", "compared")


def approx_difference_quantiles(rec: Reconciliation, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of numeric gaps per gold column."""
    rows = TW.verdicts(rec.lookups, rec.spec).where(F.col("state") == DIFERENTE)
    gaps = rows.select("gold_path", F.abs(as_double("gold_value") - as_double("json_value")).alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy("gold_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gap", 0.5, accuracy).alias("p50"),
        F.percentile_approx("gap", 0.95, accuracy).alias("p95"),
    )


def field_value_profile(rec: Reconciliation) -> DataFrame:
    """Per concept and key: occurrences, nulls, blanks, distinct and numeric values."""
    f = rec.field_table
    return f.groupBy("concept_id", "key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & (clean_value("value", rec.spec) == "NULL")).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(is_number("value")).alias("numeric"),
    )


def approx_field_cardinality(rec: Reconciliation, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Approximate distinct values per concept and key (HyperLogLog).

    Groups whose estimate is small are recounted exactly; their values are few,
    so the recount's map-side deduplication keeps it cheap.
    """
    f = rec.field_table.select("concept_id", "key", "value")
    est = f.groupBy("concept_id", "key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.approx_count_distinct("value", rsd).alias("_est"),
    )
    small = broadcast_small(
        est.where(F.col("_est") < exact_below).select("concept_id", "key"), rec.spec.broadcast_rows
    )
    keys = ["concept_id", "key"]
    cond = [f[k].eqNullSafe(small[k]) for k in keys]
    exact = (
        f.join(small, cond[0] & cond[1], "left_semi")
        .where(F.col("value").isNotNull())
        .select("concept_id", "key", "value").distinct()
        .groupBy("concept_id", "key").agg(F.count(F.lit(1)).alias("_exact"))
    )
    cond2 = est["concept_id"].eqNullSafe(exact["concept_id"]) & est["key"].eqNullSafe(exact["key"])
    return est.join(exact, cond2, "left").select(
        est["concept_id"], est["key"], "occurrences",
        F.coalesce(F.col("_exact"), F.when(F.col("_est") < exact_below, F.lit(0)), F.col("_est"))
        .cast("double").alias("distinct_estimate"),
    )


def dictionary_coverage(rec: Reconciliation) -> DataFrame:
    """Per concept (as integer): distinct target columns seen and those mapped."""
    seen = rec.field_table.select(concept_as_int("concept_id").alias("concept_id"), "target_column").distinct()
    mapped = rec.mapped.select(concept_as_int("concept_id").alias("concept_id"), "target_column").distinct() \
        .withColumn("_m", F.lit(1))
    cond = seen["concept_id"].eqNullSafe(mapped["concept_id"]) & (seen["target_column"] == mapped["target_column"])
    return (
        seen.join(mapped, cond, "left")
        .groupBy(seen["concept_id"])
        .agg(F.count(F.lit(1)).alias("keys_seen"), F.count("_m").alias("keys_mapped"))
        .withColumn("share", F.col("keys_mapped") / F.col("keys_seen"))
    )


def dictionary_conflicts(rec: Reconciliation) -> DataFrame:
    """Dictionary cells mapped more than once, with how many distinct targets."""
    d = rec.dictionary
    return (
        d.groupBy(concept_as_int("concept_id").alias("concept_id"), "column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("table_name", "mapping_kind", "source_table", "source_field")).alias("targets"),
        )
        .where(F.col("rows") > 1)
    )


def gold_without_document(rec: Reconciliation) -> DataFrame:
    """Gold declarations that no parseable document carries."""
    spec = rec.spec
    gold = rec.tables.gold_returns.groupBy(
        F.col(spec.gold_entity).alias("entity_id"), F.col(spec.gold_year).alias("year"),
        F.col(spec.gold_declaration).alias("declaration_id"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    docs = rec.periods.select(
        F.col("entity_id").alias("d_entity"), F.col("year").try_cast("int").alias("d_year"),
        F.col("declaration_id").alias("d_decl"),
    ).distinct()
    cond = (gold["entity_id"] == docs["d_entity"]) & (gold["year"] == docs["d_year"]) & (
        gold["declaration_id"] == docs["d_decl"])
    return gold.join(docs, cond, "left_anti").select(
        "entity_id", F.col("year").cast("int").alias("year"), "declaration_id", "rows"
    )


def normalise_load_id(c) -> F.Column:
    return F.lower(utrim(c))


def silver_gold_load_gaps(rec: Reconciliation) -> DataFrame:
    """Gold declarations whose recorded silver load has no silver row for the taxpayer."""
    spec = rec.spec
    gold = rec.tables.gold_returns.where(F.col(spec.source_run_col).isNotNull()).select(
        F.col(spec.gold_entity).alias("entity_id"), F.col(spec.gold_declaration).alias("declaration_id"),
        F.col(spec.source_run_col).alias("source_run_id"),
    ).distinct()
    silver = rec.tables.silver_returns.select(
        F.col(spec.silver_entity).alias("s_entity"), normalise_load_id(spec.silver_run).alias("s_load")
    ).distinct()
    cond = (gold["entity_id"] == silver["s_entity"]) & (normalise_load_id(gold["source_run_id"]) == silver["s_load"])
    return gold.join(silver, cond, "left_anti")


def gold_duplicate_keys(rec: Reconciliation) -> DataFrame:
    """Gold keys held by two or more rows, with how many distinct rows among them.

    A row of a repeating group is looked up by the pivot key of the field's concept, which the row does not carry, so it
    counts once under every pivot key that any concept has for its group.
    """
    spec = rec.spec
    keys = ["gold_table", "entity_id", "year", "declaration_id", "grupo", "pivot_column", "pivot_value"]
    parts = []
    for t in spec.gold_tables:
        df = rec.tables[t]
        group = F.col("grupo") if t in spec.gold_group_tables else F.lit(None).cast("string")
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        keyed = df.select(
            F.lit(t).alias("gold_table"), F.col(spec.gold_entity).cast("string").alias("entity_id"),
            F.col(spec.gold_year).cast("string").alias("year"),
            F.col(spec.gold_declaration).cast("string").alias("declaration_id"),
            group.alias("grupo"), F.inline(_group_pivots(rec, t, group)), F.xxhash64(F.to_json(row)).alias("_row"),
        )
        parts.append(keyed)
    # Equal rows are merged before the shuffle.
    equal = reduce(DataFrame.unionByName, parts).groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_n"))
    return equal.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).where("rows >= 2")


def _group_pivots(rec: Reconciliation, table: str, group: Column) -> Column:
    """The (pivot_column, pivot_value) pairs of a gold row: one per pivot key of its group, else one of nulls."""
    pivots: dict[str, list[Column]] = {}
    if table in rec.spec.gold_group_tables:
        rules = rec.tables.pivot_rules.select("grupo", F.col("clave_pivote").cast("string")).distinct().orderBy("grupo", "clave_pivote")
        for name, key in rules.collect():
            column = f"{rec.spec.column_prefix}{key}"
            text = (render(F.col(f"`{column}`"), rec.catalog.dtype(table, column)) if rec.catalog.has(table, column)
                    else F.lit(None).cast("string"))
            pivots.setdefault(name, []).append(F.struct(F.lit(column).alias("pivot_column"), text.alias("pivot_value")))
    none = F.lit(None).cast("string")
    pairs = F.array(F.struct(none.alias("pivot_column"), none.alias("pivot_value")))
    for name, found in pivots.items():
        pairs = F.when(group == name, F.array(*found)).otherwise(pairs)
    return pairs


# Reference SQL (DuckDB, tables as views).
DICTIONARY_CONFLICTS_SQL = """
SELECT CASE WHEN regexp_matches(id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(id) AS INTEGER) END AS concept_id,
       nombre_campo AS column_name, count(*) AS rows,
       count(DISTINCT {'t': nombre_tabla, 'k': estado, 's': tabla_origen, 'f': campo_origen}) AS targets
FROM field_dictionary WHERE nombre_base_datos = 'anual_oro'
GROUP BY 1, 2 HAVING count(*) > 1
"""

SILVER_GOLD_LOAD_GAPS_SQL = """
SELECT DISTINCT g.RFC AS entity_id, g.IdentificadorDeclaracion AS declaration_id, g.idEjecucionNPSI AS source_run_id
FROM gold_returns g
WHERE g.idEjecucionNPSI IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM silver_returns s
  WHERE s.rfcDeclarante = g.RFC AND lower(trim(s.id_ejecucion)) = lower(trim(g.idEjecucionNPSI)))
"""

GOLD_WITHOUT_DOCUMENT_SQL = """
WITH f AS (
  SELECT CASE WHEN left(content, 1) = chr(65279) THEN substr(content, 2) ELSE content END AS t FROM filing_files
),
d AS (SELECT t::JSON AS j FROM f WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
c AS (
  SELECT j, json_extract(j, '$.Conceptos[' || ci || ']') AS c
  FROM d, range((CASE WHEN json_type(j, '$.Conceptos') = 'ARRAY' THEN json_array_length(j, '$.Conceptos') ELSE 0 END)::BIGINT) r(ci)
),
p AS (
  SELECT json_extract_string(j, '$.RFC') AS entity_id, TRY_CAST(json_extract_string(j, '$.Ejercicio') AS INTEGER) AS year,
         json_extract_string(json_extract(c, '$.Periodos[' || pi || ']'), '$.IdDeclaracion') AS declaration_id
  FROM c, range((CASE WHEN json_type(c, '$.Periodos') = 'ARRAY' THEN json_array_length(c, '$.Periodos') ELSE 0 END)::BIGINT) r(pi)
),
g AS (
  SELECT RFC AS entity_id, Ejercicio AS year, IdentificadorDeclaracion AS declaration_id, count(*) AS rows
  FROM gold_returns GROUP BY 1, 2, 3
)
SELECT g.entity_id, g.year::INTEGER AS year, g.declaration_id, g.rows FROM g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.entity_id = g.entity_id AND p.year = g.year AND p.declaration_id = g.declaration_id)
"""


def resubmission_changes(rec: Reconciliation) -> DataFrame:
    """Fields that changed between the latest and the previous version of a taxpayer-year.

    Versions are the parseable files of one (entity_id, year), ordered by
    updated_at read as a timestamp (unparseable counts as oldest), then path.
    A field is identified by concept, declaration, key, origin and pivot value;
    its distinct submitted values are compared between the two versions.
    """
    oldest = F.lit("0001-01-01 00:00:00").cast("timestamp")
    docs = rec.parsed.select(
        "path", "entity_id", "year",
        F.coalesce(F.col("updated_at").try_cast("timestamp"), oldest).alias("_ts"),
    )
    ranked = docs.withColumn("_v", F.row_number().over(
        Window.partitionBy("entity_id", "year").orderBy(F.col("_ts").desc(), F.col("path").desc())
    )).where(F.col("_v") <= 2)
    multi = ranked.groupBy("entity_id", "year").agg(F.max("_v").alias("_n")).where(F.col("_n") == 2)
    cond = ranked["entity_id"].eqNullSafe(multi["entity_id"]) & ranked["year"].eqNullSafe(multi["year"])
    versions = ranked.join(multi, cond, "left_semi").select("path", "_v")
    f = rec.fields.join(versions, "path")
    field = ["entity_id", "year", "concept_id", "declaration_id", "key", "origin", "pivot_value"]
    per_field = f.groupBy(*field).agg(
        F.array_sort(F.collect_set(F.when(F.col("_v") == 2, F.coalesce(F.col("value"), F.lit("\u0000null"))))).alias("p"),
        F.array_sort(F.collect_set(F.when(F.col("_v") == 1, F.coalesce(F.col("value"), F.lit("\u0000null"))))).alias("l"),
    )

    def shown(c: str):
        return F.transform(F.col(c), lambda x: F.when(x != F.lit("\u0000null"), x))

    change = (
        F.when(F.size("p") == 0, F.lit("added")).when(F.size("l") == 0, F.lit("removed")).otherwise(F.lit("changed"))
    )
    return per_field.where(F.col("p") != F.col("l")).select(
        *field, shown("p").alias("previous_values"), shown("l").alias("latest_values"), change.alias("change")
    )
