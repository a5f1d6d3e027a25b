"""Gold tables seen from their own side: amounts per year, and cells that no document explains.

A reconciliation starts from submitted fields, so it never meets gold rows that were
loaded twice, or cells that nobody submitted. These reports start from the gold rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.values import as_double, render
from celltrace.operators.lookup import address_keys, row_keys
from celltrace.plans.pipeline import Reconciliation
from celltrace.plans.shredding import latest_versions

#: Columns of gold rows that describe the row and hold no submitted value.
ROW_COLUMNS = ("grupo", "fecha_carga")


def value_columns(rec: Reconciliation, table: str) -> list[T.StructField]:
    spec = rec.spec
    described = {c.lower() for c in (spec.gold_entity, spec.gold_year, spec.gold_declaration, spec.gold_run_col,
                                     spec.source_run_col, *ROW_COLUMNS)}
    return [f for f in rec.gold[table].schema.fields if f.name.lower() not in described]


def control_totals(rec: Reconciliation) -> DataFrame:
    """Count and sum of submitted and of gold numbers per gold column and year.

    Only the latest version of each document counts, and a field counts once however
    often its period is repeated. Gold rows all count, so a double load shows.
    """
    latest = latest_versions(rec)
    paths, parts = {}, []
    for table, df in rec.gold.items():
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegralType, T.DecimalType))
                   and f.name.lower() != rec.spec.gold_year.lower()]
        if not numeric:
            continue
        path = {c: f"{rec.spec.database}.{table}.{c}" for c in numeric}
        paths |= {p.lower(): p for p in path.values()}
        totals = df.groupBy(F.col(rec.spec.gold_year).try_cast("int").alias("year")).agg(*(
            F.struct(F.lit(path[c]).alias("gold_path"), F.count(f"`{c}`").alias("n"),
                     F.sum(F.col(f"`{c}`").cast("double")).alias("total")).alias(f"_{i}") for i, c in enumerate(numeric)))
        parts.append(totals.select("year", F.inline(F.array(*(f"_{i}" for i in range(len(numeric)))))).select(
            "gold_path", "year", F.lit(0).cast("long").alias("submitted_values"), F.lit(0.0).alias("submitted_total"),
            F.col("n").alias("gold_values"), F.coalesce("total", F.lit(0.0)).alias("gold_total")))
    spelled = F.create_map(*(F.lit(x) for pair in paths.items() for x in pair))
    submitted = (latest.addresses.where(F.col("error_status").isNull())
                 .withColumn("gold_path", F.try_element_at(spelled, F.lower("gold_path")))
                 .where(F.col("gold_path").isNotNull())
                 .select("entity_id", "year", "declaration_id", "concept_id", "key", "origin", "pivot_value", "value", "gold_path")
                 .distinct().withColumn("number", as_double("value")).where(F.col("number").isNotNull()))
    parts.append(submitted.select("gold_path", F.col("year").try_cast("int").alias("year"), F.lit(1).cast("long"), "number",
                                  F.lit(0).cast("long"), F.lit(0.0)))
    sums = ["submitted_values", "submitted_total", "gold_values", "gold_total"]
    return (reduce(DataFrame.union, parts).groupBy("gold_path", "year").agg(*(F.sum(c).alias(c) for c in sums))
            .where((F.col("submitted_values") > 0) | (F.col("gold_values") > 0)))


def gold_cells_without_field(rec: Reconciliation) -> DataFrame:
    """Filled gold cells that no submitted field looks up, and whether their declaration was submitted at all.

    Equal gold rows are accounted for alike, so they are joined as one and repeated at the end.
    """
    plan, spec = rec.cell_plan, rec.spec
    keys = ["k_table", "k_entity", "k_year", "k_decl", "k_pcol", "k_pval"]
    looked_up = address_keys(rec.addresses.where(F.col("error_status").isNull()), plan, spec).select(
        F.col("_a_table").alias("k_table"), F.col("entity_id").alias("k_entity"), F.col("_a_year").alias("k_year"),
        F.col("declaration_id").alias("k_decl"), F.col("_a_pcol").alias("k_pcol"), F.col("_a_pval").alias("k_pval"),
        F.lower("gold_column").alias("column"))
    # A declaration that was submitted accounts for a column without name.
    present = rec.periods.select("entity_id", "year", "declaration_id").distinct().select(
        F.explode(F.array(*map(F.lit, rec.gold))).alias("k_table"), "*").select(
        "k_table", "entity_id", plan.year_key(F.col("k_table"), F.col("year"), spec), "declaration_id", F.lit(""), F.lit(""), F.lit(""))
    accounted = looked_up.union(present).groupBy(*keys).agg(F.collect_set("column").alias("columns"))

    def cell(table: str, f: T.StructField) -> Column:
        return F.named_struct(F.lit("gold_path"), F.lit(f"{spec.database}.{table}.{f.name}"), F.lit("column"), F.lit(f.name.lower()),
                              F.lit("gold_value"), render(F.col(f"`{f.name}`"), f.dataType))

    rows = []
    for table, df in rec.gold.items():
        group = F.col("grupo") if "grupo" in (c.lower() for c in df.columns) else F.lit(None)
        cells = F.filter(F.array(*(cell(table, f) for f in value_columns(rec, table))), lambda c: c["gold_value"].isNotNull())
        rows.append(row_keys(df, table, plan, spec, F.named_struct(
            F.lit("grupo"), group.cast("string"), F.lit("cells"), cells)))
    whole = (reduce(DataFrame.union, rows).join(accounted, keys, "left")
             .groupBy("k_table", "k_entity", "k_year", "k_decl", "row")
             .agg(F.count_if(F.col("k_pcol") == "").alias("copies"), F.flatten(F.collect_set("columns")).alias("columns")))
    cells = whole.select(
        F.col("k_entity").alias("entity_id"), F.col("k_decl").alias("declaration_id"), F.col("k_year").alias("year"), "row.grupo",
        F.array_contains("columns", "").alias("submitted"), "copies",
        F.inline(F.filter("row.cells", lambda c: ~F.array_contains("columns", c["column"]))))
    return cells.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "gold_path", "entity_id", "year", "declaration_id", "grupo", "gold_value", "submitted")
