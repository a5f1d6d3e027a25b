"""Value-level reports: rendered gold cells, cleaned values, verdict truth tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.values import add_verdict, clean_value, render
from celltrace.plans.pipeline import Reconciliation


def render_values(rec: Reconciliation) -> DataFrame:
    """Distinct rendered text of every non-key gold cell, per table and column."""
    spec = rec.spec
    keys = {spec.gold_entity.lower(), spec.gold_year.lower(), spec.gold_declaration.lower()}
    parts = []
    for t in spec.gold_tables:
        df = rec.tables[t]
        cells = [
            F.struct(F.lit(f.name).alias("column_name"), render(F.col(f"`{f.name}`"), f.dataType).alias("rendered"))
            for f in df.schema.fields if f.name.lower() not in keys
        ]
        parts.append(
            df.select(F.lit(t).alias("table_name"), F.explode(F.array(*cells)).alias("c"))
            .select("table_name", "c.column_name", "c.rendered")
            .where(F.col("rendered").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def clean_values(rec: Reconciliation) -> DataFrame:
    """Each distinct submitted value (null included) with its cleaned form."""
    return rec.field_table.select("value").distinct().select("value", clean_value("value", rec.spec).alias("cleaned"))


def compare_pairs(rec: Reconciliation, exact: bool = False) -> DataFrame:
    """Verdict for every distinct (gold text, JSON text) pair of the found lookups."""
    pairs = (
        rec.lookups.where("row_found")
        .select(F.col("gold_value").alias("gold_text"), F.col("value").alias("json_text"))
        .distinct()
    )
    return add_verdict(pairs, "gold_text", "json_text", "verdict", "exact" if exact else "null_aware", rec.spec)
