"""Gold columns that probably hold submitted keys which the dictionary does not map.

A key and a column belong together if they hold the same value in the same declaration,
again and again. Gold cells are indexed by declaration and value, so a key only meets the
columns that share a value with it, never all columns of its declaration. Both sides grow with
the documents, so they are joined by merging: their files are small enough to look fit for a
broadcast, but hold many times their size in rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions.values import clean_value, number_key, render
from celltrace.operators.mapping import join_dictionary
from celltrace.operators.shred import concept_as_int, target_column
from celltrace.operators.small import broadcast_small
from celltrace.plans.gold_audit import value_columns
from celltrace.plans.pipeline import Reconciliation
from celltrace.session import SavedTables

#: A declaration as gold tables of one kind identify it; `kind` is the type of their year column.
_DECLARATION = ["kind", "entity", "year", "declaration"]
_KEY = ["concept_id", "target_column"]


def comparable(c: Column, rec: Reconciliation) -> Column:
    """A text that equal values share: numbers by value, other text as it is; null for every spelling of no value."""
    cleaned = clean_value(c, rec.spec)
    return F.when(cleaned != "NULL", F.coalesce(number_key(cleaned), F.concat(F.lit("="), cleaned)))


def unmapped_keys(rec: Reconciliation) -> DataFrame:
    """Every (concept_id, target_column) that was submitted and that no dictionary row maps to a gold table."""
    submitted = rec.occurrences.select("concept_id", target_column(F.col("key"), rec.spec).alias("target_column")).distinct()
    joined = join_dictionary(submitted, rec.dictionary, rec.spec)
    mapped = F.max(F.col("_d_table_name").isNotNull())
    return joined.groupBy(concept_as_int("concept_id").alias("concept_id"), "target_column").agg(mapped.alias("m")).where("not m").drop("m")


def _submitted_values(rec: Reconciliation) -> DataFrame:
    """Distinct values of unmapped keys per declaration, once per kind of gold table."""
    keys = broadcast_small(unmapped_keys(rec).toDF("_concept", "_target"), rec.spec.broadcast_rows)
    tables = {rec.catalog.dtype(t, rec.spec.gold_year).simpleString(): t for t in rec.gold}
    years = F.array(*(F.struct(F.lit(kind).alias("kind"), rec.cell_plan.year_key(F.lit(t), F.col("year"), rec.spec).alias("year"))
                      for kind, t in tables.items()))
    fields = rec.occurrences.select(
        F.inline(years), F.col("entity_id").alias("entity"), F.col("declaration_id").alias("declaration"),
        concept_as_int("concept_id").alias("concept_id"), target_column(F.col("key"), rec.spec).alias("target_column"),
        comparable(F.col("value"), rec).alias("value"))
    known = F.col("concept_id").eqNullSafe(F.col("_concept")) & (F.col("target_column") == F.col("_target"))
    return fields.where("value is not null").join(keys, known, "left_semi").distinct()


def _gold_rows(rec: Reconciliation, paths: list[str]) -> DataFrame:
    """Every gold row as its declaration and an array of its filled cells (column, text), the column as its place in `paths`."""
    rows = []
    for table, df in rec.gold.items():
        cells = [F.struct(F.lit(paths.index(f"{rec.spec.database}.{table}.{f.name}")).alias("column"),
                          render(F.col(f"`{f.name}`"), f.dataType).alias("text")) for f in value_columns(rec, table)]
        rows.append(df.select(
            F.lit(rec.catalog.dtype(table, rec.spec.gold_year).simpleString()).alias("kind"), F.col(rec.spec.gold_entity).alias("entity"),
            F.col(rec.spec.gold_year).cast("string").alias("year"), F.col(rec.spec.gold_declaration).alias("declaration"),
            F.filter(F.array(*cells), lambda c: clean_value(c["text"], rec.spec) != "NULL").alias("cells")))
    return reduce(DataFrame.unionAll, rows)


def suggest_mappings(rec: Reconciliation) -> DataFrame:
    """(concept_id, target_column, gold_path, compared, agreeing, rank) for unmapped keys and columns that agree at least once.

    `compared` counts the declarations in which both have a value, `agreeing` those in which any value of the key is in the
    column. The best suggestion of a key has rank 1.
    """
    paths = [f"{rec.spec.database}.{t}.{f.name}" for t in rec.gold for f in value_columns(rec, t)]
    saved = SavedTables(rec.tables.spark)
    submitted = saved.save(_submitted_values(rec), "submitted")
    gold = _gold_rows(rec, paths)
    index = gold.select(*_DECLARATION, F.inline("cells")).select(*_DECLARATION, "column", comparable(F.col("text"), rec).alias("value")).distinct()
    agreeing = (submitted.join(index.hint("merge"), [*_DECLARATION, "value"]).select(*_DECLARATION, *_KEY, "column").distinct()
                .groupBy(*_KEY, "column").agg(F.count(F.lit(1)).alias("agreeing")))
    agreeing = saved.save(agreeing, "agreeing")  # keys times columns at most, whatever the number of declarations

    # Columns that a declaration fills, and of those the ones that the key agrees with anywhere.
    filled = gold.groupBy(*_DECLARATION).agg(F.array_distinct(F.flatten(F.collect_set(
        F.transform("cells", lambda c: c["column"])))).alias("filled"))
    wanted = broadcast_small(agreeing.groupBy(*_KEY).agg(F.collect_list("column").alias("wanted")).toDF("_concept", "_target", "wanted"),
                             rec.spec.broadcast_rows)
    present = submitted.select(*_DECLARATION, *_KEY).distinct().join(
        wanted, F.col("concept_id").eqNullSafe(F.col("_concept")) & (F.col("target_column") == F.col("_target")))
    compared = (present.join(filled.hint("merge"), _DECLARATION).select(*_KEY, F.explode(F.array_intersect("wanted", "filled")).alias("column"))
                .groupBy(*_KEY, "column").agg(F.count(F.lit(1)).alias("compared")))

    a, b = agreeing.alias("a"), compared.alias("b")
    both = a.join(b, F.col("a.concept_id").eqNullSafe(F.col("b.concept_id")) & (F.col("a.target_column") == F.col("b.target_column"))
                  & (F.col("a.column") == F.col("b.column")))
    named = both.select("a.concept_id", "a.target_column", F.get(F.array(*map(F.lit, paths)), F.col("a.column")).alias("gold_path"),
                        "compared", "agreeing")
    best = Window.partitionBy(*_KEY).orderBy(F.desc("agreeing"), "compared", "gold_path")
    return named.withColumn("rank", F.row_number().over(best))
