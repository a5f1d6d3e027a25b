"""Two-way reconciliation reports: submitted fields against gold cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.functions.values import utrim, verdict_of_trimmed, verdict_without_nulls
from celltrace.operators.mapping import mapping_kind_label
from celltrace.plans.pipeline import Reconciliation
from celltrace.spec import DEFAULT_SPEC, ERROR, NO_DISPONIBLE, NO_ENCONTRADO, Spec

TWO_WAY_COLUMNS = (
    "doc_no", "file_name", "entity_id", "year", "declaration_id", "concept_id", "key", "origin",
    "pivot_value", "json_path", "gold_path", "json_value", "gold_value", "lookup_state", "state",
    "mapping_kind", "gold_run_id", "source_run_id", "match_count",
)

GOLD_LOOKUP_COLUMNS = (
    "file_name", "declaration_id", "key", "origin", "pivot_value", "gold_path", "row_found",
    "match_count", "gold_value", "gold_run_id", "source_run_id",
)


def json_path(spec: Spec = DEFAULT_SPEC) -> Column:
    return F.concat(F.col("concept_id"), F.lit("."), F.col("key"))


def with_states(lookups: DataFrame, spec: Spec = DEFAULT_SPEC, exact: bool = False) -> DataFrame:
    """Add lookup_state, the verdict on the cells as they are, and state, the final one on rendered text."""
    g, j = F.col("_g"), F.col("_j")
    first = lookups.withColumns({"_g": utrim("gold_value"), "_j": utrim("value")}).withColumn(
        "lookup_state", verdict_of_trimmed(g, j, spec, exact=exact))
    return first.withColumn("state", verdict_without_nulls(g, j, F.col("lookup_state"))).drop("_g", "_j")


def outcomes(rec: Reconciliation) -> DataFrame:
    """Every mapped field with its `state`: the final verdict, NO_ENCONTRADO without a gold row, ERROR for a bad address.

    Reports that count all of these read the lookups once.
    """
    judged = with_states(rec.lookups, rec.spec)
    return judged.withColumn("state", F.when(F.col("error_status").isNotNull(), F.lit(ERROR)).when(~F.col("row_found"), F.lit(NO_ENCONTRADO))
                             .otherwise(F.col("state")))


def verdicts(lookups: DataFrame, spec: Spec = DEFAULT_SPEC, exact: bool = False, documents: int | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Two-way rows for found gold rows: first verdict, then the verdict on rendered text.

    `keep` names further columns of `lookups` for reports that need them.

    Given the number of `documents`, rows are in report order (document number, gold table, JSON path). Document
    numbers have no gaps, so equal ranges of them need no sampling pass, which would look every cell up
    a second time.
    """
    found = lookups.where("row_found").withColumn("json_path", json_path(spec))
    if documents is not None:
        n = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        place = F.floor((F.col("doc_no").cast("long") - 1) * n / max(documents, 1)).cast("int")
        found = found.repartitionById(n, place).sortWithinPartitions("doc_no", "gold_table", "json_path")
    return with_states(found, spec, exact).select(
        "doc_no", "file_name", "entity_id", "year", "declaration_id", "concept_id", "key", "origin",
        "pivot_value", "json_path", "gold_path",
        F.col("value").alias("json_value"),
        F.coalesce(F.col("gold_value"), F.lit("")).alias("gold_value"),
        "lookup_state",
        "state",
        mapping_kind_label("mapping_kind", spec).alias("mapping_kind"),
        F.coalesce(F.col("gold_run_id"), F.lit("")).alias("gold_run_id"),
        F.coalesce(F.col("source_run_id"), F.lit("")).alias("source_run_id"),
        "match_count",
        "gold_table",
        "path",
        *keep,
    )


def ordered(two_way: DataFrame) -> DataFrame:
    """Report order: document number, gold table, JSON path."""
    return two_way.orderBy("doc_no", "gold_table", "json_path").select(*TWO_WAY_COLUMNS)


def reconcile_two_way(rec: Reconciliation, exact: bool = False) -> DataFrame:
    """The two-way report in report order."""
    return verdicts(rec.lookups, rec.spec, exact, documents=rec.numbering.count()).select(*TWO_WAY_COLUMNS)


def missing_in_gold(rec: Reconciliation, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mapped fields with a valid address whose gold row does not exist; `keep` as in `verdicts`."""
    spec = rec.spec
    missing = rec.lookups.where(F.col("error_status").isNull() & ~F.col("row_found"))
    kind = mapping_kind_label("mapping_kind", spec)
    ids = F.when(kind == spec.kind_additional, F.lit("")).otherwise(F.lit(NO_DISPONIBLE))
    return missing.select(
        "doc_no", "file_name", "entity_id", "year", "declaration_id", "concept_id", "key", "origin",
        "pivot_value", json_path(spec).alias("json_path"), "gold_path", F.col("value").alias("json_value"),
        F.lit("").alias("gold_value"), F.lit(NO_ENCONTRADO).alias("lookup_state"),
        F.lit(NO_ENCONTRADO).alias("state"), kind.alias("mapping_kind"), ids.alias("gold_run_id"),
        ids.alias("source_run_id"), F.lit(0).cast("bigint").alias("match_count"), *keep,
    )


def gold_lookup(rec: Reconciliation, pivot: bool) -> DataFrame:
    """Lookup rows of valid addresses, without (`pivot=False`) or with a pivot condition."""
    return rec.valid_lookups(pivot).select(*GOLD_LOOKUP_COLUMNS)
