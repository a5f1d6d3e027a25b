"""Gold cell lookup: every mapped field's gold cell in one aggregated join.

Instead of one query per field, each gold table is projected once to its keys,
its two load ids and `cells`, the rendered text of only the columns the
dictionary references. Each row is emitted once without a pivot and once per
pivot column it fills, then reduced to one row per key with its match count
and one whole, deterministically chosen row (`min` of a struct, so cells never
mix between rows). The address rows left-join that reduced table, so a lookup
never adds or drops rows, and a missing row is told from a null cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.values import render
from celltrace.operators.mapping import GoldCatalog, with_gold_address
from celltrace.operators.small import splittable
from celltrace.spec import DEFAULT_SPEC, Spec

#: A column that tells the rows of a gold table apart. Tables that have it get it back from lookups.
ROW_ID = "_row_id"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _as_types(value: Column, name: Column, types: dict[str, T.DataType], converted: type | tuple[type, ...]) -> Column:
    """Text as the type that `types` gives for `name` would print it, null for other names; only `converted` types change it."""
    same: dict[str | None, list[str]] = {}
    for key, dtype in types.items():
        convert = isinstance(dtype, converted) and not isinstance(dtype, T.StringType)
        same.setdefault(dtype.simpleString() if convert else None, []).append(key)
    out = F.lit(None).cast("string")
    for dtype, keys in same.items():
        out = F.when(name.isin(*keys), value if dtype is None else value.try_cast(dtype).cast("string")).otherwise(out)
    return out


class CellPlan:
    """Which columns of which gold table the lookup reads, and in what order."""

    def __init__(self, catalog: GoldCatalog, cells: dict[str, list[str]], pivots: dict[str, list[str]]):
        self.catalog = catalog
        self.cells = cells      # table -> lower-case referenced columns, in cell order
        self.pivots = pivots    # table -> lower-case pivot columns present in the table

    @classmethod
    def build(cls, gold: dict[str, DataFrame], dictionary: DataFrame, rules: DataFrame,
              spec: Spec = DEFAULT_SPEC) -> "CellPlan":
        """Collect the referenced addresses from the dictionary and rules (metadata only)."""
        catalog = GoldCatalog.of(gold)
        addr = with_gold_address(dictionary, spec).select("gold_table", "gold_column").where(F.col("gold_column").isNotNull()).distinct()
        rows = addr.limit(spec.broadcast_rows + 1).collect()
        if len(rows) > spec.broadcast_rows:
            raise ValueError("dictionary references more cells than the configured bound")
        cells: dict[str, list[str]] = {t: [] for t in gold}
        for r in rows:
            if r.gold_table in gold and catalog.has(r.gold_table, r.gold_column):
                lc = r.gold_column.lower()
                if lc not in cells[r.gold_table]:
                    cells[r.gold_table].append(lc)
        keys = [r[0] for r in rules.select("clave_pivote").distinct().collect()]
        pivots: dict[str, list[str]] = {t: [] for t in gold}
        for t in gold:
            for k in sorted(k for k in keys if k is not None):
                name = f"{spec.column_prefix}{k}".lower()
                if catalog.has(t, name) and name not in pivots[t]:
                    pivots[t].append(name)
        for t in cells:
            cells[t].sort()
        return cls(catalog, cells, pivots)

    def cell_index(self, table: Column, column: Column) -> Column:
        """1-based position of a column in its table's `cells`, null if not referenced."""
        places = [x for t, cols in self.cells.items() for i, c in enumerate(cols, start=1) for x in (F.lit(f"{t}.{c}"), F.lit(i))]
        if not places:
            return F.lit(None).cast("int")
        return F.try_element_at(F.create_map(*places), F.concat(table, F.lit("."), F.lower(column)))

    def year_key(self, table: Column, year: Column, spec: Spec = DEFAULT_SPEC) -> Column:
        """The document year converted to the table's year type, as text."""
        return _as_types(year, table, {t: self.catalog.dtype(t, spec.gold_year) for t in self.cells}, _INTEGRAL)

    def pivot_key(self, table: Column, pivot_column: Column, pivot_value: Column) -> Column:
        """The pivot value converted to its column's type, as text ('' for no pivot)."""
        types = {f"{t}.{c}": self.catalog.dtype(t, c) for t, cols in self.pivots.items() for c in cols}
        typed = _as_types(pivot_value, F.concat(table, F.lit("."), F.lower(pivot_column)), types, T.DataType)
        return F.when(pivot_column.isNull(), F.lit("")).otherwise(typed)


def row_keys(df: DataFrame, table: str, plan: CellPlan, spec: Spec, row: Column) -> DataFrame:
    """`row` of each gold row under every key a lookup can find it by: without a pivot,
    and once per pivot column it fills."""
    cat = plan.catalog

    def text(name: str) -> Column:
        return F.col(f"`{cat.name(table, name)}`").cast("string")

    pivots = [F.named_struct(F.lit("pcol"), F.lit(""), F.lit("pval"), F.lit(""))]
    pivots += [F.named_struct(F.lit("pcol"), F.lit(p), F.lit("pval"), text(p)) for p in plan.pivots[table]]
    return (
        df.select(F.lit(table).alias("k_table"), text(spec.gold_entity).alias("k_entity"), text(spec.gold_year).alias("k_year"),
                  text(spec.gold_declaration).alias("k_decl"), row.alias("row"), F.explode(F.array(*pivots)).alias("pv"))
        .where(F.col("pv.pval").isNotNull())
        .select("k_table", "k_entity", "k_year", "k_decl", F.col("pv.pcol").alias("k_pcol"), F.col("pv.pval").alias("k_pval"), "row")
    )


def gold_cells(gold: dict[str, DataFrame], plan: CellPlan, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row per (table, taxpayer, year, declaration, pivot column, pivot value).

    `match_count` counts the gold rows with that key; `pick` is one whole row.
    """
    parts = []
    cat = plan.catalog
    for t, df in gold.items():
        def opt(name: str) -> Column:
            return (F.col(f"`{cat.name(t, name)}`") if cat.has(t, name) else F.lit(None)).cast("string")

        cells = F.array(*[render(F.col(f"`{cat.name(t, c)}`"), cat.dtype(t, c)) for c in plan.cells[t]])
        row_id = [F.lit(ROW_ID), F.col(ROW_ID)] if ROW_ID in df.columns else []
        parts.append(row_keys(df, t, plan, spec, F.named_struct(
            F.lit("gold_run_id"), opt(spec.gold_run_col), F.lit("source_run_id"), opt(spec.source_run_col),
            F.lit("cells"), cells.cast("array<string>"), *row_id)))
    return reduce(DataFrame.unionByName, parts).groupBy("k_table", "k_entity", "k_year", "k_decl", "k_pcol", "k_pval").agg(
        F.count(F.lit(1)).alias("match_count"), F.min("row").alias("pick")
    )


def address_keys(addresses: DataFrame, plan: CellPlan, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Add the parts of the key that each address is looked up by, as text, and its cell's place."""
    table = F.col("gold_table")
    return addresses.withColumns({
        "_a_table": F.when(F.col("error_status").isNull(), table),
        "_a_year": plan.year_key(table, F.col("year"), spec),
        "_a_pcol": F.when(F.col("pivot_column").isNull(), F.lit("")).otherwise(F.lower(F.col("pivot_column"))),
        "_a_pval": plan.pivot_key(table, F.col("pivot_column"), F.col("pivot_value")),
        "_a_idx": plan.cell_index(table, F.col("gold_column")),
    })


def lookup_gold(addresses: DataFrame, gold: dict[str, DataFrame], plan: CellPlan,
                spec: Spec = DEFAULT_SPEC, cells: DataFrame | None = None) -> DataFrame:
    """Add row_found, match_count, gold_value, gold_run_id, source_run_id.

    `addresses` carries gold addresses and address_status columns. Rows
    with an invalid address get no lookup (row_found false, match_count 0).
    `cells` may be a `gold_cells` table built earlier with the same plan (for
    example once for a whole stream).
    """
    keyed = address_keys(addresses, plan, spec)
    cells = cells if cells is not None else gold_cells(gold, plan, spec)
    cond = (
        (F.col("_a_table") == F.col("k_table"))
        & (F.col("entity_id") == F.col("k_entity"))
        & (F.col("_a_year") == F.col("k_year"))
        & (F.col("declaration_id") == F.col("k_decl"))
        & (F.col("_a_pcol") == F.col("k_pcol"))
        & (F.col("_a_pval") == F.col("k_pval"))
    )
    additional = F.col("mapping_kind") == spec.kind_additional
    joined = keyed.join(splittable(cells, "k_decl"), cond, "left")
    return joined.select(
        *[c for c in addresses.columns],
        F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count"),
        (F.coalesce(F.col("match_count"), F.lit(0)) > 0).alias("row_found"),
        F.try_element_at(F.col("pick.cells"), F.col("_a_idx")).alias("gold_value"),
        F.when(~additional, F.col("pick.gold_run_id")).alias("gold_run_id"),
        F.when(~additional, F.col("pick.source_run_id")).alias("source_run_id"),
        *[F.col(f"pick.{ROW_ID}") for f in cells.schema["pick"].dataType.fieldNames() if f == ROW_ID],
    )
