"""The shared plan of a reconciliation: documents to fields to gold lookups.

`Reconciliation` names every intermediate DataFrame once, lazily, so the
reports of one run (two-way verdicts, missing rows, bad addresses, unmapped
fields, unprocessed files) are all views of one logical plan. Nothing is
collected: only dictionary-sized metadata (referenced columns, pivot columns)
reaches the driver to shape the plan.
"""

from __future__ import annotations

from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.operators import shred
from celltrace.operators.lookup import CellPlan, gold_cells, lookup_gold
from celltrace.operators.mapping import (
    GoldCatalog,
    address_status,
    join_dictionary,
    lookup_errors,
    map_fields,
    unmapped_fields,
)
from celltrace.operators.numbering import number_by
from celltrace.operators.small import rows_of
from celltrace.sources.dictionary import scan_dictionary
from celltrace.sources.documents import NoDocumentsError, parsed_documents, spread
from celltrace.sources.tables import Tables
from celltrace.session import SavedTables
from celltrace.spec import DEFAULT_SPEC, Spec


class GoldIndex:
    """The reduced gold cell table and its plan, built once and shared by many runs.

    A stream reconciles many small batches against the same gold tables; the
    gold reduction is written once (when a checkpoint folder is configured)
    instead of being recomputed for every batch.
    """

    def __init__(self, tables: Tables, spec: Spec = DEFAULT_SPEC, database: str | None = None):
        gold = {t: tables[t] for t in spec.gold_tables}
        dictionary = scan_dictionary(tables.field_dictionary, database or spec.database, spec)
        self.plan = CellPlan.build(gold, dictionary, tables.pivot_rules, spec)
        self.cells = SavedTables(tables.spark).save(gold_cells(gold, self.plan, spec), "gold_cells")


class Reconciliation:
    """All stages of a reconciliation over a set of landed files.

    `files` defaults to the whole landing table; jobs for one run pass the
    run's files. `gold_index` reuses a gold cell reduction built once (see GoldIndex).
    `operations` gives the declarations' operation numbers if other files have some too.
    """

    def __init__(self, tables: Tables, files: DataFrame | None = None, spec: Spec = DEFAULT_SPEC,
                 database: str | None = None, gold_index: "GoldIndex | None" = None,
                 operations: DataFrame | None = None):
        self.tables = tables
        self.spec = spec
        self.database = database or spec.database
        self.every_file = files is None
        self.files = spread(tables.filing_files if files is None else files)
        self.gold_index = gold_index
        self.operations = operations

    # documents ------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return parsed_documents(self.files)

    def require_documents(self) -> None:
        if self.parsed.isEmpty():
            raise NoDocumentsError("no landed file parses as a document")

    @cached_property
    def units(self) -> DataFrame:
        """All documents shredded in one pass and written once, with entries still nested.

        Only documents with groups inside groups take another pass for each further level.
        """
        saved, rules = SavedTables(self.files.sparkSession), self.tables.pivot_rules
        level = table = saved.save(shred.shred_documents(self.parsed, rules, self.spec), "shredded")
        for depth in count(2):
            if shred.inner_groups(level).isEmpty():
                return table
            level = saved.save(shred.deeper_units(level, rules, self.spec), f"shredded-{depth}")
            table = table.unionByName(level)

    @cached_property
    def numbering(self) -> DataFrame:
        return number_by(self.units.select("path").distinct(), "path", "doc_no")

    @cached_property
    def periods(self) -> DataFrame:
        return shred.shredded_periods(self.units)

    @cached_property
    def occurrences(self) -> DataFrame:
        return shred.field_occurrences(self.units)

    @cached_property
    def numbered_units(self) -> DataFrame:
        return shred.numbered_units(self.units, self.numbering, self.spec, operations=self.operations)

    @cached_property
    def fields(self) -> DataFrame:
        """Field table with positions kept (see shred.field_table)."""
        return shred.unit_fields(self.numbered_units, self.spec, keep_positions=True)

    @cached_property
    def field_table(self) -> DataFrame:
        return self.fields.select(*shred.FIELD_TABLE_COLUMNS)

    @cached_property
    def taxpayers(self) -> DataFrame | None:
        """The taxpayers of the files given; None for the whole landing table, or if they are too many to broadcast."""
        if self.every_file:
            return None
        found = self.units.select("entity_id").distinct()
        return found if found.limit(self.spec.run_taxpayers + 1).count() <= self.spec.run_taxpayers else None

    def of_taxpayers(self, tables: dict[str, DataFrame], column: str) -> dict[str, DataFrame]:
        """`tables` without the rows of other taxpayers, so that a lookup for a few files reduces only what they can find."""
        if self.taxpayers is None:
            return tables
        return {t: rows_of(df, column, self.taxpayers) for t, df in tables.items()}

    # dictionary -----------------------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        return scan_dictionary(self.tables.field_dictionary, self.database, self.spec)

    @cached_property
    def joined(self) -> DataFrame:
        return join_dictionary(self.fields, self.dictionary, self.spec)

    @cached_property
    def mapped(self) -> DataFrame:
        """map_fields rows with their gold addresses, and path and updated_at for reports."""
        return map_fields(self.joined, keep=("path", "updated_at", "pivot_column"))

    @cached_property
    def unmapped(self) -> DataFrame:
        return unmapped_fields(self.joined)

    # gold -----------------------------------------------------------------
    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        return {t: self.tables[t] for t in self.spec.gold_tables}

    @cached_property
    def catalog(self) -> GoldCatalog:
        return GoldCatalog.of(self.gold)

    @cached_property
    def cell_plan(self) -> CellPlan:
        if self.gold_index is not None:
            return self.gold_index.plan
        return CellPlan.build(self.gold, self.dictionary, self.tables.pivot_rules, self.spec)

    @cached_property
    def addresses(self) -> DataFrame:
        return address_status(self.mapped, self.catalog)

    @cached_property
    def lookups(self) -> DataFrame:
        """Every mapped field with its gold lookup result (invalid addresses not looked up)."""
        return self._looked_up(self.addresses)

    def _looked_up(self, addresses: DataFrame) -> DataFrame:
        if self.gold_index is not None:
            return lookup_gold(addresses, self.gold, self.cell_plan, self.spec, self.gold_index.cells)
        return lookup_gold(addresses, self.of_taxpayers(self.gold, self.spec.gold_entity), self.cell_plan, self.spec)

    def lookups_of(self, units: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """`lookups` of the fields of `units`: `numbered_units` with the further columns `keep`, which the fields get too."""
        fields = shred.unit_fields(units, self.spec, keep_positions=True, keep=keep)
        mapped = map_fields(join_dictionary(fields, self.dictionary, self.spec), keep=("path", "updated_at", "pivot_column", *keep))
        return self._looked_up(address_status(mapped, self.catalog))

    def save_lookups(self) -> None:
        """Write the lookups once, for jobs that read them for several reports."""
        self.lookups = SavedTables(self.tables.spark).save(self.lookups, "lookups")

    @cached_property
    def errors(self) -> DataFrame:
        return lookup_errors(self.addresses)

    def valid_lookups(self, pivot: bool | None = None) -> DataFrame:
        out = self.lookups.where(F.col("error_status").isNull())
        if pivot is True:
            out = out.where(F.col("pivot_column").isNotNull())
        elif pivot is False:
            out = out.where(F.col("pivot_column").isNull())
        return out
