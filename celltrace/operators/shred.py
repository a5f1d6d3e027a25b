"""Shred parsed documents into the long field table.

One pass per document: concepts and periods are exploded, each period is turned
into an array of *units* (its direct entries, its payment status, each scalar
attribute, each repeating-group element), units meet the pivot rules in a
broadcast join, and one more generator emits one row per field occurrence. The
field kinds are never unioned from separate scans, so each document is parsed
and exploded exactly once for the whole field table. Groups nested inside the items
of other groups are rare: an item's inner groups are set aside as one unit, from
which `deeper_units` takes the next level, as often as there are levels.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.values import utrim
from celltrace.operators.nested import member_map
from celltrace.operators.small import broadcast_small
from celltrace.spec import DEFAULT_SPEC, Spec

ENTRY_TYPE = "array<struct<Clave: string, Valor: string>>"

# Unit kinds.
DIRECT, STATUS, SCALAR, GROUP, ITEM, PAIR = "direct", "status", "scalar", "group", "item", "pair"
#: The inner groups of one item, as JSON text.
INNER = "inner"

_UNIT_FIELDS = ("kind", "group_name", "item_pos", "campos", "key", "value")


def _is_array(v: Column) -> Column:
    """True for arrays. Only the kind counts: elements are read as a type that costs nothing, unlike their schema."""
    return F.try_variant_get(v, "$", "array<boolean>").isNotNull()


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string, boolean>").isNotNull()


def _unit(kind, group_name=None, item_pos=None, campos=None, key=None, value=None) -> Column:
    def lit_or(c, t):
        return c if isinstance(c, Column) else F.lit(c).cast(t)

    return F.struct(
        lit_or(kind, "string").alias("kind"),
        lit_or(group_name, "string").alias("group_name"),
        lit_or(item_pos, "int").alias("item_pos"),
        lit_or(campos, ENTRY_TYPE).alias("campos"),
        lit_or(key, "string").alias("key"),
        lit_or(value, "string").alias("value"),
    )


def _empty_units() -> Column:
    return F.array().cast(f"array<{_unit_type()}>")


def _group_units(members: Column, prefix: Column | None = None) -> Column:
    """Units of the repeating groups among an object's members.

    A group is a member other than Campos whose value is an array holding at
    least one object. Each element is an item when it has a Campos array, a
    pair when it has Clave, and is ignored otherwise. Groups inside an item are
    named by their dotted path and come as one INNER unit. Each element is
    converted to a member map once and bound as a lambda variable, so no
    variant is decoded twice.
    """
    def is_group(m: Column) -> Column:
        return (m["key"] != "Campos") & _is_array(m["value"])

    bound = F.transform(F.filter(members, is_group), lambda m: F.struct(
        (m["key"] if prefix is None else F.concat(prefix, F.lit("."), m["key"])).alias("name"),
        F.transform(F.try_variant_get(m["value"], "$", "array<variant>"), member_map).alias("objs"),
    ))

    def per_group(g: Column) -> Column:
        name = g["name"]

        def per_elem(em: Column, i: Column) -> Column:
            campos = F.try_variant_get(F.try_element_at(em, F.lit("Campos")), "$", ENTRY_TYPE)
            # The entries are read once, for the unit itself: expressions in lambdas are worked out wherever they stand.
            kind = F.when(_is_array(F.try_element_at(em, F.lit("Campos"))), F.lit(ITEM)).when(
                F.coalesce(F.map_contains_key(em, F.lit("Clave")), F.lit(False)), F.lit(PAIR)
            )
            return _unit(
                kind, name, i.cast("int"), campos,
                F.try_variant_get(F.try_element_at(em, F.lit("Clave")), "$", "string"),
                F.try_variant_get(F.try_element_at(em, F.lit("Valor")), "$", "string"),
            )

        def inner(em: Column, i: Column) -> Column:
            groups = F.filter(F.map_entries(em), is_group)
            return F.when(F.map_contains_key(em, F.lit("Campos")) & (F.size(groups) > 0),
                          _unit(INNER, name, i.cast("int"), value=F.to_json(F.map_from_entries(groups))))

        units = F.concat(
            F.array(_unit(F.lit(GROUP), name)),
            F.filter(F.transform(g["objs"], per_elem), lambda u: u["kind"].isNotNull()),
            F.filter(F.transform(g["objs"], inner), lambda u: u.isNotNull()),
        )
        return F.when(F.exists(g["objs"], lambda em: em.isNotNull()), units).otherwise(_empty_units())

    return F.flatten(F.transform(bound, per_group))


def _unit_type() -> str:
    return (
        "struct<kind: string, group_name: string, item_pos: int, "
        f"campos: {ENTRY_TYPE}, key: string, value: string>"
    )


def explode_periods(docs: DataFrame, outer: bool = False) -> DataFrame:
    """One row per document, concept and period, repeated periods kept.

    `docs` is `sources.documents.parsed_documents` output. Positions are 0-based.
    The `period` column keeps the period's members for later steps. With
    `outer`, a document or concept without periods keeps one row of nulls.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    concepts = docs.select(
        "path", "file_name", "entity_id", "year", "updated_at",
        explode("concept_list").alias("concept_pos", "concept"),
    )
    periods = concepts.select(
        "path", "file_name", "entity_id", "year", "updated_at", "concept_pos",
        F.col("concept.Id").alias("concept_id"),
        F.col("concept.Descripcion").alias("description"),
        explode("concept.Periodos").alias("period_pos", "period"),
    )
    return periods.select(
        "path", "file_name", "entity_id", "year", "updated_at",
        F.col("concept_pos").cast("int").alias("concept_pos"),
        "concept_id", "description",
        F.col("period_pos").cast("int").alias("period_pos"),
        F.try_variant_get(F.try_element_at("period", F.lit("IdDeclaracion")), "$", "string").alias("declaration_id"),
        F.try_variant_get(F.try_element_at("period", F.lit("IdEstatusPago")), "$", "string").alias("payment_status"),
        "period",
    )


def period_units(periods: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row per unit of each period (see module doc)."""
    members = F.map_entries("period")
    direct = F.array(_unit(DIRECT, campos=F.try_variant_get(F.try_element_at("period", F.lit("Campos")), "$", ENTRY_TYPE)))
    status = F.when(
        F.col("payment_status").isNotNull(),
        F.array(_unit(STATUS, key=F.lit(spec.status_key), value=F.col("payment_status"))),
    ).otherwise(F.array().cast(f"array<{_unit_type()}>"))

    def keep_scalar(m: Column) -> Column:
        skipped = m["key"].rlike("(?i)" + "|".join(map(re.escape, spec.skipped_fragments)))
        return (
            ~_is_array(m["value"])
            & ~_is_object(m["value"])
            & ~F.coalesce(F.is_variant_null(m["value"]), F.lit(True))
            & ~skipped
        )

    scalars = F.transform(
        F.filter(members, keep_scalar),
        lambda m: _unit(SCALAR, key=m["key"], value=F.try_variant_get(m["value"], "$", "string")),
    )
    groups = _group_units(members)
    units = F.concat(direct, status, F.coalesce(scalars, F.array().cast(f"array<{_unit_type()}>")),
                     F.coalesce(groups, F.array().cast(f"array<{_unit_type()}>")))
    return _unit_rows(periods, units)


def _unit_rows(df: DataFrame, units: Column) -> DataFrame:
    return df.select(*PERIOD_COLUMNS, F.explode(units).alias("u")).select(
        *PERIOD_COLUMNS, *[F.col(f"u.{f}").alias(f"u_{f}") for f in _UNIT_FIELDS])


def pivot_rule_table(rules: DataFrame) -> DataFrame:
    """Pivot rules as `(rule_concept int, rule_group, rule_pivot_key)`, one per pair."""
    return rules.select(
        F.col("id_concepto").cast("int").alias("rule_concept"),
        F.col("grupo").alias("rule_group"),
        F.col("clave_pivote").cast("string").alias("rule_pivot_key"),
    ).dropDuplicates(["rule_concept", "rule_group"])


def concept_as_int(c) -> Column:
    """Concept id read as an integer ('0233' and '233' give 233), null if not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), utrim(c).try_cast(T.IntegerType()))


def units_with_pivots(units: DataFrame, rules: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Attach each group unit's pivot key (rule of its own concept) and item pivot value."""
    rule_tab = broadcast_small(pivot_rule_table(rules), spec.broadcast_rows)
    joined = units.join(
        rule_tab,
        (concept_as_int(F.col("concept_id")) == F.col("rule_concept"))
        & (F.col("u_group_name") == F.col("rule_group")),
        "left",
    )
    pk = F.col("rule_pivot_key")
    first_match = F.get(F.filter("u_campos", lambda c: utrim(c["Clave"]) == utrim(pk)), 0)["Valor"]
    return (
        joined.withColumn("pivot_value", F.when((F.col("u_kind") == ITEM) & pk.isNotNull(), first_match))
        .drop("rule_concept", "rule_group")
        .withColumnRenamed("rule_pivot_key", "pivot_key")
    )


PERIOD_COLUMNS = (
    "path", "file_name", "entity_id", "year", "updated_at", "concept_pos", "concept_id", "description",
    "period_pos", "declaration_id", "payment_status",
)
OCCURRENCE_COLUMNS = (
    *PERIOD_COLUMNS[:-1], "kind", "group_name", "item_pos", "entry_pos", "key", "value", "origin", "pivot_key",
    "pivot_value",
)
#: What identifies a declaration; its operation numbers apply to all of its fields.
DECLARATION = ("entity_id", "year", "declaration_id")


def unit_table(units: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row per unit, with its entries as an array of (entry_pos, key, value)."""
    kind = F.col("u_kind")
    entries = (
        F.when(kind.isin(DIRECT, ITEM),
               F.transform("u_campos", lambda c, j: F.struct(j.cast("int").alias("entry_pos"),
                                                            c["Clave"].alias("key"), c["Valor"].alias("value"))))
        .when(kind.isin(STATUS, SCALAR, PAIR, INNER),
              F.array(F.struct(F.lit(None).cast("int").alias("entry_pos"), F.col("u_key").alias("key"),
                               F.col("u_value").alias("value"))))
    )
    origin = (
        F.when(kind == DIRECT, F.lit(spec.origin_direct))
        .when(kind == STATUS, F.lit(spec.origin_status))
        .when(kind == SCALAR, F.lit(spec.origin_scalar))
        .otherwise(F.col("u_group_name"))
    )
    return units.select(
        *PERIOD_COLUMNS,
        kind.alias("kind"),
        F.col("u_group_name").alias("group_name"),
        F.col("u_item_pos").alias("item_pos"),
        origin.alias("origin"),
        F.when(kind.isin(ITEM, PAIR, GROUP), F.col("pivot_key")).alias("pivot_key"),
        F.when(kind == ITEM, F.col("pivot_value")).alias("pivot_value"),
        entries.alias("entries"),
    )


def shred_documents(docs: DataFrame, rules: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Every parsed document in one pass: a row per unit, and per document or concept
    without periods, so all shredded views (periods, units, fields, numbering) can be
    read from this one table. Entries stay nested until a view needs a row for each."""
    periods = explode_periods(docs, outer=True)
    return unit_table(units_with_pivots(period_units(periods, spec), rules, spec), spec)


def inner_groups(units: DataFrame) -> DataFrame:
    """The units that hold groups of the next level."""
    return units.where(F.col("kind") == INNER)


def deeper_units(units: DataFrame, rules: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Units of the groups one level below those of `units`, in the same columns."""
    members = F.map_entries(member_map(F.try_parse_json(F.get("entries", 0)["value"])))
    found = _unit_rows(inner_groups(units), _group_units(members, F.col("group_name")))
    return unit_table(units_with_pivots(found, rules, spec), spec)


def _field_rows(units: DataFrame) -> DataFrame:
    """One row per entry with a key; the other columns of `units` are repeated."""
    entries = F.filter("entries", lambda e: e["key"].isNotNull())
    return units.where(F.col("kind") != GROUP).select(*[c for c in units.columns if c != "entries"], F.inline(entries))


def field_occurrences(units: DataFrame) -> DataFrame:
    """One row per field occurrence (entries with a null key are dropped)."""
    return _field_rows(units).select(*OCCURRENCE_COLUMNS)


def shredded_periods(units: DataFrame) -> DataFrame:
    """One row per period (every period has exactly one direct unit)."""
    return units.where((F.col("kind") == DIRECT) & F.col("period_pos").isNotNull()).select(*PERIOD_COLUMNS)


def operation_numbers(units: DataFrame, spec: Spec = DEFAULT_SPEC, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct `(*within, entity_id, year, declaration_id, operation_no)` from direct key 24006."""
    numbers = F.filter("entries", lambda e: e["key"] == spec.operation_key)
    return (
        units.where(F.col("kind") == DIRECT)
        .select(*within, *DECLARATION, F.explode(F.transform(numbers, lambda e: e["value"])).alias("operation_no"))
        .distinct()
    )


def propagate_operation_no(periods: DataFrame, units: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Operation numbers per declaration; declarations without one get a null row."""
    ops = operation_numbers(units, spec)
    decls = periods.select(*DECLARATION).distinct()
    missing = decls.join(ops, _null_safe(decls, ops, DECLARATION), "left_anti").withColumn(
        "operation_no", F.lit(None).cast("string")
    )
    return ops.unionByName(missing)


def _null_safe(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


FIELD_TABLE_COLUMNS = (
    "doc_no", "file_name", "entity_id", "year", "updated_at", "concept_id", "description",
    "declaration_id", "operation_no", "key", "target_column", "value", "origin", "pivot_key", "pivot_value",
)


def target_column(key: Column, spec: Spec = DEFAULT_SPEC) -> Column:
    return F.when(key == spec.status_key, key).otherwise(F.concat(F.lit(spec.column_prefix), key))


def pivot_column(spec: Spec = DEFAULT_SPEC) -> Column:
    """The gold column that must hold an item's pivot value, null without a pivot."""
    filled = (utrim("pivot_key") != "") & (utrim("pivot_value") != "")
    return F.when(filled, F.concat(F.lit(spec.column_prefix), F.col("pivot_key")))


def field_table(units: DataFrame, numbering: DataFrame, spec: Spec = DEFAULT_SPEC,
                keep_positions: bool = False, within: tuple[str, ...] = (), operations: DataFrame | None = None) -> DataFrame:
    """The long field table: occurrences with doc_no, target column and operation number (see `numbered_units`, `unit_fields`)."""
    return unit_fields(numbered_units(units, numbering, spec, within, operations), spec, keep_positions, within)


def numbered_units(units: DataFrame, numbering: DataFrame, spec: Spec = DEFAULT_SPEC, within: tuple[str, ...] = (),
                   operations: DataFrame | None = None) -> DataFrame:
    """Units with what all of their fields share: document number, operation number and pivot column.

    Each unit is repeated once per distinct operation number of its declaration (null when there is
    none). `within` names leading columns, such as a run id, that documents and operation numbers are kept
    apart by. `operations` replaces the operation numbers of these documents by those of a larger set.
    """
    keys = [*within, *DECLARATION]
    ops = operations if operations is not None else operation_numbers(units, spec, within)
    ops = ops.withColumnsRenamed({k: f"op_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond &= F.col(k).eqNullSafe(F.col(f"op_{k}"))
    with_ops = units.join(ops, cond, "left").drop(*[f"op_{k}" for k in keys])
    # Grouped by its key, the numbering is known to add no rows, and reports without document numbers skip this join.
    numbers = numbering.groupBy(*within, "path").agg(F.min("doc_no").alias("doc_no"))
    return with_ops.join(numbers, [*within, "path"], "left").withColumn("pivot_column", pivot_column(spec))


def unit_fields(units: DataFrame, spec: Spec = DEFAULT_SPEC, keep_positions: bool = False, within: tuple[str, ...] = (),
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The field table of `numbered_units`, and the further columns `keep` of the units.

    `keep_positions` keeps `path`, the pivot column and the concept, period, item and entry positions for reports that need them.
    """
    extra = ["path", "pivot_column", "concept_pos", "period_pos", "kind", "group_name", "item_pos", "entry_pos"] if keep_positions else []
    out = _field_rows(units).withColumn("target_column", target_column(F.col("key"), spec))
    return out.select(*within, *FIELD_TABLE_COLUMNS, *extra, *keep)


def unprocessed_documents(files: DataFrame, fields: DataFrame, numbering: DataFrame,
                          heads: DataFrame) -> DataFrame:
    """Files that contribute no field row, with state NO_PROCESADO.

    `heads` gives one `(path, entity_id)` per parsed document.
    """
    with_fields = fields.select("path").distinct()
    rest = files.select("path").join(with_fields, "path", "left_anti")
    heads = heads.select("path", "entity_id")
    out = rest.join(numbering, "path", "left").join(heads, "path", "left")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    return out.select(
        "path",
        "doc_no",
        name.alias("file_name"),
        "entity_id",
        F.lit("NO_PROCESADO").alias("state"),
        F.lit("SIN_CAMPOS_CLAVE").alias("reason"),
        F.format_string(
            'JSON "%s" (RFC: %s) was not processed: it has no key fields to validate.',
            name, F.coalesce(F.col("entity_id"), F.lit("")),
        ).alias("message"),
    )
