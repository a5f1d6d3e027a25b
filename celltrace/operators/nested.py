"""Nested silver payloads: parse, flatten, rename, numbered items and leaves.

Payload columns hold JSON text (or nested values). They are parsed once per
row into VARIANT values; leaves are read through member maps inside
higher-order functions, so the work stays in the JVM and is split across
tasks like any projection. Where a typed schema is wanted, it is inferred by
one distributed aggregate (`schema_of_variant_agg`) over all rows, not by a
sample, so rare members are not lost.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.json_text import numbers_as_written, standard_json
from celltrace.spec import DEFAULT_SPEC, Spec

LEAF_TYPE = "array<struct<name: string, value: string>>"


def as_variant(df: DataFrame, column: str, typed: bool = False) -> Column:
    """The column as a VARIANT: JSON text is parsed, nested values converted.

    Numbers in JSON text become strings as written (`7000.0` stays `7000.0`), or with
    `typed` numbers.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return F.try_parse_json((standard_json if typed else numbers_as_written)(F.col(column)))
    if isinstance(dtype, T.VariantType):
        return F.col(column)
    return F.try_parse_json(F.to_json(F.col(column)))


def member_map(v: Column) -> Column:
    """An object's members as `map<string, variant>`; null when not an object."""
    return F.try_variant_get(v, "$", "map<string, variant>")


def variant_text(v: Column) -> Column:
    """Strings as written, numbers as their text, objects and arrays as JSON, null as null."""
    return F.try_variant_get(v, "$", "string")


def leaves(v: Column) -> Column:
    """`(name, value)` of every leaf of an object, outside arrays.

    Objects are followed to any depth; arrays and scalars are leaves, named by
    their own member name. Order: depth first, in member order.
    """
    def open_objects(members: Column, _: Column) -> Column:
        return F.flatten(F.transform(members, lambda m: F.coalesce(F.map_entries(member_map(m["value"])), F.array(m))))

    def of_object(o: Column) -> Column:
        schema = F.schema_of_variant(o)  # names every object, so their number bounds the depth
        objects = ((F.length(schema) - F.length(F.replace(schema, F.lit("OBJECT<"), F.lit("")))) / 7).cast("int")
        members = F.aggregate(F.array_repeat(F.lit(0), objects - 1), F.map_entries(member_map(o)), open_objects)
        return F.transform(members, lambda m: F.struct(m["key"].alias("name"), variant_text(m["value"]).alias("value")))

    # A one-element transform binds the value, so it is parsed once rather than once per reference.
    return F.get(F.transform(F.array(v), of_object), 0)


def leaf_map(leaf_list: Column) -> Column:
    """The leaves as a `map<name, value>`, keeping the first leaf of each name.

    Leaves are sorted natively by (name, position), repeats of a name dropped,
    and the rest turned into a map, so each later lookup is a map probe rather
    than a scan of the leaves.
    """
    ordered = F.array_sort(F.transform(
        leaf_list, lambda lf, i: F.struct(lf["name"].alias("n"), i.alias("i"), lf["value"].alias("v"))
    ))

    def from_sorted(o: Column) -> Column:
        firsts = F.filter(o, lambda x, i: (i == 0) | (F.get(o, i - 1)["n"] != x["n"]))
        return F.map_from_arrays(F.transform(firsts, lambda x: x["n"]), F.transform(firsts, lambda x: x["v"]))

    # A one-element transform binds the sorted array to a lambda variable, so it
    # is sorted once rather than once per reference.
    return F.get(F.transform(F.array(ordered), from_sorted), 0)


def leaf_value(leaf_list: Column, name: str) -> Column:
    """Value of the first leaf with exactly this name."""
    return F.get(F.filter(leaf_list, lambda lf: lf["name"] == F.lit(name)), 0)["value"]


def numbered_items(v: Column, spec: Spec = DEFAULT_SPEC) -> Column:
    """Items of a numbered-member payload as `array<struct<fila, leaves>>`.

    Members named fila<N> (any case) become items with their leaves; each
    scalar member becomes one entry with a null `fila`. Other members are
    dropped.
    """
    members = F.map_entries(member_map(v))
    bound = F.transform(members, lambda m: F.struct(
        m["key"].alias("k"), m["value"].alias("v"), member_map(m["value"]).alias("o"),
        F.regexp_extract(m["key"], spec.numbered_pattern, 1).alias("n"),
    ))

    def one(b: Column) -> Column:
        is_item = (b["n"] != "") & b["o"].isNotNull()
        scalar = b["o"].isNull() & F.coalesce(~F.startswith(F.schema_of_variant(b["v"]), F.lit("ARRAY")), F.lit(False))
        item = F.struct(b["n"].try_cast("int").alias("fila"), leaves(b["v"]).alias("leaves"))
        single = F.struct(F.lit(None).cast("int").alias("fila"),
                          F.array(F.struct(b["k"].alias("name"), variant_text(b["v"]).alias("value"))).alias("leaves"))
        return F.when(is_item, item).when(scalar, single)

    return F.filter(F.transform(bound, one), lambda x: x.isNotNull())


def numbered_rows(rows: DataFrame, column: str = "detalle_json", keys=("rfcDeclarante", "numeroOperacion",
                  "id_ejecucion", "grupo"), spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row per (item, leaf) of each payload; a payload that yields nothing gives one null row."""
    items = numbered_items(as_variant(rows, column), spec)
    flat = F.flatten(F.transform(items, lambda it: F.transform(
        it["leaves"], lambda lf: F.struct(it["fila"].alias("fila"), lf["name"].alias("field"), lf["value"].alias("value"))
    )))
    return rows.select(*keys, F.explode_outer(flat).alias("r")).select(
        *keys, F.col("r.fila").alias("fila"), F.col("r.field").alias("field"), F.col("r.value").alias("value")
    )


# Typed expansion ------------------------------------------------------------

def _variant_schema_to_ddl(schema: str) -> str:
    """Turn a VARIANT schema string into a Spark DDL type (VARIANT and VOID become STRING)."""
    out = re.sub(r"\bOBJECT<", "STRUCT<", schema)
    out = re.sub(r"\bVARIANT\b", "STRING", out)
    out = re.sub(r"\bVOID\b", "STRING", out)
    return out


def infer_json_schema(df: DataFrame, column: str) -> str | None:
    """Schema of every object of a JSON column, merged by one distributed aggregate.

    Payloads that are no object do not count: merged with one, the schema would lose
    every member. Returns a DDL type, or None when the column holds no object.
    """
    v = as_variant(df, column, typed=True)
    v = F.when(F.schema_of_variant(v).startswith("OBJECT<"), v)
    row = df.select(F.schema_of_variant_agg(v).alias("s")).collect()[0]
    if row.s is None or row.s in ("VOID", "VARIANT"):
        return None
    return _variant_schema_to_ddl(row.s)


def parse_json_column(df: DataFrame, column: str, schema: str | None = None) -> DataFrame:
    """Replace a JSON text column with its parsed nested value (schema inferred if not given).

    Payloads that do not parse or are no object become null.
    """
    if not isinstance(df.schema[column].dataType, T.StringType):
        return df
    schema = schema or infer_json_schema(df, column)
    if schema is None:
        return df.drop(column)
    return df.withColumn(column, F.try_variant_get(as_variant(df, column, typed=True), "$", schema))


def parse_numbered_column(df: DataFrame, column: str, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Like parse_json_column, for payloads whose members fila1, fila2, ... are items of one kind.

    The column becomes a struct of `items`, an array of (Fila, item), and `rest`, the
    other members. As an array, items add rows rather than columns when flattened,
    however many there are. Without any item, the column is parsed as usual.
    """
    if not isinstance(df.schema[column].dataType, T.StringType):
        return df

    def number(member: Column) -> Column:
        return F.regexp_extract(member["key"], spec.numbered_pattern, 1)

    def is_item(member: Column) -> Column:
        return (number(member) != "") & member_map(member["value"]).isNotNull()

    members = F.map_entries(member_map(as_variant(df, column, typed=True)))
    items = F.filter(members, is_item)
    rest = F.try_parse_json(F.to_json(F.map_from_entries(F.filter(members, lambda m: ~is_item(m)))))
    item_schema = infer_json_schema(df.select(F.explode(F.transform(items, lambda m: m["value"])).alias("item")), "item")
    if item_schema is None:
        return parse_json_column(df, column)
    parsed = [F.transform(items, lambda m: F.struct(
        number(m).try_cast("int").alias("Fila"), F.try_variant_get(m["value"], "$", item_schema).alias("item"))).alias("items")]
    rest_schema = infer_json_schema(df.select(rest.alias("rest")), "rest")
    if rest_schema is not None and rest_schema != "STRUCT<>":
        parsed.append(F.try_variant_get(rest, "$", rest_schema).alias("rest"))
    return df.withColumn(column, F.struct(*parsed))


def _is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType))


def flatten_nested(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Explode arrays (outer) and lift struct members until nothing nested is left.

    Struct members are lifted under their leaf names; a name that clashes,
    ignoring case, with an existing column gets `_<pass>`. Sibling arrays
    multiply; an empty array keeps its row with a null. With `columns`, only
    those columns and what they expand into are flattened.
    """
    todo = None if columns is None else set(columns)
    for n in count(1):
        nested = [f for f in df.schema.fields if _is_nested(f.dataType) and (todo is None or f.name in todo)]
        if not nested:
            return df
        for f in nested:
            if isinstance(f.dataType, T.ArrayType):
                df = df.withColumn(f.name, F.explode_outer(F.col(f"`{f.name}`")))
        taken = {f.name.lower() for f in df.schema.fields}
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StructType) and (todo is None or f.name in todo):
                for sub in f.dataType.fields:
                    name = sub.name
                    while name.lower() in taken:
                        name = f"{name}_{n}"
                    taken.add(name.lower())
                    if todo is not None:
                        todo.add(name)
                    cols.append(F.col(f"`{f.name}`.`{sub.name}`").alias(name))
            else:
                cols.append(F.col(f"`{f.name}`"))
        df = df.select(*cols)


def unique_columns(df: DataFrame, existing: set[str], expansion: int, protected: set[str],
                   spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Rename columns clashing (ignoring case) with `existing` to name_<expansion>_<k>.

    Protected (join key) columns keep their names; a column named fila in any
    case becomes Fila.
    """
    seen = {e.lower() for e in existing}
    names = []
    for c in df.columns:
        if c in protected:
            names.append(c)
            continue
        name = "Fila" if c.lower() == "fila" else c
        if name.lower() in seen:
            k = 1
            while f"{name}_{expansion}_{k}".lower() in seen:
                k += 1
            name = f"{name}_{expansion}_{k}"
        seen.add(name.lower())
        names.append(name)
    return df.toDF(*names)


def expand_payloads(df: DataFrame, payloads: list[str], keys: list[str], spec: Spec = DEFAULT_SPEC,
                    parse: Callable[[DataFrame, str], DataFrame] = parse_json_column) -> DataFrame:
    """Parse, flatten and rename each payload column in place, after the base columns.

    Payloads are expanded one after another on the same rows (no self-join),
    in sorted order, so suffixes are stable. Two payloads with arrays multiply.
    """
    payloads = sorted(p for p in payloads if p in df.columns)
    base = [c for c in df.columns if c not in payloads]
    out = df
    existing = set(base)
    for i, p in enumerate(payloads, start=1):
        out = parse(out, p)
        if p not in out.columns:
            continue
        before = set(out.columns) - {p}
        flat = flatten_nested(out, columns=[p])
        new = [c for c in flat.columns if c not in before]
        renamed = unique_columns(flat.select(*new), existing, i, set(keys), spec)
        flat = flat.toDF(*[c if c in before else renamed.columns[new.index(c)] for c in flat.columns])
        existing |= set(renamed.columns)
        out = flat
    return out.select(*base, *[c for c in out.columns if c not in base])


def stack_tables(tables: dict[str, DataFrame], label: str = "silver_table") -> DataFrame:
    """The rows of all tables under each other, with the table's name in `label`.

    Columns are matched ignoring case and null where a table lacks them. A column
    whose type differs between tables becomes text.
    """
    types: dict[str, set[str]] = {}
    for df in tables.values():
        for f in df.schema.fields:
            types.setdefault(f.name.lower(), set()).add(f.dataType.simpleString())

    def same_type(f: T.StructField) -> Column:
        c = F.col(f"`{f.name}`")
        if len(types[f.name.lower()]) == 1:
            return c
        return (F.to_json(c) if _is_nested(f.dataType) else c.cast("string")).alias(f.name)

    parts = [df.select(F.lit(name).alias(label), *map(same_type, df.schema.fields)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# Member inventory ------------------------------------------------------------

def _paths_function():
    """Build the schema-to-paths function inside a closure, so it ships to Python
    workers by value and needs no package installed there."""

    def split_top(s: str) -> list[str]:
        parts, depth, cur, tick = [], 0, [], False
        for ch in s:
            if ch == "`":
                tick = not tick
            elif not tick and ch in "<(":
                depth += 1
            elif not tick and ch in ">)":
                depth -= 1
            if ch == "," and depth == 0 and not tick:
                parts.append("".join(cur).strip())
                cur = []
            else:
                cur.append(ch)
        if cur:
            parts.append("".join(cur).strip())
        return [p for p in parts if p]

    def paths(schema, prefix=""):
        if not schema:
            return []
        if schema.startswith("ARRAY<"):
            return paths(schema[6:-1], prefix + "[]")
        if not schema.startswith("OBJECT<"):
            return []
        out = []
        for part in split_top(schema[7:-1]):
            if part.startswith("`"):
                end = part.index("`", 1)
                while part[end + 1:end + 2] == "`":
                    end = part.index("`", end + 2)
                name, rest = part[1:end].replace("``", "`"), part[end + 1:].lstrip(": ")
            else:
                name, rest = part.split(":", 1)
                rest = rest.strip()
            path = f"{prefix}.{name}" if prefix else name
            out.append(path)
            out.extend(paths(rest, path))
        return out

    return paths


schema_paths = _paths_function()
"""Member paths in a VARIANT schema string; '[]' marks array elements."""


def _paths_udf():
    fn = _paths_function()

    def run(schemas: pd.Series) -> pd.Series:
        return schemas.map(fn)

    return F.pandas_udf(run, T.ArrayType(T.StringType()))


def member_inventory(df: DataFrame, table: str, column: str, time_col: str = "fecha_carga") -> DataFrame:
    """`(silver_table, payload_column, path, rows, first_seen)` for one payload column.

    Rows are first reduced to their distinct payload schemas (a distributed
    aggregate); only those few schema strings go through Python to list paths.
    """
    v = as_variant(df, column, typed=True)
    per_schema = (
        df.select(F.schema_of_variant(v).alias("schema"), F.col(time_col).alias("t"))
        .where(F.col("schema").startswith("OBJECT<"))
        .groupBy("schema").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"))
    )
    return (
        per_schema.select(F.explode(F.array_distinct(_paths_udf()("schema"))).alias("path"), "n", "first")
        .groupBy("path").agg(F.sum("n").alias("rows"), F.min("first").alias("first_seen"))
        .select(F.lit(table).alias("silver_table"), F.lit(column).alias("payload_column"), "path", "rows", "first_seen")
    )
