"""Items of repeating groups at any depth, each linked to the item that encloses it.

Groups may lie inside items of other groups, inside plain objects and inside array
elements that are no items. One walk over each period finds them all, so the depth of
a document costs no further pass over the data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.values import utrim
from celltrace.operators.shred import concept_as_int, pivot_rule_table
from celltrace.operators.small import broadcast_small
from celltrace.spec import DEFAULT_SPEC, Spec

_ENTRIES = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
_PERIOD = ("path", "concept_pos", "period_pos", "entity_id", "year", "declaration_id")


def _text(value: object) -> str | None:
    """Texts as they are, other values as JSON."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def find_items(value: object, path: str = "", group: str = "", parent: str | None = None, name: str = "") -> Iterator[tuple]:
    """(group name, group path, item path, parent path, whether it is an only entry, entries) of every item in a parsed value."""
    if isinstance(value, dict):
        for member, inner in value.items():
            if member != "Campos" or not isinstance(inner, list):
                yield from find_items(inner, f"{path}.{member}".lstrip("."), f"{group}.{member}".lstrip("."), parent, member)
    elif isinstance(value, list):
        for i, element in enumerate(value):
            place, inside = f"{path}[{i}]", parent
            if isinstance(element, dict):
                entries = element.get("Campos")
                single = not isinstance(entries, list)
                if not single or element.get("Clave") is not None:
                    found = [e if isinstance(e, dict) else {} for e in ([element] if single else entries)]
                    yield name, group, place, parent, single, [{"key": _text(e.get("Clave")), "value": _text(e.get("Valor"))} for e in found]
                    inside = place
            yield from find_items(element, place, group, inside, name)


def nested_group_items(periods: DataFrame, rules: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row per entry with a key of every item below the periods of `explode_periods`.

    An item is an array element with a Campos array, or else with a Clave, which makes it its own only entry. `item_path`
    gives member names and positions from the period down, `parent_path` the nearest item around it. Items with Campos
    have the pivot value that the rule for their concept and group asks for.
    """
    def walk(batches):
        for batch in batches:
            rows, items = [], []
            for i, text in enumerate(batch.column("period").to_pylist()):
                found = list(find_items(json.loads(text)))
                rows += [i] * len(found)
                items += found
            name, group, path, parent, single, entries = zip(*items, strict=True) if items else ((),) * 6
            own = batch.drop_columns(["period"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *(pa.array(c, pa.string()) for c in (name, group, path, parent)), pa.array(single, pa.bool_()), pa.array(entries, _ENTRIES)],
                names=[*own.schema.names, "group_name", "group_path", "item_path", "parent_path", "single", "entries"])

    rows = periods.where("period is not null").select(*_PERIOD, concept_as_int("concept_id").alias("concept"), F.to_json("period").alias("period"))
    added = "group_name string, group_path string, item_path string, parent_path string, single boolean, entries array<struct<key: string, value: string>>"
    schema = rows.drop("period").schema
    items = rows.mapInArrow(walk, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", " + added)
    rule = broadcast_small(pivot_rule_table(rules), spec.broadcast_rows)
    joined = items.join(rule, (F.col("concept") == F.col("rule_concept")) & (F.col("group_name") == F.col("rule_group")), "left")
    pivot = F.get(F.filter("entries", lambda e: utrim(e["key"]) == utrim(F.col("rule_pivot_key"))), 0)["value"]
    return joined.select(
        *_PERIOD, "group_path", "item_path", "parent_path", F.when(~F.col("single"), pivot).alias("pivot_value"),
        F.posexplode("entries").alias("entry_pos", "e")).where("e.key is not null").select(
        *_PERIOD, "group_path", "item_path", "parent_path", "entry_pos", "e.key", "e.value", "pivot_value")
