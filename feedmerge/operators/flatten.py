"""Flattening parsed resources into leaf paths.

A leaf is a string, number, boolean, null, array or empty object; non-empty objects
are descended, arrays are kept whole.  The walk is a chain of ``explode_outer``
generators on the JVM, one per nesting level, so each record is expanded in a single
pass with no Python and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from feedmerge.functions.json import jget

# JSON:API resources nest five levels deep (relationships.<name>.data.id); deeper ones take another way.
USUAL_DEPTH = 8


def _as_object(v: Column) -> Column:
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.when(F.size(m) > 0, m)


def leaf_text(v: Column) -> Column:
    """Leaf value as text: strings as they are, numbers and booleans as JSON text,
    arrays and empty objects as compact JSON, JSON null as NULL."""
    return F.try_variant_get(v, "$", "string")


def _deep_leaves(v: Column) -> Column:
    """Leaves below a value as ``(keys, v)``, whatever their depth.

    Every round opens all objects one level further.  A value has no more levels than braces in
    its text, and a value that is no object needs no round.
    """
    text = F.when(_as_object(v).isNotNull(), F.to_json(v))
    rounds = F.array_repeat(F.lit(0), F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("{"), F.lit(""))), F.lit(0)))

    def opened(leaf: Column) -> Column:
        inner = F.transform(F.map_entries(_as_object(leaf["v"])), lambda e: F.struct(F.array_append(leaf["keys"], e["key"]).alias("keys"), e["value"].alias("v")))
        return F.coalesce(inner, F.array(leaf))

    start = F.array(F.struct(F.array().cast("array<string>").alias("keys"), v.alias("v")))
    return F.aggregate(rounds, start, lambda leaves, _: F.flatten(F.transform(leaves, opened)))


def flatten_long(records: DataFrame, keep: Sequence[str], rec: str = "rec", usual_depth: int = USUAL_DEPTH) -> DataFrame:
    """One row per leaf of each record: ``keep`` columns, ``keys`` (array of object keys),
    ``path`` (keys joined by '.'), ``leaf`` (the variant), ``value`` (its text) and
    ``first_leaf`` (true on exactly one leaf per record, so records can be counted
    from the leaves without a second pass).

    Objects are opened at any depth; up to ``usual_depth`` levels by generators, the rest of a
    deeper one at once.
    """
    df = records.select(
        *keep, F.array().cast("array<string>").alias("keys"), F.col(rec).alias("_v"), F.lit(True).alias("_first")
    )
    for _ in range(usual_depth):
        df = df.select(*keep, "keys", "_v", "_first", F.posexplode_outer(_as_object(F.col("_v"))).alias("_i", "_k", "_cv"))
        descended = F.col("_k").isNotNull()
        df = df.select(
            *keep,
            F.when(descended, F.array_append(F.col("keys"), F.col("_k"))).otherwise(F.col("keys")).alias("keys"),
            F.when(descended, F.col("_cv")).otherwise(F.col("_v")).alias("_v"),
            (F.col("_first") & (~descended | (F.col("_i") == 0))).alias("_first"),
        )
    df = df.select(*keep, "keys", "_first", F.posexplode(_deep_leaves(F.col("_v"))).alias("_i", "_below"))
    df = df.select(*keep, F.concat("keys", "_below.keys").alias("keys"), F.col("_below.v").alias("_v"), (F.col("_first") & (F.col("_i") == 0)).alias("_first"))
    leaf = F.col("_v")
    return df.select(
        *keep, "keys", F.array_join("keys", ".").alias("path"), leaf.alias("leaf"), leaf_text(leaf).alias("value"),
        F.col("_first").alias("first_leaf"),
    )


_OBJECT = re.compile(r"`(?:[^`]|``)*`|OBJECT<")


def variant_schema(text: str) -> DataType:
    """The type that ``schema_of_variant_agg`` describes, with objects as structs."""
    ddl = _OBJECT.sub(lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], text)
    return StructType.fromDDL(f"v {ddl}")["v"].dataType


def schema_leaves(schema: DataType) -> tuple[list[tuple[str, ...]], list[tuple[str, ...]]]:
    """Key paths of a record schema that hold leaves, and those where some records have an object and others a value."""
    leaves, mixed, below = [], [], [((), schema)]
    while below:
        keys, kind = below.pop()
        if isinstance(kind, StructType) and kind.fields:
            below += [((*keys, f.name), f.dataType) for f in kind.fields]
        else:
            (mixed if isinstance(kind, VariantType) else leaves).append(keys)
    return sorted(leaves), sorted(mixed)


def leaf_paths(records: DataFrame, by: str = "entity", rec: str = "rec", facts: dict[str, Column] | None = None) -> tuple[dict[str, list[tuple[str, ...]]], list[Row]]:
    """Leaf key paths of the records of each ``by`` value, at any depth, from one aggregation.

    Only schemas are collected, one for each ``by`` value and source; the second result are these
    rows, which also carry the aggregates given in ``facts``.  A path that is sometimes an object and
    sometimes null counts as an object.  Where some records have an object and others a value, the
    path is a leaf and the objects below it are looked at once more.
    """
    rows = records.groupBy(by, "source").agg(F.schema_of_variant_agg(rec).alias("schema"), *[c.alias(n) for n, c in (facts or {}).items()]).collect()
    paths: dict[str, set[tuple[str, ...]]] = {}
    again: dict[tuple[str, ...], set[str]] = {}
    for r in rows:
        leaves, mixed = schema_leaves(variant_schema(r["schema"]))
        paths.setdefault(r[by], set()).update(leaves, mixed)
        for keys in mixed:
            again.setdefault(keys, set()).add(r[by])
    for keys, values in again.items():
        inner = records.filter(F.col(by).isin(list(values))).select(by, "source", _object_at(rec, keys).alias(rec)).filter(F.col(rec).isNotNull())
        for value, below in leaf_paths(inner, by, rec)[0].items():
            paths[value].update((*keys, *b) for b in below)
    return {value: sorted(found) for value, found in paths.items()}, rows


def _object_at(rec: str, keys: Sequence[str]) -> Column:
    v = jget(rec, *keys)
    return F.when(_as_object(v).isNotNull(), v)


def leaf_texts(rec: str, paths: Iterable[Sequence[str]]) -> tuple[str, dict[tuple[str, ...], Column]]:
    """A type that reads a record's leaves as text in one cast, and by path where its value then is in column ``_read``.

    Three kinds of path are read one by one: a leaf where other records have an object, a name that
    another one equals but for case, and what lies below such a name.
    """
    paths = {tuple(p) for p in paths}
    inner = {p[:n] for p in paths for n in range(1, len(p))}
    spelled: dict[tuple[str, ...], set[tuple[str, ...]]] = {}
    for p in paths | inner:
        spelled.setdefault(tuple(k.lower() for k in p), set()).add(p)
    alone = {p for p in paths if p in inner or any(len(spelled[tuple(k.lower() for k in p[:n])]) > 1 for n in range(1, len(p) + 1))}
    tree: dict = {}
    for p in paths - alone:
        at = tree
        for key in p[:-1]:
            at = at.setdefault(key, {})
        at[p[-1]] = None

    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def ddl(node: dict | None) -> str:
        return "STRING" if node is None else "STRUCT<" + ", ".join(f"{quoted(k)}: {ddl(n)}" for k, n in sorted(node.items())) + ">"

    def leaf(p: tuple[str, ...]) -> Column:
        if p not in alone:
            return F.col(".".join(map(quoted, ("_read", *p))))
        v = jget(rec, *p)
        return F.when(_as_object(v).isNull(), leaf_text(v))

    return ddl(tree), {p: leaf(p) for p in paths}


def staging_name(keys: Sequence[str] | str) -> str:
    """Column name of a flattened path in staging: keys joined by '_', hyphens as '_'."""
    path = keys if isinstance(keys, str) else ".".join(keys)
    return path.replace(".", "_").replace("-", "_")
