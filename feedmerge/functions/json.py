"""Reading parsed JSON (Spark VARIANT) without a declared schema.

Bodies are parsed once with ``try_parse_json``; everything after that reads the
binary variant.  Absent keys give SQL NULL, JSON null gives a variant null, so
"has the member" and "the member is null" stay distinguishable.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def jpath(*keys: str | int) -> str:
    """A variant path for object keys (any text, quoted when needed) and array indexes."""
    out = "$"
    for k in keys:
        if isinstance(k, int):
            out += f"[{k}]"
        elif _IDENT.match(k):
            out += "." + k
        else:
            out += '["' + k.replace("\\", "\\\\").replace('"', '\\"') + '"]'
    return out


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def jget(v: Column | str, *keys: str | int, as_type: str = "variant") -> Column:
    """Value at ``keys`` cast to ``as_type``; NULL when absent or not castable."""
    return F.try_variant_get(_c(v), jpath(*keys), as_type)


def jstr(v: Column | str, *keys: str | int) -> Column:
    """A string member as text; numbers and booleans as their JSON text; NULL if absent or null."""
    return jget(v, *keys, as_type="string")


def has_member(v: Column | str, *keys: str | int) -> Column:
    """True when the path exists, whatever its value (JSON null included)."""
    return jget(v, *keys).isNotNull()


def variant_type(v: Column | str) -> Column:
    """Top-level type name of a variant: OBJECT, ARRAY, STRING, BIGINT, BOOLEAN, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(_c(v)), r"^([A-Z]+)", 1)


def is_object(v: Column | str) -> Column:
    """True for a JSON object (cheap: only a cast to a map of variants)."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>").isNotNull()


def records_of(doc: Column | str) -> Column:
    """Resources of a response document as ``array<variant>``.

    ``data`` as a list gives its elements, ``data`` as one object gives a one-element
    array, anything else (null, absent, scalar) an empty array.
    """
    d = _c(doc)
    arr = F.try_variant_get(d, "$.data", "array<variant>")
    one = F.try_variant_get(d, "$.data", "variant")
    return (
        F.when(arr.isNotNull(), arr)
        .when(is_object(one), F.array(one))
        .otherwise(F.array().cast("array<variant>"))
    )
