"""Conforming staged batches: listed columns a source's batch lacks, blanked columns,
lineage stamps.  Per-source facts (does any record of the batch have the path?) are
computed with a partial aggregation to one row per source and broadcast back, never
with a window over the source (which would put a hot source in one task)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.json import jget
from feedmerge.operators.flatten import _as_object, leaf_text


def has_leaf(rec: Column | str, keys: Sequence[str]) -> Column:
    """True when ``keys`` is a leaf path of the record (present, and not a non-empty object)."""
    v = jget(rec, *keys)
    return v.isNotNull() & _as_object(v).isNull()


def leaf_value(rec: Column | str, keys: Sequence[str]) -> Column:
    v = jget(rec, *keys)
    return F.when(_as_object(v).isNull(), leaf_text(v))


def batch_presence(records: DataFrame, paths: dict[str, Sequence[str]], batch: Sequence[str] = ("source",), rec: str = "rec") -> DataFrame:
    """Per batch (by default a source's records): which of ``paths`` any record has, as ``_has_<name>``."""
    return records.groupBy(*batch).agg(
        *[F.max(has_leaf(rec, keys).cast("int")).alias(f"_has_{name}") for name, keys in paths.items()]
    )


def conform_paths(
    records: DataFrame, paths: dict[str, Sequence[str]], batch: Sequence[str] = ("source",), rec: str = "rec",
    missing: str = "",
) -> DataFrame:
    """Add one column per listed path: the leaf text, NULL where this record lacks it,
    and ``missing`` ('' by default) on every record of a batch where no record has it."""
    pres = batch_presence(records, paths, batch, rec)
    out = records.join(F.broadcast(pres), list(batch), "left")
    for name, keys in paths.items():
        out = out.withColumn(name, F.when(F.col(f"_has_{name}") == 1, leaf_value(rec, keys)).otherwise(F.lit(missing)))
    return out.drop(*[f"_has_{n}" for n in paths])


def blank_paths(
    records: DataFrame, paths: dict[str, Sequence[str]], batch: Sequence[str] = ("source",), rec: str = "rec"
) -> DataFrame:
    """Add one column per listed path: '' on every record of a batch where any record has
    the path, NULL for batches without it (the value itself is erased)."""
    pres = batch_presence(records, paths, batch, rec)
    out = records.join(F.broadcast(pres), list(batch), "left")
    for name in paths:
        out = out.withColumn(name, F.when(F.col(f"_has_{name}") == 1, F.lit("")))
    return out.drop(*[f"_has_{n}" for n in paths])
