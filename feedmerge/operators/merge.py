"""Upsert on a key: a match overwrites the whole row, the rest inserts, nothing is deleted.

Plain Parquet has no MERGE, so an upsert is a pure function whose result is written
to a new location that becomes the target.  Whole rows are chosen by a presence
flag, never by per-column coalesce, so an update to NULL is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.operators.latest import latest_per_key


def merge_actions(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Full outer join of target and batch on their keys, with an ``action`` column.

    ``action`` is 'insert' (batch only), 'update' (both, even if unchanged) or 'keep'
    (target only).  Columns of the target are prefixed ``t_``, of the batch ``b_``;
    the key columns come out under the target's names, from whichever side has them.
    ``batch_keys`` maps batch key names position by position onto ``keys``; lists of
    unequal length are an error.  NULL keys never match (plain equality), so a batch
    row with a NULL key is inserted.  Both sides must hold one row per key.
    """
    bkeys = list(batch_keys) if batch_keys is not None else list(keys)
    if len(bkeys) != len(keys):
        raise ValueError(f"key lists differ in length: {list(keys)} vs {bkeys}")
    t = target.select([F.col(c).alias("t_" + c) for c in target.columns]).withColumn("_in_t", F.lit(True))
    b = batch.select([F.col(c).alias("b_" + c) for c in batch.columns]).withColumn("_in_b", F.lit(True))
    cond = [F.col("t_" + k) == F.col("b_" + bk) for k, bk in zip(keys, bkeys)]
    j = t.join(b, cond, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    action = F.when(in_t & in_b, "update").when(in_b, "insert").otherwise("keep")
    key_cols = [F.when(in_b, F.col("b_" + bk)).otherwise(F.col("t_" + k)).alias(k) for k, bk in zip(keys, bkeys)]
    return j.select(*key_cols, action.alias("action"), *[c for c in j.columns if c not in ("_in_t", "_in_b")])


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
    with_action: bool = False,
    batch_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Merged table: batch rows for every batch key, target rows for the others.

    Column sets are aligned by name: a column one side lacks is NULL in that side's rows,
    also where a batch row replaces a target row that had a value.  The batch must hold one
    row per key: pass ``order_by`` to pick the winner of duplicate keys, else duplicates are
    an error raised when the result is computed.
    """
    if batch_keys is not None:
        if len(batch_keys) != len(keys):
            raise ValueError(f"key lists differ in length: {list(keys)} vs {list(batch_keys)}")
        batch = batch.withColumnsRenamed(dict(zip(batch_keys, keys)))
    if order_by is not None:
        batch = latest_per_key(batch, keys, order_by)
    else:
        # Partial aggregation keeps a hot key cheap; AQE splits it in the join back.
        copies = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
        fail = F.raise_error(F.lit("upsert batch has several rows for one key; pass order_by"))
        copies = copies.select([F.col(k).alias("_k_" + k) for k in keys] + ["_copies"])
        same = [F.col(k).eqNullSafe(F.col("_k_" + k)) for k in keys]
        batch = (
            batch.join(copies, same)
            # A predicate, so the check cannot be pruned away with the column.
            .filter(F.when(F.col("_copies") > 1, fail.cast("boolean")).otherwise(F.lit(True)))
            .drop("_copies", *["_k_" + k for k in keys])
        )
    merged = merge_actions(target, batch, keys)
    others = [c for c in dict.fromkeys([*target.columns, *batch.columns]) if c not in keys]

    def side(prefix: str, columns: Sequence[str], name: str) -> Column:
        return F.col(prefix + name) if name in columns else F.lit(None)

    kept = F.col("action") == "keep"
    values = {c: F.when(kept, side("t_", target.columns, c)).otherwise(side("b_", batch.columns, c)) for c in others}
    order = [c for c in dict.fromkeys([*target.columns, *batch.columns])]
    out = [values[c].alias(c) if c in values else F.col(c) for c in order]
    return merged.select(*out, *(["action"] if with_action else []))


def action_counts(actions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inserted, updated and kept keys per ``group``."""
    return actions.groupBy(*group).agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "keep").alias("kept"),
    )


def merge_message(inserted: Column | str, updated: Column | str) -> Column:
    """The run-log summary 'Number of rows inserted: I / Updated: U'."""
    i = F.col(inserted) if isinstance(inserted, str) else inserted
    u = F.col(updated) if isinstance(updated, str) else updated
    return F.format_string("Number of rows inserted: %d / Updated: %d", i, u)


def check_pairing(staged: Sequence[str], targets: Sequence[str]) -> list[str]:
    """Entities that pair one staged batch with one target by name; otherwise raise.

    Pairing is by name, never by sorted position, and happens before any write.
    """
    s, t = set(staged), set(targets)
    if len(s) != len(list(staged)) or len(t) != len(list(targets)):
        raise ValueError("an entity is staged or targeted twice")
    if s != t:
        raise ValueError(
            f"staged and target entities do not pair: staged only {sorted(s - t)}, target only {sorted(t - s)}"
        )
    if not s:
        raise ValueError("nothing to refresh")
    return sorted(s)
