"""Target tables of all entities in buckets, merged together and committed at once.

A row's bucket follows from its source and id alone.  A merge reads only the buckets that its
batch touches, writes them to a new folder in one partitioned write, and then commits: one
small file names the folder of every live bucket.  Readers follow the newest commit, so a merge
is visible whole or not at all, and untouched buckets are never copied.

Commits are numbered, and a number can be taken only once.  If another run took it first, the
merge starts over from what that run wrote.  Since of two landed versions the newer one stays,
whichever merge comes last, runs may overlap and a repeated merge changes nothing.

The commit also carries each table's size, the greatest instant of every source (the mark of the
next load) and what each merge inserted and updated, all known from the merge itself.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions import instant
from feedmerge.sinks.files import list_names, read_text, write_new

#: Beside its key and its text ``fields``, a row has its instant, where it was landed, and which run wrote it and how.
VERSION = "updated_at_instant timestamp, _page_id bigint, _position int, run string, action string"
#: A table starts with at least so many buckets.
FEWEST_BUCKETS = 4


def _micros(moment: Column | str) -> Column:
    return F.unix_micros(moment)


@dataclass(frozen=True)
class TargetTables:
    """Tables of text columns keyed by ``(source, id)`` under ``root``, one for each entity.

    ``bases`` are the rows that a table without any commit starts from; of copies of a key, the
    one stamped last counts, with the greatest instant any copy has.  ``bucket_rows`` is the most
    rows a bucket should hold: a table that outgrows it gets more buckets with its next merge.
    """

    spark: SparkSession
    root: str
    bases: dict[str, DataFrame] = field(default_factory=dict)
    bucket_rows: int = 1_000_000

    # ------------------------------------------------------------ what is there

    def _newest(self) -> tuple[int, dict]:
        """Number and content of the newest commit; tables by entity."""
        commits = [n for n in list_names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        if not commits:
            return 0, {"tables": {}, "streams": {}}
        return int(commits[-1].removesuffix(".json")), json.loads(read_text(self.spark, f"{self.root}/commits/{commits[-1]}"))

    @cached_property
    def _started(self) -> dict[str, dict]:
        """Size and marks of the bases, from one aggregation over all of them."""
        parts = [rows.select(F.lit(e).alias("entity"), "source", self._base_instant(rows).alias("at")) for e, rows in self.bases.items()]
        tables = {e: {"rows": 0, "marks": {}, "columns": [], "folders": {}} for e in self.bases}
        if parts:
            every = parts[0]
            for p in parts[1:]:
                every = every.unionByName(p)
            for r in every.groupBy("entity", "source").agg(F.count("*").alias("n"), _micros(F.max("at")).alias("mark")).collect():
                tables[r["entity"]]["rows"] += r["n"]
                if r["mark"] is not None:
                    tables[r["entity"]]["marks"][r["source"]] = r["mark"]
        return tables

    @staticmethod
    def _base_instant(rows: DataFrame) -> Column:
        return instant("attributes_updated_at") if "attributes_updated_at" in rows.columns else F.lit(None).cast("timestamp")

    def _table(self, entity: str, tables: dict[str, dict]) -> dict:
        new = {"rows": 0, "marks": {}, "columns": [], "folders": {}}
        return tables.get(entity) or (self._started[entity] if entity in self.bases else new)

    def marks(self, entities: Sequence[str]) -> DataFrame:
        """``(entity, source, _mark)``: the greatest instant of each source's rows, without reading them."""
        tables = self._newest()[1]["tables"]
        known = [(e, s, m) for e in entities for s, m in sorted(self._table(e, tables)["marks"].items())]
        rows = self.spark.createDataFrame(known, "entity string, source string, micros bigint")
        return rows.select("entity", "source", F.timestamp_micros("micros").alias("_mark"))

    def merged(self, run: str, since: int = 0) -> dict[str, list[int]]:
        """``entity -> [inserted, updated]`` of what ``run`` has committed after commit ``since``."""
        done: dict[str, list[int]] = {}
        for name in list_names(self.spark, f"{self.root}/commits"):
            if name.endswith(".json") and int(name.removesuffix(".json")) > since:
                commit = json.loads(read_text(self.spark, f"{self.root}/commits/{name}"))
                if commit["run"] == run:
                    done |= commit["merged"]
        return done

    def number(self) -> int:
        """Of the newest commit; 0 before the first."""
        return self._newest()[0]

    def buckets(self, entity: str) -> dict[str, str]:
        """Folder of every bucket that has rows."""
        return self._newest()[1]["tables"].get(entity, {"folders": {}})["folders"]

    def _read(self, folders: Sequence[str], columns: Sequence[str]) -> DataFrame:
        fields = ", ".join(f"`{c}`: string" for c in columns or ["creation_dtm"])
        schema = f"source string, id string, {VERSION}, fields struct<{fields}>, merge string, entity string, bucket int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*folders)

    def read(self, *entities: str) -> DataFrame:
        """Current rows of the entities, their fields as columns, with their ``bucket`` and the ``merge`` that wrote it last.

        ``run`` is the run whose batch a row comes from, NULL for a row as it was at the start, and
        ``action`` what that run did with it (insert or update).
        """
        tables = self._newest()[1]["tables"]
        mine = [tables[e] for e in entities if e in tables]
        columns = {c.lower(): c for t in mine for c in t["columns"]}
        rows = self._read([f for t in mine for f in t["folders"].values()], sorted(columns.values()))
        return rows.select(*[c for c in rows.columns if c != "fields"], "fields.*")

    # ------------------------------------------------------------ merging

    def merge(self, batch: DataFrame, entities: Sequence[str], run: str, columns: dict[str, list[str]] | None = None,
              stream: tuple[str, int] | None = None) -> None:
        """Upsert ``batch`` into the tables of its entities and commit under the name ``run``.

        The batch has ``entity``, ``source``, ``id``, ``updated_at_instant``, ``_page_id``, ``_position``
        and the struct ``fields`` of texts, and may hold several versions of a key.  A landed version
        replaces any row a table started with, and an earlier landed one unless that is newer.  A
        row without an id counts as one key of its source.  Tables of ``entities`` that were never
        written are written now, even without a batch.  ``columns`` names the fields that each entity has, by default
        all of the batch.  ``stream`` names a stream and its batch
        number; one that has been committed already is skipped.
        """
        while True:
            number, state = self._newest()
            if stream and state["streams"].get(stream[0], -1) >= stream[1]:
                return
            tables, done = self._merged_tables(batch, entities, run, state["tables"], columns or {})
            streams = {**state["streams"], **(dict([stream]) if stream else {})}
            commit = {"run": run, "merged": done, "streams": streams, "tables": {**state["tables"], **tables}}
            if write_new(self.spark, f"{self.root}/commits/{number + 1:010d}.json", json.dumps(commit)):
                return

    def _merged_tables(self, batch: DataFrame, entities: Sequence[str], run: str, tables: dict[str, dict], own: dict[str, list[str]]) -> tuple[dict, dict]:
        """Write the merged buckets; what the commit says of the tables, and the counts of the merge."""
        now = {e: self._table(e, tables) for e in entities}
        counts = {e: self._count_of(tables, e) for e in entities}
        number = F.pmod(F.xxhash64("source", "id"), self._by_entity(counts)).cast("int")
        found = batch.select("entity", "source", "updated_at_instant", number.alias("bucket")).groupingSets(
            [[F.col("entity"), F.col("source")], [F.col("entity"), F.col("bucket")]], F.col("entity"), F.col("source"), F.col("bucket"),
        ).agg(F.grouping("bucket").alias("of_source"), F.count("*").alias("n"), _micros(F.max("updated_at_instant")).alias("mark")).collect()
        marks = {e: dict(now[e]["marks"]) for e in entities}
        touched: dict[str, set[int]] = {e: set() for e in entities}
        arriving = dict.fromkeys(entities, 0)
        for r in found:
            if r["of_source"]:
                if r["mark"] is not None:
                    marks[r["entity"]][r["source"]] = max(r["mark"], marks[r["entity"]].get(r["source"], r["mark"]))
            else:
                touched[r["entity"]].add(r["bucket"])
                arriving[r["entity"]] += r["n"]
        # A table that could outgrow its buckets, or that has none yet, is written whole.
        whole = [e for e in entities if e not in tables or now[e]["rows"] + arriving[e] > counts[e] * self.bucket_rows]
        for e in whole:
            while now[e]["rows"] + arriving[e] > counts[e] * self.bucket_rows / 2:
                counts[e] *= 2
        if not whole and not any(touched.values()):
            return {}, {e: [0, 0] for e in entities}

        folders = [f for e in entities if e in tables for b, f in now[e]["folders"].items() if e in whole or int(b) in touched[e]]
        columns = {c.lower(): c for e in entities for c in now[e]["columns"]}
        rows = self._read(folders, list(columns.values())).drop("merge").withColumn("_fresh", F.lit(False))
        for e in whole:
            if e not in tables and e in self.bases:
                base = self.bases[e]
                rows = rows.unionByName(base.select(
                    F.lit(e).alias("entity"), "source", "id", self._base_instant(base).alias("updated_at_instant"), F.lit(False).alias("_fresh"),
                    F.struct(*[c for c in base.columns if c not in ("id", "source")]).alias("fields")), allowMissingColumns=True)
        rows = rows.unionByName(batch.withColumn("_fresh", F.lit(True)), allowMissingColumns=True)
        number = F.pmod(F.xxhash64("source", "id"), self._by_entity(counts)).cast("int")

        # Whole buckets move once; versions are compared and written without another shuffle.
        landed = F.col("_page_id").isNotNull()
        order = Window.partitionBy("entity", "bucket", "source", "id").orderBy(
            landed.desc(), F.when(landed, F.col("updated_at_instant")).desc_nulls_last(), F.col("_page_id").desc(), F.col("_position").desc(),
            F.col("_fresh").desc(), F.col("fields.creation_dtm").desc_nulls_last())
        all_copies = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        compared = rows.withColumn("bucket", number).repartition("entity", "bucket").withColumns({
            "_rank": F.row_number().over(order), "_known": F.max(~F.col("_fresh")).over(all_copies),
            "_greatest": F.max("updated_at_instant").over(all_copies)})
        fresh = F.col("_fresh")
        merged = compared.filter("_rank = 1").withColumns({
            "updated_at_instant": F.when(landed, F.col("updated_at_instant")).otherwise(F.col("_greatest")),
            "run": F.when(fresh, run).otherwise(F.col("run")),
            "action": F.when(fresh & F.col("_known"), "update").when(fresh, "insert").otherwise(F.col("action")),
        })
        counted, tallies = Observation(), []
        for i, e in enumerate(entities):
            here = F.col("entity") == e
            tallies += [F.count_if(here & fresh & ~F.col("_known")).alias(f"inserted_{i}"), F.count_if(here & fresh & F.col("_known")).alias(f"updated_{i}"),
                        F.count_if(here).alias(f"rows_{i}")]
        merge = f"{run}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/data/merge={merge}"
        merged.observe(counted, *tallies).drop("_fresh", "_rank", "_known", "_greatest").write.partitionBy("entity", "bucket").parquet(folder)

        tally, written, done = counted.get, {}, {}
        new_fields = batch.schema["fields"].dataType.names
        for i, e in enumerate(entities):
            done[e] = [tally[f"inserted_{i}"], tally[f"updated_{i}"]]
            new = {n.removeprefix("bucket="): f"{folder}/entity={e}/{n}" for n in list_names(self.spark, f"{folder}/entity={e}")}
            base = self.bases[e].columns if e not in tables and e in self.bases else now[e]["columns"]
            names = {c.lower(): c for c in [*base, *own.get(e, [] if own else new_fields)] if c not in ("id", "source")}
            written[e] = {
                "rows": tally[f"rows_{i}"] if e in whole else now[e]["rows"] + done[e][0], "buckets": counts[e], "marks": marks[e],
                "columns": sorted(names.values()), "folders": new if e in whole else {**now[e]["folders"], **new},
            }
        return written, done

    @staticmethod
    def _count_of(tables: dict[str, dict], entity: str) -> int:
        return tables[entity]["buckets"] if entity in tables else FEWEST_BUCKETS

    @staticmethod
    def _by_entity(counts: dict[str, int]) -> Column:
        out = F.lit(FEWEST_BUCKETS)
        for n in sorted(set(counts.values())):
            out = F.when(F.col("entity").isin([e for e, c in counts.items() if c == n]), n).otherwise(out)
        return out
