"""The sync: land a batch of changed records, stage it as text, merge it into the targets, log.

Targets live in buckets (``TargetTables``) and outlive a run: the next run starts from what
the one before wrote.  All entities of a run are staged in one write and merged in one, and
become visible with one commit, so no record is seen before the ones it points to.  A run
notes each finished step in its folder, so a run that stopped goes on where it stopped.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmerge.functions import default_mark, instant, jstr
from feedmerge.functions.instants import AUDIT_ZONE
from feedmerge.operators import check_pairing, latest_per_key
from feedmerge.operators.conform import has_leaf
from feedmerge.operators.flatten import leaf_paths, leaf_texts, staging_name
from feedmerge.operators.sequence import group_sequence
from feedmerge.plans.common import (
    KEY, TARGETS, active_sources, entity_records, landing, latest_records, only_active, target_keys, with_entities,
)
from feedmerge.plans.facts import fact_actions, fact_batch, merge_counts_of
from feedmerge.plans.normalize import RUN_TIME, stamp_lineage
from feedmerge.plans.related import activity_staging_rows, latest_stage_activity, latest_stages, stage_records
from feedmerge.plans.scan import classify_responses, completeness
from feedmerge.sinks import append_log, new_run_dir, read_back
from feedmerge.sinks.files import list_names, read_text, write_new
from feedmerge.sinks.targets import TargetTables
from feedmerge.sources import DIM_ENTITIES, ENTITIES, FACT_ENTITIES, Landing, api_records

#: Where a staged row was landed; of equal versions the last one landed wins.
LINEAGE = ("_page_id", "_position")

#: Entities of each load type, in merge order: children before the records that point to them.
LOADS = {
    "DIM": DIM_ENTITIES,
    "FACT": ("activities", "stages", "candidate", "job_application", "job"),
    "FULL": ("activities", "stages", *DIM_ENTITIES, "candidate", "job_application", "job"),
}


def local_text(moment: _dt.datetime) -> str:
    """Audit text of one moment, for log rows."""
    return moment.astimezone(ZoneInfo(AUDIT_ZONE)).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def now_text() -> str:
    return local_text(_dt.datetime.now(_dt.timezone.utc))


# ---------------------------------------------------------------- staging

def staging_columns(paths: Sequence[Sequence[str]], taken: Sequence[str]) -> dict[str, list[str]]:
    """Column name -> path.  Paths whose names would be equal, upper and lower case apart, get a number."""
    names: dict[str, list[str]] = {}
    used = {t.lower() for t in taken}
    for path in sorted(map(tuple, paths)):
        name, n = staging_name(path), 1
        while name.lower() in used:
            n += 1
            name = f"{staging_name(path)}_{n}"
        used.add(name.lower())
        names[name] = list(path)
    return names


def staged_rows(records: DataFrame, tenants: DataFrame, run_time: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Records of all entities as staging text in the struct ``fields``, and the names of each entity's fields.

    Fields follow the data: every leaf path, named with '_'.  An entity's listed paths are ''
    for a source whose whole batch lacks them, its blanked paths are '' wherever the source's
    batch has them; country and creation_dtm are stamped.  Identical rows collapse to one that
    remembers its latest landing (``_page_id``, ``_position``).
    """
    def listed(entity: str, kind: str) -> dict[str, tuple[str, ...]]:
        return {staging_name(p): tuple(p.split(".")) for p in getattr(ENTITIES[entity], kind)}

    conform, blank = ({e: listed(e, kind) for e in ENTITIES} for kind in ("conform_paths", "blank_paths"))
    asked = [(e, name, path) for e in ENTITIES for name, path in {**conform[e], **blank[e]}.items()]
    facts = {f"_has_{i}": F.max((F.col("entity") == e) & has_leaf("rec", path)) for i, (e, _, path) in enumerate(asked)}
    found, rows = leaf_paths(records, facts=facts)
    asked = [(i, *a) for i, a in enumerate(asked) if a[0] in found]

    read, texts = leaf_texts("rec", {("id",), *(p for paths in found.values() for p in paths if p), *(path for *_, path in asked)})
    sources: dict[str, dict[tuple[str, ...], list[str]]] = {}  # by field: the path to read, for which entities
    columns: dict[str, list[str]] = {}
    spelled: dict[str, str] = {}
    for e, paths in found.items():
        own = {**conform[e], **blank[e]}
        plain = staging_columns([p for p in paths if p and p != ("id",) and p not in own.values()], [*own, "id", "country", "source", "creation_dtm"])
        for name, path in plain.items():
            sources.setdefault(spelled.setdefault(name.lower(), name), {}).setdefault(tuple(path), []).append(e)
        columns[e] = sorted([*plain, *own, "country", "creation_dtm"])

    def of(entities: Sequence[str], value: Column) -> Column:
        return value if len(entities) == len(found) else F.when(F.col("entity").isin(entities), value)

    fields = {name: [of(es, texts[path]) for path, es in paths.items()] for name, paths in sources.items()}
    for i, e, name, path in asked:
        here = F.col("source").isin([r["source"] for r in rows if r["entity"] == e and r[f"_has_{i}"]])
        value = F.when(here, texts[path]).otherwise("") if name in conform[e] else F.when(here, "")
        fields.setdefault(spelled.setdefault(name.lower(), name), []).append(of([e], value))
    kept = ["entity", "source", F.col("page_id").alias("_page_id"), F.col("position").alias("_position"), "rec",
            F.when(F.col("entity").isin(*FACT_ENTITIES), F.col("updated_at")).alias("updated_at_instant")]
    stamped = stamp_lineage(records.select(*kept, F.try_variant_get("rec", F.lit("$"), read).alias("_read")), tenants, run_time)
    texted = stamped.select(
        "entity", "source", texts["id",].alias("id"), "updated_at_instant", *LINEAGE,
        F.struct("country", "creation_dtm", *[F.coalesce(*c).alias(n) for n, c in sorted(fields.items())]).alias("fields"))
    data = [c for c in texted.columns if c not in LINEAGE]
    return texted.groupBy(*data).agg(F.max(F.struct(*LINEAGE)).alias("_l")).select(*data, "_l.*"), columns


def staged_link_rows(rows: DataFrame, entity: str, page_id: Column) -> tuple[DataFrame, list[str]]:
    """Rows reached through links in the same layout."""
    names = [c for c in rows.columns if c not in ("id", "source", "response_id")]
    return rows.select(
        F.lit(entity).alias("entity"), "source", "id", F.lit(None).cast("timestamp").alias("updated_at_instant"),
        page_id.alias("_page_id"), F.lit(0).alias("_position"), F.struct(*names).alias("fields")), sorted(names)


def staged_stages(links: DataFrame, tenants: DataFrame, run_time: str) -> tuple[DataFrame, list[str]]:
    """Stages of active sources reached through application links."""
    stages = stamp_lineage(latest_stages(only_active(stage_records(links), tenants)), tenants, run_time)
    return staged_link_rows(stages.select(
        F.col("stage_id").alias("id"), F.lit("stages").alias("type"), F.col("name").alias("attributes_name"),
        F.col("stage_type").alias("attributes_stage_type"), F.col("row_order").cast("string").alias("attributes_row_order"),
        F.col("job_id").alias("relationships_job_data_id"), "country", "source", "creation_dtm", "response_id",
    ), "stages", F.col("response_id"))


def staged_activities(links: DataFrame, tenants: DataFrame, run_time: str) -> tuple[DataFrame, list[str]]:
    """Each candidate's latest stage activity."""
    rows = activity_staging_rows(latest_stage_activity(links, tenants), tenants, run_time)
    return staged_link_rows(rows, "activities", F.lit(0).cast("bigint"))


# ---------------------------------------------------------------- one run

@dataclass
class SyncRun:
    """One run over landed ``pages`` (collections) and ``links`` (answers to followed links).

    ``targets`` is the folder of the bucketed targets; ``bases`` are the rows that a target
    without any commit starts from.  With ``wait``, a fact entity of a source merges only if
    its newest scan is complete; its target, and so its mark, stay as they are until then.
    """

    spark: SparkSession
    tenants: DataFrame
    pages: DataFrame
    run_dir: str
    links: DataFrame | None = None
    entities: Sequence[str] = FACT_ENTITIES
    targets: str | None = None
    bases: dict[str, DataFrame] = field(default_factory=dict)
    wait: bool = False
    run_time: str = RUN_TIME
    log: str | None = None

    def __post_init__(self) -> None:
        self.run_id = os.path.basename(self.run_dir)
        self.targets = self.targets or f"{self.run_dir}/targets"
        self.log = self.log or f"{self.run_dir}/log"
        self.tables = TargetTables(self.spark, self.targets, self.bases)
        self.failed: dict[str, str] = {}

    # Steps that a restarted run finds done.

    def _step(self, name: str, write: Callable[[str], dict]) -> dict:
        """What a step noted about its output, written unless an earlier attempt of this run completed it."""
        mark = f"{self.run_dir}/steps/{name}.json"
        if f"{name}.json" not in list_names(self.spark, f"{self.run_dir}/steps"):
            folder = f"{self.run_dir}/{name}-{uuid.uuid4().hex[:8]}"
            write_new(self.spark, mark, json.dumps({"folder": folder, **write(folder)}))
        return json.loads(read_text(self.spark, mark))

    @cached_property
    def start(self) -> int:
        """Number of the newest commit when this run began."""
        return self._step("start", lambda _: {"commit": self.tables.number()})["commit"]

    # What to merge.

    def marks(self) -> DataFrame:
        """Per fact entity and source, the greatest instant of the target as this run finds it."""
        return self.tables.marks([e for e in self.entities if e in FACT_ENTITIES])

    @cached_property
    def batch(self) -> DataFrame:
        """Records to merge: dimensions whole, facts at or after their mark.  Pages are parsed once, here."""
        wanted = [e for e in self.entities if e in ENTITIES]

        def write(folder: str) -> dict:
            records = only_active(entity_records(self.pages, wanted), self.tenants).join(F.broadcast(self.marks()), ["entity", "source"], "left")
            changed = ~F.col("entity").isin(*FACT_ENTITIES) | (F.col("updated_at") >= F.coalesce("_mark", default_mark()))
            rows = records.filter(changed).select("entity", "source", "id", "updated_at", "page_id", "position", "rec")
            rows.write.partitionBy("entity").parquet(folder)
            return {}

        schema = "source string, id string, updated_at timestamp, page_id bigint, position int, rec variant, entity string"
        return read_back(self.spark, self._step("batch", write)["folder"], schema)

    @cached_property
    def _staging(self) -> tuple[DataFrame, dict[str, list[str]]]:
        """All entities' batches as text, written to the staging area by entity and source, with each one's columns."""
        def write(folder: str) -> dict:
            parts, columns = [], {}
            if {*self.entities} & {*ENTITIES}:
                rows, columns = staged_rows(self.batch, self.tenants, self.run_time)
                parts.append(rows)
            for entity, staged in (("stages", staged_stages), ("activities", staged_activities)):
                if entity in self.entities:
                    rows, columns[entity] = staged(self.links, self.tenants, self.run_time)
                    parts.append(rows)
            rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            rows.write.partitionBy("entity", "source").parquet(folder)
            return {"columns": columns, "schema": rows.schema.json()}

        noted = self._step("staging", write)
        return read_back(self.spark, noted["folder"], StructType.fromJson(json.loads(noted["schema"]))), noted["columns"]

    def staged(self, entity: str) -> DataFrame:
        """The entity's batch as staged text, with where each row was landed."""
        rows, columns = self._staging
        names = columns.get(entity, ["country", "creation_dtm"])
        return rows.filter(F.col("entity") == entity).select("id", "source", *[F.col(f"fields.`{c}`") for c in names], *LINEAGE)

    def waiting(self) -> list[tuple[str, str]]:
        """``(entity, source)`` whose newest scan misses pages or has no good response."""
        facts = [e for e in self.entities if e in FACT_ENTITIES]
        if not self.wait or not facts:
            return []
        pages = self.pages.filter(F.col("entity").isin(facts)).drop("fetched_at")
        newest = completeness(classify_responses(pages)).groupBy("entity", "source").agg(F.max_by("complete", "scan_id").alias("complete"))
        complete = {(r["entity"], r["source"]) for r in newest.filter("complete").collect()}
        sources = {r["source"] for r in active_sources(self.tenants).collect()}
        return sorted({(e, s) for e in facts for s in sources} - complete)

    # Merging.

    def merge(self, entities: Sequence[str], hold: Sequence[tuple[str, str]] = ()) -> None:
        """Merge the staged batches of ``entities`` at once, without the pairs of entity and source in ``hold``."""
        rows, columns = self._staging
        keep = F.col("entity").isin(list(entities))
        for e in {e for e, _ in hold}:
            keep &= ~((F.col("entity") == e) & F.col("source").isin([s for of, s in hold if of == e]))
        self.tables.merge(rows.filter(keep), entities, self.run_id, columns)

    def actions(self, *entities: str) -> DataFrame:
        """``(entity, source, id, updated_at, action)`` of every key of the targets after this run."""
        mine = F.col("run") == self.run_id
        return self.tables.read(*entities or self.entities).select(
            "entity", "source", "id", F.col("updated_at_instant").alias("updated_at"), F.when(mine, F.col("action")).otherwise("keep").alias("action"))

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Merge every entity and append one log row; returns ``actions``.

        All entities merge together.  If that fails, each is tried alone, so that one that cannot
        merge does not stop the others; it is named in the log, and the error is raised at the end.
        What an earlier attempt of this run committed is not merged again.  ``stop_after`` ends the
        run after so many entities, as a crash would.
        """
        begin = now_text()
        late: list[tuple[str, str]] = []
        try:
            done = self.tables.merged(self.run_id, self.start)
            late = self.waiting()
            todo = [e for e in self.entities[:stop_after] if e not in done]
            try:
                if todo:
                    self.merge(todo, late)
            except Exception as exc:
                for entity in todo if len(todo) > 1 else []:
                    try:
                        self.merge([entity], late)
                    except Exception as why:
                        self.failed[entity] = str(why)
                self.failed = self.failed or ({todo[0]: str(exc)} if len(todo) == 1 else {})
            if stop_after is not None and stop_after < len(self.entities):
                raise InterruptedError(f"stopped after {stop_after} merges")
            if self.failed:
                raise RuntimeError("; ".join(f"{e} failed: {why}" for e, why in self.failed.items()))
            message = self.totals()[-1][-1]
        except Exception as exc:
            append_log(self.spark, self.log, "ERROR", str(exc), begin, now_text())
            raise
        if late:
            message = f"{message}; waiting for complete scans: {', '.join(f'{e} of {s}' for e, s in late)}"
        append_log(self.spark, self.log, "ERROR" if late else "SUCCESS", message, begin, now_text())
        return self.actions()

    def totals(self) -> list[tuple[str, int, int, str]]:
        """``(entity, inserted, updated, message)`` for every entity and for all, as counted while merging."""
        done = self.tables.merged(self.run_id, self.start)
        rows = [(e, *done.get(e, (0, 0))) for e in self.entities]
        rows.append(("all", sum(r[1] for r in rows), sum(r[2] for r in rows)))
        return [(*r, f"Number of rows inserted: {r[1]} / Updated: {r[2]}") for r in rows]

    def counts(self) -> DataFrame:
        """Keys inserted, updated and kept per entity and active source, zeros included."""
        pairs = with_entities(active_sources(self.tenants).select("source"), self.entities)
        counted = self.actions().groupBy("entity", "source").agg(
            *[F.count_if(F.col("action") == a).alias(n) for a, n in (("insert", "inserted"), ("update", "updated"), ("keep", "kept"))])
        return pairs.join(counted, ["entity", "source"], "left").fillna(0, ["inserted", "updated", "kept"])


def sync_run(L: Landing, job: str, entities: Sequence[str] = FACT_ENTITIES, next_landing: bool = False, **more) -> SyncRun:
    """A run from the warehouse's current tables over a data directory's first or next landing."""
    bases = {e: L.table(t) for e, t in {**TARGETS, "activities": "current_activities"}.items() if e in entities}
    pages = L.next_pages if next_landing else L.api_pages
    links = None if not {"stages", "activities"} & set(entities) else L.next_links if next_landing else L.link_pages
    options = {"run_dir": new_run_dir(L.spark, job), "bases": bases, **more}
    return SyncRun(L.spark, L.tenants, pages, links=links, entities=entities, **options)


# ---------------------------------------------------------------- jobs

def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of the fact entities: stage, merge into the targets, log; returns the actions."""
    return sync_run(landing(spark, data_dir), "fact_load").run()


def sync_restart(spark: SparkSession, data_dir: str, stop_after: int = 1) -> DataFrame:
    """A run stopped after ``stop_after`` merges and restarted: the targets equal an uninterrupted run's."""
    L = landing(spark, data_dir)
    first = sync_run(L, "sync_restart")
    try:
        first.run(stop_after=stop_after)
    except InterruptedError:
        pass
    return sync_run(L, "sync_restart", run_dir=first.run_dir).run().select(*KEY, "updated_at")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application batch merged into its target on (id, source)."""
    run = sync_run(landing(spark, data_dir), "upsert", ["job_application"])
    run.merge(run.entities)
    rows = run.tables.read("job_application")
    return rows.select("id", "source", instant("attributes_updated_at").alias("updated_at"), F.col("run").isNotNull().alias("from_batch"))


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application batch staged as text per source, read back."""
    staged = sync_run(landing(spark, data_dir), "staging_append", ["job_application"]).staged("job_application")
    columns = ["id", "attributes_updated_at", "relationships_reject_reason_data_id", "country", "source", "creation_dtm"]
    missing = [F.lit(None).cast("string").alias(c) for c in columns if c not in staged.columns]
    return staged.select("*", *missing).select(*columns).distinct()


def refresh_all_for(L: Landing, staged: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Pair staged entities with targets by name, merge each, and report the counts.

    The pairing is checked before anything is written; a staged entity without a target, or
    a target without a staged entity, fails the job with no rows.
    """
    entities = check_pairing(staged, targets)
    run = sync_run(L, "refresh_all", entities)
    run.run()
    return L.spark.createDataFrame(run.totals(), "entity string, inserted bigint, updated bigint, message string")


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every staged entity into the target of the same name; totals and the summary message."""
    return refresh_all_for(landing(spark, data_dir), FACT_ENTITIES, list(TARGETS))


def run_log_append(spark: SparkSession, data_dir: str, start: str = "2025-01-06T08:00:00Z", end: str = "2025-01-06T08:20:00Z") -> DataFrame:
    """The run log with one more row for this run (append only, earlier rows untouched)."""
    L = landing(spark, data_dir)
    path = new_run_dir(spark, "run_log_append") + "/run_log"
    L.run_log.write.parquet(path)
    message = merge_counts_of(fact_actions(L)).filter(F.col("entity") == "all").first()["message"]
    times = [local_text(_dt.datetime.fromisoformat(t.replace("Z", "+00:00"))) for t in (start, end)]
    append_log(spark, path, "SUCCESS", message, *times)
    return read_back(spark, path)


def staging_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage this run's entities, then empty every non-empty staging table; one row per table."""
    L = landing(spark, data_dir)
    root = new_run_dir(spark, "staging_reset") + "/staging"
    recs = api_records(L.api_pages).select("source", "entity", "page_id", "position", F.to_json("rec").alias("record"))
    recs.write.partitionBy("entity").parquet(f"{root}/landed")
    landed = read_back(spark, f"{root}/landed", recs.schema)
    rows = []
    for e in ENTITIES:
        landed.filter(F.col("entity") == e).drop("entity").write.parquet(f"{root}/api_{e}")
        n = spark.read.parquet(f"{root}/api_{e}").count()
        if n:
            # The table was written by this run, so this run may empty it.
            landed.limit(0).drop("entity").write.mode("overwrite").parquet(f"{root}/api_{e}")
        rows.append((f"api_{e}", n, n > 0))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, emptied boolean")


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the six dimensions for active sources: staged as text and upserted on (id, source)."""
    run = sync_run(landing(spark, data_dir), "dimension_load", DIM_ENTITIES)
    run.run()
    return dimension_names(run.batch)


def dimension_names(records: DataFrame) -> DataFrame:
    """Newest copy of each dimension record with its name and, for users, department and location."""
    user = F.col("entity") == "users"
    named = records.select(
        *KEY, "page_id", "position",
        F.when(F.col("entity") == "reject_reasons", jstr("rec", "attributes", "reason")).otherwise(jstr("rec", "attributes", "name")).alias("name"),
        *[F.when(user, jstr("rec", "relationships", r, "data", "id")).alias(f"{r}_id") for r in ("department", "location")],
    )
    return latest_per_key(named, KEY, [F.col("page_id").desc(), F.col("position").desc()]).drop("page_id", "position")


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run for all eleven entities; counts of the facts per active source that has any."""
    run = sync_run(landing(spark, data_dir), "incremental_sync", LOADS["FULL"], wait=True)
    run.run()
    due = run.batch.select("entity", "source").distinct().withColumn("due", F.lit(True))
    counts = run.counts().filter(F.col("entity").isin(*FACT_ENTITIES)).join(F.broadcast(due), ["entity", "source"], "left")
    some = F.col("due") | (F.col("inserted") + F.col("updated") + F.col("kept") > 0)
    return counts.filter(some).select("entity", "source", "inserted", "updated", "kept")


def scheduled_runs(spark: SparkSession, data_dir: str, loads: Sequence[str] = ("DIM", "FACT", "FULL")) -> DataFrame:
    """Runs in a row by load type, each starting from the targets that the one before wrote.

    The last run takes the next landing, the others the first.  One row per run, entity of its
    load type and active source.
    """
    if unknown := [t for t in loads if t not in LOADS]:
        raise ValueError(f"unknown load type {unknown[0]!r}; expected one of {sorted(LOADS)}")
    L = landing(spark, data_dir)
    root = new_run_dir(spark, "scheduled_runs")
    out = None
    for n, load in enumerate(loads, 1):
        run = sync_run(L, "scheduled_runs", LOADS[load], n == len(loads), run_dir=f"{root}/run-{n}", targets=f"{root}/targets", log=f"{root}/log", wait=True)
        run.run()
        # The next run changes the targets, so this run's counts are taken now.
        counts = run.counts().select(F.lit(n).alias("run"), "entity", "source", "inserted", "updated", "kept").checkpoint()
        out = counts if out is None else out.unionByName(counts)
    return out


def incomplete_scan_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """A landing in which some scans broke off: what was due and what merged, per active source and entity."""
    run = sync_run(landing(spark, data_dir), "incomplete_scan_sync", LOADS["FACT"], next_landing=True, wait=True)
    run.run()
    late = spark.createDataFrame([(*pair, True) for pair in run.waiting()], "parent string, source string, late boolean")
    due = run.batch.select("entity", "source", "id")
    for e in ("stages", "activities"):
        due = due.unionByName(run.staged(e).select(F.lit(e).alias("entity"), "source", "id"))
    due = due.groupBy("entity", "source").agg(F.count_distinct("id").alias("due"))
    rows = with_entities(active_sources(run.tenants).select("source"), LOADS["FACT"]).join(due, ["entity", "source"], "left").fillna(0, ["due"])
    child_of = F.when(F.col("entity") == "stages", "job_application").when(F.col("entity") == "activities", "candidate").otherwise(F.col("entity"))
    rows = rows.withColumn("parent", child_of).join(F.broadcast(late), ["parent", "source"], "left").withColumn("complete", F.col("late").isNull())
    waits = ~F.col("complete") & (F.col("entity") == F.col("parent"))
    return rows.select("entity", "source", "complete", "due", F.when(waits, 0).otherwise(F.col("due")).cast("bigint").alias("merged"))


def bucketed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next landing merged into bucketed targets: each key's bucket, and whether it was rewritten."""
    run = sync_run(landing(spark, data_dir), "bucketed_targets", next_landing=True)
    run.tables.merge(run._staging[0].limit(0), run.entities, "first")  # the earlier tables, so that the batch finds buckets
    run.run()
    return run.tables.read(*run.entities).select(
        "entity", "source", "id", F.col("updated_at_instant").alias("updated_at"), "bucket", F.col("merge").startswith(run.run_id).alias("rewritten"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs over successive landings merge at the same time; each key with the run its version comes from.

    Both read their marks before either commits.  The one that commits second finds the other's
    commit and merges again from there, and the newer version of a key stays.
    """
    L = landing(spark, data_dir)
    root = new_run_dir(spark, "overlapping_runs")
    runs = [sync_run(L, "overlapping_runs", next_landing=later, run_dir=f"{root}/{name}", targets=f"{root}/targets", log=f"{root}/log")
            for name, later in (("A", False), ("B", True))]
    for run in runs:
        run.staged(run.entities[0])
    with ThreadPoolExecutor(len(runs)) as both:
        list(both.map(lambda run: run.run(), runs))
    return runs[0].tables.read(*FACT_ENTITIES).select("entity", "source", "id", F.col("updated_at_instant").alias("updated_at"), "run")


def watermark_catchup(spark: SparkSession, data_dir: str, chunk: int = 1000) -> DataFrame:
    """Catch a stale target up in cycles of at most ``chunk`` records per (entity, source).

    Changes are numbered once in (updated-at, id) order, which fixes where each cycle begins,
    also between records of one instant.  A cycle adds only its own chunk to the change table,
    and the cycles end when every change has been taken.
    """
    L = landing(spark, data_dir)
    run = new_run_dir(spark, "watermark_catchup")
    order: list[Column] = [F.col("updated_at").asc(), F.col("id").asc()]
    numbered = group_sequence(latest_records(fact_batch(L).select(*KEY, "updated_at", "page_id", "position")).select(*KEY, "updated_at"), ["entity", "source"], order)
    numbered.withColumn("cycle", F.floor((F.col("seq") - 1) / chunk).cast("int")).drop("seq").write.partitionBy("cycle").parquet(f"{run}/due")
    due = read_back(spark, f"{run}/due", "entity string, source string, id string, updated_at timestamp, cycle int")
    cycles = due.agg(F.max("cycle")).first()[0]
    cycles = 0 if cycles is None else cycles + 1
    for n in range(cycles):
        due.filter(F.col("cycle") == n).drop("cycle").write.mode("append").parquet(f"{run}/changes")
    changes = read_back(spark, f"{run}/changes", due.drop("cycle").schema).withColumnRenamed("updated_at", "changed_at")
    merged = target_keys(L).join(changes, list(KEY), "full_outer")
    return merged.select(*KEY, F.coalesce("changed_at", "updated_at").alias("updated_at"), F.lit(cycles).cast("int").alias("cycles"))
