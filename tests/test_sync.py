"""The sync on the given tables and on small made-up feeds: nothing is lost, doubled or rewritten in vain."""

import os

import pytest
from feed import body, page, record, write_feed
from pyspark.sql import functions as F

from feedmerge.plans import sync
from feedmerge.plans.common import landing
from feedmerge.plans.facts import fact_actions, merge_counts_of
from feedmerge.plans.sync import LOADS, sync_run
from feedmerge.sinks.targets import TargetTables
from feedmerge.sinks.workspace import workspace_root


def state(df, *columns):
    return {(r["source"], r["id"]): tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def log_of(spark, run):
    return [(r["log_type"], r["log_message"]) for r in spark.read.parquet(run.log).orderBy("end_dtm").collect()]


def test_second_run_inserts_nothing(spark, data_root):
    L = landing(spark, os.path.join(data_root, "sf0.001"))
    first = sync_run(L, "test-first")
    a1 = first.run()
    counts = {r["entity"]: r for r in merge_counts_of(a1).collect()}
    assert counts["all"]["inserted"] + counts["all"]["updated"] == a1.filter(F.col("action") != "keep").count()
    assert sorted(a1.collect()) == sorted(fact_actions(L).collect())
    a2 = sync_run(L, "test-second", targets=first.targets).run()
    assert a2.filter(F.col("action") == "insert").count() == 0
    assert sorted(a1.drop("action").collect()) == sorted(a2.drop("action").collect())


def test_refresh_refuses_unpaired_entities_before_writing(spark, data_root):
    L = landing(spark, os.path.join(data_root, "sf0.001"))
    root = workspace_root(spark).removeprefix("file:") + "/feedmerge/refresh_all"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    with pytest.raises(ValueError):
        sync.refresh_all_for(L, ["job", "candidate", "stages"], ["job", "candidate"])
    assert (set(os.listdir(root)) if os.path.isdir(root) else set()) == before


def test_a_stopped_run_goes_on_where_it_stopped(spark, data_root):
    L = landing(spark, os.path.join(data_root, "sf0.001"))
    for stop in (0, 2):
        stopped = sync_run(L, "test-stopped")
        with pytest.raises(InterruptedError):
            stopped.run(stop_after=stop)
        again = sync_run(L, "test-stopped", run_dir=stopped.run_dir)
        assert sorted(again.run().collect()) == sorted(fact_actions(L).collect())
        assert [kind for kind, _ in log_of(spark, again)] == ["ERROR", "SUCCESS"]


def test_merge_takes_the_whole_row_and_keeps_the_greatest_instant(spark, tmp_path):
    old = "2024-01-01T00:00:00.000Z"
    feed = write_feed(
        spark, tmp_path, [page(1, "007", "candidate", body([record("1", phone=None), record("3")]))], sources=["007"],
        candidate=[
            {"id": "1", "source": "007", "attributes_updated_at": old, "attributes_phone": "1234567", "attributes_email": "a@b", "creation_dtm": "1"},
            {"id": "2", "source": "007", "attributes_updated_at": "2024-03-01T00:00:00.000Z", "attributes_email": "older", "creation_dtm": "1"},
            {"id": "2", "source": "007", "attributes_updated_at": old, "attributes_email": "newer", "creation_dtm": "2"},
        ])
    run = sync_run(landing(spark, feed), "test-whole-row", ["candidate"])
    run.run()
    got = state(run.tables.read("candidate"), "attributes_phone", "attributes_email", "updated_at_instant")
    assert set(got) == {("007", "1"), ("007", "2"), ("007", "3")}  # the source stays text
    assert got["007", "1"][:2] == (None, None)  # no record of the batch has an email
    assert got["007", "2"][1] == "newer" and got["007", "2"][2].month == 3


def test_first_load_without_any_rows(spark, tmp_path):
    feed = write_feed(spark, tmp_path, [page(1, "s1", "job", body([record("9")]))])
    got = {(r["entity"], r["action"]) for r in sync.fact_load(spark, feed).collect()}
    assert got == {("job", "insert")}
    rows = {r["entity"]: (r["inserted"], r["updated"]) for r in sync.refresh_all(spark, feed).collect()}
    assert rows == {"job": (1, 0), "job_application": (0, 0), "candidate": (0, 0), "all": (1, 0)}


def test_names_that_would_collide_keep_their_values(spark, tmp_path):
    twins = {"id": "1", "attributes": {"updated-at": "2024-05-01T00:00:00Z", "cover-letter": "a", "cover_letter": "b", "Cover-Letter": "c"}}
    run = sync_run(landing(spark, write_feed(spark, tmp_path, [page(1, "s1", "candidate", body([twins]))])), "test-names", ["candidate"])
    run.run()
    row = run.tables.read("candidate").first().asDict()
    assert sorted(v for k, v in row.items() if "cover_letter" in k.lower()) == ["a", "b", "c"]


def test_catch_up_takes_every_record_of_one_instant(spark, tmp_path):
    records = [record(str(i)) for i in range(6)] + [record("7", "2024-05-02T00:00:00Z")]
    feed = write_feed(spark, tmp_path, [page(1, "s1", "job", body(records))])
    got = sync.watermark_catchup(spark, feed, chunk=2).collect()
    assert len(got) == 7 and {r["cycles"] for r in got} == {4}


def test_an_incomplete_scan_waits_and_a_full_rescan_merges(spark, tmp_path):
    broken = [page(1, "s1", "job", body([record("1")], pages=2), scan=1), page(2, "s1", "candidate", body([record("5")]), scan=2)]
    rescan = [page(11, "s1", "job", body([record("1")], pages=2), 1, scan=11), page(12, "s1", "job", body([record("2")], pages=2), 2, scan=11),
              page(13, "s1", "candidate", body([]), scan=13), page(14, "s1", "job_application", body([]), scan=14)]
    L = landing(spark, write_feed(spark, tmp_path, broken, broken + rescan))
    first = sync_run(L, "test-waits", wait=True)
    got = {(r["entity"], r["id"]) for r in first.run().collect()}
    assert got == {("candidate", "5")}
    [(kind, message)] = log_of(spark, first)
    assert kind == "ERROR" and "job of s1" in message and "job_application of s1" in message
    second = sync_run(L, "test-rescan", next_landing=True, targets=first.targets, wait=True)
    assert {(r["entity"], r["id"], r["action"]) for r in second.run().collect()} == {
        ("candidate", "5", "update"), ("job", "1", "insert"), ("job", "2", "insert")}
    assert [kind for kind, _ in log_of(spark, second)] == ["SUCCESS"]
    # Without waiting, an incomplete scan merges what arrived.
    assert sync_run(L, "test-no-wait").run().count() == 2


def test_a_failing_entity_does_not_stop_the_others(spark, tmp_path, monkeypatch):
    L = landing(spark, write_feed(spark, tmp_path, [page(1, "s1", "job", body([record("1")])), page(2, "s1", "candidate", body([record("2")]))]))
    run = sync_run(L, "test-failing", ("candidate", "job"))
    whole = type(run).merge

    def merge(self, entities, hold=()):
        if "candidate" in entities:
            raise OSError("disk full")
        whole(self, entities, hold)

    monkeypatch.setattr(type(run), "merge", merge)
    with pytest.raises(RuntimeError, match="candidate failed: disk full"):
        run.run()
    assert run.tables.read("job").count() == 1 and "disk full" in log_of(spark, run)[0][1]


def stored(ids, at="2024-01-01T00:00:00Z"):
    return [{"id": str(i), "source": "s1", "attributes_updated_at": at, "creation_dtm": "1"} for i in ids]


def test_a_small_batch_rewrites_one_bucket(spark, tmp_path):
    pages = [page(1, "s1", "job", body([record("17")]))]
    L = landing(spark, write_feed(spark, tmp_path, [], pages, job=stored(range(200))))
    first = sync_run(L, "test-buckets-1", ["job"])
    first.run()
    before = first.tables.buckets("job")
    second = sync_run(L, "test-buckets-2", ["job"], next_landing=True, targets=first.targets)
    second.run()
    after = second.tables.buckets("job")
    assert len(before) > 1 and set(before) == set(after) and sum(before[b] != after[b] for b in before) == 1
    rows = second.tables.read("job")
    assert rows.count() == 200 and rows.filter(f"bucket <> pmod(xxhash64(source, id), {len(before)})").count() == 0
    bucketed = sync.bucketed_targets(spark, str(tmp_path)).filter("entity = 'job'")
    assert bucketed.filter("rewritten").select("bucket").distinct().count() == 1


def batch_of(spark, ids, at="2024-05-01 00:00:00", page_id=1, entity="job", **fields):
    """A made-up staged batch of one source."""
    fields = {"creation_dtm": "2", **fields}
    texts = ", ".join(f"'{k}', '{v}'" for k, v in fields.items())
    return spark.createDataFrame([(str(i),) for i in ids], "id string").selectExpr(
        f"'{entity}' as entity", "'s1' as source", "id", f"timestamp'{at}' as updated_at_instant", f"{page_id}L as _page_id", "0 as _position",
        f"named_struct({texts}) as fields")


def test_a_growing_target_gets_more_buckets(spark, tmp_path):
    tables = TargetTables(spark, str(tmp_path / "t"), bucket_rows=100)
    for n, upto in enumerate((150, 400, 1500)):
        tables.merge(batch_of(spark, range(upto), page_id=n), ["job"], f"run-{n}")
        rows = tables.read("job")
        assert {int(r["id"]) for r in rows.collect()} == set(range(upto))
        sizes = [r["count"] for r in rows.groupBy("bucket").count().collect()]
        assert max(sizes) <= 100 and len(sizes) == len(tables.buckets("job"))
        # A row is found in the bucket that its key names.
        assert rows.filter(f"bucket <> pmod(xxhash64(source, id), {len(sizes)})").count() == 0


def test_counts_and_marks_are_known_from_the_merges(spark, tmp_path):
    tables = TargetTables(spark, str(tmp_path / "t"))
    tables.merge(batch_of(spark, range(10)), ["job", "candidate"], "one")
    tables.merge(batch_of(spark, range(5, 12), "2024-06-01 00:00:00", 2), ["job"], "two")
    assert tables.merged("one") == {"job": [10, 0], "candidate": [0, 0]} and tables.merged("two") == {"job": [2, 5]}
    scanned = tables.read("job").groupBy("entity", "source").agg(F.max("updated_at_instant").alias("_mark"))
    assert tables.marks(["job", "candidate"]).collect() == scanned.collect()


def test_a_merge_that_another_one_overtakes_starts_over(spark, tmp_path, monkeypatch):
    tables, other = (TargetTables(spark, str(tmp_path / "t")) for _ in range(2))
    tables.merge(batch_of(spark, range(4)), ["job"], "first")
    write, overtaken = TargetTables._merged_tables, []

    def merge_slowly(self, *args):
        done = write(self, *args)
        if self is tables and not overtaken:  # the other run commits between this one's write and its commit
            overtaken.append(True)
            other.merge(batch_of(spark, [1, 2, 9], "2024-07-01 00:00:00", 3), ["job"], "newer")
        return done

    monkeypatch.setattr(TargetTables, "_merged_tables", merge_slowly)
    tables.merge(batch_of(spark, [2, 3, 8], "2024-06-01 00:00:00", 2), ["job"], "older")
    assert overtaken and tables.number() == 3
    assert {r["id"]: r["run"] for r in tables.read("job").collect()} == {
        "0": "first", "1": "newer", "2": "newer", "3": "older", "8": "older", "9": "newer"}


def test_overlapping_runs_keep_the_newer_version(spark, tmp_path):
    first = [page(1, "s1", "job", body([record("1"), record("2", "2024-05-03T00:00:00Z"), record("3")]))]
    later = [page(2, "s1", "job", body([record("2", "2024-05-02T00:00:00Z"), record("3"), record("4")]))]
    feed = write_feed(spark, tmp_path, first, later, job=stored([0, 1]))
    got = {r["id"]: r["run"] for r in sync.overlapping_runs(spark, feed).collect()}
    assert got == {"0": None, "1": "A", "2": "A", "3": "B", "4": "B"}


def test_a_load_takes_few_spark_jobs(spark, data_root):
    def jobs():
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    L = landing(spark, os.path.join(data_root, "odd"))
    before = jobs()
    sync_run(L, "test-jobs").run()
    facts = jobs()
    sync_run(L, "test-jobs", LOADS["FULL"], wait=True).run()
    assert facts - before <= 25 and jobs() - facts <= 60


def test_runs_by_load_type_start_from_the_run_before(spark, data_root):
    got = {(r["run"], r["entity"], r["source"]): r for r in sync.scheduled_runs(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert {e for n, e, _ in got if n == 1} == set(LOADS["DIM"]) and {e for n, e, _ in got if n == 3} == set(LOADS["FULL"])
    for (n, entity, source), r in got.items():
        if n == 3:
            earlier = got[1 if entity in LOADS["DIM"] else 2, entity, source]
            assert r["updated"] + r["kept"] == earlier["inserted"] + earlier["updated"] + earlier["kept"]
    with pytest.raises(ValueError):
        sync.scheduled_runs(spark, os.path.join(data_root, "sf0.001"), ("DIM", "SOME"))
