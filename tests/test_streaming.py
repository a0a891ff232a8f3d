"""The fact sync as a stream, over a small made-up feed that arrives in files."""

import shutil

from feed import PAGE, body, page, record, write_feed

from feedmerge.plans.common import landing
from feedmerge.sinks.targets import TargetTables
from feedmerge.streaming import run_fact_sync


def state(targets):
    return {(r["entity"], r["id"]): (r["updated_at_instant"].isoformat(), r["run"]) for r in targets.read("job", "candidate").collect()}


def test_a_replayed_micro_batch_changes_nothing(spark, tmp_path):
    stored = [{"id": i, "source": "s1", "attributes_updated_at": "2024-04-01T00:00:00Z", "creation_dtm": "1"} for i in "17"]
    L = landing(spark, write_feed(spark, tmp_path / "feed", job=stored))
    arrived = [[page(1, "s1", "job", body([record("1", "2024-05-02T00:00:00Z"), record("old", "2024-03-01T00:00:00Z")]))],
               [page(2, "s1", "job", body([record("1", "2024-05-01T00:00:00Z"), record("2")])), page(3, "s1", "candidate", "broken")]]
    for rows in arrived:
        spark.createDataFrame(rows, PAGE).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    targets = TargetTables(spark, str(tmp_path / "targets"), {"job": L.current_jobs})
    schema = L.api_pages.schema

    def stream():
        run_fact_sync(spark, str(tmp_path / "landing"), schema, L.tenants, targets, str(tmp_path / "out"))

    stream()
    first = state(targets)
    assert {k: v[0][:10] for k, v in first.items()} == {
        ("job", "1"): "2024-05-02", ("job", "2"): "2024-05-01", ("job", "7"): "2024-04-01"}  # a late older version loses
    commits = targets.number()
    # As after a crash between the merge and the stream's own note of it.
    last = max((tmp_path / "out/_checkpoints/facts/commits").glob("[0-9]*"), key=lambda f: int(f.name))
    for n, file in enumerate((last, last.with_name(f".{last.name}.crc"))):
        shutil.move(file, tmp_path / f"lost-{n}")
    stream()
    assert targets.number() == commits and state(targets) == first
    assert spark.read.parquet(str(tmp_path / "out/rejects")).count() == 1
