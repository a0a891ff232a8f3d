"""Operators against brute-force versions on small rows built here."""

import json
import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from feedmerge.operators import check_pairing, flatten_long, latest_per_key, leaf_paths, merge_actions, upsert
from feedmerge.operators.components import connected_components
from feedmerge.operators.sequence import group_sequence
from feedmerge.sources import parse_responses, explode_records


def _walk(obj, prefix=()):
    """Brute-force leaf walk of a parsed JSON object (the rule the operator implements)."""
    if isinstance(obj, dict) and obj:
        for k, v in obj.items():
            yield from _walk(v, prefix + (k,))
    else:
        yield prefix, obj


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


json_leaf = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=5),
                      st.lists(st.integers(0, 9), max_size=3), st.just({}))
json_obj = st.recursive(json_leaf, lambda inner: st.dictionaries(st.text("abc-._", min_size=1, max_size=3), inner, min_size=1, max_size=3), max_leaves=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["id", "attributes", "relationships", "x-y"]), json_obj, min_size=1, max_size=3), min_size=1, max_size=4))
def test_flatten_matches_brute_force(spark, records):
    body = json.dumps({"data": records})
    df = spark.createDataFrame([(1, 200, body)], "page_id long, http_status int, body string")
    recs = explode_records(parse_responses(df), ["page_id"])
    got = {(r["position"], tuple(r["keys"]), r["value"]) for r in flatten_long(recs, ["page_id", "position"]).collect()}
    want = {(i, k, _text(v)) for i, rec in enumerate(records) for k, v in _walk(rec)}
    assert got == want


def test_single_object_and_malformed_bodies(spark):
    # Made-up responses: one object, an empty list, a truncated body and a non-200 status.
    rows = [(1, 200, '{"data":{"id":"c1"}}'), (2, 200, '{"data":[]}'), (3, 200, '{"data":[{"id":'), (4, 503, "<html>")]
    df = spark.createDataFrame(rows, "page_id long, http_status int, body string")
    parsed = parse_responses(df).filter("good")
    out = explode_records(parsed, ["page_id"]).select("page_id", "position").collect()
    assert [(r[0], r[1]) for r in out] == [(1, 0)]


def test_upsert_cases(spark):
    target = spark.createDataFrame([("1", "a", "x"), ("2", "a", "y"), ("1", "b", "z")], "id string, source string, v string")
    batch = spark.createDataFrame([("1", "a", None), ("3", "a", "w"), ("3", "a", "w")], "id string, source string, v string").distinct()
    merged = upsert(target, batch, ["id", "source"], with_action=True)
    rows = {(r["id"], r["source"], r["v"], r["action"]) for r in merged.collect()}
    assert rows == {("1", "a", None, "update"), ("2", "a", "y", "keep"), ("1", "b", "z", "keep"), ("3", "a", "w", "insert")}
    again = upsert(merged.drop("action"), batch, ["id", "source"], with_action=True)
    assert {(r["id"], r["source"], r["v"]) for r in again.collect()} == {(a, b, c) for a, b, c, _ in rows}
    assert sorted(r["action"] for r in again.collect()).count("update") == 2


def test_upsert_rejects_duplicate_keys_without_order(spark):
    target = spark.createDataFrame([("1", "a", "x")], "id string, source string, v string")
    batch = spark.createDataFrame([("1", "a", "p"), ("1", "a", "q")], "id string, source string, v string")
    with pytest.raises(Exception):
        upsert(target, batch, ["id", "source"]).collect()
    one = upsert(target, batch, ["id", "source"], order_by=[F.col("v").desc()]).collect()
    assert [(r["id"], r["v"]) for r in one] == [("1", "q")]


def test_merge_actions_null_keys_and_key_mapping(spark):
    target = spark.createDataFrame([(None, "a", "t1"), ("1", "a", "t2")], "id string, source string, c string")
    batch = spark.createDataFrame([(None, "a", "b1"), ("1", "a", "b2")], "act_key string, tenant string, c string")
    m = merge_actions(target, batch, ["id", "source"], batch_keys=["act_key", "tenant"]).collect()
    assert sorted((str(r["id"]), r["action"]) for r in m) == [("1", "update"), ("None", "insert"), ("None", "keep")]
    with pytest.raises(ValueError):
        merge_actions(target, batch, ["id", "source"], batch_keys=["act_key"])


def test_pairing_by_name():
    assert check_pairing(["job", "candidate"], ["candidate", "job"]) == ["candidate", "job"]
    with pytest.raises(ValueError):
        check_pairing(["job", "candidate", "stages"], ["job", "candidate"])


def test_group_sequence_matches_row_number(spark):
    rnd = random.Random(7)
    # One hot group holds most rows, as a large source would.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, i int")
    got = {(r["g"], r["i"]): r["seq"] for r in group_sequence(df, ["g"], [F.col("k"), F.col("i")], partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[(g, r[2])] = n
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = [(n, f"k{rnd.randint(0, 60)}") for n in nodes for _ in range(rnd.randint(0, 2))]
    links += [("lonely", None)]
    df = spark.createDataFrame(links, "node string, key string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    parent = {n: n for n, _ in links}
    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for n, k in links:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in comps.values() for n in ms}
    assert got == want


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 7), ("b", None, 1), ("b", 2, 0)], "k string, ts int, page int")
    out = latest_per_key(df, ["k"], [F.col("ts").desc_nulls_last(), F.col("page").desc()]).collect()
    assert sorted((r["k"], r["ts"], r["page"]) for r in out) == [("a", 1, 7), ("b", 2, 0)]


keys_st = st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]), st.sampled_from(["a", "b"]), st.integers(0, 3)),
                   max_size=8)


def test_flatten_and_columns_reach_any_depth(spark):
    nested = {"leaf": 1, "none": None}
    for level in reversed(range(15)):
        nested = {f"k{level}": nested, "s": level, "empty": {}}
    mixed = [{"a": {"b": 1}}, {"a": 2}, {"a": None}]
    rows = [("deep", "s", json.dumps(nested)), *[("mixed", "s", json.dumps(m)) for m in mixed]]
    df = spark.createDataFrame(rows, "entity string, source string, j string").select("entity", "source", F.parse_json("j").alias("rec"))
    flat = {(r["entity"], r["path"]): r["value"] for r in flatten_long(df, ["entity"]).collect()}
    deepest = tuple(f"k{n}" for n in range(15))
    assert flat["deep", ".".join([*deepest, "leaf"])] == "1" and flat["deep", ".".join([*deepest[:12], "empty"])] == "{}"
    assert len([p for e, p in flat if e == "deep"]) == 32
    paths, _ = leaf_paths(df)
    assert set(paths["deep"]) == {tuple(p.split(".")) for e, p in flat if e == "deep"}
    assert paths["mixed"] == [("a",), ("a", "b")]


@settings(max_examples=10, deadline=None)
@given(keys_st, keys_st)
def test_upsert_properties(spark, target_rows, batch_rows):
    schema = "id string, source string, v int"
    target = spark.createDataFrame(target_rows, schema).dropDuplicates(["id", "source"])
    batch = spark.createDataFrame(batch_rows, schema)
    once = upsert(target, batch, ["id", "source"], order_by=[F.col("v").desc()], with_action=True).collect()
    non_null = [(r["id"], r["source"]) for r in once if r["id"] is not None]
    assert len(non_null) == len(set(non_null))
    changed = sum(1 for r in once if r["action"] in ("insert", "update"))
    # The batch keeps one row per (id, source); that reduction groups NULL ids per source.
    assert changed == len({(r[0], r[1]) for r in batch_rows})
    # Applying the batch again changes nothing for non-NULL keys; NULL keys never match,
    # so their batch rows are inserted again.
    merged = spark.createDataFrame([tuple(r[:3]) for r in once], schema)
    twice = upsert(merged, batch, ["id", "source"], order_by=[F.col("v").desc()]).collect()
    keyed = lambda rows: sorted((tuple(r[:3]) for r in rows if r["id"] is not None), key=str)
    assert keyed(twice) == keyed(once)
    null_batch = len({r[1] for r in batch_rows if r[0] is None})
    assert len(twice) - len(keyed(twice)) == len(once) - len(keyed(once)) + null_batch
