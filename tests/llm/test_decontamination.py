from helpers import prose

from feedmerge.llm.decontamination import contained_items, drop_contaminated


def parts(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_search_finds_what_brute_force_finds(spark):
    items = [(i, prose(100 + i, 9 + 3 * i)) for i in range(20)]
    docs = []
    for i in range(60):
        held = items[i % 20][1].split()
        cut = held[: len(held) - i // 12]  # some documents hold all of an item, others less
        docs.append((i, f"{prose(i, 40)} {' '.join(cut)} {prose(1000 + i, 500 * (i % 3))}"))
    want = {
        (d, i): len(parts(text) & parts(item)) / len(parts(item))
        for d, text in docs for i, item in items if len(parts(text) & parts(item)) >= 0.8 * len(parts(item))
    }
    assert 20 < len(want) < 60
    for rows in (1_000_000, 0):  # sketches broadcast, and joined by a shuffle
        got = contained_items(
            spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"), broadcast_rows=rows)
        assert {(r.doc_id, r.item_id): r.containment for r in got.collect()} == want


def test_odd_rows(spark):
    item = prose(1, 30)
    docs = spark.createDataFrame(
        [(1, item.upper().replace(" ", ",\n"), 0), (2, None, 0), (3, "", 0), (4, "two words", 0), (5, "two words more", 0), (1, item, 0), (None, item, 0)],
        "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, " "), (4, "Two words!"), (None, item)], "item_id bigint, text string")
    assert sorted((r[0], r[1]) for r in contained_items(docs, items).collect()) == [(1, 1), (4, 4), (5, 4)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "None"]
    assert contained_items(docs.limit(0), items).count() == contained_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    items = [(1, "Ada Lovelace wrote"), (2, "forty-two"), (3, "no"), (4, prose(7, 30))]
    docs = [(i, f"{prose(i, 200)} {text} {prose(i + 50, 200)}") for i, text in enumerate(["ada lovelace, wrote", "Forty two", "ada wrote lovelace", "NO!", items[3][1]])]
    words = {i: [w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split()] for i, text in docs}
    want = {(d, i) for d, held in words.items() for i, item in items[:3]
            for own in [item.lower().replace("-", " ").split()] if any(held[k:k + len(own)] == own for k in range(len(held)))} | {(4, 4)}
    got = contained_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) >= 4
