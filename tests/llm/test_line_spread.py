from helpers import prose, rows_by

from feedmerge.llm.line_spread import drop_widespread_lines, widespread_lines


def test_only_lines_on_many_sites_go(spark):
    wide, narrow, short = prose(1, 9), prose(2, 9), "Read more"
    rows = []
    for i in range(40):
        lines = [prose(100 + i, 12), wide if i % 2 else f"  {wide} ", short, narrow]
        rows.append((i, "\n".join(lines), f"s{i % 8}" if i < 36 else None))
    rows = [(i, t.replace(narrow, "") if s not in ("s0", "s1") else t, s) for i, t, s in rows]
    docs = spark.createDataFrame([*rows, (50, None, "s1"), (51, "", "s1"), (52, wide, "s2"), (None, wide + "\nend", "s3"), (52, wide, "s2")],
                                 "doc_id bigint, text string, source string")
    got = drop_widespread_lines(docs, min_sites=5)
    assert got.count() == docs.count()
    by_id = rows_by(got, "doc_id")
    for i, text, _ in rows:
        assert by_id[i].text == "\n".join(line for line in text.split("\n") if line.strip() not in (wide, short)) and by_id[i].n_lines_cut == 2
    assert (by_id[50].text, by_id[51].text, by_id[52].text, by_id[None].text) == (None, "", "", "end")


def test_short_lines_and_lines_without_spaces_go_too(spark):
    lines = ["All rights reserved.", "Menu", "版权所有违者必究"]
    rows = [(i, "\n".join([prose(i, 9), "", *lines, f"Own {i}"]), f"s{i}") for i in range(6)]
    got = rows_by(drop_widespread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")), "doc_id")
    assert all(got[i].text == f"{prose(i, 9)}\n\nOwn {i}" and got[i].n_lines_cut == 3 for i in range(6))


def test_spread_near_and_far_from_the_threshold_is_exact(spark):
    lines = [(line, f"site{s}") for line in range(1, 60) for s in range(line) for _ in range(2)]
    got = widespread_lines(spark.createDataFrame(lines, "line bigint, site string"), min_sites=30)
    assert sorted(r.line for r in got.collect()) == list(range(30, 60))
    assert widespread_lines(spark.createDataFrame([], "line bigint, site string"), 5).count() == 0


def test_documents_without_an_id_are_kept_apart(spark):
    wide = prose(1, 9)
    rows = [(None, f"{prose(1000 + i, 9)}\n{wide}" if i % 2 else prose(1000 + i, 9), f"s{i % 9}") for i in range(200)]
    got = drop_widespread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert sorted((r.text, r.n_lines_cut) for r in got.collect()) == sorted((prose(1000 + i, 9), i % 2) for i in range(200))
