import random

from helpers import rows_by

from feedmerge.llm.url_templates import filter_urls, rejected_shapes

RULES = {"net/": "block", "shop.net/en/": "allow", "org/a/": "allow"}


def test_rules_cover_subdomains_and_the_longest_wins(spark):
    urls = {
        1: ("http://x.net/", "x.net", "/", "net/", "block"), 2: ("https://SHOP.net/en/1?a=/b", "shop.net", "/en/1", "shop.net/en/", "allow"),
        3: ("https://a.shop.net/EN/1", "a.shop.net", "/EN/1", "net/", "block"), 4: ("http://fishnet/x", "fishnet", "/x", None, "allow"),
        5: ("http://x.net", "x.net", "", None, "allow"), 6: (None, "", "", None, "allow"), 7: ("no url", "", "", None, "allow"),
        8: ("http://w.org/a/b#c/d", "w.org", "/a/b", "org/a/", "allow"), 9: ("http://net/q", "net", "/q", "net/", "block"), 10: ("", "", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "old") for i, u in urls.items()] + [(1, urls[1][0], "old")], "page_id bigint, url string, host string")
    got = filter_urls(pages, RULES)
    assert got.count() == 11
    assert {i: (r.url, r.host, r.path, r.rule, r.verdict) for i, r in rows_by(got, "page_id").items()} == urls
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_templates_with_a_bad_record_are_rejected(spark):
    rows = []
    for i in range(400):  # numbers and many different names become wildcards
        rows.append(("h.com", ["ads", "*"], True if i % 2 else None))
        rows.append(("h.com", ["news", f"title-{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}"], False if i % 2 else None))
        rows.append(("h.com", ["tags", f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}"], True if i % 4 else None))
        rows.append(("new.com", ["ads", "*"], None))
    got = rejected_shapes(spark.createDataFrame(rows, "host string, shape array<string>, bad boolean")).distinct().collect()
    assert {(r.host, r["shape"][0]) for r in got} == {("h.com", "ads"), ("h.com", "tags")}
    assert len(got) == 101


def python_rejected(urls, max_names=32, min_share=0.05, min_z=2.0, smoothing=1.0, purity=0.7):
    """The template tree in plain Python, one host's template at a time."""
    def judge(rows, level):
        known = [b for _, b in rows if b is not None]
        groups = {}
        for shape, b in rows:
            groups.setdefault(shape[level] if len(shape) > level else "", []).append((shape, b))
        if not 0 < sum(known) < len(known) or all(len(s) <= level for s, _ in rows):
            return {s for s, _ in rows} if (sum(known) + smoothing) / (len(known) + 2 * smoothing) >= purity else set()
        branches = {}
        for name, members in groups.items():
            own = [b for _, b in members if b is not None]
            rest = len(known) - len(own)
            alike = False
            if own and rest:
                share = sum(known) / len(known)
                error = (share * (1 - share) * (1 / len(own) + 1 / rest)) ** 0.5
                alike = abs(sum(own) / len(own) - (sum(known) - sum(own)) / rest) <= min_z * error
            step = "" if name == "" else "/*" if len(groups) > max_names and len(members) < min_share * len(rows) else "/~" if alike else "/" + name
            branches.setdefault(step, []).extend(members)
        found = set()
        for members in branches.values():
            found |= judge(members, level + 1)
        return found

    hosts = {}
    for host, shape, b in urls:
        hosts.setdefault(host, []).append((tuple(shape), b))
    return {(host, shape) for host, rows in hosts.items() for shape in judge(rows, 0)}


def test_the_tree_equals_one_in_plain_python(spark):
    rng = random.Random(5)
    rows = []
    for host in ("a.com", "b.com", "c.com"):
        for _ in range(500):  # paths of equal depth, bad mostly under some branches
            shape = [rng.choice("xyz") for _ in range(4)]
            bad = rng.random() < (0.95 if shape[1] == "x" and shape[3] != "z" else 0.03)
            rows.append((host, shape, None if rng.random() < 0.3 else bad))
    got = rejected_shapes(spark.createDataFrame(rows, "host string, shape array<string>, bad boolean"))
    want = python_rejected(rows)
    assert want and {(r.host, tuple(r["shape"])) for r in got.collect()} == want


def test_a_bad_template_far_down_is_rejected_alone(spark):
    top = ["a", "b", "c", "d", "e"]
    rows = [("h.com", [*top, kind, "*"], kind == "bad") for kind in ("bad", "good", "fine") for _ in range(30)]
    got = rejected_shapes(spark.createDataFrame(rows, "host string, shape array<string>, bad boolean"))
    assert {r["shape"][5] for r in got.collect()} == {"bad"}


def test_words_of_unwanted_sites_count_only_together(spark):
    # Addresses made up for the test.
    urls = [f"http://win-casino.example/{w}/{i}" for i, w in enumerate(("en", "fr", "de"))]
    clean = [f"http://health.example/topics/{i}" for i in range(30)] + ["http://health.example/topics/poker", "http://one.example/bets"]
    got = filter_urls(spark.createDataFrame([(u,) for u in urls + clean], "url string"), {})
    assert {r.url for r in got.filter("verdict = 'block'").collect()} == set(urls)
