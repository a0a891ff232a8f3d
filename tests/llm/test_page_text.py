from helpers import prose, rows_by

from feedmerge.llm.page_text import extract_text, line_keys, page_lines, shared_lines


def page(body, title="T"):
    return f"<html><head><title>{title}</title><script>var a='</p>';</script><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_without_template_parts(spark):
    html = page(
        "<nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; line</h1><p>One\n <b>bold</b>&nbsp;word<br>more<p>Two &lt;x&gt;"
        "<form>Name <input></form><aside>See also</aside><div class='user-comments'><p>First!</p></div><p>Three</p></article><footer>&copy; x</footer>")
    pages = spark.createDataFrame([(1, "http://a.com/x", html), (2, "http://a.com/y", html), (3, None, None), (4, "u", ""), (1, "http://a.com/x", html)],
                                  "page_id bigint, url string, html string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text"] and got.count() == 5
    by_id = rows_by(got, "page_id")
    assert by_id[1].text == by_id[2].text == "Head & line\nOne bold word more\nTwo <x>\nThree"
    assert by_id[3].text == by_id[4].text == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_lines_shared_with_the_nearest_page_go(spark):
    texts = {i: [prose(10 * i + k, 8) for k in range(3)] for i in range(12)}
    def body(i):
        side = f"{'News' if i < 6 else 'Sport'} desk"
        return page(f"<div>Site name</div><div>{side}</div>" + "".join(f"<div>{t}</div>" for t in texts[i]) + "<div>All rights reserved</div>")
    rows = [(i, f"http://a.com/{'news' if i < 6 else 'sport'}/{i}", body(i)) for i in range(12)] + [(20, "http://alone.com/", body(1))]
    for block in (1000, 4, 1):  # the host whole, and cut into ranges
        got = rows_by(extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), pages_per_block=block), "page_id")
        paired = [i for i in range(12) if got[i].text == "\n".join(texts[i])]
        assert len(paired) == 12 and len(got) == 13
        assert got[20].text.startswith("Site name\nNews desk")


def test_alignment_is_a_longest_common_subsequence():
    def keys(words):
        return line_keys([(w, False, "") for w in words])

    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    for a, b in (("abcde", "ace"), ("abcd", "dcba"), ("xaybzc", "abc"), ("", "a"), ("abcdefgh", "badcfehg")):
        assert len(shared_lines(keys(a), keys(b))) == longest(a, b)


def test_pages_that_differ_in_the_query_only_meet_their_neighbour(spark):
    texts = [prose(900 + i, 8) for i in range(12)]
    rows = [(i, f"http://a.com/index.php?id={100 + i if i < 6 else 200 + i}", page(f"<div>{'News' if i < 6 else 'Sport'} desk</div><div>{t}</div>")) for i, t in enumerate(texts)]
    for block in (1000, 2):
        got = rows_by(extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), pages_per_block=block), "page_id")
        assert [got[i].text for i in range(12)] == texts


def test_a_page_of_unclosed_tags_is_parsed_in_one_go():
    lines = page_lines("<div>x<b>y" * 100_000)
    assert len(lines) == 100_000


def test_broken_markup_keeps_its_text():
    text = [t for t, _, _ in page_lines("<p>a<b>b</p></i><div>c<p>d &unknown; <3 </div")]
    assert text[0] == "ab" and "c" in text and text[-1].startswith("d &unknown;")
