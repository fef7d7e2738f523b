import datetime as dt
import itertools

import numpy as np

from stationflow.llm import main_text, nearest, url_lists


def test_minimum_cut_matches_all_labellings():
    luck = np.random.default_rng(0)
    for _ in range(200):
        n = int(luck.integers(1, 8))
        content, boilerplate = luck.random(n), luck.random(n)
        edges = [(a, b, luck.random() / 2) for a, b in itertools.combinations(range(n), 2) if luck.random() < 0.6]
        cost = lambda label: sum(content[i] if x else boilerplate[i] for i, x in enumerate(label)) + sum(w for a, b, w in edges if label[a] != label[b])
        best = min(cost(x) for x in itertools.product([False, True], repeat=n))
        assert abs(cost(main_text.minimum_cut(content, boilerplate, edges)) - best) < 1e-9


def test_main_text_of_made_up_pages(spark):
    page = """<html><head><title>no</title><script>var x="</p>";</script></head><body><header><a href=/>Home</a></header>
      <div class="cookie-notice">We use cookies.</div><main><h1>Fish &amp; chips</h1><p>First paragraph,
      with <b>bold</b> words.<p>Second one.<aside>Read also this.</aside><form>Your mail</form><p>The end of it, really.</main>
      <section id="comments"><p>I liked this a lot, thank you.</p></section><footer>&copy; 2024</footer>"""
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "just text, no markup at all.", "x"), (5, "<nav><a>One", "x")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.main_texts(pages, main_text.fit(pages)).collect()}
    assert got[1] == "Fish & chips\n\nFirst paragraph, with bold words.\n\nSecond one.\n\nThe end of it, really."
    assert got[2] == got[3] == got[5] == "" and got[4] == "just text, no markup at all."


def test_container_names_do_not_erase_the_article():
    article = "<h1>A title</h1><p>The first paragraph of the article, with some words.</p><p>And a second one, which ends it.</p>"
    whole = "A title\n\nThe first paragraph of the article, with some words.\n\nAnd a second one, which ends it."
    text = lambda page: main_text.extract(page, main_text._PRIOR)
    for page in (f"<body class='has-sidebar'>{article}</body>", f"<div class='search-page'>{article}</div>",
                 f"<div class='content no-sidebar'>{article}</div>", f"<div class='banner'><article>{article}</article></div>",
                 f"<form id='page'><main>{article}</main></form>", f"<div class='content-sidebar-wrap'><article>{article}</article></div>",
                 f"<article>{article.replace('<h1>', '<div class=entry-header><h1>').replace('</h1>', '</h1></div>')}</article>"):
        assert text(page) == whole, page
        rest = "<div class='siteFooter'><p>All about us, and more.</p></div><ul class='comment-list'><li>Nice article, thank you.</li></ul>"
        assert text(page.replace("</body>", "") + rest) == whole, page
    cards = "<div class='related'><article><p>Another article, which is not this one.</p></article></div>"
    assert text(f"<article>{article}</article>{cards}") == whole


def test_deeply_nested_pages_take_time_in_step_with_their_length():
    page = "<div>word " * 100_000
    blocks = main_text.blocks_of(page)
    assert len(blocks) == 100_000 and blocks[-1].depth == 100_001
    assert len(main_text.neighbours(blocks)) < 300_000


def test_an_empty_table_of_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert main_text.main_texts(pages, main_text.fit(pages)).count() == 0


def test_top_k_matches_a_full_search(spark):
    luck = np.random.default_rng(1)
    data = luck.integers(-50, 50, (700, 8)).astype(float)
    data[100:200] = data[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5, pivots=8, block=64).collect()}
    wanted = {}
    for q in range(0, 700, 50):
        scores = data @ data[q]
        best = sorted((-scores[i], i) for i in range(700) if i != q)[:5]
        wanted |= {(q, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    assert got == wanted
    assert nearest.top_k(vectors.limit(0), vectors, k=5).count() == 0


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda m: dt.datetime(2024, m, 1)
    records = spark.createDataFrame([
        ("bad.org", day(2), True, "spam"), ("bad.org", day(5), False, None), ("bad.org", day(5), False, None),
        ("sub.bad.org", day(4), True, "malware"), (None, day(1), True, "x"), ("late.org", None, True, "x"),
    ], "domain string, changed_at timestamp, listed boolean, reason string")
    captures = spark.createDataFrame([
        (1, "https://bad.org/a", day(1), "x"), (2, "https://WWW.Bad.org:80/a", day(2), "x"), (3, "https://bad.org", day(5), "x"),
        (4, "http://sub.bad.org/x", day(4), "x"), (5, "http://sub.bad.org/x", day(6), "x"), (6, "http://notbad.org", day(3), "x"),
        (7, None, day(3), "x"), (8, "bad.org", day(3), "x"), (9, "https://bad.org", None, "x"), (10, "https://u@bad.org./", day(3), "x"),
    ], "page_id long, url string, fetched_at timestamp, reason string")
    got = {r.page_id: r.reason for r in url_lists.judge_captures(captures, records).collect()}
    assert got == {1: None, 2: "spam", 3: None, 4: "malware", 5: "malware", 6: None, 7: None, 8: None, 9: None, 10: "spam"}
