"""Extraction and archiving of made-up pages, and vector search."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from filmlake.llm import vector_search, web_archives
from filmlake.llm.main_text import main_text

PAGE = """<html><head><title>Tab</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div id="main-content"><div class="sidebar">Other news</div><h1>Title &amp; more</h1><p>First part with a <a href=x>link</a>,
and on.<p>Second<br>line<div class="ad-box">Buy</div><ul><li>one</li><li>two</li></ul><form><label>Name</label><input></form></div>
<section id=comments><article><p>I like it</p></article></section><div class="cookie-notice">Cookies</div><footer>&copy;</footer>"""


def test_main_text():
    assert main_text(PAGE) == "Title & more First part with a link, and on. Second line one two"
    article = "<article><h1>Short</h1><p>" + "Running text. " * 30 + "</p><p>End.</p></article>"
    page = f"<body><ul><li>a</li><li>b</li></ul>{article}<aside>x</aside><script>var t='</p>'</script></body>"
    assert main_text(page) == "Short " + ("Running text. " * 30) + "End."
    assert [main_text(x) for x in (None, "", "words", "<p>&lt;x&gt;", "<", "<div>" * 3000 + "deep")] == ["", "", "words", "<x>", "<", "deep"]


def test_main_text_of_other_layouts():
    part = "<p>" + "Running text. " * 20 + "</p>"
    text = ("Running text. " * 20).strip()
    for name in ("layout has-sidebar", "no-sidebar", "post comments-open"):
        page = f"<body><nav>Home</nav><div class='{name}'><h1>Title</h1>{part}{part}<div class='sidebar'>Other news</div></div><footer>x</footer>"
        assert main_text(page) == f"Title {text} {text}"
    parts = f"<div><h1>A longer title of the page</h1></div><div>{part * 20}</div><div><p>The last section ends here, after all the others.</p></div>"
    assert main_text(f"<body><div>{parts}</div></body>") == " ".join(["A longer title of the page", *[text] * 20, "The last section ends here, after all the others."])
    page = f"<body><div>{part}</div><div id='comments'>{part.replace('Running', 'Remarks on') * 4}</div>"
    assert main_text(page) == text


def test_main_text_keeps_named_parts_of_the_article():
    part = "Running text. " * 20
    related = f"<div class='related-work'><p>{part}</p></div>"
    links = "<div class='related-work'><a href=x>More of this</a> <a href=y>And that</a></div>"
    page = f"<body><article><h1>Title</h1><p>{part}</p>{related}{links}<div class='ad-box'>Buy</div></article>"
    assert main_text(page) == f"Title {part}{part}".strip()


def test_main_text_of_a_table_without_end_tags():
    cells = "<tr><td>Running text in a cell.<td>And in another one." * 20_000
    tracemalloc.start()
    text = main_text(f"<body><table>{cells}</table>")
    assert tracemalloc.get_traced_memory()[1] < 50 * len(cells)
    tracemalloc.stop()
    assert text == " ".join(["Running text in a cell. And in another one."] * 20_000)


def test_archives_give_back_every_page(spark, scratch_dir):
    long = "<p>é" + "text " * 100
    rows = [(1, "http://a/1", PAGE), (2, "http://a/ 2", long), (3, None, long), (4, "http://a/4", ""), (5, "u", None), (6, "u", "x"), (7, "u", "x"), (3, None, long), (None, "u", "no id")]
    rows += [(i, f"http://b/{i}", PAGE + str(i)) for i in range(100, 130)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).coalesce(2)
    manifest = web_archives.write_pages(pages, "page_id", "url", "html", scratch_dir, file_bytes=5000)
    assert manifest.agg(F.sum("records")).first()[0] == len(rows)
    assert manifest.count() > 2
    got = web_archives.read_pages(manifest).collect()
    payloads = {r.id: r.payload for r in got if r.record_type == "response"}
    assert {i: h for i, _, h in rows if i != 3} == {i and int(i): p.decode() or (None if i == "5" else "") for i, p in payloads.items()}
    assert [(r.id, r.refers_to, r.payload_bytes) for r in got if r.record_type == "revisit"] == [("3", "2", len(long.encode()))] * 2
    assert web_archives.read_pages(web_archives.write_pages(pages.where("false"), "page_id", "url", "html", scratch_dir)).isEmpty()


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 70)
    random = np.random.default_rng(2)
    vectors = np.vstack([random.normal(size=(300, 8)), np.tile(random.normal(size=8), (200, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [1.0, None] * 4), (1100, [float("nan")] * 8), (1200, [float("inf")] * 8), (None, [1.0] * 8), (1300, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").withColumn("score", F.lit("x"))
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for q in range(0, 500, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:10]
        want += [(q, r, int(i), int(scores[i])) for r, i in enumerate(order, 1)]
    got = vector_search.nearest(table, "vec_id", "v", F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == want
    assert vector_search.nearest(table.where("false"), "vec_id", "v", F.lit(True)).isEmpty()


def test_nearest_of_clustered_vectors(spark):
    """Close vectors share a bin of scores, which takes several passes to divide."""
    random = np.random.default_rng(3)
    vectors = np.repeat(random.normal(size=(4, 16)), 500, axis=0) + 0.15 * random.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for q in range(0, 2000, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:10]
        want += [(q, r, int(i), int(scores[i])) for r, i in enumerate(order, 1)]
    got = vector_search.nearest(table, "vec_id", "v", F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_nearest_of_very_long_vectors(spark):
    random = np.random.default_rng(5)
    vectors = [*random.normal(size=(30, 3)), *(1e6 * random.normal(size=(20, 3))), *[np.array([1e5, 1e5, 7.0])] * 3, np.array([1e15, -1.0, 0.5])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    whole = [[int(np.floor(x * 1024)) for x in v] for v in vectors]
    want = []
    for q in range(0, len(vectors), 5):
        scores = [(-min(2**63 - 1, max(-(2**63), sum(a * b for a, b in zip(whole[q], v, strict=True)))), i) for i, v in enumerate(whole) if i != q]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:10], 1)]
    got = vector_search.nearest(table, "vec_id", "v", F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == want
