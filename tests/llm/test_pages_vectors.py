"""Main text of odd markup, and nearest vectors against a full search."""

from __future__ import annotations

import numpy as np
import pytest

from gaugeworks.llm.main_text import extract_text, page_text
from gaugeworks.llm.pivot_search import nearest_vectors


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("<p>a &amp; b<p>c<br>d", "a & b c d"),
        ("<nav>menu</nav><article><h1>T</h1><p>One, <b>bo</b>ld.</article><footer>f</footer>", "T One, bold."),
        ('<div class="sidebar">x</div><div><p>A long one, here.</p></div><div><p>And another, too.</p></div>', "A long one, here. And another, too."),
        ('<article><p>Text.</p><div class="comments"><p>Reader, says, much, more.</p></div></article>', "Text."),
        ('<script>var a="</p>";</script><style>p{}</style><form>q</form><p>x&nbsp;y</p>', "x y"),
        ("<div>" * 5000 + "deep", "deep"),
        ('<div class="content with-sidebar"><p>Text, one.</p></div><div class="sidebar"><p>x</p></div>', "Text, one."),
        ('<div id="page" class="hasHeader no-comments"><p>Text, two.</p></div>', "Text, two."),
        ('<div class="page sidebar"><div class="menu">m</div><article><p>Text.</p></article></div>', "Text."),
        ('<div class="layout widget"><p>A long one, here.</p><div class="share"><p>s</p></div></div>', "A long one, here."),
        ("<section><p>Short.</p></section><section><p>" + "Long, longer. " * 30 + "</p></section>", "Short. " + ("Long, longer. " * 30).strip()),
        ("<nav>m</nav><main><div>A.</div><div><p>" + "Long, longer. " * 30 + "</p></div><div class='comments'>c</div></main>", "A. " + ("Long, longer. " * 30).strip()),
        ("<div><article><p>First, one.</p></article></div><div><article><p>2nd.</p></article></div><footer>f</footer>", "First, one. 2nd."),
        ('<div><p>Text, of, it.</p></div><div><a href="/">one</a> <a href="/">two</a></div>', "Text, of, it."),
        ('<article><p>Short.</p></article><div class="sidebar"><p>Longer, but, not, it.</p></div>', "Short."),
        ('<div><p>Short.</p></div><div class="comments"><p>Reader, says, much, more.</p></div>', "Short."),
    ],
)
def test_page_text(source, text):
    assert page_text(source) == text


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "a"), (2, "")]


def test_nearest_vectors_equal_a_full_search(spark):
    data = np.random.default_rng(2).normal(size=(2000, 16))
    data[100:400] = data[0]  # a third of the way to a very common vector
    rows = [(n, v.tolist()) for n, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, []), (5005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), 5).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 2000, 50):
        cosine = (unit @ unit[query]).round(12)
        cosine[query] = -2
        best = np.lexsort((np.arange(2000), -cosine))[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in own], cosine[[v for _, v, _ in own]])
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits / 200 >= 0.9
    assert nearest_vectors(table.limit(0), table.limit(0), 5).count() == 0
