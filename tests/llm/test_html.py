from __future__ import annotations

import random
from itertools import product

from eventide.llm import html

# The pages below are made up for these tests.


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        parents = [rng.randint(0, 2) for _ in range(n)]
        edges = html.smoothness(parents)

        def price(kept):
            cut = sum(c for i in range(n) for j, c in edges[i].items() if i < j and kept[i] != kept[j])
            return cut + sum(max(c, 0) if not k else max(-c, 0) for c, k in zip(costs, kept))

        best = min(product((False, True), repeat=n), key=price)
        assert tuple(html.minimum_cut(costs, html.smoothness(parents))) == best


def test_marked_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
    <body class="has-sidebar"><header><a href=/>Site</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
    <!-- <p>no</p> --><div class="cookie-notice">We use cookies to make this site better for everyone who reads it.</div>
    <article><header><h1>A  &amp;\nB</h1></header><p><b>First&nbsp;paragraph here.<br><p>Hm.</p><div class="ad">Buy now, it is cheap and good.</div>
    <p>See <a href=c>this</a> one.</p><aside>Side story</aside><ul><li>x &lt; y<li>z</ul>
    <section id="comments"><p>A reader wrote a long and thoughtful comment about the article here.</p></section></article>
    <form><p>Your name</p><input></form><footer>&copy; 2020 Some Company, all rights reserved.</footer></body></html>"""
    assert html.main_text(page).split("\n") == ["A & B", "First paragraph here.", "Hm.", "See this one.", "x < y", "z"]


def test_page_without_marks():
    words = "The herd moved slowly over the dry field while the farmer counted every single animal twice."
    page = f"""<body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>About</a></div>
    <div><h2>The herd</h2><p>{words}</p><p>Short one.</p><p>{words}</p></div><div><a href=4>Imprint</a></div>"""
    assert html.main_text(page).split("\n") == ["The herd", words, "Short one.", words]


def test_odd_rows(spark):
    long = "<article>" + "<p>One two three.</p>" * 20_000
    rows = [(1, None, "a"), (1, "", "b"), (None, "<article><p>Hi</p>", "c"), (2, long, "d"), (2, "plain text < here, that has no tags at all.", "e"),
            (3, "<nav>menu</nav>", "f"), (4, "<", "g")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = html.with_main_text(pages, out="found").collect()
    assert {r.text: r.found for r in got} == {"a": "", "b": "", "c": "Hi", "d": "\n".join(["One two three."] * 20_000),
                                              "e": "plain text < here, that has no tags at all.", "f": "", "g": ""}
    assert html.with_main_text(pages).columns == ["page_id", "text"]
    assert html.with_main_text(pages.limit(0)).collect() == []
