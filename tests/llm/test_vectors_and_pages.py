"""Neighbour search against brute force, page extraction on pages made up for the tests, and components."""

from __future__ import annotations

import numpy as np

from blotter.llm import neighbours, pages
from blotter.llm.components import components


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] + [1.0] * 15), (2400, [])]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 3")).collect()
    right = 0
    for q in [3, *range(0, 1500, 100)]:
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(r.score == distance[r.vec_id] for r in own)
        right += len({r.vec_id for r in own} & set(np.argsort(distance, kind="stable")[:10]))
    assert right >= 0.9 * 160
    assert {r.query_id for r in found} == {3, *range(0, 1500, 100)}
    assert [r.vec_id for r in found if r.query_id == 3 and r.rank == 1] == [7]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_are_not_copied_more_often_in_a_larger_table(spark):
    """A third of the rows lie close together, and a tenth are equal; made up for the test."""
    rng = np.random.default_rng(6)
    copies = []
    for n in (2_000, 16_000):
        x = rng.normal(size=(n, 8))
        x[: n // 3] = x[0] + rng.normal(size=(n // 3, 8)) / 100
        x[-(n // 10) :] = x[-1]
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
        asked = vectors.where("id % 100 = 0")
        met = neighbours.spread(vectors, asked, 10, neighbours.Probing(shares=16, width=2.0 * 8**0.5))
        count = {r.is_row: r["count"] for r in met.groupBy("is_row").count().collect()}
        assert count[1] == 4 * (n - n // 10 + 11)
        copies.append(count[0] / asked.count())
    assert copies[1] <= 1.1 * copies[0] <= 1.1 * 4 * (32 + 16)


def test_many_equal_vectors_and_several_blocks_of_queries(spark):
    x = [[1.0, 0.0]] * 300 + [[0.0, 1.0 + i / 1000] for i in range(100)]  # made up for the test
    vectors = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors, k=5, setup=neighbours.Probing(block_queries=150)).collect()
    own = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        own.setdefault(r.query_id, []).append(r.vec_id)
    assert own[299] == [0, 1, 2, 3, 4] and own[2] == [0, 1, 3, 4, 5]
    assert own[300] == [301, 302, 303, 304, 305] and len(own) == 400


def test_pages(spark):
    text = "A sentence that says much about the matter at hand, and goes on for a while. " * 3
    around = "<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav>{}<aside><p>More</p></aside><footer>(c)</footer>"
    body = [
        f"<article><h1>Head</h1><p>{text}<p>Fish &amp; chips<br>here</article><div class='comments'><p>{text}</p></div>",
        f"<div class='post'><h1>Head</h1><p>{text}</p><p>Fish &amp;\n chips here</div><form><label>Name</label></form>",
    ]
    rows = [(i, "u", around.format(b)) for i, b in enumerate(body)] + [(2, None, None), (3, "u", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_main_text(table, pages.fit_pages(table)).collect()}
    want = f"Head\n{text.strip()}\nFish & chips here"
    assert got == {0: want, 1: want, 2: "", 3: ""}


def test_parts_around_the_content_stay_out_at_any_length(spark):
    """Comments, sidebars and notices of 1 to 20 paragraphs, behind and inside the content; frames keep their text."""
    say = "A sentence that says much about the matter at hand, and goes on for a while. " * 3
    post = f"<h1>Head</h1><p>{say}</p><p>{say}</p><p>{say}</p>"
    want = "\n".join(["Head", *[say.strip()] * 3])
    around = "<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav>{}<footer>(c)</footer>"
    bodies = [f"<article>{post}</article>"] * 5
    for n in range(1, 21):
        said = f"<p>{say}</p>" * n
        for part in (f"<div class=comments>{said}</div>", f"<aside>{said}</aside>", f"<div id=notice><div>{said}</div></div>",
                     f"<section class=comments>{f'<article><p>{say}</p></article>' * n}</section>"):
            bodies += [f"<article>{post}</article>{part}", f"<article>{post}{part}</article>"]
        bodies.append(f"<div class=post>{post}</div><div class=comments>{said}</div>")
    bodies += [f"<div class='sidebar layout'><article>{post}</article></div>", f"<article class='has-sidebar'>{post}</article>",
               f"<body class='sidebar comments-open'><div>{post}</div><div class=comments>{post}</div>"]
    table = spark.createDataFrame([(i, "u", around.format(b)) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    for model in (pages.fit_pages(table), pages.PageModel({"tag p": 3.9})):
        wrong = [b[:60] + str(len(b)) for b in bodies if pages.main_text(around.format(b), model) != want]
        assert not wrong
    assert pages.main_text(around.format(f"<form id=page>{post}{post}</form>"), model) == f"{want}\n{want}"


def test_an_article_keeps_its_title_boxes_and_sections():
    say = "A sentence that says much about the matter at hand, and goes on for a while. " * 3
    links = "".join(f"<li><a href=/{i}>Another post {i}</a></li>" for i in range(9))
    around = "<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav>{}<footer>(c)</footer>"
    want = "\n".join(["Head", say.strip(), "Part", say.strip()])
    text = f"<p>{say}</p><h2>Part</h2><p>{say}</p>"
    for body in (
        f'<header class="entry-header"><h1>Head</h1></header>{text}',
        f'<div class="entry-header"><h1>Head</h1></div>{text}',
        f'<div class="elementor-widget-wrap"><div class="elementor-widget-container"><h1>Head</h1>{text}</div></div>',
        f'<h1>Head</h1><div class="elementor-widget-container">{text}</div>',
        f'<h1>Head</h1><p>{say}</p><section id="discussion"><h2>Part</h2><p>{say}</p></section>',
        f'<h1>Head</h1><p>{say}</p><section id="related-work"><h2>Part</h2><p>{say}</p></section>',
        f'<h1>Head</h1>{text}<div class="related"><h3>Related</h3><ul>{links}</ul></div>',
        f'<h1>Head</h1>{text}<div class="discussion"><div class="comment"><p>{say}</p></div></div>',
        f'<h1>Head</h1>{text}<div class="widget"><p>Subscribe now</p></div>',
    ):
        html = around.format(f"<article>{body}</article>")
        for model in (pages.PageModel(), pages.PageModel({"tag p": 3.9})):
            assert pages.main_text(html, model) == want, body[:80]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(200, 201), (201, 200), (5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)} | {200: 200, 201: 200}
