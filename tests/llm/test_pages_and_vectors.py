"""Archives and main text of pages, and neighbours of vectors. Pages are made up for the test."""

import hashlib
import time

import numpy as np
import pytest

from hazecast.llm import archives, main_text, neighbours

PAGE = """<html><body class="has-sidebar"><nav><a href=/a>Home</a> <a href=/b>News</a></nav><header>Site name</header>
<article><h1>A  title &amp; more</h1><p>First&nbsp;paragraph with <b>bold</b> words.<br>Same block.<p>Second one is here.
<div class="ad">Buy this now</div><ul><li>Item</li></ul><form><label>Your name</label></form>
<section id="comments"><p>I do not agree at all with this.</p></section></article>
<aside>Related things</aside><footer>&copy; nobody</footer><script>var a = "<p>no</p>";</script></body>"""


def test_archives_give_back_payloads_and_share_equal_ones(spark, scratch):
    large = "é" * 700
    html = [large, large, large, "small", "small", None, "", "x" * 200_000]
    pages = spark.createDataFrame([(i if i != 2 else None, None if i == 3 else f"http://a.example/ü {i}\r\nX: y", x, "k") for i, x in enumerate(html)], "page_id long, url string, html string, digest string")
    files = archives.write_archives(pages, scratch + "/warc")
    rows = {x.page_id: x for x in archives.read_archives(files).collect()}
    assert (rows[1].record_type, rows[0].record_type, rows[0].refers_to, rows[None].refers_to) == ("response", "revisit", 1, 1)
    assert all(x.record_type == "response" for i, x in rows.items() if i not in (0, None))
    for i, x in enumerate(html):
        row, payload = rows[i if i != 2 else None], (x or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload is None or bytes(row.payload) == payload
    assert archives.read_archives(archives.write_archives(pages.limit(0), scratch + "/none")).count() == 0


def test_main_text_leaves_out_what_is_no_article(spark):
    want = "A title & more\nFirst paragraph with bold words. Same block.\nSecond one is here.\nItem"
    pages = spark.createDataFrame([(1, "u", PAGE, "t"), (2, None, None, "t"), (3, "u", "", "t"), (4, "u", PAGE, "t"), (5, "u", "<p", "t")], "page_id long, url string, html string, text string")
    found = {x.page_id: x.text for x in main_text.extracted(pages).collect()}
    assert found == {1: want, 2: "", 3: "", 4: want, 5: ""}
    assert main_text.extracted(pages.limit(0)).count() == 0


def test_running_text_wins_without_an_article_element():
    links = "".join(f"<li><a href={i}>link</a></li>" for i in range(30))
    page = f"<body><ul>{links}</ul><div><p>{'word ' * 40}</p><p>{'more ' * 30}</p></div><ul>{links}</ul>"
    assert main_text.main_text(page, {}) == " ".join(["word"] * 40) + "\n" + " ".join(["more"] * 30)


@pytest.mark.parametrize(("index_rows", "cells", "query_rows"), [(8192, 4096, 1024), (200, 4096, 7), (200, 4, 50)])
def test_neighbours_are_found(spark, monkeypatch, index_rows, cells, query_rows):
    for name, value in (("INDEX_ROWS", index_rows), ("CELLS", cells), ("QUERY_ROWS", query_rows)):
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((3000, 24))
    vectors[7] = vectors[11]
    rows = [(i, x.tolist(), "s") for i, x in enumerate(vectors)] + [(5000, None, "s"), (5001, [0.0] * 24, "s"), (5002, [float("nan")] * 24, "s"), (5003, [None] * 24, "s"), (5004, [1.0, 2.0], "s"), (None, [1.0] * 24, "s")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string")
    found = neighbours.nearest(table, table.where("vec_id % 50 in (0, 7)")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    queries = [i for i in range(3000) if i % 50 in (0, 7)]
    for query in queries:
        score = unit @ unit[query]
        score[query] = -2
        own = sorted((x for x in found if x.query_id == query), key=lambda x: x.rank)
        assert [x.rank for x in own] == [1, 2, 3, 4, 5]
        assert all(abs(x.score - score[x.vec_id]) < 1e-12 for x in own)
        hits += len({x.vec_id for x in own} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 5 * len(queries)
    assert {x.query_id for x in found} == set(queries)
    assert next(x.vec_id for x in found if x.query_id == 7 and x.rank == 1) == 11
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_titles_and_short_last_lines_stay_with_their_text():
    words = "The quick river runs past many old stone houses and nobody minds the noise."
    menu = "<div><a href=1>Home</a> | <a href=2>About us</a></div>"
    body = f"<h1>Title</h1><p>{words}</p><ul><li>A point</li></ul><p>{words}</p><p>Short.</p>"
    want = f"Title\n{words}\nA point\n{words}\nShort."
    layouts = (f"<body>{menu}<div><div>{body}</div></div>{menu}</body>", f"<body>{menu}{body}<small>Imprint</small></body>",
               f'<body><div class="cookieBanner">We use a lot of cookies.</div><table><tr><td>{menu}</td><td>{body}</td></tr></table></body>')
    for page in layouts:
        assert main_text.main_text(page, {}) == want


def test_the_region_is_chosen_by_its_words_not_by_article_elements():
    words = "The quick river runs past many old stone houses and nobody minds the noise."
    cards = "".join(f"<article><h3><a href={i}>Another story</a></h3><p>Read it now.</p></article>" for i in range(3))
    page = f"<body><div><h1>Title</h1><p>{words}</p><p>{words}</p></div><div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div><div>{cards}</div></body>"
    assert main_text.main_text(page, {}) == f"Title\n{words}\n{words}"


def test_wrappers_around_the_text_do_not_hide_it():
    words = "The quick river runs past many old stone houses and nobody minds the noise."
    body, want = f"<h1>Title</h1><p>{words}</p><p>{words}</p>", f"Title\n{words}\n{words}"
    sidebar = '<div class="sidebar"><p>Our shop sells old maps.</p><ul><li><a href=1>Maps</a></ul></div>'
    for text in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>"):
        inner = f"<nav><a href=1>Home</a></nav>{text}{sidebar}"
        for page in (f"<form action=x><label>Your name</label><input><button>Go</button>{inner}</form>", f'<div class="site has-sidebar">{inner}</div>',
                     f'<form id="aspnetForm"><div id="right-sidebar">{inner}</div></form>'):
            assert main_text.main_text(f"<body>{page}<footer>Imprint</footer></body>", {}) == want
    teaser = f'<div class="related"><article><h3>More</h3><p>Read it now.</p></article></div><div id="comments"><article>{f"<p>{words}</p>" * 9}</article></div>'
    for text in (f"<article>{body}</article>", f"<div>{body}</div>"):
        assert main_text.main_text(f"<body>{text}{teaser}</body>", {}) == want


def test_equal_vectors_rank_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 300)
    draw = np.random.default_rng(2)
    equal = [draw.standard_normal(64).tolist() for _ in range(3)]
    ids = draw.permutation(900).tolist()
    table = spark.createDataFrame([(i, equal[i % 3]) for i in ids], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    for query in range(0, 900, 50):
        own = [x.vec_id for x in sorted(found, key=lambda x: x.rank) if x.query_id == query]
        assert own == [i for i in range(query % 3, 900, 3) if i != query][:5]


def test_class_names_count_as_a_whole():
    words = "The quick river runs past many old stone houses and nobody minds the noise."
    for name in ("share-price", "ad-hoc", "related-work", "banner-year", "social-history", "menu-recipe", "has-sidebar", "post-content"):
        page = f'<body><article><p>{words}</p><div class="{name}"><p>Its own part.</p></div><p>{words}</p></article>'
        assert main_text.main_text(page, {}) == f"{words}\nIts own part.\n{words}", name
    for name in ("ad", "ad-slot", "share-buttons", "related-posts", "cookieBanner", "right-sidebar", "x top_nav", "social", "menu", "ads2"):
        page = f'<body><article><p>{words}</p><div class="{name}"><p>Its own part.</p></div><p>{words}</p></article>'
        assert main_text.main_text(page, {}) == f"{words}\n{words}", name


def test_short_articles_are_kept():
    assert main_text.main_text("<article><p>Hi.</p></article>", {}) == "Hi."
    assert main_text.main_text("<nav><a href=1>Home</a></nav><div><div><article><h1>Hi</h1><p>You.</p></article></div></div>", {}) == "Hi\nYou."
    assert main_text.main_text("<ul><li><a href=1>Home</a></ul>", {}) == ""


def test_unclosed_tags_cost_no_more_than_others():
    for tags in ("<font>" * 50_000 + "</b>" * 50_000, "<font>word</b>" * 50_000, "<div>word</b>" * 20_000):
        started = time.process_time()
        assert main_text.main_text(tags, {})[:4] == ("word" if "word" in tags else "")
        assert time.process_time() - started < 5


def test_best_region_equals_a_search_of_all_regions():
    draw = np.random.default_rng(4)
    for size in range(12):
        for _ in range(30):
            scores = draw.integers(-4, 5, size).tolist()
            sums = {(i, j): sum(scores[i:j]) for i in range(size) for j in range(i + 1, size + 1)}
            begin, end = main_text.best_region(scores)
            assert sum(scores[begin:end]) == max([0, *sums.values()])
