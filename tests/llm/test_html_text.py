"""Main text extraction on pages made up for the tests."""

import os

from canvass.llm.html_text import extract_main_text, inherited, main_text, run_html_text

PROSE = "It is the first of the long blocks that are in the main part of this page."


def test_article_without_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="search">
    <header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1><a href="/1">Title &amp; more</a></h1></header><ul><li><a href="/2">Other</a></li></ul><p>{PROSE}<br>Next&nbsp;line<p>Short.<b>Bo</b>ld</p>
    <script>var t="</p><p>no</p>";</script><aside>Side</aside><div class="ad">Buy</div><form>Mail <input></form><p>%%% ### &#233;</p>
    </article><section id="comments"><p>{PROSE}</p></section><footer>&copy;</footer>"""
    assert main_text(page) == f"Title & more {PROSE} Next line Short.Bold %%% ### é"


def test_page_without_article_element():
    page = f"<body><div><a href='/'>Home</a> <a href='/x'>News</a></div><div><h2>Head</h2><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p></div><p><a>More</a></p><p>imprint</p>"
    assert main_text(page) == f"Head {PROSE} Yes. {PROSE}"


def test_page_without_a_clear_block():
    menu = "<nav>Menu</nav><ul><li><a href='/'>Home</a></li></ul>"
    assert main_text(f"<body>{menu}<p>Open daily.</p><p>Closed in May.</p><footer>Imprint</footer>") == "Open daily. Closed in May."
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw."
    assert main_text(f"{menu}<div>{polish}</div>") == polish
    assert main_text(menu) == ""


def test_adverts_and_comments_on_any_element():
    for foreign in (
        f"<p class='advert'>{PROSE}</p>", f"<p class='advert'>{PROSE}", f"<p id='comment-7'>{PROSE}<br>Me too.</p>",
        f"<article class='comment'><p>{PROSE}</p></article>", f"<blockquote class='user-comment'><p>{PROSE}</p></blockquote>",
    ):
        assert main_text(f"<article class='post comments-open'><p>{PROSE}</p>{foreign}<p>End.</p></article>") == f"{PROSE} End."
        assert main_text(f"<article><p>{PROSE}</p></article>{foreign}") == PROSE
    items = f"<ol><li class='comment'>{PROSE}<li>Step one.</ol>"
    assert main_text(f"<article><p>{PROSE}</p>{items}</article>") == f"{PROSE} Step one."


def test_labels_come_from_the_nearest_neighbour():
    assert inherited([None, True, None, None, False, None], False) == [True, True, True, False, False, False]
    assert inherited([None, None], True) == [True, True]
    assert inherited([True, None, False], False) == [True, True, False]


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "no markup at all"), (4, "u", "<p"), (5, "u", "<article>" + "<p>word</p>" * 50_000), (5, "u", "<article>a</article>")]
    rows = extract_main_text(spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, text string")).collect()
    assert sorted((r.page_id, len(r.text)) for r in rows) == [(1, 0), (2, 0), (3, 16), (4, 0), (5, 1), (5, 249_999)]
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_every_page_has_its_article(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    rows = run_html_text(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) > 0 and "<" not in r.text for r in rows)
