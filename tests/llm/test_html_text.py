import html
import re
import time

from tabrisk.llm.html_text import main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- note --><div class="ad">Buy <div>now</div></div>
<article class="post has-comments"><header><h1>A  title &amp; more</h1></header><p><b>First.<br>Second
line&nbsp;here<p>Third</p><div class="cookie-notice">Accept?</div><form>Mail <input></form><ul><li>One<li>Two</ul>
<section id="comments"><p>Nice read</p></section></article><aside>See also</aside><footer>&copy; me</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "A title & more First. Second line here Third One Two"


def test_page_without_an_article_element():
    long = "This is a sentence of the story that goes on for a good while. " * 3
    page = f"<div>Home</div><div></div><div></div><div></div><h1>Title</h1><p>{long}</p><p>End.</p><div></div><div></div><div></div><div>Terms</div>"
    assert main_text(page) == f"Title {long.strip()} End."


def test_text_beside_article_elements_and_in_wrappers_of_its_own():
    long = "This is a sentence of the story that goes on for a good while. " * 3
    page = f"<div>Home</div><article>A teaser</article><div><h1>Title</h1><p>{long}</p></div><article>Another</article><div>Terms</div>"
    assert main_text(page) == f"A teaser Title {long.strip()} Another"
    wrapped = "".join(f"<div><div><p>{t}</p></div></div>" for t in ("Title", long, "Short one.", "Short two."))
    assert main_text(wrapped) == f"Title {long.strip()} Short one. Short two."


LONG = " ".join(["This is a sentence of the story that goes on for a good while."] * 3)


def test_names_of_parts_decide_only_as_a_whole():
    for name in ("content no-sidebar", "related-work", "share-price", "with-comments"):
        assert main_text(f'<div class="{name}"><p>{LONG}</p></div>') == LONG
        assert main_text(f'<article><p>{LONG}</p><section class="{name}"><p>More.</p></section></article>') == f"{LONG} More."
    for name in ("sidebar", "post cookie-notice", "related-posts", "sidebar_left"):
        assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>More.</p></div></article>') == LONG


def test_menu_that_never_ends():
    assert main_text(f"<nav><ul><li>Home<li>News</ul><div><h1>Title</h1><p>{LONG}</p></div>") == f"Title {LONG}"


def test_short_opening_paragraphs():
    opening = "<h1>Title</h1><p>By A. B.</p><p>Monday.</p><p>It rained.</p><p>Hard.</p>"
    assert main_text(f"<ul><li>Home</li><li>News</li></ul>{opening}<p>{LONG}</p>") == f"Title By A. B. Monday. It rained. Hard. {LONG}"


def test_notice_beside_an_article():
    notice = "By reading on you accept the terms of this site, which may change at any time without a further word."
    assert main_text(f"<div>{notice}</div><article><p>{LONG}</p></article><div>{notice}</div>") == LONG


def test_long_broken_pages_take_little_time():
    for part in ("<a", "<!--", "<a href='", '<a b="c" ', "</", "<!", "<?", "&#", "<p <", "<![CDATA["):
        for end in ("", ">", "<p>end</p>"):
            started = time.process_time()
            main_text(f"<p>{LONG}</p>" + part * (1_000_000 // len(part)) + end)
            assert time.process_time() - started < 10, (part, end)


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<br>") == main_text("<nav>x</nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<article>a &lt;b&gt; &am") == "a <b> &am"
    assert main_text("<article>" + "<p>word</p>" * 50_000) == " ".join(["word"] * 50_000)


def expected(page):
    """The article of a generated page, whose only blocks are a heading and paragraphs."""
    inner = re.search(r"<article>(.*?)(</article>|$)", page, re.S)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner)).split())


def test_every_given_page(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    texts = {r.page_id: expected(r.html) for r in pages.collect()}
    rows = page_texts(pages).collect()
    assert {r.page_id: r.text for r in rows} == texts
    assert all(r.n_chars == len(r.text) for r in rows)


def test_table_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", PAGE, "y"), (None, "u", PAGE, "y")], "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in page_texts(pages).collect()) == [0, 52, 52]
    assert page_texts(pages.limit(0)).count() == 0
