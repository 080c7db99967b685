import time

import numpy as np

from reviewlake.llm import html_text as H

BODY = "This sentence is long enough to be taken for a part of the article that people came here to read today."

# An invented page with everything that surrounds an article.
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style><script>var a = "<p>No</p>";</script></head>
<body><header><h2>No</h2></header><nav><ul><li><a href="/">No</a><li><a href='>'>No</a></ul></nav>
<div class="cookie-notice">{BODY} No</div><!-- <p>No</p> --><article><header><h1>A &amp; B</h1></header>
<p>First   part&nbsp;with <a href="x">a link</a><br>and more.<p>{BODY}
<div class='ad'>No</div><ul><li>One<li>Two</ul><aside>No</aside><P>x &lt;b&gt; y</P>
<form><label>No</label><input value="No"><button>No</button></form>
<section id="comments"><article><p>{BODY} No</p></article></section></article>
<div class="sidebar"><p>{BODY} No</p></div><footer>&copy; No</footer></body></html>"""


def test_article_without_its_surroundings():
    assert H.main_text(PAGE) == f"A & B\nFirst part with a link and more.\n{BODY}\nOne\nTwo\nx <b> y"


def test_page_without_an_article_element():
    page = (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><h1>Title here</h1><p>{BODY}</p><p>Short one.</p>"
            f"<p>{BODY} {BODY}</p><div><a href=3>Next page</a></div><div><a href=4>Top</a></div>")
    assert H.main_text(page) == f"Title here\n{BODY}\nShort one.\n{BODY} {BODY}"


def test_names_on_elements_that_wrap_the_page():
    rest = f"<h1>Title here</h1><p>{BODY}</p><p>{BODY}</p>"
    want, aside = f"Title here\n{BODY}\n{BODY}", f'<div class="sidebar"><p>{BODY} No</p></div>'
    assert H.main_text(f'<html class="no-menu"><body class="has-sidebar">{rest}{aside}</body></html>') == want
    assert H.main_text(f'<body><div class="no-sidebar">{rest}{aside}</div></body>') == want
    assert H.main_text(f'<body class="comments-open"><article>{rest}</article>{aside}</body>') == want
    assert H.main_text(f'<div id="with-comments"><article>{rest}</article></div>') == want
    assert H.main_text(f'<div class="has-nav"><p>{BODY}</p><p>{BODY}</p></div>') == f"{BODY}\n{BODY}"
    # Comments that outweigh the article stay out.
    assert H.main_text(f'<div>{rest}</div><div class="comments">{f"<p>{BODY} No</p>" * 9}</div>') == want


def test_valid_pages_that_are_easily_cut_short():
    paragraphs = f"<p>{BODY}</p><p>{BODY}</p>"
    assert H.main_text(f"<html><head><title>No</title><meta charset=utf-8><body><article>{paragraphs}</article>") == f"{BODY}\n{BODY}"
    assert H.main_text(f'<article><p>{BODY}</p><svg width="9" /><p>{BODY}</p></article>') == f"{BODY}\n{BODY}"
    assert H.main_text(f'<article><p>{BODY}</p><svg><text>No</text></svg><p>{BODY}</p></article>') == f"{BODY}\n{BODY}"
    editor = f'<div class="elementor-element elementor-widget elementor-widget-text-editor">{paragraphs}</div>'
    assert H.main_text(f"<body>{editor}</body>") == f"{BODY}\n{BODY}"
    for name in ("share-price", "related-work", "notice-of-sale", "elementor-widget-text-editor"):
        assert H.main_text(f'<article><p>{BODY}</p><section class="{name}"><p>{BODY}</p></section></article>') == f"{BODY}\n{BODY}"
    for name in ("share-buttons", "related-posts", "cookie-notice", "widget", "site-footer", "comment-list"):
        assert H.main_text(f'<article><p>{BODY}</p><section class="{name}"><p>{BODY}</p></section></article>') == BODY


def test_time_follows_the_length_of_broken_pages():
    for broken in ("<p a", '<p a="', "<p '", "<!", "</", "<svg ", "<"):
        start = time.process_time()
        H.main_text(broken * 50_000)
        assert time.process_time() - start < 5


def test_tree_reproduces_its_table():
    table = np.array([r.split() for r in H.LABELLED_BLOCKS.strip().splitlines()], float)
    assert [H.is_article(tuple(r[1:])) for r in table] == [bool(r[0]) for r in table]


def test_odd_pages(spark):
    long = "<article>" + "<p>word " * 20000
    pages = [(0, None, "x"), (1, "", "x"), (2, "<", "x"), (3, "<article><p>open 'quote <b", "x"), (4, "<nav>x</nav>", "x"),
             (5, long, "x"), (6, '<article><p title="a>b">in</p><p title="open>out</p>', "x"), (7, "<!-- never ended", "x")]
    frame = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in H.extract_main_text(frame).collect()}
    assert [got[i] for i in (0, 1, 4, 7)] == [""] * 4
    assert got[5] == "\n".join(["word"] * 20000) and got[3].startswith("open 'quote") and got[6].startswith("in")
    assert H.extract_main_text(frame.limit(0)).count() == 0
