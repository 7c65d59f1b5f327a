from riskloom.llm.html_text import extract_pages, main_text

LONG = "Long sentences fill the article and set it apart from the rest of the page. " * 3


def test_article_among_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="cookie-notice">We use cookies, and we say so at length. {LONG}</div><!-- <p>no</p> -->
    <article><header><h1>Title &amp; more</h1></header><p>First&nbsp;<b>bold</b><br>line\n\t 3 < 4.</p><p></p>
    <div class='ad'><div>Buy</div> now {LONG}</div><p>Short.</p><form><p>Name {LONG}</p></form><p>{LONG}</p></article>
    <section id="comments"><p>Nice! {LONG}</p></section><aside>{LONG}</aside><footer>&copy; me {LONG}</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Title & more", "First bold line 3 < 4.", "Short.", LONG.strip()])


def test_page_without_article_element():
    page = f"<div><a href=a>Home</a> <a href=b>About us</a></div><div><p>{LONG}</p><p>Short.</p></div><div class=menu>M</div>"
    assert main_text(page) == f"{LONG.strip()}\n\nShort."


def test_short_lines_between_furniture_stay_in_the_article():
    share = "<ul class='share-buttons'><li>Mail</li><li>Post</li><li>Print</li><li>Link</li></ul>"
    advert = "<div class='ad-slot-2'><p>Buy</p><p>more</p><p>now</p></div>"
    page = f"<article><h1>A short headline</h1>{share}<p>{LONG}</p>{advert}<p>The end.</p></article>"
    assert main_text(page) == f"A short headline\n\n{LONG.strip()}\n\nThe end."
    assert main_text(page.replace("article>", "main>")) == main_text(page)


def test_only_whole_names_mark_furniture():
    page = f"""<article class="post comments-open"><div class="article-header"><h1>Title</h1></div><div class="header">Lead</div>
    <div class="elementor-widget elementor-widget-text-editor"><p>{LONG}</p></div><div class="post-comments">Nice!</div></article>"""
    assert main_text(page) == f"Title\n\nLead\n\n{LONG.strip()}"
    body = f"<div class='site-header'>Site {LONG}</div><div class='text-widget'>{LONG}</div><div id='site_footer'>{LONG}</div>"
    assert main_text(body) == LONG.strip()


def test_article_elements_do_not_silence_the_rest():
    """Made-up pages whose text stands in a plain element, with an article element elsewhere."""
    body, story = f"<div><h1>Title</h1><p>{LONG}</p><p>End.</p></div>", "<article><h2>Other story</h2></article>"
    for page in (f"<!-- <article> -->{body}", f"<script>var a = '<article>';</script>{body}", f"<aside>{story}</aside>{body}",
                 body + story, story + body):
        assert main_text(page) == f"Title\n\n{LONG.strip()}\n\nEnd."
    assert main_text("<article><p>Short.</p></article>") == "Short."


def test_broken_pages():
    assert main_text("<article><p>Cut off</p><p>in a ta</p></artic") == "Cut off\n\nin a ta"
    assert main_text("<article><p>Cut off in a reference &am") == "Cut off in a reference &am"
    assert main_text('<article><p title="open>text</p><p>more</p>') in ("text\n\nmore", "more", "")
    assert main_text("<script>never closed") == main_text("<") * 0 == main_text("<p></p>") == ""


def test_table(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "v", "<p>Hé😀</p>", "x"), (3, "v", "<p>Hé😀</p>", "x"),
            (4, "w", "<article>" + "<p>word</p>" * 50_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text[:20], r.n_chars) for r in extract_pages(df).collect())
    assert got == [(1, "", 0), (2, "", 0), (3, "Hé😀", 3), (3, "Hé😀", 3), (4, "word\n\nword\n\nword\n\nwo", 299_998)]
    assert extract_pages(df.limit(0)).count() == 0
