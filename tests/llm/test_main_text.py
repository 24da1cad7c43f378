"""Main texts of made-up pages of several layouts, and of the stored pages against their article element."""

import html
import re

import pytest

from tallyhouse.llm.main_text import extract, main_text, page_texts

P1 = "The river rose for three days, and nobody in the village could remember such a flood before it."
P2 = "On the fourth day the water fell as quickly as it had come, and left a layer of grey mud behind."
LINKS = "".join(f'<li><a href="/{i}">Topic number {i}</a></li>' for i in range(30))

LAYOUTS = {
    "classes": f"""<body><div class="site-header"><a href="/">Home</a></div><div id="menu"><ul>{LINKS}</ul></div>
        <div class="cookie-notice"><p>We use cookies to make this page better for all of our many readers.</p></div>
        <div class="post"><h1>Flood</h1><p>{P1}</p><p>{P2}</p></div>
        <div id="comments"><p>{P2} I saw it too, and it was even worse on the other side of the hill.</p></div></body>""",
    "no hints": f"""<body><div><ul>{LINKS}</ul></div><div><h2>Flood</h2><p>{P1}</p><p>{P2}</p></div>
        <div><a href="/a">Imprint</a> <a href="/b">Contact</a></div></body>""",
    "article in a form": f"""<form class="page"><nav>{LINKS}</nav><article><header><h1>Flood</h1></header><p>{P1}</p>
        <aside>Read more</aside><div class="ad">Buy boots now, only today</div><p>{P2}</p></article></form>""",
    "open tags": f"<title>x</title><body class='no-sidebar'><ul>{LINKS}</ul><article><h1>Flood<p><b>{P1}<p>{P2}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    assert extract(LAYOUTS[layout]) == f"Flood {P1} {P2}"


def test_white_space_and_references():
    page = "<article><p>a&amp;b &lt;i&gt;\n\t c<b>d</b>e<br>f</p>\n<p> &eacute;&#33; </p><!-- no --><script>'</p>'</script></article>"
    assert extract(page) == "a&b <i> cde f é!"


def test_odd_pages(spark):
    pages = {None: "", "": "", "just text": "just text", f"<nav>{LINKS}</nav>": "", "<p>": "", "</p></div>x": "x",
             "<div>" * 5000 + "deep": "deep", "<article>" + "<p>word word</p>" * 20_000: " ".join(["word word"] * 20_000),
             "<script>never closed <p>text": "", "<a href='x'>only a link</a>": "only a link"}
    table = spark.createDataFrame([(h, "x") for h in [*pages, ""]], "html string, text string")
    got = table.select("html", main_text("html").alias("found")).collect()
    assert len(got) == len(pages) + 1
    assert {r.html: r.found for r in got} == pages


def test_stored_pages_give_their_whole_article(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = {r.page_id: r for r in page_texts(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("<article>(.*?)</article>", row.html, re.DOTALL)[1]
        text = html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article)))
        found = pages[row.page_id]
        assert found.text == " ".join(text.split()) and found.n_chars == len(found.text)
