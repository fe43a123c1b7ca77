"""The block labeller on pages that it did not learn from, and the blocks it reads."""

import pytest
from pyspark.sql import functions as F

from martflow.llm.main_text import SAMPLE_PAGES, fit, main_texts
from martflow.llm.page_blocks import page_blocks
from martflow.llm.page_samples import sample_pages

# A page made up for the test, in the style of common blog software.
BLOG = """<!doctype html><html><head><title>Bread</title><style>p{}</style></head><body class=home>
<div id="cookie-notice"><p>We use cookies. <a href="/privacy">Privacy</a></p></div>
<header class="site-header"><a href="/">The Oven</a><p>Notes on baking</p></header>
<nav><ul><li><a href="/">Home<li><a href="/about">About</ul></nav>
<main><article class="post"><h1>Rye &amp; wheat</h1><p>Mix the flours,
   then add <b>warm</b>&nbsp;water.<div class="ads">Buy a mixer</div><p>Rest.<script>ad("<p>x</p>")</script></p>
<ul><li>Rye: 300 g<li>Water</ul></article>
<section class="comments"><h3>2 comments</h3><div class="comment"><p>I baked this twice and it was lovely.</p></div>
</section></main><aside class="sidebar"><h2>Recent posts</h2><a href="/1">Rolls</a></aside>
<form><label>Email</label><button>Subscribe</button></form><footer>&copy; The Oven</footer>"""


@pytest.fixture(scope="module")
def model():
    return fit(sample_pages(SAMPLE_PAGES))


def test_pages_not_learned_from(spark, model):
    pages = sample_pages(400, seed=5)
    rows = [(i, page, "\n".join(b.text for b in page_blocks(page) if b.text in set(texts)))
            for i, (page, texts) in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, html string, wanted string"), model)
    assert found.where("text = page.wanted").count() >= 0.93 * len(rows)


def test_blog_and_odd_pages(spark, model):
    rows = [(1, BLOG), (1, BLOG), (2, None), (3, ""), (4, " \n<!-- never closed <p>x"), (5, "<article><p>a</p" * 3),
            (None, "<div>" * 3000 + "deep"), (7, "<article><h1>Long</h1>" + "<p>word and word</p>" * 20000)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns(
        {"text": F.lit(1), "page": F.lit("x")}).repartition(2)
    found = main_texts(pages, model).select("page.page_id", "page.text", F.col("text")).collect()
    texts = {row[0]: row[2] for row in found}
    assert len(found) == len(rows)
    assert texts[1] == "Rye & wheat\nMix the flours, then add warm water.\nRest.\nRye: 300 g\nWater"
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[7].count("\n") == 20000


def test_no_pages(spark, model):
    assert main_texts(spark.createDataFrame([], "html string"), model).count() == 0


@pytest.mark.parametrize("page, blocks", [
    ("a<br>b <i>c</i>d<p>e", ["a b cd", "e"]),
    ("<p title='1 > 0'>3 < 4 &lt;b&gt;</p>x", ["3 < 4 <b>", "x"]),
    ("<script>var a = '<p>no</p>'</script ><td>1<td>2</div>3", ["1", "2", "3"]),
])
def test_blocks(page, blocks):
    assert [b.text for b in page_blocks(page)] == blocks
