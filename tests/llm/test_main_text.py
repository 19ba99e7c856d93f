"""Main text of small made-up pages."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatwise.llm import main_text as M

PAGES = [
    ("<html><head><title>t</title><style>p{}</style><script>var t='</p>'</script></head><body><nav><a>Menu</a></nav><!-- <p>x</p> -->"
     "<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>One\n two<br><p>Three&nbsp; <i>fo</i>ur</p></article><footer>&copy; f", "A & B\nOne two\nThree four"),
    ("<article><p>kept</article><p>outside</p>", "kept"),
    ("<p>no <b>article</b></p>tail<div>box<div>inner</div>rest</div>", "no article\ntail\nbox\ninner\nrest"),
    ("<main><header><h1>Title</h1></header><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>", "Title\na\nb\nc\nd"),
    ("<article><p>1 < 2 &lt;b&gt; &am &quot;q&quot;</p><section id='user-comments'><p>me too</p></section></article>", '1 < 2 <b> &am "q"'),
    ("<article class=comment>me</article><article>text</article>", "text"),
    ("<header>site</header><form>f</form><aside>s</aside>text<p title='a > b'>more</p>", "text\nmore"),
    ("plain", "plain"), ("", ""), ("   \n", ""), ("<", "<"), ("<p", ""), ("<article></article>body", "body"), ("<script>never closed", ""),
    ("<body class='single no-sidebar'><div class='content with-sidebar'><p>text</p><div class='sidebar'>s</div></div>", "text"),
    ("<body class=menu><div id=widget><article>long text</article></div><div class='related-posts'><article>more</article></div>", "long text"),
    ("<div class='social'><main class='share'>text</main></div>", "text"),
    ("<p>a page without an article</p><div class=related><article>teaser</article></div>", "a page without an article"),
    ("text<div class='site_footer'>f</div><div class='cookie-consent-banner x'>c</div><div class='comments-area'>me</div>", "text"),
    ("<body><form id=aspnetForm><nav>n</nav><label>Search</label><input><div><p>The whole page is in a form</p></div></form>", "The whole page is in a form"),
    ("<form><article>In a form</article><form><label>Name</label>send</form></form><p>x", "In a form"),
    ("<object><p>Text in an object</p></object>", "Text in an object"), ("<h1>Contact</h1><form><label>Your whole name, please</label><button>Send</form>", "Contact"),
    ("<article>the long one</article><article class=card>teaser</article><article><h2>more</h2></article>", "the long one"),
    ("<main><h1>Title</h1><article>the long one<article>part</article></article><article class=card>teaser</article></main><article>a long one outside</article>",
     "Title\nthe long one\npart"),
    ("<article>text<ol class=commentlist><li>me</ol><div id=respond>r</div><div class=responses>s</div></article>", "text"),
    ("</p></div>x", "x"), ("<div>" * 3000 + "deep", "deep"), ("<article>" + "<p>\U0001f600 ß " * 2000, "\n".join(["\U0001f600 ß"] * 2000)),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    assert M.main_text(html) == text


def test_a_site_s_repeated_parts_go(spark):
    note = "<div><p>Printed on every page</p></div>"
    licence = "<p>Free to copy</p>"
    rows = [(i, f"https://A.org/{i}", f"{note}<p>text {i}</p>") for i in range(8)]
    rows += [(10 + i, f"https://b.org/{i}", f"<article><p>text {i}</p>{note}{licence}</article>") for i in range(8)]
    rows += [(20, "https://c.org/", f"{note}<p>text</p>"), (21, None, None), (22, "x", note), (22, "x", note)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages = pages.withColumn("host", F.lit("other")).withColumn("hashes", F.lit(1)).withColumn("text", F.lit("other"))
    got = M.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    texts = {r.page_id: r.text for r in got.collect() if r.n_chars == len(r.text)}
    assert texts == (
        {i: f"text {i}" for i in range(8)}
        | {10 + i: f"text {i}\nFree to copy" for i in range(8)}
        | {20: "Printed on every page\ntext", 21: "", 22: "Printed on every page"}
    )
    assert got.count() == len(rows)
    assert M.extract_main_text(pages.where("false")).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    box = "<div><p>Printed on every page</p></div>"
    article = "<article><div><p>The same under many addresses</p></div></article>"
    rows = [(i, f"https://a.org/x?ref={i}", f"<div>{i}</div>{article}") for i in range(8)]
    rows += [(10 + i, f"https://b.org/x?ref={i}", f"{box}<p>No article element</p>") for i in range(8)]
    rows += [(20 + i, f"https://b.org/{i}", f"{box}<p>text {i}</p>") for i in range(8)]
    got = M.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == (
        {i: "The same under many addresses" for i in range(8)}
        | {10 + i: "No article element" for i in range(8)}
        | {20 + i: f"text {i}" for i in range(8)}
    )


def test_a_section_s_box_goes_on_a_large_site(spark):
    box = "<div><p>More from our sports desk every morning</p></div>"
    rows = [(i, f"https://a.org/{i}", f"<p>text {i}</p>" + (f"{box}<table><td>5</table>" if i < 60 else "")) for i in range(700)]
    got = M.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"text {i}" + ("\n5" if i < 60 else "") for i in range(700)}


def test_a_licence_on_many_pages_stays(spark):
    licence = "<p>Free to copy under the terms of the licence</p>"
    rows = [(i, f"https://a.org/{i}", f"<p>text {i}</p>" + (licence if i < 60 else "")) for i in range(700)]
    got = M.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert got.where("text like '%licence'").count() == 60


def test_an_article_behind_a_longer_template_is_found(spark):
    box = "<div><article>Read our long report on everything, now with pictures</article></div>"
    rows = [(i, f"https://a.org/{i}", f"{box}<article>text {i}</article>") for i in range(8)]
    got = M.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"text {i}" for i in range(8)}


def test_template_counts_equal_a_plain_recount(spark):
    pick = random.Random(5)
    boxes = [f"<div><b>box {i}</b></div>" for i in range(12)]
    rows = [(i, f"https://{pick.choice('ab')}.org/{i}", "".join(pick.sample(boxes, 3)) + f"<p>{i % 90}</p>") for i in range(120)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    trees = [(url[8], html, M.parse(html)) for _, url, html in rows]
    seen, contents = defaultdict(set), defaultdict(set)
    for host, _, tree in trees:
        text = M.main_text(tree)
        contents[host].add(text)
        for found in M.subtree_hashes(tree):
            seen[host, found].add(text)
    recurring = {key for key, texts in seen.items() if len(texts) >= max(5, 0.3 * len(contents[key[0]]))}
    wanted = sorted(sorted(h for h in M.subtree_hashes(tree) if (host, h) in recurring) for host, _, tree in trees)
    got = [sorted(r.hashes) for r in M.page_templates(pages, min_pages=5, min_share=0.3).collect()]
    assert sorted(got) == [hashes for hashes in wanted if hashes]
