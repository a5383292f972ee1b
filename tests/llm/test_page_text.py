"""Markup made up for the tests that must not cost a page its text, or let other text in."""

import time

import pytest

from chainpulse.llm.page_text import Page, main_text

CASES = {
    '<article class="post has-sidebar"><p>Body</article>': "Body",
    '<div class="content no-banner">Body</div>': "Body",
    '<article>One<section id="related-work">Two</section></article>': "One\nTwo",
    '<article><p>One</p><p data-id="share">Two</p></article>': "One\nTwo",
    "<form><label>Name</label><article>Body</article><button>Go</button></form>": "Body",
    "<p title=it's>one</p><p>two don't</p><p>three</p>": "one\ntwo don't\nthree",
    "<article>Short</article><div><p>Another story</p><p>And a much longer other story</p></div>": "Short",
    "<article>Text</article><section class='comments'><article>Reply</article></section>": "Text",
    "<div class=widget id=x><form>Search</form></div><p>Body<p hidden>no<p style='display: none'>no": "Body",
    "<p class='a' class=\"ad\">kept</p><p CLASS=Ad>gone</p><p data-x='>'>kept</p>": "kept\nkept",
    "<p title=\"never closed>text</p><p>more": "text\nmore",
    "a<b>b</b>c <i> d</i><br>e<!-- > no --><script>no</script>&amp;f": "abc d e&f",
    "": "",
}


@pytest.mark.parametrize("source", CASES)
def test_text_of(source):
    assert Page(source).text(set()) == CASES[source]


@pytest.mark.parametrize("unit", ["<div>", "<p title=\"a>", "<b>", "<b><p>", "</x>", "<div>x</p>", "<!-- x", "<p a='", "<script>"])
def test_time_grows_with_the_length_alone(unit):
    def seconds(n):
        start = time.process_time()
        Page(unit * n).text(set())
        return time.process_time() - start

    seconds(1000)
    assert min(seconds(80_000) for _ in range(2)) < 16 * max(min(seconds(10_000) for _ in range(3)), 0.01)


def test_a_site_without_telling_names_is_cleaned_by_its_templates(spark):
    """Boxes that recur on a made-up site go, also where they stand in one another; each page's own text stays."""
    page = "<div><div>Start<div>Contact</div></div><div><p>Own text {0}</p><p>More {0}</p></div><div>All rights</div></div>"
    rows = [(i, f"http://site.test/{i}", page.format(i), "x") for i in range(8)]
    rows += [(100, "http://other.test/", page.format(100), "x"), (101, None, None, None), (102, "http://site.test/1", rows[1][2], "copy")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {i: f"Own text {i}\nMore {i}" for i in range(8)} | {100: "Start\nContact\nOwn text 100\nMore 100\nAll rights", 101: "", 102: "Own text 1\nMore 1"}
    assert main_text(pages.limit(0)).collect() == []


def test_a_very_long_page(spark):
    body = "\n".join(f"Line {i}" for i in range(50_000))
    pages = spark.createDataFrame([(1, "http://a.test", "<p>" + body.replace("\n", "</p><p>"))], "page_id long, url string, html string")
    row = main_text(pages).first()
    assert row.text == body and row.n_chars == len(body)
