"""Page text by host templates. All pages are made up for the tests."""

import time

import pytest

from paddock.llm import page_templates


def page(host, i, box="div", sentence="Reporting by the city desk."):
    """A page whose parts have no telling names: only the other pages of the host show what belongs to the template."""
    html = (f'<html><head><title>t{i}</title></head><body><div class="x1">Daily {host}</div>'
            f'<div class="x2"><a href="/a">One</a> <a href="/b{i}">Two {i}</a></div>'
            f'<{box} class="x3"><h1>Story {i}</h1><p>What happened on day {i}.</p><p>{sentence}</p></{box}>'
            f'<div class="x4">We value your visit</div></body></html>')
    return f"http://{host}/{i}", html, f"Story {i} What happened on day {i}. {sentence}"


@pytest.mark.parametrize("pages", [3, 9, 12, 40])
def test_templates_are_the_same_for_hosts_of_any_size(spark, workdir, pages):
    """A sentence that ends every article stays; text that the site itself repeats goes."""
    made = [page(host, i, box) for host, box in (("a.example", "div"), ("b.example", "article")) for i in range(pages)]
    spark.createDataFrame([(k, url, html, "x") for k, (url, html, _) in enumerate(made)], "page_id long, url string, html string, host string") \
        .repartition(3).write.parquet(f"{workdir}/pages.parquet")
    got = {r.page_id: (r.text, r.n_chars) for r in page_templates.page_texts(spark, workdir).collect()}
    assert got == {k: (text, len(text)) for k, (_, _, text) in enumerate(made)}


def test_single_pages_copies_and_empty_pages_keep_their_text(spark):
    url, html, _ = page("c.example", 1)
    rows = [(1, url, html), (2, url, html), (3, "http://d.example/", "<p>alone</p>"), (4, None, None), (5, "http://e.example", "")]
    got = {r.page_id: r.text for r in page_templates.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert "What happened on day 1." in got[1] and got[1] == got[2]
    assert got[3] == "alone" and got[4] == got[5] == ""
    assert page_templates.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("html", ["<script " * 100_000, "<div>" * 200_000 + "x", "<div>" * 100_000 + "</section>" * 100_000, "<div>x" * 100_000, "<!-- " * 200_000])
def test_a_megabyte_of_unclosed_tags_takes_seconds(html):
    start = time.process_time()
    page_templates.main_text(html, set())
    assert time.process_time() - start < 20


@pytest.mark.parametrize("html, text", [
    ("<p>a</p><script>x = 1", "a"), ("<p>a</p><script>x = '<b>' ", "a"), ("<p>a</p><script>x</script> b", "a b"), ("<p>a</p><!-- <p>b</p> ", "a"),
    ("<p>a</p><!-- b --> c", "a c"), ("<p>1 < 2", "1 < 2"), ("a <script>x</script\n> b", "a b")])
def test_unclosed_comments_and_scripts_run_to_the_end(html, text):
    assert page_templates.main_text(html, set()) == text
