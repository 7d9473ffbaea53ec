"""Main text of pages: the stored pages against a plain cut of their article, made-up pages."""

from __future__ import annotations

import html
import re

from followtrack.llm.html_text import extract, main_text, page_texts

PROSE = "This sentence is long enough to look like an article and goes on for a while, with commas. " * 3


def test_marked_article():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
      <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Title &amp; more</h1></header><p><b>First<br>line &eacute;<p>{PROSE}</p><div class="ad">Buy</div>
      <form><input>Search</form><ul><li>One<li>Two</ul><p>End <a href=y>link</a>.</p>
      <section id="comments"><p>{PROSE}</p></section></article><aside>More</aside><footer>&copy; Me</footer>"""
    assert main_text(page).split("\n") == ["Title & more", "First line é", PROSE.strip(), "One", "Two", "End link."]


def test_unmarked_article():
    links = "".join(f"<li><a href=/{i}>Some linked page {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div id=x><h2>Heading</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div></body>"
    assert main_text(page).split("\n") == ["Heading", PROSE.strip(), "Short.", PROSE.strip()]


def test_layouts_without_end_tags_or_with_telling_names():
    story = f"<h1>Mill</h1><p>{PROSE}</p>"
    for page in (
        f"<head><title>T</title><body><div>{story}</div>",
        f"<title>T</title>{story}",
        f"<body><div class='wrap has-sidebar'><div>{story}</div><div class='sidebar'>{PROSE}</div></div>",
        f"<body><div>{story}</div><ol class='commentlist'><li>{PROSE}</li></ol>",
        f"<body><div>{story}<div style='display: none'>{PROSE}</div></div>",
    ):
        assert main_text(page).split("\n") == ["Mill", PROSE.strip()], page


def test_names_that_only_contain_telling_words():
    story = f"<h1 id='share'>Mill</h1><p>{PROSE}</p>"
    replies = f"<div id='comments'><article class='comment-body'><p>{PROSE * 3}</p></article></div>"
    cards = "<div class='more-related-reads'><ul><li><a href=a>Another story</a><li><a href=b>One more</a></ul></div>"
    for page in (
        f"<body><div class='content-sidebar-wrap'><main>{story}</main><div class='sidebar'>{PROSE}</div></div>",
        f"<body><div class='banner'><article>{story}</article></div>{replies}",
        f"<body><div>{story}</div>{replies}",
        f"<body><article>{story}{cards}{replies}</article>",
    ):
        assert main_text(page).split("\n") == ["Mill", PROSE.strip()], page
    sections = "".join(f"<section id='{i}'><h2 id='{i}'>{i}</h2><p>About {i}.</p></section>" for i in ("related-work", "social", "cookies"))
    page = f"<body><article>{story}{sections}<h2 id='social-effects'>Effects</h2><div class='alert'>Mind the gap.</div></article>"
    assert main_text(page).split("\n") == [
        "Mill", PROSE.strip(), "related-work", "About related-work.", "social", "About social.", "cookies", "About cookies.",
        "Effects", "Mind the gap."]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    df = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "plain text &am", "a"), (3, "plain text &am", "a"),
                                (4, deep, "a"), (5, "<article>" + "<p>word</p>" * 20_000, "a"), (6, "<p <<>< &#0; <!-- x", "a")],
                               "page_id long, html string, Text string")
    got = {r.page_id: r.text for r in extract(df).collect()}
    assert got[1] == got[2] == "" and got[3] == "plain text &am" and got[4] == "deep" and got[5].count("word") == 20_000
    assert extract(df.limit(0)).count() == 0


def test_stored_pages(spark, data_dir):
    root = str(data_dir / "sf0.1")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    rows = page_texts(spark, root).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"(?s)<article>(.*)</article>", pages[r.page_id])[1]
        blocks = [" ".join(html.unescape(re.sub(r"<br>|</?b>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b), r.page_id
        assert r.n_chars == len(r.text)
