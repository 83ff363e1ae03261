"""Main text of pages made up for the tests."""

import pytest

from nearscore.llm.html_text import extract_text, main_text

PROSE = "The mill stood where the river turned, and nobody had crossed it since the bridge fell in. " * 4
WHOLE = PROSE.strip()
MENU = "<ul>" + "".join(f"<li><a href='/{k}'>Link {k}</a></li>" for k in range(8)) + "</ul>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<nav>{MENU}</nav><div class=ad>Buy</div><article><h1>Mill</h1><p>{PROSE}<p>So.</article><footer>me</footer>", f"Mill {WHOLE} So."),
        (f"<div>{MENU}</div><div id=text><h2>Mill</h2><p>{PROSE}</p><p>So.</p></div><div>{MENU}</div>", f"Mill {WHOLE} So."),
        (f"<div class='page no-sidebar'><main><p>{PROSE}</main><div class='side-bar sidebar'><p>{PROSE}</div></div>", WHOLE),
        (f"<article><p>{PROSE}</p><section id=comments><p>{PROSE}</section><article><p>Reply</article></article>", WHOLE),
        ("<article><p>a&amp;b&nbsp; c<b>d</b>e<br>f &lt;i&gt;<script>var t='</p>';</script></article>", "a&b cde f <i>"),
        ("<form><p>Name</p></form><script>never closed <p>text", ""),
        ("plain text", "plain text"),
        ("a &amp", "a &"),
        ("a<![foo]>b<![CDATA[x]]>c<!-- d -->e", "abce"),
        ("<p>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A�"),
        ("", ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_markup_without_end_is_read_in_one_pass():
    for piece in ("<a ", '<a b="', "<!--", "</", "&", "<"):
        main_text("<p>text" + piece * 100_000)
    assert main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"


def test_every_page_has_a_row(spark):
    pages = [(1, "u", f"<p>{PROSE}"), (1, "u", f"<p>{PROSE}"), (2, None, None), (None, "v", ""), (3, "w", "<p>é" + "x" * 300_000)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as text", "'y' as n_chars")
    found = extract_text(rows).collect()
    assert sorted((r["page_id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (1, len(WHOLE)), (1, len(WHOLE)), (2, 0), (3, 300_001)]
    assert all(r["text"] is not None and len(r["text"]) == r["n_chars"] for r in found)
    assert extract_text(rows.where("false")).count() == 0
