"""Catalogue links and city discovery, checked against Python's own HTML
parser on the saved pages of the test tables."""

from __future__ import annotations

import os
from html.parser import HTMLParser

import duckdb

from nearscore import jobs


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            found = [v for k, v in attrs if k == "href"]
            self.hrefs.append(found[0] if found else None)


def _expected_links(data_dir):
    path = os.path.join(data_dir, "catalog_pages.parquet")
    rows = duckdb.sql(f"SELECT page_id, html FROM read_parquet('{path}')").fetchall()
    out = []
    for page_id, page in rows:
        p = _Anchors()
        p.feed(page)
        p.close()
        out += [(page_id, i + 1, h) for i, h in enumerate(p.hrefs)]
    return out


def test_page_links_match_html_parser(spark, odd_dir, small_dir):
    for d in (small_dir, odd_dir):
        got = sorted(map(tuple, jobs.page_links(spark, d).collect()), key=str)
        assert got == sorted(_expected_links(d), key=str)


def test_listing_links_and_shared_cities(spark, odd_dir):
    links = _expected_links(odd_dir)
    files = [
        (p, i, h, h.split("/")[-4] if len(h.split("/")) >= 4 else None)
        for p, i, h in links
        if h is not None and "listings.csv" in h and "visualisations" not in h
    ]
    got = sorted(map(tuple, jobs.listing_file_links(spark, odd_dir).collect()), key=str)
    assert got == sorted(files, key=str)
    slugs = {s for *_, s in files if s is not None}
    assert {r[0] for r in jobs.catalog_cities(spark, odd_dir).collect()} == slugs
    path = os.path.join(odd_dir, "business_rows.parquet")
    cities = {
        c.lower() for (c,) in duckdb.sql(f"SELECT city FROM read_parquet('{path}')").fetchall() if c is not None
    }
    assert {r[0] for r in jobs.shared_cities(spark, odd_dir).collect()} == slugs & cities
    assert {r[0] for r in jobs.business_cities(spark, odd_dir).collect()} == cities


def _fragments():
    from hypothesis import strategies as st

    url = st.sampled_from(["http://d/c/r/port-alder/2025-01-01/data/listings.csv.gz", "/about.html", "#top",
                           "listings.csv", "http://d/a?v=2&amp;src=c", "a b", "x>y", ""])
    value = st.tuples(st.sampled_from(['"', "'", ""]), url).map(
        lambda qv: qv[0] + qv[1] + qv[0] if qv[0] or (qv[1] and " " not in qv[1] and ">" not in qv[1]) else '"' + qv[1] + '"'
    )
    name = st.sampled_from(["a", "A"])
    href = st.sampled_from(["href", "HREF", "Href"])
    extra = st.sampled_from(["", ' class="x"', " title='1 > 0'", " data-x=\"<a href=no>\"", " name=top"])
    anchor = st.tuples(name, extra, href, value, extra).map(lambda t: f"<{t[0]}{t[1]} {t[2]}={t[3]}{t[4]}>x</{t[0]}>")
    bare = st.sampled_from(["<a>none</a>", "<a name='n'>n</a>", "<abbr title=x>y</abbr>", "<area href=z>"])
    hidden = st.sampled_from([
        "<!-- <a href='c'>c</a> -->",
        "<script>var s = \"<a href='s'>\";</script>",
        "<SCRIPT type=x>document.write('<a href=t>')</SCRIPT>",
        "<style>a[href='q'] {}</style>",
    ])
    text = st.sampled_from(["", "text", "<p>para</p>", "<div class='d'>", "</div>", "<br/>", "1 < 2 > 0"])
    return st.lists(st.one_of(anchor, bare, hidden, text), max_size=12).map("".join)


def test_generated_pages_match_html_parser(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from nearscore.plans import discovery

    @settings(max_examples=5, deadline=None)
    @given(st.lists(_fragments(), min_size=20, max_size=40))
    def check(pages):
        df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
        got = sorted(map(tuple, discovery.page_links(df).collect()), key=str)
        want = []
        for i, page in enumerate(pages):
            parser = _Anchors()
            parser.feed(page)
            parser.close()
            want += [(i, n + 1, h) for n, h in enumerate(parser.hrefs)]
        assert got == sorted(want, key=str)

    check()


def test_markup_signs_inside_scripts_and_values_lose_no_link(spark):
    from nearscore.plans import discovery

    # Page fragments made up for the test, each followed by a link.
    fragments = {
        '<script>var s="<!--";</script>': [],
        "<script>if(a<!b){x()}</script>": [],
        "<script>s='<?'</script>": [],
        '<a title="<!-- note" href=one>': ["one"],
        "<a href=/o'brien/list.csv>": ["/o'brien/list.csv"],
        '<!-- <script> --><a href="two">': ["two"],
        '<a data-x="' + "y" * 300_000 + '" href=three>': ["three"],
        "</ a><a href = 'four>4'>": ["four>4"],
        "</><a href=five>": ["five"],
        "<script><!-- <script> </script> <a href=no> --></script><a href=six>": ["six"],
        "<script><!-- <script> </script> <a href=no> </script><a href=seven>": ["seven"],
        "<script><!--> <script> </script><a href=eight>": ["eight"],
        "<script><!-- " + "<b>-" * 100_000 + "</script><a href=nine>": ["nine"],
        f"<a href='&#{'0' * 5000}65;&#{'9' * 5000};&#x{'0' * 5000}42;'>": ["A\ufffdB"],
    }
    pages = [(k, f"{f}<a href=last>x</a>") for k, f in enumerate(fragments)]
    links = discovery.page_links(spark.createDataFrame(pages, "page_id long, html string")).collect()
    hrefs = {k: [r["href"] for r in sorted(links) if r["page_id"] == k] for k, _ in pages}
    expected = [found + ["last"] for found in fragments.values()]
    assert [hrefs[k] for k, _ in pages] == expected
