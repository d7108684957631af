"""Web page operators and the licence scan on small made-up rows."""

from __future__ import annotations

import math
import re

from starloom.llm import license_scan, page_text, url_rules


def test_url_rules(spark):
    urls = [
        "http://a.example.net/en/1?x=1#y", "https://EXAMPLE.net/de/", "http://b.org/fr/x", "http://b.org/en/fr/", "http://net/",
        "http://example.com/de/x", "http://badexample.com/de/", "http://x.net", "http://x.net?a=/", "no address", "", None,
        "ftp://q-a.example.net/en", "http://com.au/de/", "http://x.net/a b\nc", "http://x.net/",
    ]
    pages = spark.createDataFrame([(k, u, "extra") for k, u in enumerate(urls)], "page_id long, url string, host string")
    table = [*url_rules.RULES, ("example.net", "/", "allow"), ("q-a.example.net", "/en", "block")]
    rules = spark.createDataFrame(table, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    for k, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in table if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[k] == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


PAGE = """<!DOCTYPE html><head><title>T</title><script>var t="</p>";</script></head><body><header>Top</header>
<div id="cookie-notice">We use cookies</div><main><article class="post"><h1>Title &amp; more</h1><p>Number {n}
  two<br>three <b>bold</b>.<p>Four {n} &lt;x&gt; 5 < 6<div class="ad-box">Buy</div><div>Read us daily</div><ul><li>a<li>b</ul>
<form><input><p>mail</form><section class="comments"><article class="comment"><p>nice</article></section></article></main>
<div class=sidebar>links</div><footer>f</footer>"""


def test_main_text(spark):
    rows = [(k, f"http://a.com/{k}", PAGE.replace("{n}", str(k)), "extra") for k in range(12)]
    rows += [(20, "http://b.com/", PAGE.replace("{n}", "20"), ""), (21, None, None, None), (22, "http://b.com/", "", None)]
    rows += [(23, "x", "<p>Only <i>a</i> block", None), (24, "x", "plain & simple", None), (25, "x", "<script>a", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    # twelve pages show that a line belongs to the template; one page cannot
    for k in range(12):
        assert got[k] == f"Number {k} two three bold.\nFour {k} <x> 5 < 6"
    assert got[20] == "Title & more\nNumber 20 two three bold.\nFour 20 <x> 5 < 6\nRead us daily\na\nb"
    assert [got[k] for k in range(21, 26)] == ["", "", "Only a block", "plain & simple", ""]
    assert page_text.main_texts(pages.limit(0)).count() == 0


def test_template_outlives_odd_pages(spark):
    """Twenty pages of one build, one of another, and some without html."""
    html = [f"<div>Read us daily</div><p>Number {k}</p>" for k in range(20)] + ["<h1>Error</h1>", "", None, None, None]
    pages = spark.createDataFrame([(k, "http://a.com/", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert [got[k] for k in range(25)] == [*(f"Number {k}" for k in range(20)), "Error", "", "", "", ""]


def test_article_in_elements_with_aside_words():
    """Class names that hold an aside word, or are one, around the article."""
    for page in (
        '<article class="long-form"><p>Text</article>',
        '<div class="has-sidebar"><article><p>Text</article></div>',
        '<div class="content no-sidebar"><p>Text</div>',
        '<div class="widget"><p>x</p><main><p>Text<div class="ad">Buy</div></main></div>',
        '<p>Text</p><div class="related"><article>Two</article></div>',
    ):
        _, blocks, marked = page_text.page_parts(page)
        assert [b for b, inside in blocks if inside or not marked] == ["Text"]


def test_license_scan(spark):
    rows = [
        (1, "Some words.\nReleased under the MIT License.\nMore."), (2, "RELEASED  under (the) MIT licence"), (3, None), (4, ""),
        (5, "Licensed under CC BY-NC 4.0."), (5, "x\n\nLicensed under the Apache\nLicense, Version 2.0\n\ny"), (6, "of the"),
        (7, "the MIT is under a license"),
    ]
    got = {(r.doc_id, r.license): r.dice for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {(1, "MIT"), (5, "CC-BY-NC-4.0"), (5, "Apache-2.0")}
    assert all(math.isclose(d, 1.0) for d in got.values())


def test_licenses_among_other_words(spark):
    """Made-up texts with a notice within a line, in comments, and on one line with others."""
    mit = next(text for name, text in license_scan.LICENSE_TEMPLATES if name == "MIT" and len(text) > 200)
    words = mit.split(" ")
    comment = "\n".join("# " + " ".join(words[k : k + 9]) for k in range(0, len(words), 9))
    rows = [
        (1, "This is a small tool for files. Released under the MIT License. It runs on every machine we know of."),
        (2, f"#!/bin/sh\n# A tool of many uses\n{comment}\n# and here begins the code\nset -e\nls | sort | uniq"),
        (3, f"Some words before it all begins here {mit} Licensed under CC BY 4.0. " + "And many more words after. " * 20),
        (4, "The licence of this software is not given to the public. " * 5),
    ]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.n_passages) for r in got) == [
        (1, "MIT", 1), (2, "MIT", 1), (3, "CC-BY-4.0", 1), (3, "MIT", 1)
    ]


def test_close_licenses_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
        "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
        "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
    )
    clause = (
        "3. Neither the name of the Example Project nor the names of its\ncontributors may be used to endorse or promote products derived "
        "from this\nsoftware without specific prior written permission.\n"
    )
    texts = {
        "GPL-2.0": gnu.format("program", "General", "2"),
        "GPL-3.0": gnu.format("program", "General", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"),
        "AGPL-3.0": gnu.format("program", "Affero General", "3"),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + clause,
    }
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = license_scan.scan_licenses(rows).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(texts))


def _blocks(html: str) -> list[str]:
    _, blocks, marked = page_text.page_parts(html)
    return [b for b, inside in blocks if inside or not marked]


def test_running_text_stays_in_one_block():
    """Made-up pages with links, emphasis and inline adverts within a paragraph."""
    assert _blocks('<p>Read <a href="x">this</a> now, <em class="k">no</em>thing <span id=q>else</span>.</p><p>Two') == [
        "Read this now, nothing else.", "Two"
    ]
    assert _blocks('<p>Well <span class="ad">Buy <span>this</span> now</span> said.</p>') == ["Well said."]
    assert _blocks('<p>One <script>x("</p>")</script>line <button>Go</button>only</p>') == ["One line only"]
    assert _blocks("<b><p>Text</b> more</p>") == ["Text more"]


def test_article_header_stays_and_comments_go():
    page = '<header>Site</header><article><header class="entry-header"><h1>Title</h1></header><p>Text</p>'
    page += '<div class="article-comments"><p>First!</p></div><footer>Tags</footer></article><div id="user-comments">Second!</div>'
    assert _blocks(page) == ["Title", "Text"]
    assert _blocks('<div class="page-header">Site</div><div class="post-header">Title</div><p>Text</p>') == ["Title", "Text"]


def test_repeated_rows_keep_their_article(spark):
    same = "<div>Read us daily</div><p>An article</p><p>of two blocks</p>"
    rows = [(k, "http://a.com/", same) for k in range(30)] + [(99, "http://a.com/", "<div>Read us daily</div><p>Other</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in page_text.main_texts(pages).where("page_id < 99").collect()} == {
        "Read us daily\nAn article\nof two blocks"
    }


def _brute_template(htmls: list[str]) -> set[str]:
    """Classes by full occurrence vectors, each member checked on every page."""
    pages = [p for p in (page_text.page_parts(h)[0] for h in dict.fromkeys(htmls)) if p]
    classes: dict[tuple, list[str]] = {}
    for token in dict.fromkeys(t for p in pages for t in p):
        vector = tuple(p.count(token) for p in pages)
        if sum(n > 0 for n in vector) >= page_text.LEAST_SUPPORT * len(pages):
            classes.setdefault(vector, []).append(token)
    template = set()
    for vector, members in classes.items():
        firsts = [sorted(members, key=list(dict.fromkeys(p)).index) for p, n in zip(pages, vector) if n]
        place = {m: sum(list(dict.fromkeys(p)).index(m) for p, n in zip(pages, vector) if n) for m in members}
        usual = sorted(members, key=lambda m: (place[m], page_text._token(m)))
        for m in members:
            kept = sum(abs(order.index(m) - usual.index(m)) <= page_text.MOST_MOVED * (len(members) - 1) for order in firsts)
            if kept >= page_text.LEAST_SUPPORT * len(pages):
                template.add(m)
    return template


def test_template_equals_full_occurrence_vectors(spark):
    """Fixed lines, a list of varying length, two marks that change places around each other, and odd pages."""
    html = []
    for k in range(24):
        moving = ["<h2>Left</h2>", "<h2>Right</h2>"][:: 1 if k % 2 else -1]
        items = "".join(f"<li>item {k} {j}</li>" for j in range(k % 4))
        double = "<h6>Left</h6><h6>Right</h6>" if k % 3 else ""
        html.append(f"<h4>News of the day</h4><ul>{items}</ul>{''.join(moving)}{double}<p>Number {k}</p><h5>Read on</h5>")
    html += [html[3], "<p>Error</p>", "", None]
    pages = spark.createDataFrame([("a.com", h) for h in html], "host string, html string")
    template = set(page_text.host_templates(pages).first().template)
    want = _brute_template([h for h in html if h])
    assert template == {page_text._token(t) for t in want}
    assert {"News of the day", "Read on", "<h4>", "<h5>"} <= want
    assert not {"Left", "Right", "<li>", "<h6>"} & want


def test_members_must_keep_their_place_and_nest():
    assert page_text.tokens_in_order([1, 2, 3, 4, 5], [[1, 4, 5], [2, 3]]) == [1, 4, 5, 2, 3]
    assert page_text.tokens_in_order([1, 2, 3, 4, 5], [[1, 3, 5], [2, 4]]) == [1, 3, 5]
    assert page_text.tokens_in_order([5, 1, 2, 3, 4], [[1, 2, 3, 4, 5]]) == [1, 2, 3, 4]
    assert page_text.tokens_in_order([2, 1], [[1, 2], [7]]) == []
