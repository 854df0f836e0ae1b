"""Archives, URLs, page text and vectors on small tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclens.llm import html_text, url_filter, vector_join, warc

PAGES = "page_id long, url string, html string, digest string, payload string"


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é" + "x\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a/ b\r\nX: y", long), (3, None, long), (9, "u", long), (1, "u", None), (2, "u", ""), (4, "u", "tiny"), (6, "u", "tiny"), (7, "u", long + "!")]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([(*r, "d", "p") for r in rows], PAGES), path)
    records = warc.read_archive(spark, path)
    html = {r[0]: r[2] or "" for r in rows}
    assert {r.page_id: r.payload for r in records.where("record_type = 'response'").collect()} == {i: h for i, h in html.items() if i not in (5, 9)}
    for r in warc.resolve_revisits(records).collect():
        body = html[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.refers_to == (3 if r.page_id in (5, 9) else None)
    empty = str(tmp_path / "empty")
    warc.write_archive(spark.createDataFrame([], PAGES), empty)
    assert warc.resolve_revisits(warc.read_archive(spark, empty)).count() == 0


def test_urls(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?q#f", "http://bad.net?x=/es/", "http://goodnews.org/de/1", "http://badnews.org/es/1", "http://" + "a" * 5000, "x://İ.com/en"]
    urls += [f"http://goodnews{i}.com/de/{i}" for i in range(20)] + [f"http://badnews{i}.net/es/{i}" for i in range(20)]
    html = "<p>good news bad news good bad</p>"
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id int, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, {"com/": "allow", "net/es/": "block"}).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path) for i in range(5)] == [("", "")] * 3 + [("www.example.com", "/en/x"), ("bad.net", "")]
    assert (found[3].rule, found[3].verdict, found[4].rule) == ("com/", "allow", None)
    assert (found[5].verdict, found[6].verdict) == ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), {"com/": "allow"}).count() == 0


def test_long_words_and_hosts_are_split(spark):
    word = "donaudampfschifffahrtsgesellschaft"
    hosts = spark.createDataFrame([(f"die{word}",), ("good" * 100 + ".com",), (f"x{word[:25]}",)], "host string")
    words = spark.createDataFrame([(word, 5), ("die", 9), ("good", 9)], "word string, count long")
    found = {r.host: r.host_words for r in url_filter.host_words(hosts, words).collect()}
    assert found[f"die{word}"] == ["die", word] and found["good" * 100 + ".com"] == ["good"] * 100 + ["com"]


def test_one_url_cannot_fill_the_sample(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE", 20)
    rows = [(i, ["common"], True) for i in range(500)] + [(500 + i, ["fine", str(i)], False) for i in range(9)]
    weights, prior = url_filter.fit_classifier(spark.createDataFrame(rows, "page_id long, tokens array<string>, blocked boolean"))
    assert weights["common"] > 0 > weights["fine"] and prior == pytest.approx(np.log(500 / 9))


def test_names_split_into_their_likeliest_words():
    known = {"good": 50, "news": 40, "go": 5, "od": 1, "goodnews": 1}
    assert url_filter.split_name("goodnews", known | {"goodnews": 0}, 100) == ["good", "news"]
    assert url_filter.split_name("", known, 100) == [] and "".join(url_filter.split_name("qqgood", known, 100)) == "qqgood"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("<title>t</title><p>a &amp; b<p>c<br>d", "a & b\n\nc\nd"),
        ("<ul><li>a<li>b<ol><li>x</ol></ul>", "- a\n- b\n\n  1. x"),
        ("<table><tr><td>1<td>two<tr><th>333<td>4</table>", "1    two\n333  4"),
        ("a<div hidden>no</div><i style='display: none'>no</i><script>if (a</b>c)</script><b>c</b>", "ac"),
        ("<pre>\n a\n  b</pre>x < y <!-- no --> z", " a\n  b\n\nx < y z"),
        ("<p title='a>b hidden'>kept", "kept"),
        ("<a title=it's>Hello there, don't go</a> end", "Hello there, don't go end"),
        ("<p class=\"a\"\">shown</p>", "shown"),
        ("<p data-style='display:none'>kept</p><p style='color:red; DISPLAY : none'>no</p>", "kept"),
        ("<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</p>", "yes"),
        ("<p aria-hidden=true>kept<input type=text value='a b'><input type=hidden value=no></p>", "kept a b"),
        ("<ol start=5><li>a<li value=9>b<li>c</ol>", "5. a\n9. b\n10. c"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><tr><td colspan=2 rowspan=2>a<td>b<tr><td>c</table>", "a    b\n     c"),
    ],
)
def test_rendering(html, text):
    assert html_text.render(html) == text


def page_of(rng, depth, shown=True):
    """A made-up piece of a page and the words that a reader sees of it."""
    html, words = "", []
    for _ in range(rng.integers(1, 4)):
        word = f"w{rng.integers(10**9)}"
        html += f" {word} "
        words += [word] * shown
        if depth:
            style, inner = [("", shown), (" hidden", None), (" style='visibility:hidden'", False), (" style=\"visibility: visible\"", True), (" title=\"it's > hidden\"", shown)][rng.integers(5)]
            tag = rng.choice(["div", "b", "ul", "section", "span", "blockquote"])
            part, seen = page_of(rng, depth - 1, bool(inner))
            html += f"<{tag}{style}>{part}</{tag}>"
            words += [] if inner is None else seen
    return html, words


def test_generated_pages_keep_all_visible_words():
    rng = np.random.default_rng(6)
    for _ in range(300):
        html, words = page_of(rng, int(rng.integers(0, 5)))
        assert html_text.render(html).split() == words, html
        nested = "<div>" * 250 + html + "</div>" * 250 + "<p>after"
        assert html_text.render(nested).split() == [*words, "after"]


def test_rendering_deep_and_broken_pages(spark):
    assert html_text.render("<div>" * 250 + "<div hidden>no<div>no</div></div><p>a</p>b<p hidden>" + "<i>no</i>" * 9) == "a\nb"
    assert html_text.render("<div>" * 20_000 + "deep") == "deep"
    assert html_text.render("<table>" * 500 + "in").strip() == "in"
    row = spark.createDataFrame([(None,), ("</p></td>x",)], "html string").select(html_text.visible_text(F.col("html")).alias("t")).collect()
    assert [r.t for r in row] == [None, "x"]


@pytest.mark.parametrize("block", [vector_join.BLOCK, 7])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    monkeypatch.setattr(vector_join, "FAN", 3)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in base[i % 12] + rng.normal(0, 0.09, 8)]) for i in range(80)]
    rows += [(100 + i, rows[3][1]) for i in range(5)] + [(200, [2 * x for x in rows[3][1]])]
    bad = [(300, None), (301, []), (302, [0.0] * 8), (303, [None] + [1.0] * 7), (304, [float("nan")] * 8), (305, [float("inf")] * 8)]
    found = {r.vec_id: r for r in vector_join.vector_links(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    label = np.array([i for i, _ in rows])
    for _ in range(len(rows)):
        label = np.where(linked, label, 10**6).min(axis=1)
    for (i, _), links, component in zip(rows, linked.sum(axis=1) - 1, label):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, component, i == component)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in bad)
    assert vector_join.vector_links(spark.createDataFrame(bad, "vec_id long, embedding array<double>").limit(0)).count() == 0
