"""Main text of pages, and archives written and read back. All pages are made up."""

import hashlib
import os
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from spokeline.llm import queries
from spokeline.llm.main_text import main_text, main_texts
from spokeline.llm.web_archive import (
    BREAK, chunked, cut, read_payloads, read_records, split_records, unchunked, whole_records, write_archive, written_records,
)

LONG = "A long line of running text that carries the story of this page for more than one hundred characters, and on."


def test_marked_article_keeps_short_lines():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav>
    <div class="ad">Buy &amp; save {LONG}</div><article><header><h1>Title &amp;\n more</h1></header><p><b>{LONG}<br><p>Of.
    </p><script>var t="</p>";</script><form>Mail <input></form><div class="comments"><p>{LONG}</p></div><p>a &lt; b</article>
    <aside>{LONG}</aside><footer>&copy; x</footer><!-- <p>no</p> --></body></html>"""
    assert main_text(page) == f"Title & more\n{LONG}\nOf.\na < b"


def test_names_of_subjects_stay():
    parts = ['<section id="related-work">', '<div class="search-engines">', '<section id="search">', '<div class="elementor-widget">']
    named = "".join(f"{part}<p>{n} {LONG}</p></{part[1:].split()[0]}>" for n, part in enumerate(parts))
    asides = ['<div id="comments">', '<div class="x related-posts">', '<div class="shareButtons">', '<ul role="navigation">']
    left = "".join(f"{part}<p>{LONG}</p></{part[1:].split()[0]}>" for part in asides)
    expected = "\n".join(f"{n} {LONG}" for n in range(len(parts)))
    assert main_text(f"<article>{named}{left}</article>") == expected


def test_links_around_the_text_of_an_article():
    link, links = "<h1><a href=/>A linked title</a></h1>", "".join(f"<li><a href=/{k}>Tag {k}</a></li>" for k in range(5))
    tags = "".join(f"\nTag {k}" for k in range(5))
    page = f"<article>{link}<ul>{links}</ul><p>By X<p>{LONG}<ul>{links}</ul><p>{LONG}<p>End.<ul>{links}</ul></article>"
    assert main_text(page) == f"A linked title\nBy X\n{LONG}{tags}\n{LONG}\nEnd."
    assert main_text(f"<article>{link}</article><p>{LONG}") == "A linked title"


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_given_pages_equal_their_articles(spark, name):
    """The pages of the tables hold one article each, whose blocks are read here by a plain parser."""

    class Article(HTMLParser):
        def __init__(self):
            super().__init__()
            self.blocks, self.inside = [""], False

        def handle_starttag(self, tag, attrs):
            self.inside |= tag == "article"
            self.blocks[-1] += " " if tag == "br" else ""
            if tag not in ("b", "i", "a", "br", "em", "span"):
                self.blocks.append("")

        def handle_endtag(self, tag):
            self.inside &= tag != "article"
            if tag not in ("b", "i", "a", "em", "span"):
                self.blocks.append("")

        def handle_data(self, data):
            self.blocks[-1] += data if self.inside else ""

    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    expected = Counter()
    for row in pq.read_table(f"{root}/pages.parquet").to_pylist():
        parser = Article()
        parser.feed(row["html"] or "")
        parser.close()
        blocks = [" ".join(block.split()) for block in parser.blocks]
        expected[row["page_id"], "\n".join(filter(None, blocks))] += 1
    assert Counter((r.page_id, r.text) for r in queries.page_main_texts(spark, root).collect()) == expected


def test_unmarked_page_takes_the_surge():
    menu = "".join(f'<div><a href="/{k}">Section number {k} of the site with a long name</a></div>' for k in range(9))
    page = f"{menu}<div>{LONG}</div><div>Short.</div><div>{LONG}</div>{menu}<div class='cookie-notice'>{LONG}</div>"
    assert main_text(page) == f"{LONG}\nShort.\n{LONG}"


def test_unmarked_page_keeps_short_lines_and_sections():
    menu = "".join(f'<div><a href="/{k}">Section {k}</a> | </div>' for k in range(9))
    items = [f"Item {k}" for k in range(8)]
    last = ["More", LONG, "The end."]

    def blocks(lines):
        return "".join(f"<p>{line}</p>" for line in lines)

    story = ["Title", *[LONG] * 9, *items, LONG, "Closing words."]
    assert main_text(menu + blocks(story) + menu) == "\n".join(story)
    assert main_text(menu + blocks(story)) == "\n".join(story)
    assert main_text(menu + blocks(story) + menu + blocks(last) + menu) == "\n".join(story + last)
    assert main_text(menu + blocks([LONG, *items]) + menu) == "\n".join([LONG, *items])


@pytest.mark.parametrize("page", ["", "   ", "<", "<p", "<p>a<", "<!--", "<script>x", "</div></p>", "<div " * 500, '<p class="x>y'])
def test_broken_pages(page):
    assert main_text(page) in ("", "a<", "<", "y")


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, f"<p>{LONG}", "x")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    assert Counter(map(tuple, main_texts(df).collect())) == {(1, "u", ""): 2, (None, None, LONG): 1}
    assert main_texts(df.limit(0)).count() == 0


def test_framing_round_trip():
    for text in ("", "x", "é" * 40_000, "\r\n\r\n" * 5, "a\r\n", "0\r\n\r\n"):
        data = text.encode()
        assert unchunked(chunked(data)) == data
        assert b"".join(cut(data, 7)) == data
        for part in cut(data, 7):
            part.decode()
        written = b"".join(
            r + BREAK for n in ("1", "2") for r in written_records(n, "u\r\n é", data, "00", None, segment_bytes=1000)
        )
        read = list(split_records(written.removesuffix(BREAK).split(BREAK)))
        assert len({r.fields[b"warc-record-id"] for r in read}) == len(read)
        assert b"".join(r.content for r in read).count(b"HTTP/1.1 200 OK") == 2


def test_broken_archives():
    with pytest.raises(ValueError, match="no WARC record"):
        list(split_records([b"hello"]))
    with pytest.raises(ValueError, match="ends inside"):
        list(split_records([b"WARC/1.1\r\nContent-Length: 9", b"short"]))


def test_segments_in_spark(spark, scratch):
    texts = ["", "short", "\r\n\r\n\r\n", "é\n" * 30_000]
    rows = [(k, k, None, t.encode(), hashlib.sha256(t.encode()).hexdigest(), None) for k, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "row bigint, id bigint, url string, payload binary, digest string, refers_to string")
    write_archive(pages, f"{scratch}/warc", segment_bytes=1000)
    records = read_records(spark, f"{scratch}/warc")
    assert records.where("type = 'continuation'").count() > 50
    out = read_payloads(whole_records(records)).collect()
    assert sorted(bytes(r.payload) for r in out) == sorted(t.encode() for t in texts)
    lost = records.where("segment is null or segment <> 7")
    assert Counter(r.complete for r in whole_records(lost).collect()) == {True: 3, False: 1}


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_archive_of_a_table(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in pq.read_table(f"{root}/pages.parquet").to_pylist()]
    first = {}
    for i, html in pages:
        if len(html) >= 100 and i is not None:
            first[html] = min(first.get(html, i), i)
    expected = Counter((i, len(h), hashlib.sha256(h).hexdigest()) for i, h in pages)
    out = queries.archived_pages(spark, root).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in out) == expected
    assert all(r.complete for r in out)
    stored = {hashlib.sha256(h).hexdigest(): i for h, i in first.items()}
    for r in out:
        if r.record_type == "revisit":
            assert r.refers_to == stored[r.payload_digest]
        elif r.payload_bytes >= 100:
            assert r.page_id == stored.get(r.payload_digest, r.page_id) and r.refers_to is None
    assert sum(r.record_type == "response" and r.payload_bytes >= 100 for r in out) == len({h for _, h in pages if len(h) >= 100})
