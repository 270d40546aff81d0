"""WARC round trips and main-text extraction. The pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib

import duckdb

from tests.conftest import normalise
from themelens.llm import reference_sql, warc
from themelens.llm.html_text import extract_main_text, main_text

PAGES = "page_id long, url string, html string, digest string, id int"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES)


def test_archives_give_back_every_payload(spark, tmp_path):
    rng = random.Random(2)
    long = "".join(rng.choice("ab é€\r\n") for _ in range(9000))
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: long, 6: "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", 7: long, 8: "x"}
    rows = [(i, None if i == 8 else f"http://a.example/{i}\nX: y", h) for i, h in html.items()]
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, [*rows, (None, None, "no id")]), folder, segment_bytes=1000)
    records = warc.read_archives(spark, folder).collect()
    payloads = {r.record_id: bytes(r.payload) for r in records if r.record_type == "response"}
    got = {r.page_id: payloads[r.refers_to or r.record_id].decode() for r in records}
    assert got == {None: "no id", **{str(i): h or "" for i, h in html.items()}}
    assert {r.page_id for r in records if r.record_type == "revisit"} == {"1", "3", "5"}
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(payloads[r.record_id]).digest()).decode()
               for r in records if r.record_type == "response")


def test_archived_pages_match_sql(spark, tmp_path):
    rows = [(i, "u", h) for i, h in enumerate(["a", "b", "a", None, "", "é" * 5000, "a"])]
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, rows), folder)
    con = duckdb.connect()
    con.register("pages", pages(spark, rows).select("page_id", "html").toPandas())
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, folder).collect()]
    want = con.sql(reference_sql.PAGE_ARCHIVES).fetchall()
    assert normalise(got) == normalise(want)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    warc.write_archives(pages(spark, [(1, "u", "a")] * 3), str(tmp_path / "a"))
    got = [(r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path / "a")).collect()]
    assert normalise(got) == normalise([(1, "response", None), (1, "revisit", 1), (1, "revisit", 1)])
    warc.write_archives(pages(spark, []), str(tmp_path / "b"))
    assert warc.archived_pages(spark, str(tmp_path / "b")).count() == 0


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    """Long pages that hardly compress fill several archives, each a chain of members with one record."""
    rng = random.Random(8)
    html = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000)) for _ in range(60)]
    warc.write_archives(pages(spark, [(i, "u", h) for i, h in enumerate(html)]).coalesce(1), str(tmp_path / "a"),
                        segment_bytes=5000, archive_bytes=100_000)
    archives = [p.read_bytes() for p in (tmp_path / "a").glob("part-*")]
    assert len(archives) > 6 and max(map(len, archives)) < 100_000 + warc.PARTS_PER_ARCHIVE * 5000
    for content in archives:
        while content:
            member = zlib.decompressobj(31)
            text = member.decompress(content)
            assert text == b"\r\n\r\n" or text.count(b"WARC/1.1\r\n") == 1
            content = member.unused_data
    got = {int(r.page_id): r.payload.decode() for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == dict(enumerate(html))


def test_archive_that_breaks_off():
    whole = b"".join(gzip.compress(record("response", str(i), b"x" * 99)) for i in range(3))
    assert [r["record_id"] for r in warc.parse_archive(whole[:-30])][:2] == ["<0>", "<1>"]
    assert list(warc.parse_archive(b"")) == []


def record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    lines = "".join(f"WARC-{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{lines}"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_segments_from_other_archives(spark, tmp_path):
    """Segments out of order over two files, one with a member per record; a missing one and a wrong total."""
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n4;x=y\r\nWiki\r\nB\r\n-pedia\r\n\r\n!\r\n0\r\n\r\n"
    a, b, c = block[:50], block[50:60], block[60:]
    first = [record("warcinfo", "i", b"software: none"), record("continuation", "3", c, Segment_Origin_ID="<1>", Segment_Number=3,
                                                             Segment_Total_Length=len(block)),
             record("response", "1", a, Segment_Number=1), record("response", "4", a, Segment_Number=1)]
    second = [record("continuation", "2", b, Segment_Origin_ID="<1>", Segment_Number=2),
              record("continuation", "5", c, Segment_Origin_ID="<4>", Segment_Number=3, Segment_Total_Length=len(block)),
              record("response", "6", b"HTTP/1.1 200 OK\r\n\r\nplain"), record("response", "7", block[:-9])]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first)))
    (tmp_path / "b.warc").write_bytes(b"".join(second))
    got = {r.record_id: r.payload and bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"<i>": None, "<1>": b"Wiki-pedia\r\n\r\n!", "<4>": None, "<6>": b"plain", "<7>": None}


SITE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use them</div>
<div class="post-{0} body"><h2>Head&shy;line &amp; more</h2><p>First <b>bold</b>ly
 said{1}<p>Second &lt;p&gt;<br>line<ul><li>one<li>two</ul></div><div class="user-comments"><p>{2}</p></div>
<aside>Side</aside><div id="ad_1">Buy</div><form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    want = "Head­line & more\n\nFirst boldly said!\n\nSecond <p> line\n\none\n\ntwo"
    assert main_text(SITE.format(7, "!", "I disagree")) == want
    assert main_text("") == main_text("<p") == main_text("<!-- x") == main_text("<nav>a</nav>") == ""
    assert main_text("a < b & c &copy; <i>d</i>") == "a < b & c © d"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_text_around_the_box_with_the_heading_stays(spark):
    page = "<body><p>An introduction to it all.</p><div class='lead'><h1>Title</h1><p>{}</p></div><p>Closing words.</p></body>"
    long = "the story goes on " * 40
    want = f"An introduction to it all.\n\nTitle\n\n{long.strip()}\n\nClosing words."
    assert main_text(page.format(long)) == want
    boxed = "<body><div class='lead'><h1>Title</h1><p>" + long + "</p></div></body>"
    rows = [(i, f"http://a.example/{i}", boxed) for i in range(3)] + [(3, "http://a.example/3", page.format(long))]
    assert {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}[3] == want


def test_names_that_only_sound_like_surroundings():
    article = "<article><h1>Title</h1><p>Text</p><div class='{}'><p>{}</p></div></article>"
    for name in ("share-price", "promotion-rules", "menu-of-the-day"):
        assert main_text(article.format(name, "It rose by <a href=x>two</a> per cent.")) == "Title\n\nText\n\nIt rose by two per cent."
    for name in ("share", "user-comments", "ad_1", "promo-box", "newsletterSignup"):
        assert main_text(article.format(name, "It rose by two per cent.")) == "Title\n\nText"
    assert main_text(article.format("related-stories", "<a href=x>One</a> <a href=y>Two</a>")) == "Title\n\nText"


def test_head_ends_without_its_closing_tag():
    head = "<html><head><meta charset=utf-8><title>T</title>\n<style>p{}</style><link rel=x>\n"
    for body in ("<body><p>Whole page</p></body>", "<p>Whole page", "<div>Whole page</div>", "Whole page", "<b>Whole</b> page",
                 "</head><body>Whole page"):
        assert main_text(head + body) == "Whole page"


def test_host_agrees_on_a_container(spark):
    """One page's side column outweighs its article; the host's other pages say where articles are."""
    page = "<body><div class='text{}'><p>{}</p></div><div class='column'><p>{}</p></div></body>"
    rows = [(i, f"http://News.example:80/{i}", page.format(i, "long article text " * 5, "short")) for i in range(5)]
    rows += [(9, "https://news.example/9", page.format(9, "an article that is not long at all", "side " * 12)),
             (10, None, None), (11, "http://other.example", "<p>Alone</p>")]
    got = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    assert got[9] == "an article that is not long at all"
    assert (got[10], got[11], got[0]) == ("", "Alone", ("long article text " * 5).strip())
    assert extract_main_text(pages(spark, [])).count() == 0
