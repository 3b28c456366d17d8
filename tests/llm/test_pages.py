"""WARC round trips, recovery from damage, and main text of pages."""

from __future__ import annotations

from hashlib import sha256

from ridelake.llm.html_text import extract_main_text, read_page
from ridelake.llm.warc import pack_record, read_archives, salvage, write_archives

PAGE = "<html><body>" + "some page text " * 10


def test_archives_hold_every_page(spark, tmp_path):
    # The second-largest page compresses to a member that does not end in a zero byte.
    pages = [(1, "http://a/1", PAGE), (2, "http://a/\n2", PAGE), (3, None, "short"), (4, "http://a/4", "short"), (5, "http://a/5", None),
             (6, "http://a/6", "ü\0\r\n\r\nWARC/1.1\r\n"), (7, "http://a/7", "x" * (17 << 20)), (0, "http://a/0", "y" + PAGE)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    rows = {int(r["record_id"]): r for r in read_archives(spark, str(tmp_path / "w")).collect() if r["problem"] is None}
    assert set(rows) == set(range(8))
    for page, _, html in pages:
        body = (html or "").encode()
        assert (rows[page]["payload_bytes"], rows[page]["payload_digest"]) == (len(body), sha256(body).hexdigest())
        assert rows[page]["record_type"] == ("revisit" if page == 2 else "response")
        assert rows[page]["payload"] == (None if page == 2 else body)
    assert rows[2]["refers_to"] == "1"


def test_reader_recovers_after_damage():
    def member(i: int) -> bytes:
        return pack_record(str(i), f"http://a/{i}", f"page {i} " * 30, sha256((f"page {i} " * 30).encode()).hexdigest(), None, "2024-01-01T00:00:00Z")

    plain = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    broken = bytearray(member(2))  # deliberately damaged for the test
    broken[40] ^= 0xFF
    data = member(1) + bytes(broken) + member(3) + b"junk" + plain + plain.replace(b": 3", b": 4") + member(4) + member(5)[:50]
    found = list(salvage(data))
    assert [r.get("record_id") for _, _, problem, r in found if problem is None] == ["1", "3", None, "4"]
    gaps = [(offset, length) for offset, length, problem, _ in found if problem is not None]
    starts = len(member(1)), len(member(1) + broken + member(3))
    assert gaps == [(starts[0], len(broken)), (starts[1], 4), (starts[1] + 4 + len(plain), len(plain)), (len(data) - 50, 50)]
    assert sum(length for _, length, _, _ in found) == len(data)
    assert list(salvage(b"")) == []


def test_main_text_of_an_article():
    html = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy</div>
      <article><h1>Head &amp; line</h1><p>One<b> two</b>\n three<br>four<p>Five<aside>Side</aside><form>Mail</form><div class="comments"><p>Nice!</div></article>
      <footer>&copy; site</footer>"""
    assert read_page(html)[0] == "Head & line\nOne two three four\nFive"
    assert read_page("")[0] == "" and read_page("a < b <")[0] == "a < b <"
    assert read_page("<div>" * 3000 + "deep")[0] == "deep"


def test_names_that_only_contain_a_mark_keep_their_text():
    html = """<div class="content no-sidebar"><article><h2 id="search-algorithms">Search</h2><section id="related-work"><p>See <a class="nav-link">this
      book</a> on <math><mi>x</mi></math>.</p></section><div class="wide share">Tell others</div></article></div>"""
    assert read_page(html)[0] == "Search\nSee this book on x."
    assert read_page("<form><div class=sidebar><article>Only one</article></div></form>")[0] == "Only one"
    assert read_page("<article>Main</article><aside><article>Teaser</article></aside>")[0] == "Main"


def test_recurring_parts_of_a_site_go(spark):
    def page(i: int) -> str:
        return f"<body><div><b>Our site</b> est. 1999</div><div><p>Story {i} is told here.</p><p>It ends.</p></div><div>All rights</div>"

    pages = [(i, f"http://host.example/{i}", page(i)) for i in range(20)] + [(100 + i, "http://copies.example/", page(1)) for i in range(20)]
    # On a large host, a part of a few pages is template as well.
    pages += [(1000 + i, f"http://large.example/{i}", f"<p>Tale {i}</p>" + "<div>Old notice</div>" * (i < 6)) for i in range(300)]
    pages += [(200, "http://host.example/x", None), (201, None, "<p>alone"), (201, None, "<p>alone")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == len(pages) and texts[200] == "" and texts[201] == "alone"
    assert all(texts[i].startswith(f"Story {i} is told here.") and "1999" not in texts[i] for i in range(20))
    assert all(texts[1000 + i] == f"Tale {i}" for i in range(300))
    assert "Story 1 is told" in texts[100]  # copies of one page do not make it a template
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
