"""Main text of web pages, without the parts that a site repeats on its pages.

Every element outside a marked article is hashed with all it holds. Spark counts
on how many different pages of a host each hash occurs; elements that recur on
many of them are template and are removed, besides elements that are no article
text by their kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.relational import checked_broadcast, reliable_checkpoint

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements whose content is not parsed as markup.
_RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that never hold article text.
_DROPPED = {"head", "script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript", "template", "nav", "footer", "aside",
            "form", "button", "select", "option", "menu", "dialog", "svg", "canvas", "object", "audio", "video", "annotation", "annotation-xml"}
# Classes and roles that mark such an element.
_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
          "notices", "newsletter", "subscribe", "popup", "modal", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
          "footer", "comment", "comments", "replies", "share", "sharing", "social", "related", "complementary", "contentinfo", "search"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
           "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "mpadded", "mphantom", "menclose", "mfrac", "msqrt", "mroot",
           "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mtable", "mtr", "mtd"}
_MAIN = {"article", "main"}
# An open element of the first kind ends when one of the second starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_pages: int = 5) -> DataFrame:
    """One row per page: its id and url, ``text`` and ``n_chars``.

    Blocks are joined by a line feed, white space within a block becomes one
    blank, character references are decoded. Within a marked article nothing is
    removed for recurring, as copied articles and common passages are text. An
    element is template if it occurs on ``least_pages`` different pages of a
    host, however many the host has; exact copies of a page count once. NULL and empty
    pages give an empty text, and pages without a url form a host of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    pages = pages.withColumn("page", F.xxhash64("html"))
    parts = pages.select("host", "page", "html").mapInArrow(_outline, "host string, page long, parts array<long>").dropDuplicates(["host", "page"])
    parts = reliable_checkpoint(parts.select("host", "page", F.explode("parts").alias("part")))
    template = parts.groupBy("host", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages).select("host", "part")
    found = parts.join(checked_broadcast(reliable_checkpoint(template)), ["host", "part"])
    # Each page gets its own template parts, so neither their number nor a large host burdens a single task.
    found = reliable_checkpoint(found.groupBy("host", "page").agg(F.collect_list("part").alias("template")))
    known = pages.join(checked_broadcast(found, max_rows=200_000), ["host", "page"], "left").select("id", "url", "html", "template")
    kinds = {f.name: f.dataType.simpleString() for f in known.schema.fields}
    return known.mapInArrow(_extract, f"id {kinds['id']}, url {kinds['url']}, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))


def read_page(html: str, template: frozenset = frozenset()) -> tuple[str, list[int]]:
    """The main text of a page, and the hashes of its elements outside a marked article."""
    out: list[str | None] = []  # text, with None between blocks
    # Open elements: tag, start in out, what it holds, whether it is dropped, whether an article lies in it.
    stack: list[list] = [["", 0, [], False, False]]
    found, articles, inside, at = [], [], 0, 0
    doubtful: list[tuple[int, int]] = []  # dropped elements around an article, which stay if there is no other article

    def close() -> None:
        nonlocal inside
        tag, start, held, dropped, holds_main = stack.pop()
        if tag not in _INLINE:
            out.append(None)
        if tag in _MAIN:
            inside -= 1
            if not inside and not dropped:
                articles.append((start, len(out)))
                holds_main = True
        if dropped and holds_main:
            doubtful.append((start, len(out)))
        elif dropped:
            del out[start:]
            out.append(None)
        if not inside and tag and not holds_main:
            digest = int.from_bytes(blake2b(b"\0".join([tag.encode(), *held]), digest_size=8).digest(), "little", signed=True)
            if held:
                found.append(digest)
                if digest in template:
                    del out[start:]
                    out.append(None)
            stack[-1][2].append(digest.to_bytes(8, "little", signed=True))
        stack[-1][4] |= holds_main

    def add(text: str) -> None:
        if text:
            out.append(unescape(text))
            if not inside and not text.isspace():
                stack[-1][2].append(text.strip().encode("utf-8", "replace"))

    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if any(e[0] == tag for e in stack):
                while stack[-1][0] != tag:
                    close()
                close()
            continue
        while (top := stack[-1][0]) == "p" and tag not in _INLINE or tag in _ENDS.get(top, ()):
            close()
        if tag not in _INLINE:
            out.append(None)
        if tag in _VOID:
            out.append(" " if tag in _INLINE else None)
            continue
        marks = {w for m in _NAMED.finditer(token[3]) for w in (m[1] or m[2] or m[3] or "").lower().split()} if "=" in token[3] else ()
        dropped = tag in _DROPPED or tag == "header" and not inside or bool(marks) and tag not in ("html", "body", "article", "main") and not _MARKS.isdisjoint(marks)
        stack.append([tag, len(out), [], dropped, False])
        inside += tag in _MAIN
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(html, at)
            at = end.end()
            close()
    add(html[at:])
    while len(stack) > 1:
        close()

    clear = [x for x in articles if not any(start <= x[0] < stop for start, stop in doubtful)]
    blocks: list[list[str]] = [[]]
    for start, stop in clear or articles or [(0, len(out))]:
        blocks.append([])
        for piece in out[start:stop]:
            if piece is None:
                blocks.append([])
            else:
                blocks[-1].append(piece)
    return "\n".join(line for b in blocks if b and (line := " ".join("".join(b).split()))), found


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [sorted(set(read_page(html)[1])) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("page"), pa.array(parts, pa.list_(pa.int64()))], names=["host", "page", "parts"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        texts = [read_page(html, frozenset(parts or ()))[0] for html, parts in pages]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])
