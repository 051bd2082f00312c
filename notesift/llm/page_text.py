"""Extracts the main text of web pages by deducing each site's template.

Pages of one host come from a few templates.  Every element (by its path of
tags and classes) and every block of text is a token.  Tokens that occur on the
same pages, equally often, form a class: a part of a template that is always
written as a whole.  A text of the same class as the element around it was
written by the template, not by an author; what varies inside an element is a
slot.  A page's text is what its slots hold, within the page's article where it
marks one, and outside of menus, headers, footers, sidebars, notices, adverts,
forms and comments.

An occurrence vector over millions of pages is kept as a sum of hashes, one for
each page, so no task ever sees all pages of a host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import Scratch
from notesift.operators.sizing import broadcast_if_small

#: A text is taken for a part of the template from this many pages on, ...
TEMPLATE_PAGES = 20
#: ... unless such texts make up this share of the element's text: then the
#: pages are copies of each other.
MOST_CONSTANT = 0.5
#: Outside an article, an element whose text is linked to this share is a menu.
MENU_LINKS = 0.5

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never belongs to the page's text; no tags inside them count.
_RAW = frozenset("script style title textarea noscript iframe template svg math object select".split())
_OTHER = frozenset("head nav footer aside form button dialog menu label fieldset".split())
_MAIN = frozenset("article main".split())
_CONTAINER = _OTHER | _MAIN | frozenset(
    "html body div section header ul ol dl table thead tbody tfoot tr figure details center blockquote hgroup address".split())
_BLOCK = _CONTAINER | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption summary pre hr option legend".split())
#: Words in an element's class, id or role that mark it as no part of the text.
_LABELS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar nav navbar
    navigation menu breadcrumb breadcrumbs footer comment comments disqus cookie cookies consent gdpr notice popup modal newsletter
    subscribe signup share sharing social related recommended widget pagination pager toolbar login search contentinfo
    complementary alert dialog""".split())
#: After these words, a label tells how the page looks, not what the element is.
_ABOUT = frozenset("has with no without".split())

PARSED = ("page_id long, url string, host string, has_main boolean, elements array<struct<token: long, times: int, chars: long, linked: long>>, "
          "blocks array<struct<token: long, element: long, main: boolean, text: string>>")
_PARSED = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("has_main", pa.bool_()),
                     ("elements", pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32()), ("chars", pa.int64()), ("linked", pa.int64())]))),
                     ("blocks", pa.list_(pa.struct([("token", pa.int64()), ("element", pa.int64()), ("main", pa.bool_()), ("text", pa.string())])))])


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\n".join(map(str, parts)).encode()) - 2**63


def _labelled(names: list[str]) -> bool:
    for name in names:
        words = _WORD.findall(name)
        if any(w in _LABELS for w in words) and words[0] not in _ABOUT:
            return True
    return False


class _Page:
    """Reads one page into elements and blocks of text."""

    def __init__(self) -> None:
        # Of each open element: tag, token, whether its text counts, whether it is in an article.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, True, False)]
        self.names = Counter({"": 1})
        self.times: Counter = Counter()
        self.chars: Counter = Counter()
        self.linked: Counter = Counter()
        self.blocks: list[dict] = []
        self.pieces: list[str] = []
        self.links = self.link_chars = 0
        self.has_main = False

    def text(self, piece: str) -> None:
        if piece and self.open[-1][2]:
            if "&" in piece:
                piece = html.unescape(piece)
            self.pieces.append(piece)
            if self.links:
                self.link_chars += len(piece)

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                _, element, _, main = self.open[-1]
                self.blocks.append({"token": _hash(element, text), "element": element, "main": main, "text": text})
                self.chars[element] += len(text)
                self.linked[element] += min(self.link_chars, len(text))
            self.pieces, self.link_chars = [], 0

    def close(self, tag: str) -> None:
        if self.names[tag] > 0:
            while True:
                name = self.open.pop()[0]
                self.names[name] -= 1
                if name == tag:
                    break

    def start(self, tag: str, attributes: str) -> None:
        names = []
        if attributes and "=" in attributes:
            names = [n for found in _NAMES.findall(attributes.lower()) for n in "".join(found).split()]
        other = tag in _OTHER or bool(names) and tag not in ("html", "body") and _labelled(names)
        if not (tag in _CONTAINER or other or self.names[tag] > 0):
            return
        _, parent, counts, main = self.open[-1]
        if tag == "header" or any("header" in _WORD.findall(n) for n in names):
            other = other or not main and tag not in _MAIN
        main = main or tag in _MAIN
        token = _hash(parent, tag, *sorted(_WORD.findall(" ".join(names))))
        self.has_main |= main and counts and not other
        self.times[token] += 1
        self.open.append((tag, token, counts and not other, main))
        self.names[tag] += 1

    def read(self, page: str) -> None:
        at = 0
        while found := _TAG.search(page, at):
            self.text(page[at:found.start()])
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            closing = found[1] or found[4]
            if tag in _BLOCK:
                self.end_block()
                if self.open[-1][0] == "p" and not closing:
                    self.close("p")
            if closing:
                self.close(tag)
                self.links = max(0, self.links - (tag == "a"))
            elif tag in _RAW:
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag == "br":
                self.text(" ")
            elif tag not in _VOID:
                self.links += tag == "a"
                self.start(tag, found[3] or found[6])
        self.text(page[at:])
        self.end_block()


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page_id, url, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            page = _Page()
            page.read(text.as_py() or "")
            host = re.sub(r"^\w+://", "", url.as_py() or "").split("/")[0].split("?")[0].lower()
            elements = [{"token": t, "times": n, "chars": page.chars[t], "linked": page.linked[t]} for t, n in page.times.items()]
            rows.append({"page_id": page_id.as_py(), "url": url.as_py(), "host": host, "has_main": page.has_main,
                         "elements": elements, "blocks": page.blocks})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_PARSED)


def template_parts(parsed: DataFrame) -> DataFrame:
    """(host, parts): the texts and the menus that a host's templates write.

    A host has at most as many as a few pages hold."""
    # The sum over all pages that hold a token stands for its occurrence vector.
    page = F.xxhash64("page_id", "url")
    vector = F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector")
    elements = (parsed.select("host", page.alias("page"), F.explode("elements").alias("e")).select("host", "page", "e.*")
                .groupBy("host", "token").agg(vector, F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    texts = (parsed.select("host", page.alias("page"), F.explode("blocks").alias("b"))
             .select("host", "page", "b.token", "b.element", F.char_length("b.text").alias("chars"), F.lit(1).alias("times"))
             .groupBy("host", "token").agg(vector, F.first("element").alias("element"), F.sum("chars").alias("text_chars"), F.count("*").alias("pages"))
             .where(F.col("pages") >= TEMPLATE_PAGES))
    constant = texts.join(elements.select("host", F.col("token").alias("element"), "vector", "chars"), ["host", "element", "vector"])
    written = constant.groupBy("host", "element").agg(F.sum("text_chars").alias("constant"), F.first("chars").alias("chars"),
                                                      F.collect_list("token").alias("tokens")).where(F.col("constant") < MOST_CONSTANT * F.col("chars"))
    menus = elements.where(F.col("linked") > MENU_LINKS * F.col("chars"))
    parts = written.select("host", F.explode("tokens").alias("part")).union(menus.select("host", "token"))
    return parts.groupBy("host").agg(F.collect_list("part").alias("parts"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars (its code points).  Character
    references are decoded, white space in a block becomes one space, and the
    blocks are joined by line breaks in page order.  A null or empty page, and
    one without text of its own, gives an empty text.  Pages without a URL
    count as one site.  Other columns are ignored; repeated rows are kept.
    """
    scratch = Scratch(pages.sparkSession, "page-text")
    raw = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = scratch.table(raw.mapInArrow(_parse, PARSED), "parsed")
    parts = scratch.table(template_parts(parsed), "parts")
    known = parsed.join(broadcast_if_small(parts), "host", "left").withColumn("parts", F.coalesce("parts", F.array().cast("array<long>")))
    own = F.filter("blocks", lambda b: (b["main"] | ~F.col("has_main") & ~F.array_contains("parts", b["element"]))
                   & ~F.array_contains("parts", b["token"]))
    return known.select("page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
