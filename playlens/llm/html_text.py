"""Main text of web pages, without what a site repeats on its pages.

Every element of a page is hashed with all that it holds, and Spark counts the different articles
of each host with which a hash occurs.  Elements that recur with many of them are the site's
template and are deleted, as are elements that by their tag, class or role are not part of an
article.  What remains of the article, or of the body where no article is marked, is the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.session import stored

#: An element is template if so many different articles of its host have it.
MIN_ARTICLES = 10
#: A part of articles is template of a host that has at least this share of all articles with it.
OWN_SHARE = 0.5
#: Template hashes that are still sent to every executor (8 bytes each).
BROADCAST_HASHES = 1_000_000

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z|(?=<))
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that do not break a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
# Elements that never belong to an article's text.
ASIDE = frozenset("aside button dialog footer form head menu nav select title".split())
# Words of a class, id or role that mark such an element.
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
                        "cookie cookies disqus footer form menu modal nav navbar navigation newsletter notice popup promo promoted "
                        "related search share sharing sidebar social sponsor sponsored subscribe widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold an article's own words.  Inside an article, what one of them holds goes only
# with the whole: an item, cell or word that recurs is still part of its list, table or sentence.
PROSE = frozenset("blockquote br dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()) | INLINE


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@dataclass
class Element:
    tag: str
    names: frozenset[str]
    start: int
    in_article: bool
    in_prose: bool
    end: int = -1

    @property
    def is_article(self) -> bool:
        return (self.tag in ("article", "main") or "main" in self.names) and not self.is_aside

    @property
    def is_aside(self) -> bool:
        return self.tag in ASIDE or bool(self.names & ASIDE_NAMES) or (
            not self.in_article and (self.tag == "header" or "header" in self.names))


@dataclass
class Page:
    """Elements, and pieces of text with their places; a piece is a space where a block ends."""

    source: str
    host: str = ""
    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[int, str]] = field(default_factory=list)

    def hash_of(self, element: Element) -> int:
        """Hash of the host and of the element with all that it holds."""
        return digest(f"{self.host}\n{self.source[element.start:element.end]}")

    def in_sentence(self, element: Element) -> bool:
        """Whether an inline element has words or punctuation right before or after it."""
        before, after = element.start - 1, element.end
        while before >= 0 and self.source[before].isspace():
            before -= 1
        while after < len(self.source) and self.source[after].isspace():
            after += 1
        return any(c.isalnum() or c in ",.;:!?()'\"" for c in self.source[max(0, before):before + 1] + self.source[after:after + 1])

    def repeatable(self) -> list[Element]:
        """Elements that are deleted if they recur with the host's articles."""
        return [e for e in self.elements if not (e.in_article and (e.in_prose or e.tag in HEADINGS)) and not e.is_article
                and e.tag not in ("html", "body") and not (e.tag in INLINE and self.in_sentence(e))]

    def text(self, template: Set[int]) -> str:
        gone = [e for e in self.elements if e.is_aside]
        if template:
            gone += [e for e in self.repeatable() if self.hash_of(e) in template]
        # +1 and -1 where kept and deleted stretches begin and end.
        articles = [e for e in self.elements if e.is_article]
        edges = sorted([(e.start, 0, 1) for e in articles] + [(e.end, 0, -1) for e in articles]
                       + [(e.start, 1, 1) for e in gone] + [(e.end, 1, -1) for e in gone])
        inside, at, kept = [0 if articles else 1, 0], 0, []
        for place, piece in self.pieces:
            while at < len(edges) and edges[at][0] <= place:
                inside[edges[at][1]] += edges[at][2]
                at += 1
            if inside[0] > 0 and not inside[1]:
                kept.append(piece)
        return " ".join("".join(kept).split())


def parse(source: str, host: str = "") -> Page:
    """Read ``source`` as browsers do where tags are left open, crossed or cut off."""
    page, stack, is_open, at, articles = Page(source, host), [], Counter(), 0, 0

    def close(until: str, inner_end: int, end: int) -> None:
        nonlocal articles
        while stack:
            element = stack.pop()
            is_open[element.tag] -= 1
            articles -= element.is_article
            element.end = end if element.tag == until else inner_end
            if element.tag == until:
                break

    for token in _TOKEN.finditer(source):
        if token.start() > at:
            page.pieces.append((at, html.unescape(source[at:token.start()])))
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in INLINE:
            page.pieces.append((token.start(), " "))
        if token[2]:
            if is_open[tag]:
                close(tag, token.start(), token.end())
        elif tag not in VOID:
            if tag in ("p", "li") and is_open[tag] and stack[-1].tag in INLINE | {tag}:
                close(tag, token.start(), token.start())
            names = frozenset(re.split(r"[^a-z0-9]+", " ".join(filter(None, (x for m in _NAMES.findall(token[4]) for x in m))).lower())) if token[4] else frozenset()
            element = Element(tag, names, token.start(), articles > 0, bool(stack) and stack[-1].tag in PROSE)
            page.elements.append(element)
            if not token[4].endswith("/"):
                stack.append(element)
                is_open[tag] += 1
                articles += element.is_article
            else:
                element.end = token.end()
    if at < len(source):
        page.pieces.append((at, html.unescape(source[at:])))
    close("", len(source) + 1, len(source) + 1)
    return page


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """The hashes (column ``hash``) of elements that recur with different articles of one host.

    ``pages`` has ``host`` and ``html``.  Pages whose text is the same count as one, so that copies
    of an article do not make its paragraphs template.  A part of articles that mostly recurs on
    other hosts is a common phrase, not this site's template.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = parse(source or "", host)
                article = digest(page.text(frozenset()))
                found.update((page.hash_of(e), article, digest(source[e.start:e.end]) if e.in_article else None) for e in page.repeatable())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["hash", "article", "phrase"])

    counts = stored(pages.select("host", "html").mapInArrow(hashes, "hash bigint, article bigint, phrase bigint").distinct()
                    .groupBy("hash").agg(F.count_distinct("article").alias("n"), F.max("phrase").alias("phrase")), "element-counts")
    often = counts.where(F.col("n") >= MIN_ARTICLES)
    phrases = often.where("phrase IS NOT NULL").select("phrase").distinct()
    everywhere = counts.join(phrases, "phrase", "left_semi").groupBy("phrase").agg(F.sum("n").alias("everywhere"))
    own = F.col("phrase").isNull() | (F.col("n") >= OWN_SHARE * F.col("everywhere"))
    return often.join(everywhere, "phrase", "left").where(own).select("hash")


def _with_own_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the template hashes that each page itself has (``template``).

    Elements meet the templates in a shuffled join, which splits hashes that many pages have.
    Pages with the same host and source share their list.
    """
    keyed = pages.withColumns({"key": F.xxhash64("host", "html"), "key2": F.xxhash64(F.lit(1), "host", "html")})

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, key2, host, source in zip(*(column.to_pylist() for column in batch.columns)):
                page = parse(source or "", host)
                found = list({page.hash_of(e) for e in page.repeatable()})
                yield pa.RecordBatch.from_arrays([pa.array([x] * len(found), pa.int64()) for x in (key, key2)] + [pa.array(found, pa.int64())],
                                                 ["key", "key2", "hash"])

    own = (keyed.select("key", "key2", "host", "html").mapInArrow(elements, "key bigint, key2 bigint, hash bigint")
           .join(templates, "hash").groupBy("key", "key2").agg(F.collect_set("hash").alias("template")))
    return keyed.join(own, ["key", "key2"], "left")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, URL and main text of every page (``text``, empty if there is none).

    White space inside a block becomes one space, and blocks are joined by one.  A null page is
    empty; pages without a URL count as one host; repeated rows are extracted one by one; an empty table gives an empty result.  Only the
    three named columns are looked at.
    """
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host_of(F.col(url_col)).alias("host"))
    templates = stored(site_templates(named), "site-templates")
    few = [r[0] for r in templates.limit(BROADCAST_HASHES + 1).collect()]
    if len(few) <= BROADCAST_HASHES:
        known = pages.sparkSession.sparkContext.broadcast(frozenset(few))
        named = named.withColumn("template", F.lit(None).cast("array<bigint>"))
    else:
        known, named = None, _with_own_templates(named, templates)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [parse(source.as_py() or "", host.as_py()).text(known.value if known else frozenset(template.as_py() or ()))
                   for host, source, template in zip(*(batch.column(i) for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string())], ["id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (named.select("id", "url", "host", "html", "template")
            .mapInArrow(texts, f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
