"""Main text of web pages, by deducing the template that the pages of a host share.

Tokens of a page are its elements, by their path and classes, and its text blocks, by path and wording.  Tokens that occur
on the same pages of a host have the same occurrence vector and form an equivalence class.  Wording that most pages share,
and that stands in an element of its own class, belongs to the template; what is left between template tokens are slots,
filled anew on each page.  Pages with the same main text count once, so copies of an article don't become template.  The
names of elements tell what a slot is for: menus, adverts or comments are filled anew too, so slots in such elements are
left out, and the article's slots are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import stored

#: A comment, a declaration, an element's start or end, or text; unfinished markup runs to the end.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?].*?(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
                    r"|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CLASSES = re.compile(r"""(?<![\w-])class\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is text of another kind, up to their end.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"})
RAW_END = {name: re.compile(rf"</{name}(?![^\s/>])[^>]*(?:>|\Z)", re.I) for name in RAW}
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are part of the text around them.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
#: Elements that never hold the main text.
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in names that tell of other text, and words that tell of a place on the page, where an article may stand after all.
OTHER = re.compile(r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|related|comments?|replies")
PLACE = re.compile(r"banner|nav[a-z]*|menu|breadcrumbs?|footer|sidebar|widget|cookies?|consent|notice|notification|alert|popup|modal|"
                   r"newsletter|subscribe|signup|login|share|social")
#: Words that change nothing beside these; any other word makes it another name, as in with-sidebar or related-work.
BESIDE = frozenset("site page main global top bottom left right primary secondary list bar box area wrapper container block section "
                   "inner post posts links items item body text".split())
MAIN = frozenset({"article", "main"})
#: A template needs this many pages, and its tokens this share of them.
LEAST_PAGES, SHARE = 4, 0.5


class Block(NamedTuple):
    """A run of text between block elements: the path it stands in, whether in an aside or in the article.

    frame holds the elements of the path with their classes.  main is 2 in an article, 1 in an article in an element that is only
    named like an aside, else 0.
    """

    path: str
    aside: int
    main: int
    frame: tuple[str, ...]
    text: str


def blocks_of(page: str) -> Iterator[Block]:
    """Text blocks of a page in order, character references decoded and white space turned into single spaces."""
    open_elements: list[tuple[str, str, int, int, tuple[str, ...]]] = [("", "", 0, 0, ())]
    parts: list[str] = []
    at, place = 0, open_elements[0]

    def finished() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield Block(*place[1:], text)

    while found := MARKUP.match(page, at):
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            if not found[0].startswith(("<!", "<?")):
                parts.append(html.unescape(found[0]))
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in INLINE and not (found[3] and not found[1] and _is_aside(name, found[3])):
            if not found[1] or not any(e[0] == name for e in open_elements):
                continue
        yield from finished()
        if found[1]:
            level = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if level:
                del open_elements[level:]
        elif name in RAW:
            if not found[0].endswith("/>"):  # what looks like markup in there is none
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
        elif name not in VOID:
            if name in ("p", "li", "tr", "td", "dt", "dd", "option") and open_elements[-1][0] == name:
                open_elements.pop()  # these end where the next one begins
            _, path, aside, main, frame = open_elements[-1]
            own = _is_aside(name, found[3]) or (not main and _is_header(name, found[3]))
            if name in MAIN and not own and not main and aside < 2:
                aside, main = 0, 2 - aside
            open_elements.append((name, f"{path}/{name}", max(aside, own), main, (*frame, _element(name, found[3]))))
        place = open_elements[-1]
    yield from finished()


def _element(name: str, attributes: str) -> str:
    """An element with its classes, without those that hold a number, as it may be the page's own."""
    found = CLASSES.search(attributes) if attributes else None
    classes = found[1].strip("\"'").split() if found else []
    return " ".join([name, *sorted(c for c in classes if not re.search(r"\d", c))])


def _names(attributes: str) -> list[str]:
    return [name for value in ATTRIBUTE.findall(attributes) for name in value.strip("\"'").lower().split()]


def _is_header(name: str, attributes: str) -> int:
    """1 for the head of a page; that of an article holds its headline."""
    return int(name == "header" or name not in MAIN and not {"header", "site-header"}.isdisjoint(_names(attributes)))


def _is_aside(name: str, attributes: str) -> int:
    """2 for an element of other text, 1 for one that only its name puts beside the main text, else 0."""
    if name in ASIDE:
        return 2
    if name in ("html", "body") or name in MAIN and not re.search("comment", attributes, re.I):
        return 0
    found = 0
    for own in _names(attributes):
        words = [w for w in re.split("[_-]+", own) if w and not w.isdigit() and w not in BESIDE]
        if words and all(OTHER.fullmatch(w) or PLACE.fullmatch(w) for w in words):
            found = max(found, 2 if any(OTHER.fullmatch(w) for w in words) else 1)
    return found


def _token(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "replace")) >> 1


#: The token of the page itself, which holds all others.
PAGE = _token("element")


def page_tokens(blocks: list[Block]) -> dict[int, tuple[int, bool]]:
    """Each token of a page with the token of the element it stands in, and whether it is text."""
    out = {PAGE: (0, False)}
    for block in blocks:
        holder = PAGE
        for depth in range(len(block.frame)):
            own = _token("element", *block.frame[:depth + 1])
            out[own], holder = (holder, False), own
        out[_token("text", block.path, block.text)] = (holder, True)
    return out


def template_of(tokens: list[dict]) -> list[int]:
    """The wording among a host's common tokens that stands, at any depth, in an element with the same vector."""
    elements = {t["token"]: (t["holder"], t["vector"]) for t in tokens if not t["text"]}
    out = set()
    for t in tokens:
        holder = t["holder"] if t["text"] else None
        while holder in elements:
            holder, vector = elements[holder]
            if vector == t["vector"]:
                out.add(t["token"])
                break
    return sorted(out)


def deduce_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, share: float = SHARE) -> DataFrame:
    """One row per host that has a template: host, and template, the tokens of the wording that its pages repeat.

    pages has columns host and html.  Occurrence vectors are compared by a checksum that adds up page by page, so only
    the tokens that most pages share are gathered for a host, about as many as a page has.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, ends, flat = [], [0], []
            for source in batch.column("html").to_pylist():
                blocks = list(blocks_of(source or ""))
                bodies.append(_token("body", _main_text(blocks)))
                flat += [(token, *rest) for token, rest in page_tokens(blocks).items()]
                ends.append(len(flat))
            columns = [pa.array(c, t) for c, t in zip(zip(*flat), (pa.int64(), pa.int64(), pa.bool_()))] if flat else []
            if columns:
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["token", "holder", "text"]))
                yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(bodies, pa.int64()), found], ["host", "body", "tokens"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_of(own) for own in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.int64()))], ["host", "template"])

    counts = stored(pages.select("host", "html")
                    .mapInArrow(tokens, "host string, body long, tokens array<struct<token: long, holder: long, text: boolean>>")
                    .dropDuplicates(["host", "body"]).select("host", "body", F.inline("tokens"))
                    .groupBy("host", "token", "holder", "text")
                    .agg(F.bit_xor(F.xxhash64("body")).alias("vector"), F.count("*").alias("pages"))
                    .where(F.col("pages") >= least_pages))
    sizes = counts.where(F.col("token") == PAGE).select("host", F.col("pages").alias("all_pages"))
    return (counts.join(sizes, "host").where(F.col("pages") > share * F.col("all_pages"))
            .groupBy("host").agg(F.collect_list(F.struct("token", "holder", "text", "vector")).alias("tokens"))
            .mapInArrow(choose, "host string, template array<long>"))


def _is_slot(block: Block, template: frozenset[int]) -> bool:
    """Whether a block is the page's own.  An article's plain headlines and paragraphs are, even if others repeat them."""
    if not template or _token("text", block.path, block.text) not in template:
        return True
    inside = next((i for i, e in enumerate(block.frame) if e.split()[0] in MAIN), len(block.frame)) + 1
    return block.main > 0 and not any(" " in e for e in block.frame[inside:])


def _main_text(blocks: list[Block], template: frozenset[int] = frozenset()) -> str:
    blocks = [b for b in blocks if not b.aside]
    best = max((b.main for b in blocks), default=0)
    return " ".join(b.text for b in blocks if b.main == best and _is_slot(b, template))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The text in the slots of a page's article; of all slots outside asides, if it marks no article."""
    return _main_text(list(blocks_of(page or "")), template)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: page_id, url, text (empty if none) and n_chars.

    A null page counts as empty.  A null url, or one without a host, shares its template with others of that kind.
    Repeated rows are each extracted; other columns are left out.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    templates = deduce_templates(rows.select("host", "html"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page, frozenset(template or ())) for page, template in
                     zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    schema = rows.select("page_id", "url", F.lit("").cast("string").alias("text")).schema
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(texts, schema)
            .withColumn("n_chars", F.length("text").cast("long")))
