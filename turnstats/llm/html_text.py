"""Main text of web pages, without the template that a site puts around it.

A first pass hashes the element subtrees of each page and Spark counts, per
host, beside how many different main texts each one occurs. A second pass deletes
the subtrees that recur, along with elements that never hold article text, and
reads the rest block by block. Copies of an article count once, so an article on
many pages stays whole. Text blocks of an article are never counted: a sentence
that an author repeats is still the article's.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.session import cut_lineage

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?""", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile("[\x20\x09-\x0d]+")

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NEVER_TEXT = RAW | {
    "head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "math", "object",
    "canvas", "audio", "video",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | NEVER_TEXT
CONTENT = {"article", "main"}
CONTAINERS = {"div", "section", "ul", "ol", "table"}  # what an article may hold that is not its own
# Elements that end when one of these starts inside the same parent.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPES = {"table", "ul", "ol", "dl", "article", "main", "section", "div", "body", "blockquote"}
# Classes, ids and roles, each as a whole, of parts that differ from page to page and so never recur.
COMMENTS = re.compile(
    r"(?:^|\s)(?:(?:reader|user|post)-)?comments?(?:-(?:area|list|section|thread|form|box|body|item))?(?:$|\s)|"
    r"(?:^|\s)(?:commentlist|disqus_thread|replies)(?:$|\s)", re.I,
)
ADVERTS = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisements?|sponsored)(?:$|\s)", re.I)
# The same for page regions, which only pages without an article element need.
REGIONS = re.compile(
    r"(?:^|\s)(?:header|footer|nav|navbar|navigation|menu|breadcrumbs?|sidebar|banner|contentinfo|complementary|search|"
    r"cookies?|cookie-(?:notice|banner|consent)|consent|notice|newsletter)(?:$|\s)", re.I,
)


@dataclass
class Element:
    """An element with its text and children in page order."""

    tag: str
    names: str = ""
    parent: Element | None = field(default=None, repr=False)
    parts: list = field(default_factory=list)


def parse(page: str | None) -> Element:
    """The page as a tree. Unclosed and stray tags are mended as browsers do."""
    page = page or ""
    root = Element("#page")
    stack, at = [root], 0
    while at < len(page):
        found = TOKEN.search(page, at)
        if not found:
            stack[-1].parts.append(page[at:])
            break
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            open_tags = [e.tag for e in stack]
            if tag in open_tags[1:]:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        if tag in BLOCKS:
            _end(stack, {"p"})
        if tag in ENDS:
            _end(stack, ENDS[tag] - ({tag} if tag == "tr" else set()) | {tag})
        names = " ".join(a or b or c for a, b, c in NAMES.findall(found[3])) if "=" in found[3] else ""
        element = Element(tag, names, stack[-1])
        stack[-1].parts.append(element)
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            element.parts.append(page[at : close.start() if close else len(page)])
            at = close.end() if close else len(page)
        elif tag not in VOID and not found[0].endswith("/>"):
            stack.append(element)
    return root


def _end(stack: list[Element], tags: set[str]) -> None:
    """Close the innermost open element of these tags within its scope."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in SCOPES:
            return


class Page:
    """A parsed page: where its articles are, and which of its text is readable."""

    def __init__(self, page: str | None):
        self.root = parse(page)
        self.elements: list[tuple[Element, bool]] = []  # in page order, with whether each lies in an article
        self.holders: set[int] = set()  # articles and all that hold one
        todo = [(self.root, False, True)]
        while todo:
            element, inside, open_to_read = todo.pop()
            self.elements.append((element, inside))
            open_to_read = open_to_read and element.tag not in NEVER_TEXT and not _is_comments(element)
            if element.tag in CONTENT and open_to_read:
                inside, holder = True, element
                while holder and id(holder) not in self.holders:
                    self.holders.add(id(holder))
                    holder = holder.parent
            todo += [(p, inside, open_to_read) for p in reversed(element.parts) if isinstance(p, Element)]

    def _is_read(self, element: Element, wanted: bool) -> bool:
        """Whether an element can hold text of the article, by its tag and names."""
        if element.tag in NEVER_TEXT:
            return element.tag == "header" and wanted and bool(self.holders)
        if not element.names or element.tag in {"html", "body"}:
            return True
        if _is_comments(element):
            return False
        if id(element) in self.holders:
            return True
        return not ADVERTS.search(element.names) and (bool(self.holders) or not REGIONS.search(element.names))

    def stretches(self, template: Container[int] = ()) -> Iterator[tuple[str | None, Element | None]]:
        """Readable text between tags with its element, and None wherever a block ends.

        `template`: hashes of subtrees to leave out.
        """
        hashes = self.subtree_hashes() if template else {}
        todo: list = [(self.root, None, not self.holders)]
        while todo:
            item, owner, wanted = todo.pop()
            if item is None:
                yield None, None
            elif isinstance(item, str):
                if wanted:
                    yield item, owner
            elif not self._is_read(item, wanted) or (id(item) in hashes and hashes[id(item)] in template):
                yield None, None
            elif item.tag == "br":
                yield " ", owner
            else:
                wanted = wanted or (item.tag in CONTENT and id(item) in self.holders)
                if item.tag in BLOCKS:
                    yield None, None
                    todo.append((None, None, wanted))
                todo += [(p, item, wanted) for p in reversed(item.parts)]

    def text(self, template: Container[int] = ()) -> str:
        """The article's blocks, joined by line ends."""
        blocks, line = [], []
        for stretch, _ in chain(self.stretches(template), [(None, None)]):
            if stretch is not None:
                line.append(stretch)
            elif line:
                block = SPACE.sub(" ", html.unescape("".join(line))).strip(" ")
                if block:
                    blocks.append(block)
                line.clear()
        return "\n".join(blocks)

    def subtree_hashes(self) -> dict[int, int]:
        """A 63-bit hash of each subtree that may be a template part, by element identity.

        Left out are articles with their text blocks, and everything that holds an article.
        """
        digests: dict[int, bytes] = {}
        hashes = {}
        for element, inside in reversed(self.elements):
            digest = hashlib.blake2b(f"{element.tag}\0{element.names}".encode("utf-8", "surrogatepass"), digest_size=8)
            for part in element.parts:
                if isinstance(part, Element):
                    digest.update(b"\1" + digests[id(part)])
                else:
                    digest.update(b"\2" + SPACE.sub(" ", part).strip().encode("utf-8", "surrogatepass"))
            digests[id(element)] = digest.digest()
            may_recur = element.tag in CONTAINERS or (not inside and element.tag in BLOCKS)
            if may_recur and id(element) not in self.holders:
                hashes[id(element)] = int.from_bytes(digests[id(element)], "little") >> 1
        return hashes

    def parts(self) -> tuple[int, list[int], list[int]]:
        """A hash that tells the page's main text from others, and the hashes of its subtrees: around that text, and holding it.

        The longest stretch of text decides which subtrees hold the main text. Without an
        article element it also stands for that text, since the rest may be adverts or
        dates that differ between copies.
        """
        longest, holder = max(self.stretches(), key=lambda s: len(s[0].strip()) if s[0] else -1, default=("", None))
        main = self.text() if self.holders else SPACE.sub(" ", longest or "").strip()
        hashes, held = self.subtree_hashes(), set()
        while holder:
            held.add(hashes.pop(id(holder), None))
            holder = holder.parent
        digest = hashlib.blake2b(main.encode("utf-8", "surrogatepass"), digest_size=8).digest()
        return int.from_bytes(digest, "little") >> 1, sorted(set(hashes.values())), sorted(held - {None})


def _is_comments(element: Element) -> bool:
    return bool(element.names) and element.tag not in {"html", "body"} and bool(COMMENTS.search(element.names))


def main_text(page: str | None, template: Container[int] = ()) -> str:
    """The article's blocks, joined by line ends, without subtrees whose hash is in `template`.

    A page without an article element gives all its remaining text.
    """
    return Page(page).text(template)


def extract_pages(
    pages: DataFrame, min_pages: int = 10, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every page.

    A subtree is part of a host's template if it stands beside at least `min_pages`
    different main texts of that host. A null page counts as empty; null and odd URLs
    together count as one host. Ids may be null or repeat, and repeated rows stay
    repeated. Other columns are ignored; an empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^\w*:?//([^/?#]*)", 1), F.lit("")))
    # Pages with the same URL and markup have the same template parts, so this key may be shared.
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.xxhash64(url_col, html_col).alias("page"),
    )
    kind = rows.schema["page_id"].dataType.simpleString()

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mains, around, holding = zip(*(Page(p.as_py()).parts() for p in batch["html"])) if len(batch) else ((), (), ())
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page"], batch["host"], pa.array(mains, pa.int64()), pa.array(around, kind), pa.array(holding, kind)],
                ["page", "host", "main", "around", "holding"],
            )

    found = pages.select(F.xxhash64(url_col, html_col).alias("page"), host.alias("host"), F.col(html_col).alias("html"))
    found = cut_lineage(
        found.mapInArrow(hash_parts, "page long, host string, main long, around array<long>, holding array<long>")
    )
    # Parts meet by one number for the host and the subtree, which is shorter than the host's name.
    number = F.xxhash64("host", "part").alias("number")
    beside = found.select("host", "main", F.explode("around").alias("part")).select(number, "main").distinct()
    common = beside.groupBy("number").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages).select("number")
    parts = found.select("page", "host", F.explode(F.concat("around", "holding")).alias("part"))
    parts = parts.select(number, "page", "part").join(common, "number")
    template = parts.groupBy("page").agg(F.collect_set("part").alias("template"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page.as_py(), set(parts.as_py() or ()))
                for page, parts in zip(batch["html"], batch["template"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return rows.join(template, "page", "left").drop("page").mapInArrow(
        read, f"page_id {kind}, url string, text string, n_chars long"
    )
