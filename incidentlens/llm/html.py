"""Extract the main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them on
to its ancestors, less to each higher one, reduced by the share of its text
that is links.  The container with most points holds the article: all of the
article or main element around it, if there is one.  Siblings that score well or
read like text belong to it.

Page furniture is skipped, unless it is a wrapper: where the rest of the page has
no paragraph, furniture counts less than other elements, but stays in the running.
Reader comments never do.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.words import batches

# A comment, a tag with its attributes, or other markup.  A quote opens a value only
# after an equals sign, and only if it is closed somewhere.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|$))|<(/?)([a-zA-Z][^\s/>]*)"""
                   r"""((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|=)*)(>|$)"""
                   r"""|<[!?/][^>]*(?:>|$)""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
# Elements that hold no article text.
SKIPPED = RAW | frozenset("head button select".split())
# Elements that hold none unless they are wrapped around the page.
ASIDES = frozenset("nav footer aside form dialog menu".split())
# Words in a class, id or role that mark reader comments and other page furniture.
COMMENTS = frozenset("comment comments disqus replies".split())
FURNITURE = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice notification pagination popup promo promoted related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
# Words that may stand beside those in one name: "site-footer" is furniture, "related-work" not.
BESIDE = frozenset(
    "area articles bar block body bottom box button buttons container global group holder inner "
    "item items left link links list main outer page panel post posts primary right section "
    "secondary site slot stories thread top unit wrap wrapper".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Points of text in furniture that is not skipped, as a share of other text's.
FURNITURE_SHARE = 0.25
# Text that ends like a sentence, or is as long as one, with few links.
SENTENCE_END = re.compile(r"[.!?:;\u2026\u3002\uFF01\uFF1F\u0964\u061F][\"')\]\u00BB\u201C\u201D\u2019]*$")
SENTENCE_CHARS = 80
MOST_LINKS = 0.25
# A form with so many times the text of what is around it is wrapped around the page.
PAGE_WIDE = 10
# An opening tag ends open elements of these kinds, up to their container.
ENDS = {"a": ("a",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
        "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("ul ol dl table select article section div body main".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "skipped", "furniture", "comments", "size", "bonus",
                 "points")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False,
                 comments: bool = False):
        self.tag, self.parent, self.furniture, self.comments = tag, parent, furniture, comments
        self.skipped = tag in SKIPPED
        self.parts: list[Node | str] = []
        self.size, self.bonus, self.points = 0, 0.01, 0.0


def _marks(attributes: str) -> set[str]:
    """Furniture words in names that say nothing else."""
    found = set()
    for _, *values in NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(values).split():
            words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            if words <= FURNITURE | BESIDE:
                found |= words & FURNITURE
    return found


def parse(html: str) -> Node:
    """A tree of elements and texts; open elements end where the page does.

    The time is linear in the page: for every tag name the depths at which it is
    open are known, so only elements that end are walked through.
    """
    root = Node("html", None)
    opened, depths, holders = [root], defaultdict(list), [0]

    def close(depth: int):
        while len(opened) > depth:
            depths[opened.pop().tag].pop()
        while holders[-1] >= depth:
            holders.pop()

    at, end = 0, len(html)
    while at < end:
        match = TOKEN.search(html, at)
        opened[-1].parts.append(html[at:match.start() if match else end])
        if not match:
            break
        at, tag, attributes = match.end(), (match[2] or "").lower(), match[3]
        if not tag or tag in ("html", "body"):
            continue
        if match[1]:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        for other in ENDS.get(tag, () if tag in INLINE or tag in EMPTY else ("p",)):
            while depths[other] and depths[other][-1] > holders[-1]:
                close(depths[other][-1])
        marks = _marks(attributes)
        comments = tag != "main" and not marks.isdisjoint(COMMENTS)
        in_article = any(depths[name] for name in ARTICLES)
        node = Node(tag, opened[-1], comments or tag in ASIDES or tag == "header" and not in_article
                    or tag not in ARTICLES and bool(marks), comments)
        opened[-1].parts.append(node)
        closed = attributes.endswith("/")
        if tag in RAW:
            if not (closed and tag == "svg"):
                stop = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                at = stop.end() if stop else end
        elif tag not in EMPTY and not closed:
            if tag in HOLDERS:
                holders.append(len(opened))
            depths[tag].append(len(opened))
            opened.append(node)
    return root


def blocks(node: Node) -> list[str]:
    """The texts of an element's blocks in page order, white space tidied."""
    found, line = [], []

    def close():
        text = SPACE.sub(" ", unescape("".join(line))).strip(" ")
        if text:
            found.append(text)
        line.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.skipped:
            if part.tag not in INLINE:
                close()
                stack.append(None)
            stack.extend(reversed(part.parts))
    close()
    return found


def _sizes(parts: list[Node | str]) -> tuple[int, int, int]:
    """The length of a run of text, that of its links, and its commas."""
    text = links = commas = 0
    inner: list[tuple[Node | str, bool]] = [(p, False) for p in parts]
    while inner:
        part, linked = inner.pop()
        if isinstance(part, str):
            size = len(part) if not part.isspace() else 0
            text, links, commas = text + size, links + size * linked, commas + part.count(",")
        elif part.tag in INLINE and not part.skipped:
            inner += [(p, linked or part.tag == "a") for p in part.parts]
    return text, links, commas


def _has_paragraph(root: Node) -> bool:
    """Whether an element has text other than links, headings and labels."""
    stack = [root]
    while stack:
        node = stack.pop()
        stack += [p for p in node.parts if isinstance(p, Node) and not p.skipped
                  and p.tag not in INLINE]
        text, links, _ = _sizes(node.parts)
        if text and node.tag not in HEADINGS and links <= MOST_LINKS * text and (
                text >= SENTENCE_CHARS
                or node.tag == "p" and any(map(SENTENCE_END.search, blocks(node)))):
            return True
    return False


def _skip_furniture(root: Node) -> list[Node]:
    """Skip furniture but for possible wrappers of the article; returns those."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and not p.skipped]
    if not any(node.furniture for node in nodes):
        return []
    # Text outside links, and whether there is an article, from the leaves up.
    holds = set()
    for node in reversed(nodes):
        if node.tag == "a":
            continue
        node.size += sum(len(p) for p in node.parts if isinstance(p, str) and not p.isspace())
        if node.parent:
            node.parent.size += node.size
            if node.tag in ARTICLES and not node.comments or node in holds:
                holds.add(node.parent)
    around = [root]
    for top in around:
        inner, found, article = [top], [], False
        for node in inner:
            article = article or node.tag in ARTICLES
            for part in node.parts:
                if isinstance(part, Node) and not part.skipped:
                    (found if part.furniture else inner).append(part)
        for node in found:
            node.skipped = True
        found = [node for node in found if not node.comments]
        if found and _has_paragraph(top):
            # A line outside a page-wide element, such as a copyright, is no article.
            rest = top.size - sum(node.size for node in found)
            found = [node for node in found if not article and node.size > rest and node in holds
                     or node.tag == "form" and node.size > PAGE_WIDE * rest]
        for node in found:
            node.skipped = False
        around += found
    return around[1:]


def _score(root: Node) -> list[Node]:
    """Give every container its points; returns those that have any."""
    scored: list[Node] = []
    stack = [(root, 1.0)]
    while stack:
        node, worth = stack.pop()
        if node.furniture:
            worth *= FURNITURE_SHARE
        if node.tag in ARTICLES:
            # In furniture, such as comments, an article counts by its share of the page.
            node.bonus = 25.0 if worth == 1 else 25.0 * worth * node.size / max(1, root.size) + 0.01
        stack += [(p, worth) for p in node.parts if isinstance(p, Node) and not p.skipped
                  and p.tag not in INLINE]
        text, links, commas = _sizes(node.parts)
        if not text or node.tag in HEADINGS:
            continue
        points = worth * (1 + commas + min(text / 100, 3)) * (1 - links / text)
        holder, share = (node if node.tag in HOLDERS else node.parent or node), 1.0
        while holder and share > 0.1:
            if not holder.points:
                scored.append(holder)
                holder.points = holder.bonus
            holder.points += points * share
            holder, share = holder.parent, share / 2
    return scored


def _siblings(parent: Node) -> list[Node]:
    """The elements in a container; text between them counts as a paragraph."""
    found: list[Node] = []
    loose = None
    for part in parent.parts:
        if isinstance(part, Node) and part.tag not in INLINE and part.tag != "br":
            found.append(part)
            loose = None
        else:
            if loose is None:
                loose = Node("p", parent)
                found.append(loose)
            loose.parts.append(part)
    return [node for node in found if not node.skipped]


def _reads_like_text(node: Node) -> bool:
    """Whether an element has sentences and few links."""
    text = links = 0
    stack = [node]
    while stack:
        part = stack.pop()
        own = _sizes(part.parts)
        text, links = text + own[0], links + own[1]
        stack += [p for p in part.parts if isinstance(p, Node) and not p.skipped
                  and p.tag not in INLINE]
    if not text or links > MOST_LINKS * text:
        return False
    return any(len(block) >= SENTENCE_CHARS or SENTENCE_END.search(block) for block in blocks(node))


def _whole(best: Node) -> Node:
    """The article around the best container, or else what it alone fills."""
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        found = [node for node in around if node.tag == tag]
        if found:
            return found[-1]
    for node, parent in zip(around, around[1:]):
        if any(part is not node and part.tag not in HEADINGS and blocks(part)
               for part in _siblings(parent)):
            return node
    return around[-1]


def main_text(html: str) -> str:
    """The article of a page; empty if the page has none."""
    root = parse(html)
    wrappers = _skip_furniture(root)
    scored = _score(root)
    if not scored:
        return " ".join(blocks(root))
    best = max(scored, key=lambda node: node.points)
    around, node = set(), best
    while node:
        around.add(node)
        node = node.parent
    for node in wrappers:
        node.skipped = node not in around
    top = _whole(best)
    family = _siblings(top.parent) if top.parent else [top]
    least = max(10.0, best.points / 5)
    kept, after = [], False
    for part in reversed(family):
        # A heading belongs to what follows it.
        after = (part is top or part.tag == "h1" or after and part.tag in HEADINGS
                 or part.tag not in HEADINGS and (part.points >= least or _reads_like_text(part))
                 or after and not blocks(part))
        if after:
            kept.append(part)
    return " ".join(text for part in reversed(kept) for text in blocks(part))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace a column of HTML by ``text``, the main text of each page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space.  NULL and empty pages, and those
    without an article, give an empty text.  Rows are independent, all other
    columns stay, and a column named ``text`` is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    schema = T.StructType([*(pages.schema[c] for c in others), T.StructField("text", T.StringType())])

    def extract(stream):
        for batch in batches(stream):
            texts = [main_text(html or "") for html in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=schema.names)

    return pages.select(*others, html_col).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder of tables."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
