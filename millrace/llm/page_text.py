"""The main text of web pages, by tree scoring.

Every paragraph gives points for its length and its commas to the containers
above it, the nearer the more. A container's points are discounted by its
share of link text. The best one may be just the largest part of the article,
so the whole element around it that stands for the article is taken, and
siblings of that element that score nearly as well or hold plain paragraphs.

Forms and elements whose names speak of something else, such as a sidebar, are
left out unless they hold the article: pages wrap it in such elements too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# No text of these belongs to an article.
SKIPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas nav footer header aside button select textarea menu dialog".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same row when they start.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}
UNWANTED = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|comments?|replies|disqus|share|sharing|social|related|recommended|popup|modal|login)($|[\s_-])",
    re.IGNORECASE,
)
# Names of what readers write, which may be longer than the article.
REPLIES = re.compile(r"(^|\s)(comments?|replies|disqus)([_-](area|body|container|list|section|thread|wrapper))?($|\s)", re.IGNORECASE)
ARTICLE = re.compile(r"(^|[\s_-])(article|post|entry|story|content|main|body|text)($|[\s_-])", re.IGNORECASE)
CONTAINERS = frozenset("article div main section td".split())
WHITE = re.compile(r"\s+")
ANCESTORS = 6


class Node:
    """An element that can hold blocks, with the points it has gathered."""

    __slots__ = ("tag", "parent", "skipped", "points", "chars", "link_chars", "bonus", "titled", "doubt", "prose", "holds")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, bonus: float):
        self.tag, self.parent, self.skipped, self.bonus = tag, parent, skipped, bonus
        self.points = self.chars = self.link_chars = 0.0
        self.titled = False
        # Why it may not belong to the article: "" (it may), "part" or "replies".
        self.doubt = ""
        self.prose = 0
        self.holds: set[str] = set()

    @property
    def score(self) -> float:
        return (self.points + self.bonus * (self.points > 0)) * (1 - self.link_chars / max(self.chars, 1))


class PageTree(HTMLParser):
    """Reads a page into text blocks, each with the element that holds it.

    Elements that the page leaves open are closed as their parents close;
    character references are decoded by the parser.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.node = self.root = Node("", None, False, 0)
        self.nodes = [self.root]
        self.blocks: list[tuple[Node, str, int]] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0

    def end_block(self) -> None:
        if self.parts:
            text = WHITE.sub(" ", "".join(self.parts)).strip()
            if text and not self.node.skipped:
                self.blocks.append((self.node, text, min(self.link_chars, len(text))))
            self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS and tag not in SKIPPED or tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        if tag in BLOCKS:
            self.leave("p", stop="")
        if tag in CLOSES:
            for open_tag in CLOSES[tag]:
                self.leave(open_tag, stop="ul ol dl table")
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        wanted = tag in ("article", "main") or bool(ARTICLE.search(names))
        self.node = Node(tag, self.node, self.node.skipped or tag in SKIPPED, 25 * wanted)
        if tag == "form" or tag not in ("html", "body", "article", "main") and UNWANTED.search(names):
            self.node.doubt = "replies" if REPLIES.search(names) else "part"
        self.nodes.append(self.node)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCKS or tag in SKIPPED:
            self.end_block()
            self.leave(tag)

    def finish(self) -> None:
        """Take what an unfinished page leaves behind."""
        super().close()
        self.end_block()
        self.leave_out_doubtful()

    def leave_out_doubtful(self) -> None:
        """Skip the doubtful elements that don't hold the article.

        One holds it if it has the main element or a title, or if no article
        stands beside it and it has an article or most of the page's prose
        (replies: all of it).
        """
        for holder, text, link_chars in self.blocks:
            holder.prose += len(text) - link_chars
            holder.holds.add(holder.tag)
        for node in reversed(self.nodes[1:]):
            if node.prose and node.tag in ("article", "main"):
                node.holds.add(node.tag)
            node.parent.prose += node.prose
            node.parent.holds |= node.holds & {"article", "main", "h1"}
        # Articles by the nearest doubtful element around them, and for each element the articles and that element around it.
        around: dict[int, tuple[int, Node]] = {id(self.root): (0, self.root)}
        articles: dict[int, int] = {}
        for node in self.nodes[1:]:
            outer, scope = around[id(node.parent)]
            is_article = node.tag == "article" and "article" in node.holds
            scope = node if node.doubt else scope
            around[id(node)] = outer + is_article, scope
            articles[id(scope)] = articles.get(id(scope), 0) + is_article
        for node in self.nodes[1:]:
            if node.doubt and not node.parent.skipped and not node.skipped:
                outer, scope = around[id(node.parent)]
                beside = articles.get(id(scope), 0) > outer
                most = "article" in node.holds and not outer or 2 * node.prose > self.root.prose
                if node.doubt == "replies":
                    most = node.prose == self.root.prose
                node.skipped = not (node.holds & {"main", "h1"} or most and not beside)
                # What lies in an element that is kept is judged against all articles around that.
                articles[id(node)] = articles.get(id(node), 0) + articles.get(id(scope), 0)
            node.skipped = node.skipped or node.parent.skipped
        self.blocks = [x for x in self.blocks if not x[0].skipped]

    def leave(self, tag: str, stop: str | None = None) -> None:
        """Leave the nearest open ``tag``, unless an element of ``stop`` is nearer; an empty ``stop`` looks at the current one only."""
        node = self.node
        while node.parent and node.tag != tag:
            if stop is not None and (not stop or node.tag in stop.split()):
                return
            node = node.parent
        if node.parent:
            self.node = node.parent

    def handle_data(self, data: str) -> None:
        if not self.node.skipped:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def main_text(html: str | None) -> str:
    """The article's blocks, in page order, with an empty line between them; empty if the page has none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.finish()
    candidates: dict[int, Node] = {}
    for holder, text, link_chars in tree.blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node = holder.parent if holder.tag in ("p", "pre", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6") and holder.parent else holder
        for distance in range(ANCESTORS):
            if node is None:
                break
            node.points += points / (1, 2, 6, 9, 12, 15)[distance]
            node.chars += len(text)
            node.link_chars += link_chars
            candidates[id(node)] = node
            node = node.parent
    if not candidates:
        return ""
    for holder, _, _ in tree.blocks:
        if holder.tag == "h1":
            node = holder
            while node is not None and not node.titled:
                node.titled = True
                node = node.parent
    best = max(candidates.values(), key=lambda x: x.score)
    whole, marked = _whole_article(best)
    return "\n\n".join(text for holder, text, link_chars in tree.blocks if _belongs(holder, text, link_chars, best, whole, marked))


def _whole_article(best: Node) -> tuple[Node, bool]:
    """The element that holds the whole article around its best container, and whether the page marks it as such.

    That is the outermost article, else the main element, else the outermost
    one named like an article; if the title stands outside, the next marked
    element that holds it. Without such marks it is the nearest element with
    the title, or the container's parent on a page without one.
    """
    around = [best]
    while around[-1].parent is not None and around[-1].parent.tag:
        around.append(around[-1].parent)
    marked = [x for x in around if x.bonus and x.tag in CONTAINERS]
    for kind in (("article",), ("main",), CONTAINERS):
        if found := [x for x in marked if x.tag in kind]:
            farther = marked[marked.index(found[-1]) :]
            return next((x for x in farther if x.titled), found[-1]), True
    return next((x for x in around if x.titled), around[min(1, len(around) - 1)]), False


def _belongs(holder: Node, text: str, link_chars: int, best: Node, whole: Node, marked: bool) -> bool:
    """Whether a block lies in the whole article or in a sibling that reads like part of it.

    Where the page doesn't mark the article, blocks around the best container
    that are mostly links are left out.
    """
    node = holder
    while node is not None and node is not whole:
        if node is best:
            return True
        if node.parent is whole.parent and whole.parent is not None:
            prose = node.tag == "p" and len(text) > 80 and link_chars < 0.25 * len(text)
            return prose or node.score >= max(10, 0.2 * best.score)
        node = node.parent
    return node is whole and (marked or whole is best or link_chars < 0.5 * len(text))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page, or one without an article, has an empty text. Other
    columns are ignored; repeated rows and null ids come back as they are.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            new = [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *new], ["page_id", "url", "text", "n_chars"])

    pages = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return pages.mapInArrow(rows, "page_id long, url string, text string, n_chars long")
