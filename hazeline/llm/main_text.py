"""The main text of web pages by composite text density.

Every node of the page gets a density: its characters per tag, weakened by the
share of characters and tags that belong to links.  The main text lies where
the densities of a node's children add up to the most.  The least density on the
way from the densest node up to the body is the threshold that tells text from
the furniture around it.  Where no element names the article, its other parts
are looked for beside that node, on every level up to the body.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the text of an article.
FURNITURE = frozenset("head title script style noscript template button select option textarea input iframe object svg canvas audio video".split())
#: Elements that hold no text of an article, unless authors wrap a whole page in one.
MOSTLY_FURNITURE = frozenset("nav footer aside form dialog menu search".split())
#: Words of a class, id or role that name furniture.  After "has", "with" and the like they tell what lies inside or is missing.
MARKED = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)(?<!\bwithout)[_-]|\s)(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notices?|pagination|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Furniture made of links: what has one of these names, but is prose, is a section about the subject.
LINKS_ONLY = re.compile(r"(?:^|[\s_-])(?:related|share|sharing|social|navigation|menu)(?:$|[\s_-])", re.IGNORECASE)
#: Readers often write more than the author, so the amount of text says nothing here.
BY_READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
#: Characters outside links that make a part of the page text.
LEAST_TEXT = 80
#: Links that make a block of little else a menu.
MENU_LINKS = 3
#: Start tags that end an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    __slots__ = ("name", "parent", "parts", "hidden", "doubt", "own", "chars", "tags", "link_chars", "link_tags", "density", "holds_text")

    def __init__(self, name: str, parent: Node | None, hidden: bool):
        self.name, self.parent, self.hidden = name, parent, hidden
        self.parts: list[Node | str] = []
        #: What speaks for furniture: the name of the element or the words that mark it.
        self.doubt = ""
        self.own = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.holds_text = False


def is_text(chars: int, link_chars: int) -> bool:
    """Whether so many characters, some of them in links, are text and not a menu or a label."""
    return chars - link_chars >= LEAST_TEXT and 4 * link_chars <= chars


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]

    def handle_starttag(self, name: str, attributes: list[tuple[str, str | None]]) -> None:
        if name in ("html", "body"):
            return
        if name in BLOCKS:
            self.end({"p"}, BLOCKS - {"p"})
        if name in ENDS:
            self.end(ENDS[name], {"ul", "ol", "dl", "table", "select"})
        node = Node(name, self.at, self.at.hidden or name in FURNITURE or name in ("label", "legend") and self.inside({"form"}))
        if not node.hidden:
            if name in MOSTLY_FURNITURE or (name == "header" and not self.inside({"article", "main"})):
                node.doubt = name
            elif name not in ("article", "main"):
                for key, value in attributes:
                    if key == "hidden" or (value and (key == "aria-hidden" and value == "true" or key == "style" and "display:none" in value.replace(" ", ""))):
                        node.doubt += " hidden"
                    elif value and key in ("class", "id", "role") and MARKED.search(value):
                        node.doubt += f" {value}"
        self.at.parts.append(node)
        self.nodes.append(node)
        if name not in VOID:
            self.at = node

    def handle_startendtag(self, name: str, attributes: list[tuple[str, str | None]]) -> None:
        # In HTML the slash of <div/> means nothing.
        self.handle_starttag(name, attributes)

    def handle_endtag(self, name: str) -> None:
        if name not in ("html", "body"):
            self.end({name}, frozenset() if name in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.at.parts.append(data)
            self.at.own += len("".join(data.split()))

    def inside(self, names: set[str]) -> bool:
        node = self.at
        while node is not None and node.name not in names:
            node = node.parent
        return node is not None

    def end(self, names: set[str], limits: frozenset[str] | set[str]) -> None:
        """Close the innermost open element of these names, unless a limit lies between."""
        node = self.at
        while node.parent is not None:
            if node.name in names:
                self.at = node.parent
                return
            if node.name in limits:
                return
            node = node.parent


def hide_furniture(nodes: list[Node]) -> None:
    """Hide doubtful elements with all they hold, except those around the article or nearly all text."""
    if not any(n.doubt for n in nodes):
        return
    plain, linked, clear = ({id(n): 0 for n in nodes} for _ in range(3))
    for node in reversed(nodes):
        if node.hidden:
            continue
        key, up = id(node), id(node.parent)
        plain[key] += node.own
        clear[key] += node.own
        if node.name == "a":
            linked[key] += plain[key]
            plain[key] = clear[key] = 0
        if node.parent is not None:
            plain[up] += plain[key]
            linked[up] += linked[key]
            clear[up] += 0 if node.doubt else clear[key]
    body = id(nodes[0])
    # Text outside of all doubtful elements; it grows with each that turns out to be a wrapper.
    rest = clear[body]
    named = [n for n in nodes if n.name in ("article", "main") and not n.hidden and plain[id(n)]]
    article = max(named, key=lambda n: plain[id(n)], default=None)
    around = {id(a) for a in ancestors(article)} if article and 2 * plain[id(article)] >= rest else set()
    for node in nodes[1:]:
        key = id(node)
        if node.parent.hidden:
            node.hidden = True
        elif node.doubt:
            most = 2 * plain[key] > plain[body] and plain[key] > 4 * rest
            if BY_READERS.search(node.doubt):
                wraps = (most or key in around) and rest < LEAST_TEXT
            else:
                wraps = most or key in around or (LINKS_ONLY.search(node.doubt) and node.name not in MOSTLY_FURNITURE and is_text(plain[key] + linked[key], linked[key]))
            if wraps:
                rest += clear[key]
            else:
                node.hidden = True


def measure(nodes: list[Node]) -> None:
    """Count characters, tags and links of every subtree, then its density; children come after parents."""
    for node in reversed(nodes):
        if node.hidden:
            continue
        node.chars += node.own
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            node.holds_text = node.holds_text or is_text(node.chars, node.link_chars)
            up.holds_text = up.holds_text or node.holds_text
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars and not node.hidden:
            plain = max(1, node.chars - node.link_chars)
            weight = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            links = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(links + 1) / weight


def main_node(nodes: list[Node]) -> Node:
    """The node whose children's densities add up to the most, among those that reach the threshold."""
    sums = {id(n): 0.0 for n in nodes}
    for node in nodes[1:]:
        sums[id(node.parent)] += node.density
    seen = [n for n in nodes if n.chars and not n.hidden]
    if not seen:
        return nodes[0]
    # Text that stands in the body itself belongs to no smaller node.
    node = max(seen, key=lambda n: n.density)
    threshold = node.density
    while node is not None:
        if node.density:
            threshold = min(threshold, node.density)
        node = node.parent
    best = max((n for n in seen if n.density >= threshold), key=lambda n: sums[id(n)])
    while best.name not in BLOCKS and best.parent is not None:
        best = best.parent
    # A lone paragraph stands for the section around it.
    while best.parent is not None and best.name not in ("article", "main") and any(a.name in ("article", "main") for a in ancestors(best)):
        best = best.parent
    return best if best.name in ("article", "main") else with_siblings(best)


def with_siblings(best: Node) -> Node:
    """The smallest node that holds ``best`` and all other text of the page; lists of links in between are hidden."""
    top = below = best
    for node in ancestors(best):
        if node.own >= LEAST_TEXT or any(isinstance(p, Node) and p is not below and p.holds_text for p in node.parts):
            top = node
        below = node
    todo = [top]
    while todo:
        node = todo.pop()
        if node is best:
            continue
        if node.name in BLOCKS and not node.holds_text and node.link_tags >= MENU_LINKS and 2 * node.link_chars > node.chars:
            node.hidden = True
        else:
            todo.extend(p for p in node.parts if isinstance(p, Node))
    return top


def ancestors(node: Node) -> Iterator[Node]:
    while (node := node.parent) is not None:
        yield node


def text_of(node: Node) -> str:
    """Text of a subtree: one line for each block, with single blanks."""
    blocks: list[list[str]] = [[]]
    todo: list[Node | str | None] = [node]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.name == "br":
            blocks[-1].append(" ")
        elif not part.hidden:
            if part.name in BLOCKS:
                blocks.append([])
                todo.append(None)
            todo.extend(reversed(part.parts))
    return "\n".join(line for b in blocks if (line := " ".join("".join(b).split())))


def extract(html: str | None) -> str:
    """The main text of one page, empty if it has none."""
    if not html:
        return ""
    tree = TreeBuilder()
    tree.feed(html)
    HTMLParser.close(tree)
    hide_furniture(tree.nodes)
    measure(tree.nodes)
    return text_of(main_node(tree.nodes))


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out.  Each block is one line.  A null or empty page has an
    empty text.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract_batches, "page_id long, url string, text string, n_chars long")
