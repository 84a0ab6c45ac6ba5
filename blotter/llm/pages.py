"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is content or not. Its own looks speak for one or the other: its tag, the
words of its class and id, how much text it holds and how much of that is links. A potential
between parent and child says how likely the two differ. Messages passed up the tree and down
again (sum-product) give each element's marginal probability, so a paragraph in a
comment section is judged by its surroundings and not by its own looks alone.

Potentials are counted on labelled pages: pages whose author marked the content with
``article`` or ``main``. At most ``sample`` pages are used. ``NOISE_WORDS`` and ``CONTENT_WORDS``
have a fixed say, so that parts no labelled page has are still told apart. What lies in a part with a
noise word tells that part nothing, else a few long comments would outvote the word; only a part that may
be the frame of the whole page listens (``shut_parts``).

Defined results: a null or empty page has the text ""; a page without content too; tags that
are not closed end where their parent does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold text of the page.
HIDDEN = frozenset("head script style noscript template title svg math iframe object select textarea button".split())
#: Elements that stand within a line; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
#: Start tags that end an open element of their own kind, and where to stop looking for one.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}
#: Tags and class words of parts around the content.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising aside banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus dialog discussion footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination pager popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
#: Noise words that also name sections of an article; they don't count for a part that reads like prose.
SECTION_WORDS = frozenset("discussion related".split())
PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p ul ol dl figure table blockquote pre".split())
#: Noise words that page builders give to any box; one that holds nearly all of an article is its frame.
BOX_WORDS = frozenset("banner dialog form modal toolbar widget".split())
#: Tags and class words of the content itself.
CONTENT_WORDS = frozenset("article main story".split())

WORD_SAY = 8.0
LOOKS_SAY = 4.0
#: The probability of content inside a part that carries a noise word.
FENCED = 0.001
_NAME = re.compile(r"[a-z]+")
#: Class names that say what a frame has or allows, such as has-sidebar or comments-open, and not what it is.
_TRAIT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled))(?!\S)")


@dataclass
class Node:
    """One element: its parent's number, its looks, and how much text and linked text it holds.

    ``noise`` says that it carries a noise word, ``fenced`` that it or an element around it does.
    """

    parent: int
    tag: str
    words: frozenset[str]
    noise: bool = False
    fenced: bool = False
    text: int = 0
    linked: int = 0


class PageTree(HTMLParser):
    """The elements of a page in page order, and its text blocks as (element, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "#page", frozenset())]
        self.open = [0]
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[str] = []
        self.owner = 0
        self.hidden = self.links = 0
        self.feed(html)
        self.close()
        self.end_block()
        find_noise(self.nodes)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.owner, text))
        self.pieces = []

    def shut(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        for n in self.open[depth:]:
            self.hidden -= self.nodes[n].tag in HIDDEN
            self.links -= self.nodes[n].tag == "a"
        del self.open[depth:]

    def shut_last(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[depth]].tag
            if name == tag:
                return self.shut(depth)
            if name in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.shut_last("p", ("article", "body", "div", "section", "td", "li", "main", "blockquote"))
        if tag in SIBLINGS:
            self.shut_last(tag, SIBLINGS[tag])
        if tag == "body":
            self.shut_last("head")
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        if tag == "header" and any(self.nodes[n].tag in CONTENT_WORDS for n in self.open):
            tag = "heading"  # of the article, not of the page
        node = Node(self.open[-1], tag, frozenset(() if tag in ("html", "body") else _NAME.findall(_TRAIT.sub("", named))))
        self.nodes.append(node)
        self.open.append(len(self.nodes) - 1)
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.shut_last("heading" if tag == "header" and self.nodes[self.open[-1]].tag == "heading" else tag)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if not self.pieces:
            depth = len(self.open) - 1
            while depth and self.nodes[self.open[depth]].tag in INLINE:
                depth -= 1
            self.owner = self.open[depth]
        self.pieces.append(data)
        size = len(data.strip())
        node = self.nodes[self.owner]
        node.text += size
        node.linked += size if self.links else 0


def find_noise(nodes: list[Node]) -> None:
    """Mark the elements with noise words, once the whole page is known.

    Inside an article a header is the article's own, a section may be called discussion or related work, and a
    box around nearly all of its text is no noise, whatever its name.
    """
    n = len(nodes)
    held, linked, article = [x.text for x in nodes], [x.linked for x in nodes], [0] * n
    prose, other = [False] * n, [False] * n
    for i in range(n - 1, 0, -1):
        node, up = nodes[i], nodes[i].parent
        held[up] += held[i]
        linked[up] += linked[i]
        prose[up] |= node.tag == "p" and held[i] > 0
        other[up] |= node.tag not in PROSE_TAGS and node.tag not in INLINE
    for i, node in enumerate(nodes[1:], 1):
        article[i] = article[node.parent] or (i if node.tag in ("article", "main") else 0)
        words = node.words & NOISE_WORDS
        if words and article[node.parent]:
            words -= {"header"}
            if prose[i] and not other[i] and linked[i] * 2 < held[i]:
                words -= SECTION_WORDS
            if words <= BOX_WORDS and held[i] * 10 > held[article[i]] * 9:
                words = frozenset()
        node.noise = node.tag in NOISE_WORDS or bool(words)
        node.fenced = nodes[node.parent].fenced or node.noise


def looks(node: Node) -> tuple[str, ...]:
    """What the counted potentials see of an element; one without text of its own only holds others."""
    if not node.text:
        return ()
    return f"tag {node.tag}", f"size {int(math.log2(node.text + 1)) // 2}", "links" if node.linked * 2 > node.text else "text"


def said_by_words(node: Node) -> float:
    """What the tag and class words say: positive for content."""
    if node.noise:
        return -WORD_SAY
    return WORD_SAY if node.tag in CONTENT_WORDS or node.words & CONTENT_WORDS else 0.0


def shut_parts(nodes: list[Node]) -> list[bool]:
    """Whether each element lies in a part with a noise word that can't be a frame around the content.

    A frame has an ``article`` or ``main`` in it, and no other stands outside all such parts.
    """
    marks = [node.tag in ("article", "main") for node in nodes]
    outside = any(mark and not node.fenced for mark, node in zip(marks, nodes, strict=True))
    for i in range(len(nodes) - 1, 0, -1):
        marks[nodes[i].parent] |= marks[i]
    shut = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        shut[i] = shut[node.parent] or (said_by_words(node) < 0 and (outside or not marks[i]))
    return shut


@dataclass
class PageModel:
    """Log odds of looks, and the probability that a child is content by its parent's state."""

    odds: dict[str, float] = field(default_factory=dict)
    child: tuple[float, float] = (0.02, 0.98)

    def marginals(self, nodes: list[Node], shut: list[bool]) -> list[float]:
        """The probability of each element to be content. Children stand after their parents.

        A ``shut`` element hears nothing from its children, and gains nothing from a parent that is content.
        """
        (open0, n1), n = ((1 - p, p) for p in self.child), len(nodes)
        fence = (1 - FENCED, FENCED)

        def below(i: int) -> tuple[tuple[float, float], tuple[float, float]]:
            parent = nodes[i].parent
            return fence if nodes[parent].fenced or shut[i] else open0, fence if shut[i] and not shut[parent] else n1

        up0, up1 = [1.0] * n, [1.0] * n
        sent = [(1.0, 1.0)] * n
        for i in range(n - 1, -1, -1):
            node = nodes[i]
            own = sum(self.odds.get(x, 0.0) for x in looks(node))
            says = said_by_words(node)
            own = max(-LOOKS_SAY, min(LOOKS_SAY, own)) + (min(0.0, says) if shut[i] else says)
            a, b = up0[i], up1[i] * math.exp(own)
            up0[i], up1[i] = a / (a + b), b / (a + b)
            if i and not shut[node.parent]:
                by0, by1 = below(i)
                sent[i] = (by0[0] * up0[i] + by0[1] * up1[i], by1[0] * up0[i] + by1[1] * up1[i])
                p = node.parent
                up0[p], up1[p] = up0[p] * sent[i][0], up1[p] * sent[i][1]
                scale = up0[p] + up1[p]
                up0[p], up1[p] = max(up0[p] / scale, 1e-280), max(up1[p] / scale, 1e-280)
        belief = [0.0] * n
        belief[0] = up1[0]
        for i in range(1, n):
            # The parent's belief without what this child told it.
            p = belief[nodes[i].parent]
            by0, by1 = below(i)
            a, b = (1 - p) / sent[i][0], p / sent[i][1]
            a, b = (a * by0[0] + b * by1[0]) * up0[i], (a * by0[1] + b * by1[1]) * up1[i]
            belief[i] = b / (a + b)
        return belief


def labels(nodes: list[Node]) -> list[bool] | None:
    """Content or not by the author's own marks, or None for a page without them."""
    found = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        says = said_by_words(node)
        found[i] = says > 0 or (found[node.parent] and says == 0)
    return found if any(node.tag in ("article", "main") for node in nodes) else None


def fit_pages(pages: DataFrame, sample: int = 500) -> PageModel:
    """Count the potentials on at most ``sample`` pages that mark their content, chosen by a hash of their id."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    ids = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    chosen = marked.join(F.broadcast(ids), "page_id", "left_semi").select("html").limit(sample).collect()
    seen: dict[bool, Counter[str]] = {False: Counter(), True: Counter()}
    pairs: Counter[tuple[bool, bool]] = Counter()
    for (html,) in chosen:
        nodes = PageTree(html).nodes
        states = labels(nodes)
        for node, state in zip(nodes[1:], states[1:] if states else [], strict=False):
            seen[state].update(looks(node))
            pairs[states[node.parent], state] += 1
    if not pairs:
        return PageModel()
    total = {state: max(1, sum(c.values())) for state, c in seen.items()}
    rate = lambda state, x: (seen[state][x] / total[state]) + 0.01
    odds = {x: math.log(rate(True, x) / rate(False, x)) for x in {*seen[True], *seen[False]}}
    share = lambda parent: (pairs[parent, True] + 1) / (pairs[parent, True] + pairs[parent, False] + 2)
    return PageModel(odds, (min(0.05, max(0.01, share(False))), max(0.95, min(0.99, share(True)))))


def main_text(html: str, model: PageModel) -> str:
    """The blocks of a page that are content, one per line.

    If a page without ``article`` and ``main`` has none, a part with a noise word may be its frame, and all are heard.
    """
    tree = PageTree(html)
    found = lambda belief: "\n".join(text for owner, text in tree.blocks if belief[owner] >= 0.5)
    text = found(model.marginals(tree.nodes, shut_parts(tree.nodes)))
    if text or any(node.tag in ("article", "main") for node in tree.nodes):
        return text
    return found(model.marginals(tree.nodes, [False] * len(tree.nodes)))


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, rows.drop("html").schema.add("text", "string"))
