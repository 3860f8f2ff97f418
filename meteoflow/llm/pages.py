"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not; links, emphasis
and other inline elements belong to the block around them. A node's own
potential comes from its tag, its class and id words, its text and its links; an
edge potential ties it to its parent. Sum-product message passing, once up and once
down the tree, gives each node's exact marginal probability of being content; text
is kept where its element's marginal is at least a half.

All potentials are counted from labelled pages (:func:`labelled_pages`).
"""

from __future__ import annotations

import html
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from meteoflow.llm.texts import map_rows, share

#: A comment, a tag (quotes count only right after ``=``) or a declaration. Each may end with the page, so every search is linear.
_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)
    |<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+(?:>|\Z)""",
    re.S | re.X,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown, or belongs to a form control or the page's head.
_SILENT = frozenset("script style template noscript title textarea select option iframe svg object canvas".split())
_RAW = frozenset("script style title textarea iframe noscript template".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb rp rt rtc ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
#: A start tag that closes an open element of the second set.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div main aside nav footer header body form blockquote".split())


@dataclass
class Node:
    """A block element: its parent's number, its own pieces of text (place in page order, line, text), and how much of them is linked.

    Pieces of one line stand in one block without another block in between.
    """

    tag: str
    parent: int
    words: list[str] = field(default_factory=list)
    text: list[tuple[int, int, str]] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Node]:
    """Block elements in page order, parents first.

    The text of an inline element is its block's. Unclosed elements end where HTML lets them; a stray end tag is ignored.
    """
    nodes, place, line, at = [Node("#page", -1)], 0, 0, 0
    stack = [("#page", 0, False)]  # open elements: tag, number of the block, whether inside a link

    def close(index: int) -> None:
        del stack[index:]

    while True:
        found = _TAG.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece:
            place += 1
            _, block, link = stack[-1]
            text = html.unescape(piece)
            nodes[block].text.append((place, line, text))
            nodes[block].linked += len(text) * link
        if not found:
            return nodes
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        line += tag not in _INLINE and tag not in _SILENT
        if found[1]:
            match = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if match:
                close(match)
            continue
        ends = _CLOSES.get(tag, set()) | (set() if tag in _INLINE or tag in _VOID else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            open_tag = stack[i][0]
            if open_tag in ends:
                close(i)
                break
            if open_tag in _SCOPES:
                break
        _, block, link = stack[-1]
        if tag in _INLINE:
            if tag not in _VOID and not found[3].endswith("/"):
                stack.append((tag, block, link or tag == "a"))
            continue
        names = _WORD.findall(" ".join(_NAMES.findall(found[3])).lower()) if "=" in found[3] else []
        nodes.append(Node(tag, block, names))
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not found[3].endswith("/"):
            stack.append((tag, len(nodes) - 1, link))


def features(nodes: list[Node]) -> list[list[str]]:
    """What each node shows: tag, name words, and how much of its subtree's text is linked."""
    length, linked = [0] * len(nodes), [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        length[i] += sum(len(t) for _, _, t in node.text)
        linked[i] += node.linked
        if i:
            length[node.parent] += length[i]
            linked[node.parent] += linked[i]
    return [
        [f"tag {n.tag}", *(f"name {w}" for w in set(n.words)), *([f"links {4 * a // b if a else 'none'}"] if b else [])]
        for n, a, b in zip(nodes, linked, length)
    ]


@dataclass(frozen=True)
class PageModel:
    """``own``: log-odds of content by feature; ``edge[parent][child]``: joint state potentials."""

    own: dict[str, float]
    edge: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being content, by one pass up and one down the tree."""
        own = [math.exp(max(-30.0, min(30.0, sum(self.own.get(f, 0.0) for f in fs)))) for fs in features(nodes)]
        (stay_out, enter), (leave, stay_in) = self.edge
        up = [(1.0, o) for o in own]  # product of a node's own potential and its children's messages
        sent = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            a, b = up[i]
            message = a * stay_out + b * enter, a * leave + b * stay_in
            total = message[0] + message[1]
            sent[i] = message[0] / total, message[1] / total
            p = nodes[i].parent
            a, b = up[p][0] * sent[i][0], up[p][1] * sent[i][1]
            up[p] = a / (a + b), b / (a + b)
        belief = [up[0]] + [(0.0, 0.0)] * (len(nodes) - 1)
        for i in range(1, len(nodes)):
            a, b = belief[nodes[i].parent]
            a, b = a / max(sent[i][0], 1e-300), b / max(sent[i][1], 1e-300)  # the parent without this child
            a, b = up[i][0] * (a * stay_out + b * leave), up[i][1] * (a * enter + b * stay_in)
            belief[i] = a / (a + b), b / (a + b)
        return [b / (a + b) for a, b in belief]


def fit(pages: Iterable[str], smoothing: float = 0.2) -> PageModel:
    """Count potentials from pages whose content elements carry the class word ``goldtext``.

    The mark covers an element with everything below it, up to one marked ``goldnone``.
    """
    seen, totals, edges = (Counter(), Counter()), [0, 0], Counter()
    for page in pages:
        nodes = parse(page)
        state: list[int] = []
        for node in nodes:
            above = state[node.parent] if state else 0
            state.append(1 if "goldtext" in node.words else 0 if "goldnone" in node.words else above)
            node.words = [w for w in node.words if not w.startswith("gold")]
        for i, found in enumerate(features(nodes)):
            totals[state[i]] += 1
            seen[state[i]].update(found)
            if i:
                edges[state[nodes[i].parent], state[i]] += 1
    share_of = [{f: (seen[i][f] + smoothing) / (totals[i] + 2 * smoothing) for f in seen[0] | seen[1]} for i in (0, 1)]
    own = {f: math.log(share_of[1][f] / share_of[0][f]) for f in share_of[0]}
    edge = tuple(tuple((edges[a, b] + smoothing) / (edges[a, 0] + edges[a, 1] + 2 * smoothing) for b in (0, 1)) for a in (0, 1))
    return PageModel(own, edge)


def labelled_pages() -> list[str]:
    """Labelled training pages: usual page layouts, combined by rule.

    Each joins one way to hold an article with menus, notices, adverts, forms, comments
    and footers around and inside it. The words are fillers.
    """
    prose = "Plain words tell what happened there and why it matters to them. "
    link = '<li><a href="/x">Short link</a></li>'
    # Texts with few to all words linked stand in and around articles: links alone tell little.
    linked = [f"{'word ' * (8 - n)}<a href='/y'>{'word ' * n}</a>" for n in (1, 3, 5, 7, 8)]
    holders = ["<article {}>{}</article>", '<main {}>{}</main>', '<div {} id="content">{}</div>', '<div {} role="main">{}</div>', '<section {} id="post-body">{}</section>', '<div {} id="entry-text">{}</div>', '<div {} id="story">{}</div>', "<div {}>{}</div>"]
    bodies = [
        "<h1>A title</h1>" + f"<p>{prose * 4}</p>" * 10,
        f"<h1>A title</h1><p><b>{prose}</b></p><p>{prose * 2}<a href='/y'>a word</a> {prose}</p><ul><li>{prose}</li><li>{prose}</li></ul>",
        f"<h2>Part</h2><p>{prose}</p><blockquote><p>{prose * 2}</p></blockquote><table><tr><td>One</td><td>Two</td></tr></table><pre>code</pre>",
        f"<header><h1>A title</h1></header><div><p>{prose * 3}</p><p>Short.</p><figure><figcaption>{prose}</figcaption></figure></div>",
        "<h1>A title</h1><p>Few words.</p>",
        f"<h1>A title</h1><p>{linked[0]}</p><h3>Part</h3><p>{linked[1]}</p><h4>Part</h4><p>{linked[2]}</p><h5>Part</h5><p>{linked[3]}</p><h6>Part</h6><p>{linked[4]}</p>",
        f"<h2>Part</h2><p>{prose}</p><h3><a href='/y'>Part</a></h3><p>{prose}</p><h3>Sources</h3><ul>{link * 3}<li>{prose}<a href='/y'>a word</a></li></ul>",
        f"<h2>Part</h2><p>{linked[1]}</p><ul>{link * 8}</ul><ol>{link * 4}</ol><p>{linked[0]}</p>",
    ]
    around = [
        f"<nav class='menu'><ul>{link * 6}</ul></nav>",
        f"<header class='site header top'><a href='/'>Name</a><p>A motto</p><ul class='navigation'>{link * 3}</ul></header>",
        f"<aside class='sidebar widget'><h3>More</h3><ul class='related popular'>{link * 4}</ul><p>{prose}</p></aside>",
        f"<div class='ad advert banner sponsored promo'>{prose}</div>",
        f"<div class='cookie notice consent popup'><p>{prose}</p><button>Accept</button></div>",
        f"<form class='newsletter subscribe search login'><label>Mail</label><p>{prose}</p><input><button>Send</button></form>",
        f"<section class='comments' id='comment-list'><h3>Comments</h3><div class='comment reply'><p>{prose * 2}</p></div><div class='comment'><p>{prose}</p></div></section>",
        f"<footer class='footer bottom'><p>&copy; Name. {prose}</p><ul>{link * 2}</ul></footer>",
        f"<div class='share social breadcrumb tags pagination'>{link * 3}</div>",
        "<nav>Home About</nav>",
        f"<footer>{prose}</footer>",
        f"<aside>{prose}</aside>",
        f"<header><h1>Name</h1><p>{prose}</p></header>",
        f"<form><p>{prose}</p><p>More</p></form>",
        f"<div class='ads ad'><p>{prose}</p></div>",
        f"<div class='ad'>{prose}</div>",
        f"<div class='menu nav navbar'><ul>{link * 5}</ul></div>",
        f"<div class='footer copyright legal disclaimer'><p>{prose}</p></div>",
        f"<div class='sidebar widget'><p>{prose * 2}</p></div>",
        f"<footer>{linked[0]}</footer>",
        f"<aside class='related'><h4>More</h4>{linked[1]}</aside>",
        f"<div class='footer'><h5>Name</h5><p>{linked[2]}</p></div>",
    ]
    pages = []
    for i, (_, holder, body) in enumerate(itertools.product(range(5), holders, bodies)):
        outside = [around[(i + 5 * k) % len(around)] for k in range(6)]
        extra = around[(7 * i + 3) % len(around)]
        marked = extra.replace("class='", "class='goldnone ", 1) if "class='" in extra else extra.replace(">", " class='goldnone'>", 1)
        inside = marked if i % 2 and "<header" not in extra else ""
        main = holder.format("class='goldtext'", body + inside)
        pages.append(f"<html><head><title>A title</title></head><body>{''.join(outside[:3])}{main}{''.join(outside[3:])}</body></html>")
    return pages


def main_text(model: PageModel, page: str | None) -> str:
    """Text of the content elements in page order: white space becomes one space, blocks join by one."""
    if not page:
        return ""
    nodes = parse(page)
    pieces: list[tuple[int, int, str]] = []
    for node, content in zip(nodes, model.marginals(nodes)):
        if content >= 0.5 and node.tag not in _SILENT:
            pieces += node.text
    lines = itertools.groupby(sorted(pieces), key=lambda piece: piece[1])
    return " ".join(" ".join("".join(text for _, _, text in line) for _, line in lines).split())


def extract(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages(page_id, url, html)``.

    A null or empty page, and one without content, gives an empty text. ``n_chars`` counts code points.
    """
    shared = share(pages, model or fit(labelled_pages()))

    def row(key, url, page):
        text = main_text(shared(), page)
        return key, url, text, len(text)

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.select("page_id", "url", "html"), row, f"page_id {kind}, url string, text string, n_chars long")
