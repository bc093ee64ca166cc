"""Blocks of an HTML page as a tree, with numbers that describe each."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np

# Elements whose content is no text of the page; "annotation" repeats a formula in another notation.
SKIPPED = "script|style|title|textarea|noscript|template|iframe|svg|select|object|annotation|canvas|audio|video"
# Quotes count only after "=".  As in browsers, an unfinished quote or tag runs to the end
# of the page, so each character is read once.
ATTRIBUTES = r"""(?:[^>"'=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?|["'])*+"""
END = r"(?:>|\Z)"
TOKEN = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<(?P<raw>{SKIPPED})\b{ATTRIBUTES}{END}(?:(?<=/>)|.*?(?:</(?P=raw)\b[^>]*{END}|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<own>{ATTRIBUTES}){END}|<[/!?][^>]*{END}",
    re.I | re.S,
)
MARKS = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" tell what else the page has, not what the block is.
STATE = re.compile(r"(?<!\S)(?:has|with|no|without|is|hide|show)[-_]\S+", re.I)

# Elements that begin a block of text; others run within a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul "
    "caption button label legend option".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that a new one of the kind ends.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}

# Words in names of elements, classes and ids that tell what a block is for.
ROLES = {
    "article": "article content post entry story main body text prose page blog news column".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs menubar tabs pagination pager toc skip toolbar".split(),
    "advert": "ad ads adv advert advertisement adsense sponsor sponsored promo promotion banner affiliate outbrain taboola".split(),
    "comment": "comment comments commentlist disqus discussion reply replies respond reactions feedback reader".split(),
    "aside": "aside sidebar side related widget recommended recommendations more popular trending share sharing social tags".split(),
    "notice": "cookie cookies consent gdpr notice notification alert popup modal overlay dialog newsletter subscribe paywall".split(),
    "header": "header masthead topbar branding logo hero site".split(),
    "footer": "footer foot bottom copyright colophon legal imprint".split(),
    "form": "form login search signup register input button label fieldset".split(),
}
ROLE_OF = {word: k for k, words in enumerate(ROLES.values()) for word in words}
KINDS = (("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("li", "ul", "ol", "dl", "dd", "dt"), ("td", "th", "tr", "table"))

FEATURES = (
    [f"own {r}" for r in ROLES]
    + [f"above {r}" for r in ROLES]
    + ["text", "own text", "inside"]
    + [f"kind {k[0]}" for k in KINDS]
    + ["depth", "characters", "share of page", "characters a block", "links", "stops", "words", "place", "siblings", "longest sibling"]
)


class Tree(NamedTuple):
    """Nodes in page order: ``parent`` (-1 for the page), characters of text and
    features of each, and the text of those that hold it."""

    parent: np.ndarray
    characters: np.ndarray
    features: np.ndarray
    texts: list[str | None]


def role_bits(tag: str, own: str) -> int:
    """Bits for the roles that an element's name, class and id tell; those of the whole page tell nothing."""
    if tag == "body":
        return 0
    words = [tag]
    if "=" in own:
        words += [w for m in MARKS.finditer(own) for w in MARK_WORD.findall(STATE.sub("", m[1] or m[2] or m[3] or ""))]
    return sum({1 << ROLE_OF[w] for w in map(str.lower, words) if w in ROLE_OF})


def page_tree(page: str) -> Tree:
    """The blocks of a page; each run of text between their edges is a node as well.

    Character references are decoded and white space within a run becomes one
    blank.  Missing end tags are made up for as browsers do in common cases.
    """
    parent, roles, kinds, texts, linked = [-1], [0], [-1], [None], [0]
    open_tags: list[tuple[str, int]] = [("", 0)]
    count_open: Counter[str] = Counter()
    run: list[str] = []
    in_link = link_from = 0

    def end_run() -> None:
        nonlocal run, link_from
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            parent.append(open_tags[-1][1])
            roles.append(0)
            kinds.append(len(KINDS))
            texts.append(text)
            linked.append(min(link_from, len(text)))
        run, link_from = [], 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            run.append(piece)
            link_from += len(piece) if in_link else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            run.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        if tag not in BLOCKS:
            continue
        end_run()
        if token["end"]:
            while count_open[tag]:
                ended_tag = open_tags.pop()[0]
                count_open[ended_tag] -= 1
                if ended_tag == tag:
                    break
            continue
        in_link = 0
        ended = ENDED_BY.get(tag, ())
        while open_tags[-1][0] == "p" or open_tags[-1][0] in ended:
            count_open[open_tags.pop()[0]] -= 1
        parent.append(open_tags[-1][1])
        roles.append(role_bits(tag, token["own"]))
        kinds.append(next((k for k, tags in enumerate(KINDS) if tag in tags), -1))
        texts.append(None)
        linked.append(0)
        if tag not in EMPTY and not token["own"].endswith("/"):
            open_tags.append((tag, len(parent) - 1))
            count_open[tag] += 1
    run.append(page[at:])
    end_run()
    return described(np.array(parent), np.array(roles), np.array(kinds), texts, np.array(linked, float))


def described(parent: np.ndarray, roles: np.ndarray, kinds: np.ndarray, texts: list[str | None], linked: np.ndarray) -> Tree:
    count = len(parent)
    size = np.array([len(t or "") for t in texts], float)
    stops = np.array([sum(map(t.count, ".,;:!?")) if t else 0 for t in texts], float)
    words = np.array([t.count(" ") + 1 if t else 0 for t in texts], float)
    sums = np.stack([size, linked, stops, words, np.ones(count), size > 0])
    above, depth = np.zeros(count, np.int64), np.zeros(count)
    for k in range(count - 1, 0, -1):
        sums[:, parent[k]] += sums[:, k]
    for k in range(1, count):
        above[k] = above[parent[k]] | roles[k]
        depth[k] = depth[parent[k]] + 1
    brothers, longest, place = np.zeros(count), np.zeros(count), np.zeros(count)
    for k in range(1, count):
        place[k] = brothers[parent[k]]
        brothers[parent[k]] += 1
        longest[parent[k]] = max(longest[parent[k]], sums[0, k])
    siblings = brothers[parent]
    total, text = sums[0], np.maximum(sums[0], 1)
    bits = np.arange(len(ROLES))
    inner = np.where(kinds == len(KINDS), kinds[parent], kinds)
    features = np.column_stack(
        [
            roles[:, None] >> bits & 1,
            above[:, None] >> bits & 1,
            kinds == len(KINDS),
            size,
            np.bincount(parent[1:], size[1:] > 0, count),
            *[inner == k for k in range(len(KINDS))],
            depth,
            total,
            total / max(total[0], 1),
            total / np.maximum(sums[5], 1),
            sums[1] / text,
            sums[2] / text,
            sums[3] / np.maximum(sums[5], 1),
            place / np.maximum(siblings, 1),
            siblings,
            total / np.maximum(longest[parent], 1),
        ]
    )
    return Tree(parent, total, features, texts)
