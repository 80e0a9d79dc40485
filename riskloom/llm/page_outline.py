"""Parse an HTML page into layout branches and the text blocks they contain."""

from __future__ import annotations

import functools
import re
import string
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that only split their parent's text into blocks, unless they have their own class or id.
PARAGRAPHS = HEADINGS | set(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
LISTS_AND_TABLES = frozenset("dl figure ol table tbody td tfoot th thead tr ul".split())

_CONTAINERS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
_BLOCKS = PARAGRAPHS | LISTS_AND_TABLES | _CONTAINERS
_EMPTY_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript select script style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADINGS, HEADINGS
)
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Tags, ARIA roles and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*|[0-9]{4,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMBERED_SIBLINGS = 6


@dataclass
class Branch:
    """A layout element. Branches are listed in pre-order, starting with the body.

    ``furniture`` flags boilerplate, ``node`` identifies the element's position in the site style tree, and ``style``
    is a hash of its sequence of children.
    """

    parent: int
    tag: str
    name: str = ""
    furniture: bool = False
    node: int = 0
    style: int = 0


@dataclass
class TextBlock:
    """A run of text between block boundaries, with its branch index and enclosing ``tag``."""

    branch: int
    tag: str
    text: str
    link_chars: int


def outline_page(site: str, html: str) -> tuple[list[Branch], list[TextBlock]]:
    """Parse a page into branches and text blocks, tolerating malformed markup."""
    parser = _OutlineParser()
    # Browsers treat marked sections as comments, while the standard parser can fail on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    _unflag_article_wrappers(parser.branches, parser.blocks)
    _assign_style_tree_nodes(site, parser.branches)
    return parser.branches, parser.blocks


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.branches = [Branch(-1, "body")]
        self.blocks = []
        # Stack of open elements: (tag, index of the branch that receives its text, whether that text is hidden).
        self._open = [("body", 0, False)]
        self._open_tags = Counter()
        self._pending = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in _EMPTY_TAGS:
            if tag in ("br", "hr"):
                self._pending.append(" ")
            return
        attributes = {key: value or "" for key, value in attrs}
        name, is_boilerplate = _parse_element_name(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        is_boilerplate = (
            is_boilerplate
            or tag in _BOILERPLATE_TAGS
            or tag == "form"
            or attributes.get("role") in _BOILERPLATE_ROLES
        )
        if (
            "header" in (tag, name)
            and not self._open_tags["article"]
            and not self._open_tags["main"]
        ):
            is_boilerplate = True
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in _BLOCKS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        elif not (is_boilerplate or is_hidden or self._open_tags[tag]):
            return
        _, branch_idx, is_parent_hidden = self._open[-1]
        # Ignore inline boilerplate markers inside <pre>: syntax highlighters also use the "comment" class.
        if tag in _BLOCKS or (is_boilerplate and not self._open_tags["pre"]):
            self.end_block()
            if name or is_boilerplate or tag not in PARAGRAPHS or branch_idx == 0:
                self.branches.append(
                    Branch(
                        branch_idx,
                        "main" if attributes.get("role") == "main" else tag,
                        name,
                        is_boilerplate,
                    )
                )
                branch_idx = len(self.branches) - 1
        self._open.append((tag, branch_idx, is_parent_hidden or is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if tag in HEADINGS and self._open[-1][0] in HEADINGS:
            tag = self._open[-1][0]
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._pending.append(" ")

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._pending.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def end_block(self):
        if text := " ".join("".join(self._pending).split()):
            tag, branch_idx, _ = self._open[-1]
            self.blocks.append(
                TextBlock(branch_idx, tag, text, min(self._link_chars, len(text)))
            )
        self._pending, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, branch_idx, _ = self._open[-1]
        if tag in _BLOCKS or branch_idx != self._open[-2][1]:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag


@functools.lru_cache(4096)
def _parse_element_name(classes_and_id: str) -> tuple[str, bool]:
    """Return an element's name, stripped of page-specific numbers and state classes, and a boilerplate flag."""
    words = [
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", classes_and_id))
        if not word.isdigit()
    ]
    return " ".join(words), any(
        word.rstrip(string.digits) in _BOILERPLATE_WORDS for word in words
    )


def _unflag_article_wrappers(branches: list[Branch], blocks: list[TextBlock]) -> None:
    """Clear the boilerplate flag on elements that wrap the article.

    This applies even if the wrapper is a form, has a boilerplate class or id, or was never closed.
    """
    char_counts = [0] * len(branches)
    has_h1 = [False] * len(branches)
    has_main_markup = [False] * len(branches)
    for block in blocks:
        char_counts[block.branch] += len(block.text)
        has_h1[block.branch] |= block.tag == "h1"
    total_chars = sum(char_counts)
    for idx in range(len(branches) - 1, 0, -1):
        branch = branches[idx]
        has_main_markup[idx] |= branch.tag == "main" or (
            branch.tag == "article" and has_h1[idx]
        )
        is_wrapper_candidate = has_main_markup[idx] or (
            has_h1[idx] and branch.tag not in (*_BOILERPLATE_TAGS, "header")
        )
        if branch.tag == "main" or (
            is_wrapper_candidate and 2 * char_counts[idx] > total_chars
        ):
            branch.furniture = False
        char_counts[branch.parent] += char_counts[idx]
        has_h1[branch.parent] |= has_h1[idx]
        has_main_markup[branch.parent] |= has_main_markup[idx]


def _assign_style_tree_nodes(site: str, branches: list[Branch]) -> None:
    """Assign each branch its style tree node id and style hash.

    Branches on different pages share a node if they have the same parent node, label (tag and name), and position
    among siblings with that label.
    """
    children_by_parent = [[] for _ in branches]
    for branch in branches[1:]:
        children_by_parent[branch.parent].append(branch)
    branches[0].node = _hash(site)
    for parent, children in zip(branches, children_by_parent):
        labels = [f"{child.tag} {child.name}" for child in children]
        parent.style = _hash(",".join(label for label, _ in groupby(labels)))
        last_by_label = dict(zip(labels, children))
        label_counts = {}
        for label, child in zip(labels, children):
            label_counts[label] = position = label_counts.get(label, 0) + 1
            position = (
                0
                if position > 1 and child is last_by_label[label]
                else min(position, _NUMBERED_SIBLINGS)
            )
            child.node = _hash(f"{parent.node} {label} {position}")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
