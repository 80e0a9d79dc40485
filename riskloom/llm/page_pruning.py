"""Map a page onto its site style tree and prune low-importance branches."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from riskloom.llm.page_outline import (
    HEADINGS,
    LISTS_AND_TABLES,
    PARAGRAPHS,
    TextBlock,
    Branch,
)

ATTENUATION = 0.9
FURNITURE_PRIOR = 0.05
OUTSIDE_PRIOR = 0.1
RECORD_DISCOUNT = 0.3
HEADLINE_BONUS = 3


class NodeImportance(NamedTuple):
    """Site-level statistics for a node: style count, style entropy, text entropy and mean text length."""

    styles: int
    presentation: float
    content: float
    usual_chars: float


def extract_article_text(
    branches: list[Branch],
    blocks: list[TextBlock],
    tree: Mapping[int, NodeImportance],
    noise_ratio: float,
) -> str:
    """Return the article's text blocks joined by spaces.

    The content root is the branch with the most important text. A branch is noise if its importance is below
    ``noise_ratio`` times the root's. The threshold is relative so that articles are retained even on a site of
    duplicate pages. After pruning, the article runs from the headline to the end of the content root, or of an
    enclosing ``article`` or ``main`` element.
    """
    char_counts = [0] * len(branches)
    link_chars = [0] * len(branches)
    for block in blocks:
        char_counts[block.branch] += len(block.text)
        link_chars[block.branch] += block.link_chars * (block.tag not in HEADINGS)
    priors = _compute_markup_priors(branches, blocks)
    entropies = _compute_content_entropies(branches, tree)
    content_scores = [
        p * e * (1 - links / (n + 1))
        for p, e, links, n in zip(priors, entropies, link_chars, char_counts)
    ]
    root_and_score = _find_content_root(branches, blocks, content_scores, priors, tree)
    if root_and_score is None:
        return ""
    content_root = root_and_score[0]
    threshold = noise_ratio * root_and_score[1]

    composite_scores = _compute_composite_importance(
        branches, char_counts, content_scores, priors, tree
    )
    root_path = set(_iter_ancestors(branches, content_root))
    keep_mask = []
    for idx, branch in enumerate(branches):
        is_cell = (
            branch.tag in ("td", "th", "tr")
            and not branch.furniture
            and branch.parent not in root_path
        )
        keep_mask.append(
            idx in root_path
            or (
                keep_mask[branch.parent]
                and (is_cell or composite_scores[idx] >= threshold)
            )
        )
    noisy_ancestors = {
        idx for idx in root_path - {content_root} if content_scores[idx] < threshold
    }
    retained_blocks = [
        b
        for b in blocks
        if keep_mask[b.branch]
        and (b.tag in HEADINGS or b.branch not in noisy_ancestors)
    ]
    return " ".join(
        block.text
        for block in _select_article_blocks(branches, retained_blocks, content_root)
    )


def _iter_ancestors(branches: list[Branch], idx: int) -> Iterator[int]:
    while idx >= 0:
        yield idx
        idx = branches[idx].parent


def _subtree_range(branches: list[Branch], root: int) -> range:
    return range(
        root,
        next(
            (i for i in range(root + 1, len(branches)) if branches[i].parent < root),
            len(branches),
        ),
    )


def _compute_markup_priors(
    branches: list[Branch], blocks: list[TextBlock]
) -> list[float]:
    """Compute branch priors from markup, since entropy cannot distinguish comments or rotating ads from an article."""
    priors = [1.0]
    for branch in branches[1:]:
        priors.append(FURNITURE_PRIOR if branch.furniture else priors[branch.parent])
    title_branches = dict.fromkeys(
        block.branch
        for block in blocks
        if block.tag == "h1" and priors[block.branch] == 1
    )
    article_roots = (
        i
        for title in title_branches
        for i in _iter_ancestors(branches, title)
        if branches[i].tag in ("article", "main")
    )
    article_subtree = _subtree_range(branches, next(article_roots, 0))
    return [
        prior if idx in article_subtree else min(prior, OUTSIDE_PRIOR)
        for idx, prior in enumerate(priors)
    ]


def _compute_content_entropies(
    branches: list[Branch], tree: Mapping[int, NodeImportance]
) -> list[float]:
    """Return the content entropy of each branch.

    Headings and unnamed lists and tables inherit their parent's entropy if it is higher, since they can repeat across
    pages (e.g. "References") and still belong to the surrounding text.
    """
    entropies = []
    for branch in branches:
        inherits_entropy = branch.parent > 0 and (
            branch.tag in HEADINGS
            or (branch.tag in LISTS_AND_TABLES and not branch.name)
        )
        entropies.append(
            max(
                tree[branch.node].content,
                entropies[branch.parent] if inherits_entropy else 0,
            )
        )
    return entropies


def _find_content_root(
    branches: list[Branch],
    blocks: list[TextBlock],
    content_scores: list[float],
    priors: list[float],
    tree: Mapping[int, NodeImportance],
) -> tuple[int, float] | None:
    """Return the index of the branch with the highest-weighted paragraphs and their mean importance, if any.

    Weight is importance times text length, both on this page and across the site, so a short article is still found
    in its usual position. Structurally identical siblings are treated as repeated records, such as comments or
    sections. They are discounted and, if selected, resolve to their parent.
    """
    signatures = [
        (branch.parent, branch.tag, branch.name, branch.style) for branch in branches
    ]
    signature_counts = Counter(signatures)
    containers = []
    for idx, branch in enumerate(branches):
        containers.append(
            containers[branch.parent]
            if branch.tag in (*PARAGRAPHS, "dl", "ol", "ul")
            else idx
        )
    weights = Counter()
    lengths = Counter()
    tags = defaultdict(list)
    seen_branches = set()
    for block in blocks:
        if priors[block.branch] > FURNITURE_PRIOR:
            char_count = len(block.text) + (
                0
                if block.branch in seen_branches
                else tree[branches[block.branch].node].usual_chars
            )
            seen_branches.add(block.branch)
            weights[containers[block.branch]] += (
                content_scores[block.branch] * char_count
            )
            lengths[containers[block.branch]] += char_count
            tags[containers[block.branch]].append(block.tag)
    if not lengths:
        return None
    records = {
        i
        for i in weights
        if signature_counts[signatures[i]] > 1
        and (branches[i].name or branches[i].tag == "section")
    }

    def score_candidate(idx: int) -> tuple[float, float]:
        bonus = HEADLINE_BONUS if "h1" in tags[idx][:-1] else 1
        discount = RECORD_DISCOUNT if idx in records else 1
        # Square the importance so that long template text does not outweigh a short article.
        return priors[idx], weights[idx] ** 2 / lengths[idx] * bonus * discount

    best = max(weights, key=score_candidate)
    is_paragraph = signature_counts[signatures[best]] > 1 and len(tags[best]) == 1
    return branches[best].parent if best in records or is_paragraph else best, weights[
        best
    ] / lengths[best]


def _compute_composite_importance(
    branches: list[Branch],
    char_counts: list[int],
    content_scores: list[float],
    priors: list[float],
    tree: Mapping[int, NodeImportance],
) -> list[float]:
    """Combine presentation and content importance bottom-up.

    The more styles a node has, the more weight its style entropy gets relative to the text in its subtree.
    """
    lengths = list(char_counts)
    weights = [n * importance for n, importance in zip(char_counts, content_scores)]
    composite_scores = [0.0] * len(branches)
    for idx in range(len(branches) - 1, 0, -1):
        branch = branches[idx]
        node = tree[branch.node]
        content_weight = (
            ATTENUATION ** node.styles if lengths[idx] > char_counts[idx] else 1
        )
        mean_score = weights[idx] / max(lengths[idx], 1)
        composite_scores[idx] = (1 - content_weight) * priors[
            idx
        ] * node.presentation + content_weight * mean_score
        lengths[branch.parent] += lengths[idx]
        weights[branch.parent] += lengths[idx] * max(composite_scores[idx], mean_score)
    return composite_scores


def _select_article_blocks(
    branches: list[Branch], blocks: list[TextBlock], content_root: int
) -> list[TextBlock]:
    """Return the blocks under the content root, or under its enclosing ``article`` or ``main`` element.

    If the headline precedes that subtree, the selection starts at the headline.
    """
    article_root = next(
        (
            idx
            for idx in _iter_ancestors(branches, content_root)
            if branches[idx].tag in ("article", "main")
        ),
        content_root,
    )
    subtree = _subtree_range(branches, article_root)
    block_positions = [
        pos for pos, block in enumerate(blocks) if block.branch in subtree
    ]
    if not block_positions:
        return []
    start = block_positions[0]
    end = block_positions[-1] + 1
    title_positions = [pos for pos in range(end) if blocks[pos].tag == "h1"]
    if (
        not title_positions
        and start
        and blocks[start - 1].tag in HEADINGS
        and blocks[start].tag not in HEADINGS
    ):
        title_positions = [start - 1]
    return blocks[min([start, *title_positions[-1:]]) : end]
