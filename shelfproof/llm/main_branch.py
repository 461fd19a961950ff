"""Extract a page's main content subtree using node scores from the site tree.

A node's information score is the size of its non-link text times its content importance. Scores are
aggregated bottom-up, then the search descends from the root while a single child clearly contains
the article. The selected subtree keeps its own text blocks, and low-importance branches are pruned.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from shelfproof.llm.page_tree import PARAGRAPH_TAGS, Node, PageTree

# Weights for subtrees marked up as boilerplate or as an article. Neither is decisive on its own.
BOILERPLATE_PRIOR = 0.25
ARTICLE_PRIOR = 3
# Share of the information score needed to descend into a child: one with a headline, any child,
# and one with siblings of the same kind, respectively.
TITLED_SHARE = 0.25
DOMINANT_SHARE = 0.5
DOMINANT_IN_ROW = 0.75
# How much variation in presentation compensates for repeated content.
PRESENTATION_WEIGHT = 0.1

# Keeps sizes comparable on a site of duplicate pages, where all content importance is zero.
_MIN_CONTENT = 0.01
_PERIPHERAL_TAGS = {"aside", "dialog", "footer", "nav"}
_HEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
# Elements that belong to body text rather than page layout.
_BODY_TEXT_TAGS = PARAGRAPH_TAGS | {"details", "dl", "figure", "ol", "table", "ul"}


class NodeScores(NamedTuple):
    """A node's ``content`` and ``presentation`` importance, and its mean non-link text length."""

    content: float
    presentation: float
    size: float


class MainBranch:
    """Main content extractor for one page. ``scores`` has None for nodes unique to this page."""

    def __init__(
        self,
        page: PageTree,
        scores: Sequence[NodeScores | None],
        threshold: float,
        trust_markup: bool,
    ):
        self._nodes = page.nodes
        self._blocks = page.blocks
        self._trust_markup = trust_markup
        n_nodes = len(page.nodes)
        self._chars = [0] * n_nodes
        self._unlinked = [0.0] * n_nodes
        for index, text, link_density in page.blocks:
            self._chars[index] += len(text)
            self._unlinked[index] += len(text) * (1 - link_density)
        self._rates = [
            score or NodeScores(1, 0, size)
            for score, size in zip(scores, self._unlinked)
        ]
        self._is_rated = [score is not None for score in scores]
        self._own = [
            max(score.content, _MIN_CONTENT) * math.sqrt(size * score.size)
            for score, size in zip(self._rates, self._unlinked)
        ]
        self._priors = _priors(page) if trust_markup else [1] * n_nodes
        self._children = [[] for _ in range(n_nodes)]
        for index, node in enumerate(page.nodes[1:], 1):
            self._children[node.parent].append(index)
        self._bar = threshold * self._rates[self._heaviest(0)].content
        self._pass_up()

    def text(self) -> str:
        """Return the main content, one text block per line."""
        content_root = 0
        while (child := self._holder(content_root)) is not None:
            content_root = child
        content_nodes = self._pruned(content_root)
        return "\n".join(
            text for index, text, _ in self._blocks if index in content_nodes
        )

    def _heaviest(self, root: int) -> int:
        """Return the subtree node whose direct text scores highest, breaking ties by page order."""
        weights, stack = {}, [(root, 1)]
        while stack:
            index, prior = stack.pop()
            weights[index] = prior * self._own[index]
            stack += [
                (child, prior * self._priors[child]) for child in self._children[index]
            ]
        return max(sorted(weights), key=weights.get)

    def _pass_up(self) -> None:
        """Aggregate each subtree's non-headline score and headline likelihood, bottom-up."""
        self._body, self._titled = list(self._own), [0.0] * len(self._nodes)
        self._varied = [
            chars * score.content for chars, score in zip(self._chars, self._rates)
        ]
        for index in reversed(range(1, len(self._nodes))):
            node = self._nodes[index]
            # A headline known to vary across pages overrides the enclosing markup's prior.
            if (
                self._titled[index] == 1
                and self._is_rated[index]
                and node.tag not in _PERIPHERAL_TAGS
            ):
                self._priors[index] = 1
            prior = self._priors[index]
            if node.tag == "h1":
                self._body[index], self._titled[index] = 0, self._has_own_text(index)
            self._body[index] *= (
                ARTICLE_PRIOR * prior if self._is_article(index) else prior
            )
            self._body[node.parent] += self._lent(index)
            self._titled[node.parent] = max(
                self._titled[node.parent], prior * self._titled[index]
            )
            for totals in (self._chars, self._unlinked, self._varied):
                totals[node.parent] += totals[index]

    def _alike(self, index: int) -> int:
        node = self._nodes[index]
        return self._nodes[node.parent].children[node.kind]

    def _lent(self, index: int) -> float:
        """Return the score passed to the parent, discounting repeated containers like comments."""
        return self._body[index] / math.sqrt(
            self._alike(index) if self._is_box(index) else 1
        )

    def _is_box(self, index: int) -> bool:
        node = self._nodes[index]
        return node.tag in ("article", "div", "li") and node.kind not in ("div", "li")

    def _is_article(self, index: int) -> bool:
        is_sole_article = (
            self._nodes[index].tag == "article" and self._alike(index) == 1
        )
        return self._trust_markup and is_sole_article

    def _has_own_text(self, index: int) -> bool:
        return self._own[index] > 0 and self._rates[index].content >= self._bar

    def _holder(self, index: int) -> int | None:
        """Return the child that contains the whole article, or None if there is no such child."""
        children = self._children[index]
        tags = {child: self._nodes[child].tag for child in children}
        total = self._own[index] + sum(map(self._lent, children))
        if self._is_article(index) or any(
            tags[c] == "h1" and self._titled[c] for c in children
        ):
            return None
        headline_children = [
            child
            for child in children
            if self._titled[child] and tags[child] != "header"
            if self._lent(child) > TITLED_SHARE * total
        ]
        if len(headline_children) == 1:
            return (
                None
                if self._is_continued(headline_children[0])
                else headline_children[0]
            )
        paragraphs = [
            index,
            *(child for child in children if tags[child] in PARAGRAPH_TAGS),
        ]
        if not children or any(map(self._has_own_text, paragraphs)):
            return None
        best_child = max(children, key=self._lent)
        if any(
            self._titled[c] * self._priors[c] == 1 for c in children if c != best_child
        ):
            return None
        if self._is_continued(best_child):
            return None
        min_share = DOMINANT_IN_ROW if self._alike(best_child) > 1 else DOMINANT_SHARE
        return best_child if self._lent(best_child) > min_share * total else None

    def _is_continued(self, index: int) -> bool:
        """Return whether important text continues in a sibling section or same-kind container."""
        node = self._nodes[index]

        def is_similar(other: Node) -> bool:
            if node.tag == "section":
                return other.tag == "section"
            return node.tag == "div" and self._is_box(index) and other.kind == node.kind

        siblings = (
            n
            for n in self._children[node.parent]
            if n != index and is_similar(self._nodes[n])
        )
        return any(
            self._is_important(sibling, with_links=False) for sibling in siblings
        )

    def _is_important(self, index: int, with_links: bool) -> bool:
        importance = max(self._importance(index, with_links), _MIN_CONTENT)
        return self._priors[index] * importance >= max(self._bar, _MIN_CONTENT)

    def _importance(self, index: int, with_links: bool) -> float:
        """Return a subtree's composite importance: content plus a weighted presentation term."""
        chars = max(self._chars[index], 1)
        content = (
            self._varied[index]
            / chars
            * (1 if with_links else self._unlinked[index] / chars)
        )
        return content + PRESENTATION_WEIGHT * self._rates[index].presentation * (
            1 - content
        )

    def _is_in_text(self, index: int) -> bool:
        """Return whether an element is body text or only wraps a table or figure."""
        child_tags = [self._nodes[child].tag for child in self._children[index]]
        return self._nodes[index].tag in _BODY_TEXT_TAGS or child_tags in (
            ["table"],
            ["figure"],
        )

    def _pruned(self, root: int) -> set[int]:
        """Return the subtree nodes left after pruning, always keeping the path to the best node."""
        best_node = index = self._heaviest(root)
        path = {index}
        while index != root:
            path.add(index := self._nodes[index].parent)
        children = self._children[root]
        headlines = [c for c in children if self._titled[c] * self._priors[c] == 1]
        start = min(
            headlines, default=root if best_node == root else min(path - {root})
        )
        content_nodes = {root}
        stack = [(child, False) for child in children]
        while stack:
            index, in_body_text = stack.pop()
            node = self._nodes[index]
            has_content_parent = (
                node.parent in path or self._nodes[node.parent].tag == "section"
            )
            in_main_flow = root > 0 and index >= start and has_content_parent
            in_body_text |= (
                in_main_flow and index not in path and self._is_in_text(index)
            )
            in_section = in_main_flow and node.tag == "section"
            if in_body_text or self._titled[index] == 1:
                should_keep = self._priors[index] == 1
            else:
                should_keep = self._is_important(
                    index, in_section or self._is_article(root)
                )
            if should_keep or index in path:
                content_nodes.add(index)
                stack += [(child, in_body_text) for child in self._children[index]]
        return content_nodes


def _priors(page: PageTree) -> list[float]:
    """Return each node's prior weight, penalising nodes marked up as boilerplate.

    Headings, and sections between other content sections, are exempt because their class names and
    ids describe their topic rather than their role.
    """
    sections = [
        (node.parent, n) for n, node in enumerate(page.nodes) if node.tag == "section"
    ]
    sections = [(parent, n) for parent, n in sections if not page.nodes[n].is_furniture]
    first = dict(reversed(sections))
    last = dict(sections)

    def is_boilerplate(index: int, node: Node) -> bool:
        if node.tag == "section" and first.get(node.parent, 0) < index < last.get(
            node.parent, 0
        ):
            return False
        return node.is_furniture and node.tag not in _HEADING_TAGS

    return [
        BOILERPLATE_PRIOR if is_boilerplate(*entry) else 1
        for entry in enumerate(page.nodes)
    ]
