"""Main text extraction from web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to ancestor containers,
decaying at each level. A container's score is discounted by its link density. The top-scoring
container is kept, along with any siblings that score well or look like prose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fareloom.llm.page_outline import ARTICLE, FURNITURE, Block, Element, PageOutline

_CONTAINER_TAGS = frozenset(
    {"article", "body", "div", "form", "main", "page", "section", "td"}
)
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Divisors applied to a paragraph's score, for its own container and then each ancestor container.
_LEVEL_DIVISORS = (1, 2, 6, 9, 12)
# Blocks shorter than this get only a fraction of a paragraph's score.
_PARAGRAPH_LENGTH = 25
# Score bonus for a container marked as an article.
_ARTICLE_BONUS = 25
# A sibling container must reach both this fraction of the best one's score and the minimum score.
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each row's full `html` into `text`, replacing any existing column.

    Blocks appear in page order, separated by blank lines; character references are decoded and
    whitespace is collapsed. A page that is null, empty or has no article gives an empty string.
    Ties go to the first container, so the output is deterministic. No shuffle is required.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py() or "") for html in htmls), pa.string())

    return pages.withColumn("text", extract_text("html"))


def main_text(html: str) -> str:
    outline = PageOutline(html)
    blocks = _remove_boilerplate(outline.elements, outline.blocks)
    if not blocks:
        return ""
    tree = _ScoredTree(outline.elements, blocks)
    is_content = _subtree_mask(
        outline.elements, tree.with_siblings(tree.best_container())
    )
    return "\n\n".join(
        block.text
        for block in blocks
        if is_content[block.element] and tree.is_prose(block)
    )


class _ScoredTree:
    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.elements, self.blocks = elements, blocks
        self.block_counts = _subtree_sums(elements, blocks, lambda block: 1)
        self.lengths = _subtree_sums(elements, blocks, lambda block: len(block.text))
        self.link_lengths = _subtree_sums(
            elements, blocks, lambda block: block.link_length
        )
        self.points = _subtree_sums(elements, blocks, _score_block)
        # Each element's nearest container (itself or an ancestor). A one-block div is a paragraph.
        self.containers = [0]
        for index, element in enumerate(elements[1:], 1):
            is_eligible = self.block_counts[index] > 1 or element.role == ARTICLE
            is_container = element.tag in _CONTAINER_TAGS and is_eligible
            self.containers.append(
                index if is_container else self.containers[element.parent]
            )

    def best_container(self) -> int:
        """Return the top-scoring container, or its enclosing article element if it has one."""
        scores = {}
        for block in self.blocks:
            container = self.containers[block.element]
            block_score = _score_block(block)
            for divisor in _LEVEL_DIVISORS:
                bonus = _ARTICLE_BONUS * (self.elements[container].role == ARTICLE)
                scores[container] = scores.get(container, bonus) + block_score / divisor
                if container == 0:
                    break
                container = self.containers[self.elements[container].parent]
        best = max(
            sorted(scores), key=lambda index: scores[index] * self._prose_share(index)
        )
        ancestor = best
        while ancestor and self.elements[ancestor].tag != "article":
            ancestor = self.elements[ancestor].parent
        return ancestor or best

    def with_siblings(self, best: int) -> list[int]:
        """Return the container and its content siblings, or an article or main element alone."""
        if self.elements[best].tag in ("article", "main"):
            return [best]
        while best and self.lengths[self.elements[best].parent] == self.lengths[best]:
            best = self.elements[best].parent
        min_score = max(
            _MIN_SIBLING_SCORE,
            _SIBLING_SCORE_RATIO * self.points[best] * self._prose_share(best),
        )

        def is_content_sibling(index: int) -> bool:
            element = self.elements[index]
            if element.tag in _CONTAINER_TAGS and element.role != ARTICLE:
                return self.points[index] * self._prose_share(index) >= min_score
            return self._prose_share(index) > 1 - _MAX_LINK_DENSITY / 2

        parent = self.elements[best].parent
        siblings = (
            i
            for i, element in enumerate(self.elements)
            if i and element.parent == parent
        )
        return [best, *filter(is_content_sibling, siblings)]

    def is_prose(self, block: Block) -> bool:
        """Reject link-heavy blocks such as in-article menu items. Paragraphs get a higher limit."""
        tag = self.elements[block.element].tag
        max_link_density = 0.9 if tag == "p" else _MAX_LINK_DENSITY
        return tag in _HEADING_TAGS or block.link_length <= max_link_density * len(
            block.text
        )

    def _prose_share(self, index: int) -> float:
        return 1 - self.link_lengths[index] / max(1, self.lengths[index])


def _score_block(block: Block) -> float:
    num_commas = block.text.count(",") + block.text.count("，")
    score = 1 + num_commas + min(len(block.text) // 100, 3)
    return score * min(1.0, len(block.text) / _PARAGRAPH_LENGTH) ** 2


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop the blocks inside boilerplate elements such as menus, forms and ads.

    Page wrappers are exempt: they contain all the marked articles and most of the text.
    """
    lengths = _subtree_sums(elements, blocks, lambda block: len(block.text))
    article_markers = [
        Block(element.parent, "", 0) for element in elements if element.role == ARTICLE
    ]
    article_counts = _subtree_sums(elements, article_markers, lambda marker: 1)
    is_boilerplate = _subtree_mask(
        elements,
        (
            index
            for index, element in enumerate(elements)
            if element.role == FURNITURE
            and not (
                0 < article_counts[index] == article_counts[0]
                and 2 * lengths[index] > lengths[0]
            )
        ),
    )
    return [block for block in blocks if not is_boilerplate[block.element]]


def _subtree_sums(
    elements: list[Element], blocks: list[Block], metric: Callable[[Block], float]
) -> list[float]:
    """Sum `metric` over all blocks in each element's subtree."""
    totals = [0] * len(elements)
    for block in blocks:
        totals[block.element] += metric(block)
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _subtree_mask(elements: list[Element], roots: Iterable[int]) -> list[bool]:
    """Return a boolean mask selecting the given roots and their descendants."""
    mask = [False] * len(elements)
    for root in roots:
        mask[root] = True
    for index, element in enumerate(elements):
        mask[index] |= mask[element.parent]
    return mask
