"""Extract features for each leaf block from its ancestors, its text and its position relative to the main content.

Classification is left to the model. A word such as `sidebar` can name a sidebar on one page and a full-page wrapper on
another, so each ancestor's tag and words are combined with information about what it contains.
"""

from bisect import bisect, bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from tillwise.llm.pages.blocks import Element, Page

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text elements, as opposed to layout containers.
TEXT_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
INFORMATIVE_ANCESTOR_TAGS = frozenset(
    "article main section blockquote figure li table".split()
)
SENTENCE_ENDS = tuple(".!?…:\"”'’)。")

TEXT_SHARE_THRESHOLDS = (0.15, 0.4, 0.75)
MAX_NAMED_ANCESTORS = 3

# Text weights for the initial main content estimate. In order: under an element explicitly marked as boilerplate,
# under one whose name only hints at boilerplate, and inside an article or main element.
CALLED, MENTIONING, MARKED = 0.01, 0.3, 3


class AncestorFeatures(NamedTuple):
    """Features accumulated over an element and its ancestors.

    cues: features of the elements that have a role.
    names: the depth and the word features of the nearest elements that have a class or id.
    weight: the weight of the element's text in the initial main content estimate.
    """

    tags: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()
    names: tuple[tuple[int, tuple[str, ...]], ...] = ()
    depth: int = 0
    weight: float = 1.0


def _role_confidence(element: Element) -> float:
    if element.role in (None, "content"):
        return 1
    may_be_wrapper = len(element.words) > 1 or element.tag in (
        "form",
        "section",
        *HEADINGS,
    )
    return MENTIONING if may_be_wrapper else CALLED


def _word_features(words: tuple[str, ...], position: str) -> tuple[str, ...]:
    """Build class and id word features. A single-word name is a stronger signal than one word among several."""
    return tuple(
        f"word {word} {context}"
        for word in words
        for context in (position, f"alone {len(words) == 1}")
    )


class _PageStats:
    """Page-level statistics. `core` is the initial estimate of the main content container."""

    def __init__(self, page: Page):
        self.page = page
        self.around = {None: AncestorFeatures()}
        for element in page.elements:
            inherited = self.around[element.parent]
            tags = (
                inherited.tags | {element.tag}
                if element.tag in INFORMATIVE_ANCESTOR_TAGS
                else inherited.tags
            )
            self.around[element] = AncestorFeatures(
                tags,
                depth=inherited.depth + 1,
                weight=inherited.weight * _role_confidence(element),
            )

        non_link_chars = [len(block.text) - block.link_chars for block in page.blocks]
        weighted_chars = [
            chars * self._weight(block.element)
            for chars, block in zip(non_link_chars, page.blocks)
        ]
        self.prose_before = [0, *accumulate(non_link_chars)]
        weighted_prefix_sums = [0, *accumulate(weighted_chars)]
        self.headlines_before = [
            0,
            *accumulate(block.element.tag == "h1" for block in page.blocks),
        ]
        self.marked_before = [
            0,
            *accumulate(self._is_marked(block.element) for block in page.blocks),
        ]
        self.core = self._densest_box(weighted_chars)
        midpoint = (
            weighted_prefix_sums[self.core.first] + weighted_prefix_sums[self.core.end]
        ) / 2
        self.middle_block = bisect_left(weighted_prefix_sums, midpoint) - 1
        for element in page.elements:
            self._describe(element)

    def _is_marked(self, element: Element | None) -> bool:
        return not self.around[element].tags.isdisjoint(("article", "main"))

    def _weight(self, element: Element) -> float:
        return self.around[element].weight * (MARKED if self._is_marked(element) else 1)

    def _densest_box(self, weighted_chars: list[float]) -> Element:
        """Return the container with the most non-link text in it or its direct children. Headlines boost the score."""
        containers = {}
        for element in self.page.elements:
            is_text_element = element.parent and (
                element.tag in TEXT_TAGS or element.end - element.first == 1
            )
            containers[element] = (
                containers[element.parent] if is_text_element else element
            )
        scores = Counter({self.page.elements[0]: 0})
        with_headline = set()
        for block, chars in zip(self.page.blocks, weighted_chars):
            container = containers[block.element]
            scores[container] += chars
            scores[container.parent or container] += (
                chars * 0.6 * bool(container.parent)
            )
            if block.element.tag in ("h1", "h2") and not block.link_chars:
                with_headline.add(container)
        return max(
            scores,
            key=lambda container: scores[container]
            * (2 if container in with_headline else 1),
        )

    def _cues(self, element: Element, position: str) -> set[str]:
        def sum_over_element(prefix_sums: list[int]) -> int:
            return prefix_sums[element.end] - prefix_sums[element.first]

        share_bucket = bisect(
            TEXT_SHARE_THRESHOLDS,
            sum_over_element(self.prose_before) / max(self.prose_before[-1], 1),
        )
        relation = (
            "in"
            if self._is_marked(element.parent)
            else "around" if sum_over_element(self.marked_before) else "without"
        )
        context = f"{position}, {relation} an article, headline {sum_over_element(self.headlines_before) > 0}"
        tag = "heading" if element.tag in HEADINGS else element.tag
        role = element.role
        category = role if role in ("content", "hidden") else "furniture"
        return {
            f"{role} by {element.role_source}",
            f"{role} {position}",
            f"{role} {relation} an article",
            f"{category} {position}, several words {len(element.words) > 1}, blocks {min(element.end - element.first, 4)}",
            f"{category} {context}",
            f"{category} {context}, several words {len(element.words) > 1}",
            f"{category} {context}, share {share_bucket}",
            f"{category} by {element.role_source} of {tag}",
            f"{category} by {element.role_source} of {tag}, {context}",
        }

    def _describe(self, element: Element) -> None:
        inherited = self.around[element.parent]
        current = self.around[element]
        position = (
            "on the prose"
            if element.first <= self.middle_block < element.end
            else "off the prose"
        )
        cues = (
            inherited.cues | self._cues(element, position)
            if element.role
            else inherited.cues
        )
        names = inherited.names
        if element.words:
            names = ((current.depth, _word_features(element.words, position)), *names)[
                :MAX_NAMED_ANCESTORS
            ]
        self.around[element] = AncestorFeatures(
            current.tags, cues, names, current.depth, current.weight
        )


def block_features(page: Page) -> list[list[str]]:
    """Return the active feature names for each block."""
    stats = _PageStats(page)
    middle_element = (
        page.blocks[stats.middle_block].element if stats.middle_block >= 0 else None
    )
    content_articles = (
        elem
        for elem in page.elements
        if elem.tag == "article" and stats.around[elem].weight == 1
    )
    has_article = "article" in stats.around[middle_element].tags or any(
        content_articles
    )

    features = []
    for index, block in enumerate(page.blocks):
        text, tag, ancestors = (
            block.text,
            block.element.tag,
            stats.around[block.element],
        )
        link_density_bucket = -(-3 * block.link_chars // len(text))
        position = (
            "before"
            if index < stats.core.first
            else "inside" if index < stats.core.end else "after"
        )
        region = (
            "article"
            if "article" in ancestors.tags
            else "beside article" if has_article else "unmarked"
        )
        feature_names = {
            f"region {region}",
            f"region {region}, {position} the prose",
            f"region {region}, links {link_density_bucket}",
            f"tag {tag}",
            f"heading {tag in HEADINGS}, {position} the prose",
            f"links {link_density_bucket}",
            f"region {region}, {position} the prose, with cues {bool(ancestors.cues)}, in a text tag {tag in TEXT_TAGS}",
            f"length {min(len(text).bit_length(), 9)}",
            f"ends sentence {text.endswith(SENTENCE_ENDS)}",
            *(f"under {name}" for name in ancestors.tags),
            *ancestors.cues,
        }
        for depth, words in ancestors.names:
            feature_names.update(
                words,
                (f"{word}, close" for word in words if ancestors.depth - depth <= 1),
            )
        if "©" in text:
            feature_names.update(("copyright", f"copyright, {position} the prose"))
        if tag in HEADINGS and len(text) > 10 and text in page.title:
            feature_names.add("repeats title")
        features.append(list(feature_names))
    return features
