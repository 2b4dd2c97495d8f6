"""Block features for separating main content from boilerplate: DOM ancestors, text and position."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from linkloom.llm.dom import HEADING_TAGS, KNOWN_TAGS, Block, Element, Page

NUM_RELATIONS = 4

_MAX_DISTANCE = 4
_LEAD_CHARS = 80
_SUSPECT_WEIGHT = 0.01


@dataclass(frozen=True, slots=True)
class Region:
    """Context inherited from an element's ancestors; ``clean`` if no cue indicates boilerplate.

    ``content`` is the innermost ancestor marked as a content container.
    """

    features: frozenset[str] = frozenset()
    nearest: str | None = None
    clean: bool = True
    in_article: bool = False
    content: Element | None = None


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and its relation (< ``NUM_RELATIONS``) to the previous block."""
    if not page.blocks:
        return [], []
    landmarks, features = _Landmarks(page), []
    side = "before" if landmarks.headline else "none"
    for block in page.blocks:
        side = (
            "at" if block is landmarks.headline else "after" if side == "at" else side
        )
        features.append([*_local_features(block), *landmarks.features(block, side)])
    return features, [
        _classify_relation(*pair)
        for pair in zip(page.blocks[:1] + page.blocks, page.blocks)
    ]


def compute_regions(page: Page) -> dict[Element | None, Region]:
    """Map elements to regions, discounting cues on headline wrappers, whose names are arbitrary."""
    headline = _find_headline(page)
    wrappers = _get_ancestors(headline and headline.element)
    regions = {None: Region()}
    for element in page.elements:
        parent_region = regions[element.parent]
        cue = element.cue
        if element.block is not element and cue is None:
            regions[element] = parent_region
            continue
        is_boilerplate = cue not in (None, "content") and element not in wrappers
        features = {f"cue={cue},{element in wrappers}"} if cue else set()
        features.add(f"in={element.tag if element.tag in KNOWN_TAGS else 'other'}")
        regions[element] = Region(
            parent_region.features | features,
            (
                cue
                if is_boilerplate or cue == "content" and parent_region.clean
                else parent_region.nearest
            ),
            parent_region.clean and not is_boilerplate,
            parent_region.in_article or element.tag == "article",
            (
                element
                if cue == "content" or element.tag == "article"
                else parent_region.content
            ),
        )
    return regions


class _Landmarks:
    """A page's headline, core container (the one with the most non-link text) and text styles."""

    def __init__(self, page: Page) -> None:
        self.headline = _find_headline(page)
        self._regions = compute_regions(page)
        self._prose = Counter()
        self._styles = Counter()
        self._siblings = Counter()
        for block in page.blocks:
            weight = 1 if self._regions[block.element].clean else _SUSPECT_WEIGHT
            self._prose[_get_container(block)] += weight * _non_link_chars(block)
            self._styles[_style_signature(block)] += weight * _non_link_chars(block)
            self._siblings[_get_container(block)] += 1
        [(core, self._most_prose)] = self._prose.most_common(1)
        self._most_in_style = max(self._styles.values())
        headline_element = self.headline and self.headline.element.block
        self._from_headline = _tree_distances(page, headline_element)
        self._from_core = _tree_distances(page, core)
        articles = (
            e for e in page.elements if e.tag == "article" and self._regions[e].clean
        )
        self._marked = self._regions[headline_element].content or next(
            articles, self._regions[core].content
        )
        self._from_marked = _tree_distances(page, self._marked)
        self._from_story = _tree_distances(
            page, self._story(page) if headline_element else core
        )

    def features(self, block: Block, side: str) -> list[str]:
        element = block.element.block
        region = self._regions[block.element]
        text_bucket = _quantize_ratio(
            self._prose[_get_container(block)], self._most_prose
        )
        style_bucket = _quantize_ratio(
            self._styles[_style_signature(block)], self._most_in_style
        )
        in_core = self._from_core[element][0] == 0
        in_story = self._from_story[element][0] == 0
        in_marked = self._marked and self._from_marked[element][0] == 0
        return [
            *region.features,
            f"nearest={region.nearest}",
            f"clean={region.clean},{region.in_article}",
            f"side={side}",
            f"side={side},{region.nearest}",
            f"headline={side},{self._from_headline[element]}",
            f"core={self._from_core[element]}",
            f"core={in_core},{element.tag}",
            f"core={in_core},{in_story},{side}",
            f"marked={in_marked},{region.clean}",
            f"bulk={text_bucket},{region.clean}",
            f"style={style_bucket},{in_story},{region.clean}",
            f"style={style_bucket},{element.tag}",
            f"siblings={min(self._siblings[_get_container(block)].bit_length(), 4)}",
        ]

    def _story(self, page: Page) -> Element:
        """Return the lowest common ancestor of the headline and the lead text that follows it."""
        common_ancestors = _get_ancestors(_get_container(self.headline))
        num_chars = 0
        for block in page.blocks[page.blocks.index(self.headline) + 1 :]:
            if self._regions[block.element].clean and _non_link_chars(block) >= 1:
                common_ancestors &= _get_ancestors(block.element)
                num_chars += _non_link_chars(block)
                if num_chars >= _LEAD_CHARS or block.element.block.tag == "p":
                    break
        return max(common_ancestors, key=lambda element: element.depth)


def _local_features(block: Block) -> list[str]:
    element = block.element.block
    container = _get_container(block)
    text = block.text
    return [
        "bias",
        *(f"name={name}" for name in (*element.names, *container.names)),
        f"tag={element.tag}",
        f"tag={element.tag},{container.tag}",
        f"links={round(3 * block.link_share)}",
        f"size={min(len(text).bit_length(), 9)}",
        f"ending={'sentence' if text[-1] in '.!?。' else text[-1].isalnum()}",
        f"copyright={'©' in text}",
    ]


def _find_headline(page: Page) -> Block | None:
    """Return the most likely headline. Nearby body text distinguishes it from a site masthead."""
    nearby_chars = Counter()
    for block in page.blocks:
        if block.element.block.tag not in HEADING_TAGS:
            nearby_chars[_get_container(block)] += _non_link_chars(block)
            nearby_chars[_get_container(block).parent] += _non_link_chars(block)

    def score_heading(block: Block) -> tuple[int, int]:
        container = _get_container(block)
        in_content = "content" in (
            container.cue,
            container.parent and container.parent.cue,
        )
        in_title = 3 * len(block.text) > len(page.title) and block.text in page.title
        is_h1 = block.element.block.tag == "h1"
        near_content = (
            in_content or container.cue != "header" and nearby_chars[container] > 0
        )
        score = (in_title + is_h1) * (1 + 2 * near_content) - (block.link_share > 0)
        return score, len(block.text)

    headings = (
        block for block in page.blocks if block.element.block.tag in HEADING_TAGS
    )
    return max(
        (block for block in headings if score_heading(block)[0] > 1),
        key=score_heading,
        default=None,
    )


def _non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _quantize_ratio(value: float, max_value: float) -> int:
    return int(4 * (value / (max_value or 1)) ** 0.5)


def _style_signature(block: Block) -> tuple:
    element = block.element.block
    container = _get_container(block)
    return element.tag, element.names, element.depth, container.tag, container.names


def _get_container(block: Block) -> Element:
    return (block.element.block.parent or block.element.block).block


def _get_ancestors(element: Element | None) -> set[Element]:
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _tree_distances(
    page: Page, origin: Element | None
) -> dict[Element | None, tuple[int, int]]:
    """Return the (up, down) DOM distance from ``origin`` to each element, capped per direction."""
    ancestors = _get_ancestors(origin)
    distances = {None: (_MAX_DISTANCE, _MAX_DISTANCE)}
    for element in page.elements:
        up, down = distances[element.parent]
        steps = (
            (origin.depth - element.depth, 0)
            if element in ancestors
            else (up, down + 1)
        )
        distances[element] = min(steps[0], _MAX_DISTANCE), min(steps[1], _MAX_DISTANCE)
    return distances


def _classify_relation(prev_block: Block, block: Block) -> int:
    """Return 0 for matching siblings, 1 for other siblings, 2 for parent-child containers, else 3."""
    prev_container = _get_container(prev_block)
    container = _get_container(block)
    if prev_container is container:
        a = prev_block.element.block
        b = block.element.block
        return int((a.tag, a.names) != (b.tag, b.names))
    return (
        2
        if prev_container.parent is container or container.parent is prev_container
        else 3
    )
