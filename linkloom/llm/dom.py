"""A lenient HTML parser that extracts a page's leaf text blocks and their ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by how they are parsed and rendered. Any unlisted tag starts a new block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_CONTAINER_TAGS = {
    "",
    *"article aside center div footer form header main nav section td".split(),
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_STRUCTURAL_TAGS = (
    "blockquote caption dd details dl dt figcaption figure li ol p pre table th tr ul"
)
KNOWN_TAGS = (
    _INLINE_TAGS | _CONTAINER_TAGS | HEADING_TAGS | set(_STRUCTURAL_TAGS.split())
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tag names and keywords in class, id and role attributes that indicate a page region's purpose.
CUES = {
    "comment": "comment comments commentlist disqus discussion replies reply responses feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsense adslot adsbygoogle"
    " banner promo promoted promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination"
    " skip toolbar topnav",
    "sidebar": "aside sidebar side complementary popular rail recommended related share sharing"
    " social tags teaser trending widget widgets",
    "footer": "footer foot bottom colophon contentinfo copyright legal",
    "header": "header masthead logo top topbar",
    "content": "article main body content entry post prose story text",
}

_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    names: tuple[str, ...] = ()
    cue: str | None = None
    hidden: bool = False
    linked: bool = False
    depth: int = 0
    block: Element | None = None


@dataclass(eq=False, slots=True)
class Block:
    """Text between block boundaries, with the outermost element directly containing part of it."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed HTML page. ``elements`` lists parents before their children."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse(source: str) -> Page:
    """Parse any text as HTML in linear time. Infer missing end tags and ignore unmatched ones."""
    builder, pos = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(source, pos):
        builder.add_text(source[pos : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, pos = tag.lower(), markup.end()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(source, pos)
                .start()
            )
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(html.unescape(source[pos:end]).split())
            pos = end
        elif tag and tag not in _RAW_TEXT_TAGS:
            builder.open(tag, attributes)
    builder.add_text(source[pos:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._current = Element("", None)
        self._current.block = self._current
        self.page = Page(elements=[self._current])
        self._open = Counter()
        self._parts: list[tuple[str, Element]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag == "a" and self._current.tag == "a":
            self._pop()
        in_ignored_tag = self._current.hidden and any(
            self._open[name] for name in _IGNORED_TAGS
        )
        is_block = not (tag in _INLINE_TAGS or tag in _IGNORED_TAGS or in_ignored_tag)
        if is_block:
            self.end_block()
            while (
                outer := self._current.block.tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(outer, ()):
                self.close(outer)
        if attributes.endswith("/") and (tag in _IGNORED_TAGS or in_ignored_tag):
            return
        parent = self._current
        names, hidden = _read_attributes(attributes) if attributes else ((), False)
        cues = {_CUE_BY_WORD.get(word) for word in (tag, *names)}
        element = Element(
            tag,
            parent,
            names,
            (
                next((cue for cue in CUES if cue in cues), None)
                if cues != {None}
                else None
            ),
            parent.hidden or hidden or tag in _IGNORED_TAGS,
            parent.linked or tag == "a",
            parent.depth + 1,
        )
        element.block = element if is_block else parent.block
        self.page.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline element's end tag cannot end a block."""
        while self._open[tag] and not (
            tag in _INLINE_TAGS and self._current.block is self._current
        ):
            if self._pop() == tag:
                return

    def add_text(self, raw: str) -> None:
        if raw and not self._current.hidden:
            self._parts.append((_unescape(raw), self._current))

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            text_elements = (element for part, element in parts if not part.isspace())
            link_chars = sum(
                len(part.strip()) for part, element in parts if element.linked
            )
            outermost = min(text_elements, key=lambda element: element.depth)
            self.page.blocks.append(
                Block(text, outermost, min(link_chars / len(text), 1))
            )

    def finish(self) -> Page:
        """Return the page, wrapping bare text in ``<p>`` if its container has other blocks."""
        self.end_block()
        block_counts = Counter(block.element.block for block in self.page.blocks)
        block_counts.update(
            [element.parent.block for element in block_counts if element.parent]
        )
        for block in self.page.blocks:
            container = block.element
            if container.block.tag in _CONTAINER_TAGS and (
                block_counts[container.block] > 1 or not container.parent
            ):
                block.element = Element("p", container, depth=container.depth + 1)
                block.element.block = block.element
                self.page.elements.append(block.element)
        return self.page

    def _pop(self) -> str:
        element = self._current
        if element.block is element:
            self.end_block()
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag


def _unescape(raw: str) -> str:
    # Truncate numeric character references first to stay within Python's int parsing digit limit.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw) if "&#" in raw else raw
    )


def _read_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)),
        hidden,
    )
