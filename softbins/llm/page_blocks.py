"""Split an HTML page into leaf blocks: the runs of text between block-level tags.

The parser accepts any string and runs in linear time. It handles missing and unmatched end tags
much as a browser does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

ARTICLE, MAIN = CONTENT = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), raw text elements, and elements that render no prose.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "script style title textarea noscript iframe noframes".split()
_NON_PROSE_TAGS = frozenset(
    "button select datalist svg template object video audio canvas".split()
)
# Inside these, an inline element's class describes a text span (e.g. a source code comment), not a landmark.
_PHRASING_TAGS = HEADINGS | {"p", "pre", "code"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a tag, class, id or role that suggest each landmark type.
LANDMARK_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "aside": "aside sidebar side rail widget complementary related recommended trending teaser",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog disclaimer",
    "form": "form search newsletter subscribe signup login share sharing social",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar tags",
    "footer": "footer foot contentinfo copyright legal",
    "header": "header masthead banner",
    ARTICLE: "article post entry story",
    MAIN: "main content",
}
# Attributes scanned for hints, mapped to the source they are treated as: role, class or id.
_HINT_SOURCE_BY_ATTRIBUTE = {
    "role": "role",
    "class": "class",
    "itemprop": "class",
    "id": "id",
    "aria-label": "id",
}
_LANDMARK_BY_WORD = {
    word: landmark
    for landmark, words in LANDMARK_WORDS.items()
    for word in words.split()
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as "has-sidebar" or "category-social" describe the page, not the element.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|category|tag)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)", re.IGNORECASE
)


class LandmarkHint(NamedTuple):
    """A ``word`` that suggests a ``landmark``, found in an element's ``tag``, ``role``, ``class`` or ``id``.

    ``place`` is its position in the name: ``whole``, ``last`` ("post-comments") or ``early`` ("comments-open").
    """

    landmark: str
    word: str
    source: str
    place: str


@dataclass(slots=True, eq=False)
class BlockContainer:
    """A block-level element spanning the page's blocks from index ``first`` to ``stop`` (exclusive).

    An inline or custom element with hints is treated as a ``div`` for the blocks it fully contains.

    Attributes:
        tags: The tags of this element and all its ancestors.
        hinted_ancestor: The nearest ancestor that has ``hints``.
    """

    tag: str = ""
    hints: tuple[LandmarkHint, ...] = ()
    tags: frozenset[str] = frozenset()
    parent: BlockContainer | None = None
    hinted_ancestor: BlockContainer | None = None
    depth: int = 0
    first: int = 0
    stop: int = 0

    def hinted(self) -> Iterator[BlockContainer]:
        """Yield this container and its ancestors, innermost first, skipping any without hints."""
        container = self if self.hints else self.hinted_ancestor
        while container:
            yield container
            container = container.hinted_ancestor

    def child(
        self, tag: str, hints: tuple[LandmarkHint, ...], start_index: int
    ) -> BlockContainer:
        tags = self.tags if tag in self.tags else self.tags | {tag}
        return BlockContainer(
            tag,
            hints,
            tags,
            self,
            self if self.hints else self.hinted_ancestor,
            self.depth + 1,
            start_index,
        )


class Block(NamedTuple):
    """Decoded, whitespace-normalized text with its approximate link density and its container."""

    text: str
    link_share: float
    box: BlockContainer


class _OpenElement(NamedTuple):
    """An unclosed element with its nearest container (``box``) and block-level element, either of which may be itself."""

    tag: str
    box: BlockContainer
    block: BlockContainer
    is_link: bool = False
    is_mute: bool = False
    is_phrasing: bool = False


def leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order. One ``<br>`` becomes a space; two in a row end a block."""
    root = BlockContainer()
    blocks, stack, open_counts = [], [_OpenElement("", root, root)], Counter()
    # The container encloses all buffered text, and is None while the buffer is blank.
    text_buffer, container, n_link_chars, follows_break = [], None, 0, False

    def flush_block() -> None:
        nonlocal container, n_link_chars
        if container:
            text = " ".join("".join(text_buffer).split())
            blocks.append(Block(text, min(n_link_chars / len(text), 1), container))
        text_buffer.clear()
        container, n_link_chars = None, 0

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            if stack[-1].tag in _BLOCK_TAGS:
                flush_block()
            stack[-1].box.stop = len(blocks) + bool(container)
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text and not stack[-1].is_mute:
            text_buffer.append(_decode(text))
            n_link_chars += stack[-1].is_link * len(text_buffer[-1])
            follows_break &= text.isspace()
            if text_buffer[-1].strip():
                container = (
                    stack[-1].box
                    if container in (None, stack[-1].box)
                    else stack[-1].block
                )
        if tag == "br" and not follows_break:
            text_buffer.append(" ")
        elif tag == "br" or tag in _BLOCK_TAGS:
            flush_block()
        follows_break = tag == "br"
        if is_end_tag:
            # A misnested inline end tag must not close the block elements opened inside it.
            closes_container = (
                len(stack) > 2
                and stack[-2].tag == tag
                and stack[-2].box is not stack[-3].box
            )
            if (
                tag in _BLOCK_TAGS
                or closes_container
                or stack[-1].is_mute
                or stack[-1].tag not in _BLOCK_TAGS
            ):
                close_element(tag)
            continue
        while tag in _BLOCK_TAGS and (
            stack[-1].block.tag == "p"
            or stack[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            close_element(stack[-1].block.tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_PROSE_TAGS and attributes.endswith("/")
        ):
            stack.append(
                _open_element(stack[-1], tag, attributes, len(blocks) + bool(container))
            )
            open_counts[tag] += 1
    for unclosed in stack:
        unclosed.box.stop = len(blocks)
    return blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    pos, text = 0, ""
    while markup := _MARKUP.search(html, pos):
        text += html[pos : markup.start()]
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in _RAW_END_PATTERNS and not markup[1] and not markup[3].endswith("/"):
            pos = _RAW_END_PATTERNS[tag].search(html, pos).end()
        elif tag:
            yield text, bool(markup[1]), tag, markup[3]
            text = ""
    yield text + html[pos:], True, "html", ""


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub("&#[0-9]{100,};?", "�", text))


def _open_element(
    parent: _OpenElement, tag: str, attributes: str, start_index: int
) -> _OpenElement:
    hints, is_hidden = (
        _classify_element if len(attributes) < 256 else _classify_element.__wrapped__
    )(tag, attributes)
    container = parent.box
    block = parent.block
    is_phrasing = parent.is_phrasing or tag in _PHRASING_TAGS
    if tag in _BLOCK_TAGS:
        container = block = container.child(tag, hints, start_index)
    elif (
        hints
        and not is_phrasing
        and not attributes.endswith("/")
        and any(hint.source != "id" for hint in hints)
    ):
        # Id-only hints are excluded because they indicate an anchor, which is often left unclosed.
        container = container.child("div", hints, start_index)
    return _OpenElement(
        tag,
        container,
        block,
        parent.is_link or tag == "a",
        parent.is_mute or is_hidden,
        is_phrasing,
    )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str
) -> tuple[tuple[LandmarkHint, ...], bool]:
    """Return an element's landmark hints and whether it is hidden or renders no prose."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        tag in _NON_PROSE_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    if tag in ("html", "body"):
        return (), False
    # Custom element tags are author-defined, so treat them like class names.
    hints = set()
    hint_sources = [("class" if "-" in tag else "tag", tag)]
    hint_sources += [
        (source, values[attribute])
        for attribute, source in _HINT_SOURCE_BY_ATTRIBUTE.items()
        if attribute in values
    ]
    for source, names in hint_sources:
        for name in _STATE_CLASS.sub("", names).split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            for word in _LANDMARK_BY_WORD.keys() & words:
                position = (
                    "whole"
                    if len(words) == 1
                    else "last" if word == words[-1] else "early"
                )
                hints.add(LandmarkHint(_LANDMARK_BY_WORD[word], word, source, position))
    return tuple(sorted(hints)), is_hidden
