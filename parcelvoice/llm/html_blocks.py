"""Parse a web page into leaf blocks: the text segments between block-level tags, each with its containing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level elements, followed by elements whose content (raw text or nestable markup) is not rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title"
EMBEDDING_TAGS = frozenset("audio canvas datalist object svg template video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTROLS = frozenset("button label option select".split())
# Inline elements whose names are assigned to a block when they wrap all of its text.
WRAPPER_TAGS = frozenset("a ins small span".split())
# Inline elements that can hide text within a sentence, followed by formula source annotations, which are always hidden.
PHRASE_TAGS = WRAPPER_TAGS | {
    "abbr",
    "b",
    "em",
    "font",
    "i",
    "math",
    "strong",
    "sub",
    "sup",
    "time",
}
ANNOTATION_TAGS = frozenset("annotation annotation-xml".split())
# Inside these tags, a custom element such as <user-name> is treated as inline. Elsewhere it is a container.
SENTENCE_TAGS = HEADINGS | {"dd", "dt", "figcaption", "li", "p", "pre", "td", "th"}
NAMING_ATTRIBUTES = frozenset(
    "class data-component data-testid id itemprop role".split()
)
# Classes with one of these prefixes, such as "has-ads" or "tag-social", do not describe the element's role.
STATE_WORDS = frozenset("category has no tag with without".split())
# Classes that always hide an element, unlike "overflow-hidden" or "hidden-print".
HIDING_CLASSES = frozenset(
    "hidden is-hidden screen-reader-text sr-only visually-hidden".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# These patterns never backtrack, and unclosed constructs match to the end of the input, so parsing takes linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(RAW_TAGS.split())})(?=[\s>]){_ATTRIBUTES}(?<!/)>((?:[^<]++|<(?!/\1[\s>]))*+)[^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAY_HIDE = re.compile("|".join(["none", *sorted(HIDING_CLASSES)]), re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the words in its class, id, role, etc., plus "hidden" if it is hidden."""

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None


@dataclass
class Block:
    """A leaf text block. ``names`` comes from the inline element that wraps all of its text, if any."""

    text: str
    link_chars: int
    element: Element
    names: tuple[str, ...] = ()


class Page:
    """A parsed HTML page with its ``title``, block-level ``elements`` and leaf ``blocks`` in document order.

    Malformed HTML is tolerated. Character references are decoded, and whitespace within a block, including line breaks,
    is collapsed to a single space. Text in hidden inline elements is dropped.
    """

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("html")]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        # An unclosed link ends with its containing element.
        self._pieces = []
        self._link_chars = 0
        self._link_in = None
        # Track the inline element that starts the block: its tag and attributes, and that tag's nesting depth.
        self._has_text = False
        self._wrapper = None
        self._wrappers_open = 0
        # Track the tag whose content is being skipped, and its nesting depth.
        self._skipped, self._skipped_open = "", 0
        tokens = _MARKUP.split(html.removeprefix("\ufeff"))
        for text, raw_tag, raw_content, slash, tag, attributes in zip(
            *[iter(tokens)] * 6
        ):
            if text:
                self._add(text)
            if tag:
                self._tag(tag.lower(), bool(slash), attributes)
            elif (
                raw_tag
                and raw_tag.lower() == "title"
                and not (self.title or self._skipped_open)
            ):
                self.title = " ".join(_decode_entities(raw_content).split())
        self._add(tokens[-1])
        self._end_block()

    def _add(self, text: str) -> None:
        if self._skipped_open:
            return
        self._pieces.append(_decode_entities(text))
        if text and not text.isspace():
            self._has_text, self._wrapper = True, (
                self._wrapper if self._wrappers_open else None
            )
        if self._link_in:
            self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                names = _extract_names(self._wrapper[1]) if self._wrapper else ()
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._current, names)
                )
                if self._current.tag in HEADINGS:
                    _remove_anchor_names(self._current, text)
            self._pieces, self._link_chars = [], 0
        self._has_text, self._wrapper, self._wrappers_open = False, None, 0

    def _wrap(self, tag: str, is_closing: bool, attributes: str) -> None:
        if self._wrappers_open:
            self._wrappers_open += (tag == self._wrapper[0]) * (-1 if is_closing else 1)
        elif not is_closing and not self._has_text:
            self._wrapper, self._wrappers_open = (tag, attributes), 1

    def _is_custom_container(self, tag: str, attributes: str) -> bool:
        return "-" in tag and not (
            self._has_text
            or self._current.tag in SENTENCE_TAGS
            or attributes.endswith("/")
        )

    def _skips(self, tag: str, is_closing: bool, attributes: str) -> bool:
        """Update the skip state and return whether the tag belongs to non-rendered content.

        An unclosed inline element hides only the rest of its block.
        """
        is_opening = not is_closing and not attributes.endswith("/")
        if not self._skipped_open:
            if not (is_opening and _is_non_text_element(tag, attributes)):
                return False
            self._skipped = tag
        if tag in BLOCK_TAGS and self._skipped not in EMBEDDING_TAGS:
            self._skipped_open = 0
            return False
        self._skipped_open += (tag == self._skipped) * (is_opening - is_closing)
        return True

    def _tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if self._skips(tag, is_closing, attributes):
            return
        if tag in WRAPPER_TAGS:
            self._wrap(tag, is_closing, attributes)
        if tag == "a":
            self._link_in = (
                self._current
                if not is_closing and "href" in attributes.lower()
                else None
            )
        elif tag == "br":
            self._add(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in BLOCK_TAGS and not is_closing:
            self._start(tag, attributes)
        elif not is_closing and self._is_custom_container(tag, attributes):
            self._start(tag, f"class={tag} {attributes}")
        elif tag in HEADINGS and self._current.tag in HEADINGS:
            self._close(self._current.tag)
        elif is_closing and (self._open[tag] or tag == "p"):
            self._close(tag)

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            self._current.tag == "p" and tag not in CONTROLS
        ) or self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._current.tag)
        self._current = Element(
            tag, _extract_names(attributes) if attributes else (), self._current
        )
        self._open[tag] += 1
        self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        self._end_block()
        target_depth = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_depth:
            self._open[self._current.tag] -= 1
            if self._link_in is self._current:
                self._link_in = None
            self._current = self._current.parent


def _is_non_text_element(tag: str, attributes: str) -> bool:
    if tag in PHRASE_TAGS:
        return bool(_MAY_HIDE.search(attributes)) and "hidden" in _extract_names(
            attributes
        )
    return tag in EMBEDDING_TAGS or tag in ANNOTATION_TAGS


def _remove_anchor_names(heading: Element, text: str) -> None:
    """Clear names that repeat the heading text, since such anchor IDs describe the topic, not the element's role.

    The parent keeps its names for headings of one or two words, which may describe its role, as in "related-posts".
    """
    words = tuple(dict.fromkeys(word.lower() for word in _NAME_WORD.findall(text)))
    for element in (heading, heading.parent) if len(words) > 2 else (heading,):
        if element.names == words:
            element.names = ()


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, and no number that large is a valid code point.
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


def _extract_names(attributes: str) -> tuple[str, ...]:
    names = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in NAMING_ATTRIBUTES or (name == "aria-label" and value.count(" ") < 2):
            for token in value.strip("\"'").split():
                words = [word.lower() for word in _NAME_WORD.findall(token)]
                if token in HIDING_CLASSES:
                    names.append("hidden")
                elif words and words[0] not in STATE_WORDS and "hidden" not in words:
                    names += words
        elif name == "hidden" or (name == "style" and _HIDING_STYLE.search(value)):
            names.append("hidden")
    return tuple(dict.fromkeys(names))
