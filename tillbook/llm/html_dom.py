"""A lenient, linear-time HTML parser that extracts block elements and their text."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that can repeat any number of times, so their sibling position is not meaningful.
REPEATED_BLOCKS = HEADINGS | set(
    "p li dt dd tr pre blockquote figure figcaption".split()
)
_BLOCKS = REPEATED_BLOCKS | set(
    "address article aside caption center details dialog div dl fieldset footer form header hgroup "
    "legend main menu nav ol section summary table td th ul".split()
)
# Void elements and document-level wrapper tags.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's readable text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# The open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADINGS, HEADINGS)

# Keywords in tags, classes, ids and roles that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names such as "x4ad7f" would cause false keyword matches.
_GENERATED_NAME = re.compile(r"(?<![^\W_])(?=[^\W_]*\d[^\W\d_])[^\W_]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block element. `words` holds the words in its class, id and role attributes."""

    tag: str
    words: frozenset[str]
    parent: Element | None
    children: list[Element] = field(default_factory=list)


class Block(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """Elements and blocks in document order. The first element represents the body."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse any string as HTML. Missing end tags are inferred and unmatched ones are ignored."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


def _parse_attributes(source: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id and role, and whether it is hidden."""
    if not source:
        return frozenset(), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(values.get(attribute, "") for attribute in ("class", "id", "role"))
    words = frozenset(
        map(str.lower, _NAME_WORD.findall(_GENERATED_NAME.sub("", names)))
    )
    return words, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


class _OpenTag(NamedTuple):
    """An entry in the stack of open tags.

    `block` is the nearest visible block. `scope` is the tag of the nearest block, visible or not.
    """

    tag: str
    block: Element
    scope: str
    is_muted: bool


class _PageBuilder:
    def __init__(self):
        body = Element("body", frozenset(), None)
        self.page = Page([body], [])
        self._open = [_OpenTag("", body, "", False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._open[-1].is_muted:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._run.append(text)
        if self._depths["a"]:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.page.blocks.append(
                    Block(self._open[-1].block, text, self._link_chars)
                )
            self._run, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            if not self._open[-1].is_muted:
                self.end_block()
        elif tag in _BLOCKS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag not in _IGNORED_TAGS and (tag == "a" or not attributes.endswith("/")):
            words, is_hidden = _parse_attributes(attributes)
            in_code = self._depths["pre"] or self._depths["code"]
            is_boilerplate = not (in_code or words.isdisjoint(BOILERPLATE_WORDS))
            self._push(
                tag,
                self._open[-1].block,
                is_hidden or is_boilerplate or tag in _NON_TEXT_TAGS,
            )

    def end(self, tag: str) -> None:
        current_block = self._open[-1].block
        if tag in HEADINGS and current_block.tag in HEADINGS:
            tag = current_block.tag
        if depths := self._depths[tag]:
            # An inline element's end tag can't close a block that was opened inside it.
            if tag in _BLOCKS or self._open[depths[-1]].block is current_block:
                self._close(depths[-1])

    def _start_block(self, tag: str, words: frozenset[str], is_hidden: bool) -> None:
        while (scope := self._open[-1].scope) == "p" or scope in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self._depths[scope][-1])
        _, parent, _, is_muted = self._open[-1]
        if is_muted or is_hidden:
            self._push(tag, parent, True)
            return
        self.end_block()
        element = Element(tag, words, parent)
        parent.children.append(element)
        self.page.elements.append(element)
        self._push(tag, element, False)

    def _push(self, tag: str, block: Element, suppress_text: bool) -> None:
        self._depths[tag].append(len(self._open))
        parent = self._open[-1]
        scope = tag if tag in _BLOCKS or tag in _NON_TEXT_TAGS else parent.scope
        self._open.append(_OpenTag(tag, block, scope, suppress_text or parent.is_muted))

    def _close(self, depth: int) -> None:
        if self._open[depth - 1].block is not self._open[-1].block:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
