"""Per-page site style tree operations: emit node observations and extract the main content."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Set

from xxhash import xxh3_64_intdigest

from tillbook.llm.html_dom import (
    BOILERPLATE_WORDS,
    REPEATED_BLOCKS,
    Block,
    Element,
    parse_page,
)

# Link density above which a text block is treated as a menu entry.
MENU_LINK_SHARE = 0.8
# Minimum fraction of the content text for an <article>, or else any branch, to be the main branch.
ARTICLE_SHARE = 0.25
MAIN_SHARE = 0.5

_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])


def _child_id(parent_id: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(), parent_id) >> 1


def _label(element: Element) -> str:
    return " ".join([element.tag, *sorted(element.words)])


def _path(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors."""
    while element is not None:
        yield element
        element = element.parent


class StyleTreePage:
    """A parsed page with its elements mapped to nodes in the site style tree.

    A node id is a hash of the node's path, so the same DOM position has the same id on every page
    of a site. An element's direct text is represented as a child content node.
    """

    def __init__(self, html: str):
        self.elements, self.blocks = parse_page(html)
        self.body = self.elements[0]
        self.articles = [
            element for element in self.elements if element.tag == "article"
        ]
        self.chars = self._chars_below(self.blocks)
        self.node_ids = {self.body: 0}
        for parent in self.elements:
            counts: dict[str, int] = {}
            for child in parent.children:
                label = _label(child)
                counts[label] = counts.get(label, 0) + (
                    child.tag not in REPEATED_BLOCKS
                )
                self.node_ids[child] = _child_id(
                    self.node_ids[parent], f"{label} {counts[label]}"
                )

    def fingerprint(self) -> int:
        """Hash the page text, excluding boilerplate detected from markup or link density."""
        return _child_id(0, "\n".join(block.text for block in self._unmarked_blocks()))

    def observations(self) -> list[tuple[int, int | None, bool, int, int, bool]]:
        """Return style tree rows of (node, parent, is_content, variant, char_count, is_first).

        An element's variant is its style, the sequence of its children. A content node's variants
        are its texts. Each variant appears once, and `is_first` is true for one row per node.
        """
        ids, char_counts = self.node_ids, Counter()
        for element in self.elements:
            style = _child_id(0, str([ids[child] for child in element.children]))
            char_counts[
                ids[element], ids.get(element.parent), False, style
            ] += self.chars[element]
        for block in self.blocks:
            node_id, variant_id = self._content_ids(block)
            char_counts[node_id, ids[block.element], True, variant_id] += len(
                block.text
            )
        key_by_node = {key[0]: key for key in char_counts}
        return [
            (*key, count, key_by_node[key[0]] is key)
            for key, count in char_counts.items()
        ]

    def main_text(self, noise_ids: Set[int], main_node_id: int | None = None) -> str:
        """Return the main branch's text, one block per line, excluding the site's noise nodes.

        `main_node_id` is the node with the most content text across the site's pages, if known.
        Unless the main branch is an <article>, it also includes everything inside <main>.
        """
        candidates = self._unmarked_blocks()
        content = [
            block
            for block in candidates
            if noise_ids.isdisjoint(self._content_ids(block))
        ]
        if self._is_republished(candidates, content):
            content, noise_ids = candidates, set()
        if not content:
            return ""

        title = next(
            (block.element for block in content if block.element.tag == "h1"), None
        )
        main_blocks = [
            block for block in content if self.node_ids[block.element] == main_node_id
        ]
        seed_element = max(
            main_blocks or content, key=lambda block: len(block.text)
        ).element
        # A large template can make even <body> noise, so protect the ancestors of the main text.
        protected = {*_path(title), *_path(seed_element)}
        pruned = self._within(
            lambda e: self.node_ids[e] in noise_ids and e not in protected
        )
        main_branch = self._main_branch(main_blocks or content, title, seed_element)
        parent = main_branch.parent
        label = _label(main_branch)
        selected = self._within(lambda e: e.parent is parent and _label(e) == label)
        if main_branch.tag != "article":
            selected |= self._within(lambda e: e.tag == "main")
        selected -= pruned
        return "\n".join(block.text for block in content if block.element in selected)

    def _content_ids(self, block: Block) -> tuple[int, int]:
        node_id = _child_id(self.node_ids[block.element], "#text")
        return node_id, _child_id(node_id, block.text)

    def _chars_below(self, blocks: Iterable[Block]) -> dict[Element, int]:
        char_counts = dict.fromkeys(self.elements, 0)
        for block in blocks:
            char_counts[block.element] += len(block.text)
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
        return char_counts

    def _within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching `predicate` and their descendants."""
        matches: set[Element] = set()
        for element in self.elements:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def _around(self, tag: str) -> set[Element]:
        """Return the elements with this tag and their ancestors."""
        matches: set[Element] = set()
        for element in reversed(self.elements):
            if element.tag == tag or element in matches:
                matches.update((element, element.parent))
        return matches

    def _unmarked_blocks(self) -> list[Block]:
        """Return the blocks not flagged as boilerplate by their markup or link density."""
        in_article = self._within(lambda e: e.tag == "article")
        in_content = in_article | self._within(lambda e: e.tag == "main")
        has_main, has_article, has_title = map(self._around, ("main", "article", "h1"))
        max_article_chars = max(map(self.chars.get, self.articles), default=0)

        def is_boilerplate(element: Element) -> bool:
            # In HTML, a nested <article> represents a comment on the outer article.
            is_nested = element.tag == "article" and element.parent in in_article
            if is_nested and element not in has_title:
                return self.chars[element] < max_article_chars
            markers = BOILERPLATE_WORDS & {element.tag, *element.words}
            if not markers or element in has_main:
                return False
            if markers == {"header"}:
                if element in in_content or not element.words.isdisjoint(
                    _ARTICLE_WORDS
                ):
                    return False
            # Keep page wrappers such as <div class="with-sidebar">, a <form> or an unclosed <nav>.
            wraps_page = (
                element in has_title and 2 * self.chars[element] > self.chars[self.body]
            )
            may_wrap = element.tag not in markers - {"form"} or element in has_article
            return not (wraps_page and may_wrap)

        def is_menu_entry(block: Block) -> bool:
            is_prose = block.element in in_content or block.element.tag in ("p", "h1")
            return not is_prose and block.link_chars > MENU_LINK_SHARE * len(block.text)

        boilerplate = self._within(is_boilerplate)
        return [
            b
            for b in self.blocks
            if b.element not in boilerplate and not is_menu_entry(b)
        ]

    def _is_republished(self, candidates: list[Block], content: list[Block]) -> bool:
        """Check whether most <article> text was flagged as noise, as happens with duplicates."""
        if len(content) == len(candidates):
            return False
        before = self._chars_below(candidates)
        after = self._chars_below(content)
        return 2 * sum(map(after.get, self.articles)) < sum(
            map(before.get, self.articles)
        )

    def _main_branch(
        self, blocks: list[Block], title: Element | None, seed_element: Element
    ) -> Element:
        """Return the main <article>, or else the smallest branch with the title and enough text."""
        chars = self._chars_below(
            block for block in blocks if block.element is not title
        )
        total = chars[self.body]
        title_path = set(_path(title))
        article = max(
            self.articles, key=lambda e: (e in title_path, chars[e]), default=None
        )
        if article and (
            article in title_path or chars[article] >= ARTICLE_SHARE * total
        ):
            return article
        ancestors = _path((title or seed_element).parent or self.body)
        return next(
            e for e in ancestors if e.tag == "main" or chars[e] >= MAIN_SHARE * total
        )
