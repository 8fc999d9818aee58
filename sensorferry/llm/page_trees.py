"""Parse HTML pages into trees of block elements and align those trees.

A page is reduced to its *shape*, in which identical siblings are merged into one node, and its text
*blocks*. Each block records the path of its node in the shape, such as ``0/2/``.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Layout elements, and elements that contain or structure body text.
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
_TEXT_BLOCKS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup legend li ol p pre summary tfoot th thead ul""".split()
)
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_BLOCKS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_INLINE = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Words in class names that describe a state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has is no tag with without".split())
_BLOCKS = CONTAINERS | _TEXT_BLOCKS | _BOILERPLATE_BLOCKS
_IGNORED = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# As in browsers, deeper elements become siblings. Their text is kept.
_MAX_DEPTH = 100
# Unnamed containers differ only by position. Past this limit, treat them as a list, not a layout.
_LAYOUT_PLACES = 16

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


class Shape(NamedTuple):
    """An element's tag, name (the words in its class, id and role) and distinct children."""

    tag: str
    name: str
    children: tuple["Shape", ...]

    @staticmethod
    def from_lists(nested: list) -> "Shape":
        """Deserialize a shape from its JSON representation as nested lists."""
        return Shape(nested[0], nested[1], tuple(map(Shape.from_lists, nested[2])))

    def at(self, path: str) -> "Shape":
        """Return the node at ``path``."""
        node = self
        for index in path.split("/")[:-1]:
            node = node.children[int(index)]
        return node


class Block(NamedTuple):
    """A contiguous run of text, with its node path and count of non-link characters."""

    path: str
    text: str
    prose_chars: int


@dataclass(slots=True)
class _Element:
    tag: str
    name: str = ""
    furniture: bool = False
    holds_article: bool = False
    holds_main: bool = False
    children: list = field(default_factory=list)


def parse(page: str) -> tuple[Shape, list[Block]]:
    """Return a page's shape and the text blocks not marked as boilerplate, in document order."""
    builder = _TreeBuilder()
    tokens = _MARKUP.split(page)
    for text, slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            builder.add_text(text)
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(tokens[-1])
    builder.end_block()

    shape, blocks = _extract_shape_and_blocks(builder.root, spare_wrappers=False)
    # A form or "sidebar-layout" element that wraps the whole page is not boilerplate.
    if builder.root.holds_article and not any(
        _in_article(shape, b.path) for b in blocks
    ):
        return _extract_shape_and_blocks(builder.root, spare_wrappers=True)
    return shape, blocks


def align(page: Shape, pivot: Shape) -> dict[str, str]:
    """Map node paths in ``page`` to those in ``pivot`` using simple tree matching (Yang, 1991).

    Finds the maximum matching that preserves parent links and sibling order. Nodes match if they
    have the same tag and their names are equal or share a word.
    """
    path_map = {}
    stack = [("", "", _match(page, pivot)[1])]
    while stack:
        path, pivot_path, pairs = stack.pop()
        path_map[path] = pivot_path
        while pairs:
            pairs, i, j, child_pairs = pairs
            stack.append((f"{path}{i}/", f"{pivot_path}{j}/", child_pairs))
    return path_map


def _match(left: Shape, right: Shape) -> tuple[int, tuple | None]:
    """Return the score of the best matching and a linked list of its matched child pairs."""
    row = [(0, None)] * (len(right.children) + 1)
    for i, child in enumerate(left.children):
        prev_row, row = row, [(0, None)]
        for j, other in enumerate(right.children):
            best = row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if child.tag == other.tag and _names_overlap(child.name, other.name):
                score, child_pairs = _match(child, other)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, (prev_row[j][1], i, j, child_pairs)
            row.append(best)
    return row[-1][0] + 1 + (left.name == right.name), row[-1][1]


def _names_overlap(name: str, other: str) -> bool:
    return name == other or not set(name.split()).isdisjoint(other.split())


def _in_article(shape: Shape, path: str) -> bool:
    for index in path.split("/")[:-1]:
        shape = shape.children[int(index)]
        if shape.tag in ("article", "main"):
            return True
    return False


def _extract_shape_and_blocks(
    element: _Element, spare_wrappers: bool
) -> tuple[Shape, list[Block]]:
    children, index_by_shape, blocks = [], {}, []
    for child in element.children:
        if isinstance(child, Block):
            blocks.append(child)
            continue
        shape, child_blocks = _extract_shape_and_blocks(child, spare_wrappers)
        positional = (
            child.tag in CONTAINERS
            and not child.name
            and len(children) < _LAYOUT_PLACES
        )
        if positional or shape not in index_by_shape:
            index_by_shape[shape] = len(children)
            children.append(shape)
        if child.furniture and not (spare_wrappers and _may_wrap_page(child)):
            is_header = (
                element.tag == "article" and "header" in f"{child.tag} {child.name}"
            )
            child_blocks = [
                b for b in child_blocks if is_header and shape.at(b.path).tag == "h1"
            ]
        prefix = f"{index_by_shape[shape]}/"
        blocks += [
            Block(prefix + path, text, chars) for path, text, chars in child_blocks
        ]
    return Shape(element.tag, element.name, tuple(children)), blocks


def _may_wrap_page(element: _Element) -> bool:
    is_layout = element.tag == "form" or any(
        w in element.name for w in ("layout", "page", "wrap")
    )
    return (element.holds_main and element.tag != "header") or (
        element.holds_article and is_layout
    )


class _TreeBuilder:
    """Builds a tree of block elements, tolerating unbalanced tags."""

    def __init__(self):
        self.root = _Element("")
        self.open = [self.root]
        self.open_tags = Counter()
        self.fragments = []
        self.link_chars = 0
        self.in_link = False
        # Inline boilerplate being skipped: its tag, nesting depth and the block depth at its start.
        self.muted_by = None
        self.muted_depth = 0
        self.muted_in = 0

    def add_text(self, text: str) -> None:
        if self.muted_by:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self.fragments.append(text)
        if self.in_link:
            self.link_chars += len(text)

    def end_block(self) -> None:
        if self.fragments:
            if text := " ".join("".join(self.fragments).split()):
                self.open[-1].children.append(
                    Block("", text, max(0, len(text) - self.link_chars))
                )
            self.fragments, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == self.muted_by:
            self.muted_depth += 1
        elif not self.muted_by and tag not in _IGNORED and not attributes.endswith("/"):
            self.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
            if tag in _BOILERPLATE_INLINE or (
                attributes and _parse_attributes(attributes)[1]
            ):
                self.muted_by, self.muted_depth, self.muted_in = tag, 1, len(self.open)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag == self.muted_by:
            self.muted_depth -= 1
            self.muted_by = tag if self.muted_depth else None
        elif tag in _BLOCKS:
            self.end_block()
            while self.open_tags[tag] and self._close() != tag:
                pass

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.open[-1].tag == "p" or self.open[
            -1
        ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        element = _Element(tag, name, is_boilerplate or tag in _BOILERPLATE_BLOCKS)
        self.open[min(len(self.open), _MAX_DEPTH) - 1].children.append(element)
        if tag == "article" and not element.furniture:
            for ancestor in self.open[:_MAX_DEPTH]:
                ancestor.holds_article = True
        if tag == "main" or (tag == "h1" and self.open_tags["article"]):
            for ancestor in [*self.open[:_MAX_DEPTH], element]:
                ancestor.holds_article = ancestor.holds_main = True
        self.open.append(element)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        self.in_link = False
        if self.muted_by and len(self.open) < self.muted_in:
            self.muted_by = None
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name, without page-specific numbers, and whether it is boilerplate."""
    names, is_boilerplate = [], False
    for key, *value_groups in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role"):
            for token in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(token)]
                if words and _QUALIFIERS.isdisjoint(words):
                    names.append("-".join(words))
                    is_boilerplate = (
                        is_boilerplate or not _BOILERPLATE_WORDS.isdisjoint(words)
                    )
        elif key == "hidden" or (key == "style" and _INVISIBLE.search(value)):
            is_boilerplate = True
    return " ".join(sorted(names)), is_boilerplate
