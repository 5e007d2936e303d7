"""Parse HTML into the tokens used for template inference: element roles and text blocks.

A role is an element's path from the root, including the class and id at each level, so the same tag
yields different tokens in a menu and an article. A block is the text between two block-level tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

from xxhash import xxh3_64_intdigest

# HTML tag categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_NON_RENDERED_TAGS = "iframe|noscript|script|style|template|textarea|title"
_LAYOUT_TAGS = frozenset(["div", "table", "td"])
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot adv alert alertdialog complementary contentinfo copyright
    dialog disclaimer disqus foot gdpr header legal masthead modal navigation pager pagination
    paywall popular popup recommended related replies reply respond share sharing side signup social
    subscribe toolbar topbar trending widget""".split()
)
# Boilerplate markers that also match as substrings, as in "mainmenu".
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|nav(?:bar|$)|newsletter"
    "|notice|promo|sidebar|sponsor"
)
# A class such as "has-sidebar" describes the element's context, not the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())
_MAX_DEPTH = 256
_MAX_ORDINAL = 8

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<unshown>{_NON_RENDERED_TAGS})(?![\w:-]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `furniture` is set if its own tag or attributes indicate boilerplate."""

    tag: str
    role: int
    parent: "Element | None"
    furniture: bool = False
    named: bool = False
    has_headline: bool = False
    children: Counter[str] | None = None


@dataclass(slots=True)
class Block:
    """A text block directly inside an element. `linked` counts the characters inside links."""

    element: Element
    text: str
    linked: int
    token: int


@dataclass
class Page:
    """A page's elements and blocks, both in document order. The first element is the root."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0, None)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML, tolerating missing or unmatched end tags and truncated input."""
    parser = _PageParser()
    position = 0
    for markup in _MARKUP.finditer(source):
        if markup.start() > position:
            parser.add_text(source[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(source[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._open = list(self.page.elements)
        self._texts: list[str] = []
        self._linked = 0
        self._in_link = False
        # Tag and nesting depth of the inline boilerplate being skipped, such as a mid-sentence ad.
        self._skipped_tag, self._skipped = "", 0

    def add_text(self, text: str) -> None:
        if not self._skipped:
            self._texts.append(html.unescape(text))
            self._linked += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._texts.append(" ")
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, attributes)
        elif self._skipped:
            self._skipped += tag == self._skipped_tag
        elif tag not in ("html", "head", "body"):
            is_boilerplate = tag in _BOILERPLATE_TAGS or (
                attributes and _parse_attributes(attributes)[1]
            )
            if is_boilerplate and not attributes.endswith("/"):
                self._skipped_tag, self._skipped = tag, 1
            elif tag == "a":
                self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break
        elif self._skipped:
            self._skipped -= tag == self._skipped_tag
        elif tag == "a":
            self._in_link = False

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._open[-1]
            link_chars = min(self._linked, len(text))
            self.page.blocks.append(
                Block(element, text, link_chars, _hash_token(f">{text}", element.role))
            )
        self._texts, self._linked, self._skipped = [], 0, 0

    def _start_element(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while self._open[-1].tag in tags_to_close or len(self._open) > _MAX_DEPTH:
            self._open.pop()
        parent = self._open[-1]
        selector, is_boilerplate = _parse_attributes(attributes)
        path_segment = tag + selector
        parent.children = parent.children or Counter()
        parent.children[path_segment] += 1
        if not selector and tag in _LAYOUT_TAGS:
            path_segment += str(min(parent.children[path_segment], _MAX_ORDINAL))
        is_boilerplate |= tag in _BOILERPLATE_TAGS
        element = Element(
            tag,
            _hash_token(path_segment, parent.role),
            parent,
            is_boilerplate,
            bool(selector),
        )
        self.page.elements.append(element)
        self._open.append(element)
        if tag == "h1":
            for open_element in self._open:
                open_element.has_headline = True


def _hash_token(name: str, parent_role: int) -> int:
    return xxh3_64_intdigest(name.encode(), parent_role) >> 1


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return a selector (the first class plus the id without digits) and a boilerplate flag."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    identifier = values.get("id", "")
    labels = (*classes, identifier, values.get("role", ""))
    is_boilerplate = (
        any(map(_is_boilerplate_label, labels))
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    class_selector = f".{classes[0]}" if classes else ""
    return (
        f"{class_selector}#{_DIGITS.sub('', identifier)}"
        if identifier
        else class_selector
    ), is_boilerplate


def _is_boilerplate_label(label: str) -> bool:
    words = [word.lower() for word in _NAME_WORD.findall(label)]
    has_boilerplate_word = any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word) for word in words
    )
    return has_boilerplate_word and _QUALIFIERS.isdisjoint(words)
