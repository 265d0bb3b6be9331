"""Parse HTML into one line per text block, with blank-line counts marking structural boundaries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Matches comments, non-content elements, declarations and tags. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML tags grouped by layout role. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset("caption td th".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LINE_TAGS = (
    HEADING_TAGS
    | CELL_TAGS
    | frozenset("address blockquote br dd dt figcaption hr li p pre summary".split())
)
_CONTAINER_TAGS = frozenset(
    "article body center details div dl fieldset figure form header main ol section table tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_BLOCK_TAGS = (
    _LINE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS - {"button", "select", "svg"}
)
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())

# Keywords in class, id and role attributes that indicate user comments or other boilerplate, and filler words to ignore.
_COMMENT_WORDS = frozenset("comment comments replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share
    sidebar social sponsor sponsored subscribe widget""".split()
)
_FILLER_WORDS = frozenset(
    "area articles bar block bottom box container item left links list posts right section site top wrapper".split()
)

# Multiplier applied to a text's main-content score for each enclosing element that is suspected boilerplate.
_SUSPECT_WEIGHT = 0.25


@dataclass(eq=False)
class Element:
    """An HTML element, its line range [`first`, `end`), and the state inherited from its ancestors.

    `path` is a hash of the enclosing tag names and classes. `box` is the nearest container, `marked`
    the outermost article element (or else the main element), and `suspect` the nearest suspected
    boilerplate element. A suspected element lowers `trust`, and sets `condemned` if one of its class,
    id or role values contains only boilerplate keywords.
    """

    name: str
    parent: Element | None = None
    first: int = 0
    end: float = float("inf")
    path: int = 0
    furniture: bool = False
    in_link: bool = False
    box: Element | None = None
    marked: Element | None = None
    suspect: Element | None = None
    trust: float = 1.0
    condemned: bool = False


class Line(NamedTuple):
    """A line of text with its weight (minimal if mostly links), preceding blank-line count and enclosing element."""

    text: str
    weight: int
    blanks: int
    block: Element


def parse_page_lines(html: str, window: int) -> list[Line]:
    """Parse HTML into weighted lines of text.

    Each container boundary adds one blank line, up to `window`. Entering or leaving an article, main
    or suspected boilerplate element adds a full `window` of them.
    """
    stack, open_counts = [root := Element("")], Counter()
    lines = []
    parts = []
    link_chars = 0
    blanks = 0
    block = None
    prev_block = root
    for text, is_closing, name, attributes in _tokenize_html(html):
        current = stack[-1]
        if text and not current.furniture:
            parts.append(unescape(text))
            link_chars += len(parts[-1].strip()) if current.in_link else 0
            block = block or (None if parts[-1].isspace() else current)
        if name in _BLOCK_TAGS:
            if line := " ".join("".join(parts).split()):
                is_new_region = (
                    block.marked is not prev_block.marked
                    or block.suspect is not prev_block.suspect
                )
                weight = (
                    len(line)
                    if 2 * link_chars < len(line)
                    else int(block.marked is not None)
                )
                lines.append(
                    Line(
                        line,
                        weight,
                        window if is_new_region else min(window, blanks),
                        block,
                    )
                )
                prev_block, blanks = block, 0
            parts = []
            link_chars = 0
            block = None
            blanks = blanks + (name not in _LINE_TAGS)
        if open_counts[name] and (
            is_closing or name in _OPTIONAL_END_TAGS and stack[-1].name == name
        ):
            while (closed := stack.pop()).name != name:
                open_counts[closed.name], closed.end = open_counts[
                    closed.name
                ] - 1, len(lines)
            open_counts[name], closed.end = open_counts[name] - 1, len(lines)
        if not is_closing and name and name not in _VOID_TAGS:
            parsed_attributes = {
                key: "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes.lower())
            }
            if "/" not in parsed_attributes:
                stack.append(
                    _create_element(name, parsed_attributes, stack[-1], len(lines))
                )
                open_counts[name] += 1
    return lines


def block_name(element: Element) -> str:
    """Return the tag name of the nearest block-level element, starting from `element` itself."""
    while element.parent and element.name not in _BLOCK_TAGS:
        element = element.parent
    return element.name


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing, tag name, attributes) per markup token, then a final closing body tag."""
    position = 0
    for tag in _MARKUP.finditer(html):
        yield html[position : tag.start()], bool(tag["closing"]), (
            tag["name"] or ""
        ).lower(), tag["attributes"] or ""
        position = tag.end()
    yield html[position:], True, "body", ""


def _create_element(
    name: str, attributes: dict[str, str], parent: Element, first_line: int
) -> Element:
    element = Element(
        **{**vars(parent), "name": name, "parent": parent, "first": first_line}
    )
    element.in_link |= name == "a"
    element.furniture |= name in _BOILERPLATE_TAGS or "hidden" in attributes
    element.furniture |= "display:none" in attributes.get("style", "").replace(" ", "")
    if name in ("html", "body"):
        return element
    has_keyword, full_matches = (
        _match_boilerplate_words(name, attributes) if attributes else (False, set())
    )
    element.furniture |= bool(
        full_matches & _COMMENT_WORDS or full_matches and name not in _BLOCK_TAGS
    )
    if name in _BLOCK_TAGS:
        element.path = hash(
            (
                parent.path,
                name,
                attributes.get("class") if name in _CONTAINER_TAGS else None,
            )
        )
        element.box = element if name in _CONTAINER_TAGS else parent.box
        if name == "main" or attributes.get("role") == "main":
            element.marked, element.trust, element.condemned = element, 1.0, False
        elif has_keyword or name == "form" or name == "header" and not parent.marked:
            element.suspect, element.trust = element, parent.trust * _SUSPECT_WEIGHT
            element.condemned |= bool(full_matches)
        if name == "article" and not (
            parent.marked and parent.marked.name == "article"
        ):
            element.marked = element
    return element


def _match_boilerplate_words(
    name: str, attributes: dict[str, str]
) -> tuple[bool, set[str]]:
    """Match an element's class, role and id values against the boilerplate keywords.

    Returns whether any value contains a keyword (e.g. "has-sidebar"), and the keywords of the values
    that match fully, ignoring filler words. Ids are often generated from heading text, so they only
    count as full matches, and a heading's own id is ignored.
    """
    labels = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
    ids = [] if name in HEADING_TAGS else attributes.get("id", "").split()
    word_sets = [
        set(re.findall("[a-z]+", label)) - _FILLER_WORDS for label in labels + ids
    ]
    full_matches = set().union(
        *(words for words in word_sets if words <= _BOILERPLATE_WORDS)
    )
    return (
        bool(full_matches)
        or any(words & _BOILERPLATE_WORDS for words in word_sets[: len(labels)]),
        full_matches,
    )
