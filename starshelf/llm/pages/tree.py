"""Parse possibly malformed HTML into an element tree, inferring omitted optional tags."""

import html
import re
from collections.abc import Collection
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
_ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li main nav p pre section summary table xmp".split()
    )
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FOREIGN_TAGS = frozenset(["math", "svg"])
# These wrapper tags are ignored. Any visible content inside or after them belongs to the body.
_DOCUMENT_TAGS = frozenset("body head html".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
_TABLE_PART_TAGS = CELL_TAGS | _ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
# Scope boundaries: a tag never closes an element outside the nearest of these.
_TABLE_SCOPE_TAGS = frozenset(["table", "template"])
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"caption", "object"}
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE_TAGS)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(_ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
}

# Possessive quantifiers keep the scan linear on unclosed tags and comments.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{32,}+;?")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    # Child elements and text nodes.
    children: list


class _OpenElementStack:
    """Stack of open elements. Depths are also indexed by tag, to avoid linear scans on deeply nested pages."""

    def __init__(self, root: Element):
        self._elements, self._depths = [root], {}

    def __getitem__(self, depth: int) -> Element:
        return self._elements[depth]

    def push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._elements))
        self._elements.append(element)

    def innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def close_from(self, depth: int) -> None:
        while len(self._elements) > depth:
            self._depths[self._elements.pop().tag].pop()


def parse_html(page: str) -> Element:
    """Parse any string into an element tree.

    Unmatched end tags other than ``br`` and ``p`` are ignored, and the end of input closes all open elements.
    """
    stack = _OpenElementStack(Element("body", {}, []))
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        _add_text(stack[-1], page[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if match["closing"]:
            _handle_end_tag(stack, tag)
            continue
        element = _handle_start_tag(stack, tag, match["attributes"])
        if tag in _RAW_TEXT_END_PATTERNS and not _is_self_closing_foreign(
            stack, tag, match["attributes"]
        ):
            end = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            _add_text(element, page[position:end], decode=tag == "textarea")
            position = end
    _add_text(stack[-1], page[position:])
    return stack[0]


def _add_text(parent: Element, text: str, decode: bool = True) -> None:
    if decode and "&" in text:
        text = html.unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text))
    if text:
        parent.children.append(text)


def _handle_start_tag(
    stack: _OpenElementStack, tag: str, raw_attributes: str = ""
) -> Element:
    if tag in BLOCK_TAGS:
        _close_element(stack, {"p"}, _SCOPE_TAGS)
    while tag in _IMPLIED_END_TAGS and _close_element(stack, *_IMPLIED_END_TAGS[tag]):
        pass
    if tag in CELL_TAGS and (
        stack[-1].tag in _ROW_GROUP_TAGS or stack[-1].tag == "table"
    ):
        _handle_start_tag(stack, "tr")
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }
    element = Element(tag, attributes, [])
    stack[-1].children.append(element)
    if tag not in _VOID_TAGS and not _is_self_closing_foreign(
        stack, tag, raw_attributes
    ):
        stack.push(element)
    return element


def _handle_end_tag(stack: _OpenElementStack, tag: str) -> None:
    scope_tags = (
        _TABLE_SCOPE_TAGS
        if tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE_TAGS
        else _SCOPE_TAGS
    )
    if not _close_element(
        stack, HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope_tags
    ) and tag in ("br", "p"):
        stack[-1].children.append(Element(tag, {}, []))


def _close_element(
    stack: _OpenElementStack, tags: Collection[str], scope_tags: Collection[str]
) -> bool:
    """Close the innermost element matching ``tags`` and its open descendants. Return False if none is in scope."""
    depth = stack.innermost(tags)
    if not depth or depth < stack.innermost(scope_tags):
        return False
    stack.close_from(depth)
    return True


def _is_self_closing_foreign(
    stack: _OpenElementStack, tag: str, raw_attributes: str
) -> bool:
    """Return whether the tag is self-closing. A trailing slash closes an element only in SVG and MathML."""
    return raw_attributes.endswith("/") and (
        tag in _FOREIGN_TAGS or stack.innermost(_FOREIGN_TAGS) > 0
    )
