"""Resolve the CSS cascade for the properties that affect visible text: ``display``, ``visibility``, ``white-space``.

Only selectors that combine the tag, classes and id of a single element are supported. Other selectors and
conditional rules such as ``@media`` are ignored.
"""

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from starshelf.llm.pages.tree import Element

_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SELECTOR_PATTERN = re.compile(r"([\w-]*+)((?:[.#][\w-]++)*+)")
_CLASS_OR_ID_PATTERN = re.compile(r"[.#][\w-]+")
# Specificity is a tuple of counts: (inline styles, ids, classes, tags).
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. For the same property, the one that compares greater takes precedence."""

    important: bool
    specificity: tuple[int, int, int, int]
    place: int
    name: str
    value: str


# Highest-precedence declarations, indexed by one simple selector (e.g. ".ad"), then by (all simple selectors, property).
Rules = dict[str, dict[tuple[frozenset[str], str], _Declaration]]


def parse_page_rules(root: Element) -> Rules:
    """The unconditional rules of a page's own style sheets."""
    rules, source_order = {}, count()
    for selector, body in _iter_top_level_rules(root):
        if not selector or not (match := _SELECTOR_PATTERN.fullmatch(selector)):
            continue
        tags = [match[1].lower()] if match[1] else []
        simple_selectors = tags + _CLASS_OR_ID_PATTERN.findall(match[2])
        for declaration in _parse_declarations(
            body, (0, selector.count("#"), selector.count("."), len(tags)), source_order
        ):
            declarations = rules.setdefault(simple_selectors[-1], {})
            key = (frozenset(simple_selectors), declaration.name)
            declarations[key] = max(declaration, declarations.get(key, declaration))
    return rules


def resolve_style(element: Element, rules: Rules) -> dict[str, str]:
    """Resolve each declared property of an element by importance, then specificity, then source order."""
    tag, attributes, _ = element
    declarations = []
    if rules:
        element_selectors = {
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        for selector in element_selectors & rules.keys():
            declarations += [
                declaration
                for (required, _), declaration in rules[selector].items()
                if required <= element_selectors
            ]
    if "style" in attributes:
        declarations += _parse_declarations(
            _COMMENT_PATTERN.sub("", attributes["style"]), _INLINE_SPECIFICITY, count()
        )
    return {declaration.name: declaration.value for declaration in sorted(declarations)}


def _parse_declarations(
    body: str, specificity: tuple[int, int, int, int], source_order: Iterator[int]
) -> list[_Declaration]:
    return [
        _Declaration(bool(important), specificity, next(source_order), name, value)
        for name, value, important in _DECLARATION_PATTERN.findall(body.lower())
    ]


def _iter_top_level_rules(root: Element) -> Iterator[tuple[str, str]]:
    """Yield ``(selector, body)`` for each selector of every top-level rule that declares a supported property."""
    for sheet in _iter_style_sheets(root):
        depth, selectors = 0, ""
        tokens = re.split("([{}])", _COMMENT_PATTERN.sub("", sheet))
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif (
                brace == "}"
                and depth == 1
                and _DECLARATION_PATTERN.search(text.lower())
            ):
                yield from (
                    (selector.strip(), text) for selector in selectors.split(",")
                )
            depth = depth + 1 if brace == "{" else max(0, depth - 1)


def _iter_style_sheets(root: Element) -> Iterator[str]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            if element.attributes.get("media", "all").lower() in ("all", "screen"):
                yield from element.children
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]
