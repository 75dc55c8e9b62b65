"""Determine which elements are hidden by a page's embedded style sheets.

Tag, class and id selectors are matched exactly, and conflicts follow the CSS cascade. Ambiguous
cases keep the text: a selector with combinators can show its subject but never hides it. Rules
that target pseudo-classes or attributes, and rules inside media queries, are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DISPLAY = re.compile(r"(?:^|;)\s*+display\s*+:\s*+([\w-]++)\s*+(!?)", re.IGNORECASE)
_BRACKETED = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_NAME = re.compile(r"[.#]?[\w-]+")


class _Rule(NamedTuple):
    """A display rule that sorts by cascade precedence, so the maximum matching rule applies."""

    important: bool
    specificity: tuple[int, int, int]
    order: int
    hides: bool


def _parse_top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield ``(selectors, declarations)`` for each top-level CSS rule."""
    depth, selectors = 0, ""
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub(" ", css)):
        if brace == "{":
            depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
        elif depth:
            if selectors:
                yield _BRACKETED.sub("()", selectors), text
            depth, selectors = depth - 1, ""


class StyleSheet:
    """A style sheet's ``display`` rules, indexed by the last tag, class or id in each selector."""

    def __init__(self, css: str) -> None:
        self.rules: dict[str, dict[frozenset[str], _Rule]] = {}
        for order, (selectors, declarations) in enumerate(_parse_top_level_rules(css)):
            for display, important in _DISPLAY.findall(declarations)[-1:]:
                for selector in selectors.split(","):
                    self._add(
                        selector.strip(),
                        bool(important),
                        order,
                        display.lower() == "none",
                    )

    def _add(self, selector: str, important: bool, order: int, hides: bool) -> None:
        *context, subject = _COMBINATOR.split(selector)
        names = _NAME.findall(subject)
        if not names or "".join(names) != subject or (context and hides):
            return
        names = [name if name[0] in ".#" else name.lower() for name in names]
        specificity = (
            selector.count("#"),
            selector.count("."),
            len(_NAME.findall(selector)),
        )
        rule = _Rule(important, specificity, order, hides)
        required_names = frozenset(names)
        bucket = self.rules.setdefault(names[-1], {})
        bucket[required_names] = max(rule, bucket.get(required_names, rule))

    def hides(self, tag: str, attributes: Mapping[str, str]) -> bool:
        """Return whether the highest-precedence rule for this element is ``display: none``."""
        if not self.rules:
            return False
        classes = (f".{name}" for name in attributes.get("class", "").split())
        element_names = {tag, f"#{attributes.get('id', '')}", *classes}
        candidates = (
            entry
            for name in element_names
            for entry in self.rules.get(name, {}).items()
        )
        matching = [
            rule
            for required_names, rule in candidates
            if required_names <= element_names
        ]
        return bool(matching) and max(matching).hides
