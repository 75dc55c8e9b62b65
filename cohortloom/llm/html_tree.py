"""Parse HTML into a tree of visible elements, inferring omitted start and end tags."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from cohortloom.llm.html_styles import StyleSheet

# As in browsers, nesting depth is capped: deeper elements become siblings of the deepest element.
MAX_DEPTH = 120


def names(tags: str) -> frozenset[str]:
    """Split a space-separated string into a set of tag names."""
    return frozenset(tags.split())


# Element categories, based on the HTML standard's parsing and rendering rules.
HEADINGS = names("h1 h2 h3 h4 h5 h6")
LISTS = names("dir menu ol ul")
CELLS = names("td th")
ROW_GROUPS = names("tbody tfoot thead")
PREFORMATTED = names("listing pre textarea xmp")
PARAGRAPHS = HEADINGS | LISTS | names("blockquote dl figure hr listing p pre table xmp")
BLOCKS = PARAGRAPHS | names(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header"
    " hgroup legend li main nav search section summary"
)
_VOID = names(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = names("iframe noembed noframes noscript script style textarea title xmp")
_HIDDEN_TAGS = (_RAW_TEXT - PREFORMATTED) | names(
    "audio canvas datalist defs desc rp template video"
)
_STRUCTURAL_TAGS = names("body colgroup head html")
_TABLE_PARTS = CELLS | ROW_GROUPS | names("caption tr")
_TABLE_SCOPE = names("table template")
_SCOPE = _TABLE_SCOPE | CELLS | names("caption marquee object")
_INLINE_SCOPE = _SCOPE | BLOCKS
_FOREIGN = names("math svg")
_VISIBILITIES = {"visible": True, "hidden": False, "collapse": False}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "a": (names("a"), _INLINE_SCOPE),
    "li": (names("li"), _SCOPE | LISTS),
    "option": (names("option"), _INLINE_SCOPE),
    "tr": (names("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (names("dd dt"), _SCOPE | names("dl"))),
    **dict.fromkeys(("rp", "rt"), (names("rp rt"), _INLINE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | names("caption"), _TABLE_SCOPE)),
}
# Start tag -> (valid parents, default parent to insert if none is open).
_IMPLIED_PARENTS = {
    "tr": (ROW_GROUPS, "tbody"),
    **dict.fromkeys(CELLS, (names("tr"), "tr")),
}

# Matches a tag, comment or declaration. Each may extend to the end of input to avoid backtracking.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE) for tag in _RAW_TEXT
}
_LONG_CHAR_REF = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """An HTML element. If ``displayed`` is false, its whole subtree is omitted from the tree."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True

    def is_folded(self) -> bool:
        """Return whether this is a collapsed ``<details>``, which shows only its summary."""
        return self.tag == "details" and "open" not in self.attributes


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, attributes or text)``, where kind is ``start``, ``end`` or ``text``."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", "", _decode_entities(html[position : markup.start()])
        position = markup.end()
        slash, tag, attributes = markup.groups()
        if tag:
            tag = tag.lower()
            yield "end" if slash else "start", tag, attributes
            if tag in _RAW_TEXT and not slash and not attributes.endswith("/"):
                end = _RAW_ENDS[tag].search(html, position).start()
                raw, position = html[position:end], end
                yield "text", tag, (
                    _decode_entities(raw) if tag in ("textarea", "title") else raw
                )
    yield "text", "", _decode_entities(html[position:])


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _extract_screen_styles(html: str) -> Iterator[str]:
    """Yield embedded style sheets that apply to all screens, from anywhere outside a template."""
    template_depth = 0
    for (kind, tag, raw_attrs), (_, next_tag, css) in pairwise(_tokenize(html)):
        if tag == "template":
            template_depth = max(template_depth + (1 if kind == "start" else -1), 0)
        elif kind == "start" and tag == next_tag == "style" and not template_depth:
            if _parse_attributes(raw_attrs).get("media", "").strip().lower() in (
                "",
                "all",
                "screen",
            ):
                yield css


def _build_element(
    tag: str, raw_attrs: str, parent: Element, stylesheet: StyleSheet
) -> Element:
    attributes = _parse_attributes(raw_attrs)
    declarations = (
        decl.partition(":")
        for decl in attributes.get("style", "").lower().split(";")
        if decl
    )
    style = {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    hidden = (
        is_closed_dialog or "hidden" in attributes or stylesheet.hides(tag, attributes)
    )
    displayed = (
        parent.displayed
        and tag not in _HIDDEN_TAGS
        and style.get("display", "none" if hidden else "") != "none"
        and (tag == "summary" or not parent.is_folded())
    )
    visible = _VISIBILITIES.get(style.get("visibility"), parent.visible)
    return Element(tag, attributes, style, [], displayed, visible)


class _OpenElements:
    """The stack of open elements, from the root to the current insertion point."""

    def __init__(self, stylesheet: StyleSheet) -> None:
        self.path = [Element("body")]
        self.sheet = stylesheet

    def find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                return depth
            if self.path[depth].tag in scope:
                break
        return 0

    def close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost match in scope and its descendants; return whether one was found."""
        if depth := self.find(tags, scope):
            del self.path[depth:]
        return depth > 0

    def start(self, tag: str, raw_attrs: str = "") -> None:
        """Open an element after applying any implied end and start tags."""
        if tag in _STRUCTURAL_TAGS or (
            tag in _TABLE_PARTS and not self.find(("table",), _TABLE_SCOPE)
        ):
            return
        if tag in _IMPLIED_ENDS:
            self.close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self.close(("p",), _SCOPE)
        if tag in _IMPLIED_PARENTS and not self.find(
            _IMPLIED_PARENTS[tag][0], _TABLE_SCOPE
        ):
            self.start(_IMPLIED_PARENTS[tag][1])
        element = _build_element(tag, raw_attrs, self.path[-1], self.sheet)
        is_self_closing = (
            tag in _VOID or raw_attrs.endswith("/") and self._may_close_itself(tag)
        )
        if not is_self_closing:
            del self.path[MAX_DEPTH:]
        if element.displayed:
            self.path[-1].children.append(element)
        if not is_self_closing:
            self.path.append(element)

    def _may_close_itself(self, tag: str) -> bool:
        return tag in _RAW_TEXT or tag in _FOREIGN or self.find(_FOREIGN, ()) > 0

    def end(self, tag: str) -> None:
        """Close an element. Unmatched end tags are ignored, except for ``</br>`` and ``</p>``."""
        scope = _SCOPE if tag in BLOCKS else _INLINE_SCOPE
        if tag in _TABLE_PARTS or tag == "table":
            scope = _TABLE_SCOPE
        elif tag in _HIDDEN_TAGS:
            scope = ()
        if not self.close((tag,), scope) and tag in ("br", "p"):
            self.start(tag)
            self.close((tag,), scope)

    def text(self, text: str) -> None:
        """Append text to the current element if it would be visible there."""
        parent = self.path[-1]
        if parent.tag in PREFORMATTED and not parent.children:
            text = text.removeprefix("\n")
        if text and parent.visible and not parent.is_folded():
            parent.children.append(text)


def parse_visible_tree(html: str) -> tuple[Element, str | None]:
    """Return the root of a page's visible tree and its first title. Accepts any string."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    css = "\n".join(_extract_screen_styles(html)) if "display" in html.lower() else ""
    open_elements = _OpenElements(StyleSheet(css))
    title = None
    for kind, tag, content in _tokenize(html):
        if kind == "start":
            open_elements.start(tag, content)
        elif kind == "end":
            open_elements.end(tag)
        elif tag == "title" and title is None:
            title = " ".join(content.split())
        else:
            open_elements.text(content)
    return open_elements.path[0], title
