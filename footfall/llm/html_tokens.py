"""HTML tokenizer that splits a page into tags and text runs, annotated with scope and block.

Like a browser, the parser tolerates unclosed elements, misnested tags and truncated input. It runs
in time linear in the page size.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from footfall.llm.html_marks import (
    BOILERPLATE_ELEMENTS,
    Scope,
    assign_scope_features,
    resolve_scope,
)

# Standard HTML elements, grouped by their effect on text structure.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp "
    "rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
TEXT_BLOCKS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
CONTAINERS = frozenset(
    "address article body center details div html main section summary table tbody td tfoot th "
    "thead tr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = "script|style|title|noscript|template|textarea|iframe|svg"
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": TEXT_BLOCKS
    | CONTAINERS
    | BOILERPLATE_ELEMENTS - {"button", "label", "select"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_INVISIBLE_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
            | [!?/][^>]*+>? | \Z )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """A tag, or a ``text`` run of ``size`` words between tags, in the block at index ``block``.

    ``kind`` is ``<name>`` for a tag, and ``link word``, ``paragraph word`` or ``loose word`` for
    text. Tags of an element that opens a scope have ``is_marked`` set and belong to the outer scope.
    """

    kind: str
    scope: Scope
    block: int
    size: int = 1
    text: str = ""
    is_marked: bool = False


class Page(NamedTuple):
    """A parsed page's tokens and scopes, both in document order."""

    tokens: list[Token]
    scopes: list[Scope]


class _Element(NamedTuple):
    name: str
    scope: Scope
    outer_scope: Scope
    word_kind: str
    is_hidden: bool


def parse_page(html: str) -> Page:
    """Tokenize ``html``, decoding character references and skipping invisible content."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, name, raw_attributes = match.groups()
        if closing_slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), raw_attributes)
    parser.text(html[position:])
    assign_scope_features(parser.page.scopes)
    return parser.page


class _PageParser:
    def __init__(self):
        root_scope = Scope()
        self.page = Page([], [root_scope])
        self._open = [_Element("", root_scope, root_scope, "loose word", False)]
        self._n_open: Counter[str] = Counter()
        self._block = 0

    def text(self, raw_text: str) -> None:
        _, scope, _, kind, is_hidden = self._open[-1]
        if raw_text and not is_hidden:
            text = _decode_entities(raw_text)
            n_words = len(text.split())
            self.page.tokens.append(Token(kind, scope, self._block, n_words, text))
            if kind == "link word":
                scope.n_link_words += n_words
            else:
                scope.n_own_words += n_words

    def start_tag(self, name: str, raw_attributes: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1].name, ()):
            self._close(self._open[-1].name)
        if name in _IMPLICITLY_CLOSED_BY["p"] and self._n_open["p"]:
            self._close("p")
        element = _open_element(self._open[-1], name, raw_attributes)
        if element.scope is not element.outer_scope:
            self.page.scopes.append(element.scope)
        element.scope.holds_headline |= name == "h1"
        self._add_tag(element)
        is_self_closing = raw_attributes == "/" or raw_attributes.endswith(
            ('"/', "'/", " /")
        )
        if name == "br":
            self.text(" ")
        elif name not in _VOID and not is_self_closing:
            self._open.append(element)
            self._n_open[name] += 1

    def end_tag(self, name: str) -> None:
        if self._n_open[name]:
            self._add_tag(self._close(name))
        elif name == "p":
            self._block += 1

    def _close(self, name: str) -> _Element:
        while True:
            element = self._open.pop()
            self._n_open[element.name] -= 1
            if element.name == name:
                return element

    def _add_tag(self, element: _Element) -> None:
        name, scope, outer_scope, _, is_hidden = element
        self._block += name in _IMPLICITLY_CLOSED_BY["p"]
        if not is_hidden:
            is_known_tag = name in INLINE or name in TEXT_BLOCKS or name in CONTAINERS
            kind = f"<{name if is_known_tag else 'other'}>"
            is_marked = scope is not outer_scope
            self.page.tokens.append(
                Token(kind, outer_scope, self._block, is_marked=is_marked)
            )


def _open_element(parent: _Element, name: str, raw_attributes: str) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(raw_attributes)
    }
    declares_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    # Treat a fully hidden page as visible, since a script is expected to reveal it.
    is_hidden = parent.is_hidden or (
        declares_hidden and name not in ("html", "body", "main")
    )
    if name == "a" or parent.word_kind == "link word":
        word_kind = "link word"
    else:
        word_kind = "paragraph word" if name in TEXT_BLOCKS else parent.word_kind
    scope = parent.scope if is_hidden else resolve_scope(parent.scope, name, attributes)
    return _Element(name, scope, parent.scope, word_kind, is_hidden)


def _decode_entities(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Truncate to eight digits: int() rejects thousands of digits, and code points have at most seven.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))
