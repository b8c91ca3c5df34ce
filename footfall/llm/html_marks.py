"""Boilerplate and content markers derived from an element's tag name, class, id and role."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

# Page zones: inside an <article>, inside <main> but outside any <article>,
# or anywhere else.
ARTICLE = "article"
MAIN = "main"
ELSEWHERE = "elsewhere"

# Tag names and class, id or role keywords that indicate boilerplate. Each has a learned weight.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment comments complementary contentinfo dialog disqus foot footer header "
    "masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination "
    "popup promo replies reply share sidebar signup sponsor sponsored subscribe teaser teasers "
    "toolbar topbar trending widget".split()
)
# Ambiguous keywords that may indicate boilerplate or just name the topic of a content section.
_TOPIC_WORDS = frozenset(
    "advertising consent cookie cookies copyright discussion gdpr recommended related responses "
    "search sharing social".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the page rather than the element.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())
_SECTIONS = frozenset("section h1 h2 h3 h4 h5 h6".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Scope:
    """An element that has a marker (``mark``) or starts a zone. ``n_own_words`` excludes links."""

    parent: "Scope | None" = None
    zone: str = ELSEWHERE
    mark: str = ""
    may_be_topic: bool = False
    holds_headline: bool = False
    n_own_words: int = 0
    n_link_words: int = 0
    feature: str = ""


def resolve_scope(parent: Scope, tag: str, attributes: Mapping[str, str]) -> Scope:
    """Return the child scope that an element opens, or ``parent`` if it does not open one."""
    if tag in ("html", "body"):
        return parent
    if tag == "main":
        return Scope(
            parent, ARTICLE if parent.zone == ARTICLE else MAIN, holds_headline=True
        )
    in_article = parent.zone == ARTICLE
    id_words = _words(attributes.get("id", ""))
    words = _words(f"{attributes.get('class', '')} {attributes.get('role', '')}")
    markers = ((words | id_words) & _BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_ELEMENTS)
    if in_article:
        markers.discard("header")  # An article's header contains its headline.
    if in_article and tag == "article":
        markers.add("article")

    marker = min(markers or (words | id_words) & _TOPIC_WORDS, default="")
    if tag == "article":
        return Scope(parent, ARTICLE, marker, holds_headline=not in_article)
    is_section = tag in _SECTIONS or (in_article and marker in id_words)
    return (
        Scope(parent, parent.zone, marker, is_section and not markers)
        if marker
        else parent
    )


def assign_scope_features(scopes: list[Scope]) -> None:
    """Set ``feature`` on each scope that has a marker. Parents must precede their children.

    A marker is a weaker boilerplate signal on an element that encloses most of the page or a
    headline and its article, and on a section of prose that may just be named after its topic.
    """
    n_words = {scope: scope.n_own_words for scope in scopes}
    for scope in reversed(scopes[1:]):
        n_words[scope.parent] += n_words[scope]
        scope.parent.holds_headline |= scope.holds_headline
    for scope in scopes:
        if scope.may_be_topic and scope.n_own_words > scope.n_link_words:
            scope.feature = f"topic {scope.mark} word"
        elif scope.mark and (
            scope.holds_headline or 2 * n_words[scope] > n_words[scopes[0]]
        ):
            scope.feature = f"enclosing {scope.mark} word"
        elif scope.mark:
            scope.feature = f"marked {scope.mark} word"


def _words(attribute_value: str) -> set[str]:
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in attribute_value.split()
    )
    return {
        word
        for words in word_sets
        if words.isdisjoint(_DESCRIPTIVE_WORDS)
        for word in words
    }
