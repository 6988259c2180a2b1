"""Detect boilerplate HTML elements from their tags and attributes."""

import re
from enum import Enum

from tabtrail.llm.html_tree import HEADING_TAGS, Node

_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Keywords in a class, id or role that indicate reader comments, menus, sidebars, notices or ads.
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commentlist comments disqus kommentar "
    "kommentare replies reply".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert anzeige banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "publicidad publicite related share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar werbung widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Generic position and layout words, which don't change the meaning of a class, id or role name.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box btn button buttons container content form global "
    "icons inline inner item left link links list main page panel posts primary reader right "
    "section site slot stories text thread top unit user wrap wrapper".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)


class ElementRole(Enum):
    """Markup-based classification of an element as content, ambiguous or boilerplate."""

    CONTENT = "nothing speaks against it"
    DOUBTFUL = (
        "a name has a telling word among others, as in related-work or ad-leaderboard"
    )
    FURNITURE = (
        "it is hidden, or its tag or a whole name says that it surrounds the article"
    )


def classify_element(
    element: Node, in_article: bool, wraps_article: bool
) -> ElementRole:
    """Classify an element by its tag, visibility and class, id and role names.

    A header inside an article belongs to the article. Forms and names such as ``has-sidebar`` can
    also wrap whole pages, so they aren't treated as boilerplate when ``wraps_article`` is true.
    """
    if element.tag in _NON_CONTENT_TAGS:
        return ElementRole.FURNITURE
    names = [{"header"}] if element.tag == "header" else []
    for attribute, *value_groups in _ATTRIBUTE_PATTERN.findall(element.attributes):
        attribute, value = attribute.lower(), "".join(value_groups)
        if (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return ElementRole.FURNITURE
        # Ignore heading ids, which are usually generated from the heading text.
        if (
            attribute in ("class", "role")
            or attribute == "id"
            and element.tag not in HEADING_TAGS
        ):
            names += [
                set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
                for name in value.split()
            ]
    words = set().union(*names)
    # Comment sections can have headlines and most of the text, so check before wraps_article.
    if words and words <= _COMMENT_WORDS:
        return ElementRole.FURNITURE
    if wraps_article:
        return ElementRole.CONTENT
    matched_keywords = words & _BOILERPLATE_WORDS
    if in_article or words & _ARTICLE_WORDS:
        matched_keywords.discard("header")
    has_boilerplate_name = any(
        name & matched_keywords and name - matched_keywords <= _LAYOUT_WORDS
        for name in names
    )
    if has_boilerplate_name or element.tag == "form":
        return ElementRole.FURNITURE
    return ElementRole.DOUBTFUL if matched_keywords else ElementRole.CONTENT
