"""Split an HTML page into text blocks in linear time, even if the markup is malformed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import chain, count
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_NAME_WORD = re.compile("[a-z]+")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_PARAGRAPH_TAGS = frozenset("blockquote li ol p pre ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog disclaimer disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

# Boilerplate keywords that also appear on full-page wrappers, as in "content-sidebar-wrap".
_PAGE_CHROME_NAMES = frozenset(
    "footer header menu nav navbar navigation sidebar".split()
)

# Words commonly used in the ids of structural page elements.
_STRUCTURAL_WORDS = _BOILERPLATE_NAMES | frozenset(
    """area article articles bar block body bottom box container content entry left links list main page post
    posts reader readers right section site slot story text thread title top user wrap wrapper""".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
_MAIN_NAME = re.compile(r"main|(?:main[-_]*)?content")

# Class names such as "has-sidebar" describe the surrounding page, not the element itself.
_LAYOUT_NAME = re.compile(r"(?:has|no|with|layout|category|tag)[-_]")

_MAIN, _ARTICLE = 1, 2

# A boilerplate element is dominant if its text length exceeds this multiple of the non-boilerplate text length.
_DOMINANCE_RATIO = 4


@dataclass(frozen=True)
class Block:
    """A paragraph, heading, list item or table cell."""

    text: str
    link_chars: int
    heading: str  # enclosing heading tag, or empty if there is none
    article_depth: int  # 2 inside an article, 1 inside the page's main region, else 0
    section: (
        int | None
    )  # for a paragraph, the index of the element containing it and its siblings


class _BoilerplateElement(NamedTuple):
    """An element whose markup identifies it as boilerplate."""

    number: int
    doubtful: bool  # whether its name could also belong to a full-page wrapper


@dataclass(frozen=True)
class _Context:
    """Parser state inherited by an element's children."""

    box: _BoilerplateElement | None = None  # innermost enclosing boilerplate element
    in_form: bool = False
    in_article_header: bool = False
    in_link: bool = False
    in_code: bool = False
    heading: str = ""
    article_depth: int = 0
    section: int = 0
    in_paragraph: bool = False

    @property
    def is_content(self) -> bool:
        """Whether text here can be content. Forms and non-heading text in article headers are excluded."""
        return not (self.in_form or (self.in_article_header and not self.heading))

    def inside(self, tag: str, attribute_text: str, element_index: int) -> _Context:
        """Return the context for a child element, identified within the page by ``element_index``."""
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        # In code, class names such as "comment" are only for syntax highlighting.
        names = (
            []
            if self.in_code or tag in ("html", "body")
            else _get_element_names(tag, attributes)
        )
        words = {
            word
            for name in names
            if not _LAYOUT_NAME.match(name)
            for word in _NAME_WORD.findall(name)
        }
        is_article = tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names))
        is_main = tag == "main" or any(map(_MAIN_NAME.fullmatch, names))
        depth = _ARTICLE if is_article else _MAIN if is_main else 0
        is_section = tag in _BLOCK_TAGS and tag not in _PARAGRAPH_TAGS
        is_header = tag == "header" or "header" in words
        return _Context(
            box=self._box_inside(tag, words, _is_hidden(attributes), element_index),
            # Some sites wrap the whole page in a form, so an article or main region resets the flag.
            in_form=(self.in_form or tag == "form") and not depth,
            in_article_header=(
                self.in_article_header or (is_header and self.article_depth > 0)
            )
            and not is_article,
            in_link=self.in_link or (tag == "a" and "href" in attributes),
            in_code=self.in_code or tag in ("pre", "code"),
            heading=tag if tag in _HEADINGS else self.heading,
            article_depth=max(self.article_depth, depth),
            section=element_index if is_section else self.section,
            in_paragraph=tag in _PARAGRAPH_TAGS
            or (self.in_paragraph and not is_section),
        )

    def _box_inside(
        self, tag: str, words: set[str], hidden: bool, element_index: int
    ) -> _BoilerplateElement | None:
        if tag == "main":
            return None
        allowed = {"header"} if self.article_depth else set()
        if hidden or (tag in _BOILERPLATE_TAGS and tag not in allowed):
            return _BoilerplateElement(element_index, doubtful=False)
        if keywords := (words & _BOILERPLATE_NAMES) - allowed:
            return _BoilerplateElement(
                element_index,
                doubtful=keywords <= _PAGE_CHROME_NAMES
                and (self.box is None or self.box.doubtful),
            )
        return self.box


def _get_element_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return an element's classes, roles and id in lowercase, converting camelCase to kebab-case."""
    if not attributes:
        return []
    element_id, aria_label, *other_names = (
        _CAMEL_CASE_BOUNDARY.sub("-", attributes.get(key, "")).lower()
        for key in ("id", "aria-label", "class", "role", "itemprop")
    )
    # The id of a heading or section is often a slug of the heading text, as in "binary-search".
    if (tag in _HEADINGS or tag == "section") and not _STRUCTURAL_WORDS.issuperset(
        _NAME_WORD.findall(element_id)
    ):
        element_id = ""
    return " ".join(
        [
            element_id,
            aria_label if aria_label in _BOILERPLATE_NAMES else "",
            *other_names,
        ]
    ).split()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


class _OpenElements:
    """The stack of open elements. An end tag also closes any unclosed descendants."""

    def __init__(self) -> None:
        self._stack = [("", _Context())]
        self._n_open: Counter[str] = Counter()
        self._numbers = count(1)

    @property
    def context(self) -> _Context:
        return self._stack[-1][1]

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        if tag == "a" or (
            tag in ("li", "td", "th", "dd", "dt") and self._stack[-1][0] == tag
        ):
            self.end(tag)
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._stack.append(
                (tag, self.context.inside(tag, attributes, next(self._numbers)))
            )
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        n_outer = self._n_open[tag] - 1
        while self._n_open[tag] > max(n_outer, 0):
            self._n_open[self._stack.pop()[0]] -= 1


def split_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, excluding scripts, styles and boilerplate elements.

    A block ends at a block-level tag or two consecutive ``<br>`` tags. A single ``<br>`` becomes a space.
    """
    runs: list[list[tuple[str, _Context]]] = [[]]
    elements = _OpenElements()
    position = 0
    after_break = False
    for markup in _MARKUP.finditer(html):
        text = html[position : markup.start()]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        after_break = after_break and not text.strip()
        if text or tag == "br":
            runs[-1].append((text + " " * (tag == "br"), elements.context))
        if runs[-1] and (tag in _BLOCK_TAGS or (tag == "br" and after_break)):
            runs.append([])
        after_break = after_break or tag == "br"
        if markup["closing"]:
            elements.end(tag)
        elif tag:
            elements.start(tag, markup["attributes"])
    runs[-1].append((html[position:], elements.context))
    wrapper = _find_content_wrapper(chain.from_iterable(runs))
    return [block for run in runs if (block := _build_block(run, wrapper))]


def _find_content_wrapper(
    fragments: Iterable[tuple[str, _Context]],
) -> _BoilerplateElement | None:
    """Find the misnamed or unclosed boilerplate element, if any, that wraps the main content.

    The two signals are an ``h1`` title and article markup. The non-boilerplate part of the page must
    have neither, and less text. An element needs both signals, or one if it is ``doubtful`` and
    exceeds ``_DOMINANCE_RATIO``.
    """
    n_chars: Counter[_BoilerplateElement | None] = Counter()
    signals: defaultdict[_BoilerplateElement | None, set[str]] = defaultdict(set)
    for text, context in fragments:
        if not context.is_content or not text.strip():
            continue
        if context.heading == "h1":
            signals[context.box].add("title")
        if context.article_depth:
            signals[context.box].add("article")
        if not (context.heading or context.in_link):
            n_chars[context.box] += len(text.strip())
    if None in signals:
        return None

    def is_candidate(element: _BoilerplateElement) -> bool:
        if len(signals[element]) == 2:
            return n_chars[element] > n_chars[None]
        return element.doubtful and n_chars[element] > _DOMINANCE_RATIO * n_chars[None]

    return max(
        filter(is_candidate, signals),
        key=lambda element: (len(signals[element]), n_chars[element]),
        default=None,
    )


def _build_block(
    run: list[tuple[str, _Context]], wrapper: _BoilerplateElement | None
) -> Block | None:
    fragments = [
        (_decode_entities(text), context)
        for text, context in run
        if context.box == wrapper and context.is_content
    ]
    text = " ".join("".join(fragment for fragment, _ in fragments).split())
    if not text:
        return None
    link_chars = sum(
        len(" ".join(fragment.split()))
        for fragment, context in fragments
        if context.in_link
    )
    first = next(context for fragment, context in fragments if fragment.strip())
    return Block(
        text,
        link_chars,
        first.heading,
        first.article_depth,
        first.section if first.in_paragraph else None,
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing excessively long decimal references with U+FFFD."""
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text
