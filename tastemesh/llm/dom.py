"""Parse HTML pages, including malformed ones, into trees of block elements and text nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Tags grouped by role. Any other tag that isn't inline or skipped is a "box".
KINDS = {
    "text": "",
    "box": "",
    "page": "html body",
    "article": "article",
    "main": "main",
    "section": "section",
    "header": "header hgroup",
    "aside": "address aside dialog footer menu nav",
    "form": "fieldset form",
    "control": "button label legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote figcaption figure pre",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "caption td th",
}
KIND_CODES = {name: code for code, name in enumerate(KINDS)}
HINTS = ["none", "other", "content", "mixed", "boilerplate", "hidden"]
HINT_CODES = {name: code for code, name in enumerate(HINTS)}

_KIND_BY_TAG = {
    tag: KIND_CODES[name] for name, tags in KINDS.items() for tag in tags.split()
}
_INLINE_TAGS = set(
    """a abbr area b base bdi bdo big cite code col data del dfn em embed font head i img input ins
    kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike strong sub
    sup time track tt u var wbr""".split()
)
_SKIPPED_TAGS = set(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Skipped elements that can't contain blocks, and the SVG elements that allow embedded blocks.
_WITHOUT_BLOCKS = {"select", "svg", "title"}
_EMBEDDING = ("desc", "foreignobject")
# Open elements that each start tag implicitly closes. Every block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords commonly found in class, id and role attributes.
_CONTENT_WORDS = set("article body content entry main post prose story text".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination
    popup promo rail recommended related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe tags teaser toolbar topbar widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_EMPTY_COMMENT = re.compile("<!---?>")


class DomTrees(NamedTuple):
    """The nodes of a batch of pages in document order, stored as one array per property.

    Attributes:
        page: Index of the node's page.
        parent: Index of the parent node, or the node's own index for a root.
        depth: Distance from the root.
        kind: The tag's code in `KIND_CODES`.
        hint: The code in `HINT_CODES` inferred from the element's attributes.
        style: An id shared by a page's elements with the same tag and class.
        linked: Number of a text node's characters that are inside links.
        texts: Content of a text node. Empty for elements.
        titles: Title of each page.
    """

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    style: np.ndarray
    linked: np.ndarray
    texts: list[str]
    titles: list[str]


def parse_pages(pages: Iterable[str]) -> DomTrees:
    """Parse HTML pages, decoding character references and collapsing whitespace in text nodes."""
    nodes, texts, titles = [], [], []
    for html in pages:
        parser = _PageParser(len(titles), nodes, texts)
        # HTMLParser rejects unknown marked sections and references with thousands of digits.
        html = _OVERLONG_CHAR_REFERENCE.sub("�", html).replace("<![", "<! [")
        parser.feed(_EMPTY_COMMENT.sub("<!---->", html))
        parser.close()
        titles.append(" ".join("".join(parser.title).split()))
    return DomTrees(*np.array(nodes, np.int64).reshape(-1, 7).T, texts, titles)


class _PageParser(HTMLParser):
    """HTML parser that appends one page's nodes to the batch's shared lists.

    A skipped element and its open descendants are tracked on a separate stack, which is cleared by
    the end tag of that element or of any ancestor.
    """

    def __init__(self, page: int, nodes: list[tuple], texts: list[str]):
        super().__init__()
        self.title = []
        self._page = page
        self._nodes = nodes
        self._texts = texts
        self._open = [("", len(nodes))]
        self._open_tags = Counter()
        self._styles = {}
        self._run = []
        self._linked = 0
        self._in_link = False
        self._unseen = []
        self._unseen_tags = Counter()
        self._inline_tags = Counter()
        nodes.append(
            (page, len(nodes), 0, KIND_CODES["page"], HINT_CODES["none"], 0, 0)
        )
        texts.append("")

    def handle_starttag(self, tag, attrs):
        if self._unseen and tag in _KIND_BY_TAG and self._unseen[0] in _WITHOUT_BLOCKS:
            if not any(map(self._unseen_tags.get, _EMBEDDING)):
                self._end_unseen()
        if (
            self._unseen
            or tag in _SKIPPED_TAGS
            or (attrs and tag in _INLINE_TAGS and _is_hidden(dict(attrs)))
        ):
            if tag not in _VOID_TAGS:
                self._unseen.append(tag)
                self._unseen_tags[tag] += 1
        elif tag in _INLINE_TAGS:
            self._inline_tags[tag] += tag not in _VOID_TAGS
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._run.append(" ")
        else:
            self._end_run()
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_last()
            if tag != "hr":
                self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._unseen:
            if self._unseen_tags[tag]:
                return self._end_unseen(tag)
            if self._open_tags[tag] or self._inline_tags[tag]:
                self._end_unseen()
        if tag in _INLINE_TAGS or tag == "br":
            self._inline_tags[tag] = max(self._inline_tags[tag] - 1, 0)
            self._in_link &= tag != "a"
        elif self._open_tags[tag]:
            self._end_run()
            self._in_link = False
            while self._close_last() != tag:
                pass

    def handle_data(self, data):
        if self._unseen == ["title"]:
            self.title.append(data)
        elif not self._unseen:
            self._run.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def updatepos(self, i, j):
        """Skip line number tracking, which is unused."""
        return j

    def close(self):
        super().close()
        self._end_run()

    def _open_element(self, tag: str, attributes: dict) -> None:
        style = self._styles.setdefault(
            (tag, attributes.get("class")), len(self._styles) + 1
        )
        self._add(
            _KIND_BY_TAG.get(tag, KIND_CODES["box"]),
            _get_hint_code(attributes),
            style,
            0,
            "",
        )
        self._open.append((tag, len(self._nodes) - 1))
        self._open_tags[tag] += 1

    def _end_unseen(self, tag: str | None = None) -> None:
        """Close the innermost skipped element with this tag, or all of them if none matches."""
        while self._unseen:
            self._unseen_tags[closed_tag := self._unseen.pop()] -= 1
            if closed_tag == tag:
                return

    def _close_last(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(
                    KIND_CODES["text"],
                    HINT_CODES["none"],
                    0,
                    min(self._linked, len(text)),
                    text,
                )
            self._run, self._linked = [], 0

    def _add(
        self, kind: int, hint: int, style: int, link_chars: int, text: str
    ) -> None:
        parent, depth = self._open[-1][1], len(self._open)
        self._nodes.append((self._page, parent, depth, kind, hint, style, link_chars))
        self._texts.append(text)


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _get_hint_code(attributes: dict) -> int:
    if not attributes:
        return HINT_CODES["none"]
    if _is_hidden(attributes):
        return HINT_CODES["hidden"]
    attr_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_WORD.findall(attr_text)}
    if words & _BOILERPLATE_WORDS:
        return HINT_CODES["mixed" if words & _CONTENT_WORDS else "boilerplate"]
    return HINT_CODES[
        "content" if words & _CONTENT_WORDS else "other" if words else "none"
    ]
