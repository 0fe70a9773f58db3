"""Extract a page's visible text as one line per block, and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles inferred from the markup: unclassified, article prose, or boilerplate.
UNMARKED, PROSE, FURNITURE = range(3)


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by how they affect text extraction.
_INLINE = _name_set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr"""
)
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT = _name_set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video"""
)
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE = _HEADINGS | _name_set("blockquote caption dd dt figcaption li p pre td th")
_BOILERPLATE = _name_set("aside dialog footer form menu nav")
# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = _name_set("dd dt li td th tr")

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sharing sidebar social
    sponsor sponsored subscribe toolbar topbar widget"""
)
# Classes that describe the layout or topic (e.g. "has-sidebar") or part of an article
# (e.g. "post-header") do not indicate boilerplate.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S*|\b(?:article|entry|post|story)[-_]+header"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MENU_LINK_SHARE = 0.75


def extract_text_lines(html: str) -> tuple[list[str], list[int]]:
    """Return a page's non-empty text blocks in order, with whitespace collapsed, and their roles.

    A block is boilerplate if its tags, ARIA roles or class names indicate so, or if it is mostly
    links. If the page has an article or main section containing an ``h1`` or the longest block,
    everything outside that section is boilerplate too.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    blocks = parser.blocks
    if all(block.context.furniture for block in blocks):
        # Some sites wrap the whole page in a form, or in an element with a misleading name.
        blocks = [block.unwrapped() for block in blocks]
    candidates = [block for block in blocks if not block.context.furniture]
    max_length = max((len(block.text) for block in candidates), default=0)
    main_blocks = (
        block
        for block in candidates
        if block.context.headline or len(block.text) == max_length
    )
    min_content_level = max((block.context.content for block in main_blocks), default=0)
    return [block.text for block in blocks], [
        block.role(min_content_level) for block in blocks
    ]


class _Context(NamedTuple):
    """Parser state inherited from the currently open elements.

    ``content`` is 2 inside an article, 1 elsewhere in the main section, and 0 otherwise.
    ``furniture`` counts the open boilerplate elements, and ``wrappers`` counts how many of those
    enclose the article or main section.
    """

    tag: str = ""
    unseen: bool = False
    linked: bool = False
    prose: bool = False
    headline: bool = False
    content: int = 0
    furniture: int = 0
    wrappers: int = 0

    def enter(self, tag: str, attributes: dict[str, str | None]) -> _Context:
        role = attributes.get("role")
        content_level = 2 if "article" in (tag, role) else int("main" in (tag, role))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        return _Context(
            tag,
            self.unseen or tag in _NON_TEXT or bool(is_hidden),
            self.linked or tag == "a" and "href" in attributes,
            self.prose or tag in _PROSE,
            self.headline or tag == "h1",
            max(self.content, content_level),
            self.furniture + self._marks_furniture(tag, attributes),
            self.furniture if content_level and not self.content else self.wrappers,
        )

    def _marks_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in _BOILERPLATE or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        words = {tag}
        if ("class" in attributes or "id" in attributes) and tag not in (
            "html",
            "body",
            "main",
        ):
            # A heading's id usually just repeats its text.
            element_id = None if tag in _HEADINGS else attributes.get("id")
            names = _DESCRIPTIVE_CLASS.sub(
                "", f"{attributes.get('class') or ''} {element_id or ''}"
            )
            words.update(word.lower() for word in _NAME_WORD.findall(names))
        return (
            not words.isdisjoint(_BOILERPLATE_WORDS)
            or "header" in words
            and not self.content
        )


class _Block(NamedTuple):
    text: str
    context: _Context
    link_share: float

    def unwrapped(self) -> _Block:
        context = self.context
        return self._replace(
            context=context._replace(furniture=context.furniture - context.wrappers)
        )

    def role(self, min_content_level: int) -> int:
        if self.context.furniture or self.context.content < min_content_level:
            return FURNITURE
        if self.context.prose and self.context.content == 2:
            return PROSE
        return FURNITURE if self.link_share > _MENU_LINK_SHARE else UNMARKED


class _BlockParser(HTMLParser):
    """Collects text blocks, inferring omitted end tags and ignoring unmatched ones."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self._open = [_Context()]
        self._n_open: Counter[str] = Counter()
        self._parts: list[tuple[str, _Context]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._breaks_text(tag):
            self._end_block()
            if tag != "br":
                self._close("p")
            if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        if tag not in _VOID:
            self._open.append(self._open[-1].enter(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._breaks_text(tag):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a browser; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _breaks_text(self, tag: str) -> bool:
        return tag not in _INLINE and tag not in _NON_TEXT and not self._open[-1].unseen

    def _close(self, tag: str) -> None:
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(n_remaining, 0):
            self._n_open[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if contexts := [context for data, context in parts if data.strip()]:
            # Drop inline boilerplate such as ads; the block is boilerplate only if every part is.
            block_context = min(contexts, key=lambda context: context.furniture)
            retained_parts = [
                part for part in parts if part[1].furniture <= block_context.furniture
            ]
            text = " ".join("".join(data for data, _ in retained_parts).split())
            n_link_chars = sum(
                len(data.strip()) for data, context in retained_parts if context.linked
            )
            self.blocks.append(_Block(text, block_context, n_link_chars / len(text)))
