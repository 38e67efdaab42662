"""Lenient single-pass HTML parser that reduces a page to its containers and text blocks."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in page layout.
RAW_TEXT_TAGS = set(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article center div main section table td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
PARAGRAPH_TAGS = HEADING_TAGS | PROSE_TAGS
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
OTHER_BLOCK_TAGS = set(
    "details dl fieldset figure hgroup hr ol tbody tfoot thead tr ul".split()
)
WIDGET_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | BOILERPLATE_TAGS | OTHER_BLOCK_TAGS
FORMATTING_TAGS = set("a b big code em font i s small span strike strong tt u".split())

# Open elements that each start tag implicitly closes, since HTML allows omitting their end tags.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as article content or boilerplate.
ARTICLE_WORDS = set("article body content entry main post story text".split())
DISCUSSION_WORDS = set(
    "comment comments commentlist discussion replies reply respond".split()
)
BOILERPLATE_WORDS = DISCUSSION_WORDS | set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog footer gdpr header
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# A class with one of these prefixes describes the element's context or topic rather than its role.
MODIFIER_WORDS = set("category has is no tag with without".split())

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[^\W_]+")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class TagFeatures(NamedTuple):
    """Features of a start tag. ``pattern`` is the ``step`` selector with numbers wildcarded."""

    step: str
    pattern: str
    words: frozenset[str]
    hidden: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``links`` is the number of links directly inside it."""

    tag: str
    traits: TagFeatures
    parent: "Element | None"
    links: int = 0


class Block(NamedTuple):
    """Normalized text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


@dataclass
class Outline:
    """A page's elements (parents before children) and text blocks (in document order)."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    parser = _OutlineParser()
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        parser.text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            parser.start(tag, match["attributes"])
    parser.text(html[position:])
    parser.end_block()
    return parser.page


@lru_cache(maxsize=2**12)
def _extract_tag_features(tag: str, attributes: str) -> TagFeatures:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    names = [*classes, *(attrs.get(name, "") for name in ("id", "role", "itemprop"))]
    tokenized = (
        [word.lower() for word in NAME_WORD_PATTERN.findall(name)] for name in names
    )
    words = {
        w
        for name in tokenized
        if not MODIFIER_WORDS.intersection(name[:1])
        for w in name
    }
    selectors = {f".{c}" for c in classes} or {
        f"#{name}" for name in attrs.get("id", "").split()
    }
    wildcarded = {
        NAME_PART_PATTERN.sub(lambda m: m[0] if m[0].isalpha() else "*", s)
        for s in selectors
    }
    step, pattern = (tag + "".join(sorted(names)) for names in (selectors, wildcarded))
    is_hidden = "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return TagFeatures(step, pattern, frozenset(words), is_hidden)


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool


class _OutlineParser:
    def __init__(self):
        body = Element("body", _extract_tag_features("body", ""), None)
        self.page = Outline([body])
        self._open = [_OpenElement("body", body, False)]
        self._open_counts = {}
        self._parts = []
        self._link_chars = 0
        self._in_link = False

    def text(self, raw: str) -> None:
        if raw and not self._open[-1].muted:
            text = (
                unescape(LONG_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._parts.append(text)
            self._link_chars += self._in_link and len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(
                {"p"} | (HEADING_TAGS if tag in PARAGRAPH_TAGS else set())
            )
            self._end_implied(IMPLIED_END_TAGS.get(tag, ()))
            self.end_block()
        if tag == "br":
            self.text(" ")
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS | FORMATTING_TAGS
        )
        if tag in VOID_TAGS or tag in ("html", "head", "body") or is_self_closing:
            return
        _, element, skip_text = self._open[-1]
        features = _extract_tag_features(tag, attributes)
        if tag in BLOCK_TAGS:
            element = Element(tag, features, element)
            self.page.elements.append(element)
        elif tag == "a":
            element.links += 1
            self._in_link = True
        in_code = self._open_counts.get("pre") or self._open_counts.get("code")
        inline_boilerplate = (
            tag not in BLOCK_TAGS and not in_code and features.words & BOILERPLATE_WORDS
        )
        skip_text = (
            skip_text
            or features.hidden
            or tag in WIDGET_TAGS
            or bool(inline_boilerplate)
        )
        self._open.append(_OpenElement(tag, element, skip_text))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in HEADING_TAGS and self._open[-1].element.tag in HEADING_TAGS:
            tag = self._open[-1].element.tag
        if not self._open_counts.get(tag):
            if tag in ("p", "br"):
                self.text(" ")
            return
        # A formatting end tag must not close a block that was opened after its start tag.
        while tag not in FORMATTING_TAGS or self._open[-1].tag not in BLOCK_TAGS:
            if self._pop() == tag:
                break

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(Block(self._open[-1].element, text, link_chars))
        self._parts, self._link_chars = [], 0

    def _end_implied(self, tags) -> None:
        while self._open[-1].element.tag in tags:
            self.end(self._open[-1].element.tag)

    def _pop(self) -> str:
        tag = self._open[-1].tag
        if tag in BLOCK_TAGS:
            self.end_block()
        self._open.pop()
        self._open_counts[tag] -= 1
        self._in_link &= tag != "a"
        return tag
