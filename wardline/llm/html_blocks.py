"""Parse a web page into blocks of visible text, each with its position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag categories: block-level, void, ignored (no visible prose) and boilerplate.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# The open elements that each start tag implicitly closes, because their end tags are optional.
_CLOSED_BY = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_CLOSED_BY["tr"] = ["td", "th", "tr"]

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog foot footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}

# Matches a comment, tag or declaration. As in a browser, an unclosed one extends to the end of the page. This
# avoids rescanning, whereas Python's built-in parser can take minutes on a page of malformed tags.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Truncates decimal character references: eight digits already exceed the Unicode range, and thousands fail to parse.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. After parsing, its flags include those inherited from its ancestors."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    silent: bool = False
    link: bool = False
    article: bool = False
    in_article_tag: bool = False
    furniture: bool = False
    holds_landmark: bool = False
    n_chars: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    """The `text` between two block boundaries, its enclosing block `element`, and character counts by element."""

    text: str
    element: Element
    runs: list[tuple[Element, int]]

    def share(self, flag: str) -> float:
        """Return the fraction of the text inside elements with `flag` set."""
        return sum(size for element, size in self.runs if getattr(element, flag)) / sum(
            size for _, size in self.runs
        )


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with entities decoded and whitespace collapsed. Tolerates malformed markup."""
    builder, position = _BlockBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        # Browsers treat </br> as a line break.
        if markup["closes"] and tag != "br":
            builder.close(tag)
        elif tag:
            attributes = _ATTRIBUTE.findall(markup["attributes"])
            builder.open(
                tag, {name.lower(): value.strip("\"'") for name, value in attributes}
            )
            if markup["attributes"].endswith("/") and tag in _IGNORED_TAGS:
                builder.close(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_block()
    _propagate_boilerplate(builder.elements)
    return builder.blocks


class _BlockBuilder:
    def __init__(self) -> None:
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_blocks = [self._current]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[Element, str]] = []

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_CLOSED_BY.get(tag, ())):
                if (
                    self._open_blocks[-1].tag == implied_end_tag
                    and self._current.tag not in _IGNORED_TAGS
                ):
                    self.close(implied_end_tag)
            if not self._current.silent:
                self.end_block()
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS:
            self._current = _build_element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._current)

    def close(self, tag: str) -> None:
        target_open_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_open_count:
            if self._current.tag in _BLOCK_TAGS:
                if not self._current.silent:
                    self.end_block()
                self._open_blocks.pop()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def add_text(self, text: str) -> None:
        if text and not self._current.silent:
            self._pieces.append(
                (self._current, unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            )

    def end_block(self) -> None:
        text = " ".join("".join(piece for _, piece in self._pieces).split())
        if text:
            runs = [(element, len(piece.strip())) for element, piece in self._pieces]
            self.blocks.append(Block(text, self._open_blocks[-1], runs))
            for element, size in runs:
                element.n_chars += size
        self._pieces = []


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    words = set()
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = {
            word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
        }
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    # Keep an article's own header, which contains its headline. A wrapper's class is not enough to identify one,
    # because the wrapper may also contain the site header.
    is_article_header = boilerplate_markers == {"header"} and (
        parent.in_article_tag or not _STORY_WORDS.isdisjoint(words)
    )
    return Element(
        tag,
        parent,
        parent.depth + 1,
        silent=parent.silent or is_hidden or tag in _IGNORED_TAGS,
        link=parent.link or (tag == "a" and "href" in attributes),
        article=parent.article or not _ARTICLE_WORDS.isdisjoint({tag, *words}),
        in_article_tag=parent.in_article_tag or tag == "article",
        furniture=bool(boilerplate_markers) and not is_article_header,
        holds_landmark=tag in ("main", "h1"),
    )


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate the boilerplate flag down the tree, exempting wrappers around the headline and most of the text."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.n_chars += element.n_chars
        element.parent.holds_landmark |= element.holds_landmark
    for element in descendants:
        wraps_page = (
            element.holds_landmark
            and 2 * element.n_chars > root.n_chars
            and element.tag != "header"
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_page
        )
