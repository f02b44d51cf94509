"""Parse a web page into leaf blocks: the text between block-level tags, with its ancestor elements.

Pages are parsed in a single linear-time pass, regardless of markup. The standard library's parser
takes minutes on a few hundred kilobytes of unclosed tags, which every web crawl contains.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Element roles inferred from markup. FURNITURE is the boilerplate surrounding an article.
ARTICLE = "article"
MAIN = "main"
CONTENT = "content"
FURNITURE = "furniture"
HIDDEN = "hidden"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
# Keywords matched against the class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup skip social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post prose story".split())
# Maps each start tag to the open elements it closes implicitly.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+))?""")
# Modifier classes such as ``has-sidebar`` or ``tag-social`` don't indicate the element's role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the blocks from ``first`` to ``end`` (exclusive).

    ``tags`` and ``roles`` include its ancestors'. ``furniture`` is the nearest enclosing
    boilerplate element, which may be the element itself.
    """

    tag: str
    parent: "Element | None"
    tags: frozenset[str]
    roles: frozenset[str | None]
    furniture: "Element | None"
    first: int
    end: int | None = None


class Block(NamedTuple):
    text: str
    link_characters: int
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            parser.add_text(
                unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text
            )
        if tag == "br":
            parser.break_line()
        elif is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and raw text elements get an empty name."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_ENDS and not slash:
            is_self_closing = attributes.endswith("/")
            pos = (
                pos
                if is_self_closing
                else _RAW_TEXT_ENDS[tag].search(html, pos).start()
            )
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[pos:], False, "", ""


class _PageParser:
    """Parser state: the stack of open elements and the blocks extracted so far."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._element = Element("html", None, frozenset(), frozenset(), None, 0)
        # Stack of open tags as (tag, is_block, is_hidden).
        self._open: list[tuple[str, bool, bool]] = []
        self._counts: Counter[str] = Counter()
        self._hiding = self._link_characters = 0
        self._pieces: list[str] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not self._hiding:
            self._pieces.append(text)
            self._after_break &= text.isspace()
            self._link_characters += len(text) if self._counts["a"] else 0

    def break_line(self) -> None:
        """Treat one ``<br>`` as a space and two in a row as a paragraph break, as on older pages."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._pop()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS | {"a"}
        ):
            return

        parent = self._element
        role = _infer_role(
            tag, attributes, bool(parent.roles & {ARTICLE, MAIN, CONTENT})
        )
        in_code = self._counts["pre"] or self._counts["code"]
        is_block = tag in _BLOCK_TAGS or role == FURNITURE and not in_code
        if is_block:
            self.end_block()
            tags = parent.tags | {tag} & _BLOCK_TAGS
            roles = parent.roles | {role}
            element = self._element = Element(
                tag, parent, tags, roles, None, len(self.blocks)
            )
            element.furniture = {FURNITURE: element, MAIN: None}.get(
                role, parent.furniture
            )
        self._open.append((tag, is_block, role == HIDDEN))
        self._counts[tag] += 1
        self._hiding += role == HIDDEN

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_count = self._counts[tag] - 1
        while self._counts[tag] > max(target_count, 0):
            self._pop()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_characters, self._element))
            self._pieces, self._link_characters = [], 0

    def _pop(self) -> None:
        tag, is_block, is_hidden = self._open.pop()
        self._counts[tag] -= 1
        self._hiding -= is_hidden
        if is_block:
            self.end_block()
            self._element.end, self._element = len(self.blocks), self._element.parent


@lru_cache(maxsize=1024)
def _infer_role(tag: str, attributes: str, in_content: bool) -> str | None:
    """Infer a role from the tag and attributes. Headers outside the content are boilerplate."""
    attrs = {
        name.lower(): value.lstrip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = attrs.get("style", "").replace(" ", "").lower()
    if tag in _HIDDEN_TAGS or "hidden" in attrs or "display:none" in style:
        return HIDDEN
    if tag in ("html", "body"):
        return None
    if "main" in (tag, attrs.get("role")):
        return MAIN
    names = _MODIFIER.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_header = tag == "header" or "header" in words
    if (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or is_header
        and not in_content
    ):
        return FURNITURE
    if "article" in (tag, attrs.get("role")):
        return ARTICLE
    return CONTENT if words & _CONTENT_WORDS else None
