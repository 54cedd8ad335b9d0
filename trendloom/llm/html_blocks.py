"""Parse HTML into leaf text blocks, each with the path of its enclosing elements.

The parser makes a single linear-time pass and tolerates unclosed and unmatched tags as browsers do.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Match comments, elements whose content is never page text, declarations, and then ordinary tags.
ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea)(?=[\s/>]){ATTRIBUTE_LIST_PATTERN}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|[!?][^>]*+>?|(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Tags and class name keywords that conventionally identify page sections.
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)
CONTENT_KEYWORDS = set("article content entry main post story".split())
COMMENT_KEYWORDS = set("comment comments discussion replies reply responses".split())
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | set(
    "ad adbox ads adslot advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related search share side sidebar signup social sponsor sponsored subscribe tags teaser "
    "toolbar topbar widget".split()
)

# Elements that end a block. All others are inline, and their text joins the enclosing block.
LINE_BREAK_TAGS = {"br", "hr"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = (
    CONTENT_TAGS
    | BOILERPLATE_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup "
        "html legend li ol option p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)

# Block elements allowed inside a paragraph, and the elements each start tag implicitly closes.
EMBEDDED_TAGS = set(
    "audio button canvas iframe label noscript object select svg template video".split()
)
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(EMBEDDED_TAGS, set()),
}

PATH_BITS = 256


class Path(NamedTuple):
    """An element and its ancestors, with their tags and class keywords hashed into ``bits``.

    The flags are markup heuristics for whether the element is inside an article, a content
    container, or boilerplate ("chrome") such as menus, adverts and comments.
    """

    tag: str = ""
    depth: int = 0
    bits: int = 0
    in_article: bool = False
    in_content: bool = False
    in_chrome: bool = False


class Block(NamedTuple):
    """A text block. ``closed`` and ``opened`` count nesting levels since the previous block."""

    text: str
    path: Path
    link_share: float
    closed: int
    opened: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def feature_bit(name: str) -> int:
    """Hash ``name`` to a single-bit mask in the path feature vector."""
    return 1 << crc32(name.encode()) % PATH_BITS


def _extend_path(parent: Path, tag: str, attributes: str) -> Path:
    attrs = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    # Page-level classes such as "has-sidebar" describe the layout rather than a section.
    words = (
        set()
        if tag in ("html", "body")
        else set(map(str.lower, IDENTIFIER_WORD_PATTERN.findall(identifiers)))
    )
    bits = parent.bits | feature_bit(tag)
    for word in words:
        bits |= feature_bit(f".{word}")

    is_hidden = "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_content = tag in CONTENT_TAGS or not words.isdisjoint(CONTENT_KEYWORDS)
    describes_layout = tag in CONTENT_TAGS or not words.isdisjoint(
        ("has", "no", "with")
    )
    boilerplate_hints = (
        words & (COMMENT_KEYWORDS if describes_layout else BOILERPLATE_KEYWORDS)
        | {tag} & BOILERPLATE_TAGS
    )
    if parent.in_article:
        boilerplate_hints.discard("header")
    # Some sites put the whole page inside one form.
    resets_chrome = tag == "main" or (is_content and parent.tag == "form")
    return Path(
        tag=tag,
        depth=parent.depth + 1,
        bits=bits,
        in_article=parent.in_article or tag == "article",
        in_content=parent.in_content or is_content,
        in_chrome=is_hidden
        or bool(boilerplate_hints)
        or (parent.in_chrome and not resets_chrome),
    )


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [Path()]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.in_link = False
        self.linked = 0
        self.shallowest = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self.pieces.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in LINE_BREAK_TAGS:
            self.end_block()
        elif tag in BLOCK_TAGS and not (
            tag in EMBEDDED_TAGS and attributes.endswith("/")
        ):
            self.end_block()
            while self.stack[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self.stack.append(_extend_path(self.stack[-1], tag, attributes))
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.in_link = False
            while self.open_tags[tag] and self._pop() != tag:
                pass

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            path = self.stack[-1]
            closed = (
                self.blocks[-1].path.depth if self.blocks else 0
            ) - self.shallowest
            link_density = min(self.linked / len(text), 1)
            self.blocks.append(
                Block(text, path, link_density, closed, path.depth - self.shallowest)
            )
            self.shallowest = path.depth
        self.pieces, self.linked = [], 0

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        self.shallowest = min(self.shallowest, len(self.stack) - 1)
        return tag
