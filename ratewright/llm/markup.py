"""Parse a page's HTML into text lines, one per block, each annotated with metadata from the markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Matches a comment, an element with no readable text, a declaration or a tag. Unclosed ones run to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
# A numeric character reference long enough to hit Python's digit limit for integer conversion.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{640,};?")

# The HTML elements that start a new line, that have no end tag, and whose end tag is optional.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""(?:^|["']\s)\s*hidden(?=[\s=]|$)|display\s*:\s*none""", re.IGNORECASE
)


class Element(NamedTuple):
    """An open element. `furniture` is the `number` of the nearest enclosing boilerplate element, or 0 if none."""

    tag: str
    number: int
    block: tuple[
        int, str
    ]  # The nearest block's (parent number, tag), shared by sibling paragraphs.
    furniture: int
    region: str  # "article", "main" or ""
    in_link: bool


class Line(NamedTuple):
    text: str
    block: tuple[int, str]
    furniture: int
    region: str
    is_links: bool


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = " ".join(map("".join, _NAME_ATTRIBUTES.findall(attributes)))
    words = map(str.lower, _NAME_WORDS.findall(names))
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words) or bool(
        _HIDDEN.search(attributes)
    )


class _PageParser:
    """Tracks the open elements of one page, tolerating unclosed tags and unmatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self.stack = [Element("", 0, (0, ""), 0, "", False)]
        self.open_tags = Counter()
        self.elements = 0
        self.pieces: list[tuple[str, Element]] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.end("p")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        if tag in _OPTIONAL_END_TAGS and self.stack[-1].tag == tag:
            self.end(tag)
        parent = self.stack[-1]
        self.elements += 1
        boilerplate_id = (
            self.elements if _is_boilerplate(tag, attributes) else parent.furniture
        )
        if (
            tag in _HEADING_TAGS
            and parent.tag == "header"
            and parent.region == "article"
        ):
            boilerplate_id = self.stack[-2].furniture
        block = (parent.number, tag) if tag in _BLOCK_TAGS else parent.block
        region = (
            tag
            if tag == "article" or (tag == "main" and not parent.region)
            else parent.region
        )
        self.stack.append(
            Element(
                tag,
                self.elements,
                block,
                boilerplate_id,
                region,
                parent.in_link or tag == "a",
            )
        )
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        remaining = self.open_tags.get(tag, 0) - 1
        while 0 <= remaining < self.open_tags[tag]:
            self.open_tags[self.stack.pop().tag] -= 1

    def end_line(self) -> None:
        """Flush the buffered text as a line, taking its metadata from the outermost text.

        Nested boilerplate, such as a button in a paragraph, is dropped.
        """
        if not self.pieces:
            return
        fragments, self.pieces = self.pieces, []
        owners = [element for fragment, element in fragments if not fragment.isspace()]
        if not owners:
            return
        owner = min(owners, key=lambda element: element.furniture)
        raw = [
            fragment
            for fragment, element in fragments
            if element.furniture <= owner.furniture
        ]
        text = " ".join("".join(map(html.unescape, raw)).split())
        link_chars = sum(
            len(fragment) for fragment, element in fragments if element.in_link
        )
        if text:
            self.lines.append(
                Line(
                    text,
                    owner.block,
                    owner.furniture,
                    owner.region,
                    3 * link_chars > 2 * len(text),
                )
            )


def extract_text_lines(page: str) -> list[Line]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    page = _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", page)
    parser = _PageParser()
    position = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.pieces.append((page[position : markup.start()], parser.stack[-1]))
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.pieces.append((page[position:] + " ", parser.stack[-1]))
    parser.end_line()
    return _unmark_wrapper(parser.lines)


def _unmark_wrapper(lines: list[Line]) -> list[Line]:
    """Clear the boilerplate flag of an element that contains the headline and most of the text.

    Such an element wraps the main content, even if it is a form or has a class like `has-sidebar`.
    """
    headline_containers = {line.furniture for line in lines if line.block[1] == "h1"}
    if not headline_containers or 0 in headline_containers:
        return lines
    sizes = Counter()
    for line in lines:
        sizes[line.furniture] += len(line.text)
    wrapper, size = sizes.most_common(1)[0]
    if wrapper not in headline_containers or 2 * size <= sizes.total():
        return lines
    return [
        line._replace(furniture=0) if line.furniture == wrapper else line
        for line in lines
    ]
