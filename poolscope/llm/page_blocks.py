"""Web pages as the sequence of their leaf blocks: each block's text and where in the page it stands."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block of text; all others run on within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split())
#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset("head title script style noscript template svg iframe object select textarea button datalist".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SECTION_TAGS = frozenset("article aside dialog footer form header main nav section".split())
# a start tag that ends an open element of these kinds, as browsers do where the end tag is missing
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPAN = re.compile(r"[^\W_]+")


class Block(NamedTuple):
    text: str
    #: Names of the elements around the text, and the words of their classes and ids.
    around: frozenset[str]
    #: Those of the nearest element that has a class or id or is a section by its name.
    near: frozenset[str]
    tag: str
    #: Number of the element that the block's own element lies in.
    parent: int
    linked: int


class _Open(NamedTuple):
    tag: str
    names: frozenset[str]
    near: frozenset[str]
    number: int


class _Reader(HTMLParser):
    """Collects the text between the borders of blocks, and keeps the path of open elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path = [_Open("", frozenset(), frozenset(), 0)]
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = self.hidden = self.links = self.count = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            blocks = [e for e in self.path if e.tag in BLOCK_TAGS]
            self.blocks.append(Block(text, self.path[-1].names, self.path[-1].near, blocks[-1].tag if blocks else "",
                                     blocks[-2].number if len(blocks) > 1 else 0, self.linked))
        self.pieces, self.linked = [], 0

    def _leave(self, depth: int) -> None:
        """Close the elements from ``depth`` on."""
        if any(e.tag in BLOCK_TAGS for e in self.path[depth:]):
            self.flush()
        for element in self.path[depth:]:
            self.hidden -= element.tag in HIDDEN_TAGS
            self.links -= element.tag == "a"
        del self.path[depth:]

    def _last(self, tags: set[str] | frozenset[str], stop: frozenset[str] = frozenset()) -> int | None:
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                return depth
            if self.path[depth].tag in stop:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if self.hidden:  # the head was not closed
                self._leave(self._last({"head"}) or len(self.path))
            self.flush()
            paragraph = self._last({"p"}, BLOCK_TAGS)
            if paragraph:
                self._leave(paragraph)
        if tag in _ENDS:
            before = self._last(_ENDS[tag], frozenset({"ul", "ol", "menu", "dl", "table"}))
            if before:
                self._leave(before)
        if tag in _VOID_TAGS:
            self.pieces.append(" " if tag in ("br", "wbr", "img", "input") else "")
            return
        given = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        own = {"." + w.lower() for part in _SPAN.findall(given) for w in _NAME_PART.findall(part)}
        self.count += 1
        near = frozenset(own | {tag}) if own or tag in _SECTION_TAGS else self.path[-1].near
        self.path.append(_Open(tag, self.path[-1].names | own | {tag}, near, self.count))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements close themselves

    def handle_endtag(self, tag: str) -> None:
        inline = tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS
        depth = self._last({tag}, BLOCK_TAGS if inline else frozenset())
        if depth:
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single."""
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and (html[last + 1:last + 2].isalpha() or html[last + 1:last + 2] == "/"):
        html = html[:last]  # the page was cut off inside a tag
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def block_features(block: Block) -> list[str]:
    """What the model may use of a block: its surroundings, and the shape of its text."""
    text, size = block.text, len(block.text)
    linked = "most" if 2 * block.linked > size else "some" if block.linked else "none"
    return ["any", "own " + block.tag, f"size {min(size.bit_length(), 9)}", "links " + linked, "end " + (text[-1] if text[-1] in ".!?:|" else ""),
            "mark" if text[0] in "©®™" else "no mark", *block.around,
            *("near " + n for n in block.near or ("nothing",))]
