"""The few things taken from one HTML page. These run inside tasks; see ``pages`` for the jobs around them."""

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder

# From the HTML standard: elements without an end tag, and elements whose start ends an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_CLOSING_TAGS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p "
    "pre section table ul".split()
)


class ListingLayout(NamedTuple):
    """Where a site's listing pages keep things. Elements are written ``tag`` or ``tag.class``."""

    block: str
    time: str
    summary: str
    title_attribute: str | None = None


class _PageParser(HTMLParser):
    """Feeds the standard library's tolerant tokenizer into an element tree, closing what pages leave open."""

    def __init__(self):
        super().__init__()
        self._tree = TreeBuilder()
        self._open = []
        self._open_counts = Counter()
        self._tree.start("page", {})

    def handle_starttag(self, tag, attributes):
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        if (
            tag == "li"
            and next(
                (name for name in reversed(self._open) if name in ("li", "ul", "ol")),
                None,
            )
            == "li"
        ):
            self.handle_endtag("li")
        self._tree.start(
            tag, {name: value or "" for name, value in reversed(attributes)}
        )
        self._open.append(tag)
        self._open_counts[tag] += 1
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        closed = None
        while self._open_counts[tag] and closed != tag:
            closed = self._tree.end(self._open.pop()).tag
            self._open_counts[closed] -= 1

    def handle_data(self, data):
        if not self._open or self._open[-1] not in ("script", "style"):
            self._tree.data(data)

    def read(self, html: str) -> Element:
        try:
            self.feed(html)
            self.close()
        except (AssertionError, ValueError):
            # The tokenizer gives up on some malformed declarations. What came before them is still good.
            pass
        while self._open:
            self._tree.end(self._open.pop())
        return self._tree.end("page")


def _find_elements(parent: Element, selector: str) -> Iterator[Element]:
    tag, _, class_name = selector.partition(".")
    return (
        found
        for found in parent.iter(tag)
        if not class_name or class_name in found.get("class", "").split()
    )


def _find_first_text(parent: Element, selector: str) -> str | None:
    return next(
        ("".join(found.itertext()) for found in _find_elements(parent, selector)), None
    )


def parse_listing_blocks(html: str, layout: ListingLayout) -> Iterator[tuple]:
    """Number, link, title, time, summary, position and page topic of each block that has an anchor."""
    page = _PageParser().read(html)
    topic = _find_first_text(page, "h1")
    for block_no, block in enumerate(_find_elements(page, layout.block), start=1):
        if (anchor := block.find(".//a")) is not None:
            title = (
                anchor.get(layout.title_attribute)
                if layout.title_attribute
                else "".join(anchor.itertext())
            )
            time = _find_first_text(block, layout.time)
            summary = _find_first_text(block, layout.summary)
            yield block_no, anchor.get("href"), title, time, summary, block.get(
                "data-pos"
            ), topic


def find_first_link(html: str, prefix: str) -> str | None:
    """The first anchor target that starts with ``prefix``."""
    targets = (anchor.get("href", "") for anchor in _PageParser().read(html).iter("a"))
    return next((target for target in targets if target.startswith(prefix)), None)
