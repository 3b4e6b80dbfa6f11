"""Parsing of possibly malformed HTML into a tree of blocks whose leaves hold the text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Standard HTML elements, grouped by parsing and layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies footer masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Class names that describe an element's topic or context rather than its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S+"
)
# An element with the main heading and more than this fraction of the page's text wraps the article.
WRAPPER_SHARE = 1 / 3
# Elements nested deeper than this are flattened into siblings, as in browsers, and keep their text.
MAX_DEPTH = 128
TEXT = "#text"


@dataclass(eq=False, slots=True)
class Block:
    """A block element with either children or text, with whitespace collapsed to single spaces."""

    tag: str
    # The element's classes and id with digits removed, as those are often page-specific.
    style: str = ""
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    # Number of text characters inside links.
    linked: int = 0
    # The raw class attribute.
    classes: str = ""

    def leaves(self) -> Iterator["Block"]:
        """Yield the blocks that have text, in document order."""
        if self.text:
            yield self
        for child in self.children:
            yield from child.leaves()

    def walk(self) -> Iterator["Block"]:
        """Yield this block and all its descendants, in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def holds(self, tag: str) -> bool:
        """Return whether this block or any descendant has the given tag."""
        return self.tag == tag or any(child.holds(tag) for child in self.children)


def parse_page(html: str) -> tuple[Block, str]:
    """Return the page's visible block tree, without elements marked as boilerplate, and title."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_from(1)
    root = Block(
        "#root", children=_BlockBuilder(builder.root.size).blocks(builder.root, False)
    )
    return root, " ".join(builder.title.split())


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    attributes: dict[str, str | None]
    content: list["_Element | str"] = field(default_factory=list)
    # The subtree's visible text length, and whether it contains a main heading or main region.
    size: int = 0
    has_story: bool = False
    in_code: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("#root", {})
        self.title = ""
        self._open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end(
                {"p"} | HEADING_TAGS if tag in PROSE_TAGS else {"p"},
                CONTAINER_TAGS | INVISIBLE_TAGS,
            )
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        self.end_from(MAX_DEPTH)
        # Sites that reserve h1 for the site name use h2 for article headlines.
        is_headline = tag == "h2" and any(
            ancestor.tag == "article" for ancestor in self._open
        )
        element = _Element(
            tag, dict(attrs), has_story=is_headline or tag in ("h1", "main")
        )
        element.in_code = tag in ("code", "pre") or self._open[-1].in_code
        self._open[-1].content.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        is_inline = tag not in BLOCK_TAGS and tag not in INVISIBLE_TAGS
        if not self._end({tag}, BLOCK_TAGS if is_inline else ()) and (
            tag in BLOCK_TAGS or tag == "br"
        ):
            self._open[-1].content.append(" ")

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        parent.content.append(data)
        parent.size += len(data)
        if parent.tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, per the HTML standard; the base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def end_from(self, depth: int) -> None:
        """Close all open elements at ``depth`` or deeper."""
        while len(self._open) > depth:
            element = self._open.pop()
            if element.tag not in INVISIBLE_TAGS:
                self._open[-1].size += element.size
                self._open[-1].has_story |= element.has_story

    def _end(self, tags: set[str], boundary_tags: set[str] | tuple) -> bool:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self.end_from(depth)
                return True
            if self._open[depth].tag in boundary_tags:
                break
        return False


@dataclass
class _BlockBuilder:
    """Converts elements to blocks, with one leaf for each run of inline content."""

    page_size: int

    def blocks(
        self, element: _Element, in_article: bool, in_link: bool = False
    ) -> list[Block]:
        blocks, text_parts, link_chars = [], [], 0
        for item, is_linked in [
            *self._flow(element, in_article, in_link),
            (None, False),
        ]:
            if isinstance(item, str):
                text_parts.append(item)
                link_chars += len(item) * is_linked
                continue
            if text := " ".join("".join(text_parts).split()):
                blocks.append(Block(TEXT, text=text, linked=min(link_chars, len(text))))
            text_parts, link_chars = [], 0
            if item is not None:
                blocks += self._block(item, in_article, is_linked)
        return blocks

    def _flow(
        self, element: _Element, in_article: bool, in_link: bool
    ) -> Iterator[tuple[_Element | str, bool]]:
        """Yield the element's text nodes and block elements, flattening inline elements."""
        for item in element.content:
            if isinstance(item, str) or item.tag in BLOCK_TAGS:
                yield item, in_link
            elif item.tag == "br":
                yield " ", False
            elif not self._is_furniture(item):
                yield from self._flow(
                    item, in_article, in_link or "href" in item.attributes
                )

    def _block(self, element: _Element, in_article: bool, in_link: bool) -> list[Block]:
        if element.tag == "header" and in_article:
            header = Block(element.tag, children=self.blocks(element, True))
            return [leaf for leaf in header.leaves() if leaf.tag in HEADING_TAGS]
        if self._is_furniture(element):
            return []
        tag = "main" if element.attributes.get("role") == "main" else element.tag
        children = self.blocks(element, in_article or tag == "article", in_link)
        style = " ".join(_split_identifiers(_get_classes_and_id(element)))
        classes = element.attributes.get("class") or ""
        if len(children) == 1 and children[0].tag == TEXT:
            return [
                Block(tag, style, [], children[0].text, children[0].linked, classes)
            ]
        return [Block(tag, style, children, classes=classes)] if children else []

    def _is_furniture(self, element: _Element) -> bool:
        """Return whether the element is hidden or marked as boilerplate.

        Markers such as ``class="sidebar-left"`` are ignored on an element that wraps the article.
        """
        attributes = element.attributes
        if element.tag in INVISIBLE_TAGS or "hidden" in attributes:
            return True
        if "style" in attributes and re.search(
            r"display\s*:\s*none", attributes["style"] or ""
        ):
            return True
        has_boilerplate_marker = (
            element.tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or _has_boilerplate_name(element)
        )
        can_wrap_article = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        is_large = element.size > WRAPPER_SHARE * self.page_size
        return has_boilerplate_marker and not (
            can_wrap_article and element.has_story and is_large
        )


def _has_boilerplate_name(element: _Element) -> bool:
    """Return whether the element's classes or id contain a boilerplate keyword.

    Code is exempt, because classes such as ``comment`` are used there for syntax highlighting.
    """
    if not element.attributes or element.in_code:
        return False
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        _split_identifiers(MODIFIER_CLASS_PATTERN.sub("", _get_classes_and_id(element)))
    )


def _get_classes_and_id(element: _Element) -> str:
    """Return the classes and id. A heading's id is omitted, since it usually repeats its text."""
    element_id = None if element.tag in HEADING_TAGS else element.attributes.get("id")
    return f"{element.attributes.get('class') or ''} {element_id or ''}"


def _split_identifiers(names: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
