"""Parse HTML into lines, one per block of visible text, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li "
    "menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# These have optional end tags, so they don't reliably indicate where text belongs.
DOCUMENT_STRUCTURE_TAGS = frozenset({"html", "head", "body"})
# Maps each start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate is identified by tag or by a keyword in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit advert advertisement advertising adverts alert alertdialog breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer "
    "gdpr menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Classes that describe an element's state or topic rather than its purpose, such as "has-comments" or "tag-cookies".
DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+")
# These keywords indicate the page header when outside an article, and the article's own header when inside one.
HEADER_WORDS = frozenset({"banner", "header", "masthead"})
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A node in the parsed HTML tree.

    ``furniture`` flags boilerplate, and ``unseen`` flags elements whose text is skipped. ``container``, ``block``,
    ``article`` and ``main`` reference the enclosing element of each kind, which may be the element itself.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    container: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    main: "Element | None" = None


@dataclass(frozen=True)
class Line:
    """A block of text with its non-link character count and the number of tags since the end of the previous line.

    A headline is an ``h1`` or any heading that makes up most of the page title.
    """

    text: str
    plain_chars: int
    tags: int
    element: Element
    is_headline: bool


class LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = root = Element("")
        root.container = root.block = root
        self.elements = [root]
        self.lines = []
        self.open_tags = Counter()
        self.parts = []
        self.plain_chars = 0
        self.tags = 0
        self.title = ""

    def read(self, html: str) -> "LineReader":
        self.feed(html)
        self.close()
        self.end_line()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            while tag != "br" and self.current.block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.leave(self.current.block.tag)
        self.tags += 1
        if tag not in VOID_TAGS and tag not in DOCUMENT_STRUCTURE_TAGS:
            self.current = _build_element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self.tags += 1
        if self.open_tags[tag]:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.parts.append(data)
            self.plain_chars += 0 if self.current.in_link else len(data.strip())
        elif self.current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip from ``<![`` to the next ``>`` as browsers do. Some ``HTMLParser`` versions would raise instead."""
        return self.parse_bogus_comment(i, report)

    def leave(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its unclosed descendants. Inline tags never close a visible block."""
        while (
            tag in BLOCK_TAGS
            or self.current.unseen
            or self.current.block is not self.current
        ):
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            block = self.current.block
            is_title = (
                block.tag in HEADINGS
                and 2 * len(text) > len(self.title)
                and text in self.title
            )
            self.lines.append(
                Line(
                    text,
                    self.plain_chars,
                    self.tags,
                    block,
                    block.tag == "h1" or is_title,
                )
            )
            self.tags = 0
        self.parts, self.plain_chars = [], 0


def _build_element(tag: str, attrs: dict[str, str | None], parent: Element) -> Element:
    classes, role, style = (
        attrs.get(name) or "" for name in ("class", "role", "style")
    )
    # Ignore heading ids: they are usually slugs of the heading text, such as "related-work", and don't signal purpose.
    element_id = "" if tag in HEADINGS else attrs.get("id") or ""
    words = {
        word.lower()
        for word in IDENTIFIER_WORD_PATTERN.findall(
            f"{DESCRIPTIVE_CLASS.sub('', classes)} {role} {element_id}"
        )
    }
    in_article = parent.article or parent.main or not words.isdisjoint(ARTICLE_WORDS)
    is_page_header = (
        tag == "header" or not words.isdisjoint(HEADER_WORDS)
    ) and not in_article
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not words.isdisjoint(BOILERPLATE_WORDS)
        or is_page_header
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(style))
    )
    skip_text = (
        parent.unseen
        or is_hidden
        or tag in NON_CONTENT_TAGS
        or (is_boilerplate and tag not in BLOCK_TAGS)
    )
    element = Element(
        tag,
        parent,
        classes,
        is_boilerplate,
        skip_text,
        parent.in_link or (tag == "a" and "href" in attrs),
    )
    element.container = element if tag in CONTAINER_TAGS else parent.container
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.article = parent.article or (element if tag == "article" else None)
    element.main = parent.main or (element if "main" in (tag, role) else None)
    return element
