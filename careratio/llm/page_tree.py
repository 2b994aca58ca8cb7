"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag categories: block-level, void (no end tag), ignored (never contain article text) and
# boilerplate.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Keywords in a class, id or role that indicate boilerplate, layout, content or a page wrapper.
# Layout keywords also mark boilerplate, except for `header` combined with a content keyword.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead modal
    newsletter pager pagination popup promo related replies reply share sharing sponsor sponsored
    subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """alert aside banner dialog header menu nav navbar navigation notice search sidebar social
    toolbar widget""".split()
)
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)
_WRAPPER_WORDS = frozenset("container layout wrap wrapper".split())

# Compound boilerplate names such as `commentlist` or `mainmenu`, plus the German, French and
# Spanish words for comments and ads.
_BOILERPLATE_COMPOUND = re.compile(
    r"""(?:ad|comments?|cookie|related|share|social)
        (?:area|banner|bar|block|box|buttons|form|links|list|notice|posts|section|slot|unit)
    | (?:left|main|page|right|side|site|sub|top)(?:bar|footer|menu|nav|sidebar)
    | kommentare? | werbung | commentaires? | publicite | comentarios? | publicidad""",
    re.VERBOSE,
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)[-_].|[-_](?:allowed|closed|disabled|enabled|false|open|true)$"
)
_SCREEN_READER_CLASSES = frozenset("screen-reader-text sr-only visually-hidden".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. The counts include all descendants and are populated during scoring."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False
    is_muted: bool = False
    may_wrap_page: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)


@dataclass(frozen=True, slots=True)
class Block:
    """A whitespace-normalized text block with its enclosing element and link character count."""

    element: Element
    text: str
    link_chars: int


def _build_element(tag: str, parent: Element, attributes: dict[str, str]) -> Element:
    classes = attributes.get("class", "")
    # A heading's id is usually generated from its text, so it does not indicate its purpose.
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    names = " ".join([classes, element_id, attributes.get("role", "")])
    # Ignore classes like `has-sidebar`, which describe an element's state or topic, not its role.
    semantic_names = " ".join(
        name for name in names.split() if not _STATE_CLASS.search(name)
    )
    words = {word.lower() for word in _NAME_WORD.findall(semantic_names)}
    is_content = tag in ("article", "main") or bool(words & _CONTENT_WORDS)
    layout_words = words & _LAYOUT_WORDS
    has_boilerplate_name = bool(
        words & _BOILERPLATE_WORDS
        or layout_words - {"header"}
        or layout_words
        and not is_content
    )
    has_boilerplate_name |= any(map(_BOILERPLATE_COMPOUND.fullmatch, words))
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or has_boilerplate_name
        and tag not in ("html", "body", "main")
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_hidden |= not _SCREEN_READER_CLASSES.isdisjoint(classes.split())
    is_ignored = tag in _IGNORED_TAGS or is_hidden and tag not in ("html", "body")
    is_ignored |= is_boilerplate and tag not in _BLOCK_TAGS
    is_wrapper = (
        is_content and bool(words & _WRAPPER_WORDS) and not words & _BOILERPLATE_WORDS
    )
    return Element(
        tag,
        parent,
        classes,
        is_boilerplate,
        is_content,
        is_ignored,
        is_wrapper or tag == "form",
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [Element("page")], []
        self._current = self.elements[0]
        self._open: list[Element] = []
        self._open_tags = Counter()
        self._muted = 0
        self._anchor_links = False
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self.handle_endtag(self._current.tag)
        if tag == "a":
            self.handle_endtag(tag)
            self._anchor_links = any(name == "href" for name, _ in attrs) or not attrs
        if tag == "main":
            # These elements cannot contain `main`, so assume their end tags are missing.
            for unclosed_tag in ("aside", "header", "nav"):
                self.handle_endtag(unclosed_tag)
        if not self._muted and (
            tag in _BLOCK_TAGS or tag == "br" and self._after_break
        ):
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        # Inside a code block, classes such as `comment` are only for syntax highlighting.
        attributes = (
            {}
            if self._open_tags["pre"]
            else {name: value or "" for name, value in attrs}
        )
        element = _build_element(tag, self._current, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._muted += element.is_muted
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._current = element

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            element = self._open.pop()
            if element is self._current:
                if not self._muted:
                    self.end_block()
                self._current = element.parent
            self._open_tags[element.tag] -= 1
            self._muted -= element.is_muted
            if element.tag == tag:
                break

    def handle_data(self, data):
        if not self._muted:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"] and self._anchor_links:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Skip `<![...` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        """Flush the buffered text into a new block, discarding it if blank."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return block-level elements (parents first) and visible text blocks in document order.

    A single `<br>` becomes a space, and two in a row end a block.
    """
    builder = _TreeBuilder()
    # Truncate long numeric character references, since Python rejects integers with thousands of
    # digits. Eight digits already exceed the largest code point.
    builder.feed(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks
