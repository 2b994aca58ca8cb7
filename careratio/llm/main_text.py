"""Extract the main article text from web pages by scoring the element tree.

Each paragraph gets points for its length and comma count, which propagate to its nearest ancestors
with decreasing weights. An element's score is its points discounted by its link density. The
top-scoring container is kept, along with siblings that score high enough or look like prose.
"""

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.llm.page_tree import HEADING_TAGS, Block, Element, parse
from careratio.llm.texts import decoded, map_texts

# Weights for propagating a paragraph's points to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score multiplier for elements whose tag, class, id or role indicates content.
CONTENT_BONUS = 2.0

# A sibling is kept if it reaches this fraction of the top score and also the minimum score, which
# is set above that of a single plain paragraph.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 5

# A block with less text than this may be a byline or a date.
MIN_PARAGRAPH_CHARS = 100

_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "section",
    "table",
    "ul",
}
_LIST_TAGS = frozenset({"div", "dl", "ol", "section", "table", "ul"})
_LIST_CHILD_TAGS = frozenset({"dd", "li", "tbody", "tfoot", "thead", "tr"})

# Headings that introduce reader comments or related articles.
_TRAILING_SECTION_HEADING = re.compile(
    r"""(?:(?P<readers>\d+\ (?:comments?|replies|responses?) | (?:readers?'?\ |user\ )comments
        | comments\ \(\d+\) | leave\ a\ (?:comment|reply))
    | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like
    | (?P<ambiguous>comments)):?""",
    re.IGNORECASE | re.VERBOSE,
)

# Text patterns for boilerplate that has no identifying class: ad labels, teaser prefixes for links
# to other articles, and copyright, cookie or newsletter notices.
_ADVERT_LABEL = re.compile(
    r"\W{0,3}(?:advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad)\W{0,3}",
    re.IGNORECASE,
)
_TEASER = re.compile(
    r"(?:read (?:also|more|next)|related|share(?: this| on)?):", re.IGNORECASE
)
_NOTICE = re.compile(
    r"(?:copyright )?(?:©|\(c\) \d{4})|copyright \d{4}|(?:we use|this (?:web)?site uses) cookies"
    r"|(?:sign up for|subscribe to) our newsletter",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for each row, including duplicates.

    `n_chars` counts code points. The text is empty if `html` is null, empty or only boilerplate.
    """
    text = map_texts(lambda data: main_text(decoded(data)), "html", "string")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    If several elements tie for the top score, the first is used.
    """
    elements, blocks = parse(html)
    blocks = _remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    _accumulate_content_scores(elements, blocks)
    top_candidate = max(elements, key=_score)
    article = _find_enclosing_article(top_candidate)
    container = _expand_container(article or top_candidate, blocks)
    included = {container}
    notices = _find_notices(blocks)
    for element in elements:
        if element.parent in included:
            should_include = (
                element.tag not in _LIST_TAGS or element.link_density <= 0.5
            )
        elif article and element.tag not in ("article", "h1"):
            # An explicit `article` element already defines the content boundary.
            should_include = False
        else:
            is_sibling = element.parent is container.parent and element not in notices
            should_include = is_sibling and _should_include_sibling(
                element, container, top_candidate
            )
        if should_include:
            included.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in included)


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Filter out boilerplate blocks, exempting whole-page wrappers and article titles."""
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) - block.link_chars
    with_h1_or_main = {element for element in elements if element.tag in ("h1", "main")}
    with_heading = {element for element in elements if element.tag in HEADING_TAGS}
    for element in reversed(elements[1:]):
        non_link_chars[element.parent] += non_link_chars[element]
        for containers in (with_h1_or_main, with_heading):
            if element in containers:
                containers.add(element.parent)

    has_semantic_markup = bool(with_h1_or_main) or any(
        element.tag == "article" for element in elements
    )
    excluded = _find_trailing_sections(elements, blocks) - with_h1_or_main
    in_article, in_article_header = set(), set()
    for element in elements[1:]:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if (
            element.tag == "header"
            and element in in_article
            or element.parent in in_article_header
        ):
            in_article_header.add(element)
        is_wrapper = (
            element.tag in ("article", "div", "form", "section")
            and element in with_h1_or_main
        )
        is_wrapper |= (
            element.may_wrap_page
            and element in with_heading
            and not has_semantic_markup
        )
        is_exempt = (
            is_wrapper and non_link_chars[element] > 0.8 * non_link_chars[elements[0]]
        )
        is_exempt |= element.tag == "header" and element in in_article_header
        if element.parent in excluded or element.is_furniture and not is_exempt:
            excluded.add(element)
    excluded |= {
        element for element in in_article_header if element.tag not in HEADING_TAGS
    }
    return [
        block
        for block in blocks
        if block.element not in excluded and not _is_ad_or_teaser(block)
    ]


def _is_ad_or_teaser(block: Block) -> bool:
    """Return whether a block is an ad label or a teaser. Both can appear inside an article."""
    if _TEASER.match(block.text):
        return block.link_chars > 0.5 * len(block.text)
    return block.element.tag in ("div", "p") and bool(
        _ADVERT_LABEL.fullmatch(block.text)
    )


def _find_notices(blocks: list[Block]) -> set[Element]:
    """Return the elements that contain only a notice. Elements must already be scored."""
    notices = set()
    for block in blocks:
        element = block.element if _NOTICE.match(block.text) else None
        while element and element.blocks == 1:
            notices.add(element)
            element = element.parent
    return notices


def _find_trailing_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find sections that follow an article, such as comments, without relying on class names.

    These are elements that start with a heading like "12 comments", later siblings of such a
    heading, and any `article` nested in one that already has a title and body text. A plain
    "Comments" heading inside an `article` is ignored, as it may be the author's own section.
    """
    article_by_element = {elements[0]: None}
    for element in elements[1:]:
        article_by_element[element] = (
            element if element.tag == "article" else article_by_element[element.parent]
        )

    trailing_sections = set()
    visited = {elements[0]}
    with_title = set()
    with_body = set()
    comment_headings = set()
    for block in blocks:
        element = block.element
        article = article_by_element[block.element]
        heading_match = (
            element.tag in HEADING_TAGS
            and with_body
            and _TRAILING_SECTION_HEADING.fullmatch(block.text)
        )
        is_trailing_heading = heading_match and not (
            heading_match["ambiguous"] and article
        )
        if is_trailing_heading and heading_match["readers"]:
            comment_headings.add(element)
        while element not in visited:
            visited.add(element)
            outer_article = (
                element.tag == "article" and article_by_element[element.parent]
            )
            if (
                is_trailing_heading
                or outer_article
                and outer_article in with_title
                and outer_article in with_body
            ):
                trailing_sections.add(element)
            element = element.parent
        if block.element.tag == "h1":
            with_title.add(article)
        elif len(block.text) - block.link_chars >= MIN_PARAGRAPH_CHARS:
            with_body.add(article)

    comment_parents = set()
    for element in elements:
        if element.parent in comment_parents:
            trailing_sections.add(element)
        elif element in comment_headings:
            comment_parents.add(element.parent)
    return trailing_sections


def _expand_container(container: Element, blocks: list[Block]) -> Element:
    """Expand a container to include its wrappers, its heading and any enclosing list or table."""
    heading_chars = Counter()
    if container.tag != "article":
        for block in blocks:
            if block.element.tag in HEADING_TAGS - {"h1"}:
                heading_chars[block.element.parent] += len(block.text)
    while container.tag in _LIST_CHILD_TAGS:
        container = container.parent
    while (parent := container.parent) and parent.chars - heading_chars[
        parent
    ] <= container.chars:
        container = parent
    return container


def _accumulate_content_scores(elements: list[Element], blocks: list[Block]) -> None:
    for block in blocks:
        block.element.blocks += 1
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars

    for block in blocks:
        length = len(block.text)
        comma_count = sum(map(block.text.count, ",،、，"))
        points = min(length / 25, 1) + comma_count + min(length / 100, 3)
        # Treat a single-block element as the paragraph itself, regardless of its tag.
        ancestor = block.element
        if ancestor.blocks == 1 and not ancestor.is_content:
            ancestor = ancestor.parent or ancestor
        for weight in ANCESTOR_WEIGHTS:
            ancestor.points += weight * points
            if not (ancestor := ancestor.parent):
                break


def _score(element: Element) -> float:
    bonus = CONTENT_BONUS if element.is_content else 1
    return element.points * (1 - element.link_density) * bonus


def _find_enclosing_article(element: Element | None) -> Element | None:
    while element and element.tag != "article":
        element = element.parent
    return element


def _should_include_sibling(
    sibling: Element, container: Element, top_candidate: Element
) -> bool:
    if _score(sibling) >= max(
        SIBLING_SCORE_RATIO * _score(top_candidate), MIN_SIBLING_SCORE
    ):
        return True
    matches_container = sibling.classes and (sibling.tag, sibling.classes) == (
        container.tag,
        container.classes,
    )
    return (
        bool(matches_container or sibling.tag in _PROSE_TAGS)
        and sibling.link_density < 0.25
    )
