"""Extract the main text of web pages by scoring their DOM trees.

Elements that the markup identifies as boilerplate are pruned first. Each remaining paragraph is
scored by length and comma count, and its score is propagated to its ancestors. Container scores are
penalized by link density. The best container is kept, along with any siblings that continue it.

Character references are decoded and whitespace within a block is collapsed to a single space.
Blocks are joined with newlines in document order. Null, empty and boilerplate-only pages produce
an empty string. Rows are processed independently, without a shuffle.

Pages are never truncated, regardless of length or nesting depth. Score ties go to the first
container, and an empty input produces an empty result.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from reelmart.llm.html_tree import HEADING_TAGS, Element, Page
from reelmart.llm.tokens import map_texts

# Tags with non-text content, followed by the tags and ARIA roles that indicate boilerplate.
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)

# Keywords in class, id and itemprop values that indicate boilerplate or main content. Words must
# match exactly, while stems also match inside longer words.
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle alert aside crumbs discussion foot gdpr legal login modal nav
    overlay pager rail recommended related replies reply respond responses share sharing side signup
    social subscribe toolbar topbar""".split()
)
BOILERPLATE_STEMS = (
    """advert banner breadcrumb comment(?!ary) consent cookie copyright disqus footer
    header masthead menu navbar navigation newsletter notice pagination popup promo sidebar sponsor
    topnav widget""".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre".split()
)
GROUPING_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)

# Fraction of a paragraph's score credited to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MENU_LINK_DENSITY = 0.75

# Text shorter than this could be a label rather than a sentence.
MIN_PROSE_CHARS = 25

_NAMING_ATTRIBUTES = ("class", "id", "itemprop")
_BOILERPLATE_STEM_PATTERN = re.compile("|".join(BOILERPLATE_STEMS))
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with `text` and `n_chars` (overwritten if present), keeping other columns."""

    def extract_batch(batch: list[bytes]) -> list[list[str]]:
        return [[main_text(html.decode(errors="replace")) for html in batch]]

    input_df = pages_df.drop("text", "n_chars").withColumnRenamed("html", "text")
    text_df = map_texts(input_df, extract_batch, "text string")
    return text_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    page = Page(html)
    _prune_elements(page, _is_hidden_or_non_text)
    page_chars = page.elements[0].chars - page.elements[0].link_chars
    _prune_elements(
        page,
        lambda element: _is_boilerplate(element)
        and not _is_page_wrapper(element, page_chars),
    )
    _propagate_paragraph_scores(page)

    best = _expand_container(max(page.elements, key=_score))
    seen_best = False
    for element in page.elements:
        seen_best = seen_best or element is best
        if element.parent is best.parent:
            element.kept = element is best or _is_article_continuation(
                element, best, not seen_best
            )
        elif element.parent:
            element.kept = element.parent.kept and not _is_menu(element)
    blocks = (
        "".join(
            text for element, text in runs if element.kept and not element.dropped
        ).split()
        for runs in page.blocks
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def _prune_elements(page: Page, should_drop: Callable[[Element], bool]) -> None:
    """Mark matching elements and their descendants as dropped, then recompute text statistics."""
    root, *descendants = page.elements
    root.chars = root.link_chars = 0
    for element in descendants:
        element.dropped = (
            element.dropped or element.parent.dropped or should_drop(element)
        )
        element.chars = element.link_chars = 0
        element.has_title = element.tag == "h1"
        element.has_main = element.tag == "main"
        element.has_prose = False
    for runs in page.blocks:
        for element, text in runs:
            if not element.dropped:
                element.chars += len(text.strip())
                element.link_chars = element.chars * element.in_link
                element.has_prose |= (
                    not element.in_link and len(text.strip()) >= MIN_PROSE_CHARS
                )
    for element in reversed(descendants):
        if not element.dropped:
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main
            parent.has_prose |= element.has_prose


def _name_words(element: Element) -> set[str]:
    names = " ".join(filter(None, map(element.attributes.get, _NAMING_ATTRIBUTES)))
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _is_hidden_or_non_text(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(
            attributes.get("style")
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
    )


def _is_boilerplate(element: Element) -> bool:
    """Detect boilerplate, exempting headings, article headers and attributes inside code blocks."""
    if element.tag in HEADING_TAGS or (element.article and element.has_title):
        return element.tag in BOILERPLATE_TAGS - {"header"}
    if element.tag in BOILERPLATE_TAGS or (
        element.tag == "article" and element.parent.article
    ):
        return True
    if not element.attributes or element.parent.block.tag == "pre":
        return False
    words = _name_words(element)
    has_keyword = not BOILERPLATE_WORDS.isdisjoint(words) or any(
        map(_BOILERPLATE_STEM_PATTERN.search, words)
    )
    return has_keyword or element.attributes.get("role") in BOILERPLATE_ROLES


def _is_page_wrapper(element: Element, page_chars: int) -> bool:
    """Detect wrappers that resemble boilerplate, e.g. a page-wide form or `has-sidebar` layout."""
    if element.tag in BOILERPLATE_TAGS - {"form"}:
        return element.has_main
    has_most_text = 2 * (element.chars - element.link_chars) > page_chars
    has_layout_name = not _name_words(element).isdisjoint(["has", "no", "with"])
    return element.has_main or (element.has_title and has_most_text) or has_layout_name


def _propagate_paragraph_scores(page: Page) -> None:
    """Add each paragraph's score to its ancestor containers, keyed by distance."""
    for runs in page.blocks:
        text = "".join(text for element, text in runs if not element.dropped).strip()
        if not text:
            continue
        comma_count = sum(map(text.count, ",，、،"))
        score = (
            min(len(text) / MIN_PROSE_CHARS, 1) + min(len(text) / 100, 3) + comma_count
        )
        block = runs[0][0].block
        container = block.parent.block if block.tag in PARAGRAPH_TAGS else block
        for distance in range(len(ANCESTOR_WEIGHTS)):
            container.points[distance] += score
            if not container.parent:
                break
            container = container.parent.block


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _is_named_as_content(element: Element) -> bool:
    return element.tag == "main" or not CONTENT_WORDS.isdisjoint(_name_words(element))


def _score(element: Element) -> float:
    """Sum the weighted paragraph scores, penalize link density and double for each article hint."""
    base_score = sum(
        ANCESTOR_WEIGHTS[distance] * score for distance, score in element.points.items()
    )
    if not base_score:
        return 0
    has_title_hint = element.has_title and element.parent is not None
    hint_count = bool(element.article) + _is_named_as_content(element) + has_title_hint
    return base_score * (1 - _link_density(element)) * 2**hint_count


def _expand_container(best: Element) -> Element:
    """Return the enclosing article, or walk up past grouping tags and sole text-bearing nodes."""
    if best.article:
        return best.article
    while best.tag in GROUPING_TAGS:
        best = best.parent
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    return best


def _is_article_continuation(
    sibling: Element, best: Element, precedes_best: bool
) -> bool:
    """Return whether a sibling continues the article in the best container.

    Paragraphs nested deeper than the best container's are not scored, to exclude user comments.
    """
    if _link_density(sibling) > 0.25:
        return False
    depth = max(best.points, key=best.points.get, default=0)
    sibling_score, best_score = (
        sum(node.points[n] for n in range(depth + 1)) for node in (sibling, best)
    )
    meets_threshold = sibling_score >= max(
        MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * best_score
    )
    if best.tag in ("article", "main"):
        return meets_threshold and sibling.tag == best.tag
    is_nested = best.parent.parent is not None
    if sibling.tag in HEADING_TAGS:
        return precedes_best or is_nested
    if sibling.tag in PARAGRAPH_TAGS or sibling.tag in GROUPING_TAGS - {"tr"}:
        return sibling.chars > 80 or is_nested
    css_class = best.attributes.get("class")
    same_markup = (
        sibling.tag == best.tag and sibling.attributes.get("class") == css_class
    )
    is_intro = precedes_best and sibling_score > 0 and _is_named_as_content(best.parent)
    return (
        meets_threshold
        or is_intro
        or (same_markup and (bool(css_class) or best.tag == "section"))
    )


def _is_menu(element: Element) -> bool:
    is_container = element.tag in ("div", "ol", "section", "table", "ul")
    has_content = element.has_title or element.has_prose
    return (
        is_container and _link_density(element) > MENU_LINK_DENSITY and not has_content
    )
