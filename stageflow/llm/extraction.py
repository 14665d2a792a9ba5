"""Extract the main text of web pages by scoring their DOM trees.

Boilerplate (menus, banners, sidebars, forms, ads, notices and comments) is removed first, based on tag, role,
class or id. Each remaining paragraph is scored by length and comma count, and its score propagates to its
ancestors with decreasing weight. Each ancestor's total is then discounted by its link density. The top-scoring
container is selected, along with siblings that also score well or look like prose. Pages are processed
independently, so there is no shuffle, and runtime is linear in page size regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length

from stageflow.llm.corpus import map_texts, read_table, sanitize_text
from stageflow.llm.markup import PARAGRAPH_TAGS, TextBlock, Element, parse_html

# Boilerplate indicators: tag names, ARIA roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
_MENU_TAGS = frozenset("body div ol section ul".split())
_LAYOUT_TAGS = frozenset({"div", "form", "section"})
# Main content indicators, matched the same way.
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class names such as "has-sidebar" or "tag-ads" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*|[-_](?:has|no|with)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。")
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_TAG_BONUS, _NAME_BONUS = 25, 10
_SIBLING_SHARE = 0.2
_PROSE_LINK_DENSITY = 0.25
_PROSE_CHARS = 80
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main content ``blocks`` of each row's ``html``, in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Null, empty or
    boilerplate-only pages yield no blocks. Ties between containers are broken by document order. Rows are
    processed independently, including those with null or duplicate ids, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        blocks = pa.array(
            map(main_blocks, batch["text"].to_pylist()), pa.list_(pa.string())
        )
        return {"page_id": batch["page_id"], "url": batch["url"], "blocks": blocks}

    sanitized_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    return map_texts(
        sanitized_pages,
        extract_batch,
        "page_id bigint, url string, blocks array<string>",
    )


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    text = array_join("blocks", " ")
    return extracted.select(
        "page_id",
        "url",
        text.alias("text"),
        length(text).cast("bigint").alias("n_chars"),
    )


def main_blocks(html: str) -> list[str]:
    """Return the text blocks of a page's top-scoring container and its qualifying siblings."""
    elements, blocks = parse_html(html, _is_boilerplate)
    content_mask = _non_boilerplate_mask(elements, blocks)
    char_cumsum = [
        0,
        *accumulate(
            len(block.text) * is_content
            for block, is_content in zip(blocks, content_mask)
        ),
    ]
    link_char_cumsum = [
        0,
        *accumulate(
            block.link_chars * is_content
            for block, is_content in zip(blocks, content_mask)
        ),
    ]

    def text_length(element: Element) -> int:
        return char_cumsum[element.end] - char_cumsum[element.first]

    def link_density(element: Element) -> float:
        return (link_char_cumsum[element.end] - link_char_cumsum[element.first]) / max(
            1, text_length(element)
        )

    scores = _score_containers(
        [block for block, is_content in zip(blocks, content_mask) if is_content]
    )
    if not scores:
        return []
    candidates = (element for element in elements if element in scores)
    best = max(
        candidates,
        key=lambda element: (scores[element] + _content_bonus(element))
        * (1 - link_density(element)),
    )
    min_sibling_score = _SIBLING_SHARE * scores[best] * (1 - link_density(best))

    # Expand to the enclosing article to keep it whole, then move up through wrappers that add no text.
    best = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        best,
    )
    while (
        best.tag not in _CONTENT_TAGS
        and best.parent
        and text_length(best.parent) == text_length(best)
    ):
        best = best.parent

    def is_content_sibling(sibling: Element) -> bool:
        if not text_length(sibling) or link_density(sibling) >= _PROSE_LINK_DENSITY:
            return False
        if best.tag in _CONTENT_TAGS:
            return (
                sibling.tag == best.tag and scores.get(sibling, 0) >= min_sibling_score
            )
        if sibling.tag in PARAGRAPH_TAGS:
            is_sentence = blocks[sibling.end - 1].text.endswith(_SENTENCE_ENDS)
            return (
                is_sentence
                or text_length(sibling) >= _PROSE_CHARS
                or sibling.tag.startswith("h")
            )
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class", ""),
        )
        return same_tag_and_class or scores.get(sibling, 0) * (
            1 - link_density(sibling)
        ) >= max(min_sibling_score, _NAME_BONUS)

    selected = [
        element
        for element in elements
        if element is best
        or element.parent is best.parent
        and is_content_sibling(element)
    ]
    return [
        blocks[i].text
        for element in selected
        for i in range(element.first, element.end)
        if content_mask[i]
    ]


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub(" ", class_and_id)
        )
    }


def _is_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return tag in _BOILERPLATE_TAGS
    return (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        or not _BOILERPLATE_WORDS.isdisjoint(_extract_attribute_words(attributes))
    )


def _content_bonus(element: Element) -> int:
    if element.tag in _CONTENT_TAGS or element.attributes.get("role") in _CONTENT_TAGS:
        return _TAG_BONUS
    return (
        0
        if _CONTENT_WORDS.isdisjoint(_extract_attribute_words(element.attributes))
        else _NAME_BONUS
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _non_boilerplate_mask(
    elements: list[Element], blocks: list[TextBlock]
) -> list[bool]:
    """Return a mask of the blocks outside boilerplate, counting containers of mostly links as boilerplate.

    Ancestors of ``main``, or of an article containing an ``h1``, are treated as layout rather than boilerplate. If
    only links remain, retry with forms, divs and sections that contain an ``h1`` and most long paragraphs exempted.
    """
    h1_ancestors, wrappers = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        if (
            element in wrappers
            or element.tag == "main"
            or element.tag == "article"
            and element in h1_ancestors
        ):
            wrappers |= {element, element.parent}
    is_prose = [
        block.link_chars < _MENU_LINK_DENSITY * len(block.text) for block in blocks
    ]
    prose_cumsum = [0, *accumulate(is_prose)]

    def build_mask(layout_elements: set[Element]) -> list[bool]:
        boilerplate = set()
        for element in (element for element in elements if element not in wrappers):
            is_menu = (
                element.tag in _MENU_TAGS
                and prose_cumsum[element.end] == prose_cumsum[element.first]
                and element not in h1_ancestors
            )
            if is_menu or element.parent in boilerplate:
                boilerplate.add(element)
            elif element not in layout_elements and _is_boilerplate(
                element.tag, element.attributes
            ):
                boilerplate.add(element)
        return [block.element not in boilerplate for block in blocks]

    content_mask = build_mask(set())
    if any(compress(is_prose, content_mask)):
        return content_mask
    long_block_cumsum = [
        0,
        *accumulate(
            len(block.text) - block.link_chars >= _PROSE_CHARS for block in blocks
        ),
    ]
    candidates = (
        element
        for element in elements
        if element in h1_ancestors and element.tag in _LAYOUT_TAGS
    )
    return build_mask(
        {
            element
            for element in candidates
            if 2 * (long_block_cumsum[element.end] - long_block_cumsum[element.first])
            > long_block_cumsum[-1]
        }
    )


def _score_containers(blocks: list[TextBlock]) -> dict[Element, float]:
    """Score each container by its descendant paragraphs. Text outside any paragraph is scored as a paragraph."""
    scores: dict[Element, float] = defaultdict(float)
    for block in blocks:
        block_score = (
            min(len(block.text) / 25, 1)
            + sum(map(block.text.count, _COMMAS))
            + min(len(block.text) // 100, 3)
        )
        container = (
            block.element.parent
            if block.element.tag in PARAGRAPH_TAGS
            else block.element
        )
        for ancestor, weight in zip(
            _iter_self_and_ancestors(container), _ANCESTOR_WEIGHTS
        ):
            scores[ancestor] += block_score * weight
    return scores
