"""Extract the main content of web pages by DOM tree scoring, or extract all of their visible text."""

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from econlake.llm.frames import pack_rows, unpack_rows

# Matches a comment, raw text element, tag or declaration. As in browsers, unclosed markup runs to the end of input.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|textarea|title) (?=[\s>]) (?![^>]*/>) .*? (?:</\1\b[^>]*>?|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Standard HTML tag names, grouped by their role in extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
PARAGRAPH_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
LIST_TAGS = frozenset("blockquote dl ol table tbody tfoot thead tr ul".split())
CONTAINER_TAGS = frozenset(
    "address article center details div fieldset figure main section td th".split()
)
ROW_TAGS = frozenset("caption tbody tfoot th thead tr".split())
BLOCK_TAGS = BOILERPLATE_TAGS | PARAGRAPH_TAGS | LIST_TAGS | CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
IMPLIED_END_TAGS |= {"tr": ["td", "th", "tr"]}

# Tokens in class, id and role values that indicate boilerplate. The ambiguous ones can also occur in article content.
BOILERPLATE_HINTS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo replies reply sidebar signup sponsor
    sponsored subscribe toolbar topbar
    """.split())
AMBIGUOUS_HINTS = frozenset("discussion related share social".split())
# Names with these tokens describe the layout or topic, as in "has-sidebar" or "tag-cookies", and are ignored.
MODIFIER_HINTS = frozenset("and category has layout no tag with without".split())
CONTENT_HINTS = frozenset("article content entry main post story".split())

ARTICLE_BONUS, HINT_BONUS = 25, 2
# Weights for propagating a paragraph's points to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# About two full paragraphs. Minimum score for a sibling to join the best container, or for a penalized one to win.
STRONG_CONTENT_SCORE = 10
MAX_PROSE_LINK_DENSITY = 0.25


class _Penalty(NamedTuple):
    """A boilerplate penalty. `share` is the multiplier for scores within the element, and `needed` is the minimum
    prose score for the element to count as part of its parent."""

    share: float
    needed: float


_AMBIGUOUS_NAME = _Penalty(0.5, 1)
_FURNITURE_NAME = _Penalty(0.1, 100)
_FURNITURE_TAG = _Penalty(0.1, math.inf)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main content of each full `html` document, and `n_chars`, its length in code points.

    Each paragraph is scored by length and comma count, and its points propagate to its ancestors.
    Container scores are discounted by link density. The best container is kept, along with any
    siblings that continue its content. Ties go to the first container in document order.

    Tags and names that indicate boilerplate (menus, headers, footers, sidebars, notices, ads, forms and
    comments) only penalize the scores within them, so an article in a misnamed or unclosed wrapper can
    still be selected. Inside the selected container, elements with boilerplate tags are always removed,
    and those with boilerplate names are removed if they have a high link density or too little prose.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined
    with newlines in document order. Unclosed and unmatched tags are tolerated. A null page, or one
    with no main content, produces an empty string. Rows are processed independently, in linear time
    and without a shuffle, so duplicate rows get identical results and empty input gives empty
    output. Output columns overwrite input columns of the same name.
    """
    return _add_extracted_text(pages, _select_main_blocks)


def extract_visible_text(pages: DataFrame) -> DataFrame:
    """Like `extract_main_text`, but keep every visible text block, including menus and footers."""
    return _add_extracted_text(pages, lambda page: page.blocks)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    classes: str = ""
    bonus: int = 0
    doubt: _Penalty | None = None
    trust: float = 1.0
    is_apart: bool = False
    is_unseen: bool = False
    is_link: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    bare_points: float = 0.0

    def __post_init__(self) -> None:
        self.block = (
            self if self.parent is None or self.tag in BLOCK_TAGS else self.parent.block
        )

    @property
    def link_density(self) -> float:
        return min(self.link_chars / (self.chars or 1), 1.0)

    @property
    def share(self) -> float:
        return self.doubt.share if self.doubt else 1.0

    @property
    def score(self) -> float:
        """The content score after discounting for link density and boilerplate penalties.

        `trust` is the product of all penalties from the root to this element, so its own penalty applies twice.
        """
        raw_score = self.points + self.bonus
        if not self.points or (self.trust < 1 and raw_score < STRONG_CONTENT_SCORE):
            return 0.0
        return raw_score * (1 - self.link_density) * self.trust * self.share


@dataclass
class _TextBlock:
    owner: _Element
    text: str
    link_chars: int


class _ParsedPage:
    """A parsed HTML page, with its `elements` in pre-order and its visible text `blocks` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("body")]
        self.blocks: list[_TextBlock] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        # `unescape` raises on numeric character references with thousands of digits.
        # Truncate them to eight significant digits, which is already out of range.
        parts = MARKUP_PATTERN.split(
            re.sub(
                r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*",
                r"&#\1",
                html.removeprefix("\N{BOM}"),
            )
        )
        self._add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if is_end_tag:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in INVISIBLE_TAGS and attributes.endswith("/"))
        ):
            return
        if tag in BLOCK_TAGS:
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._current.block.tag == implied_tag:
                    self._close(implied_tag)
        elif tag == self._current.tag == "a":
            self._close(tag)
        element = _build_element(tag, attributes, self._current)
        if element.doubt and tag not in BLOCK_TAGS and self._is_in_a_sentence():
            element.doubt = None
        if element.doubt:
            self._end_block()
            element.block = element
        element.trust = element.parent.trust * element.share
        self.elements.append(element)
        self._current = element
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        # As in browsers, </p> and </br> produce a line break even without a matching start tag.
        if tag in ("p", "br"):
            self._end_block()
        while self._open_tags[tag]:
            element = self._current
            if element.block is element:
                self._end_block()
            self._current = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _is_in_a_sentence(self) -> bool:
        return self._current.block.tag in PARAGRAPH_TAGS or any(
            fragment.strip() for fragment in self._pieces[-2:]
        )

    def _add_text(self, text: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(unescape(text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._current.is_link else 0
            )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    _TextBlock(self._current.block, text, self._link_chars)
                )
            self._pieces, self._link_chars = [], 0


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(tag, parent)
    element.doubt = _FURNITURE_TAG if tag in BOILERPLATE_TAGS else None
    element.is_unseen = parent.is_unseen or tag in INVISIBLE_TAGS
    element.is_link = parent.is_link
    element.bonus = ARTICLE_BONUS if tag in ("article", "main") else 0
    if attributes:
        _apply_attribute_hints(
            element,
            {
                name.lower(): value.strip("\"'")
                for name, value in ATTRIBUTE_PATTERN.findall(attributes)
            },
        )
    return element


def _apply_attribute_hints(element: _Element, attributes: dict[str, str]) -> None:
    element.classes = attributes.get("class", "")
    element.is_link |= element.tag == "a" and "href" in attributes
    style = "".join(attributes.get("style", "").lower().split())
    element.is_unseen |= (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    # Ignore heading ids: they are anchor slugs derived from the heading text, so they can contain any word.
    element_id = "" if element.tag[1:].isdigit() else attributes.get("id", "")
    names = f"{element.classes} {element_id} {attributes.get('role', '')}".split()
    token_sets = (
        {token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    hints = [tokens for tokens in token_sets if tokens and not tokens & MODIFIER_HINTS]
    if any(tokens & CONTENT_HINTS for tokens in hints):
        element.bonus = max(element.bonus, HINT_BONUS)
    if element.doubt or element.tag in ROW_TAGS or element.parent.block.tag == "pre":
        return
    if any(tokens & BOILERPLATE_HINTS for tokens in hints):
        is_post = element.tag == "main" or (
            element.tag == "article"
            and any(tokens <= CONTENT_HINTS for tokens in hints)
        )
        element.doubt = _AMBIGUOUS_NAME if is_post else _FURNITURE_NAME
    elif element.tag in BLOCK_TAGS and any(
        tokens & AMBIGUOUS_HINTS for tokens in hints
    ):
        element.doubt = _AMBIGUOUS_NAME


def _select_main_blocks(page: _ParsedPage) -> list[_TextBlock]:
    best = _find_best_container(page)
    if not best.score:
        return []
    best = _expand_container(best)
    content_elements = {best}
    for element in page.elements[1:]:
        if element.is_apart:
            continue
        is_menu = (
            element.tag in BLOCK_TAGS
            and element.tag not in PARAGRAPH_TAGS
            and element.link_density > 0.5
        )
        if element.parent in content_elements and (
            not is_menu or element.tag in ("td", "th")
        ):
            content_elements.add(element)
        elif element.parent is best.parent and _is_content_sibling(element, best):
            content_elements.add(element)
    return [block for block in page.blocks if block.owner in content_elements]


def _find_best_container(page: _ParsedPage) -> _Element:
    block_scores = [_score_block(block) for block in page.blocks]
    _aggregate_into_parents(page.elements)
    for container, points in block_scores:
        for weight in ANCESTOR_WEIGHTS:
            container.points += weight * points
            if container.parent is None or container.is_apart:
                break
            container, points = container.parent.block, points * container.share
    # Use a tolerance so that floating-point error from summation order does not break ties.
    threshold = max(element.score for element in page.elements) * (1 - 1e-9)
    return next(element for element in page.elements if element.score >= threshold)


def _score_block(block: _TextBlock) -> tuple[_Element, float]:
    """Score a block and update its owner's totals. Return the container where propagation starts, and the points."""
    container = owner = block.owner
    length = len(block.text)
    owner.chars += length
    owner.link_chars += block.link_chars
    points = (
        min(length / 25, 1)
        + min(length // 100, 3)
        + block.text.count(",")
        + block.text.count("，")
    )
    for skipped_tags in (PARAGRAPH_TAGS, LIST_TAGS):
        if container.tag in skipped_tags and not container.doubt:
            container = container.parent.block
    container.own_points += points
    owner.bare_points += points if owner.tag == "div" else 0
    return container, points


def _aggregate_into_parents(elements: list[_Element]) -> None:
    """Roll up character counts into parents, excluding penalized elements with high link density or too little prose.

    `own_points` becomes the score of the element's best single run of paragraphs, so that many separate
    comments do not add up to an article.
    """
    for element in reversed(elements[1:]):
        if element.doubt:
            lacks_prose = (
                element.own_points - element.bare_points < element.doubt.needed
            )
            element.is_apart = (
                lacks_prose or element.link_density > MAX_PROSE_LINK_DENSITY
            )
        if not element.is_apart:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.own_points = max(
                element.parent.own_points, element.own_points * element.share
            )


def _expand_container(best: _Element) -> _Element:
    """Return the <article> enclosing `best` if there is one, otherwise its outermost wrapper that adds no text."""
    ancestor = best
    while ancestor:
        if ancestor.tag == "article":
            return ancestor
        ancestor = None if ancestor.is_apart else ancestor.parent
    while (
        best.parent
        and best.parent.chars == best.chars
        and best.tag != "main"
        and not best.is_apart
    ):
        best.parent.points, best.parent.bonus = best.points, best.bonus
        best = best.parent
    return best


def _is_content_sibling(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling continues `best`: same tag and classes, a bare paragraph or list, or a high score."""
    if sibling.link_density > MAX_PROSE_LINK_DENSITY:
        return False
    has_same_selector = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    sibling_score = sibling.own_points * (1 - sibling.link_density) * sibling.share**2
    meets_threshold = sibling_score >= max(STRONG_CONTENT_SCORE, best.points / 5)
    if best.tag in ("article", "main"):
        return has_same_selector and meets_threshold
    if has_same_selector and (best.classes or best.tag == "section"):
        return True
    return (
        meets_threshold
        or sibling.tag in PARAGRAPH_TAGS
        or sibling.tag in ("blockquote", "dl", "ol", "ul")
    )


def _add_extracted_text(
    pages: DataFrame, select_blocks: Callable[[_ParsedPage], list[_TextBlock]]
) -> DataFrame:
    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = (
            "\n".join(
                block.text for block in select_blocks(_ParsedPage(html.as_py() or ""))
            )
            for html in html_batch
        )
        return pa.array(texts, pa.string(), size=len(html_batch))

    extracted = pack_rows(
        pages, text=arrow_udf(extract_batch, "string")(make_valid_utf8("html"))
    )
    return unpack_rows(extracted, "text", n_chars=F.length("text").cast("long"))
