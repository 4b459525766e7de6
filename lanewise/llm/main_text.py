"""Main content extraction from web pages using text-to-tag ratios.

Articles have a high text-to-tag ratio and boilerplate has a low one. Each line's ratio is smoothed
with its neighbours', and the lines are split into two clusters (Weninger, Hsu and Han, "CETR:
Content Extraction via Tag Ratios", 2010). The dense lines determine the content regions, which are
kept whole so that headings and one-word paragraphs stay with their article.
"""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.llm.batches import sizes_to_offsets, map_texts
from lanewise.llm.html_lines import HEADING_TAGS, Element, Line, LineReader

SMOOTHING_LINES = 1.0

# Lines with a higher fraction of link text are treated as menu entries or teasers.
MAX_LINK_DENSITY = 0.6

# Maximum distance in lines from a title to its article, and the score multiplier for such a region.
MAX_TITLE_DISTANCE = 4
TITLE_WEIGHT = 4

PAGE_TAGS = ("body", "html")

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)

# Keywords that distinguish an article header from the page header.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Matches a comment section heading in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*((reader )?comments?|leave a (comment|reply)"
    r"|kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[^\W_]*\d[^\W\d_][^\W_]*")


def with_main_text(
    pages: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order. Null or empty pages, and pages without an
    article, yield an empty string. Malformed HTML is parsed on a best-effort basis. If regions tie
    on score, the first is used. Duplicate rows are preserved, and an existing ``text`` column is
    overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html, smoothing_lines)
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))


def extract_main_text(html: str, smoothing_lines: float = SMOOTHING_LINES) -> str:
    """Extract the article text from a single HTML page."""
    page = LineReader().read(html)
    lines, elements = page.lines, page.elements
    char_counts = np.array([max(len(line.text) - line.link_chars, 0) for line in lines])
    is_candidate = ~_is_boilerplate(lines, elements, char_counts) & ~_is_link_line(
        lines
    )
    if not is_candidate.any():
        return ""

    # The square root prevents one very long paragraph from forming its own cluster.
    ratios = np.sqrt(is_candidate * char_counts / [max(line.tags, 1) for line in lines])
    smoothed = gaussian_smoothing(ratios, smoothing_lines)
    is_dense = is_candidate & (
        np.maximum(smoothed, ratios) >= cluster_threshold(smoothed)
    )
    title_indices = np.flatnonzero(
        is_candidate & [line.block.tag == "h1" for line in lines]
    )
    line_weights = is_dense * np.maximum(char_counts, 1)
    is_content = is_candidate & _in_article(
        lines, elements, line_weights, title_indices
    )

    start = is_content.argmax()
    is_content[
        title_indices[
            (start - MAX_TITLE_DISTANCE <= title_indices) & (title_indices <= start)
        ][-1:]
    ] = True
    return "\n".join(
        line.text for line, is_selected in zip(lines, is_content) if is_selected
    )


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalized at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted, weights = (
        np.convolve(signal, kernel) for signal in (values, np.ones(len(values)))
    )
    return (weighted / weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary of two k-means clusters, with the non-content centroid fixed at zero."""
    cluster = values[values >= values.max()]
    while len(expanded := values[values >= cluster.mean() / 2]) > len(cluster):
        cluster = expanded
    return cluster.mean() / 2


def _is_link_line(lines: list[Line]) -> np.ndarray:
    """Flag lines with high link density, except titles and isolated paragraphs or headings."""
    is_link = np.array(
        [line.link_chars > MAX_LINK_DENSITY * len(line.text) for line in lines], bool
    )
    tags = np.array([line.block.tag for line in lines], str)
    padded = np.pad(is_link, 1)
    is_isolated = ~padded[:-2] & ~padded[2:] & np.isin(tags, ["p", *HEADING_TAGS])
    return is_link & ~is_isolated & (tags != "h1")


def _is_boilerplate(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines that the markup identifies as menus, notices, ads, comments or other boilerplate.

    Markers are ignored on elements that wrap the article, such as a page-wide form or a layout
    named ``with-sidebar``. Headings in an article's own header are preserved.
    """
    is_title = np.array([line.block.tag == "h1" for line in lines], dtype=bool)
    is_heading = np.array(
        [line.block.tag in HEADING_TAGS for line in lines], dtype=bool
    )
    title_cumsum = sizes_to_offsets(is_title)
    body_char_cumsum = sizes_to_offsets(char_counts * ~is_heading)

    wrappers = set()
    for element in elements:
        has_title = title_cumsum[element.stop] > title_cumsum[element.first]
        body_chars = body_char_cumsum[element.stop] - body_char_cumsum[element.first]
        has_most_text = 2 * body_chars > body_char_cumsum[-1]
        if (
            element.tag in ("body", "main")
            or has_title
            and (has_most_text or element.tag == "article")
        ):
            while element and element not in wrappers:
                wrappers.add(element)
                element = element.parent

    articles, headers, boilerplate = [], [], []
    for element in elements:
        words = _name_words(element)
        markers = words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
        if markers and element not in wrappers:
            (headers if markers == {"header"} else boilerplate).append(element)
        if element.tag in ("article", "main") or markers and words & ARTICLE_WORDS:
            articles.append(element)
    for i in np.flatnonzero(is_heading & ~is_title):
        if _COMMENTS_HEADING.fullmatch(lines[i].text):
            boilerplate.append(replace(lines[i].block.region, first=i))
    in_header = _coverage_mask(headers, len(lines)) & ~(
        is_heading & _coverage_mask(articles, len(lines))
    )
    return in_header | _coverage_mask(boilerplate, len(lines))


def _name_words(element: Element) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", element.names))
    }


def _in_article(
    lines: list[Line],
    elements: list[Element],
    line_weights: np.ndarray,
    title_indices: np.ndarray,
) -> np.ndarray:
    """Flag lines in the region with the most dense text, and in the rest of the same article.

    If the page has a ``main`` element or a titled ``article`` containing dense text, only regions
    within it are scored.
    """
    for tag in ("main", "article"):
        in_tag = _coverage_mask(
            [element for element in elements if element.tag == tag], len(lines)
        )
        if (line_weights * in_tag).any() and (
            tag == "main" or in_tag[title_indices].any()
        ):
            line_weights = line_weights * in_tag

    enclosing_article: dict[Element, Element | None] = {}
    for element in elements:
        enclosing_article[element] = (
            element
            if element.tag == "article"
            else enclosing_article.get(element.parent)
        )
    dense_indices = np.flatnonzero(line_weights)
    regions = {
        i: enclosing_article[lines[i].block] or _get_block_container(lines[i].block)
        for i in dense_indices
    }

    body_indices = np.setdiff1d(dense_indices, title_indices)
    body_starts = np.append(body_indices, len(lines) + MAX_TITLE_DISTANCE)[
        body_indices.searchsorted(title_indices)
    ]
    titled_regions = {
        regions[i]
        for i in body_starts[body_starts - title_indices <= MAX_TITLE_DISTANCE]
    }
    region_scores: Counter[Element] = Counter()
    for i, region in regions.items():
        is_boosted = region in titled_regions or (
            region.tag == "article" and not titled_regions
        )
        region_scores[region] += line_weights[i] * (TITLE_WEIGHT if is_boosted else 1)

    best_region = max(region_scores, key=region_scores.get)
    if best_region.tag == "article":
        return _coverage_mask([best_region], len(lines))

    earlier_titles = title_indices[title_indices < best_region.stop]
    title_index = earlier_titles[-1] if len(earlier_titles) else None
    container, child, is_broad = _find_article_container(best_region, title_index)
    dense_regions = {regions[i] for i in body_indices}
    in_dense = np.array(
        [_get_block_container(line.block) in dense_regions for line in lines]
    )

    # An article element next to the top-scoring region is separate content, such as a comment.
    in_container = _coverage_mask([container], len(lines)) & [
        enclosing_article[line.block] is None for line in lines
    ]
    if is_broad:
        # A broad container also includes text before the title and unmarked comments further down.
        in_container[
            : child.first if title_index is None else min(title_index, child.first)
        ] = False
        next_siblings = [
            el for el in elements if el.parent is container and el.first >= child.stop
        ]
        trailing_regions = [
            el for el in next_siblings if el.region is el and el.tag != "section"
        ]
        in_container &= ~_coverage_mask(trailing_regions, len(lines))
    else:
        in_dense |= [line.block.region is container for line in lines]
    in_sections = np.array([line.block.region.tag == "section" for line in lines])
    in_parts = _coverage_mask(
        _parts(best_region, elements, region_scores, title_indices), len(lines)
    )
    return in_parts | in_container & (in_dense | in_sections)


def _find_article_container(
    region: Element, title_index: int | None
) -> tuple[Element, Element, bool]:
    """Return the article's container, its child on the path to ``region``, and whether it is broad.

    The container is the nearest enclosing element with the title, or ``main``, but never a
    ``section``. It is broad, meaning it may include more than the article, if it is the whole page
    or was selected only as the parent of a section.
    """
    path = [region]
    while path[-1].tag not in ("main", *PAGE_TAGS):
        path.append(path[-1].parent)
    if title_index is None:
        min_level = len(path) - 1 if path[-1].tag == "main" else 0
    else:
        min_level = next(
            (i for i, el in enumerate(path) if el.first <= title_index), len(path) - 1
        )
    level = next(i for i in range(min_level, len(path)) if path[i].tag != "section")
    return (
        path[level],
        path[max(level - 1, 0)],
        level > min_level or path[level].tag in PAGE_TAGS,
    )


def _parts(
    region: Element,
    elements: list[Element],
    region_scores: Counter[Element],
    title_indices: np.ndarray,
) -> list[Element]:
    """Return the region and any similar siblings that belong to the same article."""
    has_title = ((region.first <= title_indices) & (title_indices < region.stop)).any()
    if has_title and not region.names and region.tag != "section":
        return [region]
    # An article may be split into sibling sections, or even into one container per paragraph.
    return [
        element
        for element in elements
        if (element.parent, element.tag) == (region.parent, region.tag)
        and _base_name(element) == _base_name(region)
        and (element in region_scores or _base_name(element))
    ]


def _get_block_container(block: Element) -> Element:
    """Return a block's container, treating a single-line ``div`` as a paragraph."""
    is_paragraph = block.tag == "div" and block.stop - block.first == 1
    return (
        block.parent.region
        if is_paragraph and block.parent.tag != "body"
        else block.region
    )


def _base_name(element: Element) -> list[str]:
    """Return the element's first name without numeric suffixes, used to match article parts."""
    return (
        re.sub(r"\d+\b", "", element.names).split()[:1]
        if element.tag != "section"
        else []
    )


def _coverage_mask(elements: list[Element], line_count: int) -> np.ndarray:
    """Return a mask of the lines covered by at least one of the elements."""
    depth_changes = np.zeros(line_count + 1, dtype=np.int64)
    for element in elements:
        depth_changes[element.first] += 1
        depth_changes[element.stop] -= 1
    return np.cumsum(depth_changes[:-1]) > 0
