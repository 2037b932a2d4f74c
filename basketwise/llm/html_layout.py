"""DOM-based heuristics for filtering boilerplate lines and grouping content lines into regions."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np

from basketwise.llm.html_lines import HEADINGS, Element, Line

# A line is classified as a link if its fraction of non-link characters is below this threshold.
MIN_PLAIN_TEXT_RATIO = 0.2
# Extra weight multiplier for paragraphs under a headline, so an article outscores a longer discussion thread.
HEADLINE_BONUS = 7
# Common comment section headings in English, French, German and Spanish.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|commentaires?|kommentare?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def find_eligible_lines(
    lines: Sequence[Line], elements: Sequence[Element]
) -> np.ndarray:
    """Return a mask of candidate content lines: outside boilerplate and inside the main or article element, if any."""
    boilerplate = _find_boilerplate_elements(lines, elements)
    eligible = np.array([line.element not in boilerplate for line in lines], bool)
    sizes = np.array([line.plain_chars for line in lines])
    is_headline = [line.is_headline for line in lines]
    for ancestors in (
        [line.element.main for line in lines],
        [line.element.article for line in lines],
    ):
        inside = eligible & np.array(
            [element is not None for element in ancestors], bool
        )
        outside = eligible & ~inside
        are_teasers = (
            outside[is_headline].any()
            and not inside[is_headline].any()
            and sizes @ outside > sizes @ inside
        )
        if inside.any() and not are_teasers:
            eligible = inside
    return eligible


def expand_content_region(
    lines: Sequence[Line], dense: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Expand the dense lines into a mask covering the top-scoring region, related dense regions and its headline."""
    regions = _get_line_regions(lines)
    weights = Counter()
    for line, region in compress(zip(lines, regions), dense):
        weights[region] += line.plain_chars
    bonuses = _compute_headline_bonuses(
        list(compress(lines, eligible)), list(compress(regions, eligible))
    )
    weights.update(dict.fromkeys(bonuses, 0))
    best = max(weights, key=lambda region: weights[region] + bonuses[region])
    if best.parent is None:
        mask = dense.copy()
    else:
        is_complete = any(
            line.is_headline and line.element.article is best for line in lines
        )
        selected = (
            {best}
            if is_complete
            else {
                best,
                *_find_related_regions(best, weights),
                *_find_continuation_blocks(best, lines, dense),
            }
        )
        indexes = [
            i
            for i, line in enumerate(lines)
            if selected & {regions[i], line.element.container}
        ]
        mask = np.zeros(len(lines), bool)
        mask[_find_lead_start(lines, indexes[0], best) : indexes[-1] + 1] = True
    for i in reversed(range(len(lines) - 1)):
        mask[i] |= (
            mask[i + 1]
            and lines[i].element.tag in HEADINGS
            and not lines[i + 1].is_headline
        )
    return mask


def find_boilerplate_links(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of link lines that are adjacent to another link line or in their own ``div``.

    An isolated linked paragraph is treated as article content.
    """
    is_link = np.pad(
        [line.plain_chars < MIN_PLAIN_TEXT_RATIO * len(line.text) for line in lines], 1
    )
    is_div = np.array([line.element.tag == "div" for line in lines])
    is_headline = np.array([line.is_headline for line in lines])
    return is_link[1:-1] & (is_link[:-2] | is_link[2:] | is_div) & ~is_headline


def _find_boilerplate_elements(
    lines: Sequence[Line], elements: Sequence[Element]
) -> set[Element]:
    """Return boilerplate elements, comment sections and their descendants.

    ``elements`` must list parents before their children.
    """
    chars, first_lines = Counter(), {}
    for line in lines:
        chars[line.element] += line.plain_chars
        first_lines.setdefault(line.element.container, line)
    for element in reversed(elements):
        chars[element.parent] += chars[element]
    headlines = [line.element for line in lines if line.is_headline]
    titled = _with_ancestors(headlines)
    last_headline_ancestors = _with_ancestors(headlines[-1:])
    wrappers = _with_ancestors(
        [
            el
            for el in elements
            if el is el.main or (el.tag == "article" and el in titled)
        ]
    )
    paragraph_containers = {
        line.element.container for line in lines if line.element.tag == "p"
    }

    def is_comment_section(element: Element) -> bool:
        """Check for a comments heading, or for an article nested inside the article containing the headline."""
        first_line = first_lines.get(element)
        heading_match = (
            first_line
            and first_line.element.tag in HEADINGS
            and COMMENTS_HEADING.fullmatch(first_line.text)
        )
        return element not in titled and bool(
            heading_match or (element.tag == "article" and element.article in titled)
        )

    def is_article_layout(element: Element) -> bool:
        """Check for a form or "sidebar" block wrapping the article, or a header directly above its paragraphs."""
        if element.tag == "header" and element in last_headline_ancestors:
            return element in wrappers or (
                element.parent in paragraph_containers
                and element.parent.parent is not None
            )
        contains_most_text = (
            element in titled
            and element.tag in ("div", "form")
            and 2 * chars[element] > chars[None]
        )
        return element in wrappers or contains_most_text

    boilerplate = set()
    for element in elements[1:]:
        if element.parent in boilerplate or (
            (element.furniture or is_comment_section(element))
            and not is_article_layout(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _with_ancestors(elements: Sequence[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _get_line_regions(lines: Sequence[Line]) -> list[Element]:
    """Map each line to its enclosing article or main element, falling back to its container.

    A single-line container is treated as a paragraph of its parent container.
    """
    child_counts = Counter(line.element.container for line in lines)
    child_counts.update(
        [child.parent.container for child in child_counts if child.parent]
    )

    def get_region(element: Element) -> Element:
        container = element.container
        is_paragraph = child_counts[container] == 1 and container.parent
        return (
            element.article
            or element.main
            or (container.parent.container if is_paragraph else container)
        )

    return [get_region(line.element) for line in lines]


def _compute_headline_bonuses(
    lines: Sequence[Line], regions: Sequence[Element]
) -> Counter:
    """Compute score bonuses for regions that contain or directly follow a headline. Expects only eligible lines.

    If prose continues right after a region, its longest paragraph is excluded because it may be just a lead summary.
    """
    headline_pairs = [pair for pair in pairwise(lines) if pair[0].is_headline]
    headline_regions = {
        line.element.article or line.element.container
        for pair in headline_pairs
        for line in pair
    }
    paragraph_sizes = defaultdict(list)
    ends = {region: i + 1 for i, region in enumerate(regions)}
    for line, region in zip(lines, regions):
        if (
            region in headline_regions
            and region.parent
            and line.element.tag not in HEADINGS
        ):
            paragraph_sizes[region].append(line.plain_chars)
    bonuses = Counter()
    for region, sizes in paragraph_sizes.items():
        has_continuation = (
            sum(line.plain_chars > 0 for line in lines[ends[region] : ends[region] + 2])
            == 2
        )
        bonuses[region] = HEADLINE_BONUS * (sum(sizes) - has_continuation * max(sizes))
    return bonuses


def _find_related_regions(best: Element, weights: Counter) -> list[Element]:
    """Return the child sections, higher-weight children and similar siblings of the best region.

    Siblings must have the same tag and classes. Those without a class qualify only if they are articles or sections.
    """

    def is_related(other: Element) -> bool:
        if other.parent and other.parent.container is best:
            return other.tag == "section" or weights[other] > weights[best]
        return _are_similar_siblings(other, best) and (
            bool(best.classes) or best.tag in ("article", "section")
        )

    return list(filter(is_related, weights))


def _find_continuation_blocks(
    best: Element, lines: Sequence[Line], dense: np.ndarray
) -> list[Element]:
    """Return a ``div`` and its similar siblings if all hold just dense paragraphs and the parent has no other text."""
    if best.tag != "div" or best.parent.parent is None:
        return []
    dense_counts = Counter()
    in_scope = {None: False, best: False, best.parent: True}
    for line, is_dense in zip(lines, dense):
        path = [line.element]
        while path[-1] not in in_scope:
            path.append(path[-1].parent)
        in_scope |= dict.fromkeys(path, in_scope[path[-1]])
        if in_scope[line.element]:
            if line.element.tag != "p" or not _are_similar_siblings(
                line.element.container, best
            ):
                return []
            dense_counts[line.element.container] += int(is_dense)
    return (
        list(dense_counts) if all(count > 1 for count in dense_counts.values()) else []
    )


def _are_similar_siblings(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )


def _find_lead_start(lines: Sequence[Line], start: int, best: Element) -> int:
    """Return the index of the headline preceding a region that has no heading of its own, otherwise ``start``.

    All lines between the headline and the region must be in the headline's container.
    """
    if lines[start].is_headline or (
        lines[start].element.tag in HEADINGS and best.tag != "section"
    ):
        return start
    for i in reversed(range(start)):
        if lines[i].element.container is not lines[start - 1].element.container:
            break
        if lines[i].is_headline:
            return i
    return start
