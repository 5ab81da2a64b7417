"""Main text extraction from web pages using tag-path ratios.

Blocks with the same tag path from the root have the same role on a page, and the path of an article's paragraphs has
high text and punctuation counts. Both are aggregated per path, smoothed over neighbouring paths so that headings and
lists are kept with their article, and combined into one score. Paths near the top score are classified as content.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import DataFrame

from farehouse.llm.markup import Element, Page, parse_page
from farehouse.llm.page_parts import Part, is_named_furniture, classify_elements
from farehouse.llm.tasks import with_python_columns
from farehouse.llm.words import text_or_empty

WRAPPER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
TITLE_TAGS = ("h1", "h2")
EXCLUDED_PARTS = (Part.FURNITURE, Part.MASTHEAD)

# Fraction of a ratio that smoothing propagates across a wrapper boundary outside an article.
WRAPPER_DAMPING = 0.35
# Text weight for each page part. A part nested in another of the same type is not weighted again.
PART_WEIGHTS = {
    Part.ARTICLE: 6.0,
    Part.MAIN: 3.0,
    Part.LISTING: 0.1,
    Part.FURNITURE: 0.0,
    Part.MASTHEAD: 0.0,
}
# Weight multipliers for text near the headline and near a fallback heading, respectively.
HEADLINE_WEIGHT, STAND_IN_WEIGHT = 4.0, 2.5
MAX_LINK_DENSITY = 0.6
PAGE_WRAPPER_SHARE = 0.7


@dataclass(eq=False)
class TagPath:
    """A tag path from the root, with aggregate statistics for the blocks at that path."""

    parent: "TagPath | None"
    tag: str
    part: Part | None
    has_children: bool = False
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0
    weight: float = 1.0
    within: frozenset[Part] = frozenset()
    holds_only_title: bool = False


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.6,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's :func:`main_text` as ``text_col``, without a shuffle.

    Null or empty HTML and pages without content give an empty string; malformed HTML is parsed best-effort. Paths
    with equal scores are treated alike. Duplicate rows are preserved, and empty input gives empty output.
    """

    def extract_batch(documents: list[str]) -> list[list[str]]:
        return [[main_text(html, threshold) for html in documents]]

    return with_python_columns(
        pages, [text_or_empty(html_col)], extract_batch, f"`{text_col}` string"
    )


def main_text(html: str, threshold: float = 0.6) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the top score, one per line in page order."""
    page = parse_page(html, skips_inline=is_named_furniture)
    element_to_path = _aggregate_by_path(page)
    paths = list(dict.fromkeys(element_to_path.values()))
    _reclassify_page_wrappers(paths)
    _apply_part_weights(paths)
    _apply_title_weights(paths)

    candidates = [
        path
        for path in paths
        if path.blocks and path.weight and not _is_link_list(path)
    ]
    # Dividing by the square root of the block count gives the geometric mean of a path's total and per-block mean.
    text_ratios = _smooth_ratios(
        paths,
        {path: path.weight * path.length / sqrt(path.blocks) for path in candidates},
    )
    punctuation_ratios = _smooth_ratios(
        paths,
        {
            path: path.weight * (1 + path.punctuation / sqrt(path.blocks))
            for path in candidates
        },
    )
    scores = {
        path: sqrt(text_ratios[path] * punctuation_ratios[path]) for path in candidates
    }

    cutoff = threshold * max(scores.values(), default=0)
    content_paths = {
        path
        for path in candidates
        if scores[path] >= cutoff * (WRAPPER_DAMPING if path.tag == "h1" else 1)
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if element_to_path[block.element] in content_paths
    )


def _aggregate_by_path(page: Page) -> dict[Element, TagPath]:
    """Map each element to its tag path and aggregate block statistics per path.

    A path segment is a tag with its class or id; containers with neither are keyed by position.
    """
    element_to_path: dict[Element, TagPath] = {}
    key_to_path: dict[tuple, TagPath] = {}
    for position, (element, part) in enumerate(classify_elements(page).items()):
        parent = element_to_path.get(element.parent)
        is_container = element.children + element.blocks > 1
        name = (
            element.attributes.get("class")
            or element.attributes.get("id")
            or (position if is_container else "")
        )
        key = (parent, element.tag, name, part)
        if key not in key_to_path:
            key_to_path[key] = TagPath(parent, element.tag, part)
        element_to_path[element] = key_to_path[key]
        key_to_path[key].has_children |= element.children > 0
    for block in page.blocks:
        path = element_to_path[block.element]
        path.blocks += 1
        path.length += len(block.text) - block.linked
        path.linked += block.linked
        path.punctuation += sum(map(block.text.count, ".,;:!?。，、！？،।"))
    return element_to_path


def _subtree_totals(
    paths: list[TagPath], metric: Callable[[TagPath], int]
) -> dict[TagPath, int]:
    """Sum ``metric`` over each path and all its descendants."""
    totals = {path: metric(path) for path in paths}
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _is_link_list(path: TagPath) -> bool:
    is_headline = path.tag == "h1" and Part.ARTICLE in path.within
    return (
        path.linked > MAX_LINK_DENSITY * (path.length + path.linked) and not is_headline
    )


def _paths_within_parts(paths: list[TagPath], *parts: Part) -> set[TagPath]:
    """Return the paths classified as one of ``parts``, and their descendants."""
    matched = set()
    for path in paths:
        if path.part in parts or path.parent in matched:
            matched.add(path)
    return matched


def _find_page_wrappers(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths that contain every headline outside the masthead, or every block of a page with a title."""
    root = paths[0]
    masthead = _paths_within_parts(paths, Part.MASTHEAD)
    landmark_counts = _subtree_totals(
        paths, lambda path: path.tag in ("h1", "main") and path not in masthead
    )
    if not landmark_counts[root]:
        landmark_counts = _subtree_totals(
            paths, lambda path: path.tag in ("h1", "main")
        )
    wrappers = {
        path for path in paths if 0 < landmark_counts[path] == landmark_counts[root]
    } - masthead
    if any(path.tag in TITLE_TAGS for path in paths):
        block_counts = _subtree_totals(paths, lambda path: path.blocks)
        wrappers |= {
            path
            for path in paths
            if block_counts[path] == block_counts[root] and path.tag != "header"
        }
    return wrappers


def _reclassify_page_wrappers(paths: list[TagPath]) -> None:
    """Unmark boilerplate wrappers, such as forms, that contain the title and most of the text that would remain."""
    wrappers = _find_page_wrappers(paths)
    boilerplate = _paths_within_parts(paths, *EXCLUDED_PARTS)
    lengths = {path: 0 if path.tag in TITLE_TAGS else path.length for path in paths}
    content_length = sum(
        length for path, length in lengths.items() if path not in boilerplate
    )
    for path in reversed(paths[1:]):
        has_most_text = lengths[path] > PAGE_WRAPPER_SHARE * (
            lengths[path] + content_length
        )
        if path.part in EXCLUDED_PARTS and path in wrappers and has_most_text:
            path.part = None
        if path.part not in EXCLUDED_PARTS:
            lengths[path.parent] += lengths[path]


def _apply_part_weights(paths: list[TagPath]) -> None:
    """Weight each path by its enclosing page parts. Boilerplate gets zero weight, except for an article's title."""
    for path in paths[1:]:
        ancestor = path.parent
        if (
            path.tag in TITLE_TAGS
            and ancestor.part is Part.MASTHEAD
            and ancestor.within & {Part.ARTICLE, Part.MAIN}
        ):
            ancestor.holds_only_title, ancestor = True, ancestor.parent
        path.weight, path.within = ancestor.weight, ancestor.within
        if path.part and path.part not in ancestor.within:
            path.weight *= PART_WEIGHTS[path.part]
            path.within |= {path.part}


def _apply_title_weights(paths: list[TagPath]) -> None:
    """Boost the smallest container with both the headline and other content.

    If there is no headline, fall back to linked headings and subheadings.
    """
    titles = [
        path
        for path in paths
        if path.tag in TITLE_TAGS and path.blocks and path.weight >= 1
    ]
    headlines = [
        path for path in titles if path.tag == "h1" and not _is_link_list(path)
    ]
    selected_titles = set(headlines or titles)
    body_block_counts = _subtree_totals(
        paths,
        lambda path: path.blocks if path.weight and path not in selected_titles else 0,
    )
    boosted_paths = set(selected_titles)
    for path in reversed(paths[1:]):
        if path in selected_titles or (
            path in boosted_paths and not body_block_counts[path]
        ):
            path.holds_only_title |= path.parent is not paths[0]
            boosted_paths.add(path.parent)
    for path in paths:
        if path in boosted_paths or path.parent in boosted_paths:
            boosted_paths.add(path)
            path.weight *= HEADLINE_WEIGHT if headlines else STAND_IN_WEIGHT


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate ratios up and down the tree, damping them at each wrapper, and keep the maximum for each path."""

    def damping(path: TagPath) -> float:
        return (
            WRAPPER_DAMPING
            if path.tag in WRAPPER_TAGS and Part.ARTICLE not in path.parent.within
            else 1.0
        )

    def downward_damping(path: TagPath) -> float:
        """Return the parent-to-child damping factor.

        Titles and table cells belong to the surrounding text, while leaf divs and listings are separate content.
        """
        if path.part is Part.LISTING and Part.LISTING not in path.parent.within:
            return PART_WEIGHTS[Part.LISTING]
        if path.tag == "div" and not path.has_children and body_tag != "div":
            return WRAPPER_DAMPING
        return (
            1.0
            if path.holds_only_title or (path.tag == "td" and not path.has_children)
            else damping(path)
        )

    body_tag = max(ratios, key=ratios.get, default=paths[0]).tag
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * damping(path)
        )
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * downward_damping(path)
        )
    return smoothed
