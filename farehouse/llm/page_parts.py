"""Heuristically classify page elements by tag, role, class and id names, and sibling structure."""

import re
from collections import Counter, defaultdict
from enum import Enum, auto

from farehouse.llm.markup import HEADING_TAGS, Block, Element, Page

# Tags, ARIA roles and class or id words that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright discussion disqus foot footer gdpr login menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo recommended related replies reply "
    "respond responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MASTHEAD_WORDS = frozenset("header masthead topbar".split())
# Class or id words that indicate the article and the main content column.
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())
# Class name words that describe a layout or topic, as in "has-sidebar", rather than the element itself.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Tags whose class or id, such as "related-work" or "header", does not indicate boilerplate.
NAME_HINT_EXEMPT_TAGS = HEADING_TAGS | frozenset("main th thead tr".split())

ENTRY_TAGS = frozenset("article div li section".split())
MAX_BYLINE_CHARACTERS = 60

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")


class Part(Enum):
    """Type of page region.

    ``FURNITURE`` is boilerplate, ``MASTHEAD`` is boilerplate that may contain a title, and ``LISTING`` is a list of
    reader comments or teasers.
    """

    ARTICLE = auto()
    MAIN = auto()
    LISTING = auto()
    MASTHEAD = auto()
    FURNITURE = auto()


def classify_elements(page: Page) -> dict[Element, Part | None]:
    """Map each element, in document order, to its :class:`Part`, or to ``None`` if no heuristic matches."""
    listings = _find_listings(page)
    within_article_tag = set()
    parts = {}
    for element in page.elements:
        part = _declared_part(element)
        # By HTML convention, a nested article is a reader comment.
        if element.tag == "article" and element.parent in within_article_tag:
            part = Part.FURNITURE
        elif element in listings and part not in (Part.FURNITURE, Part.MASTHEAD):
            part = Part.LISTING
        if element.tag == "article" or element.parent in within_article_tag:
            within_article_tag.add(element)
        parts[element] = part
    return parts


def is_named_furniture(attributes: dict[str, str]) -> bool:
    """Return whether an element's role, class or id marks it as boilerplate."""
    words = _class_and_id_words(attributes)
    return attributes.get("role") in BOILERPLATE_ROLES or bool(
        words & BOILERPLATE_WORDS or words & MASTHEAD_WORDS
    )


def _class_and_id_words(attributes: dict[str, str]) -> set[str]:
    """Split an element's classes and id into words, skipping generated names and names with modifier words."""
    hint_words = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_PART.findall(name)}
        if not words & MODIFIER_WORDS and not _GENERATED_NAME.search(name):
            hint_words |= words
    return hint_words


def _declared_part(element: Element) -> Part | None:
    tag = element.tag
    role = element.attributes.get("role")
    if "main" in (tag, role):
        return Part.MAIN
    if tag in NAME_HINT_EXEMPT_TAGS:
        return None
    words = _class_and_id_words(element.attributes)
    if (tag == "header" or words & MASTHEAD_WORDS) and not words & BOILERPLATE_WORDS:
        return Part.MASTHEAD
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        return Part.FURNITURE
    if tag == "article" or words & ARTICLE_WORDS:
        return Part.ARTICLE
    return Part.MAIN if words & MAIN_WORDS else None


def _find_listings(page: Page) -> set[Element]:
    """Find similar siblings that all start with a byline or link, and containers that add at most a subheading."""
    starts, block_counts = _block_ranges(page)
    siblings = defaultdict(list)
    for element in page.elements:
        if element.tag in ENTRY_TAGS and block_counts[element]:
            siblings[element.parent, _element_signature(element)].append(element)

    def is_entry(element: Element) -> bool:
        return block_counts[element] > 1 and _is_entry_header(
            *page.blocks[starts[element] : starts[element] + 2]
        )

    listings, listing_block_counts = set(), Counter()
    for group in siblings.values():
        header_signatures = {
            _element_signature(page.blocks[starts[element]].element)
            for element in group
        }
        if len(group) > 1 and len(header_signatures) == 1 and all(map(is_entry, group)):
            listings.update(group)
    for element in reversed(page.elements[1:]):
        if listing_block_counts[element] and element.tag not in ("article", "main"):
            has_subheading = page.blocks[
                starts[element]
            ].element.tag in HEADING_TAGS - {"h1"}
            if block_counts[element] <= listing_block_counts[element] + has_subheading:
                listings.add(element)
        listing_block_counts[element.parent] += (
            block_counts[element] if element in listings else 0
        )
    return listings


def _block_ranges(page: Page) -> tuple[dict[Element, int], Counter[Element]]:
    """Return the first block index and the block count of each element's subtree."""
    starts = dict.fromkeys(page.elements, len(page.blocks))
    for index in reversed(range(len(page.blocks))):
        starts[page.blocks[index].element] = index
    block_counts = Counter(block.element for block in page.blocks)
    for element in reversed(page.elements[1:]):
        starts[element.parent] = min(starts[element.parent], starts[element])
        block_counts[element.parent] += block_counts[element]
    return starts, block_counts


def _element_signature(element: Element) -> tuple[str, ...]:
    """Return an element's tag and first class. Later classes tend to be modifiers such as "odd" and "even"."""
    return element.tag, *element.attributes.get("class", "").split()[:1]


def _is_entry_header(block: Block, next_block: Block) -> bool:
    """Return whether a block is a byline or link before body text. Plain headings and questions start sections."""
    if 2 * next_block.linked > len(next_block.text):
        return False
    if 2 * block.linked > len(block.text):
        return True
    if (
        block.element.tag in HEADING_TAGS
        or block.text.endswith("?")
        or len(block.text) > MAX_BYLINE_CHARACTERS
    ):
        return False
    return _element_signature(block.element) != _element_signature(
        next_block.element
    ) or not block.text.endswith((".", "!"))
