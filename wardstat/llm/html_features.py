"""Feature extraction for the block classifier.

The first features are the word count and link density of a block and its neighbours. The rest are markup
hints, all relative to the location of the main content: a name such as ``sidebar`` or ``widget`` carries no
signal for a block if that element also wraps the main content.
"""

import re
from itertools import accumulate

from wardstat.llm.html_blocks import Block, Element, BoilerplateHint, Page

SHALLOW_FEATURES = tuple(
    f"{prefix}{name}"
    for prefix in ("", "previous_", "next_")
    for name in ("words", "link_density")
)
FEATURES = (
    *SHALLOW_FEATURES,
    "heading",
    "prose_element",
    "hint",
    "heads_story",
    "story_is_declared",
    "gap_to_story",
)

# Weight of a word when locating the main content, by boilerplate hint.
_HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1.0,
    BoilerplateHint.DOUBTFUL: 0.7,
    BoilerplateHint.BESIDE: 0.3,
    BoilerplateHint.FURNITURE: 0.02,
}
# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:comments?|responses?|replies|leave a \w+|commentaires|kommentare|comentarios)[\W\d]*",
    re.IGNORECASE,
)


def extract_block_features(page: Page) -> list[tuple[float, ...]]:
    """Return the ``FEATURES`` values for each block of a page."""
    blocks, root = page.blocks, page.elements[0]
    word_sums = [
        0.0,
        *accumulate(block.words * (1 - block.link_density) for block in blocks),
    ]
    h1_sums = [0, *accumulate(block.context.heading == 1 for block in blocks)]
    wrappers = {
        elem
        for elem in page.elements
        if elem.total(h1_sums) and 3 * elem.total(word_sums) > word_sums[-1]
    }
    comment_flags = _flag_comment_blocks(blocks)

    def resolve_hints(hints: dict[Element, BoilerplateHint]) -> list[BoilerplateHint]:
        inherited = {root: BoilerplateHint.NONE}
        for elem in page.elements[1:]:
            inherited[elem] = max(
                inherited[elem.parent], hints.get(elem, BoilerplateHint.NONE)
            )
        return [
            (
                BoilerplateHint.FURNITURE
                if is_comment
                else inherited[block.context.element]
            )
            for block, is_comment in zip(blocks, comment_flags)
        ]

    hints = {
        elem: elem.hint for elem in page.elements if elem.hint and elem not in wrappers
    }
    weights = (
        _HINT_WEIGHTS[hint] * (end - start)
        for hint, start, end in zip(resolve_hints(hints), word_sums, word_sums[1:])
    )
    content = _story(page, [0.0, *accumulate(weights)], wrappers)
    hints = {
        elem: BoilerplateHint.BESIDE for elem in page.elements if elem.tag == "article"
    } | hints
    for elem in content.lineage():
        if hints.get(elem) != BoilerplateHint.FURNITURE:
            hints.pop(elem, None)

    padding = 0, 0.0
    shallow_features = [
        padding,
        *((block.words, block.link_density) for block in blocks),
        padding,
    ]
    return [
        (
            *(shallow_features[i + 1] + shallow_features[i] + shallow_features[i + 2]),
            *(block.context.heading > 0, block.context.prose, hint),
            *(
                block.context.heading > 0 and content.start - 1 <= i <= content.start,
                content.is_declared,
            ),
            max(content.start - i, i + 1 - content.end, 0),
        )
        for i, (block, hint) in enumerate(zip(blocks, resolve_hints(hints)))
    ]


def _story(page: Page, weights: list[float], wrappers: set[Element]) -> Element:
    """Return the innermost element with most of the text, or its enclosing article or declared content element.

    An article in ``wrappers`` (elements with an ``<h1>`` and over a third of the text) qualifies without a majority.
    """
    candidates = [
        elem for elem in page.elements if 2 * elem.total(weights) > weights[-1]
    ][::-1]
    articles = (
        elem
        for elem in (*candidates, *filter(wrappers.__contains__, page.elements))
        if elem.tag == "article"
    )
    declared = (elem for elem in candidates if elem.is_declared)
    multi_block = (elem for elem in candidates if elem.end - elem.start > 1)
    return [*articles, *declared, *multi_block, page.elements[0]][0]


def _flag_comment_blocks(blocks: list[Block]) -> list[bool]:
    """Flag blocks from a comments heading to the end of its parent or the next heading of equal or higher rank."""
    flags, section_end, section_level = [], 0, 0
    for i, block in enumerate(blocks):
        level = block.context.heading
        if (
            level
            and block.words < 5
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            ancestor_ends = (
                elem.end for elem in block.context.element.lineage() if elem.end > i + 1
            )
            section_end = next(ancestor_ends, i + 1)
            section_level = level
        elif 0 < level <= section_level:
            section_end = 0
        flags.append(i < section_end)
    return flags
