"""Extract articles from a site's pages using wrapper induction.

Page trees are incrementally aligned into a tree of *slots* using simple tree matching (Yang, 1991).
Text that appears in a slot on nearly every page is template text, and text that varies is content.
Ads and teasers also vary, so the article is the region whose slots hold most of the content.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from voltlake.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT,
    Block,
    parse_page,
)

# Text counts as template if it appears in at least this fraction of the stories with its slot.
CONSTANT_SHARE = 0.8
# Minimum stories needed to treat a whole slot, or one line of a varying slot, as constant.
CONSTANT_SLOT_STORIES = 2
CONSTANT_LINE_STORIES = 4
# A slot of short texts also counts as template if this fraction recurs, e.g. rotating ads.
ROTATING_SHARE, ROTATING_CHARACTERS = 0.5, 300
# Above these counts (total, or per tag and classes), children are list items that share slots.
MAX_LAYOUT_CHILDREN, MAX_LAYOUT_TWINS = 32, 8
# Minimum fraction of its parent's content that an article container needs; lower with a heading.
DOMINANT_SHARE, HEADED_SHARE = 0.6, 0.25
# If paragraphs hold this fraction of their parent's content, the parent itself is the article.
PROSE_SHARE = 0.2
# Weight applied to text in repeated containers, such as reader comments.
RECORD_WEIGHT = 0.25
# A slot is a comment thread if repeated entries hold more than this fraction of its text.
THREAD_SHARE = 0.5
# These elements are inherently multi-part, so they never count as entries, even when repeated.
NON_PROSE_TAGS = frozenset(("dl", "figure", "table"))
# Prose slots are never classified wholesale as navigation or ads.
PROSE_TAGS = HEADING_TAGS | {"p", "td", TEXT}


@dataclass(eq=False, slots=True)
class Slot:
    """A wrapper tree node, holding the blocks aligned to it and their page indices."""

    tag: str
    style: str
    children: list["Slot"]
    blocks: list[tuple[int, Block]]

    @classmethod
    def of(cls, block: Block, page: int) -> "Slot":
        """Build one page's wrapper. Similar paragraphs share a slot because their count varies."""
        is_list = len(block.children) > MAX_LAYOUT_CHILDREN
        sibling_counts = Counter((child.tag, child.classes) for child in block.children)
        children: dict[object, Slot] = {}
        for child in block.children:
            key = (child.tag, child.classes)
            if child.tag in CONTAINER_TAGS and sibling_counts[key] <= MAX_LAYOUT_TWINS:
                key = child
            slot = cls.of(child, page)
            if (
                existing := children.setdefault(child.tag if is_list else key, slot)
            ) is not slot:
                existing.absorb(slot)
        return cls(block.tag, block.style, list(children.values()), [(page, block)])

    def absorb(self, other: "Slot") -> None:
        """Merge another tree into this one, combining matched nodes and inserting the rest."""
        self._merge(other, _match_children(self, other)[1])

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def _merge(self, other: "Slot", matching: tuple) -> None:
        self.blocks += other.blocks
        merged, start, other_start = [], 0, 0
        for index, other_index, child_matching in matching:
            self.children[index]._merge(other.children[other_index], child_matching)
            merged += (
                other.children[other_start:other_index]
                + self.children[start : index + 1]
            )
            start, other_start = index + 1, other_index + 1
        self.children = merged + self.children[start:] + other.children[other_start:]


def simple_tree_matching(left: Slot, right: Slot) -> tuple[int, tuple]:
    """Find the maximum matching that preserves labels, depth and sibling order.

    Return its size and the matched children as ``(left_index, right_index, child_matching)``.
    """
    if left.tag != right.tag or left.style != right.style:
        return 0, ()
    size, matching = _match_children(left, right)
    return size + 1, matching


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Extract each page's main text using a wrapper induced from all the pages."""
    roots, titles = zip(*map(parse_page, pages))
    wrapper = Slot.of(roots[0], 0)
    for page, root in enumerate(roots[1:], 1):
        wrapper.absorb(Slot.of(root, page))
    stories = _deduplicate_stories(roots, titles)
    template = {
        block
        for slot in wrapper.walk()
        for block in _find_template_blocks(slot, stories)
    }

    block_weights: dict[Block, float] = {}
    for root in roots:
        compute_content_weights(root, template, block_weights)
    mean_weights: dict[Block, float] = {}
    for slot in wrapper.walk():
        mean = sum(block_weights[block] for _, block in slot.blocks) / len(slot.blocks)
        mean_weights.update((block, mean) for _, block in slot.blocks)
    entries = {block for slot in wrapper.walk() for block in _find_thread_entries(slot)}
    headlines = {
        block
        for slot in wrapper.walk()
        if _is_headline(slot)
        for _, block in slot.blocks
    }
    return [
        " ".join(
            leaf.text
            for leaf in extract_article_leaves(
                root, template, mean_weights, entries, headlines
            )
        )
        for root in roots
    ]


def extract_article_leaves(
    root: Block,
    template: set[Block],
    mean_weights: dict[Block, float],
    entries: set[Block],
    headlines: set[Block],
) -> list[Block]:
    """Return the leaf blocks of a page's article, using site-wide weights and classifications."""
    article = _find_article_block(root, mean_weights)
    leaves = _find_preceding_headline(article, root, headlines)
    leaves += _drop_comments(article, entries, mean_weights)
    return [leaf for leaf in leaves if leaf not in template]


def story_fingerprint(root: Block, title: str) -> tuple[str, ...]:
    """Return a dedup key: title, longest paragraph and headings, or all text if no headings."""
    leaves = list(root.leaves())
    longest = max(
        (leaf.text for leaf in leaves if leaf.tag == "p"), key=len, default=""
    )
    headings = [leaf.text for leaf in leaves if leaf.tag in HEADING_TAGS]
    return (
        (title, longest, *headings) if headings else tuple(leaf.text for leaf in leaves)
    )


def _match_children(left: Slot, right: Slot) -> tuple[int, tuple]:
    right_children = _find_matchable_children(right, left)
    previous_row = [(0, ())] * (len(right_children) + 1)
    for left_index, left_child in _find_matchable_children(left, right):
        row = [(0, ())]
        for column, (right_index, right_child) in enumerate(right_children):
            best = max(previous_row[column + 1], row[-1], key=lambda cell: cell[0])
            size, child_matching = simple_tree_matching(left_child, right_child)
            total, matching = previous_row[column]
            if total + size > best[0]:
                best = total + size, (
                    *matching,
                    (left_index, right_index, child_matching),
                )
            row.append(best)
        previous_row = row
    return previous_row[-1]


def _find_matchable_children(parent: Slot, other: Slot) -> list[tuple[int, Slot]]:
    """Return ``(index, child)`` for each child whose label matches a child of ``other``."""
    labels = {(child.tag, child.style) for child in other.children}
    return [
        (i, slot)
        for i, slot in enumerate(parent.children)
        if (slot.tag, slot.style) in labels
    ]


def _deduplicate_stories(roots: Sequence[Block], titles: Sequence[str]) -> set[int]:
    """Return one page index per story, so duplicate articles aren't mistaken for template text."""
    first_pages: dict[tuple, int] = {}
    for page, (root, title) in enumerate(zip(roots, titles)):
        first_pages.setdefault(story_fingerprint(root, title), page)
    return set(first_pages.values())


def _find_template_blocks(slot: Slot, stories: set[int]) -> list[Block]:
    """Return the slot's constant-text blocks, or all text blocks if it's link-heavy or rotating."""
    leaves = [(page, block) for page, block in slot.blocks if block.text]
    is_prose = slot.tag in PROSE_TAGS
    if (
        not is_prose
        and sum(2 * block.linked - len(block.text) for _, block in leaves) > 0
    ):
        return [block for _, block in leaves]
    page_texts = {(page, block.text) for page, block in leaves if page in stories}
    counts = Counter(text for _, text in page_texts)
    story_count = len({page for page, _ in page_texts})
    constant_texts = {
        text for text, count in counts.items() if count >= CONSTANT_SHARE * story_count
    }
    if (
        not is_prose
        and story_count >= CONSTANT_LINE_STORIES
        and _is_rotating_text(counts)
    ):
        return [block for _, block in leaves]
    if len(constant_texts) == len(counts):
        is_reliable = story_count >= CONSTANT_SLOT_STORIES and slot.tag != "h1"
    else:
        # If most of a varying slot's text recurs, the pages are revisions of the same article.
        net_constant_chars = sum(
            len(text) * (1 if text in constant_texts else -1) for _, text in page_texts
        )
        is_reliable = story_count >= CONSTANT_LINE_STORIES and net_constant_chars < 0
    return [
        block for _, block in leaves if is_reliable and block.text in constant_texts
    ]


def _is_rotating_text(counts: Counter) -> bool:
    recurring_count = sum(count for count in counts.values() if count > 1)
    is_short = max(map(len, counts)) <= ROTATING_CHARACTERS
    return is_short and recurring_count >= ROTATING_SHARE * counts.total()


def _is_headline(slot: Slot) -> bool:
    """Return whether the slot is an ``h1`` with varying text; a constant one is the site name."""
    return slot.tag == "h1" and len({block.text for _, block in slot.blocks}) > 1


def _find_preceding_headline(
    article: Block, root: Block, headlines: set[Block]
) -> list[Block]:
    """Return the last headline before the block, unless it is an ``article`` or has an ``h1``."""
    if article.tag == "article" or article.holds("h1"):
        return []
    first_leaf = next(article.leaves(), None)
    preceding_leaves = itertools.takewhile(
        lambda leaf: leaf is not first_leaf, root.leaves()
    )
    return [leaf for leaf in preceding_leaves if leaf in headlines][-1:]


def group_entries_by_shape(slot: Slot) -> Iterator[tuple[tuple, list[Block], bool]]:
    """Group the multi-part, heading-free children of the slot's blocks by DOM shape.

    Yield each shape, its entries, and whether it repeats within any single parent block.
    """
    if slot.tag not in ("div", "section"):
        return
    entries_by_shape = defaultdict(list)
    parents_by_shape = defaultdict(set)
    for _, block in slot.blocks:
        for child in block.children:
            parts = {(part.tag, part.classes) for part in child.children}
            has_heading = any(tag in HEADING_TAGS for tag, _ in parts)
            if len(parts) > 1 and not has_heading and child.tag not in NON_PROSE_TAGS:
                shape = child.tag, child.classes, *sorted(parts)
                entries_by_shape[shape].append(child)
                parents_by_shape[shape].add(block)
    for shape, group in entries_by_shape.items():
        yield shape, group, len(group) > len(parents_by_shape[shape])


def text_size(blocks: Iterable[Block]) -> int:
    """Return the total text length of the blocks, in characters."""
    return sum(len(leaf.text) for block in blocks for leaf in block.leaves())


def _find_thread_entries(slot: Slot) -> list[Block]:
    """Return the entries with repeated shapes, if they make up most of the slot's text."""
    entries = [
        entry
        for _, group, is_repeated in group_entries_by_shape(slot)
        if is_repeated
        for entry in group
    ]
    is_thread = text_size(entries) > THREAD_SHARE * text_size(
        block for _, block in slot.blocks
    )
    return entries if is_thread else []


def _drop_comments(
    article: Block, entries: set[Block], weights: dict[Block, float]
) -> Iterator[Block]:
    """Yield the article's leaves, skipping comments (thread entries after the main text)."""
    preceding_weight = 0.0
    for child in article.children or [article]:
        for grandchild in child.children or [child]:
            if grandchild not in entries or preceding_weight < weights[child]:
                yield from grandchild.leaves()
        preceding_weight += weights[child]


def compute_content_weights(
    block: Block, template: set[Block], weights: dict[Block, float]
) -> float:
    """Recursively score blocks by non-template, non-link text length, filling in ``weights``."""
    weight = 0 if block in template else len(block.text) - block.linked
    weights_by_shape = defaultdict(list)
    for child in block.children:
        shape = (
            child.tag,
            child.classes,
            *((part.tag, part.style) for part in child.children),
        )
        weights_by_shape[shape if child.children else child].append(
            compute_content_weights(child, template, weights)
        )
    for group_weights in weights_by_shape.values():
        weight += sum(group_weights) * (RECORD_WEIGHT if len(group_weights) > 1 else 1)
    weights[block] = weight
    return weight


def _find_article_block(block: Block, weights: dict[Block, float]) -> Block:
    """Descend through dominant containers until there is none or an ``article`` is reached."""
    while (
        block.tag != "article"
        and (child := _find_dominant_child(block, weights)) is not None
    ):
        block = child
    return block


def _find_dominant_child(block: Block, weights: dict[Block, float]) -> Block | None:
    containers = [child for child in block.children if child.tag in CONTAINER_TAGS]
    total_weight = sum(weights[child] for child in block.children)
    prose_weight = total_weight - sum(weights[child] for child in containers)
    with_h1 = [child for child in containers if child.holds("h1")]
    with_semantic_tag = [
        child for child in containers if child.holds("main") or child.holds("article")
    ]
    if (
        len(
            preferred := [
                child
                for child in with_semantic_tag
                if child in with_h1 or child.holds("main")
            ]
        )
        == 1
    ):
        return preferred[0]
    if not containers or any(
        child.tag == "h1" and weights[child] for child in block.children
    ):
        return None
    tiers = (
        (with_semantic_tag, HEADED_SHARE),
        (with_h1, HEADED_SHARE),
        (containers, DOMINANT_SHARE),
    )
    for candidates, min_share in tiers:
        best = max(candidates, key=weights.get, default=None)
        if (
            best is None
            or weights[best] < min_share * total_weight
            or not weights[best]
        ):
            continue
        similar_count = sum(
            (child.tag, child.classes) == (best.tag, best.classes)
            for child in containers
        )
        is_fragment = similar_count > 1 and (
            best.classes != "" or best.tag in ("article", "section")
        )
        is_embedded = (
            candidates is containers and prose_weight >= PROSE_SHARE * total_weight
        )
        return None if is_fragment or is_embedded else best
    return None
