"""Per-page steps of article extraction.

Pages from the same host are compared by their *sketches*, which replace each text with its length
and hash, so the text itself is sent over the network only once. Blocks and slots are indexed in
tree traversal order.
"""

import hashlib
import json
import zlib
from collections.abc import Sequence

from voltlake.llm.html_blocks import Block, parse_page
from voltlake.llm.wrappers import (
    Slot,
    extract_article_leaves,
    group_entries_by_shape,
    story_fingerprint,
    text_size,
    compute_content_weights,
)

LINE_SCHEMA = (
    "struct<block:int, slot:int, tag:string, text:bigint, size:int, linked:int>"
)
SKETCH_SCHEMA = (
    f"struct<outline:string, story:bigint, tree:string, lines:array<{LINE_SCHEMA}>>"
)
MEASURE_SCHEMA = "struct<slot:int, shape:string, blocks:int, weight:double, size:bigint, repeats:boolean>"


def sketch(html: str) -> tuple:
    """Return the page's slot outline, story hash, block tree and hashed text lines."""
    root, title = parse_page(html)
    wrapper = Slot.of(root, 0)
    slot_indices = {
        block: i for i, slot in enumerate(wrapper.walk()) for _, block in slot.blocks
    }
    lines = [
        (
            index,
            slot_indices[block],
            block.tag,
            _hash(block.text),
            len(block.text),
            block.linked,
        )
        for index, block in enumerate(root.walk())
        if block.text or block.tag == "h1"
    ]
    story_hash = _hash("\n".join(story_fingerprint(root, title)))
    return (
        _to_json(_serialize_outline(wrapper)),
        story_hash,
        _to_json(_serialize_tree(root)),
        lines,
    )


def merge_outlines(outlines: Sequence[str]) -> tuple[str, list[list[int]]]:
    """Align and merge outlines. Return the result and, per input, the merged index of each slot."""

    def deserialize(node: list, mapping: list[int]) -> Slot:
        tag, style, *children = node
        origin = mapping, len(mapping)
        mapping.append(0)
        return Slot(
            tag, style, [deserialize(child, mapping) for child in children], [origin]
        )

    mappings: list[list[int]] = [[] for _ in outlines]
    trees = map(deserialize, map(json.loads, outlines), mappings)
    wrapper = next(trees)
    for tree in trees:
        wrapper.absorb(tree)
    for merged_index, slot in enumerate(wrapper.walk()):
        for mapping, source_index in slot.blocks:
            mapping[source_index] = merged_index
    return _to_json(_serialize_outline(wrapper)), mappings


def measure(tree: str, template: list[int]) -> list[tuple]:
    """Compute the page's contribution to each slot's aggregates, given its template blocks.

    Each slot produces one row with a null shape, plus one row per entry shape.
    """
    blocks = list(_build_placeholder_page(json.loads(tree)).walk())
    weights: dict[Block, float] = {}
    compute_content_weights(blocks[0], {blocks[index] for index in template}, weights)
    rows = []
    for index, slot in enumerate(Slot.of(blocks[0], 0).walk()):
        slot_blocks = [block for _, block in slot.blocks]
        rows.append(
            (
                index,
                None,
                len(slot_blocks),
                sum(map(weights.get, slot_blocks)),
                text_size(slot_blocks),
                False,
            )
        )
        for shape, entries, repeats in group_entries_by_shape(slot):
            rows.append(
                (index, _hash_shape(shape), 0, 0.0, text_size(entries), repeats)
            )
    return rows


def choose_leaves(tree: str, template: list[int], roles: str) -> list[int]:
    """Return the indices of the article's leaves. ``roles`` is a JSON list with one role per slot."""
    blocks = list(_build_placeholder_page(json.loads(tree)).walk())
    root = blocks[0]
    slot_roles = list(zip(Slot.of(root, 0).walk(), json.loads(roles), strict=True))
    entries: set[Block] = set()
    for slot, role in slot_roles:
        for shape, shape_entries, _ in group_entries_by_shape(slot):
            if _hash_shape(shape) in role["entry_shapes"].split():
                entries.update(shape_entries)
    role_by_block = {
        block: role for slot, role in slot_roles for _, block in slot.blocks
    }
    article_leaves = extract_article_leaves(
        root,
        {blocks[index] for index in template},
        {block: role["typical"] for block, role in role_by_block.items()},
        entries,
        {block for block, role in role_by_block.items() if role["is_headline"]},
    )
    leaf_indices = {leaf: index for index, leaf in enumerate(root.leaves())}
    return [leaf_indices[leaf] for leaf in article_leaves]


def pack_leaves(html: str) -> bytes:
    """Return the page's leaf texts, newline-delimited and compressed to reduce shuffle size."""
    return zlib.compress(
        "\n".join(leaf.text for leaf in parse_page(html)[0].leaves()).encode()
    )


def join_leaves(packed: bytes, chosen: list[int]) -> str:
    """Decompress the leaf texts and join those at the ``chosen`` indices."""
    texts = zlib.decompress(packed).decode().split("\n")
    return " ".join(texts[index] for index in chosen)


def _serialize_outline(slot: Slot) -> list:
    return [slot.tag, slot.style, *map(_serialize_outline, slot.children)]


def _serialize_tree(block: Block) -> list:
    children = map(_serialize_tree, block.children)
    return [
        block.tag,
        block.style,
        block.classes,
        block.linked,
        len(block.text),
        *children,
    ]


def _build_placeholder_page(node: list) -> Block:
    """Rebuild a sketch's block tree with spaces as text, since weighting only needs the lengths."""
    tag, style, classes, linked, size, *children = node
    return Block(
        tag,
        style,
        list(map(_build_placeholder_page, children)),
        " " * size,
        linked,
        classes,
    )


def _hash_shape(shape: tuple) -> str:
    return str(_hash(_to_json(list(shape))))


def _hash(text: str) -> int:
    digest = hashlib.blake2b(text.encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _to_json(tree: list) -> str:
    return json.dumps(tree, separators=(",", ":"))
