"""Wrapper induction: union-free regular expressions over tag streams, inferred by alignment.

An expression is a sequence of text slots, elements and groups, each of which can be optional or repeated:

    <nav>(<li>#</li>)+</nav> (<div notice>#</div>)? <article><h1>#</h1>((<h2>#</h2>)(<p>#</p>)+)+</article>

Aligning a wrapper with a page, or with another wrapper, generalises it to cover both. Text mismatches are covered by
slots. A tag mismatch becomes another repetition of a group if it matches its repeat unit, and is optional otherwise.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from itertools import batched, islice
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from requited.llm.html_tokens import OPEN, TEXT, tokenize_html

SLOT, GROUP, PAGE = "#", "()", "body"

# Maximum number of items in a repeat unit to search for. Longer units become optional items instead.
_MAX_REPEAT_UNIT_SIZE = 4
# Above this many children, alignment candidates are found by index lookup instead of a linear scan.
_SMALL_CHILD_COUNT = 32

# A text block: (position in the page, text, number of characters inside links).
Block = tuple[int, str, int]


class Usage(NamedTuple):
    """Content statistics for a slot. Only the min and max text and page hashes are kept; they match if all do."""

    chars: int
    link_chars: int
    low_text: int
    high_text: int
    low_page: int
    high_page: int

    def plus(self, other: "Usage") -> "Usage":
        return Usage(
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            min(self.low_text, other.low_text),
            max(self.high_text, other.high_text),
            min(self.low_page, other.low_page),
            max(self.high_page, other.high_page),
        )


@dataclass(slots=True, eq=False)
class Item:
    """An expression tree node: a slot, an element or a group. ``pages`` counts the pages it was seen in.

    Items align if their ``key`` is equal: for an element that is the tag and its first name, since additional names
    tend to vary from page to page. In a single page's expression, a slot also lists its text ``blocks``.
    """

    label: str
    key: str
    children: list["Item"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    usage: Usage | None = None
    blocks: list[Block] = field(default_factory=list)
    _places: dict[str, list[int]] | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def walk(self) -> list["Item"]:
        """Return this item and all its descendants in breadth-first order."""
        items = [self]
        for item in items:
            items += item.children
        return items

    def children_facing(self, items: list["Item"]) -> list["Item"]:
        """Return the children that could align with ``items``, plus one from each gap to preserve the alignment."""
        if len(self.children) <= _SMALL_CHILD_COUNT:
            return self.children
        if self._places is None:
            self._places = {}
            for index, child in enumerate(self.children):
                self._places.setdefault(_first_key(child), []).append(index)
        indices = [
            index
            for key in set(map(_first_key, items))
            for index in self._places.get(key, ())
        ]
        indices_with_gaps = {0, *indices, *(index + 1 for index in indices)} - {
            len(self.children)
        }
        return [self.children[index] for index in sorted(indices_with_gaps)]

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        body = (
            SLOT
            if self.label == SLOT
            else inner if self.label == GROUP else f"<{self.label}>{inner}</{self.tag}>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def page_expression(html: str) -> Item:
    """Parse a single page into an expression, collapsing adjacent repeats."""
    stack = [Item(PAGE, PAGE)]
    for position, (kind, value, link_chars) in enumerate(tokenize_html(html)):
        if kind == OPEN:
            stack.append(
                Item(value, " ".join(value.split()[:2]) if " " in value else value)
            )
        elif kind == TEXT:
            _append_or_merge(
                stack[-1].children,
                Item(SLOT, SLOT, blocks=[(position, value, link_chars)]),
            )
        elif (element := stack.pop()).children:
            element.children = _collapse_repeats(element.children)
            _append_or_merge(stack[-1].children, element)
    page = stack[0]
    page.children = _collapse_repeats(page.children)
    items = page.walk()
    page_hash = _page_fingerprint(items)
    for item in items:
        item.pages = 1
        if item.blocks:
            _, texts, link_chars = zip(*item.blocks)
            text_hash = xxh3_64_intdigest("\n".join(texts).encode())
            item.usage = Usage(
                sum(map(len, texts)),
                sum(link_chars),
                text_hash,
                text_hash,
                page_hash,
                page_hash,
            )
    return page


def generalise(wrapper: Item, other: Item) -> Item:
    """Merge ``other`` into ``wrapper`` in place so that it covers both. Takes ownership of the items in ``other``."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages += other.pages
    if wrapper.label == SLOT:
        wrapper.blocks += other.blocks
        wrapper.usage = wrapper.usage and wrapper.usage.plus(other.usage)
        return wrapper
    left_items = apply_model_groups(wrapper.children, other.children)
    right_items = apply_model_groups(other.children, wrapper.children)
    wrapper.children, wrapper._places = [], None
    for left, right in align(left_items, right_items):
        wrapper.children.append(
            generalise(left, right) if left and right else left or right
        )
        wrapper.children[-1].optional |= not (left and right)
    return wrapper


def align(
    left_items: list[Item], right_items: list[Item]
) -> Iterable[tuple[Item | None, Item | None]]:
    """Align two sequences in the order of ``left_items``, pairing unmatched items with None.

    Named elements are matched even out of order, since two wrappers may have seen a host's layouts in any order.
    """
    if [item.key for item in left_items] == [item.key for item in right_items]:
        return zip(left_items, right_items)
    pairs = list(_align_in_order(left_items, right_items))
    unmatched = {}
    for left, right in reversed(pairs):
        if not left and " " in right.key:
            unmatched.setdefault(right.key, []).append(right)
    moved = {
        left: unmatched[left.key].pop()
        for left, right in pairs
        if not right and unmatched.get(left.key)
    }
    rematched = set(moved.values())
    return [
        (left, moved.get(left, right))
        for left, right in pairs
        if right not in rematched
    ]


def _align_in_order(
    left_items: list[Item], right_items: list[Item], by_opening: bool = True
) -> Iterator[tuple[Item | None, Item | None]]:
    """Yield pairs that preserve the order of both sequences. Items whose first child also matches are paired first."""
    if [item.key for item in left_items] == [item.key for item in right_items]:
        yield from zip(left_items, right_items)
        return
    keys = [
        [_prefix_key(item) if by_opening else item.key for item in items]
        for items in (left_items, right_items)
    ]
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *keys, False
    ).get_opcodes():
        left_slice, right_slice = (
            left_items[left_start:left_end],
            right_items[right_start:right_end],
        )
        if opcode == "equal":
            yield from zip(left_slice, right_slice)
        elif opcode == "replace" and by_opening:
            yield from _align_in_order(left_slice, right_slice, by_opening=False)
        else:
            yield from [
                *((left, None) for left in left_slice),
                *((None, right) for right in right_slice),
            ]


def apply_model_groups(items: list[Item], model: list[Item]) -> list[Item]:
    """Return ``items`` with each run that matches the repeat unit of a group in ``model`` wrapped in such a group."""
    for key in [item.key for item in model if item.label == GROUP]:
        size, grouped = key.count(",") + 1, []
        for item in items:
            _append_or_merge(grouped, item)
            if _repeat_unit_key(grouped[-size:]) == key:
                _append_or_merge(grouped, _pop_repeat_unit(grouped, size))
        items = grouped
    return items


def to_json(wrapper: Item) -> str:
    def encode_item(item: Item) -> list:
        children = [*map(encode_item, item.children)]
        return [
            item.label,
            item.key,
            children,
            item.optional,
            item.repeated,
            item.pages,
            item.usage,
        ]

    return json.dumps(encode_item(wrapper), separators=(",", ":"))


def from_json(text: str) -> Item:
    def decode_item(fields: list) -> Item:
        label, key, children, optional, repeated, pages, usage = fields
        return Item(
            label,
            key,
            [*map(decode_item, children)],
            optional,
            repeated,
            pages,
            usage and Usage(*usage),
        )

    return decode_item(json.loads(text))


def serialize_chunks(
    wrapper: Item, max_items: int
) -> Iterator[tuple[str, list[int] | None]]:
    """Serialize a wrapper into JSON chunks of at most ``max_items`` items each.

    A wrapper too large for one chunk is flattened breadth-first, and each chunk comes with its items' child counts.
    """
    items = wrapper.walk()
    if len(items) <= max_items:
        yield to_json(wrapper), None
        return
    for batch in batched(items, max(1, max_items - 1)):
        chunk = Item(GROUP, GROUP, [replace(item, children=[]) for item in batch])
        yield to_json(chunk), [len(item.children) for item in batch]


def deserialize_chunks(chunks: list[tuple[str, list[int]]]) -> Item:
    """Rebuild a wrapper that :func:`serialize_chunks` split into multiple chunks."""
    items = [item for text, _ in chunks for item in from_json(text).children]
    descendants = islice(items, 1, None)
    for item, count in zip(items, (count for _, counts in chunks for count in counts)):
        item.children = list(islice(descendants, count))
    return items[0]


def _page_fingerprint(items: list[Item]) -> int:
    """Hash a page's main content, so that duplicate pages match even if their menus and ads differ."""
    for tags in (("article", "main"), ("h1", "p"), (PAGE,)):
        if main_content := [item for item in items if item.tag in tags]:
            break
    texts = [
        text
        for element in main_content
        for item in element.walk()
        for _, text, _ in item.blocks
    ]
    return xxh3_64_intdigest("\n".join(texts).encode())


def _first_key(item: Item) -> str:
    """Return the item's key or, for a group, the key of its first member."""
    return item.key.partition(",")[0]


def _prefix_key(item: Item) -> tuple[str, ...]:
    return (item.key, item.children[0].key) if item.children else (item.key,)


def _is_repeat(item: Item, previous: Item) -> bool:
    return item.label == previous.label and _prefix_key(item) == _prefix_key(previous)


def _append_or_merge(items: list[Item], item: Item) -> None:
    """Append ``item`` or, if it repeats the last item, merge the two and mark the result as repeated."""
    if items and _is_repeat(item, items[-1]):
        generalise(items[-1], item).repeated = True
    else:
        items.append(item)


def _repeat_unit_key(items: Iterable[Item]) -> str:
    return ",".join(GROUP if item.label == GROUP else item.key for item in items)


def _pop_repeat_unit(items: list[Item], size: int) -> Item:
    members = items[-size:]
    del items[-size:]
    pages = max(member.pages for member in members)
    optional = all(member.optional for member in members)
    return Item(GROUP, _repeat_unit_key(members), members, optional, pages=pages)


def _collapse_repeats(items: list[Item]) -> list[Item]:
    """Collapse adjacent repeats into groups, so that ``a b a b`` becomes ``(a b)+``."""
    for size in range(2, min(_MAX_REPEAT_UNIT_SIZE, len(items) // 2) + 1):
        unit_keys = {
            _repeat_unit_key(items[start : start + size])
            for start in range(len(items) - 2 * size + 1)
            if all(
                _is_repeat(items[i + size], items[i])
                for i in range(start, start + size)
            )
        }
        items = apply_model_groups(
            items, [Item(GROUP, key) for key in sorted(unit_keys) if GROUP not in key]
        )
    return items
