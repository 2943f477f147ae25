"""Tokenize HTML, including malformed markup, into a balanced stream of block-level tags and text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from requited.llm.html_marks import get_label_markers

OPEN, TEXT, CLOSE = range(3)
Token = tuple[int, str, int]

# A container with at least this many levels both above and below it is flattened, unless it adds a new marker.
MAX_DEPTH = 64

# HTML block-level elements. Any other tag, except a custom element, is inline and does not split a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|noscript|template|textarea|select|button|iframe|object|svg)(?=[\s>])(?![^>]*/>)
            .*?(?:</\1\s*>|\Z)                                                 # elements that hold no prose
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)    # a tag and its attributes
      | !--.*?(?:-->|\Z)                                                       # a comment
      | [!?][^>]*>?                                                            # a declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def tokenize_html(html: str) -> Iterator[Token]:
    """Return ``(OPEN, label, 0)``, ``(TEXT, block, link_chars)`` and ``(CLOSE, "", 0)`` tokens in document order.

    A label is the tag followed by the element's class, id and role names, with digits removed. In text blocks,
    character references are decoded and whitespace is collapsed; empty blocks are skipped. ``link_chars`` is the
    number of characters inside links.
    """
    tokens = list(_nested_tokens(html))
    return iter(tokens) if len(tokens) <= 4 * MAX_DEPTH else _limit_depth(tokens)


def _limit_depth(tokens: list[Token]) -> Iterator[Token]:
    """Flatten the middle levels of deeply nested markup, keeping elements that add a new marker.

    The set of markers is finite, so the resulting depth is bounded.
    """
    flatten_candidates, depth_stack = set(), [[-1, 0]]
    for index, (kind, _, _) in enumerate(tokens):
        if kind == OPEN:
            depth_stack.append([index, 0])
        elif kind == CLOSE:
            open_index, subtree_height = depth_stack.pop()
            depth_stack[-1][1] = max(depth_stack[-1][1], subtree_height + 1)
            if len(depth_stack) > MAX_DEPTH and subtree_height >= MAX_DEPTH:
                flatten_candidates.add(open_index)
    if not flatten_candidates:
        yield from tokens
        return
    open_elements = [(True, frozenset())]
    for index, token in enumerate(tokens):
        kind, label, _ = token
        should_emit, markers = (
            open_elements.pop() if kind == CLOSE else (True, open_elements[-1][1])
        )
        if index in flatten_candidates:
            new_markers = get_label_markers(label) - markers
            should_emit = bool(new_markers)
            markers = markers | new_markers
        if kind == OPEN:
            open_elements.append((should_emit, markers))
        if should_emit:
            yield token


def _nested_tokens(html: str) -> Iterator[Token]:
    open_tags: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    text_buffer: list[str] = []
    in_link, link_chars = False, 0
    for text, is_end_tag, tag, attributes in _scan_markup(html):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) * in_link
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS and "-" not in tag:
            continue
        if text_buffer:
            if block := " ".join("".join(text_buffer).split()):
                yield TEXT, block, min(link_chars, len(block))
            text_buffer, link_chars = [], 0
        if tag in _BREAK_TAGS:
            continue
        in_link = in_link and not is_end_tag
        if is_end_tag and not open_counts[tag]:
            continue
        for _ in range(_count_closed_elements(open_tags, tag, is_end_tag)):
            open_counts[open_tags.pop()] -= 1
            yield CLOSE, "", 0
        if not is_end_tag:
            open_tags.append(tag)
            open_counts[tag] += 1
            yield OPEN, (
                " ".join([tag, *_extract_label_names(attributes.lower())])
                if attributes
                else tag
            ), 0
    for _ in open_tags:
        yield CLOSE, "", 0


def _scan_markup(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup match.

    ``tag`` is empty for comments, declarations and skipped elements. A final synthetic ``br`` flushes trailing text.
    """
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        _, slash, tag, attributes = match.groups("")
        yield html[position : match.start()], slash == "/", tag.lower(), attributes
        position = match.end()
    yield html[position:], False, "br", ""


def _count_closed_elements(open_tags: list[str], tag: str, is_end_tag: bool) -> int:
    num_closed = 0
    if is_end_tag:
        while open_tags[-1 - num_closed] != tag:
            num_closed += 1
        return num_closed + 1
    while num_closed < len(open_tags) and open_tags[-1 - num_closed] in (
        "p",
        *_IMPLIED_END_TAGS.get(tag, ()),
    ):
        num_closed += 1
    return num_closed


def _extract_label_names(attributes: str) -> list[str]:
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes))
    names = _NAME_PATTERN.findall(
        " ".join(values.get(attribute, "") for attribute in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return [*names, "hidden"] if is_hidden else names
