"""Extract a page's main content by using its host's wrapper to identify the article slots.

For each slot, a wrapper records the average text length, the link density and whether the text varies across pages.
These statistics identify template text and locate the article, even on pages where it is shorter than the ads.
Semantic markup such as ``<nav>`` is also taken into account.
"""

from requited.llm.html_marks import (
    ARTICLE_WORDS,
    NON_CONTENT_TAGS,
    NON_CONTENT_WORDS,
    LAYOUT_TAGS,
    LAYOUT_WORDS,
    LANDMARK_TAGS,
    get_label_words,
)
from requited.llm.wrappers import (
    GROUP,
    PAGE,
    SLOT,
    Block,
    Item,
    align,
    apply_model_groups,
    page_expression,
)

# A slot is template text if it is identical on at least this many pages that are not all duplicates. Within article
# prose, it must also appear on this fraction of its container's pages: rarer text is attributed to near-duplicates.
_MIN_TEMPLATE_PAGES = 3
_MIN_TEMPLATE_SHARE = 0.25
_MAX_LINK_DENSITY = 0.7

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_CAPTION_TAGS = _HEADING_TAGS | {"th", "dt"}
_PROSE_TAGS = _HEADING_TAGS | {
    SLOT,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}
# Body text markup, which carries no layout information. Tables inside an article are treated the same way.
_TEXT_TAGS = _PROSE_TAGS | {GROUP, "li", "dt", "dd", "figcaption"}
_TABLE_TAGS = frozenset(("table", "caption", "tr", "td", "th"))
_CONTAINER_TAGS = frozenset(("div", "section", "article"))
_MENU_CONTAINER_TAGS = frozenset(
    (PAGE, "div", "section", "center", "ul", "ol", "table")
)


def extract_main_text(html: str, wrapper: Item | None) -> str:
    """Return the article's text blocks, one per line. Without a wrapper, use the page's own statistics."""
    article, headline = _find_article(_Part(page_expression(html), wrapper, None))
    if body := _find_static_body(article):
        article, headline = _find_article(
            _Part(page_expression(html), wrapper, None, body)
        )
    blocks = [
        *(headline.blocks() if headline and not article.headline else []),
        *_strip_comments(article),
    ]
    return "\n".join(text for _, text, _ in sorted(blocks))


class _Part:
    """A page node scored using its aligned wrapper node (``model``), or its own statistics if it has none.

    ``parts`` holds the children that may be article content, and ``weight`` is their average non-link text length.
    ``fixed`` holds the descendant slots classified as template text, which never include ``exempt_slots``.
    """

    def __init__(
        self,
        item: Item,
        wrapper_item: Item | None,
        parent: "_Part | None",
        exempt_slots: frozenset[Item] = frozenset(),
    ):
        self.item = item
        self.model = wrapper_item or item
        self.tag = item.tag
        self.words = get_label_words(item.label)
        self.has_landmark = self.tag in LANDMARK_TAGS
        self.headline = None
        self.parts = []
        self.in_article = self.has_landmark or bool(
            self.words & ARTICLE_WORDS or parent and parent.in_article
        )
        is_text = self.tag in _TEXT_TAGS or self.in_article and self.tag in _TABLE_TAGS
        self.parent, self.container, self.fixed = (
            parent,
            parent.container if is_text else self,
            [],
        )
        if self.tag == SLOT:
            self._weigh_slot(
                may_be_fixed=wrapper_item in exempt_slots
                or self.in_article
                and parent.tag in _CAPTION_TAGS
            )
            return
        expected = wrapper_item.children_facing(item.children) if wrapper_item else []
        self._aligned = [
            pair
            for pair in align(apply_model_groups(item.children, expected), expected)
            if pair[0]
        ]
        for child, wrapper_child in self._aligned:
            part = _Part(child, wrapper_child, self, exempt_slots)
            if part.fixed and not _is_boilerplate(child):
                self.fixed += part.fixed
            if part := part._content(self):
                self.parts += part.parts if part.tag == GROUP else [part]
        self.weight = sum(part.weight for part in self.parts)
        self.link_weight = sum(part.link_weight for part in self.parts)
        self.has_landmark |= any(part.has_landmark for part in self.parts)
        headlines = (part.headline for part in self.parts if part.headline)
        self.headline = self if self.tag == "h1" else next(headlines, None)

    def _weigh_slot(self, may_be_fixed: bool) -> None:
        usage = self.model.usage
        page_count = self.model.pages
        is_constant = (
            usage.low_text == usage.high_text and usage.low_page != usage.high_page
        )
        is_template = (
            is_constant and page_count >= _MIN_TEMPLATE_PAGES and not may_be_fixed
        )
        if (
            is_template
            and page_count < _MIN_TEMPLATE_SHARE * self.container.model.pages
        ):
            is_template = not self.container._holds_prose()
        self.fixed = [self] if is_template else []
        self.weight = (
            0 if is_template else (usage.chars - usage.link_chars) / page_count
        )
        self.link_weight = 0 if is_template else usage.link_chars / page_count

    def _holds_prose(self) -> bool:
        text_models = (
            model for _, model in self._aligned if model and model.tag in _TEXT_TAGS
        )
        return self.in_article or any(map(_has_variable_prose, text_models))

    def _content(self, parent: "_Part") -> "_Part | None":
        """Return this part if it is content, only its headline if it is an article header, or None otherwise."""
        total_weight = self.weight + self.link_weight
        if self.has_landmark and self.headline:
            return self
        if (
            not total_weight
            or self.tag in NON_CONTENT_TAGS
            or self.words & NON_CONTENT_WORDS
            and not self.headline
        ):
            return None
        if (
            self.tag in LAYOUT_TAGS or self.words & LAYOUT_WORDS
        ) and not self.has_landmark:
            if "header" in (self.tag, *self.words):
                return self.headline if self.in_article else None
            return (
                self
                if self.headline and self.weight > 4 * self.headline.weight
                else None
            )
        may_be_menu = (parent if self.tag == SLOT else self).tag in _MENU_CONTAINER_TAGS
        return (
            None
            if may_be_menu and self.link_weight > _MAX_LINK_DENSITY * total_weight
            else self
        )

    def is_thread(self) -> bool:
        """Return whether this part is mostly repeated multi-field containers, such as comments or teasers."""
        if (
            self.tag in _CONTAINER_TAGS
            and self.model.repeated
            and len(self.model.children) > 1
        ):
            first_field = self.model.children[0]
            return first_field.tag not in _HEADING_TAGS and first_field.label != "p"
        return any(
            part.weight > 0.8 * self.weight and part.is_thread() for part in self.parts
        )

    def blocks(self) -> list[Block]:
        return [
            *self.item.blocks,
            *(block for part in self.parts for block in part.blocks()),
        ]


def _candidate_score(part: _Part) -> tuple[bool, bool, float]:
    return part.has_landmark, bool(part.headline) or not part.is_thread(), part.weight


def _find_article(page: _Part) -> tuple[_Part, _Part | None]:
    """Descend to the article container and return it with the nearest headline found in its ancestors."""
    node, headline = page, None
    while node.tag != "article" and (
        containers := [part for part in node.parts if part.tag not in _PROSE_TAGS]
    ):
        best = max(containers, key=_candidate_score)
        if not best.has_landmark and _would_split_the_article(node, best):
            break
        node, headline = best, node.headline or headline
    return node, headline


def _find_static_body(article: _Part) -> frozenset[Item]:
    """Return the nearest static prose slots if only the headline varies across pages."""
    node = article if article.parts else None
    while node and not _has_variable_prose(node.model):
        slots = [slot for slot in node.fixed if slot.parent.tag not in _HEADING_TAGS]
        if prose := [
            slot
            for slot in slots
            if slot.item.usage.link_chars <= _MAX_LINK_DENSITY * slot.item.usage.chars
        ]:
            body = max(
                prose,
                key=lambda slot: (slot.parent.tag in _TEXT_TAGS, slot.item.usage.chars),
            ).container
            return frozenset(slot.model for slot in slots if slot.container is body)
        node = None if node.tag in LANDMARK_TAGS else node.parent
    return frozenset()


def _has_variable_prose(model: Item) -> bool:
    if model.tag == SLOT:
        usage = model.usage
        return (
            usage.low_text != usage.high_text
            and usage.link_chars <= _MAX_LINK_DENSITY * usage.chars
        )
    children = (
        child
        for child in model.children
        if child.tag not in _HEADING_TAGS and not _is_boilerplate(child)
    )
    return any(map(_has_variable_prose, children))


def _is_boilerplate(item: Item) -> bool:
    words = get_label_words(item.label)
    return (
        item.tag in NON_CONTENT_TAGS
        or item.tag in LAYOUT_TAGS
        or bool(words & NON_CONTENT_WORDS or words & LAYOUT_WORDS)
    )


def _would_split_the_article(node: _Part, best: _Part) -> bool:
    prose_weight = sum(
        part.weight
        for part in node.parts
        if part.tag in _PROSE_TAGS and part.tag != "h1"
    )
    siblings = [
        part
        for part in node.parts
        if part.tag not in _PROSE_TAGS and part is not best and not part.is_thread()
    ]
    has_headline = node.headline in node.parts
    if (
        has_headline
        and node.tag != PAGE
        or sum(part.weight for part in siblings) > best.weight
        and not best.headline
    ):
        return True
    return prose_weight > (
        0
        if has_headline or node.tag == "main" or best.model.repeated
        else best.weight / 4
    )


def _strip_comments(article: _Part) -> list[Block]:
    """Return the article's blocks without any trailing comment threads."""
    parts = list(article.parts)
    while (
        len(parts) > 1
        and parts[-1].is_thread()
        and any(part.tag not in _HEADING_TAGS for part in parts[:-1])
    ):
        parts.pop()
    return [block for part in parts for block in part.blocks()]
