"""Heuristics for classifying an HTML element by its tag and its class, id and role names."""

import re

# Tags and class, id and role keywords that indicate article content.
LANDMARK_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset(("article", "post", "entry", "story"))
# Tags and keywords that indicate boilerplate.
NON_CONTENT_TAGS = frozenset(("nav", "aside", "footer", "menu", "dialog"))
NON_CONTENT_WORDS = frozenset(
    "comment comments replies discussion related recommended teaser hidden".split()
)
# Tags and keywords that indicate boilerplate unless the element contains the article.
LAYOUT_TAGS = frozenset(("header", "form"))
LAYOUT_WORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb
    breadcrumbs pagination header masthead footer contentinfo copyright sidebar complementary widget cookie cookies
    consent notice alert popup modal newsletter subscribe signup login search share social""".split()
)
# Names such as "has-sidebar" describe a different element, so they are ignored.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(no|has|with|without)[-_]")


def get_label_words(label: str) -> set[str]:
    names = [
        name for name in label.split()[1:] if not _MODIFIER_PREFIX_PATTERN.match(name)
    ]
    return {word for name in names for word in re.split("[-_]+", name)}


def get_label_markers(label: str) -> set[str]:
    """Return the label's recognised markers: its tag (in angle brackets) and its keywords."""
    tags = (LANDMARK_TAGS | NON_CONTENT_TAGS | LAYOUT_TAGS) & {label.partition(" ")[0]}
    return {f"<{tag}>" for tag in tags} | get_label_words(label) & (
        ARTICLE_WORDS | NON_CONTENT_WORDS | LAYOUT_WORDS
    )
