"""Tags and class, id and role keywords that identify the boilerplate around an article."""

import re

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Keywords that describe an element's position or structure rather than its content.
_LAYOUT_KEYWORDS = frozenset(
    """area article articles bar block bottom box button buttons container content entry form inline
    inner item items left link links list main page post posts right section site slot top unit wrap
    wrapper""".split()
)
_LABEL_WORD_PATTERN = re.compile(r"[-_.]([a-z]+)\d?(?![^-_.])")


def extract_label_words(label: str) -> set[str]:
    return set(_LABEL_WORD_PATTERN.findall(label))


def find_boilerplate_names(label: str) -> set[str]:
    return (
        extract_label_words(label) & _BOILERPLATE_KEYWORDS
        | {label.partition(".")[0]} & BOILERPLATE_TAGS
    )


def is_boilerplate_label(label: str) -> bool:
    """Return whether the tag, or an entire class, id or role, denotes boilerplate.

    Layout keywords are ignored, so "share-buttons" matches but "market-share" does not.
    """
    tag, *names = label.split(".")
    non_layout_words = (
        extract_label_words(f".{name}") - _LAYOUT_KEYWORDS for name in names
    )
    return tag in BOILERPLATE_TAGS or any(
        words and words <= _BOILERPLATE_KEYWORDS for words in non_layout_words
    )
