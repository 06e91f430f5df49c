"""Split an HTML page into one line of text per block, and classify each line based on its markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements whose content is not visible page text.
_SKIPPED_TAGS = "script style title textarea noscript template iframe svg".split()
# Elements with no content or closing tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block elements that contain prose, followed by all elements that start a new block.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hr html main "
    "menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Elements that are implicitly closed by the next opening tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())
# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select".split()
)
_BOILERPLATE_KEYWORDS = (
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination header masthead footer contentinfo sidebar complementary related share social "
    "cookie cookies consent notice alert popup modal newsletter subscribe comment comments"
).split()

_TOKEN = re.compile(
    rf"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z)
    | <(?P<unread>{"|".join(_SKIPPED_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=unread)\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?
    | (?P<bracket><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Exclude names such as "has-sidebar" and "tag-social", which describe an article rather than boilerplate.
_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:{'|'.join(_BOILERPLATE_KEYWORDS)})(?![a-z])"
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_OUTSIDE, _PAGE, _MAIN, _ARTICLE = range(4)


class Line(NamedTuple):
    """A line of page text and its content classification.

    `possible` is true unless the markup places the line outside the article. `certain` is true if the markup
    identifies it as article prose.
    """

    text: str
    possible: bool
    certain: bool


class _Context(NamedTuple):
    tag: str = ""
    region: int = _PAGE
    furniture: bool = False
    prose: bool = False
    link: bool = False

    def enter(self, tag: str, attributes: str) -> "_Context":
        region = max(
            self.region,
            _ARTICLE if tag == "article" else _MAIN if tag == "main" else _PAGE,
        )
        signals = _get_boilerplate_signals(tag, attributes)
        if self.region > _PAGE:
            signals.discard("header")
        is_boilerplate = tag not in ("html", "body", "main") and (
            self.furniture or bool(signals)
        )
        is_prose = tag in _PROSE_TAGS if tag in _BLOCK_TAGS else self.prose
        return _Context(tag, region, is_boilerplate, is_prose, self.link or tag == "a")


def _get_boilerplate_signals(tag: str, attributes: str) -> set[str]:
    """Return the boilerplate signals found in an element's tag and attributes."""
    signals = {tag} & _BOILERPLATE_TAGS
    for name, value in _ATTRIBUTE.findall(attributes.lower()) if attributes else ():
        if name in ("class", "id", "role"):
            signals.update(_BOILERPLATE_NAME.findall(value))
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            signals.add("hidden")
    return signals


def _parse_blocks(page: str) -> list[list[tuple[str, _Context]]]:
    """Return each block's text runs. Unclosed elements end with their parent; unmatched closing tags are ignored."""
    blocks = [[]]
    stack = [_Context()]
    open_tags = Counter(p=0)

    def close_tag(tag: str) -> None:
        initial_count = open_tags[tag]
        while initial_count and open_tags[tag] == initial_count:
            open_tags[stack.pop().tag] -= 1

    for text, _, closing, tag, attributes, bracket in _TOKEN.findall(page):
        tag = tag.lower()
        if tag in _BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if text or bracket or tag == "br":
            blocks[-1].append((html.unescape(text or bracket or " "), stack[-1]))
        elif closing:
            close_tag(tag)
        elif tag and tag not in _VOID_TAGS:
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            stack.append(stack[-1].enter(tag, attributes))
            open_tags[tag] += 1
    return blocks


def extract_page_lines(page: str) -> list[Line]:
    """Return one line per non-empty block, in document order, with HTML entities decoded and whitespace collapsed.

    `possible` is false for boilerplate and for link-only blocks that are not article prose. It is also false
    outside `article` elements if any contain text, or otherwise outside `main` if that contains text.
    """
    lines = []
    for runs in _parse_blocks(page):
        content = [(text, context) for text, context in runs if not context.furniture]
        text_contexts = [context for text, context in content if text.strip()]
        if line := " ".join(
            "".join(text for text, _ in (content if text_contexts else runs)).split()
        ):
            is_article_prose = (
                bool(text_contexts)
                and text_contexts[0].prose
                and text_contexts[0].region == _ARTICLE
            )
            is_content = is_article_prose or (
                text_contexts and not _is_link_only(content)
            )
            lines.append(
                (
                    line,
                    text_contexts[0].region if is_content else _OUTSIDE,
                    is_article_prose,
                )
            )
    content_region = max([_PAGE, *(region for _, region, _ in lines)])
    return [
        Line(line, region == content_region, is_article_prose)
        for line, region, is_article_prose in lines
    ]


def _is_link_only(runs: list[tuple[str, _Context]]) -> bool:
    non_link_texts = [text for text, context in runs if not context.link]
    return len(non_link_texts) < len(runs) and not any(
        map(str.isalnum, "".join(non_link_texts))
    )
