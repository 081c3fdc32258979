"""Split an HTML page into blocks of visible text, tolerating malformed markup."""

import enum
import functools
import html
import re
from typing import NamedTuple


class Zone(enum.IntEnum):
    """A block's page region, inferred from markup and ordered from least to most likely content."""

    CHROME = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class TextBlock(NamedTuple):
    markup: str
    text: str
    zone: int


# Tag names, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CHROME = frozenset("aside button dialog footer form header menu nav select".split())
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_HINT_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?:ads?|advert\w*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])"
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Comments, non-rendered elements, tags and declarations. If unclosed, they match to end of input.
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>)"
    r".*?(?:</\1\s*>|\Z)"
    r"""|(/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)

# Outside an article, a block with at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.7
# Maximum stack depth searched to match a closing tag. Keeps parsing linear on malformed pages.
MAX_TAG_MATCH_DEPTH = 256


def _read_tag(tag: str) -> tuple[str, bool, Zone | None]:
    """Parse a tag into its name, whether it is a closing tag, and the zone it opens, if any."""
    tag = tag.lower()
    name = re.match(r"/?([^\s/]+)", tag)[1]
    if tag[0] == "/":
        return name, True, None
    attrs = {
        key: "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(tag[len(name) :])
    }
    hints = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    if (
        "hidden" in attrs
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        or name in CHROME
    ):
        return name, False, Zone.CHROME
    if name == "main" or attrs.get("role") == "main":
        return name, False, Zone.MAIN
    if name not in ("html", "body") and BOILERPLATE_HINT_PATTERN.search(hints):
        return name, False, Zone.CHROME
    return name, False, Zone.ARTICLE if name == "article" else None


class HtmlBlockParser:
    """Parses HTML into text blocks, caching parsed tags across pages."""

    def __init__(self):
        self._read_tag = functools.lru_cache(maxsize=1 << 14)(_read_tag)

    def blocks(self, page: str) -> list[TextBlock]:
        """Return the page's blocks in document order, each with the tags leading up to its text.

        HTML entities are decoded and whitespace is collapsed. The last block contains only tags.
        """
        blocks, tags, texts, link_chars = [], [], [], 0
        open_tags, zones = [""], [Zone.UNMARKED]

        def flush_block() -> None:
            nonlocal link_chars
            raw = "".join(texts)
            if text := " ".join(raw.split()):
                is_menu = zones[
                    -1
                ] != Zone.ARTICLE and link_chars >= MENU_LINK_DENSITY * len(text)
                blocks.append(
                    TextBlock(
                        " ".join(tags), text, Zone.CHROME if is_menu else zones[-1]
                    )
                )
                tags.clear()
            texts.clear()
            link_chars = 0

        parts = MARKUP_PATTERN.split(page)
        for tag, text in zip([None, *parts[2::3]], parts[::3]):
            if tag:
                name, is_closing, zone = self._read_tag(tag)
                if name == "br":
                    texts.append(" ")
                elif texts and name not in INLINE_TAGS:
                    flush_block()
                if is_closing or (
                    name in IMPLICITLY_CLOSED_TAGS and open_tags[-1] == name
                ):
                    if name in open_tags[-MAX_TAG_MATCH_DEPTH:]:
                        while zones.pop() is not None and open_tags.pop() != name:
                            pass
                if not is_closing and name not in VOID_TAGS:
                    zones.append(_resolve_zone(name, zone, open_tags, zones))
                    open_tags.append(name)
                tags.append(f"</{name}>" if is_closing else f"<{name}>")
            if text and not (
                zones[-1] == Zone.CHROME and _is_inline_aside(open_tags, zones)
            ):
                texts.append(html.unescape(text))
                link_chars += len(text.strip()) if "a" in open_tags[-3:] else 0
        flush_block()
        return [*blocks, TextBlock(" ".join(tags), "", Zone.CHROME)]


def _resolve_zone(
    name: str, zone: Zone | None, open_tags: list[str], zones: list[Zone]
) -> Zone:
    if zone == Zone.CHROME:
        return zone
    if name in HEADING_TAGS and open_tags[-1] == "header" and zones[-2] == Zone.ARTICLE:
        return Zone.ARTICLE
    if zone is None or (zone == Zone.ARTICLE and zones[-1] == Zone.CHROME):
        return zones[-1]
    return max(zone, zones[-1])


def _is_inline_aside(open_tags: list[str], zones: list[Zone]) -> bool:
    """Return whether the current element is inline boilerplate inside a non-boilerplate parent."""
    return (
        open_tags[-1] in INLINE_TAGS
        and zones[-1] == Zone.CHROME
        and zones[-2] != Zone.CHROME
    )
