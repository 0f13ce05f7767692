"""Extract the visible text of an HTML page as blocks classified by their markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones inferred from markup: unclassified, article content, boilerplate and invisible text.
UNMARKED = "u"
ARTICLE = "a"
FURNITURE = "f"
_INVISIBLE = "i"

# HTML tag names by category.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# An unmarked block with at least this link density is treated as a menu entry.
MENU_LINK_DENSITY = 0.8

# Classes such as "has-sidebar" describe a layout or a topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    text: str
    zone: str


def read_blocks(html: str | None) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Python's parser rejects some marked sections, which browsers treat as comments.
    parser.feed((html or "").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, zone, tag of the innermost enclosing block).
        self._open = [("", UNMARKED, "")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._zone = UNMARKED

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
        if tag == "a" or tag in IMPLICITLY_CLOSED_TAGS and tag == self._open[-1][2]:
            self._close(tag)
        if tag not in VOID_TAGS:
            _, parent_zone, parent_block_tag = self._open[-1]
            zone = _classify_zone(tag, dict(attrs), parent_zone)
            self._open.append(
                (tag, zone, tag if tag in BLOCK_TAGS else parent_block_tag)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone != _INVISIBLE:
            self._zone = zone
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            num_chars = sum(map(str.isalnum, text)) if self._link_chars else len(text)
            is_menu = (
                self._zone == UNMARKED
                and self._link_chars >= MENU_LINK_DENSITY * num_chars
            )
            self.blocks.append(Block(text, FURNITURE if is_menu else self._zone))
        self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1


def _classify_zone(tag: str, attributes: dict, parent_zone: str) -> str:
    if parent_zone == _INVISIBLE or tag in INVISIBLE_TAGS or "hidden" in attributes:
        return _INVISIBLE
    tokens = {tag}
    if attributes:
        if _HIDDEN_STYLE.search(attributes.get("style") or ""):
            return _INVISIBLE
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).lower()
        tokens.update(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", attr_text)))
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    if (
        tag in BOILERPLATE_TAGS
        or tokens & BOILERPLATE_KEYWORDS
        or "header" in tokens
        and parent_zone != ARTICLE
    ):
        # Inline boilerplate does not form its own block, so it is dropped.
        return FURNITURE if tag in BLOCK_TAGS else _INVISIBLE
    return ARTICLE if tag == "article" and parent_zone == UNMARKED else parent_zone
