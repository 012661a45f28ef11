"""Parse a web page into a tree of block elements and their text. An element's role is a hash of its tag path."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import xxhash

# HTML block-level elements, void elements, and elements implicitly closed by a following sibling.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# The tags that may enclose an article.
WRAPPER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sharing
    sidebar social sponsor sponsored subscribe""".split()
)
# Position and container words. A boilerplate keyword next to any other kind of word, as in "share-price", names a topic.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form global icons inline
    inner item left link links list main page panel post posts primary reader right section signup site slot text thread
    title top unit user widget wrap wrapper""".split()
)
# On these tags, "header" refers to a section or table header rather than boilerplate.
_HEADER_TAGS = HEADINGS | frozenset(("th", "thead", "tr"))

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Eight significant digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(
    r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[^\x00-\x7f]+")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LETTER = re.compile(r"\w")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `label` is its first class or its id, and `furniture` is true if it is marked as boilerplate."""

    tag: str
    label: str
    parent: "Element | None"
    furniture: bool
    role: int = 0


class Block(NamedTuple):
    """Text between two block tags. `unlinked_chars` is its length excluding links and the punctuation between them."""

    element: Element
    text: str
    unlinked_chars: int

    def token(self) -> int:
        """Return a hash of the text and its element's role."""
        return _hash_token(self.element.role, self.text)


class Outline:
    """A page's `elements` and non-boilerplate text `blocks`, both in document order.

    Malformed markup is parsed on a best-effort basis.
    """

    def __init__(self, page: str, furniture_words: frozenset[str] = BOILERPLATE_WORDS):
        self.elements = [Element("body", "", None, False)]
        self.blocks: list[Block] = []
        self._furniture_words = furniture_words
        self._open: list[tuple[str, Element]] = [("", self.elements[0])]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._unlinked = position = 0
        self._anchor_links = self._has_link = False
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "html").lower()
            if tag in ("html", "head", "body"):
                continue
            if markup["end"]:
                self._close(tag)
            else:
                self._start(tag, markup["attributes"])
        self._add_text(page[position:])
        self._end_block()
        self._empty_furniture()
        self._name_roles()

    def subtree_sums(self, counts: Counter) -> Counter:
        """Return each element's count plus the counts of all its descendants."""
        sums = counts.copy()
        for element in reversed(self.elements[1:]):
            sums[element.parent] += sums[element]
        return sums

    def own_chars(self) -> Counter:
        """Count the non-link characters in each element, excluding its descendants."""
        chars = Counter()
        for block in self.blocks:
            chars[block.element] += block.unlinked_chars
        return chars

    def with_descendants(self, elements: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        found = set(elements)
        for element in self.elements:
            if element.parent in found:
                found.add(element)
        return found

    def _add_text(self, text: str) -> None:
        if text:
            text = (
                html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._anchor_links and self._depths["a"]:
                self._has_link = True
            elif _LETTER.search(text):
                self._unlinked += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    self._open[-1][1],
                    text,
                    self._unlinked if self._has_link else len(text),
                )
            )
        self._pieces, self._unlinked, self._has_link = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS
            and (attributes == "/" or attributes.endswith(('"/', "'/", " /")))
        ):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self._anchor_links = "href" in attributes.lower()
        while tag in _CLOSED_BY.get(self._open[-1][1].tag, ()):
            self._close(self._open[-1][1].tag)
        element = self._open[-1][1]
        label, has_boilerplate_name, has_boilerplate_markup = _read_attributes(
            tag, attributes, self._furniture_words
        )
        is_syntax_highlight = tag not in _BLOCK_TAGS and (
            element.tag == "pre" or bool(self._depths["code"])
        )
        is_boilerplate = has_boilerplate_markup or (
            has_boilerplate_name and not is_syntax_highlight
        )
        if tag in _BLOCK_TAGS or is_boilerplate:
            self._end_block()
            element = Element(tag, label, element, is_boilerplate)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def _close(self, tag: str) -> None:
        if not self._depths[tag]:
            self._add_text(" " if tag in _BLOCK_TAGS or tag == "br" else "")
            return
        depth = self._depths[tag][-1]
        element = self._open[depth][1]
        if element is not self._open[depth - 1][1]:
            self._end_block()
        elif element is not self._open[-1][1]:
            # An inline tag opened outside the current block cannot close it.
            return
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _empty_furniture(self) -> None:
        """Drop boilerplate blocks, exempting whole-page wrappers and moving headings out of article headers."""
        root = self.elements[0]
        chars = self.subtree_sums(self.own_chars())
        main_counts, h1_counts = (
            self.subtree_sums(Counter(e for e in self.elements if e.tag == tag))
            for tag in ("main", "h1")
        )
        header_parents: dict[Element, Element] = {}
        for element in self.elements[1:]:
            has_main_content = (
                main_counts[element] or h1_counts[element]
            ) and 2 * chars[element] > chars[root]
            if element.tag in WRAPPER_TAGS and (
                has_main_content or main_counts[element] == main_counts[root] == 1
            ):
                element.furniture = False
            if element.furniture and _is_article_header(element):
                header_parents[element] = element.parent
            elif element.parent in header_parents and not element.furniture:
                header_parents[element] = header_parents[element.parent]
                if element.tag in HEADINGS:
                    element.parent = header_parents[element]
            element.furniture |= element.parent.furniture
        self.blocks = [block for block in self.blocks if not block.element.furniture]

    def _name_roles(self) -> None:
        """Assign each element's role, distinguishing unlabeled containers by their first non-boilerplate child."""
        first_child_hashes: dict[Element, int] = {}

        def format_path_segment(element: Element) -> str:
            is_unlabeled_container = not element.label and element.tag in (
                "div",
                "td",
                "tr",
            )
            return f"<{element.tag} {first_child_hashes.get(element, '') if is_unlabeled_container else element.label}"

        for element in reversed(self.elements[1:]):
            if not element.furniture:
                first_child_hashes[element.parent] = _hash_token(
                    0, format_path_segment(element)
                )
        for element in self.elements[1:]:
            element.role = _hash_token(
                element.parent.role, format_path_segment(element)
            )


def _hash_token(role: int, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), seed=role) >> 1


def _is_article_header(element: Element) -> bool:
    label = element.label.lower()
    is_header = element.tag == "header" or "header" in label
    in_article = element.parent.tag in (
        "article",
        "main",
        "section",
    ) or label.startswith(("article", "entry", "post"))
    return is_header and in_article


@lru_cache(maxsize=1024)
def _read_attributes(
    tag: str, attributes: str, furniture_words: frozenset[str]
) -> tuple[str, bool, bool]:
    """Return an element's label with serial numbers stripped, and two boilerplate flags.

    The first flag is based on its class or id, and the second on its tag, ARIA role or visibility.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    keywords = furniture_words - {"header"} if tag in _HEADER_TAGS else furniture_words
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
        for name in names
    )
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return (
        (
            re.sub(r"[-_]\d+|\d{3,}", "", names[0])
            if names and tag not in HEADINGS
            else ""
        ),
        any(words and words <= keywords for words in word_sets),
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or values.get("role", "").lower() in _BOILERPLATE_ROLES,
    )
