"""Locate the article slot in a host's nested page template and use it to extract article text.

The slot is inferred once per host by descending the template tree to where the host's pages differ most. Extraction
then returns a page's text in that slot, minus the template boilerplate.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from greenledger.llm.page_outline import HEADINGS, WRAPPER_TAGS, Block, Element, Outline

# A role is boilerplate (e.g. notices, rotating ads) if more than this fraction of its text appears on other pages.
MIN_BOILERPLATE_SHARE = 0.8
# Text is upweighted by this factor under a title or a landmark element, and downweighted by it in a repeated record.
_EMPHASIS = 4


class Template(NamedTuple):
    """Extraction rules for a host's pages.

    `slots` are the roles that contain the article, most likely first. `fixed` are the boilerplate roles and texts to
    exclude, and `comments` are the roles of user comments.
    """

    slots: Sequence[int] = ()
    fixed: Collection[int] = ()
    comments: Collection[int] = ()

    @classmethod
    def of(cls, tokens: Iterable[Mapping]) -> "Template":
        """Build a template from a row of `infer_templates`, or from the `element_tokens` of a single page."""
        slots = _find_article_slots(_build_role_tree(tokens))
        return cls(
            [slot.token for slot in slots],
            [token for slot in slots for token in _find_boilerplate(slot)],
            [role.token for slot in slots for role in _find_comment_sections(slot)],
        )


def extract_article_text(outline: Outline, template: Template) -> str:
    """Extract the text of the first matching template slot. If none match, infer a template from the page itself."""
    roles = {element.role for element in outline.elements}
    if roles.isdisjoint(template.slots):
        template = Template.of(element_tokens(outline))
    slot = next(role for role in template.slots if role in roles)
    roots = {element for element in outline.elements if element.role == slot}
    excluded = set(template.fixed)
    blocks = [
        block
        for block in outline.blocks
        if block.element.role not in excluded and block.token() not in excluded
    ]

    body = outline.with_descendants(roots)
    title_parents = {element.parent for element in body if element.tag == "h1"}
    comments = outline.with_descendants(
        {elem for elem in body - title_parents if elem.role in template.comments}
    )
    if {block.element for block in blocks if block.element.tag not in HEADINGS} & (
        body - comments
    ):
        body -= comments
    body |= _find_outer_titles(outline, roots, body, blocks)
    return " ".join(block.text for block in blocks if block.element in body)


def element_tokens(outline: Outline) -> list[dict]:
    """Return one token per role on a page, in document order, with the statistics described in `_Role`."""
    own_chars = outline.own_chars()
    subtree_chars = outline.subtree_sums(own_chars)
    last_paragraph_index = {
        elem.parent: index
        for index, elem in enumerate(outline.elements)
        if elem.tag == "p"
    }
    tokens: dict[int, dict] = {}
    for index, element in enumerate(outline.elements):
        parent = element.parent
        if element.role not in tokens:
            identifiers = {
                "token": element.role,
                "parent": parent and parent.role,
                "tag": element.tag,
            }
            stats = {
                "place": index,
                "count": 0,
                "own": 0,
                "chars": 0,
                "leads": 0,
                "amid_text": False,
            }
            tokens[element.role] = {
                **identifiers,
                "named": bool(element.label),
                **stats,
            }
        token = tokens[element.role]
        token["count"] += 1
        token["own"] += own_chars[element]
        token["chars"] += subtree_chars[element]
        token["leads"] |= 2 * subtree_chars[element] > subtree_chars[parent]
        token["amid_text"] |= index < last_paragraph_index.get(parent, 0)
    return list(tokens.values())


@dataclass(eq=False, slots=True)
class _Role:
    """A template token, with statistics aggregated over the `pages` that contain it. Text tokens have no `tag`.

    `count` is the number of occurrences and `place` the position of the first. `own` counts the characters directly in
    the element and `chars` those in its whole subtree. Of the `own` characters, `fresh` counts each distinct text once
    and `stock` counts text that appears on multiple pages. `leads` is the number of pages where it holds most of its
    parent's text, and `amid_text` is true if a sibling paragraph ever follows it.
    """

    token: int
    parent: "_Role | None"
    tag: str | None
    named: bool
    place: int
    count: int
    own: int
    chars: int
    leads: int
    amid_text: bool
    pages: int = 1
    fresh: int | None = None
    stock: int = 0
    equivalence_class: int | None = None
    nested_in: int | None = None
    repeats: bool = False
    children: list["_Role"] = field(default_factory=list)
    texts: list["_Role"] = field(default_factory=list)

    def subtree(self) -> list["_Role"]:
        roles = [self]
        for role in roles:
            roles.extend(role.children)
        return roles

    def opens_a_class(self) -> bool:
        return (
            self.nested_in is not None
            and self.nested_in == self.parent.equivalence_class
        )

    def is_many(self) -> bool:
        """Check whether this role typically occurs multiple times per parent."""
        return (
            bool(self.parent)
            and self.count * self.parent.pages >= 1.5 * self.parent.count * self.pages
        )

    def is_stock(self) -> bool:
        return self.stock > MIN_BOILERPLATE_SHARE * self.own

    def is_titled(self) -> bool:
        return any(
            child.tag == "h1" and (self.tag == "article" or not child.is_stock())
            for child in self.children
        )

    def unexplained(self) -> int:
        """Count the characters in elements too rare to be part of the template."""
        return self.chars - self.own - sum(child.chars for child in self.children)


def _build_role_tree(tokens: Iterable[Mapping]) -> _Role:
    roles = {}
    for token in map(dict, tokens):
        roles[token["token"]] = _Role(
            equivalence_class=token.pop("class", None), **token
        )
    for role in sorted(roles.values(), key=lambda role: (role.place, role.token)):
        role.parent = roles.get(role.parent)
        if role.parent:
            (role.parent.children if role.tag else role.parent.texts).append(role)
    return next(role for role in roles.values() if not role.parent)


def _find_article_slots(root: _Role) -> list[_Role]:
    """Find the article slots by descending while one wrapper holds most of the content.

    Equivalence classes that never occur on the same page are treated as separate layouts.
    """
    weights, article_path = _compute_content_weights(root)

    def find_dominant_wrappers(role: _Role) -> list[_Role]:
        if role.tag == "article" or (
            role.parent and role.is_titled() and role not in article_path
        ):
            return []
        total_weight = sum(
            weights[child] for child in role.children
        ) + _own_content_size(role)
        has_paragraph_text = (
            8 * sum(weights[child] for child in role.children if child.tag == "p")
            > total_weight
        )
        wrappers = [child for child in role.children if child.tag in WRAPPER_TAGS]
        selected, remaining_pages = [], role.pages
        for child in sorted(
            wrappers, key=lambda child: (child not in article_path, -weights[child])
        ):
            is_dominant = 2 * weights[child] > total_weight or (
                child.opens_a_class() and 2 * child.leads > child.pages
            )
            covers_article = not has_paragraph_text and (
                child.tag == "article" or not child.is_many()
            )
            if child.pages <= remaining_pages and (
                child in article_path or (is_dominant and covers_article)
            ):
                selected.append(child)
                remaining_pages -= child.pages
        return selected

    slots, stack = [], [root]
    while stack:
        role = stack.pop()
        if dominant_wrappers := find_dominant_wrappers(role):
            stack.extend(reversed(dominant_wrappers))
        elif 2 * role.unexplained() <= role.chars:
            slots.append(role)
    return slots


def _own_content_size(role: _Role) -> int:
    return (role.own if role.fresh is None else role.fresh) + role.unexplained()


def _compute_content_weights(root: _Role) -> tuple[dict[_Role, float], set[_Role]]:
    """Return each role's content weight, and the roles on the path to a non-repeated `article` element with a title."""
    weights, article_path = {}, set()
    for role in reversed(root.subtree()):
        subtree_weight = _own_content_size(role) + sum(
            weights[child] for child in role.children
        )
        weights[role] = role.chars if role.tag == "article" else subtree_weight
        if role.is_many() and role.children:
            weights[role] /= _EMPHASIS
            continue
        if role.tag in ("article", "main") or role.is_titled():
            weights[role] *= _EMPHASIS
        if (role.tag == "article" and role.is_titled()) or not article_path.isdisjoint(
            role.children
        ):
            article_path.add(role)
    return weights, article_path


def _find_boilerplate(slot: _Role) -> list[int]:
    """Find a slot's boilerplate tokens: notices, the adjacent site name, menus and lines in its equivalence class.

    Menus and lines are not removed from an `article` element, since the tag marks its body text as article content. If
    the title or most of the text would be boilerplate, the host serves one article under multiple URLs, so only menus
    are returned.
    """
    subtree = slot.subtree()
    is_article = slot.tag == "article"
    menus = [
        role
        for role in subtree
        if not is_article and role.tag in ("body", "div", "li") and not role.own
    ]
    notices = [
        r
        for r in subtree[1:]
        if (r.tag == "div" or (r.tag == "p" and r.named)) and r.is_stock()
    ]
    body_roles = {
        role for role in subtree if not is_article and (role is slot or role.tag == "p")
    }.difference(notices)
    lines = [
        text
        for role in body_roles
        for text in role.texts
        if text.equivalence_class == slot.equivalence_class
    ]
    site_names = [
        role
        for role in (slot.parent or slot).subtree()
        if role.tag == "h1" and role.is_stock()
    ]

    has_duplicate_title = slot.parent and any(name in subtree for name in site_names)
    if (
        has_duplicate_title
        or 2 * sum(role.own for role in notices + lines) > slot.chars
    ):
        return [role.token for role in menus]
    return [role.token for role in menus + notices + lines + site_names]


def _find_comment_sections(slot: _Role) -> list[_Role]:
    """Find comment roles: nested or sibling articles, and repeated multi-field records at the end of some pages."""
    subtree = slot.subtree()
    roles_by_class = defaultdict(list)
    for role in subtree:
        roles_by_class[role.equivalence_class].append(role)

    def is_comment(role: _Role) -> bool:
        if role.tag == "article":
            return role.count > role.pages or (
                slot.tag == "article" and role is not slot
            )
        if (
            slot.tag == "article"
            or not (role.repeats and role.named and role.pages < slot.pages)
            or role.amid_text
        ):
            return False
        fields = [
            member
            for member in roles_by_class[role.equivalence_class]
            if member.own or not member.children
        ]
        return len(fields) > 1 and not any(member.tag in HEADINGS for member in fields)

    return list(filter(is_comment, subtree))


def _find_outer_titles(
    outline: Outline, roots: set[Element], body: set[Element], blocks: list[Block]
) -> set[Element]:
    """Find titles outside a slot that has no `h1` of its own.

    Prefer sibling `h1` elements. Otherwise, if the slot does not start with a heading, use the last preceding `h1`
    under its parent.
    """
    if any(element.tag == "h1" and not element.furniture for element in body):
        return set()
    parents = {root.parent or root for root in roots}
    if titles := {
        element
        for element in outline.elements
        if element.tag == "h1" and element.parent in parents
    }:
        return titles
    parent_subtrees = outline.with_descendants(parents)
    for block in blocks:
        if block.element in body:
            return set() if block.element.tag in HEADINGS else titles
        if block.element.tag == "h1" and block.element in parent_subtrees:
            titles = {block.element}
    return titles
