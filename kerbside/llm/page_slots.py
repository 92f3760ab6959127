"""Infer a host's template from token equivalence classes and extract articles from its slots."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from kerbside.llm.html_tokens import ROOT, Block, Page

# Tags for layout containers, repeated records such as comments, and content embedded in articles.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
RECORD_TAGS = frozenset(("article", "div", "li"))
EMBEDDED_CONTENT_TAGS = frozenset(("blockquote", "figure", "pre", "table"))

# Fractions of the top slot's prose weight needed to include a sibling slot in the article and to
# prefer the slot containing the headline, followed by the link density that marks a list as a menu.
MIN_SIBLING_SHARE = 0.5
HEADLINE_SHARE = 0.25
MENU_SHARE = 0.7

# Below this page count, articles may share a paragraph by coincidence.
MIN_EVIDENCE_PAGES = 8


class EquivalenceClassMember(NamedTuple):
    """A token in an equivalence class, with totals across a host's pages. Text has no ``tag``."""

    token: int
    parent: int
    tag: str | None
    class_id: int
    pages: int
    occurrences: int
    prose: int


class Template(NamedTuple):
    """A page layout's fixed text, and the elements that act as slots for variable content.

    ``slots`` maps each element to its mean characters of variable prose per page. ``records`` maps
    repeated multi-field elements, such as comments, to their mean occurrences per page.
    """

    fixed: frozenset[int] = frozenset()
    slots: Mapping[int, float] = {}
    records: Mapping[int, float] = {}


def build_template(members: Iterable[EquivalenceClassMember]) -> Template:
    """Build a template top-down from the properly nested equivalence classes.

    The parents of a class's elements must all be in that class or in a single enclosing class. A
    text-only class is a passage shared by some articles and is excluded from the template.
    """
    by_token = {member.token: member for member in members}
    children = defaultdict(list)
    parent_classes = defaultdict(set)
    for member in by_token.values():
        if member.token != ROOT and member.parent in by_token:
            children[member.parent].append(member)
        if member.tag and member.parent in by_token:
            parent_classes[member.class_id].add(by_token[member.parent].class_id)
    valid_classes = {
        class_id
        for class_id, parent_ids in parent_classes.items()
        if len(parent_ids - {class_id}) <= 1
    }

    fixed_tokens = set()
    slots = {}
    elements = [by_token[ROOT]] if ROOT in by_token else []
    article_tokens = set()
    for element in elements:
        valid_children = [
            child
            for child in children[element.token]
            if child.class_id in valid_classes
        ]
        texts = [child for child in valid_children if not child.tag]
        if element.tag == "article" or element.parent in article_tokens:
            article_tokens.add(element.token)
            texts = _find_template_texts(element, texts)
        fixed_tokens.update(text.token for text in texts)
        slots[element.token] = (
            element.prose - sum(text.prose for text in texts)
        ) / element.pages
        elements += [child for child in valid_children if child.tag]

    records, field_counts = {}, Counter()
    for element in reversed(elements):
        parent = by_token[element.parent]
        field_counts[element.token] += slots[element.token] > 0
        if element.class_id == parent.class_id:
            field_counts[parent.token] += field_counts[element.token]
        elif element.tag in RECORD_TAGS and field_counts[element.token] > 1:
            if element.occurrences > element.pages:
                records[element.token] = element.occurrences / element.pages
    return Template(frozenset(fixed_tokens), slots, records)


def _find_template_texts(
    element: EquivalenceClassMember, texts: list[EquivalenceClassMember]
) -> list[EquivalenceClassMember]:
    """Return the recurring texts that belong to the template, for an element inside an article.

    Headlines are always excluded. Text mixed with variable paragraphs is excluded if it appears on
    too few pages, or if recurring text makes up most of the prose, as in revisions of one article.
    """
    if element.tag == "h1":
        return []
    recurring_chars = sum(text.prose for text in texts)
    if recurring_chars == element.prose:
        return texts
    if 2 * recurring_chars > element.prose:
        return []
    return [text for text in texts if text.pages >= MIN_EVIDENCE_PAGES]


def main_text(page: Page, template: Template) -> str:
    """Extract the page's article text, one block per line.

    Elements with no template slot fall back to the page's own counts and prose lengths. The
    template is ignored if no prose varies, such as when a host serves one article at many URLs.
    """
    boilerplate = _find_boilerplate(page)
    content_blocks = [block for block in page.blocks if block.parent not in boilerplate]
    blocks = [block for block in content_blocks if block.token not in template.fixed]
    if not any(block.prose for block in blocks):
        blocks, template = content_blocks, Template()
    slots = _build_slot_tree(page, blocks, template)
    article_tokens = _find_article_slots(slots[ROOT])
    article_blocks = [block for block in blocks if block.parent in article_tokens]
    if article_blocks and not any(
        slots[block.parent].tag == "h1" for block in article_blocks
    ):
        preceding_blocks = [
            block for block in blocks[: blocks.index(article_blocks[0])] if block.prose
        ]
        article_blocks[:0] = [
            block for block in preceding_blocks if slots[block.parent].tag == "h1"
        ][-1:]
    return "\n".join(block.text for block in article_blocks)


@dataclass(slots=True)
class _Slot:
    """An element containing text. All statistics include its descendants."""

    token: int
    tag: str
    in_template: bool
    is_box: bool
    children: list["_Slot"] = field(default_factory=list)
    tags: set[str] = field(default_factory=set)
    weight: float = 0
    characters: int = 0
    prose: int = 0
    has_records: bool = False


def _find_boilerplate(page: Page) -> set[int]:
    """Return elements flagged as boilerplate and their descendants, exempting page wrappers."""
    sizes = {
        token: element.prose + element.linked
        for token, element in page.elements.items()
    }
    main_content_tokens = {
        token
        for token, element in page.elements.items()
        if element.tag in ("h1", "main")
    }
    for token, element in reversed(page.elements.items()):
        if token != ROOT:
            sizes[element.parent] += sizes[token]
            if token in main_content_tokens:
                main_content_tokens.add(element.parent)
    boilerplate = set()
    for token, element in page.elements.items():
        if element.parent in boilerplate:
            boilerplate.add(token)
        elif element.is_furniture:
            wraps_page = element.tag == "form" and sizes[token] == sizes[ROOT]
            wraps_article = (
                token in main_content_tokens and 2 * sizes[token] > sizes[ROOT]
            )
            if not (wraps_page or wraps_article and element.tag in CONTAINER_TAGS):
                boilerplate.add(token)
    return boilerplate


def _build_slot_tree(
    page: Page, blocks: list[Block], template: Template
) -> dict[int, _Slot]:
    slots = {
        token: _Slot(
            token, element.tag, token in template.slots, element.tag in CONTAINER_TAGS
        )
        for token, element in page.elements.items()
    }
    for block in blocks:
        slots[block.parent].characters += len(block.text)
        slots[block.parent].prose += block.prose
    for slot in slots.values():
        if slot.characters and slot.tag != "h1":
            slot.weight = template.slots.get(slot.token, slot.prose)

    records = template.records
    if any(slot.tag in RECORD_TAGS and not slot.in_template for slot in slots.values()):
        page_records = _infer_single_page_template(page).records
        records = {
            **records,
            **{
                token: page_records[token]
                for token in page_records.keys() - template.slots.keys()
            },
        }
    for token, slot in reversed(slots.items()):
        if token != ROOT and slot.characters:
            slot.tags.add(slot.tag)
            slot.weight /= records.get(token, 1)
            slot.has_records |= token in records
            # Treat repeated text-only containers as paragraphs.
            slot.is_box &= bool(slot.children) or page.counts[token] == 1
            parent = slots[page.elements[token].parent]
            parent.children.append(slot)
            parent.tags |= slot.tags
            parent.weight += slot.weight
            parent.characters += slot.characters
            parent.prose += slot.prose
            parent.has_records |= slot.has_records
    return slots


def _infer_single_page_template(page: Page) -> Template:
    """Infer a template from one page, where a token's occurrence vector reduces to its count."""
    return build_template(
        EquivalenceClassMember(
            token, element.parent, element.tag, count, 1, count, element.prose
        )
        for token, count in page.counts.items()
        if (element := page.elements.get(token))
    )


def _find_article_slots(root: _Slot) -> set[int]:
    """Descend through prose-heavy containers and return the slot tokens of the article's text."""
    article_tokens, stack = set(), [(root, False)]
    while stack:
        slot, in_text_flow = stack.pop()
        article_tokens.add(slot.token)
        children = [child for child in slot.children if not _is_menu(child, slot)]
        containers = [child for child in children if child.is_box]
        text_weight = slot.weight - sum(child.weight for child in containers)
        max_weight = max([text_weight, *(child.weight for child in containers)])
        main_containers = [
            child for child in containers if _is_main_container(child, max_weight)
        ]
        if in_text_flow:
            stack += [(child, True) for child in children]
        elif main_containers and slot.tag != "article":
            stack.append(
                (
                    max(
                        main_containers,
                        key=lambda child: ("h1" in child.tags, child.weight),
                    ),
                    False,
                )
            )
        elif text_weight == max_weight or slot.tag == "article":
            stack += [
                (child, True)
                for child in children
                if not _is_non_article_container(child, slot, max_weight)
            ]
        else:
            stack += [
                (child, False)
                for child in containers
                if _is_article_section(child, slot, max_weight)
            ]
            if text_weight >= MIN_SIBLING_SHARE * max_weight or any(
                child.tag == "h1" for child in children
            ):
                stack += [(child, True) for child in children if not child.is_box]
            else:
                article_tokens.remove(slot.token)
    return article_tokens


def _is_article_section(container: _Slot, parent: _Slot, max_weight: float) -> bool:
    """Return whether a container has enough relative weight or is a page-specific section."""
    is_page_specific = not container.in_template and (
        container.tag == "section" or parent.tag == "main"
    )
    return (
        container.weight >= MIN_SIBLING_SHARE * max_weight
        or is_page_specific
        and not container.has_records
    )


def _is_main_container(container: _Slot, max_weight: float) -> bool:
    """Return whether a container's tags and prose weight identify it as the main article."""
    has_semantic_tag = not container.tags.isdisjoint(("article", "main"))
    if has_semantic_tag and {"h1", "p"} <= container.tags:
        return True
    is_candidate = (
        "h1" in container.tags or has_semantic_tag and not container.has_records
    )
    return is_candidate and container.weight >= HEADLINE_SHARE * max_weight > 0


def _is_non_article_container(child: _Slot, article: _Slot, max_weight: float) -> bool:
    """Return whether a container in the article is a record list or an unrelated template slot."""
    if child.weight >= max_weight or not child.tags.isdisjoint(
        EMBEDDED_CONTENT_TAGS | {"h1"}
    ):
        return False
    if child.tag in CONTAINER_TAGS and child.has_records:
        return True
    is_layout_slot = (
        child.tag == "div" and child.in_template and article.tag != "article"
    )
    return is_layout_slot and child.weight < MIN_SIBLING_SHARE * max_weight


def _is_menu(slot: _Slot, parent: _Slot) -> bool:
    is_container = slot.tag in CONTAINER_TAGS or slot.tag in ("ol", "ul")
    has_main_content = 2 * slot.prose > parent.prose and not slot.tags.isdisjoint(
        ("h1", "p")
    )
    return (
        is_container
        and not has_main_content
        and slot.prose < (1 - MENU_SHARE) * slot.characters
    )
