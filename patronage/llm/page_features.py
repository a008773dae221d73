"""Per-node features for main content extraction, derived from a page's markup and layout."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from patronage.llm.dom import HEADING_TAGS, Node, propagate_to_descendants

# Prior weight of each feature on the log-odds that a node is content, before training on labelled pages.
FEATURE_PRIORS = {
    "element": -1.0,
    "run": -1.0,
    "in_article": 5.0,
    "beside_article": -4.0,
    "named_as_furniture": -10.0,
    "named_within_code": 0.0,
    "named_by_its_topic": 0.0,
    "in_core": 3.5,
    "inset_in_core": 0.0,
    "in_headline": 5.0,
    "link_share": -2.5,
    "log_length": 0.0,
    "paragraph": 0.5,
    "heading": 0.0,
    "list_item": 0.0,
    "copyright_sign": -2.0,
}

_CONTAINER_TAGS = frozenset("body div main article section form center td".split())
# Shorter text runs after a headline are assumed to be its date or byline.
_MIN_LEAD_LENGTH = 60
_HEADLINE_WEIGHT = 8


def _flag_prose_containers(nodes: list[Node]) -> list[bool]:
    """Flag containers that hold paragraphs, have low link density and are not split into smaller containers."""
    is_split = [False] * len(nodes)
    has_paragraph = [node.tag == "p" for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        is_split[node.parent] |= is_split[idx] or (
            node.tag in _CONTAINER_TAGS and 0 < node.chars < nodes[node.parent].chars
        )
        has_paragraph[node.parent] |= has_paragraph[idx]
    return [
        node.tag in _CONTAINER_TAGS
        and has_paragraph[idx]
        and not is_split[idx]
        and 4 * node.link_chars < node.chars
        for idx, node in enumerate(nodes)
    ]


def _flag_boilerplate_names(
    nodes: list[Node], is_prose: list[bool]
) -> tuple[list[bool], list[bool], list[bool]]:
    """Flag subtrees with a boilerplate name, as three masks: not exempt, exempt as code, exempt as a prose section."""
    in_code = propagate_to_descendants(
        nodes, [node.tag in ("pre", "code") for node in nodes]
    )
    heading_parents = {node.parent for node in nodes if node.tag in HEADING_TAGS}
    code_exempt = [node.furniture and in_code[node.parent] for node in nodes]
    topic_exempt = [
        node.topical
        and is_prose[idx]
        and (node.tag == "section" or idx in heading_parents)
        for idx, node in enumerate(nodes)
    ]
    in_boilerplate = propagate_to_descendants(
        nodes,
        [
            node.furniture and not (a or b)
            for node, a, b in zip(nodes, code_exempt, topic_exempt)
        ],
    )
    return in_boilerplate, *(
        [
            a and not b
            for a, b in zip(propagate_to_descendants(nodes, exempt), in_boilerplate)
        ]
        for exempt in (code_exempt, topic_exempt)
    )


def _flag_article_markup(nodes: list[Node], in_boilerplate: list[bool]) -> list[bool]:
    """Flag nodes inside the page's most explicit article markup: ``article``, else ``main``, else classes and ids.

    Multiple matches that together hold little prose are treated as teasers and ignored.
    """
    candidates = [
        (idx, node)
        for idx, node in enumerate(nodes)
        if node.chars and not in_boilerplate[idx]
    ]
    total_prose = sum(node.prose for _, node in candidates if node.text)
    for tag in ("article", "main", None):
        matches = {
            idx for idx, node in candidates if node.article and tag in (node.tag, None)
        }
        if matches:
            in_article = propagate_to_descendants(
                nodes, [idx in matches for idx in range(len(nodes))]
            )
            article_prose = sum(
                node.prose for idx, node in candidates if node.text and in_article[idx]
            )
            if (tag and len(matches) == 1) or 4 * article_prose >= total_prose:
                return in_article
    return [False] * len(nodes)


def classify_by_markup(nodes: list[Node]) -> tuple[list[bool], list[bool]]:
    """Return per-node article and boilerplate masks, based only on the page's markup."""
    in_boilerplate, _, _ = _flag_boilerplate_names(nodes, _flag_prose_containers(nodes))
    return _flag_article_markup(nodes, in_boilerplate), in_boilerplate


def _flag_insets(nodes: list[Node], is_prose: list[bool]) -> list[bool]:
    """Flag nodes in a prose ``div`` that sits between its sibling paragraphs, or after them under a non-root parent."""
    starts, ends = {}, {}
    for idx, node in enumerate(nodes):
        if node.tag in ("h1", "p") and node.prose:
            starts.setdefault(node.parent, idx)
        if node.tag == "p" and node.prose >= _MIN_LEAD_LENGTH:
            ends[node.parent] = idx if node.parent == 0 else len(nodes)
    in_range = (
        starts.get(node.parent, idx) < idx < ends.get(node.parent, 0)
        for idx, node in enumerate(nodes)
    )
    return propagate_to_descendants(
        nodes,
        [
            a and b and node.tag == "div"
            for node, a, b in zip(nodes, is_prose, in_range)
        ],
    )


def _find_headline(nodes: list[Node], in_boilerplate: list[bool]) -> int | None:
    """Return the index of the ``h1`` with the most prose, since a site name is usually shorter or a link."""
    headings = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "h1" and not in_boilerplate[idx]
    ]
    return max(headings, key=lambda idx: nodes[idx].prose, default=None)


def _flag_main_container(
    nodes: list[Node],
    excluded: list[bool],
    in_inset: list[bool],
    headline_idx: int | None,
) -> list[bool]:
    """Flag nodes in the container with the most direct prose, boosting containers that follow the headline.

    Similar sibling containers are scored as one group, discounted by the group's size. Tables and sections
    nested in the selected container are included, but a nested ``div`` is included only if it is an inset.
    """
    container_of = []
    group_members = defaultdict(set)
    group_prose = Counter()
    lead_groups = set()
    seeking_lead = headline_idx is not None
    for idx, node in enumerate(nodes):
        container_of.append(
            idx
            if node.tag in _CONTAINER_TAGS and not in_inset[idx]
            else container_of[node.parent]
        )
        if (
            node.text
            and not excluded[idx]
            and node.prose > node.link_chars
            and node.parent != headline_idx
        ):
            container = nodes[container_of[idx]]
            group = (
                (container.parent, container.tag, container.classes)
                if container.classes or container.chars == node.chars
                else container_of[idx]
            )
            group_members[group].add(container_of[idx])
            group_prose[group] += node.prose
            if seeking_lead and idx > headline_idx:
                lead_groups.add(group)
                seeking_lead = (
                    group_prose[group] < _MIN_LEAD_LENGTH
                    and container_of[idx] != container_of[headline_idx]
                )

    def score_group(group) -> float:
        return (
            group_prose[group]
            / math.sqrt(len(group_members[group]))
            * (_HEADLINE_WEIGHT if group in lead_groups else 1)
        )

    main_containers = group_members[max(group_prose, key=score_group, default=None)]
    in_main = [False] * len(nodes)
    for idx, node in enumerate(nodes):
        in_main[idx] = idx in main_containers or (
            in_main[node.parent] and (node.tag != "div" or in_inset[idx])
        )
    return in_main


def features(nodes: list[Node]) -> list[tuple]:
    """Return one feature vector per node, in ``FEATURE_PRIORS`` order."""
    is_prose = _flag_prose_containers(nodes)
    in_boilerplate, code_exempt, topic_exempt = _flag_boilerplate_names(nodes, is_prose)
    in_article = _flag_article_markup(nodes, in_boilerplate)
    in_inset = _flag_insets(nodes, is_prose)
    has_article = any(in_article)
    headline_idx = _find_headline(nodes, in_boilerplate)
    excluded = [
        is_boilerplate or (has_article and not is_article)
        for is_article, is_boilerplate in zip(in_article, in_boilerplate)
    ]
    in_main = _flag_main_container(nodes, excluded, in_inset, headline_idx)
    in_headline = propagate_to_descendants(
        nodes, [idx == headline_idx for idx in range(len(nodes))]
    )
    rows = []
    for idx, node in enumerate(nodes):
        block_tag = node.tag or nodes[node.parent].tag
        rows.append(
            (
                bool(node.tag),
                not node.tag,
                in_article[idx],
                has_article and not in_article[idx] and not in_headline[idx],
                in_boilerplate[idx] or code_exempt[idx] or topic_exempt[idx],
                code_exempt[idx],
                topic_exempt[idx],
                in_main[idx] and not in_inset[idx],
                in_main[idx] and in_inset[idx],
                in_headline[idx],
                node.link_chars / max(node.chars, 1),
                math.log1p(len(node.text)) / 5,
                block_tag == "p",
                block_tag in HEADING_TAGS,
                block_tag == "li",
                "©" in node.text,
            )
        )
    return rows
