"""Prune low-importance subtrees from a page, using scores from its site's style tree."""

from friperie.llm.page_tree import ARTICLE, FURNITURE, MAIN, NAMED_FURNITURE

# A subtree above this link density is treated as a menu, unless it is inside an article.
MAX_LINK_DENSITY = 0.7


def select_main_blocks(
    parents: list[int],
    roles: list[int],
    importance: list[float],
    holders: list[int],
    texts: list[str],
    link_chars: list[int],
    headlines: list[int],
    threshold: float,
) -> list[str]:
    """Return the text blocks of a page's article. The lists follow `PageTree.columns`.

    A container's weight is its non-link character count times its importance. The main container is
    chosen by markup rank, then by weight, with ties going to the first, and is never removed. Any
    other subtree is removed if none of its nodes reaches `threshold` times the main container's
    importance, or if it is outside the article. If the markup identifies no article, the whole page
    is treated as one.
    """
    nodes = range(len(parents))
    is_boilerplate, markup_rank = _propagate_roles(parents, roles, headlines)
    importance = [0.0 if is_boilerplate[node] else importance[node] for node in nodes]
    chars = [0] * len(nodes)
    anchor_chars = [0] * len(nodes)
    for container, text, block_link_chars in zip(holders, texts, link_chars):
        if not is_boilerplate[container]:
            chars[container] += len(text)
            anchor_chars[container] += block_link_chars
    weights = [
        importance[node] * max(chars[node] - anchor_chars[node], 0) for node in nodes
    ]
    main_node = max(
        nodes, key=lambda node: (markup_rank[node] * (chars[node] > 0), weights[node])
    )
    min_importance = threshold * importance[main_node]
    main_path = _path_to_root(parents, main_node)

    # Aggregate bottom-up: from here on, the lists hold values for whole subtrees.
    for node in reversed(nodes[1:]):
        for totals in (chars, anchor_chars, weights):
            totals[parents[node]] += totals[node]
        importance[parents[node]] = max(importance[parents[node]], importance[node])
    is_pruned = []
    for node in nodes:
        is_menu = (
            markup_rank[node] < ARTICLE
            and anchor_chars[node] > MAX_LINK_DENSITY * chars[node]
        )
        is_noise = is_boilerplate[node] or is_menu or importance[node] < min_importance
        is_pruned.append(
            node not in main_path and (is_noise or is_pruned[parents[node]])
        )
    if not (weights[main_node] or markup_rank[main_node]):
        return []

    articles = [node for node in main_path if roles[node] == ARTICLE]
    content_roots = articles[-1:] or [node for node in main_path if roles[node] == MAIN]
    content_nodes = set(content_roots[:1] or [0])
    for node in nodes[1:]:
        if parents[node] in content_nodes and not is_pruned[node]:
            content_nodes.add(node)
    return [
        text for container, text in zip(holders, texts) if container in content_nodes
    ]


def _path_to_root(parents: list[int], node: int) -> list[int]:
    """Return the node and its ancestors, ending at the root."""
    path = [node]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    return path


def _propagate_roles(
    parents: list[int], roles: list[int], headlines: list[int]
) -> tuple[list[bool], list[int]]:
    """Return each node's boilerplate flag and markup rank, propagated from its ancestors.

    The rank is how strongly the markup indicates main content: `MAIN`, `ARTICLE`, `ARTICLE + 1` for
    an article with a headline, or 0 otherwise.
    """
    headline_paths = [_path_to_root(parents, node) for node in headlines]
    titled_articles = {
        node for path in headline_paths for node in path if roles[node] == ARTICLE
    }
    # A wrapper named like 'content-sidebar-wrap', or a form around the page, must not cause the
    # article inside it to be flagged as boilerplate.
    content_roots = titled_articles.union(
        node for node, role in enumerate(roles) if role == MAIN
    )
    wrappers = {
        ancestor for node in content_roots for ancestor in _path_to_root(parents, node)
    }
    is_boilerplate, ranks = [False], [0]
    for node, (parent, role) in enumerate(zip(parents[1:], roles[1:]), 1):
        is_named_boilerplate = role == NAMED_FURNITURE and node not in wrappers
        is_boilerplate.append(
            is_boilerplate[parent] or role == FURNITURE or is_named_boilerplate
        )
        ranks.append(
            max(
                ranks[parent],
                role + (node in titled_articles) if role in (MAIN, ARTICLE) else 0,
            )
        )
    return is_boilerplate, ranks
