"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). Content nodes
have many characters per tag and few links, and tend to be siblings, so the subtree with the largest
sum of child densities is the core of the article. The minimum density on the path from that subtree
to the body is the threshold for classifying the blocks in and around it.

Elements marked up as menus, ads, notices or comments are excluded first, since a long comment is
as dense as an article.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from logscope.llm.columns import text_or_empty
from logscope.llm.html_tree import BLOCK_TAGS, PROSE_TAGS, HtmlTree, Node

# Elements that can be part of an article but never its root.
_CONTENT_TAGS = PROSE_TAGS | frozenset(
    "dd dl dt figure li ol table tbody thead tr ul".split()
)
# Elements that are kept or dropped with their enclosing list or table.
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_STANDALONE_CONTENT_TAGS = _CONTENT_TAGS - _ITEM_TAGS
# Article markup is trusted above this text length, regardless of how much other text the page has.
_SHORT_ARTICLE_CHARS = 300


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column containing the `main_text` of each page.

    The text is empty if the page is null or has no article. Each row, including duplicates, is
    parsed independently, without a shuffle, in linear time regardless of nesting depth.
    """

    @arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py()) for source in sources], pa.string())

    return pages.withColumn("text", extract(text_or_empty(html)))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    single `<br>` counts as whitespace, while two in a row end the block. A tag or comment truncated
    by the end of the page is dropped.
    """
    body = HtmlTree(html).nodes[0]
    nodes = list(_walk(body))
    for node in reversed(nodes):
        node.density = composite_density(node, body)
        node.density_sum += sum(
            composite_density(text_node, body)
            for text_node in _iter_bare_text_nodes(node)
        )
        if node.parent:
            node.parent.density_sum += node.density

    path = list(_path_to_body(_densest_subtree(nodes)))
    threshold = min(node.density for node in path)
    blocks = (
        " ".join(block.split())
        for block in _iter_text_blocks(_expand_to_article(path, threshold), threshold)
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalized for links. Zero denominators are treated as 1."""
    if not node.chars:
        return 0.0
    tags = node.tags or 1
    link_tags = node.link_tags or 1
    link_chars = node.link_chars or 1
    node_link_weight = node.chars / (node.chars - node.link_chars or 1) * link_chars
    expected_link_chars = body.link_chars / body.chars * node.chars
    base = math.log(node_link_weight + expected_link_chars + math.e)
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _densest_subtree(nodes: list[Node]) -> Node:
    """Find the node with the largest density sum, preferring headline wrappers and article markup.

    The preference matters when a short article is next to longer text not marked as boilerplate.
    """
    wrappers = [
        node
        for node in nodes[1:]
        if node.wraps_content()
        and not any(child.wraps_content() for child in node.children)
    ]
    wrapped_nodes = [node for wrapper in wrappers for node in _walk(wrapper)]
    article_nodes = [node for node in nodes if node.is_article or node.in_article]
    if max(map(_non_link_chars, article_nodes), default=0) <= min(
        _non_link_chars(nodes[0]) / 4, _SHORT_ARTICLE_CHARS
    ):
        article_nodes = []
    preferred = [node for node in wrapped_nodes if node.is_article or node.in_article]
    return _unwrap_layout(
        max(
            preferred or wrapped_nodes + article_nodes or nodes,
            key=lambda n: n.density_sum,
        )
    )


def _unwrap_layout(node: Node) -> Node:
    """Descend through layout wrappers to the container with most of the text.

    This is needed because a single-paragraph article has a lower density sum than its page.
    """
    while node.children and not node.is_article and not _has_own_prose(node):
        largest = max(node.children, key=_non_link_chars)
        if _non_link_chars(largest) <= _non_link_chars(node) * (
            1 / 3 if largest.has_headline else 2 / 3
        ):
            break
        node = largest
    return node


def _has_own_prose(node: Node) -> bool:
    has_text = any(item.strip() for item in node.content if isinstance(item, str))
    return has_text or any(child.tag in PROSE_TAGS for child in node.children)


def _non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _iter_bare_text_nodes(node: Node) -> Iterator[Node]:
    """Yield synthetic paragraph nodes for text that uses `<br>` separators instead of `<p>`."""
    if (
        node.tag in BLOCK_TAGS
        and node.tag not in PROSE_TAGS
        and any(c.tag == "br" for c in node.children)
    ):
        for text in (item for item in node.content if isinstance(item, str)):
            text_node = Node("p", node)
            text_node.chars = len(text.strip())
            yield text_node


def _expand_to_article(path: list[Node], threshold: float) -> list[Node]:
    """Expand the densest subtree, `path[0]`, to all subtrees of the article, in document order."""
    if article := next((node for node in path if node.tag == "article"), None):
        return [article]
    container_indices = [
        i
        for i, node in enumerate(path)
        if node.tag in BLOCK_TAGS and node.tag not in _CONTENT_TAGS
    ]
    titled_indices = [
        i
        for i in container_indices[:-1]
        if any(child.tag == "h1" for child in path[i].children)
    ]
    core_index = (
        titled_indices[0]
        if titled_indices and titled_indices[0] <= container_indices[0] + 1
        else container_indices[0]
    )
    before, after = [], []
    for current, parent in zip(path[core_index:], path[core_index + 1 :]):
        if current.is_article:
            break
        i = parent.children.index(current)
        for sibling in reversed(parent.children[:i]):
            is_intro = (
                sibling.has_headline
                and not current.has_headline
                and not sibling.link_chars
            )
            if is_intro or _is_article_continuation(current, sibling, threshold):
                before.append(sibling)
        after += [
            node
            for node in parent.children[i + 1 :]
            if _is_article_continuation(current, node, threshold)
        ]
    return [*reversed(before), path[core_index], *after]


def _is_article_continuation(current: Node, sibling: Node, threshold: float) -> bool:
    """Return whether `sibling` continues the article in `current`.

    A sibling qualifies if it has the same CSS class or is a dense group of paragraphs. Standalone
    prose also qualifies if `current` does not contain the headline.
    """
    same_style = (sibling.tag, sibling.style_class) == (
        current.tag,
        current.style_class,
    )
    if same_style and (current.style_class or current.tag == "section"):
        return not _is_link_list(sibling, threshold)
    is_dense = sibling.density >= threshold and sibling.tag not in _ITEM_TAGS
    is_paragraph_group = len(sibling.children) > 1 and all(
        child.tag == "p" for child in sibling.children
    )
    if is_dense and is_paragraph_group and sibling.tag == current.tag == "div":
        return 3 * sibling.density_sum >= current.density_sum
    return not current.has_headline and (
        sibling.tag in _STANDALONE_CONTENT_TAGS or (same_style and is_dense)
    )


def _is_link_list(node: Node, threshold: float) -> bool:
    is_container = (
        node.tag in BLOCK_TAGS
        and node.tag not in PROSE_TAGS
        and node.tag not in _ITEM_TAGS
    )
    return (
        is_container and 2 * node.link_chars > node.chars and node.density <= threshold
    )


def _iter_text_blocks(subtrees: list[Node], threshold: float) -> Iterator[str]:
    """Yield the text of each block, skipping boilerplate and link lists."""
    stack: list[Node | str | None] = [None]
    for subtree in reversed(subtrees):
        stack += [subtree, None]
    fragments, after_break = [], False
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            fragments.append(item)
            after_break = after_break and item.isspace()
        elif item is None or (item.tag == "br" and after_break):
            yield "".join(fragments)
            fragments = []
        elif item.tag == "br":
            fragments.append(" ")
            after_break = True
        else:
            boundary = [None] if item.tag in BLOCK_TAGS else []
            is_excluded = item.is_furniture or _is_link_list(item, threshold)
            stack += (
                boundary
                if is_excluded
                else [*boundary, *reversed(item.content), *boundary]
            )


def _walk(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += [child for child in reversed(node.children) if not child.is_furniture]


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
