"""A lenient HTML parser that builds a tree for one page and flags boilerplate elements."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

# Tags that start a new block of text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Tags without content, and tags whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that limit that scope.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class or ID tokens that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# A token may have a location prefix or a container suffix, as in `mainmenu` or `commentbox`.
_BOILERPLATE_WORD_PATTERN = re.compile(
    f"(?:left|main|page|reader|right|site|top|user)?({'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|bar|box|list|section|wrap|wrapper)?"
)
# Modifier classes such as `has-sidebar` or `comments-open` describe state, not the element's role.
_MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
# A header inside an element with one of these tokens belongs to the article, not the site.
_CONTENT_WORDS = frozenset("article entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
_LABEL_TAGS = 3
_MASTHEAD_CHARS = 200
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References with more digits than any code point; Python refuses to convert thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?|&#0{64,}[0-9]*;?")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")


class Node:
    """An HTML element. Its counts cover its whole subtree once `HtmlTree.close` has been called.

    Attributes:
        content: Child nodes and text fragments, in document order.
        is_furniture: Whether it is marked up as boilerplate, such as a menu, ad or comment.
        is_article: Whether it is marked up as the page's main content.
        has_headline: Whether its subtree contains an `h1` or the page's `main` element.
    """

    def __init__(self, tag: str, parent: "Node | None", style_class: str = ""):
        self.tag = tag
        self.parent = parent
        self.style_class = style_class
        self.content: list[Node | str] = []
        self.children: list[Node] = []
        self.in_link = bool(parent and parent.in_link)
        self.in_article = bool(parent and (parent.in_article or parent.is_article))
        self.owns_headers = bool(parent and parent.owns_headers)
        self.is_unseen = bool(parent and parent.is_unseen)
        self.is_furniture = self.is_article = self.has_article = self.has_headline = (
            False
        )
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0

    def wraps_content(self) -> bool:
        """Return whether it has a headline and either an article or more text than a masthead."""
        has_enough_text = self.chars - self.link_chars > _MASTHEAD_CHARS
        return self.has_headline and (self.has_article or has_enough_text)


class HtmlTree(HTMLParser):
    """Parses a page into `nodes`, in document order with the body first. Accepts any input."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._paragraph_chars: Counter[Node] = Counter()
        self.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close_from(self._innermost(("p",)))
            if tag in PROSE_TAGS:
                self._close_from(self._innermost(HEADING_TAGS))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)

        node = _build_node(
            tag, self._open[-1], {name: value or "" for name, value in attrs}
        )
        if tag == "article":
            # Treat a nested article that follows the outer article's text as a comment.
            node.is_furniture |= (
                self._paragraph_chars[self._open_article()] > _MASTHEAD_CHARS
            )
        if not node.is_unseen:
            self.nodes.append(node)
            node.parent.content.append(node)
            node.parent.children.append(node)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        self._close_from(depth)
        if tag == "p" and not depth:
            self.handle_startendtag(tag, [])

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if not node.is_unseen:
            node.content.append(data)
            node.chars += len(data.strip())
            if (
                node.tag == "p"
                and not self._depths["header"]
                and (article := self._open_article())
            ):
                self._paragraph_chars[article] += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing and roll up each node's counts to its ancestors.

        Boilerplate is excluded from the counts. A content wrapper containing the headline is never
        treated as boilerplate, regardless of its markup.
        """
        # Browsers drop an unterminated tag or comment. The base class would treat it as text and
        # rescan the rest of the page from every `<` in it.
        if _MARKUP_START.match(self.rawdata):
            self.reset()
        super().close()
        self._mark_comment_sections()
        for node in reversed(self.nodes[1:]):
            parent = node.parent
            node.link_chars = node.chars if node.in_link else node.link_chars
            node.is_furniture |= _is_advert_label(node)
            node.is_furniture &= not node.wraps_content()
            if not node.is_furniture:
                parent.has_headline |= node.has_headline
                parent.has_article |= node.has_article
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.tags += node.tags + 1
                parent.link_tags += node.link_tags + (
                    node.in_link and not parent.in_link
                )

    def _mark_comment_sections(self) -> None:
        """Flag comment sections as boilerplate based on their headings.

        If the heading is the first child, its whole parent is flagged. Otherwise, the heading and
        its following siblings are flagged, up to the next heading of the same or higher rank.
        """
        heading_by_parent: dict[Node, str] = {}
        for node in self.nodes[1:]:
            parent = node.parent
            if node.tag in HEADING_TAGS:
                if _COMMENTS_HEADING.fullmatch(_extract_text(node)):
                    heading_by_parent.setdefault(parent, node.tag)
                    parent.is_furniture |= node is parent.children[0]
                elif node.tag <= heading_by_parent.get(parent, ""):
                    del heading_by_parent[parent]
            node.is_furniture |= parent in heading_by_parent

    def _open_article(self) -> Node | None:
        depths = self._depths["article"]
        return self._open[depths[-1]] if depths else None

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()


def _extract_text(node: Node) -> str:
    fragments, stack = [], node.content[::-1]
    while stack:
        if isinstance(item := stack.pop(), str):
            fragments.append(item)
        elif not item.is_furniture:
            stack += reversed(item.content)
    return " ".join("".join(fragments).split())


def _is_advert_label(node: Node) -> bool:
    is_small_div = (
        node.tag == "div" and node.tags <= _LABEL_TAGS and not node.has_headline
    )
    return is_small_div and _extract_text(node).lower() in _ADVERT_LABELS


def _build_node(tag: str, parent: Node, attributes: dict[str, str]) -> Node:
    node = Node(tag, parent, attributes.get("class", ""))
    role = attributes.get("role", "").lower()
    node.is_unseen |= tag in _IGNORED_TAGS
    node.has_headline = tag in ("h1", "main") or role == "main"
    node.is_article = node.has_article = not {tag, role}.isdisjoint(("article", "main"))
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        node.in_link |= tag == "a" and "href" in attributes
        node.is_unseen |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        node.is_unseen |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        markers |= {role} & _BOILERPLATE_ROLES
        # Avoid false positives: heading IDs repeat the text, and highlighted code has `comment` spans.
        if tag not in HEADING_TAGS and parent.tag not in ("pre", "code"):
            for name in f"{node.style_class} {attributes.get('id', '')}".split():
                tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
                if not tokens & _MODIFIER_WORDS:
                    markers |= {
                        match[1]
                        for match in map(_BOILERPLATE_WORD_PATTERN.fullmatch, tokens)
                        if match
                    }
                node.owns_headers |= bool(tokens & _CONTENT_WORDS)
    node.owns_headers |= node.is_article
    node.is_furniture = bool(markers - {"header"} if node.owns_headers else markers)
    return node
