"""Parse an HTML page into visible text lines, one per block element, each labelled according to its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels derived from markup, in order: boilerplate; unknown; a headline or a special block inside
# a marked-up article; the body text of that article.
FURNITURE, UNMARKED, ATTACHED, PROSE = range(4)

# Tags grouped by how browsers render them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre section table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Inside an article, the id of these elements is an anchor generated from their text.
_ANCHOR_TARGET_TAGS = _HEADING_TAGS | {"a", "dt", "li", "p", "section", "span"}
_OTHER_BLOCK_TAGS = frozenset(
    "address article body center details div fieldset hgroup hr html legend main summary".split()
)
_BLOCK_TAGS = _PROSE_BLOCK_TAGS | _BOILERPLATE_BLOCK_TAGS | _OTHER_BLOCK_TAGS
# Start tags that implicitly close an open sibling whose end tag was omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role that indicate boilerplate. See _ARTICLE_NAMES for those that indicate the article.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Tokens that only describe an element's position or shape. Combined with any other token, as in ``related-work``
# or ``share-price``, a boilerplate token is ambiguous because it may refer to the article's topic.
_LAYOUT_NAMES = frozenset(
    """area article articles bar block body bottom box btn button buttons col column container content desktop entry
    fixed form global icons inner item items js left link links list main media mobile outer page panel post posts
    primary right secondary section side signup site slot sticky stories sub text thread top unit user wrap
    wrapper""".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Boilerplate that often contains long text or its own articles, and rarely wraps the whole page.
_SECONDARY_CONTENT_NAMES = frozenset(
    "aside comment comments consent cookie cookies dialog footer related replies".split()
)
# Strength of the signal that an element is the article, weakest first: none, class or id, ``article``, ``main``.
_UNNAMED, _BY_NAME, _BY_TAG, _AS_MAIN = range(4)
# Classes such as ``has-sidebar`` or ``tag-social`` are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*"
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Page(NamedTuple):
    title: str
    lines: list[str]
    marks: list[int]


class _Element(NamedTuple):
    """An open element and the parser state that applies to text inside it."""

    tag: str = ""
    mark: int = UNMARKED
    in_article: bool = False
    in_article_header: bool = False
    in_link: bool = False
    invisible: bool = False
    # ID of the innermost boilerplate element, and the strongest article signal inside it.
    wrapper: int = 0
    naming: int = _UNNAMED
    # Number of enclosing secondary-content elements.
    side_depth: int = 0
    # Classes inside code elements are for syntax highlighting.
    in_code: bool = False


def parse_page(html: str) -> Page:
    """Parse HTML into a title and labelled lines, decoding character references and collapsing whitespace.

    Malformed markup is parsed on a best-effort basis. An element that contains the page's main article is never
    treated as boilerplate, regardless of its tag or attributes.
    """
    parser = _parse_lines(html, frozenset())
    if layout_ids := parser.article_wrappers():
        parser = _parse_lines(html, layout_ids)
    return Page(" ".join(parser.title.split()), parser.lines, parser.marks)


def _parse_lines(html: str, layout_ids: frozenset[int]) -> "_LineReader":
    parser = _LineReader(layout_ids)
    # Browsers treat a marked section as a comment, but the standard library parser may reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser


class _LineReader(HTMLParser):
    """HTML parser that collects visible lines and their labels.

    Elements get sequential IDs from 1 in document order. Those in ``layout_ids`` are never treated as boilerplate.
    """

    def __init__(self, layout_ids: frozenset[int]):
        super().__init__()
        self.layout, self.wrapper_of = layout_ids, [0]
        self.wrapped_text: Counter[tuple[int, int, int]] = Counter()
        self.title, self.lines, self.marks = "", [], []
        self.open = [_Element()]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.mark, self.only_links = FURNITURE, True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self.open[-1].invisible:
            self.end_line()
        if tag in _BLOCK_TAGS and (
            self.open[-1].tag == "p" or not self.open[-1].invisible
        ):
            self._close("p")
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self.open[-1].tag)
        if tag == "br":
            self.parts.append(" ")
        if tag not in _VOID_TAGS:
            element_id = len(self.wrapper_of)
            self.wrapper_of.append(self.open[-1].wrapper)
            self.open.append(
                _open_element(
                    tag,
                    dict(attrs),
                    self.open[-1],
                    element_id,
                    element_id in self.layout,
                )
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.open[-1].invisible:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if (
            element.wrapper
            and element.naming
            and not (element.invisible or element.in_link)
        ):
            self.wrapped_text[
                element.wrapper, element.naming, element.side_depth
            ] += len(data.strip())
        if element.tag == "title":
            self.title += data
        elif not element.invisible:
            self.parts.append(data)
            if not data.isspace():
                # A line is boilerplate only if all of its text is, so words are never dropped mid-sentence.
                self.mark = max(self.mark, element.mark)
                self.only_links &= element.in_link or not any(map(str.isalnum, data))

    def end_line(self) -> None:
        if self.parts and (line := " ".join("".join(self.parts).split())):
            self.lines.append(line)
            self.marks.append(
                FURNITURE if self.only_links and self.mark != PROSE else self.mark
            )
        self.parts, self.mark, self.only_links = [], FURNITURE, True

    def article_wrappers(self) -> frozenset[int]:
        """Return the IDs of boilerplate elements enclosing ``main`` or an article longer than the non-boilerplate text."""
        if not self.wrapped_text:
            return frozenset()
        content_lengths = [
            len(line)
            for line, label in zip(self.lines, self.marks)
            if label != FURNITURE
        ]
        prose_length = sum(
            len(line) for line, label in zip(self.lines, self.marks) if label == PROSE
        )
        candidates = []
        for (wrapper_id, signal, side_depth), length in self.wrapped_text.items():
            threshold = (
                sum(content_lengths)
                if side_depth or signal == _BY_NAME
                else max([prose_length, *content_lengths])
            )
            if (signal == _AS_MAIN and length) or (
                length > threshold and not (side_depth and prose_length)
            ):
                candidates.append((signal == _AS_MAIN, -side_depth, length, wrapper_id))
        wrapper_ids = set()
        element_id = max(candidates)[-1] if candidates else 0
        while element_id:
            wrapper_ids.add(element_id)
            element_id = self.wrapper_of[element_id]
        return frozenset(wrapper_ids)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        while self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def _extract_name_tokens(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> list[set[str]]:
    """Return a set of lowercase tokens for each class, role and id that identifies the element's purpose."""
    values = [attributes.get(name) or "" for name in ("class", "role", "id")]
    is_anchor = tag in _HEADING_TAGS or (
        parent.in_article
        and tag in _ANCHOR_TARGET_TAGS
        and values[-1].lower() != "comments"
    )
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", " ".join(values[:-1] if is_anchor else values)
    ).split()
    return [
        {token.lower() for token in _NAME_PART_PATTERN.findall(name)}
        for name in names
        if not parent.in_code
    ]


def _open_element(
    tag: str,
    attributes: dict[str, str | None],
    parent: _Element,
    element_id: int,
    is_layout: bool,
) -> _Element:
    names = set()
    boilerplate_names = {tag} & _BOILERPLATE_BLOCK_TAGS
    invisible = parent.invisible or tag in _INVISIBLE_TAGS
    if attributes.keys() - {"href"}:
        for tokens in _extract_name_tokens(tag, attributes, parent):
            names |= tokens
            if tokens - _BOILERPLATE_NAMES <= _LAYOUT_NAMES:
                boilerplate_names |= tokens & _BOILERPLATE_NAMES
        invisible |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    if is_layout or tag in ("html", "body", "main"):
        boilerplate_names = set()
    (
        _,
        label,
        in_article,
        in_article_header,
        in_link,
        _,
        wrapper_id,
        signal,
        side_depth,
        in_code,
    ) = parent

    if boilerplate_names:
        wrapper_id = element_id
        signal = _UNNAMED
        side_depth = side_depth + bool(boilerplate_names & _SECONDARY_CONTENT_NAMES)
    if tag == "main" or attributes.get("role") == "main":
        signal = _AS_MAIN
    elif tag == "article" or names & _ARTICLE_NAMES:
        signal = max(signal, _BY_TAG if tag == "article" else _BY_NAME)

    if tag not in _BLOCK_TAGS:
        label = FURNITURE if boilerplate_names else label
    elif boilerplate_names:
        label, in_article_header = (
            FURNITURE,
            boilerplate_names == {"header"} and in_article and label != FURNITURE,
        )
    elif label == FURNITURE:
        label = PROSE if in_article_header and tag in _HEADING_TAGS else FURNITURE
    elif tag in ("article", "main") or (
        tag not in ("html", "body") and names & _ARTICLE_NAMES
    ):
        label, in_article = PROSE, True
    elif (in_article and names and tag not in _HEADING_TAGS) or (
        tag == "h1" and label == UNMARKED
    ):
        label = ATTACHED
    in_link = in_link or "href" in attributes
    in_code = in_code or tag in ("code", "pre")
    return _Element(
        tag,
        label,
        in_article,
        in_article_header,
        in_link,
        invisible,
        wrapper_id,
        signal,
        side_depth,
        in_code,
    )
