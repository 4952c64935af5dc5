"""Parse an HTML page into text blocks and containers. Malformed markup is handled roughly as in a browser."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr"
    " legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split(),
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate, and keywords that indicate main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, which do not indicate an element's purpose, and page-specific ids (excluding grid column numbers).
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_GENERATED_ID = re.compile(
    r"(?<=[-_])(?<!col.)(?<!xs.|sm.|md.|lg.|xl.)[0-9][0-9a-f]*|[0-9]{3,}"
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{32,};?")

_MAX_PATH_DEPTH = 8
# A container passes this fraction of its score to its parent, which favours the innermost container of the main text.
_MIN_INNER_SHARE = 0.7
_BONUS_OF_ARTICLE, _BONUS_OF_HINT = 2.0, 1.3
# Detect menus by link density, regardless of class or id: candidate tags, min links, max non-link characters per link.
_MENU_TAGS = frozenset(("div", "ol", "td", "ul"))
_MENU_LINKS = 3
_MENU_CHARS_PER_LINK = 3


class Element:
    """An HTML element that spans the page's text blocks from `first` (inclusive) to `stop` (exclusive)."""

    def __init__(
        self, tag: str, raw_attrs: str, parent: "Element | None", first: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.stop = first
        self.classes, self.prose, self.worth = "", 0, 0.0
        self.links = int(tag == "a")
        self.titled = tag in ("h1", "main")
        # `furniture` flags boilerplate. `suspect` elements also count as boilerplate unless they wrap the article.
        self.furniture = tag in _BOILERPLATE_TAGS
        self.suspect = tag == "form"
        self.bonus = (
            _BONUS_OF_ARTICLE
            if tag == "article"
            else _BONUS_OF_HINT if tag == "main" else 1.0
        )
        if raw_attrs:
            self._read_attributes(
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(raw_attrs)
                }
            )

    def _read_attributes(self, attributes: dict[str, str]) -> None:
        self.classes, role = (
            attributes.get("class", ""),
            attributes.get("role", "").lower(),
        )
        names = _MODIFIER_CLASS.sub(
            "", f"{self.classes} {attributes.get('id', '')} {role}"
        )
        words = {word.lower() for word in _NAME_WORD.findall(names)}
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        self.furniture |= is_hidden or role in _BOILERPLATE_ROLES
        self.suspect |= self.tag not in _HEADING_TAGS and not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        if not words.isdisjoint(_CONTENT_WORDS):
            self.bonus = max(self.bonus, _BONUS_OF_HINT)

    def score(self) -> float:
        """Return the content score. Higher means the element is more likely to be the article container."""
        return self.worth * self.bonus

    def is_peer_of(self, other: "Element") -> bool:
        """Return whether `other` is this element or a sibling with the same non-empty classes (a split article)."""
        return (
            self is other
            or bool(self.classes)
            and (self.parent, self.classes) == (other.parent, other.classes)
        )

    def path(self) -> str:
        """Return the DOM path of tags and classes, without page-specific numbers, ids or sibling positions."""
        segments, element = [], self
        while element and len(segments) < _MAX_PATH_DEPTH:
            segments.append(
                ".".join(
                    [
                        element.tag,
                        *sorted(
                            set(_GENERATED_ID.sub("#", element.classes.lower()).split())
                        ),
                    ]
                )
            )
            element = element.parent
        return " > ".join(reversed(segments))


class Page:
    """A parsed page with boilerplate removed. `containers` lists those that still hold text, in document order."""

    def __init__(self, html: str) -> None:
        elements, blocks = _PageParser(html).read()
        _mark_boilerplate(elements, blocks)
        self._blocks, self._texts = blocks, []
        for block in blocks:
            text_nodes = [node for node in block if not node[1].furniture]
            self._texts.append(
                " ".join("".join(text for text, _, _ in text_nodes).split())
            )
            for text, element, is_link in text_nodes:
                element.worth += len(text.strip()) * (0.01 if is_link else 1)
        for element in elements[:0:-1]:
            element.parent.worth += element.worth * (
                _MIN_INNER_SHARE if element.tag in _CONTAINER_TAGS else 1
            )
        self.containers = [
            el
            for el in elements
            if el.worth and (el.tag in _CONTAINER_TAGS or not el.parent)
        ]

    def best_container(self) -> Element | None:
        """Return the container with the highest content score, based on this page alone."""
        return max(self.containers, key=Element.score, default=None)

    def text_at(self, path: str) -> str:
        """Return the headline and text of the top-scoring container at `path` and its peers, one block per line."""
        candidates = [
            container for container in self.containers if container.path() == path
        ]
        if not candidates:
            return ""
        peers = list(filter(max(candidates, key=Element.score).is_peer_of, candidates))
        texts = [text for peer in peers for text in self._texts[peer.first : peer.stop]]
        return "\n".join(filter(None, [self._headline_before(peers[0]), *texts]))

    def _headline_before(self, container: Element) -> str:
        """Return the `h1` text immediately preceding a container that has no headline of its own."""
        for block_idx in () if container.titled else reversed(range(container.first)):
            if text_nodes := [
                node for node in self._blocks[block_idx] if node[0].strip()
            ]:
                return (
                    self._texts[block_idx]
                    if any(element.tag == "h1" for _, element, _ in text_nodes)
                    else ""
                )
        return ""


_Block = list[tuple[str, Element, bool]]


def _mark_boilerplate(elements: list[Element], blocks: list[_Block]) -> None:
    """Classify suspected boilerplate and propagate the flag to descendants, except for an article's own headline."""
    for block in blocks:
        for text, element, is_link in block:
            element.prose += 0 if is_link else len(text.strip())
    for element in elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.links += element.links
        element.parent.titled |= element.titled
    article_headers, content_elements = set(), set()
    for element in elements[1:]:
        parent = element.parent
        wraps_article = element.titled and 2 * element.prose > elements[0].prose
        is_menu = (
            element.links >= max(_MENU_LINKS, element.prose / _MENU_CHARS_PER_LINK)
            and element.tag in _MENU_TAGS
        )
        element.furniture |= (
            element.suspect and not wraps_article or is_menu and not element.titled
        )
        if (
            parent in content_elements
            and not parent.furniture
            and "header" in f"{element.tag} {element.classes}"
        ):
            article_headers.add(element)
        elif parent in article_headers and not element.furniture:
            if element.tag in _HEADING_TAGS:
                continue
            article_headers.add(element)
        element.furniture |= parent.furniture
        if element.bonus > 1 or parent in content_elements:
            content_elements.add(element)


class _PageParser:
    """Parses HTML into elements (parents first) and text blocks, each a list of (text, element, is_link) tuples."""

    def __init__(self, html: str) -> None:
        self._html = html
        self._elements = [Element("body", "", None, 0)]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._blocks: list[_Block] = [[]]

    def read(self) -> tuple[list[Element], list[_Block]]:
        for text, is_end_tag, tag, raw_attrs in self._tokens():
            if text:
                text = (
                    unescape(_OVERSIZED_CHAR_REF.sub("�", text))
                    if "&" in text
                    else text
                )
                self._blocks[-1].append(
                    (text, self._open[-1], self._open_tags["a"] > 0)
                )
            if tag in _BLOCK_TAGS and self._blocks[-1]:
                self._blocks.append([])
            if is_end_tag:
                self._end(
                    {tag},
                    (
                        ()
                        if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
                        else _BLOCK_TAGS
                    ),
                )
            elif (
                tag
                and tag not in _IMPLIED_TAGS
                and tag not in _VOID_TAGS
                and tag not in _RAW_TEXT_TAGS
            ):
                self._begin(tag, raw_attrs)
        for element in self._open:
            element.stop = len(self._blocks)
        return self._elements, self._blocks

    def _tokens(self) -> Iterator[tuple[str, bool, str, str]]:
        """Yield (preceding text, is_end_tag, tag name, raw attributes) for each tag, then the trailing text."""
        position = 0
        while match := _MARKUP.search(self._html, position):
            slash, tag, raw_attrs = match.groups("")
            yield self._html[position : match.start()], bool(slash), (
                tag := tag.lower()
            ), raw_attrs
            position = match.end()
            if tag in _RAW_TEXT_TAGS and not slash and not raw_attrs.endswith("/"):
                position = (
                    _RAW_TEXT_END_PATTERNS[tag].search(self._html, position).end()
                )
        yield self._html[position:], False, "", ""

    def _begin(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end({"p"}, _BOILERPLATE_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        if raw_attrs.endswith("/") and (tag == "svg" or self._open_tags["svg"]):
            return
        self._elements.append(
            Element(tag, raw_attrs, self._open[-1], len(self._blocks) - 1)
        )
        self._open.append(self._elements[-1])
        self._open_tags[tag] += 1

    def _end(
        self, tags: set[str], boundary_tags: frozenset[str] | set[str] | tuple
    ) -> None:
        """Close the innermost open element in `tags` and its descendants, unless a boundary tag is open inside it."""
        if not any(self._open_tags[tag] for tag in tags):
            return
        depth = len(self._open) - 1
        while self._open[depth].tag not in tags:
            if self._open[depth].tag in boundary_tags:
                return
            depth -= 1
        while len(self._open) > depth:
            element = self._open.pop()
            element.stop = len(self._blocks) - 1
            self._open_tags[element.tag] -= 1
