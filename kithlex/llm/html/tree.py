"""Parse HTML into an element tree, inferring the optional tags that authors may omit."""

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
        " figure footer form header hgroup hr legend li main nav p pre section summary table xmp"
    )
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_FOREIGN_TAGS = tag_set("math svg")
_SCOPES = CELL_TAGS | tag_set("button caption object table template")
_INLINE_SCOPES = _SCOPES | BLOCK_TAGS
_TABLE_SCOPES = tag_set("table template")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "a": (tag_set("a"), _INLINE_SCOPES),
    "li": (tag_set("li"), _SCOPES | LIST_TAGS),
    "option": (tag_set("option"), tag_set("datalist select")),
    "optgroup": (tag_set("optgroup option"), tag_set("select")),
    "tr": (CELL_TAGS | tag_set("caption tr"), _TABLE_SCOPES),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _SCOPES | tag_set("dl"))),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPES)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | tag_set("caption"), _TABLE_SCOPES)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | tag_set("caption"), (_TABLE_PART_TAGS, _TABLE_SCOPES)
    ),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> tuple[str | None, Element]:
    """Parse a page and return its title (None if missing) and body element."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokens(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.title, builder.body


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Tokenize HTML into (preceding text, is end tag, tag name, raw attributes) tuples."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    pos = 0
    while markup := _MARKUP.search(html, pos):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield _decode_entities(html[pos : markup.start()]), bool(slash), tag, attributes
        pos = markup.end()
        if tag in RAW_TEXT_TAGS and not slash:
            end = _RAW_TEXT_ENDS[tag].search(html, pos)
            content = html[pos : end.start() if end else len(html)]
            yield (
                _decode_entities(content) if tag in ("textarea", "title") else content
            ), False, "", ""
            pos += len(content)
    yield _decode_entities(html[pos:]), False, "", ""


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate long numeric references: Python refuses to parse integers with thousands of
        # digits, and they are not valid code points anyway.
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): "".join(value) for name, *value in matches}


class _TreeBuilder:
    """Build the element tree using a stack of open elements.

    There is no separate head element, since head content is invisible wherever it appears.

    The stack can be arbitrarily deep, so the depths of open elements are indexed by tag. An
    element closed before its descendants leaves a None placeholder to keep their depths valid.
    """

    def __init__(self) -> None:
        self.title: str | None = None
        self.body = Element("body")
        self._open: list[Element | None] = [self.body]
        self._depths: dict[str, list[int]] = {}

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if (
            parent.tag == "title"
            and self.title is None
            and not self._find(_FOREIGN_TAGS)
        ):
            self.title = " ".join(text.split())
        if parent.tag in ("pre", "textarea") and not parent.children:
            text = text.removeprefix("\n")
        if parent.tag not in _TABLE_STRUCTURE_TAGS or text.strip():
            self._attach(text)

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        if tag in ("html", "body"):
            self.body.attributes = attributes | self.body.attributes
            return
        if (
            tag in ("head", "colgroup")
            or tag in _TABLE_PART_TAGS
            and not self._find({"table"})
        ):
            return
        if tag in _IMPLIED_ENDS:
            while self._close(*_IMPLIED_ENDS[tag]):
                continue
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPES)
        if tag == "table":
            self._close({"table"}, _SCOPES)
        if tag in _TABLE_PART_TAGS:
            self._close_from(self._find(_TABLE_STRUCTURE_TAGS | {"template"}) + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self.start("tr", "")
        self._push(Element(tag, attributes))
        if (
            tag in VOID_TAGS
            or raw_attributes.endswith("/")
            and self._find(_FOREIGN_TAGS)
        ):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPES)
        elif tag == "template":
            self._close({tag})
        elif tag in BLOCK_TAGS or tag in _SCOPES:
            scopes = _IMPLIED_ENDS["li"][1] if tag == "li" else _SCOPES
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scopes)
                and tag == "p"
            ):
                self._attach(Element("p"))
        elif not self._close({tag}, _INLINE_SCOPES) and (
            depth := self._find({tag}, _SCOPES)
        ):
            # Closing an inline element from inside a nested block leaves the block open.
            self._open[depth] = None
            self._depths[tag].pop()

    def _push(self, element: Element) -> None:
        if element.tag in _TABLE_PART_TAGS:
            self._open[-1].children.append(element)
        else:
            self._attach(element)
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _attach(self, node: Element | str) -> None:
        """Add a child node. Table content outside a cell goes before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            depth := self._find({"table"})
        ):
            self._open[depth - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _find(self, tags: Set[str], scopes: Set[str] = frozenset()) -> int:
        """Return the depth of the innermost open element in `tags`.

        Returns 0 if there is no match or an element in `scopes` is open inside the match.
        """
        depth = self._innermost(tags)
        if 0 < depth < len(self._open) - 1 and self._innermost(scopes) > depth:
            return 0
        return depth

    def _innermost(self, tags: Set[str]) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close(self, tags: Set[str], scopes: Set[str] = frozenset()) -> bool:
        if depth := self._find(tags, scopes):
            self._close_from(depth)
        return bool(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] is None:
            if element := self._open.pop():
                self._depths[element.tag].pop()
