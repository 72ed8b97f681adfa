"""A lenient HTML tree builder that infers omitted optional tags.

It follows the HTML standard's rules for optional tags, raw text and scopes, and never raises on
malformed markup. Parsing time is linear in the length of the page.
"""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# Element categories of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li listing main nav p pre search section summary table"
    " xmp".split()
)

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 100

_SCOPE = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
_INLINE_SCOPE = BLOCK_TAGS | _SCOPE
_SELF_CONTAINED_TAGS = frozenset(
    "a audio button canvas math object select svg video".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _INLINE_SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements or decoded text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page into a tree rooted at `body`. Head elements are included but hidden by tag."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .lstrip("\ufeff")
    )
    stack, pos = [Element("body")], 0
    while match := _MARKUP.search(html, pos):
        if pos < match.start():
            stack[-1].children.append(_decode_entities(html[pos : match.start()]))
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            _end(stack, tag)
        elif tag in RAW_TEXT_TAGS:
            end = _RAW_TEXT_END[tag].search(html, pos).start()
            content = (
                _decode_entities(html[pos:end])
                if tag in ("textarea", "title")
                else html[pos:end]
            )
            _open_element(stack, tag, attributes).children.append(content)
            pos = end
        elif tag not in ("html", "head", "body", "colgroup"):
            _open_element(stack, tag, attributes)
    stack[-1].children.append(_decode_entities(html[pos:]))
    return stack[0]


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _open_element(stack: list[Element], tag: str, attributes: str = "") -> Element:
    if tag in TABLE_PART_TAGS and not any(element.tag == "table" for element in stack):
        return stack[-1]
    if tag in BLOCK_TAGS:
        _close_element(stack, ("p",), _SCOPE)
    if tag in _IMPLIED_END_TAGS:
        _close_element(stack, *_IMPLIED_END_TAGS[tag])
    if tag == "tr" and stack[-1].tag == "table":
        _open_element(stack, "tbody")
    elif tag in CELL_TAGS and (
        stack[-1].tag == "table" or stack[-1].tag in ROW_GROUP_TAGS
    ):
        _open_element(stack, "tr")

    element = Element(tag)
    if attributes:
        for name, *values in reversed(_ATTRIBUTE.findall(attributes)):
            element.attributes[name.lower()] = _decode_entities("".join(values))
    if len(stack) > MAX_DEPTH:
        stack.pop()
    stack[-1].children.append(element)
    stack.append(element)
    is_self_closing = attributes.endswith("/") and any(
        node.tag in ("math", "svg") for node in stack
    )
    if tag in VOID_TAGS or is_self_closing:
        stack.pop()
    return element


def _end(stack: list[Element], tag: str) -> None:
    if tag == "br":
        _open_element(stack, tag)
    elif tag == "table" or tag in TABLE_PART_TAGS:
        _close_element(stack, (tag,), _TABLE_SCOPE)
    elif tag == "template":
        _close_element(stack, (tag,), frozenset())
    elif tag in BLOCK_TAGS or tag in _SELF_CONTAINED_TAGS:
        if (
            not _close_element(
                stack, HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE
            )
            and tag == "p"
        ):
            stack[-1].children.append(Element("p"))
    else:
        _close_element(stack, (tag,), _INLINE_SCOPE)


def _close_element(
    stack: list[Element], tags: Container[str], scope: Container[str]
) -> bool:
    """Close the innermost in-scope element in `tags` and its descendants. Return True if found."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return True
        if stack[depth].tag in scope:
            break
    return False
