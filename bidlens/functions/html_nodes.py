"""Parse HTML into nodes. This is the only Python step for a page; `markup` queries the nodes.

Markup is parsed as written: no implicit elements are added, void elements are empty, and an
unclosed element ends with its parent or the input. Comments are dropped; scripts and styles are
empty. The module is pickled by value for executors and must not import from this package.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import entities, unescape

import pyarrow as pa

# Attributes whose values are retained, in addition to being usable in selectors.
ATTRIBUTES = ("id", "href", "src", "data-content")

# Parallel arrays with one entry per node in document order; node 0 is the document root. `last` is
# a node's last descendant. `marked` indexes elements with a class, an id or a retained attribute.
NODES_TYPE = pa.struct(
    {
        "selectors": pa.list_(pa.string()),
        "attributes": pa.list_(pa.list_(pa.string())),
        "text": pa.list_(pa.string()),
        "parent": pa.list_(pa.int32()),
        "last": pa.list_(pa.int32()),
        "marked": pa.list_(pa.int32()),
    }
)

# Approximate chunk size for parsing, since nodes use many times the memory of the source HTML.
CHUNK_CHARACTERS = 1 << 18

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NO_CONTENT_TAGS = _VOID_TAGS | {"script", "style"}
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+(?:>|\Z)"""
_MARKUP = re.compile(
    r"(<(?:!--.*?(?:-->|\Z)"
    rf"|script(?=[\s/>]){_TAG_REST}.*?(?:</script(?=[\s/>])[^>]*+>?|\Z)"
    rf"|style(?=[\s/>]){_TAG_REST}.*?(?:</style(?=[\s/>])[^>]*+>?|\Z)"
    rf"|/?[a-z]{_TAG_REST}|[!?/][^>]*+>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*)({_TAG_REST})", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)")
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    # Truncate to eight digits, already beyond the Unicode range; `unescape` raises on thousands.
    return unescape(_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _decode_attribute_entity(entity: re.Match) -> str:
    is_known = entity[1].startswith("#") or entity[1] in entities.html5
    return _decode_entities(entity[0]) if is_known else entity[0]


def _parse_tag(markup: str) -> tuple[str, str | None, list | None, bool]:
    """Return (name, selectors, attributes, has_content). Only start tags have selectors."""
    tag_match = _TAG.match(markup)
    name = tag_match[2].lower() if tag_match and tag_match[0].endswith(">") else ""
    if not name or tag_match[1]:
        return name, None, None, False
    attr_text = tag_match[3][:-1]
    attrs = {
        key.lower(): _ENTITY.sub(_decode_attribute_entity, "".join(value))
        for key, *value in _ATTRIBUTE.findall(attr_text)
    }
    qualifiers = [f".{token}" for token in attrs.get("class", "").split()]
    qualifiers += [f"[{key}]" for key in ATTRIBUTES if key in attrs]
    if " " not in attrs.get("id", " "):
        qualifiers.append(f"#{attrs['id']}")
    selectors = " ".join(
        ["", name, *qualifiers, *(name + suffix for suffix in qualifiers), ""]
    )
    attr_values = (
        [attrs.get(key) for key in ATTRIBUTES] if attrs.keys() & ATTRIBUTES else None
    )
    is_self_closing = _ATTRIBUTE.sub(" ", attr_text).endswith("/")
    return (
        name,
        selectors,
        attr_values,
        name not in _NO_CONTENT_TAGS and not is_self_closing,
    )


def parse_nodes(html: str, tag_cache: dict) -> tuple:
    """Parse a page into `NODES_TYPE` arrays. Tags are cached because most repeat across pages."""
    nodes = [(None, None, None, 0)]
    last_descendant, indexed_nodes = {}, []
    open_elements = []
    open_tag_counts = Counter()
    parent = 0
    tokens = _MARKUP.split(html)
    for text, markup in zip(tokens[::2], [*tokens[1::2], ""]):
        if text:
            nodes.append(
                (
                    None,
                    None,
                    (_decode_entities(text) if "&" in text else text).strip(),
                    parent,
                )
            )
        tag = tag_cache.get(markup) or tag_cache.setdefault(markup, _parse_tag(markup))
        name, selectors, attributes, has_content = tag
        if selectors:
            if len(selectors) > len(name) + 2:
                indexed_nodes.append(len(nodes))
            nodes.append((selectors, attributes, None, parent))
            if has_content:
                open_elements.append((name, parent))
                open_tag_counts[name] += 1
                parent = len(nodes) - 1
        elif open_tag_counts[name]:
            closed_tag = None
            while closed_tag != name:
                last_descendant[parent] = len(nodes) - 1
                closed_tag, parent = open_elements.pop()
                open_tag_counts[closed_tag] -= 1
    for unclosed_node in (parent, *(ancestor for _, ancestor in open_elements)):
        last_descendant[unclosed_node] = len(nodes) - 1
    indices = range(len(nodes))
    return (
        *zip(*nodes),
        list(map(last_descendant.get, indices, indices)),
        indexed_nodes,
    )


def split_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse pages and yield their nodes in chunks. A null page becomes an empty document."""
    for pages in batches:
        for chunk in _chunk_pages(pages):
            tag_cache = {}
            yield pa.array([parse_nodes(html, tag_cache) for html in chunk], NODES_TYPE)


def _chunk_pages(pages: pa.Array) -> Iterator[list[str]]:
    chunk, char_count = [], 0
    for page in pages:
        if char_count >= CHUNK_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
        chunk.append(page.as_py() or "")
        char_count += len(chunk[-1])
    yield chunk
