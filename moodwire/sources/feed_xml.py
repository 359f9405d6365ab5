"""Parse a single RSS or Atom document.

This is the only parser that runs in Python. Spark's ``from_xml`` does not expose the root element
name and ignores trailing content, so it accepts error pages and corrupt bodies as valid feeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

# Path from the root element to the entries for each format: RSS 2.0, RSS 1.0 and Atom.
ENTRY_PATHS = {"rss": ("channel", "item"), "RDF": ("item",), "feed": ("entry",)}
# Parsed feeds use several times the memory of the raw XML, so parse in chunks of about this size.
CHUNK_BYTES = 256 * 1024


def parse_in_portions(bodies: Iterable[bytes | None]) -> Iterator[list[dict]]:
    """Apply :func:`parse_feed` to each body and yield the results in order, in bounded chunks."""
    feeds, n_bytes = [], 0
    for body in bodies:
        feeds.append(parse_feed(body))
        n_bytes += len(body or b"")
        if n_bytes >= CHUNK_BYTES:
            yield feeds
            feeds, n_bytes = [], 0
    if feeds:
        yield feeds


def parse_feed(body: bytes | str | None) -> dict:
    """Return a feed's ``entries``, or no entries and a rejection ``reason`` for an invalid body."""
    if not body:
        return {"reason": "empty", "entries": []}
    try:
        root = _parse_xml(body)
    except expat.ExpatError:
        return {"reason": "malformed", "entries": []}
    root_name = _get_local_name(root)
    if root_name not in ENTRY_PATHS:
        return {"reason": "not_a_feed", "entries": []}
    elements = [root]
    for name in ENTRY_PATHS[root_name]:
        elements = _children(elements, name)
    return {
        "reason": None,
        "entries": [_parse_entry(element, root_name == "feed") for element in elements],
    }


def _parse_xml(body: bytes | str) -> Element:
    # Ingested bodies are always UTF-8, regardless of their declared encoding. Namespace processing
    # is disabled so that an undeclared prefix does not invalidate the feed.
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(body, True)
    return builder.close()


def _parse_entry(element: Element, is_atom: bool) -> dict:
    return {
        "title": _get_child_content(element, "title"),
        "link": (
            _get_alternate_link(element)
            if is_atom
            else _get_child_content(element, "link")
        ),
        "description": _get_child_content(
            element, "summary" if is_atom else "description"
        ),
    }


def _get_alternate_link(entry: Element) -> str | None:
    links = _children([entry], "link")
    return next(
        (e.get("href") for e in links if e.get("rel", "alternate") == "alternate"), None
    )


def _get_child_content(entry: Element, name: str) -> str | None:
    """Return a child's content, preferring an unprefixed tag (``title`` over ``media:title``)."""
    candidates = entry.findall(name) or _children([entry], name)
    return _get_element_content(candidates[0]) if candidates else None


def _get_element_content(element: Element) -> str:
    """Return the decoded text of an element, preserving the tags of nested elements."""
    parts = [element.text or ""]
    stack = list(reversed(element))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
            continue
        attributes = "".join(f' {name}="{value}"' for name, value in node.items())
        parts.append(f"<{node.tag}{attributes}>{node.text or ''}")
        stack += [f"</{node.tag}>{node.tail or ''}", *reversed(node)]
    return "".join(parts)


def _children(parents: Iterable[Element], name: str) -> list[Element]:
    return [
        child
        for parent in parents
        for child in parent
        if _get_local_name(child) == name
    ]


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition(":")[2]
