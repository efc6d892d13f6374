"""An independent DOM model of the splice fold, used to check the string-based fold."""

from __future__ import annotations

from xml.dom import minidom


def _dom(text: str):
    return minidom.parseString("<r>" + text + "</r>")


def _slot(value: str) -> int | None:
    v = value.strip(" \t\r\n")
    body = v[1:] if v[:1] in "+-" else v
    return int(v) if body.isdigit() and body.isascii() else None


def model_splice(doc: str, fragments) -> str:
    """Insert each fragment's nodes after the first artblock whose num equals its slot."""
    return model_splice_with_misses(doc, fragments)[0]


def model_anchor_slots(doc: str) -> list[str]:
    """``num`` values of every artblock element, in document order."""
    root = _dom(doc).documentElement
    return [el.getAttribute("num") for el in root.getElementsByTagName("artblock") if el.hasAttribute("num")]


def model_splice_with_misses(doc: str, fragments) -> tuple[str, list[int]]:
    """The spliced document and the positions of fragments that found no anchor."""
    root, misses = _spliced_tree(doc, fragments)
    return "".join(n.toxml() for n in root.childNodes), misses


def model_text_sources(doc: str, fragments) -> list[tuple[str, int | None]]:
    """Text of the spliced document, neighbouring characters of one fragment joined."""
    out = []

    def walk(node, source):
        for n in node.childNodes:
            inner = getattr(n, "source", source)
            if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE) and n.data:
                if out and out[-1][1] == inner:
                    out[-1] = (out[-1][0] + n.data, inner)
                else:
                    out.append((n.data, inner))
            elif n.nodeType == n.ELEMENT_NODE:
                walk(n, inner)

    walk(_spliced_tree(doc, fragments)[0], None)
    return out


def _spliced_tree(doc: str, fragments):
    tree = _dom(doc)
    root = tree.documentElement
    misses = []
    for pos, (num, text) in enumerate(fragments):
        if num is None:
            misses.append(pos)
            continue
        target = None
        for el in root.getElementsByTagName("artblock"):
            if el.hasAttribute("num") and _slot(el.getAttribute("num")) == num:
                target = el
                break
        if target is None:
            misses.append(pos)
            continue
        nodes = [tree.importNode(n, True) for n in _dom(text).documentElement.childNodes]
        after = target.nextSibling
        for n in nodes:
            n.source = pos
            target.parentNode.insertBefore(n, after)
    return root, misses


def canonical(text: str):
    """Parsed form for comparison: whitespace-only text, attribute order and quoting ignored."""

    def walk(node):
        out = []
        buf = ""
        for n in node.childNodes:
            if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE):
                buf += n.data
                continue
            if buf.strip():
                out.append(("#text", buf))
            buf = ""
            if n.nodeType == n.ELEMENT_NODE:
                attrs = tuple(sorted((k, v) for k, v in n.attributes.items()))
                out.append((n.tagName, attrs, walk(n)))
        if buf.strip():
            out.append(("#text", buf))
        return tuple(out)

    return walk(_dom(text).documentElement)
