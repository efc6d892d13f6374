"""XML helpers for document assembly.

Spark has no XML update function and its ``xpath`` functions raise on malformed
input, so small vectorised helpers run inside the tasks:

* ``well_formed`` -- is ``'<r>' + text + '</r>'`` a well-formed XML 1.0 document?
  (expat, a conforming non-validating parser: predefined entities only).
* ``anchor_slots`` -- the parsed ``num`` of every ``artblock`` element (expat).
* ``splice_fragments`` -- the ordered fold that inserts each fragment after the first
  ``artblock`` anchor whose ``num`` equals the fragment's slot.
* ``text_sources`` -- the text of the spliced document, each stretch with the part it came from.
* ``character_data`` -- the text of a document, with tags as control characters (expat).

Everything around them -- link resolution, fragment building, ordering, grouping per
article -- is ordinary DataFrame work.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Container, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# The helpers below run in Python workers. Pickling this module by value ships their
# code with each task, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_ELEMENT = "artblock"
ANCHOR_ATTRIBUTE = "num"
# Stands for a tag in the text of an article; XML allows no such character in text.
TAG = "\x01"

# Markup of a well-formed document. Text never contains '<', so every '<' starts one of
# these; quoted attribute values may hold '>' and are matched whole.
_MARKUP = re.compile(
    r"""
      <!--.*?-->
    | <!\[CDATA\[.*?\]\]>
    | <\?.*?\?>
    | </(?P<end>[^\s>]+)\s*>
    | <(?P<start>[^\s/>!?]+)(?P<attrs>(?:\s+[^\s=/>]+\s*=\s*(?:"[^"]*"|'[^']*'))*)\s*(?P<empty>/?)>
    """,
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)\s*=\s*(?:"([^"]*)"|'([^']*)')""")
_REFERENCE = re.compile(r"&(#x[0-9A-Fa-f]+|#[0-9]+|lt|gt|amp|apos|quot);")
_PREDEFINED = {"lt": "<", "gt": ">", "amp": "&", "apos": "'", "quot": '"'}
# Sign and digits without leading zeros. Slots have at most 18 digits; longer numbers match none.
_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,18})")


def _resolve(value: str) -> str:
    def one(m: re.Match) -> str:
        ref = m.group(1)
        if ref.startswith("#"):
            # A reference may be padded with any number of zeros.
            code = int(ref[2:].lstrip("0") or "0", 16) if ref.startswith("#x") else int(ref[1:].lstrip("0") or "0")
            return chr(code) if code <= sys.maxunicode else "\ufffd"
        return _PREDEFINED[ref]

    return _REFERENCE.sub(one, value)


def attribute_value(attrs: str, name: str) -> str | None:
    """Parsed value of attribute ``name`` in a start tag's attribute text."""
    for key, dq, sq in _ATTRIBUTE.findall(attrs):
        if key == name:
            raw = dq if dq or not sq else sq
            # Attribute-value normalisation: literal tab, CR and LF read as spaces.
            return _resolve(re.sub(r"[\t\r\n]", " ", raw))
    return None


# Parsed slot numbers by attribute text. Anchor attribute texts repeat across a document
# and its fragments, so each worker parses each distinct text once (bounded in size).
_SLOTS: dict[str, int | None] = {}
_SLOTS_MAX = 65536


def slot_number(attrs: str) -> int | None:
    """The anchor's ``num`` read as an integer, or None when it is absent or not one."""
    if attrs in _SLOTS:
        return _SLOTS[attrs]
    value = attribute_value(attrs, ANCHOR_ATTRIBUTE)
    if value is not None:
        number = _INTEGER.fullmatch(value.strip(" \t\r\n"))
        value = int(number[1] + number[2]) if number else None
    if len(_SLOTS) >= _SLOTS_MAX:
        _SLOTS.clear()
    _SLOTS[attrs] = value
    return value


class Anchor(NamedTuple):
    """The first element of a text that has a slot number, with its offsets."""

    slot: int
    start: int
    end: int


def first_anchors(text: str, slots: Container[int]) -> list[Anchor]:
    """The first anchor of every number in ``slots``, in document order, from one scan."""
    if f"<{ANCHOR_ELEMENT}" not in text:
        return []
    found: dict[int, Anchor] = {}
    open_elements: list[Anchor | None] = []
    for m in _MARKUP.finditer(text):
        if m["start"] is not None:
            slot = slot_number(m["attrs"]) if m["start"] == ANCHOR_ELEMENT else None
            anchor = None
            if slot is not None and slot in slots and slot not in found:
                anchor = found[slot] = Anchor(slot, m.start(), m.end())
            if not m["empty"]:
                open_elements.append(anchor)
        elif m["end"] is not None:
            anchor = open_elements.pop() if open_elements else None
            if anchor is not None:
                found[anchor.slot] = anchor._replace(end=m.end())
    return list(found.values())


class Piece:
    """A stretch of a composed document that is never split again.

    ``place`` grows along the document, so two pieces are compared without walking it.
    """

    __slots__ = ("text", "source", "place", "next")

    def __init__(self, text: str, source: int | None):
        self.text, self.source, self.place, self.next = text, source, 0, None


# Distance between the places of neighbouring pieces: room for hundreds of halvings.
_ROOM = 1 << 512


class Composition:
    """A document that grows by insertions after anchors.

    Every text is scanned once, when it comes in, and cut where insertions may follow: at the
    ends of its first anchors. An insertion then links new pieces in, and for every slot the
    anchor that stands first is known, so it costs no search of the document.
    """

    def __init__(self, text: str, slots: Container[int]):
        self.slots = slots
        self.first: dict[int, tuple[Piece, Piece]] = {}  # where the slot's first anchor begins and ends
        self.head = Piece("", None)
        self._link(self.head, text, None)

    def _link(self, before: Piece, text: str, source: int | None) -> None:
        anchors = first_anchors(text, self.slots)
        cuts = sorted({a.end for a in anchors})
        pieces = [Piece(text[a:b], source) for a, b in pairwise([0, *cuts, len(text)])]
        after = before.next
        room = (after.place - before.place if after else _ROOM * (len(pieces) + 1)) // (len(pieces) + 1)
        if not room:
            self._make_room()
            room = _ROOM // (len(pieces) + 1)
        for piece in pieces:
            piece.place = before.place + room
            before.next = before = piece
        before.next = after
        for a in anchors:
            begins, ends = pieces[bisect_right(cuts, a.start)], pieces[bisect_left(cuts, a.end)]
            known = self.first.get(a.slot)
            if known is None or begins.place < known[0].place:
                self.first[a.slot] = begins, ends

    def _make_room(self) -> None:
        piece, place = self.head, 0
        while piece:
            piece.place = place
            piece, place = piece.next, place + _ROOM

    def insert(self, slot: int | None, text: str, source: int) -> bool:
        """Put ``text`` right after the first anchor with this number; False if there is none."""
        anchor = self.first.get(slot)
        if anchor is None:
            return False
        self._link(anchor[1], text, source)
        return True

    def pieces(self) -> Iterator[Piece]:
        piece = self.head.next
        while piece:
            yield piece
            piece = piece.next


def compose(doc: str, fragments: Sequence[tuple[int | None, str | None]]) -> tuple[Composition, list[int]]:
    """Apply ``(num, text)`` fragments in order; return the document and unplaced indexes."""
    document = Composition(doc, {num for num, _ in fragments if num is not None})
    unplaced = [i for i, (num, text) in enumerate(fragments) if not document.insert(num, text or "", i)]
    return document, unplaced


def splice(doc: str, fragments: Sequence[tuple[int | None, str | None]]) -> tuple[str, list[int]]:
    """The text of the document after all fragments, and the indexes of unplaced ones."""
    document, unplaced = compose(doc, fragments)
    return "".join(piece.text for piece in document.pieces()), unplaced


def text_by_source(document: Composition) -> list[tuple[str, int | None]]:
    """The character data of a composed document, each stretch with the fragment it came from.

    The whole document is parsed, so entities, CDATA and line ends read as they do for any
    XML reader. Data that runs on across an insertion is divided where the insertion starts
    or ends; only verbatim data can, since every fragment is well-formed by itself.
    """
    pieces = list(document.pieces())
    data = [piece.text.encode("utf-8") for piece in pieces]
    ends = list(accumulate(map(len, data), initial=len("<r>")))[1:]
    found: list[tuple[str, int | None]] = []

    def on_text(text: str) -> None:
        at, rest = parser.CurrentByteIndex, text.encode("utf-8")
        while rest:
            piece = bisect_right(ends, at)
            size = ends[piece] - at
            found.append((rest[:size].decode("utf-8"), pieces[piece].source))
            at, rest = at + size, rest[size:]

    parser = expat.ParserCreate("utf-8")
    parser.CharacterDataHandler = on_text
    parser.Parse(b"".join([b"<r>", *data, b"</r>"]), True)
    return found


def text_between_tags(content: str) -> str:
    """The character data of well-formed content, with ``TAG`` wherever a tag stands."""
    found: list[str] = []
    parser = expat.ParserCreate()
    parser.CharacterDataHandler = found.append
    parser.StartElementHandler = lambda name, attrs: found.append(TAG)
    parser.EndElementHandler = lambda name: found.append(TAG)
    parser.Parse("<r>" + content + "</r>", True)
    return "".join(found)


def is_well_formed_text(text: str | None) -> bool | None:
    """Whether ``'<r>' + text + '</r>'`` parses as XML 1.0 with predefined entities only."""
    if text is None:
        return None
    parser = expat.ParserCreate()
    try:
        parser.Parse("<r>" + text + "</r>", True)
    except (expat.ExpatError, UnicodeError, ValueError):
        return False
    return True


def anchor_slots_of(text: str | None) -> list[str] | None:
    """Parsed ``num`` values of every ``artblock`` element, in document order."""
    if text is None:
        return None
    found: list[str] = []

    def on_start(name, attrs):
        if name == ANCHOR_ELEMENT and ANCHOR_ATTRIBUTE in attrs:
            found.append(attrs[ANCHOR_ATTRIBUTE])

    parser = expat.ParserCreate()
    parser.StartElementHandler = on_start
    try:
        parser.Parse("<r>" + text + "</r>", True)
    except (expat.ExpatError, UnicodeError, ValueError):
        return None
    return found


@F.pandas_udf(T.StringType())
def _text_between_tags_udf(contents: pd.Series) -> pd.Series:
    return contents.map(text_between_tags, na_action="ignore")


@F.arrow_udf(T.BooleanType())
def _well_formed_udf(texts: pa.Array) -> pa.Array:
    return pa.array((is_well_formed_text(text.as_py()) for text in texts), pa.bool_())


@F.pandas_udf(T.ArrayType(T.StringType()))
def _anchor_slots_udf(texts: pd.Series) -> pd.Series:
    return texts.map(anchor_slots_of, na_action="ignore")


SPLICE_RESULT = T.StructType(
    [
        T.StructField("content", T.StringType()),
        T.StructField("unplaced", T.ArrayType(T.IntegerType())),
    ]
)


# Characters of finished documents that a worker holds before it hands them over.
_HANDOVER = 4_000_000


def _in_turn(rows: Iterator[tuple], size: Callable[[tuple], int], kind: pa.DataType) -> Iterator[pa.Array]:
    """Arrow arrays of ``rows``, cut so that a worker never holds many long documents at once."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= _HANDOVER:
            yield pa.array(held, kind)
            held, total = [], 0
    yield pa.array(held, kind)


_SPLICED = pa.struct([("content", pa.string()), ("unplaced", pa.list_(pa.int32()))])


@F.arrow_udf(SPLICE_RESULT)
def _splice_udf(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def one(doc: str | None, nums: list | None, texts: list | None) -> dict:
        content, unplaced = (None, None) if doc is None else splice(doc, list(zip(nums or [], texts or [], strict=True)))
        return {"content": content, "unplaced": unplaced}

    for columns in batches:
        rows = (one(*(value.as_py() for value in row)) for row in zip(*columns, strict=True))
        yield from _in_turn(rows, lambda row: len(row["content"] or ""), _SPLICED)


TEXT_SOURCES = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("text", T.StringType()),
            T.StructField("part_module", T.IntegerType()),
            T.StructField("part_id", T.LongType()),
        ]
    )
)


_SOURCES = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string()), ("part_module", pa.int32()), ("part_id", pa.int64())]))


@F.arrow_udf(TEXT_SOURCES)
def _text_sources_udf(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def one(doc, nums, texts, part_modules, part_ids) -> list[dict] | None:
        if doc is None:
            return None
        document, _ = compose(doc, list(zip(nums or [], texts or [], strict=True)))

        def part(stretch: tuple[str, int | None]) -> tuple[int | None, int | None]:
            source = stretch[1]
            return (None, None) if source is None else (part_modules[source], part_ids[source])

        start, out = 0, []
        for (module, part_id), stretches in groupby(text_by_source(document), part):
            text = "".join(t for t, _ in stretches)
            out.append({"start": start, "text": text, "part_module": module, "part_id": part_id})
            start += len(text)
        return out

    for columns in batches:
        rows = (one(*(value.as_py() for value in row)) for row in zip(*columns, strict=True))
        yield from _in_turn(rows, lambda row: sum(len(stretch["text"]) for stretch in row or []), _SOURCES)


def well_formed(text: Column) -> Column:
    """Boolean column: the text is well-formed XML content (null for null)."""
    return _well_formed_udf(text)


def character_data(content: Column) -> Column:
    """The text of well-formed XML content, entities resolved and tags as control characters."""
    return _text_between_tags_udf(content)


def anchor_slots(text: Column) -> Column:
    """Array of the parsed ``num`` values of every ``artblock`` in well-formed text."""
    return _anchor_slots_udf(text)


def splice_fragments(doc: Column, fragments: Column) -> Column:
    """Fold an ordered ``array<struct<num, fragment>>`` into ``doc``.

    Returns ``struct<content, unplaced>``; ``unplaced`` lists the 0-based positions of
    fragments that found no anchor when their turn came.
    """
    nums = F.transform(fragments, lambda f: f["num"])
    texts = F.transform(fragments, lambda f: f["fragment"])
    return _splice_udf(doc, nums, texts)


def text_sources(doc: Column, fragments: Column) -> Column:
    """The text of ``doc`` after the fold, as stretches that share a source, in order.

    ``fragments`` is an ordered ``array<struct<num, module_to, id_to, fragment>>``. Returns
    ``array<struct<start, text, part_module, part_id>>``; the part is null for the
    document's own text and ``start`` counts the characters before the stretch.
    """
    return _text_sources_udf(doc, *[fragments[name] for name in ("num", "fragment", "module_to", "id_to")])
