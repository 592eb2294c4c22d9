"""Finds passages of benchmark items inside documents.

The search is the multi-pattern method of Wu and Manber on bytes: a table of
shifts by block lets most positions be skipped, blocks with shift zero lead
to the few patterns that end there, and a direct comparison confirms each
occurrence. Many places of a batch advance at once, as arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.text_batches import text_chunks

WINDOW = 10
#: Characters of item text searched for in one pass; larger item sets take several passes.
PASS_CHARS = 16_000_000
RESULT = "n_words bigint, hits array<struct<first: bigint, last: bigint>>, item_ids array<string>"

_SPACE, _MARK = 32, 10
#: Bytes of a block. Long blocks are rare in ordinary text, so most shifts are wide.
_BLOCK = 16
_BITS = 20
_STRIDE = 2048
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII character, and turns the rest into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else _SPACE
              for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words that documents and items are compared by."""
    return text.translate(_FOLD).split()


class ShiftTable:
    """Patterns of similar length with their shift and bucket tables.

    Texts are arrays of the 8 bytes that begin at each position, see ``eights``.
    """

    def __init__(self, patterns: list[bytes]):
        self.least = least = min(map(len, patterns))
        self.block = min(_BLOCK, -(-least // 2))
        self.shift = np.full(1 << _BITS, least - self.block + 1, np.int32)
        heads = eights(b"".join(p[:least] for p in patterns))
        first = np.arange(len(patterns)) * least
        for begin in range(least - self.block + 1):
            np.minimum.at(self.shift, self._key(heads, first + begin), least - self.block - begin)
        self.buckets = defaultdict(list)
        for p in patterns:
            self.buckets[p[:least]].append(p)
        self.ends = np.unique(self._ends(heads, first))

    def _part(self, data: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
        """A number for the ``size`` bytes (16 at most) from each position."""
        if size > 8:
            return data[begin] * _ODD ^ data[begin + size - 8]
        return data[begin] & np.uint64((1 << 8 * size) - 1)

    def _key(self, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The table entry of the block that begins at each position."""
        return (self._part(data, begin, self.block) * _ODD >> np.uint64(64 - _BITS)).astype(np.int64)

    def _ends(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """A number for both ends of the bytes that every pattern has, to drop most false candidates."""
        size = min(self.least, 16)
        return self._part(data, start, size) * _ODD + self._part(data, start + self.least - size, size)

    def find(self, text: bytes, data: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Every (start, pattern) in ``text``, of which ``data`` holds the eights."""
        last = len(text) - self.least
        if last < 0:
            return
        start = np.arange(0, last + 1, _STRIDE)
        stop = np.minimum(start + _STRIDE, last + 1)
        while len(start):
            shift = self.shift[self._key(data, start + self.least - self.block)]
            at = start[shift == 0]
            if len(at):
                ends = self._ends(data, at)
                known = self.ends[np.minimum(np.searchsorted(self.ends, ends), len(self.ends) - 1)] == ends
                for s in at[known].tolist():
                    for p in self.buckets.get(text[s:s + self.least], ()):
                        if text.startswith(p, s):
                            yield s, p
            start = start + np.maximum(shift, 1)
            going = start < stop
            start, stop = start[going], stop[going]


def eights(text: bytes) -> np.ndarray:
    """For each position, the 8 bytes from there as one number (zeros after the end)."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))


class PassageIndex:
    """The windows of some items, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        owners = defaultdict(set)
        for item_id, text in items:
            words = words_of((text or "").encode())
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" " + b" ".join(words[k:k + window]) + b" "].add(item_id)
        self.owners = {p: (p.count(b" ") - 1, sorted(i for i in ids if i is not None)) for p, ids in owners.items()}
        by_length = defaultdict(list)  # one short pattern would shorten every shift
        for p in owners:
            by_length[len(p).bit_length()].append(p)
        self.tables = [ShiftTable(p) for p in by_length.values()]

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, merged ranges of hit words (ends included) and the items found."""
        joined = b"\n " + b" \n ".join(t.translate(_FOLD) for t in texts) + b" \n"
        raw = np.frombuffer(joined, np.uint8)
        space = raw == _SPACE
        data = raw[np.append(True, ~(space[1:] & space[:-1]))]
        spaces, marks = np.flatnonzero(data == _SPACE), np.flatnonzero(data == _MARK)
        first = np.searchsorted(spaces, marks)  # index of each text's first space, which stands before its first word
        found = [(int(n), [], set()) for n in np.diff(first) - 1]
        flat = data.tobytes()
        packed = eights(flat)
        hits = sorted((s, *self.owners[p]) for table in self.tables for s, p in table.find(flat, packed))
        if hits:
            at = np.array([h[0] for h in hits])
            for doc, word, (_, n, ids) in zip((np.searchsorted(marks, at) - 1).tolist(),
                                              np.searchsorted(spaces, at).tolist(), hits, strict=True):
                begin = word - int(first[doc])
                add_range(found[doc][1], begin, begin + n - 1)
                found[doc][2].update(ids)
        return found


def add_range(ranges: list[tuple[int, int]], begin: int, end: int) -> None:
    """Add a range that begins no earlier than the last one, joining those that touch."""
    if ranges and begin <= ranges[-1][1] + 1:
        ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
    else:
        ranges.append((begin, end))


def passages(text: Column, items: list[tuple[str | None, str]], window: int = WINDOW) -> Column:
    """A struct column (see ``RESULT``) of what one pass finds in ``text``."""
    index: list[PassageIndex] = []

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not index:
            index.append(PassageIndex(items, window))
        for batch in batches:
            rows = [{"n_words": n, "hits": [{"first": a, "last": b} for a, b in ranges], "item_ids": sorted(ids)}
                    for texts in text_chunks(batch) for n, ranges, ids in index[0].scan(texts)]
            yield pa.array(rows, _RESULT_TYPE)

    return scan(text)


_RESULT_TYPE = pa.struct([("n_words", pa.int64()),
                          ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("item_ids", pa.list_(pa.string()))])


def item_passes(items: DataFrame, item_id: str, text: str, pass_chars: int = PASS_CHARS) -> Iterator[list]:
    """The items in lists of bounded text size, so that a pass broadcasts no more than that."""
    run, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        if run and size + len(row[1]) > pass_chars:
            yield run
            run, size = [], 0
        run.append((row[0], row[1]))
        size += len(row[1])
    yield run


def find_passages(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, pass_chars: int = PASS_CHARS) -> Column:
    """What of ``items`` occurs in a document's ``text``: a struct column of words, hit ranges and item ids.

    An item's windows are its runs of ``window`` words; a shorter item is one
    window. ``hits`` are the disjoint ranges of word numbers (from 0, ends
    included) that lie inside any occurrence. Null and empty texts have no
    words and no hits; items without words are never found; an item without
    an id still hits words but isn't listed; repeated items count once.
    Documents stay where they are: no pass shuffles them.
    """
    found = [passages(text, part, window) for part in item_passes(items, item_id, item_text, pass_chars)]
    if len(found) == 1:
        return found[0]
    hits = F.array_sort(F.flatten(F.array(*(f["hits"] for f in found))))
    merged = F.aggregate(
        hits, F.lit([]).cast("array<struct<first: bigint, last: bigint>>"),
        lambda done, h: F.when(
            (F.size(done) > 0) & (h["first"] <= F.element_at(done, -1)["last"] + 1),
            F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.element_at(done, -1)["first"].alias("first"),
                F.greatest(F.element_at(done, -1)["last"], h["last"]).alias("last")))),
        ).otherwise(F.concat(done, F.array(h))))
    return F.struct(found[0]["n_words"].alias("n_words"), merged.alias("hits"),
                    F.array_sort(F.array_distinct(F.flatten(F.array(*(f["item_ids"] for f in found))))).alias("item_ids"))


def hit_words(found: Column) -> Column:
    """How many words the hit ranges cover."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"] + 1)
