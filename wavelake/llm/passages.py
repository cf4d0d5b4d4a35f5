"""Near-duplicate passages, found by the word runs that they must share.

A passage is a run of words, seen as its overlapping five-word shingles. Two
passages that are similar enough share a long run of words unchanged. The
smallest hash of that run, an anchor, is the centre of a compact window (a
subtree of the Cartesian tree of the hashes) in both texts, so anchors that stand
in one text only are dropped. Around each other anchor the surrounding shingles
are compared with those of every text that has it. Shingles that no other text
has there cannot match and are blanked first: texts that share a passage amid
different words become equal, and only distinct surroundings are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.components import components
from wavelake.llm.repeats import packed_array, unpacked_array
from wavelake.llm.rows import FILE, ROW, addressed, bounded_batches, stored
from wavelake.llm.words import LOWER, Hasher, runs, text_bytes
from wavelake.sources.tables import read_table

SHINGLE_WORDS, PASSAGE_WORDS, SIMILARITY = 5, 50, 0.8
SLICE_BYTES = 2 << 20
"""Text hashed at once."""
SHARD_BYTES, SHARD_ROWS = 8 << 20, 20_000
"""Text whose anchors, and surroundings that, a task compares at once, on average."""
BLOCK, TOGETHER = 1024, 256
"""Surroundings in a block, and those of small anchors that are compared at once."""
UNION_BYTES, CROWD, PAIRS = 64 << 20, 256, 4 << 20
"""Marks of linked documents held at once, the rows that make an anchor crowded, and pairs of rows looked up at once."""
_BLANK = 2
"""Stands for a shingle that no other text has; codes of shingles are odd, and zero is outside the text."""
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0xD6E8FEB86659FD93)
_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def shingles(texts: pa.Array, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the shingle that starts at each word, zero where none does, and the bounds of the texts.

    The last words of a text start no shingle, so zeros part the texts.
    """
    bounds = text_bytes(texts)[1]
    codes, edges, first = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
        code, edge = _shingles(texts.slice(first, last - first), hasher)
        codes.append(code)
        edges.append(edge[1:] + edges[-1][-1])
        first = last
    return np.concatenate(codes), np.concatenate(edges)


def _shingles(texts: pa.Array, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    start, end, text = runs(~_SPACE[data], bounds)
    words = hasher.ranges(LOWER[data], start, end)
    edge = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    code = np.zeros(len(words), np.uint64)
    for ahead in range(SHINGLE_WORDS):
        code *= np.uint64(0x9E3779B97F4A7C15)
        code[:max(len(words) - ahead, 0)] += words[ahead:]
    left = edge[1:][text] - np.arange(len(words))
    code = (code ^ (code >> np.uint64(32))) | np.uint64(1)
    code[left < SHINGLE_WORDS] = 0
    return code, edge


def _sliding(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The least or greatest of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = of(values[:-done], values[done:])
        done *= 2
    return of(values[:done - width], values[width - done:]) if done < width else values


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, smallest and last position of each subtree of the Cartesian tree with ``least`` positions or more.

    Zeros bound the trees. Only a position that is the smallest of some run of
    that length has such a subtree, and so have all that bound it.
    """
    if len(values) < least:
        return (np.empty(0, np.int64),) * 3
    low = np.concatenate([[0] * (least - 1), _sliding(values, least, np.minimum), [0] * (least - 1)]).astype(values.dtype)
    chosen = np.flatnonzero((values == _sliding(low, least, np.maximum)) | (values == 0))
    first, last = np.empty(len(chosen), np.int64), np.empty(len(chosen), np.int64)
    places, heights = chosen.tolist(), values[chosen].tolist()
    stack: list[int] = []
    for number, height in enumerate(heights):
        while stack and heights[stack[-1]] > height:
            last[stack.pop()] = places[number] - 1
        first[number] = places[stack[-1]] + 1 if stack else 0
        stack.append(number)
    last[stack] = len(values) - 1
    keep = (values[chosen] > 0) & (last - first + 1 >= least)
    return first[keep], chosen[keep], last[keep]


class Passages:
    """Sizes that follow from the words and the similarity of passages, in shingles unless named otherwise.

    Two runs of n shingles have a Jaccard similarity s if they share 2s/(1+s) of n.
    One change parts what they share, so half of it is one unchanged run.
    """

    def __init__(self, words: int, similarity: float, block: int = BLOCK) -> None:
        self.block = block
        self.size = words - SHINGLE_WORDS + 1
        self.shared = int(np.ceil(2 * similarity / (1 + similarity) * self.size - 1e-9))
        run = (self.shared + 1) // 2 + SHINGLE_WORDS - 1
        self.anchor_words = max(run // 2, SHINGLE_WORDS)
        self.least = run - self.anchor_words + 1
        inside = self.anchor_words - SHINGLE_WORDS + 1
        self.before = self.size - inside
        self.width = self.before + self.size

    def anchors(self, code: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors of texts, given their shingles."""
        mixed = np.zeros(len(code), np.uint64)
        for ahead in sorted({*range(0, self.anchor_words - SHINGLE_WORDS, SHINGLE_WORDS), self.anchor_words - SHINGLE_WORDS}):
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed[:max(len(code) - ahead, 0)] += code[ahead:]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
        heights = (mixed >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        heights[np.repeat(edge[1:], np.diff(edge)) - np.arange(len(code)) < self.anchor_words] = 0
        centre = compact_windows(heights, self.least)[1]
        return centre, mixed[centre]

    def similar(self, own: np.ndarray) -> np.ndarray:
        """Marks each start of a passage with enough shared shingles, given marks of those (last axis)."""
        total = np.cumsum(own, axis=-1, dtype=np.int16)
        total = np.concatenate([np.zeros((*own.shape[:-1], 1), np.int16), total], axis=-1)
        return total[..., self.size:] - total[..., :-self.size] >= self.shared


def _binaries(parts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values of so many items each, end to end in one array."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * parts.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(parts))])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = max(batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1), 1)
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


ANCHOR = {"signature": np.int64, "file": np.int64, "row": np.int64}


def _anchor_rows(batch: pa.RecordBatch, hasher: Hasher, kind: Passages, shards: int) -> pa.RecordBatch:
    """The distinct anchors of each document, packed by shard; equal signatures share a shard."""
    code, edge = shingles(batch["text"], hasher)
    centre, signature = kind.anchors(code, edge)
    doc = np.searchsorted(edge, centre, side="right") - 1
    shard = ((signature >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
    order = np.lexsort([signature, doc, shard])
    shard, doc, signature = shard[order], doc[order], signature[order]
    new = np.append(True, (signature[1:] != signature[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
    shard, doc, signature = shard[new], doc[new], signature[new]
    columns = signature.view(np.int64), batch["file"].to_numpy()[doc], batch["row"].to_numpy()[doc]
    edges = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard)) if len(shard) else np.zeros(1, int)
    packed = [pa.array([packed_array(column[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(shard[edges[:-1]]), *packed], ["shard", *ANCHOR])


def _met(table: pa.Table) -> pa.Table:
    """The anchors that several documents have."""
    columns = [np.concatenate([unpacked_array(part, kind) for part in table[name].to_pylist()]) for name, kind in ANCHOR.items()]
    _, place, count = np.unique(columns[0], return_inverse=True, return_counts=True)
    return pa.table([pa.array(column[count[place] > 1]) for column in columns], [*ANCHOR])


def _needed(centre: np.ndarray, signature: np.ndarray, kind: Passages) -> np.ndarray:
    """Numbers of the anchors whose surroundings hold all passages.

    An anchor that overlaps its own next copy makes periodic text. A passage there
    holds the first or the last copy or is periodic throughout, so of the others
    only those with periodic surroundings, which are all equal, are needed.
    """
    order = np.lexsort([centre, signature])
    place, name = centre[order], signature[order]
    new = np.append(True, (name[1:] != name[:-1]) | (place[1:] - place[:-1] >= kind.anchor_words))[:len(order)]
    run = np.cumsum(new) - 1
    first = place[new][run]
    last = place[np.append(np.flatnonzero(new)[1:], len(order)) - 1][run] if len(order) else first
    inner = (place - kind.before >= first) & (place + kind.before <= last)
    return np.sort(order[(place == first) | (place == last) | inner])


def _surroundings(batch: pa.RecordBatch, hasher: Hasher, kind: Passages) -> pa.RecordBatch:
    """The shingles around the chosen anchors of each document, once for all places where they are equal."""
    code, edge = shingles(batch["text"], hasher)
    centre, signature = kind.anchors(code, edge)
    doc = np.searchsorted(edge, centre, side="right") - 1
    wanted = batch["signatures"]
    of = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()).astype(np.uint64)
    chosen = np.isin(signature + doc.astype(np.uint64) * _ODD, wanted.flatten().to_numpy().view(np.uint64) + of * _ODD)
    centre, signature, doc = centre[chosen], signature[chosen], doc[chosen]
    needed = _needed(centre, signature, kind)
    centre, signature, doc = centre[needed], signature[needed], doc[needed]
    place = centre[:, None] + np.arange(-kind.before, kind.width - kind.before)
    inside = (place >= edge[doc][:, None]) & (place < edge[doc + 1][:, None])
    short = np.where(code > 0, ((code * _ODD) >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
    around = np.where(inside, short[np.where(inside, place, 0)], np.uint32(0)) if len(place) else np.zeros(place.shape, np.uint32)
    same = _row_hashes(around, signature + doc.astype(np.uint64) * _ODD)
    order = np.argsort(same, kind="stable")
    lead = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1])[:len(order)])
    first = order[lead]
    return pa.RecordBatch.from_arrays(
        [pa.array(signature[first].view(np.int64)), batch["file"].take(pa.array(doc[first])), batch["row"].take(pa.array(doc[first])),
         _binaries((centre - edge[doc])[order].astype(np.int32), np.diff(np.append(lead, len(order)))),
         _binaries(around[first], np.full(len(first), kind.width))], ["signature", "file", "row", "centres", "around"])


def _row_hashes(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = start * _ODD
    for column in rows.T:
        total = (total ^ (total >> np.uint64(29)) ^ column) * _ODD
    return total


def _shared_starts(codes: np.ndarray, kind: Passages) -> np.ndarray:
    """Bits by start, surroundings and other surroundings: where a passage starts that shares enough with the other.

    64 others are counted at once: bit k of each of their counts lies in one
    word, and counts begin so high that enough shingles set the highest bit.
    """
    count = len(codes)
    values, ids = np.unique(codes, return_inverse=True)
    ids = ids.reshape(codes.shape)
    has = np.zeros((len(values), -(-count // 64) * 64), bool)
    has[ids, np.arange(count)[:, None]] = True
    has[values <= _BLANK] = False
    bits = np.packbits(has, axis=1).view(np.uint64)
    inside = _inside(codes, kind)
    found = np.zeros((inside.shape[1], count, bits.shape[1]), np.uint64)
    top = kind.size.bit_length()
    step = max(4096 // bits.shape[1], 1)
    for at in range(0, count, step):
        own = bits[ids[at:at + step].T]
        total = np.zeros((top + 1, *own.shape[1:]), np.uint64)
        total[[k for k in range(top) if ((1 << top) - kind.shared) >> k & 1]] = ~np.uint64(0)
        for place, new in enumerate(own):
            if place >= kind.size:
                old = own[place - kind.size]
                less, new = old & ~new, new & ~old
                for digit in total:
                    digit ^= less
                    less &= digit
            for digit in total:
                carry = digit & new
                digit ^= new
                new = carry
            if place >= kind.size - 1:
                found[place - kind.size + 1, at:at + step] = total[top]
    found[~inside.T] = 0
    return found


def _matches(codes: np.ndarray, anchor: np.ndarray, sole: np.ndarray, kind: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Which surroundings of the same anchor share a similar passage, and the starts of those passages in each.

    sole has the document of surroundings that only one has, or -1: a document isn't compared with itself.
    """
    found = _shared_starts(codes, kind)
    near = np.unpackbits(np.bitwise_or.reduce(found, axis=0).view(np.uint8), axis=1, count=len(codes)).astype(bool)
    near &= near.T & (anchor[:, None] == anchor) & ((sole[:, None] != sole) | (sole < 0))
    packed = np.packbits(np.pad(near, ((0, 0), (0, -len(near) % 64))), axis=1).view(np.uint64)
    return near, (found & packed).any(axis=2).T


def _roots(near: np.ndarray) -> np.ndarray:
    """The smallest number that links reach from each one."""
    root = np.arange(len(near), dtype=np.int32)
    while True:
        least = np.minimum(root, np.where(near, root, np.int32(len(near))).min(axis=1, initial=len(near)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _inside(codes: np.ndarray, kind: Passages) -> np.ndarray:
    """Marks the starts of passages that lie wholly inside the text."""
    total = np.cumsum(np.pad(codes > 0, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
    return total[:, kind.size:] - total[:, :-kind.size] == kind.size


def _runs(covered: np.ndarray, kind: Passages) -> pa.Array:
    """First and end words of the joined passages, from their anchor on, given the starts of all passages."""
    change = np.diff(np.pad(covered.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1] + kind.size + SHINGLE_WORDS - 2
    return _binaries((np.stack([first, end], axis=1) - kind.before).astype(np.int32), 2 * np.bincount(row, minlength=len(covered)))


LINKS = ("signature long, number int, file long, row long, root_file long, root_row long, centres binary, runs binary, "
         "near binary, kinds int, sole boolean, around binary")


def _compare(table: pa.Table, kind: Passages) -> pa.Table:
    """Documents with a similar passage at an anchor: their kind of surroundings, what that is near to, and the passages.

    Of an anchor with more than ``kind.block`` kinds of surroundings these are returned to be compared in blocks.
    """
    signature, file, row = (table[name].to_numpy() for name in ("signature", "file", "row"))
    order = np.lexsort([row, file, signature])
    signature, file, row = signature[order], file[order], row[order]
    codes = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint32).reshape(-1, kind.width)[order]
    group = np.cumsum(np.append(False, signature[1:] != signature[:-1])).astype(np.uint64)
    doc = np.cumsum(np.append(False, (file[1:] != file[:-1]) | (row[1:] != row[:-1]) | (group[1:] != group[:-1])))
    _, place, count = np.unique(group[:, None] << np.uint64(32) | codes, return_inverse=True, return_counts=True)
    codes = np.where((codes > 0) & (count[place.reshape(codes.shape)] == 1), np.uint32(_BLANK), codes)
    own = kind.similar(codes > _BLANK) & _inside(codes, kind)
    kept = np.flatnonzero(own.any(axis=1))
    same = _row_hashes(codes[kept], group[kept])
    by = np.lexsort([kept, same, group[kept]])
    kept, same = kept[by], same[by]
    lead = np.flatnonzero(np.append(True, same[1:] != same[:-1])[:len(kept)])
    size = np.diff(np.append(lead, len(kept)))
    first = kept[lead]
    sole = np.where(doc[first] == doc[kept[lead + size - 1]], doc[first], -1)
    _, begin, anchor, kinds = np.unique(group[first], return_index=True, return_inverse=True, return_counts=True)

    linked, covered, root = (sole < 0) | (kinds[anchor] > kind.block), own[first], np.arange(len(first))
    near: list[bytes | None] = [None] * len(first)
    several = np.flatnonzero((kinds > 1) & (kinds <= kind.block))
    ends, at = np.cumsum(kinds[several]), 0
    while at < len(several):
        until = max(at + 1, int(np.searchsorted(ends, ends[at] - kinds[several[at]] + TOGETHER, side="right")))
        here = np.flatnonzero(np.isin(anchor, several[at:until]))
        beside, covered[here] = _matches(codes[first[here]], anchor[here], sole[here], kind)
        linked[here], root[here] = beside.any(axis=1), here[_roots(beside)]
        np.fill_diagonal(beside, True)
        start = 0
        for number in kinds[several[at:until]].tolist():
            packed = np.packbits(beside[start:start + number, start:start + number], axis=1)
            near[here[start]:here[start] + number] = map(bytes, packed)
            start += number
        at = until

    of = np.repeat(np.arange(len(first)), size)
    chosen = np.flatnonzero(linked[of])
    at, of = kept[chosen], of[chosen]
    leads, wide = chosen == lead[of], kinds[anchor[of]] > kind.block
    leading = pa.array(np.where(leads, of, 0), mask=~leads)
    number, source = (np.arange(len(first)) - begin[anchor])[of], first[root[of]]
    return pa.table([
        signature[at], number.astype(np.int32), file[at], row[at], file[source], row[source], table["centres"].take(pa.array(order[at])),
        _runs(covered, kind).take(pa.array(of)), pa.array(near, pa.binary()).take(leading),
        pa.array(kinds[anchor[of]].astype(np.int32), mask=~wide), pa.array(sole[of] >= 0),
        _binaries(codes[at[leads & wide]], np.full((leads & wide).sum(), kind.width)).take(
            pa.array(np.cumsum(leads & wide) - 1, mask=~(leads & wide)))], [part.split()[0] for part in LINKS.split(", ")])


BLOCK_LINKS = "signature long, number int, file long, row long, other int, near binary, runs binary, root_file long, root_row long"


def _compare_blocks(table: pa.Table, kind: Passages) -> pa.Table:
    """What surroundings of one block are near to in another block of the same anchor, or in their own."""
    table = table.sort_by("number")
    codes = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint32).reshape(-1, kind.width)
    sole = np.where(table["sole"].to_numpy(), _by_document(table)[2], -1)
    near, covered = _matches(codes, np.zeros(len(codes), int), sole, kind)
    root = pa.array(_roots(near))
    np.fill_diagonal(near, True)
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    block = table["number"].to_numpy() // kind.block
    other = low + high - block
    packed: list[bytes] = []
    for one in sorted({low, high}):
        packed += map(bytes, np.packbits(near[block == one][:, block == low + high - one], axis=1))
    return pa.table([*(table[name] for name in ("signature", "number", "file", "row")), pa.array(other.astype(np.int32)),
                     pa.array(packed, pa.binary()), _runs(covered, kind), table["file"].take(root), table["row"].take(root)],
                    [part.split()[0] for part in BLOCK_LINKS.split(", ")])


def _by_document(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows by document, where each document begins there, and the document of each row in the table."""
    file, row = table["file"].to_numpy(), table["row"].to_numpy()
    order = np.lexsort([row, file])
    new = np.append(True, (file[order][1:] != file[order][:-1]) | (row[order][1:] != row[order][:-1]))
    doc = np.empty(len(order), np.int64)
    doc[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), doc


def _items(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of each binary value begin, and the items of all, of so many 32-bit numbers each."""
    parts = column.to_pylist()
    return np.cumsum([0, *map(len, parts)]) // (4 * width), np.frombuffer(b"".join(parts), np.int32).reshape(-1, width)


def _passages_of(table: pa.Table) -> pa.Table:
    """The joined passages of each document, and a profile: documents with the same kinds of surroundings share it."""
    order, begin, doc = _by_document(table)
    kinds = table["signature"].to_numpy().view(np.uint64) * _ODD + table["number"].to_numpy().astype(np.uint64)
    kinds = (kinds ^ (kinds >> np.uint64(31))) * _ODD
    profile = np.add.reduceat((kinds ^ (kinds >> np.uint64(29)))[order], begin)

    (centre, centres), (run, runs) = (_items(table[name], width) for name, width in (("centres", 1), ("runs", 2)))
    many = np.diff(run)
    times = np.diff(centre) * many
    of = np.repeat(np.arange(len(times)), times)
    at = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    runs = (centres[centre[of] + at // many[of]] + runs[run[of] + at % many[of]]).astype(np.int64) + (doc[of][:, None] << 32)
    runs = runs[np.argsort(runs[:, 0])]
    first, last = runs[:, 0], np.maximum.accumulate(runs[:, 1])
    opens = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
    first, last = first[opens], last[np.append(opens[1:], len(last)) - 1]
    offsets = np.searchsorted(first >> 32, np.arange(len(begin) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array((part & 0xFFFFFFFF).astype(np.int32)) for part in (first, last)], ["first", "last"])
    lead = pa.array(order[begin])
    return pa.table([table["file"].take(lead), table["row"].take(lead), pa.array(profile.view(np.int64)),
                     pa.ListArray.from_arrays(offsets, spans).cast(_RUNS)], ["file", "row", "profile", "passages"])


def _kinds(table: pa.Table) -> np.ndarray:
    return (table["signature"].to_numpy().view(np.uint64) * _ODD) ^ table["number"].to_numpy().astype(np.uint64)


def _link_counts(table: pa.Table) -> pa.Table:
    """Number of documents linked to each counted one, given all documents of its component.

    A document stands for as many as its weight says. Rows with near tell which
    kinds of surroundings those of the counted documents are near to.
    """
    beside = table.filter(pc.is_valid(table["near"]))
    table = table.filter(pc.is_null(table["near"])).sort_by("signature")
    signature, number, kind = table["signature"].to_numpy(), table["number"].to_numpy(), _kinds(table)
    begins, near = _kinds(beside), beside["near"].to_pylist()
    by = np.argsort(begins)
    known = np.append(begins[by], np.uint64(0))
    place = np.searchsorted(known[:-1], kind)
    place = np.where((known[place] == kind) & (place < len(by)), np.append(by, -1)[place], -1)
    bits, start = np.frombuffer(b"".join(near) + b"\0", np.uint8), np.cumsum([0, *map(len, near)])

    order, begin, doc = _by_document(table)
    weight, counted = table["weight"].to_numpy()[order[begin]], np.flatnonzero(table["counted"].to_numpy()[order[begin]])
    target = np.full(len(begin), -1)
    target[counted] = np.arange(len(counted))
    target = target[doc]
    first, until = np.searchsorted(signature, signature), np.searchsorted(signature, signature, side="right")
    links, width = np.empty(len(counted), np.int64), max(UNION_BYTES // max(len(begin), 1), 1)
    for at in range(0, len(counted), width):
        sets = np.zeros((min(width, len(counted) - at), len(begin)), bool)
        here = np.flatnonzero((target >= at) & (target < at + width))
        crowded = until[here] - first[here] > CROWD
        for one in here[crowded].tolist():
            others = slice(first[one], until[one])
            if place[one] < 0:
                sets[target[one] - at, doc[others]] = True
            else:
                marks = np.unpackbits(bits[start[place[one]]:start[place[one] + 1]]).view(bool)
                sets[target[one] - at, doc[others][marks[number[others]]]] = True
        here = here[~crowded]
        for some in np.array_split(here, len(here) * CROWD // PAIRS + 1):
            size = until[some] - first[some]
            one = np.repeat(some, size)
            other = first[one] + np.arange(len(one)) - np.repeat(np.cumsum(size) - size, size)
            alike = (kind[one] == kind[other]) | (place[one] < 0)
            byte = np.where(alike, 0, start[place[one]] + (number[other] >> 3))
            alike |= (bits[byte] << (number[other] & 7) & 128) > 0
            sets[target[one[alike]] - at, doc[other[alike]]] = True
        links[at:at + width] = [int(weight[linked].sum()) - 1 for linked in sets]
    lead = pa.array(order[begin[counted]])
    return pa.table([table["file"].take(lead), table["row"].take(lead), pa.array(links)], ["file", "row", "n_links"])


def _end_to_end(name: str) -> Column:
    return F.aggregate("all", F.lit(b""), lambda done, part: F.concat(done, part[name])).alias(name)


def near_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = PASSAGE_WORDS,
                  similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """One row per document: id, class_id, n_links, n_passages and passages.

    class_id is the smallest id that links of shared passages reach, n_links the
    number of other documents that share a passage with this one, passages the
    start and end words of each shared run. Texts that are null, empty or shorter
    than a passage share nothing. Rows that repeat an id are compared like any others.

    Where an anchor has more than ``block`` (a multiple of 8) different
    surroundings, each task compares two blocks of them. A task counts the links
    of about four blocks of documents. Neither changes the result.
    """
    spark, kind = docs.sparkSession, Passages(words, similarity, block)
    bounded_batches(spark)
    docs = addressed(docs).select(F.col(FILE).alias("file"), F.col(ROW).alias("row"),
                                  F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(tasks, total // SHARD_BYTES)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            yield from (_anchor_rows(part, hasher, kind, shards) for part in _slices(batch))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            yield from (_surroundings(part, hasher, kind) for part in _slices(batch))

    found = docs.select("file", "row", "text").mapInArrow(anchors, "shard int, " + ", ".join(f"{name} binary" for name in ANCHOR))
    met = stored(found.groupBy("shard").applyInArrow(_met, "signature long, file long, row long"), "passage-anchors")
    parts = max(tasks, met.count() // SHARD_ROWS)
    chosen = met.groupBy("file", "row").agg(F.collect_list("signature").alias("signatures"))
    around = docs.select("file", "row", "text").join(chosen, ["file", "row"]).mapInArrow(
        surroundings, "signature long, file long, row long, centres binary, around binary")
    met = stored(around.groupBy(F.pmod(F.xxhash64("signature"), F.lit(parts)).alias("part")).applyInArrow(
        lambda table: _compare(table, kind), LINKS), "passage-links")

    wide, block = met.where("kinds is not null"), F.floor(F.col("number") / kind.block).cast("int")
    blocks = wide.where("around is not null").select(
        "signature", "number", "file", "row", "sole", "around", block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("kinds") - 1) / kind.block).cast("int"))).alias("other")).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    keys = "signature", "low", "high"
    blocks = stored(blocks.repartition(parts, *keys).groupBy(*keys).applyInArrow(
        lambda table: _compare_blocks(table, kind), BLOCK_LINKS), "passage-blocks")
    joined = blocks.groupBy("signature", "number").agg(F.array_sort(F.collect_list(F.struct("other", "near", "runs"))).alias("all"))
    joined = joined.select("signature", "number", _end_to_end("near"), _end_to_end("runs"))
    columns = "signature", "number", "file", "row", "centres", "runs"
    links = met.where("kinds is null").select(*columns).union(wide.drop("near", "runs").join(
        joined.where("length(runs) > 0").drop("near"), ["signature", "number"]).select(*columns))
    beside = met.where("near is not null").select("signature", "number", "near").union(joined.select("signature", "number", "near"))

    node, root = F.struct("file", "row"), F.struct(F.col("root_file").alias("file"), F.col("root_row").alias("row"))
    classes = components(met.select(node.alias("a"), root.alias("b")).union(blocks.select(node, root))).toDF("node", "root")
    found = links.groupBy(F.pmod(F.xxhash64("file", "row"), F.lit(parts)).alias("part")).applyInArrow(
        _passages_of, "file long, row long, profile long, passages array<struct<first:int,last:int>>")
    found = stored(found.join(classes.select("node.file", "node.row", "root"), ["file", "row"], "left")
                   .withColumn("root", F.coalesce("root", node)), "passage-classes")
    ids = docs.select("file", "row", "id")
    members = found.join(ids, ["file", "row"])
    alike = members.groupBy("root", "profile").agg(
        F.min(node).alias("lead"), F.count(F.lit(1)).alias("weight"), F.min("id").alias("least"))
    alike = stored(alike, "passage-profiles")
    groups = alike.groupBy("root").agg(F.min("least").alias("class_id"), F.ceil(F.count(F.lit(1)) / (4 * kind.block)).cast("int").alias("slices"))
    chosen = links.select("signature", "number", "file", "row").join(
        alike.join(groups, "root").select("lead.file", "lead.row", "root", "weight", "slices"), ["file", "row"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")).select(
        "root", "slice", "signature", "number", "file", "row", "weight",
        (F.pmod(F.xxhash64("file", "row"), "slices") == F.col("slice")).alias("counted"))
    needed = chosen.where("counted").select("root", "slice", "signature", "number").distinct().join(beside, ["signature", "number"])
    counts = chosen.unionByName(needed, allowMissingColumns=True).groupBy(
        F.pmod(F.xxhash64("root", "slice"), F.lit(parts)).alias("part")).applyInArrow(_link_counts, "file long, row long, n_links long")
    alike = alike.select("root", "profile", "lead.file", "lead.row").join(counts, ["file", "row"]).join(
        groups.select("root", "class_id"), "root")
    members = found.join(alike.select("root", "profile", "n_links", "class_id"), ["root", "profile"]).drop("root", "profile")
    return ids.join(members, ["file", "row"], "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce(F.size("passages"), F.lit(0)).alias("n_passages"),
        F.coalesce("passages", F.array().cast("array<struct<first:int,last:int>>")).alias("passages"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate passages between all documents."""
    return near_passages(read_table(spark, data_dir, "documents"))
