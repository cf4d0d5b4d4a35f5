"""Repeated passages between documents, by suffix arrays and their common-prefix intervals.

Every 50-byte window of text belongs to the shard that its smallest-hashed
8-byte gram names, so equal windows meet in one task wherever they stand, and
neighbouring windows mostly travel together as one piece of text. Grams with
more text than a task should hold are split by a longer gram of the window. The
windows of longer grams that are still crowded, as in a passage that very many
documents share, are reduced to the smallest owner before any of them meet. In a shard,
equal pieces are grouped first. The windows that different pieces share are put
into a suffix array with common-prefix lengths; one scan with a stack walks the
tree of its intervals and reports each maximal repeat - an interval whose
occurrences continue differently to the left - with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import FILE, ROW, addressed, bounded_batches, stored
from wavelake.llm.words import SLICE_BYTES, Hasher, text_bytes
from wavelake.sources.tables import read_table

LENGTH, GRAM, LONG_GRAM = 50, 8, 32
RUN_WINDOWS = 64
"""Most windows in one piece, so text that repeats itself every few bytes makes no long suffixes."""
SHARD_WINDOWS = 500_000
"""Windows of text that a task compares at once, on average."""
CROWDED_BYTES = 4_000_000
"""Text of one gram from which on it is split, or its windows are compared by hash."""
COMMON_COPIES = 100_000
"""Copies of one window from which on its owner is sent to all tasks."""
_LAST = np.iinfo(np.int64).max
SAMPLED_BYTES, SAMPLE = 16_384, 4
"""Crowded grams are counted in one stretch of text out of so many."""
_CODEC, _TEXT_LEVEL, _ARRAY_LEVEL = "zstd", 6, 3


def _least(codes: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` codes in a row."""
    width = 1
    while 2 * width <= span:
        codes = np.minimum(codes[:-width], codes[width:])
        width *= 2
    return np.minimum(codes[:width - span], codes[span - width:]) if width < span else codes


def pieces(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, crowded: np.ndarray | None = None) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of windows with one smallest gram (longer runs are split), and that gram's hash.

    For windows whose gram is among the ``crowded`` ones, the smallest long gram takes its place.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint32)
    code = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(29)
    code *= np.uint64(0xD6E8FEB86659FD93)
    least = _least((code >> np.uint64(32)).astype(np.uint32), length - GRAM + 1)
    if crowded is not None and len(crowded):
        edge = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
        split = np.repeat(np.isin(least[edge[:-1]], crowded), np.diff(edge))
        if split.any():
            wide = min(LONG_GRAM, length)
            at = np.arange(len(data) - wide + 1)
            codes = (Hasher().ranges(data, at, at + wide) >> np.uint64(32)).astype(np.uint32)
            least = np.where(split, _least(codes, length - wide + 1), least)
    inside = np.zeros(len(data) + 1, np.int8)
    full = np.flatnonzero(np.diff(bounds) >= length)
    inside[bounds[full]] += 1
    np.add.at(inside, bounds[full + 1] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[:len(least)].astype(bool)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    begins[bounds[full]] = True
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    parts = (end - start) // RUN_WINDOWS + 1
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end = np.repeat(start, parts) + part * RUN_WINDOWS, np.repeat(end, parts)
    return start, np.minimum(end, start + RUN_WINDOWS - 1) + length, least[start]


def _squeezed(raw: bytes, level: int) -> bytes:
    return pa.Codec(_CODEC, level).compress(raw, asbytes=True)


def packed_array(array: np.ndarray, rising: bool = True) -> bytes:
    """An array, compressed; one whose values mostly rise is kept as steps from value to value."""
    values = np.diff(array, prepend=array.dtype.type(0)) if rising else np.ascontiguousarray(array)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(array).to_bytes(8, "little") + bytes([rising]) + _squeezed(planes, _ARRAY_LEVEL)


def unpacked_array(packed: bytes, kind: type) -> np.ndarray:
    count, size = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(packed[9:], count * size, _CODEC, asbytes=True) if count else b""
    values = np.frombuffer(planes, np.uint8).reshape(size, count).T.copy().view(kind).ravel()
    return np.cumsum(values, dtype=kind) if packed[8] else values


def maximal_repeats(text: np.ndarray, start: np.ndarray, end: np.ndarray, open_left: np.ndarray,
                    least: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and a row (length, first, last) for each maximal repeat of at least ``least`` bytes.

    The suffixes are text[start:end]; the occurrences of a repeat are the
    array's suffixes from first up to last, exclusive. open_left marks suffixes
    with nothing known on their left: they count as different from any other.
    """
    raw = text.tobytes()
    suffixes = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    before = np.where(open_left, -1, text[np.maximum(start, 1) - 1].astype(np.int64))[order].tolist()
    padded = np.append(text, np.zeros(int((end - start).max()) + 1, np.uint8))
    prefixes: list[int] = []
    for at in range(0, len(order), 20_000):
        some = np.array(order[max(at - 1, 0):at + 20_000])
        lengths = end[some] - start[some]
        width = int(lengths.max()) + 1
        table = padded[start[some][:, None] + np.arange(width)]
        same = np.append(table[1:] == table[:-1], np.zeros((len(some) - 1, 1), bool), axis=1).argmin(axis=1)
        prefixes += np.minimum(same, np.minimum(lengths[1:], lengths[:-1])).tolist()
    repeats: list[tuple[int, int, int]] = []
    stack: list[list[int]] = []  # common prefix, first place, byte to the left (-1: they differ)
    for place, shared in enumerate([*prefixes, 0], 1):
        first, left = place - 1, before[place - 1]
        while stack and stack[-1][0] > shared:
            length, first, inside = stack.pop()
            left = left if left == inside else -1
            if left < 0:
                repeats.append((length, first, place))
        if shared >= least:
            if not stack or stack[-1][0] < shared:
                stack.append([shared, first, left])
            elif stack[-1][2] != left:
                stack[-1][2] = -1
    return np.array(order, np.int64), np.array(repeats, np.int64).reshape(-1, 3)


def covered(text: np.ndarray, size: np.ndarray, owner: np.ndarray, hasher: Hasher, length: int = LENGTH) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """Piece number, start and end of all text that also starts in a piece of a smaller owner, overlaps joined."""
    end = np.cumsum(size)
    start = end - size
    whole = hasher.ranges(text, start, end)
    order = np.lexsort([owner, whole])
    lead = np.append(True, whole[order][1:] != whole[order][:-1])
    smallest = np.empty(len(order), np.int64)
    smallest[order] = owner[order][np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
    later = np.flatnonzero(owner > smallest)
    found = [(later, np.zeros(len(later), np.int64), size[later])]

    own = np.flatnonzero(owner == smallest)
    windows = size[own] - length + 1
    piece = np.repeat(own, windows)
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + start[piece]
    codes = hasher.ranges(text, at, at + length)
    ranked = np.sort(codes)
    shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if len(shared):
        likely = np.zeros(1 << 20, bool)  # by the lowest bits, which rules out most windows before the search
        likely[shared & np.uint64(len(likely) - 1)] = True
        again = np.flatnonzero(likely[codes & np.uint64(len(likely) - 1)])
        near = np.minimum(np.searchsorted(shared, codes[again]), len(shared) - 1)
        again = again[shared[near] == codes[again]]
        piece, at = piece[again], at[again]
        opens = np.append(True, (at[1:] != at[:-1] + 1) | (piece[1:] != piece[:-1]))
        until = (at[np.append(np.flatnonzero(opens)[1:] - 1, len(at) - 1)] + length)[np.cumsum(opens) - 1]
        order, repeats = maximal_repeats(text, at, until, opens, length)
        piece, at = piece[order], at[order]
        for some in np.array_split(repeats, len(repeats) // 10_000 + 1) if len(repeats) else ():
            count, first, last = some.T
            copies = last - first
            begin = np.cumsum(copies) - copies
            who = np.arange(copies.sum()) + np.repeat(first - begin, copies)
            owners = owner[piece[who]]
            later = owners > np.repeat(np.minimum.reduceat(owners, begin), copies)
            who, count = who[later], np.repeat(count, copies)[later]
            offset = at[who] - start[piece[who]]
            found.append((piece[who], offset, offset + count))
    piece, first, last = map(np.concatenate, zip(*found))
    first, last = first + start[piece], last + start[piece]
    order = np.argsort(first)
    piece, first, last = piece[order], first[order], np.maximum.accumulate(last[order])
    opens = np.flatnonzero(np.append(True, first[1:] >= last[:-1])[:len(first)])
    closes = np.append(opens[1:], len(first))[:len(opens)] - 1
    return piece[opens], first[opens] - start[piece[opens]], last[closes] - start[piece[opens]]


PIECES = f"shard int, text binary, sizes binary, starts binary, ids binary, {FILE} binary, {ROW} binary"


def _batch_pieces(data: np.ndarray, bounds: np.ndarray, length: int, split: np.ndarray) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of many texts, found a few megabytes at a time."""
    found = []
    first, texts = 0, len(bounds) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + (2 << 20), side="right")) - 1)
        start, end, gram = pieces(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], length, split)
        found.append((start + bounds[first], end + bounds[first], gram))
        first = last
    return tuple(map(np.concatenate, zip(*found)))


def _sample(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One stretch out of ``SAMPLE`` of the texts, each cut off at its ends."""
    step = SAMPLED_BYTES * SAMPLE
    whole = len(data) // step * step
    chosen = np.concatenate([data[:whole].reshape(-1, step)[:, :SAMPLED_BYTES].ravel(), data[whole:whole + SAMPLED_BYTES]])
    kept = bounds // step * SAMPLED_BYTES + np.minimum(bounds % step, SAMPLED_BYTES)
    return chosen, np.union1d(kept, np.arange(0, len(chosen), SAMPLED_BYTES))


def crowded_grams(docs: DataFrame, total: int, length: int, most: int, split: np.ndarray) -> np.ndarray:
    """Sorted hashes of the grams whose pieces hold about ``most`` bytes or more, judged by a sample of each batch.

    The choice only tells how windows are compared, never which. A batch leaves
    out grams with less than its share of half of ``most``.
    """
    if total * length < most:
        return np.empty(0, np.uint32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data, bounds = text_bytes(batch["text"])
                chosen, kept = _sample(data, bounds)
                start, end, gram = _batch_pieces(chosen, kept, length, split)
                grams, place = np.unique(gram, return_inverse=True)
                size = (np.bincount(place, end - start, len(grams)) * (len(data) / max(len(chosen), 1))).astype(np.int64)
                large = size >= most / 2 * len(data) / total
                yield pa.RecordBatch.from_arrays([pa.array(grams[large].astype(np.int64)), pa.array(size[large])], ["gram", "size"])

    sizes = docs.select("text").mapInArrow(count, "gram long, size long").groupBy("gram").agg(F.sum("size").alias("size"))
    return np.array(sorted(r.gram for r in sizes.where(F.col("size") >= most / 2).collect()), np.uint32)


def crowded_spans(docs: DataFrame, grams: np.ndarray, length: int, split: np.ndarray) -> DataFrame:
    """The spans of all windows of these grams that a smaller owner has too."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            if not batch.num_rows:
                continue
            data, bounds = text_bytes(batch["text"])
            start, end, gram = _batch_pieces(data, bounds, length, split)
            chosen = np.isin(gram, grams)
            start, end = start[chosen], end[chosen]
            doc = np.searchsorted(bounds, start, side="right") - 1
            owner = batch["id"].fill_null(_LAST).to_numpy()
            file, row = batch[FILE].to_numpy(), batch[ROW].to_numpy()
            for at in range(0, len(start), 5_000):
                part = slice(at, at + 5_000)
                count = end[part] - start[part] - length + 1
                of = np.repeat(doc[part], count)
                first = np.arange(count.sum()) + np.repeat(start[part] - np.cumsum(count) + count, count)
                low, high = start[part][0], end[part].max()
                code = hasher.ranges(data[low:high], first - low, first - low + length)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (code.view(np.int64), owner[of], file[of], row[of], first - bounds[of]))],
                    ["window", "owner", FILE, ROW, "start"])

    found = docs.mapInArrow(windows, f"window long, owner long, {FILE} long, {ROW} long, start long")
    least = stored(found.groupBy("window").agg(F.min("owner").alias("least"), F.max("owner").alias("most"),
                                               F.count("*").alias("copies")).where("most > least").drop("most"), "window-owners")
    common = F.broadcast(least.where(F.col("copies") >= COMMON_COPIES).select("window", F.col("least").alias("known")))
    span = (F.shiftleft("start", 32) + length).alias("span")
    marked = found.join(common, "window", "left")
    rare = least.where(F.col("copies") < COMMON_COPIES)
    return marked.where("owner > known").select(FILE, ROW, span).union(
        marked.where("known is null").join(rare, "window").where("owner > least").select(FILE, ROW, span))


def _cut(batch: pa.RecordBatch, shards: int, length: int, split: np.ndarray,
         crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pieces of a batch of documents, packed by shard, without those of crowded grams."""
    data, bounds = text_bytes(batch["text"])
    start, end, gram = _batch_pieces(data, bounds, length, split)
    if len(crowded):
        start, end, gram = (part[~np.isin(gram, crowded)] for part in (start, end, gram))
    shard = ((gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)
    order = np.sort(shard << np.uint64(32) | np.arange(len(shard), dtype=np.uint64))
    shard, order = (order >> np.uint64(32)).astype(np.int64), (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start, size = start[order], end[order] - start[order]
    doc = np.searchsorted(bounds, start, side="right") - 1
    ids, file, row = (batch[name].fill_null(_LAST).to_numpy(zero_copy_only=False).astype(np.int64)
                      for name in ("id", FILE, ROW))
    edges = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard)) if len(shard) else [0]
    for at in range(0, len(edges) - 1, 64):
        rows = []
        for a, b in zip(edges[at:at + 64], edges[at + 1:at + 65]):
            part, of = size[a:b], doc[a:b]
            index = np.arange(part.sum()) + np.repeat(start[a:b] - np.cumsum(part) + part, part)
            rows.append((int(shard[a]), _squeezed(data[index], _TEXT_LEVEL),
                         packed_array(part, rising=False), packed_array(start[a:b] - bounds[of], rising=False),
                         *map(packed_array, (ids[of], file[of], row[of]))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int32() if k == 0 else pa.binary()) for k, column in enumerate(zip(*rows))],
            ["shard", "text", "sizes", "starts", "ids", FILE, ROW])


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Byte spans (start, end) of addressed documents that repeat text of a document with a smaller id."""
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = addressed(docs).select(FILE, ROW, F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_WINDOWS)
    split = crowded_grams(docs, total, length, CROWDED_BYTES, np.empty(0, np.uint32))
    crowded = crowded_grams(docs, total, length, CROWDED_BYTES, split) if len(split) else split

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _cut(batch, shards, length, split, crowded)

    def compare(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_pylist() for name in table.column_names}
        size, start, owner, file, row = (np.concatenate([unpacked_array(packed, np.int64) for packed in columns[name]])
                                         for name in ("sizes", "starts", "ids", FILE, ROW))
        sizes = [int(unpacked_array(packed, np.int64).sum()) for packed in columns["sizes"]]
        raw = b"".join(pa.decompress(packed, n, _CODEC, asbytes=True) for packed, n in zip(columns["text"], sizes))
        piece, a, b = covered(np.frombuffer(raw, np.uint8), size, owner, Hasher(), length)
        return pa.table({FILE: file[piece], ROW: row[piece], "span": (start[piece] + a) << 32 | (b - a)})

    spans = docs.mapInArrow(cut, PIECES).groupBy("shard").applyInArrow(compare, f"{FILE} long, {ROW} long, span long")
    return spans.union(crowded_spans(docs, crowded, length, split)) if len(crowded) else spans


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: what stays of its text after removing passages that a smaller id has too.

    Each byte inside a string of ``length`` bytes that also starts in a document
    with a smaller id is removed; texts are judged as they came, as UTF-8. A null
    text is empty; a null id is larger than all others. Returns the id, n_bytes,
    n_removed, n_spans (removed runs) and kept (the remaining bytes). Documents
    that repeat an id don't remove each other's text.
    """
    docs = addressed(docs)
    spans = repeated_spans(docs, id_column, text, length).groupBy(FILE, ROW).agg(F.collect_list("span").alias("found"))
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            packed = [_squeezed(data[a:b], _ARRAY_LEVEL) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch[FILE], batch[ROW], batch[id_column], pa.array(np.diff(bounds)), pa.array(packed, pa.binary())],
                [FILE, ROW, id_column, "_size", "_packed"])

    # texts travel to their spans compressed one by one, which takes two thirds of the room they take in shuffle blocks
    packed = docs.select(FILE, ROW, id_column, F.col(text).alias("text")).mapInArrow(
        pack, f"{FILE} long, {ROW} long, `{id_column}` {kind}, _size long, _packed binary")
    joined = packed.join(spans, [FILE, ROW], "left").select(id_column, "_size", "_packed", "found")

    def kept(own: np.ndarray, found: pa.ListScalar) -> tuple[int, int, int, bytes]:
        if not found.is_valid:
            return len(own), 0, 0, own.tobytes()
        span = found.values.to_numpy()
        edge = np.zeros(len(own) + 1, np.int64)
        np.add.at(edge, span >> 32, 1)
        np.add.at(edge, (span >> 32) + (span & 0xFFFFFFFF), -1)
        gone = np.cumsum(edge)[:-1] > 0
        return len(own), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), own[~gone].tobytes()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["_size"].to_numpy()
            part = np.cumsum(sizes) // SLICE_BYTES  # a few megabytes of unpacked text at a time
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
            for a, b in zip(edges, edges[1:]):
                some = batch.slice(a, b - a)
                rows = [kept(np.frombuffer(pa.decompress(packed.as_buffer(), size, _CODEC), np.uint8), found)
                        for packed, size, found in zip(some["_packed"], sizes[a:b].tolist(), some["found"])]
                counts = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays([some[id_column], *counts, pa.array([r[3] for r in rows], pa.binary())],
                                                 [id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(remove, f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated passages removed."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
