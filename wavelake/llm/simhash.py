"""Near-duplicate documents by SimHash, with a Gray-ordered hierarchical index.

Fingerprints that differ in few bits agree fully in some of their bit blocks,
so rows are dealt out by the blocks they agree in. In each such group the
fingerprints are sorted by Gray rank and packed into a tree whose nodes keep
the bits shared by all below. Two nodes whose shared bits already differ too
often are dropped with everything under them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.components import components
from wavelake.llm.rows import FILE, ROW, addressed, bounded_batches, stored
from wavelake.llm.words import LOWER, runs, text_bytes, text_slices
from wavelake.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
FAN, PAIRS_AT_ONCE = 8, 400_000
GROUP_ROWS = 1_000_000
"""Fingerprints of one group that a task compares; larger groups are compared block by block."""
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text; zero without words."""
    data, bounds = text_bytes(texts)
    solid = ~_SPACE[data]
    kept = solid.copy()
    kept[1:] |= solid[:-1]  # the first blank after a word
    plain = np.where(solid, LOWER[data], np.uint8(32))[kept]
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    start, end, doc = runs(plain != 32, bounds)
    words = np.bincount(doc, minlength=len(texts))
    last = np.cumsum(words) - 1
    index = np.arange(len(start))
    first = index - (last[doc] - words[doc] + 1)
    chosen = np.flatnonzero((index + shingle - 1 <= last[doc]) | (first == 0))
    until = end[np.minimum(chosen + shingle - 1, last[doc[chosen]])]
    raw, digest, doc = plain.tobytes(), xxhash.xxh64_intdigest, doc[chosen]
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(chosen), 200_000):
        part = slice(at, at + 200_000)
        hashes = np.array([digest(raw[a:b], SEED) for a, b in zip(start[chosen[part]].tolist(), until[part].tolist())],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edge = np.flatnonzero(np.concatenate([[True], doc[part][1:] != doc[part][:-1]]))
        ones[doc[part][edge]] += np.add.reduceat(bits, edge, axis=0, dtype=np.int32)
    total = np.bincount(doc, minlength=len(texts))
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while len(nodes) and (parent[nodes] != nodes).any():
        nodes = parent[nodes]
    return nodes


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        a, b = a[a != b], b[a != b]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def linked(groups: np.ndarray, codes: np.ndarray, most: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (code, smallest-placed code of its cluster) over links of ``most`` bits within groups."""
    order = np.lexsort([gray_rank(codes), groups])
    codes, groups = codes[order], groups[order]
    counts = np.diff(np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), len(groups)))
    levels = [(codes, ~codes, np.arange(len(codes)), np.ones(len(codes), np.int64))]
    while len(counts) and counts.max() > 1:
        ones, zeros = levels[-1][:2]
        nodes = -(-counts // FAN)
        inside = np.arange(nodes.sum()) - np.repeat(np.cumsum(nodes) - nodes, nodes)
        first = np.repeat(np.cumsum(counts) - counts, nodes) + inside * FAN
        below = np.diff(np.append(first, len(ones)))
        levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), first, below))
        counts = nodes
    parent = np.arange(len(codes))
    roots = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        ones, zeros = levels[level][:2]
        near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= most
        a, b = a[near], b[near]
        if level == 0:
            _unite(parent, a, b)
            continue
        first, below = levels[level][2:]
        size = below[a] * below[b]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = np.repeat(below[b], size)
        x, y = np.repeat(first[a], size) + step // width, np.repeat(first[b], size) + step % width
        waiting.append((level - 1, x[x <= y], y[x <= y]))
    root = _roots(parent, np.arange(len(codes)))
    moved = root != np.arange(len(codes))
    return codes[moved], codes[root[moved]]


def code_links(codes: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct codes within ``most`` bits of each other, directly or in steps."""
    spark = codes.sparkSession
    total = codes.count()
    same = 1  # blocks that two linked codes surely share, out of most + same
    while 64 * same / (most + same) < np.log2(max(total, 1) / 64) and same < 8:
        same += 1
    cuts = np.linspace(0, 64, most + same + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(blocks, same)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = codes.select("code", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "code", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("mask"))).alias("shared"))
    crowded = keyed.groupBy("shared").count().where(F.col("count") > GROUP_ROWS).select(
        "shared", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0))))
    keyed = keyed.join(crowded, "shared", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "code", "shared", own.alias("own"), other.alias("other"))
    keyed = keyed.select("code", F.xxhash64("shared", F.least("own", "other"), F.greatest("own", "other")).alias("shared"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total * len(masks) // GROUP_ROWS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
        for batch in batches:
            for part, column in zip(parts, ("shared", "code")):
                part.append(batch[column].to_numpy())
        shared, found = map(np.concatenate, parts)
        a, b = linked(shared, found.view(np.uint64), most)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return keyed.repartition(tasks, "shared").mapInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                most: int = MAX_BITS) -> DataFrame:
    """One row per document: id, fingerprint, component_id, kept and its place in storage.

    Documents are linked if their fingerprints differ in at most ``most`` bits;
    component_id is the smallest id that links reach. Texts without words (null,
    empty) have fingerprint zero and are linked like others. One row of each
    component is kept: that of the smallest id, the first in storage among rows
    that repeat it; null ids come last. Other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    docs = addressed(docs).select(FILE, ROW, F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes = fingerprints(part["text"], shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(codes)], [FILE, ROW, "id", "code"])

    rows = stored(docs.mapInArrow(hashed, f"{FILE} long, {ROW} long, id long, code long"), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", FILE, ROW)).alias("first")
    codes = stored(rows.groupBy("code").agg(first), "codes")
    found = components(code_links(codes.select("code"), most)).select(F.col("a").alias("code"), F.col("b").alias("root"))
    codes = codes.join(found, "code", "left").withColumn("root", F.coalesce("root", "code"))
    roots = codes.groupBy("root").agg(F.min("first").alias("keeper"))
    keeper = codes.join(roots, "root").select("code", "keeper")
    kept = (F.col(FILE) == F.col(f"keeper.{FILE}")) & (F.col(ROW) == F.col(f"keeper.{ROW}"))
    return rows.join(keeper, "code").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("keeper.id").alias("component_id"), kept.alias("kept"), FILE, ROW)


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate texts over all documents."""
    return near_copies(read_table(spark, data_dir, "documents")).drop(FILE, ROW)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """docs with one row of each group of near-duplicates."""
    docs = addressed(docs)
    dropped = near_copies(docs).where("not kept").select(FILE, ROW)
    return docs.join(dropped, [FILE, ROW], "left_anti").drop(FILE, ROW)
