"""Benchmark decontamination with suffix arrays of the training text.

The words of the documents that a task holds form one shard. Its suffix array
lists the word positions in the order of the text that follows them. Every
suffix of every benchmark item is looked up in it by binary search, each
position found is extended to the longest verbatim match, and matches of a
whole window mark the document words that they cover. Shards need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import bounded_batches
from wavelake.llm.words import LOWER, Hasher, runs, text_bytes, text_slices
from wavelake.sources.tables import read_table

WINDOW = 13
"""Words in a row that count as copied; a shorter item counts as a whole."""
BLOCK_CHARS = 8_000_000
"""Benchmark text sent to the executors at once; more is searched block by block."""

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_KEY_WORDS = 4


class Items:
    """Word hashes of benchmark items, end to end, each followed by a zero."""

    def __init__(self, ids: list[str], texts: list[str | None]) -> None:
        self.ids = ids
        words, item, _ = word_hashes(pa.array(texts, pa.string()), Hasher())
        counts = np.bincount(item, minlength=len(ids))
        self.hashes = np.insert(words, np.cumsum(counts), 0) if len(ids) else words
        ends = np.cumsum(counts + 1) - 1
        self.item = np.repeat(np.arange(len(ids)), counts + 1)
        left = ends[self.item] - np.arange(len(self.hashes))
        self.need = np.minimum(WINDOW, counts)[self.item]
        self.suffixes = np.flatnonzero((left >= self.need) & (left > 0))
        self.left = left


def word_hashes(texts: pa.Array, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of each word, and the number of words of each text."""
    data, bounds = text_bytes(texts)
    start, end, text = runs(_WORD[data], bounds)
    hashes = hasher.ranges(LOWER[data], start, end) | np.uint64(1)
    return hashes, text, np.bincount(text, minlength=len(texts))


def _keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The next words at each position in ``bits`` bits, earlier words first."""
    each = np.uint64(bits // _KEY_WORDS)
    short = hashes >> (np.uint64(64) - each)
    key = np.zeros(len(hashes), np.uint64)
    for ahead in range(_KEY_WORDS):
        key <<= each
        key[:max(len(short) - ahead, 0)] |= short[ahead:]
    return key


def search(hashes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the shard, place in the items and length of every longest match of a window or more."""
    places = np.uint64(max(int(len(hashes)).bit_length(), 1))
    bits = (64 - int(places)) // _KEY_WORDS * _KEY_WORDS
    array = np.sort((_keys(hashes, bits) << places) | np.arange(len(hashes), dtype=np.uint64))
    suffixes = items.suffixes
    low = _keys(items.hashes, bits)[suffixes]
    free = np.uint64(bits // _KEY_WORDS) * np.maximum(_KEY_WORDS - items.left[suffixes], 0).astype(np.uint64)
    low = low >> free << free
    high = low + (np.uint64(1) << free)
    first = np.searchsorted(array, low << places)
    # the last key has no successor in 64 bits: it reaches to the end
    last = np.where(high << places == 0, len(array), np.searchsorted(array, high << places))
    found = [(np.empty(0, np.int64),) * 3]
    counts = last - first
    group = np.cumsum(counts) // 2_000_000
    for number in np.unique(group[counts > 0]):
        some = (group == number) & (counts > 0)
        n = counts[some]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = (array[np.repeat(first[some], n) + step] & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
        suffix, length = np.repeat(suffixes[some], n), np.zeros(n.sum(), np.int64)
        going = np.arange(len(at))
        while len(going):
            x, y = at[going] + length[going], suffix[going] + length[going]
            going = going[(x < len(hashes)) & (hashes[np.minimum(x, len(hashes) - 1)] == items.hashes[y])
                          & (items.hashes[y] != 0)]
            length[going] += 1
        whole = length >= items.need[suffix]
        found.append((at[whole], suffix[whole], length[whole]))
    return tuple(map(np.concatenate, zip(*found)))


def _search_block(items: Items, hasher: Hasher, batch: pa.RecordBatch) -> list[pa.Array]:
    """Words, hit words, covered word ranges, item ids and longest match of each document in a batch."""
    words, text, counts = word_hashes(batch["text"], hasher)
    ends = np.cumsum(counts)
    hashes = np.insert(words, ends, 2) if len(counts) else words  # 2 is no word's hash: texts never run together
    at, suffix, length = search(hashes, items)
    doc = np.searchsorted(ends + np.arange(1, len(ends) + 1), at, side="right")
    before = batch["spans"].to_pylist()
    for number, spans in enumerate(before):
        if spans:
            offset = ends[number] - counts[number] + number
            at = np.append(at, np.array(spans[::2]) + offset)
            length = np.append(length, np.array(spans[1::2]) - np.array(spans[::2]))
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    hit = np.cumsum(edge)[:-1] > 0
    bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    start, end, of = runs(hit, bounds)
    n_hit = np.bincount(of, end - start, len(counts)).astype(np.int64)
    spans: list[list[int]] = [[] for _ in counts]
    for a, b, number in zip(start - bounds[of], end - bounds[of], of):
        spans[number] += [int(a), int(b)]
    items_found = [set(ids) for ids in batch["items"].to_pylist()]
    for number, item in set(zip(doc.tolist(), items.item[suffix].tolist())):
        items_found[number].add(items.ids[item])
    longest = np.array(batch["longest"].to_pylist(), np.int64)
    np.maximum.at(longest, doc, length[:len(doc)])
    return [pa.array(counts, pa.int64()), pa.array(n_hit), pa.array(spans, pa.list_(pa.int32())),
            pa.array([sorted(ids) for ids in items_found], pa.list_(pa.string())), pa.array(longest)]


FOUND = "n_words long, n_hit long, spans array<int>, items array<string>, longest long"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      columns: list[str] | None = None) -> DataFrame:
    """docs (or the named columns of it) plus what of each document stands in benchmark items.

    Adds n_words, n_hit (words inside a copied window), spans (start and end of
    each run of hit words, flattened), items (ids of items with copied windows,
    sorted as strings), longest (words of the longest verbatim match) and
    contaminated (hit words are at least a twentieth of all). Existing columns
    of these names are replaced. Null texts have no words; an item without an id
    is listed as the empty string, and items without words match nothing.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    names = [column.split()[0] for column in FOUND.split(", ")]
    columns = [c for c in columns or docs.columns if c not in names]
    rows = F.struct(F.lit(0).alias("row"), *[F.col(f"`{c}`") for c in columns if c != text])
    found = docs.select(rows.alias("row"), F.col(text).cast("string").alias("text")).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "spans": F.array().cast("array<int>"),
        "items": F.array().cast("array<string>"), "longest": F.lit(0).cast("long")})
    blocks = _blocks(benchmark)
    block = next(blocks)
    while block:
        shared, block = spark.sparkContext.broadcast(block), next(blocks, None)
        returned = ["row", "text"] if block or text in columns else ["row"]

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared, returned=returned) -> Iterator[pa.RecordBatch]:
            hasher = Hasher()
            for part in (part for batch in batches for part in text_slices(batch)):
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, returned), *_search_block(shared.value, hasher, part)],
                    names=[*returned, *names])

        found = found.mapInArrow(look_up, found.select(*returned, *names).schema)
    return found.select(*[F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in columns],
                        *names).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Benchmark items in blocks of bounded size; one block at least."""
    ids, texts, size, sent = [], [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        ids.append(row.id or "")
        texts.append(row.text)
        size += len(row.text or "")
        if size > BLOCK_CHARS:
            yield Items(ids, texts)
            ids, texts, size, sent = [], [], 0, True
    if ids or not sent:
        yield Items(ids, texts)


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text found in every document."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"), columns=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", "longest")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that hold benchmark text; all their columns stay as they are."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text"))
    return benchmark_matches(whole, benchmark, columns=["document"]).where("not contaminated").select("document.*")
