"""How a chain of document filters interacts, for every order of the filters.

Each document becomes a word with one bit per subset of the filters, set where
the document survives that subset. Adding up the bits at each position gives the
survivors of all subsets at once, and every figure of every filter order follows
from those sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import stored, text_of
from wavelake.sources.tables import read_table

MOST_FILTERS = 5
"""Filters whose subsets fit a word of 32 bits."""
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def survival_words(failed: np.ndarray, filters: int) -> np.ndarray:
    """The word of each document, given the bit set of the filters that it fails."""
    subsets = np.arange(1 << filters)
    alive = (np.arange(1 << filters)[:, None] & subsets) == 0
    table = (alive.astype(np.uint64) << subsets.astype(np.uint64)).sum(axis=1).astype(np.uint32)
    return table[failed]


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set.

    Carry-save adders turn three words of one weight into a sum of the same
    weight and a carry of twice the weight, until at most two words of each
    weight are left to be counted bit by bit.
    """
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third:2 * third], words[2 * third:3 * third], words[3 * third:]
            odd = a ^ b
            carries.append((a & b) | (c & odd))
            words = np.concatenate([odd ^ c, rest])
        total += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def subset_survivors(flags: DataFrame, filters: int) -> DataFrame:
    """Per part, the documents surviving each subset of filters: all, good and toxic ones.

    flags has part, failed (bit set of the filters that a document fails), good
    and toxic; null flags count as false. The sums are arrays indexed by subset.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = survival_words(batch["failed"].to_numpy(), filters)
            label = batch["good"].to_numpy(zero_copy_only=False) + 2 * batch["toxic"].to_numpy(zero_copy_only=False)
            parts = batch["part"].dictionary_encode()
            group = parts.indices.to_numpy() * 4 + label
            order = np.argsort(group, kind="stable")
            edges = np.flatnonzero(np.diff(group[order], prepend=-1))
            sums = [positional_popcount(some) for some in np.split(words[order], edges[1:])] if len(order) else []
            found = group[order[edges]] if len(order) else group
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(found // 4)), pa.array(found % 4), pa.array(sums, pa.list_(pa.int64()))],
                ["part", "label", "sums"])

    flags = flags.select(F.coalesce("part", F.lit("")).alias("part"), F.col("failed").cast("int").alias("failed"),
                         *[F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")])
    counted = flags.mapInArrow(count, "part string, label long, sums array<long>")

    def total(chosen: Column) -> Column:
        return F.array(*[F.sum(F.when(chosen, F.col("sums")[s]).otherwise(0)) for s in range(1 << filters)])

    return counted.groupBy("part").agg(
        total(F.lit(True)).alias("every"), total(F.col("label") % 2 == 1).alias("good"), total(F.col("label") >= 2).alias("toxic"))


def order_report(survivors: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters (one letter each) and step of that order."""
    n = len(filters)
    orders = list(permutations(range(n)))
    step = np.array([i for order in orders for i in order])
    before = np.array([sum(1 << i for i in order[:at]) for order in orders for at in range(n)])
    after, everything = before | 1 << step, (1 << n) - 1
    names = [name for order in orders for name in ["".join(filters[i] for i in order)] * n]
    numbers = pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)))
    value = np.zeros((n, 1 << n), np.int64)  # by filter: what it removes over all orders, from the survivors of subsets
    for i in range(n):
        for subset in range(1 << n):
            if not subset >> i & 1:
                size = subset.bit_count()
                orders_so = factorial(size) * factorial(n - 1 - size)
                value[i, subset] += orders_so
                value[i, subset | 1 << i] -= orders_so

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                every, good, toxic = (np.array(row[name], np.int64) for name in ("every", "good", "toxic"))
                removed = every[before] - every[after]
                counts = [every[after], removed, every[0] - every[1 << step] - removed,
                          every[everything ^ 1 << step] - every[everything],
                          good[before] - good[after], toxic[before] - toxic[after], (value @ every)[step]]
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(names)), pa.array(names), numbers,
                                                  *map(pa.array, counts)], ["part", "filter_order", "step", *COUNTS])

    return survivors.mapInArrow(report, "part string, filter_order string, step int, "
                                + ", ".join(f"{name} long" for name in COUNTS))


def audit_filters(flags: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every filter order, per part.

    flags has part (null counts as the empty string), good, toxic and one boolean
    column per letter of ``filters``, true where the document fails; null is
    false. Repeated rows count each time, an empty table gives no rows, and
    other columns are not read. Returned per part, order and step: documents kept,
    removed here, failing but removed earlier, failing this filter only, good and
    toxic ones removed here, and the filter's removals summed over all orders.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters")
    failed = sum((F.coalesce(F.col(name).cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    return order_report(subset_survivors(flags.select("part", failed.alias("failed"), "good", "toxic"), len(filters)), filters)


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, beside its language and labels.

    A: few words, B: few distinct words, C: many capitals, D: symbols of markup
    or code, E: a copy of a text with a smaller id. Null texts count as empty.
    Rows without an id are never copies; of rows that repeat an id none is a
    copy of the other. Labels of repeated ids count if any of them is 1.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_of(docs, "text").alias("text"))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    measured = docs.select(
        "doc_id", "part", "text", F.size(words).cast("long").alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    length = F.char_length("text")
    rows = stored(measured.select(
        "doc_id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        (F.col("words") < FEWEST_WORDS).alias("A"),
        (100 * F.col("distinct") < LEAST_DISTINCT * F.col("words")).alias("B"),
        (100 * (length - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))) > MOST_CAPITALS * length).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")), "filter-audit")
    # joined on digest and id together, so a text with many copies is not one key
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return rows.join(firsts, ["digest", "doc_id"], "left").join(marked, "doc_id", "left").select(
        "part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good", "toxic")


def audit_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of five text filters over all documents, per language."""
    flags = text_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(flags, "ABCDE")
