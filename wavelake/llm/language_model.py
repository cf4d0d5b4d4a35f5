"""Scores texts by an n-gram language model of the corpus they belong to.

The model is a trie of word pairs: words seen in training, each followed by the
words that came after it. It is cut into shards by first word, and each shard
lies in Elias-Fano coded levels mapped from disk. Documents travel in blocks: a
block asks each shard once for every pair it holds, which also brings the
block's training counts, and gets back quantised probabilities. No task holds
the whole model, and texts cross the network only as numbers of their pairs.

A pair's probability is its discounted share of the first word, and the mass so
freed goes to single words; there it leaves a share for words never seen, which
count as one. Words are told apart by 64-bit hashes, those after one word by 40 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.elias_fano import EliasFano, mapped
from wavelake.llm.rows import bounded_batches, stored, text_of
from wavelake.llm.words import LOWER, Hasher, runs, text_bytes, text_slices
from wavelake.sources.tables import read_table

U = np.uint64
BEGIN, END = U(2), U(4)
"""Keys of the start of a text, which is only followed, and of its end, which only follows. Word keys are even."""
NEXT_BITS, DISCOUNT, STEP = 40, 0.75, 2048
"""Bits of a following word's key, what each count of a word or pair gives up, and codes per power of ten."""
BLOCK_BYTES, SHARD_TOKENS, HASH_WORDS = 7 << 20, 2_000_000, 200_000
FREQUENT = 0.001
"""Least share of all words from which a word may be spread over several shards."""
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASK = ("shard int, block long, words binary, fan binary, next binary, seen binary, "
       "ids array<long>, learns binary, sizes binary, pairs binary, spread binary")
ANSWER = ("shard int, block long, fan binary, total binary, freed binary, codes binary, "
          "ids array<long>, learns binary, sizes binary, pairs binary, spread binary, distinct long, parts array<long>")
SCORE = "id long, learns boolean, n_tokens long, n_known long, base double, score double, distinct long, parts array<long>"


def word_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Even 64-bit keys of the words, told apart without regard to A-Z's case."""
    keys = np.empty(len(start), U)
    for at in range(0, len(start), HASH_WORDS):
        some = slice(at, at + HASH_WORDS)
        first = start[at]
        keys[some] = hasher.ranges(LOWER[data[first:end[some][-1]]], start[some] - first, end[some] - first)
    return keys & ~U(1)


def _survey(docs: DataFrame) -> tuple[int, int, dict[int, float]]:
    """Tokens to learn, all tokens, and the share of each frequent word (from a sample, as it only spreads work)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            start, end, doc = runs(~_SPACE[data], bounds)
            sizes = np.bincount(doc, minlength=batch.num_rows) + 1
            learnt = int(sizes[batch["learns"].to_numpy(zero_copy_only=False)].sum())
            some = min(len(start), HASH_WORDS // 4)
            keys, found = np.unique(word_keys(data, start[:some], end[:some], hasher), return_counts=True)
            often = found >= FREQUENT / 2 * some
            keys = np.append(keys[often], BEGIN).view(np.int64)
            found = np.append(found[often] * (sizes.sum() / max(some, 1)), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *keys.tolist()], pa.int64()), pa.array([float(sizes.sum()), *found.tolist()]),
                 pa.array([learnt] + [0] * len(keys))], ["word", "tokens", "learnt"])

    counted = stored(docs.mapInArrow(count, "word long, tokens double, learnt long"), "word-survey")
    row = counted.where("word is null").agg(F.sum("learnt"), F.sum("tokens")).first()
    learnt, tokens = int(row[0] or 0), int(row[1] or 0)
    words = counted.where("word is not null").groupBy("word").agg(F.sum("tokens").alias("tokens"))
    return learnt, tokens, {r.word: r.tokens / tokens for r in words.where(F.col("tokens") >= FREQUENT * tokens).collect()}


def _part_keys(word: np.uint64, parts: int) -> np.ndarray:
    """Odd keys under which the pairs of a frequent word are spread."""
    mixed = (np.array([word], U) ^ np.arange(1, parts + 1, dtype=U) * U(0x9E3779B97F4A7C15)) * U(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> U(32)) * U(0x9E3779B97F4A7C15) | U(1)


def _asks(shards: int, spread: dict[int, int]):
    """Turns documents into one row per block and shard, and one with the block's own numbers."""
    frequent = np.array(sorted(spread), U)
    keys = [_part_keys(word, spread[int(word)]) for word in frequent]
    first, parts = np.cumsum([0, *map(len, keys)]), np.array([len(k) for k in keys], np.int64)
    keys = np.concatenate([*keys, np.empty(0, U)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, pack = Hasher(), zstandard.ZstdCompressor(1).compress
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, BLOCK_BYTES):
                data, bounds = text_bytes(part["text"])
                start, end, doc = runs(~_SPACE[data], bounds)
                sizes = np.bincount(doc, minlength=part.num_rows) + 1
                word = np.full(len(start) + part.num_rows, END)
                word[np.arange(len(start)) + doc] = word_keys(data, start, end, hasher)
                begins = np.cumsum(sizes) - sizes
                before = np.concatenate([[BEGIN], word[:-1]])
                before[begins] = BEGIN
                held = np.empty(0, np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, before), len(frequent) - 1)
                    hit = np.flatnonzero(frequent[at] == before)
                    at = at[hit]
                    before[hit] = keys[first[at] + ((word[hit] >> U(8)) % parts[at].astype(U)).astype(np.int64)]
                    held = np.unique(at)
                # every part of a frequent word is asked for its total, also without a pair
                of = np.repeat(held, parts[held])
                asked = keys[first[of] + np.arange(len(of)) - np.searchsorted(of, of)]
                contexts, entry = np.unique(np.concatenate([before, asked]), return_inverse=True)
                spread_at = np.stack([entry[len(before):], of]).astype(np.int32)
                pairs, pair = np.unique(entry[:len(before)].astype(U) << U(NEXT_BITS) | word >> U(64 - NEXT_BITS), return_inverse=True)
                learns = part["learns"].to_numpy(zero_copy_only=False)
                seen = np.bincount(pair, np.repeat(learns, sizes), len(pairs)).astype(np.uint32)
                fan = np.bincount((pairs >> U(NEXT_BITS)).astype(np.int64), minlength=len(contexts))
                following = pairs.view(np.uint8).reshape(-1, 8)[:, :NEXT_BITS // 8]
                of_shard = (contexts >> U(32)) * U(shards) >> U(32)
                edges = np.flatnonzero(np.diff(of_shard, prepend=U(shards)))
                until, places = [*edges[1:].tolist(), len(contexts)], np.concatenate([[0], np.cumsum(fan)])
                rows = [(int(of_shard[a]), block, contexts[a:b].tobytes(), fan[a:b].astype(np.uint32).tobytes(),
                         following[places[a]:places[b]].T.tobytes(), seen[places[a]:places[b]].tobytes(), *[None] * 5)
                        for a, b in zip(edges.tolist(), until)]
                planes = pair.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
                rows.append((block % shards, block, *[None] * 4, part["id"].to_pylist(), learns.tobytes(),
                             sizes.astype(np.int64).tobytes(), pack(planes), spread_at.tobytes()))
                yield _rows(rows, ASK)
                block += 1

    return ask


_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64(),
          "array<long>": pa.list_(pa.int64())}


def _rows(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [field.split() for field in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, _KINDS[kind]) for column, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


class Trie:
    """Word pairs of one shard: keys, pointers and totals of first words, then keys and probabilities of the next ones."""

    def __init__(self, first: np.ndarray, following: np.ndarray, seen: np.ndarray) -> None:
        """From first words and the words after them, with counts, in any order and with repeats."""
        first, following, seen = (part[seen > 0] for part in (first, following, seen))
        words, entry = np.unique(first, return_inverse=True)
        pairs = entry.astype(U) << U(NEXT_BITS) | following
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        edges = np.flatnonzero(np.diff(pairs, prepend=~U(0)))
        counts = np.add.reduceat(seen[order].astype(np.int64), edges) if len(edges) else np.empty(0, np.int64)
        pairs = pairs[edges]
        entry = (pairs >> U(NEXT_BITS)).astype(np.int64)
        totals = np.bincount(entry, counts, len(words))
        codes = np.rint(-np.log10((counts - DISCOUNT) / np.maximum(totals, 1)[entry]) * STEP) + 1
        pointers = np.searchsorted(entry, np.arange(len(words) + 1)).astype(U)
        self.levels = [EliasFano(words, 64), EliasFano(pointers, max(len(pairs), 1).bit_length()),
                       EliasFano(pairs, NEXT_BITS + len(words).bit_length())]
        files = mapped([array for level in self.levels for array in level.arrays] + [totals, codes.astype(np.uint16)])
        for level in self.levels:
            level.arrays, files = files[:3], files[3:]
        self.totals, self.codes = files

    def look_up(self, words: np.ndarray, fan: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Total and freed mass of each first word, and codes of the words asked after them (0: unseen)."""
        first, pointers, pairs = self.levels
        at = first.find(words)
        known = np.flatnonzero(at >= 0)
        total, freed = np.zeros(len(words)), np.zeros(len(words), np.float32)
        total[known] = self.totals[at[known]]
        freed[known] = DISCOUNT * (pointers.get(at[known] + 1) - pointers.get(at[known]))
        within = np.repeat(at, fan)
        asked = np.flatnonzero(within >= 0)
        place = pairs.find(within[asked].astype(U) << U(NEXT_BITS) | following[asked])
        codes = np.zeros(len(following), np.uint16)
        codes[asked[place >= 0]] = self.codes[place[place >= 0]]
        return total, freed, codes


def _next_words(planes: bytes) -> np.ndarray:
    parts = np.frombuffer(planes, np.uint8).reshape(NEXT_BITS // 8, -1)
    out = np.zeros((parts.shape[1], 8), np.uint8)
    out[:, :len(parts)] = parts.T
    return out.view(U).ravel()


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard: learn its trie from the counts of all blocks, then answer each block. Other rows pass through."""
    def answers(shard: int, asks: list[tuple]) -> Iterator[tuple]:
        parts = [(np.frombuffer(words, U), np.frombuffer(fan, np.uint32), _next_words(following), np.frombuffer(seen, np.uint32))
                 for _, words, fan, following, seen in asks]
        trie = Trie(*map(np.concatenate, zip(*((np.repeat(words, fan), following, seen) for words, fan, following, seen in parts))))
        for (block, *_), (words, fan, following, _) in zip(asks, parts):
            total, freed, codes = trie.look_up(words, fan, following)
            yield (shard, block, fan.tobytes(), total.tobytes(), freed.tobytes(), codes.tobytes(), *[None] * 7)
        words = trie.levels[0].get(np.arange(len(trie.totals)))
        odd = words & U(1) == 1
        yield (shard, -1 - shard, *[None] * 9, int((~odd).sum()), words[odd].view(np.int64).tolist())

    now, asks = None, []
    for batch in batches:
        through = []
        for shard, block, *ask, ids, learns, sizes, pairs, spread in zip(*(column.to_pylist() for column in batch.columns)):
            if pairs is not None:
                through.append((-1, block, *[None] * 4, ids, learns, sizes, pairs, spread, None, None))
                continue
            if shard != now and asks:
                for row in answers(now, asks):
                    yield _rows([row], ANSWER)
                asks = []
            now = shard
            asks.append((block, *ask))
        yield _rows(through, ANSWER)
    if asks:
        for row in answers(now, asks):
            yield _rows([row], ANSWER)


def _scores(learnt: int):
    """Puts the answers for a block together and adds up the logarithms of its documents."""
    def score_block(own: tuple, answers: list[tuple]) -> pa.RecordBatch:
        ids, learns, sizes, pairs, spread = own
        fan, total, freed, codes = (np.concatenate([np.frombuffer(part, kind) for part in column])
                                    for column, kind in zip(zip(*answers), (np.uint32, float, np.float32, np.uint16)))
        sizes, (place, owner) = np.frombuffer(sizes, np.int64), np.frombuffer(spread, np.int32).reshape(2, -1)
        pair = np.frombuffer(zstandard.ZstdDecompressor().decompress(pairs), np.uint8).reshape(4, -1).T
        pair = np.ascontiguousarray(pair).view(np.uint32).ravel()
        whole, mass = total.copy(), freed.astype(float)
        if len(place):
            whole[place] = np.bincount(owner, total[place])[owner]
            mass[place] = np.bincount(owner, mass[place])[owner]
        entry = np.repeat(np.arange(len(fan)), fan)
        share = np.where(codes > 0, 10.0 ** ((1 - codes.astype(float)) / STEP), 0) * (total / np.maximum(whole, 1))[entry]
        entry = entry[pair]
        ends = np.cumsum(sizes)
        following = np.arange(1, len(pair) + 1)
        following[ends - 1] = ends - sizes  # the end of a text is as frequent as its start
        count = whole[entry][following]
        known = count > 0
        rest = np.where(whole > 0, mass / np.maximum(whole, 1), 1)[entry]
        chance = np.where(known, share[pair] + rest * np.maximum(count - DISCOUNT, 0) / (learnt + 1), rest)
        base, score, n_known = (np.add.reduceat(values, ends - sizes) for values in (np.log10(count + 0.1), np.log10(chance), known.astype(np.int64)))
        empty = pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.frombuffer(learns, bool)), *map(pa.array, (sizes, n_known, base, score)), *empty],
            [field.split()[0] for field in SCORE.split(", ")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own, answers = None, None, []
        for batch in batches:
            for shard, block, *answer, ids, learns, sizes, pairs, spread, distinct, parts in zip(*(c.to_pylist() for c in batch.columns)):
                if block < 0:
                    yield _rows([(*[None] * 6, distinct, parts)], SCORE)
                    continue
                if block != now and answers:
                    yield score_block(own, answers)
                    answers = []
                now = block
                if pairs is not None:
                    own = ids, learns, sizes, pairs, spread
                else:
                    answers.append(answer)
        if answers:
            yield score_block(own, answers)

    return score


def score_texts(docs: DataFrame, learns: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how likely a model of the documents marked by ``learns`` finds it.

    Texts are lower-cased (A-Z), split at white space and closed by an end, which
    counts as a token. Returns the id, learns, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (single words with 0.1 added to each count)
    and score, both as log10 probabilities. Null texts count as empty, a null mark
    as false; repeated rows count each time, null ids stay null, other columns are
    not read. Without training text every token is the unseen one, with score 0.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), text_of(docs, text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    learnt, tokens, shares = _survey(docs)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(2 * tasks, tokens // SHARD_TOKENS)
    spread = {word % (1 << 64): int(2 * share * shards) + 1 for word, share in shares.items() if 2 * share * shards >= 1}
    asks = docs.mapInArrow(_asks(shards, spread), ASK).repartition(max(tasks, shards // 2), "shard").sortWithinPartitions("shard", "block")
    answers = asks.mapInArrow(_answer, ANSWER).repartition(max(tasks, shards // 2), "block").sortWithinPartitions("block", "shard")
    scores = stored(answers.mapInArrow(_scores(learnt), SCORE), "text-scores")
    distinct = scores.agg(F.sum("distinct")).first()[0] or 0
    found = {row.part for row in scores.select(F.explode("parts").alias("part")).distinct().collect()}
    distinct += sum(bool(found & set(_part_keys(U(word), parts).view(np.int64).tolist())) for word, parts in spread.items())
    unseen = float(np.log10((DISCOUNT * distinct + 1) / (learnt + 1)))
    return scores.where("distinct is null").select(
        F.col("id").alias(id_column), "learns", "n_tokens", "n_known", F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(learnt + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("score") + (F.col("n_tokens") - F.col("n_known")) * unseen).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
