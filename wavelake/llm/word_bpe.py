"""BPE encoding and decoding by speculation: propose, verify, repair.

For each new word the longest vocabulary entries from left to right are
proposed as its tokens. A token sequence is what the merge rules give exactly
if they give each adjacent pair of it, so all distinct pairs of a batch are
tested together on arrays; only words with a failing pair are merged exactly.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import bounded_batches, extended
from wavelake.sources.tables import read_table

SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_SPACES, _ODD_SPACES = re.compile(f"[{SPACE}]+"), re.compile("[\x1c-\x1f]")
WORDS_KEPT = 600_000
"""Words whose tokens a worker remembers; beyond that it forgets all and goes on."""
_NEVER = 1 << 40
_SHORT = 24
"""Words of at most so many symbols are merged together, one array row each."""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder for a BPE vocabulary file with word ends, byte-level symbols and lower-casing."""

    def __init__(self, rules: str) -> None:
        spec = json.loads(rules)
        model, before = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: name for name, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: name for name, i in self.special.items()}
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(before[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.symbols = dict(enumerate(byte_symbols()))
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.last = {name[:-len(self.end)]: i for name, i in self.ids.items() if name.endswith(self.end)}
        self.longest = max(map(len, self.ids))
        self._spines(merges)
        self.fits: dict[int, bool] = {}
        self.ids_of: dict[str, bytes] = {}
        self.name_of: dict[str, str] = {}

    def _spines(self, merges: list[tuple[str, str]]) -> None:
        """For each token the tokens at its right and left edge while it grows, with the rank that ends each."""
        n = max(self.ids.values()) + 1
        parts = {a + b: (self.ids[a], self.ids[b], rank) for rank, (a, b) in enumerate(merges)}
        made = {self.ids[name]: part for name, part in parts.items()}
        edges: list[list[list[tuple[int, int]]]] = [[], []]
        for side in (0, 1):
            for token in range(n):
                edge, until, at = [], _NEVER, token
                while True:
                    edge.append((at, until))
                    if at not in made:
                        break
                    until, at = made[at][2], made[at][side]
                edges[side].append(edge)
        depth = max(len(e) for side in edges for e in side)
        self.edge = np.full((2, n, depth, 2), -1, np.int64)
        for side in (0, 1):
            for token, edge in enumerate(edges[side]):
                self.edge[side, token, :len(edge)] = edge
        self.born = np.full(n + 1, -1, np.int64)
        for token, part in made.items():
            self.born[token] = part[2]
        keys = np.array([self.ids[a] * n + self.ids[b] for a, b in merges] or [-1], np.int64)
        order = np.argsort(keys)
        self.n, self.keys, self.key_rank = n, keys[order], order
        self.rank = {key: rank for rank, key in enumerate(keys.tolist())}
        self.made = [self.ids[a + b] for a, b in merges]
        self.products = np.array(self.made or [0], np.int64)

    def pairs_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merge rules leave each pair of tokens apart.

        At any time one token stands at the right edge of the left part and one
        at the left edge of the right part. The pair fails if the two coexist
        and have a merge that comes before either grows on; of equal ranks the
        merge further left comes first.
        """
        ok = np.ones(len(left), bool)
        a, b = self.edge[1, left], self.edge[0, right]
        for i in range(a.shape[1]):
            for j in range(b.shape[1]):
                x, x_until, y, y_until = a[:, i, 0], a[:, i, 1], b[:, j, 0], b[:, j, 1]
                both = np.flatnonzero((x >= 0) & (y >= 0) & (self.born[x] < y_until) & (self.born[y] < x_until))
                rank = self.ranks(x[both], y[both])
                ok[both[(rank < x_until[both]) & (rank <= y_until[both]) & (rank < _NEVER)]] = False
        return ok

    def propose(self, word: str) -> list[int]:
        """The longest entries from left to right; word is in symbols, without its word end."""
        ids, last, tokens, at, size = self.ids, self.last, [], 0, len(word)
        while at < size:
            if size - at <= self.longest and (token := last.get(word[at:])) is not None:
                tokens.append(token)
                break
            for end in range(min(size - 1, at + self.longest), at, -1):
                if (token := ids.get(word[at:end])) is not None:
                    tokens.append(token)
                    at = end
                    break
            else:
                at += 1
        return tokens

    def merge(self, word: str) -> list[int]:
        """Exact merging: again and again all pairs of the lowest rank, from left to right."""
        ids, n, rank = self.ids, self.n, self.rank.get
        tokens = [ids[symbol] for symbol in word[:-1] if symbol in ids] + [self.last[word[-1]]]
        ranks = [rank(a * n + b, _NEVER) for a, b in zip(tokens, tokens[1:])]
        while ranks and (least := min(ranks)) != _NEVER:
            made, at = self.made[least], ranks.index(least)
            while at >= 0:
                tokens[at:at + 2] = [made]
                del ranks[at]
                if at:
                    ranks[at - 1] = rank(tokens[at - 1] * n + made, _NEVER)
                if at < len(ranks):
                    ranks[at] = rank(made * n + tokens[at + 1], _NEVER)
                at = ranks.index(least, at) if least in ranks else -1
        return tokens

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens; _NEVER without a merge."""
        key = left * self.n + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_rank[at], _NEVER)

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """Exact merging of many short words at once: each round merges the first best pair of each."""
        ids, last = self.ids, self.last
        size = np.array([len(word) for word in words])
        width = int(size.max(initial=1)) + 1
        tokens = np.full((len(words), width), -1, np.int64)
        tokens[np.arange(width) < size[:, None]] = [
            i for word in words for i in (*map(ids.__getitem__, word[:-1]), last[word[-1]])]
        rank = self.ranks(tokens[:, :-1], tokens[:, 1:])
        rank[tokens[:, 1:] < 0] = _NEVER
        row, column = np.arange(len(words)), np.arange(width)
        while len(row):
            at = rank[row].argmin(axis=1)
            least = rank[row, at]
            row, at, least = row[least < _NEVER], at[least < _NEVER], least[least < _NEVER]
            tokens[row, at] = self.products[least]
            keep = column[:-1] + (column[:-1] > at[:, None])
            tokens[row, :-1] = np.take_along_axis(tokens[row], keep, 1)
            rank[row, :-1] = np.take_along_axis(rank[row], np.minimum(keep[:, :-1], width - 2), 1)
            rank[row, -1] = _NEVER
            for where in (at - 1, at):
                some = where >= 0
                r, c = row[some], where[some]
                rank[r, c] = np.where(tokens[r, c + 1] < 0, _NEVER, self.ranks(tokens[r, c], tokens[r, c + 1]))
        return [[i for i in found if i >= 0] for found in tokens.tolist()]

    def learn(self, chunks: set[str]) -> None:
        """Find the tokens of new space-free chunks of text."""
        pieces = {chunk: self.split.findall(chunk) for chunk in chunks if not (chunk.isascii() and chunk.isalpha())}
        words = chunks - pieces.keys()
        words |= set().union(*pieces.values()) - self.ids_of.keys()
        spelt = {word: word if word.isascii() and word.isprintable()
                 else word.encode().decode("latin-1").translate(self.symbols) for word in words}
        tokens = {word: self.propose(symbols) for word, symbols in spelt.items()}
        code = {word: [a * self.n + b for a, b in zip(t, t[1:])] for word, t in tokens.items() if len(t) > 1}
        if len(self.fits) > 2 * WORDS_KEPT:
            self.fits = {}
        new = set().union(*code.values()) - self.fits.keys()
        new = np.fromiter(new, np.int64, len(new))
        for at in range(0, len(new), 50_000):
            some = new[at:at + 50_000]
            self.fits.update(zip(some.tolist(), self.pairs_fit(some // self.n, some % self.n).tolist()))
        failing = [word for word, codes in code.items() if not all(map(self.fits.__getitem__, codes))]
        short = sorted((word for word in failing if len(spelt[word]) <= _SHORT), key=lambda w: len(spelt[w]))
        for at in range(0, len(short), 10_000):
            some = short[at:at + 10_000]
            tokens.update(zip(some, self.merge_short([spelt[word] for word in some])))
        for word in failing:
            if len(spelt[word]) > _SHORT:
                tokens[word] = self.merge(spelt[word])
        name = self.names.__getitem__
        for word, ids in tokens.items():
            self.ids_of[word] = pack(f"<{len(ids)}I", *ids)
            self.name_of[word] = " ".join(map(name, ids))
        for chunk, parts in pieces.items():
            self.ids_of[chunk] = b"".join(map(self.ids_of.__getitem__, parts))
            self.name_of[chunk] = " ".join(map(self.name_of.__getitem__, parts))

    def forget(self) -> None:
        """Drop all remembered words, so that an idle worker holds little memory."""
        self.ids_of, self.name_of, self.fits = {}, {}, {}

    def chunks(self, text: str) -> list[str]:
        """Space-free parts of a text after normalisation; special tokens stand for themselves."""
        if self.any_special and self.any_special.search(text):
            return [chunk for part in self.any_special.split(text) for chunk in ([part] if part in self.special else self.chunks(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return [*filter(None, _SPACES.split(text))] if _ODD_SPACES.search(text) else text.split()

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """The ids of each text (little-endian, 32 bits each) and the decoded text."""
        for group in _groups(texts):
            split = [self.chunks(text) for text in group]
            distinct = set().union(*split)
            new = distinct - self.ids_of.keys()
            if len(self.ids_of) + len(new) > WORDS_KEPT:
                self.ids_of, self.name_of, new = {}, {}, distinct
            self.learn(new - self.special.keys())
            for token in new & self.special.keys():
                self.ids_of[token], self.name_of[token] = pack("<I", self.special[token]), token
            for chunks in split:
                yield b"".join(map(self.ids_of.__getitem__, chunks)), " ".join(map(self.name_of.__getitem__, chunks))


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups of about a million characters, so that new words are tested together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > 1_000_000:
            yield group
            group, size = [], 0
    yield group


@functools.lru_cache(maxsize=1)
def _encoder(rules: str) -> WordBpe:
    return WordBpe(rules)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """docs plus ids (binary, four bytes a token) and decoded (the token strings joined by blanks).

    vocabulary is the path of a tokenizer file with word ends. Whole texts are
    encoded; a null or empty text has no tokens. Existing columns named ids or
    decoded are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())
    bounded_batches(docs.sparkSession)
    docs = docs.drop("ids", "decoded").withColumn(text, docs[text].cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(rules.value)
        for batch in batches:
            found = [*coder.encode([t.as_py() or "" for t in batch.column(text)])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([ids for ids, _ in found], pa.binary()),
                 pa.array([names for _, names in found], pa.string())],
                names=[*batch.schema.names, "ids", "decoded"])
        coder.forget()

    return docs.mapInArrow(encode, extended(docs, "ids binary, decoded string"))


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in the tokenizer folder (TOKENIZER_DIR unless given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests in place of ids and decoded text."""
    return encoded.withColumns({
        "n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256)}).drop("ids", "decoded")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_digests(encode_texts(docs, vocabulary_path())).drop("text")
