"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and
telephone numbers. The field scores whole candidate spans by features of the
span and its surroundings, and a dynamic program over spans of bounded length
chooses boundaries and kinds together. It is trained on pattern matches and on
looser spellings made from them, and adds what it finds between the patterns'
own spans, such as telephone numbers without a country code, addresses written
"name @ example.org" and numbers parted by other signs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import bounded_batches, extended
from wavelake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS, MAX_TOKENS, CERTAIN = 1500, 14, 0.7
"""Most texts to train on; tokens of a candidate span; probability from which a span is added."""

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3,}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_WORD = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*")
_GOES_ON = re.compile(r"[._%+@-][A-Za-z0-9]")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """(kind number, start, end) of all pattern matches, by kind and start, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((0, start, free))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))
    for chain in _DOTTED.finditer(text):
        parts = [*re.finditer("[0-9]+", chain[0])]
        for four in (parts[i:i + 4] for i in range(0, len(parts) - 3, 4)):
            if all(len(p[0].lstrip("0")) < 4 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                found.append((1, chain.start() + four[0].start(), chain.start() + four[-1].end()))
    for kind, pattern, least, most in ((2, _DIGITS, 13, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = _digits(match[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *match.span()))
    return found


def islands(text: str, reach: int = 3) -> Iterator[list[tuple[int, int]]]:
    """Token positions around digits and @, up to the next space; only there can a span have a score."""
    tokens: list[tuple[int, int]] = []
    end = 0
    for trigger in _TRIGGER.finditer(text):
        if trigger.start() < end:
            continue
        start = max(end, trigger.start() - 40)
        near = [m.span() for m in _TOKEN.finditer(text, start, min(len(text), trigger.start() + 80))]
        own = next(i for i, (_, b) in enumerate(near) if b > trigger.start())
        if tokens and near[max(0, own - reach)][0] > tokens[-1][1] + 3:
            yield tokens
            tokens = []
        last = min(own + 2 * reach, len(near))
        while 0 < last < len(near) and near[last][0] == near[last - 1][1]:
            last += 1
        for i in range(max(0, own - reach), last):
            if near[i][0] >= end:
                tokens.append(near[i])
        end = tokens[-1][1] if tokens else trigger.end()
    if tokens:
        yield tokens


def span_features(text: str, start: int, end: int) -> list[str]:
    """Properties of a whole candidate span and of the characters beside it."""
    span = text[start:end]
    digits = _digits(span)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "9", span))
    groups = re.sub(r"9+", lambda m: str(min(len(m[0]), 9)), shape)
    before, after = text[max(start - 1, 0):start], text[end:end + 1]
    words = _WORD.sub(lambda m: m[0] if m[0] == "at" else "w", span.replace("[.]", "."))
    goes_on = bool(_GOES_ON.match(text, end)), bool(_GOES_ON.match(text[max(start - 2, 0):start][::-1]))
    return ["any", f"words {words[:24]}", f"goes on {goes_on}", "groups " + groups[:24], "shape " + re.sub("9+", "9", shape)[:24], f"digits {min(len(digits), 20)}",
            f"letters {'a' in shape}", f"at {span.count('@')} dots {min(span.count('.'), 4)}",
            f"luhn {len(digits) > 12 and luhn(digits)}", f"before {before.isalnum()} {before in '+@.-_=/'}",
            f"after {after.isalnum()} {after in '@-_=/'}"]


class SegmentField:
    """Semi-Markov field over token sequences; tokens outside spans score zero."""

    def __init__(self) -> None:
        self.weight: dict[tuple[int, str], float] = {}

    def candidates(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
        found = []
        for i, (start, _) in enumerate(tokens):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                end = tokens[j][1]
                if j > i and tokens[j][0] - tokens[j - 1][1] > 1:
                    break
                if text[end - 1].isalnum() and end - start >= 7 and _TRIGGER.search(text, start, end):
                    found.append((i, j + 1, span_features(text, start, end)))
        return found

    def marginals(self, count: int, spans: list[tuple[int, int, list[str]]]) -> np.ndarray:
        """Probability of each candidate span for each kind, by forward and backward sums."""
        score = np.array([[sum(self.weight.get((kind, f), 0.0) for f in features) for kind in range(len(KINDS))]
                          for _, _, features in spans]).reshape(-1, len(KINDS))
        ahead, behind = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
        ahead[0] = behind[count] = 0.0
        ending: dict[int, list[int]] = {}
        starting: dict[int, list[int]] = {}
        for number, (i, j, _) in enumerate(spans):
            ending.setdefault(j, []).append(number)
            starting.setdefault(i, []).append(number)
        best = np.logaddexp.reduce(score, axis=1) if len(spans) else score
        for j in range(1, count + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[s][0]] + best[s] for s in ending.get(j, ()))])
        for i in range(count - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[s][1]] + best[s] for s in starting.get(i, ()))])
        edge = np.array([ahead[i] + behind[j] for i, j, _ in spans])
        return np.exp(score + edge[:, None] - ahead[count]) if len(spans) else score

    def fit(self, examples: list[tuple[str, list[Span]]], steps: int = 15_000, rate: float = 0.3) -> SegmentField:
        """Gradient ascent on the likelihood of the given spans; few examples are seen more often."""
        cases = []
        for text, gold in examples:
            for tokens in islands(text):
                spans = self.candidates(text, tokens)
                where = {(tokens[i][0], tokens[j - 1][1]): n for n, (i, j, _) in enumerate(spans)}
                cases.append((len(tokens), spans, [(where[a, b], kind) for kind, a, b in gold if (a, b) in where]))
        epochs = min(max(steps // max(len(cases), 1), 4), 20)
        for epoch in range(epochs):
            for count, spans, gold in cases:
                slope = -self.marginals(count, spans)
                for number, kind in gold:
                    slope[number, kind] += 1
                for number, kind in zip(*np.nonzero(np.abs(slope) > 1e-3)):
                    for feature in spans[number][2]:
                        key = (int(kind), feature)
                        self.weight[key] = self.weight.get(key, 0.0) + rate / (1 + 4 * epoch / epochs) * slope[number, kind]
        return self

    def find(self, text: str, taken: list[Span]) -> list[Span]:
        """The most probable spans that don't touch the ones taken."""
        found, edges = [], sorted((a, b) for _, a, b in taken)
        for tokens in islands(text):
            spans = self.candidates(text, tokens)
            if not spans:
                continue
            free = []
            for i, j, features in spans:
                near = bisect_right(edges, (tokens[j - 1][1], 0)) - 1
                if near < 0 or max(b for _, b in edges[max(0, near - 3):near + 1]) <= tokens[i][0]:
                    free.append((i, j, features))
            for number, kind in np.argwhere(self.marginals(len(tokens), free) >= CERTAIN) if free else ():
                i, j, _ = free[number]
                found.append((int(kind), tokens[i][0], tokens[j - 1][1]))
        return found


def looser_spellings(kind: int, value: str) -> list[str]:
    """Ways in which people write a match of a pattern so that the pattern misses it."""
    digits = _digits(value)
    if kind == 0:
        name, _, host = re.sub("[^A-Za-z0-9]?[0-9]+", "", value).partition("@")
        short, number = ".".join(host.split(".")[-2:]), digits[:2]
        others = [f"{name}@{short}", f"{name}.{name[::-1]}@{host}", f"{name[:4]}_{name[-1:]}{number}@{short}", f"{name}{number}@{host}"]
        parts = [address.partition("@") for address in [value, *(others[len(name) % 2::2] if name and "." in short else [])]]
        return [user + sign + host for user, _, host in parts for sign in (" @ ", "@ ", "(at)", " [at] ")] + [
            f"{user}@{host.replace('.', '[.]')}" for user, _, host in parts]
    if kind == 1:
        return [value.replace(".", "[.]"), value.replace(".", " . ")]
    if kind == 2:
        return [sign.join(re.findall(".{1,4}", digits)) for sign in (".", "/", " - ")]
    local = value.partition(" ")[2]
    return [spelling for spelling in (local, "-".join(re.findall("[0-9]+", local)), ".".join(re.findall("[0-9]+", local)))
            if len(_digits(spelling)) >= 7]


def training_examples(texts: list[str]) -> list[tuple[str, list[Span]]]:
    """Texts with their pattern matches, and the same matches in looser spellings as further texts."""
    examples = []
    for text in texts:
        spans = pattern_spans(text)
        examples.append((text, spans))
        for kind, start, end in spans:
            left, right = text[max(0, start - 30):start], text[end:end + 30]
            if not _TRIGGER.search(left + right):
                examples += [(left + spelling + right, [(kind, len(left), len(left) + len(spelling))])
                             for spelling in looser_spellings(kind, text[start:end])]
    return examples


def fit_field(docs: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS) -> SegmentField:
    """A field trained on at most ``texts`` distinct passages with digits or @, from about as many documents.

    Documents and passages of the smallest hashes are taken, so copies count once.
    """
    near = F.regexp_extract_all(F.col(text), F.lit(r"(?s)(.{0,60}[0-9@].{0,90})"), F.lit(1))
    docs = docs.select(text).where(F.col(text).rlike(_TRIGGER.pattern))
    share = min(texts / max(docs.count(), 1), 1.0)
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < share * (1 << 30))
    sample = chosen.select(F.explode(near).alias("near")).distinct()
    rows = sample.orderBy(F.xxhash64("near"), "near").limit(texts).collect()
    return SegmentField().fit(training_examples([row.near for row in rows]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(set(spans)))


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base string, spans string"


def find_personal_data(docs: DataFrame, field: SegmentField, text: str = "text") -> DataFrame:
    """docs without the text, plus what it holds.

    Adds the number of pattern matches by kind, base (those matches as
    kind:start:end in code points) and spans (with the field's own). Whole texts
    are searched; null and empty texts hold nothing. Existing columns of these
    names are replaced.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = [column.split()[0] for column in FOUND.split(", ")]
    docs = docs.drop(*names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, spans = [], [], []
            for value in batch[text]:
                value = value.as_py() or ""
                known = pattern_spans(value) if _TRIGGER.search(value) else []
                own = shared.value.find(value, known) if _TRIGGER.search(value) else []
                counts.append([sum(kind == k for kind, _, _ in known) for k in range(len(KINDS))])
                base.append(_listed(known))
                spans.append(_listed(known + own))
            kept = [name for name in batch.schema.names if name != text]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))),
                 pa.array(base, pa.string()), pa.array(spans, pa.string())], names=[*kept, *names])

    return docs.mapInArrow(find, extended(docs.drop(text), FOUND))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))
    return found.withColumn("base_sha256", F.sha2(F.col("base").cast("binary"), 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
