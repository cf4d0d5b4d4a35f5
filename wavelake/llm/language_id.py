"""Language of web pages by Bayesian fusion of evidence.

A page's text gives a likelihood for each language. Grouped sums of these give
what a declared markup language and an address suffix say about the language,
and priors for each host, which lean on the priors of its domain and of all
pages where the host has few pages. The posterior multiplies all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import bounded_batches, stored
from wavelake.llm.url_rules import with_address_parts
from wavelake.llm.words import LOWER, text_bytes
from wavelake.sources.tables import read_table

TRAINING_TEXTS = 2000
"""Most documents of known language that the text model is fitted on."""
GRAMS, TEXT_TRUST, LEAN = 1 << 14, 0.1, 5.0
"""Buckets of byte triples; weight of one triple, as neighbours aren't independent; pages a parent prior counts for."""


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each byte triple."""
    data, bounds = text_bytes(texts)
    data = LOWER[data].astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> np.uint32(18)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = text[:-2] == text[2:]
    return code[whole].astype(np.int64), text[:-2][whole]


def _slices(column: pa.Array, rows: int = 200) -> Iterator[pa.Array]:
    return (column.slice(at, rows) for at in range(0, max(len(column), 1), rows))


UNKNOWN = {"lang": "string", "probability": "double", "text_lang": "string", "declared": "string", "host": "string"}


class TextModel:
    """Log-probability of byte triples in each language."""

    def __init__(self, texts: list[str], languages: list[str]) -> None:
        self.languages = sorted(set(languages))
        counts = np.ones((len(self.languages), GRAMS))
        for number, language in enumerate(self.languages):
            own = [t for t, known in zip(texts, languages) if known == language]
            for part in _slices(pa.array(own, pa.string())):
                counts[number] += np.bincount(_grams(part)[0], minlength=GRAMS)
        self.table = np.log(counts / counts.sum(axis=1, keepdims=True))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Likelihood of each text in each language, scaled to sum to one; equal for empty texts."""
        code, text = _grams(texts)
        score = np.stack([np.bincount(text, row[code], len(texts)) for row in self.table], axis=1) * TEXT_TRUST
        score = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))
        return score / score.sum(axis=1, keepdims=True)


def fit_text_model(docs: DataFrame, rows: int = TRAINING_TEXTS) -> TextModel:
    """A text model from about ``rows`` distinct texts with a known language, spread evenly over the languages.

    The texts of each language with the smallest hashes are taken, and all texts of a rare one.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return TextModel([], [])
    share = F.create_map(*[F.lit(part) for lang, count in counts.items() for part in (lang, min(rows / len(counts) / count, 1.0))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    sample = chosen.distinct().orderBy("lang", "text").collect()
    return TextModel([r.text for r in sample], [r.lang for r in sample])


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags. A tag that isn't closed is text."""
    return F.regexp_replace(html, r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>", " ")


def _smoothed(rows: DataFrame, key: str, languages: range) -> DataFrame:
    """Sums of text shares by key, combined before the shuffle."""
    return rows.groupBy(key).agg(F.array(*[F.sum(F.col("share")[i]) for i in languages]).alias(f"{key}_sums"))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """One row per page: page_id, lang, probability, text_lang, declared and host.

    pages has page_id, url and html, each of which may be null: a missing piece
    of evidence says nothing, and a page without any gets the most common
    language. Ties go to the first language by name. A page's own text never
    counts towards the priors it is judged with. Other columns are not read.
    """
    spark, languages = pages.sparkSession, range(len(model.languages))
    if not languages:
        return pages.select("page_id", *[F.lit(None).cast(kind).alias(name) for name, kind in UNKNOWN.items()])
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    parts = with_address_parts(pages.select("page_id", "url", "html"))
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    parts = parts.select(
        "page_id", "host", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.element_at(labels, -1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^<>]*\slang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        visible_text(F.col("html")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = np.concatenate([shared.value.shares(part) for part in _slices(batch["text"])])[:batch.num_rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(share.tolist(), pa.list_(pa.float64()))],
                                             [*batch.schema.names[:5], "share"])

    kind = pages.schema["page_id"].dataType.simpleString()
    read_rows = stored(parts.mapInArrow(
        read, f"page_id {kind}, host string, domain string, suffix string, declared string, share array<double>"), "page-text")
    rows, total = read_rows, read_rows.agg(*[F.sum(F.col("share")[i]) for i in languages]).first()
    total = [x or 0.0 for x in total]
    for key in ("host", "domain", "suffix", "declared"):
        rows = rows.join(_smoothed(read_rows, key, languages), key)
    weights = []
    for i in languages:
        own, prior = F.col("share")[i], F.lit((total[i] + 1) / (sum(total) + len(languages)))
        for key in ("domain", "host"):
            others = [F.col(f"{key}_sums")[j] - F.col("share")[j] for j in languages]
            prior = (F.greatest(others[i], F.lit(0.0)) + LEAN * prior) / (sum(others[1:], others[0]) + LEAN)
        evidence = F.log(F.greatest(own, F.lit(1e-12))) + F.log(prior)
        for key in ("suffix", "declared"):
            seen = F.greatest(F.col(f"{key}_sums")[i] - own, F.lit(0.0))
            evidence += F.when(F.col(key) == "", 0.0).otherwise(F.log((seen + 1) / (total[i] + len(languages))))
        weights.append(evidence)
    rows = rows.withColumn("weight", F.array(*weights))
    names, best = F.array(*map(F.lit, model.languages)), F.array_max("weight")
    spread = F.aggregate("weight", F.lit(0.0), lambda sum_, w: sum_ + F.exp(w - best))
    return rows.select("page_id", names[F.array_position("weight", best).cast("int") - 1].alias("lang"),
                       (1 / spread).alias("probability"),
                       names[F.array_position("share", F.array_max("share")).cast("int") - 1].alias("text_lang"),
                       "declared", "host")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every crawled page."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)
