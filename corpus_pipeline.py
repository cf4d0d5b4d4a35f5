"""Prepares a document corpus for training a language model, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; run() writes
every stage's result to the shared folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.decontamination import drop_contaminated
from wavelake.llm.exact_dedup import drop_exact_copies
from wavelake.llm.quality import fit_quality, held_out, score_quality
from wavelake.llm.rows import stored
from wavelake.llm.simhash import drop_near_copies
from wavelake.llm.word_bpe import encode_texts, vocabulary_path
from wavelake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text", "n_chars")
    return score_quality(whole, model).where("predicted = 1").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (four bytes each) and decoded tokens of each document, in place of its text."""
    encoded = encode_texts(docs, vocabulary_path())
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("SimHash near-dedup", keep_dissimilar),
    ("benchmark decontamination", keep_unseen),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in data_dir."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
