"""Exact deduplication with stateful streaming.

Documents arrive as digests. The stream's state, kept on disk by digest and
never expired, holds how often a text was seen and the best row for it: its
length, id and place in storage. After the stream has taken all arrivals, the
full text of every hit is compared with the text of the row that stays, so a
digest shared by different texts never removes a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.rows import FILE, ROW, addressed, run_folder, stored, text_of
from wavelake.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # many small state partitions: no space reserved ahead, and only changes are saved after each batch
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def without_space(text: Column) -> Column:
    """text without blanks, tabs and line breaks."""
    for char in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _best() -> Column:
    """Of equal texts the longest original, then the smallest id (null last), then the first in storage."""
    return F.max(F.struct("length", F.col("id").isNotNull().alias("known"), F.bitwise_not("id").alias("less"),
                          F.bitwise_not(FILE).alias("file"), F.bitwise_not(ROW).alias("row"))).alias("best")


def _keeper() -> list[Column]:
    return [F.bitwise_not(f"best.{part}").alias(name) for part, name in
            (("less", "keep_id"), ("file", "keep_file"), ("row", "keep_row"))]


def digest_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """State of the stream after all stored arrivals: best row and group size by digest.

    A later call with the same folders takes only new arrival files and goes on
    from the state that the first one left.
    """
    spark = arrivals.sparkSession
    state, before = f"{folder}/state", {key: spark.conf.get(key, None) for key in STATE_CONF}

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/batch={number}")

    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals")
        groups = stream.groupBy("digest").agg(_best(), F.count("*").alias("group_size"))
        groups.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True).option(
            "checkpointLocation", f"{folder}/progress").start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = spark.read.schema(groups.schema).parquet(f"{state}/batch=*")
    return found.groupBy("digest").agg(F.max(F.struct("group_size", "best")).alias("last")).select(
        "digest", "last.*")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal if they are so without white space; null counts as empty.
    Returns the integer id, keep_id, group_size, kept, text_sha256 and the row's
    place in storage. Exactly one row of a group stays, also among rows with
    repeated or null ids. Other columns of docs are not read; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    docs = addressed(docs)
    plain = docs.select(FILE, ROW, F.col(id_column).cast("long").alias("id"), text_of(docs, text).alias("text"))
    plain = plain.select(FILE, ROW, "id", F.char_length("text").cast("long").alias("length"),
                         without_space(F.col("text")).alias("plain"))
    folder = run_folder(spark, "exact-dedup")
    rows = plain.select(FILE, ROW, "id", "length", digest(F.col("plain")).alias("digest"),
                        sha256(F.col("plain")).alias("text_sha256"))
    rows.write.parquet(f"{folder}/arrivals")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/arrivals")
    if rows.isEmpty():
        groups = rows.groupBy("digest").agg(_best(), F.count("*").alias("group_size"))
    else:
        groups = digest_state(rows, folder)
    groups = groups.select("digest", "group_size", *_keeper())

    # full texts of the hits, beside that of the row that stays
    hits = plain.select(FILE, ROW, "id", "length", digest(F.col("plain")).alias("digest"), "plain").join(
        groups.where("group_size > 1").hint("shuffle_hash"), "digest")
    stays = (F.col(FILE) == F.col("keep_file")) & (F.col(ROW) == F.col("keep_row"))
    firsts = hits.where(stays).select("digest", F.col("plain").alias("first"))
    clashing = stored(hits.where(~stays).join(firsts, "digest").where("plain <> first")
                      .select("digest").distinct(), "digest-clashes")
    out = rows.join(groups, "digest")
    if not clashing.isEmpty():
        apart = hits.drop("group_size", "keep_id", "keep_file", "keep_row").join(clashing, "digest")
        best = apart.groupBy("digest", "plain").agg(_best(), F.count("*").alias("group_size")).select(
            "digest", "plain", "group_size", *_keeper())
        apart = apart.join(best, ["digest", "plain"]).withColumn("text_sha256", sha256(F.col("plain")))
        out = out.join(clashing, "digest", "left_anti").unionByName(apart.drop("plain"))
    return out.select(F.col("id").alias(id_column), "keep_id", "group_size", stays.alias("kept"),
                      "text_sha256", FILE, ROW)


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_copies(read_table(spark, data_dir, "documents")).drop(FILE, ROW)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """docs with one row of each group of equal texts."""
    docs = addressed(docs)
    dropped = exact_copies(docs).where("not kept").select(FILE, ROW)
    return docs.join(dropped, [FILE, ROW], "left_anti").drop(FILE, ROW)
