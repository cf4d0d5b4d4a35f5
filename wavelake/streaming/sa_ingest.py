"""Streaming ingest of SA staging rows into the current per-facility table.

Each micro-batch is appended to a folder of pending rows. When all files that
have arrived are read, the pending batches are merged at once into the stored
current table, with the same latest-row-per-key rule as the batch merge, so a
run writes each wave once, however many batches it took. The merge is
idempotent and starts after the last batch known to be merged: a stop before
or after it neither loses a row nor counts one twice, and the checkpoint
guarantees no file is skipped. Rows that arrive late, even after newer waves,
still replace the stored row when their ``loaded_at`` is later; nothing is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wavelake.plans.upserts import (
    SA_CURRENT_COLUMNS, SA_NAMESPACE, apply_sa_batch, sa_canonical_rows, sa_current,
)
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.streaming.sources import checkpoint_for, stream_table

FILES_PER_BATCH = 64
BATCH, MERGED = "_batch", "merged_batch"
STREAM_CURRENT_TABLE = "sa_current_stream"
STREAM_QUARANTINE_TABLE = "sa_quarantine_stream"


def collect_batches(stream: DataFrame, checkpoint: str) -> str:
    """Append every available file's rows to the checkpoint's pending folder, and return that.

    A replayed batch may be there twice, under the same number.
    """
    pending = f"{checkpoint}-pending"

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn(BATCH, F.lit(number).cast("long")).write.mode("append").partitionBy(BATCH).parquet(pending)

    query = (stream.writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return pending


def merge_pending(wh: Warehouse, pending: str, schema: StructType) -> None:
    """Merge the batches that came after the last merged one."""
    merged = -1
    if wh.exists(SA_NAMESPACE, STREAM_CURRENT_TABLE):
        merged = int(wh.property(SA_NAMESPACE, STREAM_CURRENT_TABLE, MERGED) or -1)
    try:
        stored = StructType([*schema.fields, StructField(BATCH, LongType())])
        rows = wh.spark.read.schema(stored).parquet(pending).where(F.col(BATCH) > merged)
    except AnalysisException:
        return  # no file has arrived yet
    last = rows.agg(F.max(BATCH)).first()[0]
    if last is None:
        return
    apply_sa_batch(wh, rows.drop(BATCH), current_table=STREAM_CURRENT_TABLE, quarantine_table=STREAM_QUARANTINE_TABLE)
    if wh.exists(SA_NAMESPACE, STREAM_CURRENT_TABLE):
        wh.set_property(SA_NAMESPACE, STREAM_CURRENT_TABLE, MERGED, str(last))


def run_sa_ingest(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    """Merge every file that has arrived since the last run, then stop."""
    merge_pending(wh, collect_batches(stream, checkpoint), stream.schema)


def stream_sa_wave_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered SA rows into the current table and return it."""
    wh = Warehouse.for_input(spark, data_dir)
    empty = sa_current(sa_canonical_rows(read_table(spark, data_dir, "sa_responses"))).limit(0)
    checkpoint = checkpoint_for(wh, SA_NAMESPACE, STREAM_CURRENT_TABLE, empty, "sa_ingest",
                                partition_by=("wave_year",))
    run_sa_ingest(wh, stream_table(spark, data_dir, "sa_responses",
                                  max_files_per_trigger=FILES_PER_BATCH),
                  checkpoint)
    return wh.table(SA_NAMESPACE, STREAM_CURRENT_TABLE).select(*SA_CURRENT_COLUMNS)
