"""Streaming reads of delivered Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wavelake.sources.tables import table_path, with_position
from wavelake.sources.warehouse import Warehouse


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A delivered table read as a stream of its files.

    The path is given to the file source as a glob that matches exactly the
    table's path (its last character in brackets): the source then accepts a
    table delivered as a single file as well as a folder of files, without
    listing the files on the driver first. Each row carries its delivered
    position. The schema is read from the table,
    since streaming reads do not infer one.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_position(reader.parquet(f"{path[:-1]}[{path[-1]}]"))


def checkpoint_for(wh: Warehouse, ns: str, table: str, empty: DataFrame, name: str,
                   partition_by: tuple[str, ...] = ()) -> str:
    """The checkpoint folder that belongs to a stream's target table.

    A stream's progress and its target table must move together: the
    checkpoint says which files are already merged into the table. The
    checkpoint folder is therefore recorded as a property of the target table,
    created (empty, with the target schema) on first use. If the table is
    gone, so is the record, and the stream starts over from a new checkpoint
    instead of skipping files whose rows the table no longer holds.
    """
    if not wh.exists(ns, table):
        wh.save(empty, ns, table, partition_by=partition_by)
    checkpoint = wh.property(ns, table, "checkpoint")
    if checkpoint is None:
        checkpoint = wh.folder("checkpoints", name, uuid.uuid4().hex)
        wh.set_property(ns, table, "checkpoint", checkpoint)
    return checkpoint
