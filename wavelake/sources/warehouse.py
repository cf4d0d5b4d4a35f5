"""Stored tables and views in namespaces, written as immutable versions.

Each save writes a new folder and then points the catalog table at it, so a
reader sees either the old or the new rows, never a half-written table:
"create if needed, truncate, write" becomes "write a new version, switch the
table to it". Versions that a run wrote and replaced itself are removed once
they have been out of use for a while; those of earlier runs are left to the
folder's owner. Tables are Parquet with their folders
below the warehouse root, which on a cluster is shared storage. The definition
of each table and view is kept there too, so a later session finds them again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.session import shared_dir


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Namespaces, tables and views below one root folder.

    ``prefix`` is prepended to every namespace so several warehouses can share
    one session catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, name: str = "wavelake") -> "Warehouse":
        """A warehouse for the tables derived from one input folder.

        It lives in the session's shared folder, and its namespaces carry a
        short digest of the input path so different inputs never mix.
        """
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
        wh = cls(spark, f"{shared_dir(spark)}/{name}/{digest}", prefix=f"w{digest}_")
        session = (spark.sparkContext.applicationId, wh.root)
        if session not in cls._restored:
            cls._restored.add(session)
            wh.restore()
        return wh

    # -- catalog entries kept beside the data -------------------------------
    _restored: set[tuple[str, str]] = set()
    ENTRY = "ns string, name string, at bigint, ddl string, partitions array<string>"

    def _record(self, ns: str, name: str) -> None:
        """Keep a table's or view's definition below the root, after its data was written."""
        full = self.name(ns, name)
        ddl = self.spark.sql(f"SHOW CREATE TABLE {full}").first()[0]
        partitions = []
        if "PARTITIONED BY" in ddl:
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {full}").collect():
                column, _, value = spec.partition("=")
                spec = f"{_quote(column)} = {value!r}"
                rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full} PARTITION ({spec})").collect()
                place = next(r[1] for r in rows if r[0] == "Location")
                partitions.append(f"PARTITION ({spec}) LOCATION '{place}'")
        entry = {"ns": ns, "name": name, "at": time.time_ns(), "ddl": ddl, "partitions": partitions}
        # written under a hidden name first, so that no reader finds half an entry
        file, hidden = (self._path(f"{self.root}/_entries/{dot}{entry['at']}-{uuid.uuid4().hex}.json") for dot in ("", "."))
        files = file.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(hidden)
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()
        files.rename(hidden, file)
        self._retire(ns, name, ddl + " ".join(partitions))

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    # -- versions out of use ------------------------------------------------
    KEEP_SECONDS = 3600.0
    """How long a replaced version stays, for readers that still hold it."""
    _written: dict[tuple[str, str, str], dict[str, float | None]] = {}
    """Version folders that this process wrote, by table, and since when they have been replaced."""

    def _retire(self, ns: str, table: str, definition: str) -> None:
        """Note which of this run's versions the table's definition no longer names; remove the old ones."""
        versions = self._written.get((self.root, ns, table), {})
        for folder, since in list(versions.items()):
            if folder.rsplit("/", 1)[1] in definition:
                versions[folder] = None
            elif since is None:
                versions[folder] = since = time.monotonic()
            if since is not None and time.monotonic() - since >= self.KEEP_SECONDS:
                path = self._path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                del versions[folder]

    def restore(self) -> None:
        """Bring back the tables and views that earlier sessions stored below the root."""
        try:
            entries = self.spark.read.schema(self.ENTRY).json(f"{self.root}/_entries")
        except AnalysisException:
            return
        last = entries.groupBy("ns", "name").agg(F.max(F.struct("at", "ddl", "partitions")).alias("last"))
        for row in sorted(last.collect(), key=lambda r: r["last"]["at"]):
            if self.exists(row["ns"], row["name"]):
                continue
            self.namespace(row["ns"])
            self.spark.sql(row["last"]["ddl"])
            for partition in row["last"]["partitions"] or []:
                self.spark.sql(f"ALTER TABLE {self.name(row['ns'], row['name'])} ADD IF NOT EXISTS {partition}")

    # -- namespaces ---------------------------------------------------------
    def namespace(self, ns: str) -> str:
        """Create the namespace if absent; return its catalog name."""
        db = f"{self.prefix}{ns}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{self.root}/{ns}.db'")
        return db

    def name(self, ns: str, table: str) -> str:
        return f"{_quote(self.prefix + ns)}.{_quote(table)}"

    # -- tables -------------------------------------------------------------
    def exists(self, ns: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.prefix}{ns}.{table}")

    def table(self, ns: str, table: str) -> DataFrame:
        return self.spark.table(self.name(ns, table))

    def _new_folder(self, ns: str, table: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        folder = f"{self.root}/{ns}.db/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault((self.root, ns, table), {})[folder] = None
        return folder

    OPEN_FILES = 16
    """Partitions that a task writes side by side; with more, it sorts its rows by partition."""

    def _write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a new folder of Parquet files.

        Zstandard halves hexadecimal keys, which take most of the space of the
        keyed tables. A task keeps one file open per partition, as sorting by
        partition would hold all its rows in memory.
        """
        writer = df.write.format("parquet").mode("errorifexists").option("compression", "zstd")
        if not partition_by:
            writer.save(path)
            return
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, max(int(before), self.OPEN_FILES))
        try:
            writer.partitionBy(*partition_by).save(path)
        finally:
            self.spark.conf.set(setting, before)

    SORT_ROWS, SPREAD_ROWS = 2_000_000, 100_000
    """Rows that a task sorts at most, and those worth a task of their own while cores are free."""

    def _sorted(self, df: DataFrame, sort_by: Sequence[str], rows: int) -> DataFrame:
        """``df`` in global order, sorted by as many tasks as ``rows`` rows need.

        Sorted rows take the same memory however well their shuffled bytes are
        packed, so the tasks aren't sized by those bytes.
        """
        cores = self.spark.sparkContext.defaultParallelism
        tasks = max(-(-rows // self.SORT_ROWS), min(rows // self.SPREAD_ROWS, cores), 1)
        return df.repartitionByRange(tasks, *sort_by).sortWithinPartitions(*sort_by)

    def save(self, df: DataFrame, ns: str, table: str, partition_by: Sequence[str] = (),
             sort_by: Sequence[str] = (), rows: int | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``ns.table`` and return the table.

        ``sort_by`` orders the stored rows globally (a range shuffle); pass a
        unique tiebreaker last so one hot value cannot fill one partition.
        ``rows`` is the greatest number of rows that ``df`` may have, counted if
        it isn't given.
        """
        self.namespace(ns)
        path = self._new_folder(ns, table)
        if sort_by and not partition_by:
            df = self._sorted(df, sort_by, df.count() if rows is None else rows)
        self._write(df, path, partition_by)
        self._point(ns, table, path, df, partition_by)
        self._record(ns, table)
        return self.table(ns, table)

    def save_partitions(self, df: DataFrame, ns: str, table: str, column: str,
                        values: Sequence) -> DataFrame:
        """Replace only the partitions ``column`` = ``values`` of a table
        partitioned by ``column``; ``df`` holds the new rows of exactly those
        partitions (at least one row each).

        The rows are written to a new folder and each touched partition is
        pointed at its new subfolder, so a merge that touches one wave
        rewrites that wave only, and every partition switches atomically.
        Partitions not listed keep their folders.
        """
        if not self.exists(ns, table):
            return self.save(df, ns, table, partition_by=[column])
        self.namespace(ns)
        path = self._new_folder(ns, table)
        self._write(df, path, [column])
        full = self.name(ns, table)
        for value in values:
            spec = f"{_quote(column)} = {value!r}"
            self.spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS PARTITION ({spec})")
            self.spark.sql(f"ALTER TABLE {full} PARTITION ({spec}) "
                           f"SET LOCATION '{path}/{column}={value}'")
        self.spark.catalog.refreshTable(f"{self.prefix}{ns}.{table}")
        self._record(ns, table)
        return self.table(ns, table)

    def _point(self, ns: str, table: str, path: str, df: DataFrame,
               partition_by: Sequence[str]) -> None:
        """Point the catalog table at a freshly written version folder.

        An unpartitioned table with an unchanged schema just moves its
        location. A partitioned table is re-created, because its partitions
        are tracked in the catalog with their own (old) locations. Dropping
        an external table forgets the entry, never the files. Table
        properties set by this class carry over.
        """
        full = self.name(ns, table)
        props: dict[str, str] = {}
        if self.exists(ns, table):
            old = {f.name: f.dataType for f in self.spark.table(full).schema.fields}
            new = {f.name: f.dataType for f in df.schema.fields}
            if old == new and not partition_by:
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"{self.prefix}{ns}.{table}")
                return
            props = self.properties(ns, table)
            self.spark.sql(f"DROP TABLE {full}")
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}"
                            for f in df.schema.fields)
        parts = ""
        if partition_by:
            parts = " PARTITIONED BY (" + ", ".join(_quote(c) for c in partition_by) + ")"
        extra = ""
        if props:
            extra = " TBLPROPERTIES (" + ", ".join(
                f"'{k}' = '{v}'" for k, v in props.items()) + ")"
        self.spark.sql(
            f"CREATE TABLE {full} ({columns}) USING parquet{parts} LOCATION '{path}'{extra}")
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{self.prefix}{ns}.{table}")

    PROPERTY_PREFIX = "wavelake."

    def properties(self, ns: str, table: str) -> dict[str, str]:
        """This package's properties of a table (keys without the prefix)."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(ns, table)}").collect()
        return {r[0]: r[1] for r in rows if r[0].startswith(self.PROPERTY_PREFIX)}

    def property(self, ns: str, table: str, key: str) -> str | None:
        return self.properties(ns, table).get(self.PROPERTY_PREFIX + key)

    def set_property(self, ns: str, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(ns, table)} SET TBLPROPERTIES "
                       f"('{self.PROPERTY_PREFIX}{key}' = '{value}')")
        self._record(ns, table)

    def location(self, ns: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(ns, table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"{ns}.{table} has no location")

    def register(self, ns: str, table: str, path: str) -> DataFrame:
        """Expose existing Parquet data in place as a catalog table."""
        self.namespace(ns)
        full = self.name(ns, table)
        if self.exists(ns, table):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{self.prefix}{ns}.{table}")
        else:
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        self._record(ns, table)
        return self.table(ns, table)

    # -- views --------------------------------------------------------------
    def create_view(self, ns: str, view: str, body_sql: str) -> DataFrame:
        """Create or replace a stored view; ``body_sql`` names stored tables."""
        self.namespace(ns)
        full = self.name(ns, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {body_sql}")
        self._record(ns, view)
        return self.spark.table(full)

    # -- scratch folders for dumps and checkpoints --------------------------
    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
