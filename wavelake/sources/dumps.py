"""Audit dumps: rows written as JSON lines before and after a transform.

JSON repeats every column name in every row, so dumps are stored gzipped;
Spark and other readers of JSON lines unpack them by their file names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

RUN_STAMP_FORMAT = "%Y_%m_%d_%H_%M_%S"


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Folder name for one run: the run's UTC time, down to microseconds so
    two runs in the same second still get their own folders."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"{now.strftime(RUN_STAMP_FORMAT)}_{now.microsecond:06d}"


def write_json_lines(df: DataFrame, path: str) -> str:
    """One JSON object per row, NULL fields written out, never overwriting."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path, compression="gzip")
    return path


def run_stamped_dump(df: DataFrame, root: str, stamp: str | None = None) -> str:
    """Write ``df`` under ``root/<run time>/``, keeping earlier runs."""
    return write_json_lines(df, f"{root.rstrip('/')}/{stamp or run_stamp()}")
