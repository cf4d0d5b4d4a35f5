"""Delivered survey CSV files, one row per physical line.

Files arrive as (file_name, line_no, line) rows, ``survey/year/file.csv``,
with line 1 the header. Headers drift between years in order, case and
spelling, so each file's header is parsed into column positions once (one
small row per file) and joined to that file's data lines; every data line is
then split and typed with native expressions. Lines never leave Spark, and
the only shuffle is the join with the per-file header table, which adaptive
execution broadcasts when (and only when) it is small.
"""

from __future__ import annotations

import operator
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.functions import is_integer_token, parse_integer, unquote
from wavelake.session import shared_dir
from wavelake.surveys import MH_ANSWERS, SA_ANSWERS, sa_spellings


@dataclass(frozen=True)
class WaveLayout:
    """Canonical columns of one survey's files and the header names accepted
    for each (lower case). ``text`` columns stay strings; the rest are BIGINT."""

    survey: str
    id_column: str
    text: tuple[str, ...]
    columns: tuple[str, ...]
    spellings: dict[str, tuple[str, ...]]

    @property
    def prefix(self) -> str:
        return f"{self.survey}/"

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.text)


def _mh_layout() -> WaveLayout:
    cols = ("caseid", "lst", *MH_ANSWERS)
    return WaveLayout("mh", "caseid", ("lst",), cols, {c: (c,) for c in cols})


def _sa_layout() -> WaveLayout:
    cols = ("source_id", "state", *SA_ANSWERS)
    spellings = {"source_id": ("source_id", *dict.fromkeys(sa_spellings("caseid")))}
    for c in cols[1:]:
        spellings[c] = tuple(dict.fromkeys((c, *sa_spellings(c))))
    return WaveLayout("sa", "source_id", ("state",), cols, spellings)


MH_LAYOUT = _mh_layout()
SA_LAYOUT = _sa_layout()
LAYOUTS = (MH_LAYOUT, SA_LAYOUT)


def _clean(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _wave_year(file_name: Column) -> Column:
    return F.element_at(F.split(file_name, "/"), 2).try_cast("int")


def _header_names(clean: Column) -> Column:
    return F.transform(F.split(clean, ",", -1), lambda n: F.trim(n))


def _position(names_lower: Column, spellings: tuple[str, ...]) -> Column:
    """1-based position of the first header name among ``spellings``; NULL if none."""
    hits = [F.nullif(F.array_position(names_lower, s), F.lit(0)) for s in spellings]
    return (hits[0] if len(hits) == 1 else F.coalesce(*hits)).cast("int")


def headers(lines: DataFrame, layout: WaveLayout) -> DataFrame:
    """One row per file of the survey: field count and canonical positions."""
    head = lines.where(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") == 1))
    names = head.select("file_name", _header_names(_clean(F.col("line"))).alias("_names"))
    lower = F.transform(F.col("_names"), lambda n: F.lower(n))
    return names.select(
        "file_name", "_names", F.size("_names").alias("_width"),
        *[_position(lower, layout.spellings[c]).alias(f"_pos_{c}") for c in layout.columns])


def _field(fields: Column, pos: Column) -> Column:
    """Trimmed, unquoted field at ``pos``; NULL if absent or empty."""
    raw = F.try_element_at(fields, pos)
    value = unquote(F.trim(raw))
    return F.when(value != "", value)


def parse_lines(lines: DataFrame, layout: WaveLayout) -> DataFrame:
    """Every non-header line of the survey's files with its parse results.

    Columns: file_name, line_no, wave_year, _empty, _fits (field count equals
    the header's), _rejected (non-integer tokens in numeric columns), then
    every canonical column typed.
    """
    body = lines.where(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") != 1))
    body = body.select("file_name", "line_no", _clean(F.col("line")).alias("_clean"))
    joined = body.join(headers(lines, layout), "file_name", "left")
    fields = F.split(F.col("_clean"), ",", -1)
    empty = F.col("_clean") == ""
    fits = (~empty) & (F.size(fields) == F.col("_width"))
    text = {c: _field(fields, F.col(f"_pos_{c}")) for c in layout.columns}
    rejected = {c: F.when(fits & text[c].isNotNull() & ~is_integer_token(text[c]), 1).otherwise(0)
                for c in layout.numeric}
    typed = [(text[c] if c in layout.text else parse_integer(text[c])).alias(c)
             for c in layout.columns]
    return joined.select(
        "file_name", "line_no", _wave_year(F.col("file_name")).alias("wave_year"),
        empty.alias("_empty"), F.coalesce(fits, F.lit(False)).alias("_fits"),
        reduce(operator.add, rejected.values()).alias("_rejected"),
        *[flag.alias(f"_rej_{c}") for c, flag in rejected.items()],
        "_clean", *typed)


def accepted(parsed: DataFrame, layout: WaveLayout) -> DataFrame:
    """Typed staging rows: one per data line whose field count fits its header."""
    return parsed.where(F.col("_fits")).select("file_name", "line_no", "wave_year",
                                               *layout.columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Non-empty data lines whose field count differs from their header's."""
    return parsed.where(~F.col("_empty") & ~F.col("_fits")).select(
        "file_name", "line_no", "wave_year", F.col("_clean").alias("line"))


def rejected_tokens(parsed: DataFrame, layout: WaveLayout) -> DataFrame:
    """Non-integer tokens of accepted lines per file and numeric column."""
    per_file = parsed.groupBy("file_name").agg(
        *[F.sum(f"_rej_{c}").cast("bigint").alias(c) for c in layout.numeric])
    return per_file.unpivot(["file_name"], list(layout.numeric), "column_name", "rejected") \
        .where(F.col("rejected") > 0)


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: data, loaded, short and empty lines and rejected tokens."""
    data = ~F.col("_empty")
    return parsed.groupBy("file_name").agg(
        F.sum(F.when(data, 1).otherwise(0)).cast("bigint").alias("data_lines"),
        F.sum(F.when(F.col("_fits"), 1).otherwise(0)).cast("bigint").alias("loaded_lines"),
        F.sum(F.when(data & ~F.col("_fits"), 1).otherwise(0)).cast("bigint").alias("short_lines"),
        F.sum(F.when(F.col("_empty"), 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum("_rejected").cast("bigint").alias("rejected_tokens"))


def header_drift(lines: DataFrame, layout: WaveLayout) -> DataFrame:
    """Where each canonical column sits in each file's header, plus the header
    names that match no canonical column."""
    head = headers(lines, layout)
    known = head.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("canonical_name"),
                 F.try_element_at(F.col("_names"), F.col(f"_pos_{c}")).alias("header_name"),
                 F.col(f"_pos_{c}").alias("position"))
        for c in layout.columns])).alias("_c")).select("file_name", "_c.*")
    accepted_names = sorted({s for spell in layout.spellings.values() for s in spell})
    unknown = head.select("file_name", F.posexplode("_names").alias("_p", "header_name")).where(
        ~F.lower("header_name").isin(accepted_names)).select(
        "file_name", F.lit(None).cast("string").alias("canonical_name"), "header_name",
        (F.col("_p") + 1).cast("int").alias("position"))
    return known.unionByName(unknown)


def read_csv_lines(spark: SparkSession, root: str, pattern: str = "*/*/*.csv") -> DataFrame:
    """Delivered CSV files below ``root`` as (file_name, line_no, line) rows.

    ``file_name`` is the path below ``root`` (``survey/year/file.csv``), so
    the lines feed :func:`parse_lines` exactly like the stored line table.

    Each file is read once, as ordinary splittable text, so a large file is
    spread over many tasks. That pass stores the lines in the shared folder
    with their split (file, byte offset) and a row id that grows within it. The
    splits are then counted from the stored columns; the lines before a split
    and a line's distance from the split's first row give its number. Lines end
    at ``\n`` only, so a carriage return before it stays on the line.
    """
    base = root.rstrip("/")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+/[^/]+)$", 1)
    read = spark.read.text(f"{base}/{pattern}", lineSep="\n").select(
        rel.alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    folder = f"{shared_dir(spark)}/csv-lines/{uuid.uuid4().hex}"
    read.write.parquet(folder)
    lines = spark.read.schema(read.schema).parquet(folder)
    splits = lines.groupBy("file_name", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file_name", "_split", "_first_row",
                           F.coalesce(before, F.lit(0)).alias("_lines_before"))
    numbered = lines.join(splits, ["file_name", "_split"])
    line_no = F.col("_lines_before") + F.col("_row") - F.col("_first_row") + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")
