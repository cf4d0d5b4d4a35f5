"""Loading delivered wave files into typed staging tables, with reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.sources import wave_files as wf
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse

LINES_TABLE = "wave_csv_lines"


def wave_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines of the wave files."""
    return read_table(spark, data_dir, LINES_TABLE)


def load_wave_files(wh: Warehouse, lines: DataFrame, layout: wf.WaveLayout,
                    years: tuple[int, ...] | None = None, ns: str | None = None) -> DataFrame:
    """Parse one survey's files and store staging, quarantine and reject tables.

    Staging is partitioned by wave year; each run writes new versions, so a
    rerun replaces the tables and never appends. ``years`` limits the waves.
    The parse is stored once and the three tables are written from it.
    """
    if years is not None:
        lines = lines.where(wf._wave_year(F.col("file_name")).isin(list(years)))
    ns = ns or f"{layout.survey}_staging"
    parsed = wh.save(wf.parse_lines(lines, layout), ns, "parsed_lines",
                     partition_by=["wave_year"])
    wh.save(wf.quarantined(parsed), ns, "quarantined_lines")
    wh.save(wf.rejected_tokens(parsed, layout), ns, "rejected_tokens")
    staged = wh.save(wf.accepted(parsed, layout), ns, "staged", partition_by=["wave_year"])
    return staged.select("file_name", "line_no", "wave_year", *layout.columns)


def load_mh_wave_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed MH staging rows from the delivered MH files."""
    return load_wave_files(Warehouse.for_input(spark, data_dir), wave_lines(spark, data_dir),
                           wf.MH_LAYOUT)


def load_sa_wave_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed SA staging rows from the delivered SA files (canonical names)."""
    return load_wave_files(Warehouse.for_input(spark, data_dir), wave_lines(spark, data_dir),
                           wf.SA_LAYOUT)


def wave_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data, loaded, short and empty lines, rejected tokens."""
    lines = wave_lines(spark, data_dir)
    reports = [wf.file_report(wf.parse_lines(lines, layout)) for layout in wf.LAYOUTS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    counts = ["data_lines", "loaded_lines", "short_lines", "empty_lines", "rejected_tokens"]
    files = lines.where("line_no = 1").select("file_name")  # also those with nothing but a header
    return files.join(out, "file_name", "left").select("file_name", *counts).fillna(0, counts)


def wave_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the header position of every canonical column and the header
    names that match none."""
    lines = wave_lines(spark, data_dir)
    parts = [wf.header_drift(lines, layout) for layout in wf.LAYOUTS]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same parse written with list functions.
# ---------------------------------------------------------------------------


def _parse_sql(layout: wf.WaveLayout) -> str:
    """SQL of every data line of one survey's files with its parsed fields."""
    positions = []
    for c in layout.columns:
        hits = ", ".join(
            f"list_position(list_transform(names, lambda x: lower(x)), '{s}')"
            for s in layout.spellings[c])
        positions.append(f"coalesce({hits}) AS p_{c}")
    fields = ",\n    ".join(
        f"""nullif(regexp_replace(trim(f[p_{c}]), '^"(.*)"$', '\\1'), '') AS {c}"""
        for c in layout.columns)
    return f"""
WITH h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: trim(x)) AS names
  FROM wave_csv_lines WHERE line_no = 1 AND file_name LIKE '{layout.prefix}%'),
hp AS (SELECT file_name, len(names) AS width, {', '.join(positions)} FROM h),
b AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM wave_csv_lines WHERE line_no <> 1 AND file_name LIKE '{layout.prefix}%')
SELECT b.file_name, b.line_no, CAST(split_part(b.file_name, '/', 2) AS INTEGER) AS wave_year,
    l = '' AS is_empty, l <> '' AND coalesce(len(f) = width, false) AS fits,
    {fields}
FROM b LEFT JOIN hp USING (file_name)"""


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS BIGINT) END"


def _load_sql(layout: wf.WaveLayout) -> str:
    cols = ", ".join(c if c in layout.text else f"{_int_sql(c)} AS {c}" for c in layout.columns)
    return f"SELECT file_name, line_no, wave_year, {cols} FROM ({_parse_sql(layout)}) WHERE fits"


def _rejects_sql(layout: wf.WaveLayout) -> str:
    bad = " + ".join(
        f"CASE WHEN fits AND {c} IS NOT NULL AND NOT regexp_matches({c}, '^[+-]?[0-9]+$') "
        f"THEN 1 ELSE 0 END" for c in layout.numeric)
    return f"""
SELECT file_name,
       CAST(SUM(CASE WHEN NOT is_empty THEN 1 ELSE 0 END) AS BIGINT) AS data_lines,
       CAST(SUM(CASE WHEN fits THEN 1 ELSE 0 END) AS BIGINT) AS loaded_lines,
       CAST(SUM(CASE WHEN NOT is_empty AND NOT fits THEN 1 ELSE 0 END) AS BIGINT) AS short_lines,
       CAST(SUM(CASE WHEN is_empty THEN 1 ELSE 0 END) AS BIGINT) AS empty_lines,
       CAST(SUM({bad}) AS BIGINT) AS rejected_tokens
FROM ({_parse_sql(layout)}) GROUP BY file_name"""


LOAD_MH_WAVE_FILES_SQL = _load_sql(wf.MH_LAYOUT)
LOAD_SA_WAVE_FILES_SQL = _load_sql(wf.SA_LAYOUT)
WAVE_FILE_REJECTS_SQL = _rejects_sql(wf.MH_LAYOUT) + "\nUNION ALL\n" + _rejects_sql(wf.SA_LAYOUT)


def _drift_sql(layout: wf.WaveLayout) -> str:
    known = "\nUNION ALL\n".join(
        f"SELECT file_name, '{c}' AS canonical_name, names[p] AS header_name, "
        f"CAST(p AS INTEGER) AS position FROM (SELECT file_name, names, coalesce("
        + ", ".join(f"list_position(list_transform(names, lambda x: lower(x)), '{s}')"
                    for s in layout.spellings[c])
        + ") AS p FROM h)"
        for c in layout.columns)
    accepted = ", ".join(f"'{s}'" for s in sorted({s for v in layout.spellings.values()
                                                   for s in v}))
    return f"""
WITH h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: trim(x))
           AS names
  FROM wave_csv_lines WHERE line_no = 1 AND file_name LIKE '{layout.prefix}%')
{known}
UNION ALL
SELECT file_name, NULL, name, CAST(i AS INTEGER)
FROM (SELECT file_name, unnest(names) AS name, unnest(range(1, len(names) + 1)) AS i FROM h)
WHERE lower(name) NOT IN ({accepted})"""


WAVE_HEADER_DRIFT_SQL = (f"SELECT * FROM ({_drift_sql(wf.MH_LAYOUT)})\nUNION ALL\n"
                         f"SELECT * FROM ({_drift_sql(wf.SA_LAYOUT)})")


def load_csv_wave_files(wh: Warehouse, root: str, layout: wf.WaveLayout,
                        years: tuple[int, ...] | None = None) -> DataFrame:
    """Load delivered CSV files below ``root`` (``survey/year/file.csv``) into
    the typed staging table, with quarantine and reject tables."""
    return load_wave_files(wh, wf.read_csv_lines(wh.spark, root), layout, years)
