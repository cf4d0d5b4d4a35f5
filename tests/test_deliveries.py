"""Merged deliveries, replaced table versions and daily series, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from conftest import bag, data_root
from wavelake.plans import deliveries, series, upserts
from wavelake.sources.tables import read_table
from wavelake.sources.wave_files import read_csv_lines
from wavelake.sources.warehouse import Warehouse

DAY = dt.date(2020, 3, 1)


def test_merge_tells_what_changed(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    stored = spark.createDataFrame(
        [(2016, 1, "TX", 1, None, early), (2016, 1, "TX", 0, None, late), (2016, 2, "CA ", 1, None, early),
         (2016, 3, "NY", 1, 0, early), (2016, None, "NY", 1, 0, early), (2016, 5, None, 1, 0, early)],
        "wave_year int, source_id long, state string, otp long, srvc71 long, loaded_at timestamp")
    delivered = spark.createDataFrame(
        [(2016, 1, "TX", 1, None, "b", 2), (2016, 1, "TX", 0, None, "b", 10), (2016, 2, "CA", 1, 0, "a", 2),
         (2016, 4, "NY", 1, 0, "a", 3), (2017, 1, "TX", 0, None, "c", 2), (2016, None, "TX", 0, None, "c", 3), (2016, 5, None, 1, 0, "a", 9)],
        "wave_year int, source_id long, state string, otp long, srvc71 long, file_name string, line_no long")
    merged = deliveries.merge_deliveries(stored, delivered, ("otp", "srvc71"))
    assert bag(merged.select("wave_year", "source_id", "state", "otp", "srvc71", "change").collect()) == bag([
        (2016, 1, "TX", 0, None, "unchanged"), (2016, 2, "CA", 1, 0, "changed"), (2016, 3, "NY", 1, 0, "kept"),
        (2016, 4, "NY", 1, 0, "added"), (2017, 1, "TX", 0, None, "added"), (2016, 5, None, 1, 0, "unchanged")])
    assert bag(deliveries.delivery_report(merged, "SA").collect()) == bag([
        ("SA", 2016, 4, 1, 1, 2, 5), ("SA", 2017, 0, 1, 0, 0, 1)])


def test_withdrawn_deliveries_leave_no_trace(spark, tmp_path):
    """After lines are added and taken back, a run gives what the first one gave."""
    source, reports, tables = os.path.join(data_root(), "sf0.001"), [], []
    for years in (("2016",), ("2016", "2018"), ("2016",)):
        for table in ("mh_responses", "sa_responses", "wave_csv_lines"):
            df = read_table(spark, source, table)
            if table == "wave_csv_lines":
                df = df.where(df.file_name.substr(4, 4).isin(*years))
            df.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")
        spark.catalog.clearCache()
        reports.append(bag(deliveries.merge_wave_deliveries(spark, str(tmp_path)).collect()))
        wh = Warehouse.for_input(spark, str(tmp_path))
        tables.append(bag(wh.table(deliveries.NAMESPACE, "sa_facilities").collect()))
    assert reports[0] == reports[2] != reports[1]
    assert tables[0] == tables[2] != tables[1]


def test_replaced_versions_go(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path), prefix="versions_")
    wh.save(spark.range(1), "a", "t")
    first = wh.location("a", "t").removeprefix("file:")
    Warehouse._written.clear()  # as if an earlier run had written it
    monkeypatch.setattr(Warehouse, "KEEP_SECONDS", 0.0)
    for n in range(10):
        wh.save(spark.range(n), "a", "t")
        wh.save_partitions(spark.range(n + 1).selectExpr("id", "1 AS part"), "a", "p", "part", [1])
    assert wh.table("a", "t").count() == 9 and wh.table("a", "p").count() == 10
    assert os.path.isdir(first)
    for table in ("t", "p"):
        assert len(os.listdir(tmp_path / "a.db" / table)) <= 3


def test_delivered_files_are_read_once(spark, tmp_path):
    """Two files of many splits each; the result reads the stored lines, not the files."""
    want = {}
    for name in ("mh/2016/a.csv", "sa/2017/b.csv"):
        path = tmp_path / name
        path.parent.mkdir(parents=True)
        lines = [f"{name},{n},{'x' * (n % 50)}" for n in range(1, 500)]
        path.write_text("\n".join(lines) + "\n")
        want |= {(name, n): line for n, line in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_csv_lines(spark, str(tmp_path))
        for name in want:
            os.path.exists(tmp_path / name[0]) and os.remove(tmp_path / name[0])
        assert {(r.file_name, r.line_no): r.line for r in lines.collect()} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_series_has_every_day(spark):
    days = spark.createDataFrame(
        [("state", "a", DAY, 5, None), ("state", "a", DAY + dt.timedelta(3), -2, 1), ("state", "b", DAY, None, None)],
        "level string, code string, date date, confirmed_cases long, deaths long")
    got = [tuple(r)[1:] for r in series.daily_series(days).orderBy("code", "date").collect()]
    assert got == [("a", DAY, 5, None, 5, 0), ("a", DAY + dt.timedelta(1), None, None, 5, 0),
                   ("a", DAY + dt.timedelta(2), None, None, 5, 0), ("a", DAY + dt.timedelta(3), -2, 1, 3, 1),
                   ("b", DAY, None, None, 0, 0)]


def test_outbreaks_are_whole_runs(spark):
    cases = [0, 50, 0, 0] + [0] * 12 + [30, 0, 10] + [0] * 20
    rows = [("x", DAY + dt.timedelta(n), count) for n, count in enumerate(cases)]
    found = series.outbreaks(spark.createDataFrame(rows, "code string, date date, confirmed_cases long"),
                             spark.createDataFrame([("x", 100_000)], "code string, population long"))
    day = [DAY + dt.timedelta(n) for n in range(40)]
    assert bag(found.collect()) == bag([("x", day[1], day[14], 14, 50, day[1], 50.0), ("x", day[16], day[29], 14, 40, day[18], 40.0)])


def test_merges_read_small_pieces(spark, monkeypatch):
    """A task that merges sorts what it reads, so it reads less of the tables than other tasks."""
    name, seen, write = "spark.sql.files.maxPartitionBytes", {}, Warehouse._write

    def noted(wh, df, path, partition_by=()):
        seen[path.split("/")[-2]] = int(spark.conf.get(name).removesuffix("b"))
        write(wh, df, path, partition_by)

    monkeypatch.setattr(Warehouse, "_write", noted)
    before = spark.conf.get(name)
    source = os.path.join(data_root(), "sf0.001")
    deliveries.merge_wave_deliveries(spark, source)
    upserts.upsert_sa_corrections(spark, source)
    assert max(seen[table] for table in ("mh_facilities", "sa_facilities", "sa_current")) <= 32 << 20
    assert spark.conf.get(name) == before
