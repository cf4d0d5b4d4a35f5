"""Streaming jobs: files arriving over time, stops and restarts, replays."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from conftest import bag
from wavelake.plans import upserts
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.streaming import daily_reports, sa_ingest


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-stream-"), prefix=f"s{uuid.uuid4().hex[:8]}_")


def _deliver(df, folder: str, part: int) -> None:
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part={part}")


def _stream(spark, folder: str, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_sa_stream_survives_restart_and_matches_batch_merge(spark, sf0001):
    raw = read_table(spark, sf0001, "sa_responses")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    # late rows and corrections arrive first, the bulk of the waves after them
    _deliver(raw.where(F.col("source_file").contains("late-")), inbox, 0)
    wh = _warehouse(spark)
    checkpoint = wh.folder("checkpoints", "sa")
    sa_ingest.run_sa_ingest(wh, _stream(spark, inbox, raw.schema), checkpoint)
    _deliver(raw.where(~F.col("source_file").contains("late-") & (F.col("wave_year") < 2016)),
             inbox, 1)
    _deliver(raw.where(~F.col("source_file").contains("late-") & (F.col("wave_year") >= 2016)),
             inbox, 2)
    # a new query on the same checkpoint resumes where the first one stopped
    sa_ingest.run_sa_ingest(wh, _stream(spark, inbox, raw.schema), checkpoint)
    table = wh.table(upserts.SA_NAMESPACE, sa_ingest.STREAM_CURRENT_TABLE).select(
        *upserts.SA_CURRENT_COLUMNS)
    want = upserts.sa_current(upserts.sa_canonical_rows(raw))
    assert bag(table.collect()) == bag(want.collect())
    # nothing new: a restart leaves the table as it is
    sa_ingest.run_sa_ingest(wh, _stream(spark, inbox, raw.schema), checkpoint)
    again = wh.table(upserts.SA_NAMESPACE, sa_ingest.STREAM_CURRENT_TABLE).select(
        *upserts.SA_CURRENT_COLUMNS)
    assert bag(again.collect()) == bag(want.collect())


def test_many_small_batches_are_merged_once_and_survive_stops(spark, sf0001, monkeypatch):
    raw = read_table(spark, sf0001, "sa_responses")
    inbox, wh = tempfile.mkdtemp(prefix="inbox-"), _warehouse(spark)
    for part in range(5):
        _deliver(raw.where(F.pmod(F.xxhash64("loaded_at", "state"), F.lit(5)) == part), inbox, part)
    checkpoint = wh.folder("checkpoints", "sa")
    merges, apply = [], sa_ingest.apply_sa_batch
    monkeypatch.setattr(sa_ingest, "apply_sa_batch", lambda *a, **k: (merges.append(1), apply(*a, **k)))
    # stopped after the batches were taken in, before the merge
    pending = sa_ingest.collect_batches(_stream(spark, inbox, raw.schema), checkpoint)
    assert not merges
    sa_ingest.run_sa_ingest(wh, _stream(spark, inbox, raw.schema), checkpoint)
    assert len(merges) == 1

    def current():
        return bag(wh.table(upserts.SA_NAMESPACE, sa_ingest.STREAM_CURRENT_TABLE).select(
            *upserts.SA_CURRENT_COLUMNS).collect())
    want = bag(upserts.sa_current(upserts.sa_canonical_rows(raw)).collect())
    assert current() == want
    # stopped after the merge, before it was noted
    wh.set_property(upserts.SA_NAMESPACE, sa_ingest.STREAM_CURRENT_TABLE, sa_ingest.MERGED, "-1")
    sa_ingest.merge_pending(wh, pending, raw.schema)
    assert len(merges) == 2 and current() == want


def test_replayed_sa_batch_is_not_counted_twice(spark, sf0001):
    raw = read_table(spark, sf0001, "sa_responses")
    wh = _warehouse(spark)
    upserts.apply_sa_batch(wh, raw)
    once = bag(wh.table(upserts.SA_NAMESPACE, upserts.SA_CURRENT_TABLE).collect())
    upserts.apply_sa_batch(wh, raw)
    assert bag(wh.table(upserts.SA_NAMESPACE, upserts.SA_CURRENT_TABLE).collect()) == once


def test_daily_totals_with_late_reports_and_restart(spark, sf0001):
    daily = read_table(spark, sf0001, "country_daily")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    cut = daily.agg(F.percentile_approx("reported_at", 0.5)).collect()[0][0]
    _deliver(daily.where(F.col("reported_at") < cut), inbox, 0)
    wh = _warehouse(spark)
    checkpoint = wh.folder("checkpoints", "daily")
    daily_reports.run_daily_totals(wh, _stream(spark, inbox, daily.schema), checkpoint)
    # later reports, then a repeat of early reports arriving weeks late
    _deliver(daily.where(F.col("reported_at") >= cut), inbox, 1)
    _deliver(daily.where(F.col("reported_at") < cut).limit(50), inbox, 2)
    daily_reports.run_daily_totals(wh, _stream(spark, inbox, daily.schema), checkpoint)
    got = wh.table(daily_reports.NAMESPACE, daily_reports.TOTALS_TABLE)
    want = daily_reports.running_totals(daily)
    assert bag(got.select(*daily_reports.TOTALS_COLUMNS).collect()) == \
        bag(want.select(*daily_reports.TOTALS_COLUMNS).collect())


def test_replayed_daily_batch_is_skipped(spark, sf0001):
    daily = read_table(spark, sf0001, "country_daily")
    wh = _warehouse(spark)
    delta = daily_reports.running_totals(daily)
    daily_reports.add_to_totals(wh, delta, 3)
    once = bag(wh.table(daily_reports.NAMESPACE, daily_reports.TOTALS_TABLE).collect())
    assert daily_reports.add_to_totals(wh, delta, 3) is None
    assert bag(wh.table(daily_reports.NAMESPACE, daily_reports.TOTALS_TABLE).collect()) == once


def test_sightings_combine_copies_before_the_shuffle(spark, sf0001):
    import contextlib
    import io

    daily = read_table(spark, sf0001, "country_daily")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        daily_reports.sightings(daily).explain()
    plan = out.getvalue()
    exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[exchange:] or "partial_" in plan[exchange:]
