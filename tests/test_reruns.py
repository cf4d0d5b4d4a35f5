"""Stored tables follow their input and outlive the session that made them.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from conftest import bag, data_root
from wavelake.plans import checks, jobs, profiles, upserts, views
from wavelake.plans.loading import wave_file_rejects
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse

TABLES = ("mh_responses", "sa_responses", "country_daily", "state_daily")


def deliver(spark, target: str, rows: dict[str, int]) -> None:
    """Copies of delivered tables, each cut to a number of rows, under the same paths."""
    source = os.path.join(data_root(), "sf0.001")
    for table in TABLES:
        df = read_table(spark, source, table)
        df = df.limit(rows[table]) if table in rows else df
        df.coalesce(1).write.mode("overwrite").parquet(f"{target}/{table}.parquet")


@pytest.fixture
def moved(spark, tmp_path):
    """A folder whose SA table grows from 100 to 300 rows between two runs."""
    def run(job):
        deliver(spark, str(tmp_path), {"sa_responses": 100})
        first = bag(job(spark, str(tmp_path)).collect())
        deliver(spark, str(tmp_path), {"sa_responses": 300})
        spark.catalog.clearCache()
        again = bag(job(spark, str(tmp_path)).collect())
        return first, again, str(tmp_path)
    return run


def test_keys_follow_new_rows_in_known_files(spark, moved):
    first, again, folder = moved(jobs.key_sa_waves)
    with_id = read_table(spark, folder, "sa_responses").where("casei_3 is not null").count()
    assert len(first) < len(again) == with_id


def test_unchanged_input_is_keyed_once(spark, sf0001):
    jobs.key_sa_waves(spark, sf0001)
    wh = Warehouse.for_input(spark, sf0001)
    place = wh.location("sa_staging", "keyed")
    jobs.key_sa_waves(spark, sf0001)
    assert wh.location("sa_staging", "keyed") == place


def test_views_follow_new_rows(spark, moved):
    _, _, folder = moved(views.publish_analysis_views)
    wh = Warehouse.for_input(spark, folder)
    stored = wh.table("sa_modelled", "sa_information_decoded").count()
    assert stored == jobs.decode_sa_information(spark, folder).count()


def test_equal_rows_without_id_all_reach_quarantine_once(spark, odd):
    upserts.upsert_sa_corrections(spark, odd)
    upserts.upsert_sa_corrections(spark, odd)
    kept = Warehouse.for_input(spark, odd).table(upserts.SA_NAMESPACE, upserts.SA_QUARANTINE_TABLE)
    assert kept.count() == read_table(spark, odd, "sa_responses").where("casei_3 is null").count()


def test_a_later_session_finds_tables_and_views(tmp_path, sf0001):
    script = textwrap.dedent("""
        import sys
        from wavelake.session import build_session
        from wavelake.plans import upserts, views
        from wavelake.sources.warehouse import Warehouse
        from wavelake.streaming import sa_ingest
        shared, scratch, data, first = sys.argv[1:]
        spark = build_session("local[2]", conf={"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "2",
                                                "spark.sql.warehouse.dir": scratch})
        if first == "yes":
            views.publish_analysis_views(spark, data)
            upserts.upsert_sa_corrections(spark, data)
            sa_ingest.stream_sa_wave_ingest(spark, data)
        wh = Warehouse.for_input(spark, data)
        names = ["v_childad_facilities_states", "v_outpatient_facilities", "v_deaths_in_may"]
        print("FOUND", [wh.table("analysis", n).count() for n in names],
              wh.table("sa_staging", "sa_current").count(), wh.table("sa_staging", "sa_current_stream").count(),
              wh.property("sa_staging", "sa_current_stream", "checkpoint"))
    """)
    found = []
    for first in ("yes", "no"):
        run = subprocess.run([sys.executable, "-c", script, str(tmp_path / "shared"), str(tmp_path / first), sf0001, first],
                             capture_output=True, text=True, timeout=300,
                             env={**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
        assert run.returncode == 0, run.stderr[-2000:]
        found.append(run.stdout.partition("FOUND")[2])
    assert found[0] == found[1] != ""


def test_header_only_file_gets_a_row_of_zeros(spark, tmp_path):
    spark.createDataFrame([("mh/2017/delivery-000.csv", 1, "lst,caseid")], "file_name string, line_no long, line string") \
        .write.parquet(f"{tmp_path}/wave_csv_lines.parquet")
    assert [tuple(r) for r in wave_file_rejects(spark, str(tmp_path)).collect()] == [
        ("mh/2017/delivery-000.csv", 0, 0, 0, 0, 0)]


def test_college_rows_are_shown(spark, sf0001, capsys):
    jobs.college_table_counts(spark, sf0001)
    assert "current_students" in capsys.readouterr().out


def test_state_shares_add_up_to_the_waves(spark, sf001):
    keys = ["survey", "wave_year", "service"]
    states = profiles.service_prevalence_by_state(spark, sf001).groupBy(*keys).agg(
        F.sum("answered").alias("answered"), F.sum("offering").alias("offering"))
    waves = profiles.service_prevalence_by_year(spark, sf001).select(*states.columns)
    assert bag(states.collect()) == bag(waves.collect())


def test_key_checks_find_faults_in_stored_tables(spark, tmp_path):
    folder = str(tmp_path)
    deliver(spark, folder, {})
    assert all(r.passed for r in checks.check_modelled_keys(spark, folder).collect())
    assert not any(r.orphans for r in checks.check_sa_foreign_keys(spark, folder).collect())
    wh = Warehouse.for_input(spark, folder)
    table = wh.table("sa_modelled", "sa_treatment_decoded")
    one = table.orderBy("CASEID").limit(1)
    stray = one.withColumn("CASEID", F.lit("stray"))
    wh.save(table.unionByName(one).unionByName(stray), "sa_modelled", "sa_treatment_decoded")
    failed = [r.table_name for r in checks.check_modelled_keys(spark, folder).collect() if not r.passed]
    assert failed == ["sa_treatment_decoded"]
    orphans = {(r.layer, r.child_table, r.parent_table) for r in
               checks.check_sa_foreign_keys(spark, folder).collect() if r.orphans == 1}
    assert orphans == {("decoded", "treatment", "information"), ("decoded", "treatment", "services")}
