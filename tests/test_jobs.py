"""Stored-table jobs: reruns, dumps, previews, views and merges."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from conftest import bag
from wavelake.functions import packed_key, position_key
from wavelake.plans import cross_survey, daily, jobs, mh_analysis, upserts, views
from wavelake.plans.entities import SA_TABLE
from wavelake.sources.dumps import write_json_lines
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import ENTITIES, SA_ANSWERS


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_warehouse_versions_replace_rows(spark):
    wh = fresh_warehouse(spark)
    a = spark.createDataFrame([(1, 2014), (2, 2015)], "id long, wave_year int")
    b = spark.createDataFrame([(3, 2016)], "id long, wave_year int")
    wh.save(a, "ns", "t", partition_by=["wave_year"])
    assert bag(wh.save(b, "ns", "t", partition_by=["wave_year"]).collect()) == [(3, 2016)]
    wh.save(a, "ns", "u")
    assert bag(wh.save(b, "ns", "u").collect()) == [(3, 2016)]


def test_key_sa_waves_keys_are_stable_and_cover_every_row(spark, sf0001):
    first = jobs.key_sa_waves(spark, sf0001)
    second = jobs.key_sa_waves(spark, sf0001)
    assert bag(first.collect()) == bag(second.collect())
    assert first.columns[0] == "caseid"
    assert first.select("caseid").distinct().count() == first.count()
    raw = read_table(spark, sf0001, SA_TABLE).where(F.col("casei_3").isNotNull())
    assert bag(first.drop("caseid").select(*raw.columns).collect()) == bag(raw.collect())


def test_refresh_sa_rerun_gives_identical_tables(spark, sf0001):
    first = bag(jobs.refresh_sa(spark, sf0001).collect())
    wh = Warehouse.for_input(spark, sf0001)
    tables = {e: bag(wh.table(jobs.WORKFLOW_MODELLED, e).collect())
              for e in ("sa_information", "sa_treatment", "sa_services")}
    assert bag(jobs.refresh_sa(spark, sf0001).collect()) == first
    for e, rows in tables.items():
        assert bag(wh.table(jobs.WORKFLOW_MODELLED, e).collect()) == rows
    counts = dict(first)
    assert len(set(counts.values())) == 1


def test_decode_dumps_and_table_hold_the_same_rows(spark, sf0001):
    wh = Warehouse.for_input(spark, sf0001)
    entity = ENTITIES["mh_treatment"]
    modelled = jobs.store_model(wh, entity, read_table(spark, sf0001, "mh_responses"))
    stamp = "2027_01_01_00_00_00_000001_test"
    table = jobs.run_decode(wh, entity, modelled, stamp=stamp)
    audit = wh.folder("audit", jobs.MODELLED["MH"], entity.table)
    dumped_in = spark.read.schema(modelled.schema).json(f"{audit}/input/{stamp}")
    dumped_out = spark.read.schema(table.schema).json(f"{audit}/output/{stamp}")
    assert bag(dumped_in.collect()) == bag(modelled.collect())
    assert bag(dumped_out.collect()) == bag(table.collect())
    assert "TREATCOGTHRPY" not in table.columns
    assert table.count() == modelled.count()


def test_decode_preview_sample(spark, sf0001):
    out = jobs.decode_preview(spark, sf0001, "mh_treatment", limit=20)
    rows = out.collect()
    assert len(rows) == 20
    assert len({r.CASEID for r in rows}) == 20
    modelled = jobs.model_table(spark, sf0001, "mh_treatment")
    assert {r.CASEID for r in rows} <= {r.CASEID for r in modelled.collect()}
    # the preview codebook has no -5 label
    assert "Refused" not in {r.TREATGRPTHRPY for r in rows}


def test_published_views_return_their_queries_rows(spark, sf0001):
    report = {r.view_name: r.rows for r in views.publish_analysis_views(spark, sf0001).collect()}
    assert len(report) == 10
    wh = Warehouse.for_input(spark, sf0001)
    pairs = {
        "v_childad_facilities_states": mh_analysis.children_by_state,
        "v_settingop_facilities_states": mh_analysis.outpatient_pairs_by_state,
        "v_outpatient_facilities": mh_analysis.texas_outpatient_by_type,
        "v_sa_private_forprofit_facilities": cross_survey.forprofit_by_state,
        "v_sa_private_nonprofit_facilities": cross_survey.nonprofit_by_state,
        "v_sa_grpthrpy_treatmt_facilities": cross_survey.treatment_by_group_therapy,
        "v_deaths_in_march": daily.deaths_in_march,
        "v_confirmed_cases_in_may": daily.confirmed_cases_in_may,
    }
    for view, query in pairs.items():
        got = wh.table(views.VIEW_NAMESPACE, view)
        want = query(spark, sf0001)
        assert bag(got.collect()) == bag(want.collect()), view
        assert report[view] == want.count()
    text = spark.sql(f"SHOW CREATE TABLE {wh.name(views.VIEW_NAMESPACE, 'v_deaths_in_may')}")
    assert "daily" in text.collect()[0][0]


def test_sa_merge_is_order_and_batch_independent(spark, sf0001):
    raw = read_table(spark, sf0001, SA_TABLE)
    late = raw.where(F.col("source_file").contains("late-"))
    early = raw.where(~F.col("source_file").contains("late-"))
    wh = fresh_warehouse(spark)
    upserts.apply_sa_batch(wh, late)
    upserts.apply_sa_batch(wh, early)
    merged = wh.table(upserts.SA_NAMESPACE, upserts.SA_CURRENT_TABLE).select(
        *upserts.SA_CURRENT_COLUMNS)
    whole = upserts.sa_current(upserts.sa_canonical_rows(raw))
    assert bag(merged.collect()) == bag(whole.collect())
    upserts.apply_sa_batch(wh, early)
    again = wh.table(upserts.SA_NAMESPACE, upserts.SA_CURRENT_TABLE).select(
        *upserts.SA_CURRENT_COLUMNS)
    assert bag(again.collect()) == bag(whole.collect())
    quarantined = wh.table(upserts.SA_NAMESPACE, upserts.SA_QUARANTINE_TABLE)
    assert quarantined.where(F.col("casei_3").isNotNull()).count() == 0


def test_mh_merge_rerun_changes_nothing(spark, sf0001):
    first = bag(upserts.upsert_mh_waves(spark, sf0001).collect())
    assert bag(upserts.upsert_mh_waves(spark, sf0001).collect()) == first
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_college_tables_are_stored_and_counted(spark, sf0001):
    counts = {r.table_name: r.rows for r in jobs.college_table_counts(spark, sf0001).collect()}
    for name in jobs.COLLEGE_TABLES:
        assert counts[name] == read_table(spark, sf0001, name).count()
    assert Warehouse.for_input(spark, sf0001).exists("college", "new_students")


def test_keyed_rows_grow_with_new_deliveries_and_keep_their_keys(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, SA_TABLE)
    first_file, second_file = str(tmp_path / "a"), str(tmp_path / "b")
    raw.where(F.col("wave_year") < 2016).write.parquet(first_file)
    raw.where(F.col("wave_year") >= 2016).write.parquet(second_file)
    from wavelake.plans.entities import key_sa
    from wavelake.sources.tables import SOURCE_FILE, SOURCE_ROW

    def keyed(paths):
        df = spark.read.parquet(*paths).select(
            "*", F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW))
        return key_sa(df, keep_position=True)

    wh = fresh_warehouse(spark)
    early = bag(jobs.store_keyed(wh, keyed([first_file])).select("caseid").collect())
    both = jobs.store_keyed(wh, keyed([first_file, second_file]))
    assert set(early) <= set(bag(both.select("caseid").collect()))
    assert both.count() == raw.where(F.col("casei_3").isNotNull()).count()
    # nothing new: the stored rows are reused as they are
    again = jobs.store_keyed(wh, keyed([first_file, second_file]))
    assert bag(again.collect()) == bag(both.collect())


def test_partition_saves_touch_only_listed_partitions(spark):
    wh = fresh_warehouse(spark)
    first = spark.createDataFrame([(1, 2014), (2, 2015), (3, 2016)], "id long, wave_year int")
    wh.save(first, "ns", "p", partition_by=["wave_year"])
    update = spark.createDataFrame([(20, 2015), (21, 2015), (40, 2017)], "id long, wave_year int")
    out = wh.save_partitions(update, "ns", "p", "wave_year", [2015, 2017])
    assert bag(out.select("id", "wave_year").collect()) == bag(
        [(1, 2014), (20, 2015), (21, 2015), (3, 2016), (40, 2017)])


def test_stored_files_are_small_and_written_without_sorting(spark, tmp_path):
    """Dumps are packed; a partitioned table is written without holding a task's rows."""
    wh = Warehouse(spark, str(tmp_path), prefix="small_")
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("CASEID"), (F.col("id") % 5).alias("wave_year"))
    plain = 20_000 * len('{"CASEID":"","wave_year":0}') + 20_000 * 32
    write_json_lines(rows, f"{tmp_path}/dump")
    assert sum(f.stat().st_size for f in (tmp_path / "dump").glob("part-*")) < plain / 2
    assert bag(spark.read.schema(rows.schema).json(f"{tmp_path}/dump").collect()) == bag(rows.collect())
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    stored = wh.save(rows.repartition(1), "ns", "t", partition_by=["wave_year"])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert bag(stored.select(*rows.columns).collect()) == bag(rows.collect())
    files = list(tmp_path.glob("ns.db/t/*/*/part-*"))
    assert len(files) == 5 and sum(f.stat().st_size for f in files) < 20_000 * 25


def test_packed_keys_are_equal_only_for_equal_keys(spark):
    keys = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef" * 2 + "\n", "0123456789abcdef", "", None, "x" * 15]
    packed = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(packed_key("k")).collect()]
    assert len(packed[0]) == 16 and packed[5] is None
    assert len({bytes(p) for p in packed if p is not None}) == len(keys) - 1


def test_position_keys_are_unique_and_pack_tightly(spark, tmp_path):
    """Keys follow the rows of a file, so a sorted table stores them in a few bytes each."""
    rows = spark.range(40_000).select(F.when(F.col("id") < 20_000, "a").otherwise("b").alias("file"), (F.col("id") % 20_000).alias("row"))
    wh = Warehouse(spark, str(tmp_path), prefix="keys_")
    stored = wh.save(rows.select(position_key("sa", "file", "row").alias("CASEID")), "ns", "t", sort_by=["CASEID"])
    assert stored.distinct().where(F.col("CASEID").rlike("^[0-9a-f]{32}$")).count() == 40_000
    assert sum(f.stat().st_size for f in tmp_path.glob("ns.db/t/*/part-*")) < 40_000 * 8


def test_sorting_tasks_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    """Rows that pack into few bytes are still sorted by several tasks, in one global order."""
    monkeypatch.setattr(Warehouse, "SORT_ROWS", 1000)
    wh = Warehouse(spark, str(tmp_path), prefix="sorted_")
    wh.save(spark.range(20_000).select((F.lit(20_000) - F.col("id")).alias("n")), "ns", "t", sort_by=["n"])
    parts = [[r.n for r in spark.read.parquet(str(f)).collect()] for f in sorted(tmp_path.glob("ns.db/t/*/part-*"))]
    assert len(parts) >= 15 and max(map(len, parts)) < 2000
    assert [n for part in parts for n in part] == list(range(1, 20_001))


def test_decoding_stores_a_row_in_few_bytes(spark, tmp_path):
    """The modelled table, both dumps and the decoded table together stay small."""
    answers = [(F.col("id") % 2).alias(name) for name in SA_ANSWERS]
    keyed = spark.range(20_000).select(position_key("sa", F.lit("file"), "id").alias("caseid"), F.col("id").alias("source_id"),
                                       F.lit(2016).alias("wave_year"), F.lit("TX").alias("state"), *answers)
    wh = Warehouse(spark, str(tmp_path), prefix="few_")
    decoded = jobs.run_decode(wh, ENTITIES["sa_treatment"], jobs.store_model(wh, ENTITIES["sa_treatment"], keyed))
    assert decoded.count() == 20_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < 20_000 * 40
