"""Stored-table jobs: keying, modelling, decoding with audit dumps, refreshes.

Each job writes its tables through :class:`wavelake.sources.Warehouse`, so a
table is replaced by a new version rather than overwritten in place, and a
rerun after a failure or a success produces the same tables. Every step reads
what the previous step stored, which cuts lineage between steps and makes the
stored rows the single source for dumps and tables alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.plans import entities as _e
from wavelake.plans import loading as _loading
from wavelake.plans.entities import (
    MH_TABLE, SA_TABLE, decode_entity, key_sa, mh_responses, model_mh, model_sa,
)
from wavelake.plans.loading import load_wave_files, wave_lines
from wavelake.sources import wave_files as wf
from wavelake.sources.dumps import run_stamp, run_stamped_dump, write_json_lines
from wavelake.sources.tables import (
    SOURCE_FILE, SOURCE_ROW, input_version, read_table, read_with_position,
)
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import ENTITIES, MH_ENTITIES, SA_ENTITIES, SA_WAVES_MODELLED, Entity

STAGING = {"MH": "mh_staging", "SA": "sa_staging"}
MODELLED = {"MH": "mh_modelled", "SA": "sa_modelled"}
# The SA workflow from delivered files keeps its own namespaces, apart from the
# tables built from the staged SA table.
WORKFLOW_STAGING = "sa_files_staging"
WORKFLOW_MODELLED = "sa_files_modelled"
KEYED_TABLE = "keyed"


# ---------------------------------------------------------------------------
# Keying SA staging rows
# ---------------------------------------------------------------------------


def store_keyed(wh: Warehouse, keyed: DataFrame, table: str = KEYED_TABLE,
                ns: str = STAGING["SA"], version: str | None = None) -> DataFrame:
    """Store keyed SA rows once, partitioned by wave year, and reuse them.

    Keys depend only on where a row was delivered, so keying the same input
    again gives the same keys. ``version`` names the state of the input: the
    stored table is reused while it is unchanged and replaced when files were
    added, corrected or withdrawn. Without it the rows are always stored anew.
    """
    if version and wh.exists(ns, table) and wh.property(ns, table, "input") == version:
        return wh.table(ns, table)
    wh.save(keyed, ns, table, partition_by=["wave_year"])
    if version:
        wh.set_property(ns, table, "input", version)
    return wh.table(ns, table)


def key_sa_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SA staging row with a source id, a new CASEID first."""
    wh = Warehouse.for_input(spark, data_dir)
    raw = read_with_position(spark, data_dir, SA_TABLE)
    stored = store_keyed(wh, key_sa(raw, keep_position=True), version=_version(spark, data_dir, "SA"))
    return stored.select("caseid", *[c for c in raw.columns if c not in (SOURCE_FILE, SOURCE_ROW)])


# ---------------------------------------------------------------------------
# Modelling
# ---------------------------------------------------------------------------


def store_model(wh: Warehouse, entity: Entity, source: DataFrame, ns: str | None = None
                ) -> DataFrame:
    """Model an entity from staged (MH) or keyed (SA) rows and store it sorted
    by the entity's sort column, CASEID breaking ties so no value can fill one
    range partition."""
    df = model_mh(source, entity) if entity.survey == "MH" else model_sa(source, entity)
    sort = [entity.sort_by] + (["CASEID"] if entity.sort_by != "CASEID" else [])
    stored = wh.save(df, ns or MODELLED[entity.survey], f"{entity.table}_modelled",
                     sort_by=sort, rows=source.count())
    return stored.select("CASEID", *entity.columns)


def _version(spark: SparkSession, data_dir: str, survey: str) -> str:
    return input_version(read_table(spark, data_dir, MH_TABLE if survey == "MH" else SA_TABLE))


def _source(spark: SparkSession, wh: Warehouse, data_dir: str, entity: Entity) -> DataFrame:
    if entity.survey == "MH":
        return mh_responses(spark, data_dir)
    return store_keyed(wh, key_sa(read_with_position(spark, data_dir, SA_TABLE),
                                  keep_position=True), version=_version(spark, data_dir, "SA"))


def model_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Build and store one modelled entity from the delivered tables."""
    wh = Warehouse.for_input(spark, data_dir)
    entity = ENTITIES[table]
    return store_model(wh, entity, _source(spark, wh, data_dir, entity))


def model_mh_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the MH information entity, sorted by state."""
    return model_table(spark, data_dir, "mh_information")


def model_mh_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the MH treatment entity."""
    return model_table(spark, data_dir, "mh_treatment")


def model_mh_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the MH services entity (waves 2015-2018)."""
    return model_table(spark, data_dir, "mh_services")


def model_sa_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SA information entity from the keyed rows."""
    return model_table(spark, data_dir, "sa_information")


def model_sa_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SA treatment entity from the keyed rows."""
    return model_table(spark, data_dir, "sa_treatment")


def model_sa_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SA services entity from the keyed rows."""
    return model_table(spark, data_dir, "sa_services")


# ---------------------------------------------------------------------------
# Decoding with audit dumps
# ---------------------------------------------------------------------------


def run_decode(wh: Warehouse, entity: Entity, modelled: DataFrame,
               codebook: dict[int, str] | None = None, table: str | None = None,
               stamp: str | None = None, ns: str | None = None) -> DataFrame:
    """Decode a stored modelled table: dump its rows as JSON lines, dump the
    decoded rows under a folder named by the run time (earlier runs are kept),
    then write the typed table as a new version. ``modelled`` must be stored,
    so the three writes hold the same rows."""
    stamp = stamp or run_stamp()
    ns = ns or MODELLED[entity.survey]
    audit = wh.folder("audit", ns, table or entity.table)
    write_json_lines(modelled, f"{audit}/input/{stamp}")
    decoded = decode_entity(modelled, entity, codebook)
    run_stamped_dump(decoded, f"{audit}/output", stamp)
    stored = wh.save(decoded, ns, table or f"{entity.table}_decoded")
    return stored.select(*decoded.columns)


def decode_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = Warehouse.for_input(spark, data_dir)
    entity = ENTITIES[table]
    version = _version(spark, data_dir, entity.survey)
    modelled = store_model(wh, entity, _source(spark, wh, data_dir, entity))
    decoded = run_decode(wh, entity, modelled)
    wh.set_property(MODELLED[entity.survey], f"{table}_decoded", "input", version)
    return decoded


def decode_entities(wh: Warehouse, entities: Sequence[Entity], source: DataFrame, version: str) -> None:
    """Model, decode and store several entities of one survey from its stored rows.

    The entities are built side by side, as each is a chain of small jobs. Each
    reads only its own columns; a copy of all columns kept for the time of the
    job would take more disk than the tables.
    """
    def build(entity: Entity) -> None:
        run_decode(wh, entity, store_model(wh, entity, source))
        wh.set_property(MODELLED[entity.survey], f"{entity.table}_decoded", "input", version)

    with ThreadPoolExecutor(len(entities)) as pool:
        list(pool.map(build, entities))


def ensure_decoded(spark: SparkSession, data_dir: str, entities: Sequence[Entity]) -> None:
    """Decode those entities whose stored tables are missing or weren't made from the input as it is now."""
    wh = Warehouse.for_input(spark, data_dir)
    for survey in sorted({e.survey for e in entities}):
        ns, version = MODELLED[survey], _version(spark, data_dir, survey)
        due = [e for e in entities if e.survey == survey and not (
            wh.exists(ns, f"{e.table}_modelled") and wh.exists(ns, f"{e.table}_decoded")
            and wh.property(ns, f"{e.table}_decoded", "input") == version)]
        if due:
            decode_entities(wh, due, _source(spark, wh, data_dir, due[0]), version)


def decode_mh_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode SETTINGIP of MH information: dumps, typed table."""
    return decode_table(spark, data_dir, "mh_information")


def decode_mh_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode TREATGRPTHRPY of MH treatment (full codebook): dumps, typed table."""
    return decode_table(spark, data_dir, "mh_treatment")


def decode_mh_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode MHLEGAL of MH services: dumps, typed table."""
    return decode_table(spark, data_dir, "mh_services")


def decode_sa_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode CTYPE1 of SA information: dumps, typed table."""
    return decode_table(spark, data_dir, "sa_information")


def decode_sa_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode SRVC85 of SA treatment: dumps, typed table."""
    return decode_table(spark, data_dir, "sa_treatment")


def decode_sa_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode SRVC113 of SA services (full codebook): dumps, typed table."""
    return decode_table(spark, data_dir, "sa_services")


PREVIEW_ROWS = 20


def decode_preview(spark: SparkSession, data_dir: str, table: str = "mh_information",
                   limit: int = PREVIEW_ROWS) -> DataFrame:
    """Trial run of a decode job on at most ``limit`` modelled rows.

    The sample is stored first, so the input dump, the output dump and the
    preview table hold the same rows; the preview uses the entity's preview
    codebook.
    """
    wh = Warehouse.for_input(spark, data_dir)
    entity = ENTITIES[table]
    modelled = _e.modelled(spark, data_dir, table)
    sample = wh.save(modelled.limit(limit), MODELLED[entity.survey], f"{table}_preview_input")
    return run_decode(wh, entity, sample.select(*modelled.columns), entity.preview_codebook,
                      table=f"{table}_preview")


# ---------------------------------------------------------------------------
# End-to-end refreshes
# ---------------------------------------------------------------------------


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as a lazy union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                            "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_mh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the MH waves into three entities, decode them and store both
    layers; report each stored table's size. A failing step raises, so later
    steps never run on missing input."""
    wh = Warehouse.for_input(spark, data_dir)
    staged = mh_responses(spark, data_dir)
    tables: dict[str, DataFrame] = {}
    decoded: dict[str, DataFrame] = {}
    for entity in MH_ENTITIES:
        modelled = store_model(wh, entity, staged)
        tables[f"{entity.table}_modelled"] = modelled
        decoded[f"{entity.table}_decoded"] = run_decode(wh, entity, modelled)
    return row_counts({**tables, **decoded})


def refresh_sa(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SA workflow from delivered files to decoded tables.

    Creates the staging and modelled namespaces, loads the 2014-2018 files,
    keys the rows just staged, models
    and decodes the three entities from the same keyed rows, and reports the
    decoded table sizes. Steps run in order and stop at the first failure.
    """
    wh = Warehouse.for_input(spark, data_dir)
    wh.namespace(WORKFLOW_STAGING)
    wh.namespace(WORKFLOW_MODELLED)
    staged = load_wave_files(wh, wave_lines(spark, data_dir), wf.SA_LAYOUT,
                             years=SA_WAVES_MODELLED, ns=WORKFLOW_STAGING)
    keyed = store_keyed(wh, key_sa(staged, "file_name", "line_no", id_col="source_id"),
                        ns=WORKFLOW_STAGING)
    out = {}
    for entity in SA_ENTITIES:
        modelled = store_model(wh, entity, keyed, ns=WORKFLOW_MODELLED)
        out[entity.table] = run_decode(wh, entity, modelled, table=entity.table,
                                       ns=WORKFLOW_MODELLED)
    return row_counts(out)


# ---------------------------------------------------------------------------
# College tables
# ---------------------------------------------------------------------------

COLLEGE_TABLES = ("college_classes", "current_students", "new_students")
PREVIEW_SHOWN = 5


def college_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three college tables in a college namespace, show a few rows
    of each, and report their row counts."""
    wh = Warehouse.for_input(spark, data_dir)
    stored = {}
    for name in COLLEGE_TABLES:
        stored[name] = wh.save(read_table(spark, data_dir, name), "college", name)
        print(name)
        stored[name].show(PREVIEW_SHOWN)
    return row_counts(stored)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reported table sizes.
# ---------------------------------------------------------------------------

REFRESH_MH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}_{layer}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in (("mh_information", _e.MH_INFORMATION_SQL),
                      ("mh_treatment", _e.MH_TREATMENT_SQL),
                      ("mh_services", _e.MH_SERVICES_SQL))
    for layer in ("modelled", "decoded"))

REFRESH_SA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows "
    f"FROM ({_loading.LOAD_SA_WAVE_FILES_SQL}) "
    f"WHERE wave_year BETWEEN 2014 AND 2018 AND source_id IS NOT NULL"
    for name in ("sa_information", "sa_treatment", "sa_services"))

COLLEGE_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {name}"
    for name in COLLEGE_TABLES)
