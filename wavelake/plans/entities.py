"""Modelling and decoding of the survey entities.

MH rows are filtered, projected, recoded and deduplicated, and only then
keyed: an MH entity row is a distinct combination of answers, and its key is
a hash of that combination. SA rows are keyed first, one key per delivered
row, so the three SA entities share keys and keep repeats and corrections.

Everything here is a lazy plan. Stored tables come from ``wavelake.plans.jobs``;
analysis queries read these plans directly and let Catalyst prune what they
do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wavelake.functions import decode, position_key, recode_two_columns, recode_yes_no, row_key
from wavelake.sources.tables import SOURCE_FILE, SOURCE_ROW, read_table, read_with_position
from wavelake.surveys import (
    ENTITIES, SA_ANSWERS, SA_DAMAGE_2017_YEAR, SA_SOURCE_ID_RAW, Entity, decoded_columns,
    sa_spellings,
)

MH_TABLE = "mh_responses"
SA_TABLE = "sa_responses"

# ---------------------------------------------------------------------------
# Entity projection
# ---------------------------------------------------------------------------


def _projection(entity: Entity) -> list:
    out = []
    for name in entity.columns:
        if name in entity.two_column:
            yes_src, no_src = entity.two_column[name]
            out.append(recode_two_columns(yes_src, no_src).alias(name))
        elif name in entity.yes_no:
            out.append(recode_yes_no(entity.source(name)).alias(name))
        else:
            out.append(F.col(entity.source(name)).alias(name))
    return out


def model_mh(responses: DataFrame, entity: Entity) -> DataFrame:
    """An MH entity from staged MH rows: distinct recoded answer combinations.

    Rows of the entity's waves with a source id are projected and recoded,
    then deduplicated (NULLs equal, text compared as stored). Each kept
    combination is keyed by a hash of its values.
    """
    rows = responses.where(F.col("wave_year").isin(list(entity.waves))
                           & F.col("caseid").isNotNull())
    combos = rows.select(*_projection(entity)).distinct()
    return combos.select(row_key(combos, entity.table, entity.columns).alias("CASEID"),
                         *entity.columns)


def canonical_sa(raw: DataFrame) -> DataFrame:
    """SA rows under canonical names, each answer read from its year's spelling.

    Columns: caseid (if keyed), source_id, wave_year, state, the 14 answers,
    then any delivery columns present (file_name, line_no, source_file,
    loaded_at). Inputs that already carry canonical names pass through.
    """
    cols = set(raw.columns)
    year = F.col("wave_year")
    out = []
    if "caseid" in cols:
        out.append(F.col("caseid"))
    if SA_SOURCE_ID_RAW in cols:
        out.append(F.col(SA_SOURCE_ID_RAW).alias("source_id"))
    elif "source_id" in cols:
        out.append(F.col("source_id"))
    out += [F.col("wave_year"), F.col("state")]
    for name in SA_ANSWERS:
        usual, in_2017 = sa_spellings(name)
        if usual != in_2017 and usual in cols and in_2017 in cols:
            out.append(F.when(year == SA_DAMAGE_2017_YEAR, F.col(in_2017))
                       .otherwise(F.col(usual)).alias(name))
        elif usual in cols:
            out.append(F.col(usual).alias(name))
        else:
            out.append(F.col(name))
    out += [F.col(c) for c in ("file_name", "line_no", "source_file", "loaded_at") if c in cols]
    return raw.select(*out)


def key_sa(raw: DataFrame, file_col: str = SOURCE_FILE, row_col: str = SOURCE_ROW,
           id_col: str = SA_SOURCE_ID_RAW, keep_position: bool = False) -> DataFrame:
    """Drop rows without a source id and put a new ``caseid`` before all columns.

    The key hashes where the row was delivered (file, row), so every delivered
    row, repeats included, gets its own key, and recomputing gives the same
    keys. No shuffle is needed.
    """
    rows = raw.where(F.col(id_col).isNotNull())
    data_cols = [c for c in raw.columns
                 if keep_position or c not in (SOURCE_FILE, SOURCE_ROW)]
    return rows.select(position_key("sa", file_col, row_col).alias("caseid"), *data_cols)


def model_sa(keyed: DataFrame, entity: Entity) -> DataFrame:
    """An SA entity from keyed SA rows: one row per keyed row of its waves."""
    rows = canonical_sa(keyed).where(F.col("wave_year").isin(list(entity.waves)))
    return rows.select(F.col("caseid").alias("CASEID"), *_projection(entity))


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------


def _is_text(entity: Entity, name: str) -> bool:
    return (name in ("LST", "STATE") or name in entity.yes_no or name in entity.two_column
            or name == entity.decoded)


def decoded_schema(entity: Entity) -> StructType:
    """The declared schema of an entity's decoded table."""
    fields = [StructField("CASEID", StringType(), True)]
    fields += [StructField(c, StringType() if _is_text(entity, c) else LongType(), True)
               for c in decoded_columns(entity)]
    return StructType(fields)


def decode_entity(modelled: DataFrame, entity: Entity, codebook: dict[int, str] | None = None
                  ) -> DataFrame:
    """Relabel the entity's decoded column; cast every column to the declared
    schema, in the declared order. Rows are unchanged."""
    book = entity.codebook if codebook is None else codebook
    cols = []
    for f in decoded_schema(entity).fields:
        c = decode(f.name, book) if f.name == entity.decoded else F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return modelled.select(*cols)


# ---------------------------------------------------------------------------
# Lazy plans over the delivered tables
# ---------------------------------------------------------------------------


def mh_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered MH staging rows."""
    return read_table(spark, data_dir, MH_TABLE)


def sa_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed SA staging rows (raw column names, caseid first)."""
    return key_sa(read_with_position(spark, data_dir, SA_TABLE))


def sa_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """SA staging rows with a source id and a NULL ``caseid``: the rows of
    :func:`sa_keyed` for plans that never read the key, so the scan needs no
    row positions."""
    raw = read_table(spark, data_dir, SA_TABLE).where(F.col(SA_SOURCE_ID_RAW).isNotNull())
    return raw.select(F.lit(None).cast("string").alias("caseid"), *raw.columns)


def modelled(spark: SparkSession, data_dir: str, table: str, keys: bool = True) -> DataFrame:
    """The modelled entity ``table`` (e.g. 'mh_information') as a lazy plan.

    ``keys=False`` leaves SA keys NULL, for analyses that only read answers.
    """
    entity = ENTITIES[table]
    if entity.survey == "MH":
        return model_mh(mh_responses(spark, data_dir), entity)
    rows = sa_keyed(spark, data_dir) if keys else sa_unkeyed(spark, data_dir)
    return model_sa(rows, entity)


def decoded(spark: SparkSession, data_dir: str, table: str, keys: bool = True) -> DataFrame:
    """The decoded entity ``table`` as a lazy plan (see :func:`modelled`)."""
    return decode_entity(modelled(spark, data_dir, table, keys), ENTITIES[table])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the entity plans, used to test them and
# the queries built on them. Each is a SELECT over the delivered tables.
# ---------------------------------------------------------------------------


def _key_sql(prefix: str, columns: list[tuple[str, bool]]) -> str:
    """SQL of :func:`wavelake.functions.row_key` over (name, is_text) columns."""
    parts = [f"'{prefix}'"]
    for name, is_text in columns:
        text = f"length({name})::VARCHAR || ':' || {name}" if is_text else f"{name}::VARCHAR"
        parts.append(f"coalesce({text}, '\\N')")
    return "md5(concat_ws('|', " + ", ".join(parts) + "))"


MH_INFORMATION_SQL = f"""
SELECT {_key_sql('mh_information', [('LST', True), ('MHINTAKE', True), ('SETTINGIP', False),
                                    ('SETTINGOP', False), ('FACILITYTYPE', False),
                                    ('OWNERSHP', False), ('CHILDAD', False)])} AS CASEID, *
FROM (
  SELECT DISTINCT lst AS LST,
         CASE WHEN mhintake = 1 THEN 'Yes' WHEN mhintake = 0 THEN 'No' END AS MHINTAKE,
         settingip AS SETTINGIP, settingop AS SETTINGOP, facilitytype AS FACILITYTYPE,
         ownershp AS OWNERSHP, childad AS CHILDAD
  FROM mh_responses
  WHERE wave_year BETWEEN 2014 AND 2018 AND caseid IS NOT NULL
)"""

MH_TREATMENT_SQL = f"""
SELECT {_key_sql('mh_treatment', [('TREATMT', True), ('TREATGRPTHRPY', False),
                                  ('TREATCOGTHRPY', False), ('TREATTRAUMATHRPY', False),
                                  ('ALZHDEMENTIA', False), ('SRVC31', False),
                                  ('SPECGRPEATING', False), ('TRAUMATICBRAIN', False)])} AS CASEID, *
FROM (
  SELECT DISTINCT
         CASE WHEN treatmt = 1 THEN 'Yes' WHEN mhintake = 0 THEN 'No' END AS TREATMT,
         treatgrpthrpy AS TREATGRPTHRPY, treatcogthrpy AS TREATCOGTHRPY,
         treattraumathrpy AS TREATTRAUMATHRPY, alzhdementia AS ALZHDEMENTIA, srvc31 AS SRVC31,
         specgrpeating AS SPECGRPEATING, traumaticbrain AS TRAUMATICBRAIN
  FROM mh_responses
  WHERE wave_year BETWEEN 2014 AND 2018 AND caseid IS NOT NULL
)"""

MH_SERVICES_SQL = f"""
SELECT {_key_sql('mh_services', [('MHINTCASEMGMT', False), ('MHCHRONIC', True),
                                 ('ILLNESSMGMT', False), ('PRIMARYCARE', False),
                                 ('FAMPSYCHED', False), ('SUPPHOUSING', False),
                                 ('SUPPEMPLOY', False), ('MHLEGAL', False), ('MHEMGCY', False),
                                 ('MHSUICIDE', False)])} AS CASEID, *
FROM (
  SELECT DISTINCT mhintcasemgmt AS MHINTCASEMGMT,
         CASE WHEN mhchronic = 1 THEN 'Yes' WHEN mhchronic = 0 THEN 'No' END AS MHCHRONIC,
         illnessmgmt AS ILLNESSMGMT, primarycare AS PRIMARYCARE, fampsyched AS FAMPSYCHED,
         supphousing AS SUPPHOUSING, suppemploy AS SUPPEMPLOY, mhlegal AS MHLEGAL,
         mhemgcy AS MHEMGCY, mhsuicide AS MHSUICIDE
  FROM mh_responses
  WHERE wave_year BETWEEN 2015 AND 2018 AND caseid IS NOT NULL
)"""

# SA entities without their keys (keys depend on file positions, which SQL over
# a view cannot see); one row per staged row with a source id.
SA_INFORMATION_SQL = """
SELECT state AS STATE,
       CASE WHEN ctypehi2 = 1 THEN 'Yes' WHEN ctypehi2 = 0 THEN 'No' END AS CTYPEHI2,
       ctype1 AS CTYPE1,
       CASE WHEN wave_year = 2017 THEN ow_5e_2shp ELSE owne_2shp END AS OWNERSHP
FROM sa_responses
WHERE casei_3 IS NOT NULL AND wave_year BETWEEN 2014 AND 2018"""

SA_TREATMENT_SQL = """
SELECT otp AS OTP,
       CASE WHEN t_2eat_1t = 1 THEN 'Yes' WHEN t_2eat_1t = 0 THEN 'No' END AS TREATMT,
       s_2vc71 AS SRVC71, ctypehi1 AS CTYPEHI1, ctype_2c1 AS CTYPERC1, s_2vc85 AS SRVC85
FROM sa_responses
WHERE casei_3 IS NOT NULL AND wave_year BETWEEN 2014 AND 2018"""

SA_SERVICES_SQL = """
SELECT CASE WHEN (CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END) = 1 THEN 'Yes'
            WHEN (CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END) = 0 THEN 'No'
       END AS SIGNLANG,
       ctype_1l AS CTYPEML,
       CASE WHEN wave_year = 2017 THEN la_5g16 ELSE lang16 END AS LANG16,
       s_2vc108 AS SRVC108, s_2vc113 AS SRVC113
FROM sa_responses
WHERE casei_3 IS NOT NULL AND wave_year BETWEEN 2014 AND 2018"""

# Decoded tables: the modelled SQL with the codebook column relabelled.
MH_INFORMATION_DECODED_SQL = f"""
SELECT CASEID, LST, MHINTAKE,
       CASE SETTINGIP WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE SETTINGIP::VARCHAR END AS SETTINGIP,
       SETTINGOP, FACILITYTYPE, OWNERSHP, CHILDAD
FROM ({MH_INFORMATION_SQL})"""

MH_TREATMENT_DECODED_SQL = f"""
SELECT CASEID, TREATMT,
       CASE TREATGRPTHRPY WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN -1 THEN 'Missing'
            WHEN -5 THEN 'Refused' ELSE TREATGRPTHRPY::VARCHAR END AS TREATGRPTHRPY,
       TREATTRAUMATHRPY, ALZHDEMENTIA, SRVC31, SPECGRPEATING, TRAUMATICBRAIN
FROM ({MH_TREATMENT_SQL})"""

MH_SERVICES_DECODED_SQL = f"""
SELECT CASEID, MHINTCASEMGMT, MHCHRONIC, ILLNESSMGMT, PRIMARYCARE, FAMPSYCHED, SUPPHOUSING,
       SUPPEMPLOY,
       CASE MHLEGAL WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN -1 THEN 'Missing'
            ELSE MHLEGAL::VARCHAR END AS MHLEGAL,
       MHEMGCY, MHSUICIDE
FROM ({MH_SERVICES_SQL})"""

SA_INFORMATION_DECODED_SQL = f"""
SELECT STATE, CTYPEHI2,
       CASE CTYPE1 WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE CTYPE1::VARCHAR END AS CTYPE1,
       OWNERSHP
FROM ({SA_INFORMATION_SQL})"""

SA_TREATMENT_DECODED_SQL = f"""
SELECT TREATMT, SRVC71, OTP, CTYPEHI1, CTYPERC1,
       CASE SRVC85 WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN -1 THEN 'Missing'
            WHEN -2 THEN 'Refused' WHEN -3 THEN 'Do not know' ELSE SRVC85::VARCHAR END AS SRVC85
FROM ({SA_TREATMENT_SQL})"""

SA_SERVICES_DECODED_SQL = f"""
SELECT SIGNLANG, CTYPEML, LANG16, SRVC108,
       CASE SRVC113 WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN -1 THEN 'Missing'
            WHEN -2 THEN 'Refused' WHEN -3 THEN 'Do not know' ELSE SRVC113::VARCHAR END AS SRVC113
FROM ({SA_SERVICES_SQL})"""
