"""Entity modelling and decoding on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import bag
from wavelake.functions import decode, recode_two_columns, recode_yes_no, repair_sa_text, row_key
from wavelake.functions.text import parse_integer
from wavelake.plans.entities import decode_entity, key_sa, model_mh, model_sa
from wavelake.plans.mh_analysis import group_sum
from wavelake.surveys import (
    MH_ANSWERS, MH_INFORMATION, MH_SERVICES, MH_TREATMENT, SA_ANSWERS, SA_INFORMATION,
    SA_SERVICES, SA_TREATMENT, sa_spellings,
)

# Fifteen published MH sample rows, three per wave 2014-2018, in the column
# order of the staging table (caseid, lst, then the 27 answers).
SAMPLE_MH = """\
201400001,AL,1,1,0,1,2,0,1,1,1,1,1,1,0,0,0,0,0,0,1,0,0,0,1,1,-2,1,1
201400002,AL,1,0,1,7,2,1,0,1,1,1,0,0,0,0,0,0,1,0,1,1,0,0,0,1,-2,1,1
201400003,AL,1,0,0,7,2,0,0,0,0,0,1,0,0,1,0,0,0,0,0,0,1,0,0,0,-2,1,1
201500001,AL,1,1,0,2,2,0,0,1,1,0,1,1,0,0,0,0,0,0,0,0,0,0,0,0,-2,1,1
201500002,AL,1,0,1,7,2,1,0,1,0,0,0,0,0,0,0,0,1,0,0,0,0,0,0,1,-2,1,1
201500003,AL,1,0,0,7,3,0,0,1,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,1,1,1
201600001,AK,1,0,1,9,2,1,1,1,1,1,0,0,0,0,0,1,0,1,1,0,1,0,0,1,-2,1,1
201600002,AK,1,1,1,7,3,1,1,1,1,1,0,1,1,1,0,1,0,1,1,0,0,0,1,1,4,1,1
201600003,AK,1,0,1,7,2,1,0,1,1,1,0,0,0,0,0,0,0,0,1,0,0,0,0,0,-2,1,0
201700001,AK,1,0,1,9,2,1,1,1,1,1,0,0,0,0,0,1,0,1,1,0,1,0,0,1,-2,1,1
201700002,AK,1,1,1,9,3,1,1,1,1,1,0,1,1,1,0,1,0,1,1,0,0,0,1,1,4,1,1
201700003,AK,1,0,1,7,2,1,0,1,1,1,0,0,0,0,0,0,0,0,1,0,0,0,0,0,-2,1,0
201800001,AK,1,0,1,7,2,1,1,1,1,1,0,1,0,1,0,1,0,1,1,0,0,0,1,1,-2,1,1
201800002,AK,1,0,1,9,3,1,1,0,1,0,0,0,0,0,0,1,1,1,1,0,0,0,1,1,5,1,1
201800003,AK,1,0,1,9,2,1,1,1,1,1,0,1,0,0,0,0,0,0,1,0,0,0,0,1,-2,1,1
"""

MH_SCHEMA = ("caseid long, wave_year int, lst string, "
             + ", ".join(f"{c} long" for c in MH_ANSWERS)
             + ", source_file string, loaded_at timestamp")


def mh_rows(spark, lines: str):
    rows = []
    for line in lines.strip().splitlines():
        f = line.split(",")
        vals = [None if v == "" else int(v) for v in f[2:]]
        rows.append((int(f[0]), int(f[0][:4]), f[1], *vals, "sample.csv",
                     dt.datetime(2020, 1, 1)))
    return spark.createDataFrame(rows, MH_SCHEMA)


def test_sample_rows_model_as_published(spark):
    staged = mh_rows(spark, SAMPLE_MH)
    info = model_mh(staged, MH_INFORMATION)
    treat = model_mh(staged, MH_TREATMENT)
    services = model_mh(staged, MH_SERVICES)
    assert info.count() == 10
    assert treat.count() == 10
    labels = [r.TREATMT for r in treat.collect()]
    assert labels.count("Yes") == 6 and labels.count(None) == 4 and "No" not in labels
    assert services.count() == 7
    by_state = group_sum(decode_entity(info, MH_INFORMATION), "LST", "CHILDAD").collect()
    assert bag(by_state) == [("AK", 5), ("AL", 1)]


# The published pair of 20 information rows before and after decoding:
# (MHINTAKE, SETTINGIP, SETTINGOP, FACILITYTYPE, OWNERSHP, CHILDAD) -> SETTINGIP.
GOLDEN_DECODE = [
    ("No", 1, 0, 2, 3, 0, "Yes"), ("No", 0, 0, 3, 2, 0, "No"), ("No", 0, 0, 3, 2, 1, "No"),
    ("No", 0, 0, 4, 2, 0, "No"), ("Yes", 1, 0, 1, 2, 0, "Yes"), ("Yes", 1, 0, 1, 1, 0, "Yes"),
    ("Yes", 1, 0, 1, 3, 0, "Yes"), ("Yes", 1, 0, 1, 1, 1, "Yes"), ("Yes", 1, 0, 2, 2, 0, "Yes"),
    ("Yes", 0, 0, 3, 2, 1, "No"), ("Yes", 0, 0, 3, 3, 1, "No"), ("Yes", 0, 0, 3, 1, 1, "No"),
    ("Yes", 0, 0, 3, 2, 0, "No"), ("Yes", 0, 0, 5, 2, 0, "No"), ("Yes", 0, 0, 5, 2, 1, "No"),
    ("Yes", 0, 1, 6, 3, 0, "No"), ("Yes", 0, 1, 7, 2, 1, "No"), ("Yes", 0, 1, 7, 1, 1, "No"),
    ("Yes", 0, 1, 7, 3, 1, "No"), ("Yes", 0, 1, 7, 2, 0, "No"),
]


def test_golden_decode_of_information_rows(spark):
    rows = [(f"key-{i}", "AK", *r[:6]) for i, r in enumerate(GOLDEN_DECODE)]
    modelled = spark.createDataFrame(rows, "CASEID string, LST string, MHINTAKE string, "
                                           "SETTINGIP long, SETTINGOP long, FACILITYTYPE long, "
                                           "OWNERSHP long, CHILDAD long")
    out = decode_entity(modelled, MH_INFORMATION)
    assert out.dtypes[3] == ("SETTINGIP", "string")
    got = {r.CASEID: r.SETTINGIP for r in out.collect()}
    assert got == {f"key-{i}": r[6] for i, r in enumerate(GOLDEN_DECODE)}


def test_recodes_and_codebook_pass_through(spark):
    codes = [0, 1, -1, -2, -3, -5, -6, None]
    df = spark.createDataFrame([(c,) for c in codes], "c long")
    got = df.select(recode_yes_no("c").alias("r"),
                    decode("c", MH_TREATMENT.codebook).alias("full"),
                    decode("c", MH_TREATMENT.preview_codebook).alias("preview")).collect()
    assert [r.r for r in got] == ["No", "Yes", None, None, None, None, None, None]
    assert [r.full for r in got] == ["No", "Yes", "Missing", "-2", "-3", "Refused", "-6", None]
    assert [r.preview for r in got] == ["No", "Yes", "Missing", "-2", "-3", "-5", "-6", None]


def test_two_column_recode_keeps_the_published_rule(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (0, 1), (-1, 0)], "t long, m long")
    got = [r.x for r in df.select(recode_two_columns("t", "m").alias("x")).collect()]
    assert got == ["Yes", "No", None, "No"]


def test_recode_before_dedupe_merges_non_answers(spark):
    base = SAMPLE_MH.strip().splitlines()[0].split(",")
    a = ",".join(base[:2] + ["-1"] + base[3:])
    b = ",".join(base[:2] + ["-5"] + base[3:])
    info = model_mh(mh_rows(spark, a + "\n" + b), MH_INFORMATION)
    assert info.count() == 1


def test_row_keys_tell_nulls_apart(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a long, b long")
    keys = [r.k for r in df.select(row_key(df, "t", ["a", "b"]).alias("k")).collect()]
    assert len(set(keys)) == 2
    text = spark.createDataFrame([("a|b", "c"), ("a", "b|c")], "x string, y string")
    keys = [r.k for r in text.select(row_key(text, "t", ["x", "y"]).alias("k")).collect()]
    assert len(set(keys)) == 2


SA_RAW = ("casei_3 long, wave_year int, state string, "
          + ", ".join(f"{c} long" for c in dict.fromkeys(
              s for a in SA_ANSWERS for s in sa_spellings(a)))
          + ", source_file string, loaded_at timestamp, _src_file string, _src_row long")


def sa_row(spark, rows):
    width = len(dict.fromkeys(s for a in SA_ANSWERS for s in sa_spellings(a)))
    full = [(sid, year, state, *(vals + [None] * (width - len(vals))), "f.csv",
             dt.datetime(2020, 1, 1), "file-a", pos)
            for pos, (sid, year, state, vals) in enumerate(rows)]
    return spark.createDataFrame(full, SA_RAW)


def test_identical_sa_rows_get_their_own_keys_shared_by_entities(spark):
    raw = sa_row(spark, [(7, 2015, "CA", [1, 1]), (7, 2015, "CA", [1, 1]),
                         (None, 2015, "CA", [1, 1]), (8, 2017, "_5Y", [None, 0])])
    keyed = key_sa(raw)
    assert keyed.columns[0] == "caseid"
    assert keyed.count() == 3
    assert keyed.select("caseid").distinct().count() == 3
    ents = [model_sa(keyed, e).select("CASEID") for e in (SA_INFORMATION, SA_TREATMENT,
                                                           SA_SERVICES)]
    assert bag(ents[0].collect()) == bag(ents[1].collect()) == bag(ents[2].collect())


def test_sa_2017_spelling_is_read_in_2017_only(spark):
    cols = list(dict.fromkeys(s for a in SA_ANSWERS for s in sa_spellings(a)))
    vals_2016 = [None] * len(cols)
    vals_2016[cols.index("owne_2shp")] = 1
    vals_2016[cols.index("ow_5e_2shp")] = 9
    vals_2017 = [None] * len(cols)
    vals_2017[cols.index("owne_2shp")] = 9
    vals_2017[cols.index("ow_5e_2shp")] = 2
    raw = sa_row(spark, [(1, 2016, "TX", vals_2016), (2, 2017, "TX", vals_2017)])
    info = model_sa(key_sa(raw), SA_INFORMATION)
    assert sorted(r.OWNERSHP for r in info.collect()) == [1, 2]


@pytest.mark.parametrize("text,year,want", [
    ("_1_3", 2016, "MD"), ("O_2", 2015, "OR"), ("_5Y", 2017, "NY"), ("_5Y", 2016, "_5Y"),
    (None, 2017, None), ("CA", 2017, "CA"),
])
def test_state_repair(spark, text, year, want):
    df = spark.createDataFrame([(text, year)], "s string, y int")
    assert df.select(repair_sa_text("s", "y").alias("r")).collect()[0].r == want


def test_integer_tokens(spark):
    df = spark.createDataFrame([("1",), ("-2",), ("+3",), ("1e",), ("",), (None,), ("2.0",)],
                               "t string")
    got = [r.v for r in df.select(parse_integer(F.col("t")).alias("v")).collect()]
    assert got == [1, -2, 3, None, None, None, None]


def test_unkeyed_sa_rows_model_like_keyed_ones(spark, sf0001):
    from wavelake.plans.entities import sa_keyed, sa_unkeyed

    for entity in (SA_INFORMATION, SA_TREATMENT, SA_SERVICES):
        keyed = model_sa(sa_keyed(spark, sf0001), entity).drop("CASEID")
        unkeyed = model_sa(sa_unkeyed(spark, sf0001), entity)
        assert unkeyed.where(F.col("CASEID").isNotNull()).count() == 0
        assert bag(unkeyed.drop("CASEID").collect()) == bag(keyed.collect())
