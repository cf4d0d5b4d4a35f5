"""Parsing of delivered CSV lines, on files made up for the test with every
kind of damage the deliveries show."""

from __future__ import annotations

from conftest import bag
from wavelake.sources import wave_files as wf
from wavelake.surveys import MH_ANSWERS

HEADER_2015 = "CASEID,LST," + ",".join(a.upper() for a in reversed(MH_ANSWERS)) + ",EXTRA"
HEADER_2017 = "lst,caseid," + ",".join(a.upper() for a in MH_ANSWERS if a != "seniors")


def _line(values: list[str]) -> str:
    return ",".join(values)


def made_up_lines(spark):
    """Made-up delivered lines: reordered, lower-case and short headers, a
    quoted state, a stray token, a carriage return, an empty line, a short
    line and a repeated line."""
    answers = [str(i % 2) for i in range(len(MH_ANSWERS))]
    rev = list(reversed(answers))
    rows = [
        ("mh/2015/a.csv", 1, HEADER_2015 + "\r"),
        ("mh/2015/a.csv", 2, _line(["2015001", ' "TX" '] + rev + ["x"])),
        ("mh/2015/a.csv", 3, _line(["2015002", "ca "] + rev[:-1] + ["1e"] + ["x"]) + "\r"),
        ("mh/2015/a.csv", 4, ""),
        ("mh/2015/a.csv", 5, _line(["2015003", "NY"] + rev)),
        ("mh/2015/a.csv", 6, _line(["2015001", ' "TX" '] + rev + ["x"])),
        ("mh/2017/b.csv", 1, HEADER_2017),
        ("mh/2017/b.csv", 2, _line(["FL", "2017001"] + answers[:-1])),
        ("mh/2017/b.csv", 3, _line(["", ""] + [""] * (len(answers) - 1))),
        ("sa/2017/c.csv", 1, "CASEI_3,STATE,OW_5E_2SHP,SIG_5LA_5G,QUESTIONNAIRE_TYPE"),
        ("sa/2017/c.csv", 2, "9,_5Y,2,1,1"),
        ("sa/2016/d.csv", 1, "CASEI_3,STATE,OWNE_2SHP,SIGNLANG"),
        ("sa/2016/d.csv", 2, "8,_1_3,1,0"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_lines_align_by_name_and_type_fields(spark):
    lines = made_up_lines(spark)
    parsed = wf.parse_lines(lines, wf.MH_LAYOUT)
    staged = {(r.file_name, r.line_no): r for r in wf.accepted(parsed, wf.MH_LAYOUT).collect()}
    assert set(staged) == {("mh/2015/a.csv", 2), ("mh/2015/a.csv", 3), ("mh/2015/a.csv", 6),
                           ("mh/2017/b.csv", 2), ("mh/2017/b.csv", 3)}
    r = staged[("mh/2015/a.csv", 2)]
    assert (r.wave_year, r.caseid, r.lst) == (2015, 2015001, "TX")
    assert [getattr(r, a) for a in MH_ANSWERS] == [i % 2 for i in range(len(MH_ANSWERS))]
    bad = staged[("mh/2015/a.csv", 3)]
    assert bad.lst == "ca" and bad.mhintake is None
    late = staged[("mh/2017/b.csv", 2)]
    assert (late.caseid, late.lst, late.seniors) == (2017001, "FL", None)
    blank = staged[("mh/2017/b.csv", 3)]
    assert blank.caseid is None and blank.lst is None


def test_file_report_counts_lines_and_tokens(spark):
    parsed = wf.parse_lines(made_up_lines(spark), wf.MH_LAYOUT)
    report = wf.file_report(parsed).select("file_name", "data_lines", "loaded_lines",
                                           "short_lines", "empty_lines", "rejected_tokens")
    assert bag(report.collect()) == bag([("mh/2015/a.csv", 4, 3, 1, 1, 1),
                                         ("mh/2017/b.csv", 2, 2, 0, 0, 0)])
    rejects = wf.rejected_tokens(parsed, wf.MH_LAYOUT).collect()
    assert bag(rejects) == [("mh/2015/a.csv", "mhintake", 1)]
    assert bag(wf.quarantined(parsed).select("line_no").collect()) == [(5,)]


def test_sa_spellings_of_both_years(spark):
    parsed = wf.parse_lines(made_up_lines(spark), wf.SA_LAYOUT)
    rows = wf.accepted(parsed, wf.SA_LAYOUT).select(
        "wave_year", "source_id", "state", "ownershp", "signlang").collect()
    assert bag(rows) == bag([(2017, 9, "_5Y", 2, 1), (2016, 8, "_1_3", 1, 0)])


def test_header_drift_reports_positions_and_unknown_names(spark):
    drift = wf.header_drift(made_up_lines(spark), wf.SA_LAYOUT)
    rows = {(r.file_name, r.canonical_name): (r.header_name, r.position) for r in drift.collect()}
    assert rows[("sa/2017/c.csv", "ownershp")] == ("OW_5E_2SHP", 3)
    assert rows[("sa/2016/d.csv", "ownershp")] == ("OWNE_2SHP", 3)
    assert rows[("sa/2017/c.csv", "source_id")] == ("CASEI_3", 1)
    assert rows[("sa/2016/d.csv", "srvc85")] == (None, None)
    assert rows[("sa/2017/c.csv", None)] == ("QUESTIONNAIRE_TYPE", 5)


def test_csv_files_on_disk_load_like_the_line_table(spark, sf0001, tmp_path):
    import os

    from wavelake.plans.loading import load_csv_wave_files, load_wave_files
    from wavelake.sources.tables import read_table
    from wavelake.sources.warehouse import Warehouse

    lines = read_table(spark, sf0001, "wave_csv_lines")
    files: dict[str, list] = {}
    for r in lines.collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in files.items():
        path = tmp_path / "deliveries" / name
        os.makedirs(path.parent, exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="csvtest_")
    from_files = load_csv_wave_files(wh, str(tmp_path / "deliveries"), wf.SA_LAYOUT)
    from_table = load_wave_files(wh, lines, wf.SA_LAYOUT, ns="sa_lines")
    assert bag(from_files.collect()) == bag(from_table.collect())


def test_line_numbers_survive_files_split_over_many_tasks(spark, tmp_path):
    import os

    # made-up file: 400 numbered lines, some ending in a carriage return
    path = tmp_path / "files" / "mh" / "2016" / "big.csv"
    os.makedirs(path.parent)
    want = [f"{i},{'x' * (i % 37)}" + ("\r" if i % 5 == 0 else "") for i in range(1, 401)]
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(want) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = wf.read_csv_lines(spark, str(tmp_path / "files")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(want, start=1))
    assert {r.file_name for r in got} == {"mh/2016/big.csv"}
