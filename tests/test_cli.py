"""The command line lists the queries and runs one."""

from __future__ import annotations

from wavelake.__main__ import available, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "forprofit_by_state" in out and "refresh_sa" in out
    assert "decode_table" not in available()


def test_run_writes_the_result(spark, sf0001, tmp_path):
    target = str(tmp_path / "out")
    assert main(["run", "children_by_state", sf0001, "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0
