"""The command line lists every query and runs one."""

from loadshape.__main__ import main
from loadshape.plans.catalog import QUERIES


def test_list_and_run(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(QUERIES)
    out = scratch + "/labels"
    assert main(["run", "next_day_labels", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["sensor", "day", "next_day", "today_mean", "label"]
