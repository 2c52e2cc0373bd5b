"""The command line runs the jobs and prints a JSON report."""

import json
import os

from support import data_dir
from linkrank.__main__ import main


def test_profile_and_rank(spark, scratch, capsys):
    links = os.path.join(data_dir("sf0.001"), "page_links.parquet")
    capsys.readouterr()
    assert main(["profile", "--links", links]) == 0
    profile = json.loads(capsys.readouterr().out)
    assert profile["total_rows"] == spark.read.parquet(links).count()
    assert main(["rank", "--links", links, "--out", os.path.join(scratch, "ranks"), "--ranged", "3"]) == 0
    report = json.loads(capsys.readouterr().out)
    assert report["rows_written"] == report["pages"] == profile["num_pages"]
    assert [t[0] for t in report["trace"]] == [2, 4, 6, 8, 10]
