import runpy
import sys

from tests.support.results import collect_rows


def test_cli_runs_corpus_job(spark, sample_folder, target, monkeypatch):
    args = [
        "best_fit_shards",
        "--folder",
        sample_folder,
        "--shards",
        "3",
        "--output",
        target,
    ]
    monkeypatch.setattr(sys, "argv", ["tillhouse.llm", *args])
    runpy.run_module("tillhouse.llm", run_name="__main__")
    assert collect_rows(spark.read.parquet(target).select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
