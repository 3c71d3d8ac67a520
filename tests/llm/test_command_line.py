import runpy
import sys

import pytest


def test_cli_runs_corpus_job_with_options(spark, sample_dir, output_dir, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["", "shard_manifest", sample_dir, "--shards", "3", "--save", output_dir],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("wellstar.llm", run_name="__main__")
    assert {row.shard for row in spark.read.parquet(output_dir).collect()} == {0, 1, 2}
