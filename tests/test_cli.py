"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from claimguard.__main__ import job_names, main


def test_cli_lists_jobs():
    names = job_names()
    assert "run_checks" in names and "full_qa_run" in names
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_a_result(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["table_counts", tiny_dir, "--write", out, "--as-of", "2026-12-31"]) == 0
    # The command line leaves a session it did not create running.
    assert spark.read.parquet(out).count() == 1
