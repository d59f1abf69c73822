"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from shopledger.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(available_jobs()) and "sales_hierarchy" in listed


def test_runs_a_job_into_a_new_folder(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="shopledger-cli-"), "report")
    assert main(["stock_search", sf01, out, "--format", "json"]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.json(out).count() == 10


def test_unknown_job_is_a_usage_error():
    assert main(["no_such_job", "a", "b"]) == 2
