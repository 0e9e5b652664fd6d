"""The command-line runner writes a job's result, and refuses an unknown job name."""

from __future__ import annotations

import pytest

from table_checks import sf_dir
from starmart.__main__ import main, resolve
from starmart.plans import reports


def test_runner_writes_the_job_result(spark, tmp_path):
    out = str(tmp_path / "genre_sales")
    main(["plans.reports:report_genre_sales_job", "--root", sf_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    expected = reports.report_genre_sales_job(spark, sf_dir("sf0.001"))
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_runner_needs_module_and_function():
    assert resolve("plans.reports:report_genre_sales_job") is reports.report_genre_sales_job
    with pytest.raises(SystemExit):
        resolve("plans.reports")
