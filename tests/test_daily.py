"""The daily run over deliveries equals computing everything anew, however the deliveries were spread."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.sources import catalog
from starmart.plans import daily, refresh, report_upkeep
from table_checks import assert_same_rows, norm_rows, sf_dir, spark_rows


@pytest.fixture
def landing(spark, tmp_path):
    """Tables of which only the deliveries up to the middle have landed, and a function that lands the rest."""
    # Tables with NULLs and repeated keys serve better, where there are any.
    root, given = str(tmp_path / "tables"), sf_dir("odd") if os.path.isdir(sf_dir("odd")) else sf_dir()
    os.makedirs(root)
    for name in schemas.SOURCES:
        shutil.copy(f"{given}/{name}.parquet", root)
    lines = spark.read.parquet(f"{given}/staged_lines.parquet").checkpoint()
    times = [r[0] for r in lines.select("landed_at").distinct().orderBy("landed_at").collect()]
    first = F.col("landed_at") < times[len(times) // 2]
    lines.where(first).write.parquet(f"{root}/staged_lines.parquet")
    return root, lambda: lines.where(~first).write.mode("append").parquet(f"{root}/staged_lines.parquet")


def test_steps_that_run_at_the_same_time_are_all_recorded(spark, tmp_path):
    record = catalog.StepRecord(spark, str(tmp_path / "state"))
    tables = {f"step{n}": spark.range(n).selectExpr("id", "nullif(id % 3, 0) as part") for n in range(8)}
    refresh.run_concurrently([lambda name=name: record.done(name, "", lambda: tables[name]) for name in tables], workers=8)
    assert {r.step: r.content for r in record.finished().collect()} == {n: catalog.content_of(t) for n, t in tables.items()}
    assert all(record.table(record.newest(name)).exceptAll(t).isEmpty() for name, t in tables.items())


def test_yearly_sums_hold_no_entry_for_each_line(spark):
    lines = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 11), (4, 99), (None, 10)], "InvoiceLineId long, InvoiceId long")
    invoices = spark.sql("select * from values (10L, 2.50BD, 1), (10L, null, 1), (11L, 4.00BD, -1) as t(InvoiceId, Total, sign)")
    ranges = spark.createDataFrame([(1, 2, "2020", 1), (3, 9, "2021", 2)], "first long, last long, year string, times int")
    sums = report_upkeep._by_year(report_upkeep._line_values(lines, invoices), ranges)
    assert_same_rows(spark_rows(sums.select("label", "n", "n_values", "total")), norm_rows([("2020", 6, 3, 7.5), ("2021", -2, -2, -8.0)]))
    grouped = [x for x in sums._jdf.queryExecution().toString().splitlines() if "Aggregate" in x]
    assert grouped and not any("[InvoiceLineId" in x for x in grouped)


@pytest.mark.parametrize("few", [0, 1 << 20])
def test_lines_of_tracks_keeps_every_repeat(spark, few):
    lines = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (7, 11), (None, 12)], "InvoiceLineId long, InvoiceId long")
    tracks = spark.createDataFrame([(1, "a"), (1, "b"), (7, "a"), (None, "a")], "TrackId long, Artist string")
    assert_same_rows(spark_rows(report_upkeep.lines_of_tracks(lines, tracks, few)), norm_rows([(1, 10), (1, 10), (7, 11)]))


def test_a_step_can_be_recorded_with_its_number_of_rows_only(spark, tmp_path):
    record = catalog.StepRecord(spark, str(tmp_path / "state"))
    assert record.done("numbers", "", lambda: spark.range(5), catalog.size_of)["content"] == "5:"
    assert record.done("numbers", "", lambda: 1 / 0, catalog.size_of)["content"] == "5:"
