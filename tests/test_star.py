"""Column types and plans of the star builds and the six reports."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck, duck_rows, spark_rows
from starmart.plans import reports
from starmart.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, small_dir):
    return Sources(spark, small_dir)


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_report_schemas(spark, small_dir):
    df = reports.report_genre_sales_job(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("Genre", "string"), ("TotalSales", "decimal(20,2)"), ("NumberOfTracks", "bigint")]
    df = reports.report_top_artists_job(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("Artist", "string"), ("Total", "bigint")]
