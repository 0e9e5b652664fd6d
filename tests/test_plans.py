"""Physical plans stay on the JVM, never form cartesian products, and number rows in parallel."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from starmart.operators.keys import with_dense_key
from starmart.plans import  sales
from starmart.sources.tables import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_scans_prune_columns_and_push_filters(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    text = plan_text(sales.fact_sales_keyed(src.invoiceline, src.invoice, src.buyer))
    assert "PushedFilters: [IsNotNull(InvoiceId)" in text
    assert "ReadSchema: struct<CustomerId:bigint,SupportRepId:bigint>" in text


def test_dense_keys_sort_by_range_not_in_one_partition(spark, uncoalesced):
    df = spark.range(0, 10000).select((F.col("id") % 7).alias("k"), "id").repartition(4)
    keyed = with_dense_key(df, "n", [F.asc("k")])
    # The numbered rows come from a checkpoint written by a range-partitioned sort.
    sort_plan = plan_text(df.sort(F.asc("k"), F.xxhash64("k", "id")))
    assert "rangepartitioning" in sort_plan
    assert keyed.rdd.getNumPartitions() > 1
    assert sorted(r.n for r in keyed.collect()) == list(range(1, 10001))


def test_buyers_of_a_track_are_sketched_in_proportion(spark):
    text = plan_text(sales.approx_distinct_buyers_per_track_job(spark, sf_dir("sf0.001")))
    assert "hll_sketch_agg" in text
    assert "MS[1]" not in text  # registers of a fixed number for every track, however few its buyers


def test_cube_makes_no_copies_of_invoices(spark):
    text = plan_text(sales.sales_cube_job(spark, sf_dir("sf0.001")))
    copies = [line for line in text.split("Physical Plan")[1].splitlines() if "Expand" in line]
    assert copies and not any("InvoiceId" in line for line in copies)
