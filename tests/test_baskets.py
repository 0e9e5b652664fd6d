"""Basket, graph and approximate jobs on the real tables against plain-Python versions."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from starmart.plans import customers, sales
from starmart.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(spark, request):
    return Sources(spark, sf_dir(request.param))


@pytest.fixture(scope="module")
def keyed(src):
    return sales.keyed_from(src).checkpoint()


def python_baskets(keyed):
    rows = keyed.select("InvoiceId", "TrackId").collect()
    n = len({r.InvoiceId for r in rows})
    b = defaultdict(set)
    for r in rows:
        if r.TrackId is not None:
            b[r.InvoiceId].add(r.TrackId)
    return n, b


def test_employee_hierarchy(src):
    rows = src.employee.collect()
    managers = {}
    for r in rows:
        if r.EmployeeId is None:
            continue
        text = (r.ReportsTo or "").strip()
        m = int(text) if text.lstrip("+-").isdigit() and text[:1] in "+-0123456789" else None
        cur = managers.get(r.EmployeeId, "unset")
        managers[r.EmployeeId] = m if cur == "unset" else (
            cur if m is None else (m if cur is None else min(cur, m)))
    expected = {}
    for e, m in managers.items():
        seen, node, depth = {e}, e, 0
        while managers.get(node) is not None and managers[node] in managers:
            node = managers[node]
            depth += 1
            if node in seen:
                expected[e] = (m, None, None, True)
                break
            seen.add(node)
        else:
            expected[e] = (m, depth, node, False)
    got = {r.EmployeeId: (r.manager_id, r.depth, r.top_id, r.cycle)
           for r in customers.employee_hierarchy(src.employee).collect()}
    assert got == expected


def test_invoice_total_quantiles_within_rank_bound(src):
    totals = sorted(r.Total for r in src.invoice.select("Total").collect() if r.Total is not None)
    n = len(totals)
    got = sales.approx_invoice_total_quantiles(src.invoice).collect()
    assert [r.q for r in got] == list(sales.TOTAL_QUANTILES)
    for r in got:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sold_tracks_are_those_of_the_keyed_fact(spark):
    lines = spark.createDataFrame(
        [(1, 1, 5, None, 1), (1, 1, 5, None, 1), (2, 1, 5, None, 2), (3, 1, None, None, 1), (4, None, 5, None, 1), (5, 9, 6, None, 1), (6, 2, 6, None, 1)],
        "InvoiceLineId long, InvoiceId long, TrackId long, UnitPrice decimal(10,2), Quantity long")
    invoices = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "InvoiceId long")
    got = sales.sold_tracks(lines, invoices, per_task=2)
    assert sorted(map(str, got.collect())) == sorted(map(str, got.distinct().collect()))
    assert {tuple(r) for r in got.collect()} == {(1, 5), (1, None), (2, 6)}


def test_tasks_that_find_sold_tracks_grow_with_the_lines(spark):
    lines = spark.range(30000).selectExpr("id div 3 as InvoiceId", "id % 50 as TrackId")
    got = sales.sold_tracks(lines, lines.select("InvoiceId"), per_task=1000)
    held = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 20 and max(r["count"] for r in held) < 3000
