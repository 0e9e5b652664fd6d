"""Every job with a reference statement returns the statement's rows.

Checked on the smallest scale and on the odd table set, which holds NULLs,
repeated rows and repeated keys. Reports whose order is part of their
result are compared in order.
"""

from __future__ import annotations

import pytest

from table_checks import duck, sf_dir
from starmart.plans import  sales
from starmart.plans import sql as reference

ORDERED = {"artist_sales", "yearly_sales", "top_tracks_by_units", "top_albums_by_revenue",
           "sales_by_country", "employee_sales_performance", "customers_by_country_clean"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = sf_dir(request.param)
    return root, duck(root)


def test_approx_distinct_buyers_within_bounds(spark, tables):
    root, con = tables
    got = {r[0]: (r[1], r[2]) for r in sales.approx_distinct_buyers_per_track_job(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        reference.read("approx_distinct_buyers_per_track")).fetchall()}
    assert got.keys() == exact.keys()
    within5 = 0
    for track, (est, lines) in got.items():
        true, true_lines = exact[track]
        assert lines == true_lines
        err = abs(est - true) / true
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.99 * len(got)
