"""Stored summaries answer like the full tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.plans import summaries
from starmart.sources.tables import Sources
from table_checks import duck, sf_dir


@pytest.fixture(scope="module")
def sold(small_dir):
    """(day, track, lines) of the smallest tables."""
    return duck(small_dir).execute("""
        select i.InvoiceDate, l.TrackId, count(*) from (select distinct * from invoiceline) l
        join (select distinct * from invoice) i using (InvoiceId)
        where i.InvoiceDate is not null and l.TrackId is not null group by all""").fetchall()


def test_top_tracks_of_whole_periods_are_exact(spark, small_dir, sold, tmp_path):
    counts = defaultdict(Counter)
    for day, track, n in sold:
        for months in (1, 3, 12):
            first = day.replace(day=1, month=(day.month - 1) // months * months + 1)
            end = first.month + months
            last = dt.date(first.year + (end > 12), end - 12 * (end > 12), 1) - dt.timedelta(days=1)
            counts[first, last][track] += n
    expected = {(*period, place, track, n, sum(tracks.values())) for period, tracks in counts.items()
                for place, (track, n) in enumerate(sorted(tracks.items(), key=lambda t: (-t[1], t[0]))[:10], 1)}
    assert {tuple(r) for r in summaries.top_tracks_by_period_job(spark, small_dir, str(tmp_path)).collect()} == expected


def test_cut_summaries_stay_within_their_bound(spark, small_dir, sold):
    src, share = Sources(spark, small_dir), 0.2
    days = summaries.track_days(src.invoiceline, src.invoice, share, k=10).checkpoint()
    assert days.select(F.max(F.size("tracks"))).first()[0] < max(Counter(day for day, _, _ in sold).values())
    asked = [(dt.date(2019, 1, 15), dt.date(2021, 3, 2)), (dt.date(1900, 1, 1), dt.date(2999, 1, 1)), (dt.date(1900, 1, 1), dt.date(1900, 1, 2))]
    got = summaries.top_tracks(days, spark.createDataFrame(asked, "first_day date, last_day date")).collect()
    for first, last in asked:
        exact = Counter()
        for day, track, n in sold:
            exact[track] += n * (first <= day <= last)
        rows, total = [r for r in got if r.first_day == first], sum(exact.values())
        rows = [r for r in rows if r.last_day == last]
        assert [r.place for r in rows] == list(range(1, 11 if total else 1))
        tenth = exact.most_common(10)[-1][1]
        for r in rows:
            assert r.period_lines == total
            assert 0 <= exact[r.TrackId] - r.lines_est <= share * total
            assert exact[r.TrackId] >= tenth - share * total


def test_customers_of_the_last_year(spark, small_dir, tmp_path):
    bought = duck(small_dir).execute("""
        select year(InvoiceDate) * 12 + month(InvoiceDate) - 1, upper(trim(BillingCountry, ' \t\r\n')), CustomerId
        from (select distinct * from invoice) where InvoiceDate is not null and CustomerId is not null""").fetchall()
    last, expected = max(b[0] for b in bought), defaultdict(list)
    for month, country, customer in bought:
        for m in range(month, min(month + 11, last) + 1):
            expected[m, True, country].append(customer)
            expected[m, False, None].append(customer)
    got = {(r.month_start.year * 12 + r.month_start.month - 1, r.by_country, r.country): r
           for r in summaries.active_customers_trailing_year_job(spark, small_dir, str(tmp_path)).collect()}
    assert set(got) == set(expected)
    errors = [abs(got[k].customers_est / len(set(ids)) - 1) for k, ids in expected.items()]
    assert all(got[k].invoices == len(ids) for k, ids in expected.items())
    assert max(errors) < 0.1 and sum(e > 0.05 for e in errors) <= len(errors) / 100


def test_a_stored_summary_is_used_again(spark, small_dir, tmp_path, monkeypatch):
    first = summaries.active_customers_trailing_year_job(spark, small_dir, str(tmp_path)).count()
    monkeypatch.setattr(summaries, "buyer_months", None)
    assert summaries.active_customers_trailing_year_job(spark, small_dir, str(tmp_path)).count() == first


def test_empty_tables(spark):
    src = Sources(spark, sf_dir())
    days = summaries.track_days(src.invoiceline.limit(0), src.invoice.limit(0)).checkpoint()
    assert summaries.top_tracks(days, summaries.calendar_periods(days)).count() == 0
    assert summaries.trailing_customers(summaries.buyer_months(src.invoice.limit(0)).checkpoint()).count() == 0
