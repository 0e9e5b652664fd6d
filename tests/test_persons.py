"""Customers under several ids, erased customers and versions of the customer table."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import customers, feeds, persons, versions
from starmart.sources.tables import Sources
from table_checks import assert_same_rows, norm_rows, spark_rows


def made_customers(spark, rows):
    """Made-up customers from (id, first name, last name, postal code, e-mail)."""
    df = spark.createDataFrame(rows, "CustomerId long, FirstName string, LastName string, PostalCode string, Email string")
    return df.select([F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in feeds.CUSTOMER_COLUMNS])


def test_ids_of_a_person_are_found_through_other_ids(spark):
    rows = [(9, "Ana", "Li", "1", "A@x.test "), (4, " ana", "LI", "1", "b@x.test"), (7, "B", "C", "2", "B@X.TEST"), (7, "B", "C", "2", None),
            (2, "null", "Li", "1", "NULL"), (3, "null", "Li", "1", ""), (5, None, "Li", "1", " "), (6, None, "Li", "1", None),
            (None, "Ana", "Li", "1", "q@x.test"), (8, "Z", "Z", "9", "q@x.test")]
    found = persons.person_ids(made_customers(spark, rows))
    assert {tuple(r) for r in found.collect()} == {(9, 4), (4, 4), (7, 4), (2, 2), (3, 3), (5, 5), (6, 6), (8, 8)}
    invoice = spark.createDataFrame([(1, 9, 5), (1, 9, 5), (1, 4, -2), (2, 7, None), (3, None, 9), (4, 99, 1), (None, 8, None)],
                                    "InvoiceId long, CustomerId long, Total long")
    got = {r.person_id: (r.ids, r.invoices, r.total_sum) for r in persons.person_purchases(found, invoice).collect()}
    assert got[4] == ([4, 7, 9], 2, 3) and got[8] == ([8], 0, None) and got[2] == ([2], 0, None) and len(got) == 6


def test_every_customer_is_one_person(spark, small_dir):
    src = Sources(spark, small_dir)
    ids = [i for r in persons.customer_identity_merge_job(spark, small_dir).collect() for i in r.ids]
    known = feeds.customer_scd1(src.buyer, src.staged_lines).where("CustomerId is not null").select("CustomerId").distinct()
    assert sorted(ids) == sorted(r[0] for r in known.collect())


def test_erased_customers_leave_the_tables(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(persons, "new_run_folder", lambda spark, purpose: str(tmp_path / "first"))
    src = Sources(spark, small_dir)
    listed = {r.CustomerId for r in customers.inactive_customers(src.buyer, src.invoice).collect()}
    got = persons.erase_customers_job(spark, small_dir)
    blank = [feeds.INVOICE_COLUMNS.index(c) for c in persons.ADDRESS]
    expected = [tuple(None if r.CustomerId in listed and i in blank else v for i, v in enumerate(r)) for r in src.invoice.collect()]
    assert listed and Counter(tuple(r) for r in got.collect()) == Counter(expected)
    written = {n: spark.read.parquet(f"{tmp_path}/first/{n}.parquet") for n in ("buyer", "staged_lines", "export_lines")}
    assert Counter(map(tuple, written["buyer"].collect())) == Counter(tuple(r) for r in src.buyer.collect() if r.CustomerId not in listed)

    staged = src.staged_lines.collect()
    gone = {(r.file_name, r.landed_at, r.line_no) for load in (feeds.S.load_staged_invoices, feeds.S.load_staged_customers)
            for r in load(src.staged_lines).accepted.collect() if r.CustomerId in listed}
    assert gone and Counter(map(tuple, written["staged_lines"].collect())) == Counter(
        tuple(r) for r in staged if (r.file_name, r.landed_at, r.line_no) not in gone)
    before = spark.read.parquet(f"{small_dir}/export_lines.parquet")
    named = F.col("file_name").isin(*persons.EXPORTED)
    assert written["export_lines"].exceptAll(before).count() == 0
    assert before.where(~named | (F.col("line_no") == 1)).exceptAll(written["export_lines"]).count() == 0
    lost = before.exceptAll(written["export_lines"]).where("file_name = 'customer.csv'")
    assert {int(r.line.split(",")[0].strip('"')) for r in lost.collect()} <= listed


def test_a_name_in_another_file_is_no_customer(spark):
    # Made-up lines: only the accepted second one belongs to customer 5.
    lines = spark.createDataFrame([("customer.csv", 1, "5,Ana"), ("customer.csv", 2, "5,Ana"), ("customer.csv", 3, '5,"Ana'),
                                   ("customer.csv", 4, "6,Bo"), ("notes.txt", 2, "5,Ana"), (None, 2, "5,Ana")],
                                  "file_name string, line_no long, line string")
    kept = persons.without_lines(lines, spark.createDataFrame([(5,), (None,)], "CustomerId long"), persons.EXPORTED)
    assert sorted((r.file_name or "", r.line_no) for r in kept.collect()) == [
        ("", 2), ("customer.csv", 1), ("customer.csv", 3), ("customer.csv", 4), ("notes.txt", 2)]


def test_versions_equal_daily_merges(spark, small_dir, tmp_path):
    src, folder = Sources(spark, small_dir), str(tmp_path / "versions")
    report = spark_rows(versions.customer_table_versions_job(spark, small_dir, folder, keep=3))
    days = sorted({r.landed_at.date() for r in feeds.customer_feed(src.staged_lines).collect()})
    tables = [[tuple(r) for r in src.buyer.select(*feeds.CUSTOMER_COLUMNS).collect()]]
    for day in days:
        landed = src.staged_lines.where(F.col("landed_at") < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))
        tables.append([tuple(r) for r in feeds.customer_scd1(src.buyer, landed).collect()])
    expected = []
    for version, table in enumerate(tables):
        added = changed = None
        if version:
            old, new = ({i: Counter(r for r in t if r[0] == i) for i in {r[0] for r in t if r[0] is not None}} for t in (tables[version - 1], table))
            added, changed = len(new.keys() - old.keys()), sum(new[i] != old[i] for i in new.keys() & old.keys())
        expected.append((version, days[version - 1] if version else None, len(table), added, changed))
    assert_same_rows(report, norm_rows(expected[-3:]))
    for version in range(max(0, len(tables) - 3), len(tables)):
        assert_same_rows(spark_rows(versions.customer_table_at(spark, small_dir, version, folder)), norm_rows(tables[version]))
    if len(tables) > 3:
        with pytest.raises(ValueError):
            versions.customer_table_at(spark, small_dir, 0, folder)


def test_a_restored_version_is_the_current_table(spark, small_dir, tmp_path):
    folder, target = str(tmp_path / "versions"), str(tmp_path / "table")
    versions.customer_table_versions_job(spark, small_dir, folder)
    feeds.customer_scd1_upsert_job(spark, small_dir, target)
    versions.restore_customers(spark, small_dir, 0, folder, target)
    table = feeds.customer_table(spark, small_dir, target)
    assert table.current().exceptAll(Sources(spark, small_dir).buyer).count() == 0
    assert len(table.outdated()) == 1 and table.outdated(keep=2) == []
