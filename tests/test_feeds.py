"""Merges, customer history and the restartable load against plain-Python versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, norm_rows, sf_dir, spark_rows
from starmart import schemas
from starmart.plans import feeds, quality
from starmart.session import new_run_folder
from starmart.sources import catalog
from starmart.sources import staged as S
from starmart.sources.tables import Sources

INV = list(schemas.INVOICE.fieldNames())
CUS = list(schemas.CUSTOMER.fieldNames())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(spark, request):
    return Sources(spark, sf_dir(request.param))


def feed_rows(accepted, key, columns):
    rows = [r for r in accepted.collect() if r[key] is not None]
    return sorted(rows, key=lambda r: (r.landed_at, r.file_name, r.line_no))


def python_upsert(snapshot, feed, key, columns):
    final = {}
    for r in feed:
        final[r[key]] = tuple(r[c] for c in columns)
    kept = [tuple(r[c] for c in columns) for r in snapshot if r[key] not in final]
    return kept + list(final.values())


def test_invoice_upsert(src):
    feed = feed_rows(S.load_staged_invoices(src.staged_lines).accepted, "InvoiceId", INV)
    expected = python_upsert(src.invoice.collect(), feed, "InvoiceId", INV)
    assert_same_rows(spark_rows(feeds.invoice_upsert(src.invoice, src.staged_lines)), norm_rows(expected))


def test_customer_scd1_and_rerun(spark, src):
    feed = feed_rows(S.load_staged_customers(src.staged_lines).accepted, "CustomerId", CUS)
    expected = python_upsert(src.buyer.collect(), feed, "CustomerId", CUS)
    once = feeds.customer_scd1(src.buyer, src.staged_lines)
    assert_same_rows(spark_rows(once), norm_rows(expected))
    twice = feeds.customer_scd1(once.checkpoint(), src.staged_lines)
    assert_same_rows(spark_rows(twice), norm_rows(expected))


def test_customer_scd0(src):
    feed = feed_rows(S.load_staged_customers(src.staged_lines).accepted, "CustomerId", CUS)
    snapshot = src.buyer.collect()
    known = {r.CustomerId for r in snapshot}
    added = {}
    for r in feed:
        if r.CustomerId not in known and r.CustomerId not in added:
            added[r.CustomerId] = tuple(r[c] for c in CUS)
    expected = [tuple(r[c] for c in CUS) for r in snapshot] + list(added.values())
    once = feeds.customer_scd0(src.buyer, src.staged_lines)
    assert_same_rows(spark_rows(once), norm_rows(expected))
    again = feeds.customer_scd0(once.checkpoint(), src.staged_lines)
    assert_same_rows(spark_rows(again), norm_rows(expected))


def python_scd2(snapshot, accepted):
    attrs = CUS[1:]
    initial = {}
    for r in snapshot:
        if r.CustomerId is not None:
            initial.setdefault(r.CustomerId, set()).add(tuple(r[c] for c in attrs))
    per_delivery = {}
    for r in accepted:
        if r.CustomerId is None:
            continue
        k = (r.CustomerId, r.file_name, r.landed_at)
        if k not in per_delivery or r.line_no > per_delivery[k][0]:
            per_delivery[k] = (r.line_no, tuple(r[c] for c in attrs))
    feed = {}
    for (cid, file_name, landed_at), (_, values) in per_delivery.items():
        feed.setdefault(cid, []).append((landed_at, file_name, values))
    out = []
    for cid in set(initial) | set(feed):
        inits = sorted(initial.get(cid, set()), key=repr)
        latest = inits[0] if len(inits) == 1 else None
        opened = []
        for landed_at, file_name, values in sorted(feed.get(cid, [])):
            if latest is not None and values == latest:
                continue
            opened.append((landed_at, values))
            latest = values
        first_feed = opened[0][0] if opened else None
        for values in inits:
            out.append((cid, *values, None, first_feed, first_feed is None))
        for i, (start, values) in enumerate(opened):
            end = opened[i + 1][0] if i + 1 < len(opened) else None
            out.append((cid, *values, start, end, end is None))
    return out


def test_customer_scd2(src):
    accepted = S.load_staged_customers(src.staged_lines).accepted.collect()
    expected = python_scd2(src.buyer.collect(), accepted)
    assert_same_rows(spark_rows(feeds.customer_scd2(src.buyer, src.staged_lines)), norm_rows(expected))


def python_first_deliveries(rows):
    first = {}
    for r in rows:
        if r.file_name.startswith("invoices_"):
            first[r.file_name] = min(first.get(r.file_name, r.landed_at), r.landed_at)
    return first


def test_incremental_load_resumes_without_loss_or_doubling(spark, src):
    staged = src.staged_lines
    rows = staged.collect()
    first = python_first_deliveries(rows)
    expected = [r for r in S.load_staged_invoices(staged).accepted.collect()
                if first[r.file_name] == r.landed_at]
    landings = sorted({r.landed_at for r in rows})
    cut = landings[len(landings) // 2]
    folder = new_run_folder(spark, "test_incremental")
    loader = feeds.IncrementalInvoiceLoad(spark, folder)
    loader.run(staged.where(F.col("landed_at") <= cut))
    # A stopped run: rows of the next files were written but the ledger was not updated.
    stopped = S.load_staged_invoices(staged.where(F.col("landed_at") > cut))
    stopped.accepted.write.parquet(f"{loader.target}/run=stopped")
    loader.run(staged)
    loader.run(staged)
    assert_same_rows(spark_rows(loader.table()), norm_rows(tuple(r) for r in expected))


def test_a_delivery_in_parts_is_loaded_whole(spark):
    # Made-up invoices. The file lands again later with other values, which don't count.
    def lines(numbers, landed="2024-01-02", total=1):
        return spark.createDataFrame(
            [("invoices_s1_20240101.csv", n, f"{n},7,2024-01-01,a,b,c,d,e,{total}" if n > 1 else "header") for n in numbers],
            "file_name string, line_no long, line string").withColumn("landed_at", F.lit(landed).cast("timestamp_ntz"))

    loader = feeds.IncrementalInvoiceLoad(spark, new_run_folder(spark, "test_parts"))
    again = lines(range(1, 70_000, 7_000), "2024-01-03", 2)
    for part in (again, lines([5, 6, 9]), lines([1, 2, 3]).union(again), lines([3, 4, 5, 70_000]), lines([7, 8]), lines(range(1, 10))):
        loader.run(part)
    rows = loader.table().collect()
    assert sorted(r.line_no for r in rows) == [2, 3, 4, 5, 6, 7, 8, 9, 70_000]
    assert {r.Total for r in rows} == {1}
    ranges = feeds.line_ranges(lines([1, 2, 3, 7, 9, 10, 70_000])).orderBy("block").collect()
    assert [tuple(r) for row in ranges for r in row.ranges] == [(1, 3), (7, 7), (9, 10), (70_000, 70_000)]


@pytest.mark.parametrize("job, source", [
    (feeds.invoice_upsert_from_feed_job, "invoice"), (feeds.customer_scd0_append_job, "buyer"),
    (feeds.customer_scd1_upsert_job, "buyer"), (feeds.dim_customer_refresh_job, "buyer")], ids=lambda x: getattr(x, "__name__", x))
def test_a_replaced_source_starts_anew(spark, small_dir, tmp_path, job, source):
    root = str(tmp_path / "tables")
    src = Sources(spark, small_dir)
    src.staged_lines.write.parquet(f"{root}/staged_lines.parquet")
    key = getattr(src, source).columns[0]
    for rows in (getattr(src, source), getattr(src, source).where(f"{key} % 3 = 0")):
        rows.write.mode("overwrite").parquet(f"{root}/{source}.parquet")
        for name in ("staged_lines", source):
            spark.catalog.refreshByPath(f"{root}/{name}.parquet")
        got = spark_rows(job(spark, root))
        assert_same_rows(got, spark_rows(job(spark, root, str(tmp_path / f"fresh{rows.count()}"))))
        assert_same_rows(got, spark_rows(job(spark, root)))


@pytest.mark.parametrize("job", [
    feeds.invoice_upsert_from_feed_job, feeds.customer_scd0_append_job, feeds.customer_scd1_upsert_job,
    feeds.customer_scd2_history_job, feeds.dim_customer_refresh_job, feeds.feed_incremental_load_job],
    ids=lambda job: job.__name__)
def test_a_second_run_finds_the_first_and_changes_nothing(spark, small_dir, job):
    first = spark_rows(job(spark, small_dir))
    assert first
    assert_same_rows(spark_rows(job(spark, small_dir)), first)


def test_a_stopped_write_leaves_the_stored_table_in_force(spark, tmp_path):
    table = catalog.StoredTable(spark, str(tmp_path / "table"))
    assert table.current() is None
    table.replace(spark.range(3), 7)
    spark.range(9).write.parquet(str(tmp_path / "table/data/unlisted"))
    assert table.current().count() == 3 and table.note() == 7
    table.replace(table.current().where("id > 0"))
    assert table.current().count() == 2 and table.note() == 0


def test_source_key_profile_matches_python(spark, src):
    expected = []
    for name, df in src.all().items():
        rows = [tuple(r) for r in df.collect()]
        ids = [r[0] for r in rows]
        counts = {}
        for i in ids:
            if i is not None:
                counts[i] = counts.get(i, 0) + 1
        expected.append((name, len(rows), sum(1 for i in ids if i is None), len(counts),
                         sum(1 for c in counts.values() if c > 1), len(rows) - len(set(rows))))
    assert_same_rows(spark_rows(quality.source_key_profile(src.all())), norm_rows(expected))


def test_customer_change_summary_matches_python(src):
    history = feeds.customer_scd2(src.buyer, src.staged_lines).collect()
    attrs = CUS[1:]
    by_id = {}
    for r in history:
        by_id.setdefault(r.CustomerId, []).append(r)

    def order(r):
        return (r.valid_from is not None, r.valid_from or 0,
                tuple((r[c] is not None, r[c] or "") if not isinstance(r[c], int)
                      else (True, str(r[c]).zfill(20)) for c in attrs))

    expected = []
    for cid, versions in by_id.items():
        versions.sort(key=order)
        changed = set()
        for prev, cur in zip(versions, versions[1:]):
            changed |= {c for c in attrs if prev[c] != cur[c]}
        starts = [v.valid_from for v in versions if v.valid_from is not None]
        expected.append((cid, len(versions), sorted(changed),
                         min(starts) if starts else None, max(starts) if starts else None))
    got = feeds.customer_change_summary(feeds.customer_scd2(src.buyer, src.staged_lines))
    assert_same_rows(spark_rows(got), norm_rows(expected))
