"""Loading named CSV files from landing folders, and the jobs built on such loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart import schemas
from starmart.plans import feeds, refresh
from starmart.sources import staged as S


def write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_lines_keep_their_numbers_over_blocks_and_blank_lines(spark, tmp_path):
    # Made-up rows; every seventh line is blank.
    expected = {}
    for folder, n in (("a", 3000), ("b", 50)):
        lines = ["GenreId,Name"] + ["" if i % 7 == 0 else f"{i},name {i}" for i in range(2, n + 1)]
        write(tmp_path / folder / "genre.csv", lines)
        write(tmp_path / folder / "genre_old.csv", ["GenreId,Name", "1,other"])
        expected |= {(folder, "genre.csv", i): line for i, line in enumerate(lines, 1) if i > 1}
    keys = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "16"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        df = S.read_stage(spark, f"{tmp_path}/*", ["genre.csv"])
        # Files cut into other blocks meanwhile don't change the numbers.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        rows = df.collect()
        loaded = S.load_csv(spark, f"{tmp_path}/*", ["genre.csv"], schemas.GENRE, f"{tmp_path}/out")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == len(expected)
    assert {(r.folder, r.file_name, r.line_no): r.line for r in rows} == expected
    assert all(r.GenreId == r.line_no for r in loaded.accepted.collect())
    bad = loaded.rejected.collect()
    assert {(r.folder, r.line_no) for r in bad} == {(a, i) for a, _, i in expected if i % 7 == 0}
    assert {(r.line, r.reason) for r in bad} == {("", "empty")}


def test_refresh_from_files(spark, tmp_path):
    rows = {name: [] for name in schemas.SOURCES}
    rows |= {"genre": ["1,Rock", "x,Bad"], "track": ['1,"One, two",1,1,1,,1000,10,0.99', ""],
             "invoice": ["1,1,2024-01-07 00:00:00,,,,Norway,,1.98"], "invoiceline": ["1,1,1,0.99,2"],
             "buyer": ["1,Ann,Lee"]}
    for name, lines in rows.items():
        file = "customer" if name == "buyer" else name
        write(tmp_path / "s0" / f"{file}.csv", [",".join(schemas.SOURCES[name].fieldNames()), *lines])
    write(tmp_path / "s0" / "notes.txt", ["not a table"])
    for _ in range(2):
        out = refresh.refresh_from_files(spark, f"{tmp_path}/*", "files_test", refresh.ORIGINAL_TRACK_PATCH,
                                         location=f"{tmp_path}/db")
        got = {r.table_name: tuple(r)[1:] for r in out.collect()}
        assert len(got) == 17
        assert got["genre"] == (2, 1, 1) and got["track"] == (2, 1, 2) and got["customer"] == (1, 0, 1)
        assert got["album"] == (0, 0, 0) and got["dim_date"] == (None, None, 1)
    spark.sql("DROP DATABASE files_test CASCADE")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        S.load_csv(spark, f"{tmp_path}/*", ["missing.csv"], schemas.GENRE)


def test_place_of_residence_on_the_invoice_date(spark):
    moved = dt.datetime(2024, 3, 1, 8)
    history = spark.createDataFrame(
        [(1, "Oslo", None, "NO", "1", None, moved), (1, "Bergen", "B", "NO", None, None, moved),
         (1, "Rome", None, "IT", "3", moved, None), (2, "Kyiv", None, "UA", "4", moved, None)],
        "CustomerId long, City string, State string, Country string, PostalCode string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    day = dt.date(2024, 3, 1)
    invoices = [(1, 1, day), (1, 1, day), (2, 1, dt.date(2024, 3, 2)), (3, 2, day), (4, None, day), (5, 1, None)]
    invoice = spark.createDataFrame([(*x, Decimal("1.00")) for x in invoices],
                                    "InvoiceId long, CustomerId long, InvoiceDate date, Total decimal(10,2)")
    got = {r.InvoiceId: (r.found, r.City, r.State, r.PostalCode, r.valid_from)
           for r in feeds.invoice_customer_as_of(invoice, history).collect()}
    nothing = (False, None, None, None, None)
    assert got == {1: (True, "Bergen", "B", "1", None), 2: (True, "Rome", None, "3", moved),
                   3: nothing, 4: nothing, 5: nothing}


def test_restated_days(spark):
    schema = "InvoiceId long, InvoiceDate date, Total decimal(10,2)"
    a, b, c = (dt.date(2024, 1, d) for d in (1, 2, 3))
    one, two = Decimal("1.00"), Decimal("2.00")
    before = spark.createDataFrame([(1, a, one), (1, a, one), (2, b, two), (3, None, None), (5, c, one)], schema)
    after = spark.createDataFrame([(1, b, one), (2, b, two), (3, None, two), (5, c, one)], schema)
    got = {r.sale_date: tuple(r)[1:] for r in feeds.restated_days(
        feeds.daily_sales(before), feeds.daily_sales(after)).collect()}
    assert got == {a: (1, 0, one, 0, -one), b: (1, 2, two, Decimal("3.00"), one), None: (1, 1, 0, two, two)}
