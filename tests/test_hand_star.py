"""A hand-sized store whose rows expose every quirk of the original star and reports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import columns as C
from starmart.plans import refresh, reports
from starmart.sources import catalog

D = dt.date


def frame(spark, schema, rows):
    """Rows given by column name; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def store(spark):
    t = {
        "artist": frame(spark, schemas.ARTIST, [
            {"ArtistId": 1, "Name": "Aster"}, {"ArtistId": 2, "Name": "Birch"},
            {"ArtistId": 3, "Name": "Birch"}, {"ArtistId": 4, "Name": "Cedar"}]),
        "album": frame(spark, schemas.ALBUM, [
            {"AlbumId": 1, "Title": "One", "ArtistId": 1}, {"AlbumId": 2, "Title": "Two", "ArtistId": 2},
            {"AlbumId": 3, "Title": "Three", "ArtistId": 4}]),
        "genre": frame(spark, schemas.GENRE, [{"GenreId": 1, "Name": "Folk"}, {"GenreId": 2, "Name": "Drone"}]),
        "mediatype": frame(spark, schemas.MEDIATYPE, [{"MediaTypeId": 1, "Name": "File"}]),
        "playlist": frame(spark, schemas.PLAYLIST, [
            {"PlaylistId": 1, "Name": "Mix"}, {"PlaylistId": 2, "Name": "Mix"},
            {"PlaylistId": 3, "Name": "Empty"}]),
        "playlisttrack": frame(spark, schemas.PLAYLISTTRACK, [
            {"PlaylistId": 1, "TrackId": 1}, {"PlaylistId": 2, "TrackId": 1},
            {"PlaylistId": 1, "TrackId": 2}, {"PlaylistId": 1, "TrackId": 4},
            {"PlaylistId": 1, "TrackId": 5}]),
        "track": frame(spark, schemas.TRACK, [
            {"TrackId": 1, "AlbumId": 1, "MediaTypeId": 1, "GenreId": 1, "Milliseconds": 1000},
            {"TrackId": 2, "AlbumId": 2, "MediaTypeId": 1, "GenreId": 2, "Milliseconds": 2000},
            {"TrackId": 3, "AlbumId": 3, "MediaTypeId": 1, "GenreId": 1, "Milliseconds": 1000},
            {"TrackId": 4, "AlbumId": None, "MediaTypeId": 1, "GenreId": 1, "Milliseconds": 3000},
            {"TrackId": 5, "AlbumId": 3, "MediaTypeId": 1, "GenreId": 2, "Milliseconds": 2000}]),
        "invoice": frame(spark, schemas.INVOICE, [
            {"InvoiceId": 1, "InvoiceDate": D(2024, 1, 7), "Total": Decimal("4.99")},
            {"InvoiceId": 2, "InvoiceDate": D(2023, 12, 30), "Total": Decimal("5.00")},
            {"InvoiceId": 3, "InvoiceDate": D(2024, 1, 7), "Total": Decimal("25.00")},
            {"InvoiceId": 4, "InvoiceDate": None, "Total": None}]),
        "invoiceline": frame(spark, schemas.INVOICELINE, [
            {"InvoiceLineId": i, "InvoiceId": inv} for i, inv in
            [(1, 1), (2, 2), (3, 2), (4, 3), (5, 4), (6, 99)]]),
        "buyer": frame(spark, schemas.CUSTOMER, [
            {"CustomerId": 1, "Country": "Norland"}, {"CustomerId": 2, "Country": "Norland"},
            {"CustomerId": 3, "Country": "NULL"}, {"CustomerId": None, "Country": "Norland"},
            {"CustomerId": 5, "Country": None}]),
        "employee": frame(spark, schemas.EMPLOYEE, [
            {"EmployeeId": 30, "Title": "Clerk"}, {"EmployeeId": 10, "Title": "Lead"},
            {"EmployeeId": 20, "Title": "Clerk"}]),
    }
    return t


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_boundary_values(spark):
    df = spark.createDataFrame(
        [(Decimal(v) if v is not None else None,) for v in
         ["0", "4.99", "5", "10", "15", "20", "24.99", "25", "-0.01", None]], "t decimal(10,2)")
    got = [r[0] for r in df.select(C.band("t")).collect()]
    assert got == ["0-5 EUR", "0-5 EUR", "5-10 EUR", "10-15 EUR", "15-20 EUR", "20-25 EUR",
                   "20-25 EUR", "Nad 25 EUR", "Nad 25 EUR", "Nad 25 EUR"]
    days = spark.createDataFrame([(D(2024, 1, 7),), (D(2024, 1, 13),), (None,)], "d date")
    got = days.select(C.weekday_number("d").alias("n"),
                      C.weekday_name_sk(C.weekday_number("d")).alias("s")).collect()
    assert [tuple(r) for r in got] == [(1, "Pondelok"), (7, "Nedeľa"), (None, None)]
    times = spark.createDataFrame([(dt.datetime(2024, 1, 7, h, m, s),) for h, m, s in
                                   [(0, 0, 0), (11, 59, 59), (12, 0, 0)]] + [(None,)],
                                  "t timestamp_ntz")
    got = times.select(C.day_period(C.hour_of_day("t")), C.time_text("t")).collect()
    assert [tuple(r) for r in got] == [("AM", "00:00:00"), ("AM", "11:59:59"),
                                       ("PM", "12:00:00"), ("PM", None)]
    quarters = spark.createDataFrame([(D(2024, 2, 29),), (D(2024, 4, 1),)], "d date")
    assert [r[0] for r in quarters.select(F.quarter("d")).collect()] == [1, 2]


def write_store(store, folder):
    for name, df in store.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_refresh_twice_gives_the_same_tables(spark, store, tmp_path):
    root = str(tmp_path / "store")
    write_store(store, root)
    patch = [{"TrackId": 3, "Name": '"Quoted" name', "AlbumId": 1}]
    first = dict(rows(refresh.refresh(spark, root, "hand_star", patch), "table_name", "row_count"))
    snapshot = sorted(rows(spark.table("hand_star.fact_sales"), "*"))
    second = dict(rows(refresh.refresh(spark, root, "hand_star", patch), "table_name", "row_count"))
    assert first == second
    assert sorted(rows(spark.table("hand_star.fact_sales"), "*")) == snapshot
    assert first["track"] == 6 and first["fact_sales"] == 5 and first["dim_date"] == 4
    assert first["buyer"] == 5 and first["dim_track"] == 4
    assert set(first) == {*schemas.SOURCES, *refresh.STAR_TABLES}
    names = [r[0] for r in spark.table("hand_star.track").where("TrackId = 3").select("Name").collect()]
    assert sorted(names, key=str) == ['"Quoted" name', None]


def test_catalog_writes(spark, store, tmp_path):
    catalog.reset_database(spark, "hand_catalog", str(tmp_path / "db"))
    catalog.create_table_as(store["genre"], "hand_catalog.genre")
    with pytest.raises(Exception):
        catalog.create_table_as(store["genre"], "hand_catalog.genre")
    assert spark.table("hand_catalog.genre").count() == 2
    catalog.drop_tables(spark, ["hand_catalog.nothing_here", "hand_catalog.also_missing"])
    catalog.insert_rows(spark, "hand_catalog.genre", [{"GenreId": 1, "Name": "Folk"}])
    assert spark.table("hand_catalog.genre").count() == 3
    with pytest.raises(ValueError):
        catalog.reset_database(spark, "")
