"""Declared schemas of the store's source tables.

Every column is nullable: the source declares no keys and no NOT NULL. Ids are
BIGINT so they can pass 2^31, money is DECIMAL(10,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

GENRE = T.StructType([
    T.StructField("GenreId", T.LongType()),
    T.StructField("Name", T.StringType()),
])

MEDIATYPE = T.StructType([
    T.StructField("MediaTypeId", T.LongType()),
    T.StructField("Name", T.StringType()),
])

ARTIST = T.StructType([
    T.StructField("ArtistId", T.LongType()),
    T.StructField("Name", T.StringType()),
])

ALBUM = T.StructType([
    T.StructField("AlbumId", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("ArtistId", T.LongType()),
])

TRACK = T.StructType([
    T.StructField("TrackId", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("AlbumId", T.LongType()),
    T.StructField("MediaTypeId", T.LongType()),
    T.StructField("GenreId", T.LongType()),
    T.StructField("Composer", T.StringType()),
    T.StructField("Milliseconds", T.LongType()),
    T.StructField("Bytes", T.LongType()),
    T.StructField("UnitPrice", MONEY),
])

PLAYLIST = T.StructType([
    T.StructField("PlaylistId", T.LongType()),
    T.StructField("Name", T.StringType()),
])

PLAYLISTTRACK = T.StructType([
    T.StructField("PlaylistId", T.LongType()),
    T.StructField("TrackId", T.LongType()),
])

EMPLOYEE = T.StructType([
    T.StructField("EmployeeId", T.LongType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("ReportsTo", T.StringType()),
    T.StructField("BirthDate", T.DateType()),
    T.StructField("HireDate", T.DateType()),
    T.StructField("Address", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("PostalCode", T.StringType()),
    T.StructField("Phone", T.StringType()),
    T.StructField("Fax", T.StringType()),
    T.StructField("Email", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("CustomerId", T.LongType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("Company", T.StringType()),
    T.StructField("Address", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("PostalCode", T.StringType()),
    T.StructField("Phone", T.StringType()),
    T.StructField("Fax", T.StringType()),
    T.StructField("Email", T.StringType()),
    T.StructField("SupportRepId", T.LongType()),
])

INVOICE = T.StructType([
    T.StructField("InvoiceId", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("InvoiceDate", T.DateType()),
    T.StructField("BillingAddress", T.StringType()),
    T.StructField("BillingCity", T.StringType()),
    T.StructField("BillingState", T.StringType()),
    T.StructField("BillingCountry", T.StringType()),
    T.StructField("BillingPostalCode", T.StringType()),
    T.StructField("Total", MONEY),
])

INVOICELINE = T.StructType([
    T.StructField("InvoiceLineId", T.LongType()),
    T.StructField("InvoiceId", T.LongType()),
    T.StructField("TrackId", T.LongType()),
    T.StructField("UnitPrice", MONEY),
    T.StructField("Quantity", T.LongType()),
])

STAGED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The customer source is stored as `buyer` in the store's export.
SOURCES: dict[str, T.StructType] = {
    "genre": GENRE,
    "mediatype": MEDIATYPE,
    "artist": ARTIST,
    "album": ALBUM,
    "track": TRACK,
    "playlist": PLAYLIST,
    "playlisttrack": PLAYLISTTRACK,
    "employee": EMPLOYEE,
    "buyer": CUSTOMER,
    "invoice": INVOICE,
    "invoiceline": INVOICELINE,
}
