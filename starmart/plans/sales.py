"""Sales analytics on the real keys.

The original star keeps no keys on its fact and joins by the wrong ids; the
jobs here start from :func:`fact_sales_keyed`, a line-grain fact that carries
the real track, invoice, customer, support-rep and date keys and the line
amount (price times quantity). Exact repeated source rows count once.

Lookups that can match several rows (a track id repeated in the catalog,
say) resolve to the smallest non-NULL value, computed as a grouped minimum
that Spark combines map-side before the shuffle.

Scale notes. Revenue-type reports first aggregate the fact per TrackId and
only then join the per-track totals to the catalog, so the hot track (a
tenth of all lines) is summed by partial aggregation and the catalog join
sees one row per track instead of one per line.

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.relational import smallest_per_key, sort_desc, spread, top_k
from starmart.operators.topn import top_n_per_group
from starmart.session import cut_lineage, new_run_folder
from starmart.sources.catalog import write_new
from starmart.sources.tables import Sources

SUM = "decimal(20,2)"

KEYED_COLUMNS = ("InvoiceLineId", "InvoiceId", "TrackId", "CustomerId", "SupportRepId",
                 "date_key", "UnitPrice", "Quantity", "line_amount", "Total")


# ---------------------------------------------------------------- keyed fact


def keyed_lines(invoiceline: DataFrame, invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Distinct lines joined to each distinct invoice row of their InvoiceId.

    Exact repeats are removed by hashing whole rows, which spreads even an
    invoice holding a huge share of all lines over many tasks; the join on
    InvoiceId that follows is left to the planner, whose adaptive skew
    handling splits a hot invoice's partition. Lines without an invoice drop
    out. Besides the keyed-fact columns this carries InvoiceDate and
    BillingCountry for the reports built on it.
    """
    lines = invoiceline.where(F.col("InvoiceId").isNotNull()).dropDuplicates()
    headers = (invoice.where(F.col("InvoiceId").isNotNull()).dropDuplicates()
               .select("InvoiceId", "CustomerId", "InvoiceDate", "Total", "BillingCountry"))
    reps = smallest_per_key(buyer, "CustomerId", ["SupportRepId"])
    return (lines.join(headers, "InvoiceId")
            .join(reps, "CustomerId", "left")
            .select("InvoiceLineId", "InvoiceId", "TrackId", "CustomerId", "SupportRepId",
                    C.date_key("InvoiceDate").alias("date_key"), "UnitPrice", "Quantity",
                    C.line_amount("UnitPrice", "Quantity").alias("line_amount"), "Total",
                    "InvoiceDate", "BillingCountry"))


def fact_sales_keyed(invoiceline: DataFrame, invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Line-grain sales fact with real keys and the line amount."""
    return keyed_lines(invoiceline, invoice, buyer).select(*KEYED_COLUMNS)


def keyed_from(src: Sources) -> DataFrame:
    return keyed_lines(src.invoiceline, src.invoice, src.buyer)


def sold_tracks(invoiceline: DataFrame, invoice: DataFrame, per_task: int = 1 << 21) -> DataFrame:
    """Distinct ``InvoiceId`` and ``TrackId`` of the keyed fact, without making its other columns.

    Lines are dealt to as many tasks as give each about ``per_task``, so the memory of a task doesn't grow
    with the tables. Repeats go before the lines of an invoice meet, so an invoice of very many lines is no burden.
    """
    tasks = max(invoice.sparkSession.sparkContext.defaultParallelism, math.ceil(invoiceline.count() / per_task))
    pairs = (invoiceline.where(F.col("InvoiceId").isNotNull()).select("InvoiceId", "TrackId")
             .repartition(tasks, "InvoiceId", "TrackId").distinct())
    return pairs.repartition(tasks, "InvoiceId").join(
        invoice.select("InvoiceId").repartition(tasks, "InvoiceId"), "InvoiceId", "left_semi")


def per_track(keyed: DataFrame) -> DataFrame:
    """Fact lines summed per TrackId (NULL is a group): revenue, units, lines."""
    return keyed.groupBy("TrackId").agg(
        F.sum("line_amount").alias("revenue"),
        F.sum("Quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------- catalog lookups


def track_artist(track: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """TrackId -> (ArtistId, Artist) through album, for tracks whose artist exists."""
    album_of = smallest_per_key(track, "TrackId", ["AlbumId"])
    artist_of = smallest_per_key(album, "AlbumId", ["ArtistId"])
    names = smallest_per_key(artist, "ArtistId", ["Name"], ["Artist"])
    return (album_of.join(artist_of, "AlbumId").join(names, "ArtistId")
            .select("TrackId", "ArtistId", "Artist"))


def track_genre_id(track: DataFrame) -> DataFrame:
    """TrackId -> smallest non-NULL GenreId (tracks without one are absent)."""
    return smallest_per_key(track, "TrackId", ["GenreId"]).where(F.col("GenreId").isNotNull())


# ---------------------------------------------------------------- reports


def artist_sales(keyed: DataFrame, track: DataFrame, album: DataFrame,
                 artist: DataFrame) -> DataFrame:
    """Revenue, units and lines per artist of the tracks actually sold."""
    sums = (per_track(keyed).join(track_artist(track, album, artist), "TrackId", "left")
            .groupBy("ArtistId", "Artist").agg(
                F.sum("revenue").cast(SUM).alias("revenue"),
                F.sum("units").cast("bigint").alias("units"),
                F.sum("lines").cast("bigint").alias("lines")))
    return sums.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("ArtistId"))


def yearly_sales(keyed: DataFrame) -> DataFrame:
    """Revenue, invoices and lines per calendar year of the invoice."""
    return (keyed.groupBy(F.year("InvoiceDate").alias("year")).agg(
        F.sum("line_amount").cast(SUM).alias("revenue"),
        F.countDistinct("InvoiceId").alias("invoices"),
        F.count(F.lit(1)).alias("lines"))
        .orderBy(F.asc_nulls_last("year")))


def genre_sales(keyed: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Revenue, units and distinct tracks sold per genre id."""
    names = smallest_per_key(genre, "GenreId", ["Name"], ["Genre"])
    genre_of = track_genre_id(track).join(names, "GenreId")
    return (per_track(keyed).join(genre_of, "TrackId", "left")
            .groupBy("GenreId", "Genre").agg(
                F.sum("revenue").cast(SUM).alias("revenue"),
                F.sum("units").cast("bigint").alias("units"),
                F.count("TrackId").alias("tracks_sold")))


def top_tracks_by_units(keyed: DataFrame, track: DataFrame, k: int = 10) -> DataFrame:
    """The k tracks with most units sold."""
    names = smallest_per_key(track, "TrackId", ["Name"])
    sums = (per_track(keyed).where(F.col("TrackId").isNotNull())
            .join(names, "TrackId", "left")
            .select("TrackId", "Name", F.col("units").cast("bigint").alias("units"), "lines"))
    return top_k(sums, "units", k, "TrackId")


def tracks_ranked_within_genre(keyed: DataFrame, track: DataFrame, n: int = 3) -> DataFrame:
    """The n best-selling tracks of every genre by revenue."""
    revenue = (per_track(keyed).where(F.col("TrackId").isNotNull())
               .select("TrackId", F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM).alias("revenue"))
               .join(track_genre_id(track), "TrackId"))
    ranked = top_n_per_group(revenue, ["GenreId"],
                             [F.desc("revenue"), F.asc("TrackId")], n, salt_on=["TrackId"])
    return ranked.select("GenreId", F.col("rank").cast("int").alias("rank"), "TrackId", "revenue")


def top_albums_by_revenue(keyed: DataFrame, track: DataFrame, album: DataFrame,
                          k: int = 10) -> DataFrame:
    """The k albums with the highest revenue from sold lines."""
    album_of = smallest_per_key(track, "TrackId", ["AlbumId"]).where(F.col("AlbumId").isNotNull())
    titles = smallest_per_key(album, "AlbumId", ["Title"])
    sums = (per_track(keyed).join(album_of, "TrackId")
            .groupBy("AlbumId").agg(F.sum("revenue").cast(SUM).alias("revenue"),
                                    F.sum("units").cast("bigint").alias("units"))
            .join(titles, "AlbumId", "left")
            .select("AlbumId", "Title", "revenue", "units"))
    return top_k(sums, "revenue", k, "AlbumId")


def genre_mix_by_country(keyed: DataFrame, track: DataFrame) -> DataFrame:
    """Units per (billing country, genre) and the genre's share of the country's units.

    Lines are summed per country and track before genres are looked up, so a hot
    track enters the join with one row for each country.
    """
    sold = keyed.groupBy(C.normalized_country("BillingCountry").alias("country"), "TrackId").agg(
        F.sum("Quantity").alias("_units"))
    cells = (sold.join(track_genre_id(track), "TrackId", "left").groupBy("country", "GenreId")
             .agg(F.sum("_units").cast("bigint").alias("units")))
    country_total = F.sum("units").over(Window.partitionBy("country"))
    return cells.select("country", "GenreId", "units",
                        F.when(country_total != 0, F.col("units") / country_total).cast("double").alias("share"))


def media_type_revenue(keyed: DataFrame, track: DataFrame, mediatype: DataFrame) -> DataFrame:
    """Revenue and units per media type of the tracks sold."""
    media_of = smallest_per_key(track, "TrackId", ["MediaTypeId"])
    names = smallest_per_key(mediatype, "MediaTypeId", ["Name"], ["MediaType"])
    return (per_track(keyed).join(media_of, "TrackId", "left")
            .groupBy("MediaTypeId").agg(F.sum("revenue").cast(SUM).alias("revenue"),
                                        F.sum("units").cast("bigint").alias("units"))
            .join(names, "MediaTypeId", "left")
            .select("MediaTypeId", "MediaType", "revenue", "units"))


def hot_track_daily_sales(keyed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Daily units of every track on at least ``min_share`` of all dated, tracked lines.

    Everything derives from one aggregate per (track, day): the hot-track
    test, the day totals and the grand total are sums over that small table,
    which is stored first. So the line-level fact is read and shuffled once,
    and the hot track is combined map-side.
    """
    cells = cut_lineage(keyed.where(F.col("TrackId").isNotNull() & F.col("InvoiceDate").isNotNull())
             .groupBy("TrackId", "InvoiceDate").agg(
                 F.sum("Quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")))
    total = cells.agg(F.sum("lines")).scalar()
    hot = (cells.groupBy("TrackId").agg(F.sum("lines").alias("_n"))
           .where(F.col("_n") >= F.lit(min_share) * total).select("TrackId"))
    days = cells.groupBy("InvoiceDate").agg(F.sum("lines").alias("_day_lines"))
    return (cells.join(hot, "TrackId", "left_semi").join(days, "InvoiceDate")
            .select("TrackId", F.col("InvoiceDate").alias("sale_date"), "units", "lines",
                    (F.col("lines") / F.col("_day_lines")).cast("double").alias("share")))


def sales_cube(keyed: DataFrame, track: DataFrame) -> DataFrame:
    """Revenue, units and invoices by year, billing country and genre, with all subtotals.

    Each invoice's cells are sorted in three orders, whose leading columns cover all eight levels. The first
    cell of each combination counts the invoice there, so lines are summed once and never copied for a level.
    """
    by = ["year", "country", "GenreId"]
    lines = keyed.select("TrackId", "InvoiceId", F.year("InvoiceDate").alias("year"),
                         C.normalized_country("BillingCountry").alias("country"), "line_amount", "Quantity")
    cells = lines.join(track_genre_id(track), "TrackId", "left").groupBy("InvoiceId", *by).agg(
        F.sum("line_amount").alias("_revenue"), F.sum("Quantity").alias("_units"))
    # Dealt by a hash column, since rows dealt by InvoiceId itself would be sorted in the large tasks of the join.
    cells = spread(cells.withColumn("_dealt", F.xxhash64("InvoiceId")), "_dealt")

    firsts = {}
    for order, sizes in ((by, (0, 1, 2, 3)), (["country", "GenreId", "year"], (1, 2)), (["GenreId", "year", "country"], (1, 2))):
        in_order = Window.partitionBy("_dealt", "InvoiceId").orderBy(*order)
        for size in sizes:
            same = [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in order[:size]]
            seen = reduce(Column.__and__, same, F.row_number().over(in_order) > 1)
            firsts[tuple(c in order[:size] for c in by)] = F.when(seen, 0).otherwise(1)
    names = {level: f"_invoices_{n}" for n, level in enumerate(firsts)}
    sums = ["_revenue", "_units", *names.values()]
    base = (cells.select(*by, "_revenue", "_units", *[first.alias(names[level]) for level, first in firsts.items()])
            .groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums]))

    shown = ("by_year", "by_country", "by_genre")
    levels = base.cube(*by).agg(*[(F.grouping(c) == 0).alias(name) for c, name in zip(by, shown)],
                                *[F.sum(c).alias(c) for c in sums])
    invoices = F.coalesce(*[F.when(reduce(Column.__and__, [F.col(c) == on for c, on in zip(shown, level)]), F.col(name))
                            for level, name in names.items()])
    return levels.select(*shown, *by, F.coalesce("_revenue", F.lit(0)).cast(SUM).alias("revenue"),
                         F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"), invoices.alias("invoices"))


# Separators of a composer list: a comma, " & " or " / ".
COMPOSER_SEPARATORS = r",| & | / "


def composer_names(composer) -> F.Column:
    """The distinct composer names of a composer list, trimmed, empties and NULL text dropped."""
    parts = F.transform(F.split(C.col_of(composer), COMPOSER_SEPARATORS), C.trim_space)
    return F.array_distinct(F.filter(parts, lambda p: (p != "") & (p != "NULL")))


def composer_revenue(keyed: DataFrame, track: DataFrame) -> DataFrame:
    """Revenue per composer, each named composer of a list getting full credit."""
    composers = smallest_per_key(track, "TrackId", ["Composer"])
    return (per_track(keyed).where(F.col("TrackId").isNotNull())
            .join(composers, "TrackId")
            .select("TrackId", "revenue", F.explode(composer_names("Composer")).alias("composer"))
            .groupBy("composer").agg(F.sum("revenue").cast(SUM).alias("revenue"),
                                     F.countDistinct("TrackId").alias("tracks")))


# ---------------------------------------------------------------- invoice-level reports


def distinct_invoices(invoice: DataFrame) -> DataFrame:
    return invoice.dropDuplicates()


def monthly_sales(invoice: DataFrame) -> DataFrame:
    """Invoices, customers and summed totals per calendar month (NULL month for NULL dates)."""
    return distinct_invoices(invoice).groupBy(C.month_start("InvoiceDate").alias("month_start")).agg(
        F.countDistinct("InvoiceId").alias("invoices"),
        F.countDistinct("CustomerId").alias("customers"),
        F.sum("Total").cast(SUM).alias("total_sum"))


def sales_by_country(invoice: DataFrame) -> DataFrame:
    """Invoices and summed totals per normalised billing country."""
    sums = (distinct_invoices(invoice)
            .groupBy(C.normalized_country("BillingCountry").alias("country"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("Total").cast(SUM).alias("total_sum")))
    return sort_desc(sums, "total_sum", "country")


def refunds_by_month(invoice: DataFrame) -> DataFrame:
    """Count and sum of refund invoices (negative totals) per month."""
    return (distinct_invoices(invoice).where(F.col("Total") < 0)
            .groupBy(C.month_start("InvoiceDate").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.sum("Total").cast(SUM).alias("refund_sum")))


def invoice_total_bands(invoice: DataFrame) -> DataFrame:
    """Invoice rows and summed totals per price band of the total."""
    return invoice.groupBy(C.band("Total").alias("Total_Category")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Total").cast(SUM).alias("total_sum"))


def weekday_sales(invoice: DataFrame) -> DataFrame:
    """Invoice rows and summed totals per weekday (1 Sunday .. 7 Saturday)."""
    return invoice.groupBy(C.weekday_number("InvoiceDate").alias("dayOfWeek"),
                           C.weekday_name_en("InvoiceDate").alias("day_name")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Total").cast(SUM).alias("total_sum"))


def rolling_7day_sales(invoice: DataFrame) -> DataFrame:
    """Daily totals over the whole date range with a trailing 7-day sum and a running total.

    The calendar is generated from the first to the last invoice date, so
    days without invoices appear with 0. The windows run over one row per
    calendar day, a table bounded by the date range rather than the data.
    """
    dated = distinct_invoices(invoice).where(F.col("InvoiceDate").isNotNull())
    days = dated.groupBy(F.col("InvoiceDate").alias("sale_date")).agg(
        F.sum(F.coalesce(F.col("Total"), F.lit(0))).alias("_day"))
    calendar = dated.agg(F.explode(F.sequence(F.min("InvoiceDate"), F.max("InvoiceDate")))
                         .alias("sale_date"))
    daily = calendar.join(days, "sale_date", "left").select(
        "sale_date", F.coalesce(F.col("_day"), F.lit(0)).cast(SUM).alias("day_total"))
    by_day = Window.orderBy("sale_date")
    return daily.select(
        "sale_date", "day_total",
        F.sum("day_total").over(by_day.rowsBetween(-6, 0)).cast(SUM).alias("sum_7d"),
        F.sum("day_total").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
        .cast(SUM).alias("running_total"))


# ---------------------------------------------------------------- corrected dimensions


def dim_date_distinct(invoice: DataFrame) -> DataFrame:
    """One calendar row per distinct invoice date, weekdays numbered Monday = 1."""
    d = F.col("InvoiceDate")
    weekday = C.iso_weekday_number(d)
    return (invoice.select("InvoiceDate").where(d.isNotNull()).distinct()
            .select(C.date_key(d).alias("date_key"), d.alias("date"),
                    F.dayofmonth(d).alias("day"), weekday.cast("int").alias("dayOfWeek"),
                    C.weekday_name_sk(weekday).alias("dayOfWeekAsString"),
                    F.month(d).alias("month"), F.year(d).alias("year"),
                    F.quarter(d).alias("quarter")))


def dim_track_distinct(track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame,
                       mediatype: DataFrame, playlisttrack: DataFrame) -> DataFrame:
    """One row per distinct track row, lookups resolved (NULL when they fail)."""
    albums = smallest_per_key(album, "AlbumId", ["Title", "ArtistId"], ["Album", "_artist"])
    artists = smallest_per_key(artist, "ArtistId", ["Name"], ["Artist"]) \
        .withColumnRenamed("ArtistId", "_artist")
    genres = smallest_per_key(genre, "GenreId", ["Name"], ["Genre"])
    media = smallest_per_key(mediatype, "MediaTypeId", ["Name"], ["MediaType"])
    playlists = (playlisttrack.where(F.col("PlaylistId").isNotNull() & F.col("TrackId").isNotNull())
                 .groupBy("TrackId").agg(F.countDistinct("PlaylistId").alias("playlist_count")))
    return (track.where(F.col("TrackId").isNotNull()).distinct()
            .join(albums, "AlbumId", "left").join(artists, "_artist", "left")
            .join(genres, "GenreId", "left").join(media, "MediaTypeId", "left")
            .join(playlists, "TrackId", "left")
            .select("TrackId", "Name", "Composer", "Milliseconds", "Bytes", "UnitPrice", "Album",
                    "Artist", "Genre", "MediaType",
                    F.coalesce(F.col("playlist_count"), F.lit(0)).alias("playlist_count")))


# ---------------------------------------------------------------- approximate answers


def approx_distinct_buyers_per_track(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per track (HyperLogLog sketches), with exact line counts.

    A sketch grows with the buyers it has seen, up to the size that keeps the relative standard
    deviation at ``rsd``, so the many tracks with few buyers take little room.
    """
    precision = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    return (keyed.where(F.col("TrackId").isNotNull() & F.col("CustomerId").isNotNull())
            .groupBy("TrackId").agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("CustomerId", precision)).cast("double").alias("buyers_est"),
                F.count(F.lit(1)).alias("lines")))


# Percentiles of the invoice-total distribution chart.
TOTAL_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_invoice_total_quantiles(invoice: DataFrame, qs=TOTAL_QUANTILES,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of all non-NULL invoice totals (mergeable sketch)."""
    values = invoice.where(F.col("Total").isNotNull()).agg(
        F.percentile_approx("Total", list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (values.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value")))
                          .alias("_z"))
            .select(F.col("_z.q").cast("double").alias("q"),
                    F.col("_z.value").cast("decimal(10,2)").alias("value")))


# ---------------------------------------------------------------- jobs


def fact_sales_keyed_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_folder(spark, 'fact_sales_keyed')}/fact_sales_keyed"
    src = Sources(spark, root)
    write_new(fact_sales_keyed(src.invoiceline, src.invoice, src.buyer), path)
    return spark.read.parquet(path)


def artist_sales_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return artist_sales(keyed_from(src), src.track, src.album, src.artist)


def yearly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_sales(keyed_from(Sources(spark, root)))


def genre_sales_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return genre_sales(keyed_from(src), src.track, src.genre)


def top_tracks_by_units_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return top_tracks_by_units(keyed_from(src), src.track)


def tracks_ranked_within_genre_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return tracks_ranked_within_genre(keyed_from(src), src.track)


def top_albums_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return top_albums_by_revenue(keyed_from(src), src.track, src.album)


def genre_mix_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return genre_mix_by_country(keyed_from(src), src.track)


def media_type_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return media_type_revenue(keyed_from(src), src.track, src.mediatype)


def hot_track_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return hot_track_daily_sales(keyed_from(Sources(spark, root)))


def composer_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return composer_revenue(keyed_from(src), src.track)


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(Sources(spark, root).invoice)


def sales_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_country(Sources(spark, root).invoice)


def refunds_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return refunds_by_month(Sources(spark, root).invoice)


def invoice_total_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return invoice_total_bands(Sources(spark, root).invoice)


def weekday_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_sales(Sources(spark, root).invoice)


def rolling_7day_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_sales(Sources(spark, root).invoice)


def dim_date_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_date_distinct(Sources(spark, root).invoice)


def dim_track_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return dim_track_distinct(src.track, src.album, src.artist, src.genre, src.mediatype,
                              src.playlisttrack)


def approx_distinct_buyers_per_track_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers_per_track(keyed_from(Sources(spark, root)))


def approx_invoice_total_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_invoice_total_quantiles(Sources(spark, root).invoice)


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return sales_cube(keyed_from(src), src.track)
