"""Dashboard reports kept up to date by signed changes instead of being computed anew.

Every report is a sum over rows, so it is stored as sums for each label, before ranking and cutting. After
deliveries only invoices and customers that changed are joined: what they were is
subtracted and what they are is added. New invoice rows also shift the date keys after them, which moves
some lines to another year; only lines at the borders of years are read for that.
The results equal the reports over the new tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.relational import sort_desc
from starmart.plans import star
from starmart.plans.daily import MergedSources, daily_sources
from starmart.plans.reports import SUM_TYPE

YEARS = "invoice rows by year"  # not a report, but what the years' ranges of date keys follow from
CATALOG = ("track", "album", "artist", "genre", "mediatype", "playlisttrack", "playlist", "invoiceline")
KEYS = ["report", "label"]
SUMS = {"n": "bigint", "n_values": "bigint", "total": "decimal(38,2)"}
# Column names of each report, and how many rows it keeps.
REPORTS = {
    "report_top_artists": (("Artist", "Total"), 10),
    "report_sales_by_year": (("Year", "TotalSales"), 5),
    "report_genre_sales": (("Genre", "TotalSales", "NumberOfTracks"), None),
    "report_customers_by_country": (("Country", "num_customers"), 10),
}


def signed(after: DataFrame, before: DataFrame | None, columns: list[str]) -> DataFrame:
    """Rows of ``after`` with sign 1 and of ``before`` with sign -1; what is in both cancels out."""
    rows = after.select(*columns, F.lit(1).alias("sign"))
    if before is None:
        return rows
    return (rows.unionByName(before.select(*columns, F.lit(-1).alias("sign"))).groupBy(*columns)
            .agg(F.sum("sign").alias("sign")).where("sign != 0"))


def _sums(rows: DataFrame, report: str, label: Column, n: Column, n_values: Column, total: Column) -> DataFrame:
    return rows.groupBy(label.cast("string").alias("label")).agg(
        F.sum(n).alias("n"), F.sum(n_values).alias("n_values"), F.sum(total).alias("total")).select(
        F.lit(report).alias("report"), "label", *[F.col(c).cast(t).alias(c) for c, t in SUMS.items()])


def _line_values(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per line and signed row of its invoice: rows, known totals and their sum."""
    return (lines.where("InvoiceLineId is not null").select("InvoiceLineId", "InvoiceId").join(invoices, "InvoiceId")
            .select("InvoiceLineId", F.col("sign").alias("n"), F.when(F.col("Total").isNotNull(), F.col("sign")).otherwise(0).alias("n_values"),
                    F.coalesce(F.col("Total") * F.col("sign"), F.lit(0)).alias("total")))


def lines_of_tracks(lines: DataFrame, tracks: DataFrame, few: int = 1 << 20) -> DataFrame:
    """Lines whose own id is also a track's. Up to ``few`` track ids are sent to where the lines lie."""
    ids = tracks.select(F.col("TrackId").alias("InvoiceLineId")).distinct()
    return lines.join(F.broadcast(ids) if ids.count() <= few else ids, "InvoiceLineId", "left_semi")


def _by_year(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sums by year over ranges of line ids (``first, last, year, times``), one row for each year and neighbour."""
    dated = lines.join(F.broadcast(ranges), F.col("InvoiceLineId").between(F.col("first"), F.col("last")))
    return _sums(dated, "report_sales_by_year", F.col("year"), *[F.col(c) * F.col("times") for c in SUMS])


def _ranges(years: DataFrame) -> list[tuple[int, int, str | None]]:
    """First and last date key of each year, in order. There are as many as calendar years."""
    counts = sorted(((r["label"], r["n"]) for r in years.where((F.col("report") == YEARS) & (F.col("n") > 0)).collect()),
                    key=lambda r: (r[0] is None, int(r[0] or 0)))
    out, last = [], 0
    for year, n in counts:
        out.append((last + 1, last + n, year))
        last += n
    return out


def moved(before: list[tuple], after: list[tuple]) -> list[tuple[int, int, str | None, int]]:
    """Ranges of keys whose year differs, once for the year they leave (-1) and once for the one they join (1)."""
    cuts = sorted({x for first, last, _ in [*before, *after] for x in (first, last + 1)})

    def year_of(ranges: list[tuple], key: int) -> tuple:
        return next(((year,) for first, last, year in ranges if first <= key <= last), ())

    out = []
    for first, end in zip(cuts, cuts[1:]):
        old, new = year_of(before, first), year_of(after, first)
        if old != new:
            out += [(first, end - 1, year, times) for found, times in ((old, -1), (new, 1)) for year in found]
    return out


def cells(sources: MergedSources, table, base: DataFrame | None = None, old=None) -> DataFrame:
    """Sums behind the reports over the tables that ``table`` returns by name.

    With ``base``, the sums over the tables of ``old``, only what differs between both is added to them.
    """
    spark = sources.record.spark
    given = sources.given
    invoices = signed(table("invoice"), old and old("invoice"), ["InvoiceId", "InvoiceDate", "Total"])
    customers = signed(table("buyer"), old and old("buyer"), ["CustomerId", "Country"])
    if base is not None:
        invoices, customers = invoices.checkpoint(), customers.checkpoint()
    tracks = star.dim_track_from(given).groupBy("TrackId", "Artist", "Genre").agg(F.count("*").alias("_times")).checkpoint()
    sold = _line_values(lines_of_tracks(given.invoiceline, tracks), invoices).groupBy("InvoiceLineId").agg(*[F.sum(c).alias(c) for c in SUMS])
    named = sold.join(tracks, F.col("InvoiceLineId") == F.col("TrackId")).checkpoint()
    parts = [_sums(invoices, YEARS, F.year("InvoiceDate"), F.col("sign"), F.lit(0), F.lit(0)),
             _sums(customers, "report_customers_by_country", F.col("Country"), F.col("sign"),
                   F.when(F.col("CustomerId").isNotNull(), F.col("sign")).otherwise(0), F.lit(0))]
    for report, label, names in (("report_top_artists", "Artist", given.artist), ("report_genre_sales", "Genre", given.genre)):
        held = names.groupBy(F.col("Name").alias(label)).agg(F.count("*").alias("_names"))
        parts.append(_sums(named.join(held, label), report, F.col(label), *[F.col(c) * F.col("_times") * F.col("_names") for c in SUMS]))
    years = parts[0] if base is None else _added([base, parts[0]])
    now, before = _ranges(years), [] if base is None else _ranges(base)
    schema = "first long, last long, year string, times int"
    parts.append(_by_year(_line_values(given.invoiceline, invoices), spark.createDataFrame([(*r, 1) for r in now], schema)))
    borders = moved(before, now) if base is not None else []
    if borders:
        near = reduce(lambda a, b: a | b, [F.col("InvoiceLineId").between(*r[:2]) for r in borders])
        parts.append(_by_year(_line_values(given.invoiceline.where(near), signed(old("invoice"), None, ["InvoiceId", "Total"])),
                              spark.createDataFrame(borders, schema)))
    return _added(parts if base is None else [base, *parts])


def _added(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy(*KEYS).agg(
        *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]).where("n != 0")


def report(sums: DataFrame, name: str) -> DataFrame:
    """A report with its own columns, ranked and cut, from the stored sums."""
    columns, k = REPORTS[name]
    sales = F.when(F.col("n_values") > 0, F.col("total")).cast(SUM_TYPE)
    values = {"Total": F.col("n"), "TotalSales": sales, "NumberOfTracks": F.col("n"), "num_customers": F.col("n_values")}
    label = F.col("label").cast("int") if name == "report_sales_by_year" else F.col("label")
    rows = sums.where(F.col("report") == name).select(label.alias(columns[0]), *[values[c].alias(c) for c in columns[1:]])
    ordered = sort_desc(rows, columns[1], columns[0], measure_nulls_first=columns[1] == "TotalSales")
    return ordered.limit(k) if k else ordered


def _places(sums: DataFrame, side: str) -> DataFrame:
    """Place and value of every label in all reports. A report has as many rows as it shows."""
    parts = []
    for name, (columns, _) in REPORTS.items():
        value = F.desc_nulls_first(columns[1]) if columns[1] == "TotalSales" else F.desc_nulls_last(columns[1])
        order = Window.orderBy(value, F.asc_nulls_last(columns[0]))
        parts.append(report(sums, name).select(
            F.lit(name).alias("report"), F.col(columns[0]).cast("string").alias("label"),
            F.row_number().over(order).cast("int").alias(f"place_{side}"), F.col(columns[1]).cast(SUM_TYPE).alias(f"value_{side}")))
    return reduce(DataFrame.unionByName, parts)


def reports_refresh_from_feed(sources: MergedSources) -> DataFrame:
    """Every label of the four reports with its place and value before and after the deliveries.

    The updated reports are written with all their columns, as steps of the sources' record.
    """
    record, names = sources.record, tuple(sources.content)
    step = "cells-" + sources.input(CATALOG, merged=False).replace(" ", "-")

    def at(contents: str):
        return lambda name: sources.at(name, contents.split(" ")[names.index(name)])

    given, merged = (sources.input(names, merged=m) for m in (False, True))
    first = record.done(step, given, lambda: cells(sources, at(given)))
    last = record.newest(step)
    after = record.done(step, merged, lambda: cells(sources, at(merged), record.table(last), at(last["input"])))
    for name in REPORTS:
        record.done(name, f"{step} {merged}", lambda: report(record.table(after), name))
    before, now = _places(record.table(first), "before"), _places(record.table(after), "after")
    both = before.withColumnsRenamed({c: f"_{c}" for c in KEYS}).join(
        now, F.col("_report").eqNullSafe(F.col("report")) & F.col("_label").eqNullSafe(F.col("label")), "full")
    return both.select(F.coalesce("report", "_report").alias("report"), F.coalesce("label", "_label").alias("label"),
                       "place_before", "place_after", "value_before", "value_after")


def reports_refresh_from_feed_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return reports_refresh_from_feed(daily_sources(spark, root, folder))
