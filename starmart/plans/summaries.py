"""Small stored summaries that answer many questions without reading the sales again.

A summary is written once for the present source tables. Each further question, about any
span of days or mix of months and countries, adds up its rows.

Each ``<name>_job(spark, root, folder)`` reads the source tables below ``root`` and keeps its summary in
``folder``, by default one for each ``root``. It is made anew when a source table is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.session import state_folder
from starmart.sources.catalog import StepRecord
from starmart.sources.tables import Sources, source_version

# ---------------------------------------------------------------- best tracks of any span of days


def track_days(invoiceline: DataFrame, invoice: DataFrame, share: float = 0.0005, k: int = 10) -> DataFrame:
    """One row per day of sales: its number of ``lines`` and its best-selling ``tracks`` with their lines.

    Kept are the day's first ``k`` tracks and all that hold at least ``share`` of its lines, so a day has at
    most ``k + 1 / share`` entries. What a track lacks in any span of days is then less than ``share`` of
    the span's lines, and the first ``k`` of a span are off by no more. Days of up to ``1 / share`` lines are exact.
    """
    lines = invoiceline.distinct().where("TrackId is not null").select("InvoiceId", "TrackId")
    days = invoice.distinct().where("InvoiceDate is not null").select("InvoiceId", F.col("InvoiceDate").alias("day"))
    counts = lines.join(days, "InvoiceId").groupBy("day", "TrackId").agg(F.count("*").alias("n"))
    by_day = Window.partitionBy("day")
    placed = counts.select("*", F.sum("n").over(by_day).alias("lines"),
                           F.row_number().over(by_day.orderBy(F.desc("n"), "TrackId")).alias("place"))
    return (placed.where((F.col("place") <= k) | (F.col("n") >= share * F.col("lines"))).groupBy("day")
            .agg(F.first("lines").alias("lines"), F.collect_list(F.struct("TrackId", "n")).alias("tracks")))


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every whole month, quarter and year that has a ``day``, by its first and last day."""
    parts = []
    for unit, months in (("month", 1), ("quarter", 3), ("year", 12)):
        first = F.trunc("day", unit)
        parts.append(days.select(first.alias("first_day"), F.date_sub(F.add_months(first, months), 1).alias("last_day")))
    return reduce(DataFrame.unionByName, parts).distinct()


def top_tracks(days: DataFrame, periods: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling tracks of each period (``first_day`` to ``last_day``, both included) from the days' summaries."""
    ends = days.agg(F.min("day"), F.max("day")).first()
    from_day, to_day = F.greatest("first_day", F.lit(ends[0])), F.least("last_day", F.lit(ends[1]))
    covered = (periods.distinct().where(from_day <= to_day)
               .select("first_day", "last_day", F.explode(F.sequence(from_day, to_day)).alias("day")).join(days, "day"))
    period = ["first_day", "last_day"]
    totals = covered.groupBy(period).agg(F.sum("lines").alias("period_lines"))
    counts = (covered.select(*period, F.inline("tracks")).groupBy(*period, "TrackId").agg(F.sum("n").alias("lines_est")))
    place = F.row_number().over(Window.partitionBy(period).orderBy(F.desc("lines_est"), "TrackId"))
    return (counts.withColumn("place", place).where(F.col("place") <= k).join(totals, period)
            .select(*period, "place", "TrackId", "lines_est", "period_lines"))


# ---------------------------------------------------------------- customers of the last twelve months


def buyer_months(invoice: DataFrame, precision: int = 13) -> DataFrame:
    """One row per month and country: its number of ``invoices`` and a mergeable sketch of its different ``customers``.

    Sketches have at most ``2 ** precision`` bytes; at 13, counts are off by about 1.2% (one standard error).
    """
    bought = invoice.distinct().where("CustomerId is not null and InvoiceDate is not null")
    return bought.groupBy(C.month_start("InvoiceDate").alias("month_start"), C.normalized_country("BillingCountry").alias("country")).agg(
        F.count("*").alias("invoices"), F.hll_sketch_agg("CustomerId", precision).alias("customers"))


def trailing_customers(months: DataFrame, window: int = 12) -> DataFrame:
    """Different customers and invoices of each month and the ``window - 1`` before it, by country and overall."""
    last = months.agg(F.max("month_start")).first()[0]
    seen = months.withColumn("month_start", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(window - 1)), lambda i: F.add_months("month_start", i)))).where(F.col("month_start") <= F.lit(last))
    parts = []
    for by_country in (True, False):
        country = F.col("country") if by_country else F.lit(None).cast("string")
        parts.append(seen.groupBy("month_start", country.alias("country")).agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_est"),
            F.sum("invoices").alias("invoices")).select(
            "month_start", F.lit(by_country).alias("by_country"), "country", "customers_est", "invoices"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- jobs


def _summary(spark: SparkSession, root: str, folder: str | None, name: str, sources: tuple[str, ...],
             make: Callable[..., DataFrame]) -> DataFrame:
    """The stored summary of the present source tables, made if there is none yet."""
    record = StepRecord(spark, folder or state_folder(spark, "summaries", root))
    version = " ".join(source_version(spark, root, source) for source in sources)
    tables = Sources(spark, root)
    return record.table(record.done(name, version, lambda: make(*[getattr(tables, source) for source in sources])))


def top_tracks_by_period_job(spark: SparkSession, root: str, folder: str | None = None,
                             periods: DataFrame | None = None) -> DataFrame:
    """By default for all calendar months, quarters and years with sales."""
    days = _summary(spark, root, folder, "track_days", ("invoiceline", "invoice"), track_days)
    return top_tracks(days, calendar_periods(days) if periods is None else periods)


def active_customers_trailing_year_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return trailing_customers(_summary(spark, root, folder, "buyer_months", ("invoice",), buyer_months))
