"""The six dashboard reports over the original star.

They keep the original joins, which do not mean what their titles say:
the artist and genre reports join the fact's *line id* to the *track id*, and
the yearly report joins the line id to the date dimension's row number, so
line k takes the year of the k-th earliest invoice. Corrected reports on the
real keys are in :mod:`starmart.plans.sales`.

Scale notes. A join that multiplies rows (a track in many playlists, an
artist name held by several ids) is computed on pre-aggregated sides: each
side is first reduced to one row per join key with its row count, and the
report sums the products of the counts. The totals are identical to counting
the joined rows, but no row explosion is shuffled, and a hot key is combined
map-side instead of landing in one task.

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import sort_desc, top_k
from starmart.plans import star
from starmart.sources.tables import Sources

SUM_TYPE = "decimal(20,2)"


def _fact_by_line(fact: DataFrame) -> DataFrame:
    """Fact rows reduced to one row per line id: row count and summed total."""
    return (fact.where(F.col("InvoiceLineId").isNotNull())
            .groupBy("InvoiceLineId")
            .agg(F.count(F.lit(1)).alias("_f_rows"), F.sum("Total").alias("_f_total")))


def top_artists(fact: DataFrame, dim_track: DataFrame, artist: DataFrame, k: int = 10) -> DataFrame:
    """Artists with most fact rows, joining line id to track id and artist by name."""
    tracks = (dim_track.where(F.col("Artist").isNotNull())
              .groupBy("TrackId", "Artist").agg(F.count(F.lit(1)).alias("_t_rows")))
    names = (artist.where(F.col("Name").isNotNull())
             .groupBy(F.col("Name").alias("Artist")).agg(F.count(F.lit(1)).alias("_a_rows")))
    joined = (_fact_by_line(fact)
              .join(tracks, F.col("InvoiceLineId") == F.col("TrackId"))
              .join(names, "Artist"))
    counts = joined.groupBy("Artist").agg(
        F.sum(F.col("_f_rows") * F.col("_t_rows") * F.col("_a_rows")).cast("bigint").alias("Total"))
    return top_k(counts, "Total", k, "Artist")


def sales_by_year(fact: DataFrame, years: DataFrame, k: int = 5) -> DataFrame:
    """Years with the largest summed totals, joining line id to the date key.

    ``years`` gives each year's range of date keys (:func:`starmart.plans.star.year_keys`): one
    row a year, whatever the data, so each line looks its year up where it is.
    """
    ranges = years.agg(F.collect_list(F.struct("first", "last", "year"))).scalar()
    dated = (fact.select("InvoiceLineId", "Total", ranges.alias("_years")).select("InvoiceLineId", "Total", F.explode("_years").alias("_in"))
             .where(F.col("InvoiceLineId").between(F.col("_in.first"), F.col("_in.last"))))
    sums = dated.groupBy(F.col("_in.year").alias("Year")).agg(F.sum("Total").cast(SUM_TYPE).alias("TotalSales"))
    return top_k(sums, "TotalSales", k, "Year", measure_nulls_first=True)


def genre_sales(fact: DataFrame, dim_track: DataFrame, genre: DataFrame) -> DataFrame:
    """Summed totals and joined row count per genre name, largest sum first (NULL first)."""
    tracks = (dim_track.where(F.col("Genre").isNotNull())
              .groupBy("TrackId", "Genre").agg(F.count(F.lit(1)).alias("_t_rows")))
    names = (genre.where(F.col("Name").isNotNull())
             .groupBy(F.col("Name").alias("Genre")).agg(F.count(F.lit(1)).alias("_g_rows")))
    joined = (_fact_by_line(fact)
              .join(tracks, F.col("InvoiceLineId") == F.col("TrackId"))
              .join(names, "Genre"))
    multiplicity = F.col("_t_rows") * F.col("_g_rows")
    sums = joined.groupBy("Genre").agg(
        F.sum(F.col("_f_total") * multiplicity.cast("decimal(20,0)")).cast(SUM_TYPE).alias("TotalSales"),
        F.sum(F.col("_f_rows") * multiplicity).cast("bigint").alias("NumberOfTracks"))
    return sort_desc(sums, "TotalSales", "Genre", measure_nulls_first=True)


def customers_by_country(customer: DataFrame, k: int = 10) -> DataFrame:
    """Countries (exactly as stored) with most non-NULL customer ids."""
    counts = customer.groupBy("Country").agg(F.count("CustomerId").alias("num_customers"))
    return top_k(counts, "num_customers", k, "Country")


def employees_by_title(dim_employee_rows: DataFrame) -> DataFrame:
    """Employee dimension rows per job title, most first."""
    counts = dim_employee_rows.groupBy("Title").agg(F.count(F.lit(1)).alias("EmployeeCount"))
    return sort_desc(counts, "EmployeeCount", "Title")


def track_lengths(dim_track: DataFrame) -> DataFrame:
    """Track dimension rows per exact length in milliseconds, most first."""
    counts = dim_track.groupBy("Milliseconds").agg(F.count(F.lit(1)).alias("SongCount"))
    return sort_desc(counts, "SongCount", "Milliseconds")


# ---------------------------------------------------------------- jobs


def report_top_artists_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return top_artists(star.fact_sales(src.invoiceline, src.invoice), star.dim_track_from(src),
                       src.artist)


def report_sales_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return sales_by_year(star.fact_sales(src.invoiceline, src.invoice), star.year_keys(src.invoice))


def report_genre_sales_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return genre_sales(star.fact_sales(src.invoiceline, src.invoice), star.dim_track_from(src),
                       src.genre)


def report_customers_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_country(Sources(spark, root).buyer)


def report_employees_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    return employees_by_title(star.dim_employee_rows(Sources(spark, root).employee))


def report_track_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    return track_lengths(star.dim_track_from(Sources(spark, root)))
