"""The whole batch run: reset the namespace, load the sources, patch, build the star.

A rerun with the same inputs leaves identical tables: the namespace is
emptied first, sources are rewritten, and each star table is created fresh
(creation fails if the table already exists, so a half-reset namespace can
never silently double a table).

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import star
from starmart.session import new_run_folder
from starmart.sources import catalog
from starmart.sources.staged import LoadResult, load_csv
from starmart.sources.tables import Sources

STAR_TABLES = ("dim_date", "dim_time", "dim_employee", "dim_customer", "fact_sales", "dim_track")

# The largest tables are stored by the key that joins them.
BUCKETED = {"invoice": "InvoiceId", "invoiceline": "InvoiceId"}

# The row the original load inserts by hand into the track table after its file load.
ORIGINAL_TRACK_PATCH = (
    {
        "TrackId": 3412,
        "Name": '"Eine Kleine Nachtmusik" Serenade In G, K. 525: I. Allegro',
        "AlbumId": 281,
        "MediaTypeId": 2,
        "GenreId": 24,
        "Composer": "Wolfgang Amadeus Mozart",
        "Milliseconds": 348971,
        "Bytes": 5760129,
        "UnitPrice": Decimal("0.99"),
    },
)


def run_concurrently(steps: Sequence[Callable[[], None]], workers: int = 4) -> None:
    """Submit independent Spark writes from a few threads so small jobs overlap.

    Each step is an ordinary Spark action; the scheduler runs their tasks side
    by side. The first failure is raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()


def staging_names(database: str) -> list[str]:
    """Staging copies a cleanup drops; they need not exist."""
    return [f"{database}.{name}_staging" for name in schemas.SOURCES]


# What each star table is built from.
STAR_READS = {
    "dim_date": ("invoice",), "dim_time": ("invoice",), "dim_employee": ("employee",), "dim_customer": ("buyer",),
    "fact_sales": ("invoiceline", "invoice"),
    "dim_track": ("track", "album", "artist", "genre", "mediatype", "playlisttrack", "playlist"),
}


def star_table(name: str, table: Callable[[str], DataFrame]) -> DataFrame:
    """A star table over the sources that ``table`` returns by name."""
    builds = {"dim_date": star.dim_date, "dim_time": star.dim_time, "dim_employee": star.dim_employee,
              "dim_customer": star.dim_customer, "fact_sales": star.fact_sales, "dim_track": star.dim_track}
    return builds[name](*[table(source) for source in STAR_READS[name]])


def build_star_tables(spark: SparkSession, database: str, customers: str = "buyer") -> None:
    """Create the six star tables from the namespace's source tables."""
    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{customers if name == 'buyer' else name}")

    run_concurrently([
        (lambda name=name: catalog.create_table_as(star_table(name, table), f"{database}.{name}"))
        for name in STAR_TABLES])


def row_counts(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """One (table_name, row_count) row per stored table, as a lazy plan."""
    parts = [spark.table(f"{database}.{name}").groupBy()
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name.lower()).alias("table_name"), "row_count")
             for name in names]
    return reduce(DataFrame.unionByName, parts)


def refresh(spark: SparkSession, root: str, database: str,
            patches: Sequence[Mapping[str, object]] = (),
            location: str | None = None) -> DataFrame:
    """Run the whole batch and return the row count of every table written.

    ``database`` has no default: the namespace is emptied and recreated.
    ``patches`` are literal track rows appended without a duplicate check.
    """
    catalog.reset_database(spark, database,
                           location or new_run_folder(spark, f"warehouse/{database}"))
    src = Sources(spark, root)
    run_concurrently([
        (lambda name=name: catalog.load_table(getattr(src, name), f"{database}.{name}", BUCKETED.get(name)))
        for name in schemas.SOURCES])
    catalog.insert_rows(spark, f"{database}.track", list(patches))
    build_star_tables(spark, database)
    catalog.drop_tables(spark, staging_names(database))
    return row_counts(spark, database, [*schemas.SOURCES, *STAR_TABLES])


def refresh_from_files(spark: SparkSession, landing: str, database: str,
                       patches: Sequence[Mapping[str, object]] = (),
                       location: str | None = None) -> DataFrame:
    """Run the whole batch from the CSV files of a landing folder, or a pattern for several.

    Each source table is loaded from the file of its name (``customer.csv`` for the
    customers). Returns one row per table written: ``data_lines`` and ``rejected``
    lines of its files (NULL for star tables) and ``row_count``. Rejected lines stay
    in the run's folder.
    """
    catalog.reset_database(spark, database,
                           location or new_run_folder(spark, f"warehouse/{database}"))
    folder = new_run_folder(spark, f"loads/{database}")
    files = {"customer" if name == "buyer" else name: schema for name, schema in schemas.SOURCES.items()}
    loads: dict[str, LoadResult] = {}

    def load(name: str) -> None:
        schema = files[name]
        loads[name] = load_csv(spark, landing, [f"{name}.csv"], schema, f"{folder}/{name}")
        catalog.load_table(loads[name].accepted.select(*schema.fieldNames()), f"{database}.{name}", BUCKETED.get(name))

    run_concurrently([(lambda name=name: load(name)) for name in files])
    catalog.insert_rows(spark, f"{database}.track", list(patches))
    build_star_tables(spark, database, customers="customer")
    lines = reduce(DataFrame.unionByName, [
        part.groupBy().agg(F.count(F.lit(1)).alias("_lines")).select(
            F.lit(name).alias("table_name"), "_lines", F.lit(bad).alias("_bad"))
        for name, result in loads.items() for part, bad in ((result.accepted, 0), (result.rejected, 1))])
    per_table = lines.groupBy("table_name").agg(
        F.sum("_lines").alias("data_lines"), F.sum(F.col("_lines") * F.col("_bad")).alias("rejected"))
    return (row_counts(spark, database, [*files, *STAR_TABLES]).join(per_table, "table_name", "left")
            .select("table_name", "data_lines", "rejected", "row_count"))


def insert_patch_rows(spark: SparkSession, track_table: str,
                      patches: Sequence[Mapping[str, object]]) -> DataFrame:
    """Append patch rows to a stored track table and return the table."""
    catalog.insert_rows(spark, track_table, list(patches))
    return spark.table(track_table)


# ---------------------------------------------------------------- jobs


def star_full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh(spark, root, "starmart_star")


def insert_patch_rows_job(spark: SparkSession, root: str) -> DataFrame:
    database = "starmart_patch"
    catalog.reset_database(spark, database, new_run_folder(spark, f"warehouse/{database}"))
    catalog.replace_table(spark, f"{database}.track", schemas.TRACK)
    catalog.append_table(Sources(spark, root).track, f"{database}.track")
    return insert_patch_rows(spark, f"{database}.track", ORIGINAL_TRACK_PATCH)
