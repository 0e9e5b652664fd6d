"""Daily versions of the customer table, to look back and to undo a bad delivery.

All versions are one table: each row says from which version to which it holds. A version costs only
the rows that a day changed, and can be read whole with one filter. Rows that no kept version holds aren't stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import feeds
from starmart.session import cut_lineage, state_folder
from starmart.sources.catalog import StoredTable
from starmart.sources.tables import Sources

COLUMNS = feeds.CUSTOMER_COLUMNS


def delivery_days(feed: DataFrame) -> DataFrame:
    """The days on which customers were delivered, numbered from 1 as versions."""
    days = feed.select(F.to_date("landed_at").alias("as_of")).distinct()
    return days.withColumn("version", F.row_number().over(Window.orderBy("as_of")).cast("long"))


def customer_versions(buyer: DataFrame, feed: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of all versions: customer columns, the first version ``since`` that holds them and the first, ``until``, that doesn't.

    Version 0 is ``buyer``; each day's deliveries replace the rows of their customers. ``step`` says whether a
    delivered row is an ``added`` customer, a ``changed`` one or the ``same`` as before.
    """
    final = feed.groupBy("CustomerId", F.to_date("landed_at").alias("as_of")).agg(
        F.max_by(F.struct(*COLUMNS), F.struct(*feeds.FEED_ORDER)).alias("row")).join(F.broadcast(days), "as_of")
    order = Window.partitionBy("CustomerId").orderBy("version")
    final = final.select("CustomerId", "row", F.col("version").alias("since"), F.lead("version").over(order).alias("until"),
                         F.lag("row").over(order).alias("before"))
    given = buyer.where("CustomerId is not null").groupBy("CustomerId").agg(
        F.count("*").alias("copies"), F.min(F.struct(*COLUMNS)).alias("given"))
    new = final.join(given, "CustomerId", "left")
    first = F.col("before").isNull()
    same = F.when(first, (F.col("copies") == 1) & F.col("row").eqNullSafe(F.col("given"))).otherwise(F.col("row").eqNullSafe(F.col("before")))
    delivered = new.select("row.*", "since", "until", F.when(first & F.col("copies").isNull(), "added").when(same, "same")
                           .otherwise("changed").alias("step"))
    ended = final.where("before is null").select("CustomerId", F.col("since").alias("until"))
    return buyer.select(*COLUMNS).join(ended, "CustomerId", "left").select(
        *COLUMNS, F.lit(0).cast("long").alias("since"), "until", F.lit(None).cast("string").alias("step")).unionByName(delivered)


def version_report(versions: DataFrame, days: DataFrame, keep: int = 7) -> DataFrame:
    """The newest ``keep`` versions: their day, their rows, and the customers added and changed since the version before."""
    starts = versions.groupBy(F.col("since").alias("version")).agg(
        F.count("*").alias("more"), F.count(F.when(F.col("step") == "added", 1)).alias("added"),
        F.count(F.when(F.col("step") == "changed", 1)).alias("changed"))
    ends = versions.where("until is not null").groupBy(F.col("until").alias("version")).agg(F.count("*").alias("fewer"))
    # There is one row for each day of deliveries.
    spark = versions.sparkSession
    listed = spark.range(1).select(F.col("id").alias("version"), F.lit(None).cast("date").alias("as_of")).unionByName(days)
    order = Window.orderBy("version")
    counted = listed.join(starts, "version", "left").join(ends, "version", "left").select(
        "version", "as_of", F.sum(F.coalesce("more", F.lit(0)) - F.coalesce("fewer", F.lit(0))).over(order).alias("row_count"),
        *[F.when(F.col("version") > 0, F.col(c)).alias(c) for c in ("added", "changed")],
        F.row_number().over(Window.orderBy(F.desc("version"))).alias("_age"))
    return counted.where(F.col("_age") <= keep).drop("_age")


def at_version(versions: DataFrame, version: int) -> DataFrame:
    """The whole customer table as of a version."""
    return versions.where((F.col("since") <= version) & (F.col("until").isNull() | (F.col("until") > version))).select(*COLUMNS)


# ---------------------------------------------------------------- jobs


def _stored(spark: SparkSession, root: str, folder: str | None) -> StoredTable:
    return StoredTable(spark, folder or state_folder(spark, "customer_versions", root))


def customer_table_versions_job(spark: SparkSession, root: str, folder: str | None = None, keep: int = 7) -> DataFrame:
    """Stores the newest ``keep`` versions in ``folder`` and reports them.

    Each run writes new files, so a reader never loses its own. :meth:`StoredTable.outdated` lists those no longer needed.
    """
    src = Sources(spark, root)
    feed = feeds.customer_feed(src.staged_lines)
    days = cut_lineage(delivery_days(feed))
    versions = cut_lineage(customer_versions(src.buyer, feed, days))
    report = version_report(versions, days, keep)
    oldest = report.agg(F.min("version")).first()[0]
    _stored(spark, root, folder).replace(versions.where(F.col("until").isNull() | (F.col("until") > oldest)), note=oldest)
    return report


def customer_table_at(spark: SparkSession, root: str, version: int, folder: str | None = None) -> DataFrame:
    """The whole customer table as of a kept version."""
    stored = _stored(spark, root, folder)
    if version < stored.note():
        raise ValueError(f"version {version} is no longer kept")
    return at_version(stored.current(), version)


def restore_customers(spark: SparkSession, root: str, version: int, folder: str | None = None, target: str | None = None) -> DataFrame:
    """Make a kept version the current customer table again, in place of what the type 1 merge keeps in ``target``.

    The next merge applies the deliveries that are still in the landing area, so take the bad one out first.
    """
    return feeds.customer_table(spark, root, target).replace(customer_table_at(spark, root, version, folder))
