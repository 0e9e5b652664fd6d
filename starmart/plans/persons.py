"""Persons behind the customer ids: who registered again, and erasing those who left.

Each ``<name>_job(spark, root)`` reads the source tables below ``root``, writes the tables it names into
a new folder and returns its result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import trim_space
from starmart.operators.graph import connected_components
from starmart.plans import feeds
from starmart.plans.customers import inactive_customers
from starmart.session import new_run_folder
from starmart.sources import staged as S
from starmart.sources.catalog import write_new
from starmart.sources.tables import Sources, read_table

# ---------------------------------------------------------------- customers under several ids

# Customers who agree in all columns of either group are the same person.
SAME_PERSON = (("Email",), ("FirstName", "LastName", "PostalCode"))


def known_value(column: str) -> Column:
    """Text without outer white space, in lower case; NULL for empty text and the text NULL."""
    text = F.lower(trim_space(column))
    return F.when(~text.isin("", "null"), text)


def person_ids(customers: DataFrame) -> DataFrame:
    """Each ``CustomerId`` with its ``person_id``, the smallest id it is linked to, directly or through others.

    Every id is linked to the smallest one with the same values, so a value that very many share makes one link for each.
    """
    rows = customers.where("CustomerId is not null")
    shared = [F.when(reduce(Column.__and__, [known_value(c).isNotNull() for c in group]), F.array(*map(known_value, group)))
              for group in SAME_PERSON]
    values = rows.select("CustomerId", F.explode(F.array(*shared)).alias("value")).where("value is not null").distinct()
    smallest = values.groupBy("value").agg(F.min("CustomerId").alias("first"))
    links = values.join(smallest, "value").where("CustomerId != first").select(
        F.col("CustomerId").alias("src"), F.col("first").alias("dst"))
    return connected_components(rows.select(F.col("CustomerId").alias("id")), links).select(
        F.col("id").alias("CustomerId"), F.col("label").alias("person_id"))


def person_purchases(persons: DataFrame, invoice: DataFrame) -> DataFrame:
    """One row per person with all ids, and the invoices and their sum over all of them. Repeated invoice rows count once."""
    ids = persons.groupBy("person_id").agg(F.array_sort(F.collect_list("CustomerId")).alias("ids"))
    sums = invoice.distinct().join(persons, "CustomerId").groupBy("person_id").agg(
        F.count_distinct("InvoiceId").alias("invoices"), F.sum("Total").cast("decimal(20,2)").alias("total_sum"))
    return ids.join(sums, "person_id", "left").select(
        "person_id", "ids", F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"), "total_sum")


# ---------------------------------------------------------------- erasure

ADDRESS = ("BillingAddress", "BillingCity", "BillingState", "BillingPostalCode")
STAGED = {S.INVOICE_PREFIX: schemas.INVOICE, S.CUSTOMER_PREFIX: schemas.CUSTOMER}
EXPORTED = {"customer.csv": schemas.CUSTOMER, "invoice.csv": schemas.INVOICE, "invoice_old.csv": schemas.INVOICE}


def without_addresses(invoice: DataFrame, erased: DataFrame) -> DataFrame:
    """All invoice rows, without the billing address where the customer is erased. The country stays, for sales by country."""
    listed = erased.select(F.col("CustomerId").alias("_erased")).distinct()
    rows = invoice.join(listed, F.col("CustomerId") == F.col("_erased"), "left")
    return rows.select([F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in ADDRESS else F.col(c) for c in invoice.columns])


def without_lines(lines: DataFrame, erased: DataFrame, files: Mapping[str, object]) -> DataFrame:
    """Delivered lines without those of erased customers. ``files`` gives the columns of files by the start of their names.

    Only lines that a load accepts count as a customer's; headers and rejected lines stay.
    """
    parts, other = [], F.lit(True)
    for start, schema in files.items():
        held = F.col("file_name").startswith(start) & (F.col("line_no") > 1)
        keep = [c for c in lines.columns if c != "line"]
        parts.append(S.parse_lines(lines.where(held), schema, keep).select(
            *lines.columns, F.when(F.col("reason").isNull(), F.col("CustomerId")).alias("_owner")))
        other = other & ~F.coalesce(held, F.lit(False))
    parts.append(lines.where(other).withColumn("_owner", F.lit(None).cast("long")))
    listed = erased.select(F.col("CustomerId").alias("_owner"))
    return reduce(DataFrame.unionByName, parts).join(listed, "_owner", "left_anti").select(*lines.columns)


# ---------------------------------------------------------------- jobs


def customer_identity_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the person of every customer id, over the customers with all deliveries."""
    src = Sources(spark, root)
    folder = new_run_folder(spark, "customer_identity_merge")
    write_new(person_ids(feeds.customer_scd1(src.buyer, src.staged_lines)), folder)
    return person_purchases(spark.read.schema("CustomerId long, person_id long").parquet(folder), src.invoice)


def erase_customers_job(spark: SparkSession, root: str, erased: DataFrame | None = None) -> DataFrame:
    """Writes the four tables that hold personal data without that of the ``erased`` ids, and returns the invoices.

    By default those are the customers who bought nothing for a year. The tables below ``root`` and
    versions stored by other jobs are left to their owner, who puts the new tables in their place.
    """
    src = Sources(spark, root)
    folder = new_run_folder(spark, "erase_customers")
    write_new((inactive_customers(src.buyer, src.invoice) if erased is None else erased).select("CustomerId"), f"{folder}/erased")
    listed = spark.read.schema("CustomerId long").parquet(f"{folder}/erased")
    invoices = without_addresses(src.invoice, listed)
    write_new(invoices, f"{folder}/invoice.parquet")
    write_new(src.buyer.join(listed, "CustomerId", "left_anti"), f"{folder}/buyer.parquet")
    write_new(without_lines(src.staged_lines, listed, STAGED), f"{folder}/staged_lines.parquet")
    write_new(without_lines(read_table(spark, root, "export_lines"), listed, EXPORTED), f"{folder}/export_lines.parquet")
    return spark.read.schema(invoices.schema).parquet(f"{folder}/invoice.parquet")
