"""Customer and staff analytics: lifetime value, cohorts, gaps, inactivity, reps, hierarchy.

Exact repeated invoice rows count once wherever a report counts invoices.

Scale notes. Per-customer windows run over one row per (customer, purchase
day), a table bounded by the calendar rather than by a customer's invoice
count, so even a customer holding a large share of invoices sorts at most a
few thousand days. Global values such as the latest invoice date are scalar
subqueries, not cross joins.

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.graph import follow_pointers
from starmart.operators.relational import smallest_per_key, sort_desc
from starmart.sources.tables import Sources

SUM = "decimal(20,2)"


def purchase_days(invoice: DataFrame) -> DataFrame:
    """Distinct (CustomerId, InvoiceDate) pairs with both non-NULL."""
    return (invoice.where(F.col("CustomerId").isNotNull() & F.col("InvoiceDate").isNotNull())
            .select("CustomerId", "InvoiceDate").distinct())


def customer_lifetime_value(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Per customer id seen on invoices: invoices, summed totals, first and last date."""
    known = buyer.select("CustomerId").where(F.col("CustomerId").isNotNull()).distinct() \
        .withColumn("known", F.lit(True))
    return (invoice.where(F.col("CustomerId").isNotNull()).dropDuplicates()
            .groupBy("CustomerId").agg(
                F.countDistinct("InvoiceId").alias("invoices"),
                F.sum("Total").cast(SUM).alias("total_sum"),
                F.min("InvoiceDate").alias("first_date"),
                F.max("InvoiceDate").alias("last_date"))
            .join(known, "CustomerId", "left")
            .select("CustomerId", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
                    "invoices", "total_sum", "first_date", "last_date"))


def customer_cohort_retention(invoice: DataFrame) -> DataFrame:
    """Of each first-purchase month's customers, how many bought k months later."""
    months = (purchase_days(invoice)
              .select("CustomerId", C.month_start("InvoiceDate").alias("month")).distinct())
    cohorts = months.groupBy("CustomerId").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    active = (months.join(cohorts, "CustomerId")
              .groupBy("cohort_month", offset.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_after", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("share")))


def days_between_purchases(invoice: DataFrame) -> DataFrame:
    """Per customer with two or more purchase days: count, mean and longest gap."""
    by_customer = Window.partitionBy("CustomerId").orderBy("InvoiceDate")
    gaps = purchase_days(invoice).withColumn(
        "_gap", F.datediff("InvoiceDate", F.lag("InvoiceDate").over(by_customer)))
    return (gaps.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.avg("_gap").cast("double").alias("mean_gap"),
        F.max("_gap").cast("int").alias("max_gap"))
        .where(F.col("purchase_days") >= 2))


def inactive_customers(buyer: DataFrame, invoice: DataFrame, days: int = 365) -> DataFrame:
    """Customers with no purchase in the ``days`` before the latest invoice date."""
    as_of = invoice.agg(F.max("InvoiceDate")).scalar()
    last = (invoice.where(F.col("CustomerId").isNotNull())
            .groupBy("CustomerId").agg(F.max("InvoiceDate").alias("last_date")))
    inactive = F.datediff(as_of, F.col("last_date"))
    return (buyer.select("CustomerId").where(F.col("CustomerId").isNotNull()).distinct()
            .join(last, "CustomerId", "left")
            .select("CustomerId", "last_date", inactive.cast("int").alias("days_inactive"))
            .where(F.col("last_date").isNull() | (F.col("days_inactive") > days)))


def employee_sales_performance(invoice: DataFrame, buyer: DataFrame,
                               employee: DataFrame) -> DataFrame:
    """Sales handled by each support employee through their assigned customers."""
    reps = smallest_per_key(buyer, "CustomerId", ["SupportRepId"])
    names = smallest_per_key(employee, "EmployeeId", ["LastName", "FirstName"]) \
        .withColumnRenamed("EmployeeId", "SupportRepId")
    sums = (invoice.dropDuplicates().join(reps, "CustomerId", "left")
            .groupBy("SupportRepId").agg(
                F.countDistinct("CustomerId").alias("customers"),
                F.countDistinct("InvoiceId").alias("invoices"),
                F.sum("Total").cast(SUM).alias("total_sum"))
            .join(names, "SupportRepId", "left")
            .select("SupportRepId", "LastName", "FirstName", "customers", "invoices", "total_sum"))
    return sort_desc(sums, "total_sum", "SupportRepId")


def manager_of(employee: DataFrame) -> DataFrame:
    """Distinct employee ids with the smallest manager id their rows name."""
    text = C.trim_space(F.col("ReportsTo"))
    manager = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return (employee.where(F.col("EmployeeId").isNotNull())
            .groupBy("EmployeeId").agg(F.min(manager).alias("manager_id")))


def employee_hierarchy(employee: DataFrame) -> DataFrame:
    """Each employee's depth below the top of their reports-to chain, and that top."""
    managers = manager_of(employee)
    ids = managers.select(F.col("EmployeeId").alias("_m"))
    parent = (managers.join(ids, F.col("manager_id") == F.col("_m"), "left")
              .select("EmployeeId", "manager_id", F.col("_m").alias("parent")))
    walked = follow_pointers(parent.select(F.col("EmployeeId").alias("node"), "parent"))
    return (parent.join(walked.withColumnRenamed("node", "EmployeeId"), "EmployeeId")
            .select("EmployeeId", "manager_id",
                    F.col("depth").cast("int").alias("depth"), F.col("root").alias("top_id"),
                    "cycle"))


def billing_country_mismatch(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Invoices billed to a country that is none of the customer's recorded countries."""
    countries = (buyer.where(F.col("CustomerId").isNotNull())
                 .select("CustomerId", C.normalized_country("Country").alias("_c"))
                 .where(F.col("_c").isNotNull())
                 .groupBy("CustomerId").agg(F.collect_set("_c").alias("_set"),
                                            F.min("_c").alias("customer_country")))
    billed = (invoice.dropDuplicates()
              .select("InvoiceId", "CustomerId",
                      C.normalized_country("BillingCountry").alias("billing_country"))
              .where(F.col("billing_country").isNotNull()))
    return (billed.join(countries, "CustomerId")
            .where(~F.array_contains("_set", F.col("billing_country")))
            .select("InvoiceId", "CustomerId", "billing_country", "customer_country"))


def customers_by_country_clean(buyer: DataFrame) -> DataFrame:
    """Distinct customers per normalised country, with the raw spellings folded in."""
    sums = buyer.groupBy(C.normalized_country_or_null("Country").alias("country")).agg(
        F.countDistinct("CustomerId").alias("customers"),
        (F.countDistinct("Country") + F.max(F.when(F.col("Country").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("raw_variants"))
    return sort_desc(sums, "customers", "country")


# ---------------------------------------------------------------- jobs


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customer_lifetime_value(src.invoice, src.buyer)


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(Sources(spark, root).invoice)


def days_between_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return days_between_purchases(Sources(spark, root).invoice)


def inactive_customers_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return inactive_customers(src.buyer, src.invoice)


def employee_sales_performance_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return employee_sales_performance(src.invoice, src.buyer, src.employee)


def employee_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_hierarchy(Sources(spark, root).employee)


def billing_country_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return billing_country_mismatch(src.invoice, src.buyer)


def customers_by_country_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_country_clean(Sources(spark, root).buyer)
