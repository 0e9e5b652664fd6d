"""Jobs over the landing area: tolerant loads, audits, merges and customer history.

Deliveries are identified by ``(file_name, landed_at)``; a file name that
arrives twice is two deliveries. Feed order is ``landed_at``, then
``file_name``, then ``line_no``.

Scale notes. "Latest version per id" is computed with ``max_by`` in a
grouped aggregate rather than a window over each id, so a hot id is combined
map-side instead of being sorted in one task. Per-delivery lookups (earliest
delivery of a file, file dates) are small aggregates joined back; adaptive
execution broadcasts them when they are small and splits skewed partitions
when they are not.

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import columns as C
from starmart.operators.keys import with_dense_key
from starmart.plans import star
from starmart.session import cut_lineage, new_run_folder, state_folder
from starmart.sources import catalog
from starmart.sources import staged as S
from starmart.sources.tables import Sources, source_version

FEED_ORDER = ("landed_at", "file_name", "line_no")
FILE_DATE_PATTERN = r"_([0-9]{8})\.csv$"

INVOICE_COLUMNS = tuple(schemas.INVOICE.fieldNames())
CUSTOMER_COLUMNS = tuple(schemas.CUSTOMER.fieldNames())


def file_date(file_name: Column | str) -> Column:
    """The yyyymmdd date in a delivered file's name."""
    return F.try_to_date(F.regexp_extract(C.col_of(file_name), FILE_DATE_PATTERN, 1), "yyyyMMdd")


def header_text(schema) -> str:
    """The header line a delivery of this kind should carry."""
    return ",".join(schema.fieldNames())


def earliest_deliveries(staged: DataFrame, prefix: str) -> DataFrame:
    """(file_name, landed_at) of the first delivery of each file name."""
    return (staged.where(F.col("file_name").startswith(prefix))
            .groupBy("file_name").agg(F.min("landed_at").alias("landed_at")))


def first_delivery_lines(staged: DataFrame, prefix: str) -> DataFrame:
    """Lines of the earliest delivery of each file name; re-deliveries drop out."""
    return staged.join(earliest_deliveries(staged, prefix), ["file_name", "landed_at"], "left_semi")


def latest_per_key(feed: DataFrame, key: str, columns: Sequence[str],
                   order: Sequence[str] = FEED_ORDER, first: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the last (or first) feed row in feed order."""
    pick = F.min_by if first else F.max_by
    chosen = pick(F.struct(*columns), F.struct(*order)).alias("_row")
    return (feed.where(F.col(key).isNotNull()).groupBy(key).agg(chosen)
            .select(*[F.col(f"_row.{c}").alias(c) for c in columns]))


# ---------------------------------------------------------------- loads and audit


def staged_load_audit(staged: DataFrame) -> DataFrame:
    """Per delivery: data lines, accepted and rejected lines, and a header check."""
    parts = []
    for prefix, schema, kind in ((S.INVOICE_PREFIX, schemas.INVOICE, "invoices"),
                                 (S.CUSTOMER_PREFIX, schemas.CUSTOMER, "customers")):
        lines = staged.where(F.col("file_name").startswith(prefix))
        parsed = S.parse_lines(lines, schema)
        parts.append(parsed.select(
            "file_name", "landed_at", "line_no", F.lit(kind).alias("kind"),
            (F.col("line") == F.lit(header_text(schema))).alias("_header_match"),
            F.col("reason").isNull().alias("_ok")))
    lines = parts[0].unionByName(parts[1])
    data = F.col("line_no") > 1
    return lines.groupBy("file_name", "landed_at").agg(
        F.first("kind").alias("kind"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & F.col("_ok"), 1)).alias("accepted"),
        F.count(F.when(data & ~F.col("_ok"), 1)).alias("rejected"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("_header_match"))), F.lit(False))
        .alias("header_ok"),
    )


def late_feed_rows(staged: DataFrame, min_days: int = 30) -> DataFrame:
    """Accepted invoice rows whose date lies ``min_days`` or more before the file's date."""
    rows = S.load_staged_invoices(staged).accepted
    fdate = file_date("file_name")
    late = F.datediff(fdate, F.col("InvoiceDate"))
    return (rows.select("file_name", "line_no", "landed_at", "InvoiceId", "InvoiceDate",
                        fdate.alias("file_date"), late.cast("int").alias("days_late"))
            .where(F.col("InvoiceDate").isNotNull() & (F.col("days_late") >= min_days)))


def peak_sales_hours(staged: DataFrame) -> DataFrame:
    """Invoices and sales per hour written in delivered invoice times, each file once."""
    lines = S.data_lines(first_delivery_lines(staged, S.INVOICE_PREFIX), S.INVOICE_PREFIX)
    parsed = S.parse_lines(lines, schemas.INVOICE).where(F.col("reason").isNull())
    hour = S.raw_time_hour(F.col("line"), INVOICE_COLUMNS.index("InvoiceDate"))
    return (parsed.select(hour.alias("hour"), "Total").where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("invoices"),
                                 F.sum("Total").cast("decimal(20,2)").alias("total_sum")))


def delivery_fingerprints(staged: DataFrame) -> DataFrame:
    """Per delivery of invoice or customer files: kind, line count and a content fingerprint.

    The fingerprint XORs a 64-bit hash of every (line_no, line); it does not
    depend on row order, and equal deliveries get equal fingerprints.
    """
    kind = (F.when(F.col("file_name").startswith(S.INVOICE_PREFIX), "invoices")
            .when(F.col("file_name").startswith(S.CUSTOMER_PREFIX), "customers"))
    return (staged.where(kind.isNotNull())
            .groupBy("file_name", "landed_at").agg(
                F.first(kind).alias("kind"),
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
                F.bit_xor(F.xxhash64("line_no", "line")).alias("_fingerprint")))


def redelivered_files(staged: DataFrame) -> DataFrame:
    """Files delivered more than once: how often, when, and whether every copy is the same."""
    return (delivery_fingerprints(staged).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.countDistinct("lines", "_fingerprint") == 1).alias("same_lines"))
        .where(F.col("deliveries") >= 2))


def delivery_delays(staged: DataFrame) -> DataFrame:
    """Per delivery: the file's business date and how many days later it landed."""
    fdate = file_date("file_name")
    return delivery_fingerprints(staged).select(
        "file_name", "landed_at", "kind", fdate.alias("file_date"),
        F.datediff(F.to_date("landed_at"), fdate).cast("int").alias("delay_days"), "data_lines")


# ---------------------------------------------------------------- merges


def invoice_feed(staged: DataFrame) -> DataFrame:
    return S.load_staged_invoices(staged).accepted.where(F.col("InvoiceId").isNotNull())


def customer_feed(staged: DataFrame) -> DataFrame:
    return S.load_staged_customers(staged).accepted.where(F.col("CustomerId").isNotNull())


def upsert_latest(snapshot: DataFrame, feed: DataFrame, key: str,
                  columns: Sequence[str]) -> DataFrame:
    """Type 1 merge: the last feed version of each key replaces every snapshot row of it.

    Snapshot rows whose key never occurs in the feed stay unchanged, repeats
    and NULL keys included. Applying the same feed again gives the same table.
    """
    final = latest_per_key(feed, key, columns)
    kept = snapshot.select(*columns).join(final.select(key), key, "left_anti")
    return kept.unionByName(final)


def invoice_upsert(invoice: DataFrame, staged: DataFrame) -> DataFrame:
    return upsert_latest(invoice, invoice_feed(staged), "InvoiceId", INVOICE_COLUMNS)


def customer_scd1(buyer: DataFrame, staged: DataFrame) -> DataFrame:
    return upsert_latest(buyer, customer_feed(staged), "CustomerId", CUSTOMER_COLUMNS)


def customer_scd0(buyer: DataFrame, staged: DataFrame) -> DataFrame:
    """Type 0: only customers not yet known are added, each with its first feed row."""
    first = latest_per_key(customer_feed(staged), "CustomerId", CUSTOMER_COLUMNS, first=True)
    new = first.join(buyer.select("CustomerId"), "CustomerId", "left_anti")
    return buyer.select(*CUSTOMER_COLUMNS).unionByName(new)


def refreshed_customer_dimension(dimension: DataFrame, feed: DataFrame, highest: int = 0) -> DataFrame:
    """The customer dimension with each delivered customer's last values; known customers keep their keys.

    A customer with several rows keeps the one with the smallest key. New customers
    are numbered on by id, from the largest key of the dimension or from
    ``highest``, the largest key ever given, if that is greater.
    """
    final = cut_lineage(latest_per_key(feed, "CustomerId", star.CUSTOMER_ATTRIBUTES))
    keys = (dimension.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
            .agg(F.min("dim_CustomerId").alias("dim_CustomerId")))
    last = F.greatest(F.lit(highest), F.coalesce(dimension.agg(F.max("dim_CustomerId")).scalar(), F.lit(0)))
    new = with_dense_key(final.join(keys, "CustomerId", "left_anti"), "dim_CustomerId", [F.asc("CustomerId")])
    return (dimension.join(final.select("CustomerId"), "CustomerId", "left_anti")
            .unionByName(final.join(keys, "CustomerId"))
            .unionByName(new.withColumn("dim_CustomerId", (F.col("dim_CustomerId") + last).cast("bigint"))))


def customer_scd2(buyer: DataFrame, staged: DataFrame) -> DataFrame:
    """Type 2 history: every change to a customer's attributes opens a new version.

    Initial versions are the distinct snapshot rows (valid_from NULL). Each
    delivery contributes at most one row per customer (its highest line). A
    feed row opens a version unless it equals the customer's latest version
    (NULLs equal); a version closes where the next one opens.
    """
    attrs = [c for c in CUSTOMER_COLUMNS if c != "CustomerId"]
    initial = (buyer.where(F.col("CustomerId").isNotNull()).select(*CUSTOMER_COLUMNS).distinct()
               .withColumn("valid_from", F.lit(None).cast("timestamp_ntz")))
    per_delivery = (customer_feed(staged)
                    .groupBy("CustomerId", "file_name", "landed_at")
                    .agg(F.max_by(F.struct(*attrs), F.col("line_no")).alias("_row"))
                    .select("CustomerId", *[F.col(f"_row.{c}").alias(c) for c in attrs],
                            F.col("landed_at").alias("valid_from"), "file_name"))
    n_initial = initial.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("_n_initial"))
    candidates = (initial.withColumn("file_name", F.lit(None).cast("string"))
                  .unionByName(per_delivery))
    seq = Window.partitionBy("CustomerId").orderBy(F.asc_nulls_first("valid_from"),
                                                   F.asc_nulls_first("file_name"))
    prev_equal = F.lit(True)
    for c in attrs:
        prev_equal = prev_equal & F.lag(F.col(c)).over(seq).eqNullSafe(F.col(c))
    feed_row = F.col("valid_from").isNotNull()
    prev_is_feed = F.lag("valid_from").over(seq).isNotNull()
    # A feed row is unchanged when it equals the version before it: the
    # previous feed row, or the single initial version.
    unchanged = feed_row & prev_equal & (prev_is_feed | (F.col("_n_initial") == 1))
    opened = (candidates.join(n_initial, "CustomerId", "left")
              .withColumn("_unchanged", F.coalesce(unchanged, F.lit(False)))
              .where(~F.col("_unchanged")))
    next_start = Window.partitionBy("CustomerId").orderBy(F.asc_nulls_first("valid_from"),
                                                          F.asc_nulls_first("file_name"))
    first_feed = F.min("valid_from").over(Window.partitionBy("CustomerId"))
    valid_to = F.when(F.col("valid_from").isNull(), first_feed) \
        .otherwise(F.lead("valid_from").over(next_start))
    return (opened.withColumn("valid_to", valid_to)
            .select(*CUSTOMER_COLUMNS, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def daily_sales(invoice: DataFrame) -> DataFrame:
    """Distinct invoice rows and the sum of their totals per date; rows without a date form one of their own."""
    return invoice.dropDuplicates().groupBy(F.col("InvoiceDate").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum("Total"), F.lit(0)).cast("decimal(20,2)").alias("total"))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates whose figures differ between two states of :func:`daily_sales`, with both figures."""
    def side(days: DataFrame, name: str) -> DataFrame:
        return days.select("sale_date", *[
            (F.col(c) if name == state else F.lit(0).cast(days.schema[c].dataType)).alias(f"{c}_{state}")
            for c in ("invoices", "total") for state in ("before", "after")])

    figures = ["invoices_before", "invoices_after", "total_before", "total_after"]
    both = side(before, "before").unionByName(side(after, "after")).groupBy("sale_date").agg(
        *[F.sum(c).cast("bigint" if c.startswith("invoices") else "decimal(20,2)").alias(c) for c in figures])
    return (both.where("invoices_before != invoices_after or total_before != total_after")
            .withColumn("difference", (F.col("total_after") - F.col("total_before")).cast("decimal(20,2)")))


PLACE_COLUMNS = ("City", "State", "Country", "PostalCode")


def invoice_customer_as_of(invoice: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct invoice row with its customer's place of residence when its date began.

    Versions of one customer that are valid at the same time (repeated first rows)
    count as one, with the smallest value of each column, so an invoice never doubles.
    """
    versions = history.groupBy(F.col("CustomerId").alias("_id"), "valid_from", "valid_to").agg(
        *[F.min(c).alias(c) for c in PLACE_COLUMNS])
    day = F.col("InvoiceDate").cast("timestamp_ntz")
    valid = ((F.col("CustomerId") == F.col("_id")) & day.isNotNull()
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    return invoice.dropDuplicates().join(versions, valid, "left").select(
        "InvoiceId", "CustomerId", "InvoiceDate", "Total", F.col("_id").isNotNull().alias("found"),
        *PLACE_COLUMNS, "valid_from")


def customer_change_summary(history: DataFrame) -> DataFrame:
    """Per customer of a type-2 history: versions, changed attributes, first and last change.

    Versions are ordered by ``valid_from`` (initial versions first, among
    themselves by their values); an attribute counts as changed when it
    differs from the previous version's (NULLs equal). The window runs over
    one customer's versions, at most one per delivery.
    """
    attrs = [c for c in CUSTOMER_COLUMNS if c != "CustomerId"]
    order = Window.partitionBy("CustomerId").orderBy(
        F.asc_nulls_first("valid_from"), *[F.asc_nulls_first(c) for c in attrs])
    first = F.lag(F.lit(1)).over(order).isNull()
    changed = F.filter(F.array(*[
        F.when(~first & ~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in attrs]),
        lambda x: x.isNotNull())
    steps = history.select("CustomerId", "valid_from", changed.alias("_changed"))
    return steps.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_changed")))).alias("changed_columns"),
        F.min("valid_from").alias("first_change"),
        F.max("valid_from").alias("last_change"))


# ---------------------------------------------------------------- incremental load


LEDGER_BLOCK = 1 << 16  # line numbers compared together


def _block() -> Column:
    return F.floor(F.col("line_no") / LEDGER_BLOCK).alias("block")


def line_ranges(lines: DataFrame) -> DataFrame:
    """The line numbers of each delivery as unbroken ``ranges`` (first, last), block by block.

    A block has a bounded number of lines, so one huge file never falls to a single task.
    """
    numbers = lines.groupBy("file_name", "landed_at", _block()).agg(F.sort_array(F.collect_set("line_no")).alias("_n"))
    first = F.array_except("_n", F.transform("_n", lambda n: n + 1))
    last = F.array_except("_n", F.transform("_n", lambda n: n - 1))
    return numbers.select("file_name", "landed_at", "block", F.arrays_zip(first.alias("first"), last.alias("last")).alias("ranges"))


class IncrementalInvoiceLoad:
    """Restartable load of staged invoice files into a target folder.

    Of each file name only the earliest delivery counts. It may land in any number of parts, in
    any order: the ledger lists the ranges of lines that were loaded, and a run loads the
    others. Each run writes accepted rows and quarantined lines to folders of its own, which
    count once the ledger lists the run. A run stopped anywhere is simply run again; what it
    left behind is never read.
    """

    LEDGER = ("file_name string, landed_at timestamp_ntz, block bigint, ranges array<struct<first: bigint, last: bigint>>, "
              "run string, batch bigint, recorded_at timestamp")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.target = f"{folder}/target"
        self.quarantine = f"{folder}/quarantine"
        self.ledger = f"{folder}/ledger"

    def loaded(self) -> DataFrame:
        """The ledger: ranges of loaded lines, with the run and the batch that brought them."""
        try:
            return self.spark.read.schema(self.LEDGER).parquet(self.ledger)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            # Before the first run there is no ledger: nothing is loaded yet.
            return self.spark.createDataFrame([], self.LEDGER)

    def run(self, staged: DataFrame, batch: int = 0) -> None:
        """Load the lines of ``staged`` that the ledger doesn't list yet; ``batch`` labels them for :meth:`table`."""
        delivery = ["file_name", "landed_at"]
        ledger = self.loaded()
        earliest = earliest_deliveries(staged.select(*delivery).unionByName(ledger.select(*delivery)), S.INVOICE_PREFIX)
        known = ledger.groupBy(*delivery, "block").agg(F.flatten(F.collect_list("ranges")).alias("_loaded"))
        is_loaded = F.exists("_loaded", lambda r: F.col("line_no").between(r["first"], r["last"]))
        lines = (staged.join(earliest, delivery, "left_semi").withColumn("block", _block()).join(known, [*delivery, "block"], "left")
                 .where(~F.coalesce(is_loaded, F.lit(False))))
        parsed = cut_lineage(S.parse_lines(lines, schemas.INVOICE))
        if parsed.isEmpty():
            return
        run = uuid.uuid4().hex
        result = S.split_result(parsed.where("line_no > 1"), schemas.INVOICE)
        result.accepted.write.parquet(f"{self.target}/run={run}")
        result.rejected.write.parquet(f"{self.quarantine}/run={run}")
        (line_ranges(parsed).select("*", F.lit(run).alias("run"), F.lit(batch).cast("bigint").alias("batch"),
                                    F.current_timestamp().alias("recorded_at"))
         .write.mode("append").parquet(self.ledger))

    def table(self, batch: int | None = None) -> DataFrame:
        """Accepted rows of the earliest delivery of every file, of all batches or of one."""
        schema = T.StructType([
            T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
            T.StructField("landed_at", T.TimestampNTZType()), *schemas.INVOICE.fields, T.StructField("run", T.StringType())])
        ledger = self.loaded()
        runs = ledger if batch is None else ledger.where(F.col("batch") == batch)
        valid = runs.join(earliest_deliveries(ledger, S.INVOICE_PREFIX), ["file_name", "landed_at"], "left_semi")
        try:
            rows = self.spark.read.schema(schema).parquet(self.target)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], schema)
        return rows.join(valid, ["file_name", "landed_at", "run"], "left_semi").select(
            "file_name", "line_no", "landed_at", *INVOICE_COLUMNS)


# ---------------------------------------------------------------- jobs


def _loaded(spark: SparkSession, lines: DataFrame, prefix: str, schema: T.StructType, purpose: str) -> DataFrame:
    """Accepted rows of staged files; the rejected lines stay in the run's folder."""
    parsed = S.parse_lines(S.data_lines(lines, prefix), schema)
    return S.stored(parsed, schema, new_run_folder(spark, purpose)).accepted


def loaded_invoices(spark: SparkSession, root: str, purpose: str) -> DataFrame:
    """Accepted invoice rows of all deliveries; the rejected lines stay in a new folder for ``purpose``."""
    return _loaded(spark, Sources(spark, root).staged_lines, S.INVOICE_PREFIX, schemas.INVOICE, purpose)


def loaded_customers(spark: SparkSession, root: str, purpose: str) -> DataFrame:
    """Accepted customer rows of all deliveries; the rejected lines stay in a new folder for ``purpose``."""
    return _loaded(spark, Sources(spark, root).staged_lines, S.CUSTOMER_PREFIX, schemas.CUSTOMER, purpose)


def load_staged_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return loaded_invoices(spark, root, "load_staged_invoices")


def load_staged_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return loaded_customers(spark, root, "load_staged_customers")


def daily_sales_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    before = Sources(spark, root).invoice
    feed = loaded_invoices(spark, root, "daily_sales_restatement/lines")
    after = daily_sales(upsert_latest(before, feed, "InvoiceId", INVOICE_COLUMNS))
    folder = new_run_folder(spark, "daily_sales_restatement")
    catalog.write_new(after, folder)
    return restated_days(daily_sales(before), spark.read.schema(after.schema).parquet(folder))


def invoice_customer_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return invoice_customer_as_of(src.invoice, customer_scd2(src.buyer, src.staged_lines))


def staged_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_load_audit(Sources(spark, root).staged_lines)


def redelivered_files_job(spark: SparkSession, root: str) -> DataFrame:
    return redelivered_files(Sources(spark, root).staged_lines)


def delivery_delays_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_delays(Sources(spark, root).staged_lines)


def late_feed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_feed_rows(Sources(spark, root).staged_lines)


def peak_sales_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_sales_hours(Sources(spark, root).staged_lines)


def _state(spark: SparkSession, purpose: str, root: str, folder: str | None, source: str) -> catalog.StoredTable:
    """The table stored by earlier runs over the same files of ``source``; if those were replaced, a new one."""
    version = source_version(spark, root, source)
    return catalog.StoredTable(spark, f"{folder or state_folder(spark, purpose, root)}/{version}")


def invoice_upsert_from_feed_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merges into the table stored in ``folder``; starts from the source table at first and when that is replaced."""
    table = _state(spark, "invoice_upsert", root, folder, "invoice")
    before = table.current() or Sources(spark, root).invoice
    feed = loaded_invoices(spark, root, "invoice_upsert_from_feed")
    return table.replace(upsert_latest(before, feed, "InvoiceId", INVOICE_COLUMNS))


def customer_table(spark: SparkSession, root: str, folder: str | None = None) -> catalog.StoredTable:
    """The customer table that the type 1 merge keeps in ``folder``."""
    return _state(spark, "customer_scd1", root, folder, "buyer")


def customer_scd1_upsert_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merges into the table stored in ``folder``; starts from the source table at first and when that is replaced."""
    src = Sources(spark, root)
    table = customer_table(spark, root, folder)
    return table.replace(customer_scd1(table.current() or src.buyer, src.staged_lines))


def customer_scd0_append_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Appends to the table stored in ``folder``; the first run stores the source table there."""
    src = Sources(spark, root)
    table = _state(spark, "customer_scd0", root, folder, "buyer")
    known = table.current() or table.replace(src.buyer.select(*CUSTOMER_COLUMNS))
    first = latest_per_key(customer_feed(src.staged_lines), "CustomerId", CUSTOMER_COLUMNS, first=True)
    return table.append(cut_lineage(first.join(known.select("CustomerId"), "CustomerId", "left_anti")
                                    .select(*CUSTOMER_COLUMNS)))


def dim_customer_refresh_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Updates the dimension stored in ``folder``; the first run builds it from the source table.

    Each version notes the largest key given before it, so no key is given twice.
    """
    src = Sources(spark, root)
    table = _state(spark, "dim_customer", root, folder, "buyer")
    dimension = table.current() or table.replace(star.dim_customer(src.buyer))
    highest = max(table.note(), dimension.agg(F.max("dim_CustomerId")).first()[0] or 0)
    return table.replace(refreshed_customer_dimension(dimension, customer_feed(src.staged_lines), highest), highest)


def customer_scd2_history_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stores the history in ``folder``, in place of that of the run before."""
    src = Sources(spark, root)
    return _state(spark, "customer_scd2", root, folder, "buyer").replace(customer_scd2(src.buyer, src.staged_lines))


def customer_change_summary_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customer_change_summary(customer_scd2(src.buyer, src.staged_lines))


def feed_incremental_load_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Loads the lines that the ledger in ``folder`` doesn't list yet, and returns all that was loaded."""
    loader = IncrementalInvoiceLoad(spark, folder or state_folder(spark, "feed_incremental_load", root))
    loader.run(Sources(spark, root).staged_lines)
    return loader.table()
