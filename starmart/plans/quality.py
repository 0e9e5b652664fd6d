"""Data-quality jobs: duplicates, invalid lines, dangling references, key profiles.

The sources declare no keys, so repeated rows, NULL ids and references to
nothing are expected. These jobs measure them and set bad rows aside.

Scale notes. Repeated rows are counted with a grouped ``count`` (combined
map-side) instead of a window over each group, so a row copied millions of
times is summed, never sorted in one task; copies are re-expanded from the
count only where the output needs one row per input row. Referential checks
count each distinct child value once before joining the parent keys.

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import trim_space
from starmart.operators.relational import expand_counts, smallest_per_key
from starmart.session import cut_lineage, new_run_folder
from starmart.sources.catalog import write_new
from starmart.sources.tables import Sources

SUM = "decimal(20,2)"
LINE_COLUMNS = tuple(schemas.INVOICELINE.fieldNames())

# Implied foreign keys of the sources: (child table, column, parent table, column).
RELATIONS = (
    ("album", "ArtistId", "artist", "ArtistId"),
    ("track", "AlbumId", "album", "AlbumId"),
    ("track", "GenreId", "genre", "GenreId"),
    ("track", "MediaTypeId", "mediatype", "MediaTypeId"),
    ("playlisttrack", "PlaylistId", "playlist", "PlaylistId"),
    ("playlisttrack", "TrackId", "track", "TrackId"),
    ("invoiceline", "TrackId", "track", "TrackId"),
    ("invoiceline", "InvoiceId", "invoice", "InvoiceId"),
    ("invoice", "CustomerId", "buyer", "CustomerId"),
    ("buyer", "SupportRepId", "employee", "EmployeeId"),
)


def relation_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol}->{parent}.{pcol}"


def dedupe_invoicelines(invoiceline: DataFrame) -> DataFrame:
    """One row per distinct line row with the number of times it occurred."""
    return invoiceline.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("dup_count"))


def classify_invoicelines(invoiceline: DataFrame, invoice: DataFrame,
                          track: DataFrame) -> DataFrame:
    """Every line row with the first rule it breaks (``reason``), NULL when valid.

    Rules in order: null_id, null_field, bad_quantity, bad_price,
    no_invoice, no_track, repeat. Identical rows break the same rules, so
    the rules are checked once per distinct row; of a valid row occurring c
    times, one copy is clean and c - 1 are repeats.
    """
    counted = dedupe_invoicelines(invoiceline)
    invoices = invoice.select("InvoiceId").where(F.col("InvoiceId").isNotNull()).distinct() \
        .withColumn("_has_invoice", F.lit(True))
    tracks = track.select("TrackId").where(F.col("TrackId").isNotNull()).distinct() \
        .withColumn("_has_track", F.lit(True))
    checked = counted.join(invoices, "InvoiceId", "left").join(tracks, "TrackId", "left")
    rule = (F.when(F.col("InvoiceLineId").isNull(), "null_id")
            .when(F.col("InvoiceId").isNull() | F.col("TrackId").isNull()
                  | F.col("UnitPrice").isNull() | F.col("Quantity").isNull(), "null_field")
            .when(F.col("Quantity") < 1, "bad_quantity")
            .when(F.col("UnitPrice") < 0, "bad_price")
            .when(F.col("_has_invoice").isNull(), "no_invoice")
            .when(F.col("_has_track").isNull(), "no_track"))
    with_rule = checked.select(*LINE_COLUMNS, "dup_count", rule.alias("_rule"))
    copies = expand_counts(with_rule, "dup_count", "_copy")
    reason = F.coalesce(F.col("_rule"), F.when(F.col("_copy") > 1, F.lit("repeat")))
    return copies.select(*LINE_COLUMNS, reason.alias("reason"))


def invalid_invoicelines(invoiceline: DataFrame, invoice: DataFrame, track: DataFrame) -> DataFrame:
    """Lines that break a rule, each with its first failed rule."""
    return classify_invoicelines(invoiceline, invoice, track).where(F.col("reason").isNotNull())


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per implied foreign key: child rows, NULL references and dangling references."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        per_value = tables[child].groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parent_keys = (tables[parent].select(F.col(pcol).alias("_v"))
                       .where(F.col("_v").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
        joined = per_value.join(parent_keys, "_v", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                       F.lit(0)).cast("bigint").alias("dangling"))
            .select(F.lit(relation_name(child, ccol, parent, pcol)).alias("relation"),
                    "rows", "null_refs", "dangling"))
    return reduce(DataFrame.unionByName, parts)


def dangling_rows(tables: dict[str, DataFrame], child: str, ccol: str, parent: str,
                  pcol: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    keys = tables[parent].select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull())
    return tables[child].where(F.col(ccol).isNotNull()).join(keys, ccol, "left_anti")


def source_key_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table: rows, NULL ids, distinct ids, repeated ids and extra copies."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        ids = df.groupBy(F.col(first).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        id_stats = ids.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("null_ids"),
            F.count("_id").alias("distinct_ids"),
            F.count(F.when(F.col("_id").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_ids"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        parts.append(id_stats.select(F.lit(name).alias("table_name"), "rows", "null_ids",
                                     "distinct_ids", "repeated_ids",
                                     (F.col("rows") - distinct_rows).alias("extra_copies")))
    return reduce(DataFrame.unionByName, parts)


def _distinct_by_invoice(df: DataFrame) -> DataFrame:
    """Exact repeated rows with a non-NULL InvoiceId, once.

    Rows are de-duplicated by hashing whole rows, so an invoice holding a huge
    share of all lines is spread over many tasks; the per-invoice aggregate
    that follows is combined map-side.
    """
    return df.where(F.col("InvoiceId").isNotNull()).dropDuplicates()


def invoice_total_reconciliation(invoice: DataFrame, invoiceline: DataFrame) -> DataFrame:
    """Invoices whose stated total is NULL or differs from the sum of their lines."""
    lines = (_distinct_by_invoice(invoiceline)
             .groupBy("InvoiceId").agg(
                 F.sum(F.when(F.col("UnitPrice").isNotNull() & F.col("Quantity").isNotNull(),
                              F.col("UnitPrice") * F.col("Quantity").cast("decimal(20,0)")))
                 .alias("_sum"),
                 F.count(F.lit(1)).alias("line_count")))
    heads = _distinct_by_invoice(invoice)
    joined = heads.join(lines, "InvoiceId", "left").select(
        "InvoiceId", "Total",
        F.coalesce(F.col("_sum"), F.lit(0)).cast(SUM).alias("lines_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"))
    return (joined.where(F.col("Total").isNull() | (F.col("Total") != F.col("lines_total")))
            .withColumn("difference", (F.col("Total") - F.col("lines_total")).cast(SUM)))


def invoice_size_distribution(invoice: DataFrame, invoiceline: DataFrame) -> DataFrame:
    """How many invoices have 0, 1, 2, ... distinct lines."""
    ids = invoice.select("InvoiceId").where(F.col("InvoiceId").isNotNull()).distinct()
    sizes = _distinct_by_invoice(invoiceline).groupBy("InvoiceId").agg(F.count(F.lit(1)).alias("_n"))
    return (ids.join(sizes, "InvoiceId", "left")
            .groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("line_count"))
            .agg(F.count(F.lit(1)).alias("invoices")))


def price_mismatch_lines(invoiceline: DataFrame, track: DataFrame) -> DataFrame:
    """Lines sold at a price other than the track's catalog price (smallest if several)."""
    prices = smallest_per_key(track, "TrackId", ["UnitPrice"], ["catalog_price"]) \
        .where(F.col("catalog_price").isNotNull())
    return (invoiceline.where(F.col("TrackId").isNotNull() & F.col("UnitPrice").isNotNull())
            .join(prices, "TrackId")
            .where(F.col("UnitPrice") != F.col("catalog_price"))
            .select("InvoiceLineId", "TrackId", "UnitPrice", "catalog_price",
                    (F.col("UnitPrice") - F.col("catalog_price")).cast("decimal(11,2)")
                    .alias("difference")))


def artist_name_collisions(artist: DataFrame) -> DataFrame:
    """Artist names (exactly as stored) held by two or more distinct ids."""
    return (artist.where(F.col("Name").isNotNull() & F.col("ArtistId").isNotNull())
            .select("Name", "ArtistId").distinct()
            .groupBy("Name").agg(F.count(F.lit(1)).alias("id_count"),
                                 F.array_sort(F.collect_list("ArtistId")).alias("ids"))
            .where(F.col("id_count") >= 2))


def email_key(email) -> F.Column:
    """E-mail trimmed and lower-cased; NULL for empty and the text NULL (any case)."""
    key = F.lower(trim_space(email))
    return F.when((key != "") & (key != "null"), key)


def buyer_duplicate_candidates(buyer: DataFrame) -> DataFrame:
    """Customer ids sharing an e-mail address once case and outer spaces are ignored."""
    return (buyer.where(F.col("CustomerId").isNotNull())
            .select(email_key(F.col("Email")).alias("email_key"), "CustomerId")
            .where(F.col("email_key").isNotNull()).distinct()
            .groupBy("email_key").agg(F.count(F.lit(1)).alias("id_count"),
                                      F.array_sort(F.collect_list("CustomerId")).alias("ids"))
            .where(F.col("id_count") >= 2))


# ---------------------------------------------------------------- jobs


def dedupe_invoicelines_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_invoicelines(Sources(spark, root).invoiceline)


def invalid_invoicelines_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    folder = new_run_folder(spark, "invalid_invoicelines")
    classified = cut_lineage(classify_invoicelines(src.invoiceline, src.invoice, src.track))
    write_new(classified.where(F.col("reason").isNull()).drop("reason"), f"{folder}/clean")
    write_new(classified.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Sources(spark, root).all()
    folder = new_run_folder(spark, "orphan_references")
    for child, ccol, parent, pcol in RELATIONS:
        write_new(dangling_rows(tables, child, ccol, parent, pcol),
                  f"{folder}/quarantine/{child}.{ccol}")
    return orphan_counts(tables)


def source_key_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return source_key_profile(Sources(spark, root).all())


def invoice_total_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return invoice_total_reconciliation(src.invoice, src.invoiceline)


def invoice_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return invoice_size_distribution(src.invoice, src.invoiceline)


def price_mismatch_lines_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return price_mismatch_lines(src.invoiceline, src.track)


def artist_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_name_collisions(Sources(spark, root).artist)


def buyer_duplicate_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_duplicate_candidates(Sources(spark, root).buyer)
