"""Tolerant loading of CSV lines into typed rows, setting bad lines aside.

The landing area holds the raw text of delivered CSV files, one row per line
(``file_name, line_no, line, landed_at``). Loading a delivery means:

* skip line 1 (the header); fields bind by position, never by header name;
* split a line at commas; a field wrapped in double quotes may hold commas,
  and a doubled quote inside it stands for one quote;
* an unquoted empty field or ``\\N`` is NULL, a quoted empty field is the
  empty string, and the text ``NULL`` stays text; nothing is trimmed;
* missing trailing fields are NULL and extra fields are ignored;
* ids take an optional sign and digits; a date is ``yyyy-mm-dd``, optionally
  followed by a space and ``hh:mm:ss`` which is dropped; money is a decimal
  number rounded half up to two places and below 10^8;
* a line is rejected when it is empty, its quoting is broken (a quote inside
  an unquoted field, or text after a closing quote), or a non-NULL field does
  not fit its type. Rejected lines keep their text and the first reason.

No single Spark CSV read mode gives both the padding of short rows and the
rejection of bad ones, so each line is parsed with built-in expressions: one
regular expression checks the quoting, ``regexp_extract_all`` splits the
fields, ``transform`` unquotes them, and ``try_cast`` types them. Everything
runs inside the JVM, partition by partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import cut_lineage

# One CSV field: a quoted field (doubled quotes inside) or an unquoted field
# holding neither a comma nor a quote. Possessive repeats keep long fields and
# lines from recursing. Both patterns below read the line with a comma before it,
# so that every field, an empty first one too, follows a comma.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE_PATTERN = rf"\A(?:,(?:{FIELD_PATTERN}))++\z"
TOKEN_PATTERN = rf",({FIELD_PATTERN})"

ID_PATTERN = r"\A[+-]?[0-9]+\z"
DATE_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
MONEY_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

NULL_MARKER = "\\N"

INVOICE_PREFIX = "invoices_"
CUSTOMER_PREFIX = "customers_"

LINEAGE = ("file_name", "line_no", "landed_at")


@dataclass(frozen=True)
class LoadResult:
    """Accepted typed rows and rejected lines of one tolerant load."""

    accepted: DataFrame
    rejected: DataFrame


def field_values(line: Column) -> Column:
    """The line's fields as an array of strings, unquoted, NULL markers resolved."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(TOKEN_PATTERN), 1)

    def unquote(tok: Column) -> Column:
        inner = F.regexp_replace(tok.substr(F.lit(2), F.length(tok) - 2), '""', '"')
        return (F.when(tok.startswith('"'), inner)
                .when((tok == "") | (tok == NULL_MARKER), F.lit(None).cast("string"))
                .otherwise(tok))

    return F.transform(tokens, unquote)


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return "id"
    if isinstance(data_type, T.DateType):
        return "date"
    if isinstance(data_type, T.DecimalType):
        return "money"
    return "text"


def typed_field(raw: Column, data_type: T.DataType) -> Column:
    """Convert one raw field to its type; NULL where it does not fit."""
    kind = _kind(data_type)
    if kind == "id":
        return F.when(raw.rlike(ID_PATTERN), raw.try_cast(data_type))
    if kind == "date":
        day = F.regexp_extract(raw, DATE_PATTERN, 1)
        return F.when(raw.rlike(DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))
    if kind == "money":
        return F.when(raw.rlike(MONEY_PATTERN), raw.try_cast(data_type))
    return raw.cast(data_type)


def parse_lines(lines: DataFrame, schema: T.StructType, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Parse a ``line`` column into ``schema``'s columns plus a ``reason`` column.

    ``reason`` is NULL for accepted lines, otherwise the first failure:
    ``empty``, ``bad_quoting`` or ``bad_<column>``.
    """
    fields = schema.fields
    values = field_values(F.col("line"))
    raws = [F.get(F.col("_values"), i) for i in range(len(fields))]
    typed = [typed_field(raw, f.dataType) for raw, f in zip(raws, fields)]

    reason = F.when(F.col("line") == "", F.lit("empty")) \
        .when(~F.concat(F.lit(","), F.col("line")).rlike(LINE_PATTERN), F.lit("bad_quoting"))
    for raw, value, f in zip(raws, typed, fields):
        if _kind(f.dataType) != "text":
            reason = reason.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_{f.name}"))

    return (lines.select(*keep, "line", values.alias("_values"))
            .select(*keep, "line",
                    *[v.alias(f.name) for v, f in zip(typed, fields)],
                    reason.alias("reason")))


def split_result(parsed: DataFrame, schema: T.StructType,
                 keep: Sequence[str] = LINEAGE) -> LoadResult:
    accepted = parsed.where(F.col("reason").isNull()).select(*keep, *schema.fieldNames())
    rejected = parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return LoadResult(accepted, rejected)


def data_lines(staged: DataFrame, prefix: str) -> DataFrame:
    """Lines after the header of files whose name starts with ``prefix``."""
    return staged.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1))


def load_staged(staged: DataFrame, prefix: str, schema: T.StructType) -> LoadResult:
    """Tolerant load of every delivery of files named ``prefix*`` into ``schema``."""
    return split_result(parse_lines(data_lines(staged, prefix), schema), schema)


def load_staged_invoices(staged: DataFrame) -> LoadResult:
    return load_staged(staged, INVOICE_PREFIX, schemas.INVOICE)


def load_staged_customers(staged: DataFrame) -> LoadResult:
    return load_staged(staged, CUSTOMER_PREFIX, schemas.CUSTOMER)


def raw_time_hour(line: Column, position: int) -> Column:
    """Hour 0 to 23 written in the ``hh:mm:ss`` part of a raw date field; NULL if absent."""
    raw = F.get(field_values(line), position)
    hour = F.regexp_extract(raw, DATE_PATTERN, 3)
    return F.when(raw.rlike(DATE_PATTERN) & (hour != ""), hour.cast("int"))


def stored(parsed: DataFrame, schema: T.StructType, folder: str, keep: Sequence[str] = LINEAGE) -> LoadResult:
    """Write parsed lines below ``folder`` and read both parts of the load from there.

    Each line is parsed once. The rejected ones stay in ``folder`` as the quarantine.
    """
    bad = F.col("reason").isNotNull()
    rows = parsed.withColumn("line", F.when(bad, F.col("line"))).withColumn("rejected", bad)
    rows.write.partitionBy("rejected").parquet(folder)
    read = parsed.sparkSession.read.schema(rows.schema).parquet(folder)
    return LoadResult(read.where("not rejected").select(*keep, *schema.fieldNames()),
                      read.where("rejected").select(*keep, "line", "reason"))


# ---------------------------------------------------------------- CSV files

FILE_LINEAGE = ("folder", "file_name", "line_no")


def read_stage(spark: SparkSession, root: str, files: Sequence[str]) -> DataFrame:
    """Lines of the named CSV files: ``folder``, ``file_name``, ``line_no`` and ``line``, without headers.

    ``root`` is a landing folder, or a pattern such as ``landing/*`` for several. Other
    files there are left alone; a name found in none of them is an error. Empty lines
    are kept and counted.
    """
    if not files:
        raise ValueError("name at least one file")
    # Spark cuts files by the cores it has at the time, so blocks and lines come from one scan, which is stored.
    lines = cut_lineage(
        spark.read.option("lineSep", "\n").text([f"{root.rstrip('/')}/{name}" for name in files])
             .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"),
                     F.col("value").alias("line")))
    # Large files are read in blocks. Lines are numbered within a block as they come, then moved
    # on by the lines of the blocks before. There is one row for each block, not for each line.
    blocks = lines.groupBy("_path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("_path", "_block", (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(shifts, ["_path", "_block"]).select(
        F.element_at(F.split("_path", "/"), -2).alias("folder"), "file_name",
        (F.col("_at") + F.col("_shift")).alias("line_no"), "line").where("line_no > 1")


def load_csv(spark: SparkSession, root: str, files: Sequence[str],
             schema: T.StructType, folder: str | None = None) -> LoadResult:
    """Tolerant load of named CSV files into ``schema`` (fields bound by position).

    With a ``folder``, the parsed lines are stored there first, see :func:`stored`.
    """
    parsed = parse_lines(read_stage(spark, root, files), schema, keep=FILE_LINEAGE)
    if folder:
        return stored(parsed, schema, folder, FILE_LINEAGE)
    return split_result(parsed, schema, keep=FILE_LINEAGE)
