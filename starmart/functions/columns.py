"""Column expressions used across the star builds and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands of an invoice total: half-open [low, high) ranges and their labels.
TOTAL_BAND_EDGES = (0, 5, 10, 15, 20, 25)
TOTAL_BAND_LABELS = ("0-5 EUR", "5-10 EUR", "10-15 EUR", "15-20 EUR", "20-25 EUR")
# Label for 25 and above, negative totals and NULL.
TOTAL_BAND_DEFAULT = "Nad 25 EUR"

# Slovak weekday names for the numbers 1 to 7 (Monday first).
WEEKDAY_NAMES_SK = ("Pondelok", "Utorok", "Streda", "Štvrtok", "Piatok", "Sobota", "Nedeľa")

# English weekday names for Spark's dayofweek numbers 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES_EN = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, edges: Sequence = TOTAL_BAND_EDGES,
         labels: Sequence[str] = TOTAL_BAND_LABELS,
         default: str = TOTAL_BAND_DEFAULT) -> Column:
    """Label half-open ranges [edges[i], edges[i+1]) with labels[i].

    Anything outside every range, NULL included, gets ``default``.
    """
    c = col_of(c)
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per range")
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (c >= F.lit(low)) & (c < F.lit(high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def decode(c: Column | str, mapping: Mapping) -> Column:
    """Map codes to labels by equality; no match (and NULL) gives NULL."""
    c = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), label) if expr is None else expr.when(c == F.lit(code), label)
    return expr


def weekday_number(c: Column | str) -> Column:
    """Day of week, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(col_of(c))


def iso_weekday_number(c: Column | str) -> Column:
    """Day of week, 1 for Monday through 7 for Sunday."""
    return F.weekday(col_of(c)) + F.lit(1)


def weekday_name_sk(number: Column | str) -> Column:
    """Slovak name for a weekday number 1 to 7 (1 is Pondelok)."""
    return decode(number, {i + 1: name for i, name in enumerate(WEEKDAY_NAMES_SK)})


def weekday_name_en(c: Column | str) -> Column:
    """English name of the weekday of a date."""
    return decode(weekday_number(c), {i + 1: name for i, name in enumerate(WEEKDAY_NAMES_EN)})


def as_timestamp(c: Column | str) -> Column:
    """A date as its midnight, without any time zone."""
    return col_of(c).cast("timestamp_ntz")


def hour_of_day(c: Column | str) -> Column:
    """Hour 0 to 23 of a date (its midnight) or timestamp."""
    return F.hour(as_timestamp(c))


def time_text(c: Column | str) -> Column:
    """Time of day as 24-hour ``HH:mm:ss`` text, built from the clock fields.

    Built from hour, minute and second of a zone-less timestamp, so the
    session time zone can never shift it.
    """
    ts = as_timestamp(c)
    text = F.concat_ws(":", F.lpad(F.hour(ts).cast("string"), 2, "0"),
                       F.lpad(F.minute(ts).cast("string"), 2, "0"),
                       F.lpad(F.second(ts).cast("string"), 2, "0"))
    return F.when(ts.isNotNull(), text)


def day_period(hour: Column | str) -> Column:
    """``AM`` below hour 12, otherwise ``PM`` (NULL included)."""
    return F.when(col_of(hour) < 12, "AM").otherwise("PM")


def date_key(c: Column | str) -> Column:
    """A date as the integer yyyymmdd; NULL stays NULL."""
    c = col_of(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(c), "month")


def trim_space(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalized_country(c: Column | str) -> Column:
    """Country text trimmed of outer white space and upper-cased."""
    return F.upper(trim_space(c))


def normalized_country_or_null(c: Column | str) -> Column:
    """As ``normalized_country``, with empty and the text NULL mapped to NULL."""
    n = normalized_country(c)
    return F.when((n == "") | (n == "NULL"), F.lit(None).cast("string")).otherwise(n)


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Exact price times quantity as DECIMAL(20,2); NULL if either is NULL."""
    return (col_of(price) * col_of(quantity).cast("decimal(20,0)")).cast("decimal(20,2)")
