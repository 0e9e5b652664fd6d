"""Dense surrogate keys 1..N in a global order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task
(``Exchange SinglePartition``), which does not survive a table of billions of
rows. Instead:

1. Sort the rows with a range-partitioned sort. A hash of the whole row is
   appended to the sort key, so rows tied on the key (one date, one customer
   id, or NULL) are spread over several ranges instead of piling into one task.
   Tied rows may take their numbers in any order, so the hash is harmless.
2. Tag each row with its partition index and its position inside the sorted
   partition, and cut the lineage with a reliable checkpoint in the cluster's
   shared checkpoint folder, so both later passes see the same layout even if
   an executor is lost and tasks rerun.
3. Count rows per partition (one row per partition, a table bounded by the
   number of partitions, not by the data), turn the counts into starting
   offsets with a running sum, and broadcast that tiny table back.

The key is offset + position + 1: exactly the numbering of a single global
``row_number()`` over the same order.

When rows sharing a key are interchangeable, :func:`numbered_copies` is
cheaper still: it numbers the per-key counts and expands them, without
sorting the rows at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import spread
from starmart.session import cut_lineage

_POSITION_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_dense_key(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Append ``name`` (BIGINT) numbering all rows 1..N by ``order_by``.

    Rows that tie on ``order_by`` take consecutive numbers in an arbitrary
    order among themselves. Spell the null order into ``order_by``
    (for example ``F.asc_nulls_last("id")``).
    """
    columns = df.columns
    spread = F.xxhash64(*[F.col(c) for c in columns]).alias("_dk_spread")
    positioned = (
        df.select(*columns, spread)
        .sort(*order_by, F.col("_dk_spread"))
        .withColumn("_dk_part", F.spark_partition_id())
        .withColumn("_dk_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)))
        .drop("_dk_spread")
    )
    positioned = cut_lineage(positioned)

    before = Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("_dk_part").agg(F.count(F.lit(1)).alias("_dk_rows"))
        .select("_dk_part", F.coalesce(F.sum("_dk_rows").over(before), F.lit(0)).alias("_dk_offset"))
    )
    return (
        positioned.join(F.broadcast(offsets), "_dk_part")
        .select(*columns, (F.col("_dk_offset") + F.col("_dk_pos") + F.lit(1)).cast("bigint").alias(name))
    )


def numbered_copies(df: DataFrame, name: str, key: str, order_by: Sequence[Column],
                    chunk: int = 1 << 20, attributes: Sequence[Column] = ()) -> DataFrame:
    """Number rows 1..N by ``key`` when rows sharing a key are interchangeable.

    For outputs where every row with the same ``key`` carries the same values
    (a calendar row per invoice date, say), the rows need not be sorted at
    all: they are counted per key with a map-side combined aggregate, the
    counts (one row per distinct key) are numbered in ``order_by`` order, and
    each key's range of numbers is expanded back into rows. A key holding
    many rows is expanded in pieces of at most ``chunk`` rows, spread over
    tasks, so no task generates a hot key's rows alone.

    The counts are numbered by a window in one partition, so use this where
    the number of distinct keys is bounded (calendar dates, not customer ids).

    Returns ``key``, ``attributes`` and ``name`` with exactly one row per input row.
    Attributes are named columns made from ``key``, once for all of its copies.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_nc_rows"))
    before = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "_nc_rows",
                           F.coalesce(F.sum("_nc_rows").over(before), F.lit(0)).alias("_nc_start"))
    pieces = starts.select(
        key, "_nc_rows", "_nc_start",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_nc_rows") - 1) / chunk).cast("long")))
        .alias("_nc_piece"))
    first = (F.col("_nc_start") + F.col("_nc_piece") * chunk + 1).cast("bigint")
    last = F.least(F.col("_nc_start") + (F.col("_nc_piece") + 1) * chunk,
                   F.col("_nc_start") + F.col("_nc_rows")).cast("bigint")
    kept = df.select(key, *attributes).columns
    return (spread(pieces.select(*pieces.columns, *attributes), key, "_nc_piece")
            .select(*kept, F.explode(F.sequence(first, last)).alias(name)))
