"""Relational building blocks shared by the star builds and reports.

They are thin on purpose: each is one or two DataFrame calls with the null
handling and tie-breaking spelled out, so every report sorts and cuts the same
way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, alias: str, of: str | None = None) -> DataFrame:
    """Rows per group of ``key`` (NULL is a group); with ``of``, its non-NULL values."""
    measure = F.count(F.lit(1)) if of is None else F.count(F.col(of))
    return df.groupBy(key).agg(measure.alias(alias))


def sort_desc(df: DataFrame, measure: str, tie_break: str, *,
              measure_nulls_first: bool = False) -> DataFrame:
    """Largest ``measure`` first; ties by ``tie_break`` ascending with NULL last."""
    m = F.desc_nulls_first(measure) if measure_nulls_first else F.desc_nulls_last(measure)
    return df.orderBy(m, F.asc_nulls_last(tie_break))


def top_k(df: DataFrame, measure: str, k: int, tie_break: str, *,
          measure_nulls_first: bool = False) -> DataFrame:
    """The ``k`` largest groups by ``measure``; planned as a top-k, not a full sort."""
    return sort_desc(df, measure, tie_break, measure_nulls_first=measure_nulls_first).limit(k)


def smallest_per_key(df: DataFrame, key: str, values: Sequence[str],
                     names: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key`` with the smallest non-NULL value of each column.

    Used to resolve lookups whose id matches several rows; the aggregate is
    combined map-side before the shuffle, so repeated ids cost little.
    """
    names = list(names or values)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.min(v).alias(n) for v, n in zip(values, names)]))


def project(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Pick, order and rename columns: ``{output_name: column}``."""
    return df.select([(F.col(c) if isinstance(c, str) else c).alias(a) for a, c in mapping.items()])


def expand_counts(df: DataFrame, count: str, index: str, chunk: int = 1 << 20) -> DataFrame:
    """One row per unit of ``count``, numbered 1..count in ``index``.

    Every row is cut into pieces of at most ``chunk`` copies, and the pieces are
    spread over tasks before they are expanded, so re-expanding a row repeated
    millions of times never falls to a single task.
    """
    keep = [c for c in df.columns if c != count]
    pieces = df.select(*keep, count, F.explode(
        F.sequence(F.lit(0), F.floor((F.col(count) - 1) / chunk).cast("long"))).alias("_xc_piece"))
    first = (F.col("_xc_piece") * chunk + 1).cast("bigint")
    last = F.least((F.col("_xc_piece") + 1) * chunk, F.col(count)).cast("bigint")
    return (spread(pieces, *keep, "_xc_piece")
            .select(*keep, F.explode(F.sequence(first, last)).alias(index)))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows over the session's shuffle partitions by ``columns``.

    The number is stated, so adaptive execution doesn't merge partitions that are
    small now and grow in the next step.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
