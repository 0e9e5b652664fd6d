"""Exact top-n rows per group without sorting a hot group in one task.

A window ``row_number() over (partition by g order by ...)`` sorts every
row of a group inside one task; a group holding a third of the data would
stall the job. Instead rows are first ranked within ``(group, salt)`` where
the salt is a hash of the row's tie-breaking key, and only each salt bucket's
best ``n`` rows survive. The final window then ranks at most
``n * salt_buckets`` rows per group. Any row of the true top ``n`` is in the
top ``n`` of its own bucket, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank", salt_on: Sequence[str] | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must break every tie)."""
    salt_cols = list(salt_on or df.columns)
    salted = df.withColumn("_topn_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_topn_salt").orderBy(*order)
    survivors = (salted.withColumn("_topn_local", F.row_number().over(local))
                 .where(F.col("_topn_local") <= n).drop("_topn_local", "_topn_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_name, F.row_number().over(final))
            .where(F.col(rank_name) <= n))
