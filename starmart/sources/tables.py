"""Reading the store's source tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` below ``root``. Columns are selected and
cast to the declared schema, so the column pruning and filter pushdown of later
plans reach the Parquet scan, and a file written with narrower types still
yields the declared ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table typed by its declared schema."""
    schema = schemas.SOURCES.get(name) or (
        schemas.STAGED_LINES if name == "staged_lines" else None)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def source_version(spark: SparkSession, root: str, name: str) -> str:
    """A short name for the present files of a source table: it changes when a file is replaced, added or removed.

    Only names, sizes and times of the files are read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{name}.parquet")
             .select("path", "length", "modificationTime"))
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return f"{found['n']}-{(found['hash'] or 0) & (1 << 64) - 1:016x}"


@dataclass(frozen=True)
class Sources:
    """Lazy handles on the eleven source tables (and the landing area)."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES or name == "staged_lines":
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.root, name) for name in schemas.SOURCES}
