"""Catalog writes of the batch run: namespaces and tables.

These are the only functions besides the loaders that change stored state.
They use Spark's catalog (``saveAsTable``, ``DROP ... IF EXISTS``), so the same
calls work against any catalog the session is configured with.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def reset_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Empty and recreate a namespace so a rerun never doubles its tables.

    ``name`` has no default on purpose: this drops every table in it.
    """
    if not name:
        raise ValueError("an explicit namespace name is required")
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE {_quote(name)}{where}")


def replace_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty typed table, discarding an older one of that name."""
    spark.createDataFrame([], schema).write.mode("overwrite").saveAsTable(name)


def load_table(df: DataFrame, name: str, key: str | None = None) -> None:
    """Write a typed source table, replacing an older one of that name, in one pass.

    With a ``key``, rows are stored in buckets by it, one sorted file for each. Tables
    written alike are joined on the key where they lie, without a shuffle.
    """
    if key is None:
        df.write.mode("overwrite").saveAsTable(name)
        return
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a stored table, matching columns by name."""
    target = df.sparkSession.table(name)
    df.select([F.col(f.name).cast(f.dataType) for f in target.schema.fields]) \
        .write.mode("append").saveAsTable(name)


def literal_rows(spark: SparkSession, schema: T.StructType,
                 rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Caller-supplied rows given by column name; columns not given are NULL.

    Values are kept exactly as given (text keeps its quotes, case and spaces).
    """
    known = {f.name for f in schema.fields}
    for row in rows:
        unknown = set(row) - known
        if unknown:
            raise ValueError(f"unknown columns {sorted(unknown)}")
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows],
                                 schema)


def insert_rows(spark: SparkSession, table: str, rows: Sequence[Mapping[str, object]]) -> None:
    """Append literal rows to ``table`` by column name, with no duplicate check."""
    if not rows:
        return
    append_table(literal_rows(spark, spark.table(table).schema, rows), table)


def create_table_as(df: DataFrame, name: str) -> None:
    """Materialise a query as a new catalog table; fails if the table exists."""
    df.write.mode("errorifexists").saveAsTable(name)


def write_new(df: DataFrame, path: str) -> None:
    """Materialise a query as new Parquet files at ``path``; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)


class StoredTable:
    """A table in a folder that is replaced as a whole, by results computed from it.

    Each version has a folder of its own and counts once it is listed, after its
    write has ended. A stopped write therefore leaves the version before it in
    force. Older versions stay; whoever owns the folder decides when they go.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _newest(self):
        try:
            return self.spark.read.parquet(f"{self.folder}/versions").orderBy(F.desc("version")).first()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self) -> DataFrame | None:
        """The newest version; None before the first."""
        newest = self._newest()
        return self.spark.read.parquet(f"{self.folder}/{newest.path}") if newest else None

    def outdated(self, keep: int = 1) -> list[str]:
        """Folders of all but the newest ``keep`` versions, to delete once nobody reads them any more."""
        if self._newest() is None:
            return []
        listed = self.spark.read.parquet(f"{self.folder}/versions").orderBy(F.desc("version")).offset(keep)
        return [f"{self.folder}/{row.path}" for row in listed.collect()]

    def note(self) -> int:
        """The number kept with the newest version, 0 without one."""
        newest = self._newest()
        return newest.note if newest else 0

    def replace(self, df: DataFrame, note: int = 0) -> DataFrame:
        """Write ``df`` as the new version, with a number for the next writer."""
        newest = self._newest()
        path = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{path}")
        (self.spark.createDataFrame([(newest.version + 1 if newest else 1, path, note)], "version long, path string, note long")
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/versions"))
        return self.spark.read.parquet(f"{self.folder}/{path}")

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows to the newest version. A stopped write may have added some of them."""
        path = f"{self.folder}/{self._newest().path}"
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)


def size_of(df: DataFrame) -> str:
    """A name for a table's number of rows only, which Parquet files state without being read."""
    return f"{df.count()}:"


def content_of(df: DataFrame) -> str:
    """A short name for the rows of a table: equal for equal rows in any order, repeats counted, NULLs equal."""
    present = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in df.columns])
    found = df.select(F.xxhash64(present, *df.columns).cast("decimal(20,0)").alias("_h")).agg(
        F.count("*").alias("n"), F.sum("_h").cast("string").alias("sum")).first()
    return f"{found['n']}:{found['sum']}"


class StepRecord:
    """Tables written by the steps of a repeated run, each with a name for what the step read.

    A step that has already ended with the same input isn't run again, so a stopped run goes on
    from its last finished table. Tables are written to folders of their own and count once they
    are recorded. Different steps may run at the same time.
    """

    SCHEMA = "number long, step string, input string, path string, content string, columns string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.recording = Lock()  # one step at a time adds to the files of the record

    def finished(self) -> DataFrame:
        """One row for each finished step and input."""
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/steps")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.SCHEMA)

    def newest(self, step: str, **wanted: str):
        """The last record of a step, with its ``content`` and ``path``; None before the first."""
        rows = self.finished().where(F.col("step") == step)
        for column, value in wanted.items():
            rows = rows.where(F.col(column) == value)
        return rows.orderBy(F.desc("number")).first()

    def table(self, record) -> DataFrame:
        return self.spark.read.schema(record["columns"]).parquet(f"{self.folder}/{record['path']}")

    def done(self, step: str, input: str, make: Callable[[], DataFrame], named: Callable[[DataFrame], str] = content_of):
        """The record of a step over this input, which runs only if there is none yet.

        ``named`` makes its ``content`` from the written rows.
        """
        found = self.newest(step, input=input)
        if found is None:
            made, path = make(), f"tables/{step}/{uuid.uuid4().hex}"
            made.write.parquet(f"{self.folder}/{path}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in made.schema.fields)
            content = named(self.spark.read.schema(columns).parquet(f"{self.folder}/{path}"))
            with self.recording:
                number = (self.finished().agg(F.max("number")).first()[0] or 0) + 1
                (self.spark.createDataFrame([(number, step, input, path, content, columns)], self.SCHEMA)
                 .coalesce(1).write.mode("append").parquet(f"{self.folder}/steps"))
            found = self.newest(step, input=input)
        return found


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop the listed tables, ignoring names that do not exist."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
