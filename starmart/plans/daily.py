"""Daily upkeep after deliveries: the sources, the star and the dashboard reports.

Each run merges the delivered invoices and customers into the stored tables and rebuilds only
what they change. Finished steps are recorded with a name for what they read, so a
stopped run goes on where it ended, and a run without news writes nothing.

Each ``<name>_job(spark, root, folder)`` reads the source tables below ``root`` and keeps its state
in ``folder``, by default one for each ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import feeds, refresh
from starmart.session import state_folder
from starmart.sources.catalog import StepRecord, content_of, size_of
from starmart.sources.tables import Sources, source_version

# Sources that deliveries change: key, columns, and the accepted rows of the deliveries.
MERGED = {
    "invoice": ("InvoiceId", feeds.INVOICE_COLUMNS, feeds.loaded_invoices),
    "buyer": ("CustomerId", feeds.CUSTOMER_COLUMNS, feeds.loaded_customers),
}


class MergedSources:
    """The source tables with all deliveries seen so far merged into invoices and customers.

    ``given`` are the tables as they stand below ``root``. Merges go on from the
    state of the last run, as long as the given table is the same.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.given = Sources(spark, root)
        self.record = StepRecord(spark, folder)
        self.content: dict[str, tuple[str, str]] = {}  # names for the rows given and merged
        self.merged: dict[str, DataFrame] = {}
        self.files = {name: source_version(spark, root, name) for name in schemas.SOURCES}
        deliveries = source_version(spark, root, "staged_lines")
        for name, (key, columns, feed) in MERGED.items():
            step = f"{name}-{self.files[name]}"
            before = self.record.newest(step)
            rows = self.record.table(before) if before else getattr(self.given, name)
            after = self.record.done(step, deliveries, lambda: feeds.upsert_latest(
                rows, feed(spark, root, f"merged_{name}"), key, columns))
            given = self.record.done(f"{step}-given", "", lambda: spark.createDataFrame(
                [(content_of(getattr(self.given, name)),)], "content string"))
            self.content[name] = self.record.table(given).first()[0], after["content"]
            self.merged[name] = self.record.table(after)

    def table(self, name: str) -> DataFrame:
        """A source table with its deliveries."""
        return self.merged[name] if self.changed(name) else getattr(self.given, name)

    def at(self, name: str, content: str) -> DataFrame:
        """Invoices or customers as given or after an earlier run, by the name of their rows."""
        if content == self.content[name][0]:
            return getattr(self.given, name)
        return self.record.table(self.record.newest(f"{name}-{self.files[name]}", content=content))

    def changed(self, *names: str) -> bool:
        """Whether the rows of any of these tables differ from those given."""
        return any(self.content[n][0] != self.content[n][1] for n in names if n in self.content)

    def input(self, names: tuple[str, ...], merged: bool) -> str:
        """A name for what a step over these tables reads."""
        return " ".join(self.content[n][merged] if n in self.content else self.files[n] for n in names)


def rows_of(content: str) -> int:
    return int(content.split(":")[0])


def star_refresh_from_feed(sources: MergedSources, spark: SparkSession) -> DataFrame:
    """Rows of every source and star table before and after the deliveries, and whether it was rebuilt.

    A star table is rebuilt only if the rows of a source it reads have changed. Several are built at the same time.
    """
    out = []
    for name in schemas.SOURCES:
        before, after = sources.content.get(name, [f"{getattr(sources.given, name).count()}:"] * 2)
        out.append((name, rows_of(before), rows_of(after), sources.changed(name)))
    stars = {}

    def build(name: str) -> None:
        reads = refresh.STAR_READS[name]
        before, after = [sources.record.done(name, sources.input(reads, merged), lambda: refresh.star_table(name, table), size_of)
                         for merged, table in ((False, lambda n: getattr(sources.given, n)), (True, sources.table))]
        stars[name] = name, rows_of(before["content"]), rows_of(after["content"]), sources.changed(*reads)

    refresh.run_concurrently([lambda name=name: build(name) for name in refresh.STAR_READS])
    out += [stars[name] for name in refresh.STAR_READS]
    return spark.createDataFrame(out, "table_name string, rows_before long, rows_after long, rebuilt boolean")


# ---------------------------------------------------------------- jobs


def daily_sources(spark: SparkSession, root: str, folder: str | None) -> MergedSources:
    """The sources with their deliveries, as all daily jobs over ``root`` share them."""
    return MergedSources(spark, root, folder or state_folder(spark, "daily", root))


def star_refresh_from_feed_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return star_refresh_from_feed(daily_sources(spark, root, folder), spark)
