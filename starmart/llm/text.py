"""Small column and batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_folder

# A word is a run of characters other than space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array, without empty strings."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    A column named inside a lambda may be inlined by the optimizer and then be
    computed again for every element; a lambda variable never is.
    """
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    For rows that hold whole texts this takes a fraction of a checkpoint's space.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_chunks(texts: list[str], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``limit`` characters each, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
