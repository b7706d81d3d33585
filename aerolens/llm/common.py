"""Small helpers of the corpus operators: shipping Python to executors, saved intermediate tables, word rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.session import ship_package, work_dir

# A word is a run of characters other than space and \t \n \v \f \r; bytes.split() cuts at the same six.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def map_batches(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    What follows then starts from files that outlive any executor, and is never computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The table, saved with a ``number`` of each row beside its ``row``.

    Wherever decisions are joined back to rows, they go by this number: ids may be null or repeated, and hashes of
    rows may collide.
    """
    return saved(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), name)


def row_hash(row: str, columns: list[str]) -> Column:
    """A hash of a struct column's fields that tells a null from a missing value; for chance and order, not as a key."""
    fields = [F.col(f"`{row}`.`{c}`") for c in columns]
    return F.xxhash64(*[part for f in fields for part in (f.isNull(), f)])


def hash_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About a fifth more than ``rows`` rows of a table, chosen by a hash of the columns; all if it has no more.

    Ordering and limiting this sample costs the same at any size of the table.
    """
    share = 1.2 * rows / max(df.count(), 1)
    return df.where(F.pmod(F.xxhash64(*columns, F.lit("sample")), F.lit(1 << 32)) < F.lit(share * (1 << 32)))
