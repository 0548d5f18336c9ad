"""Pieces the corpus operators share: words of a text, saved intermediate tables, sized broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import checkpoint_dir

#: The characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
#: A table is broadcast only when it is known to take at most this many bytes.
BROADCAST_BYTES = 16 << 20
#: Rows given to Python at once are limited by their size as well as their number.
ARROW_BATCH_BYTES = 8 << 20


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than white space; null has none."""
    return F.array_remove(F.split(whole_text(text), f"[{SPACES}]+"), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read back: computed once, and safe when
    executors are lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """A saved table marked for broadcast if its rows fit the broadcast limit, else left to a shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def small_batches(spark: SparkSession) -> None:
    """Bound the bytes of a batch sent to Python, so that long texts don't pile up in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
