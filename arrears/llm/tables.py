"""Readers of the text tables in a folder, and small helpers the operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED_WORD = "[^\\x20\\x09-\\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents")


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes, a null text as none."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def binary_search(sorted_bounds: list, value: Column) -> Column:
    """How many of the ascending ``sorted_bounds`` lie below ``value``, in log2(n) comparisons a row.

    A null value counts as above all bounds.
    """
    if not sorted_bounds:
        return F.lit(0)
    bounds, n = F.array(*[F.lit(b) for b in sorted_bounds]), len(sorted_bounds)
    step, steps = 1 << (n.bit_length() - 1), []
    while step:
        steps.append(F.lit(step))
        step >>= 1
    found = F.aggregate(
        F.array(*steps),
        F.lit(0),
        lambda at, s: F.when((at + s <= n) & (F.try_element_at(bounds, F.least(at + s, F.lit(n))) < value), at + s).otherwise(at),
    )
    return F.when(value.isNull(), F.lit(n)).otherwise(found)


def range_bounds(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts - 1`` distinct ascending values that cut the rows into ranges of about equal counts."""
    shares = [k / parts for k in range(1, parts)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(column, shares, 20 * parts).alias("b")).first()["b"]
    return sorted(set(found or []))


def ordered_parts(df: DataFrame, column: str, parts: int, slices: int = 32) -> Column:
    """A part number for each row, ascending with ``column`` (nulls last), with about equal row counts.

    A value that fills whole parts by itself is dealt to ``slices`` parts of its own by a hash of the
    row, so no part grows with the most frequent value. At most ``parts * (slices + 1)`` numbers occur.
    """
    bounds = range_bounds(df, column, parts)
    shares = df.agg(F.percentile_approx(column, [k / (4 * parts) for k in range(1, 4 * parts)], 80 * parts).alias("b")).first()["b"] or []
    frequent = sorted({a for a, b in zip(shares, shares[3:]) if a == b})
    part, value = binary_search(sorted({*bounds, *frequent}), F.col(column)), F.col(column)
    own = value.isNull() | (value.isin(frequent) if frequent else F.lit(False))
    slice_ = F.when(own, 1 + F.pmod(F.xxhash64(*df.columns), F.lit(slices))).otherwise(0)
    return part.cast("long") * (slices + 1) + slice_


def text_batches(batches: Iterable, columns: tuple[str, ...]) -> Iterator[tuple[list, ...]]:
    """Python lists of the named columns of each Arrow batch."""
    for batch in batches:
        yield tuple(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in columns)
