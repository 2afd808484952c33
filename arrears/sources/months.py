"""Tables kept by calendar month, of which a new delivery rewrites only the months that it changes.

A delivery is complete: it holds all months again, most of them unchanged. Each month is compared with the stored
one by a checksum over its rows in any order; months that differ are written to a folder of the load's own. What is
current is a small table of states, one row for each table and month with the folder of its files, written
last. Until then readers see the state before, so a load that stopped halfway changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.sources.sink import complete_runs, mark_complete, run_folder

STATE = "table string, period date, rows bigint, checksum string, path string, rewritten boolean, fields string"


class Dated(NamedTuple):
    """A delivered table, the date column that deals its rows to months, and columns that do not count as changes."""

    rows: DataFrame
    date: str
    ignored: Sequence[str] = ()


def _month(date: str) -> Column:
    return F.trunc(date, "MM")


def _checksums(table: Dated) -> DataFrame:
    """One row for each month: two sums of row hashes, so that repeated rows count and their order does not."""
    counted = [x for c in table.rows.columns if c not in table.ignored for x in (F.col(c).isNull(), F.col(c))]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *counted).cast("decimal(20,0)")).cast("string")
    return table.rows.groupBy(_month(table.date).alias("period")).agg(F.count("*").alias("rows"), F.concat_ws(":", total(1), total(2)).alias("checksum"))


def state(spark: SparkSession, store: str) -> DataFrame:
    """The months stored now: table, period (null: undated rows), rows, checksum, path, and whether the last load wrote it."""
    loads = complete_runs(spark, f"{store}/loads", "state")
    return spark.read.schema(STATE).parquet(f"{loads[-1]}/state") if loads else spark.createDataFrame([], STATE)


def load_months(spark: SparkSession, store: str, tables: dict[str, Dated]) -> DataFrame:
    """Bring the delivered tables into ``store`` and return its new state.

    A month that the delivery no longer holds is no longer stored. Tables that are not delivered stay as
    they are. The driver handles one row for each table and month.
    """
    before = {(r["table"], r["period"]): r for r in state(spark, store).collect()}
    load = run_folder(f"{store}/loads")
    rows = [tuple(r)[:5] + (False, r["fields"]) for (name, _), r in before.items() if name not in tables]
    for name, table in tables.items():
        fields = table.rows.schema.json()
        months = {r["period"]: r for r in _checksums(table).collect()}
        same = {m for m, r in months.items() if (old := before.get((name, m))) and (old["checksum"], old["rows"], old["fields"]) == (r["checksum"], r["rows"], fields)}
        changed = [m for m in months if m not in same]
        if changed:
            month = _month(table.date)
            wanted = month.isin([m for m in changed if m]) | (month.isNull() if None in changed else F.lit(False))
            # Rebalancing gives each month few files and splits one that holds most rows.
            dealt = table.rows.filter(wanted).withColumn("stored_month", F.coalesce(month.cast("string"), F.lit("undated"))).hint("rebalance", "stored_month")
            dealt.write.partitionBy("stored_month").parquet(f"{load}/{name}")
        for m, r in months.items():
            path = before[name, m]["path"] if m in same else f"{load}/{name}/stored_month={m or 'undated'}"
            rows.append((name, m, r["rows"], r["checksum"], path, m not in same, fields))
        if not months:
            rows.append((name, None, 0, None, None, False, fields))
    spark.createDataFrame(rows, STATE).coalesce(1).write.parquet(f"{load}/state")
    mark_complete(spark, load)
    return state(spark, store)


def read_months(spark: SparkSession, store: str, name: str, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """The stored rows of a table; with ``first`` or ``last``, only files of months from and up to these days are read, and no undated rows."""
    own = state(spark, store).filter(F.col("table") == name)
    fields = own.select("fields").first()
    if fields is None:
        raise FileNotFoundError(f"{store} holds no table {name}")
    if first:
        own = own.filter(F.col("period") >= F.trunc(F.lit(first), "MM"))
    if last:
        own = own.filter(F.col("period") <= F.lit(last))
    paths = [r["path"] for r in own.filter("path IS NOT NULL").select("path").collect()]
    schema = StructType.fromJson(json.loads(fields["fields"]))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
