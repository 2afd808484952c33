"""Table sinks: every run writes to a folder of its own, so earlier results stay readable.

A run's tables lie side by side in ``{out}/{run}``. The run counts once its marker is written, after the last
table, so tables of different runs never mix and a run that stopped halfway is never seen. ``latest``
finds the newest complete copy of a table. Pruning old runs is left to the operator.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as an object of it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def run_folder(out: str) -> str:
    """A new folder name under ``out``; names ascend with time."""
    return f"{out.rstrip('/')}/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, p = file_system(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(p, False).close()


def complete_runs(spark: SparkSession, out: str, holding: str = "") -> list[str]:
    """The complete run folders under ``out``, oldest first; only those that hold the table ``holding``, if given."""
    fs, p = file_system(spark, f"{out.rstrip('/')}/*/{COMPLETE_MARKER}")
    runs = sorted(str(status.getPath().getParent()) for status in fs.globStatus(p) or [])
    return [r for r in runs if not holding or fs.exists(file_system(spark, f"{r}/{holding}")[1])]


def write_tables(tables: dict[str, DataFrame], out: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the tables as one run under ``out``; returns the path of each."""
    if not tables:
        return {}
    run = run_folder(out)
    for name, df in tables.items():
        df.write.mode("error").format(fmt).save(f"{run}/{name}")
    mark_complete(next(iter(tables.values())).sparkSession, run)
    return {name: f"{run}/{name}" for name in tables}


def write_table(df: DataFrame, out: str, name: str, fmt: str = "parquet") -> str:
    """Write one table as a run of its own; returns its path."""
    return write_tables({name: df}, out, fmt)[name]


def latest(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The newest complete copy of the table ``name`` under ``out``. Raises if there is none."""
    runs = complete_runs(spark, out, name)
    if not runs:
        raise FileNotFoundError(f"no complete run under {out} holds {name}")
    return spark.read.parquet(f"{runs[-1]}/{name}")


def export_delimited(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write ``df`` as delimited text with a header to a new folder (scores with ``;``, decisions with ``,``)."""
    df.write.mode("error").csv(path, sep=sep, header=True)
    return path
