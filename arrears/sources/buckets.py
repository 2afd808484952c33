"""Parquet tables whose rows are dealt into buckets by a key, so that work by this key needs no shuffle.

Spark keeps the number of buckets in its catalog, not in the files. The tables are therefore
declared in the session's catalog when they are written or read, over files in a folder of their own;
dropping such a declaration leaves the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Name of the key in the files. Under a name of its own it loses the table's name when it is read, and only then does
#: Spark see that the rows of several tables, put together by a union, still lie in the same buckets.
STORED_KEY = "bucket_key"


def _declared(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> str:
    name = f"arrears_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{STORED_KEY if f.name == key else f.name}` {f.dataType.simpleString()}" for f in schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (compression 'zstd') CLUSTERED BY ({STORED_KEY}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def write_bucketed(df: DataFrame, path: str, schema: StructType, key: str, buckets: int, busy_keys: bool = False) -> None:
    """Write ``df`` to the new folder ``path``, one file for each bucket.

    A writing task sorts its rows by bucket, so it holds them all. With ``busy_keys``, for tables in which one key may
    have a large share of the rows, Spark divides a large bucket among several tasks, each of which writes a file of it.
    """
    name = _declared(df.sparkSession, path, schema, key, buckets)
    dealt = df.hint("rebalance", buckets, F.col(key)) if busy_keys else df.repartition(buckets, key)
    dealt.write.insertInto(name)


def bucketed_table(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` wrote to ``path``."""
    table = spark.table(_declared(spark, path, schema, key, buckets))
    return table.select(*[F.col(STORED_KEY).alias(key) if f.name == key else F.col(f.name) for f in schema])
