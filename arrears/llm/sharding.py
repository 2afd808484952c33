"""Sharding by global byte-size prefix sums: contiguous shards of nearly equal bytes.

The rows are ordered by a key and dealt to ordered parts. The byte total of every part (one small row
each) gives the bytes before it; a running sum inside the part gives each row its global byte offset; and
the offsets are cut at equal targets. No step sees all rows in one task, and a shard's bytes differ from
the target by at most one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.tables import documents, ordered_parts, utf8
from arrears.session import stored

#: Bytes that a stored record takes besides its text.
RECORD_BYTES = 16


def byte_balanced_shards(rows: DataFrame, order_by: str, size: str, n_shards: int, parts: int = 256) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards - 1``) and ``slot``, the place in the shard, gapless from 0.

    Pass only the columns that identify a row: the result is stored once in the checkpoint folder.
    Shards are contiguous in ``order_by`` (nulls last); rows with equal keys may stand in any, repeatable
    order, and rows that are equal altogether are interchangeable. A null size counts as 0. Sizes are
    whole numbers; if all are 0, every row goes to the first shard. An empty table gives an empty result.
    """
    names = rows.columns
    row = rows.select(F.struct(*names).alias("row"), F.col(order_by).alias("key"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"), F.xxhash64(*names).alias("tie"))
    keyed = row.withColumn("part", ordered_parts(row.select("key", "tie"), "key", parts))
    totals = keyed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"),
    )
    in_part = Window.partitionBy("part").orderBy(F.col("key").asc_nulls_last(), "tie")
    placed = (
        keyed.withColumn("end", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(in_part) - 1)
        .join(F.broadcast(before), "part")  # one row a part
        .withColumn("middle_twice", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"))
        .select(
            "row",
            (F.col("rows_before") + F.col("nth")).alias("nth"),
            F.coalesce(F.least(F.lit(n_shards - 1), F.expr(f"middle_twice * {n_shards} div greatest(2 * total, 1)")), F.lit(0)).cast("int").alias("shard"),
        )
    )
    placed = stored(placed)
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))  # one row a shard


def write_shards(docs: DataFrame, path: str, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``docs`` to ``path`` as one folder ``shard=N`` for each shard, in the order of their slots. Ids must be unique."""
    sizes = docs.select(F.col(id_column).alias("id"), (F.octet_length(utf8(F.col(text_column))) + RECORD_BYTES).alias("size"))
    places = byte_balanced_shards(sizes, "id", "size", n_shards).select("id", "shard", "slot")
    (
        docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"))
        .join(places, "id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .select("doc.*", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """The shard and slot of every document of the folder, with the size and checksum of its text."""
    text = utf8(F.col("text"))
    sizes = documents(spark, folder).select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = byte_balanced_shards(sizes, "doc_id", "size", n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
