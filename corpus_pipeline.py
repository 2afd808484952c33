"""From raw documents to packed training sequences.

``run`` applies the stages in order. Every stage gets what the one before kept, and its result is written
as Parquet and read again, so that a lost executor never sends the job back further than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.mixing import mix_documents
from arrears.llm.packing import pack_documents, tokenizer_path
from arrears.llm.simhash import keep_one_of_each_group
from arrears.llm.suffix_dedup import remove_repeats
from arrears.llm.tables import documents, read
from arrears.llm.toxicity import REJECT_FROM, fit_from_labels, severity
from arrears.session import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the severity model, fitted on the folder's labels, rejects."""
    model = fit_from_labels(docs, read(spark, folder, "labels"))
    return docs.filter(severity(F.col("text"), model) < REJECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of the texts that occur in earlier ones, and count the characters anew."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the source targets ask for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; one row per piece, with its token ids."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result stays in a folder of its own under the session's output folder.

    The result of every other stage is deleted once the next one is written.
    """
    own = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs, before = documents(spark, folder), None
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{own}/{name}")
        docs = spark.read.parquet(f"{own}/{name}")
        if before:
            _delete(spark, before)
        before = f"{own}/{name}"
    return docs
