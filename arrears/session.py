"""Session helpers: the shared folder for checkpoints and written tables.

Lineage is cut, and job outputs are written, under the folder that the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local-mode session (tests, a laptop) that lacks it gets a
fresh folder of its own, because a machine-local folder is not visible to the
executors of a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.arrears.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    Raises on a cluster session that names no folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="arrears-checkpoint-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder that receives written tables: ``spark.arrears.output.dir``, else a ``tables`` folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/tables"


def free_finished_steps(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    Spark does so once the driver's garbage collector has found their plans unused, so a collection is
    asked for: a job of many steps then takes the disk of its largest step, not of all of them.
    """
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, its lineage cut.

    For a result read more than once in one job (a scalar bound and the rows
    it applies to, or the passes of an iterative fit): it is computed once,
    and a lost executor recovers from the stored copy.
    """
    checkpoint_root(df.sparkSession)
    copy = df.checkpoint(eager=True)
    free_finished_steps(df.sparkSession)
    return copy


def stored_columns(df: DataFrame) -> DataFrame:
    """As ``stored``, but kept as Parquet: for wide rows of numbers, which compress to a fraction of a checkpoint's size.

    The rows may come back in fewer or more partitions.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/arrears-stored/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path, compression="zstd")
    free_finished_steps(spark)
    return spark.read.parquet(path)
