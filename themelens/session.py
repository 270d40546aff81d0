"""Spark session defaults for the theme jobs.

The jobs do not depend on the session time zone (call dates are derived from the
instant), but UTC sessions make displayed timestamps agree with the data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "themelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above; ``master`` is left to the launcher unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Written tables and streaming checkpoints live under it, so they survive the loss
    of any executor. Raises when neither is set.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables and checkpoints")
        # A single-machine session has no shared folder to name; a fresh local one serves.
        value = tempfile.mkdtemp(prefix="themelens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root, for one run's written tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    The plan behind it ends there: later steps neither repeat its work nor depend on
    the executors that did it. The copy carries no partitioning, so a join on a hot
    key shuffles both sides and adaptive execution can split that key.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``row, doc``: every row of ``df`` as a struct, beside a number that no other row has.

    Written once, so that a row has the same number whenever it is read.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)
