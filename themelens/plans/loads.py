"""Stores that grow load by load, without reading again what they hold already.

A store is a folder of tables. Every load writes its rows into folders of its own and is entered in
the store's list of loads last, so readers see all of a load or nothing of it, and one that was
stopped half-way leaves nothing behind but unread files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import distinct_deliveries
from ..operators.partitioning import BROADCAST_MAX_KEYS, broadcast_if_small, keep_matches
from ..session import stored

_LIST = "_loads"
DELIVERY = "event_id long, loaded_at timestamp"


def _loads(spark: SparkSession, store: str) -> list[str]:
    """Ids of the finished loads, in order; one short row per load."""
    path = os.path.join(store, _LIST)
    # An empty append makes the list, and leaves one that is there already as it is.
    spark.createDataFrame([], "load string, place int").write.mode("append").parquet(path)
    return [r.load for r in spark.read.schema("load string, place int").parquet(path).orderBy("place").collect()]


def new_load() -> str:
    """An id for a load that is about to write its tables."""
    return f"l{uuid.uuid4().hex}"


def written(store: str, name: str, load: str, rows: DataFrame) -> DataFrame:
    """``rows`` as ``load`` has written them to the table ``name``, which other readers see once the load is published."""
    path = os.path.join(store, name, f"load={load}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(store: str, tables: dict[str, DataFrame], load: str | None = None) -> None:
    """Adds the rows of ``tables`` to the store's tables of those names, all of them at once.

    So are the tables that ``load`` has written already.
    """
    spark, load = next(iter(tables.values())).sparkSession, load or new_load()
    place = len(_loads(spark, store))
    for name, rows in tables.items():
        written(store, name, load, rows)
    spark.createDataFrame([(load, place)], "load string, place int").write.mode("append").parquet(os.path.join(store, _LIST))


def read(spark: SparkSession, store: str, name: str, schema: str, last_only: bool = False) -> DataFrame:
    """A table of the store, as written by all loads or by the last one; a column ``load`` tells which one wrote a row."""
    loads = _loads(spark, store)[-1 if last_only else 0:]
    if not loads:
        return spark.createDataFrame([], schema)
    fields = T.StructType.fromDDL(schema)
    written = [f for f in fields if f.name != "load"]
    table = spark.read.schema(T.StructType([*written, T.StructField("load", T.StringType())])).parquet(os.path.join(store, name))
    return table.where(F.col("load").isin(loads)).select(*fields.names)


def new_deliveries(calls: DataFrame, store: str) -> DataFrame:
    """``event_id, loaded_at`` of deliveries that the store's table ``deliveries`` doesn't list yet, once each, and their ``copies``."""
    on = ["event_id", "loaded_at"]
    seen = read(calls.sparkSession, store, "deliveries", DELIVERY)
    return stored(calls.groupBy(*on).agg(F.count("*").alias("copies")).join(seen, on, "left_anti"), "new-deliveries")


def calls_of(calls: DataFrame, keys: DataFrame, store: str) -> DataFrame:
    """The calls of ``keys``, their deliveries that ``store`` doesn't list yet, copies once.

    Only the span of time in which they were loaded is read. In a first load all are new. A later load is
    mostly a small part of the table, so its calls are stored and the table isn't read for them again. Where too
    many are new to broadcast them, those that the store lists are left out instead, so that no transcripts
    are shuffled to find the new ones.
    """
    spark, on = calls.sparkSession, ["event_id", "loaded_at"]
    loaded = F.unix_micros("loaded_at")
    n, first, last = keys.agg(F.count("*"), F.min(loaded), F.max(loaded)).first()
    new = calls.where(F.col("loaded_at").between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)]))
    if _loads(spark, store):
        if n <= BROADCAST_MAX_KEYS:
            new = stored(keep_matches(new, keys, on), "new-calls")
        else:
            new = new.join(broadcast_if_small(read(spark, store, "deliveries", DELIVERY), BROADCAST_MAX_KEYS), on, "left_anti")
    return distinct_deliveries(new, keys.where("copies > 1"))
