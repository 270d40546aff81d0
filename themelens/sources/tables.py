"""Readers for the six input tables and a bundle that carries them together.

A table location is either a Parquet path or a table name in the catalog; each
reader applies the declared schema so downstream code never depends on inference.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas

TABLE_NAMES = ("calls", "opportunities", "accounts", "user_snapshots", "user_roles", "theme_lexicon")


def _read(spark: SparkSession, src: str, schema) -> DataFrame:
    if "/" in src or src.endswith(".parquet"):
        return spark.read.schema(schema).parquet(src)
    return spark.table(src).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def scan_calls(spark: SparkSession, src: str, sentence_fields: tuple[str, ...] | None = None) -> DataFrame:
    """Calls with nested transcripts and attendees.

    ``sentence_fields`` narrows the sentence struct to the named fields, which is how
    the theme jobs avoid decoding speaker names and block offsets they never use.
    """
    return _read(spark, src, schemas.calls_schema(sentence_fields))


def scan_opportunities(spark: SparkSession, src: str) -> DataFrame:
    """Deals: one row per deal, with stale copies possible."""
    return _read(spark, src, schemas.OPPORTUNITIES)


def scan_accounts(spark: SparkSession, src: str) -> DataFrame:
    """Accounts with their sub-region."""
    return _read(spark, src, schemas.ACCOUNTS)


def scan_user_snapshots(
    spark: SparkSession, src: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Daily role snapshots, restricted to ``date`` in ``[start, end]`` (both ends included).

    The bound is a plain comparison on ``date``, so it prunes date partitions of a
    partitioned table and reaches Parquet as a pushed filter otherwise.
    """
    df = _read(spark, src, schemas.USER_SNAPSHOTS)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def scan_user_roles(spark: SparkSession, src: str) -> DataFrame:
    """The role lookup: segment, region and motion per role name."""
    return _read(spark, src, schemas.USER_ROLES)


def scan_theme_lexicon(spark: SparkSession, src: str) -> DataFrame:
    """The theme lexicon: one regular expression per theme."""
    return _read(spark, src, schemas.THEME_LEXICON)


@dataclass(frozen=True)
class Tables:
    """The inputs of the theme jobs, as DataFrames.

    ``calls`` is read with the full schema; ``speech_calls`` is the same table read with
    only the sentence fields the theme jobs use.
    """

    calls: DataFrame
    speech_calls: DataFrame
    opportunities: DataFrame
    accounts: DataFrame
    user_snapshots: DataFrame
    user_roles: DataFrame
    theme_lexicon: DataFrame | None

    def with_calls(self, calls: DataFrame, speech_calls: DataFrame | None = None) -> Tables:
        """The same bundle over another set of call rows (a load cutoff, a dedup, a stream batch)."""
        return replace(self, calls=calls, speech_calls=speech_calls if speech_calls is not None else calls)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Read the six tables stored as ``<root>/<name>.parquet``."""
    return tables_from_sources(spark, {name: table_path(root, name) for name in TABLE_NAMES})


def tables_from_sources(spark: SparkSession, sources: dict[str, str]) -> Tables:
    """Read the tables from explicit locations (paths or catalog names)."""
    lexicon = sources.get("theme_lexicon")
    return Tables(
        calls=scan_calls(spark, sources["calls"]),
        speech_calls=scan_calls(spark, sources["calls"], schemas.SPEECH_FIELDS),
        opportunities=scan_opportunities(spark, sources["opportunities"]),
        accounts=scan_accounts(spark, sources["accounts"]),
        user_snapshots=scan_user_snapshots(spark, sources["user_snapshots"]),
        user_roles=scan_user_roles(spark, sources["user_roles"]),
        theme_lexicon=scan_theme_lexicon(spark, lexicon) if lexicon else None,
    )
