"""Report orderings and the top-k quote cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import rank_of


def sort_by_subregion_rank(df: DataFrame, order: Sequence[str] = config.SUBREGION_ORDER) -> DataFrame:
    """Sub-regions in report order, then stage group and segment bucket alphabetically."""
    return df.orderBy(rank_of("apac_subregion", order), "stage_group", "segment_bucket")


def sort_by_stage_rank(df: DataFrame, order: Sequence[str] = config.STAGE_ORDER) -> DataFrame:
    """Sub-region alphabetically, then stage groups from early to closed lost."""
    return df.orderBy("apac_subregion", rank_of("stage_group", order))


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending on ``keys`` (NULLs first, false before true)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def quote_order() -> list:
    """Latest call date first, then sub-region, stage and text ascending with NULLs first."""
    return [
        F.col("call_date").desc(),
        F.col("apac_subregion").asc_nulls_first(),
        F.col("current_stage_name").asc_nulls_first(),
        F.col("speaker_text").asc_nulls_first(),
    ]


def top_k_recent(df: DataFrame, k: int = config.QUOTE_LIMIT) -> DataFrame:
    """The ``k`` latest rows by call date, ties broken on the other quote columns.

    A sort next to a limit is planned as a per-partition top-k followed by a small
    merge, so no task ever holds more than ``k`` rows per partition.
    """
    return df.orderBy(*quote_order()).limit(k)
