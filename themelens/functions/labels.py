"""Exact, case-sensitive value mappings onto report labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config
from .regex import sql_string


def bucket(value: str, mapping: Mapping[str, str], fallback: str) -> Column:
    """Map raw values of the column ``value`` to labels; NULL and unlisted values get ``fallback``.

    One ``IN`` test per label keeps the expression small for any mapping size.
    """
    by_label: dict[str, list[str]] = {}
    for raw, label in mapping.items():
        by_label.setdefault(label, []).append(sql_string(raw))
    if not by_label:
        return F.lit(fallback)
    cases = " ".join(f"WHEN `{value}` IN ({', '.join(raws)}) THEN {sql_string(label)}" for label, raws in by_label.items())
    return F.expr(f"CASE {cases} ELSE {sql_string(fallback)} END")


def subregion_label(value: str, mapping: Mapping[str, str] = config.SUBREGION_LABELS,
                    fallback: str = config.SUBREGION_FALLBACK) -> Column:
    return bucket(value, mapping, fallback)


def segment_bucket(value: str, mapping: Mapping[str, str] = config.SEGMENT_BUCKETS,
                   fallback: str = config.SEGMENT_FALLBACK) -> Column:
    return bucket(value, mapping, fallback)


def stage_group(value: str, mapping: Mapping[str, str] = config.STAGE_GROUPS,
                fallback: str = config.STAGE_FALLBACK) -> Column:
    return bucket(value, mapping, fallback)


def plus_acquisition(product: Column | str, motion: Column | str,
                     plus: str = config.PLUS_PRODUCT, acquisition: str = config.ACQUISITION_MOTION) -> Column:
    """True when the deal's product and the rep's motion both match; never NULL."""
    p = F.col(product) if isinstance(product, str) else product
    m = F.col(motion) if isinstance(motion, str) else motion
    return F.when((p == F.lit(plus)) & (m == F.lit(acquisition)), F.lit(True)).otherwise(F.lit(False))


def rank_of(value: Column | str, order: Sequence[str]) -> Column:
    """Position of ``value`` in ``order`` (0-based); unlisted values sort last."""
    col = F.col(value) if isinstance(value, str) else value
    expr = None
    for i, label in enumerate(order):
        test = col == F.lit(label)
        expr = F.when(test, F.lit(i)) if expr is None else expr.when(test, F.lit(i))
    return F.lit(len(order)) if expr is None else expr.otherwise(F.lit(len(order)))
