"""How far chance alone could have moved each share of the flagship report."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions import rows_at_least
from ..operators.themes import Lexicon
from ..sources import Tables
from . import core
from .reports import REPORT_KEYS

DRAWS = 20_000


def _range(weights: pd.Series, rows: pd.Series, seed: str, draws: int, tails: tuple[float, float]) -> list[float]:
    """Percentiles of the share when ``weights[i]`` calls with ``rows[i]`` counting rows each are drawn anew.

    The weights of m calls are independent Poisson numbers of mean 1, and their sum is one of mean
    m. So a draw needs one number per kind of call, not per call.
    """
    rng = np.random.default_rng(int.from_bytes(hashlib.sha256(seed.encode()).digest()[:8], "big"))
    order = np.argsort(rows.to_numpy())
    calls = rng.poisson(weights.to_numpy()[order], (draws, len(order)))
    total = calls.sum(axis=1)
    shares = (calls @ rows.to_numpy()[order])[total > 0] / total[total > 0]
    return np.quantile(shares, tails, method="inverted_cdf").tolist()


def theme_share_confidence(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None, draws: int = DRAWS,
                           tails: tuple[float, float] = (0.025, 0.975)) -> DataFrame:
    """Every share of the flagship report, unrounded, with the range that redrawn calls would give it.

    Calls are counted by group, share column and number of counting rows, nearly always 0 or 1.
    These few counts decide the range, so its cost doesn't grow with the calls.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    columns = lexicon.report_columns()
    reported = core.reported_call_themes(tables, window, lexicon)
    per_call = reported.groupBy(*REPORT_KEYS, "event_id").agg(
        *[rows_at_least(theme, hits).cast("int").alias(name) for name, theme, hits in columns])
    kinds = per_call.unpivot([*REPORT_KEYS, "event_id"], [name for name, _, _ in columns], "column_name", "rows").groupBy(
        *REPORT_KEYS, "column_name", "rows").agg(F.count("*").alias("calls"))

    def with_range(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
        total = int(kinds["calls"].sum())
        low, high = _range(kinds["calls"], kinds["rows"], "\n".join(map(str, key)), draws, tails)
        return pd.DataFrame([[*key, total, float(kinds["calls"] @ kinds["rows"]) / total, low, high]])

    schema = ", ".join(f"{k} string" for k in (*REPORT_KEYS, "column_name"))
    return kinds.groupBy(*REPORT_KEYS, "column_name").applyInPandas(
        with_range, f"{schema}, total_calls long, share double, low double, high double")
