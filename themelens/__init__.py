"""themelens: what prospects raise on recorded sales calls, computed with Spark DataFrames.

Flattens nested call transcripts, keeps the prospect's speech, adds deal, account and
point-in-time owner-role context, tags sentences against a lexicon of themes, and
reports theme shares by region, segment and deal stage, with the quotes behind them.
"""

from .config import DateWindow
from .operators.themes import Lexicon
from .sources import Tables, load_tables, tables_from_sources

__all__ = ["DateWindow", "Lexicon", "Tables", "load_tables", "tables_from_sources"]
