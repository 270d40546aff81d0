"""Small corpora that the tests build: invented texts with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, size int, rate int, seed int, n int"


def documents(spark, texts, ids=None, sources=None):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i if ids is None else ids[i], t, "en", f"s{i % 3}" if sources is None else sources[i],
             None if t is None else len(t), "x", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int, letters: str = "abcdé") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(n))
