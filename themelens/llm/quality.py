"""Quality classifier trained on two views of a document that teach each other."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themelens.llm.toxicity import held_out
from themelens.session import stored

#: Most labelled texts that the classifiers learn from.
LABELLED_TEXTS = 4_000
ROUNDS = 5
#: Pseudo-labels that a view may hand over per round and class, and how sure it must be of them.
HANDED_OVER = 200
SURE = 0.95
_NAMES = 16
_VIEWS = ("content", "page")
_POOL = "doc_id long, content array<float>, page array<float>"
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(128)] + [True] * 128)
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def content_view(text: str) -> list[float]:
    """How the words of a text are made and how they repeat."""
    words = text.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    marks = max(1, counts[~_SPACE].sum())
    letters, digits = counts[_LETTER].sum() / marks, counts[_DIGIT].sum() / marks
    repeated = sum(map(eq, words, words[1:])) / n
    symbols = 1 - letters - digits
    bare = sum(not w[0].isalnum() for w in words) / n
    return [letters, digits, symbols, np.log(symbols + 1e-3), counts[_UPPER].sum() / marks, marks / n / 10, np.log(marks / n),
            repeated, np.log(repeated + 1e-2), len(set(words)) / n ** 0.8, bare, np.log(bare + 1e-2)]


def page_view(text: str, lang: str | None, source: str | None) -> list[float]:
    """Where a text comes from and how it is laid out, whatever it says."""
    lines = text.split("\n")
    lengths = np.array([len(x) for x in lines], float)
    ends = sum(x.rstrip()[-1:] in ".!?。！？" for x in lines if x) / len(lines)
    out = [np.log1p(len(text)), np.log(len(lines)), np.log1p(lengths.mean()), np.log1p(lengths.max()), np.log1p(lengths.std()),
           len(set(lines)) / len(lines), ends]
    names = np.zeros(2 * _NAMES)
    for i, name in enumerate((lang, source)):
        names[i * _NAMES + zlib.crc32((name or "").encode()) % _NAMES] = 1
    return [*out, *names]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Logistic:
    """Logistic regression on standardised columns and their squares, by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> None:
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = self._columns(x)
        self.weights = np.zeros(z.shape[1])
        keep = penalty * np.eye(len(self.weights))
        keep[-1, -1] = 1e-3
        for _ in range(25):
            p = _sigmoid(z @ self.weights)
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + keep, z.T @ (p - y) + keep @ self.weights)
            self.weights -= step
            if np.abs(step).max() < 1e-6:
                break

    def _columns(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -5, 5)
        return np.concatenate([z, z * z, np.ones((len(z), 1))], axis=1)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self._columns(x) @ self.weights


@dataclass
class CoTrained:
    """Two classifiers and the curve that combines their calibrated logits."""
    views: tuple[Logistic, Logistic]
    both: Logistic

    def scores(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Columns: content view, page view, both combined."""
        logits = np.stack([v.logit(x) for v, x in zip(self.views, (content, page))], axis=1)
        return np.column_stack([_sigmoid(logits), _sigmoid(self.both.logit(logits))])


@dataclass
class _Examples:
    """What one view learns from: its columns, labels, and the ids of documents that the other view labelled."""
    x: np.ndarray
    y: np.ndarray
    handed: set

    def fit(self) -> Logistic:
        return Logistic(self.x, self.y)


def _surest(pool: DataFrame, fitted: list[Logistic], examples: list[_Examples], most: int, sure: float) -> pd.DataFrame:
    """For each view and label the ``most`` documents of the whole pool that the view is surest of.

    ``view, label, certainty, doc_id, content, page``; documents that the other view knows already are left out.
    """
    least = np.log(sure / (1 - sure))
    known = [np.array(sorted(e.handed)) for e in examples]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for view, name in enumerate(_VIEWS):
                logits = fitted[view].logit(np.stack(batch[name]).astype(float)) if len(batch) else np.zeros(0)
                free = ~np.isin(batch["doc_id"], known[1 - view])
                for label in (0, 1):
                    certainty = logits * (2 * label - 1)
                    at = np.flatnonzero(free & (certainty >= least))
                    at = at[np.argsort(-certainty[at], kind="stable")[:most]]
                    yield batch.iloc[at].assign(view=view, label=label, certainty=certainty[at])

    found = pool.mapInPandas(best, f"view int, label int, certainty double, {_POOL}")
    place = Window.partitionBy("view", "label").orderBy(F.desc("certainty"), "doc_id")
    return found.withColumn("place", F.row_number().over(place)).where(F.col("place") <= most).toPandas()


def co_train(known: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = ROUNDS,
             handed_over: int = HANDED_OVER, sure: float = SURE) -> CoTrained:
    """Train on labelled rows of both views and on the unlabelled documents of ``pool``.

    In every round each view is fitted to its examples, scores the whole pool in Spark, and passes
    the documents that it is surest of on to the other view. In the end the two are combined on
    the labelled rows.
    """
    examples = [_Examples(x, labels, set()) for x in known]
    for _ in range(rounds):
        found = _surest(pool, [e.fit() for e in examples], examples, handed_over, sure)
        if found.empty:
            break
        for view, name in enumerate(_VIEWS):
            new = found[found["view"] == 1 - view].sort_values(["label", "place"]).drop_duplicates("doc_id")
            if len(new):
                own = examples[view]
                examples[view] = _Examples(np.vstack([own.x, np.stack(new[name]).astype(float)]),
                                           np.r_[own.y, new["label"]], own.handed | set(new["doc_id"]))
    fitted = [e.fit() for e in examples]
    logits = np.stack([v.logit(x) for v, x in zip(fitted, known)], axis=1)
    return CoTrained((fitted[0], fitted[1]), Logistic(logits, labels))


def _views(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    content, page = [], []
    for text, lang, source in zip(texts, langs, sources):
        content.append(content_view(text))
        page.append(page_view(text, lang if isinstance(lang, str) else None, source if isinstance(source, str) else None))
    return np.array(content, float).reshape(len(content), -1), np.array(page, float).reshape(len(page), -1)


def learn_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_TEXTS) -> CoTrained:
    """Fit on at most ``labelled`` labelled documents, chosen by a hash of their ids, and on all unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored). Labels of
    held-out ids are not used. Without any label every document is good.
    """
    view = F.pandas_udf(lambda *c: pd.DataFrame(dict(zip(_VIEWS, map(list, _views(*c))))), "content array<float>, page array<float>")
    of_text = view(F.coalesce("text", F.lit("")), F.col("lang"), F.col("source"))
    # Every text is read once; the rounds work on some fifty numbers per document.
    rows = stored(docs.where("doc_id IS NOT NULL").select("doc_id", of_text.alias("of")).select("doc_id", "of.*"), "quality-views")
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id")).groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("quality"))
    chosen = docs.select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    learnt = rows.join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    pool = rows.select(*[F.col(c).cast(t) for c, t in (x.split() for x in _POOL.split(", "))]).join(
        labels.select("doc_id").distinct(), "doc_id", "left_anti")
    if not len(learnt):
        empty = _views(*[pd.Series([""])] * 3)
        return co_train(empty, np.ones(1), pool, 0)
    return co_train((np.stack(learnt["content"]).astype(float), np.stack(learnt["page"]).astype(float)),
                    learnt["quality"].to_numpy(float), stored(pool, "unlabelled-views"))


def _scores(model: CoTrained) -> Column:
    def scores(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        if not len(texts):
            return pd.DataFrame(columns=["content", "page", "score"], dtype=float)
        return pd.DataFrame(model.scores(*_views(texts, langs, sources)), columns=["content", "page", "score"])

    return F.pandas_udf(scores, "content double, page double, score double")(
        F.coalesce("text", F.lit("")), F.col("lang"), F.col("source"))


def quality_scores(docs: DataFrame, model: CoTrained, threshold: float = 0.5) -> DataFrame:
    """``doc_id, content_score, page_score, score, kept``, one row per document.

    Every whole text is read. NULL texts count as empty, and a NULL language or source as a name
    of its own. Other columns are ignored. An empty table gives an empty result.
    """
    return docs.select("doc_id", _scores(model).alias("of")).select(
        "doc_id", F.col("of.content").alias("content_score"), F.col("of.page").alias("page_score"),
        F.col("of.score").alias("score"), (F.col("of.score") >= threshold).alias("kept"))


def keep_good(docs: DataFrame, model: CoTrained, threshold: float = 0.5) -> DataFrame:
    """The documents with a score of at least ``threshold``, all columns as they were."""
    return docs.where(_scores(model)["score"] >= threshold)
