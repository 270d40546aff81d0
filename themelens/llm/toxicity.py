"""Toxicity scores from a bidirectional gated recurrent network with attention pooling."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 32
STRIDE = 16
HIDDEN = 8
WORD_SIZE = 4
CHAR_SIZE = 4
#: Character trigrams are hashed to so many rows; row 0 is padding.
TRIGRAMS = 1 << 12
PUNCTUATION = string.punctuation + "«»„“”‚‘’…–—¿¡·。、！？"
#: Trigrams that one step reads, and so the most characters of a word or piece.
GRAMS_PER_WORD = 16
#: Words in at least so many training texts have an input of their own; all words have characters.
MIN_TEXTS = 3
MAX_WORDS = 20_000
#: Most labelled texts of each class that the network learns from.
TEXTS_PER_CLASS = 2_000
#: Texts are scored together until they hold so many tokens.
RUN_TOKENS = 50_000
#: Tokens whose gates a task keeps at hand.
KNOWN_TOKENS = 300_000


def plain_word(token: str) -> str:
    """A token in lower case without the punctuation around it."""
    return token.lower().strip(PUNCTUATION)


def steps_of(text: str) -> list[str]:
    """The tokens between white space in lower case, long ones cut into overlapping pieces.

    A step of the network reads ``GRAMS_PER_WORD`` characters. Pieces overlap by half, so text
    written without spaces is read to its end and short words in it lie whole in some piece.
    """
    tokens = text.lower().split()
    if max(map(len, tokens), default=0) <= GRAMS_PER_WORD:
        return tokens
    steps = []
    for token in tokens:
        if len(token) > GRAMS_PER_WORD and len(word := plain_word(token)) > GRAMS_PER_WORD:
            last = len(word) - GRAMS_PER_WORD
            steps += [word[i:i + GRAMS_PER_WORD] for i in (*range(0, last, GRAMS_PER_WORD // 2), last)]
        else:
            steps.append(token)
    return steps


def trigrams(words: list[str]) -> np.ndarray:
    """Hashes of the character trigrams of every word between ``<`` and ``>``, a row per word, padded with 0."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    hashes = 1 + (((codes[:-2] * 31 + codes[1:-1]) * 31 + codes[2:]) * 2_654_435_761 >> 12) % (TRIGRAMS - 1)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(counts + 2) - counts - 2
    out = np.zeros((len(words), GRAMS_PER_WORD), np.int32)
    for i in range(min(GRAMS_PER_WORD, counts.max(initial=0))):
        has = counts > i
        out[has, i] = hashes[starts[has] + i]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Reads windows of words in both directions and pools the states by attention.

    A word enters as its own embedding next to the mean embedding of its character trigrams.
    """

    def __init__(self, words: dict[str, float], seed: int = 7) -> None:
        """``words``: the vocabulary, with a starting value for each word's first component."""
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.vocabulary = {w: i for i, w in enumerate(words, 1)}
        size = WORD_SIZE + CHAR_SIZE
        self.weights = {"word": small(len(words) + 1, WORD_SIZE) * 0.3, "char": small(TRIGRAMS, CHAR_SIZE) * 0.3,
                        "input": small(2, size, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                        "state": small(2, HIDDEN, 3 * HIDDEN), "attend": small(2 * HIDDEN), "out": small(2 * HIDDEN),
                        "level": np.zeros(1, np.float32)}
        self.weights["word"][1:, 0] = list(words.values())
        self.weights["word"][0] = self.weights["char"][0] = 0
        self.scale, self.shift = 1.0, 0.0

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row of each word's embedding and, padded with 0, of its trigrams."""
        return np.array([self.vocabulary.get(w, 0) for w in words], np.int32), trigrams(words)

    def embedded(self, ids: np.ndarray, grams: np.ndarray) -> np.ndarray:
        count = np.maximum(1, (grams > 0).sum(axis=1, keepdims=True))
        return np.concatenate([self.weights["word"][ids], self.weights["char"][grams].sum(axis=1) / count], axis=1)

    def gates(self, ids: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of either direction."""
        w = self.weights
        return (np.matmul(self.embedded(ids, grams), w["input"]) + w["bias"]).transpose(1, 0, 2)

    def run(self, gates: np.ndarray, mask: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, ...]:
        """Logit, states, attention and pooled state of windows; ``gates``: windows x steps x 2 x 3 HIDDEN."""
        n, steps = mask.shape
        h, state = np.zeros((2, n, HIDDEN), np.float32), self.weights["state"]
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        for t in range(steps):
            g = np.stack([gates[:, t, 0], gates[:, steps - 1 - t, 1]])
            a = np.matmul(h, state)
            zr = _sigmoid(g[..., :2 * HIDDEN] + a[..., :2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            new = np.tanh(g[..., 2 * HIDDEN:] + r * a[..., 2 * HIDDEN:])
            if trace is not None:
                trace.append((h, z, r, new, a[..., 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[t, :, :HIDDEN], states[steps - 1 - t, :, HIDDEN:] = h[0], h[1]
        weight = states @ self.weights["attend"] + np.where(mask.T, np.float32(0), np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.weights["out"] + self.weights["level"][0], states, weight, pooled

    def gradients(self, ids: np.ndarray, grams: np.ndarray, windows: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over ``windows`` (rows of ``ids`` and ``grams``; row 0 is padding)."""
        w, mask, trace = self.weights, windows > 0, []
        x = self.embedded(ids, grams)
        gates = (np.matmul(x, w["input"]) + w["bias"]).transpose(1, 0, 2)
        logit, states, weight, pooled = self.run(gates[windows], mask, trace)
        error = ((_sigmoid(logit) - toxic) / len(toxic)).astype(np.float32)
        grad = {"out": pooled.T @ error, "level": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grad["attend"] = np.einsum("tn,tnh->h", to_score, states)
        to_states = weight[..., None] * to_pooled + to_score[..., None] * w["attend"]
        steps, to_h = len(states), np.zeros((2, len(toxic), HIDDEN), np.float32)
        to_gates = np.zeros_like(gates)
        grad["state"] = np.zeros_like(w["state"])
        for t in reversed(range(steps)):
            h, z, r, new, a = trace[t]
            to_h = to_h + np.stack([to_states[t, :, :HIDDEN], to_states[steps - 1 - t, :, HIDDEN:]])
            to_new = to_h * (1 - z) * (1 - new * new)
            to_z, to_r = to_h * (h - new) * z * (1 - z), to_new * a * r * (1 - r)
            to_a = np.concatenate([to_z, to_r, to_new * r], axis=2)
            to_g = np.concatenate([to_z, to_r, to_new], axis=2)
            np.add.at(to_gates[:, 0], windows[:, t], to_g[0])
            np.add.at(to_gates[:, 1], windows[:, steps - 1 - t], to_g[1])
            grad["state"] += np.matmul(h.transpose(0, 2, 1), to_a)
            to_h = to_h * z + np.matmul(to_a, w["state"].transpose(0, 2, 1))
        to_gates = to_gates.transpose(1, 0, 2)
        grad["bias"] = to_gates.sum(axis=1, keepdims=True)
        grad["input"] = np.matmul(x.T, to_gates)
        to_x = np.matmul(to_gates, w["input"].transpose(0, 2, 1)).sum(axis=0)
        grad["word"], grad["char"] = np.zeros_like(w["word"]), np.zeros_like(w["char"])
        np.add.at(grad["word"], ids, to_x[:, :WORD_SIZE])
        count = np.maximum(1, (grams > 0).sum(axis=1, keepdims=True))
        np.add.at(grad["char"], grams, np.repeat((to_x[:, WORD_SIZE:] / count)[:, None], GRAMS_PER_WORD, axis=1))
        grad["word"][0] = grad["char"][0] = 0
        return grad


def windows_of(rows: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word rows; a short text is one window filled with 0."""
    if len(rows) <= WINDOW:
        return np.pad(rows, (0, WINDOW - len(rows)))[None]
    starts = np.append(np.arange(0, len(rows) - WINDOW, STRIDE), len(rows) - WINDOW)
    return np.lib.stride_tricks.sliding_window_view(rows, WINDOW)[starts]


class WindowScorer:
    """Scores whole texts: the highest logit of their windows.

    The gate inputs of every distinct token are computed once and looked up. Of each state only
    its attention and its share of the logit are kept, so a step needs few passes over memory.
    """

    def __init__(self, network: GatedNetwork) -> None:
        self.network = network
        self.rows: dict[str, int] = {}
        # Gates as three tables of tokens x 2 directions; z and r are negated for the logistic function.
        self.tables = [np.zeros((0, HIDDEN), np.float32)] * 3
        self.used = 0
        sign = (-1, -1, 1)
        self.state = [np.ascontiguousarray(s * network.weights["state"][..., i * HIDDEN:(i + 1) * HIDDEN])
                      for i, s in enumerate(sign)]
        ends = np.stack([network.weights["attend"], network.weights["out"]], axis=1)
        self.ends = np.ascontiguousarray(ends.reshape(2, HIDDEN, 2))
        self._add([""])

    def _add(self, words: list[str]) -> None:
        more = self.used + len(words)
        if 2 * more > len(self.tables[0]):
            room = np.zeros((2 * max(more, 4096), HIDDEN), np.float32)
            self.tables = [np.concatenate([t, room]) for t in self.tables]
        gates = self.network.gates(*self.network.features(words)).reshape(2 * len(words), 3, HIDDEN)
        for i, (table, sign) in enumerate(zip(self.tables, (-1, -1, 1))):
            table[2 * self.used:2 * more] = sign * gates[:, i]
        self.used = more

    def _word_rows(self, tokens: list[str]) -> np.ndarray:
        """Each token's row in the tables, which grow as new tokens come up."""
        new = [t for t in dict.fromkeys(tokens) if t not in self.rows]
        if new:
            self.rows.update(zip(new, range(self.used, self.used + len(new))))
            for i in range(0, len(new), 4096):
                self._add([plain_word(t) for t in new[i:i + 4096]])
        return np.fromiter(map(self.rows.__getitem__, tokens), np.int32, len(tokens))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """The network's logit of each window, as ``GatedNetwork.run`` gives it."""
        n, steps = windows.shape
        both = np.concatenate([2 * windows, 2 * windows[:, ::-1] + 1]).T.copy()
        h, (to_z, to_r, to_new) = np.zeros((2, n, HIDDEN), np.float32), self.state
        kept = np.empty((steps, 2, n, 2), np.float32)
        with np.errstate(over="ignore"):
            for t in range(steps):
                z, r, new = (table.take(both[t], axis=0).reshape(2, n, HIDDEN) for table in self.tables)
                for gate, weight in ((z, to_z), (r, to_r)):
                    gate += np.matmul(h, weight)
                    np.exp(gate, out=gate)
                    gate += 1
                    np.reciprocal(gate, out=gate)
                r *= np.matmul(h, to_new)
                new += r
                np.tanh(new, out=new)
                h -= new
                h *= z
                h += new
                np.matmul(h, self.ends, out=kept[t])
        attend, out = np.moveaxis(kept[:, 0] + kept[::-1, 1], 2, 0)
        attend = np.where(windows.T > 0, attend, np.float32(-1e9))
        weight = np.exp(attend - attend.max(axis=0))
        return (weight * out).sum(axis=0) / weight.sum(axis=0) + self.network.weights["level"][0]

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """The highest logit of each text. Texts are gathered until they fill a run of the network."""
        out, waiting, size = [], [], 0
        for text in texts:
            waiting.append(steps_of(text))
            size += len(waiting[-1])
            if size > RUN_TOKENS:
                out.append(self._highest(waiting))
                waiting, size = [], 0
        if waiting:
            out.append(self._highest(waiting))
        return np.concatenate(out) if out else np.zeros(0)

    def _highest(self, texts: list[list[str]]) -> np.ndarray:
        if self.used > KNOWN_TOKENS:
            self.rows.clear()
            self.used = 1  # row 0 is padding
        rows = self._word_rows([t for tokens in texts for t in tokens])
        cut = [windows_of(r) for r in np.split(rows, np.cumsum([len(t) for t in texts[:-1]]))]
        windows = np.concatenate(cut)
        logits = np.concatenate([self.logits(part) for part in np.array_split(windows, -(-len(windows) // 1024))])
        return np.maximum.reduceat(logits, np.cumsum([0, *map(len, cut[:-1])]))


def fit_network(texts: list[str], toxic: np.ndarray, rounds: int = 3, passes: int = 6, seed: int = 7) -> GatedNetwork:
    """Learn from texts labelled as a whole.

    A toxic text need not be toxic everywhere, so each round picks the window of every text that
    scores highest so far, and of clean texts a random one besides. Words start from how much
    more often they occur in toxic texts. A last fit turns a text's highest logit into a probability.
    """
    toxic = np.asarray(toxic, np.float32)
    rng = np.random.default_rng(seed)
    words = [[plain_word(t) for t in steps_of(text)] for text in texts]
    seen, bad = Counter(), Counter()
    for found, label in zip(words, toxic):
        seen.update(found := set(found) - {""})
        if label:
            bad.update(found)
    n_bad, n = max(1.0, toxic.sum()), len(texts)
    common = [w for w, c in seen.most_common(MAX_WORDS) if c >= MIN_TEXTS]
    network = GatedNetwork({w: float(np.log((bad[w] + 0.5) / (n_bad + 1)) - np.log((seen[w] - bad[w] + 0.5) / (n - n_bad + 1)))
                            for w in common}, seed)
    if not len(texts) or toxic.min() == toxic.max():
        # Nothing to tell apart: every text gets the one class seen, or 0.
        network.scale, network.shift = 0.0, 10.0 if len(texts) and toxic[0] else -10.0
        return network
    distinct = ["", *dict.fromkeys(w for found in words for w in found if w)]
    at = {w: i for i, w in enumerate(distinct)}
    at[""] = len(distinct)
    ids, grams = network.features([*distinct, ""])
    grams[0] = 0
    cut = [windows_of(np.array([at[w] for w in found], np.int32)) for found in words]
    first = np.cumsum([0, *map(len, cut)])
    every = np.concatenate(cut)
    momentum = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    prior, step = np.where(ids > 0, network.weights["word"][ids, 0], 0), 0

    def logits() -> np.ndarray:
        gates = network.gates(ids, grams)
        return np.concatenate([network.run(gates[p], p > 0)[0] for p in np.array_split(every, -(-len(every) // 2048))])

    for turn in range(rounds):
        scores = logits() if turn else prior[every].max(axis=1)
        highest = np.array([a + scores[a:b].argmax() for a, b in zip(first, first[1:])])
        clean = np.flatnonzero(toxic == 0)
        chosen = np.concatenate([highest, rng.integers(first[clean], first[clean + 1])])
        labels = np.concatenate([toxic, np.zeros(len(clean), np.float32)])
        for _ in range(passes):
            order = rng.permutation(len(chosen))
            for part in np.array_split(order, max(1, len(order) // 64)):
                rows, where = np.unique(np.append(every[chosen[part]].ravel(), 0), return_inverse=True)
                grad = network.gradients(ids[rows], grams[rows], where[:-1].reshape(len(part), WINDOW), labels[part])
                step += 1
                for k, g in grad.items():
                    m, v = momentum[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    network.weights[k] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    best = np.maximum.reduceat(logits(), first[:-1])
    network.scale, network.shift = _calibrated(best, toxic)
    return network


def _calibrated(logit: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve, by Newton's method with a small penalty."""
    x = np.stack([logit, np.ones_like(logit)], axis=1).astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - toxic) + 0.01 * (w - [1, 0]))
    return max(0.0, float(w[0])), float(w[1])


def held_out(id_col: Column | str) -> Column:
    """One in five ids, by checksum, whose labels no model learns from. False for NULL ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> GatedNetwork:
    """A network fitted to at most ``texts_per_class`` labelled texts of either class, held-out ids left aside."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class).union(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit_network(sample["text"].tolist(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, network: GatedNetwork) -> DataFrame:
    """``doc_id, held_out, score, predicted``: the toxicity of every whole text, one row per input row.

    The network reads all overlapping windows of a text, and the highest one counts. Only the
    text is read. NULL and empty texts are scored like a text without words. Other columns are
    ignored, and an empty table gives an empty result.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = WindowScorer(network)
        for texts in batches:
            yield pd.Series(_sigmoid(scorer.score(texts) * network.scale + network.shift).astype(float))

    return docs.select("doc_id", held_out("doc_id").alias("held_out"),
                       score(F.coalesce("text", F.lit(""))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
