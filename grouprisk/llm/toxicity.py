"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary texts and one on what recurs in toxic
texts but hardly in ordinary ones. A window of a text that compresses much better with the toxic
dictionary resembles toxic text. How telling each pair of compressed lengths is, for a window of
a given length, is calibrated on labelled texts that the dictionaries were not trained on; a
text's score comes from its most telling windows. Windows are single words, so that a few words
stand out in a text of any length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.tables import read_table
from grouprisk.llm.workers import kept_in_worker
from grouprisk.session import provide_library

#: Labelled texts that the classifier is fitted on, at most, of each kind.
ORDINARY_TEXTS, TOXIC_TEXTS = 4_000, 2_000
#: (texts in which a word must recur, bytes of the toxic dictionary); calibration picks one.
CHOICES = ((5, 1024), (10, 1024), (20, 1024), (40, 1024), (20, 2048))
_ORDINARY_BYTES = 110_000
#: Windows lie between bytes that both dictionaries end with: zstandard stores very short inputs
#: as they are and finds no match in their last bytes. These bytes are in no UTF-8 text.
_FRAME = bytes(range(128, 168))
_REMEMBERED = 300_000


def windows(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, calibrated log-odds of (window length, two compressed lengths), and the
    weights that turn a text's most telling windows into a probability."""

    ordinary: bytes
    toxic: bytes
    odds: tuple[tuple[tuple[int, int, int], float], ...]
    weights: tuple[float, float, float]


class _Lengths(dict):
    """The compressed lengths of each window, computed once."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self._compressors = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d + _FRAME), write_content_size=False,
            write_dict_id=False) for d in (ordinary, toxic)]

    def __missing__(self, window: bytes):
        framed = _FRAME + b" " + window + b" " + _FRAME
        out = self.value((min(len(window), 20), *[len(c.compress(framed)) for c in self._compressors]))
        if len(self) < _REMEMBERED:
            self[window] = out
        return out

    def value(self, lengths: tuple[int, int, int]):
        return lengths


class _Odds(_Lengths):
    """The calibrated log-odds of each window."""

    def __init__(self, model: ToxicityModel):
        super().__init__(model.ordinary, model.toxic)
        self._odds = dict(model.odds)

    def value(self, lengths):
        return self._odds.get(lengths, 0.0)


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _toxic_samples(toxic: list[tuple[bytes, ...]], seen: Counter, ordinary: Counter, n_ordinary: int,
                   recurs: int) -> list[bytes]:
    """What is left of toxic texts without the words that ordinary texts use as well."""
    kept = {w for w, n in seen.items() if n >= recurs and len(w) > 2
            and n * n_ordinary > 20 * ordinary[w] * len(toxic)}
    return [s for text in toxic if len(s := b" " + b" ".join(w for w in text if w in kept) + b" ") > 2]


def _features(odds: list[float]) -> list[float]:
    top = sorted(odds, reverse=True)[:3] if len(odds) > 3 else odds
    return [1.0, max(top, default=0.0), sum(top)]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w)) * 0.1,
                             x.T @ (p - y) + 0.1 * w)
    return w


def _log_odds(cells: list[list[tuple]], labels: np.ndarray) -> dict[tuple, float]:
    """How much likelier each triple of lengths is to occur in a toxic text, in logarithms."""
    n1, n0 = max(int(labels.sum()), 1), max(int((1 - labels).sum()), 1)
    found = [Counter(c for own, label in zip(cells, labels) if label == y for c in set(own)) for y in (0, 1)]
    return {c: float(np.log((found[1][c] + 0.5) / (n1 + 1)) - np.log((found[0][c] + 0.5 * n0 / n1) / (n0 + n0 / n1)))
            for c in found[0] | found[1]}


def fit(texts: Sequence[str], labels: Sequence[int]) -> ToxicityModel:
    """Train the dictionaries on the even texts and calibrate on the odd ones.

    Without both kinds of labels in both halves, every text gets the share of toxic labels.
    """
    shared: dict[bytes, bytes] = {}  # one object for each distinct word, however many texts use it
    words = [tuple(shared.setdefault(w, w) for w in dict.fromkeys(windows(t))) for t in texts]
    labels = np.array(labels, int)
    half = np.arange(len(words)) % 2
    split = {(h, y): [words[i] for i in np.flatnonzero((half == h) & (labels == y))]
             for h in (0, 1) for y in (0, 1)}
    if not all(split.values()):
        share = float(np.clip(labels.mean() if len(labels) else 0, 1e-6, 1 - 1e-6))
        return ToxicityModel(b"", b"", (), (float(np.log(share / (1 - share))), 0.0, 0.0))
    seen, ordinary = (Counter(w for t in split[0, y] for w in t) for y in (1, 0))
    plain = _dictionary(_ORDINARY_BYTES, [b" ".join(t) for t in split[0, 0]])
    y = np.repeat([0, 1], [len(split[1, 0]), len(split[1, 1])])
    turn, best = np.arange(len(y)) % 2, None
    for recurs, size in CHOICES:
        toxic = _dictionary(size, _toxic_samples(split[0, 1], seen, ordinary, len(split[0, 0]), recurs))
        lengths = _Lengths(plain, toxic)
        cells = [[lengths[w] for w in t] for label in (0, 1) for t in split[1, label]]
        # The weights are fitted on texts whose own lengths did not enter the log-odds.
        x = np.empty((len(y), 3))
        for t in (0, 1):
            odds = _log_odds([c for c, u in zip(cells, turn) if u != t], y[turn != t])
            for i in np.flatnonzero(turn == t):
                x[i] = _features([odds.get(c, 0.0) for c in cells[i]])
        w = _logistic(x, y)
        loss = np.log1p(np.exp(-(2 * y - 1) * (x @ w).clip(-30, 30))).mean()
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(plain, toxic, tuple(_log_odds(cells, y).items()), tuple(map(float, w)))
    return best[1]


class Scorer:
    """Scores texts with a model; it remembers the windows that it has compressed."""

    def __init__(self, model: ToxicityModel):
        self._weights, self._odds = np.array(model.weights), _Odds(model) if model.odds else None

    def __call__(self, text: str | None) -> float:
        """The probability that a text is toxic; without words, that of one that shows no sign."""
        odds = [self._odds[w] for w in set(windows(text))] if self._odds is not None else []
        return float(1 / (1 + np.exp(-np.clip(self._weights @ _features(odds), -30, 30))))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = kept_in_worker(model, lambda: Scorer(model))
        return pd.Series([scorer(t) for t in texts], dtype=float)

    return score(text)


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on the labelled documents that ``learn`` admits (by default all).

    At most ORDINARY_TEXTS and TOXIC_TEXTS of them are used, chosen by a hash of the id. Rows
    without a label take no part.
    """
    provide_library(docs.sparkSession)
    usable = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    if learn is not None:
        usable = labels.filter(learn).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    order = F.xxhash64(F.col("_id").cast("string"))
    chosen = None
    for label, most in ((0, ORDINARY_TEXTS), (1, TOXIC_TEXTS)):
        part = usable.filter(F.col("_label") == label).orderBy(order, "_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"])
            .select("_id", "_label", F.coalesce(text_col, F.lit("")).alias("text")).toPandas())
    rows = rows.sort_values("_id", kind="stable")
    return fit(rows["text"].tolist(), rows["_label"].tolist())


def toxicity_report(spark, source_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labelled documents is not learned from."""
    docs, held_out = read_table(spark, source_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, read_table(spark, source_dir, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
