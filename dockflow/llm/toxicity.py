"""Toxicity scores from non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; labelled documents with their labels
hidden are the unlabelled sample of the corpus. A linear classifier is trained in
numpy on the risk ``p * R+(positives) + max(0, R-(unlabelled) - p * R-(positives))``,
where ``p`` is the share of toxic documents: what the unlabelled documents cost as
clean is corrected by the toxic ones among them, and can't be pushed below zero by
fitting noise.

Features are the words of a text and their beginnings, each counted once, so one
insult weighs the same in a short and in a very long document. Of texts that are
near copies of each other only one is used for training.

Most toxic texts hold several insults, so the bare classifier would let a single one
pass. The cut between toxic and clean is therefore set where the same risk, counted
in wrong decisions, is least on texts that a model didn't see. If it lies below
``threshold``, all scores are raised until it doesn't.

The training sample is bounded by ``sample_rows``; scoring covers every row. Null
and empty texts have the score of a text without any telling word. Without any
toxic example all scores are 0.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.workers import ship_package

_WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features.
STEMS = range(3, 9)


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of telling features; a word's features are looked up once and remembered."""

    weights: dict[str, float]
    bias: float
    memory: int = 500_000
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def telling(self, words: Iterable[str]) -> set[str]:
        found: set[str] = set()
        for word in words:
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= self.memory:
                    self.known.clear()
                own = self.known[word] = tuple(sys.intern(f) for f in features_of(word) if f in self.weights)
            found.update(own)
        return found

    def margin(self, words: Iterable[str]) -> float:
        return self.bias + sum(self.weights[f] for f in sorted(self.telling(words)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(words_of(text)), -30, 30))))


def one_of_copies(rows: Iterable[tuple[set[str], bool]]) -> list[tuple[set[str], bool]]:
    """Of texts whose eight words with the smallest hashes are the same, the first."""
    kept = {}
    for words, toxic in rows:
        sketch = sorted(zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words)[:8]
        kept.setdefault((*sketch, toxic), (words, toxic))
    return list(kept.values())


def best_cut(margins: np.ndarray, positive: np.ndarray, prior: float) -> float:
    """The margin from which on texts count as toxic, at the least positive-unlabelled risk.

    Of cuts with equal risk, the middle of the widest gap between two texts.
    """
    order = np.argsort(-margins, kind="stable")
    margins, caught = margins[order], np.cumsum(positive[order]) / positive.sum()
    rejected = np.arange(1, len(margins) + 1) / len(margins)
    risk = prior * (1 - caught) + np.maximum(0, rejected - prior * caught)
    gap = margins - np.append(margins[1:], margins[-1])
    risk[gap <= 0] = np.inf
    best = np.flatnonzero(risk <= risk.min() + 1e-9)
    at = best[np.argmax(gap[best])]
    return float(margins[at] - gap[at] / 2)


def train(rows: list[tuple[set[str], bool]], prior: float, threshold: float = 0.7,
          folds: int = 2) -> ToxicityModel:
    """Fit the model to (words, confirmed toxic) rows; ``prior`` is the share of toxic texts."""
    confirmed = sum(toxic for _, toxic in rows) / max(1, len(rows))
    rows = one_of_copies(rows)
    share = sum(toxic for _, toxic in rows) / max(1, len(rows))
    if not share or not 0 < prior < 1:
        return ToxicityModel({}, -30.0)
    prior = min(0.99, prior * share / confirmed)  # toxic texts may have had more copies, or fewer
    model = fit_weights(rows, prior)
    margins = np.zeros(len(rows))
    for fold in range(folds):
        part = fit_weights([r for i, r in enumerate(rows) if i % folds != fold], prior)
        margins[fold::folds] = [part.margin(words) for words, _ in rows[fold::folds]]
    if not model.weights or np.ptp(margins) == 0:
        return model
    cut = best_cut(margins, np.array([toxic for _, toxic in rows]), prior)
    return replace(model, bias=model.bias + max(0.0, float(np.log(threshold / (1 - threshold))) - cut))


def fit_weights(rows: list[tuple[set[str], bool]], prior: float, min_docs: int = 4,
                lift: float = 3.0, steps: int = 400, rate: float = 0.1,
                decay: float = 1e-4) -> ToxicityModel:
    """The model of least risk on ``rows``.

    Features must occur in ``min_docs`` toxic texts and be ``lift`` times as
    frequent there as in all.
    """
    in_toxic: Counter[str] = Counter()
    for words in (words for words, toxic in rows if toxic):
        in_toxic.update({f for w in words for f in features_of(w)})
    in_toxic = {f: n for f, n in in_toxic.items() if n >= min_docs}
    probe = ToxicityModel(dict.fromkeys(in_toxic, 0.0), 0.0)
    in_all: Counter[str] = Counter()
    for words, _ in rows:
        in_all.update(probe.telling(words))
    share = sum(toxic for _, toxic in rows) / max(1, len(rows))
    del probe  # it remembers every word
    names = sorted(f for f, n in in_toxic.items() if n >= lift * share * in_all[f])
    if not names:
        return ToxicityModel({}, -30.0)
    place = {f: i for i, f in enumerate(names)}
    chosen = ToxicityModel(dict.fromkeys(names, 0.0), 0.0)
    columns = [np.array(sorted(place[f] for f in chosen.telling(words)), dtype=np.int64)
               for words, _ in rows]
    row = np.repeat(np.arange(len(rows)), [len(c) for c in columns])
    column = np.concatenate(columns)
    positive = np.array([toxic for _, toxic in rows])
    weights, bias = np.zeros(len(names)), 0.0
    moment, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    as_positive = prior * positive / positive.sum()
    as_hidden = np.full(len(rows), 1 / len(rows))  # all rows, their labels hidden
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row, weights[column], len(rows))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        clean_loss = np.logaddexp(0, margin)
        negative_risk = (as_hidden - as_positive) @ clean_loss
        slope = as_positive * (chance - 1)
        if negative_risk >= 0:
            slope = slope + (as_hidden - as_positive) * chance
        gradient = np.append(np.bincount(column, slope[row], len(names)) + decay * weights,
                             slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(names, weights.tolist())), float(bias))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never used for training: a third, by their id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents that aren't held out."""
    usable = labels.filter(~is_held_out() & F.col("toxic").isNotNull())
    prior = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    sample = (usable.select(F.col("doc_id").alias("labelled"), "toxic")
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(sample_rows))
    ship_package()

    @F.pandas_udf("string")
    def distinct_words(text: pd.Series) -> pd.Series:
        return pd.Series([" ".join(sorted(words_of(t))) for t in text], dtype="object")

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select(
        "labelled", "toxic", distinct_words("text").alias("words")).toPandas()
    rows = rows.sort_values(["labelled", "toxic"], kind="stable")
    once: dict[str, str] = {}  # each word is in memory once, however many texts have it
    return train([({once.setdefault(w, w) for w in words.split()}, bool(toxic))
                  for words, toxic in zip(rows["words"], rows["toxic"])], prior)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    ship_package()

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(model.weights, model.bias)
        for part in parts:
            yield pd.Series([own.score(t) for t in part], dtype="float64")
    return score(text)


def toxicity_report(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", is_held_out().alias("held_out"),
                       toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
