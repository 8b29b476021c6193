"""Score documents for toxicity, learning from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier sees positive and
unlabelled documents only.  Among the unlabelled ones a known share, the class
prior, is toxic too.  The risk on harmless text is therefore estimated as the
risk of calling unlabelled text toxic minus the prior's share of it, and is
never allowed to fall below zero, which would reward overfitting.

Features are words and their first letters, so inflected forms count together.
Spark counts them over the training documents and keeps the few that are more
frequent in toxic than in unlabelled ones beyond chance; numpy fits a linear
classifier on these.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import documents_of
from marketlens.session import materialize

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)
CACHED_WORDS = 300_000


def features_of(word: str) -> set[str]:
    """Features of a white-space separated word: its runs of letters, and their beginnings."""
    runs = LETTERS.findall(word.lower())
    return {*runs, *(run[:n] + "*" for run in runs for n in STEMS if len(run) > n)}


def copy_key(words: list[str]) -> int:
    """A value that near copies mostly share: the least hash of five adjacent words."""
    return min((zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))), default=0)


@dataclass
class ToxicityModel:
    """Log-odds of a document being toxic: the bias plus the weights of the features it has."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)


class WordFeatures(dict):
    """The known features of words, looked up once per word."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known.keys()

    def __missing__(self, word: str) -> frozenset[str] | None:
        found = frozenset(features_of(word) & self.known) or None
        if len(word) <= 100:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def of(self, text: str) -> set[str]:
        return set().union(*filter(None, map(self.__getitem__, set(text.split()))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_weights(present: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.1,
                decay: float = 1e-4) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the non-negative positive-unlabelled risk.

    ``present`` has a row per document and a column per feature; the rows that
    are not ``toxic`` are unlabelled.  Every feature was chosen for being more
    frequent in toxic text, so none may speak against it.
    """
    x = np.hstack([np.ones((len(present), 1)), present])
    weights = np.zeros(x.shape[1])
    weights[0] = math.log(prior / (1 - prior))
    positive, unlabelled = x[toxic], x[~toxic]
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) for rows in (positive, unlabelled))
        # The logistic loss of calling a row harmless, and its gradient.
        harmless = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        slope = unlabelled.T @ u / len(u) - prior * positive.T @ p / len(p)
        gradient = prior * positive.T @ (p - 1) / len(p) + slope if harmless >= 0 else -slope
        gradient += decay * np.append(0, weights[1:])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights[1:] = np.maximum(weights[1:], 0)
    return float(weights[0]), weights[1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_features: int = 400,
                 least_deviations: float = 4.0) -> ToxicityModel:
    """Learn from documents outside the held-out third.

    ``labels`` has ``doc_id, toxic``.  About ``sample_rows`` labelled documents
    are drawn by a hash of their id: the toxic ones are the confirmed examples,
    all drawn ones together the unlabelled text.  Copies count once.  At most
    ``most_features`` features are kept, each ``least_deviations`` standard
    deviations above its frequency in unlabelled text.  Without a toxic
    example every score is the prior.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    rows, toxic_rows = usable.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    prior = min(max(toxic_rows / max(rows, 1), 1e-4), 0.5)
    share = min(1.0, sample_rows / max(rows, 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def describe(batches):
        # A document has several features for each of its words, so few documents are described at once.
        for batch in (whole.slice(at, 100) for whole in batches for at in range(0, whole.num_rows, 100)):
            words = [text.as_py().split() for text in batch.column("text")]
            found = [sorted(set().union(*map(features_of, set(w)))) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([copy_key(w) for w in words], pa.int64()), batch.column("toxic"),
                 pa.array(found, pa.list_(pa.string()))], names=["copy", "toxic", "features"])

    # The drawn ids are bounded by sample_rows, so they can go to every executor.
    texts = documents_of(docs).join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    examples = materialize(texts.mapInArrow(describe, "copy long, toxic int, features array<string>")
                           .groupBy("copy").agg(F.max(F.struct("toxic", "features")).alias("one")).select("one.*"))
    totals = examples.agg(F.count("*").alias("all"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not totals["toxic"]:
        return ToxicityModel(math.log(prior / (1 - prior)))
    prior = min(totals["toxic"] / totals["all"], 0.5)
    counts = (examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("all"), F.count_if(F.col("toxic") == 1).alias("toxic")))
    usual = (F.col("all") + 1) / (totals["all"] + 1)
    deviations = (F.col("toxic") / totals["toxic"] - usual) / F.sqrt(usual / totals["toxic"])
    best = [r["feature"] for r in counts.where((deviations >= least_deviations) & (F.col("toxic") >= 3))
            .orderBy(deviations.desc(), "feature").limit(most_features).select("feature").collect()]
    if not best:
        return ToxicityModel(math.log(prior / (1 - prior)))
    known = F.array_intersect("features", F.array(*map(F.lit, best)))
    place = {name: i for i, name in enumerate(best)}
    sample = examples.select("toxic", known.alias("features")).collect()
    present = np.zeros((len(sample), len(best)))
    for row, example in zip(present, sample):
        row[[place[f] for f in example["features"]]] = 1
    toxic = np.array([example["toxic"] == 1 for example in sample])
    bias, weights = fit_weights(np.vstack([present[toxic], present]), np.arange(len(sample) + toxic.sum()) < toxic.sum(), prior)
    return ToxicityModel(bias, dict(zip(best, map(float, weights))))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of a text, from 0 to 1; a NULL or empty one has no features and gets that of the bias."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = WordFeatures(model.weights)
        for texts in batches:
            odds = np.array([model.bias + sum(map(model.weights.get, sorted(features.of(t)))) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from its whole text."""
    return docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
