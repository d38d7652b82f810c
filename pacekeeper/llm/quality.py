"""Quality by importance resampling.

Two generative models over hashed n-grams (words and punctuation runs, singly and in
pairs) describe the target text and the raw corpus.  A document's log weight is the log
of the ratio of its two likelihoods.  Adding Gumbel noise and keeping the ``k`` largest
draws ``k`` documents without replacement in proportion to their weights.

The raw model counts every document.  At most ``LABELLED_ROWS`` labelled documents serve
in two halves: the good ones of one half make the target model, the other half sets the
weight that parts good from bad, and ``k`` is the number of documents in the corpus above
it.  Losing a good document counts ``GOOD_COST`` times as much as keeping a bad one."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle
from pacekeeper.llm.words import hash_words, mix

BUCKETS = 1 << 16
LABELLED_ROWS = 20_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")
GOOD_COST = 4
_PRIOR = 5.0
_SORTED_ROWS = 10_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of each token and each pair of neighbours in ``text``."""
    words = hash_words(_TOKEN.findall(text or ""))
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket over all rows of the one-column frame ``texts``.

    Tasks send at most ``BUCKETS`` rows each, so the driver gets one number per bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                found, n = np.unique(ngram_buckets(text), return_counts=True)
                total[found] += n
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    out = np.zeros(BUCKETS)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


@dataclass(frozen=True)
class Resampler:
    """``log_ratio`` per bucket, and the log weight above which a document is like the target."""

    log_ratio: np.ndarray
    cut: float

    def log_weight(self, text: Column) -> Column:
        log_ratio = self.log_ratio

        @F.pandas_udf("double")
        def weigh(texts: pd.Series) -> pd.Series:
            return pd.Series([float(log_ratio[ngram_buckets(t)].sum()) for t in texts], dtype="float64")

        return weigh(text)


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The value between two weights that costs least in misjudged shares of the classes."""
    if good.all() or not good.any():
        return -np.inf if good.all() else np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost = np.cumsum(good) / good.sum()
    caught = np.cumsum(~good) / (~good).sum()
    ends = np.append(weights[1:] > weights[:-1], True)
    if (caught - GOOD_COST * lost)[ends].max() <= 0:
        return -np.inf
    at = int(np.argmax(np.where(ends, caught - GOOD_COST * lost, -np.inf)))
    return float(weights[at] + weights[min(at + 1, len(weights) - 1)]) / 2


def fit(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Resampler:
    """Fit on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Without a good labelled row there is no target: every weight is 0 and every document
    is kept."""
    raw = ngram_counts(documents.select("text"))
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    # the sample has at most labelled_rows rows of two numbers
    labelled = settle(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                      .selectExpr("text", "quality", "xxhash64(doc_id, 0) % 2 = 0 fits"), "labelled")
    target = ngram_counts(labelled.where("quality = 1 and fits").select("text"))
    if not target.sum():
        return Resampler(np.zeros(BUCKETS), -np.inf)
    # How often a bucket occurs in the target against what the raw corpus lets expect;
    # the prior keeps buckets that are rarely expected near a ratio of one.
    ratio = np.log((target + _PRIOR) / (raw / raw.sum() * target.sum() + _PRIOR))
    judged = labelled.where("not fits").select(Resampler(ratio, 0.0).log_weight(F.col("text")).alias("weight"), "quality").toPandas()
    return Resampler(ratio, best_cut(judged["weight"].to_numpy(), judged["quality"].to_numpy() == 1))


def gumbel(seed: int) -> Column:
    """Standard Gumbel noise, fixed by the row's id and text."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest value of a one-column frame, found by narrowing a histogram."""
    name = values.columns[0]
    low, high, rows = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if k > (rows or 0):
        return -np.inf
    if k < 1:
        return np.inf
    while rows > _SORTED_ROWS and low < high:
        width = (high - low) / 1000
        at = F.least(F.floor((F.col(name) - low) / width), F.lit(999))
        counts = (values.where(F.col(name).between(low, high)).groupBy(at.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect())
        for row in counts:
            if k <= row.n:
                break
            k -= row.n
        low, high, rows = row.low, row.high, row.n
    if low == high:
        return low
    inside = values.where(F.col(name).between(low, high)).orderBy(F.desc(name)).limit(k).collect()
    return inside[-1][0]


def score(documents: DataFrame, model: Resampler, seed: int = 29) -> DataFrame:
    """``doc_id, log_weight, score`` (log weight plus noise) for every row."""
    return (documents.select("doc_id", model.log_weight(F.col("text")).alias("log_weight"), gumbel(seed).alias("_noise"))
            .select("doc_id", "log_weight", (F.col("log_weight") + F.col("_noise")).alias("score")))


def least_kept(scores: DataFrame, model: Resampler) -> float:
    """The score of the last document that is drawn; rows that tie with it are drawn too."""
    return kth_largest(scores.select("score"), scores.where(F.col("log_weight") >= F.lit(float(model.cut))).count())


def resample(documents: DataFrame, labels: DataFrame, seed: int = 29) -> DataFrame:
    """The drawn documents as ``doc_id, log_weight, score``.

    Null and empty texts have log weight 0, like a text that is as likely in either
    model.  Copies of a row share its fate; an empty table gives an empty result."""
    model = fit(documents, labels)
    scores = settle(score(documents, model, seed), "scores")
    return scores.where(F.col("score") >= F.lit(float(least_kept(scores, model))))


def keep_good(documents: DataFrame, labels: DataFrame, seed: int = 29) -> DataFrame:
    """The rows of ``documents`` that ``resample`` draws, with all their columns."""
    model = fit(documents, labels)
    scores = settle(score(documents, model, seed), "scores")
    least = least_kept(scores, model)
    return documents.where(model.log_weight(F.col("text")) + gumbel(seed) >= F.lit(float(least)))
