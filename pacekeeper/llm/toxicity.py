"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text.  The ordinary one holds the most
useful segments of ordinary text; the toxic one holds the same and, before them, the terms
that set toxic text apart.  A window of text that compresses better with the toxic
dictionary is closer to toxic text.  A document's features are the bytes saved per window
on average, at most, and the share of windows with a saving; a logistic curve fitted on
labelled rows turns them into a score from 0 to 1.

The classifier learns from at most ``TRAINING_ROWS`` labelled documents of each class and
``TRAINING_CHARS`` characters of each; scoring always covers whole texts."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 4000
TRAINING_CHARS = 20_000
THRESHOLD = 0.3
WINDOW = 64
_STEM = 4
_ORDINARY_BYTES = 6000


def _windows(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass").lower()
    return [data[i:i + WINDOW] for i in range(0, len(data), WINDOW)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # zstandard finds nothing that lies further back than its window and tables reach
    reach = (len(content) + WINDOW).bit_length()
    settings = zstandard.ZstdCompressionParameters(
        window_log=max(15, reach), hash_log=max(12, reach), chain_log=max(12, reach), search_log=3, min_match=4, strategy=zstandard.STRATEGY_LAZY,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_checksum=False, write_content_size=False, write_dict_id=False)
    raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    @cached_property
    def _compressors(self) -> tuple:
        return _compressor(self.toxic + self.ordinary), _compressor(self.ordinary)

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights}

    def features(self, text: str | None) -> np.ndarray:
        toxic, ordinary = self._compressors
        saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in _windows(text or "")] or [0])
        return np.array([1.0, saved.mean(), np.log1p(max(0, saved.max())), (saved >= 3).mean()])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))

    def column(self, text: Column) -> Column:
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score(t) for t in texts], dtype="float64")

        return scored(text)


def _telling_terms(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words that are far more common in toxic documents, the most telling first.

    Of words that start alike only the first is taken: a dictionary match needs no more."""
    found = [Counter(w for t in texts for w in {*t.lower().split()}) for texts in (toxic, ordinary)]
    share = len(toxic) / (len(toxic) + len(ordinary))
    chance = np.log(len(found[0] | found[1]) + 1) + 1  # what the luckiest of as many words may reach
    value = {}
    for word, n in found[0].items():
        m = found[1][word]
        part = n / (n + m)
        surprise = n * np.log(part / share) + (m * np.log((1 - part) / (1 - share)) if m else 0)
        if n / len(toxic) >= 4 * m / len(ordinary) and surprise > chance:
            value[word] = surprise
    out: dict[str, str] = {}
    for word in sorted(value, key=lambda w: (-value[w], w)):
        out.setdefault(word[:_STEM], word)
    return list(out.values())


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
    return w


def train(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Fit on two lists of texts; ``toxic_share`` is the share of toxic rows to calibrate for."""
    if not toxic or not ordinary:
        return ToxicityModel(b" ", b" ", np.array([8.0 if toxic else -8.0, 0, 0, 0]))
    windows = [w for t in ordinary for w in _windows(t)]
    try:
        common = zstandard.train_dictionary(2 * _ORDINARY_BYTES, windows[:100_000]).as_bytes()[-_ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too little text to choose segments from: take it as it is
        common = b" ".join(windows)[-_ORDINARY_BYTES:]
    terms = _telling_terms(toxic, ordinary)
    model = ToxicityModel(" ".join(["", *terms[::-1], ""]).encode(), common, np.zeros(4))
    x = np.array([model.features(t) for t in toxic + ordinary])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    model.weights = _logistic(x, y)
    model.weights[0] += np.log(toxic_share / (1 - toxic_share)) - np.log(len(toxic) / len(ordinary))
    return model


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1)."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for kind in (1, 0)]
    # the sample has at most 2 * rows rows of two numbers, and as many bounded texts come to the driver
    sample = (documents.select("doc_id", F.substring("text", 1, TRAINING_CHARS).alias("text")).where("text is not null")
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    texts = [list(sample["text"][sample["toxic"] == kind]) for kind in (1, 0)]
    return train(*texts, min(max(toxic / max(total, 1), 0.001), 0.999))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` per row; null and empty texts get the score of no saving."""
    return (documents.select("doc_id", model.column(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
