"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles weighted by how often they occur.  Each of the
``SAMPLES`` samples draws, for every shingle, gamma and uniform variables that depend
on the shingle alone, and keeps the shingle with the least ``a = c / (y e^r)`` (Ioffe's
scheme).  Two texts agree on a sample with a probability equal to their generalised
Jaccard similarity (sum of minima over sum of maxima of the weights), so the share of
equal samples estimates it; its standard error is at most 0.045.

A fingerprint keeps one byte of each sample.  The share of bytes that agree by chance
(1 in 256) is taken out again by ``likeness``.  The draws come from a table of
``_ROWS`` rows picked by the shingle's hash; shingles that share a row still give
different samples."""

from __future__ import annotations

from functools import cache

import numpy as np

from pacekeeper.llm.words import mix, shingles

SAMPLES = 128
_ROWS = 1 << 15
_CHUNK = 4096


@cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(20240229))
    shape = (_ROWS, SAMPLES)
    r = random.standard_gamma(2.0, shape).astype(np.float32)
    log_c = np.log(random.standard_gamma(2.0, shape)).astype(np.float32)
    beta = random.random(shape, np.float32)
    return r, log_c, beta


@cache
def _single() -> np.ndarray:
    """ln a of a shingle that occurs once (there ln weight = 0 and so t = 0)."""
    r, log_c, beta = _draws()
    return log_c + r * beta - r


def fingerprint(text: str | None) -> bytes:
    """``SAMPLES`` bytes; empty for a text without words.  Equal texts give equal bytes."""
    terms, weights = np.unique(shingles(text), return_counts=True)
    if not len(terms):
        return b""
    best = np.full(SAMPLES, np.inf, np.float32)
    chosen = np.zeros(SAMPLES, np.uint64)
    once = weights == 1
    for start in range(0, len(terms), _CHUNK):
        part = slice(start, start + _CHUNK)
        found = terms[part][once[part]]
        if len(found):
            log_a = _single()[(found % np.uint64(_ROWS)).astype(np.int64)]
            _keep(best, chosen, log_a, log_a.argmin(axis=0), found[:, None])
        found = terms[part][~once[part]]
        if len(found):
            r, log_c, beta = (x[(found % np.uint64(_ROWS)).astype(np.int64)] for x in _draws())
            log_w = np.log(weights[part][~once[part]]).astype(np.float32)[:, None]
            t = np.floor(log_w / r + beta)
            log_a = log_c - r * (t - beta) - r
            _keep(best, chosen, log_a, log_a.argmin(axis=0), mix(found[:, None] + t.astype(np.uint64)) * (t > 0) + found[:, None] * (t == 0))
    return (mix(chosen) >> np.uint64(56)).astype(np.uint8).tobytes()


def _keep(best: np.ndarray, chosen: np.ndarray, log_a: np.ndarray, at: np.ndarray, samples: np.ndarray) -> None:
    """Put the least ``log_a`` of each column into ``best`` where it is lower."""
    columns = np.arange(SAMPLES)
    least = log_a[at, columns]
    lower = least < best
    best[lower] = least[lower]
    chosen[lower] = samples[at, columns if samples.shape[1] > 1 else 0][lower]


def likeness(one: bytes, other: bytes) -> float:
    """Estimated similarity, 0 to 1; two texts without words are alike, one is unlike any other."""
    if not one or not other:
        return float(one == other)
    equal = np.count_nonzero(np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8)) / SAMPLES
    return max(0.0, (equal - 1 / 256) / (1 - 1 / 256))
