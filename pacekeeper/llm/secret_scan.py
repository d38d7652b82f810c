"""Secrets in text: fixed patterns and a linear-chain conditional random field.

The patterns find what looks like a secret by itself.  The random field tags each token
near a suspicious one as the begin or inside of a secret or as outside, from its shape,
its neighbours and features of the whole text, and finds secrets that no pattern covers.
It learns from the patterns' own finds in a bounded sample, with the patterns' keywords
seen only through neighbour features, and decodes by Viterbi's algorithm.

The whole text is searched for suspicious tokens: those with a keyword in them, and those of
six characters or more with a digit or with a capital after a small letter.  Each is decoded
with ``_AROUND`` characters on both sides."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle

SAMPLE_ROWS = 1000
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_SETS = re.compile(r"[:=]")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+|[^\sA-Za-z0-9+/_.-]")
_KEYWORDS = "secret|token|key|pass|pwd|auth|bearer|credential|private"
_KEYWORD = re.compile(_KEYWORDS, re.ASCII | re.IGNORECASE)
_PART = r"[A-Za-z0-9+/_.-]"
_REST = re.compile(f"(?<={_PART}){_PART}*+")
_SUSPECT = re.compile(rf"(?<!{_PART})(?:(?={_PART}{{6}})(?:[A-Za-z+/_.-]*+[0-9]|{_PART}*?[a-z][A-Z])|{_PART}*?(?ai:{_KEYWORDS})){_PART}*+")
_AROUND = 60
_BUCKETS = 1 << 12
_OUTSIDE, _BEGIN, _INSIDE = range(3)
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (start, end, kind), by start, then kind."""
    # the cheap search for a sign that every assignment has spares most texts the slow pattern
    assigned = _ASSIGN.finditer(text) if _SETS.search(text) else ()
    found = [(m.start(), m.end(), "assign") for m in assigned if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def overlap_finder(spans: list[Span]) -> Callable[[int, int], list[Span]]:
    """A function from start and end to the ``spans`` (in order) that overlap them."""
    starts, reach = [s[0] for s in spans], [*accumulate((s[1] for s in spans), max)]
    return lambda start, end: [s for s in spans[bisect_right(reach, start):bisect_left(starts, end)] if s[1] > start]


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def stretches(text: str) -> list[list[re.Match]]:
    """Tokens around suspicious ones, overlapping surroundings joined."""
    areas: list[list[int]] = []
    for m in _SUSPECT.finditer(text):
        start, end = max(0, m.start() - _AROUND), min(len(text), m.end() + _AROUND)
        # no token is cut: the first is left out and the last taken whole
        start, end = (rest.end() if (rest := _REST.match(text, at)) else at for at in (start, end))
        if areas and start <= areas[-1][1]:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    return [list(_TOKEN.finditer(text, start, end)) for start, end in areas]


def _kind(char: str) -> str:
    return "0" if char.isdigit() else "a" if char.isalpha() else char


def _traits(token: str) -> tuple[str, ...]:
    """Length, share of digits, changes between letters and digits, and variety of characters."""
    letters = "".join(_kind(c) for c in token[:64])
    changes = len(re.findall("a0|0a", letters))
    return (f"len{min(len(token), 32) // 8}", f"digits{3 * letters.count('0') // len(letters)}",
            f"changes{min(changes, 6) // 2}", f"varied{min(len({*token}), 16) // 4}")


@lru_cache(1 << 16)
def _bucket(place: int, name: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{place}:{name}") % _BUCKETS


def text_features(text: str) -> tuple[str, ...]:
    """What every token of a text shares: how much it assigns, and its length."""
    return f"assigns{min(3, text.count('=') + text.count(': '))}", f"long{min(4, len(text) // 2000)}"


def token_features(file: tuple[str, ...], tokens: list[re.Match]) -> np.ndarray:
    """Hashed features of each token, those of its text (``file``) included: a row of bucket numbers per token."""
    words = [m[0] for m in tokens]
    rows = []
    for i, word in enumerate(words):
        before, after = words[max(0, i - 4):i], words[i + 1:i + 2]
        near = " ".join(before)
        traits = _traits(word)
        keyword = bool(_KEYWORD.search(near))
        names = ("always", *traits, "".join(traits[:3]), f"before{_kind(before[-1][-1]) if before else ''}",
                 f"after{_kind(after[0][0]) if after else ''}", f"keyword{keyword}", f"keyword{keyword}{traits[2]}",
                 f"sets{any(w in '=:' for w in before)}{traits[2]}", *file)
        rows.append([_bucket(k, n) for k, n in enumerate(names)])
    return np.array(rows, np.int64)


def token_tags(tokens: list[re.Match], spans: list[Span]) -> np.ndarray:
    """Begin, inside or outside of a found secret; the keyword before an assigned value is outside."""
    tags = np.zeros(len(tokens), np.int64)
    for start, end, _ in spans:
        inside = [i for i, m in enumerate(tokens) if m.start() < end and m.end() > start and len(m[0]) >= 6 and not _KEYWORD.fullmatch(m[0])]
        for n, i in enumerate(inside):
            tags[i] = _INSIDE if n else _BEGIN
    return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass(frozen=True)
class RandomField:
    """``states``: weight of each feature bucket for each tag; ``moves``: of each tag after another."""

    states: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest tags (Viterbi)."""
        scores = sum(self.states[column] for column in features.T)
        best, back = scores[0].copy(), []
        best[_INSIDE] = -np.inf
        for row in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def train(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 80, rate: float = 0.3) -> RandomField:
    """Maximise the penalised conditional likelihood of the tags with Adagrad.

    ``sequences`` are (features, tags); all run through the forward-backward recursion at
    once, padded to the longest."""
    states, moves = np.zeros((_BUCKETS, 3)), np.zeros((3, 3))
    moves[_OUTSIDE, _INSIDE] = -20.0
    if not sequences:
        states[:, _OUTSIDE] = 1.0
        return RandomField(states, moves)
    longest, width = max(len(t) for _, t in sequences), sequences[0][0].shape[1]
    x = np.zeros((len(sequences), longest, width), np.int64)
    y = np.zeros((len(sequences), longest), np.int64)
    real = np.zeros((len(sequences), longest), bool)
    for n, (features, tags) in enumerate(sequences):
        x[n, :len(tags)], y[n, :len(tags)], real[n, :len(tags)] = features, tags, True
    pairs, used = real[:, 1:], x[real].ravel()
    seen = np.zeros((3, 3))
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    past = [np.full_like(states, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(rounds):
        emit = states[x].sum(axis=2) * real[:, :, None]
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, longest):
            step = _log_sum(forward[:, t - 1, :, None] + moves, 1) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(moves + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = _log_sum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * real[:, :, None]
        both = np.exp(forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.zeros_like(states)
        error = np.eye(3)[y] * real[:, :, None] - chance
        for tag in range(3):
            slope[:, tag] = np.bincount(used, np.repeat(error[real][:, tag], width), _BUCKETS)
        for values, gradient, squares in ((states, slope - 0.1 * states, past[0]),
                                          (moves, seen - (both * pairs[:, :, None, None]).sum(axis=(0, 1)) - 0.1 * moves, past[1])):
            squares += gradient ** 2
            values += rate * gradient / np.sqrt(squares)
        moves[_OUTSIDE, _INSIDE] = -20.0
    return RandomField(states, moves)


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features and tags of every 40 tokens near suspicious ones, with a random order."""
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            near, file, rows = overlap_finder(pattern_spans(text)), text_features(text), []
            for tokens in stretches(text):
                for part in (tokens[at:at + 40] for at in range(0, len(tokens), 40)):
                    start, end = part[0].start(), part[-1].end()
                    order = xxhash.xxh3_64_intdigest(f"{key}:{start}") >> 1
                    rows.append((order, token_features(file, part).ravel(), token_tags(part, near(start, end))))
            yield pd.DataFrame(rows, columns=["key", "features", "tags"])


def _first_keys(rows: DataFrame, n: int) -> DataFrame:
    """The rows with the ``n`` smallest values of ``key``.  Only keys are sorted, and only the last one is fetched."""
    last = rows.select("key").distinct().orderBy("key").limit(n).agg(F.max("key")).first()[0]
    return rows.where(F.col("key") <= F.lit(last).cast("long"))


def fit(documents: DataFrame, rows: int = SAMPLE_ROWS) -> RandomField:
    """Fit on ``rows`` random texts that may match a fixed pattern, and on ``2 * rows`` random
    sequences of at most 40 tokens from anywhere in them.

    Tasks turn the texts into features, so that what is fetched has the same bound at every size."""
    likely = documents.where(F.col("text").rlike(rf"[0-9]{_PART}{{7}}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"))
    texts = _first_keys(likely.select(F.xxhash64("text").alias("key"), "text"), rows).groupBy("key").agg(F.min("text").alias("text"))
    examples = settle(texts.mapInPandas(_examples, "key long, features array<int>, tags array<int>"), "examples")
    sample = _first_keys(examples, 2 * rows).orderBy("key").toPandas()
    return train([(np.reshape(x, (len(y), -1)).astype(np.int64), np.asarray(y, np.int64)) for x, y in zip(sample["features"], sample["tags"])])


def find_secrets(text: str, model: RandomField) -> list[Span]:
    """All pattern matches, and decoded secrets that touch none of them."""
    base, file = pattern_spans(text), text_features(text)
    near = overlap_finder(base)
    extra: list[Span] = []
    for tokens in stretches(text):
        run: list[re.Match] = []
        for token, tag in [*zip(tokens, model.decode(token_features(file, tokens))), (None, _OUTSIDE)]:
            if run and tag != _INSIDE:
                extra.append((run[0].start(), run[-1].end(), "model"))
                run = []
            if tag != _OUTSIDE:
                run.append(token)
    return in_order(base + [e for e in extra if not near(e[0], e[1])])


def scan(documents: DataFrame, model: RandomField) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_model, base_sha256, spans`` per row.

    Spans count code points and are written ``kind:start:end``; ``base_sha256`` digests the
    spans of the fixed patterns alone.  A null text counts as empty."""
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_model long, base_sha256 string, spans string"

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text or "", model)
                base = written([s for s in spans if s[2] != "model"])
                rows.append([*(sum(s[2] == kind for s in spans) for kind in KINDS), hashlib.sha256(base.encode()).hexdigest(), written(spans)])
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_model", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, schema)
