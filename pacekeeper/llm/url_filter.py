"""URL verdicts from rules and a Bloom filter cascade.

The cascade answers exactly, for every key of a known universe, whether it is listed.
Its first level is a Bloom filter of the listed keys.  The next level holds the unlisted
keys that pass it by mistake, the one after that the listed keys that pass level two, and
so on until a level makes no mistake.  A key is listed if the first level that refuses it
is an even one.  The filters are small (about the number of listed keys times the log of
the universe's size over it), so tasks test keys by themselves, without a join.

The filters are broadcast only while they stay below ``max_bytes``, a size known from the
counts before anything is built; a longer list is answered by a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle

MAX_BYTES = 256 << 20
_WORD_BITS = 32


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``bits`` as an array of 32-bit words, ``size`` bits, ``hashes`` probes."""

    bits: np.ndarray
    size: int
    hashes: int
    number: int

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.ones(len(first), bool)
        for at in positions(first, second, self.size, self.hashes, self.number).T:
            out &= (self.bits[at // _WORD_BITS] >> (at % _WORD_BITS).astype(np.uint32)) & np.uint32(1) == 1
        return out


def positions(first: np.ndarray, second: np.ndarray, size: int, hashes: int, number: int) -> np.ndarray:
    """Bit positions of keys (rows) by double hashing; ``number`` sets the levels apart."""
    first, second = first.astype(np.uint64), second.astype(np.uint64) | np.uint64(1)
    start = first ^ (second * np.uint64(2 * number + 1)) ^ (first >> np.uint64(29 + number % 7))
    steps = np.arange(hashes, dtype=np.uint64)
    spread = (start[:, None] + steps * second[:, None]) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


def filter_shape(count: int, others: int, first: bool) -> tuple[int, int]:
    """Bits and probes for ``count`` keys when ``others`` keys must mostly be refused.

    The first level lets about as many others pass as there are keys; later ones half."""
    rate = min(0.5, max(count, 1) / max(others, 1)) if first else 0.5
    size = max(64, int(np.ceil(-max(count, 1) * np.log(rate) / np.log(2) ** 2)))
    return size, max(1, round(-np.log2(rate)))


def _level(keys: DataFrame, size: int, hashes: int, number: int) -> Level:
    @F.pandas_udf("array<long>")
    def probe(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(positions(first.to_numpy(), second.to_numpy(), size, hashes, number)))

    words = (keys.select(F.explode(probe("first", "second")).alias("at"))
             .groupBy(F.floor(F.col("at") / _WORD_BITS).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(at % {_WORD_BITS} as int))")).alias("bits")))
    bits = np.zeros(size // _WORD_BITS + 1, np.uint32)
    found = words.toPandas()
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return Level(bits, size, hashes, number)


def _passing(keys: DataFrame, level: Level) -> DataFrame:
    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(level.passes(first.to_numpy(), second.to_numpy()))

    return keys.where(passes("first", "second"))


def key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit(1)).alias("second")]


def build(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """The levels for ``listed`` keys within ``universe``; both are one string column.

    Null keys are ignored and repeated keys count once."""
    name = universe.columns[0]
    distinct = lambda keys: keys.toDF("key").where("key is not null").distinct()
    marked = settle(distinct(universe).join(distinct(listed).withColumn("_listed", F.lit(True)), "key", "left")
                    .select(*key_hashes(F.col("key")), F.coalesce("_listed", F.lit(False)).alias("listed")), f"{name}-keys")
    inside, outside = marked.where("listed"), marked.where("not listed")
    levels: list[Level] = []
    count = inside.count()
    while count:
        level = _level(inside, *filter_shape(count, outside.count(), not levels), len(levels))
        levels.append(level)
        inside, outside = settle(_passing(outside, level), "passing"), inside
        count = inside.count()
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed; false for null."""
    @F.pandas_udf("boolean")
    def test(first: pd.Series, second: pd.Series) -> pd.Series:
        first, second = first.to_numpy(), second.to_numpy()
        out, open_ = np.zeros(len(first), bool), np.arange(len(first))
        for level in levels:
            passed = level.passes(first[open_], second[open_])
            open_ = open_[passed]
            out[open_] = level.number % 2 == 0
        return pd.Series(out)

    return F.when(key.isNull(), False).otherwise(test(*key_hashes(key)))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _first_fit(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def judge(pages: DataFrame, rules: Sequence[Rule], listed_hosts: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides; without one, hosts in ``listed_hosts`` (one string
    column) are blocked and others allowed."""
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = urls.select("host").distinct()
    names = listed_hosts.toDF("host")
    count, others = names.distinct().count(), hosts.count()
    if 2 * filter_shape(count, others, True)[0] // 8 <= max_bytes:
        urls = urls.withColumn("_listed", is_listed(build(names, hosts), F.col("host")))
    else:
        urls = urls.join(names.distinct().withColumn("_listed", F.lit(True)), "host", "left")
    fit = lambda value: _first_fit(rules, F.col("host"), F.col("path"), value)
    return urls.select("page_id", "host", "path", fit(str).alias("rule"),
                       F.coalesce(fit(lambda r: r.verdict), F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict"))
