"""How differently the sources of a language use its words.

A word's share in a source is smoothed and counted in whole billionths, so results are
exact.  Two sources differ by the sum of the differences of all shares.

The words of a language are dealt into blocks, and each source has one row per block: the
sorted ids of the words it uses, and how often.  For each pair of sources, their rows of a
block meet and are merged by searching the longer one for the shorter one's ids.  That
prices the words that both use and those that only one uses.  Words that neither uses all
differ by the same amount, so their number is enough.  Sources meet in groups of ``GROUP``,
which saves sending a row to every partner by itself."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle

MIN_DOCUMENTS = 30
SMOOTHING = 5
WHOLE = 10**9
TOP_TERMS = 50
GROUP = 16
BLOCK_TERMS = 4096
#: Entries that a task holds before it passes its counts on.
_HELD = 500_000
#: Lower-cases A-Z; other bytes below 128 than letters become spaces.
_LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences, and documents that have the term.

    Terms are runs of letters and of characters beyond ASCII.  Nulls count as empty text."""
    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, holders) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                                              pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                                              pa.array([holders[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                n, holders = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                terms = text.as_py().encode().translate(_LETTERS).split()
                n.update(terms)
                holders.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > _HELD:
                yield from rows(found)
                found = {}
        yield from rows(found)

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: str, total: str, terms: str) -> Column:
    """Share of a term in billionths; null without terms."""
    return F.expr(f"if({terms} > 0, 1 + cast(({count} + {SMOOTHING}) as decimal(20,0)) * {WHOLE}L div ({total} + {SMOOTHING} * {terms}), null)")


def _shares(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """As ``_share``, in steps of three digits so that no product outgrows 64 bits."""
    size = total + SMOOTHING * terms
    share, rest = np.divmod(count + SMOOTHING, size)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + step
    return share + 1


def _difference(a, b) -> int:
    """Summed differences of the shares of all terms of a block in two sources."""
    if not a.terms:
        return 0
    none = np.zeros(1, np.int64)
    (short_ids, short, no_short), (long_ids, long, no_long) = sorted(
        [(x.ids, _shares(x.counts, x.total, x.terms), _shares(none, x.total, x.terms)[0]) for x in (a, b)], key=lambda x: len(x[0]))
    at = np.minimum(np.searchsorted(long_ids, short_ids), len(long_ids) - 1)
    both = long_ids[at] == short_ids
    only_long = np.ones(len(long), bool)
    only_long[at[both]] = False
    absent = a.block_terms - len(short) - int(only_long.sum())
    return int(np.abs(short[both] - long[at[both]]).sum() + np.abs(short[~both] - no_long).sum()
               + np.abs(long[only_long] - no_short).sum() + absent * abs(no_short - no_long))


def _priced(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """The difference of each source of ``left`` and each of ``right``; once per pair within one group."""
    _, _, one, other = key
    rows = [(a.lang, a.source, b.source, _difference(a, b)) for a in left.itertuples() for b in right.itertuples() if one != other or a.number < b.number]
    return pd.DataFrame(rows, columns=["lang", "a", "b", "value"])


def _pairs(groups: DataFrame, blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each source and each other one of its language."""
    sorted_terms = F.array_sort(F.collect_list(F.struct("id", "n")))  # about BLOCK_TERMS at most
    vectors = entries.groupBy("lang", "source", "block").agg(sorted_terms.alias("t")).select("lang", "source", "block", F.col("t.id").alias("ids"), F.col("t.n").alias("counts"))
    none = F.array().cast("array<long>")
    rows = settle(groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1)))
                  .join(blocks, ["lang", "block"], "left").join(vectors, ["lang", "source", "block"], "left")
                  .withColumn("group", F.expr(f"cast(number div {GROUP} as int)")).withColumn("groups", F.expr(f"cast((sources - 1) div {GROUP} as int)"))
                  .select("lang", "source", "block", "number", "total", "terms", "group", "groups", F.coalesce("block_terms", F.lit(0)).alias("block_terms"),
                          F.coalesce(F.col("ids").cast("array<long>"), none).alias("ids"), F.coalesce("counts", none).alias("counts")), "vectors")
    left = rows.withColumn("one", F.col("group")).withColumn("other", F.explode(F.sequence("group", "groups")))
    right = rows.withColumn("other", F.col("group")).withColumn("one", F.explode(F.sequence(F.lit(0), "group")))
    key = ["lang", "block", "one", "other"]
    priced = (left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_priced, "lang string, a string, b string, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return priced.select("lang", F.explode(both).alias("p"), "value").select("lang", "p.*", "value")


def divergence(documents: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by how much they differ, part
    ``term`` the ``TOP_TERMS`` terms that the source uses more than its language does.  Terms in
    fewer than ``MIN_DOCUMENTS`` documents of the language don't count.  A language without
    terms has differences of 0.  Null texts, languages and sources count as empty."""
    counts = settle(term_counts(documents), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n")).where(F.col("documents") >= MIN_DOCUMENTS)
    terms = settle(terms.select("lang", "term", "lang_n"), "terms")
    languages = (terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
                 .withColumn("blocks", F.ceil(F.col("terms") / BLOCK_TERMS).cast("int")))
    # dealt by block as well, as the join may have left each language in one task
    numbered = (terms.join(languages, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")).repartition("lang", "block")
                .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))).select("lang", "term", "block", "id", "lang_n"))
    entries = settle(counts.select("lang", "source", "term", "n").join(numbered, ["lang", "term"]), "entries")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_language = Window.partitionBy("lang")
    groups = settle(documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
                    .join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
                    .withColumn("number", F.row_number().over(of_language.orderBy("source")) - 1).withColumn("sources", F.count("*").over(of_language)), "groups")
    blocks = entries.groupBy("lang", "block").agg(F.count_distinct("id").alias("block_terms"))
    favoured = (entries.join(groups, ["lang", "source"]).withColumn("value", _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms"))
                .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [(_pairs(groups, blocks, entries).withColumn("rank", rank), "pair"), (favoured.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS), "term")]
    one, other = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for rows, part in parts]
    return one.unionByName(other)
