"""How text filters interact: what each removes, in every order they could run in.

Every document gets one bit per filter that it fails.  All counts of all orders follow from
the number of documents per combination of bits, so the texts are read once and no order is
ever run.

The filter for repeated texts needs to compare documents with each other.  A counting Bloom
filter goes first: tasks count the cells that their texts fall on, the counts are added up,
and a text with a cell of its own is certainly unique.  Only the others are shuffled, as
SHA-256 digests of the whole texts, to find the smallest id of each text."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
#: Too short, repetitive, too many capitals, symbols of markup or code, repeated text.
FILTERS = "ABCDE"
#: Cells of the Bloom filter per document, and the most there are (128 MB as bits).  Where
#: these are too few, more unique texts take part in the exact comparison; results stay the same.
CELLS_PER_DOCUMENT = 8
MOST_CELLS = 1 << 30
_BITMAP = 1 << 15


def _own_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that look at one document alone."""
    letters = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    fails = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * letters > MAX_CAPITALS_PERCENT * F.length(text), text.rlike(SYMBOLS)]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def possible_repeats(rows: DataFrame) -> Column:
    """A condition on ``digest`` that holds for all repeated digests of ``rows`` and few others."""
    half = max(_BITMAP, min(MOST_CELLS, 1 << (CELLS_PER_DOCUMENT * rows.count()).bit_length()) // 2)  # one half for each hash
    cells = [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(half)) + i * half for i in range(2)]
    crowded = rows.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    bitmaps = crowded.groupBy(F.bitmap_bucket_number(F.col("cell") + 1).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("cell") + 1)).alias("bits"))
    bits = np.zeros(2 * half // 8, np.uint8)
    for row in bitmaps.toLocalIterator():  # at most MOST_CELLS bits
        bits[(row.at - 1) * _BITMAP // 8:row.at * _BITMAP // 8] = np.frombuffer(row.bits, np.uint8)

    @F.pandas_udf("boolean")
    def crowded_cells(one: pd.Series, other: pd.Series) -> pd.Series:
        found = [bits[cell.to_numpy() >> 3] >> (cell.to_numpy() & 7).astype(np.uint8) & 1 for cell in (one, other)]
        return pd.Series((found[0] & found[1]).astype(bool))

    return crowded_cells(*cells)


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id, source, mask`` per row of ``documents``: bit 0 for the first of ``FILTERS``, and so on.

    A null text counts as empty and a null source as an empty name.  A text is a repeat if a
    smaller ``doc_id`` has the same one; rows without an id are none and make none."""
    text = F.coalesce("text", F.lit(""))
    rows = settle(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text"),
                                   F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
                  .select("doc_id", "source", _own_failures(F.col("text"), F.col("words")).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "failures")
    rows = rows.withColumn("maybe", possible_repeats(rows))
    firsts = rows.where("maybe and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).distinct()
    repeated = F.col("maybe") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(firsts.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
            .select("doc_id", "source", (F.col("mask") + F.when(repeated, 1 << 4).otherwise(0)).alias("mask")))


def _bits(letters: Column) -> Column:
    return sum((F.when(F.contains(letters, F.lit(letter)), 1 << bit).otherwise(0) for bit, letter in enumerate(FILTERS)), F.lit(0))


def _total(condition, field: str = "documents") -> Column:
    """Sum of ``field`` over the combinations of bits that ``condition`` holds for."""
    return F.aggregate("masks", F.lit(0).cast("long"), lambda total, m: total + F.when(condition(m["mask"]), m[field]).otherwise(0))


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, per source, order of the filters and step.

    ``kept`` documents pass all filters so far.  ``removed`` ones fail here first,
    ``redundant`` ones had failed before, ``unique_fails`` fail nothing else.  ``good_lost`` and
    ``toxic_lost`` count removed documents with that label (of any, where a document has
    several).  ``shapley`` is what the filter removes in all orders together."""
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    masks = (failed_filters(documents).join(marks, "doc_id", "left").groupBy("source", "mask")
             .agg(F.count("*").alias("documents"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic")))
    parts = settle(masks.groupBy(F.col("source").alias("part")).agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks")), "masks")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("here", _bits(F.expr("substring(filter_order, step, 1)"))).withColumn("before", _bits(F.expr("substring(filter_order, 1, step - 1)"))))
    here, before = F.col("here"), F.col("before")

    def fails(mask: Column, bits: Column) -> Column:
        return mask.bitwiseAND(bits) != 0

    def removed(mask: Column) -> Column:
        return fails(mask, here) & ~fails(mask, before)

    # over all orders, each of the filters that a document fails comes first equally often
    every_order = F.aggregate("masks", F.lit(0).cast("long"), lambda total, m: total + F.when(
        fails(m["mask"], here), m["documents"] * (factorial(len(FILTERS)) / F.bit_count(m["mask"])).cast("long")).otherwise(0))
    return steps.select("part", "filter_order", "step", _total(lambda m: ~fails(m, here + before)).alias("kept"), _total(removed).alias("removed"),
                        _total(lambda m: fails(m, here) & fails(m, before)).alias("redundant"), _total(lambda m: m == here).alias("unique_fails"),
                        _total(removed, "good").alias("good_lost"), _total(removed, "toxic").alias("toxic_lost"), every_order.alias("shapley"))
