"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A source smaller than its target is
repeated: each document is taken as many whole times as fit (the certain copies), and
the words still missing are drawn by Pareto order sampling.  Documents are ranked by
``random odds / inclusion odds`` and taken in that order until the words are reached, so
a source gets a sample of fixed size with unequal inclusion probabilities.  The document
at the cut is taken in part, which makes the source's total exact to the word.

The random numbers come from a hash of id and text, so reruns agree.  No task sorts a
source: words are first summed by bins of the rank, and only the bin that holds the cut
is ordered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_BIN_ROWS = 2000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``, any others).

    Sources in code point order, null last, weigh ``weights`` in turn and share the total
    of all sizes.  No target exceeds ``most_copies`` times its source's size; the excess is
    shared again by weight.  That ends at one level of words per weight unit, at which the
    sources below it are full: the level at the first source, by how soon it is full, that is
    not.  Later ones give lower levels, as they count that source as full."""
    everywhere = Window.orderBy(F.col("_full"), F.col("source").asc_nulls_last())
    before = everywhere.rowsBetween(Window.unboundedPreceding, -1)
    onwards = everywhere.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * float(most_copies)
    return (sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("_full", limit / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(Window.partitionBy())
                                   - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("_weight").over(onwards))
            .withColumn("_level", F.max(F.when(F.col("_full") >= F.col("_level"), F.col("_level"))).over(Window.partitionBy()))
            .withColumn("target", F.least(limit, F.coalesce("_level", F.lit(0.0)) * F.col("_weight")))
            .drop("_weight", "_full", "_level"))


def _random(seed: int) -> Column:
    """Uniform in (0, 1), fixed by the row's id and text."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def _rank(random: Column, preference: Column, share: Column) -> Column:
    """Random odds over inclusion odds as a number in (0, 1) that rises with them."""
    odds = random / (1 - random) * (1 - share) / (F.nullif(share, F.lit(0.0)) * preference)
    return odds / (1 + odds)


def _measured(documents: DataFrame, preference: Column | None, seed: int, *others: Column) -> DataFrame:
    """``source, size, random, preference`` of each document, after ``others``."""
    size = word_count(F.col("text"))
    chosen = F.log2(size + 2.0) if preference is None else preference.cast("double")
    return documents.select(*others, "source", size.alias("size"), _random(seed).alias("random"), chosen.alias("preference"))


def draw(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
         preference: Column | None = None, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sized documents and, per source, how to take them.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  ``preference`` multiplies a
    document's odds of an extra copy (positive; by default the logarithm of its length, as long
    texts teach more per word and are rarer).  Returns
    ``doc_id, source, size, random, preference`` per document and ``source, source_size,
    target, copies, share, cut, part`` per source: ranks below ``cut`` give one more copy
    than ``copies``, a rank equal to it the first ``part`` words."""
    sized = settle(_measured(documents, preference, seed, F.col("doc_id")), "sizes")
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")),
                      weights, most_copies)
    size = F.greatest(F.col("source_size"), F.lit(1))
    # one task holds one row per source here
    sources = settle(sources.withColumn("copies", F.floor(F.col("target") / size))
                     .withColumn("_missing", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
                     .withColumn("share", F.least(F.col("_missing") / size, F.lit(1 - 1e-12))), "sources")
    ranked = (sized.join(sources.where("_missing > 0").withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("rank", _rank(F.col("random"), F.col("preference"), F.col("share")))
              .withColumn("_bin", F.floor(F.col("rank") * F.ceil(F.col("_rows") / _BIN_ROWS)))
              .select("source", "rank", "_bin", "size", "_missing"))
    so_far = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (ranked.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
            .withColumn("_before", F.coalesce(F.sum("_words").over(so_far), F.lit(0)))
            .selectExpr("source _source", "_bin _cut_bin", "_words", "_before"))
    within = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranked.join(bins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_cut_bin"))
                        & (F.col("_before") < F.col("_missing")) & (F.col("_missing") <= F.col("_before") + F.col("_words")))
            .withColumn("part", F.col("_missing") - F.col("_before") - F.coalesce(F.sum("size").over(within), F.lit(0)))
            .where("part > 0 and part <= size").groupBy("source").agg(F.max_by("part", "rank").alias("part"), F.max("rank").alias("cut"))
            .withColumnRenamed("source", "_source"))
    takes = (sources.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
             .select("source", "source_size", "target", "copies", "share", "cut", "part"))
    return sized, settle(takes, "takes")


def _taken(takes: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the (few) sources to rows with ``source, size, random, preference``; add ``taken``."""
    rank = _rank(F.col("random"), F.col("preference"), F.col("share"))
    extra = F.when(rank < F.col("cut"), F.col("size")).when(rank == F.col("cut"), F.col("part")).otherwise(F.lit(0))
    return (documents.join(takes.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("taken", (F.col("copies") * F.col("size") + extra).cast("long")).drop("_source"))


def mix(documents: DataFrame, **settings) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per row of ``documents``.

    A null text has size 0 and gives no words; an empty table gives an empty result.
    Rows repeated exactly are treated alike."""
    sized, takes = draw(documents, **settings)
    return _taken(takes, sized).select("doc_id", "size", "source_size", "target", "taken")


def mixed_texts(documents: DataFrame, preference: Column | None = None, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: one row per copy taken, with the columns of ``documents``.

    The last copy of the document at a source's cut holds its first words only.  A column
    ``n_chars`` follows the text.  Documents without words are not in the mix."""
    _, takes = draw(documents, preference=preference, seed=seed, **settings)
    rows = _measured(documents, preference, seed, F.struct("*").alias("_row"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    cut = F.array_join(F.slice(F.split("_row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), rest.cast("int")), "")
    out = (_taken(takes, rows).where("size > 0 and taken > 0")
           .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
           .withColumn("_text", F.when(rest < F.col("size"), cut).otherwise(F.col("_row.text"))))
    values = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return out.select(*[values.get(c, F.col(f"_row.`{c}`")).alias(c) for c in documents.columns])
