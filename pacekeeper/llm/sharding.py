"""A reproducible shuffle into shards of equal size.

Rows are numbered from 0, and a Feistel network permutes the numbers.  The place of a row in
the shuffled order follows from its number alone, and the other way round, so any shard and
slot can be computed without moving a row.

The network works on pairs of digits to the base of the square root of the number of rows,
rounded up.  A result beyond the last row is permuted again until it is a row's number
(cycle walking), which keeps the whole a permutation."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle

ROUNDS = 4
#: Turns of a cycle walk.  Up to 256 rows, fewer than that many numbers lie beyond the last
#: row; with more rows, a turn ends there with a chance of an eighth at most.
WALK = 32
_BUCKETS = 1 << 14


def _turn(number: Column, side: int, seed: int, back: bool) -> Column:
    """All rounds of the network once, on numbers below ``side`` squared."""
    def noise(half: Column, step: int) -> Column:
        return F.pmod(F.xxhash64(half, F.lit(seed), F.lit(step)), F.lit(side))

    high, low = F.call_function("div", number, F.lit(side)), F.pmod(number, F.lit(side))
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if back:
            high, low = F.pmod(low - noise(high, step), F.lit(side)), high
        else:
            high, low = low, F.pmod(high + noise(low, step), F.lit(side))
    return high * side + low


def permuted(number: Column, rows: int, seed: int = 0, back: bool = False) -> Column:
    """The place of row ``number`` in the shuffled order of ``rows`` rows, both from 0.

    With ``back``, the number of the row at a place."""
    side = isqrt(max(rows, 1) - 1) + 1
    first = _turn(number.cast("long"), side, seed, back)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), first, lambda at, _: F.when(at < rows, at).otherwise(_turn(at, side, seed, back)))
    return F.when(first < rows, first).when(walk < rows, walk).otherwise(F.raise_error(F.lit("no place found; use another seed")).cast("long"))


def number_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with a ``number`` from 0 each, and how many there are.

    The numbers depend on the rows' values only, not on how they are partitioned: they follow
    a hash of all columns and then the values.  Equal rows get different numbers."""
    columns = rows.columns
    hashed = settle(rows.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS))), "rows-to-number")
    counts = hashed.groupBy("_bucket").agg(F.count("*").alias("rows"))
    starts = settle(counts.select("_bucket", "rows", (F.sum("rows").over(Window.orderBy("_bucket")) - F.col("rows")).alias("_start")), "first-numbers")  # at most _BUCKETS rows
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*columns)) - 1
    numbered = hashed.withColumn("_place", place).join(F.broadcast(starts.drop("rows")), "_bucket")
    return numbered.select(*columns, (F.col("_start") + F.col("_place")).alias("number")), starts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def shard(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with a ``shard`` below ``shards`` and a ``slot`` in it.

    Shards differ by one row at most, and the slots of each run from 0 without gaps.  Give
    narrow rows that identify a document: they are sorted, null values first.  Columns must be
    of types that can be sorted."""
    numbered, total = number_rows(rows)
    place = permuted(F.col("number"), total, seed)
    return (numbered.withColumn("_place", place).select(*rows.columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                                                        F.call_function("div", "_place", F.lit(shards)).alias("slot")))


def row_at(shard_: Column, slot: Column, shards: int, rows: int, seed: int = 0) -> Column:
    """The number, as of ``number_rows``, of the row in a slot of a shard."""
    return permuted(slot * shards + shard_, rows, seed, back=True)


def shard_documents(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` per document; ``size`` is its bytes and one for its end.

    A null text has no bytes.  Every row has its own slot, also where ids repeat or are null."""
    text = F.coalesce("text", F.lit(""))
    return shard(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), shards, seed)
