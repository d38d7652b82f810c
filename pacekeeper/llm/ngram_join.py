"""Documents whose sets of word shingles overlap by a Jaccard similarity of 0.8 or more.

The similarity join is a product of the sparse document-by-shingle matrix with its own
transpose, done in blocks: one block per shingle column, of which only the entries that
can matter are kept.

* Shingles have one global order, rare ones first.  Two similar sets share a shingle among
  the first fifth of either, so only those entries (the prefix) enter the product.
* A pair first meets at its first common shingle.  What comes before it in either set is
  not shared, which bounds the overlap from above; pairs whose bound is below what their
  sizes ask for are discarded unseen.
* Each set has a row of parity bits, about one per shingle.  Two rows differ in at most as
  many bits as the sets differ in shingles, so pairs whose bits differ too much are
  discarded before any whole set is shuffled.
* A column is not multiplied out to all pairs.  Its rows are first compared with the most
  typical document of the column, and what is alike is merged.  Only documents that remain
  outside are compared with the others.  No link between two components is lost: every
  similar pair meets in some column, and a column is done when its documents are all in
  one component.

Overlaps are counted exactly, on whole sets.  Texts with equal sets are one row of the
matrix.  Shingles and sets are known by 64-bit hashes: among 10**9 different sets, a
false match has a probability of 3 %."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.llm.components import connected_components
from pacekeeper.llm.tables import settle
from pacekeeper.llm.words import shingle_set

#: The order knows the counts of this many of the most frequent shingles; the rest counts as
#: rare.  Any order gives the same links, a better one fewer comparisons.
FREQUENT_SHINGLES = 1 << 19
_LOCAL_COUNT = 2
_COLUMN_ROWS = 10_000
_BITS = 1 << 24


def _name(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def _parity(found: np.ndarray) -> np.ndarray:
    """How many shingles fall on each bit, modulo 2; a power of two of bits, one per shingle or more."""
    bits = 64 << ((len(found) - 1) // 64).bit_length()
    counts = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def frequent_shingles(documents: DataFrame, most: int = FREQUENT_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles (sorted) and their counts, over all documents.

    Tasks leave out what a batch of rows holds less than ``_LOCAL_COUNT`` times, so the
    counts are lower bounds; the driver gets at most ``most`` of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t) for t in batch["text"]]
            values, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0))
            yield pd.DataFrame({"shingle": values[n >= _LOCAL_COUNT].astype(np.int64), "n": n[n >= _LOCAL_COUNT]})

    counts = settle(documents.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "counts")
    # the least count whose shingles, with all more frequent ones, number at most ``most``
    least, total = None, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).toLocalIterator():
        total += row.shingles
        if total > most:
            break
        least = row.n
    top = counts.where(F.col("n") >= F.lit(least)).toPandas()
    values = top["shingle"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def _prefixes(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, name, size, rare, prefix, parts, parity`` per document.

    ``rare`` counts the set's shingles outside the frequent ones; ``parts`` says into how
    many parts a column is split when tasks look through it."""
    known, counts = frequent

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text)
                n = np.zeros(len(found), np.int64)
                if len(known) and len(found):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    n = np.where(known[at] == found, counts[at], 0)
                order = np.lexsort((found, n))[:len(found) - -(-4 * len(found) // 5) + 1] if len(found) else np.zeros(0, np.int64)
                rows.append((_name(found) if len(found) else None, len(found), int((n == 0).sum()),
                             found[order].astype(np.int64), (n[order] // _COLUMN_ROWS + 1).astype(np.int32),
                             _parity(found) if len(found) else None))
            out = pd.DataFrame(rows, columns=["name", "size", "rare", "prefix", "parts", "parity"])
            out["name"] = pd.array([row[0] for row in rows], "Int64")  # a null would turn the others into floats
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, name long, size int, rare int, prefix array<long>, parts array<int>, parity array<long>"
    return settle(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema), "prefixes")


def _shared_entries(prefixes: DataFrame) -> DataFrame:
    """Matrix entries ``shingle, name, size, rare, place`` in columns of at least two different sets."""
    sets = prefixes.where("name is not null").groupBy("name").agg(F.first(F.struct("size", "rare", "prefix", "parts")).alias("s"))
    entries = (sets.select("name", "s.size", "s.rare", F.posexplode(F.arrays_zip("s.prefix", "s.parts")).alias("place", "e"))
               .select(F.col("e.prefix").alias("shingle"), F.pmod("name", "e.parts").cast("int").alias("part"), "name", "size", "rare", "place",
                       (F.col("e.parts") > 1).alias("split")))
    column = Window.partitionBy("shingle", "part").orderBy("name")
    return settle(entries.withColumn("_before", F.lag("name").over(column)).withColumn("_after", F.lead("name").over(column))
                  .where("split or _before is not null or _after is not null").select("shingle", "name", "size", "rare", "place"), "entries")


def _may_link(a: str, b: str) -> Column:
    """Whether two entries of a column leave room for a similarity of 0.8 (overlap of 4/9 of both sizes)."""
    return F.expr(f"9 * least({a}.size - {a}.place, {b}.size - {b}.place) >= 4 * ({a}.size + {b}.size)")


def _halved(parity: str, length: Column) -> Column:
    """``parity`` as a row of ``length`` numbers, which is its own length or half of it."""
    return (F.when(F.size(parity) == length, F.col(parity))
            .otherwise(F.zip_with(F.slice(parity, 1, length), F.slice(parity, length + 1, length), lambda x, y: x.bitwiseXOR(y))))


def _close_pairs(pairs: DataFrame, parities: DataFrame) -> DataFrame:
    """``pairs`` without those whose parity bits rule out a similarity of 0.8.

    Similar sets differ in at most a ninth of their summed sizes.  Sizes of candidates are
    within a fifth of each other, so one row of bits is at most twice as long as the other."""
    length = F.least(F.size("a_parity"), F.size("b_parity"))
    unlike = F.zip_with(_halved("a_parity", length), _halved("b_parity", length), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return (pairs.join(parities.toDF("a", "a_size", "a_parity"), "a").join(parities.toDF("b", "b_size", "b_parity"), "b")
            .where(9 * F.aggregate(unlike, F.lit(0), lambda total, x: total + x) <= F.col("a_size") + F.col("b_size")).select("a", "b"))


def _links(pairs: DataFrame, parities: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the distinct candidate ``pairs`` (``a``, ``b``) whose whole sets are similar."""
    pairs = settle(_close_pairs(pairs, parities), "pairs")
    needed = pairs.selectExpr("explode(array(a, b)) name").select(F.pmod("name", F.lit(_BITS)).alias("bit")).distinct()
    # a filter of fixed size tells tasks which sets may be asked for; others may pass, none is missed
    words = needed.groupBy(F.floor(F.col("bit") / 32).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toPandas()
    wanted = np.zeros(_BITS // 32, np.uint32)
    wanted[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {}
            for text in batch["text"]:
                found = shingle_set(text)
                if len(found):
                    name = _name(found)
                    bit = name % _BITS
                    if wanted[bit // 32] >> np.uint32(bit % 32) & np.uint32(1):
                        rows[name] = found.astype(np.int64)
            yield pd.DataFrame({"name": pd.Series(list(rows), dtype="int64"), "members": pd.Series(list(rows.values()), dtype="object")})

    if not len(words):
        return pairs
    asked = pairs.selectExpr("explode(array(a, b)) name").distinct()
    members = settle(documents.select("text").mapInPandas(sets, "name long, members array<long>").join(asked, "name", "left_semi")
                     .groupBy("name").agg(F.first("members").alias("members")), "sets")
    one, other = members.toDF("a", "a_members"), members.toDF("b", "b_members")
    overlap = F.size(F.array_intersect("a_members", "b_members"))
    return settle(pairs.join(one, "a").join(other, "b").withColumn("overlap", overlap)
                  .where(9 * F.col("overlap") >= 4 * (F.size("a_members") + F.size("b_members"))).select("a", "b"), "similar")


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own included.
    Null texts and texts without words have no shingles and no links."""
    prefixes = _prefixes(documents, frequent_shingles(documents))
    parities = settle(prefixes.where("name is not null").groupBy("name").agg(F.first(F.struct("size", "parity")).alias("s")).select("name", "s.*"), "parities")
    entries = _shared_entries(prefixes)
    typical = entries.groupBy("shingle").agg(F.min(F.struct((F.col("rare") / F.col("size")).alias("r"), "name", "size", "place")).alias("c")).select("shingle", "c.*")
    pairs = (entries.alias("e").join(typical.alias("c"), F.expr("e.shingle = c.shingle and e.name != c.name"))
             .where(_may_link("e", "c")).selectExpr("least(e.name, c.name) a", "greatest(e.name, c.name) b"))
    pairs = settle(pairs.distinct(), "candidates")
    links = _links(pairs, parities, documents)
    components = connected_components(links)
    marked = settle(entries.join(components.withColumnRenamed("node", "name"), "name", "left")
                    .withColumn("component", F.coalesce("component", "name")), "marked")
    columns = marked.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.min_by("component", F.struct(F.col("rare") / F.col("size"), "name")).alias("main")).where("low != high")
    open_ = settle(marked.join(columns.select("shingle", "main"), "shingle"), "open")
    outside = open_.where("component != main")
    more = (outside.alias("o").join(open_.alias("e"), F.expr("o.shingle = e.shingle and o.component != e.component and (e.component = e.main or o.name < e.name)"))
            .where(_may_link("o", "e")).selectExpr("least(o.name, e.name) a", "greatest(o.name, e.name) b").distinct().join(pairs, ["a", "b"], "left_anti"))
    components = connected_components(links.unionByName(_links(more, parities, documents)))
    rows = (prefixes.select("doc_id", "name", F.col("size").cast("long").alias("n_shingles"))
            .join(components.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name")))
    rows = settle(rows.select("doc_id", "n_shingles", "component"), "grouped")
    # written first, so that the join can be split where one component is very large
    smallest = settle(rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first")), "smallest")
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of similar texts: the one with the smallest ``doc_id``.

    Rows without an id or without words stay."""
    dropped = settle(similar_documents(documents).where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return (documents.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"))
            .join(dropped.withColumnRenamed("doc_id", "_id"), "_id", "left_anti").select("_row.*"))
