"""Removing boilerplate lines that many sites share.

Each line's spread is the number of distinct sites it occurs on, counted in a HyperLogLog
sketch per line hash; sketches merge as the lines are aggregated.  Lines whose estimate is
close to the threshold are counted exactly.  A line on at least ``min_sites`` sites goes from
every text, unless such lines make up more than ``most_removed`` of the text.  That may be a
copy of a whole document, which near-duplicate removal handles without tearing it apart, so
only lines that are boilerplate by their surroundings go there: shared lines that usually
follow each other form a block, and a block without a usual neighbour at one of its ends
stands in different texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.components import connected_components
from pacekeeper.llm.tables import mark_likely, settle, text_key

MIN_SITES = 10
MOST_REMOVED = 0.5
#: Share of the places of a line at which its usual neighbour stands, at least.
USUAL = 1 / 3
_SKETCH_BITS = 10
#: Four standard errors of a sketch of 2**10 registers.
_DOUBT = 0.13


def _line_hashes(text: Column) -> Column:
    """One hash per line, blanks around it ignored; null for an empty line.

    Explode these by the outer forms: the others first check for empty arrays, which hashes all lines twice."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def common_lines(documents: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """Hashes (``line``) of the lines on at least ``min_sites`` sites; null counts as one site."""
    lines = (documents.select(F.xxhash64(site).alias("site"), F.explode_outer(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
             .where("line is not null"))
    spread = settle(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - _DOUBT)), "spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + _DOUBT)).select("line")
    counted = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
               .where(F.col("sites") >= min_sites))
    return settle(spread.where(F.col("sites") > min_sites * (1 + _DOUBT)).select("line").unionByName(counted.select("line")), "common-lines")


def boilerplate_lines(documents: DataFrame, common: DataFrame, site: str = "source") -> DataFrame:
    """The lines of ``common`` in blocks whose surroundings differ; the edge of a text counts as a neighbour."""
    lines = F.filter(_line_hashes(F.col("text")), lambda x: x.isNotNull())
    # 0 stands for the edge
    padded = documents.select(F.xxhash64(site).alias("site"), F.concat(F.array(F.lit(0).cast("long")), lines, F.array(F.lit(0).cast("long"))).alias("p"))
    places = (padded.select("site", F.explode(F.transform(F.slice("p", 2, F.size("p") - 2), lambda x, i: F.struct(
                  x.alias("line"), F.get("p", i).alias("before"), F.get("p", i + 2).alias("after")))).alias("x"))
              .select("site", "x.*").join(common, "line", "left_semi"))
    usual = settle(places.select("site", "line", F.explode(F.create_map(F.lit("before"), "before", F.lit("after"), "after")).alias("side", "other")).distinct()
                   .groupBy("line", "side", "other").agg(F.count("*").alias("n"))
                   .groupBy("line", "side").agg(F.max(F.struct("n", "other")).alias("top"), F.sum("n").alias("places"))
                   .select("line", "side", F.when(F.col("top.n") >= USUAL * F.col("places"), F.col("top.other")).alias("other")), "usual-neighbours")
    after = usual.where("side = 'after'").selectExpr("line a", "other b")
    before = usual.where("side = 'before'").selectExpr("other a", "line b")
    blocks = connected_components(after.join(before, ["a", "b"]).unionByName(common.selectExpr("line a", "line b")))
    loose = usual.where("other is null").join(blocks, F.col("line") == F.col("node")).select("component").distinct()
    return settle(blocks.join(loose, "component", "left_semi").select(F.col("node").alias("line")), "boilerplate-lines")


def remove_common_lines(documents: DataFrame, min_sites: int = MIN_SITES, most_removed: float = MOST_REMOVED) -> DataFrame:
    """``documents`` with shared lines taken out of ``text`` (``n_chars`` follows, if there).

    Every row stays.  Null and empty texts, and texts without shared lines, are unchanged."""
    common = common_lines(documents, min_sites)
    # Copies of a text lose the same lines, so positions are gathered once per text.  They are
    # written first: a join of plain inputs can be split where one text has very many copies.
    found = settle(documents.select(text_key(F.col("text")).alias("key"), F.posexplode_outer(_line_hashes(F.col("text"))).alias("at", "line"))
                   .join(common.join(boilerplate_lines(documents, common).withColumn("sure", F.lit(True)), "line", "left"), "line")
                   .groupBy("key").agg(F.collect_set("at").alias("_drop"), F.collect_set(F.when(F.col("sure"), F.col("at"))).alias("_sure")), "positions")
    lines = F.split("_row.text", "\n")
    without = lambda drop: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drop)), lambda i: F.get(lines, i)), "\n")
    # only texts that may have shared lines are shuffled
    marked = mark_likely(documents.select(F.struct("*").alias("_row"), text_key(F.col("text")).alias("key")), "key", found)
    clean = marked.where("not _likely").select("_row.*")
    rows = (marked.where("_likely").join(found, "key", "left")
            .select("_row", "_sure", F.when(F.col("_drop").isNull(), F.col("_row.text")).otherwise(without("_drop")).alias("_text"))
            .withColumn("_text", F.when(F.length("_text") >= (1 - most_removed) * F.length("_row.text"), F.col("_text"))
                        .when(F.size("_sure") > 0, without("_sure")).otherwise(F.col("_row.text"))))
    values = {"text": F.col("_text"), "n_chars": F.when(F.col("_text") == F.col("_row.text"), F.col("_row.n_chars") if "n_chars" in documents.columns else None)
              .otherwise(F.length("_text").cast("long"))}
    return rows.select(*[values.get(c, F.col(f"_row.`{c}`")).alias(c) for c in documents.columns]).unionByName(clean)
