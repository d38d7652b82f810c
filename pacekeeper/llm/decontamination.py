"""Benchmark items that leaked into documents, also with other numbers, names or units.

Text becomes a template: punctuation goes, words with digits become a number slot, a unit
after a number a unit slot, and capitalised words within a sentence a name slot.  Windows
of ``WINDOW`` template words are hashed and joined with those of the benchmark.  So are windows
of the plain words in lower case, which find copies with other capitals.  A document
holds an item if at least ``MIN_SHARE`` of the item's windows match within a stretch of
about the item's length, so that words may be added or left out between them, and if equal
slot values of the item are equal in the document wherever windows match.

A match with fewer than ``MIN_PLAIN`` words outside slots may be chance and counts only if
the slots hold the item's own values.  Items too short for a window are looked up whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import likely_in, settle, text_key

WINDOW = 8
MIN_SHARE = 0.5
MIN_PLAIN = 4
UNITS = ("mm", "cm", "m", "km", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "liters", "litres", "seconds", "minutes", "hours",
         "days", "weeks", "months", "years", "percent", "cents", "dollars", "euros", "degrees")
#: Signs for the slots: letters, so that they outlast the removal of punctuation.
_NUMBER, _UNIT, _NAME = "\u6570", "\u91cf", "\u4eba"


_STOPS = "[.!?]++"


def _cleaned(text: Column) -> Column:
    """The text's words with one space between them, without punctuation but for ends of sentences."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\s.!?]++", ""), r"\s++(?:[.!?]++(?:\s++|$))*+", " "))


def _plain(cleaned: Column) -> Column:
    """The words in lower case."""
    return F.lower(F.trim(F.regexp_replace(cleaned, _STOPS, "")))


def _template(cleaned: Column) -> Column:
    """As ``_plain``, with slots for numbers, units and names in place of these words."""
    out = F.trim(F.regexp_replace(F.regexp_replace(cleaned, r"\p{Lu}(?<=[\p{L}\p{N}] \p{Lu})\p{Ll}++", _NAME), _STOPS, ""))
    numbers = F.regexp_replace(out, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", _NUMBER)
    units = F.regexp_replace(numbers, rf"(?<={_NUMBER} )(?:{'|'.join(UNITS)})(?= |$)", _UNIT)
    return F.lower(F.when(cleaned.rlike("[0-9]"), units).otherwise(out))


def _is_slot(word: Column) -> Column:
    return word.isin(_NUMBER, _UNIT, _NAME)


def _with_windows(texts: DataFrame, words: str, windows: str) -> DataFrame:
    """``texts`` with a hash per run of ``WINDOW`` words, made from two hashes of runs half as long."""
    steps, width = texts.withColumn(windows, F.transform(words, lambda w: F.xxhash64(w))), 1
    while width < WINDOW:
        steps = steps.withColumn(windows, F.zip_with(windows, F.slice(windows, width + 1, F.size(words)), lambda a, b: F.xxhash64(a, b)))
        width *= 2
    return steps.withColumn(windows, F.slice(windows, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))))


def _runs(words: Column, length: int) -> Column:
    """A hash per run of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, length)))


def _fillings(hits: Column, offset: Column) -> Column:
    """Distinct pairs of the item's and the document's value in the slots of matched windows."""
    places = F.array_distinct(F.flatten(F.transform(hits, lambda at: F.sequence(at, F.least(at + WINDOW, F.size("item_words")) - 1))))
    slots = F.filter(places, lambda i: _is_slot(F.get("slots", i)))
    return F.array_distinct(F.transform(slots, lambda i: F.struct(F.get("item_words", i).alias("item"), F.get("words", i + offset).alias("document"))))


def _agreed(runs: Column) -> Column:
    """``hits`` and ``fillings`` of the offsets that fill the item's slots alike, the best matched first."""
    def add(state: Column, run: Column) -> Column:
        both = F.array_union(state["fillings"], _fillings(run["hits"], run["offset"]))
        alike = F.size(F.array_distinct(F.transform(both, lambda x: x["item"]))) == F.size(both)
        return F.when(alike, F.struct(F.array_union(state["hits"], run["hits"]).alias("hits"), both.alias("fillings"))).otherwise(state)

    start = F.struct(F.array().cast("array<int>").alias("hits"), F.array().cast("array<struct<item:string,document:string>>").alias("fillings"))
    return F.aggregate(runs, start, add)


def _telling(agreed: Column) -> Column:
    """Whether a match has enough words outside slots, or the item's own values in them."""
    places = F.array_distinct(F.flatten(F.transform(agreed["hits"], lambda at: F.sequence(at, F.least(at + WINDOW, F.size("item_words")) - 1))))
    return ((F.size(F.filter(places, lambda i: ~_is_slot(F.get("slots", i)))) >= MIN_PLAIN)
            | F.forall(agreed["fillings"], lambda x: x["item"] == x["document"]))


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id, length, item_at, window``: length 0 for templates, else the number of words as they are."""
    window_words = F.slice("slots", F.col("item_at") + 1, F.lit(WINDOW))
    # an item's first word can be a name slot where the item continues a sentence
    forms = items.unionByName(items.where("within != template").withColumn("template", F.col("within"))).withColumn("form", F.split("template", " "))
    out = (_with_windows(forms, "form", "w").select("item_id", "slots", F.lit(0).alias("length"), F.posexplode("w").alias("item_at", "window"))
           .where(F.exists(window_words, lambda w: ~_is_slot(w))).drop("slots").distinct())
    plain = _with_windows(items, "item_words", "w").select("item_id", F.lit(WINDOW).alias("length"), F.posexplode("w").alias("item_at", "window"))
    whole = items.where(F.size("item_words") < WINDOW).select("item_id", F.size("item_words").alias("length"), F.lit(0).alias("item_at"), F.expr("xxhash64(item_words)").alias("window"))
    return settle(out.unionByName(plain).unionByName(whole), "item-windows")


def _document_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``key, length, at, window`` of ``texts`` (``key``, ``cleaned``), for templates, plain words and runs of ``lengths``.

    A text without windows has a row of nulls.  The outer form of explode spares a check for
    empty arrays before it, for which all windows would be computed once more."""
    words = texts.select("key", F.split(_template(F.col("cleaned")), " ").alias("form"), F.split(_plain(F.col("cleaned")), " ").alias("words"))
    both = _with_windows(_with_windows(words, "form", "f"), "words", "w").select("key", F.size("f").alias("n"), F.posexplode_outer(F.concat("f", "w")).alias("at", "window"))
    found = both.select("key", F.when(F.col("at") < F.col("n"), 0).otherwise(WINDOW).alias("length"), F.pmod("at", "n").alias("at"), "window")
    for length in lengths:
        found = found.unionByName(words.select("key", F.lit(length).alias("length"), F.posexplode_outer(_runs(F.col("words"), length)).alias("at", "window")))
    return found


def leaked_texts(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``key, item_id, share``: texts by their key and the items they hold."""
    items = benchmark.where("text is not null").select("item_id", F.trim("text").alias("text"), _cleaned(F.col("text")).alias("cleaned"))
    items = settle(items.select("item_id", F.split(_plain(F.col("cleaned")), " ").alias("item_words"), _template(F.col("cleaned")).alias("template"),
                                F.substring(_template(_cleaned(F.concat(F.lit("a "), "text"))), 3, 1 << 30).alias("within"))
                   .where("template != ''").withColumn("slots", F.split("template", " ")), "items")
    windows = _item_windows(items)
    lengths = [r.length for r in windows.where(f"length between 1 and {WINDOW - 1}").select("length").distinct().collect()]  # fewer than WINDOW numbers
    texts = documents.where("text is not null").select(text_key(F.col("text")).alias("key"), "text")
    found = likely_in(_document_windows(texts.select("key", _cleaned(F.col("text")).alias("cleaned")), lengths), "window", windows).distinct()
    sizes = windows.groupBy("item_id", "length").agg(F.count_distinct("item_at").alias("windows")).join(items.select("item_id", F.size("slots").alias("size")), "item_id")
    # Stretches are as long as the item, too short for two copies of it, and overlap by half.
    offset, half = F.col("at") - F.col("item_at"), F.greatest(F.floor(F.col("size") / 2), F.lit(1))
    stretch = F.floor(offset / half)
    hits = settle(found.join(windows, ["window", "length"]).join(sizes, ["item_id", "length"])
                  .select("key", "item_id", "length", "windows", "item_at", offset.alias("offset"), F.explode(F.array(stretch - 1, stretch)).alias("stretch")), "hits")
    verbatim = settle(hits.where("length > 0").groupBy("key", "item_id", "length", "windows", "stretch").agg(F.count_distinct("item_at").alias("hits"))
                      .withColumn("share", F.col("hits") / F.col("windows")).where(F.col("share") >= min_share)
                      .groupBy("key", "item_id").agg(F.max("share").alias("share")), "verbatim-leaks")
    likely = settle(hits.where("length = 0").join(verbatim, ["key", "item_id"], "left_anti")
                    .groupBy("key", "item_id", "windows", "stretch", "offset").agg(F.collect_set("item_at").alias("hits"))
                    .groupBy("key", "item_id", "windows", "stretch")
                    .agg(F.array_sort(F.collect_list(F.struct((-F.size("hits")).alias("order"), "offset", "hits"))).alias("runs"))
                    .where(F.size(F.array_distinct(F.flatten("runs.hits"))) >= min_share * F.col("windows")), "likely-leaks")
    words = likely_in(texts, "key", likely).join(likely.select("key").distinct(), "key", "left_semi")
    words = words.groupBy("key").agg(F.first("text").alias("text")).select("key", F.split(_plain(_cleaned(F.col("text"))), " ").alias("words"))
    filled = (likely.join(items, "item_id").join(words, "key").withColumn("agreed", _agreed(F.col("runs")))
              .withColumn("share", F.size("agreed.hits") / F.col("windows")).where((F.col("share") >= min_share) & _telling(F.col("agreed")))
              .groupBy("key", "item_id").agg(F.max("share").alias("share")))
    return verbatim.unionByName(filled)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for each document and benchmark item it holds.

    Clean documents have no row; copies of a text all have one.  Null and empty texts hold
    nothing, and an empty benchmark gives an empty result."""
    leaks = settle(leaked_texts(documents, benchmark), "leaks")
    return (documents.select("doc_id", text_key(F.col("text")).alias("key")).join(leaks, "key").select("doc_id", "item_id", "share"))


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item."""
    leaks = settle(leaked_texts(documents, benchmark).select("key").distinct(), "leaks")
    return (documents.select(F.struct("*").alias("_row"), text_key(F.col("text")).alias("_key"))
            .join(leaks.withColumnRenamed("key", "_key"), "_key", "left_anti").select("_row.*"))
