"""Personal data in text: fixed patterns and identifiers learnt from their contexts.

Email addresses, IPv4 addresses, payment cards and phone numbers are found by pattern.
They seed a bootstrap that looks for identifiers no pattern covers: the two words before a
find are a lexical pattern with the whole find as its instance, and every other word with a
digit is a possible instance.  Patterns
and instances form a graph that is scored in turns: a pattern's confidence is the mean
score of the distinct instances it leads to, an instance's score that of its best pattern.
Patterns with enough instances and a high confidence then mark what follows them.

All offsets count code points.  The text is cut at the matches of a pattern, and the
lengths of pieces and matches add up to the offsets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle, text_key

KINDS = ("email", "ip", "card", "phone", "context")
MIN_INSTANCES = 5
MIN_CONFIDENCE = 0.8
TURNS = 3
# Possessive repeats and the look-behinds keep long runs of one character class linear;
# \G lets a match start right where the last one ended.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_INSTANCE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LEAD = r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+[^\x20\x09-\x0D]*$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


_VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda m: F.length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}
_PATTERN = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}
#: A cheap test that every text with a match passes.
_SIGN = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
_SPAN = "array<struct<start:int,kind:int,end:int>>"
_FIND = "struct<start:int,kind:int,end:int,lead:string,instance:string>"
_POSSIBLE = "struct<start:int,end:int,lead:string,instance:string>"
#: Characters before a find in which its two words are looked for.
_BEFORE = 200
#: Finds gathered before they are appended to those of a text.
_BLOCK = 256


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _collect(items: Column, state: Column, step, kind: str) -> Column:
    """Walk an array and collect what ``step(state, item)`` finds.

    ``step`` returns the next state and an array of finds or null.  Appending copies an array,
    so finds are gathered per block, and the time grows in proportion to the items."""
    blocks = _with(items, lambda a: F.transform(F.sequence(F.lit(0), F.greatest(F.size(a) - 1, F.lit(0)), F.lit(_BLOCK)),
                                                lambda i: F.slice(a, i + 1, F.lit(_BLOCK))))

    def add(so_far: Column, item: Column) -> Column:
        after, new = step(so_far["state"], item)
        return F.struct(after.alias("state"), F.coalesce(F.concat(so_far["found"], new), so_far["found"]).alias("found"))

    def add_block(so_far: Column, block: Column) -> Column:
        walked = F.aggregate(block, F.struct(so_far["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("found")), add)
        return _with(walked, lambda w: F.struct(w["state"].alias("state"), F.concat(so_far["found"], F.array(w["found"])).alias("found")))

    return F.aggregate(blocks, F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("found")), add_block, lambda s: F.flatten(s["found"]))


def _located(text: Column, pattern: str, keep, make, kind: str) -> Column:
    """An array of ``make(text before, match, start)`` for the matches that ``keep`` accepts.

    The text before has at most ``_BEFORE`` characters and may reach back over earlier matches."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, x: Column) -> tuple[Column, Column]:
        start = state["at"] + F.length(x["piece"])
        before = F.substring(F.concat(state["before"], x["piece"]), -_BEFORE, _BEFORE)
        after = F.struct((start + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
                         F.substring(F.concat(state["before"], x["piece"], F.coalesce(x["match"], F.lit(""))), -_BEFORE, _BEFORE).alias("before"))
        return after, F.when(x["match"].isNotNull() & keep(x["match"]), F.array(make(before, x["match"], start)))

    return _collect(pieces, F.struct(F.lit(0).alias("at"), F.lit("").alias("before")), step, kind)


def _apart(possible: Column, base: Column) -> Column:
    """The ``possible`` finds, which do not overlap each other, that overlap none of ``base``.

    One walk over both in order of their starts: a possible find waits until the next start shows
    that it is free."""
    item = lambda x, p: F.struct(x["start"].alias("start"), x["end"].alias("end"), p.alias("find"))
    items = F.array_sort(F.concat(F.transform(base, lambda x: item(x, F.lit(None).cast(_POSSIBLE))), F.transform(possible, lambda x: item(x, x)),
                                  F.array(F.struct(F.lit(2**31 - 1).alias("start"), F.lit(2**31 - 1).alias("end"), F.lit(None).cast(_POSSIBLE).alias("find")))))

    def step(state: Column, x: Column) -> tuple[Column, Column]:
        waiting = F.when(x["find"].isNotNull() & (state["reach"] <= x["start"]), x["find"])
        reach = F.when(x["find"].isNull(), F.greatest(state["reach"], x["end"])).otherwise(state["reach"])
        free = state["waiting"].isNotNull() & (x["find"].isNotNull() | (x["start"] >= state["waiting"]["end"]))
        return F.struct(reach.alias("reach"), waiting.alias("waiting")), F.when(free, F.array(state["waiting"]))

    return _collect(items, F.struct(F.lit(0).alias("reach"), F.lit(None).cast(_POSSIBLE).alias("waiting")), step, _POSSIBLE)


def _lead(before: Column) -> Column:
    """The two words before the word in which a find starts."""
    return F.lower(F.regexp_extract(before, _LEAD, 1))


def pattern_spans(text: Column) -> Column:
    """Finds of the fixed patterns as structs of start, number of the kind, end, lead and instance, in order."""
    found = []
    for number, (kind, pattern) in enumerate(_PATTERN.items()):
        span = lambda before, match, start, n=number: F.struct(
            start.alias("start"), F.lit(n).alias("kind"), (start + F.length(match)).alias("end"), _lead(before).alias("lead"), F.md5(match).alias("instance"))
        found.append(F.when(text.rlike(_SIGN[kind]), _located(text, pattern, _VALID[kind], span, _FIND)).otherwise(F.array().cast(f"array<{_FIND}>")))
    return F.array_sort(F.concat(*found))


def _possible(text: Column) -> Column:
    """Words with a digit, with their place and the two words before them."""
    make = lambda before, match, start: F.struct(
        start.alias("start"), (start + F.length(match)).alias("end"),
        _lead(before).alias("lead"), F.md5(match).alias("instance"))
    return F.when(text.rlike("[0-9]"), _located(text, _INSTANCE, lambda m: F.length(m) >= 5, make, _POSSIBLE)).otherwise(F.array().cast(f"array<{_POSSIBLE}>"))


def confident_leads(links: DataFrame, turns: int = TURNS) -> DataFrame:
    """``lead`` of the patterns to trust, from ``lead, instance, seed`` (whether a fixed pattern found it)."""
    links = settle(links.where("lead != ''").groupBy("lead", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")), "links")
    scores = links.groupBy("instance").agg(F.max("seed").alias("score"))
    for _ in range(turns):
        leads = (links.join(scores, "instance").groupBy("lead").agg(F.avg("score").alias("confidence"), F.count("*").alias("instances"))
                 .where((F.col("instances") >= MIN_INSTANCES) & (F.col("confidence") >= MIN_CONFIDENCE)))
        leads = settle(leads, "leads")
        scores = (links.join(leads, "lead", "left").groupBy("instance")
                  .agg(F.greatest(F.max("seed"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score")))
    return leads.select("lead")


def _written(spans: Column) -> Column:
    name = lambda kind: reduce(lambda out, k: F.when(kind == k[0], k[1]).otherwise(out), enumerate(KINDS), F.lit(""))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, n_context, base_sha256, spans`` per row.

    Spans are written ``kind:start:end`` by start, then kind; ``base_sha256`` digests those of
    the fixed patterns.  A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = settle(documents.select("doc_id", text_key(text).alias("key"), pattern_spans(text).alias("finds"), _possible(text).alias("possible")), "spans")
    found = found.withColumn("base", F.transform("finds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    possible = found.select("key", F.inline(_apart(F.col("possible"), F.col("base"))))
    links = (found.select(F.inline("finds")).select("lead", "instance", F.lit(True).alias("seed"))
             .unionByName(possible.select("lead", "instance", F.lit(False).alias("seed"))))
    # written first, so that the join can be split where one text has very many copies
    extra = settle(possible.join(confident_leads(links), "lead", "left_semi")
                   .groupBy("key").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("context")).alias("kind"), "end")).alias("extra")), "context-spans")
    count = lambda n: F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long")
    return (found.select("doc_id", "key", "base").join(extra, "key", "left")
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce("extra", F.array().cast(_SPAN)))))
            .select("doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
                    F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans")))
