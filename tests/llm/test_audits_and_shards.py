"""Filter audit, sharding and source divergence against plain computations on invented rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pacekeeper.llm import filter_audit, ngram_join, sharding, source_divergence
from tests.llm.conftest import ODD, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_audit(rows, labels):
    """Runs every order of the filters over all rows."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        found = {"A": len(words) < 200, "B": 100 * len({*words}) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        fails.append((source or "", {f for f in found if found[f]}, *labels.get(doc_id, (0, 0))))
    out, share = {}, Counter()
    for part in {f[0] for f in fails}:
        mine = [f[1:] for f in fails if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                before = set(order[:step - 1])
                gone = [m for m in mine if letter in m[0] and not m[0] & before]
                share[part, letter] += len(gone)
                out[part, order, step] = (sum(not m[0] & (before | {letter}) for m in mine), len(gone), sum(letter in m[0] and bool(m[0] & before) for m in mine),
                                          sum(m[0] == {letter} for m in mine), sum(m[1] for m in gone), sum(m[2] for m in gone))
    return {(*key, *counts, share[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_audit_matches_running_every_order(spark):
    rows = [(i, prose(i % 25, 150 + 10 * (i % 11)) + ("" if i % 4 else " 50%") + (" LOUD WORDS" * (i % 3) * 5), f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, "the same few words " * 60, "s1") for i in range(40)] + ODD
    labels = {i: (int(i % 2), int(i % 7 == 0)) for i in range(0, 230, 3)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in filter_audit.audit(table(spark, rows), marks).collect()} == plain_audit(rows, labels)
    assert filter_audit.audit(table(spark, rows).limit(0), marks).isEmpty()


def test_few_unique_texts_pass_as_repeats(spark):
    rows = spark.range(40_000).select(F.unhex(F.sha2(F.when(F.col("id") % 20 == 0, F.lit(0)).otherwise(F.col("id")).cast("string"), 256)).alias("digest"), "id")
    passed = rows.where(filter_audit.possible_repeats(rows))
    assert passed.where("id % 20 = 0").count() == 2_000
    assert passed.count() < 2_000 + 38_000 / 8


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 100, 256, 257, 1000, 4097])
def test_places_are_a_permutation(spark, rows):
    placed = spark.range(rows).withColumn("place", sharding.permuted(F.col("id"), rows, seed=3)).withColumn("back", sharding.permuted(F.col("place"), rows, seed=3, back=True))
    got = placed.collect()
    assert sorted(r.place for r in got) == list(range(rows)) and all(r.id == r.back for r in got)
    assert rows < 100 or sum(r.id == r.place for r in got) < 10


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    documents = table(spark, [(i, prose(i % 9, 5), "a") for i in range(997)] + ODD)
    runs = [sharding.shard_documents(documents.repartition(n), 7, seed=1).collect() for n in (1, 5)]
    assert Counter(runs[0]) == Counter(runs[1])
    slots = defaultdict(list)
    for row in runs[0]:
        slots[row.shard].append(row.slot)
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.size) for r in runs[0]) == Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in documents.collect())
    assert sharding.shard_documents(documents.limit(0), 7).isEmpty()


def test_any_slot_leads_back_to_its_row(spark):
    rows = spark.range(500).selectExpr("id * 3 doc_id")
    numbered, total = sharding.number_rows(rows)
    found = sharding.shard(rows, 8, seed=5).withColumn("number", sharding.row_at(F.col("shard"), F.col("slot"), 8, total, seed=5))
    assert total == 500 and {(r.doc_id, r.number) for r in found.collect()} == {(r.doc_id, r.number) for r in numbered.collect()}


def plain_divergence(rows):
    holders, uses = defaultdict(Counter), defaultdict(Counter)
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(lower))
        holders[lang or ""].update({*terms})
        uses[lang or "", source or ""].update(terms)
    out = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 30]
        mine = {s: c for (x, s), c in uses.items() if x == lang}
        mine[None] = sum(mine.values(), Counter())
        total = {s: sum(c[t] for t in kept) for s, c in mine.items()}
        shares = {s: [1 + 10**9 * (c[t] + 5) // (total[s] + 5 * len(kept)) for t in kept] for s, c in mine.items()}
        for source in mine.keys() - {None}:
            apart = {s: sum(abs(a - b) for a, b in zip(shares[source], shares[s])) for s in mine.keys() - {None, source}}
            over = {t: p - q for t, p, q in zip(kept, shares[source], shares[None]) if mine[source][t] and p > q}
            for part, values, most in (("pair", apart, None), ("term", over, 50)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence_matches_plain_counts(spark, monkeypatch):
    for name, value in (("BLOCK_TERMS", 20), ("GROUP", 3)):  # several blocks, and groups of sources that meet
        monkeypatch.setattr(source_divergence, name, value)
    words = [*{*prose(3, 150).split()}]
    rows = []
    for i in range(700):
        source = i % 8
        picked = [words[(i * 7 + j * j * (source + 1)) % (60 + 9 * source)] for j in range(25)]
        rows.append((["en", "de", None][i % 3], f"s{source}", " ".join(picked) + " Été Straße, NAÏVE1x"))
    rows += [("en", "silent", None), ("en", None, "1 2 3"), ("xx", "alone", "few words"), ("xx", "other", "")]
    documents = spark.createDataFrame(rows, "lang string, source string, text string")
    got = source_divergence.divergence(documents).collect()
    assert len(got) == len({*got}) and {tuple(r) for r in got} == plain_divergence(rows)
    assert source_divergence.divergence(documents.limit(0)).isEmpty()


def test_empty_texts_break_no_links(spark):
    near = [(10 * i + copy, prose(i, 80) + (" other end" if copy else ""), "a") for i in range(1, 40) for copy in range(2)]
    documents = table(spark, [*near, (1, "", "a"), (2, None, "a"), (3, " \n", "a")]).coalesce(1)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(documents).collect()}
    assert got == {**{i: i - i % 10 for i, _, _ in near}, 1: 1, 2: 2, 3: 3}
    assert ngram_join.keep_one_of_each(documents).count() == 39 + 3
