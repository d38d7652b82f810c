"""Each corpus operator against a plain computation on small invented tables, and on odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pacekeeper.llm import (decontamination, line_dedup, mixing, ngram_join, personal_data, quality, secret_scan, successors,
                            toxicity, url_filter)
from pacekeeper.llm.fingerprints import fingerprint, likeness
from pacekeeper.llm.words import shingle_set, shingles, word_hashes
from tests.llm.conftest import ODD, prose, table


def weighted_jaccard(a: str, b: str) -> float:
    x, y = Counter(shingles(a).tolist()), Counter(shingles(b).tolist())
    return sum((x & y).values()) / sum((x | y).values())


def test_word_hashes_tell_words_apart():
    """Equal words have equal hashes wherever they stand, also across pieces of a long text."""
    texts = [None, "", " \n\t", "One one ONE oNe2", "a\u00a0b \u00c9t\u00e9 \u00e9t\u00e9\x0bend ", "y" * 200_000 + " b", prose(5, 40_000), prose(6, 3_000).replace(" ", " \r\n")]
    words = [w for t in texts for w in (t or "").encode().lower().split()]
    hashes = [h for t in texts for h in word_hashes(t).tolist()]
    assert len(words) == len(hashes)
    assert len({*words}) == len({*hashes}) == len({*zip(words, hashes)})
    assert shingle_set("a b c d e a b c d e").tolist() == sorted({*shingles("a b c d e a b c d e").tolist()})


def test_fingerprints_estimate_weighted_jaccard():
    errors = []
    for seed in range(12):
        a = prose(seed, 300)
        b = " ".join(a.split()[:150 + 10 * seed]) + " " + prose(seed + 100, 100) + " " + " ".join(a.split()[:40])
        errors.append(likeness(fingerprint(a), fingerprint(b)) - weighted_jaccard(a, b))
    assert abs(np.mean(errors)) < 0.04 and max(map(abs, errors)) < 0.16
    assert fingerprint("same text") == fingerprint("same text") and fingerprint(None) == b""
    assert likeness(b"", b"") == 1.0 and likeness(b"", fingerprint("x")) == 0.0


def test_edits_follow_the_next_id(spark):
    rows = [(i, prose(i, 5 + i), "a") for i in (5, 3, 9, 1, 7)]
    got = {r.doc_id: r for r in successors.compare_with_edits(table(spark, rows)).collect()}
    texts = [t for _, t, _ in sorted(rows)]
    for (doc_id, text, _), following in zip(sorted(rows), texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text)


def test_mix_reaches_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 40), "abcd"[min(3, i % 7)]) for i in range(400)]
    out = mixing.mix(table(spark, rows)).toPandas()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    total, weights = sum(sizes.values()), dict(zip("abcd", (5, 2, 1, 5)))
    low, high = 0.0, float(total)
    for _ in range(100):  # the level at which the capped shares add up to all words
        level = (low + high) / 2
        filled = sum(min(3 * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if filled < total else (low, level)
    assert (out["taken"] <= 3 * out["size"]).all()
    for size, part in out.groupby("source_size"):
        source = next(s for s in sizes if sizes[s] == size)
        assert part["target"].iloc[0] == pytest.approx(min(3 * size, level * weights[source]))
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 1
    texts = mixing.mixed_texts(table(spark, rows))
    assert sum(len(r.text.split()) for r in texts.collect()) == out["taken"].sum()


@pytest.mark.parametrize("sizes", [[750] * 12, [900, 750, 750, 0, 3, 750, 750, 750], [10, 10, 10, 1000], [5], [0, 0], [1, 400, 30, 30, 9000, 30, 30, 2]])
def test_targets_use_up_all_words(spark, sizes):
    weights, full, total = [(5, 2, 1)[i % 3] for i in range(len(sizes))], set(), sum(sizes)
    while True:  # share, fill up those that have too much, share again
        rest = [i for i in range(len(sizes)) if i not in full]
        left = total - sum(3 * sizes[i] for i in full)
        want = [3 * n if i in full else left * weights[i] / sum(weights[j] for j in rest) for i, n in enumerate(sizes)]
        over = {i for i in rest if want[i] > 3 * sizes[i]}
        if not over:
            break
        full |= over
    rows = spark.createDataFrame([(f"site{i:02}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    assert [r.target for r in mixing.targets(rows).orderBy("source").collect()] == pytest.approx(want)
    assert sum(want) == pytest.approx(total)


def test_similarity_join_matches_brute_force(spark):
    rows = []
    for group in range(6):
        words = prose(group, 120).split()
        for copy in range(8):
            changed = list(words)
            for at in range(copy * 3):
                changed[(at * 17 + copy) % len(changed)] = f"new{group}x{copy}x{at}"
            rows.append((100 * group + copy, " ".join(changed), "a"))
    rows += [(900 + i, "shared words of a common line here " + prose(50 + i, 4), "a") for i in range(30)]
    sets = {i: frozenset(shingles(t).tolist()) for i, t, _ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets)


def test_parity_bits_rule_out_no_similar_pair(spark):
    rng = np.random.default_rng(5)
    sets, pairs, similar = [], [], set()
    for size in (4, 9, 60, 66, 120, 140, 1000, 1100):
        for apart in (0, size // 9, size // 8, size // 4, size):
            one = rng.integers(0, 1 << 63, size, np.uint64)
            for other in (np.append(one[apart:], rng.integers(0, 1 << 63, apart, np.uint64)), one[apart // 2:]):
                pairs.append((len(sets), len(sets) + 1))
                sets += [one, other]
                shared = len(np.intersect1d(one, other))
                if 100 * shared >= 80 * (len(one) + len(other) - shared):
                    similar.add(pairs[-1])
    parities = spark.createDataFrame([(i, len(s), ngram_join._parity(s).tolist()) for i, s in enumerate(sets)], "name long, size int, parity array<long>")
    kept = {tuple(r) for r in ngram_join._close_pairs(spark.createDataFrame(pairs, "a long, b long"), parities).collect()}
    assert similar <= kept
    assert len(kept - similar) < (len(pairs) - len(similar)) / 2


def test_shared_lines_go_and_whole_copies_stay(spark):
    notice = "All rights reserved by the invented company"
    rows = [(i, f"{prose(i, 30)}\n{notice}\n{prose(i + 50, 30)}", f"site{i}") for i in range(12)]
    rows += [(20 + i, "a page that is only a copy\nof two lines", f"site{i}") for i in range(12)]
    rows += [(40, f"{prose(90, 30)}\nseen on few sites", "site1"), (41, f"{prose(91, 30)}\nseen on few sites", "site2")]
    got = {r.doc_id: r for r in line_dedup.remove_common_lines(table(spark, rows)).collect()}
    for doc_id, text, _ in rows:
        assert got[doc_id].text == text.replace(f"{notice}\n", "")
        assert got[doc_id].n_chars == len(got[doc_id].text)


def test_short_pages_lose_their_boilerplate(spark):
    menu = "Home of the invented company\nAll products and all services\nContact and opening hours"
    article = "\n".join(prose(200 + i, 12) for i in range(6))
    rows = [(i, f"{menu}\n{prose(i, 3)}", f"site{i}") for i in range(12)]
    rows += [(20 + i, article, f"site{i}") for i in range(12)] + [(40, f"{menu}\n{article}", "site1"), (41, menu, "site2")]
    got = {r.doc_id: r.text for r in line_dedup.remove_common_lines(table(spark, rows)).collect()}
    assert got == {**{i: prose(i, 3) for i in range(12)}, **{20 + i: article for i in range(12)}, 40: article, 41: ""}


def test_leaks_with_other_numbers_are_found(spark):
    benchmark = spark.createDataFrame([(1, "A train leaves Paris at 12 and travels 300 km before it meets a train from Rome at 12")], "item_id long, text string")
    rows = [(1, "Intro. A train leaves Oslo at 15 and travels 900 km before it meets a train from Bern at 15, end", "a"),
            (2, "A train leaves Oslo at 15 and travels 900 km before it meets a train from Bern at 17", "a"),
            (3, prose(3), "a")]
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, rows), benchmark).collect()] == [(1, 1)]


def test_items_with_few_plain_words_are_found(spark):
    items = ["Anna has 3 kg, Ben has 5 kg, Cara has 9 kg and Dan has 7 kg.", "How many legs do three spiders have?",
             "12 14 16 18 20 22 24 26 28", "Sold on 12 May, 2020 for 300 dollars"]
    benchmark = spark.createDataFrame([*enumerate(items), (9, ""), (10, "?")], "item_id long, text string")
    rows = [(i, f"{prose(i, 20)} {t} {prose(i + 9, 20)}", "a") for i, t in enumerate(items)]
    rows += [(10, "So Eva has 4 kg, Finn has 6 kg, Gus has 8 kg and Hal has 2 kg.", "a"), (11, "How many legs do four spiders have?", "a"),
             (12, "13 15 17 19 21 23 25 27 29", "a"), (13, "Sold on 13 June, 2021 for 400 dollars", "a"), (14, "", "a")]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, rows), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3), (10, 0)}


def test_copies_in_any_layout_are_found(spark):
    item = ("When Anna met Boris in Paris, they gave Clara 12 red apples; Dmitri and Elena took 3 of them "
            "to Florence, where Gustav was waiting.")
    wrap = lambda width: re.sub(rf"(.{{1,{width}}})(?: |$)", r"\1\n", item)
    other = item.replace("Anna", "Ida").replace("Boris", "Jan").replace("12", "15").replace("Florence", "Geneva")
    copies = [item, other, wrap(30), wrap(12), item.replace(" ", "  "), item.lower(), item.upper(), item.title(),
              re.sub("([A-Z][a-z]+)", r"'\1'", item), re.sub("([A-Z][a-z]+)", r'"\1"', other)]
    rows = [(i, f"{prose(i, 40)}. {text} {prose(i + 20, 40)}", "a") for i, text in enumerate(copies)]
    rows += [(50, " ".join(item.split()[:9]) + prose(3, 40), "a"), (51, " ".join(sorted(item.split())), "a")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(table(spark, rows), benchmark).collect()} == {*range(len(copies))}


def test_leaks_with_added_words_or_equal_values_are_found(spark):
    words = prose(1, 37).split()
    pears = "the farmer brought 3 apples and 4 pears to the market before noon"
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, pears)], "item_id long, text string")
    rows = [(1, " ".join([*words[:19], "added", *words[19:]]), "a"), (2, pears.replace("3", "5").replace("4", "5"), "a"),
            (3, " ".join(words[:14]) + " " + prose(2, 90) + " " + " ".join(words[20:]), "a")]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, rows), benchmark).collect()}
    assert got == {(1, 1), (2, 2)}


def test_personal_data_spans(spark):
    text = "mail a.b@c.de, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 \U0001F600 call +49 (30) 1234567."  # invented
    got = personal_data.find_personal_data(table(spark, [(1, text, "a")])).first()
    want = [("email", "a.b@c.de"), ("ip", "10.0.0.25;"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    spans = [(k, text.index(v), text.index(v) + len(v.rstrip(";"))) for k, v in want]
    assert got.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    assert got.base_sha256 == hashlib.sha256(got.spans.encode()).hexdigest()


def test_contexts_reveal_unseen_identifiers(spark):
    rows = [(i, f"{prose(i, 10)} my address user{i}@mail.org {prose(i + 30, 5)}", "a") for i in range(12)]  # invented addresses
    rows.append((99, "please note my address user99-at-mail thanks", "a"))
    got = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert got[99].n_context == 1 and got[99].n_email == 0
    assert all(got[i].n_email == 1 for i in range(12))


def test_contexts_of_spaced_or_digitless_finds_count(spark):
    # Invented numbers and addresses.
    rows = [(i, f"{prose(i, 10)} call me under +1 (017) 555-77{i + 10} or write mail to <{'abcdefghijkl'[i]}x@mail.org> soon", "a") for i in range(12)]
    rows += [(98, "so call me under 0175557713 today", "a"), (99, "or write mail to user99-at-mail today", "a"), (97, "took bus number 55577-13 today", "a")]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert (got[97], got[98], got[99]) == ("", "context:17:27", "context:17:31")


def test_secrets_by_pattern_and_by_model(spark):
    # Invented credentials.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"{prose(i, 12)} token = \"{digest(i)[:24 + i % 17]}\" {prose(i + 50, 8)} +1 555 0100{i} 49810215253{i:05d}", "a") for i in range(60)]
    rows.append((99, f"{prose(7, 9)} auth: \"k9_{digest(3)[:12].upper()}x{digest(4)[:9]}\" {prose(8, 9)}", "a"))
    documents = table(spark, rows)
    got = {r.doc_id: r for r in secret_scan.scan(documents, secret_scan.fit(documents)).collect()}
    assert all(got[i].n_assign == 1 and got[i].n_hex == 1 and got[i].n_model == 0 for i in range(60))
    assert got[99].n_model == 1 and got[99].n_assign == 0


def test_secrets_without_early_digits_are_decoded(spark):
    # Invented credentials.
    letters = lambda i: "".join(np.random.default_rng(i).choice([*"abcdefghkmnpqrstuvwxyzABCDEFGHKMNPQRSTUVWXYZ"], 20 + i % 9))
    documents = table(spark, [(i, f"{prose(i, 12)} secret: \"{letters(i)}\" {prose(i + 50, 8)} {i}{i}", "a") for i in range(60)])
    model = secret_scan.fit(documents)
    for secret in ("credential: QwErTyUiOpAsDfGhJkLzXcVb", 'auth: "correctHorseBattery7"', "client_auth=xYzAbCdEfGh42kLm", "pwd = hunter2"):
        text = f"{prose(7, 30)} {secret} {prose(8, 30)}"
        value = re.split('[:= "]+', secret.strip('"'))[-1]
        assert value in {m[0] for tokens in secret_scan.stretches(text) for m in tokens}
        if len(value) > 12:
            assert [(text[a:b], kind) for a, b, kind in secret_scan.find_secrets(text, model)] == [(value, "model")]


def test_short_value_uses_up_its_match():
    assert secret_scan.pattern_spans("secret=token:abcdefgh") == []
    assert [s[2] for s in secret_scan.pattern_spans("API_KEY: abcdefgh")] == ["assign"]


def test_toxicity_on_held_out_texts():
    bad = "wretched vermin"
    texts = [prose(i, 80) for i in range(300)]
    toxic = [f"{t[:200]} {bad} {t[200:]}" for t in texts[:100]]
    model = toxicity.train(toxic[:70], texts[100:270], 0.3)
    assert np.mean([model.score(t) >= 0.3 for t in toxic[70:]]) > 0.9
    assert np.mean([model.score(t) >= 0.3 for t in texts[270:]]) < 0.1
    assert 0 <= model.score(None) < 0.3


def test_every_telling_word_counts():
    insults = [*{w[:4]: f"{w}zz" for w in prose(1, 1500).split() if len(w) == 6}.values()]  # invented, no two start alike
    filler = [prose(i % 40, 30) for i in range(4000)]
    toxic = [f"{filler[i]} {insults[i % len(insults)]} {filler[i + 1]}" for i in range(10 * len(insults))]
    model = toxicity.train(toxic, filler, 0.3)
    found = [model.score(f"{filler[i]} {w} {filler[i + 5]}") >= 0.3 for i, w in enumerate(insults)]
    assert len(insults) > 120 and np.mean(found) > 0.9


def test_cascade_is_exact(spark):
    universe = spark.range(3000).selectExpr("cast(id as string) host")
    listed = universe.where("xxhash64(host) % 20 = 0")
    levels = url_filter.build(listed, universe)
    assert len(levels) > 1
    wrong = universe.where(url_filter.is_listed(levels, F.col("host")) != F.expr("xxhash64(host) % 20 = 0"))
    assert wrong.isEmpty() and url_filter.build(listed.limit(0), universe) == []


def test_longest_rule_decides(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]
    pages = spark.createDataFrame([(1, "http://A.example.org/es/1?x"), (2, "http://example.org/en"), (3, "http://badexample.com/x#y"),
                                   (4, None), (5, "no scheme"), (6, "http://good.net")], "page_id long, url string")
    listed = spark.createDataFrame([("badexample.com",)], "host string")
    for most in (1 << 20, 0):  # with the filters, and with the join beyond their bound
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules, listed, most).collect()}
        assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en", "org/", "allow"),
                       3: ("badexample.com", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                       6: ("good.net", "", None, "allow")}


def test_quality_keeps_good_rows(spark):
    rows = [(i, prose(i, 80) if i % 5 else re.sub(" ", "*** ", prose(i, 80)), "a") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(table(spark, rows), labels).collect()}
    assert len(kept & {i for i in range(300) if i % 5}) >= 236
    assert len(kept & {i for i in range(300) if i % 5 == 0}) <= 3


def test_kth_largest(spark):
    values = spark.range(30_000).selectExpr("cast(pow(id % 20000, 2) as double) v")
    ordered = sorted(((i % 20000) ** 2 for i in range(30_000)), reverse=True)
    assert [quality.kth_largest(values, k) for k in (1, 777, 30_000)] == [ordered[k - 1] for k in (1, 777, 30_000)]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_empty_tables(spark, odd_rows, empty):
    documents = odd_rows.limit(0) if empty else odd_rows
    labels = spark.createDataFrame([(4, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(1, 30)), (2, None), (3, "short")], "item_id long, text string")
    rows = 0 if empty else len(ODD)
    whole = [successors.compare_with_edits(documents), mixing.mix(documents), ngram_join.similar_documents(documents),
             personal_data.find_personal_data(documents), secret_scan.scan(documents, secret_scan.fit(documents)),
             toxicity.score(documents, toxicity.fit(documents, labels)), line_dedup.remove_common_lines(documents)]
    assert [df.count() for df in whole] == [rows] * len(whole)
    assert decontamination.find_leaks(documents, benchmark).count() == (0 if empty else 1)
    assert quality.resample(documents, labels).count() == rows
    assert mixing.mixed_texts(documents).columns == documents.columns


def test_pipeline_keeps_columns(spark, tiny):
    out = corpus_pipeline.run(spark, tiny)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"] and out.count() > 0


def test_secrets_in_a_long_text_take_time_in_proportion():
    from time import process_time

    # made-up keys for the test
    text = " ".join(f"client_key: Zx{i:07d}QwErT and password=abc{i:07d}" if i % 3 else "plain words" for i in range(3000))
    model = secret_scan.train([])

    def seconds(copies: int) -> float:
        start = process_time()
        assert len(secret_scan.find_secrets(text * copies, model)) == 2000 * copies
        return process_time() - start

    seconds(1)
    assert seconds(8) < 4 * 4 * seconds(2)


def test_overlapping_spans_are_all_found():
    spans = [(0, 50, "assign"), (5, 10, "hex"), (20, 30, "hex"), (60, 70, "access")]
    near = secret_scan.overlap_finder(spans)
    for start in range(75):
        for end in range(start + 1, 76):
            assert near(start, end) == [s for s in spans if s[0] < end and s[1] > start]


def test_possible_finds_apart_from_certain_ones(spark):
    rng, rows = random.Random(1), []
    for i in range(120):
        possible, at = [], 0
        for _ in range(rng.choice([0, 3, 12, 700])):
            start = at + rng.randrange(1, 9)
            at = start + rng.randrange(1, 9)
            possible.append((start, at, "lead", "instance"))
        starts = sorted(rng.randrange(max(at, 5)) for _ in range(rng.choice([0, 2, 90])))
        rows.append((i, possible, [(s, s + rng.randrange(1, 30)) for s in starts]))
    table = spark.createDataFrame(rows, f"i long, possible array<{personal_data._POSSIBLE}>, base array<struct<start:int,end:int>>")
    apart = personal_data._apart(F.col("possible"), F.col("base"))
    got = {r.i: [tuple(x) for x in r.apart] for r in table.select("i", apart.alias("apart")).collect()}
    assert got == {i: [p for p in possible if not any(s < p[1] and e > p[0] for s, e in base)] for i, possible, base in rows}


def test_long_text_of_personal_data(spark):
    # made-up addresses for the test; more of them than are gathered at once
    text = " ".join(f"write to a{i}b at x{i}@example.org please" for i in range(3000))
    got = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    want = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"x\d+@example.org", text)]
    assert got.n_email == 3000 and [s for s in got.spans.split(",") if s.startswith("email")] == want


def test_longer_documents_are_preferred_and_texts_follow_the_mix(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(5 if i % 2 else 400)), "a") for i in range(2000)] + [(9000 + i, "few words here", "b") for i in range(9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for settings in ({}, {"preference": F.when(F.col("doc_id") % 4 < 2, 50.0).otherwise(1.0)}):
        taken = {r.doc_id: r.taken for r in mixing.mix(documents, weights=(1, 1), most_copies=2, **settings).where("taken > 0").collect()}
        texts = mixing.mixed_texts(documents, weights=(1, 1), most_copies=2, **settings).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
        assert {r.doc_id: r.n for r in texts.collect()} == taken
    sized, takes = mixing.draw(documents, weights=(1,), most_copies=1)
    assert sized.where("source = 'a'").agg(F.corr("size", "preference")).first()[0] > 0.99 and takes.count() == 2
